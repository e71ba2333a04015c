"""Mixing sources to target weights by Sainte-Lague apportionment.

The mix is cut into blocks of ``BLOCK_WORDS`` words.  Blocks are given to
sources as seats are to parties: the next one goes to the highest quotient
target / (2 * blocks so far + 1).  The same rule then deals a source's blocks
to its shards, so each shard knows an integer quota before anything is drawn.

A shard lays its documents end to end in a seeded order and cuts them into
blocks of equal length.  It takes every block as often as its quota allows and
spreads the rest evenly from a seeded start, so no block is taken more than
once oftener than another.  Documents never leave the task that owns their
shard, and a large source has as many shards as its size asks for.

What a document gives is a list of word ranges: the whole text for every full
turn of its shard, then each run of neighbouring blocks among the rest.

Seats are not dealt one at a time: with the divisor method, each party's count
lies between two rounded quotients that differ by few seats, so only those few
are ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from govlens.llm.tables import row_key, written

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 32
SHARD_WORDS = 2_000_000
MAX_REPEATS = 2
RANGES = "array<struct<start:bigint,stop:bigint,times:bigint>>"
SHARE = 1.5
WEIGHTS = (3, 1, 2)


def targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """``sources`` (source, weight, source_size) with the words each should give.

    All targets add up to ``share`` times all sizes and are proportional to the
    weights, except that none exceeds ``max_repeats`` times its source's size;
    what is cut off goes to the others by weight.
    """
    # In order of size per unit of weight, the sources that reach their ceiling come first.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    ceiling = F.col("source_size") * max_repeats
    sums = sources.select(
        "*", ceiling.alias("ceiling"), F.sum("source_size").over(Window.partitionBy()).alias("all_words"),
        F.coalesce(F.sum(ceiling).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("cut_before"),
        F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)).alias("weight_left"),
    )
    level = (F.col("all_words") * share - F.col("cut_before")) / F.col("weight_left")
    # Each source in turn is tried as the first one below its ceiling; the right one gives the highest level.
    common = F.max(level).over(Window.partitionBy())
    return sums.withColumn("level", common).select(
        *sources.columns, F.least(F.col("level") * F.col("weight"), F.col("ceiling")).cast("double").alias("target")
    )


def apportion(parties: DataFrame, within: list[str], name: str, votes: str, seats: str) -> DataFrame:
    """``parties`` with quota: its share of ``seats`` by highest quotients votes / (2 * quota + 1).

    Seats are dealt separately for each value of the ``within`` columns, where
    ``seats`` is constant.  Ties go to the smaller ``name``.
    """
    group = Window.partitionBy(*within)
    sums = parties.where(F.col(votes) > 0).select(
        "*", F.sum(votes).over(group).cast("double").alias("_votes"), (F.count("*").over(group) / 2).alias("_slack")
    )

    def rounded(total: Column) -> Column:
        return F.when(total > 0, F.floor(F.col(votes) * total / F.col("_votes") + 0.5)).otherwise(0).cast("long")

    bounds = sums.withColumn("_low", F.greatest(rounded(F.col(seats) - F.col("_slack") - 1), F.lit(0)))
    bounds = bounds.withColumn("_high", rounded(F.col(seats) + F.col("_slack") + 1) + 1)
    bounds = bounds.withColumn("_open", F.col(seats) - F.sum("_low").over(group))
    rest = bounds.withColumn("_seat", F.explode(F.sequence("_low", "_high"))).withColumn(
        "_rank", F.row_number().over(group.orderBy((F.col(votes) / (2 * F.col("_seat") + 1)).desc(), F.col(name).asc_nulls_last(), "_seat"))
    )
    won = F.count(F.when(F.col("_rank") <= F.col("_open"), 1))
    return rest.groupBy(*parties.columns, "_low").agg(won.alias("_won")).select(*parties.columns, (F.col("_low") + F.col("_won")).alias("quota"))


def _whole(a: Column, b: Column) -> Column:
    """``a`` divided by ``b``, rounded down, without fractions."""
    return F.call_function("div", a, b)


def _drawn_ranges(size: Column, stop: Column, shard_size: Column, count: Column, quota: Column, first: Column) -> Column:
    """Word ranges (start, stop, times) that a document ending at ``stop`` of its shard gives to the mix.

    The shard's ``count`` blocks are drawn ``quota`` times in all; ``first`` turns the pattern of the blocks drawn once more.
    """
    begin, extra = stop - size, quota % count

    def more(block: Column) -> Column:
        return _whole((block + 1 + first) * extra, count) > _whole((block + first) * extra, count)

    def block_start(block: Column) -> Column:
        return _whole(block * shard_size + count - 1, count)

    low, high = _whole(begin * count, shard_size), _whole((stop - 1) * count, shard_size)
    blocks = F.sequence(low, high)
    runs = F.zip_with(
        F.filter(blocks, lambda b: more(b) & ((b == low) | ~more(b - 1))), F.filter(blocks, lambda b: more(b) & ((b == high) | ~more(b + 1))),
        lambda a, z: F.struct(F.greatest(block_start(a) - begin, F.lit(0)).alias("start"), F.least(block_start(z + 1) - begin, size).alias("stop"), F.lit(1).alias("times")),
    ).cast(RANGES)
    full = F.array(F.struct(F.lit(0).alias("start"), size.alias("stop"), _whole(quota, count).alias("times"))).cast(RANGES)
    none = F.array().cast(RANGES)
    return F.when((size > 0) & (quota > 0), F.concat(F.when(quota >= count, full).otherwise(none), F.when(extra > 0, runs).otherwise(none))).otherwise(none)


def drawn_texts(text: Column, drawn: Column) -> Column:
    """Array of (start_word, text), one for each time a range of ``drawn`` is taken; ranges laid end to end give the text from its first word on."""
    words = F.regexp_extract_all(text, F.lit(WORD + r"[\x20\x09-\x0D]*+"), F.lit(0))
    # As a lambda's argument, the words are split once for all ranges.
    pieces = F.transform(F.array(words), lambda w: F.transform(drawn, lambda r: F.array_repeat(
        F.struct(r["start"].alias("start_word"), F.array_join(F.slice(w, (r["start"] + 1).cast("int"), (r["stop"] - r["start"]).cast("int")), "").alias("text")),
        r["times"].cast("int"),
    )))
    return F.flatten(F.get(pieces, F.lit(0)))


def mix_sources(
    documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS,
    seed: int = 0, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """One row per document: doc_id, row, size, source_size, target (of its source), taken and drawn, in words.

    Sources in code point order, null last, get the ``weights`` in turn.
    ``drawn`` lists the document's word ranges in the mix (start, stop, times);
    ``taken`` adds up their words, repeats included, and is at most
    ``max_repeats`` times the size.  ``row`` is the key of doc_id and text
    (``row_key``), by which ranges find their text where a doc_id is shared or
    missing.  The same input and seed give the same mix.  A null or empty text
    has size 0 and gives nothing; without any words all targets are 0.  Other
    columns are ignored.
    """
    sized = written(
        documents.select(F.col("doc_id").cast("long"), row_key().alias("row"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "text-sizes"
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(w) for w in weights])
    planned = targets(totals.select("*", F.get(cycle, place % len(weights)).alias("weight")), share, max_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    quotas = apportion(planned.withColumn("blocks", blocks), [], "source", "target", "blocks").select(F.col("source").alias("of"), F.col("quota").alias("source_blocks"))
    # Empty documents count a little, so that they too are spread over shards.
    plan = written(
        planned.join(quotas, F.col("source").eqNullSafe(F.col("of")), "left")
        .select("source", "source_size", "target", F.coalesce("source_blocks", F.lit(0)).alias("source_blocks"),
                F.ceil((F.col("source_size") + 16 * F.col("rows")) / shard_words).alias("shards")),
        "source-plan",
    )

    turn = F.xxhash64(F.lit(seed), "row")
    dealt = written(
        sized.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "row", "source", "size", "source_size", "target", "source_blocks", F.pmod(turn, "shards").alias("shard"), F.xxhash64(turn, F.lit(seed)).alias("turn")),
        "shards",
    )
    shards = dealt.groupBy("source", "shard", "source_blocks").agg(F.sum("size").alias("shard_size"))
    shards = apportion(shards, ["source"], "shard", "shard_size", "source_blocks").select(F.col("source").alias("of"), F.col("shard").alias("part"), "shard_size", "quota")

    shard = Window.partitionBy("source", "shard").orderBy("turn", "row").rowsBetween(Window.unboundedPreceding, 0)
    laid = dealt.withColumn("stop", F.sum("size").over(shard))
    joined = laid.join(shards, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part")), "left")
    count = F.greatest(F.round(F.col("shard_size") / block_words), F.lit(1)).cast("long")
    held = joined.withColumn("count", count).withColumn("quota", F.least(F.col("quota"), F.col("count") * max_repeats))
    first = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), "count")
    drawn = _drawn_ranges(*[F.col(c) for c in ("size", "stop", "shard_size", "count", "quota")], first)
    words = F.aggregate("drawn", F.lit(0).cast("long"), lambda n, r: n + (r["stop"] - r["start"]) * r["times"])
    return held.withColumn("drawn", drawn).select("doc_id", "row", "size", "source_size", "target", words.alias("taken"), "drawn")
