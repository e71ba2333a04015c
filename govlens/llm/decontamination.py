"""Benchmark items that leaked into documents.

1. Where a document shares a word shingle with an item, a window of the item's
   size is laid over it.  A window that shares none cannot be similar, so no
   fingerprint is spent on it.
2. Windows and items get a 64-bit SimHash over their weighted shingles.  The
   bits are cut into ``BLOCKS`` blocks; two fingerprints within ``RADIUS`` bits
   differ by ``BLOCK_BITS_OFF`` bits or fewer in at least one block.  Each item is
   listed under all such values of each block, so looking up a window's own
   blocks finds every item within the radius.
3. Candidates are verified by exact weighted similarity: shared shingles over
   all shingles, repeats counted.

At a similarity of 0.8, fingerprints differ by 10 bits on average and by more
than the radius in fewer than one pair in a thousand.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlens.llm.shingles import SIMILARITY, plain_words, sharing, shingle_hashes, slice_from
from govlens.llm.tables import written

RADIUS = 20
BLOCKS = (9, 9, 9, 9, 9, 9, 10)
BLOCK_BITS_OFF = RADIUS // len(BLOCKS)


def simhash(shingles: Column) -> Column:
    """64-bit SimHash of an array of hashes; a bit is set where more than half of them set it."""
    ones = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda bit: F.size(F.filter(shingles, lambda h: F.getbit(h, bit) == 1)))
    return F.aggregate(
        ones, F.struct(F.lit(0).alias("bit"), F.lit(0).cast("long").alias("value")),
        lambda s, n: F.struct(
            (s["bit"] + 1).alias("bit"),
            F.when(2 * n > F.size(shingles), s["value"].bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), s["bit"]))).otherwise(s["value"]).alias("value"),
        ),
    )["value"]


def _blocks(bits: Column, near: bool) -> Column:
    """Array of (block, value): the fingerprint's own blocks, or with ``near`` all values within ``BLOCK_BITS_OFF`` bits of them."""
    out, low = [], 0
    for i, width in enumerate(BLOCKS):
        own = F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
        flips = [sum(1 << b for b in pick) for n in range(BLOCK_BITS_OFF + 1 if near else 1) for pick in combinations(range(width), n)]
        out += [F.struct(F.lit(i).alias("block"), own.bitwiseXOR(F.lit(flip).cast("long")).alias("value")) for flip in flips]
        low += width
    return F.array(*out)


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared over all shingles of two arrays, where repeats count as often as they occur."""

    def times(values: Column, x: Column) -> Column:
        return F.size(F.filter(values, lambda y: y == x))

    both = F.aggregate(F.array_distinct(a), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return both / (F.size(a) + F.size(b) - both)


def find_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, item_id, start_word, similarity): the most similar passage for each document and item it holds.

    Words are compared without case and punctuation, in shingles of five.
    Documents without a leak have no row.  Null and empty texts hold and leak
    nothing; an item of fewer than five words is found only where it is a whole
    document.  Rows without an item_id or doc_id are ignored, further columns too.
    """
    items = benchmark.where("item_id is not null").select("item_id", plain_words(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0).select("item_id", shingle_hashes(F.col("words")).alias("item"))
    items = written(items.select("item_id", "item", F.size("item").alias("size"), simhash(F.col("item")).alias("item_bits")), "benchmark-items")
    shingled = sharing(documents, items.select(F.explode("item")))
    places = items.select("size", F.posexplode("item").alias("offset", "shingle")).distinct()
    windows = (
        shingled.select("doc_id", F.posexplode_outer("shingles").alias("at", "shingle")).join(places, "shingle")
        .groupBy("doc_id").agg(F.collect_set(F.struct((F.col("at") - F.col("offset")).alias("start"), "size")).alias("windows"))
    )
    cut = F.transform("windows", lambda w: F.struct(w["start"].alias("start"), w["size"].alias("size"), slice_from(F.col("shingles"), w["start"], w["size"]).alias("window")))
    marked = (
        shingled.join(written(windows, "leak-windows"), "doc_id").select("doc_id", F.explode_outer(cut).alias("w"))
        .select("doc_id", "w.*").select("doc_id", "start", "size", "window", simhash(F.col("window")).alias("bits"))
    )
    keys = items.select("item_id", "item", "item_bits", "size", F.explode_outer(_blocks(F.col("item_bits"), near=True)).alias("key"))
    found = (
        marked.select("*", F.explode_outer(_blocks(F.col("bits"), near=False)).alias("key")).join(keys, ["size", "key"])
        .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS)
    )
    verified = found.withColumn("similarity", weighted_similarity(F.col("window"), F.col("item"))).where(F.col("similarity") >= similarity)
    best = verified.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.greatest("start", F.lit(0))).alias("back"))).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.back")).alias("start_word"), "best.similarity")
