"""Personal data in text: known formats, and identifiers learned from the words before them.

Bootstrapped extraction.  Addresses, numbers and cards of a known format are the
seeds.  The two words before a seed are a lexical pattern.  Every token with a
digit or an at sign that follows some pattern is an instance, so patterns and
instances form a graph, which Spark scores in rounds:

* a pattern's score is the summed score of its instances, over all places where
  its words occur in the corpus, whatever follows them;
* an instance's score is that of its best pattern; seeds keep the score 1.

Patterns that score ``MIN_SCORE`` or more, backed by ``MIN_SUPPORT`` different
instances, reveal identifiers of unknown format.  These back further patterns
in the next round, as seeds do.  Words that mostly precede
ordinary text score near zero, so common phrases never become patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlens.llm.spans import SPACE, count_kind, in_order, match_spans, no_spans, span_list
from govlens.llm.tables import texts_by_row, written

KINDS = ("email", "ip", "card", "phone")
LEARNED = "context"
ROUNDS = 3
MIN_SCORE = 0.5
MIN_SUPPORT = 5

# The patterns take a run of characters at its first one and never give part of
# it back, so long runs cost linear time and the matches stay the leftmost ones.
EMAIL = r"[A-Za-z0-9._%+-](?:(?<![A-Za-z0-9._%+-]{2})|(?<=\G.))[A-Za-z0-9._%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?<![0-9]{2})[0-9]*+(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def known_spans(text: Column) -> Column:
    """Spans of addresses, IP numbers, payment cards and phone numbers; a match that fails its check is dropped, not tried again."""

    def when(test: Column, pattern: str, kind: str, valid) -> Column:
        return F.when(test, F.filter(match_spans(text, pattern, kind), lambda s: valid(s["value"]))).otherwise(no_spans())

    digit = text.rlike("[0-9]")
    return F.concat(
        when(F.contains(text, F.lit("@")), EMAIL, "email", lambda v: F.lit(True)),
        when(digit & F.contains(text, F.lit(".")), IP, "ip", lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        when(digit, CARD, "card", lambda v: F.length(_digits(v)).between(16, 19) & F.call_function("luhn_check", _digits(v))),
        when(F.contains(text, F.lit("+")), PHONE, "phone", lambda v: F.length(_digits(v)).between(8, 15)),
    )


def _in_context(spans: Column, text: Column) -> Column:
    """Array of (span, pattern): each span with the hash of the two words before the one it starts in, null where there are fewer."""

    def pattern(words: Column, at: Column) -> Column:
        first = F.get(words, at - 2)
        return F.when((at > 1) & (first != ""), F.xxhash64(first, F.get(words, at - 1)))

    # As a lambda's argument, the words are split once for all spans.
    both = F.array(F.struct(spans.alias("spans"), F.when(text.rlike("[0-9@]"), F.split(F.lower(text), SPACE)).alias("words")))
    return F.flatten(F.transform(both, lambda b: F.transform(b["spans"], lambda s: F.struct(s.alias("span"), pattern(b["words"], s["word"]).alias("pattern")))))


def _candidates(text: Column) -> Column:
    """Spans of all tokens that hold a digit or an at sign."""
    return F.when(text.rlike("[0-9@]"), match_spans(text, r"(?<![^\x20\x09-\x0D])(?=[^0-9@\x20\x09-\x0D]*+[0-9@])[^\x20\x09-\x0D]++", LEARNED)).otherwise(no_spans())


def _uncovered(tokens: Column, spans: Column) -> Column:
    """The tokens that share no word with a span; both are sorted by word together, as a text may hold very many of each."""
    covered = F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["word"], s["word"] + F.regexp_count(s["value"], F.lit(SPACE))))))
    marks = F.transform(covered, lambda w: F.struct(w.alias("word"), F.lit(-1).alias("token")))
    places = F.transform(tokens, lambda t, i: F.struct(t["span"]["word"].alias("word"), i.alias("token")))
    both = F.array(F.struct(tokens.alias("tokens"), F.sort_array(F.concat(marks, places)).alias("places")))

    def free(b: Column) -> Column:
        alone = F.filter(b["places"], lambda p, i: (p["token"] >= 0) & ((i == 0) | (F.get(b["places"], i - 1)["word"] != p["word"])))
        return F.transform(alone, lambda p: F.get(b["tokens"], p["token"]))

    return F.flatten(F.transform(both, free))


def _count_uses(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """(pattern, uses): how often the two words of each pattern stand together in ``texts``."""
    pairs = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - 2, F.lit(0))), lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1)))
    return (
        texts.select(F.split(F.lower("text"), SPACE).alias("words")).select(F.explode_outer(pairs).alias("pattern"))
        .join(patterns.select("pattern"), "pattern").groupBy("pattern").agg(F.count("*").alias("uses"))
    )


def _learn_patterns(texts: DataFrame, edges: DataFrame, rounds: int, min_score: float, min_support: int) -> DataFrame:
    """(pattern, score) of the accepted patterns after ``rounds`` of scoring patterns by instances and instances by patterns.

    ``edges`` has pattern, instance, times and seed.  A pattern is scored once
    ``min_support`` different instances back it: seeds, or what accepted patterns have found.
    """
    tried = uses = None
    worth = edges.withColumn("value", F.col("seed").cast("double"))
    for turn in range(rounds):
        backed = worth.groupBy("pattern").agg(F.count_if(F.col("value") >= min_score).alias("support"), F.sum("times").alias("most")).where(F.col("support") >= min_support)
        new = written((backed.join(tried, "pattern", "left_anti") if tried else backed).select("pattern", "most"), "backed-patterns")
        if uses is None or not new.isEmpty():
            # The texts with identifiers already show most common phrases for what they
            # are: even if all its instances scored 1, such a pattern would stay too low.
            part = _count_uses(texts.where(F.col("text").rlike("[0-9@]")), new)
            open_patterns = written(part.join(new, "pattern").where(F.col("most") >= F.col("uses") * min_score).select("pattern"), "open-patterns")
            counted = written(_count_uses(texts, open_patterns), "pattern-uses")
            tried = tried.unionByName(new.select("pattern")) if tried else new.select("pattern")
            uses = uses.unionByName(counted) if uses else counted
        sums = worth.groupBy("pattern").agg(F.sum(F.col("value") * F.col("times")).alias("sum"))
        scores = written(sums.join(uses, "pattern").select("pattern", F.least(F.col("sum") / F.greatest("uses", F.lit(1)), F.lit(1.0)).alias("score")), "pattern-scores")
        if turn < rounds - 1:
            best = edges.join(scores, "pattern").groupBy("instance").agg(F.max("score").alias("best"))
            worth = edges.join(written(best, "instance-scores"), "instance", "left").withColumn("value", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0))))
    return scores.where(F.col("score") >= min_score)


def find_personal_data(documents: DataFrame, rounds: int = ROUNDS, min_score: float = MIN_SCORE, min_support: int = MIN_SUPPORT) -> DataFrame:
    """(doc_id, spans) for every document: an array of kind, start, stop and value, in code points.

    Learned identifiers have the kind ``context`` and never overlap a known
    one.  A null text counts as empty; a document without personal data has an
    empty array.  Without enough seeds nothing is learned.  Rows that share a
    doc_id or have none each get the spans of their own text.
    """
    texts = texts_by_row(documents)
    known = written(
        texts.select("row", _in_context(known_spans(F.col("text")), F.col("text")).alias("seeds"), _in_context(_candidates(F.col("text")), F.col("text")).alias("tokens")), "known-spans"
    ).withColumn("spans", F.col("seeds.span"))

    seeds = known.select(F.explode("seeds").alias("s")).select("s.pattern", F.xxhash64("s.span.value").alias("instance"), F.lit(True).alias("seed"))
    others = known.select("row", F.explode(_uncovered(F.col("tokens"), F.col("spans"))).alias("s")).select("row", F.col("s.span").alias("s"), "s.pattern")
    unknown = others.select("pattern", F.xxhash64("s.value").alias("instance"), F.lit(False).alias("seed"))
    edges = written(
        seeds.unionByName(unknown).where("pattern is not null").groupBy("pattern", "instance").agg(F.count("*").alias("times"), F.max("seed").alias("seed")), "pattern-graph"
    )
    good = _learn_patterns(texts, edges, rounds, min_score, min_support)
    learned = (
        others.join(good.select("pattern"), "pattern")
        .groupBy("row").agg(F.collect_set("s").alias("learned"))
    )
    return known.join(written(learned, "learned-spans"), "row", "left").select("row.doc_id", F.concat("spans", F.coalesce("learned", no_spans())).alias("spans"))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Counts and places of personal data per document: n_email, n_ip, n_card, n_phone, base_sha256 over the places of these four kinds, and spans with all kinds."""
    found = find_personal_data(documents).select("doc_id", in_order(F.col("spans"), [*KINDS, LEARNED], by_kind_first=True).alias("spans"))
    basic = F.filter("spans", lambda s: s["kind"] != LEARNED)
    return found.select(
        "doc_id", *[count_kind(F.col("spans"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(span_list(basic), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"),
    )
