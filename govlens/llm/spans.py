"""Places of regular-expression matches in a text, found with Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,stop:int,value:string,word:int>"
SPACE = r"[\x20\x09-\x0D]+"
BLOCK = 256


def match_spans(text: Column, pattern: str, kind: str) -> Column:
    """Array of all matches, leftmost first and not overlapping: kind, start, stop (in code points, end exclusive), value, and word, the index of the word it starts in.

    Splitting by the pattern gives the text between the matches, so their
    lengths add up to each match's place.  ``word`` counts the runs of white space
    before the match, which must not itself begin or end with white space.
    Matches are placed in blocks, first within the block and then within the text,
    so that a text with very many of them takes time in proportion.
    """

    def step(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + F.length(pair["gap"])
        stop = start + F.length(pair["hit"])
        word = so_far["word"] + F.regexp_count(pair["gap"], F.lit(SPACE))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), stop.alias("stop"), pair["hit"].alias("value"), word.alias("word"))
        after = word + F.regexp_count(pair["hit"], F.lit(SPACE))
        return F.struct(stop.alias("at"), after.alias("word"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    def block(found: Column, first: Column) -> Column:
        hits = F.slice(found["hits"], first, BLOCK)
        pairs = F.zip_with(F.slice(found["gaps"], first, F.least(F.lit(BLOCK), F.size(found["hits"]) - first + 1)), hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
        return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.lit(0).alias("word"), no_spans().alias("spans")).cast(f"struct<at:int,word:int,spans:array<{SPAN}>>"), step)

    def append(so_far: Column, part: Column) -> Column:
        moved = F.transform(part["spans"], lambda s: F.struct(
            s["kind"].alias("kind"), (s["start"] + so_far["at"]).alias("start"), (s["stop"] + so_far["at"]).alias("stop"), s["value"].alias("value"), (s["word"] + so_far["word"]).alias("word")
        ))
        return F.struct((so_far["at"] + part["at"]).alias("at"), (so_far["word"] + part["word"]).alias("word"), F.concat(so_far["blocks"], F.array(moved)).alias("blocks"))

    def place(found: Column) -> Column:
        firsts = F.filter(F.sequence(F.lit(1), F.greatest(F.size(found["hits"]), F.lit(1)), F.lit(BLOCK)), lambda i: i <= F.size(found["hits"]))
        start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("word"), F.array().alias("blocks")).cast(f"struct<at:int,word:int,blocks:array<array<{SPAN}>>>")
        return F.flatten(F.aggregate(F.transform(firsts, lambda i: block(found, i)), start, append)["blocks"])

    # As a lambda's argument, the text is searched once for all blocks.
    found = F.array(F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits")))
    return F.flatten(F.transform(found, place))


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def span_list(spans: Column) -> Column:
    """``kind:start:stop`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def in_order(spans: Column, kinds: list[str], by_kind_first: bool) -> Column:
    """Spans sorted by start and kind, or by kind and start, where kinds rank as listed."""

    def rank(s: Column) -> Column:
        kind = F.array_position(F.array(*map(F.lit, kinds)), s["kind"]).cast("int")
        return F.struct(kind, s["start"], s["stop"]) if by_kind_first else F.struct(s["start"], kind, s["stop"])

    keyed = F.transform(spans, lambda s: F.struct(rank(s).alias("rank"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
