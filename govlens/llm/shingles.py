"""Word shingles as arrays of hashes, built with Spark's own functions.

Explode such an array with ``explode_outer``: for a plain ``explode`` Spark
first drops empty arrays, and to do so computes the array a second time, with
the words split anew for every shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlens.llm.tables import written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Most shingles that every task may hold to compare texts with.
HELD_SHINGLES = 200_000


def plain_words(text: Column) -> Column:
    """Lower-cased words of letters and digits; other characters only separate them."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingle_hashes(words: Column, size: int = SHINGLE_WORDS) -> Column:
    """One hash for each run of ``size`` words, in order; a shorter text is one shingle, one without words has none."""
    last = F.greatest(F.size(words) - size, F.lit(0))
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))
    return F.when(F.size(words) > 0, runs).otherwise(F.array().cast("array<bigint>"))


def slice_from(values: Column, start: Column, length: Column) -> Column:
    """``length`` values from the zero-based ``start``, less where the array begins later or ends sooner."""
    first = F.greatest(start, F.lit(0))
    return F.slice(values, first + 1, F.greatest(start + length - first, F.lit(0)))


def sharing(documents: DataFrame, wanted: DataFrame, size: int = SHINGLE_WORDS, limit: int = HELD_SHINGLES) -> DataFrame:
    """(doc_id, shingles) of the documents with an id that hold any shingle of ``wanted``, a table of one column.

    They are picked row by row, so the rest of the corpus is never shuffled.  More than ``limit``
    wanted shingles are joined instead; this changes the plan only, never the result.
    """
    # Words are a column of their own: within the shingles' expression they would be split anew for each one.
    shingled = (
        documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), plain_words(F.col("text")).alias("words"))
        .select("doc_id", shingle_hashes(F.col("words"), size).alias("shingles"))
    )
    wanted = wanted.toDF("shingle").distinct()
    if wanted.count() <= limit:
        held = wanted.agg(F.collect_set("shingle").alias("wanted"))  # one row
        found = shingled.join(F.broadcast(held), F.arrays_overlap("shingles", "wanted")).drop("wanted")
    else:
        ids = shingled.select("doc_id", F.explode_outer("shingles").alias("shingle")).join(wanted, "shingle", "left_semi").select("doc_id").distinct()
        found = shingled.join(ids, "doc_id", "left_semi")
    return written(found, "sharing-documents")
