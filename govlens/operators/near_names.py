"""Column names a slip or two away from a personal-data term."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.functions.keys import table_key
from govlens.operators import policy as P

MAX_EDITS = 2


def deletions(text: str, most: int = MAX_EDITS) -> set[str]:
    """``text`` with up to ``most`` characters left out."""
    found = level = {text}
    for _ in range(most):
        level = {t[:i] + t[i + 1 :] for t in level for i in range(len(t))}
        found = found | level
    return found


def edits(a: str, b: str) -> int:
    """Characters added, dropped or replaced, or neighbours swapped, to turn one text into the other, none edited twice."""
    before, last = [], list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y)))
            if i > 1 and j > 1 and x == b[j - 2] and a[i - 2] == y:
                row[j] = min(row[j], before[j - 2] + 1)
        before, last = last, row
    return last[-1]


def near_terms(names: DataFrame, terms: DataFrame, most: int = MAX_EDITS) -> DataFrame:
    """(name, term, edits) for all names and terms at most ``most`` edits apart.

    Two texts that close agree once each has lost up to ``most`` characters, so
    they are joined on what is left; no name meets all terms.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                left = list(deletions(text, most))
                yield pa.RecordBatch.from_arrays([pa.array([text] * len(left), pa.string()), pa.array(left, pa.string())], ["text", "left"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = [edits(a, b) for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(count, pa.int32())], ["name", "term", "edits"])

    terms = terms.toDF("term").distinct()
    longest = terms.agg(F.coalesce(F.max(F.length("term")), F.lit(0))).first()[0]
    names = names.toDF("name").where(F.length("name") <= longest + most).distinct()
    ours = names.mapInArrow(spread, "name string, left string")
    theirs = terms.mapInArrow(spread, "term string, left string")
    return ours.join(theirs, "left").select("name", "term").distinct().mapInArrow(measure, "name string, term string, edits int").where(F.col("edits") <= most)


def misspelt_identifier_columns(columns: DataFrame, policy: DataFrame) -> DataFrame:
    """Per column whose name equals no term but is near one: the nearest term, its class and the edits between them.

    A name counts as near a term at two edits or fewer, and fewer than half the term's length.
    """
    terms = P.terms(policy, P.COLUMN_NAME).groupBy("term").agg(F.min("pii_class").alias("pii_class"))
    listed = columns.where("column_name is not null").select(table_key("table_catalog", "table_schema", "table_name").alias("table_key"), "column_name", F.lower("column_name").alias("name")).distinct()
    near = near_terms(listed.select("name").join(terms, F.col("name") == F.col("term"), "left_anti"), terms.select("term"))
    best = near.where(2 * F.col("edits") < F.length("term")).groupBy("name").agg(F.min(F.struct("edits", "term")).alias("best")).select("name", "best.term", "best.edits")
    return listed.join(best, "name").join(terms, "term").select("table_key", "column_name", "term", "pii_class", "edits")
