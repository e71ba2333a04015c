"""Joins with rows that take far more room than their files do must not be broadcast."""

from __future__ import annotations

from govlens.operators import documentation_work

TABLE = "table_catalog string, table_schema string, table_name string"


def test_comments_are_not_broadcast(spark):
    health = spark.createDataFrame([("c", "s", "copy", "id", "critical")], f"{TABLE}, column_name string, documentation_status string")
    columns = spark.createDataFrame([("c", "s", "first", "ID", "The key")], f"{TABLE}, column_name string, comment string")
    ends = ", ".join(f"{end}_{part} string" for end in ("source", "target") for part in ("table_catalog", "table_schema", "table_name"))
    lineage = spark.createDataFrame([("c", "s", "first", "c", "s", "copy")], ends)
    found = documentation_work.comment_suggestions(health, columns, lineage)
    assert [tuple(r) for r in found.collect()] == [("c", "s", "copy", "id", "The key", 1, 0)]
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line and "source_key" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
