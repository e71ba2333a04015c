"""Documentation over time and the owners of identifier flows, on hand-computed cases."""

from __future__ import annotations

import datetime as dt

from govlens.operators import health, lineage
from govlens.sources.schemas import SCHEMAS


def test_documentation_trend(spark):
    day = [dt.date(2026, m, 30) for m in (4, 6, 9)]
    a, b = ("a", "INT", "text"), ("b", "INT", None)
    rows = [
        (day[0], "c", "s", "t", None, None, "about", [a, b, None]), (day[0], "c", "s", "t", None, None, "about", [a, b, None]),
        (day[0], "c", "s", "u", None, None, None, [a, b]), (day[1], "c", "s", "v", None, None, "about", None),
        (day[2], "c", "s", "t", None, None, " ", [a]), (day[2], "c", "system", "t", None, None, None, [b]),
    ]
    policy = spark.createDataFrame([("excluded_schema", "system")], "rule_kind string, term string")
    found = health.documentation_trend(spark.createDataFrame(rows, SCHEMAS["catalog_snapshots"]), policy).orderBy("snapshot_date").collect()
    assert [tuple(r) for r in found] == [("c", day[0], 4, 1, 2, 1, 5000, None, None), ("c", day[2], 1, 1, 0, 0, 10000, -3, 5000)]


def test_pii_flow_owners(spark):
    at = [dt.datetime(2026, 1, d) for d in range(1, 6)]
    rows = [
        ("JOB", "1", "ana", 1, at[0], "C", "s", "People", None, "x", "s", "Out"), ("JOB", "1", "ana", 1, at[0], "C", "s", "People", None, "x", "s", "Out"),
        ("JOB", "1", "ana", 2, at[3], "c", "s", "people", "/Files", None, None, None), ("JOB", "1", "ana", 3, at[4], "c", "s", "plain", "/other", None, None, None),
        (None, None, "bo", 4, at[1], "c", "s", "clients", None, None, None, None),
    ]
    log = spark.createDataFrame(
        rows, "entity_type string, entity_id string, created_by string, record_id long, event_time timestamp, source_table_catalog string, source_table_schema string, "
        "source_table_name string, target_path string, target_table_catalog string, target_table_schema string, target_table_name string",
    )
    holders = spark.createDataFrame([("c.s.people",), ("c.s.clients",)], "table_key string")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in lineage.pii_flow_owners(log, holders).collect()}
    assert found == {("JOB", "1", "ana"): (1, ["/Files", "x.s.out"], 2, at[3]), (None, None, "bo"): (1, [], 1, at[1])}
