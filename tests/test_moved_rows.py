"""Loads and searches must not move or compare more of the lineage log than they need."""

from __future__ import annotations

import datetime as dt

import pytest

from govlens.operators import arrival, lineage
from govlens.sources.schemas import TABLE_LINEAGE

START = dt.datetime(2026, 3, 1)


def log(spark, flows):
    """An event an hour for each (source, consumer) table of catalog c and schema s."""
    rows = []
    for i, (source, consumer) in enumerate(flows):
        at = START + dt.timedelta(hours=i)
        named = dict(source_table_catalog="c", source_table_schema="s", source_table_name=source, target_table_catalog="c", target_table_schema="s", target_table_name=consumer)
        given = named | dict(record_id=i, workspace_id=1, source_type="TABLE", target_type="TABLE", created_by="u", event_time=at, event_date=at.date())
        rows.append(tuple(given.get(f) for f in TABLE_LINEAGE.fieldNames()))
    return spark.createDataFrame(rows, TABLE_LINEAGE)


def test_events_into_settled_tables_are_not_followed(spark, monkeypatch):
    followed, arrivals = [], arrival._arrivals
    monkeypatch.setattr(arrival, "_arrivals", lambda events: followed.append(events.count()) or arrivals(events))
    targets = spark.createDataFrame([("c.s.a",)], "target_table string")
    tables = spark.createDataFrame([("c", "s", "b")], "table_catalog string, table_schema string, table_name string")
    found = arrival.impact_timeline(targets, log(spark, [("b", "c"), ("a", "b")] * 100), tables)
    assert sorted((r.table_key, r.record_id, r.via_key, r.is_live) for r in found.collect()) == [("c.s.b", 1, "c.s.a", True), ("c.s.c", 2, "c.s.b", False)]
    assert sum(followed) < 30


def test_places_are_listed_once_before_they_meet(spark):
    holders = spark.createDataFrame([("c.s.a",)], "table_key string")
    found = lineage.pii_flow_owners(log(spark, [("a", "c"), ("a", "b"), ("a", "b"), ("b", "d")]), holders)
    assert [(r.holder_tables, r.destinations, r.events) for r in found.collect()] == [(1, ["c.s.b", "c.s.c"], 3)]
    assert "collect_set" not in found._jdf.queryExecution().executedPlan().toString()
