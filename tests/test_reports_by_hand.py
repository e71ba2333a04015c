"""Reports against plain Python over the same tables, rewritten from what each report promises."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from govlens.plans import jobs, live_audit
from govlens.sources.catalogs import NoCatalogOpened, information_schema_readers
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


def read(sf: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir(sf)}/{name}.parquet").to_pylist()


def key(row: dict, end: str = "table") -> str:
    return ".".join(p for p in (row[f"{end}_catalog"], row[f"{end}_schema"], row[f"{end}_name"]) if p is not None).lower()


def table_events(sf: str) -> list[tuple]:
    """(source, target, event) of each event between two tables."""
    return [(key(e, "source_table"), key(e, "target_table"), e) for e in read(sf, "table_lineage") if e["source_table_name"] is not None and e["target_table_name"] is not None]


@pytest.mark.parametrize("sf", FOLDERS)
def test_impact_follows_events_forward_in_time(spark, sf):
    roots = {t["target_table"].lower() for t in read(sf, "audit_targets") if t["target_table"] is not None}
    live = {key(t) for t in read(sf, "catalog_tables")}
    arrived = {}
    events = [e for e in table_events(sf) if e[2]["event_time"] is not None]
    for source, target, e in sorted(events, key=lambda e: (e[2]["event_time"], e[2]["record_id"], e[0])):
        holds = source in roots or (source in arrived and arrived[source][0] < e["event_time"])
        if holds and target not in roots and target not in arrived:
            arrived[target] = (e["event_time"], e["record_id"], source)
    found = {r.table_key: r for r in jobs.impact_timeline(spark, data_dir(sf)).withColumn("at", F.unix_micros("arrived_at")).collect()}
    assert {k: (r.at, r.record_id, r.via_key, r.is_live) for k, r in found.items()} == {
        k: (round(t.replace(tzinfo=dt.timezone.utc).timestamp() * 10**6), i, via, k in live) for k, (t, i, via) in arrived.items()
    }


def test_a_path_that_runs_backwards_gives_no_row(spark):
    from govlens.operators.arrival import impact_timeline

    def event(i, source, target, minute):
        return (i, "c", "s", source, "c", "s", target, dt.datetime(2026, 1, 1, 0, minute))

    parts = "record_id long, source_table_catalog string, source_table_schema string, source_table_name string, target_table_catalog string, target_table_schema string, target_table_name string, event_time timestamp"
    lineage = spark.createDataFrame([event(1, "a", "b", 9), event(2, "b", "c", 5), event(3, "b", "d", 9), event(4, "b", "e", 10), event(5, "e", "b", 3), event(6, "e", "a", 20)], parts)
    tables = spark.createDataFrame([("c", "s", "e")], "table_catalog string, table_schema string, table_name string")
    rows = impact_timeline(spark.createDataFrame([("C.s.a", 0)], "target_table string, target_order long"), lineage, tables).collect()
    assert sorted((r.table_key, r.record_id, r.via_key, r.is_live) for r in rows) == [("c.s.b", 1, "c.s.a", False), ("c.s.e", 4, "c.s.b", True)]


@pytest.mark.parametrize("sf", ["sf0.001", "odd", "sf0.1"])
def test_copies_are_found_by_their_values(spark, sf):
    def identifier(value):
        digits = "".join(c for c in value or "" if c in "0123456789")
        return digits.zfill(11) if digits.strip("0") and len(digits) <= 11 else None

    stored = {identifier(r["cpf"]) for r in read(sf, "identifier_rows")}
    held, sources = defaultdict(set), set()
    for d in read(sf, "identifier_deliveries"):
        if d["consumer_table"] is not None:
            held[d["consumer_table"].lower()].add(identifier(d["cpf"]))
        if d["source_table"] is not None:
            sources.add(d["source_table"].lower())
    for s in sources:
        held[s] |= stored
    held = {t: values - {None} for t, values in held.items()}
    exact = {(a, b): len(held[a] & held[b]) / len(held[a]) for a in held for b in held if a != b and held[a]}
    joined = {e for source, target, _ in table_events(sf) for e in ((source, target), (target, source))}
    found = {(r.table_key, r.other_key): r for r in jobs.identifier_copies_by_value(spark, data_dir(sf)).collect()}
    assert {p for p, share in exact.items() if share >= 0.53} <= set(found) and not {p for p in found if exact[p] < 0.47}
    assert all(r.share == pytest.approx(exact[p], rel=0.05) and r.in_lineage == (p in joined) for p, r in found.items())


@pytest.mark.parametrize("sf", FOLDERS)
def test_events_are_judged_by_the_schema_of_their_time(spark, sf):
    terms = {t["term"].lower() for t in read(sf, "policy_terms") if t["rule_kind"] == "column_name" and t["pii_class"] == "cpf" and t["term"]}
    exports, schemas = defaultdict(set), defaultdict(set)
    for t in read(sf, "catalog_snapshots"):
        if t["table_catalog"] is not None:
            exports[t["table_catalog"].lower()].add(t["snapshot_date"])
        names = [c["column_name"] for c in t["columns"] or [] if c is not None and c["column_name"] is not None]
        schemas[key(t), t["snapshot_date"]] |= {n for n in names if n.lower()[:50] in terms}
    expected = {}
    for e in read(sf, "table_lineage"):
        if e["source_table_name"] is not None:
            before = [d for d in exports[(e["source_table_catalog"] or "").lower()] if d is not None and e["event_time"] is not None and d < e["event_time"].date()]
            at = (key(e, "source_table"), max(before, default=None))
            expected[e["record_id"]] = (*at, at[1] is not None and at in schemas, sorted(schemas[at]) if at[1] is not None and at in schemas else [])
    found = {r.record_id: tuple(r)[1:] for r in jobs.identifier_events_asof(spark, data_dir(sf)).collect()}
    assert found == expected


@pytest.mark.parametrize("sf", FOLDERS)
def test_columns_are_matched_one_to_one(spark, sf):
    columns = defaultdict(set)
    for c in read(sf, "catalog_columns"):
        if c["column_name"] is not None:
            columns[key(c)].add(c["column_name"].lower())

    def similarity(a, b):
        x, y = ({w for w in n.split("_") if w and not set(w) <= set("0123456789")} for n in (a, b))
        return 1.0 if a == b else len(x & y) / len(x | y) if x | y else 0.0

    expected = {}
    for source, consumer in {(s, t) for s, t, _ in table_events(sf) if s != t}:
        if max(len(columns[source]), len(columns[consumer])) > 200:
            continue  # too many pairs to compare one by one here
        pairs = sorted((a != b, -similarity(a, b), a, b) for a in columns[source] for b in columns[consumer] if similarity(a, b) >= 0.5)
        used = set()
        for _, s, a, b in pairs:
            if ("from", a) not in used and ("to", b) not in used:
                used |= {("from", a), ("to", b)}
                expected[source, consumer, a] = (b, pytest.approx(-s))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.column_lineage_inferred(spark, data_dir(sf)).collect()}
    assert {k: v for k, v in found.items() if max(len(columns[k[0]]), len(columns[k[1]])) <= 200} == expected


def test_live_audit_equals_the_audit_where_all_catalogs_open(spark, tmp_path):
    folder = data_dir("sf0.001")
    live = {(t["table_catalog"] or "").lower() for t in read("sf0.001", "catalog_tables")}
    audit, found = jobs.pii_consumer_audit(spark, folder).collect(), jobs.live_pii_audit(spark, folder).collect()
    of = [r for r in found if r.target_table.split(".")[0].lower() in live]
    assert of and not any(r.catalog_skipped for r in of) and all(r.catalog_skipped for r in found if r not in of)
    assert sorted(map(str, (tuple(r)[:-1] for r in of))) == sorted(str(tuple(r)) for r in audit if r.target_table.split(".")[0].lower() in live)


def test_live_health_lists_unread_catalogs_and_fails_without_any(spark):
    inputs = jobs.Inputs(spark, data_dir("sf0.001"))
    opened, absent = inputs.catalog_tables.where("lower(table_catalog) = 'gold'"), ["gone", "gold"]

    def readers(rows, view):
        return lambda names: {c: (lambda: rows) if c == "gold" else information_schema_readers(spark, [c], view)[c] for c in names}

    columns = inputs.catalog_columns.where("lower(table_catalog) = 'gold'")
    targets = spark.createDataFrame([(f"{c.upper()}.a.b", i) for i, c in enumerate(absent)], "target_table string, target_order long")
    report = live_audit.live_catalog_health(targets, inputs.policy_terms, readers(opened, "tables"), readers(columns, "columns"))
    expected = jobs.documentation_health(spark, data_dir("sf0.001")).where("lower(table_catalog) = 'gold'")
    assert report.where("documentation_status = 'unread'").collect()[0].table_catalog == "gone"
    assert sorted(map(str, report.where("documentation_status <> 'unread'").collect())) == sorted(map(str, expected.collect()))
    with pytest.raises(NoCatalogOpened):
        live_audit.live_catalog_health(targets.where("target_order = 0"), inputs.policy_terms, readers(opened, "tables"), readers(columns, "columns"))
