"""Matching against vocabularies of any size, the estate audit, table names of lake files, and written outputs."""

from __future__ import annotations

import glob

import pytest

from govlens.functions.matching import contains_join
from govlens.operators import targets
from govlens.plans import audit, jobs
from govlens.sources import storage
from govlens.sources.harvest import table_name_of

from conftest import data_dir


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_the_size_of_a_vocabulary_never_changes_the_matches(spark, how):
    texts = spark.createDataFrame([(1, "a.b cpf"), (2, "cpf cpf"), (2, "cpf cpf"), (3, None), (4, ""), (5, "xyz")], "id int, text string")
    terms = spark.createDataFrame([("cpf", 1), ("pf", 2), ("a.b", 3), ("a-b", 4), (None, 5)], "term string, weight int")
    small, large = (contains_join(texts, "text", terms, how=how, limit=n) for n in (100, 0))
    assert small.columns == large.columns
    assert sorted(map(repr, small.collect())) == sorted(map(repr, large.collect()))
    assert small.count() == {"inner": 7, "left": 10, "left_semi": 3}[how]


def test_estate_audit_covers_every_holder_and_its_consumers(spark):
    tables = spark.createDataFrame([("c", "s", t, "MANAGED") for t in ("people", "copy", "plain")], "table_catalog string, table_schema string, table_name string, table_type string")
    columns = spark.createDataFrame(
        [("c", "s", "people", "CPF", 0, "STRING", None), ("c", "s", "copy", "cpf", 0, "LONG", None), ("c", "s", "plain", "total", 0, "LONG", None)],
        "table_catalog string, table_schema string, table_name string, column_name string, ordinal_position int, data_type string, comment string",
    )
    events = spark.createDataFrame(
        [("c", "s", "people", "c", "s", "copy")] * 50 + [("c", "s", "people", "c", "s", "gone"), ("c", "s", "plain", "c", "s", "copy")],
        "source_table_catalog string, source_table_schema string, source_table_name string, target_table_catalog string, target_table_schema string, target_table_name string",
    )
    policy = spark.createDataFrame([(1, "column_name", "cpf", "cpf"), (2, "comment", "cpf", "cpf")], "term_id long, rule_kind string, pii_class string, term string")
    rows = audit.order_audit(audit.estate_audit_rows(tables, columns, events, policy)).collect()
    assert [(r.target_table, r.consumer_table, r.consumer_table_type) for r in rows][1:] == [("c.s.people", "c.s.copy", "MANAGED"), ("c.s.people", "c.s.gone", rows[2].consumer_table_type)]
    assert rows[0].target_table == "c.s.copy" and rows[1].pii_found and rows[0].consumer_table == "-"


def test_files_of_partitions_belong_to_one_table():
    assert table_name_of("/lake/events/day=2026-01-01/hour=3/part-0.parquet") == "events"
    assert table_name_of("/lake/events.parquet/part-0.snappy.parquet") == "events"
    assert table_name_of("/lake/a.b.parquet") == "a.b"


def test_outer_white_space_of_any_kind_is_marked(spark):
    typed = spark.createDataFrame([("a.b.c", 1), ("a.b.c\t", 2), (" a.b.c", 3), ("a.b c.d", 4)], "target_table string, target_order long")
    none = spark.createDataFrame([], "table_catalog string, table_schema string, table_name string")
    found = {r.target_order: r.has_outer_space for r in targets.load_audit_targets(typed, none).collect()}
    assert found == {1: False, 2: True, 3: True, 4: False}


@pytest.mark.parametrize("job,table", [
    ("documentation_health", "documentation_health"), ("pii_consumer_audit", "pii_consumer_audit"), ("load_audit_targets", "audit_targets"),
    ("load_catalog_snapshot", "catalog_snapshot"), ("metadata_quality_issues", "catalog_columns_quarantine"), ("identifier_value_profile", "identifiers_for_review"),
])
def test_reports_and_rows_set_aside_are_written(spark, job, table):
    def folders():
        return set(glob.glob(f"{storage.checkpoint_root(spark).removeprefix('file:')}/{table}-*"))

    before = folders()
    result = getattr(jobs, job)(spark, data_dir("odd"))
    (new,) = folders() - before
    aside = "quarantine" in table or "review" in table
    assert aside or spark.read.parquet(new).count() == result.count()
