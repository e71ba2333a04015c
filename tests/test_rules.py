"""Hand-written cases for the classification rules, orderings and input checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from govlens.operators import health, integrity
from govlens.plans import jobs
from govlens.sources.schemas import MissingColumnsError, conform

from conftest import data_dir

# (has consumer, consumer live, consumer types, source types, expected status); the first rule wins.
LEADING_ZERO_CASES = [
    (False, False, None, None, "-"),
    (True, False, "STRING", "STRING", "consumer_dropped"),
    (True, True, "-", "-", "unchanged"),
    (True, True, "BIGINT", "BIGINT", "unchanged"),
    (True, True, "STRING, STRING", "BIGINT", "kept, kept"),
    (True, True, "STRING, BIGINT", "STRING", "kept, lost"),
    (True, True, "BIGINT, STRING", "STRING", "lost, kept"),
    (True, True, "STRING", "BIGINT", "kept"),
    (True, True, "BIGINT", "STRING", "lost"),
    (True, True, "BIGINT, BIGINT", "STRING", "lost"),
    (True, True, "INTERVAL", "STRING", "lost"),
    (True, True, "DECIMAL, STRING, STRING", "STRING", "lost"),
    (True, True, "VARCHAR", "STRING", "kept"),
    (True, True, "varchar", "STRING", "kept"),
    (True, True, "BINARY", "STRING", "review"),
]


def test_leading_zero_rules(spark):
    df = spark.createDataFrame(LEADING_ZERO_CASES, "has boolean, live boolean, ct string, st string, want string")
    got = df.select(
        integrity.leading_zero_status(F.col("has"), F.col("live"), F.col("ct"), F.col("st")).alias("got"), "want"
    ).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_documentation_status_rules(spark):
    df = spark.createDataFrame(
        [(False, False, "critical"), (True, False, "column_pending"), (False, True, "table_pending"), (True, True, "documented")],
        "t boolean, c boolean, want string",
    )
    got = df.select(health.documentation_status(F.col("t"), F.col("c")).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_identifier_formats(spark):
    # Made-up identifier texts, one per format class.
    cases = [
        (None, "null"), ("11111111111", "all_same"), (" 000.000.000-00 ", "all_same"), ("01234567890", "digits"),
        ("012.345.678-90", "formatted"), (" 01234567890", "padded"), ("N/A", "other"), ("", "other"),
        ("0123456789", "other"),
    ]
    df = spark.createDataFrame(cases, "cpf string, want string")
    got = df.select(integrity.identifier_format(F.col("cpf")).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_audit_rows_follow_target_order(spark):
    rows = jobs.pii_consumer_audit(spark, data_dir("sf0.01")).collect()
    targets = spark.read.parquet(data_dir("sf0.01") + "/audit_targets.parquet")
    first = {r.target_table: r.o for r in targets.groupBy("target_table").agg(F.min("target_order").alias("o")).collect()}
    keys = [(first[r.target_table], r.consumer_table) for r in rows]
    assert keys == sorted(keys)
    assert len({(r.target_table, r.consumer_table) for r in rows}) == len(rows)
    assert set(first) == {r.target_table for r in rows}


def test_health_report_is_ordered(spark):
    rows = jobs.documentation_health(spark, data_dir("sf0.001")).collect()
    keys = [(r.table_catalog, r.table_schema, r.table_name, r.column_name) for r in rows]
    assert keys == sorted(keys)


def test_strict_health_never_documents_more(spark):
    folder = data_dir("odd")
    plain = jobs.documentation_health(spark, folder).where("documentation_status = 'documented'")
    strict = jobs.documentation_health_strict(spark, folder).where("documentation_status = 'documented'")
    cols = ["table_catalog", "table_schema", "table_name", "column_name"]
    assert strict.select(cols).exceptAll(plain.select(cols)).count() == 0


def test_missing_required_column_is_rejected(spark):
    df = spark.createDataFrame([("a", "b")], "table_catalog string, table_schema string")
    with pytest.raises(MissingColumnsError):
        conform(df, "catalog_tables")


def test_score_children_add_up(spark):
    s = jobs.documentation_score(spark, data_dir("sf0.001"))
    top = s.where("level = 'all'").first()
    cats = s.where("level = 'catalog'").agg(F.sum("columns").alias("c"), F.sum("documented").alias("d")).first()
    assert (top.columns, top.documented) == (cats.c, cats.d)
    bad = s.where("critical + column_pending + table_pending + documented <> columns").count()
    assert bad == 0
