"""Metadata sources: footer harvesting and the union of per-catalog reads."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from govlens.sources.catalogs import NoCatalogOpened, information_schema_readers, union_catalogs
from govlens.sources.harvest import harvest_lake_catalog

from conftest import data_dir

SPARK_NAMES = {T.IntegerType: "INT"}


def _catalog_name(dt: T.DataType) -> str:
    return SPARK_NAMES.get(type(dt), dt.typeName().upper().split("(")[0])


def test_harvest_round_trips_spark_schemas(spark):
    folder = data_dir("sf0.001")
    names = ["orders", "lineitem", "events", "embeddings", "customer"]
    paths = [os.path.join(folder, f"{n}.parquet") for n in names]
    got = {
        (r.table_name, r.column_name): (r.ordinal_position, r.data_type, r.comment)
        for r in harvest_lake_catalog(spark, paths, schema="testdata").collect()
    }
    want = {}
    for n, p in zip(names, paths):
        for i, f in enumerate(spark.read.parquet(p).schema.fields):
            want[(n, f.name)] = (i, _catalog_name(f.dataType), None)
    assert got == want


def test_harvest_reads_spark_comments_and_folders(spark, tmp_path):
    # A made-up table written by Spark as a folder of part files, with a column comment and a nested field.
    schema = T.StructType([
        T.StructField("id", T.LongType(), metadata={"comment": "row id"}),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("info", T.StructType([T.StructField("a", T.IntegerType())])),
        T.StructField("ts", T.TimestampType()),
    ])
    df = spark.createDataFrame([(1, ["x"], (2,), None), (2, [], (3,), None)], schema).repartition(2)
    df.write.parquet(str(tmp_path / "people.parquet"))
    rows = harvest_lake_catalog(spark, str(tmp_path), catalog="c", schema="s").orderBy("ordinal_position").collect()
    assert [(r.table_name, r.column_name, r.data_type, r.comment) for r in rows] == [
        ("people", "id", "LONG", "row id"), ("people", "tags", "ARRAY", None),
        ("people", "info", "STRUCT", None), ("people", "ts", "TIMESTAMP", None),
    ]


def test_union_skips_catalogs_that_do_not_open(spark):
    a = spark.createDataFrame([("a", 1)], "x string, y int")
    b = spark.createDataFrame([("b",)], "x string")
    readers = {"A": lambda: a, "b": lambda: b, "a": lambda: a}
    readers.update(information_schema_readers(spark, ["gone"], "columns"))
    union, skipped = union_catalogs(readers)
    assert skipped == ["gone"]
    assert sorted((r.x, r.y, r.source_catalog) for r in union.collect()) == [("a", 1, "a"), ("b", None, "b")]


def test_union_raises_when_nothing_opens(spark):
    with pytest.raises(NoCatalogOpened):
        union_catalogs(information_schema_readers(spark, ["gone", "lost"], "tables"))
