"""The audit target list.

Targets arrive as ``catalog.schema.table`` strings typed by a user, with a
position.  They are matched to table keys by lower-casing only; no trimming,
so a trailing space or a missing catalog part matches nothing, as typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.functions.keys import first_name_part, table_key
from govlens.operators import policy as P


def from_names(spark, names: list[str]) -> DataFrame:
    """A target DataFrame from an ordered list of names, positions from 0."""
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], "target_table string, target_order bigint")


def distinct_targets(targets: DataFrame) -> DataFrame:
    """One row per target string with its least position and its key."""
    return targets.groupBy("target_table").agg(F.min("target_order").alias("target_order")).withColumn(
        "target_key", F.lower("target_table")
    )


def load_audit_targets(targets: DataFrame, tables: DataFrame) -> DataFrame:
    """Every target row, positioned and keyed, with repeat, shape and existence flags."""
    first = targets.groupBy("target_table").agg(F.min("target_order").alias("first_order"))
    keys = tables.select(table_key("table_catalog", "table_schema", "table_name").alias("target_key")).distinct()
    keys = keys.withColumn("is_known", F.lit(True))
    t = targets.join(first, "target_table", "left").withColumn("target_key", F.lower("target_table"))
    t = t.join(keys, "target_key", "left")
    return t.select(
        "target_table", "target_order", "target_key", "first_order",
        (F.col("target_order") > F.col("first_order")).alias("is_repeat"),
        F.size(F.split(F.col("target_table"), r"\.", -1)).cast("int").alias("name_parts"),
        F.col("target_table").rlike(r"(?U)^\s|\s$").alias("has_outer_space"),
        F.coalesce(F.col("is_known"), F.lit(False)).alias("is_known"),
    )


def catalog_scope(targets: DataFrame, tables: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Catalogs an audit must scan: lower-cased first name part of each target, plus ``extra``."""
    t = targets.select("target_table").distinct().select(
        F.lower(first_name_part("target_table")).alias("catalog"), "target_table"
    )
    g = t.groupBy("catalog").agg(F.count(F.lit(1)).alias("targets"))
    if extra:
        spark = targets.sparkSession
        ex = spark.createDataFrame([(c.lower(),) for c in extra], "catalog string")
        g = g.join(ex, "catalog", "full").fillna(0, ["targets"])
    known = tables.select(F.lower("table_catalog").alias("catalog")).distinct().withColumn("is_known", F.lit(True))
    return g.join(known, "catalog", "left").select(
        "catalog", F.col("targets").cast("bigint"), F.coalesce(F.col("is_known"), F.lit(False)).alias("is_known")
    )


def export_flags(targets: DataFrame, policy: DataFrame) -> DataFrame:
    """Per distinct target string: whether its lower-cased name holds an export fragment."""
    t = targets.select("target_table").distinct()
    m = P.export_fragment_match(t, policy, "target_table", how="left")
    g = m.groupBy("target_table").agg(F.bool_or(F.col("fragment").isNotNull()).alias("is_exported"))
    return g.select("target_table", "is_exported", export_channel(F.col("is_exported")).alias("export_channel"))


def export_channel(is_exported):
    return F.when(is_exported, F.lit(P.EXPORT_CHANNEL)).otherwise(F.lit("-"))


def match_reason(source_columns, matched_comment):
    """``column_name`` with name evidence, else ``comment: '<text>'``, else ``-``."""
    return (
        F.when(source_columns.isNotNull(), F.lit("column_name"))
        .when(matched_comment.isNotNull(), F.concat(F.lit("comment: '"), matched_comment, F.lit("'")))
        .otherwise(F.lit("-"))
    )


def pii_found_flags(targets: DataFrame, source_profile: DataFrame) -> DataFrame:
    """Per distinct target string: whether its key has identifier evidence, and why."""
    t = targets.select("target_table").distinct().withColumn("table_key", F.lower("target_table"))
    j = t.join(source_profile, "table_key", "left")
    return j.select(
        "target_table",
        (F.col("source_columns").isNotNull() | F.col("matched_comment").isNotNull()).alias("pii_found"),
        match_reason(F.col("source_columns"), F.col("matched_comment")).alias("match_reason"),
    )
