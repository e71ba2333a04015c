"""Shape of the catalog itself: column types, orphans and metadata defects.

These reports read the metadata exports alone.  Each groups on the table key
(or a finer key), so the work spreads over the whole estate; no report ever
gathers a table's columns into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.functions.keys import normalize_type, table_key, type_family

TABLE_WITHOUT_COLUMNS = "table_without_columns"
COLUMNS_WITHOUT_TABLE = "columns_without_table"

NONE = "-"


def _key():
    return table_key("table_catalog", "table_schema", "table_name")


def normalized_column_types(columns: DataFrame) -> DataFrame:
    """One row per (table key, column name) with its normalised type and type family.

    Two spellings of one table may list the same column; the least normalised
    type stands for both.
    """
    c = columns.select(_key().alias("table_key"), "column_name", normalize_type("data_type").alias("data_type"))
    g = c.groupBy("table_key", "column_name").agg(F.min("data_type").alias("data_type"))
    return g.select("table_key", "column_name", "data_type", type_family("data_type").alias("type_family"))


def column_type_census(columns: DataFrame) -> DataFrame:
    """Per (lower-cased catalog, normalised type): distinct columns and tables, and the family.

    The columns are made distinct first, so the second aggregation counts plain
    rows and one distinct key instead of two distinct sets.
    """
    c = columns.select(
        F.lower("table_catalog").alias("catalog"),
        normalize_type("data_type").alias("data_type"),
        _key().alias("table_key"),
        "column_name",
    ).distinct()
    g = c.groupBy("catalog", "data_type").agg(
        F.count(F.lit(1)).alias("columns"), F.count_distinct("table_key").alias("tables")
    )
    return g.select("catalog", "data_type", type_family("data_type").alias("type_family"), "columns", "tables")


def orphan_metadata(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Table keys present in only one of the two exports, with the least spelling and column count."""
    t = tables.select(_key().alias("table_key"), F.struct("table_catalog", "table_schema", "table_name").alias("n"))
    t = t.groupBy("table_key").agg(F.min("n").alias("t_name"))
    c = columns.select(
        _key().alias("table_key"), "column_name", F.struct("table_catalog", "table_schema", "table_name").alias("n")
    )
    c = c.groupBy("table_key").agg(F.min("n").alias("c_name"), F.count_distinct("column_name").alias("n_cols"))
    j = t.join(c, "table_key", "full").where(F.col("t_name").isNull() != F.col("c_name").isNull())
    only_table = F.col("c_name").isNull()
    name = F.when(only_table, F.col("t_name")).otherwise(F.col("c_name"))
    return j.select(
        "table_key",
        F.when(only_table, F.lit(TABLE_WITHOUT_COLUMNS)).otherwise(F.lit(COLUMNS_WITHOUT_TABLE)).alias("kind"),
        name["table_catalog"].alias("table_catalog"),
        name["table_schema"].alias("table_schema"),
        name["table_name"].alias("table_name"),
        F.coalesce(F.col("n_cols"), F.lit(0)).cast("bigint").alias("columns"),
    )


def _null_part(df: DataFrame) -> F.Column:
    return F.col("table_catalog").isNull() | F.col("table_schema").isNull() | F.col("table_name").isNull()


def split_null_name_parts(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)``: rows with all three name parts, and the rest."""
    bad = _null_part(df)
    return df.where(~bad), df.where(bad)


def _issues_of(df: DataFrame, input_name: str, item_col: str | None) -> DataFrame:
    key = _key().alias("table_key")
    item = F.col(item_col) if item_col else F.lit(NONE)
    cols = df.columns

    repeated = (
        df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        .select(F.lit("repeated_row").alias("issue"), key, item.alias("item"), F.col("n").alias("count"))
    )
    null_part = df.where(_null_part(df)).select(
        F.lit("null_name_part").alias("issue"), key, F.lit(NONE).alias("item"), F.lit(1).cast("bigint").alias("count")
    )
    collision = (
        df.select(key, "table_catalog", "table_schema", "table_name").distinct()
        .groupBy("table_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        .select(F.lit("key_collision").alias("issue"), "table_key", F.lit(NONE).alias("item"), F.col("n").alias("count"))
    )
    dotted = df.where(
        F.contains(F.col("table_catalog"), F.lit("."))
        | F.contains(F.col("table_schema"), F.lit("."))
        | F.contains(F.col("table_name"), F.lit("."))
    ).select(F.lit("dotted_name").alias("issue"), key, F.lit(NONE).alias("item"), F.lit(1).cast("bigint").alias("count"))
    out = repeated.unionByName(null_part).unionByName(collision).unionByName(dotted)
    if item_col:
        dup = (
            df.distinct()
            .select(key, F.lower(F.col(item_col)).alias("item"))
            .groupBy("table_key", "item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            .select(F.lit("duplicate_column").alias("issue"), "table_key", "item", F.col("n").alias("count"))
        )
        out = out.unionByName(dup)
    return out.withColumn("input", F.lit(input_name))


def metadata_quality_issues(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """One row per (input, issue, table key, item) with its count.

    Issues: exact repeated rows, null name parts, one key spelled by several
    triples, dotted name parts, and (columns only) one lower-cased column name
    held by several distinct rows of a table key.  Counts of one
    (input, issue, key, item) from several groups are added.
    """
    u = _issues_of(tables, "catalog_tables", None).unionByName(_issues_of(columns, "catalog_columns", "column_name"))
    return u.groupBy("input", "issue", "table_key", "item").agg(F.sum("count").cast("bigint").alias("count"))
