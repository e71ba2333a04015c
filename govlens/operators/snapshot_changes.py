"""What changed between two exports of the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from govlens.functions.keys import exact_type_family, normalize_type
from govlens.operators import policy as P

TABLE = ("table_catalog", "table_schema", "table_name")


def column_changes(snapshots: DataFrame, policy: DataFrame) -> DataFrame:
    """One row per column that was added, removed or retyped since the catalog's export before.

    Only tables that both exports list are compared.  ``loses_zeros`` marks
    identifier columns that turned from text into a number.  Every table meets
    its own earlier state in one shuffle on its name; comparing the columns
    needs no further one.
    """
    dates = snapshots.select("table_catalog", "snapshot_date").distinct().withColumn(
        "__expected", F.lag("snapshot_date").over(Window.partitionBy("table_catalog").orderBy("snapshot_date"))
    )
    history = Window.partitionBy(*TABLE).orderBy("snapshot_date")
    states = snapshots.select(*TABLE, "snapshot_date", "columns").dropDuplicates([*TABLE, "snapshot_date"]).select(
        *TABLE, "snapshot_date", "columns", F.lag("columns").over(history).alias("__old"), F.lag("snapshot_date").over(history).alias("__since")
    )
    both = states.join(dates, ["table_catalog", "snapshot_date"]).where(F.col("__since") == F.col("__expected"))

    def listed(columns: str, is_new: bool):
        entries = F.transform(columns, lambda c: F.struct(c["column_name"].alias("column_name"), c["data_type"].alias("data_type"), F.lit(is_new).alias("is_new")))
        return F.coalesce(entries, F.array().cast("array<struct<column_name:string,data_type:string,is_new:boolean>>"))

    entries = both.select("snapshot_date", *TABLE, F.explode(F.concat(listed("__old", False), listed("columns", True))).alias("c"))
    kind = normalize_type("c.data_type")
    compared = entries.where("c.column_name is not null").groupBy("snapshot_date", *TABLE, F.col("c.column_name").alias("column_name")).agg(
        F.min(F.when(~F.col("c.is_new"), kind)).alias("old_type"), F.min(F.when(F.col("c.is_new"), kind)).alias("new_type"),
        F.bool_or(~F.col("c.is_new")).alias("was"), F.bool_or("c.is_new").alias("stays"),
    )
    changed = compared.where(~F.col("was") | ~F.col("stays") | ~F.col("old_type").eqNullSafe(F.col("new_type")))
    names = P.terms(policy, P.COLUMN_NAME, P.AUDIT_CLASS).select(F.col("term").alias("__term")).distinct()
    to_number = (exact_type_family("old_type") == "text") & (exact_type_family("new_type") == "numeric")
    return changed.join(names, F.lower("column_name") == F.col("__term"), "left").select(
        "snapshot_date", *TABLE, "column_name",
        F.when(~F.col("was"), "added").when(~F.col("stays"), "removed").otherwise("retyped").alias("change"),
        "old_type", "new_type", (F.col("__term").isNotNull() & to_number).alias("loses_zeros"),
    )
