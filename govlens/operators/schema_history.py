"""The catalog as it was: which schema a table had when an event read it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from govlens.functions.keys import table_key
from govlens.operators import policy as P
from govlens.operators.discovery import SOURCE_NAME_PREFIX
from govlens.operators.lineage import source_key


def snapshot_periods(snapshots: DataFrame) -> DataFrame:
    """(catalog, schema_date, until): each export of a catalog and the date of its next one, null for the last.

    An export shows the end of its day, so it holds for the days after
    ``schema_date`` up to and including ``until``.
    """
    dates = snapshots.where("table_catalog is not null").select(F.lower("table_catalog").alias("catalog"), F.col("snapshot_date").alias("schema_date")).distinct()
    return dates.withColumn("until", F.lead("schema_date").over(Window.partitionBy("catalog").orderBy("schema_date")))


def identifier_columns_by_date(snapshots: DataFrame, policy: DataFrame, pii_class: str = P.AUDIT_CLASS) -> DataFrame:
    """(source_key, schema_date, identifier_columns) for each table and export that lists it; names as spelled, in order."""
    key = table_key("table_catalog", "table_schema", "table_name").alias("source_key")
    listed = snapshots.select(key, F.col("snapshot_date").alias("schema_date"), F.explode_outer("columns.column_name").alias("column_name"))
    terms = P.terms(policy, P.COLUMN_NAME, pii_class).select("term")
    hits = listed.join(terms, F.substring(F.lower("column_name"), 1, SOURCE_NAME_PREFIX) == F.col("term"), "left")
    return hits.groupBy("source_key", "schema_date").agg(F.array_sort(F.collect_set(F.when(F.col("term").isNotNull(), F.col("column_name")))).alias("identifier_columns"))


def identifier_events_asof(lineage: DataFrame, snapshots: DataFrame, policy: DataFrame) -> DataFrame:
    """Per event that read a table: the identifier columns that the table had by the last export before the event.

    An export in which the whole catalog is missing is passed over; ``schema_date``
    is null before the first one.  Events count once however often they were delivered.
    """
    events = lineage.where("source_table_name is not null").select(
        "record_id", source_key().alias("source_key"), F.lower("source_table_catalog").alias("catalog"), F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86_400).cast("int")).alias("day")
    ).dropDuplicates(["record_id"])
    periods = snapshot_periods(snapshots).withColumnRenamed("catalog", "__catalog")
    valid = (F.col("catalog") == F.col("__catalog")) & (F.col("day") > F.col("schema_date")) & (F.col("until").isNull() | (F.col("day") <= F.col("until")))
    dated = events.join(periods, valid, "left").select("record_id", "source_key", "schema_date")
    schemas = identifier_columns_by_date(snapshots, policy)
    return dated.join(schemas, ["source_key", "schema_date"], "left").select(
        "record_id", "source_key", "schema_date", F.col("identifier_columns").isNotNull().alias("was_listed"),
        F.coalesce("identifier_columns", F.array().cast("array<string>")).alias("identifier_columns"),
    )
