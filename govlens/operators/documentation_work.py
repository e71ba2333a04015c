"""Which missing descriptions to write first, and which can be taken over from feeding tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.functions.keys import has_text, table_key
from govlens.operators.graph import edge_set
from govlens.operators.health import COLUMN_PENDING, CRITICAL, DOCUMENTED, TABLE_PENDING
from govlens.operators.lineage import source_key
from govlens.operators.ranking import ranked

TABLE = ("table_catalog", "table_schema", "table_name")


def comment_suggestions(health: DataFrame, columns: DataFrame, lineage: DataFrame) -> DataFrame:
    """For each column without a comment: the comment that most feeding tables give a column of that name.

    Feeding tables are direct sources in the lineage log.  The search starts
    from the undocumented columns, and both joins use a column's name beside
    its table, so a source with many consumers is spread over its columns.
    Names and comments repeat, so their files are far smaller than the rows they
    hold; the join with the comments is told to sort, as Spark would broadcast them.
    """
    open_columns = health.where(F.col("documentation_status").isin(CRITICAL, COLUMN_PENDING)).select(
        *TABLE, "column_name", table_key(*TABLE).alias("consumer_key"), F.lower("column_name").alias("name")
    ).distinct()
    texts = columns.where(has_text("comment")).select(table_key(*TABLE).alias("source_key"), F.lower("column_name").alias("name"), "comment").distinct()
    feeds = edge_set(lineage).where("source_key != consumer_key")
    found = open_columns.select("consumer_key", "name").distinct().join(feeds, "consumer_key").join(texts.hint("merge"), ["source_key", "name"])
    counted = found.groupBy("consumer_key", "name", "comment").agg(F.count("*").alias("tables"))
    best = counted.groupBy("consumer_key", "name").agg(
        F.min(F.struct((-F.col("tables")).alias("back"), "comment")).alias("best"), (F.count("*") - 1).alias("other_texts")
    )
    return open_columns.join(best, ["consumer_key", "name"]).select(
        *TABLE, "column_name", F.col("best.comment").alias("suggested_comment"), (-F.col("best.back")).alias("feeding_tables"), "other_texts"
    )


def documentation_priorities(health_with_owner: DataFrame, lineage: DataFrame) -> DataFrame:
    """Tables with missing comments, ranked by how many users read them, then by the comments still to write."""
    status = F.col("documentation_status")
    work = health_with_owner.where(status != DOCUMENTED).groupBy(*TABLE).agg(
        F.min("table_owner").alias("table_owner"),
        (F.count_if(status.isin(CRITICAL, COLUMN_PENDING)) + F.max(status.isin(CRITICAL, TABLE_PENDING).cast("int"))).alias("comments_to_write"),
    )
    reads = lineage.where("source_table_name is not null").groupBy(source_key().alias("table_key")).agg(
        F.count_distinct("created_by").alias("readers"), F.count_distinct("record_id").alias("reads")
    )
    counted = work.withColumn("table_key", table_key(*TABLE)).join(reads, "table_key", "left").select(
        *TABLE, "table_owner", "comments_to_write", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("readers", "reads")]
    )
    return ranked(counted, F.desc("readers"), F.desc("comments_to_write"), *TABLE)
