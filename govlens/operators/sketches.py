"""Cheap summaries of the whole lineage log.

Consumer counts sum up events to distinct edges map-side, so a source read in
a tenth of all events costs a row per consumer and task, not a shuffle of its
events.  The most-read list counts distinct events per
source with a two-level aggregate, then keeps the top ``k`` with Spark's
distributed take-ordered, so only ``k`` rows per task ever meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from govlens.operators.lineage import edge_pairs, source_key

def approx_consumer_fanout(lineage: DataFrame) -> DataFrame:
    """Per source key with an edge: number of distinct consumers other than itself, as an estimate without error.

    Most sources have a handful of consumers, where a sketch is larger than the
    set it stands for and can miss by one.  Distinct edges are few beside events
    and are summed up in the tasks that read the log, so they are simply counted.
    """
    other = F.count_if(F.col("consumer_key") != F.col("source_key"))
    return edge_pairs(lineage).groupBy("source_key").agg(other.cast("double").alias("consumers_estimate"))


def approx_top_read_tables(lineage: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` source keys with the most distinct read events, ranked; ties to the smaller key."""
    reads = (
        lineage.where(F.col("source_table_name").isNotNull())
        .select(source_key().alias("source_key"), "record_id")
        .distinct()
        .groupBy("source_key")
        .agg(F.count(F.lit(1)).cast("double").alias("reads_estimate"))
    )
    top = reads.orderBy(F.col("reads_estimate").desc(), F.col("source_key")).limit(k)
    w = Window.orderBy(F.col("reads_estimate").desc(), F.col("source_key"))
    return top.select("source_key", "reads_estimate", F.row_number().over(w).cast("int").alias("rank"))
