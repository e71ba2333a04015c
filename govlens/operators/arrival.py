"""When audited data reached each table, following the lineage log forward in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.operators.discovery import live_keys
from govlens.operators.graph import target_roots
from govlens.operators.lineage import table_events
from govlens.sources.storage import cut


# Spans of time, each with about as many events, that are followed one after the other.
SPANS = 8


def _spans(events: DataFrame) -> list[tuple[int | None, int | None]]:
    """Bounds in microseconds that split the events into spans; the first is open below and the last above."""
    at = [i / SPANS for i in range(1, SPANS)]
    found = events.agg(F.percentile_approx(F.unix_micros("event_time"), at)).first()[0]
    bounds = [None, *sorted(set(found or [])), None]
    return list(zip(bounds, bounds[1:]))


def _within(after: int | None, before: int | None) -> F.Column:
    """Whether event_time lies in the span, its lower bound included."""
    found = F.col("event_time").isNotNull()
    if after is not None:
        found &= F.col("event_time") >= F.timestamp_micros(F.lit(after))
    if before is not None:
        found &= F.col("event_time") < F.timestamp_micros(F.lit(before))
    return found


def _arrivals(events: DataFrame) -> DataFrame:
    """(table_key, hop) for each table that ``events`` bring data to, over any number of hops.

    ``fed`` marks events whose source had its data before all of them.  The others
    are followed in rounds, each from the tables whose first arrival became earlier.
    """
    hop = F.struct("event_time", "record_id", "source_key")
    known = cut(events.where("fed").groupBy(F.col("consumer_key").alias("table_key")).agg(F.min(hop).alias("hop")))
    moved, inner = known, events.where("not fed")
    while not moved.isEmpty():
        since = moved.select(F.col("table_key").alias("source_key"), F.col("hop.event_time").alias("since"))
        passed = inner.join(since, "source_key").where("event_time > since")
        found = passed.groupBy(F.col("consumer_key").alias("table_key")).agg(F.min(hop).alias("hop")).withColumn("was", F.lit(None).cast("timestamp"))
        found = found.unionByName(known.select("table_key", "hop", F.col("hop.event_time").alias("was")))
        known = cut(found.groupBy("table_key").agg(F.min("hop").alias("hop"), F.min("was").alias("was")))
        moved = known.where("was is null or hop.event_time < was")
    return known.select("table_key", "hop")


def impact_timeline(targets: DataFrame, lineage: DataFrame, tables: DataFrame) -> DataFrame:
    """Per table fed by an audited one: the first event that brought such data, its time and its source, and whether the table exists.

    An event passes data on only if its source received some strictly earlier, so
    a path whose events run backwards leads nowhere.  Audited tables hold their
    data from the start.  The log is followed span by span: what a table received in
    an earlier span is settled, so later events into it are left out, and of
    the events out of it only the first to each consumer counts.
    """
    events = table_events(lineage, ("record_id", "event_time"))
    known = cut(target_roots(targets).where("root_key is not null").select(
        F.col("root_key").alias("table_key"), F.lit(None).cast("struct<event_time: timestamp, record_id: bigint, source_key: string>").alias("hop")
    ))
    for after, before in _spans(lineage):
        open_ends = events.where(_within(after, before)).join(known.select(F.col("table_key").alias("consumer_key")), "consumer_key", "left_anti")
        marked = open_ends.join(known.select(F.col("table_key").alias("source_key"), F.lit(True).alias("fed")), "source_key", "left").withColumn("fed", F.col("fed").isNotNull())
        first = marked.groupBy("source_key", "consumer_key", "fed", F.when(~F.col("fed"), F.col("event_time")).alias("time")).agg(F.min(F.struct("event_time", "record_id")).alias("first"))
        found = _arrivals(cut(first.select("source_key", "consumer_key", "fed", "first.*")))
        known = cut(known.unionByName(found))
    live = live_keys(tables).withColumn("__live", F.lit(True))
    return known.where("hop is not null").join(live, "table_key", "left").select(
        "table_key", F.col("hop.event_time").alias("arrived_at"), F.col("hop.record_id").alias("record_id"), F.col("hop.source_key").alias("via_key"),
        F.col("__live").isNotNull().alias("is_live"),
    )
