"""The lineage log as a graph of table-to-table edges.

An event contributes an edge only when both of its ends name a table; path
reads and writes, and events naming neither, give none.  Edges are keyed by
the lower-cased qualified names of their ends, so redelivered events and
spellings that differ in case collapse.  The log is skewed (one source may
feed a tenth of all events), so every aggregation groups on the *pair* of
keys, or pre-aggregates to edges before grouping on the source alone: a hot
source never lands all of its events in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.functions.keys import qualified_name, table_key
from govlens.operators.discovery import live_keys


def source_key():
    return table_key("source_table_catalog", "source_table_schema", "source_table_name")


def target_key():
    return table_key("target_table_catalog", "target_table_schema", "target_table_name")


def table_events(lineage: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Events with a table at both ends, as (source_key, consumer_key, consumer_table, ...)."""
    ev = lineage.where(F.col("source_table_name").isNotNull() & F.col("target_table_name").isNotNull())
    return ev.select(
        source_key().alias("source_key"),
        target_key().alias("consumer_key"),
        qualified_name("target_table_catalog", "target_table_schema", "target_table_name").alias("consumer_table"),
        *extra,
    )


def distinct_edges(lineage: DataFrame) -> DataFrame:
    """One row per (source_key, consumer_key) with activity counts and first and last sighting.

    ``events`` counts distinct record ids, so redelivered copies count once.
    The distinct count is planned by Spark as a two-level aggregate keyed on
    (edge, record_id) first, which spreads a hot edge over many tasks.
    """
    ev = table_events(lineage, ("record_id", "event_time"))
    return ev.groupBy("source_key", "consumer_key").agg(
        F.min("consumer_table").alias("consumer_table"),
        F.count_distinct("record_id").alias("events"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def edge_pairs(lineage: DataFrame) -> DataFrame:
    """Distinct (source_key, consumer_key) pairs with the least consumer spelling."""
    return table_events(lineage).groupBy("source_key", "consumer_key").agg(
        F.min("consumer_table").alias("consumer_table")
    )


def live_types(tables: DataFrame) -> DataFrame:
    """Per existing table key, its least ``table_type``."""
    return tables.select(
        table_key("table_catalog", "table_schema", "table_name").alias("table_key"), "table_type"
    ).groupBy("table_key").agg(F.min("table_type").alias("table_type"))


def consumer_liveness(edges: DataFrame, tables: DataFrame) -> DataFrame:
    """Edges with ``is_live`` and the consumer's least ``table_type`` (null when dropped)."""
    lt = live_types(tables).select(
        F.col("table_key").alias("consumer_key"),
        F.col("table_type").alias("consumer_table_type"),
        F.lit(True).alias("__live"),
    )
    j = edges.join(lt, "consumer_key", "left")
    return j.withColumn("is_live", F.coalesce(F.col("__live"), F.lit(False))).drop("__live")


def live_lineage(edges: DataFrame, tables: DataFrame) -> DataFrame:
    """Edges whose consumer exists, with its least ``table_type``."""
    lt = live_types(tables).select(F.col("table_key").alias("consumer_key"), F.col("table_type").alias("consumer_table_type"))
    return edges.join(lt, "consumer_key", "inner")


def stale_lineage(edges: DataFrame, tables: DataFrame) -> DataFrame:
    """Edges whose consumer is absent from the catalog."""
    lk = live_keys(tables).select(F.col("table_key").alias("consumer_key"))
    return edges.join(lk, "consumer_key", "left_anti")


def lineage_fanout(lineage: DataFrame, tables: DataFrame) -> DataFrame:
    """Per source key: distinct consumers (self excluded), live and dropped ones, self-loop, events.

    Events are counted as distinct record ids over all edges of the source.
    The per-source distinct count is pre-reduced on (source, record_id), so a
    hot source's events are spread before they meet.
    """
    ev = table_events(lineage, ("record_id",))
    per_source_events = ev.select("source_key", "record_id").distinct().groupBy("source_key").agg(
        F.count(F.lit(1)).alias("events")
    )
    edges = ev.select("source_key", "consumer_key").distinct()
    lk = live_keys(tables).select(F.col("table_key").alias("consumer_key"), F.lit(True).alias("__live"))
    e = edges.join(lk, "consumer_key", "left")
    other = F.col("consumer_key") != F.col("source_key")
    g = e.groupBy("source_key").agg(
        F.count_if(other).alias("consumers"),
        F.count_if(other & F.col("__live").isNotNull()).alias("live_consumers"),
        F.count_if(other & F.col("__live").isNull()).alias("dropped_consumers"),
        F.bool_or(~other).alias("self_loop"),
    )
    return g.join(per_source_events, "source_key", "inner").select(
        "source_key", "consumers", "live_consumers", "dropped_consumers", "self_loop", "events"
    )


def catalog_flow_matrix(edges: DataFrame, holders: DataFrame) -> DataFrame:
    """Edges per (source catalog, consumer catalog), and those whose source holds an identifier.

    ``edges`` must carry the raw catalog parts ``source_catalog`` and
    ``consumer_catalog`` (lower-cased); see ``edges_with_catalogs``.
    """
    h = holders.select(F.col("table_key").alias("source_key"), F.lit(True).alias("__holder"))
    e = edges.join(h, "source_key", "left")
    return e.groupBy("source_catalog", "consumer_catalog").agg(
        F.count(F.lit(1)).alias("edges"),
        F.count_if(F.col("__holder").isNotNull()).alias("pii_edges"),
        F.count_distinct("consumer_key").alias("consumers"),
    )


def edges_with_catalogs(lineage: DataFrame) -> DataFrame:
    """Distinct edges with the lower-cased catalog part of each end.

    Two spellings of one key share their lower-cased catalog, so the catalog is
    a function of the key and the grouping stays one row per edge.
    """
    ev = lineage.where(F.col("source_table_name").isNotNull() & F.col("target_table_name").isNotNull())
    return ev.select(
        source_key().alias("source_key"), target_key().alias("consumer_key"),
        F.lower("source_table_catalog").alias("source_catalog"), F.lower("target_table_catalog").alias("consumer_catalog"),
    ).distinct()


def unused_tables(tables: DataFrame, lineage: DataFrame, policy: DataFrame) -> DataFrame:
    """Business table keys never named at either end of a logged event."""
    from govlens.operators.policy import exclude_schemas

    t = exclude_schemas(
        tables.select("table_catalog", "table_schema", "table_name", "table_type", "table_owner", "last_altered", "comment"),
        policy,
    ).withColumn("table_key", table_key("table_catalog", "table_schema", "table_name"))
    used_src = lineage.where(F.col("source_table_name").isNotNull()).select(source_key().alias("table_key"))
    used_tgt = lineage.where(F.col("target_table_name").isNotNull()).select(target_key().alias("table_key"))
    used = used_src.unionByName(used_tgt).distinct()
    unused = t.join(used, "table_key", "left_anti")
    return unused.groupBy("table_key").agg(
        F.min("table_type").alias("table_type"),
        F.min("table_owner").alias("table_owner"),
        F.max("last_altered").alias("last_altered"),
        F.bool_or(F.col("comment").isNotNull()).alias("has_comment"),
    )


def reads_of_dropped_tables(lineage: DataFrame, tables: DataFrame) -> DataFrame:
    """Per (dropped source key, entity_type, entity_id): events, readers and last sighting."""
    ev = lineage.where(F.col("source_table_name").isNotNull()).select(
        source_key().alias("source_key"), "entity_type", "entity_id", "record_id", "created_by", "event_time"
    )
    lk = live_keys(tables).select(F.col("table_key").alias("source_key"))
    dropped = ev.join(lk, "source_key", "left_anti")
    return dropped.groupBy("source_key", "entity_type", "entity_id").agg(
        F.count_distinct("record_id").alias("events"),
        F.count_distinct("created_by").alias("readers"),
        F.max("event_time").alias("last_seen"),
    )


def pii_path_exports(lineage: DataFrame, holders: DataFrame) -> DataFrame:
    """Per (identifier-holding source key, target path): events, writers, last sighting."""
    ev = lineage.where(F.col("source_table_name").isNotNull() & F.col("target_path").isNotNull()).select(
        source_key().alias("source_key"), "target_path", "record_id", "created_by", "event_time"
    )
    h = holders.select(F.col("table_key").alias("source_key"))
    ev = ev.join(h, "source_key", "left_semi")
    return ev.groupBy("source_key", "target_path").agg(
        F.count_distinct("record_id").alias("events"),
        F.count_distinct("created_by").alias("writers"),
        F.max("event_time").alias("last_seen"),
    )


def target_consumers(targets: DataFrame, lineage: DataFrame) -> DataFrame:
    """Each distinct target string fanned out to its direct consumers; one null row when none.

    Events are summed up to edges before they meet the targets, so a source with
    a large share of all events brings only its distinct consumers to the join.
    """
    from govlens.operators.targets import distinct_targets

    t = distinct_targets(targets)
    edges = edge_pairs(lineage)
    j = t.join(edges, t["target_key"] == edges["source_key"], "left")
    return j.select("target_table", "target_order", "consumer_key", "consumer_table")


def pii_flow_owners(lineage: DataFrame, holders: DataFrame) -> DataFrame:
    """Per job or notebook and user: identifier-holding tables read, places written to, events and the last one.

    ``holders`` has the table_key of each identifier-holding table.  Nulls form
    their own group; redelivered events count once.  Tables, places and events are
    reduced to distinct values before a group's values meet, so a job with a large
    share of the log brings each place to its list once.
    """
    who = ["entity_type", "entity_id", "created_by"]
    reads = lineage.where(F.col("source_table_name").isNotNull()).select(
        *who, "record_id", "event_time", source_key().alias("source_key"),
        F.coalesce("target_path", F.when(F.col("target_table_name").isNotNull(), target_key())).alias("destination"),
    ).join(holders.select(F.col("table_key").alias("source_key")), "source_key", "left_semi")
    values = F.create_map(F.lit("table"), "source_key", F.lit("place"), "destination", F.lit("event"), F.col("record_id").cast("string"))
    distinct = reads.select(*who, "event_time", F.explode(values).alias("kind", "value")).groupBy(*who, "kind", "value").agg(F.max("event_time").alias("last_seen"))
    of = {kind: F.when(F.col("kind") == kind, F.col("value")) for kind in ("table", "place", "event")}
    return distinct.groupBy(*who).agg(
        F.count(of["table"]).alias("holder_tables"), F.array_sort(F.collect_list(of["place"])).alias("destinations"),
        F.count(of["event"]).alias("events"), F.max("last_seen").alias("last_seen"),
    )
