"""Which tables matter most in the lineage graph: how much depends on them, and what all exports must pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.functions.keys import table_key
from govlens.operators import policy as P
from govlens.operators.discovery import live_keys
from govlens.operators.graph import edge_set, numbered, reach
from govlens.operators.lineage import distinct_edges
from govlens.sources.storage import cut

FOLLOWED = 0.85
# Change in the last step, relative to each value, at which the rest of the sum stays well below 0.1 %.
SETTLED = 5e-5
STEPS = 6


def table_importance(lineage: DataFrame, tables: DataFrame) -> DataFrame:
    """Per table in the log: its importance, which flows from consumers to the tables that feed them, and whether it exists.

    This is PageRank over the reversed edges, weighted by events.  What tables
    without a source hold is spread evenly, as is the starting share, so both are
    one constant: the sum is taken with 1 in its place and scaled to 1 at the end.
    """
    edges = distinct_edges(lineage).where("source_key <> consumer_key").select("source_key", "consumer_key", "events")
    into = edges.groupBy("consumer_key").agg(F.sum("events").alias("all"))
    flows = cut(edges.join(into, "consumer_key").select("source_key", "consumer_key", (FOLLOWED * F.col("events") / F.col("all")).alias("part")))
    keys = cut(flows.select(F.col("source_key").alias("table_key")).union(flows.select("consumer_key")).distinct().withColumn("value", F.lit(1.0)))
    value = keys
    while True:
        for _ in range(STEPS):
            before = value
            gained = flows.join(before.withColumnRenamed("table_key", "consumer_key"), "consumer_key").groupBy(F.col("source_key").alias("table_key")).agg(F.sum(F.col("part") * F.col("value")).alias("gained"))
            value = keys.select("table_key").join(gained, "table_key", "left").select("table_key", (1 + F.coalesce("gained", F.lit(0.0))).alias("value"))
        moved = value.join(before.withColumnRenamed("value", "before"), "table_key")
        value = cut(moved.select("table_key", "value", (F.abs(F.col("value") - F.col("before")) > SETTLED * F.col("value")).alias("moving")))
        still = value.agg(F.coalesce(F.bool_or("moving"), F.lit(False)), F.sum("value")).first()
        value = value.select("table_key", "value")
        if not still[0]:
            break
    live = live_keys(tables).withColumn("__live", F.lit(True))
    return value.join(live, "table_key", "left").select("table_key", (F.col("value") / F.lit(still[1] or 1.0)).alias("importance"), F.col("__live").isNotNull().alias("is_live"))


def required_passages(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, via): for each node reachable from a start, the nodes that lie on every path from every start to it, itself included.

    ``starts`` has one column, ``edges`` are (src, dst).  A node's passages are those
    that all its predecessors reached so far have in common; the sets only shrink
    once a node is reached, so the rounds end.
    """
    starts = cut(starts.toDF("node").distinct())
    edges = cut(edges.toDF("src", "dst").where("src <> dst").distinct().join(starts.toDF("dst"), "dst", "left_anti").select("src", "dst"))
    own = starts.select("node", F.col("node").alias("via"))
    known = cut(own)
    while True:
        step = edges.join(known.withColumnRenamed("node", "src"), "src")
        shared = step.groupBy("dst", "via").agg(F.count("*").alias("n"))
        reached = step.where("src = via").groupBy("dst").agg(F.count("*").alias("all"))
        common = shared.join(reached, "dst").where(F.col("n") == F.col("all")).select(F.col("dst").alias("node"), "via")
        new = cut(common.unionByName(reached.select(F.col("dst").alias("node"), F.col("dst").alias("via"))).unionByName(own).distinct())
        if new.count() == known.count() and new.join(known, ["node", "via"], "left_anti").isEmpty():
            return new
        known = new


def export_choke_points(lineage: DataFrame, tables: DataFrame, holders: DataFrame, policy: DataFrame) -> DataFrame:
    """Per live export table: the tables that all identifier data must pass on its way there, and whether they hold identifiers themselves."""
    keys, edges = numbered(edge_set(lineage).select(F.col("source_key").alias("src"), F.col("consumer_key").alias("dst")))
    exports = cut(P.export_fragment_match(keys, policy, "table_key", how="left_semi").select("table_key", "node"))
    origins = cut(keys.join(holders.select("table_key"), "table_key", "left_semi").join(exports.select("node"), "node", "left_anti").select("node"))
    passages = required_passages(origins, edges).where("node <> via")
    wanted = exports.join(live_keys(tables), "table_key", "left_semi").select("node", F.col("table_key").alias("export_key"))
    return passages.join(wanted, "node").join(keys.select(F.col("node").alias("via"), F.col("table_key").alias("choke_key")), "via").join(
        origins.select(F.col("node").alias("via"), F.lit(True).alias("__origin")), "via", "left"
    ).select("export_key", "choke_key", F.col("__origin").isNotNull().alias("is_origin"))


def leading_zero_loss_origins(parity: DataFrame, tables: DataFrame) -> DataFrame:
    """Per column where identifiers turn from text into numbers: how many sources lose zeros there, and how many tables inherit the loss.

    ``parity`` has the rows of ``pii_type_parity``; each passes values on, whatever its status.
    """
    flows = cut(parity.select("source_key", "source_column", "consumer_key", "consumer_column", "consumer_type", "status"))

    def end(table: str, column: str):
        return F.to_json(F.struct(F.col(table).alias("table"), F.col(column).alias("column")))

    lost = flows.where("status = 'lost'").groupBy(F.col("consumer_key").alias("table_key"), F.col("consumer_column").alias("column_name")).agg(
        F.min("consumer_type").alias("column_type"), F.count_distinct("source_key").alias("lossy_sources")
    ).withColumn("root_key", end("table_key", "column_name"))
    lost = cut(lost)
    further = reach(lost.select("root_key"), flows.select(end("source_key", "source_column").alias("source_key"), end("consumer_key", "consumer_column").alias("consumer_key")).distinct())
    live = live_keys(tables).select(F.col("table_key").alias("reached"), F.lit(True).alias("__live"))
    reached = further.select("root_key", F.get_json_object("table_key", "$.table").alias("reached")).distinct().join(live, "reached", "left")
    counts = lost.select("root_key", "table_key").join(reached, "root_key").where("reached <> table_key").groupBy("root_key").agg(
        F.count("*").alias("downstream_tables"), F.count("__live").alias("live_downstream")
    )
    owners = tables.select(table_key("table_catalog", "table_schema", "table_name").alias("table_key"), "table_owner").groupBy("table_key").agg(F.min("table_owner").alias("table_owner"))
    return lost.join(counts, "root_key", "left").join(owners, "table_key", "left").fillna(0, ["downstream_tables", "live_downstream"]).select(
        "table_key", "column_name", "column_type", "lossy_sources", "downstream_tables", "live_downstream", "table_owner"
    )
