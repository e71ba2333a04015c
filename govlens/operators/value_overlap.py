"""Copies of identifiers found by their values: how much of one table's identifiers another one holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.operators.deliveries import canonical_identifier
from govlens.operators.graph import edge_set
from govlens.sources.storage import cut

# Identifiers that stand for each table.  At a share of one half, the estimate's standard error is 0.8 %.
SAMPLE = 16_384
MIN_SHARE = 0.5


def held_identifiers(deliveries: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Distinct (table_key, identifier): consumers hold what was delivered to them, sources every identifier row."""
    delivered = deliveries.select(F.lower("consumer_table").alias("table_key"), canonical_identifier(F.col("cpf")).alias("identifier"))
    sources = deliveries.select(F.lower("source_table").alias("table_key")).where("table_key is not null").distinct()
    names = sources.agg(F.collect_list("table_key").alias("names"))  # one row with the few source tables
    stored = identifiers.select(canonical_identifier(F.col("cpf")).alias("identifier")).distinct()
    owned = stored.join(F.broadcast(names)).select(F.explode("names").alias("table_key"), "identifier")
    return delivered.unionByName(owned).where("table_key is not null and identifier is not null").distinct()


def shared_values(held: DataFrame, min_share: float = MIN_SHARE, sample: int = SAMPLE) -> DataFrame:
    """(table_key, other_key, share) for ordered pairs of tables where ``other_key`` holds at least ``min_share`` of the identifiers.

    ``held`` has distinct (table_key, identifier).  Each table is represented by
    its identifiers with the smallest hashes, about ``sample`` of them, or all if
    it has no more.  These are looked up in the whole of every other table, so the
    error doesn't depend on how different the sizes are.  Only the samples are
    paired, never all rows.
    """
    held = cut(held.withColumn("place", F.shiftrightunsigned(F.xxhash64("identifier"), 11)))  # 53 bits, exact as a double
    sizes = held.groupBy("table_key").agg(F.count("*").alias("size"))
    limit = F.lit(float(1 << 53)) * sample / F.col("size")
    sampled = cut(held.join(sizes, "table_key").where(F.col("place") < limit).select("table_key", "identifier"))
    count = sampled.groupBy("table_key").agg(F.count("*").alias("n"))
    others = held.select(F.col("table_key").alias("other_key"), "identifier")
    common = sampled.join(others, "identifier").where("table_key <> other_key").groupBy("table_key", "other_key").agg(F.count("*").alias("common"))
    return common.join(count, "table_key").select("table_key", "other_key", (F.col("common") / F.col("n")).alias("share")).where(F.col("share") >= min_share)


def identifier_copies_by_value(deliveries: DataFrame, identifiers: DataFrame, lineage: DataFrame) -> DataFrame:
    """Pairs of tables that share at least half of the first one's identifiers, and whether the lineage log joins the two in either direction."""
    edges = edge_set(lineage)
    either = edges.select(F.col("source_key").alias("table_key"), F.col("consumer_key").alias("other_key"))
    either = either.unionByName(edges.select(F.col("consumer_key").alias("table_key"), F.col("source_key").alias("other_key"))).distinct()
    pairs = shared_values(held_identifiers(deliveries, identifiers))
    return pairs.join(either.withColumn("__known", F.lit(True)), ["table_key", "other_key"], "left").select(
        "table_key", "other_key", "share", F.col("__known").isNotNull().alias("in_lineage")
    )
