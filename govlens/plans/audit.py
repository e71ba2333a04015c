"""The PII consumer audit.

For each audit target and each of its direct consumers in the lineage log:
identifier evidence on the target, the consumer's liveness and identifier
types, whether those types keep leading zeros, and whether the target's name
marks it as an export.  The whole report is one lazy plan.

Plan shape: the lineage log is summed up to distinct edges, which are then
joined to the target keys, so no hot source meets the join; both identifier
profiles are built from map-side matches against the vocabulary and shuffle
only matching columns; the liveness lookup and the consumer profile share the
consumer key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.operators.discovery import consumer_pii_profile, source_pii_profile
from govlens.operators.integrity import leading_zero_status
from govlens.operators.lineage import edge_pairs, live_types
from govlens.operators.targets import distinct_targets, export_channel, match_reason
from govlens.operators import policy as P

AUDIT_COLUMNS = (
    "target_table", "pii_found", "match_reason", "source_columns", "source_types", "consumer_table",
    "consumer_table_type", "consumer_types", "consumer_columns", "leading_zero_status", "is_exported",
    "export_channel", "profile_inherited",
)

NONE = "-"


def audit_rows(
    targets: DataFrame,
    tables: DataFrame,
    columns: DataFrame,
    lineage: DataFrame,
    policy: DataFrame,
    source_profile: DataFrame | None = None,
) -> DataFrame:
    """Unordered audit rows, with ``target_order`` kept for ordering.

    One row per distinct target string (least position) and distinct consumer
    key of an event leaving it; one row with consumer ``-`` when none does.
    """
    t = distinct_targets(targets)
    # Events are summed up to edges first, so a source with many events brings few
    # rows to the join.  An inner join with distinct keys stays above the aggregate.
    edges = edge_pairs(lineage).join(t.select(F.col("target_key").alias("source_key")).distinct(), "source_key")
    fan = t.join(edges, t["target_key"] == edges["source_key"], "left").drop("source_key")

    sp = source_profile if source_profile is not None else source_pii_profile(columns, policy)
    sp = sp.select(F.col("table_key").alias("target_key"), "source_columns", "source_types", "matched_comment")
    cp = consumer_pii_profile(columns, policy).select(
        F.col("table_key").alias("consumer_key"), "consumer_columns", "consumer_types"
    )
    lt = live_types(tables).select(F.col("table_key").alias("consumer_key"), F.col("table_type").alias("__ctype"))
    frags = P.export_fragment_match(t.select("target_table"), policy, "target_table", how="left")
    exported = frags.groupBy("target_table").agg(F.bool_or(F.col("fragment").isNotNull()).alias("is_exported"))

    j = (
        fan.join(sp, "target_key", "left")
        .join(cp, "consumer_key", "left")
        .join(lt, "consumer_key", "left")
        .join(exported, "target_table", "left")
    )
    has_consumer = F.col("consumer_key").isNotNull()
    src_cols = F.coalesce(F.col("source_columns"), F.lit(NONE))
    src_types = F.coalesce(F.col("source_types"), F.lit(NONE))
    cons_cols = F.coalesce(F.col("consumer_columns"), F.col("source_columns"), F.lit(NONE))
    cons_types = F.coalesce(F.col("consumer_types"), F.col("source_types"), F.lit(NONE))
    inherited = F.col("consumer_types").isNull() & F.col("source_types").isNotNull()
    return j.select(
        "target_table",
        "target_order",
        (F.col("source_columns").isNotNull() | F.col("matched_comment").isNotNull()).alias("pii_found"),
        match_reason(F.col("source_columns"), F.col("matched_comment")).alias("match_reason"),
        src_cols.alias("source_columns"),
        src_types.alias("source_types"),
        F.coalesce(F.col("consumer_table"), F.lit(NONE)).alias("consumer_table"),
        F.coalesce(F.col("__ctype"), F.lit(NONE)).alias("consumer_table_type"),
        cons_types.alias("consumer_types"),
        cons_cols.alias("consumer_columns"),
        leading_zero_status(has_consumer, F.col("__ctype").isNotNull(), cons_types, src_types).alias(
            "leading_zero_status"
        ),
        F.col("is_exported"),
        export_channel(F.col("is_exported")).alias("export_channel"),
        inherited.alias("profile_inherited"),
    )


def order_audit(rows: DataFrame) -> DataFrame:
    """The audit report: rows by target position, then target and consumer."""
    return rows.orderBy("target_order", "target_table", "consumer_table").select(*AUDIT_COLUMNS)


def estate_audit_rows(tables: DataFrame, columns: DataFrame, lineage: DataFrame, policy: DataFrame) -> DataFrame:
    """Audit rows of every identifier-holding table key instead of a target list."""
    sp = source_pii_profile(columns, policy)
    targets = sp.select(F.col("table_key").alias("target_table"), F.lit(0).cast("bigint").alias("target_order"))
    return audit_rows(targets, tables, columns, lineage, policy, source_profile=sp)


def audit_status_summary(audit: DataFrame) -> DataFrame:
    """Per target: consumers and how many are unchanged, dropped, review, lost or kept."""
    s = F.col("leading_zero_status")
    has = F.col("consumer_table") != F.lit(NONE)
    lost = F.contains(s, F.lit("lost"))
    kept = F.contains(s, F.lit("kept")) & ~lost
    return audit.groupBy("target_table").agg(
        F.first("pii_found").alias("pii_found"),
        F.first("is_exported").alias("is_exported"),
        F.count_if(has).alias("consumers"),
        F.count_if(has & (s == "unchanged")).alias("unchanged"),
        F.count_if(has & (s == "consumer_dropped")).alias("dropped"),
        F.count_if(has & (s == "review")).alias("review"),
        F.count_if(has & lost).alias("lost"),
        F.count_if(has & kept).alias("kept"),
    )
