"""Jobs over a folder of inputs.

Each job takes a ``SparkSession`` and the folder that holds one Parquet table
per input (``catalog_tables.parquet``, ``catalog_columns.parquet``,
``table_lineage.parquet``, ``audit_targets.parquet``, ``policy_terms.parquet``,
``identifier_rows.parquet``, ``identifier_copies.parquet``,
``identifier_deliveries.parquet``, ``catalog_snapshots.parquet``), reads what it
needs with the declared schemas, and returns the result as a lazy DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlens.operators import (
    arrival, catalog, column_lineage, deliveries, discovery, documentation_work, graph, health, importance, integrity, lineage, near_names, schema_history,
    similar_tables, sketches, snapshot_changes, targets, value_overlap,
)
from govlens.plans import audit, incremental, live_audit
from govlens.sources import catalogs, snapshots, storage
from govlens.sources.schemas import read_table
from govlens.streaming import lineage_stream


class Inputs:
    """Lazy, schema-checked readers of the inputs in one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark, self.base_dir = spark, base_dir

    def __getattr__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)


# ------------------------------------------------------------ documentation


def published(report: DataFrame, name: str) -> DataFrame:
    """``report`` written as a table in a new folder of its own under the state root, and read back from there."""
    path = storage.fresh_dir(report.sparkSession, name)
    snapshots.write_table(report, path)
    return report.sparkSession.read.schema(report.schema).parquet(path)


def documentation_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """The health report, written and then ordered for reading."""
    i = Inputs(spark, base_dir)
    return health.order_health(published(health.documentation_health(i.catalog_tables, i.catalog_columns, i.policy_terms), "documentation_health"))


def documentation_health_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return health.documentation_health(i.catalog_tables, i.catalog_columns, i.policy_terms, blank_is_missing=True)


def documentation_health_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    h = health.documentation_health(i.catalog_tables, i.catalog_columns, i.policy_terms)
    return health.slice_report(h, ["gold", "silver"], ["critical", "table_pending"])


def documentation_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return health.documentation_trend(i.catalog_snapshots, i.policy_terms)


def pii_flow_owners(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return lineage.pii_flow_owners(i.table_lineage, discovery.holder_keys(i.catalog_columns, i.policy_terms))


def business_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return health.business_tables(i.catalog_tables, i.policy_terms)


def _health(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    i = Inputs(spark, base_dir)
    return health.documentation_health(i.catalog_tables, i.catalog_columns, i.policy_terms, **kw)


def documentation_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.documentation_score(_health(spark, base_dir))


def documentation_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.documentation_gaps(_health(spark, base_dir), k=5)


def metadata_readiness(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.metadata_readiness(_health(spark, base_dir))


def documentation_by_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.documentation_by_owner(_health(spark, base_dir, with_owner=True))


def recently_changed_undocumented(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return health.recently_changed_undocumented(i.catalog_tables, i.policy_terms, days=30)


def undocumented_pii_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return discovery.undocumented_pii_columns(_health(spark, base_dir), i.policy_terms)


def comment_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return documentation_work.comment_suggestions(_health(spark, base_dir), i.catalog_columns, i.table_lineage)


def documentation_priorities(spark: SparkSession, base_dir: str) -> DataFrame:
    return documentation_work.documentation_priorities(_health(spark, base_dir, with_owner=True), Inputs(spark, base_dir).table_lineage)


# ---------------------------------------------------------------- discovery


def pii_name_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return discovery.pii_name_hits(i.catalog_columns, i.policy_terms)


def pii_comment_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return discovery.pii_comment_hits(i.catalog_columns, i.policy_terms)


def comment_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return discovery.comment_evidence(i.catalog_columns, i.policy_terms)


def source_pii_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return discovery.source_pii_profile(i.catalog_columns, i.policy_terms)


def consumer_pii_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return discovery.consumer_pii_profile(i.catalog_columns, i.policy_terms)


def pii_estate_discovery(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return discovery.pii_estate_discovery(i.catalog_columns, i.catalog_tables, i.policy_terms)


# ------------------------------------------------------------------ targets


def load_audit_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return published(targets.load_audit_targets(i.audit_targets, i.catalog_tables), "audit_targets")


def catalog_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return targets.catalog_scope(i.audit_targets, i.catalog_tables)


def export_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return targets.export_flags(i.audit_targets, i.policy_terms)


def pii_found_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return targets.pii_found_flags(i.audit_targets, discovery.source_pii_profile(i.catalog_columns, i.policy_terms))


# ------------------------------------------------------------------ lineage


def distinct_lineage_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return lineage.distinct_edges(Inputs(spark, base_dir).table_lineage)


def consumer_liveness(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    e = lineage.edge_pairs(i.table_lineage)
    return lineage.consumer_liveness(e, i.catalog_tables).select(
        "source_key", "consumer_key", "consumer_table", "is_live", "consumer_table_type"
    )


def live_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    e = lineage.edge_pairs(i.table_lineage)
    return lineage.live_lineage(e, i.catalog_tables).select(
        "source_key", "consumer_key", "consumer_table", "consumer_table_type"
    )


def stale_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    e = lineage.distinct_edges(i.table_lineage)
    return lineage.stale_lineage(e, i.catalog_tables).select(
        "source_key", "consumer_key", "consumer_table", "events", "last_seen"
    )


def target_consumers(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return lineage.target_consumers(i.audit_targets, i.table_lineage)


def lineage_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return lineage.lineage_fanout(i.table_lineage, i.catalog_tables)


def catalog_flow_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    holders = discovery.holder_keys(i.catalog_columns, i.policy_terms)
    return lineage.catalog_flow_matrix(lineage.edges_with_catalogs(i.table_lineage), holders)


def unused_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return lineage.unused_tables(i.catalog_tables, i.table_lineage, i.policy_terms)


def reads_of_dropped_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return lineage.reads_of_dropped_tables(i.table_lineage, i.catalog_tables)


def pii_path_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    holders = discovery.holder_keys(i.catalog_columns, i.policy_terms)
    return lineage.pii_path_exports(i.table_lineage, holders)


# -------------------------------------------------------------------- audit


def pii_consumer_status(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    e = lineage.edge_pairs(i.table_lineage)
    return integrity.pii_consumer_status(
        e,
        discovery.source_pii_profile(i.catalog_columns, i.policy_terms),
        discovery.consumer_pii_profile(i.catalog_columns, i.policy_terms),
        lineage.live_types(i.catalog_tables),
    )


def pii_consumer_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    rows = audit.audit_rows(i.audit_targets, i.catalog_tables, i.catalog_columns, i.table_lineage, i.policy_terms)
    return audit.order_audit(published(rows, "pii_consumer_audit"))


def pii_estate_consumer_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    rows = audit.estate_audit_rows(i.catalog_tables, i.catalog_columns, i.table_lineage, i.policy_terms)
    return audit.order_audit(published(rows, "pii_estate_consumer_audit"))


def audit_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    rows = audit.audit_rows(i.audit_targets, i.catalog_tables, i.catalog_columns, i.table_lineage, i.policy_terms)
    return audit.audit_status_summary(rows)


def _catalog_readers(spark: SparkSession, i: Inputs) -> tuple[live_audit.Readers, live_audit.Readers]:
    """Readers of tables and of columns that serve each listed catalog its own rows; any other is sought in the session, as a live one would be."""
    live = {r[0] for r in i.catalog_tables.select(F.lower("table_catalog")).distinct().collect()}

    def readers(rows: DataFrame, view: str) -> live_audit.Readers:
        def of(names: list[str]):
            own = {c: (lambda c=c: rows.where(F.lower("table_catalog") == c)) for c in names if c in live}
            return own | catalogs.information_schema_readers(spark, [c for c in names if c not in live], view)

        return of

    return readers(i.catalog_tables, "tables"), readers(i.catalog_columns, "columns")


def live_pii_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of typed names with each catalog read on its own; written with the names of the skipped catalogs beside it."""
    i = Inputs(spark, base_dir)
    rows, skipped = live_audit.live_pii_audit(i.audit_targets, i.table_lineage, i.policy_terms, *_catalog_readers(spark, i))
    published(spark.createDataFrame([(c,) for c in skipped], "catalog string"), "skipped_catalogs")
    return published(rows, "live_pii_audit").orderBy("target_order", "target_table", "consumer_table").drop("target_order")


def live_catalog_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documentation health of the catalogs that the audit targets lie in, each read on its own."""
    i = Inputs(spark, base_dir)
    return health.order_health(published(live_audit.live_catalog_health(i.audit_targets, i.policy_terms, *_catalog_readers(spark, i)), "live_catalog_health"))


def pii_type_parity(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return integrity.pii_type_parity(i.table_lineage, i.catalog_columns, i.policy_terms)


def lossy_pii_consumers(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    parity = integrity.pii_type_parity(i.table_lineage, i.catalog_columns, i.policy_terms)
    return integrity.lossy_pii_consumers(parity, i.catalog_tables)


# ----------------------------------------------------------- identifier rows


def identifier_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile; rows of class ``other`` are set aside in a table for review."""
    rows = Inputs(spark, base_dir).identifier_rows
    published(integrity.identifiers_for_review(rows), "identifiers_for_review")
    return integrity.identifier_value_profile(rows)


def identifier_copy_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return integrity.identifier_copy_quality(i.identifier_rows, i.identifier_copies)


def leading_zero_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return integrity.leading_zero_loss(i.identifier_rows, i.identifier_copies)


def leading_zero_loss_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return integrity.leading_zero_loss_rows(i.identifier_rows, i.identifier_copies)


def identifier_loss_by_edge(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return deliveries.identifier_loss_by_edge(i.identifier_deliveries, i.identifier_rows, i.table_lineage)


def data_subject_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return deliveries.data_subject_locations(i.identifier_rows, i.identifier_deliveries)


def identifier_copies_by_value(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return value_overlap.identifier_copies_by_value(i.identifier_deliveries, i.identifier_rows, i.table_lineage)


# ------------------------------------------------------------ catalog shape


def column_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return snapshot_changes.column_changes(i.catalog_snapshots, i.policy_terms)


def normalized_column_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.normalized_column_types(Inputs(spark, base_dir).catalog_columns)


def column_type_census(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.column_type_census(Inputs(spark, base_dir).catalog_columns)


def orphan_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return catalog.orphan_metadata(i.catalog_tables, i.catalog_columns)


def metadata_quality_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    for name, rows in (("catalog_tables", i.catalog_tables), ("catalog_columns", i.catalog_columns)):
        published(catalog.split_null_name_parts(rows)[1], f"{name}_quarantine")
    return catalog.metadata_quality_issues(i.catalog_tables, i.catalog_columns)


def pii_by_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return discovery.pii_by_schema(i.catalog_tables, i.catalog_columns, i.policy_terms)


def pii_owner_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return discovery.pii_owner_exposure(i.catalog_tables, i.catalog_columns, i.policy_terms)


def load_catalog_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return published(snapshots.load_catalog_snapshot(Inputs(spark, base_dir).catalog_tables), "catalog_snapshot")


def load_column_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return published(snapshots.load_column_snapshot(i.catalog_columns, i.catalog_tables), "column_snapshot")


# ------------------------------------------------------------ lineage graph


def downstream_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return graph.downstream_impact(graph.target_roots(i.audit_targets), i.table_lineage, i.catalog_tables, max_hops=3)


def export_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    impact = graph.downstream_impact(graph.target_roots(i.audit_targets), i.table_lineage, i.catalog_tables, 3)
    return graph.export_exposure(impact, discovery.holder_keys(i.catalog_columns, i.policy_terms), i.policy_terms)


def export_exposure_by_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.export_exposure_by_catalog(export_exposure(spark, base_dir))


def upstream_pii_provenance(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    holders = discovery.holder_keys(i.catalog_columns, i.policy_terms)
    return graph.upstream_pii_provenance(i.table_lineage, i.catalog_tables, holders)


def lineage_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.lineage_cycles(Inputs(spark, base_dir).table_lineage)


def impact_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return arrival.impact_timeline(i.audit_targets, i.table_lineage, i.catalog_tables)


def identifier_events_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return schema_history.identifier_events_asof(i.table_lineage, i.catalog_snapshots, i.policy_terms)


def table_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return importance.table_importance(i.table_lineage, i.catalog_tables)


def export_choke_points(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return importance.export_choke_points(i.table_lineage, i.catalog_tables, discovery.holder_keys(i.catalog_columns, i.policy_terms), i.policy_terms)


def leading_zero_loss_origins(spark: SparkSession, base_dir: str) -> DataFrame:
    return importance.leading_zero_loss_origins(pii_type_parity(spark, base_dir), Inputs(spark, base_dir).catalog_tables)


def near_copy_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return similar_tables.near_copy_tables(i.catalog_tables, i.catalog_columns)


def misspelt_identifier_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return near_names.misspelt_identifier_columns(i.catalog_columns, i.policy_terms)


def column_lineage_inferred(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return column_lineage.column_lineage_inferred(i.table_lineage, i.catalog_columns)


def approx_consumer_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_consumer_fanout(Inputs(spark, base_dir).table_lineage)


def approx_top_read_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_top_read_tables(Inputs(spark, base_dir).table_lineage, k=20)


# ------------------------------------------------------ loading and merging


def ingest_lineage_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the delivered log into the event table (and its quarantine), then read the table back."""
    out = storage.kept_dir(spark, "lineage_events", base_dir)
    incremental.write_ingested(Inputs(spark, base_dir).table_lineage, out)
    return incremental.read_ingested(spark, out)


def merge_lineage_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the persisted edge table by merging the log one batch of days at a time."""
    path = storage.kept_dir(spark, "lineage_edges", base_dir)
    return incremental.merge_lineage_edges(spark, Inputs(spark, base_dir).table_lineage, path, days_per_batch=31)


# ---------------------------------------------------------------- streaming


def _log_files(base_dir: str) -> str:
    """The delivered log file as a stream source pattern (a file stream reads a folder or a glob)."""
    return os.path.join(base_dir, "table_lineage[.]parquet")


def stream_lineage_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    state = storage.kept_dir(spark, "stream_lineage_edges", base_dir)
    return lineage_stream.stream_lineage_edges(spark, _log_files(base_dir), state)


def stream_stale_lineage_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    state = storage.kept_dir(spark, "stream_stale_lineage_alerts", base_dir)
    tables = Inputs(spark, base_dir).catalog_tables
    return lineage_stream.stream_stale_lineage_alerts(spark, _log_files(base_dir), tables, state)


def stream_pii_export_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    state = storage.kept_dir(spark, "stream_pii_export_alerts", base_dir)
    holders = discovery.holder_keys(i.catalog_columns, i.policy_terms)
    return lineage_stream.stream_pii_export_alerts(
        spark, _log_files(base_dir), holders, i.policy_terms, state
    )


def stream_lineage_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    state = storage.kept_dir(spark, "stream_lineage_daily_counts", base_dir)
    return lineage_stream.stream_lineage_daily_counts(spark, _log_files(base_dir), state)


# --------------------------------------------------------------- learning


def pii_column_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns the policy matches or a model trained on the policy's labels flags as identifiers."""
    from govlens.operators import classifier

    i = Inputs(spark, base_dir)
    return classifier.pii_column_classifier(i.catalog_columns, i.policy_terms)


def classifier_candidates_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns that the model flags and the audited class's exact rules miss, for people to review."""
    from govlens.operators import classifier

    i = Inputs(spark, base_dir)
    return classifier.candidates_for_review(i.catalog_columns, i.catalog_tables, i.policy_terms)
