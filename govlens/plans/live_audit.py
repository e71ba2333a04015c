"""Audits of live catalogs: metadata is read catalog by catalog, and catalogs that can't be opened are reported.

``Readers`` opens one catalog's metadata: it maps a catalog's name to a function that
returns its rows.  ``information_schema_readers`` makes them for a catalog service.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.functions.keys import first_name_part
from govlens.operators import health
from govlens.operators.lineage import edge_pairs
from govlens.plans.audit import AUDIT_COLUMNS, audit_rows
from govlens.sources.catalogs import NoCatalogOpened, union_catalogs
from govlens.sources.schemas import conform

Readers = Callable[[list[str]], Mapping[str, Callable[[], DataFrame]]]


def catalogs_of(names: DataFrame) -> list[str]:
    """The distinct lower-cased catalogs of a column of table names: a number of catalogs, however many names there are."""
    column = names.columns[0]
    return sorted(r[0] for r in names.where(F.col(column).isNotNull()).select(F.lower(first_name_part(column))).distinct().collect())


def read_metadata(catalogs: list[str], tables: Readers, columns: Readers) -> tuple[DataFrame, DataFrame, list[str]]:
    """(tables, columns, skipped) of the catalogs that open; one is skipped if either part of it can't be read."""
    if not catalogs:
        raise NoCatalogOpened("no table name was given")
    _, without_tables = union_catalogs(tables(catalogs))
    _, without_columns = union_catalogs(columns(catalogs))
    skipped = sorted({*without_tables, *without_columns})
    opened = [c for c in catalogs if c not in skipped]
    if not opened:
        raise NoCatalogOpened(f"no catalog could be opened: {', '.join(skipped)}")
    return conform(union_catalogs(tables(opened))[0], "catalog_tables"), conform(union_catalogs(columns(opened))[0], "catalog_columns"), skipped


def live_pii_audit(targets: DataFrame, lineage: DataFrame, policy: DataFrame, tables: Readers, columns: Readers) -> tuple[DataFrame, list[str]]:
    """The consumer audit of typed table names, and the catalogs that were skipped.

    The catalogs of the names and of their direct consumers are read.  Where
    ``catalog_skipped`` is set, the target's own catalog is among the skipped
    ones, so that nothing found there proves nothing.
    """
    keys = targets.select(F.lower("target_table").alias("source_key")).distinct()
    consumers = edge_pairs(lineage).join(keys, "source_key", "left_semi").select("consumer_key")
    catalogs = catalogs_of(targets.select("target_table").union(consumers))
    all_tables, all_columns, skipped = read_metadata(catalogs, tables, columns)
    rows = audit_rows(targets.where("target_table is not null"), all_tables, all_columns, lineage, policy)
    own = F.lower(first_name_part("target_table"))
    return rows.select("target_order", *AUDIT_COLUMNS, own.isin(skipped).alias("catalog_skipped")), skipped


def live_catalog_health(targets: DataFrame, policy: DataFrame, tables: Readers, columns: Readers) -> DataFrame:
    """Documentation health of the catalogs that the typed names lie in, and one row of status ``unread`` for each that can't be opened."""
    all_tables, all_columns, skipped = read_metadata(catalogs_of(targets.select("target_table")), tables, columns)
    report = health.documentation_health(all_tables, all_columns, policy)
    unread = targets.sparkSession.createDataFrame([(c, "unread") for c in skipped], "table_catalog string, documentation_status string")
    return report.unionByName(unread, allowMissingColumns=True)
