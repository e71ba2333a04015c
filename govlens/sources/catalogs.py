"""Metadata read catalog by catalog and combined into one relation.

A catalog service answers per catalog (``<catalog>.information_schema.columns``
and ``.tables``), and some catalogs cannot be opened: they were removed, or
the reader lacks rights.  ``union_catalogs`` takes one lazy reader per
catalog, skips exactly those whose read fails analysis, reports them, and
unions the rest by column name.  Only reader definitions and catalog names
pass through the driver; the rows stay distributed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


log = logging.getLogger(__name__)


class NoCatalogOpened(RuntimeError):
    """Every catalog of a union failed to open."""


def union_catalogs(
    readers: Mapping[str, Callable[[], DataFrame]], source_col: str = "source_catalog"
) -> tuple[DataFrame, list[str]]:
    """``(union, skipped)``: the rows of every catalog that opens, tagged with its name, and the names skipped.

    Catalog names are lower-cased and read once each.  A reader that raises
    ``AnalysisException`` (a missing catalog, schema or table) is skipped;
    any other error propagates.  Raises ``NoCatalogOpened`` when none opens.
    """
    opened: list[DataFrame] = []
    skipped: list[str] = []
    seen: set[str] = set()
    for name, read in readers.items():
        key = name.lower()
        if key in seen:
            continue
        seen.add(key)
        try:
            df = read()
            df.schema  # resolves the read, so a missing source fails here rather than at run time
        except AnalysisException:
            log.warning("catalog %s could not be opened and is left out", key)
            skipped.append(key)
            continue
        opened.append(df.withColumn(source_col, F.lit(key)))
    if not opened:
        raise NoCatalogOpened(f"no catalog could be opened: {', '.join(skipped)}")
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), opened)
    return union, skipped


def information_schema_readers(spark: SparkSession, catalogs: list[str], view: str) -> dict[str, Callable[[], DataFrame]]:
    """Readers of ``<catalog>.information_schema.<view>`` for each catalog."""
    return {c: (lambda c=c: spark.table(f"{c}.information_schema.{view}")) for c in catalogs}
