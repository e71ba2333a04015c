"""Documentation health of the catalog.

The health report pairs every column of every business table with its table
and classifies whether the table and the column carry a comment.  The
summaries (score, gaps, readiness, per-owner) are aggregations over that one
report, so they share its plan and its exchanges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from govlens.functions.keys import has_text, table_key
from govlens.operators.policy import exclude_schemas

MISSING = "(missing)"

CRITICAL = "critical"
COLUMN_PENDING = "column_pending"
TABLE_PENDING = "table_pending"
DOCUMENTED = "documented"
STATUSES = (CRITICAL, COLUMN_PENDING, TABLE_PENDING, DOCUMENTED)

HEALTH_COLUMNS = (
    "table_catalog", "table_schema", "table_name", "table_comment",
    "column_name", "data_type", "column_comment", "documentation_status",
)


def business_tables(tables: DataFrame, policy: DataFrame) -> DataFrame:
    """Distinct table rows outside excluded schemas, keyed, with ``has_comment``."""
    t = tables.select("table_catalog", "table_schema", "table_name", "table_type", "comment")
    t = exclude_schemas(t, policy).dropDuplicates(["table_catalog", "table_schema", "table_name"])
    return t.select(
        table_key("table_catalog", "table_schema", "table_name").alias("table_key"),
        "table_catalog", "table_schema", "table_name", "table_type", "comment",
        F.col("comment").isNotNull().alias("has_comment"),
    )


def documentation_status(table_present, column_present):
    """``critical`` / ``column_pending`` / ``table_pending`` / ``documented``."""
    return (
        F.when(~table_present & ~column_present, F.lit(CRITICAL))
        .when(table_present & ~column_present, F.lit(COLUMN_PENDING))
        .when(~table_present & column_present, F.lit(TABLE_PENDING))
        .otherwise(F.lit(DOCUMENTED))
    )


def documentation_health(
    tables: DataFrame,
    columns: DataFrame,
    policy: DataFrame,
    blank_is_missing: bool = False,
    with_owner: bool = False,
) -> DataFrame:
    """One row per (distinct table row, distinct column row) sharing a table key.

    Both sides are filtered on their raw schema column before the join, so the
    filters reach the Parquet scans.  Tables without columns and columns
    without a table give no row.  With ``blank_is_missing`` a comment must hold
    a non-white-space character to count.
    """
    t_cols = ["table_catalog", "table_schema", "table_name", "comment"] + (["table_owner"] if with_owner else [])
    t = exclude_schemas(tables.select(*t_cols), policy)
    t = t.dropDuplicates(["table_catalog", "table_schema", "table_name"])
    t = t.withColumn("table_key", table_key("table_catalog", "table_schema", "table_name"))

    c = exclude_schemas(
        columns.select("table_catalog", "table_schema", "table_name", "column_name", "data_type", "comment"), policy
    )
    c = c.dropDuplicates(["table_catalog", "table_schema", "table_name", "column_name"])
    c = c.select(
        table_key("table_catalog", "table_schema", "table_name").alias("table_key"),
        "column_name", "data_type", F.col("comment").alias("column_comment_raw"),
    )

    j = t.join(c, "table_key", "inner")
    if blank_is_missing:
        tp, cp = has_text("comment"), has_text("column_comment_raw")
    else:
        tp, cp = F.col("comment").isNotNull(), F.col("column_comment_raw").isNotNull()
    out = [
        "table_catalog", "table_schema", "table_name",
        F.when(tp, F.col("comment")).otherwise(F.lit(MISSING)).alias("table_comment"),
        "column_name", "data_type",
        F.when(cp, F.col("column_comment_raw")).otherwise(F.lit(MISSING)).alias("column_comment"),
        documentation_status(tp, cp).alias("documentation_status"),
    ]
    if with_owner:
        out.append("table_owner")
    return j.select(*out)


def order_health(health: DataFrame) -> DataFrame:
    """Ascending by catalog, schema, table and column name."""
    return health.orderBy("table_catalog", "table_schema", "table_name", "column_name")


def slice_report(health: DataFrame, catalogs: list[str] | None = None, statuses: list[str] | None = None) -> DataFrame:
    """The health rows of the chosen catalogs (exact) and statuses."""
    out = health
    if catalogs is not None:
        out = out.where(F.col("table_catalog").isin(*catalogs))
    if statuses is not None:
        out = out.where(F.col("documentation_status").isin(*statuses))
    return out


def _status_counts():
    s = F.col("documentation_status")
    return [
        F.count(F.lit(1)).alias("columns"),
        F.count_if(s == CRITICAL).alias("critical"),
        F.count_if(s == COLUMN_PENDING).alias("column_pending"),
        F.count_if(s == TABLE_PENDING).alias("table_pending"),
        F.count_if(s == DOCUMENTED).alias("documented"),
    ]


def _score_bp():
    return F.floor(
        (F.lit(10000) * F.col("documented") + F.lit(5000) * (F.col("column_pending") + F.col("table_pending")))
        / F.col("columns")
    ).cast("bigint").alias("score_bp")


def documentation_score(health: DataFrame) -> DataFrame:
    """Status counts and ``score_bp`` per table, schema, catalog and overall.

    One ``rollup`` computes all four levels from a single partial aggregation;
    ``grouping_id`` names the level, so a null name part in the data is never
    mistaken for a subtotal.
    """
    g = health.rollup("table_catalog", "table_schema", "table_name").agg(
        *_status_counts(), F.grouping_id().alias("__gid")
    )
    level = (
        F.when(F.col("__gid") == 0, F.lit("table"))
        .when(F.col("__gid") == 1, F.lit("schema"))
        .when(F.col("__gid") == 3, F.lit("catalog"))
        .otherwise(F.lit("all"))
    )
    return g.select(
        level.alias("level"), "table_catalog", "table_schema", "table_name",
        "columns", "critical", "column_pending", "table_pending", "documented", _score_bp(),
    )


def documentation_gaps(health: DataFrame, k: int = 5) -> DataFrame:
    """Per (catalog, schema), the ``k`` tables with the most rows not ``documented``.

    Ranked with a window partitioned by (catalog, schema), so each schema's
    tables are ranked in their own task; ties go to the smaller key, then name.
    """
    per_table = health.groupBy("table_catalog", "table_schema", "table_name").agg(
        F.count_if(F.col("documentation_status") != DOCUMENTED).alias("gaps"),
        F.count(F.lit(1)).alias("columns"),
    ).where(F.col("gaps") > 0)
    w = Window.partitionBy("table_catalog", "table_schema").orderBy(
        F.col("gaps").desc(), table_key("table_catalog", "table_schema", "table_name"), F.col("table_name")
    )
    ranked = per_table.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "table_catalog", "table_schema", "table_name", "gaps", "columns", F.col("rank").cast("int")
    )


def metadata_readiness(health: DataFrame) -> DataFrame:
    """Per table: ``is_ready`` when every row is documented, and comments still to write."""
    tm = F.col("documentation_status").isin(CRITICAL, TABLE_PENDING)
    cm = F.col("documentation_status").isin(CRITICAL, COLUMN_PENDING)
    return health.groupBy("table_catalog", "table_schema", "table_name").agg(
        F.count(F.lit(1)).alias("columns"),
        F.bool_and(F.col("documentation_status") == DOCUMENTED).alias("is_ready"),
        (F.count_if(cm) + F.max(tm.cast("int"))).cast("bigint").alias("comments_to_write"),
    )


def documentation_by_owner(health_with_owner: DataFrame) -> DataFrame:
    """Per ``table_owner``: tables, status counts and ``score_bp`` of its health rows."""
    g = health_with_owner.groupBy("table_owner").agg(
        F.count_distinct("table_catalog", "table_schema", "table_name").alias("tables"), *_status_counts()
    )
    return g.select(
        "table_owner", "tables", "columns", "critical", "column_pending", "table_pending", "documented", _score_bp()
    )


def recently_changed_undocumented(tables: DataFrame, policy: DataFrame, days: int = 30) -> DataFrame:
    """Business tables altered within ``days`` of the newest change that have no comment.

    The reference time is the greatest ``last_altered`` of the whole input,
    evaluated once as a scalar subquery.
    """
    ref = tables.agg(F.max("last_altered")).scalar()
    t = exclude_schemas(
        tables.select("table_catalog", "table_schema", "table_name", "table_owner", "comment", "last_altered"),
        policy,
    ).dropDuplicates(["table_catalog", "table_schema", "table_name"])
    j = t.withColumn("__ref", ref)
    secs = F.unix_micros(F.col("__ref")) - F.unix_micros(F.col("last_altered"))
    limit = F.lit(days * 24 * 3600 * 1_000_000)
    return j.where(F.col("comment").isNull() & (secs <= limit)).select(
        table_key("table_catalog", "table_schema", "table_name").alias("table_key"),
        "table_catalog", "table_schema", "table_name", "table_owner", "last_altered",
        F.floor(secs / F.lit(86_400_000_000)).cast("int").alias("days_ago"),
    )


def documentation_trend(snapshots: DataFrame, policy: DataFrame) -> DataFrame:
    """Documentation score and debt of each catalog at every snapshot date, with the change since its previous one.

    Scores are in basis points: a documented column counts fully, one with only
    its own or only its table's comment counts half.  Columns are counted inside
    their table's row, so only catalog totals are shuffled after repeated rows are gone.
    """
    tables = exclude_schemas(snapshots.distinct(), policy)
    listed = F.filter(F.coalesce("columns", F.expr("array()").cast(snapshots.schema["columns"].dataType)), lambda c: c.isNotNull())
    n, own = F.size(listed), F.size(F.filter(listed, lambda c: c["comment"].isNotNull()))
    described = F.col("comment").isNotNull()
    counted = tables.select(
        "table_catalog", "snapshot_date", n.alias("columns"), F.when(described, own).otherwise(0).alias("documented"),
        F.when(described, n - own).otherwise(own).alias("partial"), F.when(described, 0).otherwise(n - own).alias("critical"),
    )
    totals = counted.groupBy("table_catalog", "snapshot_date").agg(*[F.sum(c).alias(c) for c in ("columns", "documented", "partial", "critical")])
    scored = totals.where(F.col("columns") > 0).withColumn("score_bp", F.expr("(10000 * documented + 5000 * partial) div columns"))
    before = Window.partitionBy("table_catalog").orderBy("snapshot_date")
    debt = F.col("partial") + F.col("critical")
    return scored.select(
        "*", (debt - F.lag(debt).over(before)).alias("debt_change"), (F.col("score_bp") - F.lag("score_bp").over(before)).alias("score_change_bp")
    )
