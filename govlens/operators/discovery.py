"""Finding personal data in column metadata.

Evidence is of two kinds: a column whose lower-cased name equals a
``column_name`` term, and a column whose lower-cased comment contains a
``comment`` term as a literal substring.  Both tests run as joins against the
vocabulary that keep the column metadata in place (the terms side is small
and broadcast), so the only shuffle is the final group-by on the table key,
over the few columns that matched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.functions.keys import normalize_type, table_key
from govlens.functions.matching import contains_join
from govlens.operators import policy as P

# Source tables compare the first 50 characters of a column name.
SOURCE_NAME_PREFIX = 50


def keyed_columns(columns: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Column metadata with its table key and the fields discovery reads."""
    return columns.select(
        table_key("table_catalog", "table_schema", "table_name").alias("table_key"),
        "column_name", "ordinal_position", "data_type", "comment", *extra,
    )


def _name_expr(prefix_len: int | None):
    lc = F.lower(F.col("column_name"))
    return F.substring(lc, 1, prefix_len) if prefix_len else lc


def name_matches(cols: DataFrame, name_terms: DataFrame, prefix_len: int | None = None) -> DataFrame:
    """Columns whose lower-cased (optionally cut) name equals a term, with the term's class."""
    t = name_terms.select(F.col("term").alias("__nterm"), F.col("pii_class").alias("name_class"))
    return cols.join(t, _name_expr(prefix_len) == F.col("__nterm"), "inner").drop("__nterm")


def comment_matches(cols: DataFrame, comment_terms: DataFrame) -> DataFrame:
    """Columns whose lower-cased comment contains a term, one row per (column row, term)."""
    t = comment_terms.select(F.col("term").alias("__cterm"), F.col("pii_class").alias("comment_class"))
    lc = cols.withColumn("__comment_lc", F.lower(F.col("comment")))
    return contains_join(lc, "__comment_lc", t, term_col="__cterm").drop("__comment_lc")


def _first_per_name(items):
    """Sorted struct array with later repeats of a column name removed."""
    return F.filter(items, lambda x, i: ~F.exists(F.slice(items, 1, i), lambda y: y["column_name"] == x["column_name"]))


def _profile_lists(items, names_alias: str, types_alias: str):
    ordered = _first_per_name(F.array_sort(items))
    names = F.when(F.size(ordered) > 0, F.array_join(F.transform(ordered, lambda x: x["column_name"]), ", "))
    types = F.when(F.size(ordered) > 0, F.array_join(F.transform(ordered, lambda x: x["data_type"]), ", "))
    return names.alias(names_alias), types.alias(types_alias)


def _hit_struct():
    return F.struct(
        F.col("ordinal_position").alias("ordinal_position"),
        F.col("column_name").alias("column_name"),
        normalize_type("data_type").alias("data_type"),
    )


def pii_name_hits(columns: DataFrame, policy: DataFrame, pii_class: str = P.AUDIT_CLASS) -> DataFrame:
    """Every distinct (table key, column) whose whole lower-cased name is a term."""
    hits = name_matches(keyed_columns(columns), P.terms(policy, P.COLUMN_NAME, pii_class))
    return hits.groupBy("table_key", "column_name").agg(
        F.min(F.struct("ordinal_position", "data_type")).alias("__m")
    ).select("table_key", "column_name", "__m.ordinal_position", "__m.data_type")


def pii_comment_hits(columns: DataFrame, policy: DataFrame, pii_class: str = P.AUDIT_CLASS) -> DataFrame:
    """Every distinct (table key, column) whose comment mentions a term."""
    hits = comment_matches(keyed_columns(columns), P.terms(policy, P.COMMENT, pii_class))
    return hits.groupBy("table_key", "column_name").agg(F.max("comment").alias("comment"))


def comment_evidence(columns: DataFrame, policy: DataFrame, pii_class: str = P.AUDIT_CLASS) -> DataFrame:
    """Per table key, the greatest matching column comment and the matching columns."""
    hits = comment_matches(keyed_columns(columns), P.terms(policy, P.COMMENT, pii_class))
    return hits.groupBy("table_key").agg(
        F.max("comment").alias("matched_comment"), F.count_distinct("column_name").alias("hits")
    )


def _evidence_rows(columns: DataFrame, policy: DataFrame, pii_class: str | None, prefix_len: int | None) -> DataFrame:
    """Column rows with name evidence, comment evidence, or both, each tagged with its class.

    Name and comment hits are found in two map-side joins and unioned, so one
    aggregation by key afterwards builds the whole profile.
    """
    any_class = pii_class is None
    cols = keyed_columns(columns)
    names = name_matches(cols, P.terms(policy, P.COLUMN_NAME, pii_class, any_class=any_class), prefix_len)
    comments = comment_matches(cols, P.terms(policy, P.COMMENT, pii_class, any_class=any_class))
    n = names.select("table_key", F.col("name_class").alias("pii_class"), _hit_struct().alias("name_hit"),
                     F.lit(None).cast("string").alias("comment_hit_name"), F.lit(None).cast("string").alias("comment_hit"))
    c = comments.select("table_key", F.col("comment_class").alias("pii_class"),
                        F.lit(None).cast(_hit_struct_type()).alias("name_hit"),
                        F.col("column_name").alias("comment_hit_name"), F.col("comment").alias("comment_hit"))
    return n.unionByName(c)


def _hit_struct_type():
    from pyspark.sql import types as T

    return T.StructType([
        T.StructField("ordinal_position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
    ])


def source_pii_profile(
    columns: DataFrame, policy: DataFrame, pii_class: str = P.AUDIT_CLASS, prefix_len: int = SOURCE_NAME_PREFIX
) -> DataFrame:
    """Per table key with evidence: name-matched columns and types, and the greatest matching comment.

    Lists are ordered by ordinal position then name; a column met twice (exact
    repeats, or two spellings of one key) is listed once, at its least position.
    """
    ev = _evidence_rows(columns, policy, pii_class, prefix_len)
    g = ev.groupBy("table_key").agg(
        F.collect_list("name_hit").alias("__items"), F.max("comment_hit").alias("matched_comment")
    )
    src_cols, src_types = _profile_lists(F.col("__items"), "source_columns", "source_types")
    return g.select("table_key", src_cols, src_types, "matched_comment")


def consumer_pii_profile(columns: DataFrame, policy: DataFrame, pii_class: str = P.AUDIT_CLASS) -> DataFrame:
    """Per table key: the columns whose whole name is a term, with normalised types."""
    hits = name_matches(keyed_columns(columns), P.terms(policy, P.COLUMN_NAME, pii_class))
    g = hits.groupBy("table_key").agg(F.collect_list(_hit_struct()).alias("__items"))
    c_cols, c_types = _profile_lists(F.col("__items"), "consumer_columns", "consumer_types")
    return g.select("table_key", c_cols, c_types)


def holder_keys(columns: DataFrame, policy: DataFrame, pii_class: str = P.AUDIT_CLASS) -> DataFrame:
    """Distinct table keys that have a source profile (identifier evidence)."""
    return _evidence_rows(columns, policy, pii_class, SOURCE_NAME_PREFIX).select("table_key").distinct()


def pii_estate_discovery(columns: DataFrame, tables: DataFrame, policy: DataFrame) -> DataFrame:
    """One row per (table key, class) with evidence of any policy class, with liveness."""
    ev = _evidence_rows(columns, policy, None, SOURCE_NAME_PREFIX)
    g = ev.groupBy("table_key", "pii_class").agg(
        F.collect_list("name_hit").alias("__items"), F.count_distinct("comment_hit_name").alias("comment_hits")
    )
    names, types = _profile_lists(F.col("__items"), "columns", "types")
    prof = g.select("table_key", "pii_class", names, types, "comment_hits")
    live = live_keys(tables).withColumn("is_live", F.lit(True))
    out = prof.join(live, "table_key", "left")
    return out.select(
        "table_key", "pii_class", "columns", "types", "comment_hits",
        F.when(F.col("columns").isNotNull(), F.lit("column_name")).otherwise(F.lit("comment")).alias("reason"),
        F.coalesce(F.col("is_live"), F.lit(False)).alias("is_live"),
    )


def live_keys(tables: DataFrame) -> DataFrame:
    """Distinct table keys of the catalog's existing objects."""
    return tables.select(table_key("table_catalog", "table_schema", "table_name").alias("table_key")).distinct()


def undocumented_pii_columns(health: DataFrame, policy: DataFrame) -> DataFrame:
    """Health rows of identifier-named columns whose column comment is absent.

    In the health report a column comment is absent exactly when the status is
    ``critical`` or ``column_pending``; a literal ``(missing)`` text is present.
    """
    t = P.terms(policy, P.COLUMN_NAME, any_class=True)
    h = health.where(F.col("documentation_status").isin("critical", "column_pending"))
    h = h.join(t, F.lower(F.col("column_name")) == F.col("term"), "inner")
    return h.select(
        "table_catalog", "table_schema", "table_name", "column_name", "data_type", "pii_class", "documentation_status"
    )


def _holder_classes(columns: DataFrame, policy: DataFrame) -> DataFrame:
    """Distinct (table key, class) with identifier evidence of any policy class."""
    return _evidence_rows(columns, policy, None, SOURCE_NAME_PREFIX).select("table_key", "pii_class").distinct()


def _key_documented(tables: DataFrame) -> DataFrame:
    """Per table key: whether any of its rows carries a non-null comment."""
    return tables.select(
        table_key("table_catalog", "table_schema", "table_name").alias("table_key"), "comment"
    ).groupBy("table_key").agg(F.bool_or(F.col("comment").isNotNull()).alias("documented"))


def pii_by_schema(tables: DataFrame, columns: DataFrame, policy: DataFrame) -> DataFrame:
    """Per (catalog, schema) as spelled: table keys, identifier holders, undocumented holders, classes.

    Holder classes are joined to the schema's distinct keys, so a key belongs
    to every schema spelling that lists it; the counts are distinct counts.
    """
    keys = tables.select(
        "table_catalog", "table_schema", table_key("table_catalog", "table_schema", "table_name").alias("table_key")
    ).distinct()
    k = keys.join(_key_documented(tables), "table_key", "left").join(_holder_classes(columns, policy), "table_key", "left")
    holder = F.col("pii_class").isNotNull()
    return k.groupBy("table_catalog", "table_schema").agg(
        F.count_distinct("table_key").alias("tables"),
        F.count_distinct(F.when(holder, F.col("table_key"))).alias("holders"),
        F.count_distinct(F.when(holder & ~F.col("documented"), F.col("table_key"))).alias("undocumented_holders"),
        F.count_distinct("pii_class").alias("classes"),
    )


def pii_owner_exposure(tables: DataFrame, columns: DataFrame, policy: DataFrame) -> DataFrame:
    """Per owner with a live identifier holder: holders, classes, undocumented and export-named holders."""
    owners = tables.select(
        table_key("table_catalog", "table_schema", "table_name").alias("table_key"), "table_owner"
    ).distinct()
    holders = _holder_classes(columns, policy)
    hk = holders.select("table_key").distinct()
    exported = P.export_fragment_match(hk, policy, "table_key").select("table_key").distinct().withColumn(
        "exported", F.lit(True)
    )
    j = (
        owners.join(holders, "table_key", "inner")
        .join(_key_documented(tables), "table_key", "left")
        .join(exported, "table_key", "left")
    )
    return j.groupBy("table_owner").agg(
        F.count_distinct("table_key").alias("holder_tables"),
        F.count_distinct("pii_class").alias("classes"),
        F.count_distinct(F.when(~F.col("documented"), F.col("table_key"))).alias("undocumented"),
        F.count_distinct(F.when(F.col("exported").isNotNull(), F.col("table_key"))).alias("exported"),
    )
