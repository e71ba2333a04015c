"""Whether identifiers survive the trip from source to consumer.

Two views: one from metadata (the declared types of identifier columns on the
two ends of each lineage edge) and one from the data (the stored values of a
source table and of its copy, joined on the row key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from govlens.functions.keys import NUMERIC_TYPE_WORDS, TEXT_TYPE_WORDS, exact_type_family, normalize_type
from govlens.operators import policy as P
from govlens.operators.discovery import SOURCE_NAME_PREFIX, keyed_columns, name_matches
from govlens.operators.lineage import edge_pairs

# Per-column verdicts of a two-column consumer list, by its exact type list.
PAIR_VERDICTS = (
    ("STRING, STRING", "kept, kept"),
    ("STRING, BIGINT", "kept, lost"),
    ("BIGINT, STRING", "lost, kept"),
)


def _words_regex(words: tuple[str, ...]) -> str:
    return "(?i)(" + "|".join(words) + ")"


def leading_zero_status(has_consumer: Column, consumer_live: Column, consumer_types: Column, source_types: Column) -> Column:
    """Whether the consumer's identifier types keep leading zeros; the first rule wins.

    No consumer ``-``; a consumer absent from the catalog ``consumer_dropped``;
    equal type lists ``unchanged``; the exact two-column lists one verdict per
    column; exactly ``STRING`` ``kept``; exactly ``BIGINT`` ``lost``; a numeric
    word anywhere ``lost``; a text word ``kept``; else ``review``.  Lists are
    compared null-safely, so two absent lists are equal.
    """
    status = F.when(~has_consumer, F.lit("-")).when(~consumer_live, F.lit("consumer_dropped")).when(
        consumer_types.eqNullSafe(source_types), F.lit("unchanged")
    )
    for types, verdict in PAIR_VERDICTS:
        status = status.when(consumer_types == F.lit(types), F.lit(verdict))
    return (
        status.when(consumer_types == F.lit("STRING"), F.lit("kept"))
        .when(consumer_types == F.lit("BIGINT"), F.lit("lost"))
        .when(consumer_types.rlike(_words_regex(NUMERIC_TYPE_WORDS)), F.lit("lost"))
        .when(consumer_types.rlike(_words_regex(TEXT_TYPE_WORDS)), F.lit("kept"))
        .otherwise(F.lit("review"))
    )


def pii_consumer_status(edges: DataFrame, source_profile: DataFrame, consumer_profile: DataFrame, live: DataFrame) -> DataFrame:
    """Every edge out of an identifier-holding table with the consumer's leading-zero status.

    ``edges``: (source_key, consumer_key, consumer_table); ``live``: (table_key, table_type).
    """
    sp = source_profile.select(F.col("table_key").alias("source_key"), "source_types")
    e = edges.join(sp, "source_key", "inner")
    cp = consumer_profile.select(F.col("table_key").alias("consumer_key"), "consumer_types")
    lv = live.select(F.col("table_key").alias("consumer_key"), F.lit(True).alias("__live"))
    e = e.join(cp, "consumer_key", "left").join(lv, "consumer_key", "left")
    src_types = F.coalesce(F.col("source_types"), F.lit("-"))
    cons_types = F.coalesce(F.col("consumer_types"), src_types)
    return e.select(
        "source_key", "consumer_key", "consumer_table",
        src_types.alias("source_types"),
        cons_types.alias("consumer_types"),
        (F.col("consumer_types").isNull() & (src_types != F.lit("-"))).alias("profile_inherited"),
        leading_zero_status(F.lit(True), F.col("__live").isNotNull(), cons_types, src_types).alias("status"),
    )


def pii_type_parity(lineage: DataFrame, columns: DataFrame, policy: DataFrame, pii_class: str = P.AUDIT_CLASS) -> DataFrame:
    """Per (edge, consumer identifier column): its type against the matching source column's.

    The source column is the source hit with the same lower-cased name, else
    the source's first hit by position and name.  Families are of the whole
    type name: ``INTERVAL`` is neither numeric nor text here.
    """
    terms = P.terms(policy, P.COLUMN_NAME, pii_class)
    cols = keyed_columns(columns)

    def hits(prefix):
        h = name_matches(cols, terms, prefix)
        return h.groupBy("table_key", "column_name").agg(
            F.min(F.struct("ordinal_position", "data_type")).alias("__m")
        ).select("table_key", "column_name", "__m.ordinal_position", normalize_type("__m.data_type").alias("data_type"))

    src = hits(SOURCE_NAME_PREFIX)
    src_items = src.groupBy("table_key").agg(
        F.array_sort(F.collect_list(F.struct("ordinal_position", "column_name", "data_type"))).alias("__src")
    ).select(F.col("table_key").alias("source_key"), "__src")
    cons = hits(None).select(
        F.col("table_key").alias("consumer_key"), F.col("column_name").alias("consumer_column"),
        F.col("data_type").alias("consumer_type"),
    )
    edges = edge_pairs(lineage).select("source_key", "consumer_key")
    e = edges.join(src_items, "source_key", "inner").join(cons, "consumer_key", "inner")
    same = F.filter("__src", lambda x: F.lower(x["column_name"]) == F.lower(F.col("consumer_column")))
    pick = F.when(F.size(same) > 0, same[0]).otherwise(F.col("__src")[0])
    e = e.withColumn("__pick", pick)
    st, ct = F.col("__pick.data_type"), F.col("consumer_type")
    sf, cf = exact_type_family(st), exact_type_family(ct)
    status = (
        F.when(st.eqNullSafe(ct), F.lit("unchanged"))
        .when(sf == "numeric", F.lit("lost_upstream"))
        .when((sf == "text") & (cf == "numeric"), F.lit("lost"))
        .when((sf == "text") & (cf == "text"), F.lit("kept"))
        .otherwise(F.lit("review"))
    )
    return e.select(
        "source_key", "consumer_key", "consumer_column", "consumer_type",
        F.col("__pick.column_name").alias("source_column"), st.alias("source_type"), status.alias("status"),
    )


def lossy_pii_consumers(parity: DataFrame, tables: DataFrame) -> DataFrame:
    """Live consumers with a ``lost`` identifier column, the sources and columns, and the owner."""
    from govlens.functions.keys import table_key

    lost = parity.where(F.col("status") == "lost")
    owners = tables.select(
        table_key("table_catalog", "table_schema", "table_name").alias("consumer_key"), "table_owner"
    ).groupBy("consumer_key").agg(F.min("table_owner").alias("table_owner"))
    g = lost.groupBy("consumer_key").agg(
        F.count_distinct("source_key").alias("sources"),
        F.array_join(F.array_sort(F.collect_set("consumer_column")), ", ").alias("lost_columns"),
    )
    return g.join(owners, "consumer_key", "inner").select("consumer_key", "sources", "lost_columns", "table_owner")


# ---------------------------------------------------------------- data rows

FORMAT_CLASSES = ("null", "all_same", "digits", "formatted", "padded", "other")
COPY_ISSUES = ("missing_copy", "unknown_key", "repeated_key", "exact_repeat", "null_value")
LOSS_STATUSES = ("missing", "intact", "zeros_lost", "changed")

DIGITS_RE = r"^[0-9]{11}\z"
FORMATTED_RE = r"^[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}\z"


def _strip_ws(c: Column) -> Column:
    # Leading and trailing white space in the Unicode sense.
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def identifier_format(cpf: Column) -> Column:
    """Format class of a stored identifier text; the first rule wins."""
    t = _strip_ws(cpf)
    bare = F.regexp_replace(t, r"[.\-]", "")
    is_shape = t.rlike(DIGITS_RE) | t.rlike(FORMATTED_RE)
    all_same = is_shape & bare.rlike(r"^([0-9])\1{10}\z")
    return (
        F.when(cpf.isNull(), F.lit("null"))
        .when(all_same, F.lit("all_same"))
        .when(cpf.rlike(DIGITS_RE), F.lit("digits"))
        .when(cpf.rlike(FORMATTED_RE), F.lit("formatted"))
        .when(is_shape, F.lit("padded"))
        .otherwise(F.lit("other"))
    )


def _all_labels(spark, name: str, labels: tuple[str, ...]) -> DataFrame:
    return spark.createDataFrame([(x,) for x in labels], f"{name} string")


def classify_identifier_rows(rows: DataFrame) -> DataFrame:
    """Identifier rows with their ``format`` class."""
    return rows.withColumn("format", identifier_format(F.col("cpf")))


def identifier_value_profile(rows: DataFrame) -> DataFrame:
    """Rows and leading-zero rows per format class; all six classes always present."""
    c = classify_identifier_rows(rows)
    lead = F.substring(_strip_ws(F.col("cpf")), 1, 1) == F.lit("0")
    counted = F.col("format").isin("null", "other")
    g = c.groupBy("format").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(lead & ~counted).alias("leading_zero")
    )
    labels = _all_labels(rows.sparkSession, "format", FORMAT_CLASSES)
    return labels.join(g, "format", "left").select(
        "format", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("leading_zero", F.lit(0)).cast("bigint").alias("leading_zero"),
    )


def identifiers_for_review(rows: DataFrame) -> DataFrame:
    """The rows of class ``other``, set aside for review."""
    return classify_identifier_rows(rows).where(F.col("format") == "other")


def identifier_copy_quality(rows: DataFrame, copies: DataFrame) -> DataFrame:
    """Rows and distinct keys per copy issue; all five issues always present.

    Each issue is one aggregate over a join or a window keyed on ``row_key``,
    so the work partitions by key; a repeated key is counted within its own
    partition.
    """
    src_keys = rows.select("row_key").distinct()
    copy_keys = copies.select("row_key").distinct()
    missing = src_keys.join(copy_keys, "row_key", "left_anti").select(F.lit("missing_copy").alias("issue"), "row_key")
    unknown = copies.join(src_keys, "row_key", "left_anti").select(F.lit("unknown_key").alias("issue"), "row_key")
    per_key = Window.partitionBy("row_key")
    repeated = (
        copies.withColumn("__n", F.count(F.lit(1)).over(per_key))
        .where(F.col("__n") > 1)
        .select(F.lit("repeated_key").alias("issue"), "row_key")
    )
    exact = (
        copies.groupBy("row_key", "cpf", "copied_at").agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
        .select(F.lit("exact_repeat").alias("issue"), "row_key", (F.col("__n") - 1).alias("__w"))
    )
    nulls = copies.where(F.col("cpf").isNull()).select(F.lit("null_value").alias("issue"), "row_key")
    weighted = (
        missing.unionByName(unknown).unionByName(repeated).unionByName(nulls)
        .withColumn("__w", F.lit(1).cast("bigint"))
        .unionByName(exact)
    )
    g = weighted.groupBy("issue").agg(F.sum("__w").alias("rows"), F.count_distinct("row_key").alias("keys"))
    labels = _all_labels(rows.sparkSession, "issue", COPY_ISSUES)
    return labels.join(g, "issue", "left").select(
        "issue", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"),
    )


def leading_zero_verdicts(rows: DataFrame, copies: DataFrame) -> DataFrame:
    """Per source row: its status and the copy value that decided it.

    Copies are joined on ``row_key`` (unknown keys fall away) and reduced per
    source row in one aggregation keyed on the row key.
    """
    src = rows.select("row_key", F.col("cpf").alias("source_cpf"))
    stripped = F.regexp_replace(F.col("source_cpf"), r"^0+", "")
    j = src.join(
        copies.where(F.col("cpf").isNotNull()).select("row_key", F.col("cpf").alias("copy_cpf")), "row_key", "left"
    )
    text = F.col("copy_cpf").cast("string")
    intact = F.col("copy_cpf").isNotNull() & (text == F.col("source_cpf"))
    zeros = F.col("copy_cpf").isNotNull() & F.col("source_cpf").startswith("0") & (text == stripped)
    g = j.groupBy("row_key", "source_cpf").agg(
        F.count("copy_cpf").alias("__copies"),
        F.bool_or(intact).alias("__intact"),
        F.min(F.when(zeros, F.col("copy_cpf"))).alias("__zeros"),
        F.min("copy_cpf").alias("__least"),
    )
    status = (
        F.when(F.col("__copies") == 0, F.lit("missing"))
        .when(F.col("__intact"), F.lit("intact"))
        .when(F.col("__zeros").isNotNull(), F.lit("zeros_lost"))
        .otherwise(F.lit("changed"))
    )
    g = g.withColumn("status", status)
    copy_cpf = (
        F.when(F.col("status") == "zeros_lost", F.col("__zeros"))
        .when(F.col("status") == "changed", F.col("__least"))
        .when(F.col("status") == "intact", F.col("__least"))
    )
    return g.select("row_key", "source_cpf", copy_cpf.alias("copy_cpf"), "status")


def leading_zero_loss(rows: DataFrame, copies: DataFrame) -> DataFrame:
    """Source rows per status; all four statuses always present."""
    g = leading_zero_verdicts(rows, copies).groupBy("status").agg(F.count(F.lit(1)).alias("rows"))
    labels = _all_labels(rows.sparkSession, "status", LOSS_STATUSES)
    return labels.join(g, "status", "left").select("status", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def leading_zero_loss_rows(rows: DataFrame, copies: DataFrame) -> DataFrame:
    """The source rows whose copy is not intact, with both values."""
    return leading_zero_verdicts(rows, copies).where(F.col("status") != "intact")
