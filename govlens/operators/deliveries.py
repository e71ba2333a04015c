"""Identifiers as their consumers hold them: where a person's data lies, and what was lost on the way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlens.operators.graph import edge_set

IDENTIFIER_DIGITS = 11


def canonical_identifier(value: Column) -> Column:
    """The digits of an identifier, filled up with leading zeros; null where there are none, too many or only zeros.

    Formatted, padded and numeric copies of one identifier agree.
    """
    digits = F.regexp_replace(value, "[^0-9]", "")
    return F.when(F.length(digits).between(1, IDENTIFIER_DIGITS) & digits.rlike("[1-9]"), F.lpad(digits, IDENTIFIER_DIGITS, "0"))


def data_subject_locations(identifiers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per identifier: its rows in the source and the names of all consumer tables that hold it in any format."""
    identifier = canonical_identifier(F.col("cpf")).alias("identifier")
    held = identifiers.select(identifier, F.lit(1).alias("n"), F.lit(None).cast("string").alias("consumer")).unionByName(
        deliveries.select(identifier, F.lit(0).alias("n"), F.lower("consumer_table").alias("consumer"))
    )
    return held.where("identifier is not null").groupBy("identifier").agg(
        F.sum("n").cast("bigint").alias("source_rows"), F.sort_array(F.collect_set("consumer")).alias("consumer_tables")
    )


def identifier_loss_by_edge(deliveries: DataFrame, identifiers: DataFrame, lineage: DataFrame) -> DataFrame:
    """Per source and consumer table: how many delivered identifiers are intact, lost leading zeros, changed or went missing.

    A row delivered several times counts once, by its best copy.  ``in_lineage``
    tells whether the lineage log knows the flow.
    """
    source = identifiers.select("row_key", F.col("cpf").alias("source_cpf"))
    bare = F.when(F.startswith("source_cpf", F.lit("0")), F.regexp_replace("source_cpf", "^0+", ""))
    per_row = (
        deliveries.select(F.lower("source_table").alias("source_key"), F.lower("consumer_table").alias("consumer_key"), "row_key", "cpf")
        .join(source, "row_key").groupBy("source_key", "consumer_key", "row_key").agg(
            F.bool_and(F.col("cpf").isNull()).alias("missing"),
            F.coalesce(F.bool_or(F.col("cpf") == F.col("source_cpf")), F.lit(False)).alias("intact"),
            F.coalesce(F.bool_or(F.col("cpf") == bare), F.lit(False)).alias("bare"),
        )
    )
    status = F.when(F.col("missing"), "missing").when(F.col("intact"), "intact").when(F.col("bare"), "zeros_lost").otherwise("changed")
    edges = per_row.groupBy("source_key", "consumer_key").agg(
        F.count("*").alias("rows"), *[F.count_if(status == s).alias(s) for s in ("intact", "zeros_lost", "changed", "missing")]
    )
    known = edge_set(lineage).withColumn("__known", F.lit(True))
    return edges.join(known, ["source_key", "consumer_key"], "left").select(*edges.columns, F.col("__known").isNotNull().alias("in_lineage"))
