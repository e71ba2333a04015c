"""The audit vocabulary.

``policy_terms`` rows carry a ``rule_kind``: ``column_name`` and ``comment``
terms find personal data (each with its ``pii_class``), ``export_fragment``
terms mark tables that feed partner systems, and ``excluded_schema`` terms
name system schemas the documentation report leaves out.  Terms stay in a
DataFrame and reach the operators through joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.functions.keys import table_key
from govlens.functions.matching import contains_join

COLUMN_NAME = "column_name"
COMMENT = "comment"
EXPORT_FRAGMENT = "export_fragment"
EXCLUDED_SCHEMA = "excluded_schema"

# The identifier class the consumer audit follows.
AUDIT_CLASS = "cpf"

# Label written for a table whose name marks it as an export.
EXPORT_CHANNEL = "csv_or_api"


def terms(policy: DataFrame, rule_kind: str, pii_class: str | None = None, any_class: bool = False) -> DataFrame:
    """Distinct ``(term, pii_class)`` of one rule kind, terms lower-cased.

    With ``pii_class`` only that class; with ``any_class`` every row whose class
    is set; otherwise every row of the kind.
    """
    t = policy.where(F.col("rule_kind") == rule_kind)
    if pii_class is not None:
        t = t.where(F.col("pii_class") == pii_class)
    elif any_class:
        t = t.where(F.col("pii_class").isNotNull())
    return t.select(F.lower("term").alias("term"), "pii_class").where(F.col("term").isNotNull()).distinct()


def exclude_schemas(df: DataFrame, policy: DataFrame, schema_col: str = "table_schema") -> DataFrame:
    """Drop rows whose schema equals an excluded schema exactly; null schemas drop too."""
    excluded = (
        policy.where(F.col("rule_kind") == EXCLUDED_SCHEMA)
        .select(F.col("term").alias("__excluded"))
        .where(F.col("__excluded").isNotNull())
        .distinct()
    )
    kept = df.where(F.col(schema_col).isNotNull())
    return kept.join(excluded, F.col(schema_col) == F.col("__excluded"), "left_anti")


def export_fragment_match(df: DataFrame, policy: DataFrame, key_col: str, how: str = "inner") -> DataFrame:
    """Rows of ``df`` whose lower-cased ``key_col`` contains an export fragment, with the fragment.

    One row per (input row, matching fragment); ``how='left'`` keeps unmatched
    rows once with a null ``fragment``.
    """
    frags = terms(policy, EXPORT_FRAGMENT).select(F.col("term").alias("fragment"))
    lowered = df.withColumn("__key_lc", F.lower(F.col(key_col)))
    return contains_join(lowered, "__key_lc", frags, term_col="fragment", how=how).drop("__key_lc")


def with_table_key(df: DataFrame, out: str = "table_key") -> DataFrame:
    """Append the lower-cased qualified key of ``table_catalog.table_schema.table_name``."""
    return df.withColumn(out, table_key("table_catalog", "table_schema", "table_name"))
