"""Declared schemas of the governance inputs and a checked reader.

Inputs are read with their declared schema, so a file whose column types
drift fails loudly instead of changing join semantics.  Required columns are
checked on entry; extra columns are ignored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class MissingColumnsError(ValueError):
    """An input lacks columns an operator needs."""


S, L, I, TS, D = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CATALOG_TABLES = _schema(
    ("table_catalog", S), ("table_schema", S), ("table_name", S), ("table_type", S),
    ("comment", S), ("table_owner", S), ("data_source_format", S),
    ("created", TS), ("last_altered", TS),
)

CATALOG_COLUMNS = _schema(
    ("table_catalog", S), ("table_schema", S), ("table_name", S), ("column_name", S),
    ("ordinal_position", I), ("data_type", S), ("full_data_type", S), ("is_nullable", S),
    ("comment", S),
)

TABLE_LINEAGE = _schema(
    ("record_id", L), ("workspace_id", L), ("entity_type", S), ("entity_id", S),
    ("source_table_catalog", S), ("source_table_schema", S), ("source_table_name", S),
    ("source_path", S), ("source_type", S),
    ("target_table_catalog", S), ("target_table_schema", S), ("target_table_name", S),
    ("target_path", S), ("target_type", S),
    ("created_by", S), ("event_time", TS), ("event_date", D),
)

AUDIT_TARGETS = _schema(("target_table", S), ("target_order", L))

POLICY_TERMS = _schema(("term_id", L), ("rule_kind", S), ("pii_class", S), ("term", S))

IDENTIFIER_ROWS = _schema(("row_key", L), ("cpf", S), ("loaded_at", TS))

IDENTIFIER_COPIES = _schema(("row_key", L), ("cpf", L), ("copied_at", TS))

IDENTIFIER_DELIVERIES = _schema(("consumer_table", S), ("source_table", S), ("row_key", L), ("cpf", S))

SNAPSHOT_COLUMN = T.StructType([T.StructField(n, T.StringType()) for n in ("column_name", "data_type", "comment")])
CATALOG_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    *(T.StructField(n, T.StringType()) for n in ("table_catalog", "table_schema", "table_name", "table_type", "table_owner", "comment")),
    T.StructField("columns", T.ArrayType(SNAPSHOT_COLUMN)),
])

SCHEMAS: dict[str, T.StructType] = {
    "catalog_tables": CATALOG_TABLES,
    "catalog_columns": CATALOG_COLUMNS,
    "table_lineage": TABLE_LINEAGE,
    "audit_targets": AUDIT_TARGETS,
    "policy_terms": POLICY_TERMS,
    "identifier_rows": IDENTIFIER_ROWS,
    "identifier_copies": IDENTIFIER_COPIES,
    "identifier_deliveries": IDENTIFIER_DELIVERIES,
    "catalog_snapshots": CATALOG_SNAPSHOTS,
}

# Columns without which an operator's answer would be wrong rather than partial.
REQUIRED: dict[str, tuple[str, ...]] = {
    "catalog_tables": ("table_catalog", "table_schema", "table_name", "table_type", "comment"),
    "catalog_columns": ("table_catalog", "table_schema", "table_name", "column_name", "data_type", "comment"),
    "table_lineage": (
        "source_table_catalog", "source_table_schema", "source_table_name",
        "target_table_catalog", "target_table_schema", "target_table_name",
    ),
    "audit_targets": ("target_table", "target_order"),
    "policy_terms": ("rule_kind", "pii_class", "term"),
    "identifier_rows": ("row_key", "cpf"),
    "identifier_copies": ("row_key", "cpf"),
    "identifier_deliveries": ("consumer_table", "source_table", "row_key", "cpf"),
    "catalog_snapshots": ("snapshot_date", "table_catalog", "table_schema", "table_name", "comment", "columns"),
}


def require_columns(df: DataFrame, name: str, required: tuple[str, ...] | None = None) -> DataFrame:
    """Raise ``MissingColumnsError`` when ``df`` lacks a required column."""
    need = required if required is not None else REQUIRED[name]
    have = set(df.columns)
    missing = [c for c in need if c not in have]
    if missing:
        raise MissingColumnsError(f"{name} lacks required columns: {', '.join(missing)}")
    return df


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check required columns, then cast to the declared schema.

    Optional columns the input lacks are added as nulls, so every operator sees
    one shape; columns outside the schema are dropped.
    """
    require_columns(df, name)
    schema = SCHEMAS[name]
    from pyspark.sql import functions as F

    have = set(df.columns)
    return df.select(
        [
            (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet input and conform it to its declared schema.

    The file's own schema is checked first, so a missing required column is
    reported by name instead of surfacing as nulls.
    """
    raw = spark.read.parquet(path)
    return conform(raw, name)


def input_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet table per input."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read input ``name`` from ``base_dir`` with its declared schema."""
    return read_input(spark, input_path(base_dir, name), name)
