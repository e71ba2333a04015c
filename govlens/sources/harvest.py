"""Column metadata harvested from the footers of a Parquet lake.

Lakes without a catalog service still carry a schema in every Parquet footer.
The file listing comes from Spark's ``binaryFile`` source with only the
``path`` column selected, so file contents are never read; the listing is
spread over tasks and each task opens only the footers of its own files with
PyArrow.  A table is a file (named after the file) or, for Spark-style folders
of part files, the folder (named after the folder); part files of one table
are merged to one row per column.

Types are written as a catalog writes Spark type names: ``STRING``, ``LONG``
for 64-bit integers, ``INT``, ``TIMESTAMP`` for time-zone-adjusted and
``TIMESTAMP_NTZ`` for local timestamps, ``ARRAY``, ``STRUCT``, ``MAP`` and so
on.  A footer written by Spark carries the exact Spark schema with column
comments; it is preferred when present.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Iterator
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HARVEST_SCHEMA = (
    "table_catalog string, table_schema string, table_name string, column_name string, "
    "ordinal_position int, data_type string, comment string"
)

SPARK_ROW_METADATA = b"org.apache.spark.sql.parquet.row.metadata"

# Spark's JSON names of atomic types, and the name a catalog lists for each.
SPARK_TYPE_NAMES = {
    "string": "STRING", "long": "LONG", "integer": "INT", "short": "SHORT", "byte": "BYTE",
    "double": "DOUBLE", "float": "FLOAT", "boolean": "BOOLEAN", "binary": "BINARY", "date": "DATE",
    "timestamp": "TIMESTAMP", "timestamp_ntz": "TIMESTAMP_NTZ", "void": "VOID", "variant": "VARIANT",
}


def spark_json_type_name(t) -> str:
    """Catalog type name of one field type from Spark's JSON schema."""
    if isinstance(t, dict):
        return {"array": "ARRAY", "struct": "STRUCT", "map": "MAP", "udt": "UDT"}.get(t.get("type"), "UNKNOWN")
    if t.startswith("decimal"):
        return "DECIMAL"
    if t.startswith(("varchar", "char")):
        return "STRING"
    return SPARK_TYPE_NAMES.get(t, t.upper())


def arrow_type_name(t) -> str:
    """Catalog type name of an Arrow type, as Spark reads that Parquet column."""
    import pyarrow.types as pt

    if pt.is_dictionary(t):
        return arrow_type_name(t.value_type)
    checks = (
        (pt.is_string, "STRING"), (pt.is_large_string, "STRING"), (pt.is_int64, "LONG"), (pt.is_int32, "INT"),
        (pt.is_int16, "SHORT"), (pt.is_int8, "BYTE"), (pt.is_uint8, "SHORT"), (pt.is_uint16, "INT"),
        (pt.is_uint32, "LONG"), (pt.is_uint64, "DECIMAL"), (pt.is_float64, "DOUBLE"), (pt.is_float32, "FLOAT"),
        (pt.is_float16, "FLOAT"), (pt.is_boolean, "BOOLEAN"), (pt.is_binary, "BINARY"),
        (pt.is_large_binary, "BINARY"), (pt.is_fixed_size_binary, "BINARY"), (pt.is_date, "DATE"),
        (pt.is_decimal, "DECIMAL"), (pt.is_list, "ARRAY"), (pt.is_large_list, "ARRAY"),
        (pt.is_fixed_size_list, "ARRAY"), (pt.is_struct, "STRUCT"), (pt.is_map, "MAP"), (pt.is_null, "VOID"),
    )
    if pt.is_timestamp(t):
        return "TIMESTAMP" if t.tz is not None else "TIMESTAMP_NTZ"
    for check, name in checks:
        if check(t):
            return name
    return str(t).upper()


def table_name_of(path: str) -> str:
    """The table a file belongs to, without extension: the folder above part files and partition folders, else the file itself."""
    parent, base = os.path.split(path.rstrip("/"))
    while base.startswith("part-") or "=" in base or "=" in os.path.basename(parent):
        parent, base = os.path.split(parent)
    return os.path.splitext(base)[0]


def footer_columns(path: str) -> list[tuple[str, int, str, str | None]]:
    """``(column_name, ordinal_position, data_type, comment)`` of one Parquet file's top-level columns."""
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    u = urlparse(path)
    if u.scheme in ("", "file"):
        fs, local = pafs.LocalFileSystem(), u.path
    else:
        fs, local = pafs.FileSystem.from_uri(path)
    with fs.open_input_file(local) as f:
        schema = pq.read_schema(f)
    meta = schema.metadata or {}
    if SPARK_ROW_METADATA in meta:
        fields = json.loads(meta[SPARK_ROW_METADATA])["fields"]
        return [
            (fd["name"], i, spark_json_type_name(fd["type"]), (fd.get("metadata") or {}).get("comment"))
            for i, fd in enumerate(fields)
        ]
    out = []
    for i, field in enumerate(schema):
        m = field.metadata or {}
        comment = m.get(b"comment")
        out.append((field.name, i, arrow_type_name(field.type), comment.decode() if comment else None))
    return out


def _harvest_batches(catalog: str, schema: str):
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            rows = {k: [] for k in ("table_catalog", "table_schema", "table_name", "column_name",
                                    "ordinal_position", "data_type", "comment")}
            for path in batch.column("path").to_pylist():
                table = table_name_of(path)
                for name, pos, dtype, comment in footer_columns(path):
                    for k, v in zip(rows, (catalog, schema, table, name, pos, dtype, comment)):
                        rows[k].append(v)
            yield pa.RecordBatch.from_pydict(
                rows,
                schema=pa.schema([
                    ("table_catalog", pa.string()), ("table_schema", pa.string()), ("table_name", pa.string()),
                    ("column_name", pa.string()), ("ordinal_position", pa.int32()), ("data_type", pa.string()),
                    ("comment", pa.string()),
                ]),
            )

    return run


def harvest_lake_catalog(
    spark: SparkSession,
    paths: str | list[str],
    catalog: str = "lake",
    schema: str = "default",
    files_per_task: int = 64,
) -> DataFrame:
    """One row per top-level column of each Parquet table under ``paths`` (files, folders or globs)."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(paths)
        .select("path")
    )
    # Ship this module's code with the task, so executors need not have the package installed.
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    # Spread the listing so footers are opened in parallel, a bounded number per task.
    n_files = listing.count()
    spread = listing.repartition(max(1, -(-n_files // files_per_task)), "path")
    cols = spread.mapInArrow(_harvest_batches(catalog, schema), HARVEST_SCHEMA)
    merged = cols.groupBy("table_catalog", "table_schema", "table_name", "column_name").agg(
        F.min(F.struct("ordinal_position", "data_type", "comment")).alias("__c")
    )
    return merged.select(
        "table_catalog", "table_schema", "table_name", "column_name",
        F.col("__c.ordinal_position").alias("ordinal_position"), F.col("__c.data_type").alias("data_type"),
        F.col("__c.comment").alias("comment"),
    )
