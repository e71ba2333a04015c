"""Reading the corpus tables, and written intermediate tables that survive lost executors."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from govlens.sources.storage import fresh_dir


# Folders that ``written`` made since the innermost open ``last_table_kept`` began.
_made: ContextVar[list[str] | None] = ContextVar("_made", default=None)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``, which may lie in any store that Spark reads."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def texts_by_row(documents: DataFrame) -> DataFrame:
    """(row, text) of each document, a null text as an empty one.

    ``row`` holds the doc_id and a hash of the text, so rows that share a doc_id
    or have none are still told apart when results are joined back to them.
    """
    text = F.coalesce("text", F.lit(""))
    return documents.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("version")).alias("row"), text.alias("text"))


def row_key(text_sha256: Column | None = None) -> Column:
    """A 64-bit key of doc_id and text, a null text counting as empty: it tells rows apart that share a doc_id or have none.

    Where only the text's SHA-256 is at hand, it gives the same key.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")), 256) if text_sha256 is None else text_sha256
    return F.xxhash64(F.col("doc_id").cast("long"), digest)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps then read a file instead of repeating the work, a lost executor
    costs nothing that was already written, and the planner knows the real size.
    """
    path = fresh_dir(df.sparkSession, name)
    if (made := _made.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def last_table_kept(spark: SparkSession) -> Iterator[None]:
    """Removes, at its end, every table that ``written`` made inside it but the last one, which holds the result.

    After an error all of them go.  It may be nested: the table that an inner one keeps belongs to the outer one.
    """
    outer, made = _made.get(), []
    before = _made.set(made)
    try:
        yield
        kept = made[-1:]
        if outer is not None:
            outer += kept
    except BaseException:
        kept = []
        raise
    finally:
        _made.reset(before)
        for folder in made:
            if folder not in kept:
                path = spark._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
