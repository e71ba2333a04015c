"""Sorted columns of a large table as plain arrays on shared disk, which tasks memory-map.

A table sorted across its partitions is written as one folder per partition, with a
file of numbers per column.  Reading maps the files, so tasks share the pages that they
touch and hold nothing else.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

from govlens.sources.storage import fresh_dir


def array_folder(spark: SparkSession, name: str) -> str:
    """A new folder for arrays under the shared checkpoint folder, which must be mounted on all machines to be mapped."""
    path = urlparse(fresh_dir(spark, name))
    if path.scheme not in ("", "file"):
        raise RuntimeError(f"memory-mapped arrays need a spark.checkpoint.dir that is mounted as a folder, not {path.scheme}://")
    return path.path


class ArrayWriter:
    """Appends the columns of one partition; the partition appears under its number once it is complete, so a repeated task does no harm."""

    def __init__(self, folder: str):
        self.done = os.path.join(folder, f"part-{TaskContext.get().partitionId():08d}")
        self.path = f"{self.done}.{uuid.uuid4().hex}"
        self.files = {}

    def add(self, **columns: np.ndarray) -> None:
        for name, values in columns.items():
            if name not in self.files:
                os.makedirs(self.path, exist_ok=True)
                self.files[name] = open(os.path.join(self.path, f"{name}.{values.dtype.name}"), "wb")
            values.tofile(self.files[name])

    def close(self) -> None:
        for file in self.files.values():
            file.close()
        if self.files and not os.path.isdir(self.done):
            os.rename(self.path, self.done)


def write_arrays(folder: str):
    """A function for ``mapInArrow`` that writes all columns, which must not be null, and returns the number of rows."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, rows = ArrayWriter(folder), 0
        for batch in batches:
            if batch.num_rows:
                out.add(**{name: batch.column(i).to_numpy() for i, name in enumerate(batch.schema.names)})
                rows += batch.num_rows
        out.close()
        yield pa.RecordBatch.from_arrays([pa.array([rows])], ["rows"])

    return write


@lru_cache(maxsize=16)
def mapped(folder: str) -> list[dict[str, np.ndarray]]:
    """The columns of each partition in order, memory-mapped."""
    parts = sorted(p for p in os.listdir(folder) if "." not in p) if os.path.isdir(folder) else []
    return [
        {(column := file.split("."))[0]: np.memmap(os.path.join(folder, part, file), dtype=column[1], mode="r") for file in os.listdir(os.path.join(folder, part))}
        for part in parts
    ]
