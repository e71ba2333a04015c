"""Removal of long passages that an earlier document already holds.

Seed and extend.  Every window of ``length`` words has a seed: the smallest
hash among the ``seed_words``-grams inside it (winnowing).  The seed depends on
the window's words alone, so two documents that share a window share its seed.
Neighbouring windows with one seed form a run.

1. Runs are grouped by seed and by the hash of all the words they span, the
   widest extension of the seed to both sides.  Where an earlier document has
   the same run, the whole run is a repeat.
2. Only where a seed occurs in differing surroundings is it extended window by
   window, once for each kind of surrounding, not for each pair of documents.
3. Overlapping repeats join into maximal ones, and their words are removed.

Nothing is compared pair by pair: a passage held by millions of documents costs
a row for each occurrence, summed up before the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.llm.hashing import run_hashes, word_hashes
from govlens.llm.tables import written

LENGTH = 50
SEED_WORDS = 15


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    reach, low = 1, values
    while 2 * reach <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def window_seeds(words: np.ndarray, length: int, seed_words: int) -> np.ndarray:
    """The seed of every window of ``length`` words, in order; none for a shorter text."""
    if len(words) < length:
        return np.zeros(0, dtype=np.uint64)
    at = np.arange(len(words) - seed_words + 1)
    return _lowest(run_hashes(words, at, at + seed_words), length - seed_words + 1)


def _texts(documents: DataFrame) -> DataFrame:
    """(doc_id, version, text): version, a hash of the text, tells rows with one doc_id apart."""
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.select("doc_id", F.xxhash64("text").alias("version"), "text")


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _find_runs(length: int, seed_words: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, version, text in zip(batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2)):
                words = word_hashes(text.as_py())
                seeds = window_seeds(words, length, seed_words)
                if not len(seeds):
                    continue
                start = np.concatenate(([0], np.flatnonzero(seeds[1:] != seeds[:-1]) + 1))
                stop = np.concatenate((start[1:], [len(seeds)]))
                span = run_hashes(words, start, stop + length - 1)
                out.append((np.full(len(start), doc_id), np.full(len(start), version), start.astype(np.int32), (stop - start).astype(np.int32), seeds[start], span))
            if out:
                ids, version, start, size, seed, span = (np.concatenate(x) for x in zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(version), pa.array(start), pa.array(size), _signed(seed), _signed(span)], ["doc_id", "version", "start", "windows", "seed", "span"]
                )

    return runs


def _extend(length: int, seed_words: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions, seed_of, hash_of, ends, places = [], [], [], [], [], []
            for doc_id, version, text, runs in zip(*(batch.column(i) for i in range(4))):
                words = word_hashes(text.as_py())
                seeds = window_seeds(words, length, seed_words)
                at = np.unique(np.concatenate([np.arange(r["start"], r["start"] + r["windows"]) for r in runs.as_py()]))
                window = run_hashes(words, at, at + length)
                order = np.argsort(window, kind="stable")
                first = np.flatnonzero(np.concatenate(([True], window[order][1:] != window[order][:-1])))
                ids.append(np.full(len(first), doc_id.as_py(), dtype=np.int64))
                versions.append(np.full(len(first), version.as_py(), dtype=np.int64))
                seed_of.append(seeds[at[order[first]]])
                hash_of.append(window[order[first]])
                places.append(at[order].astype(np.int32))
                ends.append(np.diff(np.concatenate((first, [len(at)]))))
            if ids:
                offsets = np.concatenate(([0], np.cumsum(np.concatenate(ends)))).astype(np.int32)
                starts = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(places)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(ids)), pa.array(np.concatenate(versions)), _signed(np.concatenate(seed_of)), _signed(np.concatenate(hash_of)), starts],
                    ["doc_id", "version", "seed", "window", "starts"],
                )

    return windows


def repeated_passages(documents: DataFrame, length: int = LENGTH, seed_words: int = SEED_WORDS) -> DataFrame:
    """Stretches of words (doc_id, version, start, stop) that an earlier document (smaller doc_id) also holds.

    ``documents`` has doc_id and text; version is the text's hash.  Stretches may overlap; together they
    cover exactly the windows of ``length`` words that start in an earlier document too.
    Rows without a doc_id have no place in that order and are left out.
    """
    texts = _texts(documents.where("doc_id is not null"))
    runs = written(
        texts.mapInArrow(_find_runs(length, seed_words), "doc_id long, version long, start int, windows int, seed long, span long"), "passage-runs"
    )
    kinds = runs.groupBy("seed", "span", "windows").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    seeds = kinds.groupBy("seed").agg(F.count("*").alias("kinds"), F.min("first_doc").alias("a"), F.max("last_doc").alias("b"))
    shared = seeds.where("a < b").select("seed", "kinds")
    marked = written(
        runs.join(kinds.join(shared, "seed").drop("last_doc"), ["seed", "span", "windows"])
        .where("first_doc < doc_id or kinds > 1")
        .select("doc_id", "version", "start", "windows", (F.col("first_doc") < F.col("doc_id")).alias("repeat")),
        "passage-marks",
    )
    whole = marked.where("repeat").select("doc_id", "version", "start", (F.col("start") + F.col("windows") + (length - 1)).alias("stop"))

    open_runs = marked.where("not repeat").groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    windows = written(
        texts.join(open_runs, ["doc_id", "version"]).select("doc_id", "version", "text", "runs")
        .mapInArrow(_extend(length, seed_words), "doc_id long, version long, seed long, window long, starts array<int>"),
        "passage-windows",
    )
    first = windows.groupBy("seed", "window").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where("first_doc < last_doc")
    single = (
        windows.join(first, ["seed", "window"]).where("first_doc < doc_id")
        .select("doc_id", "version", F.explode("starts").alias("start")).select("doc_id", "version", "start", (F.col("start") + length).alias("stop"))
    )
    return whole.unionByName(single)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, total, removed, kept = [], [], [], []
        for doc_id, text, spans in zip(*(batch.column(i) for i in range(3))):
            words = text.as_py().split()
            total.append(len(words))
            if spans.is_valid:
                edge = np.zeros(len(words) + 1, dtype=np.int64)
                ends = spans.values
                np.add.at(edge, ends.field("start").to_numpy(), 1)
                np.add.at(edge, ends.field("stop").to_numpy(), -1)
                gone = np.cumsum(edge[:-1]) > 0
                words = [w for w, g in zip(words, gone.tolist()) if not g]
            ids.append(doc_id.as_py())
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
             pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()), pa.array(kept, pa.binary())],
            ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"],
        )


def remove_repeats(documents: DataFrame, length: int = LENGTH, seed_words: int = SEED_WORDS) -> DataFrame:
    """Each document without the passages of ``length`` words or more that an earlier document holds.

    Returns doc_id, n_words, n_removed, kept_sha256 and kept_text (the words
    left, joined by one space).  Words are separated by ASCII white space and
    compared unchanged.  A null or empty text has no words and stays empty; a
    text shorter than ``length`` words stays whole.  Passages repeated only
    within one document stay, also where several rows share its doc_id; each
    row is cut by its own text.  Further columns of ``documents`` are ignored.
    """
    spans = repeated_passages(documents, length, seed_words).groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    return (
        _texts(documents).join(spans, ["doc_id", "version"], "left").select("doc_id", "text", "spans")
        .mapInArrow(_cut_out, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept binary")
        .select("doc_id", "n_words", "n_removed", "kept_sha256", F.col("kept").cast("string").alias("kept_text"))
    )
