"""Ranked lexical search: the highest-scoring documents of each query, found without scoring every document in full.

A document's score is the sum over the query's terms of the term's weight
times how strongly the document is about it.  Each term has a list of its
documents, highest contribution first, and the lists are read from the top in
levels, each of which reaches down to a quarter of the contribution of the one before.
After a level,

* what a document has collected is the lower end of its score, and
* that plus the most that unread entries can still add is the upper end.

Documents whose upper end lies below the lower end of the query's k-th document
are dropped.  Once even an unread document cannot reach the k-th, no further ones
are let in, and the rest of the lists is read for the remaining candidates only,
so that all scores, ranks and ties are final.  No list is ever looked up by
document.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from govlens.llm.tables import written
from govlens.sources.storage import fresh_dir

TOP = 20
# Terms of queries that are searched at once; every task holds these.
BLOCK_TERMS = 500_000
_TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_DOCUMENT = -1


def text_terms(text: bytes) -> list[str]:
    """Runs of letters and digits, any character beyond ASCII included; only A-Z are lower-cased."""
    return _TERM.findall(text.lower().decode("utf-8", "replace"))


def query_terms(queries: DataFrame) -> DataFrame:
    """(item_id, term, times) of each query; exact repeats of a row count once, other rows of an item_id are put together."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *t) for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for t in Counter(text_terms(text)).items()]
            yield pa.RecordBatch.from_pylist([dict(zip(("item_id", "term", "times"), f)) for f in found], pa.schema([("item_id", pa.int64()), ("term", pa.string()), ("times", pa.int64())]))

    texts = queries.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text")).distinct()
    return texts.mapInArrow(split, "item_id long, term string, times long").groupBy("item_id", "term").agg(F.sum("times").alias("times"))


def _entries(documents: DataFrame, terms: list[str]) -> DataFrame:
    """(row, doc_id, size, term, tf): how often each document holds each of ``terms``, given by position; an entry of term -1 for every document with any term at all."""
    place = {t: i for i, t in enumerate(terms)}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            which, size, term, tf = [], [], [], []
            for i, text in enumerate(batch.column(2)):
                found = text_terms(text.as_py())
                if not found:
                    continue
                held = Counter(map(place.get, found))
                held.pop(None, None)
                which.append(np.full(len(held) + 1, i))
                size.append(np.full(len(held) + 1, len(found)))
                term += [_DOCUMENT, *held]
                tf += [0, *held.values()]
            if which:
                rows = np.concatenate(which)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)), pa.array(np.concatenate(size)), pa.array(term, pa.int32()), pa.array(tf, pa.int64())],
                    ["row", "doc_id", "size", "term", "tf"],
                )

    texts = documents.where("text is not null").select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(read, "row long, doc_id long, size long, term int, tf long")


def impact_lists(documents: DataFrame, terms: list[str]) -> DataFrame:
    """(level, term, impact, row, doc_id): the lists of ``terms``, written by level and within it in order of falling impact.

    ``impact`` is what the entry adds to a score, ``level`` half its number of binary digits, rounded up.
    """
    entries = written(_entries(documents, terms), "search-entries")
    count, total = entries.where(F.col("term") == _DOCUMENT).agg(F.count("*"), F.sum("size")).first()
    held = entries.where(F.col("term") != _DOCUMENT)
    weight = F.floor(1000 * F.log(F.lit(2.0 * count + 2) / (2 * F.col("df") + 1)))
    weights = held.groupBy("term").agg(F.count("*").alias("df")).select("term", weight.alias("weight"))
    length = F.expr(f"75 + (25 * size * {count}L) div {total or 1}L")
    impact = F.col("weight") * F.expr("(1000000000L * tf) div (1000 * tf + 12 * length)")
    lists = held.withColumn("length", length).join(F.broadcast(weights), "term").select("term", impact.alias("impact"), "row", "doc_id").where("impact > 0")  # a row for each of ``terms``
    path = fresh_dir(documents.sparkSession, "impact-lists")
    levels = lists.withColumn("level", F.ceil(F.length(F.bin("impact")) / 2).cast("int"))
    levels.sortWithinPartitions("level", "term", F.desc("impact")).write.partitionBy("level").parquet(path)
    return documents.sparkSession.read.schema(levels.schema).parquet(path)


def _best(scores: DataFrame, top: int) -> DataFrame:
    """The ``top`` rows of each item, with their rank; equal scores by doc_id."""
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "row")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(documents: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of each query with a score above zero, equal scores by ascending doc_id.

    Weights fall with the number of documents that hold a term; repeats of a term in a
    document count less and less, and the more so the longer the document.  Null and
    empty texts have no terms; queries without terms or item_id find nothing.  Every
    row of ``documents`` is a document of its own.  Other columns are ignored.
    """
    wanted = written(query_terms(queries), "query-terms")
    blocks = max(1, math.ceil(wanted.count() / BLOCK_TERMS))
    parts = [_search_block(documents, wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), top) for b in range(blocks)]
    return reduce(DataFrame.unionByName, parts)


def _search_block(documents: DataFrame, wanted: DataFrame, top: int) -> DataFrame:
    spark = documents.sparkSession
    terms = sorted(r[0] for r in wanted.select("term").distinct().collect())  # about BLOCK_TERMS at most
    places = spark.createDataFrame(list(enumerate(terms)), "place int, term string")
    asked = written(wanted.join(places, "term").select("item_id", F.col("place").alias("term"), "times"), "asked-terms")
    lists = impact_lists(documents, terms)
    ranges = written(lists.groupBy("term").agg(F.min("impact").alias("least"), F.max("impact").alias("most")), "list-ranges")
    levels = sorted((r[0] for r in lists.select("level").distinct().collect()), reverse=True)  # 32 at most

    scores = spark.createDataFrame([], "item_id long, row long, doc_id long, score long")
    still_open = asked
    for at, level in enumerate(levels):
        entries = lists.where(F.col("level") == level)
        let_in = entries.join(F.broadcast(still_open), "term").select("item_id", "row", "doc_id", (F.col("times") * F.col("impact")).alias("score"))
        closed = asked.join(still_open.select("item_id").distinct(), "item_id", "left_anti")
        collected = scores.unionByName(let_in).unionByName(_for_candidates(entries, scores, closed))
        scores = written(collected.groupBy("item_id", "row", "doc_id").agg(F.sum("score").alias("score")), "search-scores")

        # The most that a document can still collect: unread entries lie below the level.
        below = (1 << 2 * (level - 1)) - 1
        unread = asked.join(ranges, "term").where(F.col("least") <= below).groupBy("item_id").agg(F.sum(F.col("times") * F.least("most", F.lit(below))).alias("unread"))
        kth = _best(scores, top).where(F.col("rank") == top).select("item_id", F.col("score").alias("kth"))
        state = written(asked.select("item_id").distinct().join(unread, "item_id", "left").join(kth, "item_id", "left").fillna(0, ["unread", "kth"]), "search-state")
        scores = scores.join(F.broadcast(state), "item_id").where(F.col("score") + F.col("unread") >= F.col("kth")).select(*scores.columns)
        still_open = asked.join(state.where("unread > 0 and unread >= kth").select("item_id"), "item_id")
        if still_open.isEmpty():
            rest = _for_candidates(lists.where(F.col("level") < level), scores, asked)
            scores = scores.unionByName(rest).groupBy("item_id", "row", "doc_id").agg(F.sum("score").alias("score"))
            break
    return _best(scores, top).select("item_id", "rank", "doc_id", "score")


def _for_candidates(entries: DataFrame, scores: DataFrame, asked: DataFrame) -> DataFrame:
    """What ``entries`` add to documents that ``scores`` already holds, for the queries in ``asked``."""
    known = scores.select("item_id", "row")
    return entries.join(known, "row").join(asked, ["item_id", "term"]).select("item_id", "row", "doc_id", (F.col("times") * F.col("impact")).alias("score"))
