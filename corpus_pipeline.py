"""Raw documents to a training mix: quality, exact copies, near copies, benchmark leaks, then source weights.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before
it kept and ``folder`` holds the other tables, and returns the documents it
keeps with their columns unchanged.  The last one returns the passages that the
mix draws from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlens.llm import decontamination, exact_dedup, quality, simhash, source_mix
from govlens.llm.tables import last_table_kept, row_key, table, written


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key (``row_key``) is in ``dropped``, a table of one column."""
    keys = written(dropped.toDF("dropped_row").distinct(), "dropped-documents")
    return docs.join(keys, row_key() == F.col("dropped_row"), "left_anti")


def _one_row_per_text_and_id(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each doc_id and text, a null text counting as empty; rows without a doc_id share one.

    Only such repeated rows are moved, and each task keeps one of them before they meet.
    """
    repeated = written(docs.groupBy(row_key().alias("repeated_row")).count().where("count > 1").select("repeated_row"), "repeated-rows")
    same = row_key() == F.col("repeated_row")
    row = F.struct(*docs.columns)
    single = docs.join(repeated, same, "left_semi").groupBy(row_key().alias("repeated_row")).agg(F.max_by(row, F.to_json(row)).alias("row"))
    return docs.join(repeated, same, "left_anti").unionByName(single.select("row.*"))


def _keyed(docs: DataFrame) -> DataFrame:
    """(doc_id, text), where doc_id is the row's key, so that rows which share a doc_id or have none are judged one by one."""
    return docs.select(row_key().alias("doc_id"), "text")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts, trained on the labels of the folder."""
    return quality.keep_good(docs, quality.train(docs, table(spark, folder, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with identical texts, the one with the largest doc_id; different texts that share a doc_id all stay."""
    docs = _one_row_per_text_and_id(docs)
    return _without(docs, exact_dedup.find_copies(docs).where("not kept").select(row_key(F.col("text_sha256"))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id; one without a doc_id stays only if all are."""
    groups = simhash.near_duplicates(_keyed(docs)).select(F.col("doc_id").alias("row"), "component_id")
    ids = docs.select(row_key().alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
    members = written(groups.join(ids, "row"), "near-copies")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")).select("first.row")
    return _without(docs, members.select("row").join(first, "row", "left_anti"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return _without(docs, decontamination.find_leaks(_keyed(docs), table(spark, folder, "benchmark")).select("doc_id"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix itself: a row for each passage drawn, as often as it is drawn, with its words as text.

    start_word is the passage's place in its document, and size, source_size, target and taken
    are those of the document and its source; these replace columns of the same name.  All other
    columns are the document's.
    """
    mixed = source_mix.mix_sources(docs).where("taken > 0").drop("doc_id").withColumnRenamed("row", "mixed_row")
    added = ["size", "source_size", "target", "taken"]
    kept = [c for c in docs.columns if c not in (*added, "start_word")]
    texts = docs.select(*kept, row_key().alias("text_row")).join(mixed, F.col("text_row") == F.col("mixed_row"))
    passages = texts.select(*kept, *added, F.explode_outer(source_mix.drawn_texts(F.col("text"), F.col("drawn"))).alias("passage"))
    return passages.select(*[F.col("passage.text").alias("text") if c == "text" else c for c in kept], *added, "passage.start_word")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each one's result written before the next reads it.

    A stage's own intermediate tables are removed when its result is written, the
    results of the earlier stages when the last one is.
    """
    docs = table(spark, folder, "documents")
    with last_table_kept(spark):
        for name, stage in STAGES:
            with last_table_kept(spark):
                docs = written(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
