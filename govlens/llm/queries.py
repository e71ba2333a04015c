"""The corpus operators as queries over a folder of tables: each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlens.llm import (
    decontamination, exact_dedup, language_model, license_scan, personal_data, quality, ranked_search, secret_scan, simhash, source_mix, substring_dedup,
)
from govlens.llm.tables import table


def substring_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of 50 words that an earlier document holds are removed."""
    return substring_dedup.remove_repeats(table(spark, folder, "documents")).drop("kept_text")


def source_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    """Which words of each document a weighted mix of the sources takes, and how many."""
    return source_mix.mix_sources(table(spark, folder, "documents"))


def quality_query(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels; held_out marks the rest."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    net = quality.train(documents, table(spark, folder, "labels"), usable=~held_out)
    return quality.score(documents, net).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def exact_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which one of its identical copies stays."""
    return exact_dedup.find_copies(table(spark, folder, "documents"))


def simhash_query(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its SimHash fingerprint and its group of near duplicates."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def license_query(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences each document states, and where."""
    return license_scan.find_licenses(table(spark, folder, "documents"), license_scan.notice_templates(spark))


def secret_query(spark: SparkSession, folder: str) -> DataFrame:
    """Places of passwords, keys and tokens in each document."""
    return secret_scan.secret_report(table(spark, folder, "documents"))


def personal_data_query(spark: SparkSession, folder: str) -> DataFrame:
    """Places of addresses, numbers and learned identifiers of people in each document."""
    return personal_data.personal_data_report(table(spark, folder, "documents"))


def decontamination_query(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items leaked into which documents."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def language_model_query(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a language model learned from four fifths of them; held_out marks the rest."""
    documents = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    model = language_model.train(documents.where(~held_out))
    return language_model.score(documents, model).withColumn("held_out", held_out)


def ranked_search_query(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
