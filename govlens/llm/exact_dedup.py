"""Exact duplicates through an extendible-hash index on shared files.

The index maps the 64-bit hash of a text to the chain of different texts with that
hash.  Its directory starts with one bucket; a bucket with more than ``capacity``
keys is split by the next bit of the hash, which doubles the directory where needed,
until every bucket fits or ``MAX_DEPTH`` bits are used.  The bucket sizes come
from one count of keys by their first ``MAX_DEPTH`` bits, at most 65,536
numbers, so the directory is settled before any text is moved.

Each text goes to the task that owns its bucket, a range of keys.  There it enters
the chain of its key by its bytes, so a hash collision never joins two different
texts.  Keys held by more than one document in 100,000 are crowded: their copies
are summed up by the tasks that read them, and only the sums go to the bucket.  A text
that a third of all documents share is then one row for each of these tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.llm.tables import written

CAPACITY = 1_024
MAX_DEPTH = 16
CROWDED_SHARE = 100_000  # at most this many keys can be crowded
CROWDED_ROWS = 100


def bucket_directory(keys_by_slot: dict[int, int], capacity: int = CAPACITY, max_depth: int = MAX_DEPTH) -> list[tuple[int, int, int]]:
    """Buckets (first slot, last slot, depth) after splitting all that hold more than ``capacity`` keys.

    ``keys_by_slot`` counts keys by their first ``max_depth`` bits.  A bucket of
    depth d owns the slots that begin with the same d bits.
    """
    done, split = [], [(0, (1 << max_depth) - 1, 0)]
    sums = [0]
    for slot in range(1 << max_depth):
        sums.append(sums[-1] + keys_by_slot.get(slot, 0))
    while split:
        low, high, depth = split.pop()
        if sums[high + 1] - sums[low] <= capacity or low == high:
            done.append((low, high, depth))
        else:
            half = (low + high) // 2
            split += [(half + 1, high, depth + 1), (low, half, depth + 1)]
    return done


def build_index(texts: DataFrame, keys: DataFrame, capacity: int = CAPACITY, crowded_rows: int = CROWDED_ROWS) -> DataFrame:
    """The written index of ``texts`` (doc_id, text): one row per different text with bucket, key, text_sha256, keep_id and group_size.

    ``keys`` counts the documents of each key: key, rows.  A key is crowded if it has more than
    ``crowded_rows`` documents and more than one in ``CROWDED_SHARE`` of all.
    """
    spark = texts.sparkSession
    slot = F.shiftrightunsigned("key", 64 - MAX_DEPTH)
    sizes = keys.groupBy(slot.alias("slot")).agg(F.count("*").alias("keys"), F.sum("rows").alias("rows")).collect()  # 2**MAX_DEPTH rows at most
    buckets = bucket_directory({r["slot"]: r["keys"] for r in sizes}, capacity)
    ranges = spark.createDataFrame([(i, low, high) for i, (low, high, _) in enumerate(buckets)], "bucket int, low long, high long")
    directory = ranges.select("bucket", F.explode(F.sequence("low", "high")).alias("slot"))
    crowded = keys.where(F.col("rows") > max(crowded_rows, sum(r["rows"] for r in sizes) // CROWDED_SHARE)).select("key")

    keyed = texts.select(F.xxhash64("text").alias("key"), "text", "doc_id")
    single = keyed.join(F.broadcast(crowded), "key", "left_anti").select("key", "text", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    summed = keyed.join(F.broadcast(crowded), "key", "left_semi").groupBy("key", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    placed = single.unionByName(summed).withColumn("slot", slot).join(F.broadcast(directory), "slot")
    chains = placed.repartition("bucket").groupBy("bucket", "key", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    return written(chains.select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "hash-index")


def find_copies(documents: DataFrame, capacity: int = CAPACITY, crowded_rows: int = CROWDED_ROWS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Documents with identical texts form a group; the one with the largest
    doc_id stays.  A null text counts as empty, and empty texts are equal.
    Rows without a doc_id are never kept where a copy has one.  If a doc_id
    itself is repeated, each of its rows counts.  Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    entries = written(texts.select("doc_id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256")), "text-keys")
    keys = written(entries.groupBy("key").agg(F.count("*").alias("rows")), "key-counts")
    groups = build_index(texts, keys, capacity, crowded_rows).where("group_size > 1").select("key", "text_sha256", "keep_id", "group_size")
    found = entries.join(groups, ["key", "text_sha256"], "left")
    keep = F.coalesce("keep_id", "doc_id")
    return found.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(keep == F.col("doc_id"), F.col("keep_id").isNull()).alias("kept"), "text_sha256",
    )
