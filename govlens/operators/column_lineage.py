"""Which column feeds which, inferred from names, as the lineage log records tables only."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.operators.discovery import keyed_columns
from govlens.operators.graph import edge_set

MIN_SIMILARITY = 0.5


def name_words(name: str) -> frozenset[str]:
    """The parts of a column name between underscores; numbers and empty parts don't count."""
    return frozenset(w for w in name.split("_") if w.strip("0123456789"))


def match_columns(sources: list[str], consumers: list[str], min_similarity: float = MIN_SIMILARITY) -> list[tuple[str, str, float]]:
    """Pairs (source, consumer, similarity) in which no column occurs twice.

    Equal names come first; of the others, the pair whose words agree most is taken
    again and again, ties by source and then consumer name.
    """
    equal = sorted(set(sources) & set(consumers))
    words = {c: name_words(c) for c in set(consumers).difference(equal)}
    holders = defaultdict(list)
    for column, own in words.items():
        for w in own:
            holders[w].append(column)
    near = []
    for source in set(sources).difference(equal):
        own = name_words(source)
        for consumer in {c for w in own for c in holders[w]}:
            similarity = len(own & words[consumer]) / len(own | words[consumer])
            if similarity >= min_similarity:
                near.append((-similarity, source, consumer))
    found, used = [(c, c, 1.0) for c in equal], set()
    for similarity, source, consumer in sorted(near):
        if (0, source) not in used and (1, consumer) not in used:
            used |= {(0, source), (1, consumer)}
            found.append((source, consumer, -similarity))
    return found


def column_lineage_inferred(lineage: DataFrame, columns: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Per lineage edge between two tables: the pairs of columns that most likely feed each other.

    Column names are compared in lower case.  Spark brings the column lists of both
    ends to each edge; an edge needs only these, so edges are matched one by one.
    """
    names = keyed_columns(columns).where("column_name is not null").groupBy("table_key").agg(F.collect_set(F.lower("column_name")).alias("names"))
    edges = edge_set(lineage).where("source_key <> consumer_key")
    both = (
        edges.join(names.select(F.col("table_key").alias("source_key"), F.col("names").alias("sources")), "source_key")
        .join(names.select(F.col("table_key").alias("consumer_key"), F.col("names").alias("consumers")), "consumer_key")
        .select("source_key", "consumer_key", "sources", "consumers")
    )

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                edge, source, consumer, similarity = [], [], [], []
                part = batch.slice(at, 500)
                for i, (ours, theirs) in enumerate(zip(part.column(2).to_pylist(), part.column(3).to_pylist())):
                    for s, c, x in match_columns(ours, theirs, min_similarity):
                        edge.append(i)
                        source.append(s)
                        consumer.append(c)
                        similarity.append(x)
                rows = pa.array(edge, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(rows), part.column(1).take(rows), pa.array(source, pa.string()), pa.array(consumer, pa.string()), pa.array(similarity, pa.float64())],
                    ["source_key", "consumer_key", "source_column", "consumer_column", "similarity"],
                )

    return both.mapInArrow(match, "source_key string, consumer_key string, source_column string, consumer_column string, similarity double")
