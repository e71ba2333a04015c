"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; a component is named by its smallest node.

    ``links`` has two integer columns, one row per link in either direction.
    Alternates two steps until nothing changes: hang each node's larger
    neighbours on its smallest neighbour, then its smaller ones.  The number of
    passes grows with the logarithm of the graph, and each pass is a grouped
    minimum, summed up before the shuffle, and a join that Spark can split.
    Only a count and a checksum of the links reach the driver.
    """
    a, b = links.columns
    tree = written(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links"
    )
    seen = None
    while True:
        state = tree.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen or not state[0]:
            return tree.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                tree.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        seen = state
        lowest = tree.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
        # Larger neighbours go to the smallest neighbour, or to the node itself where it is the smallest.
        hung = tree.join(lowest.withColumnRenamed("node", "low"), "low", "left").select("high", F.coalesce("root", "low").alias("low")).distinct()
        # Smaller neighbours go to the smallest of them.
        lowest = hung.groupBy("high").agg(F.min("low").alias("root"))
        tree = written(
            hung.join(lowest, "high").where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
            .unionByName(lowest.select("high", F.col("root").alias("low"))).distinct(),
            "links",
        )
