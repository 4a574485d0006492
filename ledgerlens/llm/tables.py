"""Helpers shared by the corpus operators: saved tables, components, words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_dir

# A word is a run of characters other than the six ASCII white-space ones.
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there.

    Cuts the lineage: the work is done once, and the rows outlive executors.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of an undirected graph with its component's smallest node.

    ``edges`` has integer columns ``a`` and ``b``. Returns ``node`` and
    ``component`` for every node with an edge to another node. Alternates the
    large-star and small-star steps, which take a logarithmic number of rounds
    and never hold a node's neighbours together: minima are partially
    aggregated, and the joins split skewed nodes.
    """
    links = saved(edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = large.where("u != v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(F.explode(F.array(F.struct(F.col("u"), F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
        after = saved(small.select("e.u", "e.v").where("u != v").distinct())
        # Done when every link goes from a node straight to a node that has no lower one.
        pending = after.groupBy("u").agg(F.count("*").alias("n")).where("n > 1").limit(1)
        chained = after.join(after.select(F.col("u").alias("v")).distinct(), "v", "left_semi").limit(1)
        links = after
        if pending.isEmpty() and chained.isEmpty():
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
