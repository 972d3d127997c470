"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.config import new_work_dir


def store(df: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    """Writes a table to a new folder of the shared work folder and reads it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the long columns ``a`` and ``b`` in any direction; repeated
    links, loops and nulls are harmless. Returns ``node`` and ``component``
    for every node with a link to another; an empty table gives an empty one.

    Alternates two steps until nothing changes: tie every larger neighbour of
    a node to its smallest neighbour, then do the same among the smaller ones.
    The number of rounds grows with the logarithm of the longest chain. Both
    steps are a partially aggregated minimum and a join, which Spark can split
    when one node has very many links.
    """
    edges = store(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .distinct(), spark, "links")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))).distinct())
        edges = store(small, spark, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first()
        if now == state:
            break
        state = now
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select("v", "v")).distinct())
