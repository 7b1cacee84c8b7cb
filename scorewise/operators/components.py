"""Connected components of a graph held in a DataFrame.

Alternates two star operations (Kiveris et al., "Connected Components in
MapReduce and Beyond"): *large star* links every larger neighbour of a node to
the smallest node around it, *small star* does the same for smaller
neighbours. Every edge ends up pointing at its component's smallest node after
few rounds, however long the chains are, and no node's neighbours are ever
gathered in one row. Each round's edges are written to the shared checkpoint
folder, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewise.workspace import new_folder


def _written(edges: DataFrame) -> DataFrame:
    spark = edges.sparkSession
    folder = new_folder(spark, "edges")
    edges.write.parquet(folder)
    return spark.read.schema(edges.schema).parquet(folder)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node that has an edge: root is its component's smallest node.

    ``edges`` has two columns of one orderable type, ``a`` and ``b``. Direction,
    repeats, self-loops and edges with a null end don't matter.
    """
    current = _written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        current = _written(_small_star(_large_star(current)))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
