"""Intermediate tables in the shared work folder, and connected components on top of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.session import checkpoint_root, run_dir


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared work folder and read it back.

    Later steps start from the written table, so a lost executor costs no recomputation
    of what came before.
    """
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Rows ``(id, component_id)`` for every node of the undirected edges ``(a, b)``.

    ``component_id`` is the smallest id reachable.  Alternates the large-star and
    small-star steps (Kiveris et al., 2014), each an aggregation and a join, until the
    edges form stars around the smallest id; nodes without edges are not returned, and
    edges with a null end or equal ends connect nothing.
    """
    checkpoint_root(spark)

    def stars(pairs: DataFrame) -> DataFrame:
        """Connect the neighbours in ``v`` of every ``u``, and ``u``, to the smallest of them."""
        low = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        return pairs.join(low, "u")

    edges = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = edges.where("u > v").distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = stars(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = stars(large)
        edges = (
            small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(small.select("u", F.col("m").alias("v")))
            .where("u > v")
            .distinct()
            .checkpoint()
        )
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(found) == state:
            break
        state = tuple(found)
    nodes = edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    return nodes.unionByName(roots)
