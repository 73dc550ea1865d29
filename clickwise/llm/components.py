"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.session import fresh_path


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node, component (the smallest node reachable) for every node of an edge (a, b).

    Edges are turned into stars around ever smaller nodes until nothing
    changes. Each step is a minimum per node and a join, so a node with very
    many neighbours is never gathered in one task. Steps are written to the
    shared folder.
    """
    spark, root, step, seen = edges.sparkSession, fresh_path(edges.sparkSession, "components"), 0, None
    links = edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).filter("high > low").distinct()
    while True:
        links.write.parquet(f"{root}/{step}")
        links = spark.read.parquet(f"{root}/{step}")
        state = tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())
        if state == seen or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct())
        seen, step = state, step + 1
        both = links.select("high", "low").union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
        stars = both.filter("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        stars = stars.union(least.filter("least < node").select("node", "least")).distinct()
        lowest = stars.groupBy("high").agg(F.min("low").alias("least"))
        links = stars.join(lowest, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low")).union(
            lowest).distinct()
