"""Lists do not depend on how items are cut into blocks, and a single block needs no merge."""

import pytest
from pyspark.sql import functions as F

from clickwise.operators.scoring import top_k_scores


@pytest.mark.parametrize("seen", ["keep", "mask", "drop"])
def test_one_block_needs_no_merge(spark, seen):
    items = spark.range(40).select(F.col("id").alias("cid"), F.when(F.col("id") != 7, F.array(F.sin("id"), F.cos("id") / 3)).alias("vector"))
    queries = spark.range(9).select(F.col("id").cast("string").alias("qkey"), F.array(F.cos("id"), F.lit(1.0)).alias("vector"),
                                    F.when(F.col("id") > 2, F.array("id", F.lit(99).cast("long"))).alias("seen"))
    one, many = (top_k_scores(queries, items, 12, seen=seen, block_bytes=size) for size in (1 << 20, 800))
    assert "Window" not in one._jdf.queryExecution().toString() and "Window" in many._jdf.queryExecution().toString()
    rows = sorted(map(tuple, one.collect()))
    assert len(rows) == 108 and rows == sorted(map(tuple, many.collect()))
    # A repeated query shares one list, as in several blocks.
    twice = queries.union(queries)
    assert top_k_scores(twice, items, 12, seen=seen).count() == 108
