"""Exact global row numbering without a single-partition window.

``orderBy(...).limit(n)`` and ``row_number()`` over an unpartitioned
window both funnel every row through one task. Here rows are range
partitioned on the ordering, sorted within each partition and numbered
locally; a tiny table of per-partition counts (one row per partition)
gives each partition its offset. Used for dense id codes, exact-size
samples and slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_global_position(df: DataFrame, order: list[str | Column], name: str = "position",
                         num_partitions: int | None = None) -> DataFrame:
    """Add a 0-based ``name`` column numbering rows in ``order``.

    ``order`` should make rows unique (add tie-breakers); rows equal on all
    of it are numbered in an unspecified order.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    tagged = (ranged
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33))
              .checkpoint(eager=True))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    # offsets has one row per partition: a proven, tiny broadcast.
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))
