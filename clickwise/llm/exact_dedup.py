"""Exact duplicates found through an extendible-hash index on shared files.

Texts are compared by their bytes after A-Z are lower-cased. Grouping by key
and text chains the different texts that share a 64-bit key and merges equal
ones, within each task first, so a text that a third of all rows repeat
leaves each task as one row. The resulting classes go into an index in the
session's shared folder: a directory maps key prefixes to buckets and doubles
while a bucket is overfull. One task owns each bucket, which is a contiguous
range of keys. Rows then look up their class by key and digest.

Only DataFrame operations are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.session import fresh_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def key_prefix(key: Column, depth: int) -> Column:
    """The first ``depth`` bits of a 64-bit key as a number that rises with the key."""
    return F.shiftright(key, 64 - depth) if depth else F.lit(0).cast("long")


def bucket_directory(keys: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """(prefix, bucket, local_depth) rows for all prefixes in use, and the directory's depth.

    The directory doubles until no bucket holds more than ``capacity`` keys.
    Prefixes whose common shorter prefix is not overfull share a bucket.
    """
    keys = keys.select("key")
    depth = max(1, math.ceil(math.log2(max(keys.count(), 1) / capacity + 1)))
    while True:
        loads = keys.groupBy(key_prefix(F.col("key"), depth).alias("prefix")).agg(F.count_distinct("key").alias("load"))
        if depth == 63 or loads.filter(F.col("load") > capacity).isEmpty():
            break
        depth += 1
    levels = loads.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(depth))))
    levels = levels.withColumn("upper", F.expr(f"shiftright(prefix, {depth} - level)"))
    fits = levels.groupBy("level", "upper").agg(F.sum("load").alias("held")).filter(
        (F.col("held") <= capacity) | (F.col("level") == depth))
    found = levels.join(fits, ["level", "upper"]).groupBy("prefix").agg(F.min(F.struct("level", "upper")).alias("b"))
    return found.select("prefix", F.expr(f"shiftleft(b.upper, {depth} - b.level)").alias("bucket"),
                        F.col("b.level").alias("local_depth")), depth


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                capacity: int = 1_000_000) -> DataFrame:
    """Write and return the index: one row per distinct text.

    Columns: key, digest (SHA-256 of the normalised text), keep_id (largest
    id), group_size, bucket, link (place in the chain of texts sharing the key).
    """
    spark = docs.sparkSession
    root = fresh_path(spark, "exact-index")
    texts = docs.select(F.col(id_column).alias("id"), ascii_lower(F.coalesce(text_column, F.lit(""))).alias("text"))
    classes = (texts.groupBy(F.xxhash64("text").alias("key"), "text")
               .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
               .select("key", F.sha2("text", 256).alias("digest"), "keep_id", "group_size"))
    classes.write.parquet(f"{root}/classes")
    classes = spark.read.parquet(f"{root}/classes")
    directory, depth = bucket_directory(classes, capacity)
    owned = (classes.withColumn("prefix", key_prefix(F.col("key"), depth)).join(directory, "prefix")
             .repartition("bucket")
             .withColumn("link", F.row_number().over(Window.partitionBy("bucket", "key").orderBy("digest"))))
    owned.drop("prefix", "local_depth").write.parquet(f"{root}/buckets")
    return spark.read.parquet(f"{root}/buckets")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     capacity: int = 1_000_000) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest id stays. A null text counts as
    empty. A null id never wins over another id; rows that repeat the kept
    row's id are all marked as kept. An empty table gives no rows. Other
    columns of ``docs`` are not read, so their names cannot clash.
    """
    index = build_index(docs, id_column, text_column, capacity)
    text = ascii_lower(F.coalesce(text_column, F.lit("")))
    rows = docs.select(F.col(id_column).alias("doc_id"), text.alias("text")).select(
        "doc_id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("digest"))
    return rows.join(index, ["key", "digest"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))
