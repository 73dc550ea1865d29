"""Negative sampling: browser-item pairs that were not clicked.

Draw ``d`` maps to a browser index and an item index through seeded
hashes (with replacement) or through a seeded affine permutation of all
pair indices (without replacement). Browsers and items are numbered
0..n-1 by the distributed numbering, so a draw is two equi-joins, never a
cross product. Positives leave by an anti join, and the answer is the
accepted draws with the lowest draw ids, which makes it independent of
how many draws each round makes.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.hashing import hash60
from clickwise.functions.ordering import with_global_position



def _numbered(df: DataFrame, column: str, name: str) -> DataFrame:
    return with_global_position(df.select(column).distinct(), [column], name)


def _positive_pairs(positives: DataFrame, exclude: DataFrame | None) -> DataFrame:
    pairs = positives.select("uid", "cid")
    if exclude is not None:
        pairs = pairs.unionByName(exclude.select("uid", "cid"))
    return pairs.distinct()


def _first_n(accepted: DataFrame, n: int, order: str) -> DataFrame:
    return with_global_position(accepted, [order], "_p").where(F.col("_p") < n).drop("_p")


def _negative_rows(df: DataFrame) -> DataFrame:
    return df.select(F.concat(F.col("uid").cast("string"), F.lit("_"), F.col("cid").cast("string"),
                              F.lit("_nad")).alias("eid"),
                     "uid", "cid", F.lit(0).alias("label"), "draw_id")


def negative_samples(positives: DataFrame, catalog_cids: DataFrame, ratio: float = 1.0,
                     seed: int = 42, exclude: DataFrame | None = None) -> DataFrame:
    """``int(rows x ratio)`` non-positive pairs drawn with replacement.

    Browsers come uniformly from the positives' distinct uids, items
    uniformly from the catalog; pairs may repeat. ``exclude`` adds further
    pairs that must not be drawn. Fails when every pair is positive.
    """
    n = int(positives.count() * ratio)
    users = _numbered(positives, "uid", "_ui").checkpoint()
    items = _numbered(catalog_cids, "cid", "_ci").checkpoint()
    n_users, n_items = users.count(), items.count()
    blocked = _positive_pairs(positives, exclude).join(users.select("uid"), "uid", "left_semi") \
        .join(items.select("cid"), "cid", "left_semi").checkpoint()
    n_blocked = blocked.count()
    total = n_users * n_items
    if n == 0:
        return _negative_rows(positives.sparkSession.createDataFrame(
            [], "uid bigint, cid bigint, draw_id bigint"))
    if total == 0 or n_blocked >= total:
        raise ValueError("no negative pair exists: every browser-item pair is positive")
    accept = (total - n_blocked) / total
    spark = positives.sparkSession
    accepted, start, have = None, 0, 0
    while have < n:
        m = int(math.ceil((n - have) / accept * 1.1)) + 64
        draws = spark.range(start, start + m).withColumnRenamed("id", "draw_id")
        draws = draws.select("draw_id",
                             F.pmod(hash60(seed, F.lit("u"), F.col("draw_id")), F.lit(n_users)).alias("_ui"),
                             F.pmod(hash60(seed, F.lit("c"), F.col("draw_id")), F.lit(n_items)).alias("_ci"))
        got = (draws.join(users, "_ui").join(items, "_ci")
               .join(blocked, ["uid", "cid"], "left_anti").select("uid", "cid", "draw_id"))
        accepted = got if accepted is None else accepted.unionByName(got)
        accepted = accepted.checkpoint()
        have = accepted.count()
        start += m
    return _negative_rows(_first_n(accepted, n, "draw_id"))


def _affine_parameters(size: int, seed: int) -> tuple[int, int]:
    digest = int(hashlib.md5(f"{seed}:permutation:{size}".encode()).hexdigest(), 16)
    a = digest % size or 1
    while math.gcd(a, size) != 1:
        a = (a + 1) % size or 1
    b = (digest >> 64) % size
    return a, b


def negatives_exact(positives: DataFrame, catalog_cids: DataFrame, ratio: float = 1.0,
                    seed: int = 42, exclude: DataFrame | None = None) -> DataFrame:
    """``int(rows x ratio)`` distinct non-positive pairs, without replacement.

    Draw ``j`` takes pair index ``(a j + b) mod (users x items)``, a
    bijection, so draws never repeat and at most (number of positives)
    draws are rejected. Fails when fewer negative pairs exist than wanted.
    """
    n = int(positives.count() * ratio)
    users = _numbered(positives, "uid", "_ui").checkpoint()
    items = _numbered(catalog_cids, "cid", "_ci").checkpoint()
    n_users, n_items = users.count(), items.count()
    blocked = _positive_pairs(positives, exclude).join(users.select("uid"), "uid", "left_semi") \
        .join(items.select("cid"), "cid", "left_semi").checkpoint()
    total = n_users * n_items
    available = total - blocked.count()
    if n > available:
        raise ValueError(f"only {available} negative pairs exist, {n} wanted")
    if n == 0:
        return _negative_rows(positives.sparkSession.createDataFrame(
            [], "uid bigint, cid bigint, draw_id bigint")).drop("draw_id")
    a, b = _affine_parameters(total, seed)
    spark = positives.sparkSession
    accepted, start, have = None, 0, 0
    while have < n and start < total:
        m = min(total - start, int(math.ceil((n - have) * total / available * 1.05)) + 64)
        index = F.pmod(F.lit(a).cast("decimal(38,0)") * F.col("draw_id").cast("decimal(38,0)")
                       + F.lit(b).cast("decimal(38,0)"), F.lit(total).cast("decimal(38,0)"))
        draws = spark.range(start, start + m).withColumnRenamed("id", "draw_id") \
            .withColumn("_idx", index.cast("bigint")) \
            .select("draw_id", F.expr(f"_idx div {n_items}").alias("_ui"),
                    F.pmod(F.col("_idx"), F.lit(n_items)).alias("_ci"))
        got = (draws.join(users, "_ui").join(items, "_ci")
               .join(blocked, ["uid", "cid"], "left_anti").select("uid", "cid", "draw_id"))
        accepted = got if accepted is None else accepted.unionByName(got)
        accepted = accepted.checkpoint()
        have = accepted.count()
        start += m
    return _negative_rows(_first_n(accepted, n, "draw_id")).drop("draw_id")
