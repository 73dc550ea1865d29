"""Reproducible exact-size splits and orders keyed by seeded hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import math

from clickwise.functions.hashing import hash60, seeded_md5
from clickwise.functions.ordering import with_global_position

SEED = 42


def first_in_hash_order(df: DataFrame, n: int, seed: int = SEED, key: str = "eid") -> DataFrame:
    """The first ``n`` rows of ``df`` in (MD5('<seed>:' + key), key) order, with ``_p`` 0..n-1.

    Only a prefix of the order is sorted. The hash is uniform, so rows whose
    first 60 hash bits fall below ``n / rows`` (plus a margin) of the range
    are a prefix of the order holding about ``n`` rows; one filtered scan
    finds them, and only they are numbered. If too few qualify, the cut-off
    doubles. The whole table is never sorted.
    """
    total = df.count()
    keyed = df.withColumn("_h", seeded_md5(seed, F.col(key)))
    if n <= 0:
        return keyed.limit(0).withColumn("_p", F.lit(0).cast("bigint"))
    share = min(1.0, n / max(total, 1) * (1.0 + 6.0 / math.sqrt(n)) + 100.0 / max(total, 1))
    while True:
        if share >= 1.0:
            candidates = keyed
            break
        cutoff = int(share * 16 ** 15)
        candidates = keyed.where(hash60(seed, F.col(key)) <= F.lit(cutoff)).checkpoint()
        if candidates.count() >= n:
            break
        share = min(1.0, share * 2)
    numbered = with_global_position(candidates, ["_h", key], "_p")
    return numbered.where(F.col("_p") < n)


def holdout_split(interactions: DataFrame, n_test: int = 50000, seed: int = SEED) -> DataFrame:
    """Label the first ``n_test`` interactions in hash order 'test', the rest 'dev'.

    The order is MD5('<seed>:' + eid), then eid. Only the test rows are
    found and numbered (:func:`first_in_hash_order`); every other row is
    'dev' by an anti-match on eid.
    """
    test = first_in_hash_order(interactions, n_test, seed).select("eid", F.lit(True).alias("_test"))
    return (interactions.join(test, "eid", "left")
            .select("eid", "uid", "cid", "Date",
                    F.when(F.col("_test"), "test").otherwise("dev").alias("split")))


def train_validation_split(dev_rows: DataFrame, n_train: int = 80100, n_val: int = 20100,
                           seed: int = SEED) -> DataFrame:
    """The first ``n_train`` dev rows in hash order are 'train', the next ``n_val`` 'validation'."""
    numbered = first_in_hash_order(dev_rows, n_train + n_val, seed)
    return numbered.select("eid", "uid", "cid",
                           F.when(F.col("_p") < n_train, "train").otherwise("validation").alias("set"))


def shuffle_pairs(pairs: DataFrame, seed: int = SEED) -> DataFrame:
    """Pairs in a seeded pseudo-random order, numbered 0..n-1.

    The order is MD5 of seed, eid and label joined by ':', then eid, uid, cid.
    """
    keyed = pairs.select("eid", "uid", "cid", "label",
                         seeded_md5(seed, F.col("eid"), F.col("label")).alias("_h"))
    numbered = with_global_position(keyed, ["_h", "eid", "uid", "cid"], "position")
    return numbered.select("position", "eid", "uid", "cid", "label")
