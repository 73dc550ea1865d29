"""Rating matrices, matrix factorization and factor-based recommendations.

The factorization is MLlib's ALS (explicit ratings, no bias terms, L2
penalty): distributed alternating least squares in place of a
single-machine gradient loop. Factors therefore differ from any other
solver's; only their quality is comparable.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.vectors import dot
from clickwise.operators.scoring import hash_order_top_k, top_k_scores


def rating_matrix(interactions: DataFrame, uids: DataFrame | None = None,
                  cids: DataFrame | None = None) -> DataFrame:
    """Mean engagement per (uid, cid), restricted to the given browsers and items."""
    rows = interactions
    if uids is not None:
        rows = rows.join(uids.select("uid"), "uid", "left_semi")
    if cids is not None:
        rows = rows.join(cids.select("cid"), "cid", "left_semi")
    return rows.groupBy("uid", "cid").agg(F.avg("engagement_time").alias("rating"))


def _als(rank: int, max_iter: int, reg: float, seed: int) -> ALS:
    return ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="uid", itemCol="cid",
               ratingCol="rating", implicitPrefs=False, nonnegative=False, seed=seed,
               coldStartStrategy="drop", checkpointInterval=5)


def _factor_table(model) -> DataFrame:
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("bigint").alias("id"),
                                     F.col("features").cast("array<double>").alias("factors"))
    items = model.itemFactors.select(F.lit("item").alias("side"), F.col("id").cast("bigint").alias("id"),
                                     F.col("features").cast("array<double>").alias("factors"))
    return users.unionByName(items)


def _train_losses(fits: list, observed: DataFrame) -> list[float]:
    """The training MSE of each fitted model. The ratings are joined with the factors of all models at once."""
    def stacked(tables: list[DataFrame], key: str, name: str) -> DataFrame:
        every = reduce(DataFrame.unionByName, [t.select(F.col("id").alias(key), F.lit(n).alias("_n"), "features") for n, t in enumerate(tables)])
        in_order = F.array_sort(F.collect_list(F.struct("_n", "features")))
        return every.groupBy(key).agg(F.flatten(F.transform(in_order, lambda x: x["features"])).alias(name))

    joined = observed.join(stacked([m.userFactors for m in fits], "uid", "_u"), "uid").join(stacked([m.itemFactors for m in fits], "cid", "_i"), "cid")
    rank = fits[0].rank
    predicted = [sum(F.col("_u")[i].cast("double") * F.col("_i")[i] for i in range(n * rank, (n + 1) * rank)) for n in range(len(fits))]
    return list(joined.agg(*[F.avg(F.pow(F.col("rating") - p, 2)).alias(f"_{n}") for n, p in enumerate(predicted)]).first())


def factorize_ratings(ratings: DataFrame, rank: int = 5, max_iter: int = 10, reg: float = 0.05,
                      seed: int = 42, history: bool = True) -> tuple[DataFrame, DataFrame | None]:
    """Rank-``rank`` factors fitted to the ratings above 0.

    Returns ``(factors, history)``: factors ``(side, id, factors)``; with
    ``history`` the training MSE after each iteration count 1..max_iter
    (ALS is deterministic for a seed, so a fit with ``maxIter = t`` is the
    state after ``t`` iterations).
    """
    spark = ratings.sparkSession
    observed = ratings.where(F.col("rating") > 0).select(
        F.col("uid").cast("int").alias("uid"), F.col("cid").cast("int").alias("cid"), "rating").checkpoint()
    empty = spark.createDataFrame([], "side string, id bigint, factors array<double>")
    if observed.isEmpty():
        hist = spark.createDataFrame([], "iteration int, train_mse double") if history else None
        return empty, hist
    model = _als(rank, max_iter, reg, seed).fit(observed)
    rows = []
    if history:
        # Fits of different iteration counts are independent Spark jobs.
        with ThreadPoolExecutor(max_workers=4) as pool:
            fits = [*pool.map(lambda t: _als(rank, t, reg, seed).fit(observed), range(1, max_iter)), model]
        rows = list(enumerate(_train_losses(fits, observed), 1))
    hist = spark.createDataFrame(rows, "iteration int, train_mse double") if history else None
    return _factor_table(model), hist


def split_factors(factors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """User ``(uid, factors)`` and item ``(cid, factors)`` tables."""
    users = factors.where(F.col("side") == "user").select(F.col("id").alias("uid"), "factors")
    items = factors.where(F.col("side") == "item").select(F.col("id").alias("cid"), "factors")
    return users, items


def predict_ratings(factors: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Dot product of user and item factors, for given pairs or for all pairs.

    All pairs are produced block-wise by the scoring kernel, not by a
    cross join. Pairs with a missing side get no row.
    """
    users, items = split_factors(factors)
    if pairs is not None:
        return (pairs.select("uid", "cid").join(users, "uid").withColumnRenamed("factors", "_u")
                .join(items, "cid").select("uid", "cid", dot(F.col("_u"), F.col("factors")).alias("prediction")))
    scored = top_k_scores(users.select(F.col("uid").alias("qkey"), F.col("factors").alias("vector")),
                          items.select("cid", F.col("factors").alias("vector")), None, metric="dot")
    return scored.select(F.col("qkey").alias("uid"), "cid", F.col("score").alias("prediction"))


def factor_recommend(requests: DataFrame, factors: DataFrame, n: int = 200,
                     metric: str = "cosine") -> DataFrame:
    """Top ``n`` items per request from its browser's factors; no seen mask.

    Each browser is scored once and its list joined to all its requests.
    """
    users, items = split_factors(factors)
    wanted = users.join(requests.select("uid").distinct(), "uid", "left_semi")
    ranked = top_k_scores(wanted.select(F.col("uid").alias("qkey"), F.col("factors").alias("vector")),
                          items.select("cid", F.col("factors").alias("vector")), n, metric=metric)
    return (requests.select("eid", "uid").join(ranked.withColumnRenamed("qkey", "uid"), "uid")
            .select("eid", "cid", "score", F.col("rank").cast("int").alias("rank")))


def cold_start_recommend(requests: DataFrame, factors: DataFrame, catalog_cids: DataFrame,
                         n: int = 200, seed: int = 42) -> DataFrame:
    """For requests whose browser has no factors: ``n`` pseudo-random items scored 0.

    The items are those with the smallest MD5 of 'seed:eid:cid' (ties by cid).
    """
    users, _ = split_factors(factors)
    cold = requests.select("eid", "uid").join(users.select("uid"), "uid", "left_anti")
    picked = hash_order_top_k(cold.select(F.col("eid").alias("qkey")),
                              catalog_cids.select("cid").distinct(), n, seed)
    return picked.select(F.col("qkey").alias("eid"), "cid", F.lit(0.0).alias("score"),
                         F.col("rank").cast("int").alias("rank"))
