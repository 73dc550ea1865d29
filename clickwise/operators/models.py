"""Learned click models over browser-item pairs.

The click model is a two-tower network (:mod:`clickwise.operators.towers`) on
the browser's context vector and the item's vector. Since the probability
depends on the product of the towers' results only, "score every item for a
browser" is the blocked top-k kernel with a sigmoid, exact for the fitted
model. The hybrid model adds learned id representations (ALS factors fitted on
the training pairs; unseen ids get zeros) to both sides.
"""

from __future__ import annotations

import hashlib
import json
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators import towers as network
from clickwise.operators.metrics import loss_and_accuracy
from clickwise.operators.scoring import top_k_scores
from clickwise.session import ship_package

# Search ranges of the model settings (width, layer sizes, dropout, L2, learning rate).
SEARCH_SPACE = {
    "width": (16, 64), "user_layer": (64, 256), "item_layer": (128, 512),
    "dropout": (0.1, 0.5), "l2": (0.01, 0.1), "learning_rate": (1e-4, 1e-2),
}


def training_pairs(rows: DataFrame, negatives: DataFrame | None, user_vectors: DataFrame,
                   item_vectors: DataFrame, interactions: DataFrame, target: str = "click") -> DataFrame:
    """Labelled pairs with the browser's context vector and the item's vector.

    ``rows`` are positives (eid, uid, cid); ``negatives`` the sampled pairs
    for them (none for test rows). The label is looked up by eid in the
    interactions: ``click``, or ``engagement_time`` when ``target`` is
    'engagement' (kept as a fraction); unmatched eids get 0. Checks that
    the feature and label joins keep the row count.
    """
    if target not in ("click", "engagement"):
        raise ValueError(f"unknown target {target!r}; use 'click' or 'engagement'")
    pairs = rows.select("eid", "uid", "cid")
    if negatives is not None:
        pairs = pairs.unionByName(negatives.select("eid", "uid", "cid"))
    target_col = "click" if target == "click" else "engagement_time"
    labels = interactions.select("eid", F.col(target_col).cast("double").alias("_label"))
    joined = (pairs.join(user_vectors.select("uid", F.col("vector").alias("user_vector")), "uid", "left")
              .join(item_vectors.select("cid", F.col("vector").alias("item_vector")), "cid", "left")
              .join(labels, "eid", "left")
              .select("eid", "uid", "cid", "user_vector", "item_vector",
                      F.coalesce("_label", F.lit(0.0)).alias("label")))
    return joined


def check_pair_counts(rows: DataFrame, negatives: DataFrame | None, pairs: DataFrame) -> None:
    """Raise when the joined pairs do not have one row per input pair."""
    expected = rows.count() + (negatives.count() if negatives is not None else 0)
    got = pairs.count()
    if got != expected:
        raise AssertionError(f"feature and label joins changed the row count: {expected} -> {got}")


def training_set_audit(pairs: DataFrame) -> DataFrame:
    """Rows per label, and how many carry user and item vectors."""
    return pairs.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"), F.count("user_vector").alias("with_user"),
        F.count("item_vector").alias("with_item"))


def _padded(vector: str, width: int) -> Column:
    """A vector of ``width`` values; missing and null ones are 0."""
    if not width:
        return F.array().cast("array<double>")
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.coalesce(F.get(F.col(vector), i).cast("double"), F.lit(0.0)))


@dataclass
class ClickModel:
    """A fitted pair model with all that scoring needs."""

    parameters: np.ndarray
    user_width: int
    item_width: int
    settings: network.Settings
    id_width: int = 0
    user_ids: DataFrame | None = None
    item_ids: DataFrame | None = None

    @property
    def towers(self) -> network.Towers:
        return network.Towers(self.user_width + self.id_width, self.item_width + self.id_width, self.settings)

    def sides(self, pairs: DataFrame) -> DataFrame:
        """Add ``user`` and ``item``, the inputs of the towers, as far as the columns for them are there."""
        for key, vector, width, ids, side in (("uid", "user_vector", self.user_width, self.user_ids, "user"),
                                              ("cid", "item_vector", self.item_width, self.item_ids, "item")):
            if vector in pairs.columns:
                features = _padded(vector, width)
                if self.id_width:
                    pairs = pairs.join(ids, key, "left")
                    features = F.concat(features, _padded("_id", self.id_width))
                pairs = pairs.withColumn(side, features).drop("_id")
        return pairs

    def score(self, pairs: DataFrame) -> DataFrame:
        """Click probability for each pair row."""
        ship_package(pairs.sparkSession)
        towers, parameters = self.towers, self.parameters

        @F.pandas_udf("double")
        def probability(user: pd.Series, item: pd.Series) -> pd.Series:
            return pd.Series(network.probabilities(towers.logits(parameters, np.stack(user), np.stack(item))))

        return self.sides(pairs).select("eid", "uid", "cid", "label", probability("user", "item").alias("probability"))

    def vectors(self, rows: DataFrame, side: str) -> Column:
        """A tower's results for the rows of :meth:`sides`."""
        ship_package(rows.sparkSession)
        towers, parameters = self.towers, self.parameters

        @F.pandas_udf("array<double>")
        def vector(features: pd.Series) -> pd.Series:
            return pd.Series(list(towers.side(parameters, np.stack(features), side == "item")))

        return vector(side)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the whole model below a new folder; the table ``model`` comes last."""
        if self.id_width:
            self.user_ids.write.parquet(f"{path}/user_ids")
            self.item_ids.write.parquet(f"{path}/item_ids")
        about = json.dumps({"user_width": self.user_width, "item_width": self.item_width, "id_width": self.id_width,
                            "settings": asdict(self.settings)})
        spark.createDataFrame([(about, self.parameters.tolist())], "about string, parameters array<double>").write.parquet(f"{path}/model")


def load_click_model(spark: SparkSession, path: str) -> ClickModel:
    """Read a model that :meth:`ClickModel.save` wrote; it scores every pair as the saved one."""
    row = spark.read.parquet(f"{path}/model").first()
    about = json.loads(row["about"])
    ids = {f"{side}_ids": spark.read.parquet(f"{path}/{side}_ids") for side in ("user", "item")} if about["id_width"] else {}
    return ClickModel(np.array(row["parameters"]), about["user_width"], about["item_width"], network.Settings(**about["settings"]),
                      about["id_width"], **ids)


def _widths(pairs: DataFrame) -> tuple[int, int]:
    row = pairs.agg(F.max(F.size("user_vector")), F.max(F.size("item_vector"))).first()
    return max(int(row[0] or 0), 0), max(int(row[1] or 0), 0)


def _id_representations(train: DataFrame, width: int, seed: int) -> tuple[DataFrame, DataFrame]:
    als = ALS(rank=width, maxIter=10, regParam=0.1, userCol="uid", itemCol="cid", ratingCol="label",
              implicitPrefs=False, seed=seed, coldStartStrategy="drop")
    model = als.fit(train.select(F.col("uid").cast("int").alias("uid"), F.col("cid").cast("int").alias("cid"),
                                 "label"))
    users = model.userFactors.select(F.col("id").cast("bigint").alias("uid"),
                                     F.col("features").cast("array<double>").alias("_id"))
    items = model.itemFactors.select(F.col("id").cast("bigint").alias("cid"),
                                     F.col("features").cast("array<double>").alias("_id"))
    return users.checkpoint(), items.checkpoint()


def training_history(train: DataFrame, validation: DataFrame, settings: network.Settings = network.Settings(), patience: int = 5,
                     seed: int = 42, id_width: int = 0) -> tuple[DataFrame, ClickModel]:
    """Per-epoch train and validation loss and accuracy, and the model of the best epoch.

    Training goes on from epoch to epoch and stops after ``patience`` epochs
    without a lower validation loss; ``best`` marks the kept epoch. Without
    validation rows a fifth of the training pairs is held back in their place.
    ``id_width`` > 0 adds id representations learnt from the training pairs.
    """
    if validation.isEmpty():
        held = F.pmod(F.xxhash64(F.lit(seed), "eid", "uid", "cid"), F.lit(5)) == 0
        train, validation = train.where(~held), train.where(held)
    ids = _id_representations(train, id_width, seed) if id_width else (None, None)
    model = ClickModel(np.zeros(0), *_widths(train.unionByName(validation)), settings, id_width, *ids)
    both = train.withColumn("held", F.lit(False)).unionByName(validation.withColumn("held", F.lit(True)))
    data = network.prepare(model.sides(both).select("user", "item", "label", "held"), seed=seed)
    model.parameters, rows = network.train(data, model.towers, patience, seed)
    columns = ["epoch", "train_loss", "train_accuracy", "val_loss", "val_accuracy", "best"]
    table = train.sparkSession.createDataFrame([[row[c] for c in columns] for row in rows], (
        "epoch int, train_loss double, train_accuracy double, val_loss double, val_accuracy double, best boolean"))
    return table, model


def fit_click_model(pairs: DataFrame, settings: network.Settings = network.Settings(), seed: int = 42, id_width: int = 0) -> ClickModel:
    """Fit the click model on all pairs (``id_width`` > 0: the hybrid model).

    A fifth of the pairs is held back first, to find the number of epochs after
    which more training doesn't help. The model is then trained that long on
    all pairs.
    """
    history, _ = training_history(pairs, pairs.limit(0), settings, seed=seed, id_width=id_width)
    ids = _id_representations(pairs, id_width, seed) if id_width else (None, None)
    model = ClickModel(np.zeros(0), *_widths(pairs), settings, id_width, *ids)
    data = network.prepare(model.sides(pairs.withColumn("held", F.lit(False))).select("user", "item", "label", "held"), seed=seed)
    model.parameters = network.train_epochs(data, model.towers, history.where("best").first()["epoch"], seed)
    return model


def _uniform(seed: int, trial: int, name: str) -> float:
    digest = hashlib.md5(f"{seed}:{trial}:{name}".encode()).hexdigest()
    return int(digest[:15], 16) / 16 ** 15


def trial_settings(trial: int, seed: int = 42) -> dict:
    """Seeded settings of one search trial, inside :data:`SEARCH_SPACE`."""
    s = {}
    for name, (lo, hi) in SEARCH_SPACE.items():
        u = _uniform(seed, trial, name)
        if name == "learning_rate":
            s[name] = float(math.exp(math.log(lo) + u * (math.log(hi) - math.log(lo))))
        elif isinstance(lo, int):
            s[name] = int(lo + math.floor(u * (hi - lo + 1)))
        else:
            s[name] = float(lo + u * (hi - lo))
    return s


def tune_click_model(train: DataFrame, validation: DataFrame, trials: int = 2, seed: int = 42) -> tuple[DataFrame, ClickModel]:
    """Random search: fit one model per seeded setting, judge on validation. Up to four fits share the cluster."""
    def fit(trial: int) -> tuple[int, str, float, ClickModel]:
        s = trial_settings(trial, seed)
        _, model = training_history(train, validation, network.Settings(**s), seed=seed)
        acc = loss_and_accuracy(model.score(validation)).first()["accuracy"]
        return trial, json.dumps(s, sort_keys=True), float(acc) if acc is not None else float("nan"), model

    ship_package(train.sparkSession)
    results, best, best_acc, best_model = [], None, -1.0, None
    with ThreadPoolExecutor(max_workers=4) as pool:
        for trial, s, acc, model in pool.map(fit, range(1, trials + 1)):
            results.append((trial, s, acc))
            if acc > best_acc:
                best, best_acc, best_model = trial, acc, model
    spark = train.sparkSession
    table = spark.createDataFrame([(t, s, a, t == best) for t, s, a in results],
                                  "trial int, settings string, val_accuracy double, best boolean")
    return table, best_model


def model_recommend(requests: DataFrame, model: ClickModel, user_vectors: DataFrame,
                    item_vectors: DataFrame, k: int = 200) -> DataFrame:
    """Top ``k`` items by click probability per request's browser; no seen mask.

    Browsers with equal features share one scored list.
    """
    users = requests.select("uid").distinct().join(user_vectors.select("uid", F.col("vector").alias("user_vector")), "uid", "left")
    users = model.sides(users).select("uid", "user", F.md5(F.array_join(F.col("user").cast("array<string>"), ",")).alias("qkey")).checkpoint()
    queries = users.groupBy("qkey").agg(F.any_value("user").alias("user"))
    items = model.sides(item_vectors.select("cid", F.col("vector").alias("item_vector"))).select("cid", "item")
    ranked = top_k_scores(queries.select("qkey", model.vectors(queries, "user").alias("vector"), F.lit(float(model.parameters[-1])).alias("bias")),
                          items.select("cid", model.vectors(items, "item").alias("vector")), k, metric="dot", transform="sigmoid")
    return (requests.select("eid", "uid").join(users.select("uid", "qkey"), "uid").join(ranked, "qkey")
            .select("eid", "cid", "score", F.col("rank").cast("int").alias("rank")))


def score_pairs_with(pairs: DataFrame, make_predict_fn, user_width: int, item_width: int,
                     batch_size: int = 512) -> DataFrame:
    """Click probabilities from a model trained elsewhere (for example an exported network).

    ``make_predict_fn`` is called once per Python worker and returns a
    function from a float32 matrix (user vector then item vector per row)
    to one probability per row; MLlib's ``predict_batch_udf`` feeds it
    Arrow batches of ``batch_size`` rows inside the tasks. Null vectors are
    scored as zeros. Returns ``eid, uid, cid, label, probability``.
    """
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql import types as T

    width = user_width + item_width
    predict = predict_batch_udf(make_predict_fn, return_type=T.DoubleType(), batch_size=batch_size,
                                input_tensor_shapes=[[width]])
    features = F.concat(F.coalesce("user_vector", F.array_repeat(F.lit(0.0), user_width)),
                        F.coalesce("item_vector", F.array_repeat(F.lit(0.0), item_width)))
    return pairs.select("eid", "uid", "cid", "label",
                        predict(features.cast("array<float>")).alias("probability"))
