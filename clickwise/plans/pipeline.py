"""The recommendation pipeline as a set of reusable, written stage tables.

``Pipeline`` reads the raw tables of one input folder and builds each
stage on demand: clean events, id dictionaries, event features,
interactions, user vectors, the holdout split, requests, catalog and item
vectors, recommendations and reports. Each stage is written once to the
shared folder (see :mod:`clickwise.plans.cache`) and read back, so later
stages restart from files rather than from long lineages, and reruns
reuse complete tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.operators import (catalog, encoding, events, factorization, features, history,
                                 interactions, metrics, models, popularity, recommend, sampling, splits)
from clickwise.plans.cache import input_version, load_or_build
from clickwise.session import apply_runtime_conf, work_path
from clickwise.sources import readers, schemas

RAW_TABLES = ["page_events", "click_export", "catalog_items", "item_embeddings", "stop_words"]
DEFAULT_N_TEST = 50000
DEFAULT_N_TRAIN = 80100
DEFAULT_N_VAL = 20100
DEFAULT_K = 200
PAIR_SCORES = "eid string, uid bigint, cid bigint, label double, probability double"
RECOMMENDATIONS = "eid string, cid bigint, score double, rank int"
REPORT = ("model string, segment string, k int, requests bigint, precision double, recall double, mrr double, "
          "map double, hit_rate double, coverage double")
HISTORY = ("epoch int, train_loss double, train_accuracy double, val_loss double, val_accuracy double, "
           "best boolean")

log = logging.getLogger(__name__)


def validate_schema(df: DataFrame, expected: T.StructType, name: str) -> None:
    """Fail early when an input lacks a declared column or has another type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = [f"{f.name}: missing" if f.name not in have else f"{f.name}: {have[f.name]} != {f.dataType}"
                for f in expected.fields if f.name not in have or have[f.name] != f.dataType]
    if problems:
        raise ValueError(f"{name} does not match its declared schema: " + "; ".join(problems))


class Pipeline:
    """Stage tables of one input folder, built once and reused.

    ``n_test``, ``n_train`` and ``n_val`` are the sizes of the test, training
    and validation sets. They hold for tables of any size: a table of at most
    ``n_test`` interactions leaves no development rows, so learned models
    have nothing to learn from and their results are empty.
    """

    def __init__(self, spark: SparkSession, input_dir: str, folder: str | None = None,
                 n_test: int = DEFAULT_N_TEST, n_train: int = DEFAULT_N_TRAIN, n_val: int = DEFAULT_N_VAL,
                 seed: int = 42, reuse: bool = True):
        apply_runtime_conf(spark)
        self.spark = spark
        self.input_dir = input_dir.rstrip("/")
        self.folder = folder or work_path(spark, "tables")
        self.seed = seed
        self.reuse = reuse
        self.n_test = n_test
        self.sizes = {"n_test": n_test, "n_train": n_train, "n_val": n_val}
        self.version = input_version(spark, [readers.table_path(self.input_dir, t) for t in RAW_TABLES])
        self._memo: dict[str, DataFrame] = {}

    # -- plumbing -----------------------------------------------------------
    def table(self, name: str, build, **params) -> DataFrame:
        key = name + repr(sorted(params.items()))
        if key not in self._memo:
            full = {"input": self.input_dir, "version": self.version, **params}
            self._memo[key] = load_or_build(self.spark, self.folder, name, build, full, self.reuse)
        return self._memo[key]

    def raw(self, name: str) -> DataFrame:
        path = readers.table_path(self.input_dir, name)
        if name == "page_events":
            return readers.read_page_events(self.spark, path)
        if name == "click_export":
            return readers.read_click_export(self.spark, path)
        if name == "catalog_items":
            return readers.read_catalog(self.spark, path)
        if name == "item_embeddings":
            return readers.read_item_embeddings(self.spark, path)
        if name == "stop_words":
            return readers.read_stop_words(self.spark, path)
        raise KeyError(name)

    # -- preparation ----------------------------------------------------------
    def page_events(self) -> DataFrame:
        # The reader applies the declared schema, so the file's own is compared first.
        path = readers.table_path(self.input_dir, "page_events")
        validate_schema(self.spark.read.parquet(path), schemas.PAGE_EVENTS, "page_events")
        return self.raw("page_events")

    def clean(self) -> DataFrame:
        return self.table("clean_events", lambda: events.clean_click_events(self.page_events()))

    def codes(self) -> DataFrame:
        return self.table("id_dictionaries", lambda: encoding.encode_ids(self.clean()))

    def features(self) -> DataFrame:
        return self.table("event_features", lambda: interactions.event_features(self.clean(), self.codes()))

    def interactions(self) -> DataFrame:
        return self.table("interactions", lambda: interactions.daily_interactions(self.features()))

    def context(self) -> DataFrame:
        return self.table("users", lambda: interactions.interaction_context(self.features()))

    def user_vectors(self) -> DataFrame:
        return self.table("user_vectors", lambda: features.user_context_vectors(self.context()))

    def split(self) -> DataFrame:
        return self.table("lookups", lambda: splits.holdout_split(self.interactions(), self.n_test, self.seed),
                          n_test=self.n_test)

    def requests(self) -> DataFrame:
        return self.table("requests", lambda: history.build_requests(
            self.split().where(F.col("split") == "test")), n_test=self.n_test)

    def dev(self) -> DataFrame:
        return self.split().where(F.col("split") == "dev")

    # -- catalog and item vectors -------------------------------------------
    def items(self) -> DataFrame:
        return self.table("catalog_with_ids", lambda: catalog.catalog_with_ids(self.raw("catalog_items"),
                                                                                 self.codes()))

    def catalog_cids(self) -> DataFrame:
        return self.items().select("cid")

    def item_text(self) -> DataFrame:
        return self.table("item_text", lambda: catalog.item_text(self.items()))

    def stop_words(self) -> DataFrame:
        return self.raw("stop_words")

    def one_hot(self) -> DataFrame:
        return self.table("item_one_hot", lambda: features.item_one_hot(self.items()))

    def tfidf(self, max_features: int = 1000) -> tuple[DataFrame, DataFrame]:
        counts = self.table("item_term_counts", lambda: features.item_terms(self.item_text(),
                                                                             self.stop_words()))
        vocab = self.table("tfidf_vocabulary", lambda: features.tfidf_vocabulary(counts, max_features),
                           max_features=max_features)
        weights = self.table("item_tfidf", lambda: features.item_tfidf(
            self.item_text(), self.stop_words(), max_features, vocabulary=vocab)[0],
            max_features=max_features)
        return weights, vocab

    def tfidf_vectors(self, max_features: int = 1000) -> DataFrame:
        weights, vocab = self.tfidf(max_features)
        return self.table("item_tfidf_dense", lambda: features.dense_tfidf(weights, vocab, self.items()),
                          max_features=max_features)

    def embeddings(self) -> DataFrame:
        return self.table("item_vectors", lambda: features.item_vectors(self.raw("item_embeddings"),
                                                                        self.items()))

    def vectors(self, model: str) -> DataFrame:
        if model == "onehot":
            return self.one_hot().select("cid", "vector")
        if model == "tfidf":
            return self.tfidf_vectors()
        if model == "embedding":
            return self.embeddings().select("cid", "vector")
        raise KeyError(model)

    # -- content models ---------------------------------------------------------
    def content_recommendations(self, model: str, k: int = DEFAULT_K, seen: str = "mask") -> DataFrame:
        return self.table(f"recommendations_{model}", lambda: recommend.content_recommend(
            self.requests(), self.vectors(model), k, seen, histories="prefix"), k=k, seen=seen, n_test=self.n_test)

    def report(self, model: str, requests: DataFrame, recs: DataFrame,
               ks=metrics.DEFAULT_KS, **params) -> DataFrame:
        def build():
            per_request = metrics.request_metrics(requests, recs, ks, histories="prefix").checkpoint()
            return metrics.evaluation_report(per_request, recs, model, ks)
        return self.table(f"report_{model}", build, ks=list(ks), **{"n_test": self.n_test, **params})

    def content_run(self, model: str, k: int = DEFAULT_K, ks=metrics.DEFAULT_KS) -> DataFrame:
        recs = self.content_recommendations(model, k)
        return self.report(model, self.requests(), recs, ks, k=k)

    def popularity(self) -> DataFrame:
        return self.table("item_popularity", lambda: popularity.item_popularity(self.clean(), self.codes(), self.catalog_cids()))

    def popularity_run(self, k: int = DEFAULT_K, ks=metrics.DEFAULT_KS) -> DataFrame:
        recs = self.table("recommendations_popularity", lambda: popularity.popularity_recommend(
            self.requests(), self.popularity(), self.catalog_cids(), k), k=k, n_test=self.n_test)
        return metrics.with_empty_segments(self.report("popularity", self.requests(), recs, ks, k=k), ks, model="popularity")

    def weekly_backtest(self, k: int = DEFAULT_K, ks=metrics.DEFAULT_KS) -> DataFrame:
        requests = self.table("weekly_requests", lambda: history.weekly_requests(self.interactions()))
        recs = self.table("recommendations_weekly", lambda: recommend.content_recommend(
            requests, self.vectors("embedding"), k, "mask", histories="prefix"), k=k)

        def build():
            per_request = metrics.request_metrics(requests, recs, ks).join(requests.select("eid", "week"), "eid").checkpoint()
            report = metrics.evaluation_report(per_request, recs, "embedding", ks, by="week").drop("model")
            return metrics.with_empty_segments(report, ks, by="week")
        return self.table("report_weekly", build, k=k, ks=list(ks))

    # -- factorization ----------------------------------------------------------
    def dev_interactions(self) -> DataFrame:
        return self.dev().select("eid").join(self.interactions(), "eid")

    def ratings(self) -> DataFrame:
        return self.table("ratings", lambda: factorization.rating_matrix(self.dev_interactions()),
                          n_test=self.n_test)

    def factors(self, rank: int = 5, max_iter: int = 10, reg: float = 0.01) -> tuple[DataFrame, DataFrame]:
        result = {}

        def fit():
            result["factors"], result["history"] = factorization.factorize_ratings(
                self.ratings(), rank, max_iter, reg, self.seed, history=True)
            return result["factors"]
        params = dict(rank=rank, max_iter=max_iter, reg=reg, n_test=self.n_test)
        table = self.table("factors", fit, **params)
        hist = self.table("factor_history", lambda: result.get("history") if "history" in result else
                          factorization.factorize_ratings(self.ratings(), rank, max_iter, reg, self.seed)[1],
                          **params)
        return table, hist

    def factorization_recommendations(self, k: int = DEFAULT_K) -> DataFrame:
        def build():
            requests = self.requests()
            factors, _ = self.factors()
            if factors.isEmpty():
                log.warning("no development ratings above 0 with n_test=%d: every request gets its cold-start list", self.n_test)
                return factorization.cold_start_recommend(requests, factors, self.catalog_cids(), k, self.seed)
            warm = factorization.factor_recommend(requests, factors, k, "cosine")
            cold = factorization.cold_start_recommend(requests, factors, self.catalog_cids(), k, self.seed)
            return warm.unionByName(cold)
        return self.table("recommendations_factorization", build, k=k, n_test=self.n_test)

    def factorization_run(self, k: int = DEFAULT_K, ks=metrics.DEFAULT_KS) -> DataFrame:
        return self.report("factorization", self.requests(), self.factorization_recommendations(k), ks,
                           k=k, n_test=self.n_test)

    # -- learned click models -------------------------------------------------
    def train_validation(self) -> DataFrame:
        return self.table("train_validation", lambda: splits.train_validation_split(
            self.dev(), self.sizes["n_train"], self.sizes["n_val"], self.seed), **self.sizes)

    def set_rows(self, name: str) -> DataFrame:
        return self.train_validation().where(F.col("set") == name).select("eid", "uid", "cid")

    def negatives(self, name: str, ratio: float = 1.0) -> DataFrame:
        seed = self.seed if name == "train" else self.seed + 1
        return self.table(f"negatives_{name}", lambda: sampling.negative_samples(
            self.set_rows(name), self.catalog_cids(), ratio, seed), ratio=ratio, **self.sizes)

    def pairs(self, name: str, target: str = "click") -> DataFrame:
        def build():
            rows, negs = self.set_rows(name), self.negatives(name)
            joined = models.training_pairs(rows, negs, self.user_vectors(), self.embeddings(),
                                           self.interactions(), target)
            models.check_pair_counts(rows, negs, joined)
            return joined
        return self.table(f"pairs_{name}", build, target=target, **self.sizes)

    def click_model(self, hybrid: bool = False):
        """(model, training history); the model is None when there are no training rows."""
        key = "hybrid_model" if hybrid else "click_model"
        if key not in self._memo:
            train, val = self.pairs("train"), self.pairs("validation")
            if train.isEmpty():
                log.warning("n_test=%d leaves no development rows: no click model is fitted", self.n_test)
                self._memo[key] = (None, self.spark.createDataFrame([], HISTORY))
                return self._memo[key]
            hist, model = models.training_history(train, val, seed=self.seed, id_width=32 if hybrid else 0)
            self._memo[key] = (model, hist)
        return self._memo[key]

    def all_pairs(self) -> DataFrame:
        """Every interaction and as many negatives, with vectors and labels; no test set is held back."""
        def build():
            rows = self.interactions().select("eid", "uid", "cid")
            negs = sampling.negative_samples(rows, self.catalog_cids(), 1.0, self.seed)
            return models.training_pairs(rows, negs, self.user_vectors(), self.embeddings(), self.interactions())
        return self.table("pairs_all", build)

    def model_recommendations(self, hybrid: bool = False, k: int = DEFAULT_K) -> DataFrame:
        name, model = "hybrid" if hybrid else "click", self.click_model(hybrid)[0]
        if model is None:
            return self.spark.createDataFrame([], RECOMMENDATIONS)
        return self.table(f"recommendations_{name}", lambda: models.model_recommend(
            self.requests(), model, self.user_vectors(), self.embeddings(), k), k=k, **self.sizes)

    def model_run(self, hybrid: bool = False, k: int = DEFAULT_K, ks=metrics.DEFAULT_KS) -> DataFrame:
        name = "hybrid" if hybrid else "click"
        self.prepared_counts()
        if self.click_model(hybrid)[0] is None:
            return self.spark.createDataFrame([], REPORT)
        return self.report(name, self.requests(), self.model_recommendations(hybrid, k), ks, k=k, **self.sizes)

    # -- summaries ----------------------------------------------------------------
    def dictionaries(self) -> tuple[DataFrame, DataFrame]:
        """The browser and item dictionaries as two written lookup tables."""
        return (self.table("user_dictionary", lambda: encoding.dictionary(self.codes(), "user", "UserId", "uid")),
                self.table("item_dictionary", lambda: encoding.dictionary(
                    self.codes(), "item", "ContentItemId", "cid")))

    def lookups(self) -> tuple[DataFrame, DataFrame]:
        """The dev and test lookups as two written tables."""
        return tuple(self.table(f"{name}_lookup", lambda: self.split().where(F.col("split") == name).drop("split"),
                                n_test=self.n_test) for name in ("dev", "test"))

    def prepared_counts(self) -> DataFrame:
        """Row count of each preparation step's table; the dictionaries and lookups are written too."""
        self.dictionaries()
        self.lookups()
        tables = [("clean_click_events", self.clean()), ("encode_ids", self.codes()), ("event_features", self.features()),
                  ("daily_interactions", self.interactions()), ("interaction_context", self.context()),
                  ("user_context_vectors", self.user_vectors()), ("holdout_split", self.split()),
                  ("build_requests", self.requests())]
        rows = [(name, int(df.count())) for name, df in tables]
        return self.spark.createDataFrame(rows, "table_name string, rows bigint")
