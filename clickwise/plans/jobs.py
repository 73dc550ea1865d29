"""Runnable jobs: each takes a session and a folder of input tables.

Every function here reads the raw tables of ``input_dir`` (Parquet files
named after the tables), runs one job of the recommendation pipeline and
returns its result as a DataFrame. Stage tables are written to, and
reused from, the shared folder named by ``spark.checkpoint.dir``.

Default sizes: a 50,000-request test set, 80,100 training and 20,100
validation pairs, top-200 lists.
Jobs of learned models take these as ``n_test``, ``n_train`` and ``n_val``.
They never depend on the table: where ``n_test`` leaves no development rows,
there is nothing to learn from and the result is empty, with a warning.
"""

from __future__ import annotations

import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators import (approx, catalog, embedding, encoding, events, factorization,
                                 features, history, interactions, metrics, models, recommend,
                                 sampling, splits)
from clickwise.plans.cache import load_or_build
from clickwise.plans.pipeline import PAIR_SCORES, Pipeline
from clickwise.session import tables_root
from clickwise.sources import readers
from clickwise.sources.tables import append_rows, appended_rows, load_table, save_table, write_requests_text
from clickwise.streaming import clicks as streaming

log = logging.getLogger(__name__)
_PIPELINES: dict[tuple, Pipeline] = {}


def pipeline(spark: SparkSession, input_dir: str, **sizes: int) -> Pipeline:
    """The (per-session) pipeline of one input folder."""
    folder = tables_root(spark)
    key = (spark.sparkContext.applicationId, input_dir.rstrip("/"), folder, *sorted(sizes.items()))
    if key not in _PIPELINES:
        _PIPELINES[key] = Pipeline(spark, input_dir, folder, **sizes)
    return _PIPELINES[key]


def _out(spark: SparkSession, p: Pipeline, name: str) -> str:
    return f"{p.folder}/jobs/{name}/{p.version}"


# -- ingestion ----------------------------------------------------------------------
def clean_click_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct click events flattened from the nested export (written)."""
    return pipeline(spark, input_dir).clean()


def event_params(spark: SparkSession, input_dir: str) -> DataFrame:
    """Text of the click parameters of every export row, by file position."""
    return events.event_params(pipeline(spark, input_dir).page_events())


def export_validation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Row counts per drop reason of the export; dropped rows are quarantined."""
    p = pipeline(spark, input_dir)
    classified = p.table("export_rows", lambda: events.classify_export_rows(p.page_events()))
    p.table("export_quarantine", lambda: classified.where(F.col("reason") != "kept"))
    return events.export_validation_counts(classified)


def load_click_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """The flat click export, typed; unparseable-time rows also go to a quarantine table."""
    p = pipeline(spark, input_dir)
    parsed = p.table("click_export_parsed", lambda: events.parse_click_export(p.raw("click_export")))
    p.table("click_export_quarantine", lambda: parsed.where(~F.col("valid")))
    return parsed


def dedup_click_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per browser, item and event time of the flat export."""
    return events.dedup_click_export(load_click_export(spark, input_dir))


def event_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each flat-export browser's earlier item ids at event-time grain."""
    return history.event_history(dedup_click_export(spark, input_dir))


def click_export_interactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Scaled daily interactions built from the flat export (dictionaries and table written)."""
    p = pipeline(spark, input_dir)
    clean = p.table("click_export_events", lambda: events.click_export_events(load_click_export(spark, input_dir)))
    codes = p.table("click_export_dictionaries", lambda: encoding.encode_ids(clean))
    feats = p.table("click_export_features", lambda: interactions.event_features(clean, codes))
    return p.table("click_export_interactions", lambda: interactions.daily_interactions(feats))


def encode_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dense code dictionaries of browsers and items (each also written as its own table)."""
    p = pipeline(spark, input_dir)
    p.dictionaries()
    return p.codes()


def daily_id_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the codes of new browsers and items to the saved dictionaries; existing codes never change.

    The dictionaries persist across runs in the stage folder. A run on the same
    events adds nothing.
    """
    p = pipeline(spark, input_dir)
    path = f"{p.folder}/dictionaries_current/{hashlib.sha256(p.input_dir.encode()).hexdigest()[:16]}"
    return append_rows(encoding.new_ids(p.clean(), appended_rows(spark, path)), path)


def bucket_rare(spark: SparkSession, input_dir: str) -> DataFrame:
    """Country values of the clean clicks with their top-30 bucket and row count."""
    return encoding.bucket_report(pipeline(spark, input_dir).clean(), "Country", 30)


def event_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean clicks with integer ids, day and bucketed context columns."""
    return pipeline(spark, input_dir).features()


def daily_interactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Scaled engagement per browser, item and day after support filtering (written)."""
    return pipeline(spark, input_dir).interactions()


def interaction_context(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per interaction: scaled engagement and first context values (written)."""
    return pipeline(spark, input_dir).context()


def user_context_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-hot context vector per browser with feature names (written)."""
    return pipeline(spark, input_dir).user_vectors()


def engagement_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Counts of scaled engagement over 100 equal-width bins."""
    return interactions.engagement_histogram(pipeline(spark, input_dir).interactions())


def holdout_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hash-ordered test (50,000) / dev split of the interactions (dev and test lookups written)."""
    p = pipeline(spark, input_dir)
    p.lookups()
    return p.split()


def build_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluation requests with earlier and later test items (written)."""
    return pipeline(spark, input_dir).requests()


def warm_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Requests with a non-empty history."""
    return history.warm_requests(pipeline(spark, input_dir).requests())


def slice_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """The first 5,000 requests in browser and day order."""
    return history.slice_requests(pipeline(spark, input_dir).requests(), 0, 5000)


def requests_roundtrip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Requests written as CSV with JSON list cells and read back."""
    p = pipeline(spark, input_dir)
    path = f"{_out(spark, p, 'requests_text')}/attempt={uuid.uuid4().hex}"
    write_requests_text(p.requests(), path)
    return readers.read_requests_text(spark, path)


def prepare_model_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run and write the whole preparation; one row per written table with its row count."""
    return pipeline(spark, input_dir).prepared_counts()


# -- catalog and item features ----------------------------------------------------------
def catalog_with_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Latest catalog rows of clicked items with their codes (written)."""
    return pipeline(spark, input_dir).items()


def strip_html(spark: SparkSession, input_dir: str) -> DataFrame:
    """Visible text of each item's latest HTML body."""
    return catalog.plain_text(pipeline(spark, input_dir).raw("catalog_items"))


def item_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Six-line descriptive text of each clicked item."""
    return pipeline(spark, input_dir).item_text()


def catalog_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge the catalog export into the current catalog table (latest export wins).

    The table persists across runs in the stage folder; merging is a
    maximum per ItemId, so a rerun, or exports applied in any split or
    order, give the same table.
    """
    p = pipeline(spark, input_dir)
    # One current table per input folder: new exports of that folder merge into it.
    folder_key = hashlib.sha256(p.input_dir.encode()).hexdigest()[:16]
    table = f"{p.folder}/catalog_current/{folder_key}"
    merged = catalog.merge_catalog(load_table(spark, table), p.raw("catalog_items"))
    save_table(merged, table)
    return load_table(spark, table).select("ItemId", "Heading", "Category", "Exported")


def item_one_hot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Template, category and subject dummies of clicked items (saved)."""
    return pipeline(spark, input_dir).one_hot()


def load_stop_words(spark: SparkSession, input_dir: str) -> DataFrame:
    """The distinct stop words."""
    return pipeline(spark, input_dir).stop_words()


def item_tfidf(spark: SparkSession, input_dir: str) -> DataFrame:
    """TF-IDF weights of item texts over the 1,000 most frequent terms (saved)."""
    return pipeline(spark, input_dir).tfidf(1000)[0]


def item_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """One valid precomputed vector per clicked item (written)."""
    return pipeline(spark, input_dir).embeddings()


def embed_items(spark: SparkSession, input_dir: str) -> DataFrame:
    """Embed item texts with the local hashing encoder; failures are kept apart (saved)."""
    p = pipeline(spark, input_dir)
    embedded = p.table("embedded_items", lambda: embedding.embed_texts(p.item_text()),
                       encoder="hashing-64")
    good, bad = embedding.split_embeddings(embedded)
    p.table("embedding_failures", lambda: bad, encoder="hashing-64")
    return good


def refresh_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Embed items whose saved vector is missing, invalid or stale; the status of each item before that.

    Writes the refreshed deliveries, and the items that failed with their error.
    """
    p = pipeline(spark, input_dir)
    saved = p.raw("item_embeddings")
    status = p.table("vector_status", lambda: embedding.vector_status(saved, p.items()))
    new = p.table("new_vectors", lambda: embedding.refresh_vectors(saved, status, p.item_text(), "hashing-64"), encoder="hashing-64")
    p.table("refresh_failures", lambda: new.where(F.col("error").isNotNull()).select("ItemId", "error"), encoder="hashing-64")
    p.table("refreshed_embeddings", lambda: saved.unionByName(new.where(F.col("error").isNull()).drop("error")), encoder="hashing-64")
    return status


def normalize_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Item vectors divided by their Euclidean norm."""
    return features.normalize_vectors(pipeline(spark, input_dir).embeddings(), "l2")


def vector_cache(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-hot item vectors through the build-or-reuse cache."""
    p = pipeline(spark, input_dir)
    params = {"job": "item_one_hot", "input": p.input_dir, "version": p.version}
    return load_or_build(spark, f"{p.folder}/vector_cache", "item_one_hot",
                         lambda: features.item_one_hot(p.items()), params).select("cid", "vector")


def seen_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct catalog items each request's browser had already seen."""
    p = pipeline(spark, input_dir)
    return features.seen_matrix(p.requests(), p.catalog_cids())


def mean_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean embedding of each request's distinct seen items."""
    p = pipeline(spark, input_dir)
    return features.mean_profile(p.requests(), p.vectors("embedding"), histories="prefix")


# -- content recommendations and evaluation ------------------------------------------------
def onehot_recommend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Top-200 items per request by cosine to the one-hot profile (written)."""
    return pipeline(spark, input_dir).content_recommendations("onehot")


def tfidf_recommend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Top-200 items per request by cosine to the TF-IDF profile (written)."""
    return pipeline(spark, input_dir).content_recommendations("tfidf")


def embedding_recommend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Top-200 items per request by cosine to the embedding profile (written)."""
    return pipeline(spark, input_dir).content_recommendations("embedding")


def collect_recommendations(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-hot recommendations folded into id and score lists per request."""
    return recommend.collect_recommendations(pipeline(spark, input_dir).content_recommendations("onehot"))


def request_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hits, mean position and reciprocal rank per request and cut-off (one-hot lists)."""
    p = pipeline(spark, input_dir)
    return metrics.request_metrics(p.requests(), p.content_recommendations("onehot"),
                                   histories="prefix").drop("warm")


def evaluation_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ranking report of the one-hot recommendations (written)."""
    return pipeline(spark, input_dir).content_run("onehot")


def target_position(spark: SparkSession, input_dir: str) -> DataFrame:
    """0-based position of each request's clicked item in its one-hot list."""
    p = pipeline(spark, input_dir)
    recs = p.content_recommendations("onehot")
    return metrics.target_position(p.requests(), recommend.collect_recommendations(recs))


def position_mass(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mass, mean position and ratio of the 10, 20 and 50 most frequent hit positions."""
    return metrics.position_mass(target_position(spark, input_dir), (10, 20, 50))


def onehot_evaluation_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whole one-hot run: preparation, top-200 lists, report."""
    return pipeline(spark, input_dir).content_run("onehot")


def tfidf_evaluation_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whole TF-IDF run: preparation, vectors, top-200 lists, report."""
    return pipeline(spark, input_dir).content_run("tfidf")


def embedding_evaluation_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whole embedding run: preparation, top-200 lists, report."""
    return pipeline(spark, input_dir).content_run("embedding")


def model_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """The reports of the one-hot, TF-IDF and embedding runs stacked."""
    p = pipeline(spark, input_dir)
    out = p.content_run("onehot")
    for model in ("tfidf", "embedding"):
        out = out.unionByName(p.content_run(model))
    return out


def item_similarity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cosine of every ordered pair of item embeddings."""
    return recommend.item_similarity(pipeline(spark, input_dir).vectors("embedding"))


def item_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 10 most similar items of every item, itself included."""
    p = pipeline(spark, input_dir)
    return p.table("item_neighbours", lambda: recommend.item_neighbours(p.vectors("embedding"), 10), n=10)


def neighbour_recommend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pooled neighbours of each request's history items (n = 10).

    Every request is served. History items outside the catalog are written,
    with their request, to an error table.
    """
    p = pipeline(spark, input_dir)
    requests = p.requests()
    save_table(recommend.unknown_seeds(requests, p.catalog_cids()), f"{_out(spark, p, 'neighbour_recommend')}/unknown_seeds")
    return recommend.neighbour_recommend(requests, item_neighbours(spark, input_dir), 10, histories="prefix")


def approx_item_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate 10 nearest items by embedding cosine (LSH candidates, exact scores)."""
    return approx.approx_item_neighbours(pipeline(spark, input_dir).vectors("embedding"), 10)


def item_popularity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clicks per item and day, and each day's ranking of the catalog."""
    return pipeline(spark, input_dir).popularity()


def popularity_evaluation_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whole baseline run: the most clicked items before each request's day, and their report (written)."""
    return pipeline(spark, input_dir).popularity_run()


def weekly_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Embedding recommendations from all earlier weeks' clicks, judged week by week (written)."""
    return pipeline(spark, input_dir).weekly_backtest()


def request_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Share of requests with a full list of unseen items at each cut-off (one-hot lists)."""
    p = pipeline(spark, input_dir)
    return metrics.request_coverage(p.requests(), p.content_recommendations("onehot", seen="drop"))


# -- factorization ------------------------------------------------------------------------
def rating_matrix(spark: SparkSession, input_dir: str, **sizes: int) -> DataFrame:
    """Mean scaled engagement per browser and item over development rows."""
    return pipeline(spark, input_dir, **sizes).ratings()


def factorize_ratings(spark: SparkSession, input_dir: str, **sizes: int) -> DataFrame:
    """Rank-5 ALS factors of the observed ratings.

    Saved as one table per side (user and item factors) next to the
    combined table and a per-iteration training-loss table.
    """
    p = pipeline(spark, input_dir, **sizes)
    factors, _ = p.factors()
    users, items = factorization.split_factors(factors)
    p.table("user_factors", lambda: users, n_test=p.n_test)
    p.table("item_factors", lambda: items, n_test=p.n_test)
    return factors


def predict_ratings(spark: SparkSession, input_dir: str, **sizes: int) -> DataFrame:
    """Dot products of the fitted factors for every rated pair."""
    p = pipeline(spark, input_dir, **sizes)
    return factorization.predict_ratings(p.factors()[0], p.ratings())


def observed_mse(spark: SparkSession, input_dir: str, **sizes: int) -> DataFrame:
    """MSE of the fitted factors' predictions over ratings above 0."""
    p = pipeline(spark, input_dir, **sizes)
    return metrics.observed_mse(p.ratings(), predict_ratings(spark, input_dir, **sizes))


def random_baseline_mse(spark: SparkSession, input_dir: str, **sizes: int) -> DataFrame:
    """Fitted-model MSE next to that of seeded uniform predictions on the same ratings."""
    p = pipeline(spark, input_dir, **sizes)
    return metrics.random_baseline_mse(p.ratings(), predict_ratings(spark, input_dir, **sizes))


def factor_recommend(spark: SparkSession, input_dir: str, **sizes: int) -> DataFrame:
    """Top-200 items per request from the fitted factors by cosine; no seen mask."""
    p = pipeline(spark, input_dir, **sizes)
    return factorization.factor_recommend(p.requests(), p.factors()[0], 200, "cosine")


def cold_start_recommend(spark: SparkSession, input_dir: str, **sizes: int) -> DataFrame:
    """200 seeded pseudo-random items for requests whose browser has no fitted factors."""
    p = pipeline(spark, input_dir, **sizes)
    return factorization.cold_start_recommend(p.requests(), p.factors()[0], p.catalog_cids(), 200, 42)


def factorization_evaluation_run(spark: SparkSession, input_dir: str, **sizes: int) -> DataFrame:
    """Whole factorization run: ratings, ALS factors, top-200 lists with cold starts, report."""
    return pipeline(spark, input_dir, **sizes).factorization_run()


# -- learned click models -------------------------------------------------------------------
def train_validation_split(spark: SparkSession, input_dir: str, **sizes: int) -> DataFrame:
    """Disjoint hash-ordered training and validation samples of development rows."""
    return pipeline(spark, input_dir, **sizes).train_validation()


def negative_samples(spark: SparkSession, input_dir: str, **sizes: int) -> DataFrame:
    """Non-clicked pairs for the training rows, with replacement, ratio 1 (written)."""
    return pipeline(spark, input_dir, **sizes).negatives("train")


def negatives_exact(spark: SparkSession, input_dir: str, **sizes: int) -> DataFrame:
    """Distinct non-clicked pairs for the training rows, without replacement, ratio 1."""
    p = pipeline(spark, input_dir, **sizes)
    return sampling.negatives_exact(p.set_rows("train"), p.catalog_cids(), 1.0, 42)


def training_pairs(spark: SparkSession, input_dir: str, **sizes: int) -> DataFrame:
    """Labelled training pairs with user context and item vectors (counts checked)."""
    return pipeline(spark, input_dir, **sizes).pairs("train")


def training_set_audit(spark: SparkSession, input_dir: str, **sizes: int) -> DataFrame:
    """Training pairs per label, and how many carry user and item vectors."""
    return models.training_set_audit(training_pairs(spark, input_dir, **sizes))


def shuffle_pairs(spark: SparkSession, input_dir: str, **sizes: int) -> DataFrame:
    """Training pairs in seeded pseudo-random order."""
    return splits.shuffle_pairs(training_pairs(spark, input_dir, **sizes), 42)


def _validation_scores(spark: SparkSession, input_dir: str, hybrid: bool, **sizes: int) -> DataFrame:
    p = pipeline(spark, input_dir, **sizes)
    name = "hybrid" if hybrid else "click"
    model, _ = p.click_model(hybrid)
    if model is None:
        return spark.createDataFrame([], PAIR_SCORES)
    return p.table(f"validation_scores_{name}", lambda: model.score(p.pairs("validation")), **p.sizes)


def _save_model(spark: SparkSession, p: Pipeline, name: str, model: models.ClickModel | None) -> str | None:
    if model is None:
        return None
    path = f"{_out(spark, p, name)}/{uuid.uuid4().hex}"
    model.save(spark, path)
    return path


def fit_click_model(spark: SparkSession, input_dir: str, **sizes: int) -> DataFrame:
    """Click probabilities of validation pairs from the model fitted on training pairs."""
    p = pipeline(spark, input_dir, **sizes)
    model, hist = p.click_model(False)
    _save_model(spark, p, "click_model", model)
    p.table("click_model_history", lambda: hist, **p.sizes)
    return _validation_scores(spark, input_dir, False, **sizes)


def fit_hybrid_model(spark: SparkSession, input_dir: str, **sizes: int) -> DataFrame:
    """Click probabilities of validation pairs from the model with id representations."""
    p = pipeline(spark, input_dir, **sizes)
    model, _ = p.click_model(True)
    _save_model(spark, p, "hybrid_model", model)
    return _validation_scores(spark, input_dir, True, **sizes)


def training_history(spark: SparkSession, input_dir: str, **sizes: int) -> DataFrame:
    """Per-epoch training and validation loss and accuracy with early stopping."""
    return pipeline(spark, input_dir, **sizes).click_model(False)[1]


def tune_click_model(spark: SparkSession, input_dir: str, **sizes: int) -> DataFrame:
    """Two seeded random-search trials judged on validation accuracy (best model saved)."""
    p = pipeline(spark, input_dir, **sizes)
    train, validation = p.pairs("train"), p.pairs("validation")
    if train.isEmpty() or validation.isEmpty():
        log.warning("no rows to train on or to judge by: no settings are tried")
        return spark.createDataFrame([], "trial int, settings string, val_accuracy double, best boolean")
    table, best = models.tune_click_model(train, validation, trials=2, seed=42)
    _save_model(spark, p, "tuned_model", best)
    return table


def classification_report(spark: SparkSession, input_dir: str, **sizes: int) -> DataFrame:
    """Per-class precision, recall and F1 of the click model on validation pairs."""
    return metrics.classification_report(_validation_scores(spark, input_dir, False, **sizes))


def loss_and_accuracy(spark: SparkSession, input_dir: str, **sizes: int) -> DataFrame:
    """Cross-entropy and accuracy of the click model on validation pairs."""
    return metrics.loss_and_accuracy(_validation_scores(spark, input_dir, False, **sizes))


def model_recommend(spark: SparkSession, input_dir: str, **sizes: int) -> DataFrame:
    """Top-200 items per request by click-model probability (written)."""
    return pipeline(spark, input_dir, **sizes).model_recommendations(False)


def click_model_evaluation_run(spark: SparkSession, input_dir: str, **sizes: int) -> DataFrame:
    """Whole click-model run: pairs, fit, top-200 lists, report (class report written)."""
    p = pipeline(spark, input_dir, **sizes)
    p.table("click_classification_report",
            lambda: metrics.classification_report(_validation_scores(spark, input_dir, False, **sizes)),
            **p.sizes)
    report = p.model_run(False)
    _save_model(spark, p, "click_model", p.click_model(False)[0])
    return report


def hybrid_model_evaluation_run(spark: SparkSession, input_dir: str, **sizes: int) -> DataFrame:
    """Whole hybrid-model run: fit with id representations, top-200 lists, report (model saved)."""
    p = pipeline(spark, input_dir, **sizes)
    report = p.model_run(True)
    _save_model(spark, p, "hybrid_model", p.click_model(True)[0])
    return report


def click_model_release(spark: SparkSession, input_dir: str, k: int = 200) -> DataFrame:
    """Fit the click model on all interactions, save it, load it again and rank items for every browser (written).

    Only the loaded model scores. Without interactions there is nothing to
    learn from and the result is empty.
    """
    p = pipeline(spark, input_dir)
    pairs = p.all_pairs()
    if pairs.isEmpty():
        log.warning("no interactions: no click model is released")
        return spark.createDataFrame([], "uid bigint, cid bigint, score double, rank int")

    def build():
        saved = _save_model(spark, p, "released_click_model", models.fit_click_model(pairs, seed=p.seed))
        browsers = p.user_vectors().select(F.col("uid").cast("string").alias("eid"), "uid")
        ranked = models.model_recommend(browsers, models.load_click_model(spark, saved), p.user_vectors(), p.embeddings(), k)
        return ranked.select(F.col("eid").cast("bigint").alias("uid"), "cid", "score", "rank")
    return p.table("recommendations_release", build, k=k)


# -- streams and summaries -----------------------------------------------------------------
def stream_clean_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean click events from the export read as a stream (append-only sink)."""
    p = pipeline(spark, input_dir)
    base = _out(spark, p, "stream_clean_events")
    out = streaming.run_clean_events(spark, readers.table_path(p.input_dir, "page_events"),
                                     f"{base}/sink", f"{base}/checkpoint")
    return out.select("EventTimestamp", "UserId", "ContentItemId", "EngagementTimeMsec")


def stream_daily_engagement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per browser, item and day click counts and engagement, upserted from the stream."""
    p = pipeline(spark, input_dir)
    base = _out(spark, p, "stream_daily_engagement")
    return streaming.run_daily_engagement(spark, readers.table_path(p.input_dir, "page_events"),
                                          f"{base}/table", f"{base}/checkpoint")


def approx_item_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate distinct browsers per item and day."""
    return approx.approx_item_reach(pipeline(spark, input_dir).clean())


def heavy_hitter_items(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 20 most clicked items per day."""
    return approx.heavy_hitter_items(pipeline(spark, input_dir).clean(), 20)


def engagement_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate engagement quantiles per item category of the merged catalog."""
    p = pipeline(spark, input_dir)
    current = catalog.merge_catalog(None, p.raw("catalog_items"))
    return approx.engagement_quantiles(p.clean(), current)
