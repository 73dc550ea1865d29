"""Jobs against independent DuckDB statements of what they return."""

import pytest

from compare import assert_same, data_dir, duck
from clickwise.plans import jobs
from clickwise.plans import duckdb_sql as R

CASES = {
    "clean_click_events": R.CLEAN_CLICK_EVENTS_SQL,
    "event_params": R.EVENT_PARAMS_SQL,
    "encode_ids": R.ENCODE_IDS_SQL,
    "event_features": R.EVENT_FEATURES_SQL,
    "daily_interactions": R.DAILY_INTERACTIONS_SQL,
    "interaction_context": R.INTERACTION_CONTEXT_SQL,
    "user_context_vectors": R.USER_CONTEXT_VECTORS_SQL,
    "holdout_split": R.HOLDOUT_SPLIT_SQL,
    "build_requests": R.BUILD_REQUESTS_SQL,
    "warm_requests": R.WARM_REQUESTS_SQL,
    "slice_requests": R.SLICE_REQUESTS_SQL,
    "bucket_rare": R.BUCKET_RARE_SQL,
    "engagement_histogram": R.ENGAGEMENT_HISTOGRAM_SQL,
    "load_click_export": R.LOAD_CLICK_EXPORT_SQL,
    "dedup_click_export": R.DEDUP_CLICK_EXPORT_SQL,
    "catalog_with_ids": R.CATALOG_WITH_IDS_SQL,
    "item_one_hot": R.ITEM_ONE_HOT_SQL,
    "item_vectors": R.ITEM_VECTORS_SQL,
    "seen_matrix": R.SEEN_MATRIX_SQL,
    "onehot_recommend": R.ONEHOT_RECOMMEND_SQL,
    "embedding_recommend": R.EMBEDDING_RECOMMEND_SQL,
    "collect_recommendations": R.COLLECT_RECOMMENDATIONS_SQL,
    "request_metrics": R.REQUEST_METRICS_SQL,
    "evaluation_report": R.ONEHOT_REPORT_SQL,
    "embedding_evaluation_run": R.EMBEDDING_REPORT_SQL,
    "target_position": R.TARGET_POSITION_SQL,
    "position_mass": R.POSITION_MASS_SQL,
    "item_neighbours": R.ITEM_NEIGHBOURS_SQL,
    "heavy_hitter_items": R.HEAVY_HITTER_ITEMS_SQL,
    "event_history": R.EVENT_HISTORY_SQL,
    "load_stop_words": R.LOAD_STOP_WORDS_SQL,
    "catalog_upsert": R.CATALOG_UPSERT_SQL,
    "stream_clean_events": R.STREAM_CLEAN_EVENTS_SQL,
    "stream_daily_engagement": R.STREAM_DAILY_ENGAGEMENT_SQL,
    "requests_roundtrip": R.REQUESTS_ROUNDTRIP_SQL,
    "normalize_vectors": R.NORMALIZE_VECTORS_SQL,
    "item_similarity": R.ITEM_SIMILARITY_SQL,
    "mean_profile": R.MEAN_PROFILE_SQL,
    "prepare_model_tables": R.PREPARE_MODEL_TABLES_SQL,
    "export_validation": R.EXPORT_VALIDATION_SQL,
    "click_export_interactions": R.CLICK_EXPORT_INTERACTIONS_SQL,
    "train_validation_split": R.TRAIN_VALIDATION_SPLIT_SQL,
    "rating_matrix": R.RATING_MATRIX_SQL,
    "negative_samples": R.NEGATIVE_SAMPLES_SQL,
    "training_pairs": R.TRAINING_PAIRS_SQL,
    "training_set_audit": R.TRAINING_SET_AUDIT_SQL,
    "shuffle_pairs": R.SHUFFLE_PAIRS_SQL,
    "vector_cache": R.VECTOR_CACHE_SQL,
    "neighbour_recommend": R.NEIGHBOUR_RECOMMEND_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, folder), duck(folder), CASES[name])


LEARNED = ["train_validation_split", "rating_matrix", "negative_samples", "training_pairs", "training_set_audit", "shuffle_pairs"]


@pytest.mark.parametrize("name", LEARNED)
def test_learned_job_matches_sql_on_development_rows(spark, name):
    folder, sql = data_dir("sf0.01"), CASES[name]
    for default, smaller in (("<= 50000", "<= 1400"), ("80100", "900"), ("20100", "300")):
        sql = sql.replace(default, smaller)
    found = getattr(jobs, name)(spark, folder, n_test=1400, n_train=900, n_val=300)
    assert not found.isEmpty()
    assert_same(found, duck(folder), sql)
