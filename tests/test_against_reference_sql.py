"""Every job with a reference SQL statement returns the same multiset of rows as DuckDB.

Runs on the smallest scale and on the deliberately dirty copy (nulls, repeated rows,
repeated keys, odd spellings) when it is present.
"""

from __future__ import annotations

import os

import pytest

from appgrove.plans import exploration as X
from appgrove.plans import exploration_sql as XS
from appgrove.plans import recommend as R
from appgrove.plans import training as T
from appgrove.plans import training_sql as TS
from tests.support import assert_same, duck, rows_of_spark, rows_of_sql

CASES = [
    (X.sentinel_interactions, XS.SENTINEL_INTERACTIONS_SQL),
    (X.clean_interactions, XS.CLEAN_INTERACTIONS_SQL),
    (X.clean_users, XS.CLEAN_USERS_SQL),
    (X.creation_dates, XS.CREATION_DATES_SQL),
    (X.split_verticals, XS.SPLIT_VERTICALS_SQL),
    (X.explode_verticals, XS.EXPLODE_VERTICALS_SQL),
    (X.interactions_with_users, XS.INTERACTIONS_WITH_USERS_SQL),
    (X.segment_interactions, XS.SEGMENT_INTERACTIONS_SQL),
    (X.lookup_users, XS.LOOKUP_USERS_SQL),
    (X.user_distinct_history, XS.USER_DISTINCT_HISTORY_SQL),
    (X.distinct_used_items, XS.DISTINCT_USED_ITEMS_SQL),
    (X.item_popularity, XS.ITEM_POPULARITY_SQL),
    (X.rank_by_count, XS.RANK_BY_COUNT_SQL),
    (X.user_item_counts, XS.USER_ITEM_COUNTS_SQL),
    (X.item_median_usage, XS.ITEM_MEDIAN_USAGE_SQL),
    (X.user_breadth, XS.USER_BREADTH_SQL),
    (X.users_per_vertical, XS.USERS_PER_VERTICAL_SQL),
    (X.interactions_per_vertical, XS.INTERACTIONS_PER_VERTICAL_SQL),
    (X.vertical_item_counts, XS.VERTICAL_ITEM_COUNTS_SQL),
    (X.vertical_breadth, XS.VERTICAL_BREADTH_SQL),
    (X.inactive_users, XS.INACTIVE_USERS_SQL),
    (X.uncatalogued_items, XS.UNCATALOGUED_ITEMS_SQL),
    (X.cold_start_recommendations, XS.COLD_START_RECOMMENDATIONS_SQL),
    (X.growth_headroom_per_vertical, XS.GROWTH_HEADROOM_PER_VERTICAL_SQL),
    (X.top_items_per_vertical, XS.TOP_ITEMS_PER_VERTICAL_SQL),
    (X.segment_user_item_counts, XS.SEGMENT_USER_ITEM_COUNTS_SQL),
    (X.segment_user_breadth, XS.SEGMENT_USER_BREADTH_SQL),
    (X.breadth_with_signup, XS.BREADTH_WITH_SIGNUP_SQL),
    (X.users_by_signup, XS.USERS_BY_SIGNUP_SQL),
    (X.signup_cohorts, XS.SIGNUP_COHORTS_SQL),
    (X.experienced_users, XS.EXPERIENCED_USERS_SQL),
    (X.novice_users, XS.NOVICE_USERS_SQL),
    (X.engagement_summary, XS.ENGAGEMENT_SUMMARY_SQL),
    (T.attach_user_breadth, TS.ATTACH_USER_BREADTH_SQL),
    (T.attach_item_attributes, TS.ATTACH_ITEM_ATTRIBUTES_SQL),
    (T.age_in_months, TS.AGE_IN_MONTHS_SQL),
    (T.category_codes, TS.CATEGORY_CODES_SQL),
    (T.dedup_feature_rows, TS.DEDUP_FEATURE_ROWS_SQL),
    (T.prepare_training_data, TS.PREPARE_TRAINING_DATA_SQL),
    (T.feature_vectors, TS.FEATURE_VECTORS_SQL),
    (T.fit_recommender, TS.FIT_RECOMMENDER_SQL),
    (T.user_seeds, TS.USER_SEEDS_SQL),
    (R.knn_join, TS.KNN_JOIN_SQL),
    (R.top_n_items, TS.TOP_N_ITEMS_SQL),
    (R.recommend_all_users, TS.RECOMMEND_ALL_USERS_SQL),
    (R.recommend_excluding_owned, TS.RECOMMEND_EXCLUDING_OWNED_SQL),
    (T.evaluation_cohort, TS.EVALUATION_COHORT_SQL),
    (T.ordered_item_history, TS.ORDERED_ITEM_HISTORY_SQL),
    (T.relevant_items, TS.RELEVANT_ITEMS_SQL),
    (T.evaluation_cases, TS.EVALUATION_CASES_SQL),
    (T.predictions_with_truth, TS.PREDICTIONS_WITH_TRUTH_SQL),
    (T.precision_recall_at_k, TS.PRECISION_RECALL_AT_K_SQL),
    (T.evaluate_recommender, TS.EVALUATE_RECOMMENDER_SQL),
    (T.retrain_recommender, TS.RETRAIN_RECOMMENDER_SQL),
    (R.serve_recommendation_requests, TS.SERVE_RECOMMENDATION_REQUESTS_SQL),
    (X.breadth_quantiles, XS.BREADTH_QUANTILES_SQL),
    (T.experience_tier_counts, TS.EXPERIENCE_TIER_COUNTS_SQL),
    (R.recommend_for_users, TS.RECOMMEND_FOR_USERS_SQL),
    (R.recommend_for_vectors, TS.RECOMMEND_FOR_VECTORS_SQL),
    (X.scan_interactions, XS.SCAN_INTERACTIONS_SQL),
    (X.scan_users, XS.SCAN_USERS_SQL),
    (X.scan_items, XS.SCAN_ITEMS_SQL),
    (T.evaluation_sample, TS.EVALUATION_SAMPLE_SQL),
    (R.per_vertical_recommendations, TS.PER_VERTICAL_RECOMMENDATIONS_SQL),
    (X.related_apps, XS.RELATED_APPS_SQL),
    (X.audit_exports, XS.AUDIT_EXPORTS_SQL),
    (R.full_recommendation_lists, TS.FULL_RECOMMENDATION_LISTS_SQL),
    (R.tune_neighbours, TS.TUNE_NEIGHBOURS_SQL),
    (R.model_drift, TS.MODEL_DRIFT_SQL),
]

DATASETS = ["sf0.001", "odd"]


def _dataset(data_root: str, name: str) -> str:
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, dataset, job, sql):
    tables = _dataset(data_root, dataset)
    df = job(spark, tables)
    assert_same(rows_of_spark(df), rows_of_sql(duck(tables), sql, df.columns), f"{job.__name__} on {dataset}")
