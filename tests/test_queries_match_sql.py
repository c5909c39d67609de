"""Tests that every query with an exact result matches its reference SQL on typical, edge-case and empty tables."""

import pytest

from farerank.queries import (
    categories,
    categories_sql,
    cleaning,
    cleaning_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    imported,
    imported_sql,
    incremental,
    incremental_sql,
    loading,
    loading_sql,
    statistics,
    statistics_sql,
    training,
    training_sql,
)
from farerank.session import run_concurrently
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    loading.load_offers: loading_sql.LOADED_OFFERS,
    loading.scan_scoring_ids: loading_sql.SCORING_IDS,
    loading.align_schema: loading_sql.ALIGNED_SCORING_OFFERS,
    loading.narrow_numeric_types: loading_sql.NARROWEST_TYPES,
    loading.group_size_audit: loading_sql.SEARCH_SIZES,
    loading.label_audit: loading_sql.LABEL_VERDICTS,
    loading.validate_rank_permutation: loading_sql.RANK_VALIDITY,
    loading.reconcile_template: loading_sql.TEMPLATE_STATUS,
    cleaning.normalise_timestamps: cleaning_sql.LOCAL_TIMES_AND_OFFSETS,
    cleaning.normalise_durations: cleaning_sql.DURATION_MINUTES,
    cleaning.duration_profile: cleaning_sql.DURATION_PROFILE,
    cleaning.unparsed_value_report: cleaning_sql.UNPARSED_VALUES,
    cleaning.coerce_numeric: cleaning_sql.NUMERIC_FLIGHT_NUMBERS,
    cleaning.detect_binary_columns: cleaning_sql.BINARY_PROFILE,
    cleaning.fill_binary: cleaning_sql.YES_NO_FLAGS,
    cleaning.missing_flags: cleaning_sql.MISSING_VALUES,
    cleaning.impute_by_rules: cleaning_sql.IMPUTED_FEATURES,
    cleaning.fill_categories: cleaning_sql.FILLED_CATEGORIES,
    features.offer_features: features_sql.OFFER_FEATURES,
    features.trip_features: features_sql.TRIP_FEATURES,
    features.time_of_day: features_sql.TIME_OF_DAY,
    features.calendar_parts: features_sql.CALENDAR_PARTS,
    features.holiday_flags: features_sql.HOLIDAY_FLAGS,
    features.booking_lead_days: features_sql.BOOKING_LEAD_DAYS,
    features.duration_features: features_sql.DURATION_FEATURES,
    features.price_fee_ratios: features_sql.PRICE_FEE_RATIOS,
    features.itinerary_shape: features_sql.ITINERARY_SHAPE,
    features.loyalty_features: features_sql.LOYALTY_FEATURES,
    features.fare_inclusions: features_sql.FARE_INCLUSIONS,
    features.membership_flags: features_sql.MEMBERSHIP_FLAGS,
    features.price_ranks: features_sql.PRICE_RANKS,
    features.price_spread: features_sql.PRICE_SPREAD,
    features.duration_ranks: features_sql.DURATION_RANKS,
    categories.category_counts: categories_sql.CATEGORY_COUNTS,
    categories.top_hubs: categories_sql.TOP_HUBS,
    categories.carriers_present: categories_sql.CARRIERS_PRESENT,
    categories.category_vocabulary: categories_sql.CATEGORY_VOCABULARY,
    categories.category_drift: categories_sql.CATEGORY_DRIFT,
    categories.departure_frequency: categories_sql.DEPARTURE_FREQUENCY,
    categories.frequency_encode: categories_sql.LOG_FREQUENCIES,
    categories.label_encode: categories_sql.LABEL_CODES,
    categories.encode_categoricals: categories_sql.ENCODED_CATEGORIES,
    statistics.prune_low_variance: statistics_sql.DISTINCT_VALUE_COUNTS,
    statistics.prune_correlated_pair: statistics_sql.TAXES_CORRELATION,
    statistics.correlation_matrix: statistics_sql.CORRELATION_MATRIX,
    statistics.prune_correlated: statistics_sql.REPEATED_COLUMNS,
    statistics.numeric_drift: statistics_sql.NUMERIC_DRIFT,
    evaluation.rank_by_score: evaluation_sql.RANKS_BY_SCORE,
    evaluation.ensemble_scores: evaluation_sql.ENSEMBLE_SCORES,
    evaluation.write_ranking: evaluation_sql.FINAL_RANKING,
    evaluation.cheapest_first_hit_rate: evaluation_sql.CHEAPEST_FIRST_HIT_RATE,
    evaluation.hit_rate_from_scores: evaluation_sql.MODEL_HIT_RATE,
    evaluation.cv_report: evaluation_sql.FOLD_HIT_RATES,
    evaluation.hit_rate_by_segment: evaluation_sql.SEGMENT_HIT_RATES,
    evaluation.ranking_metrics_at_k: evaluation_sql.METRICS_AT_K,
    evaluation.compare_with_cheapest: evaluation_sql.MODEL_AGAINST_CHEAPEST,
    evaluation.hit_rate_interval: evaluation_sql.HIT_RATE_INTERVALS,
    training.lambdarank_gradients: training_sql.PAIRWISE_GRADIENTS,
    imported.score_with_imported_trees: imported_sql.IMPORTED_SCORES,
    imported.imported_tree_importance: imported_sql.SPLIT_GAINS,
    imported.imported_tree_curve: imported_sql.LEARNING_CURVE,
    incremental.merge_late_offers: incremental_sql.PRICE_FEATURES,
    incremental.stream_offer_cleaning: incremental_sql.CLEAN_OFFERS,
    incremental.stream_search_stats: incremental_sql.SEARCH_STATS,
    incremental.stream_category_counts: incremental_sql.ENCODED_CATEGORY_COUNTS,
    incremental.stream_ranking_upsert: incremental_sql.LOGGED_RANKING,
    incremental.stream_best_offers: incremental_sql.SHORTLISTS,
    incremental.stream_daily_hit_rate: incremental_sql.DAILY_HIT_RATES,
}

# Queries that switch execution plan for oversized groups or large lookup tables.
SIZE_DEPENDENT_QUERIES = [
    loading.validate_rank_permutation,
    features.offer_features,
    categories.departure_frequency,
    categories.label_encode,
    evaluation.compare_with_cheapest,
    training.lambdarank_gradients,
]


def name_of(query):
    return query.__name__


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY, ids=name_of)
def test_query_matches_sql(spark, tiny_data, odd_data, empty_data, query):
    def check_dataset(data_dir):
        assert_matches_sql(
            query(spark, data_dir), REFERENCE_SQL_BY_QUERY[query], data_dir
        )

    run_concurrently(
        spark,
        lambda: check_dataset(tiny_data),
        lambda: check_dataset(odd_data),
        lambda: check_dataset(empty_data),
    )


@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES, ids=name_of)
def test_large_input_plan_matches_sql(spark, odd_data, tight_limits, query):
    assert_matches_sql(query(spark, odd_data), REFERENCE_SQL_BY_QUERY[query], odd_data)
