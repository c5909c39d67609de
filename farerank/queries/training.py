"""Batch queries that prepare feature matrices and train rankers on the full tables of a data directory."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farerank import columns as c
from farerank.learning import gradients, linear
from farerank.learning.params import RankerParams
from farerank.learning.ranker import Ranker
from farerank.operators.frames import create_local_dataframe, union_train_and_scoring
from farerank.operators.sampling import DEFAULT_FOLDS
from farerank.operators.scores import rank_by_score
from farerank.plans import ranking, selection
from farerank.plans.backtest import backtest
from farerank.plans.cross_validation import resume_cross_validation, train_on_one_split
from farerank.plans.preparation import (
    DEFAULT_OPTIONS,
    MatrixLayout,
    PreparationOptions,
    PreparedOffers,
    Preprocessor,
    prepare_training,
)
from farerank.queries.inputs import load_offer_tables, open_tables, load_scored_offers
from farerank.session import run_concurrently
from farerank.sources.offers import DEFAULT_COLUMNS, read_offers
from farerank.sources.storage import scratch_path
from farerank.sources.tables import Tables

# The default parameters with a 10x learning rate, so that early stopping triggers after hundreds of trees rather
# than thousands. Pass ``RankerParams()`` for a slower, slightly more accurate run.
QUICK_RUN_PARAMS = RankerParams(learning_rate=0.3)

# For training without early stopping, which needs an explicit limit on the number of trees.
FIXED_RUN_PARAMS = replace(QUICK_RUN_PARAMS, tree_limit=100, learning_rate=0.15)

# A run with two extra string columns: the aircraft is frequency-encoded and the fare family is label-encoded.
CUSTOM_COLUMNS = (c.AIRCRAFT, c.FARE_FAMILY)
CUSTOM_OPTIONS = PreparationOptions(
    drop=("is_most_expensive", "free_cancel"),
    frequency_encoded=(*c.AIRPORTS_AND_CARRIERS, c.AIRCRAFT),
    taxes_threshold=1.0,
    correlation_threshold=0.95,
)


def preprocess_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both offer tables with all features, imputed values and missing-value flags, fitted on training data."""
    offers = load_offer_tables(spark, data_dir)
    preprocessor, train_df = Preprocessor.fit_transform(
        offers.train, open_tables(spark, data_dir).holiday_calendar
    )
    return union_train_and_scoring(train_df, preprocessor.transform(offers.scoring))


def prepare_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys, label and features of both offer tables in a common schema, before categorical encoding."""
    offers = load_offer_tables(spark, data_dir)
    preprocessor, train_df = Preprocessor.fit_transform(
        offers.train, open_tables(spark, data_dir).holiday_calendar
    )
    layout = MatrixLayout.fit(train_df)
    return union_train_and_scoring(
        layout.transform(train_df),
        layout.transform(preprocessor.transform(offers.scoring)),
    )


def clean_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: PreparationOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Report whether each encoded feature is retained, constant or a near-duplicate of an earlier feature.

    The training and scoring matrices of the retained features are written to ``output_dir``, if given.
    """
    prepared = _prepare_training_offers(spark, data_dir, options)
    if output_dir:
        output_tables = Tables(spark, output_dir)
        scoring_df = load_offer_tables(spark, data_dir).scoring
        prepared.matrix.write.parquet(output_tables.path("train_offers"))
        prepared.preparation.transform(scoring_df).write.parquet(
            output_tables.path("scoring_offers")
        )
    return prepared.verdicts


def train_ranker(
    spark: SparkSession,
    data_dir: str,
    params: RankerParams = FIXED_RUN_PARAMS,
    ranker_dir: str | None = None,
) -> DataFrame:
    """Train one ranker on four of five folds without early stopping, and score every training offer.

    The ranker and its parameters are saved to ``ranker_dir``, if given.
    """
    ranker, scored_df = _train_single_ranker(
        spark, data_dir, replace(params, patience=None), ranker_dir
    )
    is_held_out = (F.col(c.FOLD) == ranker.held_out).alias("held_out")
    return scored_df.select(c.ID, c.SEARCH_ID, c.LABEL, is_held_out, c.SCORE)


def early_stopping(
    spark: SparkSession,
    data_dir: str,
    params: RankerParams = QUICK_RUN_PARAMS,
    ranker_dir: str | None = None,
) -> DataFrame:
    """Train one ranker until its held-out HitRate@3 stops improving, and return the learning curve.

    The ranker, truncated to its best iteration, is saved to ``ranker_dir``, if given.
    """
    ranker, _ = _train_single_ranker(spark, data_dir, params, ranker_dir)
    return ranker.learning_curve(spark)


def out_of_fold_scores(
    spark: SparkSession, data_dir: str, params: RankerParams = QUICK_RUN_PARAMS
) -> DataFrame:
    """Score and rank every training offer with the ranker that held out its search."""
    _, cv_result = ranking.fit_ranking_model(
        *_load_offers_and_calendar(spark, data_dir), params
    )
    return rank_by_score(cv_result.out_of_fold_scores())


def feature_importance(
    spark: SparkSession, data_dir: str, params: RankerParams = QUICK_RUN_PARAMS
) -> DataFrame:
    """Rank the features by split gain across the five fold rankers."""
    _, cv_result = ranking.fit_ranking_model(
        *_load_offers_and_calendar(spark, data_dir), params
    )
    return cv_result.feature_importance().drop("n_splits")


def cross_validate_ranker(
    spark: SparkSession,
    data_dir: str,
    params: RankerParams = QUICK_RUN_PARAMS,
    n_folds: int = DEFAULT_FOLDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train one ranker per fold, log their HitRate@3, and return each scoring offer's per-fold and mean scores.

    The hit rates and feature importances (split gain) are written to ``output_dir``, if given.
    """
    offers = load_offer_tables(spark, data_dir)
    calendar_df = open_tables(spark, data_dir).holiday_calendar
    model, cv_result = ranking.fit_ranking_model(
        offers.train, calendar_df, params, n_folds=n_folds
    )
    if output_dir:
        cv_result.report().write.parquet(f"{output_dir}/hit_rates.parquet")
        cv_result.feature_importance().write.parquet(
            f"{output_dir}/feature_importance.parquet"
        )
    return model.score(offers.scoring)


def rank_offers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: RankerParams = QUICK_RUN_PARAMS,
) -> DataFrame:
    """Run the full pipeline: train on all training offers, then write and return every scoring offer's rank."""
    return _run_ranking_pipeline(spark, data_dir, output_dir, params).ranking


def rank_with_own_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: RankerParams = QUICK_RUN_PARAMS,
    extra_columns: Sequence[str] = CUSTOM_COLUMNS,
    options: PreparationOptions = CUSTOM_OPTIONS,
) -> DataFrame:
    """Run the full pipeline with extra columns and custom preparation options. The ranking is written as usual.

    Each scoring offer is returned with the encoded values of its ``extra_columns``, the model's total and
    categorical feature counts, and its score and rank.
    """
    columns = (*DEFAULT_COLUMNS, *extra_columns)
    run = _run_ranking_pipeline(
        spark,
        data_dir,
        output_dir,
        params,
        columns=columns,
        options=options,
        shown=extra_columns,
    )
    preparation = run.model.preparation
    return run.scored.select(
        *run.scored.drop(c.SCORE, c.RANK).columns,
        F.lit(len(preparation.features)).alias("n_features"),
        F.lit(len(preparation.categorical)).alias("n_categorical"),
        c.SCORE,
        F.col(c.RANK).alias(c.LABEL),
    )


def score_with_saved_ranker(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    params: RankerParams = QUICK_RUN_PARAMS,
) -> DataFrame:
    """Fit, save and reload a model, then return its ranking of the scoring offers with the original model's scores."""
    tables = open_tables(spark, data_dir)
    offers = load_offer_tables(spark, data_dir)
    model_dir = model_dir or scratch_path(spark, "models")
    model, _ = ranking.fit_ranking_model(offers.train, tables.holiday_calendar, params)

    def score_with_fitted_model() -> DataFrame:
        return model.score(offers.scoring).select(
            c.ID, F.col(c.SCORE).alias("fitted_score")
        )

    def rank_with_reloaded_model() -> DataFrame:
        model.save(spark, model_dir)
        return ranking.rank_with_saved_model(
            spark, model_dir, tables.path("scoring_offers")
        )

    fitted_df, reloaded_df = run_concurrently(
        spark, score_with_fitted_model, rank_with_reloaded_model
    )
    return reloaded_df.join(fitted_df, c.ID).select(
        c.ID, c.SEARCH_ID, "fitted_score", c.SCORE, F.col(c.RANK).alias(c.LABEL)
    )


def resume_training(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    params: RankerParams = QUICK_RUN_PARAMS,
) -> DataFrame:
    """Stop cross-validation after two folds, resume it, and report each fold's metrics and whether it was reused."""
    prepared = _prepare_training_offers(spark, data_dir)
    store_dir = store_dir or scratch_path(spark, "folds")
    categorical = prepared.categorical
    resume_cross_validation(
        prepared.matrix, store_dir, params, categorical=categorical, max_new_folds=2
    )
    return resume_cross_validation(
        prepared.matrix, store_dir, params, categorical=categorical
    ).measure_folds()


def tune_ranker(
    spark: SparkSession,
    data_dir: str,
    depths: Sequence[int] = (4, 8),
    leaf_sizes: Sequence[int] = (25, 100),
    params: RankerParams = QUICK_RUN_PARAMS,
) -> DataFrame:
    """Grid-search tree depth and leaf size; return each combination's cross-validated HitRate@3 and flag the best."""
    prepared = _prepare_training_offers(spark, data_dir)
    return selection.tune_tree_shape(
        prepared.matrix, params, depths, leaf_sizes, categorical=prepared.categorical
    )


def eliminate_features(
    spark: SparkSession, data_dir: str, params: RankerParams = QUICK_RUN_PARAMS
) -> DataFrame:
    """Report which features can be dropped before the cross-validated HitRate@3 degrades."""
    prepared = _prepare_training_offers(spark, data_dir)
    return selection.eliminate_features(
        prepared.matrix, params, categorical=prepared.categorical
    )


def backtest_ranker(
    spark: SparkSession, data_dir: str, params: RankerParams = QUICK_RUN_PARAMS
) -> DataFrame:
    """For each of the last three months, compare a ranker trained on earlier months to a cheapest-first baseline."""
    return backtest(*_load_offers_and_calendar(spark, data_dir), params)


def lambdarank_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the LambdaRank gradient and hessian of every training offer at its held-out score."""
    return gradients.compute_lambdarank_gradients(load_scored_offers(spark, data_dir))


def linear_ranker_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a pairwise linear ranker and return its weights for price, duration, policy, baggage and loyalty."""
    features_df = linear.build_linear_features(
        open_tables(spark, data_dir).train_offers
    )
    ranker = linear.LinearRanker.fit(features_df, linear.LINEAR_FEATURES)
    rows = [(name, weight, ranker.n_pairs) for name, weight in ranker.weights.items()]
    return create_local_dataframe(
        spark, rows, "feature string, weight double, n_pairs bigint"
    )


def _run_ranking_pipeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    params: RankerParams,
    **choices: object,
) -> ranking.RankingRun:
    tables = open_tables(spark, data_dir)
    return ranking.rank_offers(
        spark,
        tables.path("train_offers"),
        tables.path("scoring_offers"),
        output_dir or scratch_path(spark, "ranking"),
        calendar_path=tables.path("holiday_calendar"),
        train_fraction=1.0,
        params=params,
        **choices,
    )


def _load_offers_and_calendar(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = open_tables(spark, data_dir)
    return read_offers(spark, tables.path("train_offers")), tables.holiday_calendar


def _prepare_training_offers(
    spark: SparkSession, data_dir: str, options: PreparationOptions = DEFAULT_OPTIONS
) -> PreparedOffers:
    return prepare_training(*_load_offers_and_calendar(spark, data_dir), options)


def _train_single_ranker(
    spark: SparkSession, data_dir: str, params: RankerParams, ranker_dir: str | None
) -> tuple[Ranker, DataFrame]:
    prepared = _prepare_training_offers(spark, data_dir)
    ranker, scored_df = train_on_one_split(
        prepared.matrix, params, categorical=prepared.categorical
    )
    if ranker_dir:
        ranker.save(spark, ranker_dir)
    return ranker, scored_df
