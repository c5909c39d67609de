"""Incremental jobs that process all available input and return the resulting output table.

Rerunning a job with the same ``output_dir`` resumes from where the previous run stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from farerank import columns as c
from farerank.learning.imported import ImportedEnsemble
from farerank.queries.inputs import open_tables
from farerank.sources import schemas
from farerank.sources.storage import scratch_path
from farerank.streaming import late_offers, monitoring, offers, rankings


def merge_late_offers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 2,
) -> DataFrame:
    """Backfill within-search price features for the training offers, merging batches in arrival order."""
    table = late_offers.get_price_feature_table(
        spark, output_dir or scratch_path(spark, "price-features")
    )
    late_offers.backfill(table, open_tables(spark, data_dir).train_offers, n_batches)
    return table.read().drop(c.PRICE)


def stream_offer_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the scoring offer stream. Rows with unparseable values are also quarantined in raw form."""
    stream = open_tables(spark, data_dir).stream(
        "scoring_offers", schemas.SCORING_OFFERS_SCHEMA
    )
    return offers.clean_offers(
        stream, output_dir or scratch_path(spark, "clean-offers")
    ).finish()


def stream_search_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each search's offer count, price range and cheapest offer from the scoring offer stream."""
    stream = open_tables(spark, data_dir).stream(
        "scoring_offers", schemas.SCORING_OFFERS_SCHEMA
    )
    return offers.track_search_stats(
        stream, output_dir or scratch_path(spark, "search-stats")
    ).finish()


def stream_category_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the count and log frequency of each airport and carrier from the training offer stream."""
    stream = open_tables(spark, data_dir).stream(
        "train_offers", schemas.TRAIN_OFFERS_SCHEMA
    )
    return offers.track_category_counts(
        stream, output_dir or scratch_path(spark, "category-counts")
    ).finish()


def stream_ranking_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each scored offer's mean score and rank from the score log stream."""
    tables = open_tables(spark, data_dir)
    score_stream = tables.stream("score_log", schemas.SCORE_LOG_SCHEMA)
    return rankings.track_ranking(
        score_stream,
        tables.scoring_offers,
        output_dir or scratch_path(spark, "ranking"),
    ).finish()


def stream_best_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the scoring offer stream with the imported ensemble and maintain the top three offers per search."""
    tables = open_tables(spark, data_dir)
    stream = tables.stream("scoring_offers", schemas.SCORING_OFFERS_SCHEMA)
    ensemble = ImportedEnsemble.of(tables.tree_nodes, stream)
    return rankings.track_best_offers(
        stream, ensemble, output_dir or scratch_path(spark, "shortlists")
    ).finish()


def stream_daily_hit_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update HitRate@3 per request day from the training offer and holdout score streams."""
    tables = open_tables(spark, data_dir)
    train_stream = tables.stream("train_offers", schemas.TRAIN_OFFERS_SCHEMA)
    score_stream = tables.stream("holdout_scores", schemas.HOLDOUT_SCORES_SCHEMA)
    return monitoring.track_daily_hit_rate(
        train_stream, score_stream, output_dir or scratch_path(spark, "hit-rates")
    ).finish()
