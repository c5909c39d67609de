"""Jobs that rank offers by existing scores and evaluate ranking quality."""

from pyspark.sql import DataFrame, SparkSession

from farerank import columns as c
from farerank.operators import metrics, scores
from farerank.queries.inputs import open_tables, load_scored_offers
from farerank.sources import rankings
from farerank.sources.storage import scratch_path


def rank_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the training offers within each search by holdout score."""
    return scores.rank_by_score(
        load_scored_offers(spark, data_dir).select(c.ID, c.SEARCH_ID, c.SCORE)
    )


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scoring offer's mean score and score range, using the latest logged score per fold model."""
    tables = open_tables(spark, data_dir)
    return scores.ensemble_logged_scores(tables.scoring_offers, tables.score_log)


def write_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the scoring offers by their logged scores, write the ranking as Parquet and CSV, and read it back."""
    ranked = scores.rank_by_score(
        ensemble_scores(spark, data_dir).select(c.ID, c.SEARCH_ID, c.SCORE)
    )
    return rankings.write_ranking(ranked, output_dir or scratch_path(spark, "ranking"))


def cheapest_first_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline HitRate@3: how often the selected offer is among the three cheapest in its search."""
    offers = open_tables(spark, data_dir).train_offers.select(
        c.ID, c.SEARCH_ID, c.LABEL, c.PRICE
    )
    return metrics.hit_rate(
        metrics.compute_outcomes_from_ranks(
            scores.rank_offers_by(offers, scores.order_by_price())
        )
    )


def hit_rate_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HitRate@3 for the holdout scores over all training offers."""
    return metrics.hit_rate(
        metrics.compute_outcomes_from_scores(load_scored_offers(spark, data_dir))
    )


def cv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report HitRate@3 for offers with a holdout score: per fold, averaged over folds, and pooled."""
    tables = open_tables(spark, data_dir)
    return metrics.build_fold_report(
        tables.train_offers.join(tables.holdout_scores, c.ID), tables.train_offers
    )


def hit_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HitRate@3 for the holdout scores by company and by route."""
    return metrics.compute_hit_rate_by_segment(load_scored_offers(spark, data_dir))


def ranking_metrics_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate, MRR and NDCG for the holdout scores at each k from 1 to 10."""
    return metrics.compute_metrics_at_k(load_scored_offers(spark, data_dir))


def compare_with_cheapest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each eligible search as a top-3 hit for the holdout scores, the price baseline, both or neither."""
    return metrics.compare_with_cheapest(load_scored_offers(spark, data_dir))


def hit_rate_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for the model's HitRate@3, the baseline's and their difference."""
    return metrics.compute_hit_rate_intervals(compare_with_cheapest(spark, data_dir))
