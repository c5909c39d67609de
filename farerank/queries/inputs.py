"""Shared input loaders for the built-in jobs."""

from pyspark.sql import DataFrame, SparkSession

from farerank.operators.scores import attach_scores
from farerank.session import apply_runtime_settings
from farerank.sources.offers import OfferTables, load_offers
from farerank.sources.tables import Tables


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Apply runtime settings to the session and return a reader for the tables in ``data_dir``."""
    apply_runtime_settings(spark)
    return Tables(spark, data_dir)


def load_offer_tables(spark: SparkSession, data_dir: str) -> OfferTables:
    """Load the default columns of the training and scoring tables in ``data_dir``, without sampling."""
    tables = open_tables(spark, data_dir)
    return load_offers(
        spark, tables.path("train_offers"), tables.path("scoring_offers")
    )


def load_scored_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all training offers with their holdout ``score``, which is null for unscored offers."""
    tables = open_tables(spark, data_dir)
    return attach_scores(tables.train_offers, tables.holdout_scores)
