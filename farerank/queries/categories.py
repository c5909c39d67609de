"""Jobs that count, compare and encode the categorical columns of the offer tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farerank import columns as c
from farerank.operators import categories, encoding
from farerank.operators.frames import union_train_and_scoring
from farerank.queries.inputs import open_tables
from farerank.sources.tables import Tables

LABEL_COLUMNS = (c.FARE_FAMILY, c.AIRCRAFT)
TEXT_FEATURES = (*c.AIRPORTS_AND_CARRIERS, c.AIRCRAFT, c.FLIGHT_NUMBER, c.FARE_FAMILY)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training offers by value for each airport and carrier column."""
    return categories.count_categories(
        open_tables(spark, data_dir).train_offers, c.AIRPORTS_AND_CARRIERS
    )


def top_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten departure airports by number of training offers."""
    hubs = categories.get_top_values(
        open_tables(spark, data_dir).train_offers, c.OUTBOUND_AIRPORT
    )
    return hubs.toDF("airport", "n_offers", "hub_rank")


def carriers_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct marketing carriers on the first segment of outbound or return legs in training."""
    return categories.get_distinct_carriers(open_tables(spark, data_dir).train_offers)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a code to each fare family and aircraft in order of first appearance, training before scoring."""
    tables = open_tables(spark, data_dir)
    statistics = categories.compute_category_statistics(
        tables.train_offers, tables.scoring_offers, LABEL_COLUMNS
    )
    return categories.build_vocabulary(statistics)


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in fare families, airports and carriers between training and scoring offers."""
    tables = open_tables(spark, data_dir)
    column_names = (c.FARE_FAMILY, *c.AIRPORTS_AND_CARRIERS)
    return categories.compute_category_drift(
        tables.train_offers, tables.scoring_offers, column_names
    )


def departure_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departure airport's training frequency and hub flag for each training and scoring offer."""
    tables = open_tables(spark, data_dir)
    departures = encoding.DepartureFrequency.fit(tables.train_offers)
    return departures.transform(
        _select_train_and_scoring(tables, [c.OUTBOUND_AIRPORT])
    ).drop(c.OUTBOUND_AIRPORT)


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the airports and carriers of training and scoring offers as their log training frequency."""
    tables = open_tables(spark, data_dir)
    encoder = encoding.FrequencyEncoder.fit(
        tables.train_offers, c.AIRPORTS_AND_CARRIERS
    )
    return encoder.transform(_select_train_and_scoring(tables, c.AIRPORTS_AND_CARRIERS))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the fare families and aircraft of training and scoring offers with a shared vocabulary."""
    tables = open_tables(spark, data_dir)
    encoder = encoding.LabelEncoder.fit(
        tables.train_offers, tables.scoring_offers, LABEL_COLUMNS
    )
    return encoder.transform(_select_train_and_scoring(tables, LABEL_COLUMNS))


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the string features of training and scoring offers, choosing frequency or label encoding per column."""
    tables = open_tables(spark, data_dir)
    encoder = encoding.CategoryEncoder.fit(
        tables.train_offers, tables.scoring_offers, TEXT_FEATURES
    )
    return encoder.transform(_select_train_and_scoring(tables, TEXT_FEATURES))


def _select_train_and_scoring(tables: Tables, names: Sequence[str]) -> DataFrame:
    return union_train_and_scoring(
        tables.train_offers.select(c.ID, *names),
        tables.scoring_offers.select(c.ID, *names),
    )
