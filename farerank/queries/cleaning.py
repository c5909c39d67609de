"""Jobs that parse string columns and handle missing values."""

from pyspark.sql import DataFrame, SparkSession

from farerank import columns as c
from farerank.functions import features as blocks
from farerank.operators import missing, parsing
from farerank.operators.frames import get_existing_columns, union_train_and_scoring
from farerank.queries.inputs import open_tables

YES_NO_COLUMNS = (c.POLICY_COMPLIANT, "sex", c.VIP, *c.BOOKING_FLAGS, "has_baggage")
CATEGORY_COLUMNS = (c.ROUTE, c.FARE_FAMILY, c.AIRCRAFT)

# Fill value per column; None leaves nulls unchanged.
IMPUTATION_RULES = {
    "booking_lead_days": -1,
    c.POLICY_COMPLIANT: 0,
    "price_per_tax": None,
    "tax_rate": None,
    "corporateTariffCode": None,
}


def normalise_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each training offer's leg times into local timestamps and UTC offsets."""
    return parsing.normalise_timestamps(
        open_tables(spark, data_dir).train_offers.select(c.ID, *c.TIME_COLUMNS)
    )


def normalise_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each training offer's leg and segment durations to minutes and add missing-value flags."""
    normalised = parsing.normalise_durations(
        open_tables(spark, data_dir).train_offers.select(c.ID, *c.DURATIONS)
    )
    return missing.add_missing_flags(normalised, c.DURATIONS)


def duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile leg durations in training and scoring offers: the share of null, zero and -1 values, and the range."""
    tables = open_tables(spark, data_dir)
    return union_train_and_scoring(
        *map(parsing.duration_profile, (tables.train_offers, tables.scoring_offers))
    )


def unparsed_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report timestamp and duration strings in training and scoring offers that would silently parse to null."""
    tables = open_tables(spark, data_dir)
    return union_train_and_scoring(
        *map(parsing.unparsed_values, (tables.train_offers, tables.scoring_offers))
    )


def coerce_numeric(
    spark: SparkSession, data_dir: str, name: str = c.FLIGHT_NUMBER
) -> DataFrame:
    """Cast a string column of the training and scoring offers to numeric, using -1 for null or invalid values."""
    tables = open_tables(spark, data_dir)
    offers = union_train_and_scoring(tables.train_offers, tables.scoring_offers)
    return parsing.coerce_numeric(offers.select(c.SPLIT, c.ID, name), [name])


def detect_binary_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which numeric and boolean training columns contain only 0 and 1."""
    return missing.profile_binary_columns(open_tables(spark, data_dir).train_offers)


def fill_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the binary columns of the training offers to non-null 0/1 flags."""
    filled = missing.fill_binary(
        open_tables(spark, data_dir).train_offers, YES_NO_COLUMNS
    )
    return filled.select(c.ID, *get_existing_columns(filled, YES_NO_COLUMNS))


def missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns with missing values for each training offer, based on its missing-value flags."""
    return missing.describe_missing(open_tables(spark, data_dir).train_offers)


def impute_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply per-column imputation rules to five training features and add missing-value flags."""
    offers = parsing.parse_offers(open_tables(spark, data_dir).train_offers)
    features = offers.withColumns(
        blocks.lead_time_features(offers.columns)
        | blocks.price_ratio_features(offers.columns)
    )
    fill_values = {
        name: value for name, value in IMPUTATION_RULES.items() if value is not None
    }
    return missing.impute(
        features.select(c.ID, *IMPUTATION_RULES), fill_values, flagged=IMPUTATION_RULES
    )


def fill_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorical and traveller profile columns of both offer tables as strings, with null placeholders."""
    tables = open_tables(spark, data_dir)
    offers = union_train_and_scoring(tables.train_offers, tables.scoring_offers)
    filled = missing.categorise_profile(
        missing.fill_categories(offers, CATEGORY_COLUMNS)
    )
    return filled.select(
        c.SPLIT, c.ID, c.FREQUENT_FLYER, *CATEGORY_COLUMNS, *c.TRAVELLER_PROFILE
    )
