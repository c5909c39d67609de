"""Offer and trip feature engineering for the offers table."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farerank import columns as c
from farerank.functions import features as blocks
from farerank.operators.frames import get_existing_columns, require_columns
from farerank.operators.missing import categorise_profile, fill_binary
from farerank.operators.parsing import parse_offers
from farerank.operators.search_features import (
    DURATION_FEATURE_SPEC,
    PRICE_FEATURE_SPEC,
    add_search_features,
)

REQUIRED_INPUTS = (
    c.ID,
    c.SEARCH_ID,
    c.PRICE,
    c.ROUTE,
    c.FREQUENT_FLYER,
    c.VIP,
    c.RETURN_AIRPORT,
    *c.LEG_DURATIONS,
    *c.BAGGAGE_ALLOWANCES,
    *c.CABIN_CLASSES,
    *c.FEE_AMOUNTS,
)

SEARCH_RELATIVE_FEATURES = (
    "price_rank",
    "totalPrice_rank_in_group",
    "price_pct_rank",
    "duration_rank",
    "duration_pct_rank",
    "price_from_median",
    "duration_diff_from_min",
    "is_cheapest",
    "is_most_expensive",
)


def get_offer_feature_inputs(offers_df: DataFrame) -> list[str]:
    """Return the columns of ``offers_df`` that :func:`add_offer_features` reads."""
    airport_cols = (
        name
        for leg in (0, 1)
        for name in blocks.get_segment_airport_columns(offers_df.columns, leg)
    )
    input_cols = {
        *REQUIRED_INPUTS,
        c.TAXES,
        c.OUTBOUND_CARRIER,
        *c.LEG_TIMES,
        *c.SEGMENT_DURATIONS,
        *airport_cols,
    }
    return [name for name in offers_df.columns if name in input_cols]


def append_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Append features in a single projection, skipping any whose name is already a column of ``df``."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {name: expr for name, expr in features.items() if name not in existing_cols}
    )


def add_offer_features(
    offers_df: DataFrame,
    loyalty_carriers: Collection[str] = blocks.LOYALTY_CARRIERS,
    major_carriers: Collection[str] = blocks.MAJOR_CARRIERS,
    popular_routes: Collection[str] = blocks.POPULAR_ROUTES,
) -> DataFrame:
    """Parse the offers and append their price, duration, itinerary, loyalty and time-of-day features.

    Feature order matters: when two features are correlated, pruning keeps the earlier one.
    ``total_duration`` and ``duration_ratio`` are always computed; no other feature overwrites an existing column.
    """
    require_columns(offers_df, REQUIRED_INPUTS, "the offers")
    parsed_df = parse_offers(offers_df).withColumns(blocks.travel_time_features())
    input_cols = parsed_df.columns

    # Compute search-relative features first to keep the other features out of the shuffle. Pack each offer
    # into a single struct so the window operators copy it as a whole instead of column by column.
    packed_df = parsed_df.select(
        c.ID, c.SEARCH_ID, c.PRICE, "total_duration", F.struct("*").alias("_offer")
    )
    ranked_df = add_search_features(
        packed_df, PRICE_FEATURE_SPEC, DURATION_FEATURE_SPEC
    ).select(
        "_offer.*",
        F.col(c.SEARCH_ID).alias("_key"),
        F.struct(*SEARCH_RELATIVE_FEATURES, "group_size").alias("_search"),
    )
    # Restore the shuffle key so Spark recognises the partitioning and later joins on the search ID avoid a shuffle.
    ranked_df = ranked_df.withColumn(c.SEARCH_ID, F.col("_key")).drop("_key")
    search_features = F.col("_search")
    features = {
        **blocks.price_ratio_features(input_cols),
        "total_segments": blocks.segment_count_features(input_cols)["total_segments"],
        **blocks.trip_type_features(),
        **{name: search_features[name] for name in SEARCH_RELATIVE_FEATURES},
        **blocks.loyalty(input_cols, loyalty_carriers),
        **blocks.baggage_total_features(),
        **blocks.fee_features(),
        **blocks.time_of_day_features(input_cols),
        **blocks.direct_flight_features(input_cols),
        **blocks.traveller_status_features(),
        "group_size": search_features["group_size"],
        **blocks.carrier_and_route_features(input_cols, major_carriers, popular_routes),
        **blocks.cabin_class_features(),
    }
    return append_features(ranked_df, features).drop("_search")


def add_trip_features(
    offers_df: DataFrame, holidays: Collection[int] = ()
) -> DataFrame:
    """Parse the offers and append their calendar, lead time, segment, policy, baggage and traveller features.

    ``holidays`` comes from :func:`collect_holiday_days`. No shuffle is required.
    """
    require_columns(offers_df, c.LEG_DURATIONS, "the offers")
    input_cols = offers_df.columns
    features = {}
    for name in get_existing_columns(offers_df, c.TIME_COLUMNS):
        features |= blocks.calendar_features([name]) | blocks.holiday_features(
            [name], holidays
        )
    features |= {
        **blocks.lead_time_features(input_cols),
        **blocks.segment_count_features(input_cols),
        **blocks.price_per_minute_features(input_cols),
        **blocks.policy_compliance_features(input_cols),
        **blocks.baggage_flag_features(input_cols),
    }
    return fill_binary(
        categorise_profile(parse_offers(offers_df)), c.BOOKING_FLAGS
    ).withColumns(features)


def collect_holiday_days(calendar_df: DataFrame | None) -> list[int]:
    """Collect the distinct ``holiday_date`` values as days since 1970-01-01.

    The result is safe to collect: it has at most 366 dates per year, regardless of the calendar's row count.
    """
    if calendar_df is None:
        return []
    days_df = (
        calendar_df.select(F.unix_date("holiday_date").alias("day"))
        .dropna()
        .coalesce(1)
        .distinct()
    )
    return sorted(row.day for row in days_df.collect())
