"""Jobs that compute features for the training offers, by feature group or combined."""

from pyspark.sql import DataFrame, SparkSession

from farerank import columns as c
from farerank.functions import features as blocks
from farerank.operators.features import (
    add_offer_features,
    add_trip_features,
    collect_holiday_days,
    get_offer_feature_inputs,
)
from farerank.operators.frames import alias_columns, get_existing_columns
from farerank.operators.parsing import parse_offers
from farerank.operators.search_features import (
    DURATION_FEATURE_SPEC,
    PRICE_FEATURE_SPEC,
    add_search_features,
)
from farerank.queries.inputs import open_tables


def offer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all price, duration, itinerary, loyalty and time-of-day features, per offer and within each search."""
    raw_offers = open_tables(spark, data_dir).train_offers
    offers = raw_offers.select(*get_offer_feature_inputs(raw_offers))
    enriched = add_offer_features(offers)
    return enriched.select(
        c.ID,
        c.SEARCH_ID,
        *get_existing_columns(offers, c.DURATIONS),
        *enriched.columns[len(offers.columns) :]
    )


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all calendar, lead time, segment, policy, baggage and traveller features."""
    tables = open_tables(spark, data_dir)
    offers = tables.train_offers
    enriched = add_trip_features(offers, collect_holiday_days(tables.holiday_calendar))
    overwritten_columns = get_existing_columns(
        offers, (*c.TRAVELLER_PROFILE, *c.BOOKING_FLAGS)
    )
    return enriched.select(
        c.ID, *enriched.columns[len(offers.columns) :], *overwritten_columns
    )


def time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the local hour, weekday and business-hours flag of each departure and arrival."""
    offers = _load_parsed_offers(spark, data_dir)
    return offers.select(
        c.ID, *alias_columns(blocks.time_of_day_features(offers.columns))
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour, weekday, month and quarter from the request, departure and arrival timestamps."""
    offers = _load_parsed_offers(spark, data_dir)
    return offers.select(c.ID, *alias_columns(blocks.calendar_features(offers.columns)))


def holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag request, departure and arrival dates that fall on a public holiday."""
    offers = _load_parsed_offers(spark, data_dir)
    holidays = collect_holiday_days(open_tables(spark, data_dir).holiday_calendar)
    return offers.select(
        c.ID, *alias_columns(blocks.holiday_features(offers.columns, holidays))
    )


def booking_lead_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of days between each offer's request and its outbound departure."""
    offers = _load_parsed_offers(spark, data_dir)
    return offers.select(
        c.ID, *alias_columns(blocks.lead_time_features(offers.columns))
    )


def duration_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total travel time, the ratio of the two leg durations and the price per minute."""
    offers = _load_parsed_offers(spark, data_dir)
    enriched = offers.withColumns(
        blocks.travel_time_features() | blocks.price_per_minute_features(offers.columns)
    )
    return enriched.select(
        c.ID,
        "total_duration",
        "total_flight_duration",
        "duration_ratio",
        "price_per_duration",
    )


def price_fee_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tax ratios, log price, and cancellation and exchange fee features."""
    offers = open_tables(spark, data_dir).train_offers
    return offers.select(
        c.ID,
        *alias_columns(
            blocks.price_ratio_features(offers.columns) | blocks.fee_features()
        )
    )


def itinerary_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count legs and segments, and flag one-way and direct trips."""
    offers = _load_parsed_offers(spark, data_dir)
    count_columns = (
        "num_segments_leg0",
        "num_segments_leg1",
        "total_segments",
        "num_legs",
    )
    flags = blocks.trip_type_features() | blocks.direct_flight_features(offers.columns)
    return offers.withColumns(blocks.segment_count_features(offers.columns)).select(
        c.ID, *count_columns, *alias_columns(flags)
    )


def loyalty_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loyalty and status features, including whether the traveller is in the offer carrier's programme."""
    offers = open_tables(spark, data_dir).train_offers
    return offers.select(
        c.ID,
        *alias_columns(
            blocks.loyalty(offers.columns) | blocks.traveller_status_features()
        )
    )


def fare_inclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baggage allowance, average cabin class and travel policy compliance features."""
    offers = _load_parsed_offers(spark, data_dir)
    input_columns = offers.columns
    features = (
        blocks.baggage_total_features()
        | blocks.baggage_flag_features(input_columns)
        | blocks.cabin_class_features()
        | blocks.policy_compliance_features(input_columns)
    )
    return offers.select(c.ID, *alias_columns(features))


def membership_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each offer is sold by a major carrier and whether its route is popular."""
    offers = open_tables(spark, data_dir).train_offers
    return offers.select(
        c.ID, *alias_columns(blocks.carrier_and_route_features(offers.columns))
    )


def price_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank offers by price within each search, as an absolute rank, a normalised rank and a tie-averaged percentile."""
    return _load_price_features(spark, data_dir).select(
        c.ID,
        c.SEARCH_ID,
        "group_size",
        "price_rank",
        "totalPrice_rank_in_group",
        "price_pct_rank",
    )


def price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each offer's price with the median, minimum and maximum price in its search."""
    return _load_price_features(spark, data_dir).select(
        c.ID, c.SEARCH_ID, "price_from_median", "is_cheapest", "is_most_expensive"
    )


def duration_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank offers by travel time within each search and compute the difference from the fastest offer."""
    enriched = _load_parsed_offers(spark, data_dir).withColumns(
        blocks.travel_time_features()
    )
    return add_search_features(
        enriched.select(c.ID, c.SEARCH_ID, "total_duration"), DURATION_FEATURE_SPEC
    )


def _load_parsed_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_offers(open_tables(spark, data_dir).train_offers)


def _load_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_search_features(
        open_tables(spark, data_dir).train_offers.select(c.ID, c.SEARCH_ID, c.PRICE),
        PRICE_FEATURE_SPEC,
    )
