"""DuckDB SQL reference queries for :mod:`farerank.queries.features`."""

from farerank import columns as c
from farerank.queries.sql_fragments import (
    PARSED_OFFERS,
    render_each,
    finite_or_null,
    flag,
)


def _time_of_day_sql(name: str) -> str:
    return f"""hour({name})::INT AS {name}_hour, (isodow({name}) - 1)::INT AS {name}_weekday,
        {flag(f"hour({name}) IN (6, 7, 8, 9, 17, 18, 19, 20)")} AS {name}_business_time"""


def _calendar_parts_sql(name: str) -> str:
    return f"""hour({name})::INT AS {name}_hour, (isodow({name}) - 1)::INT AS {name}_dow,
        month({name})::INT AS {name}_month, quarter({name})::INT AS {name}_quarter"""


def _holiday_flag_sql(name: str) -> str:
    return f"{flag(f'{name}::DATE IN (SELECT holiday_date FROM holiday_calendar)')} AS {name}_is_holiday"


def _segment_count_sql(leg: int) -> str:
    airport_columns = render_each(
        range(3),
        lambda segment: f"legs{leg}_segments{segment}_departureFrom_airport_iata",
    )
    return f"list_count([{airport_columns}])::INT"


def _profile_category_sql(name: str) -> str:
    return f"CASE {name} WHEN true THEN 'True' WHEN false THEN 'False' ELSE 'MISSING' END AS {name}"


TIME_OF_DAY = (
    f"SELECT Id, {render_each(c.LEG_TIMES, _time_of_day_sql)} FROM {PARSED_OFFERS}"
)

CALENDAR_PARTS = f"SELECT Id, {render_each(c.TIME_COLUMNS, _calendar_parts_sql)} FROM {PARSED_OFFERS}"

HOLIDAY_FLAGS = (
    f"SELECT Id, {render_each(c.TIME_COLUMNS, _holiday_flag_sql)} FROM {PARSED_OFFERS}"
)

BOOKING_LEAD_DAYS = f"""
SELECT Id, (epoch_us(legs0_departureAt) - epoch_us(requestDate)) / 86400e6 AS booking_lead_days FROM {PARSED_OFFERS}
"""

DURATION_FEATURES = f"""
SELECT Id, coalesce(legs0_duration, 0) + coalesce(legs1_duration, 0) AS total_duration,
    legs0_duration + legs1_duration AS total_flight_duration,
    CASE WHEN legs1_duration > 0 AND legs0_duration / legs1_duration <= 5
        THEN legs0_duration / legs1_duration END AS duration_ratio,
    coalesce(totalPrice / (total_flight_duration + 1e-6), 0) AS price_per_duration
FROM {PARSED_OFFERS}
"""

PRICE_FEE_RATIOS = f"""
SELECT Id, {finite_or_null("totalPrice / nullif(taxes + 1, 0)")} AS price_per_tax,
    {finite_or_null("taxes / nullif(totalPrice + 1, 0)")} AS tax_rate,
    CASE WHEN totalPrice > -1 THEN ln(1 + totalPrice) END AS log_price,
    coalesce(miniRules0_monetaryAmount, 0) + coalesce(miniRules1_monetaryAmount, 0) AS total_fees,
    {finite_or_null("total_fees / nullif(totalPrice + 1, 0)")} AS fee_rate
FROM {PARSED_OFFERS}
"""

ITINERARY_SHAPE = f"""
SELECT Id, {_segment_count_sql(0)} AS num_segments_leg0, {_segment_count_sql(1)} AS num_segments_leg1,
    num_segments_leg0 + num_segments_leg1 AS total_segments, if(legs1_departureAt IS NULL, 1, 2) AS num_legs,
    ({c.RETURN_AIRPORT} IS NULL OR legs1_duration IS NULL)::TINYINT AS is_one_way,
    (1 - is_one_way)::TINYINT AS has_return, (num_segments_leg0 = 1)::TINYINT AS is_direct_leg0,
    (num_segments_leg1 = 1 AND is_one_way = 0)::TINYINT AS is_direct_leg1,
    (is_direct_leg0 * is_direct_leg1)::TINYINT AS both_direct
FROM {PARSED_OFFERS}
"""

LOYALTY_FEATURES = rf"""
SELECT Id, if(frequentFlyer <> '', len(string_split(frequentFlyer, '/')), 0)::INT AS n_ff_programs,
    coalesce({c.OUTBOUND_CARRIER} IN ('SU', 'S7', 'U6', 'TK')
        AND list_contains(regexp_extract_all(frequentFlyer, '[\pL\pN_]+'), {c.OUTBOUND_CARRIER}),
        false)::TINYINT AS ff_matches_carrier,
    {flag("isVip OR n_ff_programs > 0")} AS is_vip_freq
FROM train_offers
"""

FARE_INCLUSIONS = f"""
SELECT Id, coalesce({c.BAGGAGE_ALLOWANCES[0]}, 0) + coalesce({c.BAGGAGE_ALLOWANCES[1]}, 0) AS baggage_total,
    {flag(f"{c.BAGGAGE_ALLOWANCES[0]} > 0")} AS baggage_leg0_included,
    {flag(f"{c.BAGGAGE_ALLOWANCES[1]} > 0")} AS baggage_leg1_included,
    (baggage_leg0_included * baggage_leg1_included)::TINYINT AS baggage_both_legs_included,
    list_avg([{render_each(c.CABIN_CLASSES, str)}]) AS avg_cabin_class, {flag(f"{c.POLICY_COMPLIANT} = 1")} AS is_compliant
FROM {PARSED_OFFERS}
"""

MEMBERSHIP_FLAGS = f"""
SELECT Id, {flag(f"{c.OUTBOUND_CARRIER} IN ('SU', 'S7', 'U6')")} AS is_major_carrier,
    {flag("searchRoute IN ('MOWLED/LEDMOW', 'LEDMOW/MOWLED', 'MOWLED', 'LEDMOW', 'MOWAER/AERMOW')")} AS is_popular_route
FROM train_offers
"""

PRICE_RANKS = f"""
SELECT Id, ranker_id, group_size, price_rank, price_rank / group_size AS totalPrice_rank_in_group,
    avg(price_rank) OVER (PARTITION BY ranker_id, totalPrice) / n_priced AS price_pct_rank
FROM (
    SELECT Id, ranker_id, totalPrice, count(*) OVER offers AS group_size, count(totalPrice) OVER offers AS n_priced,
        CASE WHEN totalPrice IS NOT NULL
            THEN row_number() OVER (offers ORDER BY totalPrice NULLS LAST, Id) END::INT AS price_rank
    FROM {PARSED_OFFERS} WINDOW offers AS (PARTITION BY ranker_id))
"""

PRICE_SPREAD = f"""
SELECT Id, ranker_id, totalPrice - median(totalPrice) OVER offers AS price_from_median,
    {flag("totalPrice = min(totalPrice) OVER offers")} AS is_cheapest,
    {flag("totalPrice = max(totalPrice) OVER offers")} AS is_most_expensive
FROM {PARSED_OFFERS} WINDOW offers AS (PARTITION BY ranker_id)
"""

DURATION_RANKS = f"""
SELECT Id, ranker_id, total_duration, avg(place) OVER (PARTITION BY ranker_id, total_duration) AS duration_rank,
    duration_rank / count(*) OVER (PARTITION BY ranker_id) AS duration_pct_rank,
    total_duration - min(total_duration) OVER (PARTITION BY ranker_id) AS duration_diff_from_min
FROM (
    SELECT Id, ranker_id, total_duration, row_number() OVER (PARTITION BY ranker_id ORDER BY total_duration) AS place
    FROM train_offers JOIN ({DURATION_FEATURES}) USING (Id))
"""

_OFFER_FEATURE_QUERIES = (
    DURATION_FEATURES,
    PRICE_FEE_RATIOS,
    ITINERARY_SHAPE,
    LOYALTY_FEATURES,
    FARE_INCLUSIONS,
    MEMBERSHIP_FLAGS,
)

OFFER_FEATURES = f"""
SELECT Id, ranker_id, {render_each(c.DURATIONS, str)}, total_duration, duration_ratio, price_per_tax, tax_rate, log_price,
    total_segments, is_one_way, has_return, price_rank, totalPrice_rank_in_group, price_pct_rank, duration_rank,
    duration_pct_rank, price_from_median, duration_diff_from_min, is_cheapest, is_most_expensive, n_ff_programs,
    ff_matches_carrier, baggage_total, total_fees, fee_rate, {render_each(c.LEG_TIMES, _time_of_day_sql)}, is_direct_leg0,
    is_direct_leg1, both_direct, is_vip_freq, group_size, is_major_carrier, is_popular_route, avg_cabin_class
FROM {PARSED_OFFERS} {render_each(_OFFER_FEATURE_QUERIES, lambda query: f"JOIN ({query}) USING (Id)", " ")}
    JOIN ({PRICE_RANKS}) USING (Id, ranker_id) JOIN ({PRICE_SPREAD}) USING (Id, ranker_id)
    JOIN ({DURATION_RANKS}) USING (Id, ranker_id, total_duration)
"""

_TRIP_FEATURE_QUERIES = (
    BOOKING_LEAD_DAYS,
    ITINERARY_SHAPE,
    DURATION_FEATURES,
    FARE_INCLUSIONS,
)

TRIP_FEATURES = f"""
SELECT Id, {render_each(c.TIME_COLUMNS, lambda name: f"{_calendar_parts_sql(name)}, {_holiday_flag_sql(name)}")}, booking_lead_days, num_legs,
    num_segments_leg0, num_segments_leg1, total_segments, total_flight_duration, price_per_duration, is_compliant,
    baggage_leg0_included, baggage_leg1_included, baggage_both_legs_included, {_profile_category_sql("sex")},
    coalesce(nationality::VARCHAR, 'MISSING') AS nationality, {_profile_category_sql("isVip")},
    {flag("bySelf")} AS bySelf, {flag("isAccess3D")} AS isAccess3D
FROM {PARSED_OFFERS} {render_each(_TRIP_FEATURE_QUERIES, lambda query: f"JOIN ({query}) USING (Id)", " ")}
"""
