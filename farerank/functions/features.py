"""Per-offer features, built in groups that map feature names to column expressions.

The expressions expect parsed offers (see :func:`farerank.operators.parsing.parse_offers`). Feature groups with
optional inputs take ``columns``, the column names of the input DataFrame.
"""

import re
from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from farerank import columns as c
from farerank.functions.numbers import (
    to_finite_double,
    to_flag,
    is_truthy,
    safe_divide,
    total,
    sum_columns,
)
from farerank.functions.times import MINUTES_PER_DAY, days_between

Features = dict[str, Column]

# Carriers with a recognised loyalty programme, major carriers and popular routes.
LOYALTY_CARRIERS = ("SU", "S7", "U6", "TK")
MAJOR_CARRIERS = ("SU", "S7", "U6")
POPULAR_ROUTES = ("MOWLED/LEDMOW", "LEDMOW/MOWLED", "MOWLED", "LEDMOW", "MOWAER/AERMOW")

# Inclusive morning and evening hour ranges preferred by business travellers.
BUSINESS_HOURS = ((6, 9), (17, 20))

# Outbound-to-return duration ratios above this threshold are treated as data errors.
MAX_DURATION_RATIO = 5

# Minutes added to the trip duration to avoid division by zero when computing price per minute.
DURATION_EPSILON = 1e-6

# Sentinel value for a flag whose source column is missing from the table.
MISSING_VALUE = -1


def time_of_day_features(columns: Collection[str]) -> Features:
    """Return the hour, weekday (Monday is 0) and a business-hours flag for each leg timestamp."""
    features = {}
    for name in (name for name in c.LEG_TIMES if name in columns):
        hour = F.hour(name)
        features[f"{name}_hour"] = hour
        features[f"{name}_weekday"] = F.weekday(name)
        features[f"{name}_business_time"] = to_flag(
            reduce(or_, (hour.between(*bounds) for bounds in BUSINESS_HOURS))
        )
    return features


def calendar_features(columns: Collection[str]) -> Features:
    """Return the hour, weekday (Monday is 0), month and quarter of the request and leg timestamps."""
    extractors = {
        "hour": F.hour,
        "dow": F.weekday,
        "month": F.month,
        "quarter": F.quarter,
    }
    return {
        f"{name}_{suffix}": extract(name)
        for name in c.TIME_COLUMNS
        if name in columns
        for suffix, extract in extractors.items()
    }


def holiday_features(columns: Collection[str], holidays: Collection[int]) -> Features:
    """Flag timestamps that fall on one of ``holidays``, given as days since 1970-01-01."""
    epoch_days_sql = ", ".join(str(int(day)) for day in sorted(holidays)) or "NULL"
    return {
        f"{name}_is_holiday": to_flag(
            F.expr(f"unix_date(CAST({name} AS date)) IN ({epoch_days_sql})")
        )
        for name in c.TIME_COLUMNS
        if name in columns
    }


def lead_time_features(columns: Collection[str]) -> Features:
    """Return the days from request to outbound departure, negative if the departure is earlier.

    Timestamps are compared as local times unless both have a UTC offset.
    """
    if c.REQUEST_TIME not in columns or c.OUTBOUND_DEPARTURE not in columns:
        return {"booking_lead_days": F.lit(None).cast("double")}
    days = days_between(F.col(c.REQUEST_TIME), F.col(c.OUTBOUND_DEPARTURE))
    request_offset = c.UTC_OFFSET_COLUMNS[c.REQUEST_TIME]
    departure_offset = c.UTC_OFFSET_COLUMNS[c.OUTBOUND_DEPARTURE]
    if request_offset in columns and departure_offset in columns:
        days -= F.coalesce(
            (F.col(departure_offset) - F.col(request_offset)) / MINUTES_PER_DAY,
            F.lit(0.0),
        )
    return {"booking_lead_days": days}


def travel_time_features() -> Features:
    """Return the total duration (missing legs count as 0) and the outbound-to-return duration ratio."""
    leg_ratio = F.try_divide(*c.LEG_DURATIONS)
    return {
        "total_duration": sum_columns(c.LEG_DURATIONS),
        "duration_ratio": F.when(leg_ratio.between(0, MAX_DURATION_RATIO), leg_ratio),
    }


def price_per_minute_features(columns: Collection[str]) -> Features:
    """Return the round-trip duration and price per minute. The latter is 0 unless both leg durations are known."""
    minutes = total(F.col(name) for name in c.LEG_DURATIONS)
    price_per_minute = F.lit(0.0)
    if c.PRICE in columns and c.TAXES in columns:
        price_per_minute = F.coalesce(
            safe_divide(to_finite_double(c.PRICE), minutes + DURATION_EPSILON),
            price_per_minute,
        )
    return {"total_flight_duration": minutes, "price_per_duration": price_per_minute}


def price_ratio_features(columns: Collection[str]) -> Features:
    """Return the price-to-tax ratio, the tax rate and the log price."""
    if c.PRICE not in columns or c.TAXES not in columns:
        return {}
    price = to_finite_double(c.PRICE)
    taxes = to_finite_double(c.TAXES)
    return {
        "price_per_tax": safe_divide(price, taxes + 1),
        "tax_rate": safe_divide(taxes, price + 1),
        "log_price": F.log1p(price),
    }


def fee_features() -> Features:
    """Return the total cancellation and change fees, as an amount and as a fraction of the price."""
    total_fees = sum_columns(c.FEE_AMOUNTS)
    return {
        "total_fees": total_fees,
        "fee_rate": safe_divide(total_fees, to_finite_double(c.PRICE) + 1),
    }


def segment_count_features(columns: Sequence[str]) -> Features:
    """Return the leg count and the per-leg and total segment counts."""
    has_return_time = (
        F.col(c.RETURN_DEPARTURE).isNotNull()
        if c.RETURN_DEPARTURE in columns
        else F.lit(False)
    )
    n_outbound = _count_segments(columns, leg=0)
    n_return = _count_segments(columns, leg=1)
    return {
        "num_legs": 1 + has_return_time.cast("int"),
        "num_segments_leg0": n_outbound,
        "num_segments_leg1": n_return,
        "total_segments": n_outbound + n_return,
    }


def trip_type_features() -> Features:
    """Flag offers as one-way or round-trip, depending on whether they have a valid return leg."""
    return {
        "is_one_way": to_flag(~_has_return_leg()),
        "has_return": to_flag(_has_return_leg()),
    }


def direct_flight_features(columns: Sequence[str]) -> Features:
    """Flag legs that have a single segment. The return flag is 0 for one-way trips."""
    outbound_direct = _count_segments(columns, leg=0) == 1
    return_direct = _has_return_leg() & (_count_segments(columns, leg=1) == 1)
    return {
        "is_direct_leg0": to_flag(outbound_direct),
        "is_direct_leg1": to_flag(return_direct),
        "both_direct": to_flag(outbound_direct & return_direct),
    }


def loyalty(
    columns: Collection[str], carriers: Collection[str] = LOYALTY_CARRIERS
) -> Features:
    """Count the traveller's loyalty programmes and flag whether one matches the outbound carrier."""
    carrier = _get_outbound_carrier(columns)
    matches = (
        (carrier == code) & _has_word(F.col(c.FREQUENT_FLYER), code)
        for code in carriers
    )
    return {
        "n_ff_programs": _count_loyalty_programmes(),
        "ff_matches_carrier": to_flag(reduce(or_, matches, F.lit(False))),
    }


def traveller_status_features() -> Features:
    """Flag travellers who are VIPs or members of any loyalty programme."""
    return {
        "is_vip_freq": to_flag(is_truthy(c.VIP) | (_count_loyalty_programmes() > 0))
    }


def baggage_total_features() -> Features:
    """Return the baggage allowance summed over the first segment of each leg."""
    return {"baggage_total": sum_columns(c.BAGGAGE_ALLOWANCES)}


def baggage_flag_features(columns: Collection[str]) -> Features:
    """Flag legs that include baggage. Without a return allowance column, the both-legs flag equals the outbound one."""
    outbound_flag, return_flag = (
        to_flag(to_finite_double(name) > 0) if name in columns else None
        for name in c.BAGGAGE_ALLOWANCES
    )
    if outbound_flag is None:
        outbound_flag = _constant_flag(MISSING_VALUE)
    return {
        "baggage_leg0_included": outbound_flag,
        "baggage_leg1_included": (
            _constant_flag(0) if return_flag is None else return_flag
        ),
        "baggage_both_legs_included": (
            outbound_flag
            if return_flag is None
            else F.least(outbound_flag, return_flag)
        ),
    }


def cabin_class_features() -> Features:
    """Return the mean cabin class across legs, ignoring missing values."""
    outbound_class, return_class = (to_finite_double(name) for name in c.CABIN_CLASSES)
    return {
        "avg_cabin_class": F.coalesce(
            outbound_class / 2 + return_class / 2, outbound_class, return_class
        )
    }


def policy_compliance_features(columns: Collection[str]) -> Features:
    """Flag offers that comply with the employer's travel policy."""
    return {
        "is_compliant": (
            to_flag(is_truthy(c.POLICY_COMPLIANT))
            if c.POLICY_COMPLIANT in columns
            else _constant_flag(MISSING_VALUE)
        )
    }


def carrier_and_route_features(
    columns: Collection[str],
    carriers: Collection[str] = MAJOR_CARRIERS,
    routes: Collection[str] = POPULAR_ROUTES,
) -> Features:
    """Flag offers marketed by a major carrier and offers on a popular route."""
    return {
        "is_major_carrier": to_flag(
            _get_outbound_carrier(columns).isin(list(carriers))
        ),
        "is_popular_route": to_flag(F.col(c.ROUTE).isin(list(routes))),
    }


def get_segment_airport_columns(columns: Sequence[str], leg: int) -> list[str]:
    """Return the departure airport column names for a leg's segments."""
    return [
        name
        for name in columns
        if re.fullmatch(rf"legs{leg}_segments\d+_departureFrom_airport_iata", name)
    ]


def _count_segments(columns: Sequence[str], leg: int) -> Column:
    return total(
        F.col(name).isNotNull().cast("int")
        for name in get_segment_airport_columns(columns, leg)
    )


def _has_return_leg() -> Column:
    return F.col(c.LEG_DURATIONS[1]).isNotNull() & F.col(c.RETURN_AIRPORT).isNotNull()


def _get_outbound_carrier(columns: Collection[str]) -> Column:
    return (
        F.col(c.OUTBOUND_CARRIER)
        if c.OUTBOUND_CARRIER in columns
        else F.lit(None).cast("string")
    )


def _count_loyalty_programmes() -> Column:
    programmes = F.col(c.FREQUENT_FLYER)
    n_delimiters = F.octet_length(programmes) - F.octet_length(
        F.replace(programmes, F.lit("/"))
    )
    return F.when(programmes != "", n_delimiters + 1).otherwise(0)


def _has_word(text: Column, word: str) -> Column:
    separator = r"[^\p{L}\p{N}_]"
    return text.rlike(rf"(?:\A|{separator})\Q{word}\E(?:{separator}|\z)")


def _constant_flag(value: int) -> Column:
    return F.lit(value).cast("tinyint")
