"""Tests for parsing timestamps, durations and numbers from strings. The malformed inputs are synthetic."""

import random
import re
from datetime import datetime, time

from farerank.operators import parsing
from tests.support import create_df_with_ids, values

AFTERNOON_TIMESTAMP = datetime(2024, 8, 21, 16)


def test_utc_offsets_are_extracted_without_shifting_local_time(spark):
    offsets = {
        "": None,
        "Z": 0,
        "+03:00": 180,
        " UTC+5": 300,
        " UTC+530": 330,
        " UTC+5:30": 330,
        " UTC-0330": -210,
    }
    offers = create_df_with_ids(
        spark,
        "legs0_departureAt string",
        *(f"2024-08-21T16:00:00{suffix}" for suffix in offsets),
    )
    parsed_df = parsing.normalise_timestamps(offers)
    assert values(parsed_df, "legs0_departureAt") == [AFTERNOON_TIMESTAMP] * len(
        offsets
    )
    assert values(parsed_df, "legs0_departureAt_offset") == list(offsets.values())


def test_invalid_timestamps_yield_null_time_and_offset(spark):
    raw_values = [
        "junk",
        "",
        None,
        "2024-08-21",
        "2023-02-29T16:00:00Z",
        "2024-08-21T16:00:00 UTC+24",
        "2024-08-21T16:00",
    ]
    parsed_df = parsing.normalise_timestamps(
        create_df_with_ids(spark, "legs1_arrivalAt string", *raw_values)
    )
    assert values(parsed_df, "legs1_arrivalAt", "legs1_arrivalAt_offset") == [
        (None, None)
    ] * len(raw_values)


def read_with_python(text):
    offset_pattern = r"Z|([+-])(\d\d):(\d\d)| UTC([+-])(\d\d?)(?::?(\d\d))?"
    match = re.fullmatch(
        rf"(\d{{4}})-(\d\d)-(\d\d)[T ](\d\d):(\d\d):(\d\d)({offset_pattern})?",
        text,
        re.ASCII,
    )
    if not match:
        return None, None
    sign, hours, minutes = (
        match[group] or match[group + 3] or "0" for group in (8, 9, 10)
    )
    try:
        offset = time(int(hours), int(minutes))
        local_time = datetime(*map(int, match.groups()[:6]))
    except ValueError:
        return None, None
    return local_time, match[7] and (60 * offset.hour + offset.minute) * (
        -1 if sign == "-" else 1
    )


def test_fuzzed_timestamps_match_python_reference_parser(spark):
    rng, raw_values = random.Random(4), []
    for suffix in ("", "Z", "-03:30", " UTC+5", " UTC+1245") * 1000:
        chars = list(f"2024-02-29T20:50:00{suffix}")
        for position in rng.sample(range(len(chars)), rng.randint(1, 2)):
            chars[position] = rng.choice([*"0123456789" * 3, *"T :+-Z", "", "00"])
        raw_values.append("".join(chars))
    parsed_df = parsing.normalise_timestamps(
        create_df_with_ids(spark, "requestDate string", *raw_values)
    )
    assert values(parsed_df, "requestDate", "requestDate_offset") == list(
        map(read_with_python, raw_values)
    )


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    parsed_df = parsing.parse_offers(
        create_df_with_ids(spark, "legs0_arrivalAt string", "2025-03-09 02:30:00")
    )
    assert values(parsed_df, "legs0_arrivalAt") == [datetime(2025, 3, 9, 2, 30)]


def test_parses_all_supported_duration_formats(spark):
    expected_minutes = {
        "02:40:59": 160,
        "2:5": 125,
        "PT2H30M": 150,
        "PT45M": 45,
        "PT1H30M15S": 90,
        "95": 95,
        "95.5": 95.5,
    }
    parsed_df = parsing.normalise_durations(
        create_df_with_ids(spark, "legs0_duration string", *expected_minutes)
    )
    assert values(parsed_df, "legs0_duration") == list(expected_minutes.values())


def test_unsupported_durations_are_null(spark):
    raw_values = [
        "1.02:30:00",
        "100:00",
        "P1DT2H",
        "PT30S",
        "PT",
        "-5",
        "1e3",
        "",
        None,
        "9" * 400,
        f"PT{'9' * 400}H",
    ]
    parsed_df = parsing.normalise_durations(
        create_df_with_ids(spark, "legs0_duration string", *raw_values)
    )
    assert values(parsed_df, "legs0_duration") == [None] * len(raw_values)


def test_parsing_accepts_typed_columns_and_is_idempotent(spark):
    offers = create_df_with_ids(
        spark,
        "requestDate timestamp_ntz, legs0_duration bigint",
        (AFTERNOON_TIMESTAMP, 60),
        (None, -1),
    )
    parsed_df = parsing.parse_offers(offers)
    assert values(parsed_df, "requestDate", "legs0_duration") == [
        (AFTERNOON_TIMESTAMP, 60.0),
        (None, None),
    ]
    assert parsing.parse_offers(parsed_df).collect() == parsed_df.collect()


def test_coerce_numeric_maps_non_numeric_values_to_minus_one(spark):
    expected = {
        "0042": 42,
        " 12.0\t": 12,
        "+31": 31,
        "1e3": 1000,
        "417A": -1,
        "7d": -1,
        "NaN": -1,
        "": -1,
        None: -1,
    }
    coerced_df = parsing.coerce_numeric(
        create_df_with_ids(spark, "flight string", *expected), ["flight", "absent"]
    )
    assert values(coerced_df, "flight") == list(expected.values())


def test_duration_profile_counts_sentinel_as_null(spark):
    offers = create_df_with_ids(spark, "legs0_duration string", "-1", "0", "1:30", None)
    assert tuple(parsing.duration_profile(offers).first()) == (
        "legs0_duration",
        4,
        0.5,
        0.25,
        0.25,
        0.0,
        90.0,
    )
