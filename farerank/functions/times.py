"""Local (wall-clock) timestamp helpers. UTC offsets are parsed separately and never applied to the timestamp."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 24 * 60
SECONDS_PER_DAY = 60 * MINUTES_PER_DAY
LOCAL_TIME_LENGTH = len("2025-06-15T15:40:00")

# Supported format: a date and time with an optional offset such as Z, +03:00, " UTC+5" or " UTC-0330".
LOCAL_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
OFFSET_PATTERN = (
    r"Z|[+-](?:[01]\d|2[0-3]):[0-5]\d| UTC[+-](?:[01]?\d|2[0-3])(?::?[0-5]\d)?"
)
TIME_PATTERN = rf"\A{LOCAL_TIME_PATTERN}(?:{OFFSET_PATTERN})?\z"
OFFSET_DIGITS_PATTERN = r"[+-](\d\d?)(?::?(\d\d))?\z"


def parse_local_time(text: Column) -> Column:
    """Parse the local timestamp, returning null if the string is malformed or the date is invalid."""
    return F.when(
        text.rlike(TIME_PATTERN),
        F.substring(text, 1, LOCAL_TIME_LENGTH).try_cast("timestamp_ntz"),
    )


def parse_utc_offset(text: Column) -> Column:
    """Parse the offset in minutes east of UTC, returning null if it is absent or the timestamp is invalid."""
    suffix = F.substr(text, F.lit(LOCAL_TIME_LENGTH + 1))
    hours, minutes = (
        F.coalesce(
            F.regexp_extract(suffix, OFFSET_DIGITS_PATTERN, group).try_cast("int"),
            F.lit(0),
        )
        for group in (1, 2)
    )
    sign = F.when(suffix.contains("-"), -1).otherwise(1)
    return F.when(
        (suffix != "") & parse_local_time(text).isNotNull(),
        sign * (60 * hours + minutes),
    )


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional days between two local timestamps, independent of the session time zone."""
    # timestamp_diff converts through the session time zone, which gives wrong results around DST gaps.
    return (end - start).cast("decimal(18, 6)").cast("double") / SECONDS_PER_DAY
