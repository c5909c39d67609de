"""Parse and validate travel durations in minutes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farerank.functions.numbers import finite_or_null

# Supported formats: 02:40 or 02:40:00, an ISO 8601 prefix such as PT2H40M, or a plain number of minutes.
CLOCK_PATTERN = r"\A\d{1,2}:\d{1,2}(?::\d{1,2})?\z"
ISO_PATTERN = r"\APT(?=\d+[HM])(?:(\d+)H)?(?:(\d+)M)?"
MINUTES_PATTERN = r"\A\d+(?:\.\d+)?\z"


def parse_minutes(text: Column) -> Column:
    """Parse a duration string into minutes, ignoring seconds. Unsupported formats such as ``1.02:30:00`` yield null."""
    clock_hours = F.substring_index(text, ":", 1).try_cast("int")
    clock_minutes = F.substring_index(
        F.substring_index(text, ":", 2), ":", -1
    ).try_cast("int")
    iso_hours, iso_minutes = (
        F.concat(F.lit("0"), F.regexp_extract(text, ISO_PATTERN, group)).cast("double")
        for group in (1, 2)
    )
    return (
        F.when(
            text.rlike(CLOCK_PATTERN), (60 * clock_hours + clock_minutes).cast("double")
        )
        .when(text.rlike(ISO_PATTERN), finite_or_null(60 * iso_hours + iso_minutes))
        .when(text.rlike(MINUTES_PATTERN), finite_or_null(text.try_cast("double")))
    )


def validate_minutes(duration: Column) -> Column:
    """Return a numeric duration as a double if it is finite and non-negative, otherwise null."""
    minutes = duration.cast("double")
    return F.when(minutes >= 0, finite_or_null(minutes))
