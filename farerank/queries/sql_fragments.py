"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The SQL is written for clarity, with plain windows and joins, and shares no logic with the Spark code that it validates.
"""

from collections.abc import Callable, Iterable

from farerank import columns as c
from farerank.sources.schemas import TRAIN_OFFERS_SCHEMA

STORED_TYPES = {
    field.name: field.dataType.simpleString() for field in TRAIN_OFFERS_SCHEMA
}
NUMERIC_COLUMNS = [
    name
    for name, dtype in STORED_TYPES.items()
    if dtype in ("bigint", "double", "boolean")
]
NUMERIC_FEATURES = [name for name in NUMERIC_COLUMNS if name not in c.IDENTIFIERS]


def render_each(
    names: Iterable, template: Callable[..., str], separator: str = ",\n"
) -> str:
    """Render ``template`` for each name and join the results with ``separator``."""
    return separator.join(template(name) for name in names)


def union_all_sql(names: Iterable, template: Callable[..., str]) -> str:
    """Render one query per name and combine the queries with ``UNION ALL``."""
    return render_each(names, lambda name: f"({template(name)})", "\nUNION ALL\n")


def finite_or_null(expression: str) -> str:
    """Return SQL that replaces NaN and infinite values of ``expression`` with null."""
    return f"CASE WHEN isfinite({expression}) THEN {expression} END"


def cleaned(name: str) -> str:
    """Return SQL that reads a source column, replacing NaN and infinite values with null."""
    return finite_or_null(name) if STORED_TYPES[name] == "double" else name


def number(name: str) -> str:
    """Return SQL that casts a source column to double, replacing non-finite values with null."""
    return f"({cleaned(name)})::DOUBLE"


def flag(condition: str) -> str:
    """Return SQL that evaluates to 1 if ``condition`` is true, and to 0 if it is false or null."""
    return f"coalesce({condition}, false)::TINYINT"


def _time_part_sql(name: str, part: str) -> str:
    groups = (
        "year",
        "hour",
        "minute",
        "second",
        "offset",
        "sign",
        "offset_hours",
        "offset_minutes",
    )
    pattern = r"^(\d{4})-\d\d-\d\d[T ](\d\d):(\d\d):(\d\d)(Z|(?: UTC)?([+-])(\d\d?)(?::?(\d\d))?)?$"
    return f"coalesce(nullif(regexp_extract({name}, '{pattern}', {groups.index(part) + 1}), ''), '0')"


def local_time(name: str) -> str:
    """Return SQL that parses a leg time string into a local timestamp."""
    max_values = {
        "hour": 23,
        "minute": 59,
        "second": 59,
        "offset_hours": 23,
        "offset_minutes": 59,
    }
    return rf"""CASE WHEN regexp_full_match(substr({name}, 20), '|Z|[+-]\d\d:\d\d| UTC.*')
        AND {_time_part_sql(name, "year")}::INT >= 1
        AND {render_each(max_values, lambda part: f"{_time_part_sql(name, part)}::INT <= {max_values[part]}", " AND ")}
        THEN try_cast(left({name}, 19) AS TIMESTAMP) END"""


def utc_offset(name: str) -> str:
    """Return SQL that extracts the UTC offset, in minutes, from a leg time string."""
    return f"""CASE WHEN {local_time(name)} IS NOT NULL AND length({name}) > 19
        THEN if({_time_part_sql(name, "sign")} = '-', -1, 1)
            * (60 * {_time_part_sql(name, "offset_hours")}::INT + {_time_part_sql(name, "offset_minutes")}::INT) END"""


def minutes(name: str) -> str:
    """Return SQL that parses a duration string into minutes."""
    return rf"""CASE
        WHEN regexp_full_match({name}, '\d\d?:\d\d?(:\d\d?)?')
            THEN 60 * split_part({name}, ':', 1)::DOUBLE + split_part({name}, ':', 2)::DOUBLE
        WHEN regexp_matches({name}, '^PT\d+[HM]')
            THEN 60 * coalesce(try_cast(regexp_extract({name}, '^PT(\d+)H', 1) AS DOUBLE), 0)
                + coalesce(try_cast(regexp_extract({name}, '^PT(?:\d+H)?(\d+)M', 1) AS DOUBLE), 0)
        WHEN regexp_full_match({name}, '\d+(\.\d+)?') THEN try_cast({name} AS DOUBLE) END"""


def union_train_and_scoring_sql(select_list: str) -> str:
    """Return SQL that unions ``select_list`` from the training and scoring offers, with a leading ``side`` column."""
    return f"""(SELECT 'train' AS side, {select_list} FROM train_offers
        UNION ALL SELECT 'scoring', {select_list} FROM scoring_offers)"""


def _parsed_column_sql(name: str) -> str:
    parse = (
        local_time
        if name in c.LEG_TIMES
        else minutes if name in c.DURATIONS else cleaned
    )
    return f"{parse(name)} AS {name}"


PARSED_OFFERS = (
    f"(SELECT {render_each(STORED_TYPES, _parsed_column_sql)} FROM train_offers)"
)

# Expects one row per search, with n_offers and chosen_rank.
HIT_RATE_COLUMNS = """
    count(*) FILTER (n_offers > 10) AS n_eligible,
    count(*) FILTER (n_offers > 10 AND chosen_rank <= 3) AS n_hits,
    coalesce(n_hits / nullif(n_eligible, 0), 0.0) AS hit_rate"""

# Expects ranked offers, grouped by search.
OUTCOME_COLUMNS = "count(*) AS n_offers, arg_min(predicted_rank, Id) FILTER (selected = 1) AS chosen_rank"
