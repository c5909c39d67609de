"""DuckDB SQL reference queries for :mod:`farerank.queries.cleaning`."""

from farerank import columns as c
from farerank.queries.cleaning import IMPUTATION_RULES
from farerank.queries.features_sql import BOOKING_LEAD_DAYS, PRICE_FEE_RATIOS
from farerank.queries.sql_fragments import (
    NUMERIC_COLUMNS,
    PARSED_OFFERS,
    STORED_TYPES,
    union_train_and_scoring_sql,
    cleaned,
    render_each,
    finite_or_null,
    flag,
    local_time,
    minutes,
    number,
    union_all_sql,
    utc_offset,
)


def _missing_flag_sql(name: str) -> str:
    return f"({name} IS NULL)::TINYINT AS {name}_missing"


def _duration_profile_sql(name: str) -> str:
    return f"""SELECT side, '{name}' AS column_name, count(*) AS n_rows,
        count(*) FILTER (parsed IS NULL) / count(*) AS null_share,
        count(*) FILTER (parsed = 0) / count(*) AS zero_share,
        count(*) FILTER ({name} = '-1') / count(*) AS minus_one_share,
        min(parsed) AS min_minutes, max(parsed) AS max_minutes
        FROM {union_train_and_scoring_sql(f"{name}, {minutes(name)} AS parsed")} GROUP BY side"""


def _unparsed_values_sql(name: str) -> str:
    parsed = local_time(name) if name in c.LEG_TIMES else minutes(name)
    return f"""SELECT side, '{name}' AS column_name, {name} AS raw_value, count(*) AS n_rows, min(Id) AS first_id
        FROM {union_train_and_scoring_sql(f"Id, {name}")} WHERE {name} IS NOT NULL AND {parsed} IS NULL GROUP BY side, {name}"""


def _binary_profile_sql(name: str) -> str:
    return f"""SELECT '{name}' AS column_name, count(*) - count(x) AS n_null, count(*) FILTER (x = 0) AS n_zero,
        count(*) FILTER (x = 1) AS n_one, count(*) FILTER (x NOT IN (0, 1)) AS n_other, n_other = 0 AS is_binary
        FROM (SELECT {number(name)} AS x FROM train_offers)"""


LOCAL_TIMES_AND_OFFSETS = f"""
SELECT Id, requestDate,
    {render_each(c.LEG_TIMES, lambda name: f"{local_time(name)} AS {name}, {utc_offset(name)} AS {name}_offset")}
FROM train_offers
"""

DURATION_MINUTES = f"SELECT Id, {render_each(c.DURATIONS, str)}, {render_each(c.DURATIONS, _missing_flag_sql)} FROM {PARSED_OFFERS}"

DURATION_PROFILE = union_all_sql(c.LEG_DURATIONS, _duration_profile_sql)

UNPARSED_VALUES = union_all_sql((*c.LEG_TIMES, *c.DURATIONS), _unparsed_values_sql)

NUMERIC_FLIGHT_NUMBERS = rf"""
SELECT side, Id, coalesce(
    CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN {finite_or_null("try_cast(bare AS DOUBLE)")} END, -1) AS {c.FLIGHT_NUMBER}
FROM (
    SELECT side, Id, regexp_replace({c.FLIGHT_NUMBER}, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS bare
    FROM {union_train_and_scoring_sql(f"Id, {c.FLIGHT_NUMBER}")})
"""

BINARY_PROFILE = union_all_sql(NUMERIC_COLUMNS, _binary_profile_sql)

YES_NO_FLAGS = f"""
SELECT Id, {flag(f"{c.POLICY_COMPLIANT} = 1")} AS {c.POLICY_COMPLIANT},
    {render_each(("sex", c.VIP, *c.BOOKING_FLAGS), lambda name: f"{flag(name)} AS {name}")}
FROM train_offers
"""

MISSING_VALUES = f"""
WITH gaps AS ({union_all_sql(
    STORED_TYPES, lambda name: f"SELECT Id, '{name}' AS gap FROM train_offers WHERE {cleaned(name)} IS NULL")})
SELECT Id, count(gap)::INT AS n_missing, coalesce(string_agg(gap, ',' ORDER BY gap), '') AS missing_columns,
    (SELECT count(DISTINCT gap) FROM gaps)::INT AS n_flag_columns
FROM train_offers LEFT JOIN gaps USING (Id) GROUP BY Id
"""

IMPUTED_FEATURES = f"""
SELECT Id, coalesce(booking_lead_days, -1) AS booking_lead_days, coalesce({c.POLICY_COMPLIANT}, 0) AS {c.POLICY_COMPLIANT},
    price_per_tax, tax_rate, corporateTariffCode, {render_each(IMPUTATION_RULES, _missing_flag_sql)}
FROM {PARSED_OFFERS} JOIN ({BOOKING_LEAD_DAYS}) USING (Id) JOIN ({PRICE_FEE_RATIOS}) USING (Id)
"""

FILLED_CATEGORIES = "SELECT * FROM " + union_train_and_scoring_sql(f"""
    Id, coalesce(frequentFlyer, '') AS frequentFlyer, coalesce(searchRoute, 'missing') AS searchRoute,
    coalesce(fareFamily, 'missing') AS fareFamily, coalesce({c.AIRCRAFT}, 'missing') AS {c.AIRCRAFT},
    CASE sex WHEN true THEN 'True' WHEN false THEN 'False' ELSE 'MISSING' END AS sex,
    coalesce(nationality::VARCHAR, 'MISSING') AS nationality,
    CASE isVip WHEN true THEN 'True' WHEN false THEN 'False' ELSE 'MISSING' END AS isVip
""")
