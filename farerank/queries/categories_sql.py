"""DuckDB SQL reference queries for :mod:`farerank.queries.categories`."""

from collections.abc import Sequence

from farerank import columns as c
from farerank.queries.categories import LABEL_COLUMNS, TEXT_FEATURES
from farerank.queries.sql_fragments import (
    union_train_and_scoring_sql,
    render_each,
    flag,
    union_all_sql,
)


def _category_counts_sql(name: str) -> str:
    return f"""SELECT '{name}' AS column_name, {name} AS value, count(*) AS n_rows
        FROM train_offers WHERE {name} IS NOT NULL GROUP BY {name}"""


def _vocabulary_sql(name: str) -> str:
    return f"""SELECT '{name}' AS column_name, value,
        (row_number() OVER (ORDER BY side DESC, Id) - 1)::INT AS code, side AS first_side, Id AS first_id
        FROM (
            SELECT * FROM {union_train_and_scoring_sql(f"Id, {name} AS value")} WHERE value IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY value ORDER BY side DESC, Id) = 1)"""


def _category_drift_sql(name: str) -> str:
    return f"""SELECT '{name}' AS column_name, count(*) FILTER (t > 0) AS n_train_values,
        count(*) FILTER (s > 0) AS n_scoring_values, count(*) FILTER (t = 0) AS n_unseen_values,
        coalesce(sum(s) FILTER (t = 0), 0)::BIGINT AS n_unseen_rows,
        sum(abs(t / nullif((SELECT count({name}) FROM train_offers), 0)
            - s / nullif((SELECT count({name}) FROM scoring_offers), 0))) / 2 AS distance
        FROM (
            SELECT count(*) FILTER (side = 'train') AS t, count(*) FILTER (side = 'scoring') AS s
            FROM {union_train_and_scoring_sql(name)} WHERE {name} IS NOT NULL GROUP BY {name})"""


def _frequency_lookup_sql(name: str) -> str:
    return f"coalesce((SELECT n_rows FROM ({_category_counts_sql(name)}) WHERE value = o.{name}), 1)"


def _code_lookup_sql(name: str) -> str:
    return f"coalesce((SELECT code FROM ({_vocabulary_sql(name)}) WHERE value = o.{name}), -1)"


def _encoded_column_sql(name: str) -> str:
    use_frequency = f"{name in c.AIRPORTS_AND_CARRIERS} OR (SELECT count(DISTINCT {name}) FROM train_offers) > 50"
    return f"if({use_frequency}, ln(1 + {_frequency_lookup_sql(name)}), {_code_lookup_sql(name)}) AS {name}"


def _offers_subquery_sql(names: Sequence[str]) -> str:
    return f"{union_train_and_scoring_sql(f'Id, {render_each(names, str)}')} o"


CATEGORY_COUNTS = union_all_sql(c.AIRPORTS_AND_CARRIERS, _category_counts_sql)

TOP_HUBS = f"""
SELECT value AS airport, n_rows AS n_offers, row_number() OVER (ORDER BY n_rows DESC, value)::INT AS hub_rank
FROM ({_category_counts_sql(c.OUTBOUND_AIRPORT)}) QUALIFY hub_rank <= 10
"""

CARRIERS_PRESENT = f"""
SELECT value AS carrier, outbound.n_rows IS NOT NULL AS on_outbound, back.n_rows IS NOT NULL AS on_return
FROM ({_category_counts_sql(c.OUTBOUND_CARRIER)}) outbound FULL JOIN ({_category_counts_sql(c.RETURN_CARRIER)}) back USING (value)
"""

CATEGORY_VOCABULARY = union_all_sql(LABEL_COLUMNS, _vocabulary_sql)

CATEGORY_DRIFT = union_all_sql(
    (c.FARE_FAMILY, *c.AIRPORTS_AND_CARRIERS), _category_drift_sql
)

DEPARTURE_FREQUENCY = f"""
SELECT side, Id, {_frequency_lookup_sql(c.OUTBOUND_AIRPORT)} AS dep_freq,
    {flag(f"{c.OUTBOUND_AIRPORT} IN (SELECT airport FROM ({TOP_HUBS}))")} AS dep_is_hub
FROM {_offers_subquery_sql([c.OUTBOUND_AIRPORT])}
"""

LOG_FREQUENCIES = f"""
SELECT side, Id, {render_each(c.AIRPORTS_AND_CARRIERS, lambda name: f"ln(1 + {_frequency_lookup_sql(name)})::FLOAT AS {name}")}
FROM {_offers_subquery_sql(c.AIRPORTS_AND_CARRIERS)}
"""

LABEL_CODES = f"""
SELECT side, Id, {render_each(LABEL_COLUMNS, lambda name: f"{_code_lookup_sql(name)} AS {name}")} FROM {_offers_subquery_sql(LABEL_COLUMNS)}
"""

ENCODED_CATEGORIES = f"SELECT side, Id, {render_each(TEXT_FEATURES, _encoded_column_sql)} FROM {_offers_subquery_sql(TEXT_FEATURES)}"
