"""DuckDB SQL reference queries for :mod:`farerank.queries.loading`."""

from farerank import columns as c
from farerank.queries.loading import UNALIGNED_COLUMNS
from farerank.queries.sql_fragments import (
    STORED_TYPES,
    union_train_and_scoring_sql,
    cleaned,
    render_each,
    number,
    union_all_sql,
)
from farerank.sources.schemas import DEFAULT_COLUMN_TYPES

_ALIGNED_COLUMNS = [
    name for name in STORED_TYPES if name not in (*c.NON_FEATURES, *UNALIGNED_COLUMNS)
]
_DOWNCAST_COLUMNS = [
    name for name, dtype in STORED_TYPES.items() if dtype in ("bigint", "double")
]


def _scoring_column_sql(name: str) -> str:
    return (
        f"NULL::{STORED_TYPES[name]} AS {name}"
        if name in (c.LABEL, "isAccess3D")
        else f"{cleaned(name)} AS {name}"
    )


def _value_range_sql(name: str) -> str:
    return f"""SELECT '{name}' AS column_name, '{STORED_TYPES[name]}' AS old_type,
        min({number(name)}) AS min_value, max({number(name)}) AS max_value,
        count(*) FILTER (isinf({name}::DOUBLE)) > 0 AS has_infinity FROM train_offers"""


LOADED_OFFERS = f"""
SELECT 'train' AS side, {render_each(DEFAULT_COLUMN_TYPES, lambda name: f"{cleaned(name)} AS {name}")} FROM train_offers
UNION ALL
SELECT 'scoring', {render_each(DEFAULT_COLUMN_TYPES, _scoring_column_sql)} FROM scoring_offers
"""

SCORING_IDS = "SELECT Id, ranker_id FROM scoring_offers"

ALIGNED_SCORING_OFFERS = f"SELECT Id, ranker_id, {render_each(_ALIGNED_COLUMNS, _scoring_column_sql)} FROM scoring_offers"

NARROWEST_TYPES = f"""
SELECT *, CASE
    WHEN old_type = 'double' THEN if(
        NOT has_infinity AND min_value > -3.4028234663852886e38 AND max_value < 3.4028234663852886e38,
        'float', 'double')
    WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
    WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
    WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
    ELSE 'bigint' END AS new_type
FROM ({union_all_sql(_DOWNCAST_COLUMNS, _value_range_sql)})
"""

SEARCH_SIZES = f"""
SELECT *, count(*) FILTER (is_small) OVER (PARTITION BY side) AS n_small_searches
FROM (
    SELECT side, ranker_id, count(*) AS n_offers, count(*) < 11 AS is_small
    FROM {union_train_and_scoring_sql("ranker_id")} GROUP BY side, ranker_id)
"""

LABEL_VERDICTS = """
SELECT *, CASE WHEN n_invalid > 0 THEN 'invalid' WHEN n_chosen = 0 THEN 'none' WHEN n_chosen > 1 THEN 'several'
    WHEN n_offers = 1 THEN 'no_rival' ELSE 'ok' END AS verdict
FROM (
    SELECT ranker_id, count(*) AS n_offers, count(*) FILTER (selected = 1) AS n_chosen,
        count(*) FILTER (selected NOT IN (0, 1)) AS n_invalid, min(Id) FILTER (selected = 1) AS chosen_id
    FROM train_offers GROUP BY ranker_id)
"""

RANK_VALIDITY = """
WITH sizes AS (SELECT ranker_id, count(*) AS n_rows FROM ranking_template GROUP BY ranker_id),
wanted AS (SELECT ranker_id, unnest(generate_series(1, n_rows)) AS selected FROM sizes),
unheld AS (SELECT * FROM wanted EXCEPT SELECT ranker_id, selected FROM ranking_template)
SELECT ranker_id, n_rows, count(selected) = 0 AS is_valid, count(selected) AS n_absent_ranks,
    min(selected) AS first_absent_rank
FROM sizes LEFT JOIN unheld USING (ranker_id) GROUP BY ranker_id, n_rows
"""

TEMPLATE_STATUS = """
SELECT Id, o.ranker_id, count(t.ranker_id) AS n_template_rows,
    CASE WHEN o.ranker_id IS NULL THEN 'unknown_id' WHEN count(t.ranker_id) = 0 THEN 'not_listed'
        WHEN count(t.ranker_id) > 1 THEN 'repeated' WHEN max(t.ranker_id) <> o.ranker_id THEN 'wrong_search'
        ELSE 'ok' END AS status
FROM scoring_offers o FULL JOIN ranking_template t USING (Id) GROUP BY Id, o.ranker_id
"""
