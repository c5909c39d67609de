"""DuckDB SQL reference queries for the exact (non-approximate) jobs in :mod:`farerank.queries.statistics`."""

from farerank import columns as c
from farerank.queries.features_sql import PRICE_SPREAD
from farerank.queries.sql_fragments import (
    NUMERIC_FEATURES,
    STORED_TYPES,
    cleaned,
    render_each,
    number,
    union_all_sql,
)
from farerank.sources.schemas import SCORING_OFFERS_SCHEMA

_PRUNABLE_COLUMNS = [
    name for name in STORED_TYPES if name not in (c.ID, c.SEARCH_ID, c.LABEL)
]
_SHARED_FEATURES = [
    name for name in NUMERIC_FEATURES if name in SCORING_OFFERS_SCHEMA.names
]
_FEATURE_LIST = f"""(VALUES {render_each(NUMERIC_FEATURES, lambda name: f"({NUMERIC_FEATURES.index(name)}, '{name}')")})"""


def _distinct_count_sql(name: str) -> str:
    return f"""SELECT '{name}' AS column_name, count(*) AS n_distinct, count(*) <= 1 AS dropped
        FROM (SELECT DISTINCT {cleaned(name)} FROM train_offers)"""


def _unpivot_column_sql(name: str) -> str:
    return f"SELECT Id, '{name}' AS feature, {number(name)} AS x FROM train_offers WHERE x IS NOT NULL"


def _numeric_drift_sql(name: str) -> str:
    def summary_sql(side: str) -> str:
        return f"""(SELECT avg((x IS NULL)::INT) AS {side}_null_share, avg(x) AS {side}_mean,
            stddev_samp(x) AS {side}_stddev FROM (SELECT {number(name)} AS x FROM {side}_offers))"""

    return f"SELECT '{name}' AS column_name, * FROM {summary_sql('train')} POSITIONAL JOIN {summary_sql('scoring')}"


DISTINCT_VALUE_COUNTS = union_all_sql(_PRUNABLE_COLUMNS, _distinct_count_sql)

TAXES_CORRELATION = f"""
SELECT count(*) AS n_pairs,
    CASE WHEN count(DISTINCT taxes) > 1 AND count(DISTINCT price_from_median) > 1
        THEN corr(taxes, price_from_median) END AS correlation,
    coalesce(abs(correlation) > 0.95, false) AS drop_taxes
FROM train_offers JOIN ({PRICE_SPREAD}) USING (Id) WHERE isfinite(taxes) AND price_from_median IS NOT NULL
"""

CORRELATION_MATRIX = f"""
WITH features(place, feature) AS {_FEATURE_LIST},
cells AS ({union_all_sql(NUMERIC_FEATURES, _unpivot_column_sql)}),
measured AS (
    SELECT a.feature AS column_a, b.feature AS column_b, count(*) AS n,
        CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN least(abs(corr(a.x, b.x)), 1) END AS abs_correlation
    FROM cells a JOIN cells b USING (Id) GROUP BY a.feature, b.feature)
SELECT column_a, column_b, coalesce(n, 0) AS n_pairs, abs_correlation
FROM (SELECT a.feature AS column_a, b.feature AS column_b FROM features a JOIN features b ON a.place < b.place)
    LEFT JOIN measured USING (column_a, column_b)
"""

REPEATED_COLUMNS = f"""
WITH features(place, feature) AS {_FEATURE_LIST}
SELECT later.feature AS column_name, count(column_a) > 0 AS dropped, arg_min(column_a, earlier.place) AS dropped_for
FROM features later
    LEFT JOIN ({CORRELATION_MATRIX}) ON column_b = later.feature AND abs_correlation >= 0.99
    LEFT JOIN features earlier ON earlier.feature = column_a
GROUP BY later.feature
"""

NUMERIC_DRIFT = union_all_sql(_SHARED_FEATURES, _numeric_drift_sql)
