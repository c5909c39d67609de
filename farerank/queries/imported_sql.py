"""DuckDB SQL reference queries for :mod:`farerank.queries.imported`."""

from farerank.queries.sql_fragments import (
    HIT_RATE_COLUMNS,
    OUTCOME_COLUMNS,
    render_each,
    finite_or_null,
    number,
    union_all_sql,
)
from farerank.sources.schemas import (
    BIGINT,
    DOUBLE,
    SCORING_OFFERS_SCHEMA,
    TRAIN_OFFERS_SCHEMA,
)

_FOLDS = range(1, 6)


def _leaf_sums_sql(table: str) -> str:
    """Build a recursive subquery that traverses every tree and sums leaf values per offer and ``tree_no``."""
    schema = TRAIN_OFFERS_SCHEMA if table == "train_offers" else SCORING_OFFERS_SCHEMA
    numeric_columns = [
        field.name for field in schema if field.dataType in (BIGINT, DOUBLE)
    ]
    unpivot_sql = union_all_sql(
        numeric_columns,
        lambda name: f"SELECT Id, '{name}' AS feature, {number(name)} AS x FROM {table}",
    )
    return f"""(
        WITH RECURSIVE cells AS MATERIALIZED ({unpivot_sql}),
        walk AS (
            SELECT Id, unnest((SELECT list(DISTINCT {{fold: fold, tree_no: tree_no}}) FROM tree_nodes),
                recursive := true), 1::BIGINT AS node_no
            FROM {table}
            UNION ALL
            SELECT Id, fold, tree_no, 2 * walk.node_no + if(coalesce(x <= {finite_or_null("threshold")}, missing_left), 0, 1)
            FROM walk JOIN tree_nodes USING (fold, tree_no, node_no) LEFT JOIN cells USING (Id, feature)
            WHERE feature IS NOT NULL)
        SELECT Id, tree_no, coalesce(sum({finite_or_null("leaf_value")}) FILTER (feature IS NULL), 0) AS leaves
        FROM walk LEFT JOIN tree_nodes USING (fold, tree_no, node_no) GROUP BY Id, tree_no)"""


_N_FOLDS = "(SELECT greatest(count(DISTINCT fold), 1) FROM tree_nodes)"

IMPORTED_SCORES = f"""
SELECT *, row_number() OVER (PARTITION BY ranker_id ORDER BY score DESC, Id)::INT AS selected
FROM (
    SELECT Id, ranker_id, coalesce(sum(leaves), 0) / {_N_FOLDS} AS score
    FROM scoring_offers LEFT JOIN {_leaf_sums_sql("scoring_offers")} USING (Id) GROUP BY Id, ranker_id)
"""

SPLIT_GAINS = f"""
SELECT *, row_number() OVER (ORDER BY average DESC, feature)::INT AS importance_rank
FROM (
    SELECT feature,
        {render_each(_FOLDS, lambda fold: f"coalesce(sum({finite_or_null('gain')}) FILTER (fold = {fold}), 0) AS fold_{fold}")},
        ({render_each(_FOLDS, lambda fold: f"fold_{fold}", " + ")}) / 5 AS average, count(*) AS n_splits
    FROM tree_nodes WHERE feature IS NOT NULL AND fold BETWEEN 1 AND 5 GROUP BY feature)
"""

LEARNING_CURVE = f"""
WITH staged AS (
    SELECT Id, tree_no, sum(leaves) OVER (PARTITION BY Id ORDER BY tree_no) / {_N_FOLDS} AS score
    FROM {_leaf_sums_sql("train_offers")}),
ranked AS (
    SELECT Id, ranker_id, selected, tree_no,
        row_number() OVER (PARTITION BY tree_no, ranker_id ORDER BY score DESC, Id) AS predicted_rank
    FROM staged JOIN train_offers USING (Id)),
curve AS (
    SELECT tree_no, {HIT_RATE_COLUMNS}, row_number() OVER (ORDER BY tree_no) AS step
    FROM (SELECT tree_no, {OUTCOME_COLUMNS} FROM ranked GROUP BY tree_no, ranker_id) GROUP BY tree_no),
waiting AS (SELECT *, step - arg_max(step, [n_hits, -step]) OVER (ORDER BY step) AS since_best FROM curve)
SELECT tree_no, n_eligible, n_hits, hit_rate, row_number() OVER (ORDER BY n_hits DESC, step) = 1 AS is_best
FROM waiting WHERE step <= coalesce((SELECT min(step) FROM waiting WHERE since_best >= 50), step)
"""
