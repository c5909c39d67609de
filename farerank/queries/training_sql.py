"""DuckDB SQL equivalents of the :mod:`farerank.queries.training` queries that require no model training."""

from farerank.queries.sql_fragments import finite_or_null

PAIRWISE_GRADIENTS = f"""
WITH ranked AS (
    SELECT Id, ranker_id, selected = 1 AS chosen, coalesce({finite_or_null("score")}, 0) AS s,
        1 / log2(1 + row_number() OVER (PARTITION BY ranker_id ORDER BY s DESC, Id)) AS d
    FROM train_offers LEFT JOIN holdout_scores USING (Id)),
ideals AS (
    SELECT ranker_id, sum(d) AS ideal
    FROM (SELECT ranker_id, 1 / log2(1 + row_number() OVER (PARTITION BY ranker_id)) AS d FROM ranked WHERE chosen)
    GROUP BY ranker_id),
pairs AS (
    SELECT unnest([c.Id, u.Id]) AS Id, unnest([1, -1]) AS direction, 1 / (1 + exp(least(c.s - u.s, 700))) AS p,
        abs(c.d - u.d) / ideal AS w
    FROM ranked c JOIN ranked u USING (ranker_id) JOIN ideals USING (ranker_id) WHERE c.chosen AND NOT u.chosen)
SELECT Id, ranker_id, coalesce(sum(direction * p * w), 0) AS gradient, coalesce(sum(p * (1 - p) * w), 0) AS hessian
FROM ranked LEFT JOIN pairs USING (Id) GROUP BY Id, ranker_id
"""
