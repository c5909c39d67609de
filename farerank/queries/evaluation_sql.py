"""DuckDB SQL reference queries for :mod:`farerank.queries.evaluation`."""

from farerank.queries.sql_fragments import (
    HIT_RATE_COLUMNS,
    OUTCOME_COLUMNS,
    finite_or_null,
)

RANKED_OFFERS = f"""(
    SELECT o.*, {finite_or_null("s.score")} AS score,
        row_number() OVER (offers ORDER BY {finite_or_null("s.score")} DESC NULLS LAST, Id)::INT AS predicted_rank,
        row_number() OVER (offers ORDER BY {finite_or_null("totalPrice")} NULLS LAST, Id)::INT AS price_place
    FROM train_offers o LEFT JOIN holdout_scores s USING (Id) WINDOW offers AS (PARTITION BY ranker_id))"""

_OUTCOMES = f"""(
    SELECT {OUTCOME_COLUMNS}, first(companyID ORDER BY Id) AS company, first(searchRoute ORDER BY Id) AS route
    FROM {RANKED_OFFERS} GROUP BY ranker_id)"""

RANKS_BY_SCORE = f"SELECT Id, ranker_id, score, predicted_rank FROM {RANKED_OFFERS}"

ENSEMBLE_SCORES = f"""
WITH latest AS (
    SELECT Id, {finite_or_null("score")} AS kept FROM score_log
    QUALIFY row_number() OVER (PARTITION BY Id, fold ORDER BY scored_at DESC, kept DESC NULLS LAST) = 1)
SELECT Id, ranker_id, count(kept)::INT AS n_folds, avg(kept) AS score, max(kept) - min(kept) AS score_range
FROM scoring_offers LEFT JOIN latest USING (Id) GROUP BY Id, ranker_id
"""

FINAL_RANKING = f"""
SELECT Id, ranker_id, row_number() OVER (PARTITION BY ranker_id ORDER BY score DESC NULLS LAST, Id)::INT AS selected
FROM ({ENSEMBLE_SCORES})
"""

CHEAPEST_FIRST_HIT_RATE = f"""
SELECT count(*) AS n_searches, {HIT_RATE_COLUMNS}
FROM (
    SELECT count(*) AS n_offers, arg_min(price_place, Id) FILTER (selected = 1) AS chosen_rank
    FROM {RANKED_OFFERS} GROUP BY ranker_id)
"""

MODEL_HIT_RATE = f"SELECT count(*) AS n_searches, {HIT_RATE_COLUMNS} FROM {_OUTCOMES}"

FOLD_HIT_RATES = f"""
WITH scoped AS (
    SELECT Id, ranker_id, selected, {finite_or_null("score")} AS score, unnest(['fold_' || fold, 'pooled']) AS scope
    FROM train_offers JOIN holdout_scores USING (Id)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY scope, ranker_id ORDER BY score DESC NULLS LAST, Id) AS predicted_rank
    FROM scoped),
outcomes AS (SELECT scope, {OUTCOME_COLUMNS} FROM ranked GROUP BY scope, ranker_id),
folds AS (SELECT scope, {HIT_RATE_COLUMNS} FROM outcomes WHERE scope <> 'pooled' GROUP BY scope)
SELECT * FROM folds
UNION ALL SELECT 'mean', NULL, NULL, avg(hit_rate) FROM folds
UNION ALL SELECT 'pooled', {HIT_RATE_COLUMNS} FROM outcomes WHERE scope = 'pooled'
"""

SEGMENT_HIT_RATES = f"""
SELECT dimension, coalesce(segment, 'missing') AS segment, count(*) AS n_searches, {HIT_RATE_COLUMNS}
FROM (
    SELECT *, unnest(['company', 'route']) AS dimension, unnest([company::VARCHAR, route]) AS segment FROM {_OUTCOMES})
GROUP BY 1, 2
"""

METRICS_AT_K = f"""
WITH eligible AS (SELECT chosen_rank AS r FROM {_OUTCOMES} WHERE n_offers > 10),
shown AS (SELECT unnest(generate_series(1, 10))::INT AS k, count(*) AS n_eligible FROM eligible)
SELECT k, n_eligible, count(r) / greatest(n_eligible, 1) AS hit_rate,
    coalesce(sum(1 / r), 0) / greatest(n_eligible, 1) AS mrr,
    coalesce(sum(1 / log2(1 + r)), 0) / greatest(n_eligible, 1) AS ndcg
FROM shown LEFT JOIN eligible ON r <= k GROUP BY k, n_eligible
"""

MODEL_AGAINST_CHEAPEST = f"""
SELECT *, CASE WHEN model_rank <= 3 AND cheapest_rank <= 3 THEN 'both' WHEN model_rank <= 3 THEN 'model_only'
    WHEN cheapest_rank <= 3 THEN 'cheapest_only' ELSE 'neither' END AS outcome
FROM (
    SELECT ranker_id, count(*) AS n_offers, min(Id) FILTER (selected = 1) AS chosen_id,
        arg_min(predicted_rank, Id) FILTER (selected = 1) AS model_rank,
        arg_min(price_place, Id) FILTER (selected = 1) AS cheapest_rank
    FROM {RANKED_OFFERS} GROUP BY ranker_id HAVING count(*) > 10)
"""

HIT_RATE_INTERVALS = f"""
WITH hits AS (
    SELECT coalesce(model_rank <= 3, false)::INT AS model, coalesce(cheapest_rank <= 3, false)::INT AS cheapest,
        model - cheapest AS difference
    FROM ({MODEL_AGAINST_CHEAPEST})),
summary AS (
    SELECT measure, lowest, count(x) AS n_eligible, coalesce(avg(x), 0) AS estimate,
        coalesce(1.959963984540054 * sqrt(var_pop(x) / count(x)), 0) AS margin
    FROM (VALUES ('model', 0), ('cheapest', 0), ('difference', -1)) measures(measure, lowest)
        LEFT JOIN hits UNPIVOT (x FOR measure IN (model, cheapest, difference)) USING (measure)
    GROUP BY measure, lowest)
SELECT measure, n_eligible, estimate, greatest(estimate - margin, lowest) AS ci_low,
    least(estimate + margin, 1) AS ci_high
FROM summary
"""
