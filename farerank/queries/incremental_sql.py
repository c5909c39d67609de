"""DuckDB SQL reference queries that compute the final tables of :mod:`farerank.queries.incremental` in one batch."""

from farerank import columns as c
from farerank.queries.categories_sql import CATEGORY_COUNTS
from farerank.queries.evaluation_sql import ENSEMBLE_SCORES, RANKED_OFFERS
from farerank.queries.features_sql import PRICE_RANKS, PRICE_SPREAD
from farerank.queries.imported_sql import IMPORTED_SCORES
from farerank.queries.sql_fragments import (
    HIT_RATE_COLUMNS,
    OUTCOME_COLUMNS,
    render_each,
    finite_or_null,
    local_time,
    minutes,
)

_PARSE_EXPRESSIONS = {name: local_time(name) for name in c.LEG_TIMES} | {
    name: minutes(name) for name in c.LEG_DURATIONS
}

PRICE_FEATURES = f"""
SELECT Id, ranker_id, group_size, price_rank, price_from_median, is_cheapest
FROM ({PRICE_RANKS}) JOIN ({PRICE_SPREAD}) USING (Id, ranker_id)
"""

CLEAN_OFFERS = f"""
SELECT Id, ranker_id, requestDate, {render_each(_PARSE_EXPRESSIONS, lambda name: f"{_PARSE_EXPRESSIONS[name]} AS {name}")},
    {finite_or_null("totalPrice")} AS totalPrice,
    {render_each(_PARSE_EXPRESSIONS, lambda name: f"({name} IS NOT NULL AND {_PARSE_EXPRESSIONS[name]} IS NULL)::INT", " + ")} AS n_unparsed
FROM scoring_offers
"""

SEARCH_STATS = f"""
SELECT ranker_id, count(*) AS n_offers, count(price) AS n_priced, min(price) AS min_price, max(price) AS max_price,
    first(Id ORDER BY price, Id) FILTER (price IS NOT NULL) AS cheapest_id, count(*) > 10 AS is_eligible
FROM (SELECT Id, ranker_id, {finite_or_null("totalPrice")} AS price FROM scoring_offers) GROUP BY ranker_id
"""

ENCODED_CATEGORY_COUNTS = (
    f"SELECT *, ln(1 + n_rows) AS encoded FROM ({CATEGORY_COUNTS})"
)

LOGGED_RANKING = f"""
SELECT Id, ranker_id, score,
    row_number() OVER (PARTITION BY ranker_id ORDER BY score DESC NULLS LAST, Id)::INT AS selected
FROM ({ENSEMBLE_SCORES}) WHERE Id IN (SELECT Id FROM score_log)
"""

SHORTLISTS = f"SELECT ranker_id, selected AS place, Id, score FROM ({IMPORTED_SCORES}) WHERE selected <= 3"

DAILY_HIT_RATES = f"""
SELECT request_day, count(*) AS n_searches, {HIT_RATE_COLUMNS}
FROM (SELECT min(requestDate)::DATE AS request_day, {OUTCOME_COLUMNS} FROM {RANKED_OFFERS} GROUP BY ranker_id)
WHERE request_day IS NOT NULL GROUP BY request_day
"""
