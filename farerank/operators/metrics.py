"""Ranking metrics, chiefly HitRate@3: the fraction of searches where the chosen offer ranks in the top three.

Only searches with more than ten offers are eligible, since almost any ranking of a short list is a hit. A search with
no chosen offer is a miss; if several offers were chosen, the one with the lowest ``Id`` is used.

Every metric is an aggregate of *outcomes*: one row per search, with its ``n_offers`` and its ``chosen_rank``.
"""

from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farerank import columns as c
from farerank.functions.numbers import finite_or_null, share
from farerank.operators.frames import alias_columns, require_columns, union_all
from farerank.operators.groups import (
    Groups,
    SortOrder,
    top_k_per_group,
    transform_groups,
)
from farerank.operators.missing import MISSING_CATEGORY
from farerank.operators.scores import order_by_score, order_by_price
from farerank.sources.storage import materialise

# A hit is a rank of at most TOP_K, in a search of at least MIN_SEARCH_SIZE offers.
TOP_K = 3
MIN_SEARCH_SIZE = 11

SEGMENT_DIMENSIONS = {"company": c.COMPANY_ID, "route": c.ROUTE}


def is_eligible(count_col: str = "n_offers") -> Column:
    """Return whether a search has enough offers to be evaluated."""
    return F.col(count_col) >= MIN_SEARCH_SIZE


def is_hit(rank_col: str = "chosen_rank") -> Column:
    """Return whether the chosen offer ranks in the top three; false if the rank is null."""
    return F.coalesce(F.col(rank_col) <= TOP_K, F.lit(False))


def chosen_id() -> Column:
    """Return an aggregate expression for the lowest ``Id`` among a search's chosen offers."""
    return F.min(F.when(F.col(c.LABEL) == 1, F.col(c.ID)))


def compute_outcomes_from_ranks(ranked_df: DataFrame) -> DataFrame:
    """Compute per-search outcomes from ``ranker_id``, ``selected`` and ``predicted_rank``.

    If there is no ``Id`` column to break ties between several chosen offers, the best-ranked one is used.
    """
    require_columns(ranked_df, (c.SEARCH_ID, c.LABEL, c.RANK), "the ranked offers")
    tie_break = F.when(
        F.col(c.LABEL) == 1, F.col(c.ID if c.ID in ranked_df.columns else c.RANK)
    )
    return (
        ranked_df.filter(F.isnotnull(c.SEARCH_ID))
        .groupBy(c.SEARCH_ID)
        .agg(
            F.count("*").alias("n_offers"),
            F.min_by(c.RANK, tie_break).alias("chosen_rank"),
        )
    )


def compute_outcomes_from_scores(
    scored_df: DataFrame,
    score_col: str = c.SCORE,
    *,
    depth: int = TOP_K,
    keys: Sequence[str] = (c.SEARCH_ID,),
    details: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute per-search outcomes from scored offers. ``chosen_rank`` is null unless it is at most ``depth``.

    Avoids a full ranking: each task emits only the top ``depth`` offers and one partial aggregate per search.
    ``details`` are additional aggregates over each search's offers.
    """
    require_columns(scored_df, (*keys, c.ID, c.LABEL, score_col), "the scored offers")
    scored_df = scored_df.filter(F.isnotnull(c.SEARCH_ID))
    searches_df = scored_df.groupBy(*keys).agg(
        F.count("*").alias("n_offers"),
        chosen_id().alias("chosen_id"),
        *alias_columns(details or {}),
    )
    top_k_df = top_k_per_group(
        scored_df, keys, order_by_score(score_col), depth, "chosen_rank"
    )
    chosen_top_k_df = top_k_df.groupBy(*keys).agg(
        chosen_id().alias("_leader_id"),
        _chosen_offer_value("chosen_rank").alias("_leader_rank"),
    )
    chosen_rank = F.when(
        F.col("_leader_id") == F.col("chosen_id"), F.col("_leader_rank")
    )
    return searches_df.join(chosen_top_k_df, list(keys), "left").select(
        *searches_df.columns, chosen_rank.alias("chosen_rank")
    )


def hit_rate(
    outcomes_df: DataFrame, by: Sequence[str] = (), **details: Column
) -> DataFrame:
    """Compute ``n_searches``, ``n_eligible``, ``n_hits``, ``hit_rate`` and any extra aggregates, overall or ``by`` keys."""
    return (
        outcomes_df.groupBy(*by)
        .agg(
            F.count("*").alias("n_searches"),
            F.count_if(is_eligible()).alias("n_eligible"),
            F.count_if(is_eligible() & is_hit()).alias("n_hits"),
            *alias_columns(details),
        )
        .withColumn("hit_rate", share(F.col("n_hits"), F.col("n_eligible")))
    )


def build_fold_report(
    scored_df: DataFrame, all_offers_df: DataFrame | None = None
) -> DataFrame:
    """Report HitRate@3 of out-of-fold scores: per ``fold``, averaged across folds, and pooled.

    If ``scored_df`` is the result of a join, pass ``all_offers_df`` to avoid recomputing it for hot key detection.
    """

    def add_pooled_and_fold_ranks(groups: Groups, offers_df: DataFrame) -> DataFrame:
        fold_order = SortOrder(
            F.struct(c.FOLD, finite_or_null(c.SCORE).alias(c.SCORE)), descending=True
        )
        return groups.rank(
            groups.rank(offers_df, order_by_score(), "_pooled"), fold_order, "_by_fold"
        )

    def build_scope(name: Column, rank_col: str) -> Column:
        return F.struct(name.alias("scope"), F.col(rank_col).alias("position"))

    offers_df = scored_df.select(c.ID, c.SEARCH_ID, c.LABEL, c.FOLD, c.SCORE).filter(
        F.isnotnull(c.SEARCH_ID)
    )
    scopes = F.array(
        build_scope(F.concat_ws("_", F.lit("fold"), c.FOLD), "_by_fold"),
        build_scope(F.lit("pooled"), "_pooled"),
    )
    outcomes_df = (
        transform_groups(
            offers_df, [c.SEARCH_ID], add_pooled_and_fold_ranks, counted=all_offers_df
        )
        .select(c.ID, c.SEARCH_ID, c.LABEL, F.inline(scopes))
        .groupBy(c.SEARCH_ID, "scope")
        .agg(
            F.count("*").alias("n_offers"),
            (_chosen_offer_value("position") - F.min("position") + 1).alias(
                "chosen_rank"
            ),
        )
    )
    outcomes_df = materialise(outcomes_df, "outcomes")
    is_pooled = F.col("scope") == "pooled"
    per_fold_df = hit_rate(outcomes_df.filter(~is_pooled), by=["scope"])
    mean_df = per_fold_df.agg(
        F.lit("mean").alias("scope"), F.avg("hit_rate").alias("hit_rate")
    )
    pooled_df = hit_rate(outcomes_df.filter(is_pooled), scope=F.lit("pooled"))
    return union_all([per_fold_df, mean_df, pooled_df]).select(
        "scope", "n_eligible", "n_hits", "hit_rate"
    )


def compute_hit_rate_by_segment(
    scored_df: DataFrame, dimensions: Mapping[str, str] = SEGMENT_DIMENSIONS
) -> DataFrame:
    """Compute HitRate@3 for each value of each dimension. A search takes the segment of its lowest-``Id`` offer."""
    first_offer = F.min_by(F.struct(*dimensions.values()), c.ID)
    segments = [
        F.struct(
            F.lit(dimension).alias("dimension"),
            F.coalesce(
                F.col("_first")[name].cast("string"), F.lit(MISSING_CATEGORY)
            ).alias("segment"),
        )
        for dimension, name in dimensions.items()
    ]
    outcomes_df = compute_outcomes_from_scores(
        scored_df, details={"_first": first_offer}
    )
    return hit_rate(
        outcomes_df.select("*", F.inline(F.array(*segments))),
        by=["dimension", "segment"],
    )


def compute_metrics_at_k(scored_df: DataFrame, max_k: int = 10) -> DataFrame:
    """Compute hit rate, mean reciprocal rank and NDCG at each cutoff from 1 to ``max_k``."""
    rank = F.col("chosen_rank")
    gains = {"hit_rate": F.lit(1.0), "mrr": 1 / rank, "ndcg": 1 / F.log2(1 + rank)}

    def build_metrics_row(k: int) -> Column:
        means = {
            name: share(F.sum(F.when(rank <= k, gain)), F.count("*"))
            for name, gain in gains.items()
        }
        return F.struct(
            F.lit(k).alias("k"), F.count("*").alias("n_eligible"), *alias_columns(means)
        )

    eligible_df = compute_outcomes_from_scores(scored_df, depth=max_k).filter(
        is_eligible()
    )
    return eligible_df.agg(
        F.array(*map(build_metrics_row, range(1, max_k + 1))).alias("_rows")
    ).select(F.inline("_rows"))


def compare_with_cheapest(scored_df: DataFrame) -> DataFrame:
    """Compare the chosen offer's rank under the model and the cheapest-first baseline for each eligible search."""

    def add_model_and_baseline_ranks(groups: Groups, offers_df: DataFrame) -> DataFrame:
        return groups.rank(
            groups.rank(offers_df, order_by_score(), "model_rank"),
            order_by_price(),
            "cheapest_rank",
        )

    model_hit = is_hit("model_rank")
    cheapest_hit = is_hit("cheapest_rank")
    outcome = (
        F.when(model_hit & cheapest_hit, "both")
        .when(model_hit, "model_only")
        .when(cheapest_hit, "cheapest_only")
        .otherwise("neither")
    )
    return (
        transform_groups(
            scored_df.select(c.ID, c.SEARCH_ID, c.LABEL, c.PRICE, c.SCORE),
            [c.SEARCH_ID],
            add_model_and_baseline_ranks,
        )
        .groupBy(c.SEARCH_ID)
        .agg(
            F.count("*").alias("n_offers"),
            chosen_id().alias("chosen_id"),
            *(
                _chosen_offer_value(rank_col).cast("int").alias(rank_col)
                for rank_col in ("model_rank", "cheapest_rank")
            ),
        )
        .filter(is_eligible() & F.isnotnull(c.SEARCH_ID))
        .withColumn("outcome", outcome)
    )


def compute_hit_rate_intervals(
    comparison_df: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Compute confidence intervals for both hit rates from :func:`compare_with_cheapest` and for their difference.

    Uses a normal approximation with searches as independent samples. The difference is paired by search, which makes
    its interval narrower than the two separate intervals suggest.
    """
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    model_hit, cheapest_hit = (
        is_hit(rank_col).cast("double") for rank_col in ("model_rank", "cheapest_rank")
    )

    def build_interval(measure: str, value: Column, lower_bound: float) -> Column:
        estimate = F.coalesce(F.avg(value), F.lit(0.0))
        margin = z * F.sqrt(share(F.var_pop(value), F.count("*")))
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count("*").alias("n_eligible"),
            estimate.alias("estimate"),
            F.greatest(estimate - margin, F.lit(lower_bound)).alias("ci_low"),
            F.least(estimate + margin, F.lit(1.0)).alias("ci_high"),
        )

    intervals = F.array(
        build_interval("model", model_hit, 0.0),
        build_interval("cheapest", cheapest_hit, 0.0),
        build_interval("difference", model_hit - cheapest_hit, -1.0),
    )
    return comparison_df.agg(intervals.alias("_rows")).select(F.inline("_rows"))


def _chosen_offer_value(name: str) -> Column:
    """Return an aggregate expression for the chosen offer's value in the given column."""
    return F.min_by(name, F.when(F.col(c.LABEL) == 1, F.col(c.ID)))
