"""Aggregate model scores and convert them to ranks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farerank import columns as c
from farerank.functions.numbers import finite_or_null
from farerank.operators.frames import require_columns
from farerank.operators.groups import SortOrder, rank_within_groups

SCORED_AT = "scored_at"


def order_by_score(score_column: str = c.SCORE) -> SortOrder:
    """Order by descending score with missing scores last, breaking ties by ascending ``Id``."""
    return SortOrder(finite_or_null(score_column), descending=True)


def order_by_price() -> SortOrder:
    """Return the baseline order that models must beat: ascending price, missing last, ties by ascending ``Id``."""
    return SortOrder(finite_or_null(c.PRICE))


def rank_offers_by(offers: DataFrame, order: SortOrder) -> DataFrame:
    """Add ``predicted_rank``, numbered from 1 to N within each search."""
    require_columns(offers, (c.ID, c.SEARCH_ID), "the offers to rank")
    return rank_within_groups(offers, [c.SEARCH_ID], order, c.RANK).withColumn(
        c.RANK, F.col(c.RANK).cast("int")
    )


def rank_by_score(scored_offers: DataFrame) -> DataFrame:
    """Add each offer's ``predicted_rank`` by descending ``score``."""
    return rank_offers_by(scored_offers, order_by_score())


def attach_scores(offers: DataFrame, scores: DataFrame) -> DataFrame:
    """Left join each offer's highest finite ``score``, which is null if the offer has none."""
    # Aggregating makes the join key provably unique, so Spark can also eliminate the join when the score is unused.
    max_scores = scores.groupBy(c.ID).agg(F.max(finite_or_null(c.SCORE)).alias(c.SCORE))
    return offers.join(max_scores, c.ID, "left")


def get_latest_fold_scores(log: DataFrame, keys: Sequence[str] = (c.ID,)) -> DataFrame:
    """Return the latest timestamp for each offer and fold in a score log, with the highest finite score at that time.

    The score is null if that timestamp has no finite score: a correction supersedes earlier scores even if invalid.
    """
    latest = F.max(F.struct(SCORED_AT, finite_or_null(c.SCORE).alias(c.SCORE)))
    return (
        log.groupBy(*keys, c.FOLD)
        .agg(latest.alias("_latest"))
        .select(*keys, c.FOLD, "_latest.*")
    )


def average_fold_scores(
    fold_scores: DataFrame, keys: Sequence[str] = (c.ID,)
) -> DataFrame:
    """Aggregate one row per offer and fold model into each offer's ``n_folds``, mean ``score`` and ``score_range``."""
    # Sum in sorted order so that offers with the same scores get bit-identical means and tie correctly.
    scores = F.col("_scores")
    return (
        fold_scores.groupBy(*keys)
        .agg(F.sort_array(F.collect_list(c.SCORE)).alias("_scores"))
        .select(
            *keys,
            F.size(scores).alias("n_folds"),
            array_mean(scores).alias(c.SCORE),
            (F.array_max(scores) - F.array_min(scores)).alias("score_range"),
        )
    )


def ensemble_logged_scores(offers: DataFrame, log: DataFrame) -> DataFrame:
    """Return every offer with the mean of the latest scores logged for it by each fold model."""
    return (
        offers.select(c.ID, c.SEARCH_ID)
        .join(average_fold_scores(get_latest_fold_scores(log)), c.ID, "left")
        .fillna(0, "n_folds")
    )


def array_mean(values: Column) -> Column:
    """Return an array's mean, summed left to right, or null if it is empty. It stays finite if the sum overflows."""

    def compute_mean(scale: float) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x / scale)
        return F.try_divide(total, F.size(values)) * scale

    # Dividing by a power of two is exact, and no array is long enough to overflow after scaling down by 2 ** 32.
    return F.coalesce(finite_or_null(compute_mean(1.0)), compute_mean(2.0**32))
