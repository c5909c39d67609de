"""Grouped sampling and cross-validation folds that keep all offers of a search together."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farerank import columns as c
from farerank.operators.groups import SortOrder, add_global_row_number
from farerank.operators.lookups import Lookup
from farerank.sources.storage import materialise

DEFAULT_SEED = 42
DEFAULT_FOLDS = 5


def sample_searches(
    offers: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all offers of exactly ``floor(searches * fraction)`` searches, filtering them without a shuffle."""
    if fraction == 1:
        return offers
    is_sampled, _ = _build_sample_filter(_materialise_searches(offers), fraction, seed)
    return offers.filter(is_sampled)


def sampling_report(
    offers: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Report each search's offer count and how many of its offers :func:`sample_searches` keeps."""
    searches = _materialise_searches(offers)
    is_sampled, n_sampled = _build_sample_filter(searches, fraction, seed)
    return searches.withColumns(
        {
            "n_kept": F.when(is_sampled, F.col("n_offers")).otherwise(0),
            "n_drawn": F.lit(n_sampled).cast("bigint"),
        }
    )


def compute_search_folds(offers: DataFrame, n_folds: int = DEFAULT_FOLDS) -> DataFrame:
    """Return each search with its ``n_offers`` and a ``fold`` from 1 to ``n_folds``.

    Searches are sorted by descending size and assigned to folds in snake order (1, 2, 3, 3, 2, 1, 1, ...), so
    the row counts of any two folds differ by at most the size of the largest search.
    """
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {n_folds}")
    largest_first = SortOrder(F.col("n_offers"), descending=True, tie_break=c.SEARCH_ID)
    cycle_index = (F.col("_position") - 1) % (2 * n_folds)
    fold = F.least(cycle_index + 1, 2 * n_folds - cycle_index).cast("int")
    numbered_df = add_global_row_number(
        _materialise_searches(offers), largest_first, "_position"
    )
    return numbered_df.select(c.SEARCH_ID, "n_offers", fold.alias(c.FOLD))


def build_fold_lookup(offers: DataFrame, n_folds: int = DEFAULT_FOLDS) -> Lookup:
    """Materialise each search's ``fold`` from :func:`compute_search_folds` as a lookup for joining to narrow rows."""
    return Lookup.of(compute_search_folds(offers, n_folds).drop("n_offers"))


def assign_folds(offers: DataFrame, n_folds: int = DEFAULT_FOLDS) -> DataFrame:
    """Set each offer's ``fold`` to the one that :func:`compute_search_folds` assigns to its search."""
    return join_folds(offers, build_fold_lookup(offers, n_folds))


def join_folds(
    offers: DataFrame, fold_lookup: Lookup, counted: DataFrame | None = None
) -> DataFrame:
    """Set each offer's ``fold`` from ``fold_lookup`` by search ID. ``counted`` is passed to :meth:`Lookup.join`."""
    return fold_lookup.join(offers.drop(c.FOLD), [c.SEARCH_ID], counted=counted)


def _materialise_searches(offers: DataFrame) -> DataFrame:
    searches = (
        offers.filter(F.isnotnull(c.SEARCH_ID))
        .groupBy(c.SEARCH_ID)
        .agg(F.count("*").alias("n_offers"))
    )
    return materialise(searches, "searches")


def _build_sample_filter(
    searches: DataFrame, fraction: float, seed: int
) -> tuple[Column, int]:
    """Return a predicate that matches the sampled searches, and the sample size.

    Searches are ordered by a seeded hash of their ID and the lowest are selected, so the predicate only needs
    the hash and ID of the last sampled search as a cutoff.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must be between 0 and 1, not {fraction}")
    # Use exact arithmetic, because 100 * 0.29 is just below 29 in floating point.
    n_sampled = math.floor(searches.count() * Fraction(str(fraction)))
    if n_sampled == 0:
        return F.lit(False), 0
    search_hash = F.xxhash64(F.lit(seed).cast("bigint"), c.SEARCH_ID)
    cutoff_hash, cutoff_search_id = (
        add_global_row_number(
            searches, SortOrder(search_hash, tie_break=c.SEARCH_ID), "_position"
        )
        .filter(F.col("_position") == n_sampled)
        .select(search_hash, c.SEARCH_ID)
        .first()
    )
    within_cutoff = (search_hash < cutoff_hash) | (
        (search_hash == cutoff_hash) & (F.col(c.SEARCH_ID) <= cutoff_search_id)
    )
    return F.isnotnull(c.SEARCH_ID) & within_cutoff, n_sampled
