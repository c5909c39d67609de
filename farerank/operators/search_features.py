"""Features that compare an offer with the other offers in the same search.

Travellers choose among the offers they are shown, so an offer's relative position within its search is more
informative than its price or duration alone.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farerank import columns as c
from farerank.functions.numbers import to_finite_double, to_flag
from farerank.operators.frames import alias_columns
from farerank.operators.groups import Groups, SortOrder, transform_groups

SearchStatGetter = Callable[[str], Column]

# An offer's rank within its search, and summary statistics of the search's values.
_SEARCH_STAT_NAMES = (
    "position",
    "mean_position",
    "n_values",
    "n_offers",
    "lowest",
    "highest",
    "lower_middle",
    "upper_middle",
)


@dataclass(frozen=True)
class SearchFeatureSpec:
    """A numeric ``column`` and a function that builds ``features`` from its value and per-search statistics."""

    column: str
    features: Callable[[Column, SearchStatGetter], dict[str, Column]]

    @property
    def value(self) -> Column:
        """The value to compare, as a finite double. Null for offers without a search ID."""
        return _nullify_without_search(to_finite_double(self.column))


def add_search_features(
    offers: DataFrame, *specs: SearchFeatureSpec, n_offers: int | None = None
) -> DataFrame:
    """Add the features of all specs in a single shuffle, sized for ``n_offers`` if given.

    Offers with a null search ID have no group to compare against, so their flags are 0 and other features are null.
    """

    def derive_features(groups: Groups, df: DataFrame) -> DataFrame:
        for spec in specs:
            features = spec.features(spec.value, _temp_column)
            df = _add_search_stats(groups, df, spec.value).withColumns(features)
        return df.drop(*(f"_{name}" for name in _SEARCH_STAT_NAMES))

    def derive_features_unpivoted(groups: Groups, df: DataFrame) -> DataFrame:
        """Unpivot the values of all specs to sort only IDs and values in one pass, then join the statistics back."""
        values = F.posexplode(F.array(*(spec.value for spec in specs))).alias(
            "_nth", "_compared"
        )
        stats_df = _add_search_stats(
            groups.split_by("_nth"),
            df.select(c.ID, c.SEARCH_ID, values),
            F.col("_compared"),
        )
        stats_struct = F.struct(
            *alias_columns({name: _temp_column(name) for name in _SEARCH_STAT_NAMES})
        )
        pivot_exprs = {
            f"_standing_{n}": F.max(F.when(F.col("_nth") == n, stats_struct))
            for n in range(len(specs))
        }
        features = {}
        for spec, name in zip(specs, pivot_exprs):
            features |= spec.features(spec.value, F.col(name).getField)
        return (
            df.join(stats_df.groupBy(c.ID).agg(*alias_columns(pivot_exprs)), c.ID)
            .withColumns(features)
            .drop(*pivot_exprs)
        )

    return transform_groups(
        offers,
        [c.SEARCH_ID],
        derive_features,
        derive_oversized=derive_features_unpivoted,
        n_rows=n_offers,
    )


def _build_price_features(
    price: Column, standing: SearchStatGetter
) -> dict[str, Column]:
    price_rank = F.when(price.isNotNull(), standing("position"))
    return {
        "group_size": _nullify_without_search(standing("n_offers")),
        "price_rank": price_rank.cast("int"),
        "totalPrice_rank_in_group": F.try_divide(price_rank, standing("n_offers")),
        "price_pct_rank": F.try_divide(standing("mean_position"), standing("n_values")),
        "price_from_median": price
        - (standing("lower_middle") / 2 + standing("upper_middle") / 2),
        "is_cheapest": to_flag(price == standing("lowest")),
        "is_most_expensive": to_flag(price == standing("highest")),
    }


def _build_duration_features(
    minutes: Column, standing: SearchStatGetter
) -> dict[str, Column]:
    return {
        "duration_rank": standing("mean_position"),
        "duration_pct_rank": F.try_divide(
            standing("mean_position"), standing("n_values")
        ),
        "duration_diff_from_min": minutes - standing("lowest"),
    }


# Search size, price rank, difference from the median price, and cheapest and most expensive flags.
PRICE_FEATURE_SPEC = SearchFeatureSpec(c.PRICE, _build_price_features)

# Duration rank with ties averaged, and difference from the shortest duration in the search.
DURATION_FEATURE_SPEC = SearchFeatureSpec("total_duration", _build_duration_features)


def _add_search_stats(groups: Groups, df: DataFrame, value: Column) -> DataFrame:
    midpoint = F.col("_n_ranked") / 2
    middle_value = F.when(F.col("_position").between(midpoint, midpoint + 1), value)
    # Values are counted twice, so that features that use neither a rank nor the median need only one window.
    return groups.rank(
        df,
        SortOrder(value),
        "_position",
        "_mean_position",
        "_n_ranked",
        _n_values=F.count(value),
        _n_offers=F.count("*"),
        _lowest=F.min(value),
        _highest=F.max(value),
        _lower_middle=F.min(middle_value),
        _upper_middle=F.max(middle_value),
    ).drop("_n_ranked")


def _temp_column(name: str) -> Column:
    return F.col(f"_{name}")


def _nullify_without_search(value: Column) -> Column:
    return F.when(F.isnotnull(c.SEARCH_ID), value)
