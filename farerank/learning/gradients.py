"""Compute LambdaRank gradients as a DataFrame, so that any regression learner can boost an existing ranker.

See :mod:`farerank.learning.objective` for their definition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farerank import columns as c
from farerank.functions.numbers import finite_or_null, sigmoid, share
from farerank.learning.bands import gradients_in_bands
from farerank.learning.objective import MAX_CHOSEN
from farerank.learning.pairs import IS_CHOSEN
from farerank.operators.groups import Groups, transform_groups
from farerank.operators.scores import order_by_score
from farerank.operators.skew import HotKeys
from farerank.sources.storage import materialise_with_metrics


def compute_lambdarank_gradients(scored_df: DataFrame) -> DataFrame:
    """Compute each offer's ``gradient`` and ``hessian`` from its label and ``score``. Missing scores count as 0."""
    score = F.coalesce(finite_or_null(c.SCORE), F.lit(0.0))
    offers = scored_df.select(
        c.ID,
        c.SEARCH_ID,
        F.col(c.LABEL).eqNullSafe(1).alias(IS_CHOSEN),
        score.alias(c.SCORE),
    )
    hot_keys = HotKeys.find(offers.filter(IS_CHOSEN), [c.SEARCH_ID], MAX_CHOSEN)
    if not hot_keys:
        return _pair_by_pair(offers)
    regular_df, skewed_df = hot_keys.split(offers)
    materialised_df, (n_offers,) = materialise_with_metrics(
        skewed_df, "crowded", [F.count("*")]
    )
    gradients_df = _pair_by_pair(regular_df)
    return gradients_df.union(
        gradients_in_bands(materialised_df, [c.SEARCH_ID], n_offers).select(
            *gradients_df.columns
        )
    )


def _dcg_discount(rank: Column) -> Column:
    return 1 / F.log2(1 + rank)


def _pair_by_pair(offers: DataFrame) -> DataFrame:
    """Compute pairwise gradients for searches with at most ``MAX_CHOSEN`` positives, which fit in a per-row array."""

    def attach_positives(groups: Groups, df: DataFrame) -> DataFrame:
        ranked_df = groups.rank(df, order_by_score(), "rank").withColumn(
            "discount", _dcg_discount(F.col("rank"))
        )
        positive_struct = F.when(F.col(IS_CHOSEN), F.struct(c.ID, c.SCORE, "discount"))
        return groups.aggregate(ranked_df, partners=F.collect_list(positive_struct))

    ideal_discounts = F.transform("partners", lambda _, index: _dcg_discount(index + 1))
    ideal_dcg = F.aggregate(
        ideal_discounts, F.lit(0.0), lambda acc, discount: acc + discount
    )
    pairs_df = transform_groups(offers, [c.SEARCH_ID], attach_positives).select(
        "*",
        ideal_dcg.alias("ideal"),
        F.explode_outer(F.when(~F.col(IS_CHOSEN), F.col("partners"))).alias("partner"),
    )
    positive = F.col("partner")
    delta_dcg = F.abs(positive["discount"] - F.col("discount"))
    inversion_prob = sigmoid(F.col(c.SCORE) - positive[c.SCORE])
    factors = {
        "push": inversion_prob,
        "curvature": inversion_prob * (1 - inversion_prob),
    }
    pair_members = F.array(
        F.struct(c.ID, IS_CHOSEN),
        F.struct(positive[c.ID].alias(c.ID), F.lit(True).alias(IS_CHOSEN)),
    )
    gradient = F.sum(F.when(F.col(IS_CHOSEN), F.col("push")).otherwise(-F.col("push")))
    return (
        pairs_df.withColumns(
            {
                name: share(factor * delta_dcg, F.col("ideal"))
                for name, factor in factors.items()
            }
        )
        .select(c.SEARCH_ID, *factors, F.inline(pair_members))
        .filter(F.isnotnull(c.ID))
        .groupBy(c.ID, c.SEARCH_ID)
        .agg(gradient.alias("gradient"), F.sum("curvature").alias("hessian"))
    )
