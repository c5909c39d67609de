"""Jobs that score, evaluate, explain and refit the tree ensemble imported from the ``tree_nodes`` table."""

from pyspark.sql import DataFrame, SparkSession

from farerank import columns as c
from farerank.learning.explanation import compute_shap_values
from farerank.learning.importance import split_gains
from farerank.learning.imported import ImportedEnsemble
from farerank.learning.params import RankerParams
from farerank.learning.refit import refit_leaves
from farerank.operators.sampling import DEFAULT_FOLDS
from farerank.operators.scores import rank_by_score
from farerank.queries.inputs import open_tables
from farerank.sources.storage import scratch_path
from farerank.sources.tables import Tables


def score_with_imported_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each scoring offer with the imported ensemble and return its within-search rank as ``selected``."""
    tables = open_tables(spark, data_dir)
    scored_df = ImportedEnsemble.of(tables.tree_nodes, tables.scoring_offers).score(
        tables.scoring_offers
    )
    return rank_by_score(scored_df).withColumnRenamed(c.RANK, c.LABEL)


def imported_tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the imported ensemble's features by split gain, averaged over its five folds."""
    return split_gains(
        open_tables(spark, data_dir).tree_nodes, range(1, DEFAULT_FOLDS + 1)
    )


def imported_tree_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the imported ensemble's training HitRate@3 after each tree, to help choose the number of trees."""
    tables = open_tables(spark, data_dir)
    return ImportedEnsemble.of(tables.tree_nodes, tables.train_offers).learning_curve(
        tables.train_offers
    )


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the imported ensemble's SHAP values for each scoring offer, with training offers as background data."""
    tables = open_tables(spark, data_dir)
    return compute_shap_values(
        tables.tree_nodes, tables.scoring_offers, background=tables.train_offers
    )


def refit_imported_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: RankerParams = RankerParams(),
) -> DataFrame:
    """Refit the imported ensemble's leaf values on the training offers and return each leaf's offer count and value.

    The refitted ensemble is written to the ``tree_nodes`` table in ``output_dir``.
    """
    tables = open_tables(spark, data_dir)
    output_tables = Tables(spark, output_dir or scratch_path(spark, "refitted"))
    refitted_df = refit_leaves(tables.tree_nodes, tables.train_offers, params)
    refitted_df.drop("n_offers").write.parquet(output_tables.path("tree_nodes"))
    return refitted_df.filter("feature IS NULL").select(
        "node_id", c.FOLD, "tree_no", "n_offers", "leaf_value"
    )
