"""Jobs that load, sample and audit the offer tables."""

import sys
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farerank import columns as c
from farerank.operators import audits, sampling
from farerank.operators.frames import union_train_and_scoring
from farerank.operators.lookups import Lookup
from farerank.operators.schema import NarrowTypes, align_features
from farerank.queries.inputs import load_offer_tables, open_tables
from farerank.session import run_concurrently
from farerank.sources.storage import scratch_path

# Training columns excluded from schema alignment because scoring offers are not required to have them.
UNALIGNED_COLUMNS = (*c.TRAVELLER_PROFILE, c.FREQUENT_FLYER, "free_cancel")


def _print_small_search_count(count: int) -> None:
    print(f"Training searches too small for the metric: {count}", file=sys.stderr)


def load_offers(
    spark: SparkSession,
    data_dir: str,
    report: Callable[[int], object] = _print_small_search_count,
) -> DataFrame:
    """Load the default columns of all training and scoring offers, unparsed, with missing numeric values as null.

    ``report`` is called with the number of training searches too small for the metric. The default prints to stderr.
    """
    offer_tables = load_offer_tables(spark, data_dir)
    report(offer_tables.count_small_searches())
    return union_train_and_scoring(offer_tables.train, offer_tables.scoring)


def scan_scoring_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offer and search IDs that a ranking must cover, reading only those two columns."""
    return load_offer_tables(spark, data_dir).scoring_ids


def sample_searches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.5,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Report which searches a seeded sample keeps in each table. Write both samples to ``output_dir``, if given."""
    tables = open_tables(spark, data_dir)
    if output_dir:
        tables.write_offers(
            output_dir,
            lambda offers_df: sampling.sample_searches(offers_df, fraction, seed),
        )
    offer_dfs = (tables.train_offers, tables.scoring_offers)
    report_tasks = (
        partial(sampling.sampling_report, df, fraction, seed) for df in offer_dfs
    )
    return union_train_and_scoring(*run_concurrently(spark, *report_tasks))


def group_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training offer to a cross-validation fold. Folds are grouped by search and balanced by row count."""
    offers_df = open_tables(spark, data_dir).train_offers.select(c.ID, c.SEARCH_ID)
    return Lookup.of(sampling.compute_search_folds(offers_df)).join(
        offers_df, [c.SEARCH_ID]
    )


def align_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the scoring offers to the training table's feature columns, resolving any schema drift."""
    tables = open_tables(spark, data_dir)
    return align_features(
        tables.scoring_offers, tables.train_offers, drop=UNALIGNED_COLUMNS
    )


def narrow_numeric_types(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the training offers downcast to the narrowest numeric types, and report each column's range and type."""
    train_df = open_tables(spark, data_dir).train_offers
    downcaster = NarrowTypes.fit(train_df)
    downcaster.transform(train_df).write.parquet(
        output_path or scratch_path(spark, "narrowed-offers")
    )
    return downcaster.report


def group_size_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offers per search in both tables and flag searches that are too small for the metric."""
    tables = open_tables(spark, data_dir)
    return union_train_and_scoring(
        *map(audits.audit_search_sizes, (tables.train_offers, tables.scoring_offers))
    )


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each training search has exactly one selected offer, at least one other, and only valid labels."""
    return audits.audit_labels(open_tables(spark, data_dir).train_offers)


def validate_rank_permutation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each search's ranks in the ranking template are a permutation of 1 to N."""
    return audits.validate_ranks(open_tables(spark, data_dir).ranking_template)


def reconcile_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each scoring offer appears exactly once in the ranking template, with a matching search ID."""
    tables = open_tables(spark, data_dir)
    return audits.reconcile_template(tables.scoring_offers, tables.ranking_template)
