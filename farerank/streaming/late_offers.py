"""Incremental updates to stored within-search price features for batches of new and late-arriving offers."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farerank import columns as c
from farerank.operators.search_features import PRICE_FEATURE_SPEC, add_search_features
from farerank.sources.keyed_table import KeyedTable
from farerank.sources.storage import short_lived_tables

PRICE_FEATURES_SCHEMA = (
    "Id bigint, ranker_id string, totalPrice double, group_size bigint, price_rank int, price_from_median double, "
    "is_cheapest tinyint"
)

_INPUT_COLUMNS = (c.ID, c.SEARCH_ID, c.PRICE)


def get_price_feature_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Return the price feature table. It also stores prices, as a late offer requires recomputing its whole search."""
    return KeyedTable(
        spark, table_dir, PRICE_FEATURES_SCHEMA, [c.ID], placed_by=[c.SEARCH_ID]
    )


def upsert_offers(table: KeyedTable, batch_df: DataFrame) -> None:
    """Upsert a batch of offers by ``Id`` and recompute features for the affected searches only.

    The upsert is atomic, and idempotent if a batch is redelivered. An offer's price may change, but its
    search ID must not.
    """
    incoming_df = batch_df.select(*_INPUT_COLUMNS)
    with short_lived_tables(batch_df.sparkSession):
        existing_df = table.read(matching=incoming_df).select(*_INPUT_COLUMNS)
        merged_df = existing_df.join(incoming_df, c.ID, "left_anti").unionByName(
            incoming_df
        )
        table.upsert(
            add_search_features(merged_df, PRICE_FEATURE_SPEC), table.next_version()
        )


def backfill(table: KeyedTable, offers_df: DataFrame, n_batches: int) -> None:
    """Upsert historical offers in roughly equal-sized batches by ascending ``Id``, which is their arrival order."""
    probabilities = [i / n_batches for i in range(1, n_batches)]
    boundaries = (
        [
            int(quantile)
            for quantile in offers_df.approxQuantile(
                c.ID, probabilities, relativeError=0.01
            )
        ]
        if probabilities
        else []
    )
    for lower_bound, upper_bound in pairwise([None, *boundaries, None]):
        batch_df = (
            offers_df
            if lower_bound is None
            else offers_df.filter(F.col(c.ID) >= lower_bound)
        )
        upsert_offers(
            table,
            (
                batch_df
                if upper_bound is None
                else batch_df.filter(F.col(c.ID) < upper_bound)
            ),
        )
