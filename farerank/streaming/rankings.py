"""Streaming jobs that update rankings incrementally. Each micro-batch recomputes only the affected searches."""

from pyspark.sql import DataFrame

from farerank import columns as c
from farerank.learning.imported import ImportedEnsemble
from farerank.operators.groups import top_k_per_group
from farerank.operators.metrics import TOP_K
from farerank.operators.scores import (
    average_fold_scores,
    order_by_score,
    get_latest_fold_scores,
    rank_by_score,
)
from farerank.sources.keyed_table import KeyedTable
from farerank.sources.storage import materialise, scratch_path
from farerank.streaming.jobs import StreamJob, start_foreach_batch_query

OFFER_SEARCH_SCHEMA = "Id bigint, ranker_id string"
FOLD_SCORES_SCHEMA = (
    "Id bigint, ranker_id string, fold int, scored_at timestamp_ntz, score double"
)
RANKING_SCHEMA = "Id bigint, ranker_id string, score double, selected int"
SHORTLISTS_SCHEMA = "ranker_id string, place int, Id bigint, score double"

_OFFER_KEY_COLUMNS = (c.ID, c.SEARCH_ID)


def track_ranking(
    log: DataFrame, offers: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Rank scored offers from a stream of fold scores that may contain late, duplicate or corrected records.

    ``offers`` is a static table that maps each ``Id`` to its search; scores for unknown ids are ignored. It is loaded
    once at job startup into a lookup table, of which each micro-batch reads only a subset.
    """
    spark = offers.sparkSession
    fold_scores = KeyedTable(
        spark,
        f"{output_dir}/fold-scores",
        FOLD_SCORES_SCHEMA,
        [c.ID, c.FOLD],
        placed_by=[c.SEARCH_ID],
    )
    ranking = KeyedTable(
        spark, f"{output_dir}/ranking", RANKING_SCHEMA, [c.ID], placed_by=[c.SEARCH_ID]
    )
    search_lookup = KeyedTable(
        spark, scratch_path(spark, "searches-by-offer"), OFFER_SEARCH_SCHEMA, [c.ID]
    )
    search_lookup.upsert(offers, 0)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        incoming_df = materialise(
            search_lookup.read(matching=batch_df).join(
                get_latest_fold_scores(batch_df), c.ID
            ),
            "arrived",
        )
        existing_df = fold_scores.read(matching=incoming_df, before=version)
        updated_df = fold_scores.upsert(
            get_latest_fold_scores(
                existing_df.unionByName(incoming_df), _OFFER_KEY_COLUMNS
            ),
            version,
        )
        ranking.upsert(
            rank_by_score(
                average_fold_scores(updated_df, _OFFER_KEY_COLUMNS)
            ).withColumnRenamed(c.RANK, c.LABEL),
            version,
        )

    return StreamJob(
        [start_foreach_batch_query(log, process_batch, output_dir, interval)],
        ranking.read,
    )


def track_best_offers(
    offers: DataFrame,
    ensemble: ImportedEnsemble,
    output_dir: str,
    top_k: int = TOP_K,
    interval: str | None = None,
) -> StreamJob:
    """Score a stream of offers and maintain the ``top_k`` highest-scoring offers per search for serving."""
    top_offers = KeyedTable(
        offers.sparkSession,
        f"{output_dir}/shortlists",
        SHORTLISTS_SCHEMA,
        [c.SEARCH_ID, "place"],
        placed_by=[c.SEARCH_ID],
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        existing_df = top_offers.read(matching=batch_df, before=version).drop("place")
        candidates_df = existing_df.unionByName(ensemble.score(batch_df))
        top_offers.upsert(
            top_k_per_group(
                candidates_df, [c.SEARCH_ID], order_by_score(), top_k, "place"
            ),
            version,
        )

    features_df = offers.select(
        *dict.fromkeys((*_OFFER_KEY_COLUMNS, *ensemble.features))
    )
    return StreamJob(
        [start_foreach_batch_query(features_df, process_batch, output_dir, interval)],
        top_offers.read,
    )
