"""Streaming ranking quality metrics, computed from separate label and score streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farerank import columns as c
from farerank.functions.numbers import finite_or_null, share
from farerank.operators import metrics
from farerank.operators.frames import union_all
from farerank.sources.keyed_table import KeyedTable
from farerank.sources.storage import materialise
from farerank.streaming.jobs import StreamJob, start_foreach_batch_query

DAY_COLUMN = "request_day"
SCORED_OFFERS_SCHEMA = "Id bigint, ranker_id string, selected bigint, requestDate timestamp_ntz, score double"
OFFER_LOOKUP_SCHEMA = "Id bigint, ranker_id string, score double"
DAILY_HIT_RATES_SCHEMA = "request_day date, n_searches bigint, n_eligible bigint, n_hits bigint, hit_rate double"

_COUNT_COLUMNS = ("n_searches", "n_eligible", "n_hits")


def track_daily_hit_rate(
    offers: DataFrame, scores: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Incrementally maintain HitRate@3 per request day from a stream of labelled offers and a stream of their scores.

    A late offer or score can change its search's outcome and even its request day. Each micro-batch therefore
    retracts the previous outcomes of the affected searches from the daily counts and adds the updated ones.

    The query uses no Spark state store. Offers are stored once, partitioned by search. A lookup table keyed by ``Id``
    maps each score to its offer's search, and buffers the score only until that offer arrives.
    """
    spark = offers.sparkSession
    offer_lookup = KeyedTable(
        spark, f"{output_dir}/directory", OFFER_LOOKUP_SCHEMA, [c.ID]
    )
    scored_offers = KeyedTable(
        spark,
        f"{output_dir}/offers",
        SCORED_OFFERS_SCHEMA,
        [c.ID],
        placed_by=[c.SEARCH_ID],
    )
    daily_hit_rates = KeyedTable(
        spark, f"{output_dir}/days", DAILY_HIT_RATES_SCHEMA, [DAY_COLUMN]
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        incoming_df = materialise(
            _merge_partial_offers(
                batch_df, offer_lookup.read(matching=batch_df, before=version)
            ),
            "arrived",
        )
        offer_lookup.upsert(
            incoming_df.withColumn(
                c.SCORE, F.when(F.isnull(c.SEARCH_ID), F.col(c.SCORE))
            ),
            version,
        )
        matched_df = incoming_df.filter(F.isnotnull(c.SEARCH_ID)).withColumn(
            "changed", F.lit(True)
        )
        previous_df = materialise(
            scored_offers.read(matching=matched_df, before=version), "before"
        )
        updated_df = materialise(
            _merge_partial_offers(previous_df, matched_df), "after"
        )
        scored_offers.upsert(updated_df.filter("changed"), version)

        deltas_df = materialise(
            _compute_daily_counts(updated_df, sign=1).unionByName(
                _compute_daily_counts(previous_df, sign=-1)
            ),
            "changes",
        )
        counts_df = (
            daily_hit_rates.read(matching=deltas_df, before=version)
            .drop("hit_rate")
            .unionByName(deltas_df)
        )
        totals_df = counts_df.groupBy(DAY_COLUMN).agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        daily_hit_rates.upsert(
            totals_df.withColumn(
                "hit_rate", share(F.col("n_hits"), F.col("n_eligible"))
            ),
            version,
        )

    labels_df = offers.select(c.ID, c.SEARCH_ID, c.LABEL, c.REQUEST_TIME)
    partial_offers_df = union_all(
        [labels_df, scores.select(c.ID, finite_or_null(c.SCORE).alias(c.SCORE))]
    )
    query = start_foreach_batch_query(
        partial_offers_df, process_batch, output_dir, interval
    )
    return StreamJob(
        [query], lambda: daily_hit_rates.read().filter(F.col("n_searches") > 0)
    )


def _merge_partial_offers(*dfs: DataFrame) -> DataFrame:
    """Merge partial records into one row per offer, taking the maximum non-null value of each column."""
    combined_df = union_all(dfs)
    return combined_df.groupBy(c.ID).agg(
        *(F.max(name).alias(name) for name in combined_df.columns if name != c.ID)
    )


def _compute_daily_counts(scored_df: DataFrame, sign: int) -> DataFrame:
    outcomes_df = metrics.compute_outcomes_from_scores(
        scored_df, details={DAY_COLUMN: F.min(c.REQUEST_TIME).cast("date")}
    )
    counts_df = metrics.hit_rate(
        outcomes_df.filter(F.isnotnull(DAY_COLUMN)), by=[DAY_COLUMN]
    )
    return counts_df.select(
        DAY_COLUMN, *((sign * F.col(name)).alias(name) for name in _COUNT_COLUMNS)
    )
