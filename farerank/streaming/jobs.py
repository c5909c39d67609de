"""Shared utilities for the streaming jobs.

Each job stores its tables and checkpoint in one directory, and resumes from that checkpoint on restart. Spark
replays an unfinished micro-batch with the same batch ID, and every job writes a batch as the table version with that
ID, computed from earlier versions. No job uses a watermark, because late rows must never be dropped.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farerank.sources.storage import short_lived_tables

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamJob:
    """A handle to running streaming queries, with a ``read`` callable for the table that they maintain."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the queries to terminate, and return the table. If one fails, the others are stopped."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries."""
        for query in self.queries:
            query.stop()


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query triggered every ``interval``, e.g. ``"1 minute"``. If unset, process available input and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_foreach_batch_query(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    job_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch's new or updated rows and its batch ID.

    State is never evicted, so it is kept off-heap in RocksDB unless the session configures its own state store.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_tables(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    with _temporary_default_conf(
        stream_df.sparkSession, STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER
    ):
        return start(
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
            f"{job_dir}/checkpoint",
            interval,
        )


@contextmanager
def _temporary_default_conf(
    spark: SparkSession, key: str, value: str
) -> Iterator[None]:
    """Temporarily set ``key`` if unset. A query copies the session config at startup, so it is only needed then."""
    with ExitStack() as stack:
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
            stack.callback(spark.conf.unset, key)
        yield
