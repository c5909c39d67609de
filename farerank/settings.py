"""Size thresholds that control partitioning and skew handling. They never affect results."""

import math

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.farerank.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.farerank.maxBroadcastBytes"
TABLE_BUCKETS = "spark.farerank.tableBuckets"
MAX_BATCH_BYTES = "spark.farerank.maxBatchBytes"

# Row limit for a task that sorts or hashes all its input, as a multiple of the maximum group size.
MAX_GROUPS_PER_TASK = 4


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task processes; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "50000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(32 * 1024 * 1024)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(
    spark: SparkSession, n_rows: int, groups_per_partition: int = 1
) -> int:
    """Return enough partitions to use every core, with at most ``groups_per_partition`` maximum-size groups each."""
    return max(
        _n_cores(spark),
        math.ceil(n_rows / max_group_rows(spark) / groups_per_partition),
    )


def round_to_full_waves(spark: SparkSession, n_tasks: int) -> int:
    """Round ``n_tasks`` to the nearest positive multiple of the core count, so no core is idle in the last wave."""
    return _n_cores(spark) * max(1, round(n_tasks / _n_cores(spark)))


def estimate_in_memory_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return enough partitions for each to fit in memory, based on row count as compressed size is a poor proxy."""
    return estimate_partitions(spark, n_rows, MAX_GROUPS_PER_TASK)


def table_buckets(spark: SparkSession) -> int:
    """Return the number of hash buckets for a new incremental table."""
    return int(spark.conf.get(TABLE_BUCKETS, None) or shuffle_partitions(spark))


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch. Any remaining backlog is deferred to later batches."""
    return int(
        spark.conf.get(MAX_BATCH_BYTES, None)
        or shuffle_partitions(spark) * 64 * 1024 * 1024
    )


def _n_cores(spark: SparkSession) -> int:
    return min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
