"""Sharding by weighted rendezvous hashing, using only built-in Spark expressions.

Each key is scored against every shard and assigned to the one with the highest score. A score depends only on the
key, the shard id and the shard's weight. Adding a shard or increasing its weight therefore moves records only into
that shard, and removing a shard moves only its own records.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farerank.llm.corpus import DOC_ID, get_unused_column_name
from farerank.operators.lookups import Lookup
from farerank.sources.storage import materialise

SHARD = "shard"
SLOT = "slot"

FRACTION_BITS = 52


def equal_shard_weights(n_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``n_shards - 1``."""
    return dict.fromkeys(range(n_shards), 1.0)


def get_shard_for_key(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard id for ``key``. Keys are distributed in proportion to the shard weights.

    Keys are hashed as strings, so widening an integer column does not change assignments. Null is treated as a
    regular key, and ties go to the higher shard id.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be at least one shard, and all weights must be positive and finite"
        )
    shard_ids = F.lit(list(weights))
    shard_weights = F.lit([float(weight) for weight in weights.values()])

    def score_shard(shard: Column, weight: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(key.cast("string"), shard), 64 - FRACTION_BITS
        )
        uniform = (hash_bits + 0.5) / float(2**FRACTION_BITS)
        return F.struct((-weight / F.log(uniform)).alias("bid"), shard.alias(SHARD))

    return F.array_max(F.zip_with(shard_ids, shard_weights, score_shard))[SHARD]


def assign_shards(
    df: DataFrame, weights: Mapping[int, float], key: str = DOC_ID
) -> DataFrame:
    """Append each record's ``shard`` and ``slot``, its zero-based row number within the shard ordered by ``key``.

    A shard is too large for a single task, so records are range-partitioned and sorted, and each partition's row
    numbers are offset by the number of preceding records. Null keys sort first. Records with the same key, including
    duplicate rows, share a shard and get consecutive slots in arbitrary order. Existing ``shard`` and ``slot`` columns
    are overwritten, and other columns pass through unchanged. Empty input returns an empty DataFrame.
    """
    sharded_df = df.drop(SLOT).withColumn(SHARD, get_shard_for_key(F.col(key), weights))
    salt_col, partition_col, row_id_col, offset_col = (
        get_unused_column_name(sharded_df, name)
        for name in ("_origin", "_part", "_serial", "_shift")
    )
    # Salt with the source partition id to split hot keys. It is stable across task retries.
    # Range boundaries are resampled on every evaluation, so materialise the partitions before counting their rows.
    sorted_df = materialise(
        sharded_df.withColumn(salt_col, F.spark_partition_id())
        .repartitionByRange(SHARD, key, salt_col)
        .sortWithinPartitions(SHARD, key)
        .withColumns(
            {
                partition_col: F.spark_partition_id(),
                row_id_col: F.monotonically_increasing_id(),
            }
        )
        .drop(salt_col),
        "shard-ranges",
    )
    cumulative_rows = F.sum("n_rows").over(
        Window.partitionBy(SHARD).orderBy(partition_col)
    )
    offset_lookup = Lookup.of(
        sorted_df.groupBy(SHARD, partition_col)
        .agg(F.count("*").alias("n_rows"), F.max(row_id_col).alias("last"))
        .select(
            SHARD,
            partition_col,
            (cumulative_rows - F.col("last") - 1).alias(offset_col),
        )
    )
    return (
        offset_lookup.join(sorted_df, [SHARD, partition_col])
        .withColumn(SLOT, F.col(row_id_col) + F.col(offset_col))
        .drop(partition_col, row_id_col, offset_col)
    )


def find_moved_records(
    df: DataFrame,
    old_weights: Mapping[int, float],
    new_weights: Mapping[int, float],
    key: str = DOC_ID,
) -> DataFrame:
    """Return the records that resharding moves, with their ``old_shard`` and new ``shard``. Requires no shuffle."""
    sharded_df = df.withColumns(
        {
            "old_shard": get_shard_for_key(F.col(key), old_weights),
            SHARD: get_shard_for_key(F.col(key), new_weights),
        }
    )
    return sharded_df.filter(F.col("old_shard") != F.col(SHARD))


def write_shards(
    df: DataFrame, path: str, weights: Mapping[int, float], key: str = DOC_ID
) -> None:
    """Write Parquet files sorted by ``key`` to one ``shard=<n>`` directory per shard. Fails if ``path`` exists."""
    salt_col = get_unused_column_name(df, "_origin")
    sharded_df = df.withColumns(
        {
            SHARD: get_shard_for_key(F.col(key), weights),
            salt_col: F.spark_partition_id(),
        }
    )
    sorted_df = (
        sharded_df.repartitionByRange(SHARD, key, salt_col)
        .drop(salt_col)
        .sortWithinPartitions(SHARD, key)
    )
    sorted_df.write.partitionBy(SHARD).parquet(path)
