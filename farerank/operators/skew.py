"""Detect hot keys, which have too many rows for a single task. Scales to any number of hot keys."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DatetimeType,
    NumericType,
    StringType,
)

from farerank import settings
from farerank.columns import ID
from farerank.operators.frames import quoted
from farerank.sources.storage import materialise

# Up to this many hot keys are inlined in the query plan. Larger sets are materialised, with the same result.
MAX_LISTED_KEYS = 100

COUNT_ROW_BYTES = 24

_HASH, _COUNT = "_hot_key_hash", "_hot_key_rows"


@dataclass(frozen=True)
class HotKeys:
    """The keys that have more than ``max_rows`` rows, identified by hash. Null is treated like any other key.

    Hashing keeps this compact for any key type. A collision with a hot key only causes a key to be treated as hot.

    Attributes:
        counts: The row count per hash, as a small dict or a materialised DataFrame.
        n_keys: The number of hot keys.
        n_rows: The total row count of all hot keys.
        largest: The row count of the most frequent hot key.
    """

    keys: Sequence[str]
    max_rows: int
    counts: dict[int, int] | DataFrame
    n_keys: int
    n_rows: int
    largest: int

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str], max_rows: int) -> "HotKeys":
        """Find hot keys by counting rows per key, reading only the key columns."""
        counts_df = df.groupBy(F.xxhash64(*keys).alias(_HASH)).agg(
            F.count("*").alias(_COUNT)
        )
        hot_keys_df = counts_df.filter(F.col(_COUNT) > max_rows)
        local_counts = dict(hot_keys_df.orderBy(_HASH).take(MAX_LISTED_KEYS + 1))
        if len(local_counts) <= MAX_LISTED_KEYS:
            return cls(
                keys,
                max_rows,
                local_counts,
                len(local_counts),
                sum(local_counts.values()),
                max(local_counts.values(), default=0),
            )
        materialised_df = materialise(hot_keys_df, "hot-keys")
        return cls(
            keys,
            max_rows,
            materialised_df,
            *materialised_df.agg(F.count("*"), F.sum(_COUNT), F.max(_COUNT)).first()
        )

    def __bool__(self) -> bool:
        return self.n_keys > 0

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with non-hot keys and rows with hot keys."""
        if isinstance(self.counts, dict):
            # A plain filter is pushed down below any expensive projection.
            is_hot = F.xxhash64(*self.keys).isin(list(self.counts))
            return df.filter(~is_hot), df.filter(is_hot)
        annotated_df = self.with_pieces(df, _COUNT)
        return annotated_df.filter(F.col(_COUNT) == 1).drop(
            _COUNT
        ), annotated_df.filter(F.col(_COUNT) > 1).drop(_COUNT)

    def with_pieces(self, df: DataFrame, output: str) -> DataFrame:
        """Add the number of salt buckets of ``max_rows`` rows that each row's key needs, which is 1 unless it is hot."""
        hashed_df = df.withColumn(_HASH, F.xxhash64(*self.keys))
        if isinstance(self.counts, dict):
            count_map = F.map_from_arrays(
                F.lit(list(self.counts)), F.lit(list(self.counts.values()))
            )
            with_counts_df = hashed_df.withColumn(
                _COUNT, count_map.cast("map<bigint,bigint>")[F.col(_HASH)]
            )
        elif self.n_keys * COUNT_ROW_BYTES <= settings.max_broadcast_bytes(
            df.sparkSession
        ):
            with_counts_df = hashed_df.join(F.broadcast(self.counts), _HASH, "left")
        else:
            with_counts_df = _salted_join(
                hashed_df, self.counts, math.ceil(self.largest / self.max_rows)
            )
        n_buckets = F.coalesce(F.ceil(F.col(_COUNT) / self.max_rows), F.lit(1))
        return with_counts_df.select(*map(quoted, df.columns), n_buckets.alias(output))


def row_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a hash that varies across the rows of a key. It is content-based, so it is stable across task retries."""
    if ID in df.columns and ID not in keys:
        return F.xxhash64(ID)
    atomic_types = (NumericType, StringType, BinaryType, BooleanType, DatetimeType)
    return F.xxhash64(
        *keys,
        *(
            quoted(field.name)
            for field in df.schema
            if isinstance(field.dataType, atomic_types)
        )
    )


def _salted_join(df: DataFrame, counts: DataFrame, n_buckets: int) -> DataFrame:
    """Left join ``counts`` without knowing which keys are hot: salt every key and look up its count once per bucket."""
    join_keys = [_HASH, "_hot_key_piece"]
    salted_df = df.withColumn(
        "_hot_key_piece", F.pmod(row_hash(df, [_HASH]), F.lit(n_buckets))
    )
    return salted_df.join(
        salted_df.select(*join_keys).distinct().join(counts, _HASH), join_keys, "left"
    )
