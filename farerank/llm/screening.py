"""Bloom filter join for lookup tables too large to broadcast, which avoids shuffling most unmatched rows.

A Bloom filter needs a few bits per key where the lookup table needs tens of bytes, so it stays broadcastable for far
more keys. The filter is a table of 64-bit words, and each key sets three bits in a single word.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farerank import settings
from farerank.llm.corpus import get_unused_column_name
from farerank.operators.frames import union_all
from farerank.operators.lookups import Lookup

# Size of one filter word when stored as a lookup table row.
WORD_ROW_BYTES = 24

# At this load the false positive rate is about one in six. Above it, the filter is not worth the extra scan.
MAX_KEYS_PER_WORD = 16


def bloom_filter_join(
    lookup: Lookup, df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Return ``lookup.join(df, keys, how)``, using a Bloom filter to keep most unmatched rows out of any shuffle.

    The filter is sized to ``spark.farerank.maxBroadcastBytes``, which by default supports 22 million keys.
    """
    broadcast_limit = settings.max_broadcast_bytes(df.sparkSession)
    n_words = broadcast_limit // WORD_ROW_BYTES
    if (
        lookup.n_bytes <= broadcast_limit
        or lookup.table.count() > n_words * MAX_KEYS_PER_WORD
    ):
        return lookup.join(df, keys, how)

    word_col = get_unused_column_name(df, "_word")
    bits_col = get_unused_column_name(df, "_bits")
    key_hash = F.xxhash64(
        *(F.col(key).cast(lookup.table.schema[key].dataType) for key in keys)
    )
    word_index = F.pmod(key_hash, F.lit(n_words)).alias(word_col)
    key_mask = _bloom_bit_mask(key_hash)
    bloom_filter = Lookup.of(
        lookup.table.groupBy(word_index).agg(F.bit_or(key_mask).alias(bits_col))
    )
    may_match = F.col(bits_col).bitwiseAND(key_mask) == key_mask

    def probe_filter(join_type: str, condition: Column) -> DataFrame:
        return (
            bloom_filter.join(df.select("*", word_index), [word_col], join_type)
            .filter(condition)
            .drop(word_col, bits_col)
        )

    joined_df = lookup.join(probe_filter("inner", may_match), keys, how)
    if how in ("inner", "left_semi"):
        return joined_df
    return union_all([joined_df, probe_filter("left", F.isnull(bits_col) | ~may_match)])


def _bloom_bit_mask(key_hash: Column) -> Column:
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (40, 48, 56)
    )
    return first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
