"""Near-duplicate detection by SimHash (Charikar, 2002) with bit-sliced comparison.

Two fingerprints within Hamming distance ``r`` agree on at least one of any ``r + 1`` disjoint sets of bits. Distinct
fingerprints are therefore bucketed on each set, and oversized buckets are split recursively on the remaining bits.
No matching pair is missed, and bucket size stays bounded regardless of the size of the corpus or of a near-duplicate
group. Each bucket is compared using bit planes and emits a spanning forest instead of all matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farerank.llm.arrays import concat_ranges, is_run_start
from farerank.llm.bit_planes import BITS, find_close_pairs
from farerank.llm.components import connected_components, union_components
from farerank.llm.corpus import (
    DOC_ID,
    TEXT,
    append_computed_columns,
    document_key,
    get_unused_column_name,
    text_or_empty,
)
from farerank.llm.words import Words
from farerank.operators.frames import union_all
from farerank.operators.lookups import Lookup
from farerank.session import ship_package
from farerank.sources.storage import materialise

FINGERPRINT = "fingerprint"

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

MAX_BUCKET_SIZE = 8192

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Append a 64-bit SimHash ``fingerprint``. A bit is set if over half of the shingles' XXH64 hashes have it set.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. Every occurrence of a shingle is counted. Text
    shorter than ``shingle_words`` forms a single shingle. Null text and text without words get fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}")
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return append_computed_columns(
        docs, lambda: fingerprint_fn, f"{FINGERPRINT} bigint", text_or_empty()
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, so null and empty texts
    form one group. Duplicate rows are all returned. Rows with a null id are connected like any other, but
    ``component_id`` is null only if every id in the group is null. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    members_df = _assign_components(docs, shingle_words, max_distance)
    # Materialise both sides of the join so that adaptive query execution can split skewed groups.
    component_ids_df = materialise(
        members_df.groupBy("root").agg(F.min(DOC_ID).alias("component_id")),
        "group-names",
    )
    return members_df.join(component_ids_df.hint("merge"), "root", "left").select(
        DOC_ID, FINGERPRINT, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the text.
    """
    key_col = get_unused_column_name(docs, "_key")
    canonical_key = F.min(F.struct(F.isnull(DOC_ID), DOC_ID, "key"))["key"]
    canonical_keys_df = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("root")
        .agg(canonical_key.alias(key_col))
        .select(key_col)
    )
    distinct_df = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return distinct_df.join(canonical_keys_df.hint("merge"), key_col, "left_semi").drop(
        key_col
    )


def find_spanning_edges(
    fingerprints_df: DataFrame, radius: int, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return ``left``, ``right`` edges that form the same connected components as all pairs within ``radius`` bits."""
    if not 0 <= radius < BITS:
        raise ValueError(
            f"The distance must be between 0 and {BITS - 1} bits, not {radius}"
        )
    ship_package(fingerprints_df.sparkSession)
    bucket_cols, completed_dfs = ["mask", "value"], []
    pending_df = (
        fingerprints_df.select(FINGERPRINT)
        .distinct()
        .withColumn("mask", F.lit(0).cast("bigint"))
    )
    while True:
        bucketed_df = (
            materialise(pending_df, "fingerprints")
            .mapInArrow(
                partial(_split_buckets, n_ways=radius + 1),
                f"{FINGERPRINT} bigint, mask bigint",
            )
            .withColumn("value", F.col(FINGERPRINT).bitwiseAND(F.col("mask")))
        )
        # A bucket with at most radius unmasked bits cannot be split, but holds at most 2 ** radius fingerprints.
        needs_split = (F.col("count") > max_bucket) & (
            F.bit_count("mask") < BITS - radius
        )
        oversized_buckets = Lookup.of(
            bucketed_df.groupBy(*bucket_cols)
            .count()
            .filter(needs_split)
            .select(*bucket_cols)
        )
        completed_dfs.append(
            oversized_buckets.join(bucketed_df, bucket_cols, "left_anti")
        )
        if not oversized_buckets.n_bytes:
            break
        pending_df = oversized_buckets.join(bucketed_df, bucket_cols, "left_semi").drop(
            "value"
        )
    sorted_df = (
        union_all(completed_dfs)
        .repartition(*bucket_cols)
        .sortWithinPartitions(*bucket_cols)
    )
    return sorted_df.mapInArrow(
        partial(_find_bucket_edges, radius=radius), "left bigint, right bigint"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, key, fingerprint and ``root``, the representative fingerprint of its component."""
    keyed_df = docs.select(DOC_ID, TEXT, document_key().alias("key"))
    fingerprints_df = materialise(
        with_fingerprint(keyed_df, shingle_words).drop(TEXT), "fingerprints"
    )
    roots_df = connected_components(
        find_spanning_edges(fingerprints_df, max_distance)
    ).withColumnRenamed("node", FINGERPRINT)
    members_df = fingerprints_df.join(roots_df.hint("merge"), FINGERPRINT, "left")
    return materialise(
        members_df.withColumn("root", F.coalesce("root", FINGERPRINT)), "group-members"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    shingle_sizes = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    rows = np.repeat(np.arange(len(texts)), n_shingles)
    shingles = words.phrases(
        concat_ranges(words.first[:-1], n_shingles), shingle_sizes[rows]
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(rows)
    )
    # A histogram of byte values gives the counts for all eight bits in one pass.
    bit_counts = [
        np.bincount(rows * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return [np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()]


def _split_buckets(
    batches: Iterator[pa.RecordBatch], n_ways: int
) -> Iterator[pa.RecordBatch]:
    """Split each row's unmasked bits round-robin into ``n_ways`` sets and emit a row with each added to the mask."""

    def extend_mask(mask: int) -> list[int]:
        unmasked_bits = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
        return [mask + sum(unmasked_bits[i::n_ways]) for i in range(n_ways)]

    for batch in batches:
        masks, mask_indices = np.unique(
            batch["mask"].to_numpy().view(np.uint64), return_inverse=True
        )
        extended_masks = np.array(
            [extend_mask(mask) for mask in masks.tolist()], np.uint64
        )[mask_indices]
        yield pa.record_batch(
            {
                FINGERPRINT: np.repeat(batch[FINGERPRINT], n_ways),
                "mask": extended_masks.ravel().view("<i8"),
            }
        )


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for fingerprints, bounds in _iter_complete_buckets(batches):
        roots = node_ids = np.arange(len(fingerprints))
        for left, right in find_close_pairs(
            fingerprints.view(np.uint64), np.repeat(bounds[1:], np.diff(bounds)), radius
        ):
            roots = union_components(roots, left, right)
        is_non_root = roots != node_ids
        yield pa.record_batch(
            {
                "left": fingerprints[is_non_root],
                "right": fingerprints[roots[is_non_root]],
            }
        )


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and bucket boundaries, buffering each batch's last bucket as it may continue in the next."""
    buffered_rows = np.zeros((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                buffered_rows,
                np.stack([batch[name] for name in (FINGERPRINT, "mask", "value")]),
            ]
        )
        bounds = np.flatnonzero(is_run_start(rows[1], rows[2]))
        yield rows[0, : bounds[-1]], bounds
        buffered_rows = rows[:, bounds[-1] :]
    yield buffered_rows[0], np.array([0, buffered_rows.shape[1]])
