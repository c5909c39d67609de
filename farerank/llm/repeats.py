"""Cross-document substring deduplication using fixed-size blocks as anchors.

1. **Anchor.** Split each document into blocks of half a window and index them by hash, so that every window contains
   a complete block. Probe the index with the rolling hash at every word of every document.
2. **Extend.** Extend each match left and right into the surrounding windows, in both the probing and the indexed
   document. Windows are compared by a 128-bit digest of their words. They are grouped by digest rather than compared
   pairwise, so a passage shared by a million documents costs only a million comparisons.
3. **Remove.** Merge overlapping windows that also occur in an earlier document into maximal spans and remove them.

Before each shuffle, every batch resolves the matches it can locally. It emits each anchor once, and each window once
per distinct text of the smallest id that contains it. This limits skew: however frequent a key is, its bucket receives
one entry from each batch whose ids are unique. Matches are returned as one bitmap per document.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from farerank import settings
from farerank.llm.arrays import (
    Ragged,
    mix_hash64,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
)
from farerank.llm.corpus import (
    DOC_ID,
    TEXT,
    append_computed_columns,
    document_key,
    get_unused_column_name,
    configure_executors,
    text_or_empty,
    split_text_batches,
)
from farerank.llm.packs import PACK_SCHEMA, Entries, Exchange, unpack_entries
from farerank.llm.screening import bloom_filter_join
from farerank.llm.words import Words
from farerank.operators.groups import SortOrder, rank_within_groups
from farerank.operators.lookups import Lookup
from farerank.sources.storage import materialise

WINDOW_WORDS = 50

# Target bytes of input text per bucket. Each bucket's entries are matched in memory.
BUCKET_BYTES = 8 * 1024 * 1024

# Number of hash bytes shuffled as the key. The next four select the bucket, so they also help avoid collisions.
ANCHOR_KEY_BYTES, WINDOW_KEY_BYTES = 4, 12

INDEXED, PROBE, SETTLED = range(3)

# Distinct texts that share an id are identified by a version number, packed into the bits above the position.
POSITION_BITS = 32
CELL_BITS = 64

_RESULT_SCHEMA = f"{TEXT} string, n_words bigint, n_removed bigint, repeats array<struct<start:int,end:int>>"


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are compared exactly, ignoring the ASCII whitespace between them, and always against the original input
    rather than the deduplicated text. Each word is removed with its trailing whitespace. Appends ``n_words``,
    ``n_removed`` and ``repeats``, the maximal repeated spans as word positions from ``start`` to the exclusive ``end``.

    Null text has no words and stays null. Long texts are not truncated, and repeats within a document are kept. Rows
    that share an id, including duplicate rows, are not deduplicated against each other, and rows with a null id are
    excluded from matching. Other columns are preserved unless their name matches an output column. Empty input
    returns an empty DataFrame.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")
    spark = docs.sparkSession
    configure_executors(spark)
    version_col, bitmap_col, was_null_col = (
        get_unused_column_name(docs, name)
        for name in ("_version", "_marks", "_was_null")
    )
    versioned_df, n_bytes = _with_versions(docs, version_col)
    exchange = Exchange.between(
        max(math.ceil(n_bytes / BUCKET_BYTES), settings.shuffle_partitions(spark))
    )
    finder = _RepeatFinder(window, exchange)

    texts_df = versioned_df.where(F.isnotnull(DOC_ID)).select(
        F.col(DOC_ID).cast("bigint").alias(DOC_ID),
        F.col(version_col).alias("version"),
        text_or_empty().alias(TEXT),
    )
    anchor_matches = _marks(texts_df, finder.send_blocks, exchange, _match_blocks)
    candidates_df = bloom_filter_join(
        anchor_matches, texts_df, [DOC_ID, "version"], "inner"
    )
    window_matches = _marks(
        candidates_df, finder.send_extensions, exchange, _match_extensions
    )

    repeat_lookup = Lookup(
        window_matches.table.toDF(DOC_ID, version_col, bitmap_col),
        window_matches.n_bytes,
    )
    flagged_df = bloom_filter_join(
        repeat_lookup, versioned_df, [DOC_ID, version_col]
    ).withColumn(was_null_col, F.isnull(TEXT))
    deduped_df = append_computed_columns(
        flagged_df,
        lambda: finder.cut,
        _RESULT_SCHEMA,
        text_or_empty(),
        F.col(bitmap_col),
    )
    return deduped_df.withColumn(TEXT, F.when(~F.col(was_null_col), F.col(TEXT))).drop(
        version_col, bitmap_col, was_null_col
    )


def _with_versions(docs: DataFrame, version_col: str) -> tuple[DataFrame, int]:
    """Number the distinct texts of each id from 0 and compute the corpus size in bytes in the same pass."""
    key_col = get_unused_column_name(docs, "_key")
    sizes_df = materialise(
        docs.where(F.isnotnull(DOC_ID))
        .groupBy(DOC_ID, document_key().alias(key_col))
        .agg(F.sum(F.octet_length(TEXT)).alias("n_bytes")),
        "document-sizes",
    )
    ranked_df = rank_within_groups(
        sizes_df, [DOC_ID], SortOrder(F.col(key_col), tie_break=key_col), "place"
    )
    version_lookup = Lookup.of(
        ranked_df.where(F.col("place") > 1).select(
            key_col, (F.col("place") - 1).alias(version_col)
        )
    )
    versioned_df = version_lookup.join(
        docs.withColumn(key_col, document_key()), [key_col]
    ).drop(key_col)
    n_bytes = sizes_df.agg(F.sum("n_bytes")).first()[0] or 0
    return (
        versioned_df.withColumn(
            version_col, F.coalesce(version_col, F.lit(0)).cast("bigint")
        ),
        n_bytes,
    )


def _marks(
    texts_df: DataFrame,
    emit_fn: Callable,
    exchange: Exchange,
    match_fn: Callable[[pa.Table], list[Entries]],
) -> Lookup:
    """Shuffle entries by key and aggregate the matches into one bitmap of word positions per document."""

    def match_bucket(packs: pa.Table) -> pa.Table:
        matches = [unpack_entries(packs, SETTLED, 0), *match_fn(packs)]
        version, position = np.divmod(
            np.concatenate([entries.positions for entries in matches]), 2**POSITION_BITS
        )
        doc_ids = np.concatenate([entries.doc_ids for entries in matches])
        cell, bit = np.divmod(position, CELL_BITS)
        return pa.table(
            {DOC_ID: doc_ids, "version": version, "cell": cell, "bits": 1 << bit}
        )

    return Lookup.of(
        exchange.deliver(texts_df.mapInArrow(emit_fn, from_arrow_schema(PACK_SCHEMA)))
        .applyInArrow(
            match_bucket, f"{DOC_ID} bigint, version bigint, cell bigint, bits bigint"
        )
        .groupBy(DOC_ID, "version", "cell")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(DOC_ID, "version")
        .agg(F.collect_list(F.struct("cell", "bits")).alias("marks"))
    )


def _match_blocks(packs: pa.Table) -> list[Entries]:
    """Return the probes that match an indexed block, and the indexed blocks that match any other entry."""
    blocks, probes = (
        unpack_entries(packs, role, ANCHOR_KEY_BYTES) for role in (INDEXED, PROBE)
    )
    key_ids, first_indices = blocks.key_numbers()
    probe_key_ids = (
        pc.index_in(
            probes.key_array(), value_set=blocks.pick(first_indices).key_array()
        )
        .fill_null(-1)
        .to_numpy()
    )
    key_counts = np.bincount(
        np.concatenate([key_ids, probe_key_ids[probe_key_ids >= 0]])
    )
    return [probes.pick(probe_key_ids >= 0), blocks.pick(key_counts[key_ids] > 1)]


def _match_extensions(packs: pa.Table) -> list[Entries]:
    """Return the windows that also occur in a document with a smaller id."""
    windows = unpack_entries(packs, INDEXED, WINDOW_KEY_BYTES)
    return [windows.pick(_has_earlier_document(windows))]


def _has_earlier_document(entries: Entries) -> np.ndarray:
    key_ids, first_indices = entries.key_numbers()
    min_doc_ids = entries.doc_ids[first_indices]
    np.minimum.at(min_doc_ids, key_ids, entries.doc_ids)
    return entries.doc_ids > min_doc_ids[key_ids]


def _deduplicate_by_version(entries: Entries) -> Entries:
    """Keep the first entry for each key and version. Entries with equal keys must have the same document id."""
    key_ids, first_indices = entries.key_numbers()
    composite_keys = (entries.positions >> POSITION_BITS) * len(first_indices) + key_ids
    return entries.pick(np.unique(composite_keys, return_index=True)[1])


@dataclass(frozen=True)
class _RepeatFinder:
    """Executor-side batch processing for the anchor, extend and remove passes."""

    window: int
    exchange: Exchange

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def send_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = Words.of(batch[TEXT])
            rows, starts = words.windows(self.block)
            hashes = rolling_hashes(
                words.data, words.starts[starts], words.starts[starts + self.block]
            )
            entries = _build_entries(
                hashes.view(np.uint8).reshape(-1, 8), batch, words, rows, starts
            )
            key_ids, first_indices = entries.key_numbers()
            is_indexed = np.zeros(len(first_indices), bool)
            is_indexed[key_ids[(starts - words.first[rows]) % self.block == 0]] = True
            yield self._by_key(
                entries.pick(first_indices[is_indexed]), INDEXED, ANCHOR_KEY_BYTES
            )
            yield self._by_key(
                entries.pick(first_indices[~is_indexed]), PROBE, ANCHOR_KEY_BYTES
            )
            yield self._settled(entries.pick(np.bincount(key_ids)[key_ids] > 1))

    def send_extensions(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = Words.of(batch[TEXT])
            rows, starts = words.windows(self.window)
            anchor_prefix_sums = lengths_to_offsets(
                _bitmaps_to_word_mask(words, batch["marks"])
            )
            has_anchor = (
                anchor_prefix_sums[starts + self.window - self.block + 1]
                > anchor_prefix_sums[starts]
            )
            rows = rows[has_anchor]
            starts = starts[has_anchor]
            entries = _build_entries(
                self._digests(words, starts), batch, words, rows, starts
            )
            is_local_match = _has_earlier_document(entries)
            unresolved = entries.pick(~is_local_match)
            yield self._by_key(
                _deduplicate_by_version(unresolved), INDEXED, WINDOW_KEY_BYTES
            )
            yield self._settled(entries.pick(is_local_match))

    def cut(self, texts: pa.Array, bitmaps: pa.Array) -> list:
        words = Words.of(texts)
        text_bytes = Ragged.of_bytes(texts)
        rows, starts = self._repeated_windows(
            words, _bitmaps_to_word_mask(words, bitmaps)
        )
        is_span_start = (np.diff(rows, prepend=-1) != 0) | (
            np.diff(starts, prepend=0) > self.window
        )
        rows = rows[is_span_start]
        stops = starts[np.roll(is_span_start, -1)] + self.window
        starts = starts[is_span_start]

        byte_offsets = np.append(words.sources, len(text_bytes.values))
        keep_mask = np.ones(len(text_bytes.values), bool)
        keep_mask[
            concat_ranges(
                byte_offsets[starts],
                np.minimum(byte_offsets[stops], text_bytes.offsets[rows + 1])
                - byte_offsets[starts],
            )
        ] = False
        spans = pa.StructArray.from_arrays(
            [starts - words.first[rows], stops - words.first[rows]], ["start", "end"]
        )
        return [
            text_bytes.keep(keep_mask).to_strings(),
            words.counts,
            np.bincount(rows, stops - starts, len(texts)),
            pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(rows, minlength=len(texts))), spans
            ),
        ]

    def _repeated_windows(
        self, words: Words, match_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matched windows and their duplicates in the same text, as only the first copy was shuffled."""
        rows, starts = words.windows(self.window)
        in_matched_text = (np.diff(lengths_to_offsets(match_mask)[words.first]) > 0)[
            rows
        ]
        rows = rows[in_matched_text]
        starts = starts[in_matched_text]
        key_ids, first_indices = Entries(
            self._digests(words, starts), rows, starts
        ).key_numbers()
        composite_keys = rows * len(first_indices) + key_ids
        is_repeated = pc.is_in(
            composite_keys, value_set=pa.array(composite_keys[match_mask[starts]])
        ).to_numpy(zero_copy_only=False)
        return rows[is_repeated], starts[is_repeated]

    def _digests(self, words: Words, starts: np.ndarray) -> np.ndarray:
        digests = np.fromiter(
            map(xxhash.xxh3_128_digest, words.phrases(starts, self.window)),
            "S16",
            len(starts),
        )
        return digests.view(np.uint8).reshape(-1, 16)

    def _by_key(self, entries: Entries, role: int, key_bytes: int) -> pa.RecordBatch:
        hashes = entries.keys.view("<u4")[:, -1]
        return self.exchange.pack(
            entries._replace(keys=entries.keys[:, :key_bytes]), hashes, role
        )

    def _settled(self, entries: Entries) -> pa.RecordBatch:
        # Salt with the entry count to spread copies of a row from different batches across buckets.
        hashes = mix_hash64((entries.doc_ids ^ len(entries.doc_ids)).view(np.uint64))
        return self.exchange.pack(
            entries._replace(keys=entries.keys[:, :0]), hashes, SETTLED
        )


def _build_entries(
    keys: np.ndarray,
    batch: pa.RecordBatch,
    words: Words,
    rows: np.ndarray,
    starts: np.ndarray,
) -> Entries:
    base_positions = (batch["version"].to_numpy() << POSITION_BITS) - words.first[:-1]
    return Entries(keys, batch[DOC_ID].to_numpy()[rows], base_positions[rows] + starts)


def _bitmaps_to_word_mask(words: Words, bitmaps: pa.Array) -> np.ndarray:
    """Expand a batch's per-document bitmaps into a boolean mask with one element per word."""
    cells, bits = (field.to_numpy() for field in bitmaps.flatten().flatten())
    cell_starts = (
        np.repeat(
            words.first[:-1], pc.list_value_length(bitmaps).fill_null(0).to_numpy()
        )
        + cells * CELL_BITS
    )
    cell, bit = np.nonzero(
        np.unpackbits(bits.view(np.uint8), bitorder="little").reshape(-1, CELL_BITS)
    )
    word_mask = np.zeros(words.first[-1], bool)
    word_mask[cell_starts[cell] + bit] = True
    return word_mask
