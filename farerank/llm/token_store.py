"""Storage for a corpus as a single array of token ids, with Elias-Fano encoded document boundaries.

A store is a directory of two Parquet tables, so it works on any file system and is committed by Spark's writers.

``segments`` holds the token array, with a few hundred documents per row:

=====================  ==================================================================================
``part``, ``offset``   The segment's range partition, and its token offset within that partition
``n_ids``, ``ids``     Token count and concatenated ids, little-endian, 16-bit if all fit, else 32-bit
``boundaries``         Elias-Fano: each document's start offset in ``ids``, then the final end offset
``doc_ids``            Elias-Fano: each ``doc_id`` minus ``first_doc_id``; null-id documents come first
=====================  ==================================================================================

``parts`` holds each partition's start offset in the full array. It is written last, so it also marks a complete store.
"""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from farerank.llm.arrays import Ragged, slice_by_weight
from farerank.llm.corpus import (
    DOC_ID,
    TEXT,
    configure_executors,
    text_or_empty,
    split_text_batches,
)
from farerank.llm.elias_fano import EliasFano
from farerank.llm.tokenising import shared_encoder
from farerank.operators.lookups import Lookup

IDS_PER_SEGMENT = 256 * 1024
PARTITION_BYTES = 64 * 1024 * 1024
ROW_OVERHEAD_BYTES = 32

SEGMENT_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_ids": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "doc_ids": pa.binary(),
        "boundaries": pa.binary(),
        "ids": pa.binary(),
    }
)

# Parquet's defaults assume small rows. These options limit reader and writer buffers to a few dozen segments.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
    "parquet.enable.dictionary": False,
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    part_bytes: int = PARTITION_BYTES,
) -> None:
    """Tokenise each text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    Texts are shuffled once, into range partitions of about ``part_bytes``. ``tokenizer_path`` is a ``tokenizers``
    JSON file and only needs to exist on the driver. Fails if ``path`` already contains a store.

    Null or empty text is stored as just ``end_id``, and long texts are not truncated. All rows are stored, including
    duplicates. Null ids sort first, and rows that share an id are ordered by a hash of their text. Other columns are
    ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    configure_executors(spark)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    texts_df = docs.select(
        F.col(DOC_ID).cast("bigint").alias(DOC_ID), text_or_empty().alias(TEXT)
    )
    n_bytes = (
        docs.agg(
            F.sum(F.coalesce(F.octet_length(TEXT), F.lit(0)) + ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    n_partitions = max(
        math.ceil(n_bytes / part_bytes), spark.sparkContext.defaultParallelism
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_json)
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for batch in split_text_batches(batches):
            token_ids = encoder.encode(batch[TEXT])
            terminated_ids = Ragged(
                np.insert(token_ids.values, token_ids.offsets[1:], end_id),
                token_ids.offsets + np.arange(len(token_ids) + 1),
            )
            for row_slice in slice_by_weight(terminated_ids.lengths, IDS_PER_SEGMENT):
                segment = _encode_segment(
                    batch[DOC_ID][row_slice], terminated_ids[row_slice]
                )
                yield pa.RecordBatch.from_pylist(
                    [{"part": partition_id, "offset": offset, **segment}],
                    SEGMENT_SCHEMA,
                )
                offset += segment["n_ids"]

    # Salt with the source partition id so that heavily duplicated rows can be split across partitions.
    sorted_df = (
        texts_df.withColumns(
            {"tie": F.xxhash64(TEXT), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(n_partitions, DOC_ID, "tie", "origin")
        .sortWithinPartitions(DOC_ID, "tie")
        .select(DOC_ID, TEXT)
    )
    segments_df = sorted_df.mapInArrow(
        encode_partition, from_arrow_schema(SEGMENT_SCHEMA)
    )
    segments_df.write.options(**LARGE_ROW_OPTIONS).parquet(f"{path}/segments")

    part_sizes_df = (
        _read_segments(spark, path).groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    )
    part_start = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")
    part_sizes_df.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_token_store(
    spark: SparkSession,
    path: str,
    doc_id_range: tuple[int, int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Return one row per document with ``doc_id``, its ``start`` offset in the full array, ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed`` is set, the bytes of little-endian 32-bit integers. ``doc_id_range`` filters
    to an inclusive range of ``doc_id``: segments outside it are skipped, and only the required boundaries are decoded.
    """
    configure_executors(spark)
    segments_df = _read_segments(spark, path)
    if doc_id_range:
        segments_df = segments_df.where(
            (F.col("last_doc_id") >= doc_id_range[0])
            & (F.col("first_doc_id") <= doc_id_range[1])
        )
    joined_df = Lookup.measure(spark.read.parquet(f"{path}/parts")).join(
        segments_df, ["part"]
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield _decode_segment(
                    batch.slice(row, 1).to_pylist()[0], doc_id_range, packed
                )

    ids_type = "binary" if packed else "array<int>"
    return joined_df.mapInArrow(
        decode_partition,
        f"{DOC_ID} bigint, start bigint, n_tokens bigint, ids {ids_type}",
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(SEGMENT_SCHEMA)).parquet(
        f"{path}/segments"
    )


def _encode_segment(doc_ids: pa.Array, token_ids: Ragged) -> dict:
    non_null_ids = doc_ids.drop_null().to_numpy()
    return {
        "n_ids": len(token_ids.values),
        "first_doc_id": non_null_ids[0] if len(non_null_ids) else None,
        "last_doc_id": non_null_ids[-1] if len(non_null_ids) else None,
        "doc_ids": EliasFano.encode(
            (non_null_ids - non_null_ids[:1]).view(np.uint64)
        ).to_bytes(),
        "boundaries": EliasFano.encode(token_ids.offsets).to_bytes(),
        "ids": token_ids.values.astype(
            "<u2" if token_ids.values.max() < 2**16 else "<u4"
        ).tobytes(),
    }


def _decode_segment(
    segment: dict, doc_id_range: tuple[int, int] | None, packed: bool
) -> pa.RecordBatch:
    boundaries = EliasFano.from_bytes(segment["boundaries"])
    relative_ids = EliasFano.from_bytes(segment["doc_ids"])
    non_null_ids = relative_ids.select(np.arange(relative_ids.count)).view(np.int64) + (
        segment["first_doc_id"] or 0
    )
    n_null_ids = boundaries.count - 1 - relative_ids.count
    doc_ids = pa.concat_arrays(
        [pa.nulls(n_null_ids, pa.int64()), pa.array(non_null_ids)]
    )
    start, stop = 0, len(doc_ids)
    if doc_id_range:
        start = n_null_ids + np.searchsorted(non_null_ids, doc_id_range[0])
        stop = max(
            n_null_ids + np.searchsorted(non_null_ids, doc_id_range[1], "right"), start
        )

    offsets = boundaries.select(np.arange(start, stop + 1)).astype(np.int64)
    segment_tokens = np.frombuffer(
        segment["ids"], f"<u{len(segment['ids']) // segment['n_ids']}"
    )
    token_ids = Ragged(
        segment_tokens[offsets[0] : offsets[-1]].astype("<i4"), offsets - offsets[0]
    )
    return pa.record_batch(
        {
            DOC_ID: doc_ids[start:stop],
            "start": offsets[:-1] + segment["part_start"] + segment["offset"],
            "n_tokens": token_ids.lengths,
            "ids": token_ids.to_binary() if packed else token_ids.to_lists(),
        }
    )
