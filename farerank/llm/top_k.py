"""Exact top-k inner product search with term-at-a-time score accumulation.

Queries and candidates are partitioned into blocks, and each task scores a tile: one query block against one candidate
block. It builds an inverted index of the candidates, accumulates each query term's weighted postings in a dense score
matrix, and selects the top k by partial sort. The per-tile results are then merged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farerank import settings
from farerank.llm.arrays import Ragged, concat_ranges, is_run_start
from farerank.llm.expressions import indices
from farerank.operators.groups import SortOrder, top_k_per_group
from farerank.session import ship_package
from farerank.sources.storage import materialise

VEC_ID = "vec_id"
QUERY_ID = "query_id"

# Non-zero components per block of vectors, and scores computed per batch, sized to fit in the CPU cache.
POSTINGS_PER_BLOCK = 1024 * 1024
SCORE_BATCH_SIZE = 128 * 1024

# Terms present in more than this fraction of a block's vectors are stored densely and accumulated without indexing.
DENSITY_THRESHOLD = 1 / 8

INT64_INFO = np.iinfo(np.int64)


def quantise(vectors: DataFrame, scale: int, column: str = "embedding") -> DataFrame:
    """Convert dense vectors to sparse integer vectors: ``vec_id``, ``terms`` and ``weights`` (``floor(scale * x)``).

    Vectors that are null or contain a null, NaN or infinite component are dropped.
    """

    def is_finite(x: Column) -> Column:
        return F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False))

    quantised_df = vectors.filter(F.forall(column, is_finite)).select(
        VEC_ID,
        F.transform(column, lambda x: F.floor(x.cast("double") * scale)).alias("dense"),
    )
    dense = F.col("dense")
    terms = F.filter(indices(F.size(dense)), lambda term: dense[term] != 0)
    return quantised_df.select(
        VEC_ID,
        terms.alias("terms"),
        F.filter(dense, lambda weight: weight != 0).alias("weights"),
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_postings: int = POSTINGS_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id``, an array of distinct integer ``terms``, and their integer ``weights``. A query
    never matches the candidate with the same id. Ties are broken by ascending ``vec_id``. Vectors with no term in
    common, including empty vectors, score 0 and are still ranked. Scores are clamped to the int64 range.

    Rows that contain a null or whose arrays differ in length are dropped. Rows are deduplicated by id, keeping the
    maximum vector. Other columns are ignored. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    spark = queries.sparkSession
    ship_package(spark)
    queries = _materialise_vectors(queries)
    candidates = _materialise_vectors(candidates)
    n_candidate_blocks = _count_blocks(candidates, block_postings)
    n_query_blocks = max(
        _count_blocks(queries, block_postings),
        math.ceil(spark.sparkContext.defaultParallelism / n_candidate_blocks),
    )

    def group_by_tile(
        vectors: DataFrame,
        block_col: str,
        n_blocks: int,
        replica_col: str,
        n_replicas: int,
    ):
        blocked_df = vectors.withColumn(
            block_col, F.pmod(F.xxhash64(VEC_ID), F.lit(n_blocks)).cast("int")
        )
        replicated_df = blocked_df.withColumn(
            replica_col, F.explode(indices(F.lit(n_replicas)))
        )
        # Tiles are small but compute-heavy, so set the partition count explicitly to stop AQE coalescing them by size.
        repartitioned_df = replicated_df.repartition(
            settings.shuffle_partitions(spark), "row", "column"
        )
        return repartitioned_df.groupBy("row", "column")

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        matches = [
            np.zeros((3, 0), np.int64),
            *_find_top_k_matches(_Block.of(query_block), _Block.of(candidate_block), k),
        ]
        return pa.table(
            list(np.concatenate(matches, axis=1)), [QUERY_ID, VEC_ID, "score"]
        )

    tile_matches_df = (
        group_by_tile(queries, "row", n_query_blocks, "column", n_candidate_blocks)
        .cogroup(
            group_by_tile(
                candidates, "column", n_candidate_blocks, "row", n_query_blocks
            )
        )
        .applyInArrow(search_tile, f"{QUERY_ID} bigint, {VEC_ID} bigint, score bigint")
    )
    score_order = SortOrder(F.col("score"), descending=True, tie_break=VEC_ID)
    return top_k_per_group(tile_matches_df, [QUERY_ID], score_order, k, "rank").select(
        QUERY_ID, "rank", VEC_ID, "score"
    )


def _materialise_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = (
        F.forall("terms", F.isnotnull)
        & F.forall("weights", F.isnotnull)
        & (F.size("terms") == F.size("weights"))
    )
    vector = F.struct(
        *(
            F.col(name).cast("array<bigint>").alias(name)
            for name in ("terms", "weights")
        )
    )
    grouped_by_id = vectors.filter(F.isnotnull(VEC_ID)).groupBy(
        F.col(VEC_ID).cast("bigint").alias(VEC_ID)
    )
    deduplicated_df = grouped_by_id.agg(
        F.max(F.when(is_valid, vector)).alias("vector")
    ).filter(F.isnotnull("vector"))
    return materialise(deduplicated_df.select(VEC_ID, "vector.*"), "vectors")


def _count_blocks(vectors: DataFrame, block_postings: int) -> int:
    return math.ceil(
        (vectors.agg(F.sum(F.size("terms") + 1)).first()[0] or 1) / block_postings
    )


@dataclass(frozen=True)
class _Block:
    """A block of sparse vectors, sorted by ascending id."""

    ids: np.ndarray
    terms: Ragged
    weights: Ragged

    @classmethod
    def of(cls, table: pa.Table) -> "_Block":
        table = table.sort_by(VEC_ID)
        terms, weights = (
            Ragged.of_lists(table[name].combine_chunks())
            for name in ("terms", "weights")
        )
        return cls(table[VEC_ID].to_numpy(), terms, weights)

    def __getitem__(self, rows: slice) -> "_Block":
        return _Block(self.ids[rows], self.terms[rows], self.weights[rows])

    @property
    def greatest_norm(self) -> float:
        return math.sqrt(
            np.bincount(
                self.weights.owners, self.weights.values.astype(float) ** 2
            ).max(initial=0)
        )

    def postings(
        self, score_dtype: np.dtype
    ) -> dict[int, tuple[np.ndarray | None, np.ndarray]]:
        """Map each term to its row indices and weights. Dense terms map to None and a weight for every row."""
        order = np.argsort(self.terms.values, kind="stable")
        terms = self.terms.values[order]
        rows = self.terms.owners[order]
        weights = self.weights.values[order].astype(score_dtype)
        offsets = np.append(np.flatnonzero(is_run_start(terms)), len(terms)).tolist()
        posting_lists = {}
        for term, start, stop in zip(
            terms[offsets[:-1]].tolist(), offsets, offsets[1:]
        ):
            if stop - start > DENSITY_THRESHOLD * len(self.ids):
                dense_weights = np.zeros(len(self.ids), score_dtype)
                dense_weights[rows[start:stop]] = weights[start:stop]
                posting_lists[term] = None, dense_weights
            else:
                posting_lists[term] = rows[start:stop], weights[start:stop]
        return posting_lists


def _find_top_k_matches(
    queries: _Block, candidates: _Block, k: int
) -> Iterator[np.ndarray]:
    """Yield the query ids, candidate ids and scores of each query's top ``k`` matches within one tile."""
    if not len(candidates.ids):
        return
    # The product of the norms bounds every partial sum. Use the narrowest safe dtype, as it adds several times faster.
    score_bound = (
        1.001 * max(queries.greatest_norm, 1) * max(candidates.greatest_norm, 1)
    )
    score_dtype = np.dtype(
        next(
            (
                dtype
                for dtype in (np.int16, np.int32, np.int64)
                if score_bound < np.iinfo(dtype).max
            ),
            object,
        )
    )
    inverted_index = candidates.postings(score_dtype)
    batch_size = max(SCORE_BATCH_SIZE // len(candidates.ids), 1)
    for start in range(0, len(queries.ids), batch_size):
        query_batch = queries[start : start + batch_size]
        scores = np.zeros((len(query_batch.ids), len(candidates.ids)), score_dtype)
        for term, (rows, query_weights) in query_batch.postings(score_dtype).items():
            if term in inverted_index:
                columns, candidate_weights = inverted_index[term]
                _scatter_add(
                    scores, rows, columns, query_weights[:, None] * candidate_weights
                )
        if score_dtype.hasobject:
            scores = scores.clip(INT64_INFO.min, INT64_INFO.max).astype(np.int64)
        yield _select_top_k(scores, query_batch.ids, candidates.ids, k)


def _scatter_add(
    scores: np.ndarray,
    rows: np.ndarray | None,
    columns: np.ndarray | None,
    products: np.ndarray,
) -> None:
    if rows is None and columns is None:
        scores += products
    elif rows is None:
        scores[:, columns] += products
    elif columns is None:
        scores[rows] += products
    else:
        scores[np.ix_(rows, columns)] += products


def _select_top_k(
    scores: np.ndarray, query_ids: np.ndarray, candidate_ids: np.ndarray, k: int
) -> np.ndarray:
    # Use the (k + 1)-th highest score as the cutoff, because one of the matches may be the query itself.
    cutoff_index = max(len(candidate_ids) - k - 1, 0)
    rows, columns = np.nonzero(
        scores >= np.partition(scores, cutoff_index, axis=1)[:, cutoff_index, None]
    )
    is_not_self = query_ids[rows] != candidate_ids[columns]
    rows = rows[is_not_self]
    columns = columns[is_not_self]
    order = np.lexsort((~scores[rows, columns], rows))
    top_k = order[concat_ranges(0, np.bincount(rows)) < k]
    return np.stack(
        [
            query_ids[rows[top_k]],
            candidate_ids[columns[top_k]],
            scores[rows[top_k], columns[top_k]],
        ]
    )
