"""Test term-at-a-time top-k search against brute-force scoring and sorting of all pairs."""

import random

import pytest

from farerank.llm import queries, queries_sql
from farerank.llm.top_k import quantise, search_top_k
from farerank.operators.frames import create_local_dataframe
from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql

SPARSE_VECTOR_SCHEMA = "vec_id bigint, terms array<bigint>, weights array<bigint>"


def brute_force_top_k(query_ids, vectors, k):
    def compute_score(left_id, right_id):
        dot_product = sum(
            weight * vectors[right_id].get(term, 0)
            for term, weight in vectors[left_id].items()
        )
        return min(max(dot_product, -(2**63)), 2**63 - 1)

    for query_id in query_ids:
        top_k = sorted(
            (-compute_score(query_id, vec_id), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(top_k, start=1)
        )


@pytest.mark.parametrize("largest", [1, 1000, 10**7, 10**12])
def test_sparse_and_dense_terms_match_brute_force_across_score_magnitudes(
    spark, largest
):
    rng = random.Random(largest)

    def generate_vector():
        terms = rng.sample(range(3), rng.randint(0, 3)) + rng.sample(
            range(10**9, 10**9 + 60), rng.randint(0, 5)
        )
        return {term: rng.randint(-largest, largest) for term in terms}

    vectors = {
        vec_id: generate_vector() for vec_id in rng.sample(range(-500, 500), 300)
    }
    vectors_df = create_local_dataframe(
        spark,
        [(i, list(terms), list(terms.values())) for i, terms in vectors.items()],
        SPARSE_VECTOR_SCHEMA,
    )
    result_df = search_top_k(
        vectors_df.filter("vec_id % 3 = 0"), vectors_df, k=7, block_postings=400
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        brute_force_top_k([i for i in vectors if i % 3 == 0], vectors, 7)
    )


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [0.5, -0.01]),
        (1, [1.0, 1.0, 9.0]),
        (1, [1.0, 1.0, 9.0]),
        (2, []),
        (3, [0.0, 0.0]),
        (4, [-1.0]),
    ]
    rows += [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan"), 1.0]),
        (8, [float("-inf"), 1.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = create_local_dataframe(
        spark, [*rows, (9, [3e38])], "vec_id bigint, embedding array<float>"
    )
    vectors_df = with_conflicting_columns(
        quantise(with_conflicting_columns(embeddings_df, "dense"), 64),
        "row",
        "column",
        "score",
    )
    result_df = search_top_k(
        vectors_df.filter("vec_id IN (0, 5, 7)"), vectors_df, k=20
    ).orderBy("rank")
    assert [row[2:] for row in result_df.collect()] == [
        (9, 2**63 - 1),
        (1, 31 * 64),
        (2, 0),
        (3, 0),
        (4, -32 * 64),
    ]


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_row_df = create_local_dataframe(spark, [(1, [1], [1])], SPARSE_VECTOR_SCHEMA)
    empty_df = create_local_dataframe(spark, [], SPARSE_VECTOR_SCHEMA)
    assert (
        search_top_k(single_row_df, empty_df, 3).count()
        == search_top_k(empty_df, single_row_df, 3).count()
        == search_top_k(single_row_df, single_row_df, 3).count()
        == 0
    )


def test_nearest_vectors_query_matches_sql(spark, tiny_data):
    assert_matches_sql(
        queries.nearest_vectors(spark, tiny_data),
        queries_sql.NEAREST_VECTORS_SQL,
        tiny_data,
    )
