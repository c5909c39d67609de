"""Test SimHash clustering against a brute-force pairwise comparison of fingerprints."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from farerank.llm import queries
from farerank.llm.bit_planes import find_close_pairs
from farerank.llm.components import connected_components
from farerank.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from farerank.operators.frames import create_local_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    create_documents_df,
    to_sorted_tuples,
    generate_text,
    split_words,
    with_conflicting_columns,
)


def fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def cluster_fingerprints(fingerprints, radius=4):
    clusters = {value: {value} for value in fingerprints}
    for left, right in combinations(clusters, 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and clusters[
            left
        ] is not clusters[right]:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return clusters


def brute_force_clusters(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    clusters = cluster_fingerprints(value for _, value in fingerprints)
    return [
        (
            doc_id,
            value,
            min(
                (
                    i
                    for i, other in fingerprints
                    if i is not None and other in clusters[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def generate_clustered_fingerprints(n_clusters, cluster_size, max_bit_flips):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(n_clusters)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_bit_flips)))
        for _ in range(10**9)
    )
    return np.array(
        [centre ^ next(flip_masks) for _ in range(cluster_size) for centre in centres],
        np.uint64,
    )


@pytest.mark.parametrize("radius", [0, 3, 4, 7, 8, 20])
def test_close_pairs_match_brute_force_within_each_bucket(radius):
    fingerprints = generate_clustered_fingerprints(4, 100, 12)
    bucket_ends = np.repeat([1, 64, 130, 400], [1, 63, 66, 270])
    actual = [
        pair
        for left, right in find_close_pairs(fingerprints, bucket_ends, radius)
        for pair in zip(left, right)
    ]
    candidate_pairs = ((i, j) for i in range(400) for j in range(i + 1, bucket_ends[i]))
    assert sorted(actual) == [
        (i, j)
        for i, j in candidate_pairs
        if int(fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def test_splitting_oversized_buckets_preserves_connectivity(spark):
    fingerprints = generate_clustered_fingerprints(2, 300, 6).view(np.int64).tolist()
    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    roots = dict(
        connected_components(
            find_spanning_edges(fingerprints_df, 4, max_bucket=70)
        ).collect()
    )
    assert roots == {
        value: min(cluster)
        for value, cluster in cluster_fingerprints(fingerprints).items()
        if value != min(cluster)
    }


def test_long_path_and_large_star_graphs_form_single_components(spark):
    shuffled_nodes = random.Random(0).sample(range(1000, 3000), 2000)
    edges = [(i, i + 1) for i in range(300)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(9999, i) for i in range(5000, 6000)]
    roots = connected_components(
        create_local_dataframe(spark, [*edges, (7, 7)], "left bigint, right bigint")
    ).collect()
    expected = {
        0: range(1, 301),
        1000: range(1001, 3000),
        5000: [*range(5001, 6000), 9999],
    }
    assert sorted(map(tuple, roots)) == sorted(
        (node, root) for root, nodes in expected.items() for node in nodes
    )


def test_handles_edge_case_rows(spark, tight_limits):
    rows = [
        *make_edge_case_rows(),
        (20, generate_text(11, 30_000) + " more"),
        (21, "ONE"),
        (22, "ÜBER"),
        (23, "über"),
    ]
    result_rows = find_near_duplicate_groups(
        with_conflicting_columns(
            create_documents_df(spark, rows), "fingerprint", "root"
        )
    ).collect()
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result_rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(brute_force_clusters(rows))


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [*make_edge_case_rows(3000), (20, generate_text(11, 3000) + " more")]
    deduplicated_rows = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert sorted((row.doc_id for row in deduplicated_rows), key=str) == sorted(
        [1, 4, 5, 6, 7, 7, None, -(2**63), 2**63 - 1, 11], key=str
    )
    assert_conflicting_columns_preserved(deduplicated_rows)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).count() == 0


def test_near_duplicates_query_matches_brute_force(spark, tiny_data):
    rows = (
        spark.read.parquet(f"{tiny_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in brute_force_clusters(rows)
    ]
    assert to_sorted_tuples(
        queries.near_duplicates(spark, tiny_data).collect()
    ) == to_sorted_tuples(expected)
