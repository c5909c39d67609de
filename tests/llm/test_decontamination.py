"""Tests for benchmark decontamination, checked against a brute-force comparison of every window with every item."""

import math
import random
import re
from collections import Counter

import pytest
import xxhash

from farerank.llm import queries
from farerank.llm.decontamination import (
    DecontaminationOptions,
    drop_contaminated,
    flag_leaks,
)
from farerank.operators.frames import create_local_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    make_edge_case_rows,
    create_documents_df,
    generate_words,
    generate_text,
    with_conflicting_columns,
)


def create_benchmark_df(spark, rows):
    return create_local_dataframe(spark, rows, "item_id bigint, text string")


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return [" ".join(words[i : i + 5]) for i in range(len(words) - 4)]


def brute_force_best_matches(texts, items, options):
    item_frequency = Counter(
        shingle for item in items for shingle in set(shingles(item))
    )

    def compute_weights(shingle_list):
        return Counter(
            {
                s: n * max(8 - int(math.log2(item_frequency[s])), 1)
                for s, n in Counter(shingle_list).items()
                if item_frequency[s]
            }
        )

    def compute_simhash(weights):
        weighted_hashes = [
            (xxhash.xxh64_intdigest(shingle, 42), weight)
            for shingle, weight in weights.items()
        ]
        return [
            2 * sum(weight for value, weight in weighted_hashes if value >> bit & 1)
            > weights.total()
            for bit in range(64)
        ]

    best_matches = {}
    for item_id, item_shingles in enumerate(map(shingles, items)):
        item_weights = compute_weights(item_shingles)
        for doc_id, doc_shingles in enumerate(map(shingles, texts)):
            for start in (
                range(max(len(doc_shingles) - len(item_shingles), 0) + 1)
                if item_weights.keys() & set(doc_shingles)
                else ()
            ):
                window_weights = compute_weights(
                    doc_shingles[start : start + len(item_shingles)]
                )
                similarity = (
                    window_weights & item_weights
                ).total() / item_weights.total()
                if (
                    similarity >= options.min_similarity
                    and similarity > best_matches.get((doc_id, item_id), (0,))[0]
                ):
                    if (
                        sum(
                            a != b
                            for a, b in zip(
                                compute_simhash(window_weights),
                                compute_simhash(item_weights),
                            )
                        )
                        <= options.radius
                    ):
                        best_matches[doc_id, item_id] = similarity, start
    return best_matches


@pytest.mark.parametrize(
    "options",
    [
        DecontaminationOptions(),
        DecontaminationOptions(min_similarity=0.5, radius=9, n_blocks=5),
    ],
)
def test_detects_edited_and_truncated_items_at_any_position(spark, options):
    rng = random.Random(0)
    items = [
        f"{generate_text('instructions', 10)} {generate_text(i, rng.randint(5, 70))}"
        for i in range(11)
    ] + ["la di da " * 12]
    texts = []
    for i in range(90):
        words = rng.choice(items).split()[rng.choice([0, 0, 2, 9]) :]
        for _ in range(rng.choice([0, 1, 1, 2])):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = ["edit"] * rng.randint(
                0, 1
            )
        prefix = generate_words(f"b{i}", rng.choice([0, 3, 200 + i]))
        suffix = generate_words(f"a{i}", i % 3 * 20)
        texts.append(" ".join(prefix + words + suffix))
    rows = flag_leaks(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, enumerate(items)),
        options,
    ).collect()
    actual = {
        (row.doc_id, leak.item_id): (leak.similarity, leak.start)
        for row in rows
        for leak in row.leaks
    }
    assert actual == brute_force_best_matches(texts, items, options)
    assert 20 < len(actual) < len(texts)


def test_missing_shingle_is_penalised_once(spark):
    words = generate_words("item", 40)
    variants = [
        [*words[:20], "edit", *words[21:]],
        words[:20] + words[21:],
        words[:33],
        words[:32],
    ]
    texts = [
        " ".join([generate_text("before", 240), *variant, generate_text("after", 30)])
        for variant in variants
    ]
    rows = (
        flag_leaks(
            create_documents_df(spark, texts),
            create_benchmark_df(spark, [(1, " ".join(words))]),
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [[leak.similarity for leak in row.leaks] for row in rows] == [
        [31 / 36],
        [31 / 36],
        [29 / 36],
        [],
    ]


def test_detects_item_without_shared_instruction_prefix(spark):
    items = [
        (i, f"{generate_text('instructions', 40)} {generate_text(i, 40)}")
        for i in range(130)
    ]
    text = f"{generate_text('before', 100)} {generate_text(7, 40)} {generate_text('after', 100)}"
    (leak,) = (
        flag_leaks(
            create_documents_df(spark, [text]), create_benchmark_df(spark, items)
        )
        .first()
        .leaks
    )
    assert tuple(leak) == (7, 36 * 8 / (40 * 8 + 36), 60, 140)


def test_handles_edge_case_rows_and_items(spark, tight_limits):
    question = "What is the capital of the Grand Duchy of Nowhere?"
    essay = generate_text("essay", 600)
    items = [
        (2, question),
        (1, question.upper()),
        (3, None),
        (4, " ?"),
        (None, "Three short words"),
        (6, essay),
    ]
    contaminated_rows = [
        (
            20,
            f"{generate_text(11, 30_000)} what IS the\ncapital, of the grand-duchy of nowhere",
        ),
        (21, f"{generate_text(21, 500)} {essay} just three short words"),
        (None, question),
        (None, question),
    ]
    input_df = with_conflicting_columns(
        create_documents_df(spark, [*make_edge_case_rows(), *contaminated_rows]),
        "leaks",
        "words",
        "hash",
    )
    rows = flag_leaks(
        input_df,
        with_conflicting_columns(create_benchmark_df(spark, items), "item", "words"),
    ).collect()
    assert len(rows) == input_df.count()
    assert sorted(
        (
            (row.doc_id, [tuple(leak) for leak in row.leaks])
            for row in rows
            if row.leaks
        ),
        key=str,
    ) == [
        (20, [(1, 1.0, 30_000, 30_010)]),
        (21, [(None, 1.0, 1101, 1104), (6, 1.0, 500, 1100)]),
        *[(None, [(1, 1.0, 0, 10)])] * 2,
    ]
    assert_conflicting_columns_preserved(rows)


def test_handles_empty_inputs(spark):
    assert (
        flag_leaks(
            create_documents_df(spark, [generate_text(1, 30)]),
            create_benchmark_df(spark, []),
        )
        .first()
        .leaks
        == []
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, []),
            create_benchmark_df(spark, [(1, generate_text(1, 30))]),
        ).count()
        == 0
    )


def test_query_flags_contaminated_documents(spark, tiny_data):
    texts = [
        row.text
        for row in spark.read.parquet(f"{tiny_data}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    ]
    items = [
        row.text
        for row in spark.read.parquet(f"{tiny_data}/benchmark.parquet").collect()
    ]
    contaminated_indices = {
        index
        for index, _ in brute_force_best_matches(texts, items, DecontaminationOptions())
    }
    result = queries.benchmark_leaks(spark, tiny_data)
    assert [row.contaminated for row in result.orderBy("doc_id").collect()] == [
        i in contaminated_indices for i in range(len(texts))
    ]
    assert contaminated_indices
    assert_no_python_udfs(result)
