"""Tests for substring deduplication, checked against a brute-force comparison of all windows."""

import random

import pytest

from farerank.llm import packs, queries, queries_sql
from farerank.llm.repeats import remove_repeated_passages
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    create_documents_df,
    to_sorted_tuples,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql


def brute_force_remove_repeats(rows, window):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(window))))

    min_doc_id_by_ngram = {}
    for doc_id, text in rows:
        for _, ngram in (
            enumerate_ngrams(split_words(text)) if doc_id is not None else ()
        ):
            min_doc_id_by_ngram[ngram] = min(
                doc_id, min_doc_id_by_ngram.get(ngram, doc_id)
            )
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            start
            for start, ngram in enumerate_ngrams(words)
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed_positions), [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def assert_matches_brute_force(result, rows, window):
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_remove_repeats(rows, window)
    )


@pytest.mark.parametrize("window, n_partitions", [(1, 2), (8, 1), (9, 8)])
def test_matches_brute_force_on_two_word_vocabulary(spark, window, n_partitions):
    rng = random.Random(window)
    rows = [
        (rng.randrange(60), " ".join(rng.choices(["a", "bé"], k=rng.randrange(30))))
        for _ in range(80)
    ]
    assert_matches_brute_force(
        remove_repeated_passages(
            create_documents_df(spark, rows, n_partitions), window
        ).collect(),
        rows,
        window,
    )


def test_removes_passage_at_any_offset_unless_shorter_than_window(
    spark, tight_limits, monkeypatch
):
    monkeypatch.setattr(packs, "MAX_DIRECT_BUCKETS", 4)
    rows = [
        (
            i,
            f"{generate_text(i, i)} {generate_text('long', 50)} {generate_text(-i - 1, 9)} {generate_text('short', 49)} end{i}",
        )
        for i in range(60)
    ]
    assert_matches_brute_force(
        remove_repeated_passages(create_documents_df(spark, rows, 8)).collect(),
        rows,
        50,
    )


def test_detects_duplicate_when_first_document_with_anchor_matches_only_partially(
    spark,
):
    passage = split_words(generate_text("passage", 50))
    texts = [
        " ".join(passage[15:40]),
        " ".join(["x"] * 10 + passage),
        " ".join(["y"] * 3 + passage),
    ]
    result = remove_repeated_passages(
        create_documents_df(spark, texts).repartitionByRange(3, "doc_id")
    ).orderBy("doc_id")
    assert [row.n_removed for row in result.collect()] == [0, 0, 50]


def test_deduplicates_all_rows_of_same_id_when_first_occurrence_is_in_another_partition(
    spark,
):
    passage = generate_text("passage", 50)
    earlier_rows = [(1, passage)]
    later_rows = [
        (2, f"x {passage}"),
        (2, f"y y {passage} z {passage}"),
        (2, f"x {passage}"),
    ]
    result = remove_repeated_passages(
        create_documents_df(spark, earlier_rows, 2).union(
            create_documents_df(spark, later_rows, 1)
        )
    ).collect()
    assert_matches_brute_force(result, earlier_rows + later_rows, 50)


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    texts = ["a b c d e . p q r", "Title\n\n a  b\tc d e\nmiddle,\n\tindented p q r"]
    row = (
        remove_repeated_passages(create_documents_df(spark, texts), window=3)
        .filter("doc_id = 1")
        .first()
    )
    assert row.text == "Title\n\n middle,\n\tindented "
    assert [tuple(span) for span in row.repeats] == [(1, 6), (8, 11)]


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (20, generate_text(11, 70_000)),
        (21, generate_text(8, 70)),
        (0, generate_text(71, 60)),
    ]
    rows += [(30 + i, "spam " * 200) for i in range(9)]
    result = remove_repeated_passages(
        with_conflicting_columns(
            create_documents_df(spark, rows), "n_words", "version", "marks"
        )
    ).collect()
    assert_matches_brute_force(result, rows, 50)
    assert sum(row.text is None for row in result) == 2
    assert_conflicting_columns_preserved(result)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).count() == 0


def test_query_matches_sql(spark, tiny_data):
    assert_matches_sql(
        queries.repeated_passages(spark, tiny_data),
        queries_sql.REPEATED_PASSAGES_SQL,
        tiny_data,
    )
