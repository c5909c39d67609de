"""Tests that recurring template lines are removed and prose is preserved. The log lines are synthetic."""

from collections import Counter

from farerank.llm import queries
from farerank.llm.line_templates import TemplateOptions, drop_template_lines
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    make_edge_case_rows,
    create_documents_df,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)

MIN_THREE_DOCS_SETTINGS = TemplateOptions(min_documents=3)


def get_cleaned_texts(spark, texts, options=MIN_THREE_DOCS_SETTINGS):
    return [
        row.text
        for row in drop_template_lines(create_documents_df(spark, texts), options)
        .orderBy("doc_id")
        .collect()
    ]


def test_removes_literal_lines_and_lines_with_variable_fields(spark):
    def make_boilerplate(i):
        return [
            "All  rights reserved." if i % 2 else " All rights\treserved.\r",
            f"2031-05-{i} 12:00:{i} INFO job-{i} took {i * 7}ms",
            f"Posted by {generate_text(i, 1)} in the forum about {generate_text(-i - 1, 1)}",
            f"Posted by mistake, so {generate_text(i + 50, 1)} has removed it",
            f"Sent from the {'abcd'[i % 4]} office to the {'wxyz'[i // 4]} desk today",
        ]

    texts = [
        "\n".join(
            [
                generate_text(f"a{i}", 9),
                *make_boilerplate(i),
                "",
                f" {generate_text(f'b{i}', 9)} ",
            ]
        )
        for i in range(16)
    ]
    assert get_cleaned_texts(spark, texts) == [
        f"{generate_text(f'a{i}', 9)}\n\n {generate_text(f'b{i}', 9)} "
        for i in range(16)
    ]


def test_preserves_similar_non_template_lines(spark):
    texts = [
        f"It was the {generate_text(i, 5)}\n{i} {i * 3}.5 17\nSee also {generate_text(i, 1)}"
        for i in range(12)
    ]
    texts += [
        f"{generate_text(i, 1)} differs in its very first token only" for i in range(12)
    ]
    assert get_cleaned_texts(spark, texts) == texts


def test_min_documents_counts_distinct_texts(spark):
    log_text = "\n".join(f"step {i} finished" for i in range(50))
    texts = [
        log_text,
        *["a copied\ndocument"] * 20,
        "twice\nx",
        "twice\ny",
        "thrice\np",
        "q\nthrice\nthrice",
        "thrice",
    ]
    assert get_cleaned_texts(spark, texts) == [*texts[:-3], "p", "q", ""]


def test_keep_first_preserves_template_in_first_document_and_its_duplicates(spark):
    rows = [(None, "a\npage 1"), (1, "b\npage 2"), (2, "c\npage 3"), (3, "b\npage 2")]
    options = TemplateOptions(min_documents=3, keep_first=True)
    assert get_cleaned_texts(spark, rows, options) == [
        "a",
        "b\npage 2",
        "c",
        "b\npage 2",
    ]


def test_handles_edge_case_rows(spark, tight_limits):
    long_text = "\n".join(generate_text(i, 4) for i in range(5000))
    body_rows = [(None, "a"), (30, "b"), (30, "b"), (30, "c\nd"), (31, long_text)]
    input_rows = [
        *make_edge_case_rows(),
        *((doc_id, f"{text}\nfooter") for doc_id, text in body_rows),
    ]
    input_df = with_conflicting_columns(
        create_documents_df(spark, input_rows), "line", "n_lines", "_dropped"
    )
    rows = drop_template_lines(input_df, MIN_THREE_DOCS_SETTINGS).collect()
    assert to_sorted_tuples((row.doc_id, row.text) for row in rows) == to_sorted_tuples(
        [*make_edge_case_rows(), *body_rows]
    )
    line_counts = {row.doc_id: (row.n_lines, row.n_lines_dropped) for row in rows}
    assert [line_counts[doc_id] for doc_id in (1, 2, 4, 31)] == [
        (0, 0),
        (0, 0),
        (1, 0),
        (5001, 1),
    ]
    assert_conflicting_columns_preserved(rows)


def test_handles_empty_input(spark):
    assert get_cleaned_texts(spark, []) == []


def test_query_drops_lines_shared_by_at_least_ten_distinct_texts(spark, small_data):
    texts = dict(
        spark.read.parquet(f"{small_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    doc_frequency = Counter(
        line
        for text in set(texts.values())
        for line in set(text.split("\n"))
        if line.strip()
    )
    result = queries.template_lines(spark, small_data)
    expected = {
        i: "\n".join(line for line in text.split("\n") if doc_frequency[line] < 10)
        for i, text in texts.items()
    }
    assert {row.doc_id: row.text for row in result.collect()} == expected != texts
    assert_no_python_udfs(result)
