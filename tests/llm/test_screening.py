"""Tests that Bloom filter pre-filtering prunes most rows before the shuffle without changing the results."""

import pytest

from farerank import settings
from farerank.llm.decontamination import flag_leaks
from farerank.llm.line_templates import drop_template_lines
from farerank.llm.repeats import remove_repeated_passages
from farerank.llm.screening import bloom_filter_join
from farerank.operators.frames import create_local_dataframe
from farerank.operators.lookups import Lookup
from farerank.session import run_concurrently
from tests.llm.support import (
    assert_no_python_udfs,
    create_documents_df,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)
from tests.support import session_settings

KEY_COLUMNS = ["name", "number"]


@pytest.fixture(scope="module")
def findings(spark):
    return Lookup.of(
        spark.range(0, 10_000, 50).selectExpr(
            "string(id) AS name", "id % 7 AS number", "-id AS found"
        )
    )


@pytest.fixture(scope="module")
def rows(spark):
    """Return rows with duplicated join keys, some null, and one key column of a narrower type than in ``findings``."""
    key_exprs = [
        "nullif(string(id % 10000), '100') AS name",
        "int(id % 10000 % 7) AS number",
    ]
    return with_conflicting_columns(
        spark.range(20_000).selectExpr(*key_exprs), "_word", "_bits"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_matches_regular_join(spark, findings, rows, how):
    expected = findings.join(rows, KEY_COLUMNS, how)
    with session_settings(spark, {settings.MAX_BROADCAST_BYTES: 2400}):
        result = bloom_filter_join(findings, rows, KEY_COLUMNS, how)
    assert result.dtypes == expected.dtypes
    assert to_sorted_tuples(result.collect()) == to_sorted_tuples(expected.collect())
    assert_no_python_udfs(result)


def test_prunes_most_unmatched_rows_before_shuffle(spark, findings, rows):
    shuffled_row_counts = []

    class RowCountingLookup(Lookup):
        def join(self, rows, keys, how="left"):
            shuffled_row_counts.append(rows.count())
            return super().join(rows, keys, how)

    with session_settings(spark, {settings.MAX_BROADCAST_BYTES: 2400}):
        bloom_filter_join(
            RowCountingLookup(findings.table, findings.n_bytes), rows, KEY_COLUMNS
        )
    assert 398 <= shuffled_row_counts[0] < 600


def test_operators_find_all_matches_with_bloom_filter(spark):
    passage = generate_text("passage", 50)
    docs_df = create_documents_df(
        spark, [generate_text(i, 20) + f"\n{passage}" * (i < 12) for i in range(40)]
    )
    benchmark_df = create_local_dataframe(
        spark, [(1, passage)], "item_id bigint, text string"
    )

    def collect_doc_ids(df, condition):
        return sorted(row.doc_id for row in df.filter(condition).collect())

    with session_settings(spark, {settings.MAX_BROADCAST_BYTES: 72}):
        matched_ids = run_concurrently(
            spark,
            lambda: collect_doc_ids(
                flag_leaks(docs_df, benchmark_df), "size(leaks) = 1"
            ),
            lambda: collect_doc_ids(
                drop_template_lines(docs_df), "n_lines_dropped = 1"
            ),
            lambda: collect_doc_ids(
                remove_repeated_passages(docs_df), "n_removed = 50"
            ),
        )
    assert matched_ids == [[*range(12)], [*range(12)], [*range(1, 12)]]
