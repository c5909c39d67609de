"""Test secret scanning against Python regex matches and brute-force per-window entropy.

All passwords, tokens and keys in this module are synthetic test data.
"""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farerank.llm import queries
from farerank.llm.secret_scan import (
    CHARACTER_CLASSES,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    make_edge_case_rows,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

FAKE_API_KEY = "q7Zp2Lx9Vb4Rt1Km8Wc3Yh6Nd5Fs0Gj"

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_regex_spans(text):
    matches = [
        ("assign", m)
        for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def collect_secret_spans(spark, texts, **options):
    rows = (
        scan_secrets(create_documents_df(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [[tuple(span) for span in row.secrets] for row in rows]


def test_pattern_spans_use_code_point_offsets(spark):
    parts = [
        "password",
        "ToKen",
        "api_key",
        "apikey",
        "ſecret",
        "=",
        ": ",
        " ",
        '"',
        "\n",
        "😀é",
        "AKIA",
        "B7" * 6,
    ]
    parts += ["0a" * 8, "f" * 15, "short", "long.value"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)]
    assert collect_secret_spans(spark, texts, classes=()) == [
        find_regex_spans(text) for text in texts
    ]


@pytest.mark.parametrize(
    "chars", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_max_window_entropy_matches_brute_force(spark, chars):
    def compute_entropy(window):
        return -sum(
            count / len(window) * math.log2(count / len(window))
            for count in Counter(window).values()
        )

    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices(
                chars.alphabet[: rng.randint(1, 70)], k=chars.window + rng.randrange(40)
            )
        )
        for _ in range(60)
    ]
    for text, actual in (
        create_documents_df(spark, texts)
        .select("text", max_window_entropy(F.col("text"), chars))
        .collect()
    ):
        windows = (
            text[start : start + chars.window]
            for start in range(len(text) - chars.window + 1)
        )
        assert actual == pytest.approx(max(map(compute_entropy, windows)), abs=1e-8)


def test_detects_high_entropy_substring_in_low_entropy_token(spark):
    assert collect_secret_spans(spark, [f"é {'z' * 200}{FAKE_API_KEY}{'z' * 200}"]) == [
        [("entropy_base64", 2, 433)]
    ]


def test_detects_short_and_small_alphabet_keys(spark):
    alphabets = [
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + "234567",
    ]
    key_formats = [
        (alphabet, length) for alphabet in alphabets for length in (16, 20, 24, 32)
    ]
    key_formats += [
        (string.ascii_letters + string.digits + "+/", length) for length in (16, 23)
    ]
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet, length in key_formats
        for _ in range(100)
    ]
    spans_per_key = collect_secret_spans(spark, [f"é {key}." for key in keys])
    is_full_match = [
        any(span[1:] == (2, 2 + len(key)) for span in spans)
        for key, spans in zip(keys, spans_per_key)
    ]
    assert (
        min(
            sum(is_full_match[start : start + 100])
            for start in range(0, len(keys), 100)
        )
        >= 90
    )


def test_allow_list_suppresses_only_entropy_findings(spark):
    benign_texts = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "src/main/java/org/quick/brown/fox_jumps-2024",
        string.ascii_letters,
        f"EXAMPLE{FAKE_API_KEY}",
        "31415926535897932384626",
    ]
    assert collect_secret_spans(spark, benign_texts) == [[]] * len(benign_texts)
    assert all(collect_secret_spans(spark, benign_texts, allow_list=()))
    assert collect_secret_spans(spark, [f"token=EXAMPLE{FAKE_API_KEY}"]) == [
        [("assign", 0, 44)]
    ]


def test_overlapping_findings_are_redacted_once(spark):
    texts = [
        f"é token={FAKE_API_KEY} and\n{FAKE_API_KEY}",
        f"{FAKE_API_KEY} 😀",
        "nothing",
        "",
        None,
    ]
    rows = (
        redact_secrets(scan_secrets(create_documents_df(spark, texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [
        "é [secret] and\n[secret]",
        "[secret] 😀",
        "nothing",
        "",
        None,
    ]


def test_handles_edge_case_rows(spark):
    input_rows = [
        *make_edge_case_rows(),
        (20, "passwd=abcd.efgh é " * 20_000),
        (21, "x" * 200_000),
        (22, "Ab" * 50_000),
    ]
    rows = scan_secrets(
        with_conflicting_columns(create_documents_df(spark, input_rows), "secrets")
    ).collect()
    assert len(rows) == len(input_rows)
    assert all(
        [tuple(span) for span in row.secrets] == find_regex_spans(row.text or "")
        for row in rows
    )
    assert_conflicting_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert collect_secret_spans(spark, []) == []


def test_secret_findings_query_covers_all_documents_without_shuffle(spark, small_data):
    texts_by_id = dict(
        spark.read.parquet(f"{small_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    result_df = queries.secret_findings(spark, small_data)
    rows = result_df.collect()
    assert len(rows) == len(texts_by_id) and any(row.spans for row in rows)
    for row in rows:
        spans = find_regex_spans(texts_by_id[row.doc_id])
        formatted_spans = ["{}:{}:{}".format(*span) for span in spans]
        counts = Counter(kind for kind, _, _ in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            counts["assign"],
            counts["access"],
            counts["hex"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
    assert "Exchange" not in get_physical_plan(result_df)
    assert_no_python_udfs(result_df)
