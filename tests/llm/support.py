"""Test data generators and assertion helpers for the corpus operators."""

import random
import re

from farerank.operators.frames import create_local_dataframe
from tests.support import get_physical_plan

SYLLABLES = (
    "ba",
    "ce",
    "di",
    "fo",
    "gu",
    "ha",
    "ké",
    "li",
    "mo",
    "nü",
    "pa",
    "re",
    "si",
    "to",
    "vu",
    "ze",
)

# Names that collide with the operators' temporary columns, plus one that Spark cannot parse unless it is quoted.
CONFLICTING_COLUMN_NAMES = (
    "_key",
    "_record",
    "_score",
    "_marks",
    "_version",
    "_part",
    "_origin",
    "doc",
    "key",
    "a.b c",
)


def create_documents_df(spark, rows, n_partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` pairs, or from plain texts with their zero-based index as the id."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_local_dataframe(
        spark, pairs, "doc_id bigint, text string"
    ).repartition(n_partitions)


def with_conflicting_columns(df, *extra_columns):
    return df.selectExpr(
        "*",
        *(
            f"'kept' AS `{name}`"
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)
        ),
    )


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == "kept" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def assert_no_python_udfs(df):
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))


def generate_words(seed, n_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def generate_text(seed, n_words):
    return " ".join(generate_words(seed, n_words))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows(long_text_words=30_000):
    """Return rows with null and boundary ids, duplicate rows and ids, and null, empty, blank, Unicode and long texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (
            5,
            "Ünïcödé 😀 漢字 text  with\x00odd  characters, it's 1,000.5!\n\n\tIndented.",
        ),
        (6, generate_text(6, 80)),
        (6, generate_text(6, 80)),
        (7, generate_text(70, 60)),
        (7, generate_text(71, 90)),
        (None, generate_text(8, 70)),
        (None, None),
        (-(2**63), generate_text(9, 55)),
        (2**63 - 1, generate_text(10, 55)),
        (11, generate_text(11, long_text_words)),
    ]


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)
