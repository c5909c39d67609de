"""Pattern- and entropy-based secret detection using only built-in Spark expressions.

Three regexes detect well-known credential formats. Other random-looking strings are detected by computing Shannon
entropy over a sliding window on each long run of one character class. The scan is a projection and needs no shuffle.
"""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farerank.llm.corpus import TEXT, text_or_empty
from farerank.llm.expressions import indices, let, cumulative_sum

SECRETS = "secrets"
SPANS_TYPE = "array<struct<start:int,rank:int,end:int,kind:string>>"

# Fixed-point scale for entropy sums, so that sliding the window does not accumulate rounding error.
UNITS_PER_BIT = 2**30


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. The full match is reported if its ``group`` has at least ``min_length`` characters."""

    kind: str
    regex: str
    min_length: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule that reports a run of ``members`` if any window reaches ``min_entropy`` bits per character.

    ``members`` is a regex bracket expression of ASCII characters, and ``window`` is the window size in characters.
    Runs longer than ``max_length`` are left to other classes.
    """

    kind: str
    members: str
    window: int
    min_entropy: float
    max_length: int | None = None

    @property
    def regex(self) -> str:
        """Regex matching runs of at least ``window`` characters and, if set, at most ``max_length``."""
        if self.max_length is None:
            return f"{self.members}{{{self.window},}}"
        return f"(?<!{self.members}){self.members}{{{self.window},{self.max_length}}}(?!{self.members})"

    @property
    def alphabet(self) -> str:
        """All characters matched by ``members``."""
        return "".join(re.findall(self.members, bytes(range(128)).decode()))


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 16),
    SecretPattern("hex", r"[0-9a-f]{32,}", 32),
)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "[0-9a-fA-F]", window=20, min_entropy=3.0),
    CharacterClass("entropy_base64", "[a-zA-Z0-9+/_-]", window=24, min_entropy=4.0),
    CharacterClass(
        "entropy_short_base64",
        "[a-zA-Z0-9+/_-]",
        window=16,
        min_entropy=3.4,
        max_length=23,
    ),
    CharacterClass("entropy_base36", "[a-z0-9]", window=16, min_entropy=3.2),
    CharacterClass("entropy_base32", "[A-Z2-7]", window=16, min_entropy=3.1),
)

# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    r"^[0-9]+$",  # numbers
    r"^(?!(?=[A-Z2-7]++$).*[B-DF-HJ-NP-TV-XZ]{6})"  # except for base32 with six consecutive consonants:
    r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[/_-]|[0-9]{1,4}+(?:[/_-]|$))++$",  # words, identifiers and paths
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"(?i)example|placeholder|changeme|dummy|sample",  # documentation placeholders
    r"(?i)abcdefgh|01234567",  # sequential characters
)


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Append a ``secrets`` column with each finding's ``kind``, ``start`` and exclusive ``end``, in code points.

    Findings of the same kind never overlap, but findings of different kinds may. They are sorted by start, with ties
    broken by rule order. ``allow_list`` suppresses entropy findings that match any of its regexes; it never
    suppresses findings from ``patterns``.

    Null or empty text has no findings, and long texts are not truncated. Each row is scanned independently, so null
    ids and duplicate rows have no effect. Other columns are preserved, an existing ``secrets`` column is overwritten,
    and empty input returns an empty DataFrame.
    """
    rules = [
        (pattern.kind, pattern.regex, _make_length_filter(pattern))
        for pattern in patterns
    ]
    rules += [
        (
            char_class.kind,
            char_class.regex,
            _make_entropy_filter(char_class, allow_list),
        )
        for char_class in classes
    ]

    def find_secrets(text: Column) -> Column:
        spans_by_rule = [
            _find_match_spans(text, regex, predicate, kind, rank)
            for rank, (kind, regex, predicate) in enumerate(rules)
        ]
        return F.sort_array(
            F.flatten(F.array(*spans_by_rule).cast(f"array<{SPANS_TYPE}>"))
        )

    def select_output_fields(span: Column) -> Column:
        return F.struct(*(span[name].alias(name) for name in ("kind", "start", "end")))

    return docs.withColumn(
        SECRETS, F.transform(let(text_or_empty(), find_secrets), select_output_fields)
    )


def redact_secrets(scanned_df: DataFrame, marker: str = "[secret]") -> DataFrame:
    """Replace each span of ``text`` found by :func:`scan_secrets` with ``marker``, merging overlapping spans.

    Text without findings, including null text, is unchanged.
    """
    spans = F.col(SECRETS)
    starts = spans["start"]
    ends = F.sort_array(spans["end"])
    # With starts and ends sorted independently, no finding covers the text between end n and start n + 1.
    gaps = F.arrays_zip(
        F.concat(F.array(F.lit(0)), ends).alias("start"),
        F.concat(starts, F.array(F.length(TEXT))).alias("end"),
    )
    valid_gaps = F.filter(gaps, lambda gap: gap["start"] <= gap["end"])

    def extract_gap_texts(characters: Column) -> Column:
        return F.transform(
            valid_gaps,
            lambda gap: F.array_join(
                F.slice(characters, gap["start"] + 1, gap["end"] - gap["start"]), ""
            ),
        )

    redacted = F.array_join(let(F.split(TEXT, ""), extract_gap_texts), marker)
    return scanned_df.withColumn(
        TEXT, F.when(F.size(spans) > 0, redacted).otherwise(F.col(TEXT))
    )


def max_window_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum entropy, in bits per character, over all windows in a run of ``char_class`` characters.

    A window of size ``n`` with symbol counts ``c`` has entropy ``log2(n) - sum(c * log2(c)) / n``. Each step changes
    only two counts, so the sum is updated incrementally with two table lookups instead of being recomputed.
    """
    window_size = char_class.window
    terms = [
        round(count * math.log2(max(count, 1)) * UNITS_PER_BIT)
        for count in range(window_size + 1)
    ]
    term_deltas = F.array(
        *(
            F.lit(terms[count + 1] - terms[count]).cast("bigint")
            for count in range(window_size)
        )
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def compute_min_total(symbols: Column) -> Column:
        def slide_window(acc: Column, position: Column) -> Column:
            incoming = symbols[position]
            outgoing = F.get(symbols, position - window_size)
            outgoing_delta = F.coalesce(
                F.get(term_deltas, F.get(acc["counts"], outgoing) - 1), F.lit(0)
            )

            def add_incoming(counts: Column) -> Column:
                total = acc["total"] - outgoing_delta + term_deltas[counts[incoming]]
                min_total = F.when(
                    position >= window_size - 1, F.least(acc["lowest"], total)
                )
                return make_state(_increment_at(counts, incoming, 1), total, min_total)

            return let(_increment_at(acc["counts"], outgoing, -1), add_incoming)

        zero_counts = F.array_repeat(F.lit(0), len(char_class.alphabet))
        initial_state = make_state(
            zero_counts, F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
        )
        return F.aggregate(indices(F.size(symbols)), initial_state, slide_window)[
            "lowest"
        ]

    symbol_ids = F.transform(
        F.split(run, ""),
        lambda character: F.position(character, F.lit(char_class.alphabet)) - 1,
    )
    return math.log2(window_size) - let(symbol_ids, compute_min_total) / (
        window_size * UNITS_PER_BIT
    )


def _increment_at(counts: Column, symbol: Column, delta: int) -> Column:
    return let(
        symbol,
        lambda target: F.transform(
            counts, lambda n, index: F.when(index == target, n + delta).otherwise(n)
        ),
    )


def _make_length_filter(pattern: SecretPattern) -> Callable[[Column], Column]:
    return (
        lambda match: F.length(F.regexp_extract(match, pattern.regex, pattern.group))
        >= pattern.min_length
    )


def _make_entropy_filter(
    char_class: CharacterClass, allow_list: Sequence[str]
) -> Callable[[Column], Column]:
    def is_secret(run: Column) -> Column:
        is_allowed = (
            run.rlike("|".join(f"(?:{entry})" for entry in allow_list))
            if allow_list
            else F.lit(False)
        )
        return ~is_allowed & (
            max_window_entropy(run, char_class) >= char_class.min_entropy
        )

    return is_secret


def _find_match_spans(
    text: Column,
    regex: str,
    predicate: Callable[[Column], Column],
    kind: str,
    rank: int,
) -> Column:
    """Return the spans of the regex matches that satisfy ``predicate``.

    Spark does not return match offsets, so they are derived from a cumulative sum of gap and match lengths.
    """

    def compute_spans(matches: Column) -> Column:
        def make_span(match: Column, end: Column) -> Column:
            return F.when(
                predicate(match),
                F.struct(end - F.length(match), F.lit(rank), end, F.lit(kind)),
            )

        gaps = F.slice(F.split(text, regex), 1, F.size(matches))
        ends = cumulative_sum(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        spans = F.filter(F.zip_with(matches, ends, make_span), F.isnotnull).cast(
            SPANS_TYPE
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(SPANS_TYPE))

    return let(F.regexp_extract_all(text, F.lit(regex), 0), compute_spans)
