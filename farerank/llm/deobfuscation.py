"""Restore words obfuscated with leetspeak, spacing or repeated letters.

The input is modelled as plain text sent through a noisy channel. Each observed character has up to four candidate
readings: itself, up to two letters it resembles, or a deletion. The channel model assigns a cost to each reading, a
character model trained on the corpus scores the resulting text, and the Viterbi algorithm finds the lowest-cost path
through the lattice. For example, ``1d10t``, ``i d i o t`` and ``idiiiooot`` all become ``idiot`` if the corpus uses
that spelling.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farerank.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, is_run_start
from farerank.llm.corpus import (
    TEXT,
    BatchFunction,
    append_computed_columns,
    configure_executors,
    text_or_empty,
    split_text_batches,
)
from farerank.llm.words import WordCache, Words

RESTORED = "restored"

# Characters substituted for letters, and separators inserted between letters.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
}
LETTER_SEPARATORS = b" .-_*"
TRAILING_PUNCTUATION = b".,;:!?"

# Channel model costs for each reading, in nats. Keeping a letter costs about 2.5 under the character model.
LOOK_ALIKE_READ, LOOK_ALIKE_KEPT = 2.0, 10.0
SPACING_DROPPED, SEPARATOR_DROPPED = 0.0, 5.0
DOUBLE_DROPPED = 7.0
SECOND_OF_MANY_DROPPED = 2.5
THIRD_DROPPED = 0.0
THIRD_KEPT = 5.0

MIN_SPACED_LETTERS = 3

# Longer runs without whitespace are decoded in consecutive chunks of this many characters.
CHUNK_LENGTH = 256

# The model's alphabet is the word boundary, a to z, and all other letters bucketed into the remaining symbols.
BOUNDARY, N_SYMBOLS = 0, 64
SMOOTHING = 4.0

KEEP, DROP, N_READINGS = 0, 3, 4
NO_CHARACTER = -1


@cache
def _build_symbol_table() -> np.ndarray:
    code_points = np.arange(2**16)
    is_letter = np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in range(len(code_points))
        ]
    )
    is_ascii_lower = (code_points >= ord("a")) & (code_points <= ord("z"))
    return np.select(
        [is_ascii_lower, is_letter],
        [code_points - ord("a") + 1, 27 + code_points % (N_SYMBOLS - 27)],
        BOUNDARY,
    )


def _to_symbols(characters: np.ndarray) -> np.ndarray:
    return _build_symbol_table().take(characters, mode="clip")


@dataclass(frozen=True)
class CharacterModel:
    """Character trigram model, stored as log probabilities indexed by in-word two-letter context and next symbol."""

    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs_df: DataFrame) -> "CharacterModel":
        """Count trigrams across all texts and interpolate them with bigram and unigram estimates."""
        configure_executors(docs_df.sparkSession)
        partial_counts_df = docs_df.select(text_or_empty().alias(TEXT)).mapInArrow(
            _count_trigrams, "cell bigint, n double"
        )
        totals = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts = np.bincount(
            totals["cell"].to_numpy(), totals["n"].to_numpy(), N_SYMBOLS**3
        ).reshape([N_SYMBOLS] * 3)
        probabilities = 1 / N_SYMBOLS
        for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
            probabilities = (ngram_counts + SMOOTHING * probabilities) / (
                ngram_counts.sum(axis=-1, keepdims=True) + SMOOTHING
            )
        return cls(np.log(probabilities).reshape(-1, N_SYMBOLS).astype(np.float32))

    def restore(self, units: pa.Array) -> Ragged:
        """Return the most likely plain text of each unit from :func:`split_units`, as lowercase UTF-8 bytes."""
        observed = Ragged.of_code_points(pc.utf8_lower(units))
        readings, costs = _build_lattice(observed)
        starts = np.flatnonzero(concat_ranges(0, observed.lengths) % CHUNK_LENGTH == 0)
        stops = np.append(starts, len(readings))[1:]
        n_ambiguous_before = lengths_to_offsets(
            np.isfinite(costs[:, KEEP + 1 :]).any(axis=1)
        )
        is_ambiguous = n_ambiguous_before[stops] > n_ambiguous_before[starts]
        decoded = self._viterbi(
            readings, costs, starts[is_ambiguous], stops[is_ambiguous]
        )
        return Ragged(decoded, observed.offsets).keep(decoded != NO_CHARACTER).to_utf8()

    def start_restoring(self) -> BatchFunction:
        """Return a function that restores batches of full texts, caching the results per word."""
        word_cache = WordCache(self.restore)
        return lambda texts: [
            pc.utf8_rtrim(word_cache.apply(*split_units(texts)).to_strings(), " ")
        ]

    def _viterbi(
        self,
        readings: np.ndarray,
        costs: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Return the best reading of each character. All chunks are decoded in lockstep, with one path per context."""
        chunk = np.arange(len(starts))
        context = np.zeros(len(starts), np.int64)
        score = np.zeros(len(starts))
        paths, backpointers = chunk, []
        while len(paths):
            positions = starts[chunk[paths]] + len(backpointers)
            rows, arcs = np.nonzero(np.isfinite(costs[positions]))
            parent, positions = paths[rows], positions[rows]
            reading = readings[positions, arcs]
            chunk = chunk[parent]
            prev_context = context[parent]
            symbol = _to_symbols(reading)
            is_epsilon = (reading == NO_CHARACTER) | (
                (symbol == BOUNDARY) & (prev_context == BOUNDARY)
            )
            score = (
                score[parent]
                - costs[positions, arcs]
                + np.where(is_epsilon, 0, self.log_probabilities[prev_context, symbol])
            )
            is_last = positions == stops[chunk] - 1
            next_context = np.where(
                symbol == BOUNDARY,
                BOUNDARY,
                prev_context % N_SYMBOLS * N_SYMBOLS + symbol,
            )
            context = np.select(
                [is_last, is_epsilon], [BOUNDARY, prev_context], next_context
            )

            state = chunk * N_SYMBOLS**2 + context
            order = np.lexsort((-score, state))
            best = order[is_run_start(state[order])]
            chunk = chunk[best]
            context = context[best]
            score = score[best]
            backpointers.append(
                (
                    parent[best],
                    positions[best],
                    reading[best],
                    np.flatnonzero(is_last[best]),
                )
            )
            paths = np.flatnonzero(~is_last[best])

        decoded = readings[:, KEEP].copy()
        for parent, positions, reading, finished in reversed(backpointers):
            paths = np.concatenate([paths, finished])
            decoded[positions[paths]] = reading[paths]
            paths = parent[paths]
        return decoded


def deobfuscate_text(docs_df: DataFrame, model: CharacterModel) -> DataFrame:
    """Append the deobfuscated text as ``restored``, lowercased and single-spaced. Null text gives an empty string."""
    return append_computed_columns(
        docs_df, model.start_restoring, f"{RESTORED} string", text_or_empty()
    )


def split_units(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the texts with a space after each word, and a byte mask marking the start of each unit.

    A unit is either a word or a run of space-separated letters.
    """
    words = Words.of(texts)
    starts = words.starts[:-1]
    stops = words.starts[1:] - 1
    n_bytes_after_first_char = (
        stops
        - starts
        - 1
        - np.searchsorted([0xC0, 0xE0, 0xF0], words.data[starts], "right")
    )
    ends_spaced_run = (n_bytes_after_first_char == 1) & _is_in(
        words.data[stops - 1], TRAILING_PUNCTUATION
    )
    continues_run = np.append(
        np.roll(n_bytes_after_first_char == 0, 1)
        & ((n_bytes_after_first_char == 0) | ends_spaced_run),
        False,
    )
    continues_run[words.first] = False
    run_lengths = np.diff(np.flatnonzero(~continues_run))
    is_unit_start = np.zeros(len(words.data), bool)
    is_unit_start[starts] = ~continues_run[:-1] | np.repeat(
        run_lengths < MIN_SPACED_LETTERS, run_lengths
    )
    return Ragged(words.data, words.starts[words.first]), is_unit_start


def _is_in(characters: np.ndarray, charset: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(charset)).take(characters, mode="clip")


def _build_lattice(units: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate readings of each character and their costs. Unavailable readings have infinite cost.

    Every unit ends with a space, so checks on neighbouring characters never mix up adjacent units.
    """
    observed = units.values.astype(np.int32)
    unit_ids = units.owners
    readings = np.full((len(observed), N_READINGS), NO_CHARACTER, np.int32)
    costs = np.full(readings.shape, np.inf, np.float32)
    readings[:, KEEP], costs[:, KEEP] = observed, 0

    is_letter = _to_symbols(observed) != BOUNDARY
    in_word = (np.bincount(unit_ids[is_letter], minlength=len(units)) > 0)[unit_ids]
    is_homoglyph = _is_in(observed, "".join(HOMOGLYPHS).encode()) & in_word
    is_exclamation = observed == ord("!")
    is_homoglyph &= ~is_exclamation | np.roll(
        is_letter | (is_homoglyph & ~is_exclamation), -1
    )
    homoglyph_positions = np.flatnonzero(is_homoglyph)
    costs[homoglyph_positions, KEEP] = LOOK_ALIKE_KEPT
    for homoglyph, letters in HOMOGLYPHS.items():
        positions = homoglyph_positions[observed[homoglyph_positions] == ord(homoglyph)]
        arcs = slice(KEEP + 1, KEEP + 1 + len(letters))
        readings[positions, arcs], costs[positions, arcs] = [
            ord(letter) for letter in letters
        ], LOOK_ALIKE_READ

    is_word_char = is_letter | is_homoglyph
    is_inner = np.roll(is_word_char, 1) & np.roll(
        is_word_char & ~is_run_start(unit_ids), -1
    )
    is_separator = _is_in(observed, LETTER_SEPARATORS) & is_inner
    is_spacing = ~np.roll(is_word_char, 2) & ~np.roll(is_word_char, -2)
    costs[is_separator, DROP] = np.where(
        is_spacing[is_separator], SPACING_DROPPED, SEPARATOR_DROPPED
    )

    is_repeat = is_word_char & ~is_run_start(observed)
    is_third_or_later = is_repeat & np.roll(is_repeat, 1)
    costs[is_repeat, DROP] = np.where(
        np.roll(is_repeat, -1)[is_repeat], SECOND_OF_MANY_DROPPED, DOUBLE_DROPPED
    )
    costs[is_third_or_later] += THIRD_KEPT
    costs[is_third_or_later, DROP] = THIRD_DROPPED
    return readings, costs


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(N_SYMBOLS**3)
    for batch in split_text_batches(batches):
        words = Words.of(batch[TEXT])
        distinct_words, frequencies = (
            Ragged(words.data, words.starts).to_strings().value_counts().flatten()
        )
        code_points = Ragged.of_code_points(pc.utf8_lower(distinct_words))
        symbol = _to_symbols(code_points.values)
        prev_symbol = np.roll(symbol, 1)
        context = np.where(
            prev_symbol == BOUNDARY,
            BOUNDARY,
            np.roll(symbol, 2) * N_SYMBOLS + prev_symbol,
        )
        weights = np.repeat(frequencies.to_numpy(), code_points.lengths)
        counts += np.bincount(context * N_SYMBOLS + symbol, weights, len(counts))
    # Consecutive word boundaries do not count as a transition.
    counts[BOUNDARY] = 0
    yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})
