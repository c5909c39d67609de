"""Split batches of texts into words and cache expensive per-word computations."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farerank.llm.arrays import Ragged, concat_ranges

SPACE, TAB, CARRIAGE_RETURN = 0x20, 0x09, 0x0D

CACHE_BYTES = 24 * 1024 * 1024


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == SPACE) | ((data >= TAB) & (data <= CARRIAGE_RETURN))


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words on ASCII whitespace.

    Attributes:
        data: The bytes of all words, each followed by a single space.
        starts: The start offset of each word in ``data``, followed by the end offset of the last one.
        first: The index of each text's first word, followed by the total word count.
        sources: The start offset of each word in the bytes of the original texts.
    """

    data: np.ndarray
    starts: np.ndarray
    first: np.ndarray
    sources: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. Nulls are treated as empty strings."""
        padded = Ragged.of_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
        )
        is_space = is_whitespace(padded.values)
        is_word_end = is_space.copy()
        is_word_end[:1] = False
        is_word_end[1:] &= ~is_space[:-1]
        keep_mask = is_word_end | ~is_space
        data = padded.values[keep_mask]
        ends = np.flatnonzero(is_word_end[keep_mask])
        data[ends] = SPACE
        starts = np.append(0, ends + 1)
        padded_ends = np.flatnonzero(is_word_end)
        first_word_indices = np.searchsorted(padded_ends, padded.offsets)
        padding = np.repeat(np.arange(len(texts)), np.diff(first_word_indices))
        return cls(
            data,
            starts,
            first_word_indices,
            padded_ends - (ends - starts[:-1]) - padding,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``width`` words within a text."""
        n_windows = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(n_windows)), n_windows), concat_ranges(
            self.first[:-1], n_windows
        )

    def phrases(
        self, first_word_indices: np.ndarray, width: np.ndarray | int
    ) -> Iterator[bytes]:
        """Return the space-joined n-gram of ``width`` words starting at each of ``first_word_indices``."""
        starts = self.starts[first_word_indices]
        stops = self.starts[first_word_indices + width] - 1
        return map(self._bytes.__getitem__, map(slice, starts.data, stops.data))

    @cached_property
    def _bytes(self) -> bytes:
        return self.data.tobytes()


class WordCache:
    """Applies ``compute``, which maps words to rows of numbers, to texts and caches the result for each word.

    Most words repeat, so most lookups are cache hits. When the cache is full, it evicts the least frequently used
    half of its entries, counting one use per batch.
    """

    def __init__(
        self, compute: Callable[[pa.Array], Ragged], max_bytes: int = CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._answers = compute(self._words)
        self._uses = np.zeros(0, np.int32)

    def apply(self, texts: Ragged, is_word_start: np.ndarray) -> Ragged:
        """Split texts before each byte flagged in ``is_word_start`` and concatenate each text's per-word results."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[texts.offsets] = True
        offsets = np.flatnonzero(is_boundary)
        words = Ragged(texts.values, offsets).to_strings().dictionary_encode()
        cache_rows = self._rows_of(words.dictionary)[words.indices.to_numpy()]
        return self._answers.take(cache_rows).merge_rows(
            np.searchsorted(offsets, texts.offsets)
        )

    def _rows_of(self, distinct_words: pa.Array) -> np.ndarray:
        while len(self._words) and self._n_bytes > self._max_bytes:
            self._forget_rare_words()
        # Arrow rebuilds its hash table on every call, so use the smaller array as the value set.
        batch_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_rows = np.full(len(distinct_words), -1)
        cache_rows[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_rows < 0)
        self._uses = np.pad(self._uses + (batch_indices >= 0), (0, len(misses)))
        if len(misses):
            cache_rows[misses] = len(self._words) + np.arange(len(misses))
            new_words = distinct_words.take(misses)
            self._answers = self._answers.followed_by(self._compute(new_words))
            self._words = pa.concat_arrays([self._words, new_words])
        return cache_rows

    @property
    def _n_bytes(self) -> int:
        return sum(
            array.nbytes
            for array in (
                self._words,
                self._answers.values,
                self._answers.offsets,
                self._uses,
            )
        )

    def _forget_rare_words(self) -> None:
        retained_rows = np.argsort(self._uses, kind="stable")[
            (len(self._uses) + 1) // 2 :
        ]
        self._words, self._answers = self._words.take(
            retained_rows
        ), self._answers.take(retained_rows)
        # Decay the counts so that words from a new language or topic can displace stale entries.
        self._uses = self._uses[retained_rows] // 2
