"""Tokenize texts with the ``tokenizers`` library, caching token ids per word when that gives identical results."""

import os
import string
from functools import cache, lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from farerank.llm.arrays import Ragged, lengths_to_offsets
from farerank.llm.words import SPACE, WordCache, is_whitespace

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

WORD_BATCH_SIZE = 512

LINE_FEED = 0x0A
# The excluded punctuation characters appear in special tokens, which must not be split.
IS_PUNCTUATION = np.isin(
    np.arange(256), [ord(char) for char in string.punctuation if char not in "|>]_"]
)
# The first and second-to-last UTF-8 bytes of every non-ASCII whitespace character.
MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"Pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(folder, name)


class TextEncoder:
    """Encodes texts to the same ids as the tokenizer, without adding special tokens, truncating or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = (
            WordCache(self._encode_each)
            if _supports_word_splitting(self._tokenizer)
            else None
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        if self._cache is None:
            return self._encode_each(texts)
        text_bytes = Ragged.of_bytes(texts)
        return self._cache.apply(text_bytes, _find_safe_split_points(text_bytes.values))

    def _encode_each(self, texts: pa.Array) -> Ragged:
        token_ids = [np.zeros(0, np.uint32)]
        lengths = [np.zeros(0, np.int64)]
        for batch in batched(texts.to_numpy(zero_copy_only=False), WORD_BATCH_SIZE):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_ids.append(np.array(encoding.ids, np.uint32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return Ragged(
            np.concatenate(token_ids), lengths_to_offsets(np.concatenate(lengths))
        )


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TextEncoder:
    """Return the per-process encoder, so that tasks reuse the word cache populated by earlier tasks."""
    return TextEncoder(definition)


@cache
def _build_word_end_table() -> np.ndarray:
    """Build a lookup table of whether a text's last two bytes are guaranteed to end a letter or digit."""
    is_word_end = np.zeros((256, 256), bool)
    is_word_end[:, list((string.ascii_letters + string.digits).encode())] = True
    for letter in filter(str.isalpha, map(chr, range(0x80, 0x800))):
        is_word_end[tuple(letter.encode())] = True
    return is_word_end


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where the byte-level pre-tokenizer always splits, regardless of context.

    These are before whitespace that follows non-whitespace, before punctuation that follows a letter or digit, and
    after a line feed with no whitespace on either side.
    """
    is_split = np.zeros(len(data), bool)
    positions = (
        np.flatnonzero(is_whitespace(data[1:]) | IS_PUNCTUATION.take(data[1:])) + 1
    )
    prev2 = data[positions - 2]
    prev1 = data[positions - 1]
    current = data[positions]
    maybe_space = (prev1 <= SPACE) | (
        (prev1 >= 0x80) & np.isin(prev2, MULTIBYTE_SPACE_BYTES)
    )
    is_split[positions] = np.where(
        IS_PUNCTUATION[current], _build_word_end_table()[prev2, prev1], ~maybe_space
    )

    line_starts = np.flatnonzero(is_split[:-1] & (data[:-1] == LINE_FEED)) + 1
    is_split[line_starts] = (data[line_starts] > SPACE) & ~np.isin(
        data[line_starts], MULTIBYTE_SPACE_LEAD_BYTES
    )
    return is_split


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Check whether splitting a text at :func:`_find_safe_split_points` leaves its token ids unchanged."""
    splitter = tokenizer.pre_tokenizer
    is_standard_byte_level = (
        isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    has_unsafe_added_token = any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or _find_safe_split_points(np.array(list(token.content.encode()))).any()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        is_standard_byte_level
        and tokenizer.normalizer is None
        and not has_unsafe_added_token
    )
