"""SentencePiece encoding with a batched Viterbi search, and decoding.

Texts are split into words at boundaries that no piece can span. Distinct words of the same length are then processed
as a batch, one character at a time: the hashes of all substrings ending at that position are looked up in the sorted
piece keys, and a vectorised argmax selects the best last piece as the backpointer.

For a unigram vocabulary, the best path is the encoding. For a BPE vocabulary, transitions between pieces that cannot
be adjacent under BPE are disallowed, which leaves exactly the path that the ``sentencepiece`` library produces.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farerank.llm.arrays import Ragged, is_run_start
from farerank.llm.corpus import (
    TEXT,
    BatchFunction,
    append_computed_columns,
    text_or_empty,
)
from farerank.llm.piece_model import (
    NO_PIECE_ID,
    SPACE_MARK,
    MergeRules,
    PieceIndex,
    PieceModel,
    extend_hashes,
)
from farerank.llm.words import SPACE, WordCache

IDS = "ids"

# An unknown character scores this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Append each text's token ``ids`` and a ``round_trips`` flag for whether they decode to the original text.

    The round trip fails only for text containing U+2581, which SentencePiece treats as a space. Null and empty texts
    have no ids, and long texts are not truncated. Score ties are broken in favour of the longer last piece. Rows are
    encoded independently, so null ids and duplicate rows do not affect the result. Other columns are preserved unless
    their name collides with an output column. Empty input gives empty output. No shuffle is required.
    """
    codec = _PieceCodec(model)
    return append_computed_columns(
        docs,
        codec.start_encoding,
        f"{IDS} array<int>, round_trips boolean",
        text_or_empty(),
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into ``text``.

    A null array decodes to an empty string, and control ids are skipped. Null and out-of-vocabulary ids decode as the
    unknown token, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decode = partial(_decode_lists, model.surfaces(), model.unknown_id)
    decoded = append_computed_columns(
        encoded, lambda: decode, f"{TEXT} binary", F.col(IDS)
    )
    return decoded.withColumn(TEXT, text_or_empty())


class _PieceCodec:
    """Lookup arrays for encoding, built once and shipped to the executors."""

    def __init__(self, model: PieceModel):
        self._index = PieceIndex(model)
        self._rules = MergeRules(model, self._index) if model.merges else None
        self._longest = int(self._index.lengths.max())
        self._unknown_id = model.unknown_id
        self._byte_ids = np.array(model.byte_ids, np.int32)
        self._surfaces = model.surfaces()
        self._joined = model.joined_bytes()
        is_reachable = self._rules.can_form if self._rules else True
        self._scores = np.append(np.where(is_reachable, model.scores, -np.inf), -np.inf)
        self._scores[model.unknown_id] = min(model.scores) - UNKNOWN_PENALTY

    def start_encoding(self) -> BatchFunction:
        cache = WordCache(self._encode_words)

        def encode(texts: pa.Array) -> list[pa.Array]:
            texts = texts.cast(pa.string())
            prefixed = pc.binary_join_element_wise(
                "", pc.replace_substring(texts, SPACE_MARK, " "), " "
            )
            text_bytes = Ragged.of_bytes(
                pc.if_else(pc.equal(texts, ""), texts, prefixed)
            )
            byte_pairs = (
                np.roll(text_bytes.values, 1).astype(np.uint16) << 8 | text_bytes.values
            )
            ids = cache.apply(text_bytes, ~self._joined.take(byte_pairs))
            return [
                ids.to_lists(),
                pc.equal(_decode(self._surfaces, ids), texts.view(pa.binary())),
            ]

        return encode

    def _encode_words(self, words: pa.Array) -> Ragged:
        code_points = Ragged.of_code_points(words)
        word_bytes = Ragged.of_bytes(words)
        piece_ids = np.empty(len(code_points.values), np.int32)
        length_order = np.argsort(code_points.lengths)
        lengths = code_points.lengths[length_order]
        bounds = np.append(np.flatnonzero(is_run_start(lengths)), len(lengths))
        for start, stop in zip(bounds, bounds[1:]):
            char_indices = code_points.offsets[
                length_order[start:stop], None
            ] + np.arange(lengths[start])
            piece_ids[char_indices] = self._backtrack(
                self._viterbi(code_points.values[char_indices])
            )

        is_leading_byte = (word_bytes.values & 0xC0) != 0x80
        ids_per_byte = piece_ids[np.cumsum(is_leading_byte) - 1]
        is_unknown = ids_per_byte == self._unknown_id
        ids = Ragged(
            np.where(is_unknown, self._byte_ids[word_bytes.values], ids_per_byte),
            word_bytes.offsets,
        )
        return ids.keep(is_unknown | (is_leading_byte & (ids_per_byte != NO_PIECE_ID)))

    def _viterbi(self, words: np.ndarray) -> np.ndarray:
        """Return backpointers for equal-length words: the last piece in the best segmentation of each prefix."""
        n_words, length = words.shape
        rows = np.arange(n_words)
        empty_hashes = np.zeros((n_words, 1), np.uint64)
        best_scores = np.zeros((n_words, length + 1))
        backpointers = np.full((n_words, length + 1), self._unknown_id, np.int32)
        hashes = empty_hashes[:, :0]
        for end in range(1, length + 1):
            hashes = extend_hashes(
                np.hstack([hashes, empty_hashes])[:, -self._longest :],
                words[:, end - 1 : end],
            )
            starts = slice(end - hashes.shape[1], end)
            piece_ids = self._index.find(hashes)
            piece_ids[piece_ids[:, -1] == NO_PIECE_ID, -1] = self._unknown_id
            path_scores = best_scores[:, starts] + self._scores[piece_ids]
            if self._rules:
                is_valid = path_scores > -np.inf
                is_valid[is_valid] = self._rules.may_follow(
                    backpointers[:, starts][is_valid], piece_ids[is_valid]
                )
                path_scores[~is_valid] = -np.inf
            best_idx = path_scores.argmax(axis=1)
            best_scores[:, end], backpointers[:, end] = (
                path_scores[rows, best_idx],
                piece_ids[rows, best_idx],
            )
        return backpointers[:, 1:]

    def _backtrack(self, backpointers: np.ndarray) -> np.ndarray:
        """Return the piece ids on the best path, each stored at the position of its last character."""
        best_path = np.full_like(backpointers, NO_PIECE_ID)
        rows = np.arange(len(backpointers))
        ends = np.full(len(backpointers), backpointers.shape[1] - 1)
        while len(rows):
            best_path[rows, ends] = piece_ids = backpointers[rows, ends]
            ends = ends - self._index.lengths[piece_ids]
            rows, ends = rows[ends >= 0], ends[ends >= 0]
        return best_path


def _decode_lists(surfaces: Ragged, unknown_id: int, lists: pa.Array) -> list[pa.Array]:
    ids = Ragged.of_lists(lists, missing=unknown_id)
    valid_ids = np.where(
        (ids.values >= 0) & (ids.values < len(surfaces)), ids.values, unknown_id
    )
    return [_decode(surfaces, Ragged(valid_ids, ids.offsets))]


def _decode(surfaces: Ragged, ids: Ragged) -> pa.Array:
    decoded = (
        Ragged.of_bytes(surfaces.to_binary().take(ids.values))
        .merge_rows(ids.offsets)
        .to_binary()
    )
    return pc.if_else(
        pc.starts_with(decoded, chr(SPACE)),
        pc.binary_replace_slice(decoded, 0, 1, b""),
        decoded,
    )
