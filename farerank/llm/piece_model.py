"""Array representation of a SentencePiece vocabulary, for vectorised matching of many words at once."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import sentencepiece

from farerank.llm.arrays import HASH_BASE, Ragged, lengths_to_offsets

NO_PIECE_ID = -1

# SentencePiece's markers for a space within a piece and for an unknown id in decoded text.
SPACE_MARK, UNKNOWN_SURFACE = "▁", " ⁇ "

# Probe text that any non-identity normalisation would change.
_NORMALISATION_PROBE = " ﬁ  Å\t"

FILTER_BITS = 20
MERGE_CACHE_BITS = 21


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with byte fallback.

    Attributes:
        pieces: Mapping from id to text for each regular piece, with space markers replaced by plain spaces.
        scores: The score of each id: a log probability, or the merge priority if ``merges`` is set.
        byte_ids: The ids of the 256 byte pieces, used to encode out-of-vocabulary characters.
        unknown_id: The id of the unknown token.
        merges: Whether texts are segmented by merging pairs (BPE) rather than by the highest total score (unigram).
    """

    pieces: Mapping[int, str]
    scores: Sequence[float]
    byte_ids: Sequence[int]
    unknown_id: int
    merges: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a ``.model`` file, which must have byte fallback, add a leading space and use identity normalisation."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        is_identity = model.normalize(
            _NORMALISATION_PROBE
        ) == f" {_NORMALISATION_PROBE}".replace(" ", SPACE_MARK)
        if not is_identity or not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{path} must have byte fallback, add a leading space and normalise nothing"
            )
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        pieces = {
            i: model.id_to_piece(i).replace(SPACE_MARK, " ")
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        scores = [model.get_score(i) for i in ids]
        # A BPE model stores ranks as its scores; log probabilities are never all integers.
        return cls(
            pieces,
            scores,
            byte_ids,
            model.unk_id(),
            merges=all(score.is_integer() for score in scores),
        )

    def surfaces(self) -> Ragged:
        """Return the bytes that each id decodes to. Control ids decode to empty bytes."""
        bytes_by_id = {i: piece.encode() for i, piece in self.pieces.items()}
        bytes_by_id |= {i: bytes([byte]) for byte, i in enumerate(self.byte_ids)}
        bytes_by_id[self.unknown_id] = UNKNOWN_SURFACE.encode()
        return Ragged.of_bytes(
            pa.array([bytes_by_id.get(i, b"") for i in range(len(self.scores))])
        )

    def joined_bytes(self) -> np.ndarray:
        """Return a mask, indexed by 16-bit byte pair, of the pairs that can occur within one character or piece."""
        joined = np.zeros((256, 256), bool)
        joined[:, 0x80:0xC0] = True
        piece_bytes = Ragged.of_bytes(pa.array(list(self.pieces.values()), pa.string()))
        same_piece = np.diff(piece_bytes.owners) == 0
        joined[
            piece_bytes.values[:-1][same_piece], piece_bytes.values[1:][same_piece]
        ] = True
        return joined.ravel()


def extend_hashes(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Extend each rolling hash by one character. The empty string hashes to 0."""
    return (hashes + characters + 1) * np.uint64(HASH_BASE)


class PieceIndex:
    """Looks up pieces by their rolling hash. Arrays indexed by id have an extra last entry for ``NO_PIECE_ID``."""

    def __init__(self, model: PieceModel):
        ids = np.array(list(model.pieces), np.int32)
        size = len(model.scores) + 1
        self.lengths = np.ones(size, np.int32)
        self.lengths[ids] = [len(piece) for piece in model.pieces.values()]
        self.hashes = np.zeros(size, np.uint64)
        self.hashes[ids] = np.array(
            [reduce(self._extend, piece, 0) for piece in model.pieces.values()],
            np.uint64,
        )
        self._ids = ids[np.argsort(self.hashes[ids])]
        self._keys = self.hashes[self._ids]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece id for each hash, or ``NO_PIECE_ID`` if there is no match."""
        piece_ids = np.full(hashes.shape, NO_PIECE_ID, np.int32)
        is_candidate = self._filter[hashes >> (64 - FILTER_BITS)]
        candidates = hashes[is_candidate]
        positions = np.minimum(
            np.searchsorted(self._keys, candidates), len(self._keys) - 1
        )
        piece_ids[is_candidate] = np.where(
            self._keys[positions] == candidates, self._ids[positions], NO_PIECE_ID
        )
        return piece_ids

    @cached_property
    def _filter(self) -> np.ndarray:
        """Prefilter that rejects most substrings before the binary search, which is 20 times as expensive."""
        return (
            np.bincount(
                (self._keys >> (64 - FILTER_BITS)).astype(np.int64),
                minlength=2**FILTER_BITS,
            )
            > 0
        )

    @staticmethod
    def _extend(prefix_hash: int, character: str) -> int:
        return (prefix_hash + ord(character) + 1) * HASH_BASE % 2**64


class MergeRules:
    """Determines which pieces can be adjacent in a BPE encoding.

    A segmentation matches the BPE output if and only if, for every two adjacent pieces, running BPE on that pair alone
    would produce both pieces without merging across their boundary. Each piece's merge history is therefore computed
    once, and a pair is validated by replaying the two histories together.
    """

    def __init__(self, model: PieceModel, index: PieceIndex):
        self._index = index
        self._unknown_id = model.unknown_id
        self._priorities = np.append(model.scores, -np.inf)
        piece_to_id = {piece: i for i, piece in model.pieces.items()}
        histories = [
            self._record(model.pieces.get(i, ""), piece_to_id, model.scores)
            for i in range(len(model.scores))
        ]
        self._first_step = lengths_to_offsets(
            np.array([len(history) for history in histories])
        )
        steps = np.array(
            [step for history in histories for step in history], np.int32
        ).reshape(-1, 3)
        self._leftmost, self._rightmost, self._next_merge = steps.T.copy()

    @property
    def can_form(self) -> np.ndarray:
        """Mask of the ids whose piece is reachable through BPE merges."""
        return np.diff(self._first_step) > 0

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``right`` piece may follow its ``left`` piece. Recent results are cached."""
        pair_keys = left.astype(np.int64) * len(self._priorities) + right
        slots = (pair_keys.view(np.uint64) * np.uint64(HASH_BASE)) >> (
            64 - MERGE_CACHE_BITS
        )
        entries = self._verdicts[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            unique_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            entries[misses] = (
                unique_keys << 1
                | self._stay_apart(*np.divmod(unique_keys, len(self._priorities)))
            )[inverse]
            self._verdicts[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    @cached_property
    def _verdicts(self) -> np.ndarray:
        return np.full(2**MERGE_CACHE_BITS, -1, np.int64)

    @cached_property
    def _shifts(self) -> np.ndarray:
        """The multiplier applied to a rolling hash when each piece is appended."""
        return np.uint64(HASH_BASE) ** self._index.lengths.astype(np.uint64)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        hashes = self._index.hashes
        is_valid = np.ones(len(left), bool)
        active_pairs = np.flatnonzero(
            (left != self._unknown_id) & (right != self._unknown_id)
        )
        left_step, right_step = (
            self._first_step[left[active_pairs]],
            self._first_step[right[active_pairs]],
        )
        while len(active_pairs):
            left_symbol = self._rightmost[left_step]
            right_symbol = self._leftmost[right_step]
            cross_priority = self._priorities[
                self._index.find(
                    hashes[left_symbol] * self._shifts[right_symbol]
                    + hashes[right_symbol]
                )
            ]
            left_priority, right_priority = (
                self._priorities[self._next_merge[step]]
                for step in (left_step, right_step)
            )
            # Priority ties are broken in favour of the leftmost merge.
            crosses_boundary = (cross_priority > left_priority) & (
                cross_priority >= right_priority
            )
            is_valid[active_pairs[crosses_boundary]] = False
            pending = ~crosses_boundary & (
                np.maximum(left_priority, right_priority) > -np.inf
            )
            left_step, right_step = left_step + (
                left_priority >= right_priority
            ), right_step + (left_priority < right_priority)
            active_pairs, left_step, right_step = (
                active_pairs[pending],
                left_step[pending],
                right_step[pending],
            )
        return is_valid

    @staticmethod
    def _record(
        piece: str, piece_to_id: Mapping[str, int], scores: Sequence[float]
    ) -> list[tuple[int, int, int]]:
        """Return (first symbol, last symbol, next merge) for each step in building ``piece``; empty if unreachable."""
        symbols, steps = list(piece), []
        if not symbols or not all(symbol in piece_to_id for symbol in symbols):
            return []
        while len(symbols) > 1:
            merged_ids = [
                piece_to_id.get(first + second)
                for first, second in zip(symbols, symbols[1:])
            ]
            positions = [
                pos for pos, merged_id in enumerate(merged_ids) if merged_id is not None
            ]
            if not positions:
                return []
            pos = max(positions, key=lambda pos: scores[merged_ids[pos]])
            steps.append(
                (piece_to_id[symbols[0]], piece_to_id[symbols[-1]], merged_ids[pos])
            )
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return [*steps, (piece_to_id[piece], piece_to_id[piece], NO_PIECE_ID)]
