"""Toxicity scoring for deobfuscated text.

Texts are first deobfuscated by :mod:`farerank.llm.deobfuscation`. The score is a noisy-OR over *cues*, which are
words and word prefixes: each cue in a text independently makes it toxic with some probability, so a single insult
has the same effect regardless of text length. *Ambiguous* cues, which also occur in clean texts, are scored jointly by
:mod:`farerank.llm.cue_density` and contribute one more probability: that of the text's highest-scoring window.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from farerank.llm.arrays import Ragged, lengths_to_offsets, rolling_hashes, is_run_start
from farerank.llm.corpus import (
    DOC_ID,
    TEXT,
    BatchFunction,
    append_computed_columns,
    get_unused_column_name,
    text_or_empty,
    split_text_batches,
)
from farerank.llm.cue_density import DensityModel, WindowStats, compute_window_stats
from farerank.llm.deobfuscation import CharacterModel, split_units
from farerank.llm.noisy_or import fit_noisy_or
from farerank.llm.words import WordCache, Words
from farerank.sources.storage import materialise

SCORE = "score"
TOXICITY_THRESHOLD = 0.7

MAX_LABELLED_DOCS = 30_000

PREFIX_LENGTHS = (4, 5, 6, 7, 8)

# The maximum number of candidate cues, and the minimum number of toxic examples each must occur in.
N_CANDIDATES = 2048
MIN_TOXIC_EXAMPLES = 2

# A predictive cue needs at least this fraction of its forms (distinct matching words per text) in toxic examples.
MIN_CUE_PRECISION = 0.6

# It also needs these minimum log-likelihood ratios, in nats, over form counts and example counts respectively.
FORMS_SURPRISE, EXAMPLES_SURPRISE = 14.0, 7.0

# A predictive cue is ambiguous if more than this fraction of its examples is clean.
MIN_AMBIGUOUS_SHARE = 0.02

# Shingle size in words. Examples are deduplicated by label and the MinHash of their shingles.
COPY_SHINGLE_WORDS = 3

# Cap the base rate so that a text with no cues is never rejected, however toxic the training set is.
MAX_BASE_RATE = 0.5

_COUNT_COLUMNS = ("n_toxic", "n_clean", "toxic_forms", "clean_forms")


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier.

    Attributes:
        characters: The character model of the corpus, used to deobfuscate texts.
        cues: The probability that each cue makes a text toxic. Whole-word cues have a trailing space.
        ambiguous_cues: The cues that also occur in clean texts.
        density: The model that scores a text's use of ambiguous cues.
        base_rate: The score of a text with no cues.
    """

    characters: CharacterModel
    cues: Mapping[str, float]
    ambiguous_cues: Sequence[str]
    density: DensityModel
    base_rate: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        max_labelled: int = MAX_LABELLED_DOCS,
    ) -> "ToxicityModel":
        """Fit the character model on all ``docs``, and the cues on those with a 0/1 label, joined on ``doc_id``.

        At most ``max_labelled`` documents, sampled by id hash, are used to fit the cues. Exact duplicates and most
        near-duplicates are removed so that their rare words are not mistaken for cues. Conflicting labels are resolved
        by majority vote, with ties counted as toxic. Null labels and ids are ignored. With no training examples, no
        text reaches the threshold.
        """
        characters = CharacterModel.fit(docs)
        examples = _select_training_examples(docs, labels, label_col, max_labelled)
        n_toxic, n_clean = examples.agg(
            F.count_if("toxic"), F.count_if(~F.col("toxic"))
        ).first()
        candidates = _find_candidate_cues(examples, characters, n_toxic, n_clean)
        predictive = _select_predictive_cues(candidates)
        ambiguous = [
            row.cue
            for row in predictive
            if row.n_clean > MIN_AMBIGUOUS_SHARE * (row.n_toxic + row.n_clean)
        ]
        unambiguous = {
            row.cue: row.n_toxic / (row.n_toxic + row.n_clean + 1)
            for row in predictive
            if row.cue not in ambiguous
        }
        density = _fit_density_model(examples, characters, list(unambiguous), ambiguous)

        remaining = [
            row
            for row in candidates
            if not any(_has_prefix_overlap(row.cue, cue) for cue in ambiguous)
        ]
        cue_names = [row.cue for row in remaining]
        clean_counts = np.array([row.n_clean for row in remaining], float)
        toxic_matches = _match_uncovered_examples(
            examples, characters, cue_names, ambiguous, density
        )
        preset_probs = np.array([unambiguous.get(name, 0.0) for name in cue_names])
        cue_probs, base_rate = fit_noisy_or(
            toxic_matches, clean_counts, n_clean, preset_probs
        )
        cues = {cue_names[i]: float(cue_probs[i]) for i in np.flatnonzero(cue_probs)}
        return cls(characters, cues, ambiguous, density, min(base_rate, MAX_BASE_RATE))

    def score(self, docs: DataFrame, output_col: str = SCORE) -> DataFrame:
        """Append the probability that each text is toxic. Only the text column is read or shuffled.

        Null and empty texts get the base rate, and long texts are not truncated. Identical texts get identical
        scores regardless of id. Other columns are preserved, an existing ``output_col`` is replaced, and an empty
        input gives an empty result.
        """
        cue_weights = -np.log1p(-np.array(list(self.cues.values())))

        def build_scorer() -> BatchFunction:
            match_cues = _build_cue_matcher(
                self.characters, list(self.cues), self.ambiguous_cues
            )

            def score_batch(texts: pa.Array) -> list[np.ndarray]:
                matches, windows = match_cues(texts)
                cue_clean_prob = np.exp(
                    -np.bincount(
                        matches.owners, cue_weights[matches.values], len(texts)
                    )
                )
                density_clean_prob = 1 - self.density.chances(
                    self.density.worst(windows)
                )
                return [1 - (1 - self.base_rate) * cue_clean_prob * density_clean_prob]

            return score_batch

        return append_computed_columns(
            docs, build_scorer, f"`{output_col}` double", text_or_empty()
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        score_col = get_unused_column_name(docs, "_score")
        return (
            self.score(docs, score_col)
            .filter(F.col(score_col) < threshold)
            .drop(score_col)
        )


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_labelled: int
) -> DataFrame:
    """Sample and deduplicate the labelled texts. Both broadcast tables hold at most ``max_labelled`` ids."""
    valid_labels_df = labels.select(
        DOC_ID, F.col(label_col).cast("int").alias("mark")
    ).dropna()
    doc_labels_df = (
        valid_labels_df.groupBy(DOC_ID)
        .agg(F.avg("mark").alias("mark"))
        .join(docs.select(DOC_ID).distinct(), DOC_ID)
    )
    sampled_df = F.broadcast(
        doc_labels_df.orderBy(F.xxhash64(DOC_ID), DOC_ID).limit(max_labelled)
    )
    texts = docs.select(DOC_ID, text_or_empty().alias(TEXT)).join(sampled_df, DOC_ID)
    unique_docs_df = texts.groupBy(DOC_ID, (F.col("mark") >= 0.5).alias("toxic")).agg(
        F.min(TEXT).alias(TEXT)
    )
    hashed_df = append_computed_columns(
        unique_docs_df, lambda: _compute_minhashes, "signature bigint", F.col(TEXT)
    )
    hashed_df = materialise(hashed_df, "toxicity-examples")
    canonical_ids_df = hashed_df.groupBy("signature", "toxic").agg(
        F.min(DOC_ID).alias(DOC_ID)
    )
    return hashed_df.join(F.broadcast(canonical_ids_df), DOC_ID, "left_semi")


def _compute_minhashes(texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(texts)
    rows, starts = words.windows(COPY_SHINGLE_WORDS)
    minhashes = rolling_hashes(
        words.data, words.starts[words.first[:-1]], words.starts[words.first[1:]]
    )
    shingle_hashes = rolling_hashes(
        words.data, words.starts[starts], words.starts[starts + COPY_SHINGLE_WORDS]
    )
    np.minimum.at(minhashes, rows, shingle_hashes)
    return [minhashes.view(np.int64)]


def _find_candidate_cues(
    examples: DataFrame, characters: CharacterModel, n_toxic: int, n_clean: int
) -> list[Row]:
    """Return the cues most overrepresented in toxic examples, ranked by log-likelihood ratio."""
    toxic_prior = (n_toxic + 0.5) / (n_toxic + n_clean + 1)

    def log_likelihood_ratio(toxic: Column, clean: Column) -> Column:
        def term(count: Column, expected_fraction: float) -> Column:
            return F.coalesce(
                count * F.log(count / (toxic + clean) / expected_fraction), F.lit(0.0)
            )

        return term(toxic, toxic_prior) + term(clean, 1 - toxic_prior)

    toxic, clean, toxic_forms, clean_forms = map(F.col, _COUNT_COLUMNS)
    schema = ", ".join(["cue string", *(f"{name} bigint" for name in _COUNT_COLUMNS)])
    return (
        examples.mapInArrow(partial(_count_cues, characters), schema)
        .groupBy("cue")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .filter((toxic >= MIN_TOXIC_EXAMPLES) & (toxic > toxic_prior * (toxic + clean)))
        .withColumns(
            {
                "surprise": log_likelihood_ratio(toxic, clean),
                "forms_surprise": log_likelihood_ratio(toxic_forms, clean_forms),
            }
        )
        .orderBy(F.desc("surprise"), "cue")
        .take(N_CANDIDATES)
    )


def _select_predictive_cues(candidates: Sequence[Row]) -> list[Row]:
    """Select the individually predictive candidates, keeping only the most significant of any overlapping prefixes.

    Insults tend to co-occur, so maximum likelihood alone would select a few and treat the rest as redundant.
    """
    selected = []
    for row in sorted(
        candidates,
        key=lambda row: (-row.forms_surprise, row.cue.endswith(" "), -len(row.cue)),
    ):
        is_significant = (
            row.surprise >= EXAMPLES_SURPRISE and row.forms_surprise >= FORMS_SURPRISE
        )
        is_precise = row.toxic_forms >= MIN_CUE_PRECISION * (
            row.toxic_forms + row.clean_forms
        )
        if (
            is_significant
            and is_precise
            and not any(_has_prefix_overlap(row.cue, other.cue) for other in selected)
        ):
            selected.append(row)
    return selected


def _has_prefix_overlap(cue: str, other: str) -> bool:
    return cue.startswith(other) or other.startswith(cue)


def _fit_density_model(
    examples: DataFrame,
    characters: CharacterModel,
    unambiguous: Sequence[str],
    ambiguous: Sequence[str],
) -> DensityModel:
    """Fit on the examples whose cues are all ambiguous. Only ids, labels and window statistics are collected."""
    n_fields = len(WindowStats._fields)

    def build_feature_extractor() -> BatchFunction:
        match_cues = _build_cue_matcher(characters, unambiguous, ambiguous)

        def extract_features(texts: pa.Array) -> list:
            matches, windows = match_cues(texts)
            return [
                matches.lengths,
                Ragged(windows.values.ravel(), windows.offsets * n_fields).to_lists(),
            ]

        return extract_features

    features_df = append_computed_columns(
        examples,
        build_feature_extractor,
        "n_plain bigint, usages array<int>",
        F.col(TEXT),
    )
    ambiguous_only_df = features_df.filter(
        (F.col("n_plain") == 0) & (F.size("usages") > 0)
    )
    table = (
        ambiguous_only_df.select(DOC_ID, "toxic", "usages").toArrow().sort_by(DOC_ID)
    )
    flat_stats = Ragged.of_lists(table["usages"].combine_chunks())
    windows = Ragged(
        flat_stats.values.reshape(-1, n_fields), flat_stats.offsets // n_fields
    )
    return DensityModel.fit_texts(windows, table["toxic"].to_numpy())


def _match_uncovered_examples(
    examples: DataFrame,
    characters: CharacterModel,
    target_cues: Sequence[str],
    ambiguous: Sequence[str],
    density: DensityModel,
) -> Ragged:
    """Return the ``target_cues`` matched in each toxic example that the density model does not already reject."""

    def build_feature_extractor() -> BatchFunction:
        match_cues = _build_cue_matcher(characters, target_cues, ambiguous)

        def extract_features(texts: pa.Array) -> list:
            matches, windows = match_cues(texts)
            return [matches.to_lists(), density.chances(density.worst(windows))]

        return extract_features

    features_df = append_computed_columns(
        examples.filter("toxic"),
        build_feature_extractor,
        "cues array<smallint>, chance double",
        F.col(TEXT),
    )
    table = (
        features_df.filter(F.col("chance") < TOXICITY_THRESHOLD)
        .select(DOC_ID, "cues")
        .toArrow()
        .sort_by(DOC_ID)
    )
    return Ragged.of_lists(table["cues"].combine_chunks())


def _count_cues(
    characters: CharacterModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    deobfuscate = characters.start_restoring()
    for batch in split_text_batches(batches):
        rows, words = _words(*deobfuscate(batch[TEXT]))
        encoded_words = words.dictionary_encode()
        forms = _distinct_per_row(rows, encoded_words.indices.to_numpy(), len(batch))
        word_indices, cues = _extract_cues(encoded_words.dictionary.take(forms.values))
        encoded_cues = cues.dictionary_encode()
        rows, cue_ids = forms.owners[word_indices], encoded_cues.indices.to_numpy()
        distinct_cues = _distinct_per_row(rows, cue_ids, len(batch))
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        counts = [
            np.bincount(
                values[label_mask[row_indices]], minlength=len(encoded_cues.dictionary)
            )
            for row_indices, values in (
                (distinct_cues.owners, distinct_cues.values),
                (rows, cue_ids),
            )
            for label_mask in (is_toxic, ~is_toxic)
        ]
        yield pa.record_batch(
            [encoded_cues.dictionary, *counts], ["cue", *_COUNT_COLUMNS]
        )


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts into words (runs of letters), returning each word's text index and the words."""
    tokens = pc.split_pattern_regex(texts, r"[^\pL\pM]+")
    is_word = pc.not_equal(tokens.flatten(), "")
    return pc.list_parent_indices(tokens).filter(
        is_word
    ).to_numpy(), tokens.flatten().filter(is_word)


def _extract_cues(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract whole-word and prefix cues, returning each cue's word index and the cues."""
    lengths = pc.utf8_length(words).to_numpy()
    word_indices = [np.arange(len(words))]
    cues = [pc.binary_join_element_wise(words, "", " ")]
    for length in PREFIX_LENGTHS:
        word_indices.append(np.flatnonzero(lengths >= length))
        cues.append(pc.utf8_slice_codeunits(words.take(word_indices[-1]), 0, length))
    return np.concatenate(word_indices), pa.concat_arrays(cues)


def _build_cue_matcher(
    characters: CharacterModel, target_cues: Sequence[str], ambiguous: Sequence[str]
) -> Callable[[pa.Array], tuple[Ragged, Ragged]]:
    """Build a function that returns each deobfuscated text's ``target_cues`` matches and ``ambiguous`` window stats."""
    value_set = pa.array([*target_cues, *ambiguous], pa.string())

    def match_units(units: pa.Array) -> Ragged:
        """Return the cue id, word hash and word offset within the unit for each cue matched in each unit."""
        rows, words = _words(characters.restore(units).to_strings())
        word_indices, cues = _extract_cues(words)
        cue_ids = pc.index_in(cues, value_set=value_set).fill_null(-1).to_numpy()
        hits = np.flatnonzero(cue_ids >= 0)
        hits = hits[np.argsort(word_indices[hits])]
        word_bytes = Ragged.of_bytes(words.take(word_indices[hits]))
        word_hashes = rolling_hashes(
            word_bytes.values, word_bytes.offsets[:-1], word_bytes.offsets[1:]
        )
        unit_indices = rows[word_indices[hits]]
        word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
        word_offsets = (
            word_starts[word_indices[hits]]
            - word_starts[np.searchsorted(rows, unit_indices)]
        )
        triples = np.column_stack(
            [
                column.astype(np.uint32)
                for column in (cue_ids[hits], word_hashes, word_offsets)
            ]
        )
        return Ragged(
            triples, lengths_to_offsets(np.bincount(unit_indices, minlength=len(units)))
        )

    unit_cache = WordCache(match_units)

    def match_cues(texts: pa.Array) -> tuple[Ragged, Ragged]:
        text_bytes, is_unit_start = split_units(texts)
        units = Ragged(
            text_bytes.values, np.flatnonzero(np.append(is_unit_start, True))
        )
        hits = unit_cache.apply(units, is_unit_start)
        unit_starts, (cue_ids, word_hashes, word_offsets) = (
            units.offsets[hits.owners],
            hits.values.T,
        )
        rows = np.searchsorted(text_bytes.offsets, unit_starts, "right") - 1
        # Some letters take more bytes when lowercased, so clamp positions to the end of the unit to keep matches in order.
        positions = np.minimum(
            unit_starts + word_offsets, units.offsets[hits.owners + 1]
        )
        is_target = cue_ids < len(target_cues)
        windows = compute_window_stats(
            rows[~is_target], positions[~is_target], word_hashes[~is_target], len(texts)
        )
        return (
            _distinct_per_row(rows[is_target], cue_ids[is_target], len(texts)),
            windows,
        )

    return match_cues


def _distinct_per_row(rows: np.ndarray, values: np.ndarray, n_rows: int) -> Ragged:
    packed_pairs = np.sort(rows.astype(np.int64) << 32 | values)
    rows, values = np.divmod(packed_pairs[is_run_start(packed_pairs)], 2**32)
    return Ragged(values, lengths_to_offsets(np.bincount(rows, minlength=n_rows)))
