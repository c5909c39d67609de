"""Test text deobfuscation and toxicity classification on unseen documents.

The insults and their obfuscated variants are synthetic test data.
"""

import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farerank.llm import deobfuscation, queries
from farerank.llm.arrays import Ragged
from farerank.llm.cue_density import (
    WINDOW_BYTES,
    DensityModel,
    WindowStats,
    compute_window_stats,
)
from farerank.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from farerank.operators.frames import create_local_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    create_documents_df,
    generate_words,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ("idiot", "stupid", "loser", "moron")

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(i, 30)} good book {INSULTS[i // 5 % 4] if i % 5 == 0 else ''} {generate_text(-i, 9)}"
        for i in range(300)
    ]
    labels = [(i, int(i % 5 == 0 or i == 7)) for i in range(300)] + [
        (1, None),
        (None, 1),
        (999, 1),
        (0, 1),
    ]
    return ToxicityModel.fit(
        create_documents_df(spark, [*texts, None, ""]),
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
    )


def scores(spark, model, texts):
    return [
        row.score
        for row in model.score(create_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]


def test_deobfuscation_restores_words_and_preserves_plain_text(spark, model):
    expected = {
        "You 1D10T!": "you idiot!",
        "such  an\ni d i o t, good grief": "such an idiot, good grief",
        "s.t.u.p.i.d l-o-s-e-r": "stupid loser",
        "stuuuupiiiid m0r00000n": "stupid moron",
        "$7up!d 1 0 s 3 r": "stupid loser",
        "a good book, 2024 a b": "a good book, 2024 a b",
        "": "",
    }
    rows = deobfuscation.deobfuscate_text(
        create_documents_df(spark, expected), model.characters
    ).collect()
    assert {row.text: row.restored for row in rows} == expected


def test_viterbi_finds_minimum_cost_path(model):
    def compute_text_cost(text):
        total, context = 0.0, 0
        for symbol in deobfuscation._to_symbols(
            np.array([ord(character) for character in text])
        ):
            total -= (
                model.characters.log_probabilities[context, symbol]
                if context or symbol
                else 0
            )
            context = context % 64 * 64 + symbol if symbol else 0
        return total

    rng = random.Random(0)
    tokens = [
        "".join(rng.choices("iodt10$.", k=rng.randint(1, 7))) + " " for _ in range(150)
    ]
    for token, restored in zip(
        tokens, model.characters.restore(pa.array(tokens)).to_strings().to_pylist()
    ):
        candidates, costs = deobfuscation._build_lattice(
            Ragged.of_code_points(pa.array([token]))
        )
        arcs_by_position = [
            [arc for arc in zip(*position) if arc[1] < np.inf]
            for position in zip(candidates, costs)
        ]
        paths = [
            (
                "".join(chr(code_point) for code_point, _ in path if code_point >= 0),
                sum(cost for _, cost in path),
            )
            for path in product(*arcs_by_position)
        ]
        min_cost = min(cost + compute_text_cost(text) for text, cost in paths)
        assert min(
            cost + compute_text_cost(text) for text, cost in paths if text == restored
        ) == pytest.approx(min_cost)


def test_detects_insults_regardless_of_obfuscation_or_text_length(spark, model):
    toxic_texts = [
        "IDIOT.",
        "what a l0$er",
        "m o r o n",
        "stuuuupid",
        f"{generate_text(1000, 50_000)} 1d10t",
    ]
    assert min(scores(spark, model, toxic_texts)) >= TOXICITY_THRESHOLD
    assert max(scores(spark, model, ["a good book", generate_text(1000, 50_000)])) < 0.1


def test_cue_with_benign_meaning_requires_multiple_occurrences(spark):
    suffixes = (
        ["trash trash"] * 90
        + ["trash"] * 10
        + ["loser"] * 60
        + ["lose"] * 6
        + [""] * 400
    )
    texts = [f"{generate_text(i, 20)} {suffix}" for i, suffix in enumerate(suffixes)]
    labels = [
        (i, int(suffix in ("trash trash", "loser") or i == 160))
        for i, suffix in enumerate(suffixes)
    ]
    model = ToxicityModel.fit(
        create_documents_df(spark, texts),
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
    )
    assert (
        max(scores(spark, model, ["take out the trash", "lose one, lose all"]))
        < TOXICITY_THRESHOLD
    )
    assert (
        min(scores(spark, model, ["trash, utter tr4sh", "loser"])) >= TOXICITY_THRESHOLD
    )


def generate_text_with_insults(seed, n_words, n_insults):
    words = generate_words(seed, n_words)
    for index, suffix in enumerate(generate_words(f"end{seed}", n_insults)):
        words[index * n_words // n_insults] += f" grox{suffix}"
    return " ".join(words)


@pytest.fixture(scope="module")
def stem_model(spark):
    rng = random.Random(1)
    toxic_texts = [
        generate_text_with_insults(i, rng.randint(20, 120), rng.randint(2, 6))
        for i in range(40)
    ]
    clean_texts = [
        generate_text_with_insults(i, rng.randint(1000, 3000), rng.randint(1, 3))
        for i in range(40, 70)
    ]
    texts = [
        *toxic_texts,
        *clean_texts,
        *(generate_text_with_insults(i, 50, 0) for i in range(70, 400)),
    ]
    labels = [(i, int(i < len(toxic_texts))) for i in range(len(texts))]
    return ToxicityModel.fit(
        create_documents_df(spark, texts),
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
    )


def test_ambiguous_stem_is_scored_by_density_including_unseen_forms(spark, stem_model):
    assert stem_model.ambiguous_cues == ["grox"]
    assert (
        min(
            scores(
                spark,
                stem_model,
                [
                    generate_text_with_insults(500, 60, 3),
                    f"{generate_text(501, 40)} gr0xpapa g r o x t o",
                ],
            )
        )
        >= TOXICITY_THRESHOLD
    )
    low_density_texts = [
        generate_text_with_insults(502, 2000, 2),
        generate_text_with_insults(503, 50_000, 20),
        generate_text_with_insults(504, 5000, 5).replace(" ", ","),
    ]
    assert max(scores(spark, stem_model, low_density_texts)) < 0.1


def test_flags_long_texts_with_high_cue_density(spark, stem_model):
    texts = [
        f"{generate_text_with_insults(500, 60, 3)} " * 500,
        f"{'groxpa ' * 85}{generate_text(505, 600)}",
    ]
    assert min(scores(spark, stem_model, texts)) >= TOXICITY_THRESHOLD


def test_clean_padding_does_not_change_toxic_passage_score(spark, stem_model):
    passage = generate_text_with_insults(500, 60, 3)
    padded_texts = [
        f"{generate_text(506, n_before)} {passage} {generate_text(507, 5000 - n_before)}"
        for n_before in (0, 17, 2500, 5000)
    ]
    passage_score, *padded_scores = scores(spark, stem_model, [passage, *padded_texts])
    assert passage_score >= TOXICITY_THRESHOLD and padded_scores == pytest.approx(
        [passage_score] * len(padded_texts)
    )


def test_window_stats_match_brute_force_counts():
    rng = random.Random(0)
    documents = [
        [
            (offset, rng.randrange(6))
            for offset in sorted(rng.sample(range(0, 6400, 32), i % 40))
        ]
        for i in range(81)
    ]
    occurrences = np.array(
        [
            (row, *occurrence)
            for row, document in enumerate(documents)
            for occurrence in document
        ]
    )
    stats = compute_window_stats(*occurrences.T, len(documents))
    for row, document in enumerate(documents):
        windows = product((offset for offset, _ in document), WINDOW_BYTES)
        window_forms = [
            (
                [form for offset, form in document if start <= offset < start + size],
                size,
            )
            for start, size in windows
        ]
        assert set(map(tuple, stats.row(row))) == {
            (len(forms), len(set(forms)), size) for forms, size in window_forms
        }


def test_density_model_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    n_forms = rng.integers(1, 6, 20_000)
    stats = WindowStats(
        n_forms + rng.integers(0, 4, 20_000), n_forms, rng.integers(100, 50_000, 20_000)
    )
    true_probabilities = DensityModel(np.array([0.5, 1.5, -1.0, 3.0])).chances(stats)
    fitted_model = DensityModel.fit(stats, rng.random(20_000) < true_probabilities)
    assert fitted_model.chances(stats) == pytest.approx(true_probabilities, abs=0.05)


def test_untrained_density_model_requires_multiple_occurrences():
    untrained_model = DensityModel.fit(
        WindowStats(*np.zeros((3, 0), int)), np.zeros(0, bool)
    )
    prob_no_cues, prob_one_cue, prob_three_cues = untrained_model.chances(
        WindowStats(*np.array([[0, 1, 3], [0, 1, 2], [0, 2000, 2000]]))
    )
    assert prob_no_cues == 0 < prob_one_cue < TOXICITY_THRESHOLD < prob_three_cues


def test_handles_edge_case_rows(spark, model):
    input_df = with_conflicting_columns(
        create_documents_df(spark, [*make_edge_case_rows(), (20, "moron")]), "score"
    )
    rows = model.score(input_df).collect()
    assert [
        row.doc_id for row in rows if row.score != pytest.approx(model.base_rate)
    ] == [20]
    non_toxic_rows = model.drop_toxic(input_df).collect()
    assert len(non_toxic_rows) == len(rows) - 1 and all(
        row.score == "kept" for row in non_toxic_rows
    )
    assert_conflicting_columns_preserved(rows + non_toxic_rows)


def test_untrained_model_scores_below_threshold(spark):
    untrained_model = ToxicityModel.fit(
        create_documents_df(spark, []), create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert scores(spark, untrained_model, []) == []
    assert all(
        0 < score < TOXICITY_THRESHOLD
        for score in scores(spark, untrained_model, ["1d10t", None])
    )


def test_toxicity_scores_query_is_accurate_on_holdout_without_label_leakage(
    spark, small_data, tmp_path
):
    rows = queries.toxicity_scores(spark, small_data).orderBy("doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    labels_df = spark.read.parquet(f"{small_data}/labels.parquet")
    labels_by_id = dict(labels_df.select("doc_id", "toxic").collect())
    holdout_results = [
        (row.predicted, labels_by_id[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels_by_id
    ]
    assert np.mean([predicted for predicted, toxic in holdout_results if toxic]) >= 0.5
    assert (
        np.mean([predicted for predicted, toxic in holdout_results if not toxic])
        <= 0.02
    )

    is_held_out = F.col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    flipped_labels_df = labels_df.withColumn(
        "toxic", F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    spark.read.parquet(f"{small_data}/documents.parquet").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        queries.toxicity_scores(spark, str(tmp_path)).orderBy("doc_id").collect()
        == rows
    )
