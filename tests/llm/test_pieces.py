"""Tests that the Viterbi encoder matches the SentencePiece library and exhaustive search, and that it round-trips."""

import random
from functools import cache
from itertools import product

import pytest
import sentencepiece

from farerank.llm import queries
from farerank.llm.piece_model import PieceModel
from farerank.llm.pieces import decode_pieces, encode_pieces
from farerank.llm.tokenising import resolve_tokenizer_path
from farerank.operators.frames import create_local_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    create_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(resolve_tokenizer_path(queries.PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_VOCABULARY)
    )


def test_encoding_matches_sentencepiece_on_random_texts(spark, model, library):
    rng = random.Random(0)
    pieces = list(model.pieces.values())
    edge_cases = [
        " ",
        "  ",
        " " * 17,
        "\n",
        "\t",
        "\r",
        "\x00",
        "😀",
        "𓀀",
        "a",
        "aaa",
        "=",
        "===",
        "<s>",
        "<0x41>",
        "▁",
    ]
    texts = [
        "".join(
            rng.choice(rng.choice([pieces, edge_cases]))
            for _ in range(rng.randrange(20))
        )
        for _ in range(4000)
    ]
    for row in encode_pieces(create_documents_df(spark, texts), model).collect():
        assert row.ids == library.encode(row.text)
        assert row.round_trips == ("▁" not in row.text)


def test_unigram_model_selects_highest_scoring_segmentation(spark):
    rng = random.Random(1)
    multi_char_pieces = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product("ab ", repeat=size)
    ]
    pieces = dict(enumerate([*"ab ", *rng.sample(multi_char_pieces, 40)], start=257))
    scores = [0.0] * 257 + [-rng.uniform(1, 9) for _ in pieces]
    unigram_model = PieceModel(
        pieces, scores, byte_ids=range(1, 257), unknown_id=0, merges=False
    )

    @cache
    def compute_best_score(text):
        candidate_scores = (
            scores[i] + compute_best_score(text[len(piece) :])
            for i, piece in pieces.items()
            if text.startswith(piece)
        )
        return max(candidate_scores) if text else 0

    texts = ["".join(rng.choices("ab ", k=rng.randint(1, 30))) for _ in range(300)]
    for row in encode_pieces(
        create_documents_df(spark, texts), unigram_model
    ).collect():
        assert row.round_trips
        assert sum(scores[i] for i in row.ids) == pytest.approx(
            compute_best_score(" " + row.text)
        )


def test_edge_case_rows_round_trip(spark, model, library):
    input_df = with_conflicting_columns(
        create_documents_df(spark, [*make_edge_case_rows(), (20, "ab" * 3000)]), "ids"
    )
    encoded_df = encode_pieces(input_df, model).withColumnRenamed("text", "original")
    rows = decode_pieces(encoded_df, model).collect()
    assert len(rows) == input_df.count()
    for row in rows:
        assert (row.ids, row.text, row.round_trips) == (
            library.encode(row.original or ""),
            row.original or "",
            True,
        )
    assert_conflicting_columns_preserved(rows)


def test_decoding_handles_null_control_and_invalid_ids(spark, model, library):
    word_ids = library.encode("word")
    incomplete_utf8_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, None, 10**6, -1],
        [*word_ids, incomplete_utf8_id],
    ]
    decoded_df = decode_pieces(
        create_local_dataframe(spark, enumerate(id_lists), "n int, ids array<int>"),
        model,
    ).orderBy("n")
    assert [row.text for row in decoded_df.collect()] == [
        "",
        "",
        "word",
        "word" + " ⁇ " * 3,
        "word�",
    ]


def test_handles_empty_input(spark, model):
    assert (
        decode_pieces(
            encode_pieces(create_documents_df(spark, []), model), model
        ).collect()
        == []
    )


def test_query_encodes_every_document(spark, small_data, library):
    texts = dict(
        spark.read.parquet(f"{small_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.sentence_pieces(spark, small_data).collect()
    assert {row.doc_id: row.ids for row in rows} == {
        i: library.encode(text) for i, text in texts.items()
    }
    assert all(row.round_trips and row.n_tokens == len(row.ids) for row in rows)
