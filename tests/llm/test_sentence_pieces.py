"""Tests for n-best segmentation against brute force and the SentencePiece library, and for encode/decode round trips."""

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal
from tillhouse.llm import queries
from tillhouse.llm.piece_lattice import SCORE_UNIT, PieceModel
from tillhouse.llm.sentence_pieces import (
    apply_edits,
    decode,
    decode_pieces,
    encode,
    encode_pieces,
)
from tillhouse.session import create_small_df

# When appended to a serialized model, these bytes set the model type to unigram and collapse whitespace, respectively.
AS_UNIGRAM = b"\x12\x02\x18\x01"
SQUEEZING = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def model_path() -> str:
    return queries.get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def model(model_path) -> PieceModel:
    return PieceModel(Path(model_path).read_bytes())


def get_n_best_segmentations(
    model: PieceModel, text: str, n_best: int
) -> list[tuple[float, list[int]]]:
    (encoded,) = encode(model, pa.array([text]), n_best).to_pylist()
    segmentations = [(encoded["score"], encoded["ids"])]
    for alternative in encoded["alternatives"]:
        ids = list(encoded["ids"])
        for edit in reversed(alternative["edits"]):
            ids[edit["start"] : edit["start"] + edit["length"]] = edit["ids"]
        segmentations.append((alternative["score"], ids))
    return segmentations


def enumerate_segmentations(
    vocab: dict[bytes, int], text: bytes
) -> Iterator[list[int]]:
    if not text:
        yield []
    for length in range(1, len(text) + 1):
        if text[:length] in vocab:
            yield from (
                [vocab[text[:length]], *rest]
                for rest in enumerate_segmentations(vocab, text[length:])
            )


@pytest.mark.parametrize(
    "text", ["a", "in the end", "to to to to", "aaaaaaaaaa", "é   größe", "x 中 y"]
)
@pytest.mark.parametrize("count", [1, 3, 40])
def test_n_best_search_matches_brute_force_ranking(model, text, count):
    surfaces = model.surfaces.to_pylist()
    vocab = {
        surface: piece_id
        for piece_id, surface in enumerate(surfaces)
        if piece_id > model.byte_pieces[-1]
    }
    segmentations = enumerate_segmentations(vocab, f" {text}".encode())
    scores = {tuple(ids): model.scores[ids].sum() * SCORE_UNIT for ids in segmentations}
    actual = get_n_best_segmentations(model, text, count)
    assert [score for score, _ in actual] == sorted(scores.values(), reverse=True)[
        :count
    ]
    assert all(scores.pop(tuple(ids)) == score for score, ids in actual)


@pytest.mark.parametrize(
    "text",
    ["the international committee met on Tuesday", "  an  unbelievable   answer "],
)
def test_unigram_model_matches_sentencepiece(model_path, text):
    unigram_model = PieceModel(Path(model_path).read_bytes() + AS_UNIGRAM + SQUEEZING)
    expected = unigram_model.processor.nbest_encode(text, nbest_size=8)
    actual = get_n_best_segmentations(unigram_model, text, 8)
    assert actual[0][1] in expected
    assert [score for score, _ in actual] == [
        sum(map(unigram_model.processor.get_score, ids)) for ids in expected
    ]


@settings(deadline=None)
@given(
    texts=st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" \n▁the")),
        min_size=1,
        max_size=4,
    )
)
def test_segmentations_round_trip_through_decode_and_sentencepiece(model, texts):
    assert (
        decode(model, encode(model, pa.array(texts), 2).field("ids")).to_pylist()
        == texts
    )
    assert {
        model.processor.decode(ids)
        for _, ids in get_n_best_segmentations(model, texts[0], 3)
    } == {texts[0]}


@pytest.mark.parametrize(
    "rows", [[*make_edge_case_rows(), (40, generate_text(4, 50))], []]
)
def test_edge_case_rows_round_trip_through_last_alternative(spark, model_path, rows):
    encoded_df = encode_pieces(create_documents_df(spark, rows), model_path)
    edits = F.coalesce(F.try_element_at("alternatives", F.lit(-1))["edits"], F.array())
    last_alternative_df = encoded_df.filter("lossless").withColumn(
        "ids", apply_edits(F.col("ids"), edits)
    )
    assert_rows_equal(
        decode_pieces(last_alternative_df, model_path),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_decode_handles_null_control_and_invalid_ids(spark, model, model_path):
    lead_byte_id = int(model.byte_pieces[0xC3])
    rows = [(1, None), (2, [1, 2]), (3, [lead_byte_id, None, 10**6])]
    ids_df = create_small_df(spark, rows, "doc_id bigint, ids array<int>")
    assert_rows_equal(
        decode_pieces(ids_df, model_path), [(1, None), (2, ""), (3, "� ⁇  ⁇ ")]
    )


def test_query_is_lossless_with_token_count_close_to_greedy_bpe(
    spark, sample_archive, model
):
    texts = [
        row.text
        for row in queries.read_table(spark, sample_archive, "documents").collect()
    ]
    totals = (
        queries.sentence_pieces(spark, sample_archive)
        .selectExpr("count_if(lossless)", "sum(n_pieces)")
        .first()
    )
    assert totals[0] == len(texts) and totals[1] < 1.05 * sum(
        map(len, model.processor.encode(texts))
    )
