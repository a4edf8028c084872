"""Tests for Simple-8b encoding, and for token files against the tokenizers library."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, session_settings
from tillhouse.llm import queries, simple8b, token_files
from tillhouse.llm.token_files import TokenFile, read_token_files, write_token_files

RUNS = st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8)


def tokenize_rows(rows: list[tuple], tokenizer_path: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    sorted_rows = sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    )
    ids_per_doc = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for _, text in sorted_rows
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (doc_id, offset, len(ids), ids)
        for (doc_id, _), ids, offset in zip(sorted_rows, ids_per_doc, offsets)
    ]


@settings(deadline=None)
@given(RUNS, st.sampled_from([4, 15, 30]), st.data())
def test_simple8b_round_trips_full_arrays_and_slices(runs, slot_width, data):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [
            np.zeros(0, np.uint32),
            *(rng.integers(0, 2**bits, n, np.uint32) for bits, n in runs),
        ]
    )
    ids[::500] = 2**32 - 1
    packed = simple8b.encode(ids, slot_width)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert np.array_equal(simple8b.decode(packed), ids)
    assert np.array_equal(simple8b.decode(packed, start, stop), ids[start:stop])


def test_chunked_encoding_matches_unchunked_encoding(monkeypatch):
    ids = np.random.default_rng(3).zipf(1.3, 7000).astype(np.uint32)
    unchunked = simple8b.encode(ids, 12)
    monkeypatch.setattr(simple8b, "_SLAB_IDS", 2 * simple8b.IDS_PER_BLOCK)
    chunked = simple8b.encode(ids, 12)
    assert len(unchunked.escapes) and all(map(np.array_equal, unchunked, chunked))
    assert np.array_equal(simple8b.decode(chunked, 5, 6999), ids[5:6999])


def test_word_layout_matches_spec_and_outliers_do_not_widen_slots():
    packed = simple8b.encode(
        np.array([20_000, 0, 70_000, 5, *[0] * 60], np.uint32), slot_width=15
    )
    assert packed.words[:2].tolist() == [
        12 | 20_001 << 4 | 1 << 19 | 0 << 34 | 6 << 49,
        2 | (2**60 - 1) << 4,
    ]
    assert packed.escapes.tolist() == [70_000]
    assert (
        simple8b.choose_slot_width(
            np.array([3, 5, 2, 6, 1, 4, 0, 2, 500_000] * 100, np.uint32)
        )
        < 20
    )


@pytest.mark.parametrize("tokenizer", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_files_match_reference_tokenizer_in_doc_id_order(spark, tmp_path, tokenizer):
    rows = [
        *make_edge_case_rows(-3),
        (20, "é ́x ΟΔΟΣ it's\x1c12  "),
        *((n, generate_text(n, 20)) for n in range(30, 90)),
    ]
    tokenizer_path = queries.get_tokenizer_path(tokenizer)
    output_dir = tmp_path / "tokens"
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "4"},
    ):
        write_token_files(
            create_documents_df(spark, rows), str(output_dir), tokenizer_path, end_id=1
        )
    expected = tokenize_rows(rows, tokenizer_path)
    assert_rows_equal(read_token_files(spark, str(output_dir)), expected)

    files = [
        TokenFile.parse(file.read_bytes()) for file in sorted(output_dir.glob("part-*"))
    ]
    assert len(files) == 4
    ids_per_doc = [
        file.document(index).tolist()
        for file in files
        for index in range(len(file.doc_ids))
    ]
    assert ids_per_doc == [ids for *_, ids in expected]


def test_task_writes_multiple_files_and_corruption_is_detected(spark, tmp_path):
    rows = [(doc_id, f"{doc_id} " + "word " * 300_000) for doc_id in range(4)]
    write_token_files(
        create_documents_df(spark, rows),
        f"{tmp_path}/t",
        queries.get_tokenizer_path(queries.WORD_TOKENIZER),
        1,
        1000,
    )
    stored_df = read_token_files(spark, f"{tmp_path}/t", as_bytes=True).drop("ids")
    assert_rows_equal(
        stored_df, [(doc_id, doc_id * 300_002, 300_002) for doc_id in range(4)]
    )
    # Deliberately corrupt one byte of a file.
    content = bytearray(min(Path(tmp_path, "t").glob("part-*")).read_bytes())
    content[-20] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        TokenFile.parse(bytes(content))


def test_failed_task_attempts_leave_no_partial_output(spark, tmp_path, monkeypatch):
    def fail_on_first_attempt(encoded, _):
        yield from encoded
        if TaskContext.get().attemptNumber() == 0:
            (tmp_path / f"died-{TaskContext.get().partitionId()}").touch()
            raise OSError("a failure made up for the test")

    monkeypatch.setattr(token_files, "_gather", fail_on_first_attempt)
    docs_df = create_documents_df(
        spark, [(doc_id, f"{doc_id} " + "word " * 450_000) for doc_id in range(6)]
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        write_token_files(
            docs_df,
            f"{tmp_path}/t [1]",
            queries.get_tokenizer_path(queries.WORD_TOKENIZER),
            1,
        )
    assert (
        len(list(tmp_path.glob("died-*"))),
        len(list(tmp_path.glob("*/part-*"))),
    ) == (2, 6)
    stored_df = read_token_files(spark, f"{tmp_path}/t [1]", as_bytes=True).drop("ids")
    assert_rows_equal(
        stored_df, [(doc_id, doc_id * 450_002, 450_002) for doc_id in range(6)]
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, []),
        f"{tmp_path}/t",
        queries.get_tokenizer_path(queries.WORD_TOKENIZER),
        1,
    )
    assert read_token_files(spark, f"{tmp_path}/t").isEmpty()


def test_query_checksums_match_reference_tokenizer(spark, sample_archive):
    rows = (
        queries.read_table(spark, sample_archive, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = tokenize_rows(rows, queries.get_tokenizer_path(queries.WORD_TOKENIZER))
    checksum_rows = [
        (*metadata, zlib.crc32(np.array(ids, "<u4"))) for *metadata, ids in expected
    ]
    assert_rows_equal(queries.token_files(spark, sample_archive), checksum_rows)
