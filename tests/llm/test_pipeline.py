"""End-to-end pipeline tests on a corpus with one injected test case per stage."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import session_settings
from tillhouse.llm import frames, queries
from tillhouse.llm.sentence_pieces import decode_pieces
from tillhouse.session import create_small_df

FOOTER = generate_text(900, 12)
ITEM = generate_text(901, 30)
MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_each_stage_removes_its_target_case_and_preserves_clean_documents(
    spark, tmp_path, monkeypatch
):
    texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(80)}
    rows = [
        (doc_id, f"{text}\n{FOOTER}" if doc_id < 3 else text)
        for doc_id, text in texts.items()
    ]
    low_quality_rows = [
        (100, generate_text(100, 150).upper().replace(" ", "!! ")),
        (101, None),
        (102, ""),
    ]
    dedup_cases = [
        (110, texts[10] + " ka"),
        (111, texts[11]),
        rows[12],
        (None, generate_text(112, 150), None),
    ]
    docs = create_documents_df(
        spark,
        [
            *rows,
            *low_quality_rows,
            *dedup_cases,
            (120, f"{generate_text(120, 100)} {ITEM} {generate_text(121, 50)}"),
        ],
    )
    docs.withColumn("n_chars", F.length("text").cast("bigint")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.range(80).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    create_small_df(spark, [(1, ITEM)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    stage_outputs = []
    checkpoint = corpus_pipeline.settle
    monkeypatch.setattr(
        corpus_pipeline,
        "settle",
        lambda df: stage_outputs.append(checkpoint(df)) or stage_outputs[-1],
    )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))

    extra_ids_by_stage = [{110, 111, 120, None}, {110, 111, 120, None}, {120}, set()]
    for stage_df, extra_ids in zip(stage_outputs[:-1], extra_ids_by_stage, strict=True):
        assert (
            stage_df.dtypes == queries.read_table(spark, tmp_path, "documents").dtypes
        )
        assert {
            row.doc_id for row in stage_df.filter("n_chars = length(text)").collect()
        } == {*texts, *extra_ids}
    decoded_rows = decode_pieces(
        encoded_df, queries.get_tokenizer_path(queries.PIECE_MODEL)
    ).collect()
    assert sorted(decoded_rows) == sorted(
        (texts | {2: f"{texts[2]}\n{FOOTER}"}).items()
    )


def test_checkpoint_limits_arrow_batch_size_and_restores_config(spark):
    def get_batch_sizes(batches):
        return (
            pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})
            for batch in batches
        )

    texts_df = spark.range(2000, numPartitions=1).selectExpr(
        "repeat('word ', 2000) AS text"
    )
    with session_settings(spark, {MAX_BATCH_BYTES_CONF: "64000000"}):
        batch_sizes = frames.settle(
            texts_df.mapInArrow(get_batch_sizes, "n_rows bigint, n_bytes bigint")
        ).collect()
        assert spark.conf.get(MAX_BATCH_BYTES_CONF) == "64000000"
    assert sum(batch.n_rows for batch in batch_sizes) == 2000
    assert max(batch.n_bytes for batch in batch_sizes) < 5_000_000


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_contaminated, corpus_pipeline.tokenize]
)
def test_lazy_stages_limit_arrow_batch_size(spark, tmp_path, stage):
    create_small_df(spark, [(1, ITEM)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    with session_settings(spark, {MAX_BATCH_BYTES_CONF: "64000000"}):
        stage(spark, create_documents_df(spark, [(1, FOOTER)]), str(tmp_path))
        assert int(spark.conf.get(MAX_BATCH_BYTES_CONF)) < 5_000_000
