"""From raw documents to training tokens: filter, clean, deduplicate, decontaminate and encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory, and processes the output of the
previous stage. All stages except the last preserve the schema of `docs`. To run the full pipeline:

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus folder> <new output folder>

The last two stages are evaluated lazily by the caller's action, so they lower the Arrow batch size limit session-wide.
`run` restores the original limit.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.frames import limit_arrow_batch_size, settle, small_arrow_batches
from tillhouse.llm.jaccard_join import JaccardJoin
from tillhouse.llm.line_dedup import remove_boilerplate
from tillhouse.llm.quality import filter_quality
from tillhouse.llm.queries import (
    PIECE_MODEL,
    read_table,
    read_repartitioned_documents,
    get_tokenizer_path,
    read_trusted_ids,
)
from tillhouse.llm.sentence_pieces import encode_pieces
from tillhouse.session import build_session


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents, using the trusted documents in each language as the reference."""
    return filter_quality(docs, read_trusted_ids(spark, sf_dir))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but one, and drop documents emptied as a result."""
    return remove_boilerplate(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates."""
    return JaccardJoin(docs).representatives()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    limit_arrow_batch_size(spark)
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as piece IDs, with n-best segmentations for sampling during training."""
    limit_arrow_batch_size(spark)
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_classifier", drop_junk),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Each one's result is written as Parquet under `spark.checkpoint.dir`."""
    docs = read_repartitioned_documents(spark, sf_dir)
    with small_arrow_batches(spark):
        for _, stage in STAGES:
            docs = settle(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus folder's documents into training tokens."
    )
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="a new folder for the encoded documents, as Parquet"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
