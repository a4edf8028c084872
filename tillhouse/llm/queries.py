"""Entry points that take `(spark, data_dir)` and run each operator on a full table in a corpus directory.

The directory contains `documents`, `labels`, `benchmark` and `embeddings`, each as `<name>.parquet`. Tokenizer
files are read from the directory set in the `TOKENIZER_DIR` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import UsageError
from tillhouse.llm.decontamination import find_leaks
from tillhouse.llm.frames import fold
from tillhouse.llm.jaccard_join import JaccardJoin
from tillhouse.llm.line_dedup import drop_repeated_lines
from tillhouse.llm.lm_scoring import score_texts
from tillhouse.llm.pii import pseudonymize
from tillhouse.llm.pivot_search import search_embeddings
from tillhouse.llm.quality import classify_quality
from tillhouse.llm.sentence_pieces import encode_pieces
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.toxicity import score_toxicity, train_from_documents
from tillhouse.location import Location, escape_glob
from tillhouse.scratch import create_scratch_dir

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
SECRET_CONF = "spark.tillhouse.pseudonyms.secret"
# Insecure default so the query can run before a real secret is set. Anyone can reverse pseudonyms generated with it.
EXAMPLE_SECRET = "public example"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(
        escape_glob((Location(spark, str(data_dir)) / f"{name}.parquet").path)
    )


def read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents for compute-heavy work. A single file may be one row group, so repartition it across all cores."""
    docs = read_table(spark, data_dir, "documents")
    is_directory = (Location(spark, str(data_dir)) / "documents.parquet").is_folder()
    return (
        docs
        if is_directory
        else docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    )


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in `TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise UsageError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents labelled as high quality."""
    return read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize PII in every document, using the secret configured under `SECRET_CONF`."""
    return pseudonymize(
        read_table(spark, data_dir, "documents"),
        spark.conf.get(SECRET_CONF, EXAMPLE_SECRET),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 80% Jaccard similarity on five-word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), percent=80, width=5
    ).groups()


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text, its language's threshold, and a `keep` flag."""
    return classify_quality(
        read_table(spark, data_dir, "documents"), read_trusted_ids(spark, data_dir)
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark items it contains and their positions."""
    return find_leaks(
        read_repartitioned_documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other rows by inner product for each embedding whose id is divisible by 50."""
    return search_embeddings(
        read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, the number of repeated lines dropped, and a hash of the remaining text."""
    cleaned = drop_repeated_lines(
        read_table(spark, data_dir, "documents"), min_documents=3, min_length=20
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four best SentencePiece segmentations and whether the best one decodes losslessly."""
    return encode_pieces(
        read_repartitioned_documents(spark, data_dir),
        get_tokenizer_path(PIECE_MODEL),
        n_best=4,
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the labels of the `held_out` fold (one of five)."""
    docs = read_repartitioned_documents(spark, data_dir)
    is_held_out = fold(5) == 0
    model = train_from_documents(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        "predicted",
        "n_toxic_sentences",
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with two language models trained without the `held_out` fold (one of seven)."""
    return score_texts(
        read_repartitioned_documents(spark, data_dir), is_training=fold(7) != 2
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, then read back each document's offset, token count and token id checksum."""
    output_dir = (create_scratch_dir(spark) / "tokens").path
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        get_tokenizer_path(WORD_TOKENIZER),
        end_id=1,
    )
    tokenized = read_token_files(spark, output_dir, as_bytes=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
