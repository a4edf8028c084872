"""Quality filtering by perplexity under a language model trained on trusted text."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    ROW_KEY,
    bounded_sample,
    fold,
    row_key_columns,
    salted_join,
    settle,
)
from tillhouse.llm.kneser_ney import compute_log_probabilities, train_kneser_ney
from tillhouse.operators.joins import with_join_hint

# Quantiles are estimated from a histogram with this many bins per power of ten.
_BINS_PER_DECADE = 1000


@dataclass(frozen=True)
class QualityConfig:
    """Model training settings and filtering thresholds.

    An n-gram model of the given `order` is trained on half of the trusted documents, up to `max_training_docs`.
    The rest are held out to calibrate each language's threshold: `slack` times the `quantile` of their
    perplexities. The false rejection rate is therefore independent of how much low-quality text the corpus has.
    A language with fewer than `min_language_docs` held-out documents falls back to the global threshold.

    Perplexity cannot distinguish a repeated common word from prose, so a text is also rejected if the fraction
    of its tokens that repeat a recent n-gram exceeds `max_looping`.
    """

    order: int = 3
    max_training_docs: int = 4000
    quantile: float = 0.99
    slack: float = 1.5
    min_language_docs: int = 20
    max_looping: float = 0.5


def classify_quality(
    docs: DataFrame, trusted_ids: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return `doc_id`, `lang`, `n_tokens`, `perplexity`, `max_perplexity`, `looping` and `keep` for each input row.

    `trusted_ids` lists the `doc_id` of known high-quality documents; duplicate and unknown ids are ignored.
    Null or blank texts are always rejected. A null `lang` is treated as a separate language. Without trusted
    documents to calibrate a threshold, `max_perplexity` is null and the perplexity check is skipped. The
    threshold is inclusive.
    """
    classified = _classify(docs, trusted_ids, config)
    return classified.select(
        "doc_id", "lang", "n_tokens", "perplexity", "max_perplexity", "looping", "keep"
    )


def filter_quality(
    docs: DataFrame, trusted_ids: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return the rows of `docs` that pass `classify_quality`, preserving all columns."""
    rejected = settle(
        _classify(docs, trusted_ids, config)
        .filter("NOT keep")
        .select(*ROW_KEY)
        .distinct()
    )
    keyed_docs = docs.select(F.struct("*").alias("doc"), *row_key_columns())
    return keyed_docs.join(
        with_join_hint(rejected, rejected.count()), ROW_KEY, "anti"
    ).select("doc.*")


def _classify(
    docs: DataFrame, trusted_ids: DataFrame, config: QualityConfig
) -> DataFrame:
    trusted_ids = trusted_ids.select("doc_id")
    eligible_ids = (
        docs.select("doc_id")
        .filter(fold(2) == 0)
        .join(trusted_ids, "doc_id", "semi")
        .distinct()
    )
    training_ids = F.broadcast(
        settle(bounded_sample(eligible_ids, config.max_training_docs))
    )
    training_texts = settle(
        docs.select("doc_id", "text")
        .join(training_ids, "doc_id", "semi")
        .select("text")
        .distinct()
    )
    scores = compute_log_probabilities(
        docs, train_kneser_ney(training_texts, config.order)
    )
    scored = settle(
        docs.select("doc_id", "lang", *row_key_columns())
        .join(scores, ROW_KEY)
        .selectExpr(
            "doc_id",
            "lang",
            *ROW_KEY,
            "xxhash64(lang) AS language",
            "n_tokens",
            "n_looping / n_tokens AS looping",
            "pow(10, -log10_probability / n_tokens) AS perplexity",
        )
    )
    held_out = (
        scored.filter("n_tokens > 1")
        .join(training_ids, "doc_id", "anti")
        .join(trusted_ids, "doc_id", "semi")
    )
    with_thresholds = salted_join(
        scored,
        _compute_perplexity_thresholds(scored, held_out, config),
        "language",
        "count",
        spread_by="row_print",
    )
    passes_perplexity = F.expr(
        "n_tokens > 1 AND coalesce(perplexity <= max_perplexity, true)"
    )
    return with_thresholds.withColumn(
        "keep", passes_perplexity & (F.col("looping") <= config.max_looping)
    )


def _compute_perplexity_thresholds(
    scored: DataFrame, held_out: DataFrame, config: QualityConfig
) -> DataFrame:
    """Return the row `count` and `max_perplexity` threshold for each `language`."""
    bins = settle(
        held_out.groupBy(
            "language", F.ceil(F.log10("perplexity") * _BINS_PER_DECADE).alias("bin")
        ).count()
    )

    def compute_thresholds(histogram: DataFrame, min_docs: int) -> DataFrame:
        window = Window.partitionBy("language")
        counts = {
            "docs": F.sum("count").over(window),
            "so_far": F.sum("count").over(window.orderBy("bin")),
        }
        reaches_quantile = (F.col("so_far") >= config.quantile * F.col("docs")) & (
            F.col("docs") >= min_docs
        )
        threshold = config.slack * F.pow(10, F.min("bin") / _BINS_PER_DECADE)
        return (
            histogram.withColumns(counts)
            .filter(reaches_quantile)
            .groupBy("language")
            .agg(threshold.alias("max_perplexity"))
        )

    global_row = compute_thresholds(
        bins.groupBy(F.lit(0).alias("language"), "bin").agg(
            F.sum("count").alias("count")
        ),
        1,
    ).first()
    fallback = F.lit(global_row and global_row.max_perplexity).cast("double")
    languages = (
        scored.groupBy("language")
        .count()
        .join(compute_thresholds(bins, config.min_language_docs), "language", "left")
    )
    return settle(
        languages.withColumn("max_perplexity", F.coalesce("max_perplexity", fallback))
    )
