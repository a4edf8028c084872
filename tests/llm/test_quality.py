"""Tests for the Kneser-Ney model against a reference implementation, and the quality classifier on labelled documents."""

import math
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, get_sample_dir
from tillhouse.llm import kneser_ney, queries
from tillhouse.llm.frames import ROW_KEY, row_key_columns
from tillhouse.llm.kneser_ney import (
    discounts,
    compute_log_probabilities,
    train_kneser_ney,
)
from tillhouse.llm.quality import classify_quality

PUNCTUATION = r"!-/:-@\[-`{-~"


class ReferenceKneserNey:
    def __init__(self, texts: list[str], order: int):
        token_counts = Counter(token for text in texts for token in self.tokens(text))
        self.order = order
        self.known = {token for token, count in token_counts.items() if count > 1}
        self.unknown_types = len(token_counts) - len(self.known)
        self.after, self.discounts = defaultdict(dict), {}
        ngram_counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            self.discounts[n] = 0, *discounts(
                [list(ngram_counts.values()).count(count) for count in (1, 2, 3, 4)]
            )
            for ngram, count in ngram_counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    @staticmethod
    def tokens(text: str | None) -> list[str]:
        return re.findall(
            rf"[{PUNCTUATION}]+|[^\s{PUNCTUATION}]+", text or "", re.ASCII
        )

    def grams(self, text: str | None) -> list[tuple]:
        padded = (
            ["<s>"] * (self.order - 1)
            + [t if t in self.known else "<unk>" for t in self.tokens(text)]
            + ["</s>"]
        )
        return list(zip(*(padded[offset:] for offset in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.known) + 2)
        )
        if not (counts := self.after[ngram[:-1]]):
            return lower_order_prob
        token_discounts = {
            token: self.discounts[len(ngram)][min(count, 3)]
            for token, count in counts.items()
        }
        return (
            counts.get(ngram[-1], 0)
            - token_discounts.get(ngram[-1], 0)
            + sum(token_discounts.values()) * lower_order_prob
        ) / sum(counts.values())

    def log10(self, text: str | None) -> float:
        ngram_counts = Counter(self.grams(text))
        oov_penalty = sum(
            ngram_counts[ngram] for ngram in ngram_counts if ngram[-1] == "<unk>"
        ) * math.log10(self.unknown_types)
        return (
            sum(
                count * math.log10(self.probability(ngram))
                for ngram, count in ngram_counts.items()
            )
            - oov_penalty
        )


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert discounts([3, 0, 0, 0]) == discounts([1, 1, 50, 1]) == (0.5, 1.0, 1.5)


@pytest.mark.parametrize("order", [2, 4])
def test_sharded_join_matches_reference_probabilities(spark, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "_LANE_BYTES", 100_000)
    monkeypatch.setattr(kneser_ney, "_LANE_BYTES_PER_GRAM", 0)
    training_texts = [generate_text(seed, 100) for seed in range(30)] + ["", "ka"]
    reference = ReferenceKneserNey(training_texts, order)
    context = ("ka",) * (order - 1)
    assert sum(
        reference.probability((*context, t))
        for t in [*reference.known, "<unk>", "</s>"]
    ) == pytest.approx(1)

    model = train_kneser_ney(
        create_documents_df(spark, enumerate(training_texts)), order
    )
    rows = [
        *make_edge_case_rows(),
        (50, training_texts[0]),
        (51, generate_text(51, 80)),
    ]
    docs_df = create_documents_df(spark, rows)
    scored_rows = (
        docs_df.select("text", *row_key_columns())
        .join(compute_log_probabilities(docs_df, model), ROW_KEY)
        .collect()
    )
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert row.n_tokens == len(reference.tokens(row.text)) + 1
        assert row.log10_probability == pytest.approx(
            reference.log10(row.text), rel=1e-6
        )


def test_per_language_perplexity_threshold_rejects_low_quality_documents(spark):
    trusted_rows = [(doc_id, generate_text(doc_id, 150), "en") for doc_id in range(80)]
    trusted_rows += [
        (doc_id, " ".join(["ein zwei drei vier fünf sechs"] * (doc_id - 70)), "de")
        for doc_id in range(80, 160)
    ]
    unseen_rows = [
        (200, generate_text(200, 150), "en"),
        (201, generate_text(201, 150), None),
        (202, generate_text(202, 150), "de"),
    ]
    low_quality_rows = [
        (300, generate_text(300, 150).replace(" ", "$$$ ")),
        (301, "ka " * 150),
        (302, None),
        (303, " "),
    ]
    docs_df = create_documents_df(
        spark, trusted_rows + unseen_rows + low_quality_rows + unseen_rows[:1]
    )
    classified_rows = classify_quality(
        docs_df, spark.range(170).toDF("doc_id")
    ).collect()
    thresholds = {row.lang: row.max_perplexity for row in classified_rows}
    assert len(classified_rows) == 168 and thresholds["de"] < thresholds["en"]
    assert {row.doc_id for row in classified_rows if not row.keep} == {
        202,
        300,
        301,
        302,
        303,
    }


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, "any text"), (2, "")], [(1, None, True), (2, None, False)])],
)
def test_perplexity_threshold_is_null_without_trusted_documents(spark, rows, expected):
    classified_df = classify_quality(
        create_documents_df(spark, rows), spark.range(0).toDF("doc_id")
    )
    assert_rows_equal(
        classified_df.select("doc_id", "max_perplexity", "keep"), expected
    )


def test_query_agrees_with_quality_labels(spark):
    sample_dir = get_sample_dir("sf0.01")
    classified_df = queries.quality_classifier(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        classified_df.selectExpr("quality", "int(keep) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1
