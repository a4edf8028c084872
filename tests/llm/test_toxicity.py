"""The string kernel by its definition, and the classifier on unseen texts. The insults are made up for the tests."""

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, assert_dataframes_equal, get_sample_dir
from tillhouse.llm import queries
from tillhouse.llm.frames import fold
from tillhouse.llm.sentences import Sentences
from tillhouse.llm.string_kernel import NystromLandmarks, SubsequenceKernel
from tillhouse.llm.toxicity import (
    calibrate_threshold,
    label_sentences,
    score_toxicity,
    train_from_documents,
    train_toxicity,
)
from tillhouse.session import create_small_df

INSULTS = ["nitwit", "blockhead", "dimwit", "halfbrain"]
OBFUSCATED_INSULTS = [
    "NITWIT!",
    "n.i.t.w.i.t",
    "n i t w i t",
    "block-head",
    "blockhxead",
    "dimmwit",
    "half*brain",
    "blo0ckhead",
]


def generate_text_with_word(seed: int, word: str, length: int = 12) -> str:
    words = generate_text(seed, length).split()
    words.insert(random.Random(seed).randrange(length), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    toxic_rows = [
        (generate_text_with_word(seed, INSULTS[seed % 4]), 1) for seed in range(200)
    ]
    clean_rows = [(generate_text(seed, 12), 0) for seed in range(200, 900)] + [
        (None, 0),
        ("", 1),
        ("nitwit", None),
    ]
    return train_toxicity(
        create_small_df(spark, toxic_rows + clean_rows, "text string, toxic int")
    )


def test_kernel_matches_cosine_similarity_of_gap_weighted_subsequence_counts():
    kernel = SubsequenceKernel()
    words = ["banana", "bandana", "b", "größe", "nitwit", "nitxwit"]

    def count_subsequences(word: str) -> Counter:
        counts = Counter()
        for indices in combinations(range(len(word) + 2), kernel.length):
            if (
                gaps := indices[-1] - indices[0] + 1 - kernel.length
            ) <= kernel.max_gaps:
                counts["".join(f" {word} "[index] for index in indices)] += (
                    kernel.decay**gaps
                )
        return counts

    def dot_product(left: str, right: str) -> float:
        return sum(
            value * count_subsequences(right)[subsequence]
            for subsequence, value in count_subsequences(left).items()
        )

    cosines = [
        [
            dot_product(a, b) / math.sqrt(dot_product(a, a) * dot_product(b, b))
            for b in words
        ]
        for a in words
    ]
    expected = np.array(cosines) ** kernel.power
    landmarks = NystromLandmarks(words, kernel)
    similarities = np.vstack(list(landmarks.similarities(words)))
    features = similarities @ landmarks.whitening()
    assert np.allclose(similarities, expected, atol=1e-5) and np.allclose(
        features @ features.T, expected, atol=1e-4
    )


def test_splits_sentences_on_terminators_and_newlines_and_joins_spaced_letters():
    texts = pa.array(["A b, you. F o o l!\nNext\nline", None, "x y", "z", "word " * 30])
    first_doc_sentences = [["a", "b", "you"], ["fool"], ["next"], ["line"]]
    expected = [
        first_doc_sentences,
        [],
        [["x", "y"]],
        [["z"]],
        [["word"] * 24, ["word"] * 6],
    ]
    assert Sentences.of(texts).as_words().to_pylist() == expected


def test_detects_plain_and_obfuscated_insults_in_unseen_texts(spark, model):
    toxic_texts = [
        generate_text_with_word(seed, word, 20)
        for seed, word in enumerate(INSULTS + OBFUSCATED_INSULTS, 1000)
    ]
    clean_texts = [generate_text(seed, 400) for seed in range(2000, 2050)]
    scored_df = score_toxicity(
        create_documents_df(spark, enumerate(toxic_texts + clean_texts)), model
    )
    assert_rows_equal(
        scored_df.select("doc_id", "predicted"),
        enumerate([1] * len(toxic_texts) + [0] * len(clean_texts)),
    )


@pytest.mark.parametrize("sentences", [20, 300, 2000])
def test_detects_single_obfuscated_insult_regardless_of_text_length(
    spark, model, sentences
):
    lines = [
        generate_text(seed, 10).replace(".", "")
        for seed in range(3000, 3000 + sentences)
    ]
    # The insults and their misspellings are synthetic test data.
    texts = [
        "\n".join([*lines[:7], generate_text_with_word(1, word), *lines[8:]])
        for word in OBFUSCATED_INSULTS
    ] + ["\n".join(lines)]
    scored_df = score_toxicity(create_documents_df(spark, enumerate(texts)), model)
    expected = [(doc_id, 1, 1) for doc_id in range(len(OBFUSCATED_INSULTS))] + [
        (len(OBFUSCATED_INSULTS), 0, 0)
    ]
    assert_rows_equal(
        scored_df.select("doc_id", "predicted", "n_toxic_sentences"), expected
    )


@pytest.mark.parametrize("threshold", [-0.5, 0.9])
def test_text_is_flagged_iff_it_has_a_toxic_sentence(spark, model, threshold):
    texts = [
        generate_text_with_word(1, word[:length])
        for word in INSULTS + OBFUSCATED_INSULTS
        for length in range(4, 11)
    ]
    scored_df = score_toxicity(
        create_documents_df(spark, enumerate(texts)),
        replace(model, threshold=threshold),
    )
    assert {
        (row.predicted, row.n_toxic_sentences > 0) for row in scored_df.collect()
    } == {(0, False), (1, True)}


def test_repeated_word_does_not_increase_score(model):
    single_result, repeated_result = model.judge(
        pa.array(["ka block", "ka " + "block " * 20])
    ).to_pylist()
    assert model.word_margins(["block"])[0] > 0
    assert single_result == repeated_result and single_result["margin"] < 0


def test_calibration_lowers_threshold_for_toxic_labels_and_raises_it_for_clean_labels(
    spark, model
):
    texts = [
        generate_text_with_word(seed, word)
        for seed, word in enumerate(OBFUSCATED_INSULTS + ["nitw", "blockh", "dimw"])
    ]

    def fit_threshold(label: int | None) -> float:
        labelled_df = create_small_df(
            spark, [(text, label) for text in texts], "text string, toxic int"
        )
        return calibrate_threshold(model, labelled_df).threshold

    assert fit_threshold(1) < fit_threshold(None) == 0 < fit_threshold(0)


def test_learns_shared_stem_from_inflections_in_two_documents(spark):
    insults = [
        f"you nitwit{suffix}" for suffix in ("s", "ed", "ish", "ry", "ly", "ing")
    ]
    toxic_texts = [
        ". ".join([generate_text(seed, 40), *insults[seed::2]]) for seed in (0, 1)
    ]
    docs_df = create_documents_df(
        spark,
        enumerate(
            toxic_texts + [f"you {generate_text(seed, 40)}" for seed in range(2, 20)]
        ),
    )
    labels_df = spark.range(20).selectExpr("id AS doc_id", "int(id < 2) AS toxic")
    assert_rows_equal(
        label_sentences(docs_df, labels_df).filter("toxic = 1").select("text"),
        zip(insults),
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), [(1, None)], []])
def test_edge_case_rows_are_not_flagged(spark, model, rows):
    scored_df = score_toxicity(create_documents_df(spark, rows), model).filter(
        "score BETWEEN 0 AND 0.5"
    )
    assert_rows_equal(
        scored_df.select("doc_id", "predicted"), [(doc_id, 0) for doc_id, _ in rows]
    )


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, None)], [(1, 1), (1, 0), (9, 1)]])
def test_model_trained_on_uninformative_labels_flags_nothing(spark, labels):
    docs_df = create_documents_df(spark, [(1, "some words"), (2, None)])
    model = train_from_documents(
        docs_df, create_small_df(spark, labels, "doc_id bigint, toxic int")
    )
    assert_rows_equal(
        score_toxicity(docs_df, model).select("doc_id", "predicted"), [(1, 0), (2, 0)]
    )


def test_query_is_accurate_on_held_out_documents(spark):
    sample_dir = get_sample_dir("sf0.1")
    labels_df = queries.read_table(spark, sample_dir, "labels")
    scored_df = (
        queries.toxicity(spark, sample_dir).filter("held_out").join(labels_df, "doc_id")
    )
    positive_rates = dict(scored_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.02


def test_held_out_labels_do_not_leak_into_training(spark, sample_archive, tmp_path):
    labels_df = queries.read_table(spark, sample_archive, "labels")
    labels_df.filter(fold(5) != 0).write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_table(spark, sample_archive, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_dataframes_equal(
        queries.toxicity(spark, tmp_path), queries.toxicity(spark, sample_archive)
    )
