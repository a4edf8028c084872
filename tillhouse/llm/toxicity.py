"""Detect insults, including obfuscated ones, with a sentence-level string-kernel SVM.

The kernel between two sentences is the subsequence kernel summed over all pairs of their distinct words, so
repeating a harmless word cannot make it toxic. The Nystrom approximation makes the model linear: a sentence's
margin is a sum of per-word contributions, each computed once per word.
"""

import random
import string
from collections import Counter
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_struct_array, lengths_to_offsets, sum_segments
from tillhouse.llm.frames import bounded_sample, settle
from tillhouse.llm.sentences import Sentences, strip_non_alphanumeric
from tillhouse.llm.string_kernel import NystromLandmarks, SubsequenceKernel
from tillhouse.llm.tasks import apply_text_udf
from tillhouse.llm.words import WordCache

# Sigmoid slope: a margin of 1 above the threshold maps to a score of 0.98.
_SCORE_SLOPE = 4
# Candidate thresholds lie within the SVM margin and are sorted by distance from 0.
_THRESHOLDS = sorted((step / 10 for step in range(-5, 10)), key=abs)
_STEM_LENGTHS = (4, 5, 6, 7, 8)
_CUE_PURITY, _CUE_EVIDENCE = 0.8, 6.0
# Maximum number of distinct words that one document can contribute to a stem's count.
_CUE_COUNT_THRESHOLD = 3


@dataclass(frozen=True)
class ToxicityConfig:
    """Model hyperparameters and training set size limits.

    Training uses at most `max_sentences` from each of four groups: toxic sentences, their misspelled copies, clean
    sentences, and hard negatives mined with an initial model. `penalty` is the cost of a margin violation.
    With document-level labels, sentences come from at most `max_toxic_docs` and `max_clean_docs` documents.
    """

    kernel: SubsequenceKernel = field(default_factory=SubsequenceKernel)
    toxic_landmarks: int = 192
    clean_landmarks: int = 128
    max_sentences: int = 6000
    penalty: float = 10.0
    max_toxic_docs: int = 2000
    max_clean_docs: int = 6000


@dataclass
class ToxicityModel:
    """Linear toxicity classifier over word-to-landmark similarities.

    A sentence's margin is `bias` plus, for each distinct word, the dot product of its similarities and `weights`.
    A sentence is toxic if its margin is at least `threshold`. A text of any length is toxic if any sentence is.
    """

    landmarks: NystromLandmarks
    weights: np.ndarray
    bias: float
    threshold: float = 0.0

    def word_margins(self, words: list[str]) -> list[float]:
        """Return each word's contribution to a sentence's margin."""
        batches = self.landmarks.similarities(words)
        return [
            margin
            for batch in batches
            for margin in np.einsum("wl,l->w", batch, self.weights).tolist()
        ]

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's maximum sentence `margin` (-1 if it has no sentences) and `toxic_sentences` count."""
        sentences = Sentences.of(texts).without_repeats()
        word_margins = np.array(self._cache(sentences.vocabulary), float)[
            sentences.words
        ]
        margins = self.bias + np.add.reduceat(word_margins, sentences.word_bounds[:-1])
        max_margins = np.full(len(texts), -1.0)
        has_sentences = np.diff(sentences.bounds) > 0
        max_margins[has_sentences] = np.maximum.reduceat(
            margins, sentences.bounds[:-1][has_sentences]
        )
        return to_struct_array(
            margin=max_margins,
            toxic_sentences=sum_segments(margins >= self.threshold, sentences.bounds),
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(lambda words: self.word_margins(strip_non_alphanumeric(words)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row of `docs`, returning `doc_id`, `score` (0 to 1), `predicted` and `n_toxic_sentences`.

    The score increases with the maximum sentence margin. `predicted` is 1 when the score is at least 0.5, meaning
    the text has a toxic sentence. Null or blank text scores as a clean sentence. Rows are scored independently
    with no shuffle, so null and duplicate ids pass through.
    """
    score = _margin_to_score(model.threshold)
    return _add_verdicts(docs.select("doc_id", "text"), model).select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        F.col("verdict.toxic_sentences").alias("n_toxic_sentences"),
    )


def train_from_documents(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Train a model and calibrate its threshold using only document-level `toxic` labels."""
    sample_df = _sample_labelled_docs(
        docs, labels, config.max_toxic_docs, config.max_clean_docs
    )
    return calibrate_threshold(
        train_toxicity(_extract_sentences(sample_df, config.max_toxic_docs), config),
        sample_df,
    )


def calibrate_threshold(model: ToxicityModel, labelled_df: DataFrame) -> ToxicityModel:
    """Return a copy of the model with the threshold that minimizes the Brier score on (`text`, `toxic`) rows.

    Ties, including the case of empty input, resolve to the threshold closest to 0.
    """
    errors = (
        F.avg((_margin_to_score(threshold) - F.col("toxic")) ** 2)
        for threshold in _THRESHOLDS
    )
    errors = (
        _add_verdicts(
            labelled_df.select("text", "toxic").filter("toxic IN (0, 1)"), model
        )
        .agg(*errors)
        .first()
    )
    return replace(
        model,
        threshold=_THRESHOLDS[np.argmin([round(error or 0, 6) for error in errors])],
    )


def train_toxicity(
    sentences_df: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Train a model on sentences with a `text` and a `toxic` label of 1 or 0; other labels are ignored.

    An initial model uses the words most indicative of toxicity as landmarks and scores all clean sentences to mine
    hard negatives. The final model also trains on those, adding their highest-margin words as landmarks.
    If there are no indicative words (e.g. no toxic sentences), the model classifies everything as clean.
    """

    def collect_word_lists(sample_df: DataFrame) -> list[list[str]]:
        texts = sample_df.select("text").toArrow()["text"].combine_chunks()
        return [
            list(dict.fromkeys(sum(text, [])))
            for text in Sentences.of(texts).as_words().to_pylist()
        ]

    clean_df, toxic_df = (
        sentences_df.filter(F.col("toxic") == label).select("text") for label in (0, 1)
    )
    clean, toxic = (
        collect_word_lists(bounded_sample(df, config.max_sentences, "text"))
        for df in (clean_df, toxic_df)
    )
    cue_words = _rank_toxic_words(toxic, clean)[: config.toxic_landmarks]
    if not cue_words:
        return ToxicityModel(
            NystromLandmarks([], config.kernel), np.zeros(0, np.float32), -1.0
        )
    toxic += _augment_with_misspellings(toxic, set(cue_words))
    initial_model = _fit_model(
        NystromLandmarks(cue_words, config.kernel), toxic, clean, config.penalty
    )

    hard_negatives = collect_word_lists(
        _add_verdicts(clean_df, initial_model)
        .orderBy(F.desc("verdict.margin"), "text")
        .limit(config.max_sentences)
    )
    candidates = sorted(
        {word for sentence in hard_negatives for word in sentence if word}
        - set(cue_words)
    )
    clean_landmarks = [
        candidates[i]
        for i in np.argsort(initial_model.word_margins(candidates))[::-1][
            : config.clean_landmarks
        ]
    ]
    return _fit_model(
        NystromLandmarks(cue_words + clean_landmarks, config.kernel),
        toxic,
        clean + hard_negatives,
        config.penalty,
    )


def label_sentences(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> DataFrame:
    """Derive sentence-level (`text`, `toxic`) rows from a bounded sample of labelled documents.

    All sentences of a clean document are labelled clean. In a toxic document, a sentence is labelled toxic if it
    contains one of the document's strongest cues: words or prefixes that rarely occur outside toxic documents.
    Its other sentences are dropped. Null labels are ignored, and a document with conflicting labels is toxic.
    """
    sample_df = _sample_labelled_docs(
        docs, labels, config.max_toxic_docs, config.max_clean_docs
    )
    return _extract_sentences(sample_df, config.max_toxic_docs)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_toxic: int, max_clean: int
) -> DataFrame:
    labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample_df = bounded_sample(labels.filter("toxic = 1"), max_toxic)
    sample_df = sample_df.union(bounded_sample(labels.filter("toxic = 0"), max_clean))
    return settle(
        docs.select("doc_id", "text")
        .join(F.broadcast(sample_df), "doc_id")
        .select("text", "toxic")
        .distinct()
    )


def _extract_sentences(docs: DataFrame, max_toxic: int) -> DataFrame:
    sentences_col = apply_text_udf(
        docs, lambda batch: Sentences.of(batch).as_words(), "array<array<string>>"
    )
    docs = settle(
        docs.select(
            F.xxhash64("text", "toxic").alias("doc"),
            "toxic",
            sentences_col.alias("sentences"),
        )
    )

    def extract_stems(word):
        prefixes = (F.rpad(word, length, " ") for length in _STEM_LENGTHS)
        return F.array_distinct(F.array(F.concat(word, F.lit(" ")), *prefixes))

    words = F.array_distinct(F.flatten("sentences"))
    n_toxic_words, n_words = docs.agg(
        F.sum(F.size(words) * F.col("toxic")), F.sum(F.size(words))
    ).first()
    prior = ((n_toxic_words or 0) + 1) / ((n_words or 0) + 2)
    toxic_count = F.col("hits")
    clean_count = F.col("uses") - F.col("hits")
    purity = F.col("hits") / F.col("uses")
    log_likelihood_ratio = toxic_count * F.log(purity / prior) + F.coalesce(
        clean_count * F.log((1 - purity) / (1 - prior)), F.lit(0)
    )
    cues_df = (
        docs.select(
            "doc",
            "toxic",
            F.explode(F.flatten(F.transform(words, extract_stems))).alias("stem"),
        )
        .groupBy("doc", "toxic", "stem")
        .agg(F.least(F.count("*"), F.lit(_CUE_COUNT_THRESHOLD)).alias("uses"))
        .groupBy("stem")
        .agg(
            F.sum(F.col("uses") * F.col("toxic")).alias("hits"),
            F.sum("uses").alias("uses"),
        )
        .filter(
            (purity >= _CUE_PURITY)
            & (purity > prior)
            & (log_likelihood_ratio >= _CUE_EVIDENCE)
        )
        .select("stem", log_likelihood_ratio.alias("evidence"))
    )
    sentences_df = docs.select("doc", "toxic", F.explode("sentences").alias("words"))
    sentences_df = sentences_df.withColumn("text", F.array_join("words", " "))
    toxic_df = (
        sentences_df.filter("toxic = 1")
        .select(
            "doc",
            "text",
            "toxic",
            F.explode(F.flatten(F.transform("words", extract_stems))).alias("stem"),
        )
        .join(
            F.broadcast(
                cues_df.orderBy(F.desc("evidence"), "stem").limit(10 * max_toxic)
            ),
            "stem",
        )
        .withColumn("strongest", F.max("evidence").over(Window.partitionBy("doc")))
        .filter("3 * evidence >= strongest")
    )
    return settle(
        toxic_df.select("text", "toxic")
        .distinct()
        .union(sentences_df.filter("toxic = 0").select("text", "toxic"))
    )


def _margin_to_score(threshold: float) -> Column:
    return 1 / (1 + F.exp(_SCORE_SLOPE * (threshold - F.col("verdict.margin"))))


def _add_verdicts(df: DataFrame, model: ToxicityModel) -> DataFrame:
    model_broadcast = df.sparkSession.sparkContext.broadcast(replace(model))
    return_type = "struct<margin: double, toxic_sentences: bigint>"
    return df.withColumn(
        "verdict",
        apply_text_udf(
            df, lambda texts: model_broadcast.value.judge(texts), return_type
        ),
    )


def _rank_toxic_words(toxic: list[list[str]], clean: list[list[str]]) -> list[str]:
    """Rank words by the number of toxic sentences in which they have the highest toxic-to-clean odds."""
    toxic_counts, clean_counts = (
        Counter(word for words in sentences for word in set(words))
        for sentences in (toxic, clean)
    )

    def compute_odds(word: str) -> float:
        return toxic_counts[word] / (clean_counts[word] + 0.5)

    top_word_counts = Counter(
        max(filter(None, words), key=compute_odds) for words in toxic if any(words)
    )
    return [word for word, _ in top_word_counts.most_common()]


def _augment_with_misspellings(
    sentences: list[list[str]], cue_words: set[str]
) -> list[list[str]]:
    """Copy sentences with cue words, inserting a letter into each cue to make the model robust to misspellings."""
    rng = random.Random(0)

    def misspell(word: str) -> str:
        pos = rng.randint(1, max(len(word) - 1, 1))
        return (
            word[:pos]
            + rng.choice([word[pos - 1], rng.choice(string.ascii_lowercase)])
            + word[pos:]
        )

    return [
        [misspell(word) if word in cue_words else word for word in words]
        for words in sentences
        if cue_words & set(words)
    ]


def _fit_model(
    landmarks: NystromLandmarks,
    toxic: list[list[str]],
    clean: list[list[str]],
    penalty: float,
) -> ToxicityModel:
    """Minimize the squared hinge loss over Nystrom features. An empty sentence is always added as a clean example."""
    sentences = pa.array([*toxic, *clean, []], pa.list_(pa.string()))
    whitening = landmarks.whitening()
    features = np.ones((len(sentences), whitening.shape[1] + 1), np.float32)
    for start in range(0, len(sentences), 1000):
        batch = sentences[start : start + 1000]
        words = batch.flatten().dictionary_encode()
        similarities = np.vstack(
            list(landmarks.similarities([*words.dictionary.to_pylist(), ""]))
        )
        # Prepend the empty word (all-zero similarities) to each sentence so that no reduceat segment is empty.
        sentence_starts = lengths_to_offsets(batch.value_lengths().to_numpy())[:-1]
        word_indices = np.insert(words.indices.to_numpy(), sentence_starts, -1)
        sums = np.add.reduceat(
            similarities[word_indices], sentence_starts + np.arange(len(batch))
        )
        features[start : start + len(batch), :-1] = sums @ whitening
    features[len(toxic) :] *= -1
    coefficients = _fit_linear_svm(features, penalty)
    return ToxicityModel(
        landmarks, whitening @ coefficients[:-1], float(coefficients[-1])
    )


def _fit_linear_svm(
    signed_features: np.ndarray, penalty: float, max_iter: int = 40
) -> np.ndarray:
    """Fit a linear SVM using Newton's method in the primal (Chapelle, 2007)."""

    def loss(weights: np.ndarray) -> float:
        return float(
            weights @ weights / penalty
            + np.square(np.maximum(1 - signed_features @ weights, 0)).sum()
        )

    weights = np.zeros(signed_features.shape[1], np.float32)
    for _ in range(max_iter):
        support = signed_features[signed_features @ weights < 1]
        target = np.linalg.solve(
            support.T @ support + np.eye(len(weights)) / penalty,
            support.sum(axis=0, dtype=float),
        )
        new_weights = min(
            (
                (weights + (target - weights) / 2**n_halvings).astype(np.float32)
                for n_halvings in range(6)
            ),
            key=loss,
        )
        if loss(new_weights) > loss(weights) * (1 - 1e-4):
            break
        weights = new_weights
    return weights
