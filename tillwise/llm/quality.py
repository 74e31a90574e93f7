"""A quality classifier trained on trusted documents and raw web text, without negative labels.

Each full text is reduced to a few features that apply to any space-delimited language. The model
weights how far each feature lies above or below the range of the trusted documents, and is fitted
by positive-unlabelled learning. Scores depend only on the text, so identical texts tie exactly.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    zeroifnull,
)

from tillwise.llm.batches import RaggedArray, map_slices, iter_slices
from tillwise.llm.pu_learning import PuLearner, sigmoid
from tillwise.llm.tables import sanitized_text
from tillwise.llm.words import WordSpans, hash_ngrams
from tillwise.runtime.staging import release, stage

ACCEPT_THRESHOLD = 0.7

_BYTE_CLASSES = {
    "capitals": ascii_uppercase,
    "digits": digits,
    "stops": ".,",
    "symbols": punctuation.replace(".", "").replace(",", ""),
    "line_breaks": "\n",
}
TEXT_FEATURES = (
    "log_words",
    "log_word_length",
    "short_words",
    "stutters",
    "distinct_words",
    "repeated_phrases",
    *_BYTE_CLASSES,
)

# Features are ratios and logarithms; differences smaller than this carry no quality signal.
_MIN_STDDEV = 0.005


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`TEXT_FEATURES` per text. Empty text yields all zeros."""
    words = WordSpans(texts)
    hashes = words.hashes()
    n_words = np.maximum(words.counts, 1)
    word_lengths = words.ends - words.starts
    trigrams = hash_ngrams(hashes, 3)
    repeats_previous = (hashes.values == np.roll(hashes.values, 1)) & (
        hashes.places > 0
    )

    class_lookup = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES.values(), start=1):
        class_lookup[list(chars.encode())] = class_id
    class_ids = class_lookup[words.text.values]
    byte_classes = RaggedArray(class_ids, words.text.bounds).where(class_ids > 0)
    n_bytes = np.maximum(words.text.sizes, 1)
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(np.bincount(hashes.rows, word_lengths, len(texts)) / n_words),
            hashes.count(word_lengths <= 3) / n_words,
            hashes.count(repeats_previous) / n_words,
            np.log1p(hashes.distinct().sizes) / np.log1p(n_words),
            (trigrams.sizes - trigrams.distinct().sizes) / n_words,
            *(
                byte_classes.count(byte_classes.values == i + 1) / n_bytes
                for i in range(len(_BYTE_CLASSES))
            ),
        ]
    )


def measure(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the ``keep`` columns and a ``measures`` feature vector for every row."""

    def featurize_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            RaggedArray.sized(
                extract_text_features(texts).ravel(),
                np.full(len(texts), len(TEXT_FEATURES)),
            ).to_lists()
        ]

    return map_slices(
        docs, keep, [sanitized_text()], featurize_batch, "measures array<double>"
    )


@dataclass(frozen=True)
class OutlierTransform:
    """Log-scales how far features lie beyond two standard deviations from the trusted mean."""

    centre: np.ndarray
    spread: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        scaled = (features - self.centre) / (2 * self.spread)
        log_excess = np.log(np.maximum(np.hstack([scaled, -scaled]), 1))
        return np.column_stack([np.ones(len(features)), log_excess])


@dataclass(frozen=True)
class QualityModel:
    """Predicts the probability that a text is high quality. ``prior`` is the estimated base rate."""

    departures: OutlierTransform
    weights: np.ndarray
    prior: float

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability for each feature row. Texts without words score 0."""
        margins = (self.departures(features) * self.weights).sum(axis=1)
        return np.where(
            features[:, TEXT_FEATURES.index("log_words")] > 0, sigmoid(margins), 0.0
        )

    def score_measures(self, features: Column) -> Column:
        @arrow_udf("double")
        def score(rows: pa.Array) -> pa.Array:
            return pa.array(
                self.chances(rows.flatten().to_numpy().reshape(-1, len(TEXT_FEATURES)))
            )

        return score(features)

    def accepted(
        self, docs: DataFrame, threshold: float = ACCEPT_THRESHOLD
    ) -> DataFrame:
        """Filter to rows whose text scores at least ``threshold``, preserving all columns."""

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            feature_batches = [
                extract_text_features(texts[rows]) for rows in iter_slices(texts)
            ]
            return pa.array(self.chances(np.vstack(feature_batches)))

        return docs.where(score(sanitized_text()) >= threshold)


def train_quality_model(doc_features: DataFrame, trusted: DataFrame) -> QualityModel:
    """Train on every row of ``doc_features``, a materialized result of :func:`measure`.

    Rows whose ``doc_id`` is in ``trusted`` are the positives, and should be a representative sample
    of high-quality documents. Rows with a null id are unlabelled, and rows are not deduplicated.
    Without trusted rows there is no training signal, so every text with words scores about 1.
    """
    labels = trusted.select("doc_id").distinct().withColumn("trusted", lit(1.0))
    feature_cols = [
        col("measures")[i].alias(name) for i, name in enumerate(TEXT_FEATURES)
    ]
    joined = doc_features.select("doc_id", "measures").join(labels, "doc_id", "left")
    examples = stage(
        joined.select(zeroifnull("trusted").alias("trusted"), *feature_cols), "examples"
    )

    stat_cols = [array(*map(agg_fn, TEXT_FEATURES)) for agg_fn in (avg, stddev_pop)]
    n_trusted, *stats = (
        examples.where("trusted = 1").agg(count("*"), *stat_cols).first()
    )
    # Round so that scores do not depend on the order in which partitions are summed.
    mean, stddev = np.nan_to_num(np.array(stats, float)).round(6)
    transform = OutlierTransform(mean, np.maximum(stddev, _MIN_STDDEV))
    n_weights = 1 + 2 * len(TEXT_FEATURES)
    if n_trusted:
        learner = PuLearner(examples, transform, n_weights)
        prior = learner.estimate_prior()
        weights = learner.fit(prior).round(6)
    else:
        prior, weights = 1.0, 10 * np.eye(n_weights)[0]
    release(examples)
    return QualityModel(transform, weights, prior)
