"""Score document quality with positive-unlabelled (PU) learning, which needs no negative labels.

The fraction of good documents among the unlabelled ones is estimated first (Garg et al., "Mixture
Proportion Estimation and PU Learning", 2021). A linear model over document-level statistics then
minimises the non-negative unbiased risk (Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator", 2017).

Two of the features are lexical: the fractions of a text's hashed words and hashed character
trigrams that are common in the positive examples. To ensure they get weight in any corpus, the
unlabelled sample is augmented with copies of a few of its texts with randomised letters.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, monotonically_increasing_id, xxhash64

from synthledger.llm.batches import apply_text_udf, text_bytes
from synthledger.llm.corpus import fraction, stored

STEPS = 300
STEP_SIZE = 0.05
WEIGHT_DECAY = 1e-3
MAX_DEVIATIONS = 6
NUM_FEATURES = 17
HASH_BITS = 18
# A word or trigram is common if it occurs in at least this fraction of the positive texts (minimum 3).
COMMON_SHARE = 0.02
SCRAMBLED_SHARE = 0.1

# Byte classes whose relative frequency in a text is a feature. Non-ASCII bytes count as letters.
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in (
            string.ascii_uppercase,
            string.digits,
            ".,;:'\"()-",
            "!?",
            "#$%&*+/<=>@[\\]^_`{|}~",
            "\n",
        )
    ],
    float,
)
_NON_LETTER_BYTES = (string.punctuation + string.digits).encode()


@dataclass(frozen=True)
class QualityModel:
    """A linear model over standardised features, and the class prior that it was fitted with.

    `common` is a boolean mask over the word hash buckets followed by the trigram hash buckets,
    marking those that are common in the positive examples.
    """

    common: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def predict(self, texts: pa.Array) -> pa.Array:
        """Score each text, given as bytes, from 0 to 1. Texts with no words score 0."""
        features = _build_feature_matrix(texts.to_pylist(), self.common)
        scores = _sigmoid(
            _build_design_matrix(features, self.centre, self.scale) @ self.weights
        )
        return pa.array(np.where(features.any(axis=1), scores, 0.0))


def train_quality_model(
    positives: DataFrame,
    unlabelled: DataFrame,
    max_examples: int = 20_000,
    prior: float | None = None,
) -> QualityModel:
    """Fit a model on a sample of at most `max_examples` texts from each DataFrame.

    `prior` is the fraction of good documents among the unlabelled ones; by default it is estimated.
    Duplicate rows count separately, and texts that are null or have no words are ignored. If either
    input has fewer than two usable texts, the model scores every text 0.5.
    """
    pos_sample, unl_sample = (
        _sample_texts(docs, max_examples) for docs in (positives, unlabelled)
    )
    doc_freq = _count_document_frequencies(pos_sample)
    min_freq = max(3, math.ceil(COMMON_SHARE * pos_sample.count()))
    common_mask = doc_freq >= min_freq
    # Leave each positive text out of its own counts, or the leakage would make unseen texts look worse.
    x_pos, x_unl = _collect_sample_features(
        pos_sample, doc_freq > min_freq
    ), _collect_sample_features(unl_sample, common_mask)
    if min(len(x_pos), len(x_unl)) < 2:
        zeros = np.zeros(NUM_FEATURES)
        return QualityModel(common_mask, zeros, zeros + 1, np.append(zeros, 0), 0.5)
    noise_sample = unl_sample.filter(fraction(xxhash64("text")) < SCRAMBLED_SHARE)
    x_noise = _collect_sample_features(noise_sample, common_mask, _randomise_letters)

    centre = x_unl.mean(axis=0)
    scale = np.maximum(x_unl.std(axis=0), 0.02)
    x_pos, x_unl, x_noise = (
        _build_design_matrix(x, centre, scale) for x in (x_pos, x_unl, x_noise)
    )
    prior = estimate_class_prior(x_pos, x_unl) if prior is None else prior
    adjusted_prior = prior * len(x_unl) / (len(x_unl) + len(x_noise))
    weights = minimise_pu_risk(x_pos, np.vstack([x_unl, x_noise]), adjusted_prior)
    return QualityModel(common_mask, centre, scale, weights, prior)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column from 0 to 1, based only on each row's full `text`; higher is better.

    Texts that are null or have no words score 0. An existing `score` column is replaced, other
    columns and duplicate rows are preserved, and empty input gives empty output. A task needs
    memory for about fifty times the size of a text.
    """
    return docs.withColumn(
        "score", apply_text_udf(model.predict, text_bytes(), "double")
    )


def extract_text_features(text: bytes, common_mask: np.ndarray) -> list[float]:
    """Compute features that separate prose from lists, spam and gibberish; all 0 if there are no words."""
    words = text.split()
    if not words:
        return [0.0] * NUM_FEATURES
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    letter_counts = np.fromiter(
        map(len, text.translate(None, _NON_LETTER_BYTES).split()), np.int64
    )
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    num_word_trigrams = max(len(words) - 2, 0)
    ratios = [
        *(_BYTE_CLASSES @ byte_counts / len(text)),
        1 - len(letter_counts) / len(words),
        np.count_nonzero(letter_counts <= 3) / len(words),
        1 - len(set(words)) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        (num_word_trigrams - len(set(zip(words, words[1:], words[2:])))) / len(words),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"?", b'"')) for line in lines) / len(lines),
        *(common_mask[hashes].mean() for hashes in _hash_words_and_trigrams(text)),
    ]
    return [
        *map(math.sqrt, ratios),
        math.log(len(text) / len(words)),
        math.log1p(len(words)),
    ]


def estimate_class_prior(x_pos: np.ndarray, x_unl: np.ndarray) -> float:
    """Estimate the fraction of positives among the unlabelled rows by best-bin estimation.

    A ranker is trained to separate the two samples on one fold and scores the held-out fold. Above
    a score that no negative reaches, the unlabelled fraction is the prior times the positive
    fraction. The threshold with the lowest upper confidence bound on that ratio is selected.
    """
    pos_ranks, unl_ranks = [], []
    for fold in (0, 1):
        weights = _fit_logistic_ranker(x_pos[fold::2], x_unl[fold::2])
        pos_scores = x_pos[1 - fold :: 2] @ weights
        unl_scores = x_unl[1 - fold :: 2] @ weights
        # Rank against the held-out positives so that scores are comparable across the two folds.
        pos_ranks.append(
            np.searchsorted(np.sort(pos_scores), pos_scores, "right") / len(pos_scores)
        )
        unl_ranks.append(
            np.searchsorted(np.sort(pos_scores), unl_scores, "right") / len(pos_scores)
        )
    thresholds = np.sort(np.concatenate(pos_ranks))
    unl_scores = np.sort(np.concatenate(unl_ranks))
    pos_above = 1 - np.searchsorted(thresholds, thresholds) / len(x_pos)
    unl_above = 1 - np.searchsorted(unl_scores, thresholds) / len(x_unl)
    margin = math.sqrt(2 / len(x_pos)) + math.sqrt(2 / len(x_unl))
    best_bin = np.argmin((unl_above + margin) / pos_above)
    return float(np.clip(unl_above[best_bin] / pos_above[best_bin], 0.01, 1.0))


def minimise_pu_risk(x_pos: np.ndarray, x_unl: np.ndarray, prior: float) -> np.ndarray:
    """Fit weights that minimise `positive risk + max(0, negative risk)` under the sigmoid loss.

    The negative risk is the risk on the unlabelled rows minus the contribution of their positives.
    It can only drop below zero through overfitting, in which case the step ascends its gradient.
    """

    def gradient(weights: np.ndarray) -> np.ndarray:
        pos_probs = _sigmoid(x_pos @ weights)
        unl_probs = _sigmoid(x_unl @ weights)
        pos_grad = prior * (pos_probs * (1 - pos_probs)) @ x_pos / len(x_pos)
        neg_grad = (unl_probs * (1 - unl_probs)) @ x_unl / len(x_unl) - pos_grad
        if unl_probs.mean() < prior * pos_probs.mean():
            return -neg_grad
        return neg_grad - pos_grad

    # The sigmoid loss is not convex, so warm-start from the ranker, thresholded to match the prior.
    initial_weights = _fit_logistic_ranker(x_pos, x_unl)
    initial_weights[-1] -= np.quantile(x_unl @ initial_weights, 1 - prior)
    return _run_gradient_descent(gradient, initial_weights)


def _fit_logistic_ranker(x_pos: np.ndarray, x_unl: np.ndarray) -> np.ndarray:
    """Fit a logistic regression of positive against unlabelled rows, with balanced class weights."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        pos_term = _sigmoid(-x_pos @ weights) @ x_pos / len(x_pos)
        return _sigmoid(x_unl @ weights) @ x_unl / len(x_unl) - pos_term

    return _run_gradient_descent(gradient, np.zeros(x_pos.shape[1]))


def _run_gradient_descent(
    gradient: Callable[[np.ndarray], np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Run gradient descent with momentum. The last weight is the intercept and has no weight decay."""
    velocity = np.zeros_like(weights)
    for _ in range(STEPS):
        velocity = (
            0.9 * velocity
            + gradient(weights)
            + WEIGHT_DECAY * np.append(weights[:-1], 0)
        )
        weights = weights - STEP_SIZE * velocity
    return weights


def _sample_texts(docs: DataFrame, limit: int) -> DataFrame:
    """Return a hash-based sample of at most `limit` texts, as bytes."""
    sample_key = fraction(xxhash64("doc_id", "text")).alias("draw")
    candidates = docs.select(sample_key, text_bytes().alias("text"))
    candidates = candidates.filter(col("draw") < limit / max(docs.count(), 1))
    candidates = stored(candidates.withColumn("row", monotonically_increasing_id()))
    selected_ids = candidates.select("draw", "row").orderBy("draw", "row").limit(limit)
    return candidates.join(broadcast(selected_ids), "row", "semi").select("text")


def _count_document_frequencies(sample: DataFrame) -> np.ndarray:
    """Count the texts that contain each hash bucket of `_hash_words_and_trigrams`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << HASH_BITS, np.int64)
        for text in (text for batch in batches for text in batch["text"].to_pylist()):
            counts[np.concatenate(_hash_words_and_trigrams(text))] += 1
        yield pa.record_batch(
            {"gram": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    by_bucket = sample.mapInArrow(count_partition, "gram long, texts long").groupBy(
        "gram"
    )
    buckets, doc_freq = by_bucket.sum("texts").toArrow().columns
    return np.bincount(buckets.to_numpy(), doc_freq.to_numpy(), 2 << HASH_BITS)


def _hash_words_and_trigrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash a text's words and their byte trigrams to indices into `QualityModel.common`."""
    words = text.lower().translate(None, _NON_LETTER_BYTES).split() or [b"?"]
    data = np.frombuffer(b" %b " % b" ".join(words), np.uint8).astype(np.uint32)
    trigram_hashes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(
        0x9E3779B1
    )
    word_hashes = np.fromiter(map(crc32, words), np.uint32, len(words))
    return (
        word_hashes >> (32 - HASH_BITS),
        trigram_hashes >> (32 - HASH_BITS) | 1 << HASH_BITS,
    )


def _randomise_letters(text: bytes) -> bytes:
    """Replace each lower-case ASCII letter with a random one."""
    data, low, high = np.frombuffer(text, np.uint8), *b"az"
    letters = np.random.default_rng(crc32(text)).integers(
        low, high + 1, len(data), np.uint8
    )
    return np.where((data >= low) & (data <= high), letters, data).tobytes()


def _collect_sample_features(
    sample: DataFrame,
    common_mask: np.ndarray,
    transform: Callable[[bytes], bytes] = bytes,
) -> np.ndarray:
    """Compute the sample's features on the executors and collect them, dropping texts with no words."""

    def featurise_batch(texts: pa.Array) -> pa.Array:
        features = _build_feature_matrix(map(transform, texts.to_pylist()), common_mask)
        return pa.array(list(features), pa.list_(pa.float64()))

    features_df = sample.select(
        apply_text_udf(featurise_batch, col("text"), "array<double>").alias("features")
    )
    features = (
        pc.list_flatten(features_df.toArrow()["features"])
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    # Sort by hash so that the model does not depend on row order.
    features = features[np.argsort([crc32(row) for row in features])]
    return features[features.any(axis=1)]


def _build_feature_matrix(
    texts: Iterable[bytes], common_mask: np.ndarray
) -> np.ndarray:
    return np.array(
        [extract_text_features(text, common_mask) for text in texts]
    ).reshape(-1, NUM_FEATURES)


def _build_design_matrix(
    features: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    standardised = np.clip((features - centre) / scale, -MAX_DEVIATIONS, MAX_DEVIATIONS)
    return np.column_stack([standardised, np.ones(len(features))])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
