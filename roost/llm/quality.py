"""Text quality by logistic regression over hashed word n-grams, trained by follow-the-regularised-leader."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roost.llm.samples import column, labelled_texts
from roost.llm.tables import add_columns
from roost.llm.words import LETTERS_AND_DIGITS, NOT_SPACE, WordHasher, chunks, window_hashes

FEATURE_BITS = 18
# Texts per label to train on.
TRAINING_TEXTS = 3000
_SCALE = 20.0
_REPEATED = np.uint64(0x5A17C9E3 << 32)

# Words and runs of punctuation are tokens of their own, so marks count wherever they stand.
_TOKENS = NOT_SPACE.astype(np.int8) + (NOT_SPACE & ~LETTERS_AND_DIGITS)


def token_features(texts: pa.Array, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all tokens and pairs of neighbours, and where each text's features start.

    A token right behind itself gives one and the same pair for all tokens, so that
    repetition is learnt as such.  The pair that begins with a text's last token reaches
    into the next text; it is replaced by the token itself.
    """
    words, first = hasher(texts)
    if not len(words):
        return np.zeros(0, np.int64), 2 * first
    pairs = np.append(window_hashes(words, 2), words[-1:])
    pairs[:-1][words[:-1] == words[1:]] = _REPEATED
    last = first[1:][np.diff(first) > 0] - 1
    pairs[last] = words[last]
    features = np.stack([words, pairs], axis=1).ravel() >> np.uint64(64 - FEATURE_BITS)
    return features.astype(np.int64), 2 * first


def train_weights(
    texts: pa.Array, labels: np.ndarray, *, passes: int = 3, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.5
) -> np.ndarray:
    """FTRL-proximal updates, one text at a time, with a learning rate per weight; the last weight is the bias."""
    hasher = WordHasher(_TOKENS, fold_case=False)
    rows = []
    for _, part in chunks(texts):
        features, first = token_features(part, hasher)
        for low, high in zip(first[:-1], first[1:], strict=True):
            found, counts = np.unique(features[low:high], return_counts=True)
            values = np.append(counts * (_SCALE / max(1, high - low)), 1.0)
            rows.append((np.append(found, 1 << FEATURE_BITS), values))
    z, n = np.zeros((1 << FEATURE_BITS) + 1), np.zeros((1 << FEATURE_BITS) + 1)

    def weights(at):
        shrunk = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, shrunk / ((beta + np.sqrt(n[at])) / alpha + l2))

    generator = np.random.default_rng(0)
    for _ in range(passes):
        for i in generator.permutation(len(rows)):
            at, values = rows[i]
            now = weights(at)
            error = 1 / (1 + np.exp(-np.clip(now @ values, -30, 30))) - labels[i]
            gradient = error * values
            change = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - change * now
            n[at] += gradient**2
    return weights(slice(None))


def _score(shared):
    def start():
        weights = shared.value
        bias, weights = weights[-1], (weights[:-1] * _SCALE).astype(np.float32)
        hasher = WordHasher(_TOKENS, fold_case=False)

        def compute(texts: pa.Array) -> list[pa.Array]:
            margins = np.full(len(texts), bias)
            for row, part in chunks(texts):
                features, first = token_features(part, hasher)
                sizes = np.diff(first)
                full = np.flatnonzero(sizes)
                if len(full):
                    margins[row + full] += np.add.reduceat(weights[features], first[:-1][full]) / sizes[full]
            return [pa.array(1 / (1 + np.exp(-np.clip(margins, -30, 30))), pa.float64())]

        return compute

    return start


def score_quality(
    docs: DataFrame, key: str, text: str, labels: DataFrame, *, training_texts: int = TRAINING_TEXTS
) -> DataFrame:
    """Score every whole text from 0 (poor) to 1 (good); returns ``key`` and ``score``.

    Learns from about ``training_texts`` texts per label of ``labels`` (the key and
    ``label``, 0 or 1).  A text's features are the shares of its hashed tokens and token
    pairs, so length does not matter.  A text without any, or NULL, gets the score of the
    bias alone; without labels every score is 0.5.
    """
    sample = labelled_texts(docs, labels, key, text, training_texts)
    wanted = column(sample, "label").to_numpy(zero_copy_only=False).astype(float)
    shared = docs.sparkSession.sparkContext.broadcast(train_weights(column(sample, "text"), wanted))
    return add_columns(docs.select(key, F.col(text)), text, "score double", _score(shared), keep=[key])
