"""Document quality by a factorisation machine.

A text's features are its hashed words, statistics of its structure and its
length.  The machine gives every feature a weight and a short vector; each pair
of features adds the product of its values and the dot product of its vectors.
The sum over all pairs equals half of (square of the sum - sum of the squares)
in every dimension, so scoring takes time in proportion to the features present.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.learning import WORDS, Adam, HashedWords, labelled_sample, map_texts, sigmoid

BUCKETS = 1 << 16
FACTORS = 4
#: Labelled documents that the fit uses at most, on average.
TRAINING_ROWS = 6_000
EPOCHS, BATCH = 12, 256
SYMBOLS = re.compile(r"[^\w\s.,]")
CAPITALS = re.compile(r"[A-Z]")
#: Features after the word buckets: numbers, each between 0 and about 1.
STATISTICS = ("symbols", "capitals", "different_words", "commonest_word", "word_length", "different_lines", "text_length", "empty")


def text_features(text: str, hashed: HashedWords) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text."""
    words = WORDS.findall(text.lower())
    counts = Counter(words)
    n, chars = max(1, len(words)), max(1, len(text))
    lines = [x for x in text.split("\n") if x.strip()]
    statistics = (
        min(1.0, len(SYMBOLS.findall(text)) / n),
        len(CAPITALS.findall(text)) / chars,
        len(counts) / n,
        max(counts.values(), default=0) / n,
        min(1.0, len("".join(counts)) / max(1, len(counts)) / 20),
        len(set(lines)) / max(1, len(lines)),
        min(1.0, np.log1p(len(text)) / 15),
        float(not words),
    )
    ids = np.append(hashed.ids(list(counts)), BUCKETS + np.arange(len(statistics)))
    values = np.append(np.full(len(counts), 1 / np.sqrt(max(1, len(counts)))), statistics)
    return ids, values


def machine_scores(ids, values, starts, weights, factors, bias):
    """Raw scores of texts laid end to end, with the factor sums that the gradient needs."""
    x = values[:, None] * factors[ids]
    sums = np.add.reduceat(x, starts)
    pairs = 0.5 * (sums**2 - np.add.reduceat(x**2, starts)).sum(axis=1)
    return bias + np.add.reduceat(values * weights[ids], starts) + pairs, sums


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights, factors and bias fitted to feature lists and labels 0 or 1."""
    rng = np.random.default_rng(0)
    size = BUCKETS + len(STATISTICS)
    weights, factors, bias = np.zeros(size), rng.normal(0, 0.05, (size, FACTORS)), np.zeros(1)
    if len(labels):
        bias[0] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    steps = [Adam(weights, 0.02), Adam(factors, 0.01), Adam(bias, 0.02)]
    for _ in range(EPOCHS):
        order = rng.permutation(len(labels))
        for rows in (order[i : i + BATCH] for i in range(0, len(order), BATCH)):
            ids, values = (np.concatenate([texts[r][k] for r in rows]) for k in (0, 1))
            many = np.array([len(texts[r][0]) for r in rows])
            z, sums = machine_scores(ids, values, np.cumsum(many) - many, weights, factors, bias[0])
            slope = (sigmoid(z) - labels[rows]) / len(rows)
            each = np.repeat(slope, many) * values
            of_factors = each[:, None] * (np.repeat(sums, many, axis=0) - values[:, None] * factors[ids])
            steps[0].update(np.bincount(ids, each, size) + 1e-5 * weights)
            steps[1].update(np.stack([np.bincount(ids, g, size) for g in of_factors.T], axis=1) + 1e-5 * factors)
            steps[2].update(slope.sum(keepdims=True))
    return weights, factors, float(bias[0])


def train(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit to a bounded ``sample`` (text, label 0 or 1); its texts reach the driver as features."""

    def make():
        hashed = HashedWords(BUCKETS)
        return lambda text: text_features(text, hashed)

    types = [pa.list_(pa.int64()), pa.list_(pa.float64())]
    rows = map_texts(sample, ["label"], make, "ids array<bigint>, vals array<double>", types).toArrow()
    arrays = lambda name: [x.values.to_numpy() for x in rows.column(name)]
    return fit(list(zip(arrays("ids"), arrays("vals"))), rows.column("label").to_numpy())


def score_quality(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text): the probability of label 1; a null text counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        hashed, start = HashedWords(BUCKETS), np.zeros(1, np.int64)

        def of_text(text: str) -> tuple:
            z, _ = machine_scores(*text_features(text, hashed), start, *sent.value)
            return (float(sigmoid(z)[0]),)

        return of_text

    return map_texts(docs, ["doc_id"], make, "score double", [pa.float64()])


def quality(docs: DataFrame, labels: DataFrame, learn: Column | None = None, rows: int = TRAINING_ROWS) -> DataFrame:
    """Train on the ``labels`` (doc_id, quality) where ``learn`` holds, and score all of ``docs``."""
    learn = F.lit(True) if learn is None else learn
    return score_quality(docs, train(labelled_sample(docs, labels, "quality", learn, rows)))
