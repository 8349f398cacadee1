"""Toxicity by multiple-instance learning.

Only whole documents are labelled, yet a few sentences make them toxic.  Every
sentence gets a probability from its words, and a document is toxic unless all
its sentences are clean: 1 - product of (1 - p), the noisy-or.  Weights of telling
words and word stems are fitted to document labels through that formula, and the
fitted model then shows which sentences offend.  A sentence without a telling
word has probability 0, so that length alone makes no text toxic; what remains
is one probability for every document to be toxic for no visible reason.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.checkpoint import materialize
from tally.llm.learning import REMEMBERED, WORDS, Adam, labelled_sample, map_texts, sigmoid

BUCKETS = 1 << 20
#: A word counts as itself and as its first letters, so that endings don't hide a stem.
STEMS = (5, 6, 7)
SENTENCE = re.compile(r"[^.!?\n]+")
#: Labelled documents that the fit uses at most, on average.
TRAINING_ROWS = 8_000
#: A feature is used if at least so many documents hold it, and toxic ones so many standard deviations more often than chance.
LEAST_DOCUMENTS, LEAST_DEVIATION = 10, 5.0
#: Features used at most, the most telling first.
MOST_FEATURES = 20_000
STEPS = 200
#: Log-odds from which the words of a sentence have to lift it.
NEUTRAL = -6.0
#: Sentences below this probability don't count in a score, or their traces would add up in a long text.
FAINT = 0.02


def word_features(word: str) -> list[int]:
    forms = [word, *(f"{word[:k]}-" for k in STEMS if len(word) > k)]
    return [crc32(x.encode("utf-8", "replace")) % BUCKETS for x in forms]


class WordTable(dict):
    """Remembers what ``make`` returns for each word."""

    def __init__(self, make: Callable[[str], object]):
        super().__init__()
        self.make = make

    def __missing__(self, word: str):
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = made = self.make(word)
        return made


def evidence_of(z: np.ndarray) -> np.ndarray:
    """-log(1 - p) for sentences with word weights ``z``: nothing at 0 or below."""
    return np.maximum(0.0, np.logaddexp(0, z + NEUTRAL) - np.logaddexp(0, NEUTRAL))


def fit(ids: np.ndarray, sentence_of: np.ndarray, doc_of: np.ndarray, labels: np.ndarray, size: int) -> np.ndarray:
    """``size`` feature weights and, last, the log-odds of a document without any telling word.

    ``ids`` and ``sentence_of`` have one entry per feature found in a sentence,
    ``doc_of`` one per sentence, ``labels`` one per document.
    """
    weights = np.zeros(size + 1)
    weights[-1] = NEUTRAL
    steps = Adam(weights, 0.1)
    n_docs, n_sentences = len(labels), len(doc_of)
    for _ in range(STEPS if n_sentences else 0):
        z = np.bincount(sentence_of, weights[ids], n_sentences)
        evidence = np.bincount(doc_of, evidence_of(z), n_docs) + np.logaddexp(0, weights[-1])
        pull = np.where(labels > 0, -1 / np.expm1(np.clip(evidence, 1e-6, 50)), 1.0) / n_docs
        slope = np.where(z >= 0, sigmoid(z + NEUTRAL), 0.0) * pull[doc_of]
        steps.update(np.append(np.bincount(ids, slope[sentence_of], size), sigmoid(weights[-1]) * pull.sum()))
    return weights


def telling_features(sample: DataFrame) -> np.ndarray:
    """Feature numbers that toxic documents of ``sample`` (text, label) hold significantly more often than others."""

    def make():
        features = WordTable(word_features)
        return lambda text: ([f for f in {x for w in set(WORDS.findall(text.lower())) for x in features[w]}],)

    held = map_texts(sample, ["label"], make, "features array<int>", [pa.list_(pa.int32())])
    base = sample.agg(F.avg("label")).first()[0] or 0.0
    deviation = (F.col("toxic") - base * F.col("n")) / F.sqrt(F.col("n") * max(base * (1 - base), 1e-9))
    counted = held.select("label", F.explode("features").alias("feature")).groupBy("feature")
    told = counted.agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).withColumn("deviation", deviation)
    found = told.where((F.col("n") >= LEAST_DOCUMENTS) & (F.col("deviation") >= LEAST_DEVIATION))
    rows = found.orderBy(F.desc("deviation"), "feature").limit(MOST_FEATURES).collect()
    return np.array(sorted(r["feature"] for r in rows), np.int64)


def train(sample: DataFrame) -> dict[int, float]:
    """Weight by feature number, and that of the document itself under -1, fitted to a bounded ``sample`` (text, label 0 or 1)."""
    sample = materialize(sample, "toxicity-sample")
    telling = telling_features(sample)
    sent = sample.sparkSession.sparkContext.broadcast({int(f): i for i, f in enumerate(telling)})

    def make():
        features = WordTable(lambda word: [sent.value[f] for f in word_features(word) if f in sent.value])

        def of_text(text: str) -> tuple:
            found = [[f for w in words for f in features[w]] for _, words in sentences_of(text)]
            return [f for x in found for f in x], [len(x) for x in found]

        return of_text

    rows = map_texts(sample, ["label"], make, "ids array<int>, many array<int>", [pa.list_(pa.int32())] * 2).toArrow()
    flat = lambda name: rows.column(name).combine_chunks().flatten().to_numpy().astype(np.int64)
    many = flat("many")
    doc_of = np.repeat(np.arange(rows.num_rows), [len(x) for x in rows.column("many")])
    weights = fit(flat("ids"), np.repeat(np.arange(len(many)), many), doc_of, rows.column("label").to_numpy(), len(telling))
    return dict(zip(telling.tolist(), weights.tolist())) | {-1: float(weights[-1])}


def sentences_of(text: str) -> list[tuple[tuple[int, int], list[str]]]:
    """Span and lower-case words of each sentence that has words."""
    return [(m.span(), words) for m in SENTENCE.finditer(text) if (words := WORDS.findall(m[0].lower()))]


def score_toxicity(docs: DataFrame, weights: dict[int, float], offending: float = 0.3) -> DataFrame:
    """(doc_id, score, sentences) for every row of ``docs`` (doc_id, text).

    ``score`` is the probability that the whole text is toxic.  ``sentences``
    lists start, end (in code points) and score of each sentence that reaches
    ``offending`` by itself.  A null text and a text without words score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def make():
        weights, alone = sent.value, np.logaddexp(0, sent.value[-1])
        of_word = WordTable(lambda word: sum(weights.get(f, 0.0) for f in word_features(word)))

        def of_text(text: str) -> tuple:
            sentences = sentences_of(text)
            if not sentences:
                return 0.0, []
            evidence = evidence_of(np.array([sum(map(of_word.__getitem__, words)) for _, words in sentences]))
            p = -np.expm1(-evidence)
            evidence[p < FAINT] = 0.0
            bad = [{"start": a, "end": b, "score": float(x)} for ((a, b), _), x in zip(sentences, p) if x >= offending]
            return float(-np.expm1(-evidence.sum() - alone)), bad

        return of_text

    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
    schema = "score double, sentences array<struct<start: int, end: int, score: double>>"
    return map_texts(docs, ["doc_id"], make, schema, [pa.float64(), pa.list_(span)])


def toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None, rows: int = TRAINING_ROWS) -> DataFrame:
    """Train on the ``labels`` (doc_id, toxic) where ``learn`` holds, and score all of ``docs``.

    Repeated rows are scored alike.  Without any label all scores are close to
    0, and an empty table gives an empty result.
    """
    learn = F.lit(True) if learn is None else learn
    return score_toxicity(docs, train(labelled_sample(docs, labels, "toxic", learn, rows)))
