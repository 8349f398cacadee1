"""Hashed word features, a bounded labelled sample and the optimiser shared by the trained text models."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"\w+")
#: Different words that a task remembers the bucket of.
REMEMBERED = 500_000


def text_groups(texts: Iterable[str | None], chars: int) -> Iterator[list[tuple[int, str]]]:
    """The numbered ``texts`` in groups of about ``chars`` characters, long texts cut after a space or line end."""
    group, size = [], 0
    for i, text in enumerate(texts):
        start, text = 0, text or ""
        while start < len(text):
            end = start + chars - size
            while start < end < len(text) and text[end - 1] not in " \n":
                end += 1
            group.append((i, text[start:end]))
            size += len(group[-1][1])
            start = end
            if size >= chars:
                yield group
                group, size = [], 0
    yield group


class HashedWords(dict):
    """Maps each word to one of ``buckets`` numbers."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = bucket = crc32(word.encode("utf-8", "replace")) % self.buckets
        return bucket

    def ids(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * z))


class Adam:
    """Adam steps for one array of weights."""

    def __init__(self, weights: np.ndarray, rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean, self.square = np.zeros_like(weights), np.zeros_like(weights)

    def update(self, gradient: np.ndarray) -> None:
        self.step += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient**2 - self.square)
        scale = np.sqrt(self.square / (1 - 0.99**self.step)) + 1e-8
        self.weights -= self.rate * self.mean / (1 - 0.9**self.step) / scale


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, rows: int) -> DataFrame:
    """About ``rows`` documents (text, label) with a label, drawn by a hash of doc_id among those where ``learn`` holds.

    All are taken where there are fewer.  Of several labels for one id the
    highest counts, and null labels are ignored.
    """
    known = labels.where(F.col(label).isNotNull() & learn).groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    share = min(1.0, rows / max(1, known.count()))
    draw = F.xxhash64("doc_id", F.lit(7)).bitwiseAND((1 << 52) - 1) / float(1 << 52)
    return docs.select("doc_id", "text").join(F.broadcast(known.where(draw < share)), "doc_id").select("text", "label")


def map_texts(docs: DataFrame, columns: list[str], make: Callable[[], Callable[[str], tuple]], schema: str, types: list[pa.DataType]) -> DataFrame:
    """``columns`` of ``docs`` and, for each whole text, the values that the function made by ``make`` returns for it.

    ``schema`` and ``types`` describe those values.  A null text is passed as
    an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_text = make()
        for batch in batches:
            rows = [of_text(t.as_py() or "") for t in batch.column(len(columns))]
            made = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], [str(i) for i in range(len(columns) + len(made))])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*columns).schema)
    given = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)]
    return docs.select(*given, F.col("text").cast("string").alias("whole")).mapInArrow(run, ", ".join(x for x in (kept, schema) if x))
