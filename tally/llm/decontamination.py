"""Find benchmark items inside training documents.

The items form a BM25 inverted index.  Scores are given as the share of the
score that the item's own text would get, so one threshold suits short and long
items.  Items lie in blocks, and the index keeps each term's highest weight per
block: as in block-max WAND, a block is only scored if the highest weights of
the query's terms reach the threshold.  Every document is first put to the index
as a whole, which bounds the scores of all its passages from above, then passage
by passage.  What is retrieved must also repeat the item's wording: five-word
shingles of the question and the words of the answer.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.expressions import row_key, unused_name
from tally.llm.learning import WORDS, map_texts

K1, B = 1.2, 0.75
BLOCK_ITEMS = 64
SHINGLE = 5
#: Bytes of item texts in one index; a larger benchmark is searched index by index.
INDEX_BYTES = 32_000_000


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """The words of an item's last sentence, SHINGLE of them at least, are its answer; those before it are the question.

    A question of fewer than SHINGLE words is filled up from the answer.  Where
    nothing comes before the answer, the whole item is both.
    """
    words = WORDS.findall(text.lower())
    last = [s for s in text.lower().replace("\n", ". ").split(". ") if WORDS.search(s)][-1]
    cut = len(words) - max(SHINGLE, len(WORDS.findall(last)))
    if cut <= 0:
        return words, words
    cut = max(SHINGLE, cut)
    return words[:cut], words[cut:]


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)}


def _ranges(pointer: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Positions pointer[r] to pointer[r + 1] for each r in ``rows``, end to end."""
    many = pointer[rows + 1] - pointer[rows]
    return np.repeat(pointer[rows] - np.cumsum(many) + many, many) + np.arange(many.sum())


class ItemIndex:
    """BM25 index of items, as (item_id, text) pairs; items of under SHINGLE words are left out."""

    def __init__(self, items: list[tuple]):
        self.items = [(i, words, text) for i, text in items if len(words := WORDS.findall((text or "").lower())) >= SHINGLE]
        self.longest = max((len(words) for _, words, _ in self.items), default=0)
        holders: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for n, (_, words, _) in enumerate(self.items):
            for term, times in Counter(words).items():
                holders[term].append((n, times))
        self.vocabulary = {term: i for i, term in enumerate(holders)}
        length = np.array([len(words) for _, words, _ in self.items], float)
        self.pointer = np.cumsum([0, *map(len, holders.values())])
        pairs = np.array([p for found in holders.values() for p in found], np.int64).reshape(-1, 2)
        self.item, times = pairs[:, 0], pairs[:, 1]
        frequency = np.repeat(np.diff(self.pointer), np.diff(self.pointer))
        idf = np.log1p((len(self.items) - frequency + 0.5) / (frequency + 0.5))
        norm = K1 * (1 - B + B * length[self.item] / (length.mean() if len(length) else 1))
        weight = idf * times * (K1 + 1) / (times + norm)
        self.weight = weight / np.bincount(self.item, weight, len(self.items))[self.item] if len(weight) else weight
        term_of = np.repeat(np.arange(len(holders)), np.diff(self.pointer))
        cells, first = np.unique(term_of * (1 + len(self.items)) + self.item // BLOCK_ITEMS, return_index=True)
        self.block = self.item[first] // BLOCK_ITEMS
        self.block_max = np.maximum.reduceat(self.weight, first) if len(first) else np.zeros(0)
        self.block_pointer = np.searchsorted(first, self.pointer)

    @cached_property
    def parts(self) -> list[tuple[set, set]]:
        """Shingles of the question and words of the answer of each item."""
        both = (question_and_answer(text) for _, _, text in self.items)
        return [(shingles(question), set(answer)) for question, answer in both]

    def search(self, terms: set[str], least: float) -> list[tuple[int, float]]:
        """All items (position, score) that ``terms`` give at least ``least``."""
        rows = np.array([self.vocabulary[t] for t in terms], np.int64)
        if not len(rows):
            return []
        at = _ranges(self.block_pointer, rows)
        alive = np.bincount(self.block[at], self.block_max[at]) >= least
        if not alive.any():
            return []
        at = _ranges(self.pointer, rows)
        at = at[np.append(alive, np.zeros(1 + len(self.items) // BLOCK_ITEMS, bool))[self.item[at] // BLOCK_ITEMS]]
        scores = np.bincount(self.item[at], self.weight[at])
        return [(int(i), float(scores[i])) for i in np.flatnonzero(scores >= least)]

    def matches(self, text: str, least: float, overlap: float) -> list[dict]:
        """Items found in ``text``, each with the figures of its best passage."""
        words = WORDS.findall(text.lower())
        terms = self.vocabulary.keys()
        if not self.search(terms & set(words), least - 1e-9):
            return []
        best: dict[int, tuple] = {}
        for start in range(0, max(1, len(words) - self.longest), self.longest):
            passage = words[start : start + 2 * self.longest]
            there = set(passage)
            for n, score in self.search(terms & there, least - 1e-9):
                question, answer = self.parts[n]
                asked = len(question & shingles(passage)) / len(question)
                answered = len(answer & there) / len(answer)
                if min(asked, answered) >= overlap:
                    best[n] = max(best.get(n, (0.0,)), (min(1.0, score), asked, answered))
        return [{"item": n, "score": s, "question": q, "answer": a} for n, (s, q, a) in best.items()]


def benchmark_matches(docs: DataFrame, items: DataFrame, least: float = 0.6, overlap: float = 0.8) -> DataFrame:
    """One row per document and benchmark item found in it: (doc_id, item_id, score, question_overlap, answer_overlap).

    ``docs`` has doc_id and text, ``items`` item_id and text.  Null and empty
    texts match nothing, on either side, and neither do items of under five
    words, which ordinary text may hold by chance.  Items with equal texts are
    all reported, and repeated documents are reported as often as they occur.
    """
    spark = docs.sparkSession
    parts = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // INDEX_BYTES)
    part_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    types = {f: items.schema[f].dataType.simpleString() for f in ("item_id",)} | {"doc_id": docs.schema["doc_id"].dataType.simpleString()}
    found = spark.createDataFrame([], f"doc_id {types['doc_id']}, item_id {types['item_id']}, score double, question_overlap double, answer_overlap double")
    hit = pa.struct([("item", pa.int32()), ("score", pa.float64()), ("question", pa.float64()), ("answer", pa.float64())])
    for part in range(parts):
        index = ItemIndex([tuple(r) for r in items.where(part_of == part).select("item_id", "text").collect()])
        if not index.items:
            continue
        sent = spark.sparkContext.broadcast(index)
        make = lambda sent=sent: lambda text: (sent.value.matches(text, least, overlap),)
        schema = "hits array<struct<item: int, score: double, question: double, answer: double>>"
        hits = map_texts(docs, ["doc_id"], make, schema, [pa.list_(hit)])
        numbered = spark.createDataFrame([(n, i) for n, (i, _, _) in enumerate(index.items)], f"item int, item_id {types['item_id']}")
        rows = hits.select("doc_id", F.inline("hits")).join(F.broadcast(numbered), "item")
        found = found.union(rows.select("doc_id", "item_id", "score", "question", "answer"))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item.

    Every row is judged by its own text, also where rows share a doc_id or have none.
    """
    key = unused_name(docs.columns, "row_key")
    keyed = docs.withColumn(key, row_key(docs))
    bad = benchmark_matches(keyed.select(F.col(key).alias("doc_id"), "text"), items).select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(bad, key, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def unsearchable_items(items: DataFrame) -> DataFrame:
    """The rows of ``items`` (item_id, text) with too few words to be told from ordinary text; they are never searched for."""
    return items.where(F.coalesce(F.regexp_count("text", F.lit(r"(?U)\w+")), F.lit(0)) < SHINGLE)
