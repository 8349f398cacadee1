"""Language identification by character language models.

Each language gets an interpolated Kneser-Ney model of the characters in its
words.  Spark counts the words of all labelled texts and from them the character
sequences.  They become sorted arrays of hashes with their log-probabilities,
which are searched by bisection; where a language has too many for that, the
same models stay in tables that are joined with the texts.  A text is in the language
whose model needs the fewest nats per character.  Texts that were kept out of
the counts then calibrate two things: how sure a lead is, and from which cost on
a text looks like none of the languages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.checkpoint import materialize
from tally.llm.language_tables import table_costs
from tally.llm.learning import text_groups

LETTERS = re.compile(r"[^\W\d_]+")
#: Characters that a model sees at once, the predicted one included.
ORDER = 5
#: Models of up to so many different character sequences per language are sent to the workers; larger ones stay in tables.
MOST_SEQUENCES = 200_000
#: Labelled texts that are kept out of the counts to calibrate, on average.
CALIBRATION_ROWS = 4_000
#: Share of calibration texts that may be rejected.
REJECTED = 0.005
#: Characters of texts that are cut into words at once, and characters of words that a worker remembers.
PIECE, REMEMBERED = 1_000_000, 8_000_000


def _hashes(sequences: np.ndarray) -> np.ndarray:
    """One hash per row of character codes."""
    value = np.zeros(len(sequences), np.uint64)
    for column in sequences.T:
        value = (value ^ (column + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    return value


class Table:
    """A value for each of some hashes, sorted."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``keys`` are known, and the values of those."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), self.values
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return known, self.values[at[known]]


class KneserNey:
    """Log-probability of a character after the ORDER - 1 before it."""

    def __init__(self, sequences: np.ndarray, counts: np.ndarray):
        """``sequences`` has a row of ORDER character codes for each of ``counts``."""
        levels = [(sequences, counts.astype(float))]
        for _ in range(ORDER - 1):
            # a shorter sequence counts once for every character that stands before it
            longer = levels[-1][0][:, 1:]
            _, first, times = np.unique(_hashes(longer), return_index=True, return_counts=True)
            levels.append((longer[first], times.astype(float)))
        characters = len(levels[-1][0]) + 1
        self.unseen = -np.log(characters)
        self.found: list[Table] = []
        self.backoff: list[Table] = []
        for held, value in reversed(levels):
            once, twice = np.sum(value == 1), np.sum(value == 2)
            discount = np.clip(once / max(1, once + 2 * twice), 0.1, 0.9)
            contexts, of_row, different = np.unique(_hashes(held[:, :-1]), return_inverse=True, return_counts=True)
            total = np.bincount(of_row, value, len(contexts))
            spared = discount * different / total
            shorter = np.exp(self.log_probability(endings(held[:, 1:]))) if self.found else 1 / characters
            chance = np.maximum(value - discount, 0) / total[of_row] + spared[of_row] * shorter
            self.found.append(Table(_hashes(held), np.log(chance)))
            self.backoff.append(Table(contexts, np.log(spared)))

    def log_probability(self, parts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """That of the last character of some sequences, from the longest context that is known.

        ``parts`` holds, from one character up, the hashes of their last characters with and without the very last.
        """
        result, left = np.zeros(len(parts[0][0])), np.arange(len(parts[0][0]))
        for found, backoff, (whole, context) in zip(reversed(self.found), reversed(self.backoff), reversed(parts)):
            known, values = found.find(whole[left])
            result[left[known]] += values
            left = left[~known]
            known, values = backoff.find(context[left])
            result[left[known]] += values
        result[left] += self.unseen
        return result


def endings(sequences: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1 on, the hashes of the last characters in each row, with and without the very last."""
    lengths = range(1, sequences.shape[1] + 1)
    return [(_hashes(sequences[:, -k:]), _hashes(sequences[:, -k:-1])) for k in lengths]


def sequences_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The character sequences of ``words``, each word between spaces, and the number of them per word."""
    before = " " * (ORDER - 1)
    codes = np.frombuffer("".join(f"{before}{w} " for w in words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    many = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(many + ORDER - 1) - many - ORDER + 1
    rows = np.repeat(starts - np.cumsum(many) + many, many) + np.arange(many.sum())
    return codes[rows[:, None] + np.arange(ORDER)], many


class LanguageModels:
    """The models of all languages, and what the words met so far cost in each."""

    def __init__(self, models: dict[str, KneserNey]):
        self.languages, self.models = sorted(models), models
        self._forget()

    def __getstate__(self) -> dict:
        return {"languages": self.languages, "models": self.models}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.costs, self.chars = np.zeros((1 << 16, len(self.languages) + 1)), 0

    def _learn(self, words: list[str]) -> None:
        sequences, many = sequences_of(words)
        ends, parts = np.cumsum(many) - many, endings(sequences)
        costs = [-np.add.reduceat(self.models[x].log_probability(parts), ends) for x in self.languages]
        first, last = len(self.known), len(self.known) + len(words)
        while last > len(self.costs):
            self.costs = np.concatenate([self.costs, np.zeros_like(self.costs)])
        self.costs[first:last] = np.column_stack([*costs, many])
        self.known.update(zip(words, range(first, last)))
        self.chars += int(many.sum())

    def of_texts(self, texts: list[str | None]) -> list[list[float] | None]:
        """Nats per character of each text in each language; None for a text without letters."""
        totals = np.zeros((len(texts), len(self.languages) + 1))
        for group in text_groups(texts, PIECE):
            if self.chars > REMEMBERED:
                self._forget()
            held = [(i, LETTERS.findall(piece.lower())) for i, piece in group]
            if new := set().union(*(words for _, words in held)).difference(self.known):
                self._learn(list(new))
            for i, words in held:
                totals[i] += self.costs[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))].sum(axis=0)
        return [(t[:-1] / t[-1]).tolist() if t[-1] else None for t in totals]


def character_sequences(texts: DataFrame) -> DataFrame:
    """(lang, sequence, n): how often each language has each character sequence in all of ``texts`` (text, lang)."""
    words = F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")
    counted = texts.select("lang", words).where("word != ''").groupBy("lang", "word").agg(F.count("*").alias("n"))
    padded = F.concat(F.lit(" " * (ORDER - 1)), "word", F.lit(" "))
    cut = F.transform(F.sequence(F.lit(1), F.length("word") + 1), lambda i: F.substring(padded, i, F.lit(ORDER)))
    return counted.select("lang", "n", F.explode(cut).alias("sequence")).groupBy("lang", "sequence").agg(F.sum("n").alias("n"))


def train_languages(sequences: DataFrame) -> LanguageModels:
    """Character models from all of ``sequences`` (lang, sequence, n)."""
    rows = sequences.toArrow()
    names, counts = np.array(rows.column("lang").to_pylist(), object), rows.column("n").to_numpy()
    text = "".join(rows.column("sequence").to_pylist()).encode("utf-32-le")
    codes = np.frombuffer(text, np.uint32).astype(np.uint64).reshape(-1, ORDER)
    return LanguageModels({x: KneserNey(codes[names == x], counts[names == x]) for x in set(names.tolist())})


def count_words(texts: list[str | None]) -> list[Counter]:
    """How often each text has each of its words."""
    found = [Counter() for _ in texts]
    for group in text_groups(texts, PIECE):
        for i, piece in group:
            found[i].update(LETTERS.findall(piece.lower()))
    return found


def language_costs(docs: DataFrame, column: str, models: LanguageModels) -> DataFrame:
    """``column`` of ``docs`` and ``costs``: nats per character of the whole text in each language, null without letters."""
    sent = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a worker keeps the broadcast value for its next tasks, and with it the words that the models remember
        for batch in batches:
            costs = pa.array(sent.value.of_texts(batch.column(1).to_pylist()), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), costs], [column, "costs"])

    kind = docs.schema[column].dataType.simpleString()
    return docs.select(column, F.col("text").cast("string")).mapInArrow(run, f"{column} {kind}, costs array<double>")


def identify_languages(docs: DataFrame, learn: Column | None = None) -> DataFrame:
    """(doc_id, lang_pred, score, familiar) for every row of ``docs`` (doc_id, text, lang).

    Models are learned from the rows with a ``lang`` where ``learn`` holds.
    ``lang_pred`` is the likeliest of those languages, the first by name on a
    tie, or ``und`` for a text without letters or null, or if nothing could be
    learned.  ``score`` is its probability, 0 for ``und``.  ``familiar`` is
    false for ``und`` and for texts that cost more per character than nearly all
    calibration texts in their own language.  Repeated rows count as often as
    they occur, in learning and in the result.
    """
    learn = F.lit(True) if learn is None else learn
    known = docs.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang", F.xxhash64("doc_id", "text").alias("draw"))
    share = min(0.1, CALIBRATION_ROWS / max(1, known.count()))
    held_back = F.pmod("draw", F.lit(1 << 20)) < int(share * (1 << 20))
    sequences = materialize(character_sequences(known.where(~held_back)), "character-sequences")
    sizes = {r["lang"]: r["count"] for r in sequences.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("familiar"))
    if max(sizes.values()) <= MOST_SEQUENCES:
        models = train_languages(sequences)
        costs_of = lambda texts, column: language_costs(texts, column, models)
    else:
        costs_of = lambda texts, column: table_costs(texts, column, sequences, languages, ORDER, count_words)
    spread, most = calibrate(costs_of(known.where(held_back), "lang"), languages)
    least = F.array_min("costs")
    of_least = F.element_at(F.array(*map(F.lit, languages)), F.array_position("costs", least).cast("int"))
    likeliest = F.when(F.col("costs").isNotNull(), of_least)
    score = 1 / F.aggregate("costs", F.lit(0.0), lambda total, c: total + F.exp((least - c) / spread))
    return costs_of(docs, "doc_id").select(
        "doc_id", F.coalesce(likeliest, F.lit("und")).alias("lang_pred"), F.coalesce(score, F.lit(0.0)).alias("score"),
        F.coalesce(least <= most, F.lit(False)).alias("familiar"),
    )


def calibrate(costs: DataFrame, languages: list[str]) -> tuple[float, float]:
    """The spread of costs that makes scores true probabilities, and the cost that few texts exceed in their own language."""
    rows = [(r["lang"], r["costs"]) for r in costs.where("costs is not null").collect() if r["lang"] in languages]
    if not rows:
        return 0.1, float("inf")
    table, own = np.array([c for _, c in rows]), np.array([languages.index(x) for x, _ in rows])
    right = table[np.arange(len(own)), own]

    def surprise(spread: float) -> float:
        return np.log(np.exp(np.clip((right[:, None] - table) / spread, -700, 700)).sum(axis=1)).mean()

    return min(np.geomspace(0.01, 2, 40).tolist(), key=surprise), float(np.quantile(right, 1 - REJECTED))
