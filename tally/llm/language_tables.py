"""Character models of languages that are too large for one machine, kept and read as tables.

They give the same costs as the models of ``language_id``.  The chance of a
character after the ones before it is built up from the shortest ending of the
sequence to the whole one, so each step joins the different endings that occur
in the texts with the counts of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.checkpoint import materialize
from tally.operators.skew import DEFAULT_MIN_CHUNK, hot_keys, salted_join

#: Rows of word parts that are handed to Spark at once.
BATCH = 50_000


def _per_language(values: dict[str, float]) -> Column:
    """The value of the row's ``lang``."""
    return F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col("lang"))


def sequence_chances(wanted: DataFrame, held: DataFrame, languages: list[str], order: int) -> DataFrame:
    """(sequence, chances): for each different sequence in ``wanted``, that of its last character in each language.

    ``held`` has the counts (lang, sequence, n) of all sequences of ``order`` characters.
    """
    levels = [(wanted.select("sequence").distinct(), held)]
    for length in range(order - 1, 0, -1):
        ending = F.substring("sequence", 2, length).alias("sequence")
        wanted, held = levels[-1]
        # a shorter sequence counts once for every character that stands before it
        shorter = materialize(held.groupBy("lang", ending).agg(F.count("*").alias("n")), "sequence-counts")
        levels.append((materialize(wanted.select(ending).distinct(), "endings"), shorter))
    characters = {r["lang"]: r["count"] + 1 for r in levels[-1][1].groupBy("lang").count().collect()}
    chances = None
    for length, (wanted, held) in enumerate(reversed(levels), 1):
        rare = held.groupBy("lang").agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).collect()
        discount = _per_language({r["lang"]: min(0.9, max(0.1, r["once"] / max(1, r["once"] + 2 * r["twice"]))) for r in rare})
        context = F.substring("sequence", 1, length - 1).alias("context")
        contexts = held.groupBy("lang", context).agg(F.sum("n").alias("total"), F.count("*").alias("different"))
        spared = contexts.groupBy("context").agg(_by_language(discount * F.col("different") / F.col("total")).alias("spared"))
        own = held.select("lang", "sequence", "n", context).join(contexts, ["lang", "context"])
        own = own.groupBy("sequence").agg(_by_language(F.greatest(F.col("n") - discount, F.lit(0.0)) / F.col("total")).alias("own"))
        found = wanted.select("sequence", context, F.substring("sequence", 2, length - 1).alias("ending"))
        found = found.join(own, "sequence", "left").join(spared, "context", "left")
        if chances is None:
            found = found.withColumn("chances", F.array(*[F.lit(1 / characters[x]) for x in languages]))
        else:
            found = found.join(chances.withColumnRenamed("sequence", "ending"), "ending")
        each = [
            F.coalesce(F.try_element_at("own", F.lit(x)), F.lit(0.0)) + F.coalesce(F.try_element_at("spared", F.lit(x)), F.lit(1.0)) * F.col("chances")[i]
            for i, x in enumerate(languages)
        ]
        chances = materialize(found.select("sequence", F.array(*each).alias("chances")), "chances")
    return chances


def _by_language(value: Column) -> Column:
    """A map from each language of a group to its ``value``."""
    return F.map_from_entries(F.collect_list(F.struct("lang", value.alias("value"))))


def _words(words_of: Callable[[list[str | None]], list[Counter]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = words_of(batch.column(2).to_pylist())
            columns = [pa.array([list(c.keys()) for c in found], pa.list_(pa.string())), pa.array([list(c.values()) for c in found], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["row", "value", "words", "times"])

    return run


def _parts(order: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[str, str, int]] = []
        for word in (w for batch in batches for w in batch.column(0).to_pylist()):
            padded = " " * (order - 1) + word + " "
            rows += [(word, s, n) for s, n in Counter(padded[i : i + order] for i in range(len(word) + 1)).items()]
            if len(rows) >= BATCH:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["word", "sequence", "n"])
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["word", "sequence", "n"])

    return run


def table_costs(
    docs: DataFrame, column: str, held: DataFrame, languages: list[str], order: int,
    words_of: Callable[[list[str | None]], list[Counter]], min_chunk: int = DEFAULT_MIN_CHUNK,
) -> DataFrame:
    """``column`` of ``docs`` and ``costs``: nats per character of the whole text in each language, null without letters.

    ``words_of`` counts the words of some texts.
    """
    kind = docs.schema[column].dataType.simpleString()
    given = docs.select(F.monotonically_increasing_id().alias("row"), F.col(column).alias("value"), F.col("text").cast("string"))
    texts = materialize(given.mapInArrow(_words(words_of), f"row long, value {kind}, words array<string>, times array<long>"), "text-words")
    words = texts.select("row", F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("times").alias("times"))))
    words = words.toDF("row", "word", "times")
    known = materialize(words.groupBy("word").agg(F.count("*").alias("texts")), "words")
    parts = materialize(known.select("word").mapInArrow(_parts(order), "word string, sequence string, n long"), "word-parts")
    chances = sequence_chances(parts, held, languages, order)
    often = materialize(parts.groupBy("sequence").agg(F.count("*").alias("words")), "sequences")
    priced = salted_join(parts, chances, "sequence", hot_keys(often, "sequence", "words", min_chunk), spread=["word"])
    sums = [F.sum(-F.log(F.col("chances")[i]) * F.col("n")).alias(f"cost{i}") for i in range(len(languages))]
    costs = priced.groupBy("word").agg(F.sum("n").alias("chars"), *sums)
    read = salted_join(words, costs, "word", hot_keys(known, "word", "texts", min_chunk), spread=["row"])
    totals = [F.sum(F.col(f"cost{i}") * F.col("times")) / F.sum(F.col("chars") * F.col("times")) for i in range(len(languages))]
    whole = read.groupBy("row").agg(F.array(*totals).alias("costs"))
    return texts.select("row", "value").join(whole, "row", "left").select(F.col("value").alias(column), "costs")
