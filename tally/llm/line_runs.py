"""Delete later copies of runs of lines that repeat across or within documents.

Lines with words become numbers, and a document a sequence of them.  Distributed
prefix doubling sorts the suffixes of all documents: the rank of the first
2 ** (k + 1) lines of a suffix comes from sorting the pairs of ranks of its two
halves.  Suffixes with equal pairs are neighbours in that order; such an
interval of the suffix array shares a prefix of at least that many lines.  A
suffix alone with its prefix can share no longer one and leaves the sort, so
each step handles only lines that still repeat.

Every repeated run of at least MIN_WORDS words is covered by its shortest
pieces with that many words, taken forwards from each line and backwards from
each line.  A piece of any length is the overlap of two ranked prefixes and is
sorted with them.  The first copy in each interval stays, and later copies that
touch or overlap join into maximal runs.  No piece has more than MIN_WORDS
lines, so there are at most log2(MIN_WORDS) + 1 steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.checkpoint import materialize
from tally.llm.expressions import unused_name
from tally.operators.skew import hot_keys, salted_join

MIN_WORDS = 50
#: Intervals of so many suffixes or more are split among tasks.
LARGE_INTERVAL = 10_000

SPAN = "at int, n int, a bigint, b bigint, shortest int, longest int, piece boolean, goes_on boolean"


def piece_lengths(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest and most lines of the pieces that start at each line, from the words per line; zeros where none does.

    A piece has ``least`` words, and fewer without its first or without its last line.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    start = np.arange(len(words))
    shortest = np.searchsorted(total, total[:-1] + least) - start
    longest = np.maximum(shortest, np.searchsorted(total, total[1:] + least) - 1 - start)
    enough = start + shortest <= len(words)
    return shortest * enough, longest * enough


def longer_spans(place: np.ndarray, rank: np.ndarray, shortest: np.ndarray, longest: np.ndarray, half: int) -> tuple[np.ndarray, ...]:
    """Spans of ``half + 1`` to ``2 * half`` lines made of two spans of ``half`` lines, which have a ``rank``.

    ``place`` ascends by one per line and jumps between documents.  Returned are
    the index of each span's first line, its length, the index of its second half,
    whether it is a piece, and whether longer pieces need its rank.
    """
    reach = np.zeros(len(place) + 1, np.int64)
    over = np.flatnonzero(longest > 2 * half)
    np.add.at(reach, over, 1)
    np.add.at(reach, np.searchsorted(place, place[over] + longest[over] - 2 * half, side="right"), -1)
    needed = np.cumsum(reach[:-1]) > 0
    low, high = np.maximum(shortest, half + 1), np.minimum(longest, 2 * half)
    many = np.maximum(high - low + 1, 0) * (shortest > 0)
    first = np.repeat(np.arange(len(place)), many)
    length = np.arange(len(first)) - np.repeat(np.cumsum(many) - many, many) + low[first]
    extra = np.flatnonzero(needed & ~((many > 0) & (high == 2 * half)))
    piece = np.arange(len(first) + len(extra)) < len(first)
    first, length = np.concatenate([first, extra]), np.concatenate([length, np.full(len(extra), 2 * half)])
    wanted = place[first] + length - half
    second = np.minimum(np.searchsorted(place, wanted), max(len(place) - 1, 0))
    there = place[second] == wanted
    return tuple(x[there] for x in (first, length, second, piece, needed[first] & (length == 2 * half)))


def _lines(docs: DataFrame, least: int) -> DataFrame:
    """(doc_id, row, places, lines): where the lines with words stand in each text, and their numbers with the lengths of pieces."""
    kind = pa.struct([("at", pa.int32()), ("line", pa.int64()), ("shortest", pa.int32()), ("longest", pa.int32())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, lines = [], []
            for text in batch.column(2):
                split = [line.split() for line in (text.as_py() or b"").split(b"\n")]
                places.append([i for i, words in enumerate(split) if words])
                shortest, longest = piece_lengths(np.array([len(w) for w in split if w], np.int64), least)
                numbers = np.array([xxhash.xxh64_intdigest(b" ".join(w)) for w in split if w], np.uint64).view(np.int64)
                found = zip(range(len(numbers)), numbers.tolist(), shortest.tolist(), longest.tolist())
                # a text of too few words has no piece
                lines.append([dict(zip(("at", "line", "shortest", "longest"), x)) for x in found] if longest.any() else [])
            columns = [batch.column(0), batch.column(1), pa.array(places, pa.list_(pa.int32())), pa.array(lines, pa.list_(kind))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "places", "lines"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, row bigint, places array<int>, lines array<struct<at: int, line: bigint, shortest: int, longest: int>>"
    return docs.select("doc_id", "row", F.col("text").cast("binary")).mapInArrow(read, schema)


def _intervals(spans: DataFrame) -> DataFrame:
    """The ``spans`` that occur more than once, with the rank of their lines and whether an earlier copy exists."""
    place, key = F.struct("doc_id", "row", "at"), ["n", "a", "b"]
    shared = spans.groupBy(*key).agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    # ids ascend over the sorted partitions, so they are ranks
    ranked = materialize(shared.repartitionByRange(*key).sortWithinPartitions(*key).withColumn("rank", F.monotonically_increasing_id()), "intervals")
    joined = salted_join(spans, ranked, key, hot_keys(ranked, key, "copies", LARGE_INTERVAL), spread=["row", "at"])
    later = F.col("piece") & (place > F.col("first"))
    found = joined.select("doc_id", "row", "at", "n", "rank", "shortest", "longest", later.alias("later"), "goes_on")
    return materialize(found.where("later or goes_on"), "repeated-spans")


def _double(ranked: DataFrame, half: int) -> DataFrame:
    """Spans of up to ``2 * half`` lines from the ``ranked`` ones of ``half`` lines."""
    suffixes = ranked.where("goes_on").groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.struct("at", "rank", "shortest", "longest"))).alias("suffixes")
    )

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            doc = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            at, rank, shortest, longest = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in lists.flatten().flatten())
            first, length, second, piece, goes_on = longer_spans((doc << 32) + at, rank, shortest, longest, half)
            ids = pa.array(doc[first])
            small = lambda x: pa.array(x.astype(np.int32))
            columns = [batch.column(1).take(ids), batch.column(0).take(ids), small(at[first]), small(length), pa.array(rank[first]), pa.array(rank[second])]
            columns += [small(shortest[first]), small(longest[first]), pa.array(piece), pa.array(goes_on)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", *(c.split()[0] for c in SPAN.split(", "))])

    id_type = ranked.schema["doc_id"].dataType.simpleString()
    return materialize(suffixes.mapInArrow(pair, f"doc_id {id_type}, row bigint, {SPAN}"), "line-spans")


def repeated_runs(docs: DataFrame, least: int = MIN_WORDS) -> DataFrame:
    """Runs to delete from each row of ``docs`` (doc_id, text, row): (doc_id, row, n_lines, runs).

    ``row`` must tell rows apart.  ``runs`` lists first and last line (from 0,
    blank lines counted) of every maximal run whose lines already stand in a
    document with a smaller doc_id, or earlier in the same one.  Lines are equal
    if their words are.  Null and blank texts have no lines; repeated rows count
    as copies of each other, and a null doc_id comes first.
    """
    named = materialize(_lines(docs, least), "document-lines")
    single = F.col("shortest") == 1
    spans = named.select("doc_id", "row", F.inline("lines")).select(
        "doc_id", "row", "at", F.lit(1).alias("n"), F.col("line").alias("a"), F.lit(0).cast("bigint").alias("b"),
        "shortest", "longest", single.alias("piece"), F.lit(True).alias("goes_on"),
    )
    half, ranked = 1, _intervals(spans)
    later = ranked.where("later")
    while (ranked.where("goes_on").agg(F.max("longest")).first()[0] or 0) > half:
        ranked = _intervals(_double(ranked, half))
        later = later.unionByName(ranked.where("later"))
        half *= 2
    pieces = later.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("at", "n"))).alias("pieces"))
    place = lambda i: F.get("places", i)
    placed = F.transform("pieces", lambda p: F.struct(place(p["at"]).alias("start"), place(p["at"] + p["n"] - 1).alias("end")))
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for found in batch.column(3).to_pylist():
                out: list[dict] = []
                for piece in found or []:
                    if out and piece["start"] <= out[-1]["end"] + 1:
                        out[-1]["end"] = max(out[-1]["end"], piece["end"])
                    else:
                        out.append(piece)
                merged.append(out)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(merged, kind)], ["doc_id", "row", "n_lines", "runs"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = named.drop("lines").join(pieces, "row", "left")
    return texts.select("doc_id", "row", F.size("places").cast("bigint").alias("n_lines"), placed.alias("pieces")).mapInArrow(
        merge, f"doc_id {id_type}, row bigint, n_lines bigint, runs array<struct<start: int, end: int>>"
    )


def delete_repeated_runs(docs: DataFrame, least: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the repeated runs cut out of their texts, blank lines within a run included.

    A text may become empty, and a null text stays null.
    """
    row, runs = unused_name(docs.columns, "row"), unused_name(docs.columns, "runs")
    numbered = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    found = repeated_runs(numbered.select("doc_id", "text", F.col(row).alias("row")), least)
    joined = numbered.join(found.select(F.col("row").alias(row), F.col("runs").alias(runs)), row)
    within = lambda i: F.exists(runs, lambda r: (r["start"] <= i) & (i <= r["end"]))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~within(i)), "\n")
    return joined.withColumn("text", F.when(F.size(runs) == 0, F.col("text")).otherwise(kept)).select(*docs.columns)
