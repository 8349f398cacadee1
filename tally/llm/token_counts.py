"""Token counts of whole texts, without keeping the tokens.

The tokenizer must drop white space, so that a text can be cut at any space or
line end without changing its tokens.  Texts are cut there and taken in groups
of about equal size.  The pieces of a group that a worker hasn't met yet are
encoded together, and the lengths are added up.  A worker remembers them for its
next tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tally.llm.learning import text_groups

#: Characters of texts that are cut up at once.
GROUP_CHARS = 1_000_000
#: Characters of pieces whose counts a worker remembers before it starts afresh.
REMEMBERED_CHARS = 16_000_000


class PieceCounter:
    """Counts tokens of texts piece by piece, remembering the pieces it has met."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}
        self.chars = 0

    def _learn(self, pieces: list[str]) -> None:
        encoded = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        self.known.update(zip(pieces, map(len, encoded)))
        self.chars += sum(map(len, pieces))

    def count(self, texts: list[str | None]) -> list[int]:
        counts = [0] * len(texts)
        for group in text_groups(texts, GROUP_CHARS):
            if self.chars > REMEMBERED_CHARS:
                self.known, self.chars = {}, 0
            held = [(i, part.replace("\n", " ").split(" ")) for i, part in group]
            if new := set().union(*(pieces for _, pieces in held)).difference(self.known):
                self._learn(list(new))
            for i, pieces in held:
                counts[i] += sum(map(self.known.__getitem__, pieces))
        return counts


@lru_cache(maxsize=1)
def _counter(definition: str) -> PieceCounter:
    """One counter for all tasks of a worker."""
    return PieceCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs`` (doc_id, text).

    ``tokenizer_file`` is a definition for the ``tokenizers`` library, read on
    the driver and sent along with the job.  No begin, end or padding tokens are
    added; strings of special tokens inside a text count as the library encodes
    them by default.  A null text counts as an empty one and has no tokens.
    Repeated rows are each counted, and an empty table gives an empty result.
    Raises ValueError for a tokenizer that keeps white space.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    check = Tokenizer.from_str(definition)
    ids = lambda text: check.encode(text, add_special_tokens=False).ids
    if ids(" \n ") or ids("one two\nthree") != ids("one") + ids("two") + ids("three"):
        raise ValueError("the tokenizer keeps white space, so texts can't be cut at spaces")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition)
        for batch in batches:
            tokens = counter.count(batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", size.alias("n_bytes"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
