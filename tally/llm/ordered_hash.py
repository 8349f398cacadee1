"""SHA-256 over values in a given order, streamed, so that a group of any size needs little memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The hash of a group without rows.
EMPTY = hashlib.sha256().hexdigest()


def hash_in_order(rows: DataFrame, keys: list[str], order: list[str], value: str, separator: str) -> DataFrame:
    """(*keys, sha256): per group of ``keys``, the lowercase hex SHA-256 of its values in ``order``, joined by ``separator``.

    Null keys form a group of their own and null values count as empty.  Each
    group is read by one task, row by row, since a hash has to be computed in
    order; only the running hash is kept.
    """
    width = len(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            found = [c.to_pylist() for c in batch.columns]
            for key, text in zip(zip(*found[:width]), found[width]):
                if key == current:
                    running.update(between)
                else:
                    if running is not None:
                        done.append((*current, running.hexdigest()))
                    current, running = key, hashlib.sha256()
                running.update((text or "").encode("utf-8"))
            yield packed(done, batch.schema)
        if running is not None:
            yield packed([(*current, running.hexdigest())], batch.schema)

    def packed(done: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        kinds = [*schema.types[:width], pa.string()]
        columns = zip(*done) if done else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*keys, "sha256"])

    between = separator.encode("utf-8")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keys).schema)
    placed = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return placed.select(*keys, F.col(value).cast("string")).mapInArrow(run, f"{kept}, sha256 string")
