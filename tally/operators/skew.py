"""Skew-safe joins for keys that may hold a large share of the rows.

Graphs have hubs and files have very different sizes, so a plain hash join on
a vertex or a file name can send a third of all rows to one task.  The helpers
here split such hot keys into salts:

* ``hot_keys`` picks the hot keys from known per-key row counts.  With
  ``chunk = max(min_chunk, ceil(sqrt(total)))`` a key is hot when it has at
  least ``chunk`` rows, and gets ``ceil(count / chunk)`` salts.  Because the
  counts sum to ``total``, there are at most ``total / chunk <= sqrt(total)``
  hot keys, which bounds the collected and broadcast key list.
* ``salted_join`` spreads the big side's rows of a hot key over its salts by a
  deterministic hash of other columns, and replicates the small side's single
  row per key once per salt.  Every join task then sees at most about
  ``chunk`` big-side rows of any key, and recomputation after a lost executor
  reproduces the same salts.

Keys that are not hot take the ordinary shuffle join with one salt (0), so at
small scale the plan is a normal sort-merge or broadcast join chosen by
Catalyst and AQE.
"""

from __future__ import annotations

import math
from typing import Sequence, Union

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Below this many rows per key no key is ever split.
DEFAULT_MIN_CHUNK = 200_000

SALTS = "_salts"
SALT = "_salt"


def _keys(keys: Union[str, Sequence[str]]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def hot_keys(key_counts: DataFrame, keys, count_col: str, min_chunk: int = DEFAULT_MIN_CHUNK):
    """``(*keys, _salts)`` for the keys whose row count reaches the chunk size, or None.

    Runs one or two small jobs over ``key_counts`` (which should be materialised) and
    returns the hot keys as a local table: at most ``sqrt(total)`` rows, so
    collecting and broadcasting them is safe.  None means no key is hot and
    plain joins are used.
    """
    keys = _keys(keys)
    stats = key_counts.agg(
        F.coalesce(F.sum(count_col), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.max(count_col), F.lit(0)).cast("bigint").alias("top"),
    ).first()
    chunk = max(int(min_chunk), int(math.ceil(math.sqrt(stats["total"]))) if stats["total"] else 1)
    if stats["top"] < chunk:
        return None
    plan = key_counts.where(F.col(count_col) >= F.lit(chunk)).select(
        *keys, F.ceil(F.col(count_col) / F.lit(chunk)).cast("int").alias(SALTS)
    )
    rows = plan.collect()
    if not rows:
        return None
    return key_counts.sparkSession.createDataFrame(rows, plan.schema)


def rename_keys(plan, mapping: dict):
    """Rename the key columns of a hot-key table to match the join's column names."""
    if plan is None:
        return None
    return plan.select(*[F.col(c).alias(mapping.get(c, c)) for c in plan.columns])


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys,
    hot: DataFrame,
    how: str = "inner",
    spread: Sequence[str] = (),
) -> DataFrame:
    """Join ``big`` to ``small`` (unique per key) on ``keys``, splitting hot keys.

    ``hot`` is a salt plan with the same key names; it is broadcast, which is
    safe because ``hot_keys`` bounds its size; None joins plainly.  ``spread`` names the big-side
    columns hashed to pick a salt; they should vary within a hot key.
    """
    keys = _keys(keys)
    if hot is None:
        return big.join(small, keys, how)
    plan = F.broadcast(hot.select(*keys, SALTS))
    n_salts = F.coalesce(F.col(SALTS), F.lit(1))
    spread_cols = [F.col(c) for c in (spread or big.columns)]
    big_s = (
        big.join(plan, keys, "left")
        .withColumn(SALT, F.pmod(F.xxhash64(*spread_cols), n_salts).cast("int"))
        .drop(SALTS)
    )
    small_s = (
        small.join(plan, keys, "left")
        .withColumn(SALT, F.explode(F.sequence(F.lit(0), n_salts - 1)))
        .drop(SALTS)
    )
    return big_s.join(small_s, keys + [SALT], how).drop(SALT)
