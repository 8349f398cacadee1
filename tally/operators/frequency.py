"""Exact item statistics: ranges, frequencies, totals, top-K and the second moment.

Items are BIGINT values in a column ``item``; NULL items are not items.  All
counts are grouped aggregates, which Spark runs as a partial aggregate in every
task followed by a final one after the shuffle, so a value holding a large
share of the stream costs one row per task, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.graph import top_with_ties


def check_range(lo: int, hi: int) -> None:
    if lo > hi:
        raise ValueError(f"the range needs left <= right, got [{lo}, {hi}]")


def present(items: DataFrame, item: str = "item") -> DataFrame:
    """Rows with a non-NULL item."""
    return items.where(F.col(item).isNotNull())


def in_range(items: DataFrame, lo: int, hi: int, item: str = "item") -> DataFrame:
    """Rows with ``lo <= item <= hi``, both ends included."""
    check_range(lo, hi)
    return items.where(F.col(item).between(F.lit(lo), F.lit(hi)))


def frequencies(items: DataFrame, item: str = "item") -> DataFrame:
    """``(item, freq)``: occurrences of every non-NULL item."""
    return (
        present(items, item)
        .groupBy(F.col(item).alias("item"))
        .agg(F.count(F.lit(1)).alias("freq"))
    )


def item_totals(items: DataFrame, lo: int, hi: int, item: str = "item") -> DataFrame:
    """``(n_total, n_in_range, n_distinct)``: exact, zeros for empty input."""
    check_range(lo, hi)
    x = F.col(item)
    inside = x.between(F.lit(lo), F.lit(hi))
    return present(items, item).agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(inside).alias("n_in_range"),
        F.count_distinct(F.when(inside, x)).alias("n_distinct"),
    )


def frequency_spectrum(freqs: DataFrame) -> DataFrame:
    """``(freq, n_items)``: how many items occur exactly ``freq`` times."""
    return freqs.groupBy("freq").agg(F.count(F.lit(1)).alias("n_items"))


def stream_length(freqs: DataFrame):
    """Scalar column: the total of ``freq`` (0 for no rows)."""
    return freqs.agg(F.coalesce(F.sum("freq"), F.lit(0)).cast("bigint")).scalar()


def heavy_hitters(freqs: DataFrame, phi: float = 0.01) -> DataFrame:
    """``(item, freq, share)`` for items holding at least ``phi`` of the total."""
    n = stream_length(freqs)
    return freqs.where(F.col("freq") >= F.lit(phi) * n).select(
        "item", "freq", (F.col("freq").cast("double") / n.cast("double")).alias("share")
    )


def top_k_items(freqs: DataFrame, k: int) -> DataFrame:
    """``(item, freq, rank)``: items at or above the ``k``-th largest frequency, ties kept."""
    return top_with_ties(freqs, "freq", k).select("item", "freq", "rank")


def top_k_listing(freqs: DataFrame, k: int) -> DataFrame:
    """``(rank, item, freq)``: exactly the first ``k`` by frequency, ties by ascending item."""
    if k < 1:
        raise ValueError(f"K must be at least 1, got {k}")
    first = freqs.orderBy(F.col("freq").desc(), F.col("item").asc()).limit(k)
    # at most k rows reach this window
    w = Window.orderBy(F.col("freq").desc(), F.col("item").asc())
    return first.select(F.row_number().over(w).cast("int").alias("rank"), "item", "freq")


def sum_of_squares(freqs: DataFrame, value: str = "freq"):
    """Exact ``sum(value^2)`` as DECIMAL(38,0): no BIGINT square can overflow."""
    v = F.col(value).cast("decimal(38,0)")
    return F.sum(v * v)


def second_moment(freqs: DataFrame) -> DataFrame:
    """``(n_in_range, f2)``: ``sum(freq^2) / N^2``, NULL for an empty input."""
    agg = freqs.agg(
        F.coalesce(F.sum("freq"), F.lit(0)).cast("bigint").alias("n_in_range"),
        sum_of_squares(freqs).alias("sq"),
    )
    n = F.col("n_in_range").cast("double")
    return agg.select(
        "n_in_range",
        F.when(F.col("n_in_range") > 0, F.col("sq").cast("double") / (n * n)).alias("f2"),
    )


def approx_distinct(items: DataFrame, lo: int, hi: int, rsd: float = 0.01, item: str = "item") -> DataFrame:
    """``(estimate)``: HyperLogLog++ estimate of the distinct in-range items.

    Each task builds a fixed-size register array and only those arrays are
    merged, so the cost does not grow with the number of distinct items.
    """
    return in_range(present(items, item), lo, hi, item).agg(
        F.approx_count_distinct(item, rsd).cast("double").alias("estimate")
    )
