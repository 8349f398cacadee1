"""Hand-checkable frequency and sketch cases, and the sketch's linearity."""

import math

import pytest
from pyspark.sql import functions as F

from tally.functions.hashing import SketchSpec
from tally.operators import frequency as fq
from tally.operators import sketch as sk

SPEC = SketchSpec(((1237, 4513, 6007, 77), (5003, 911, 349, 5120), (7919, 2024, 2903, 6400)), 100)


def items_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "item BIGINT")


def freqs_df(spark, pairs):
    return spark.createDataFrame(pairs, "item BIGINT, freq BIGINT")


def test_single_item(spark):
    items = items_df(spark, [7] * 5)
    freqs = fq.frequencies(items)
    cs = sk.count_sketch(items, SPEC)
    assert sk.estimate_frequencies(freqs, cs, SPEC).first().est_freq == 5.0
    assert fq.second_moment(freqs).first().f2 == 1.0
    n = fq.stream_length(freqs)
    assert sk.second_moment_estimate(cs, n).first().f2_estimate == 1.0
    assert sk.top_k_error(freqs, cs, SPEC, 1).first().avg_rel_error == 0.0


def test_ties(spark):
    freqs = freqs_df(spark, [(1, 5), (2, 3), (3, 3), (4, 1)])
    top = fq.top_k_items(freqs, 2).collect()
    assert sorted((r.item, r.rank) for r in top) == [(1, 1), (2, 2), (3, 2)]
    listing = fq.top_k_listing(freqs, 2).collect()
    assert [(r.rank, r.item) for r in listing] == [(1, 1), (2, 2)]
    assert math.isclose(fq.second_moment(freqs).first().f2, 44 / 144)
    assert fq.top_k_items(freqs, 10).count() == 4


def test_empty_range(spark):
    items = items_df(spark, [20000, 30000, None])
    inside = fq.in_range(fq.present(items), 1, 10000)
    freqs = fq.frequencies(inside)
    t = fq.item_totals(items, 1, 10000).first()
    assert (t.n_total, t.n_in_range, t.n_distinct) == (2, 0, 0)
    m = fq.second_moment(freqs).first()
    assert (m.n_in_range, m.f2) == (0, None)
    cs = sk.count_sketch(freqs, SPEC, weight="freq")
    assert cs.count() == SPEC.depth * SPEC.width
    assert sk.second_moment_estimate(cs, fq.stream_length(freqs)).first().f2_estimate is None
    e = sk.top_k_error(freqs, cs, SPEC, 10).first()
    assert (e.n_top, e.avg_rel_error) == (0, None)
    with pytest.raises(ValueError):
        fq.in_range(items, 5, 4)


def test_aliasing(spark):
    items = items_df(spark, [1] * 10 + [8192])
    cs = sk.count_sketch(items, SPEC)
    est = {r.item: r.est_freq for r in sk.estimate_frequencies(fq.frequencies(items), cs, SPEC).collect()}
    assert est == {1: 11.0, 8192: 11.0}


def test_even_median(spark):
    spec = SketchSpec(((1, 0, 1, 0),) * 4, 1)
    cells = spark.createDataFrame([(0, 0, 1), (1, 0, 2), (2, 0, 4), (3, 0, 9)], "row_id INT, bucket INT, counter BIGINT")
    # item 0 hashes to bucket 0 with sign -1 under (ga, gb) = (1, 0); item 1 has sign +1
    est = sk.estimate_frequencies(items_df(spark, [1]), cells, spec).first().est_freq
    assert est == 3.0


def test_large_counts(spark):
    freqs = freqs_df(spark, [(3, 4_000_000_000)])
    assert fq.second_moment(freqs).first().f2 == 1.0
    cs = sk.count_sketch(freqs, SPEC, weight="freq")
    assert sk.second_moment_estimate(cs, fq.stream_length(freqs)).first().f2_estimate == 1.0


def test_union_is_merge(spark):
    a = items_df(spark, [1, 2, 2, 3, 99, 5000, None])
    b = items_df(spark, [2, 3, 3, 7, 7, 7, 12345])
    whole = sk.count_sketch(a.unionByName(b), SPEC)
    merged = sk.merge_sketches([sk.count_sketch(a, SPEC), sk.count_sketch(b, SPEC)], [SPEC, SPEC])
    assert sorted(tuple(r) for r in whole.collect()) == sorted(tuple(r) for r in merged.collect())
    with pytest.raises(ValueError):
        sk.merge_sketches([whole, whole], [SPEC, SPEC.with_width(50)])


def test_estimates_match_brute_force(spark):
    values = [1 + (i * 7919) % 97 for i in range(2000)] + [5] * 300
    items = items_df(spark, values)
    freqs = fq.frequencies(items)
    cs = {(r.row_id, r.bucket): r.counter for r in sk.count_sketch(items, SPEC).collect()}
    p = SPEC.prime
    got = {r.item: r.est_freq for r in sk.estimate_frequencies(freqs, sk.count_sketch(items, SPEC), SPEC).collect()}
    for x in set(values):
        per = []
        for j, (a, b, ga, gb) in enumerate(SPEC.rows):
            bucket = ((a * x + b) % p) % SPEC.width
            sign = 2 * (((ga * x + gb) % p) % 2) - 1
            per.append(sign * cs[(j, bucket)])
        per.sort()
        assert got[x] == float(per[len(per) // 2])


def test_rejects_bad_parameters():
    with pytest.raises(ValueError):
        SketchSpec(((0, 1, 1, 1),), 10)
    with pytest.raises(ValueError):
        SketchSpec(((1, 1, 1, 1),), 0)
    with pytest.raises(ValueError):
        SketchSpec((), 10)


def test_heavy_hitters_bounds(spark):
    from tally.operators.approx import frequent_items

    values = [1] * 500 + [2] * 120 + [3] * 60 + [4] * 30 + list(range(100, 9389))
    items = items_df(spark, values).repartition(7)
    n = len(values)
    got = {r.item for r in frequent_items(items, phi=0.01).collect()}
    counts = {v: values.count(v) for v in (1, 2, 3, 4)}
    for v, c in counts.items():
        if c >= 0.01 * n:
            assert v in got
        if c < 0.005 * n:
            assert v not in got
    exact = {r.item for r in fq.heavy_hitters(fq.frequencies(items), 0.01).collect()}
    assert exact <= got
    # a single task and many tasks must both respect the bounds
    for parts in (1, 23):
        again = {r.item for r in frequent_items(items.repartition(parts), phi=0.01).collect()}
        assert exact <= again and 4 not in again


def test_seeded_parameters_are_reproducible():
    from tally.functions.hashing import Coloring

    assert SketchSpec.from_seed(5, 3, 40) == SketchSpec.from_seed(5, 3, 40)
    assert SketchSpec.from_seed(5, 3, 40) != SketchSpec.from_seed(6, 3, 40)
    runs = Coloring.from_seed(9, colors=4, runs=5)
    assert runs == Coloring.from_seed(9, colors=4, runs=5) and len(runs) == 5
    assert all(1 <= c.a <= 8190 and 0 <= c.b <= 8190 and c.colors == 4 for c in runs)
    with pytest.raises(ValueError):
        Coloring.from_seed(1, colors=0)
