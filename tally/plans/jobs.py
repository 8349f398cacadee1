"""End-to-end jobs: load, compute, and write result tables.

Each job writes what it loads and what it reports under a fresh run folder in
the session's checkpoint folder, then returns its report read back from the
written table.  Writing the loaded edges and reading them back also cuts the
lineage: a lost executor recomputes from the written copy, not from the text.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.hashing import Coloring
from tally.operators import estimates as est
from tally.operators import graph as g
from tally.operators import sketch as sk
from tally.operators import triangles as tri
from tally.operators.frequency import frequencies, in_range, present
from tally.checkpoint import fresh_folder, materialize
from tally.sources.edge_text import EDGE_SCHEMA, edge_file_report, scan_edge_lines
from tally.sources.params import load_colorings, load_sketch_spec
from tally.sources.tables import read_table

METHODS = ("color_median", "partition", "exact")
REPORT_SCHEMA = "method STRING, n_edges BIGINT, colors INT, runs INT, triangles DOUBLE"


def triangle_report(
    edges: DataFrame,
    colorings: Sequence[Coloring],
    methods: Sequence[str] = METHODS,
    parts: int = None,
    seed: int = 42,
) -> DataFrame:
    """``(method, n_edges, colors, runs, triangles)``: one row per chosen method.

    ``n_edges`` counts the raw input rows.  Methods: ``color_median`` (median of
    the colour estimates of all colourings), ``partition`` (seeded edge parts,
    one run) and ``exact``.  The simple graph is materialised once and shared.
    """
    if not colorings:
        raise ValueError("the number of runs R must be at least 1")
    colors = colorings[0].colors
    parts = colors if parts is None else parts
    unknown = set(methods) - set(METHODS)
    if unknown:
        raise ValueError(f"unknown methods {sorted(unknown)}")
    n_edges = g.edge_count(edges).scalar()
    simple = materialize(g.simple_graph(edges))
    rows = []
    for m in methods:
        if m == "color_median":
            val, runs = est.median_estimate(simple, colorings).select("estimate").scalar(), len(colorings)
        elif m == "partition":
            val, runs = est.partition_estimate(simple, parts, seed).select("estimate").scalar(), 1
        else:
            val, runs = tri.triangle_count(simple).select("triangles").scalar(), 1
        rows.append((m, runs, val))
    spark = edges.sparkSession
    out = None
    for m, runs, val in rows:
        one = spark.range(1).select(
            F.lit(m).alias("method"),
            n_edges.cast("bigint").alias("n_edges"),
            F.lit(colors).cast("int").alias("colors"),
            F.lit(runs).cast("int").alias("runs"),
            val.cast("double").alias("triangles"),
        )
        out = one if out is None else out.unionByName(one)
    return out


def load_edge_files(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Validate and load an edge lines table; write ``edges`` and ``rejected`` under ``out_dir``."""
    edges, rejected = scan_edge_lines(lines)
    rejected.write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    edges.write.mode("errorifexists").parquet(f"{out_dir}/edges")
    return spark.read.schema(EDGE_SCHEMA).parquet(f"{out_dir}/edges")


def run_triangle_job(
    spark: SparkSession,
    lines: DataFrame,
    params: DataFrame,
    out_dir: str,
    colors: int,
    runs: int,
    methods: Sequence[str],
    seed: int = 42,
) -> DataFrame:
    """Load edge files, count edges, and write the triangle report under ``out_dir``."""
    if colors < 1:
        raise ValueError(f"the number of colours C must be at least 1, got {colors}")
    if runs < 1:
        raise ValueError(f"the number of runs R must be at least 1, got {runs}")
    colorings = load_colorings(params, colors, runs)
    loaded = load_edge_files(spark, lines, out_dir)
    report = triangle_report(loaded.select("src", "dst"), colorings, methods, colors, seed)
    report.write.mode("errorifexists").parquet(f"{out_dir}/report")
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{out_dir}/report")


def _edge_lines(spark, tables_dir):
    return read_table(spark, tables_dir, "edge_lines", ["file_name", "line_no", "line"])


def _params(spark, tables_dir):
    return read_table(spark, tables_dir, "hash_params")


def approx_triangles_job(spark, tables_dir):
    """Load the edge files, then the colour-median (C = 4, R = 5) and partition estimates."""
    out = fresh_folder(spark, "approx-triangles")
    return run_triangle_job(
        spark, _edge_lines(spark, tables_dir), _params(spark, tables_dir), out, 4, 5, ("color_median", "partition")
    )


def exact_triangles_job(spark, tables_dir):
    """Load the edge files, then the colour-median estimate and the exact count."""
    out = fresh_folder(spark, "exact-triangles")
    return run_triangle_job(
        spark, _edge_lines(spark, tables_dir), _params(spark, tables_dir), out, 4, 5, ("color_median", "exact")
    )


def edge_list_scan(spark, tables_dir):
    """Typed edges of every edge file without a malformed line, written as a table."""
    out = fresh_folder(spark, "edge-scan")
    return load_edge_files(spark, _edge_lines(spark, tables_dir), out)


def edge_file_validation(spark, tables_dir):
    """Per edge file: lines, malformed lines, the first malformed line and whether it loads."""
    return edge_file_report(_edge_lines(spark, tables_dir))


def write_triangle_report(spark, tables_dir):
    """The triangle report of the stored edge table, written as a table."""
    from tally.plans.graphs import COLORS, PART_SEED, RUNS, raw_edges

    colorings = load_colorings(_params(spark, tables_dir), COLORS, RUNS)
    report = triangle_report(raw_edges(spark, tables_dir), colorings, METHODS, COLORS, PART_SEED)
    out = fresh_folder(spark, "triangle-report")
    report.write.parquet(f"{out}/report")
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{out}/report")


def write_frequency_report(spark, tables_dir):
    """The frequency report of the stored item table, written as a table."""
    from tally.plans.items import DEPTH, HI, LO, TOP_K, WIDTH

    spec = load_sketch_spec(_params(spark, tables_dir), DEPTH, WIDTH)
    items = present(read_table(spark, tables_dir, "stream_items", ["item"]))
    freqs = materialize(frequencies(in_range(items, LO, HI)))
    n_items = items.agg(F.count(F.lit(1))).scalar()
    report = sk.sketch_report(freqs, n_items, spec, LO, HI, TOP_K)
    out = fresh_folder(spark, "frequency-report")
    report.write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")
