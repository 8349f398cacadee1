"""Graph queries over the stored edge table ``friend_edges`` and ``hash_params``.

Every query cleans the raw edges into the simple graph first (NULL endpoints and
self-loops dropped, orientation and repeats forgotten).  Fixed parameters:
C = 4 colours or parts, R = 5 colouring runs, part seed 42, K = 20 hubs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.operators import coloring as col
from tally.operators import communities
from tally.operators import estimates as est
from tally.operators import graph as g
from tally.operators import suggestions
from tally.operators import triangles as tri
from tally.operators import wedges
from tally.checkpoint import materialize
from tally.sources.params import load_colorings
from tally.sources.tables import read_table

COLORS = 4
RUNS = 5
PART_SEED = 42
TOP_VERTICES = 20
SWEEP_COLORS = (1, 2, 4, 8)
SAMPLE_FRACTION = 0.5
TARGET_PERCENTS = (10, 5, 2)
COMMUNITY_TRUSS = 4
SUGGESTED_LINKS = 10


def raw_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "friend_edges", ["src", "dst"])


def simple_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.simple_graph(raw_edges(spark, tables_dir))


def coloring(spark: SparkSession, tables_dir: str, colors: int = COLORS, run: int = 0):
    params = read_table(spark, tables_dir, "hash_params")
    return load_colorings(params, colors, run + 1)[run]


def colorings(spark: SparkSession, tables_dir: str, colors: int = COLORS, runs: int = RUNS):
    return load_colorings(read_table(spark, tables_dir, "hash_params"), colors, runs)


def simple_graph(spark, tables_dir):
    """Each undirected edge once, smaller id first."""
    return simple_edges(spark, tables_dir)


def edge_count(spark, tables_dir):
    """Raw rows of the edge table, before any cleaning."""
    return g.edge_count(raw_edges(spark, tables_dir))


def edge_quality_report(spark, tables_dir):
    """NULL endpoints, self-loops, simple edges and extra copies of the raw table."""
    return g.edge_quality_report(raw_edges(spark, tables_dir))


def vertex_degrees(spark, tables_dir):
    """Distinct neighbours of every vertex."""
    return g.vertex_degrees(simple_edges(spark, tables_dir))


def graph_summary(spark, tables_dir):
    """Vertices, edges, maximum and mean degree."""
    return g.graph_summary(simple_edges(spark, tables_dir))


def degree_distribution(spark, tables_dir):
    """How many vertices have each degree."""
    return g.degree_distribution(simple_edges(spark, tables_dir))


def top_degree_vertices(spark, tables_dir):
    """The hubs: vertices at or above the 20th largest degree, ties kept."""
    return g.top_degree_vertices(simple_edges(spark, tables_dir), TOP_VERTICES)


def wedge_count(spark, tables_dir):
    """Paths of two edges: the denominator of transitivity."""
    return g.wedge_count(simple_edges(spark, tables_dir))


def vertex_colors(spark, tables_dir):
    """The colour of every vertex under colouring 0 with C = 4."""
    return col.vertex_colors(simple_edges(spark, tables_dir), coloring(spark, tables_dir))


def monochromatic_edges(spark, tables_dir):
    """Edges whose endpoints share a colour, tagged with it."""
    return col.monochromatic_edges(simple_edges(spark, tables_dir), coloring(spark, tables_dir))


def edge_partitions(spark, tables_dir):
    """Every edge in one of C = 4 seeded pseudo-random parts."""
    return col.edge_partitions(simple_edges(spark, tables_dir), COLORS, PART_SEED)


def color_triple_edges(spark, tables_dir):
    """Each edge replicated under its C sorted colour triples."""
    return col.color_triple_edges(simple_edges(spark, tables_dir), coloring(spark, tables_dir))


def color_class_balance(spark, tables_dir):
    """Vertices and same-colour edges per colour."""
    return col.color_class_balance(simple_edges(spark, tables_dir), coloring(spark, tables_dir))


def partition_balance(spark, tables_dir):
    """Edges per seeded part."""
    return col.partition_balance(simple_edges(spark, tables_dir), COLORS, PART_SEED)


def triangle_count(spark, tables_dir):
    """Exact number of triangles."""
    return tri.triangle_count(simple_edges(spark, tables_dir))


def triangle_listing(spark, tables_dir):
    """Every triangle once, vertices ascending."""
    return tri.triangle_listing(simple_edges(spark, tables_dir))


def triangles_per_vertex(spark, tables_dir):
    """Triangles through every vertex."""
    return tri.triangles_per_vertex(simple_edges(spark, tables_dir))


def triangles_per_edge(spark, tables_dir):
    """Triangles on every edge (its support)."""
    return tri.triangles_per_edge(simple_edges(spark, tables_dir))


def local_clustering(spark, tables_dir):
    """Share of each vertex's neighbour pairs that are joined."""
    return tri.local_clustering(simple_edges(spark, tables_dir))


def global_transitivity(spark, tables_dir):
    """Three times the triangles over the wedges."""
    return tri.global_transitivity(simple_edges(spark, tables_dir))


def edge_trussness(spark, tables_dir):
    """Truss number of every edge."""
    return tri.edge_trussness(simple_edges(spark, tables_dir), checkpoint=materialize)


def truss_decomposition_summary(spark, tables_dir):
    """Edges per truss number, and the size of every truss up to the densest."""
    return tri.truss_summary(edge_trussness(spark, tables_dir))


def triangles_by_color(spark, tables_dir):
    """Same-colour triangles per colour (round 1 of the colour estimator)."""
    return est.triangles_by_color(simple_edges(spark, tables_dir), coloring(spark, tables_dir))


def triangles_by_group(spark, tables_dir):
    """Same-colour triangles per colour for each of the R = 5 colourings (the per-run t(i))."""
    return est.triangles_by_color_runs(simple_edges(spark, tables_dir), colorings(spark, tables_dir))


def triangles_color_estimate(spark, tables_dir):
    """C^2 times the same-colour triangles of colouring 0."""
    return est.color_estimate(simple_edges(spark, tables_dir), coloring(spark, tables_dir))


def triangles_color_estimate_runs(spark, tables_dir):
    """The colour estimate of each of R = 5 colourings."""
    return est.color_estimate_runs(simple_edges(spark, tables_dir), colorings(spark, tables_dir))


def triangles_median_estimate(spark, tables_dir):
    """Median of the R = 5 colour estimates."""
    return est.median_estimate(simple_edges(spark, tables_dir), colorings(spark, tables_dir))


def triangles_by_partition(spark, tables_dir):
    """Triangles inside each seeded edge part."""
    return est.triangles_by_partition(simple_edges(spark, tables_dir), COLORS, PART_SEED)


def triangles_partition_estimate(spark, tables_dir):
    """C^2 times the triangles inside seeded edge parts."""
    return est.partition_estimate(simple_edges(spark, tables_dir), COLORS, PART_SEED)


def triangles_partition_estimate_layout(spark, tables_dir):
    """The partition estimate over Spark's own physical partitions of the edges."""
    return est.layout_partition_estimate(simple_edges(spark, tables_dir), COLORS, freeze=materialize)


def triangles_by_color_triple(spark, tables_dir):
    """Triangles per sorted colour triple of their vertices."""
    return est.triangles_by_color_triple(simple_edges(spark, tables_dir), coloring(spark, tables_dir))


def triangles_exact_by_colors(spark, tables_dir):
    """The exact count as the sum over colour triples."""
    return est.exact_by_colors(simple_edges(spark, tables_dir), coloring(spark, tables_dir))


def approx_triangle_count(spark, tables_dir):
    """The triangle count to within 10%, from a sample of wedges that aims at 5%."""
    ((_, estimate, _, _),) = wedges.triangles_within(simple_edges(spark, tables_dir), [0.05])
    return spark.createDataFrame([(estimate,)], "estimate double")


def triangle_estimate_to_target(spark, tables_dir):
    """The triangle count to within 10%, 5% and 2%, each with an interval around it."""
    found = wedges.triangles_within(simple_edges(spark, tables_dir), [p / 100 for p in TARGET_PERCENTS])
    rows = [(p, *estimate) for p, (_, *estimate) in zip(TARGET_PERCENTS, found)]
    return spark.createDataFrame(rows, "target_percent int, estimate double, lower double, upper double")


def triangle_communities(spark, tables_dir):
    """Members of the groups of edges that triangles link within the 4-truss."""
    return communities.triangle_communities(simple_edges(spark, tables_dir), COMMUNITY_TRUSS)


def link_suggestions(spark, tables_dir):
    """For every vertex, the ten new links that would close the most triangles."""
    return suggestions.link_suggestions(simple_edges(spark, tables_dir), SUGGESTED_LINKS)


def triangle_sample_estimate(spark, tables_dir):
    """The triangle count estimated from a seeded half of the edges."""
    from tally.operators.approx import triangle_sample_estimate as sampled

    return sampled(simple_edges(spark, tables_dir), SAMPLE_FRACTION, PART_SEED)


def triangle_accuracy_sweep(spark, tables_dir):
    """Both estimators against the exact count for C = 1, 2, 4, 8."""
    from tally.operators.accuracy import triangle_accuracy

    params = read_table(spark, tables_dir, "hash_params")
    return triangle_accuracy(simple_edges(spark, tables_dir), params, SWEEP_COLORS, PART_SEED)


def triangle_report(spark, tables_dir):
    """Edge count and the colour-median, partition and exact results side by side."""
    from tally.plans.jobs import write_triangle_report

    return write_triangle_report(spark, tables_dir)
