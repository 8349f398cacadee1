"""Physical plans stay JVM-side, avoid cartesian products and prune their scans."""

import pytest

from table_helpers import tables_dir
from tally.plans import graphs, items

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def plan_text(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize(
    "module,name",
    [
        (graphs, "triangle_count"),
        (graphs, "triangles_median_estimate"),
        (graphs, "triangles_partition_estimate"),
        (graphs, "triangles_per_edge"),
        (graphs, "top_degree_vertices"),
        (items, "item_frequencies"),
        (items, "count_sketch_build"),
        (items, "count_sketch_estimate"),
        (items, "top_k_items"),
        (items, "top_k_error"),
        (items, "second_moment_estimate"),
    ],
)
def test_no_python_or_cartesian_nodes(spark, module, name):
    text = plan_text(getattr(module, name)(spark, tables_dir("sf0.001")))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plan holds {node}"


def test_item_scans_are_pruned_and_filtered(spark):
    text = plan_text(items.count_sketch_build(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<item:bigint>" in text
    assert "GreaterThanOrEqual(item,1)" in text and "LessThanOrEqual(item,10000)" in text


def test_sketch_lookup_broadcasts_only_the_sketch(spark):
    text = plan_text(items.count_sketch_estimate(spark, tables_dir("sf0.001")))
    assert "BroadcastExchange" in text
