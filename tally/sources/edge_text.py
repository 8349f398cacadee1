"""Edge-list text: strict parsing, per-file validation and whole-file rejection.

An edge line is ``u,v``: exactly one comma, and each field, after trimming
ASCII white space, an optional sign and ASCII digits that fit a signed 64-bit
integer.  A file with any malformed line is rejected whole, as a loader that
fails on the first bad line would, but here the other files still load and the
rejected ones are reported with their first bad line.

Input is a lines table ``(file_name, line_no, line)``; ``read_edge_text`` builds
one from text files.  Files can be very unequal in size, so the per-file
verdict is attached to lines with a salted join (``tally.operators.skew``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tally.functions.parsing import strict_long
from tally.checkpoint import materialize
from tally.operators.skew import DEFAULT_MIN_CHUNK, hot_keys, salted_join

# The declared schema of a loaded edge table.
EDGE_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("src", LongType(), False),
        StructField("dst", LongType(), False),
    ]
)


def parse_edge_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``src, dst`` (NULL when malformed) and ``valid`` to every line."""
    fields = F.split(F.coalesce(F.col(line), F.lit("")), ",", -1)
    two = F.size(fields) == 2
    src = F.when(two, strict_long(fields[0]))
    dst = F.when(two, strict_long(fields[1]))
    return (
        lines.withColumn("src", src)
        .withColumn("dst", dst)
        .withColumn("valid", F.col("line").isNotNull() & F.col("src").isNotNull() & F.col("dst").isNotNull())
    )


def edge_file_report(lines: DataFrame) -> DataFrame:
    """``(file_name, n_lines, n_bad, first_bad_line, loadable)``, one row per file."""
    parsed = parse_edge_lines(lines)
    bad = ~F.col("valid")
    return (
        parsed.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(bad).alias("n_bad"),
            F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"),
        )
        .withColumn("loadable", F.col("n_bad") == 0)
    )


def scan_edge_lines(lines: DataFrame, min_chunk: int = DEFAULT_MIN_CHUNK):
    """``(edges, rejected)`` from a lines table.

    ``edges`` has the declared schema ``(file_name, line_no, src, dst)`` and holds
    every line of every file without a malformed line, repeats, reversals and
    self-loops as written.  ``rejected`` lists ``(file_name, n_lines, n_bad,
    first_bad_line)`` for the files left out.
    """
    report = materialize(edge_file_report(lines))
    hot = hot_keys(report, ["file_name"], "n_lines", min_chunk)
    parsed = parse_edge_lines(lines)
    verdict = report.select("file_name", "loadable")
    joined = salted_join(parsed, verdict, ["file_name"], hot, spread=["line_no"])
    edges = joined.where(F.col("loadable")).select(
        "file_name", "line_no", F.col("src").cast("bigint"), F.col("dst").cast("bigint")
    )
    rejected = report.where(~F.col("loadable")).select("file_name", "n_lines", "n_bad", "first_bad_line")
    return edges, rejected


def read_edge_text(spark: SparkSession, path: str, name: Column | None = None) -> DataFrame:
    """A lines table ``(file_name, line_no, line)`` from edge-list text files.

    ``name`` tells the files apart, such as a column of a partitioned folder; by
    default it is the file's path.  A line ends at LF, CR or CR LF.

    Files are read by ordinary line splits, so a large file is spread over
    many tasks.  Exact line numbers come from the split's start offset
    (``_metadata.file_block_start``) and the row's position inside its split:
    a line's number is the count of lines in earlier splits of the same file
    plus its rank inside its own split.  The per-split counts form a table with
    one row per split, so the running offsets are cheap.
    """
    raw = spark.read.text(path).select(
        (F.col("_metadata.file_path") if name is None else name).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("first_pos"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "file_name", "block", "first_pos", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    return raw.join(offsets, ["file_name", "block"]).select(
        "file_name", (F.col("offset") + F.col("pos") - F.col("first_pos") + 1).cast("bigint").alias("line_no"), "line"
    )
