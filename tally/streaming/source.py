"""Streaming sources with declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

# Raw item lines as received.
ITEM_LINE_SCHEMA = StructType(
    [
        StructField("seq", LongType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("line", StringType(), True),
    ]
)

# Typed items from a sender that stamps its send time.
STREAM_ITEM_SCHEMA = StructType(
    [
        StructField("seq", LongType(), True),
        StructField("sent_at", TimestampType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("item", LongType(), True),
    ]
)

# Edges of a growing graph, with their arrival time.
EDGE_ARRIVAL_SCHEMA = StructType(
    [
        StructField("received_at", TimestampType(), True),
        StructField("src", LongType(), True),
        StructField("dst", LongType(), True),
    ]
)


def table_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str = None,
    max_files_per_trigger: int = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Files landing in ``folder`` as a stream; ``file_glob`` selects which files belong to it."""
    reader = spark.readStream.schema(schema).format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


def path_status(spark: SparkSession, path: str):
    """Hadoop's file status of ``path`` in whatever store it names, or None if nothing is there."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.getFileStatus(hadoop_path) if store.exists(hadoop_path) else None


def stored_table_stream(spark: SparkSession, tables_dir: str, name: str, schema: StructType, max_files_per_trigger: int = None) -> DataFrame:
    """Table ``name`` of ``tables_dir`` as a stream, whether it is one Parquet file or a folder of them."""
    file = f"{name}.parquet"
    status = path_status(spark, f"{tables_dir}/{file}")
    if status is not None and status.isDirectory():
        return table_stream(spark, f"{tables_dir}/{file}", schema, None, max_files_per_trigger)
    return table_stream(spark, tables_dir, schema, file, max_files_per_trigger)


def item_line_stream(spark: SparkSession, folder: str, file_glob: str = None, max_files_per_trigger: int = None) -> DataFrame:
    """A stream of ``(seq, received_at, line)`` rows from Parquet files."""
    return table_stream(spark, folder, ITEM_LINE_SCHEMA, file_glob, max_files_per_trigger)


def text_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = None) -> DataFrame:
    """``(seq, received_at, line)`` from text files landing in ``folder``, one item per line.

    A line's arrival time is its file's modification time, which stays the same
    when a micro-batch is replayed; text carries no sequence number, so ``seq``
    is NULL.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder).select(
        F.lit(None).cast("bigint").alias("seq"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("line"),
    )


def socket_line_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """``(seq, received_at, line)`` from a TCP text source, stamped on arrival.

    A socket cannot be replayed, so this source gives no exactly-once
    guarantee; land the lines in files first when that matters.
    """
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", int(port))
        .load()
        .select(F.lit(None).cast("bigint").alias("seq"), F.current_timestamp().alias("received_at"), F.col("value").alias("line"))
    )


def floor_to(ts: Column, micros: int) -> Column:
    """``ts`` rounded down to a multiple of ``micros`` since the epoch, in any session time zone."""
    u = F.unix_micros(ts)
    return F.timestamp_micros(u - F.pmod(u, F.lit(int(micros))))


def arrival_second(ts: Column) -> Column:
    return floor_to(ts, 1_000_000)


def minute_of(ts: Column) -> Column:
    return floor_to(ts, 60_000_000)
