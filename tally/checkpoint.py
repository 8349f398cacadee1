"""Where jobs write their tables, checkpoints and stream progress.

Everything goes under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster names shared storage that every
executor and a restarted driver can reach.  Each run takes a fresh sub-folder,
so runs never overwrite each other.  Only a local session may fall back to a
fresh temporary folder when the setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tally-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/tally-runs/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under a fresh folder in the checkpoint folder and read it back.

    The result's lineage starts at the written files: a lost executor rereads
    them instead of recomputing ``df``.  Unlike ``DataFrame.checkpoint``, which
    computes its input once to count it and again to save it, this computes
    ``df`` exactly once, and the columnar copy is smaller to read.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
