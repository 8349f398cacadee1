"""Stored tables: one Parquet file (or folder) per table under a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, columns=None) -> DataFrame:
    """Read table ``name`` from ``tables_dir``, projecting ``columns`` at the scan."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
