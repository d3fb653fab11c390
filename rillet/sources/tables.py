"""Readers for the event tables.

Every table is one parquet dataset named ``<root>/<name>.parquet``.  Reading
through the DataFrame reader keeps filter and column pruning at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one event table."""
    return spark.read.parquet(table_path(root, name))
