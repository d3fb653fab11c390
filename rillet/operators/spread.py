"""Dealing rows to as many tasks as they need.

Hash tables and sorts take memory by the rows of a task.  Spark sizes tasks by
the bytes they read, or by a fixed number of partitions, so that steps which
multiply rows or hardly combine any grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task should hold in memory.
TASK_ROWS = 1 << 20


def spread(df: DataFrame, rows: int, *cols: str) -> DataFrame:
    """``df`` dealt by ``cols`` to tasks of about ``TASK_ROWS`` rows, if it has or makes ``rows`` of them."""
    tasks = max(-(-rows // TASK_ROWS), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(tasks, *cols)
