"""Lines of text files as a stream of numbered rows.

Jobs that depend on arrival order need a number for each line, which text files
do not have.  Lines are counted over all batches, files by time of change and
name, and each file from its top.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.sources.files import text_stream
from rillet.streaming.sinks import earlier_batches, run_batches

PIECE = ["changed", "file", "start"]


def with_place(lines: DataFrame) -> DataFrame:
    """Lines of a text source (column ``value``) with the piece of a file that each comes from."""
    return lines.select(
        F.col("value").alias("line"), F.col("_metadata.file_modification_time").alias("changed"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
    )


def numbered(placed: DataFrame, before: int) -> DataFrame:
    """``line_no`` and ``line``, counted from ``before`` on; ``placed`` holds ``id``, which grows within a piece by one each line."""
    pieces = placed.groupBy(*PIECE).agg(F.count("*").alias("lines"), F.min("id").alias("first_id"))
    # One row for each piece of a file.
    earlier = F.sum("lines").over(Window.orderBy(*PIECE).rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.select(*PIECE, "first_id", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    number = F.col("id") - F.col("first_id") + F.col("earlier") + before
    return placed.join(pieces, PIECE).select(number.alias("line_no"), "line")


def line_query(spark: SparkSession, folder: str, out: str, checkpoint: str, apply: Callable[[DataFrame, int, str], None], *,
               max_files: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Start a job on the text files of a folder: ``apply(lines, batch number, out)`` gets ``line_no`` and ``line``.

    ``out`` also holds how many lines each batch had.
    """

    def number(batch: DataFrame, batch_id: int) -> None:
        counts = f"{out}/line_counts"
        before = earlier_batches(batch.sparkSession, counts, "lines BIGINT", batch_id).agg(F.sum("lines")).first()[0] or 0
        placed = batch.withColumn("id", F.monotonically_increasing_id()).persist()
        placed.agg(F.count("*").alias("lines")).write.mode("overwrite").parquet(f"{counts}/batch_id={batch_id}")
        apply(numbered(placed, before), batch_id, out)
        placed.unpersist()

    return run_batches(with_place(text_stream(spark, folder, max_files)), checkpoint, number, available_now=available_now)
