"""The sliding view report as a stream job, equal to the batch report.

The greatest event time is carried from micro-batch to micro-batch, so every
line meets the watermark it would meet if lines were taken one by one.  Each
batch writes one version of the window table: the windows it closed, which no
later line can change, and those still open.  A replayed batch rewrites its own
version from the one before, so a restart neither loses nor repeats a view.
Reading the table adds the windows open after the last batch, which is the
flush at the end of a bounded input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.operators.parsing import parse_view_lines
from rillet.plans.views import sliding_view_report
from rillet.streaming.jobs import parquet_stream
from rillet.streaming.lateness import carried_maximum, carry_maximum
from rillet.streaming.sinks import VERSION_PREFIX, merge_batch, run_to_end, version_numbers

VIEW_LINES_SCHEMA = "line_no bigint, line string"
REPORT_COLUMNS = ["product_id", "window_start", "window_end", "window_end_text", "views"]
WINDOWS_SCHEMA = (
    "product_id string, window_start bigint, window_end bigint, window_end_text string, views bigint, is_open boolean"
)


def report_batch(lines: DataFrame, batch_id: int, out: str, *, size_ms: int = 3000, slide_ms: int = 2000) -> None:
    """Count one batch's views into the open windows and close those its watermark has passed."""
    spark = lines.sparkSession
    parsed = parse_view_lines(lines.select("line_no", "line"))
    before = carried_maximum(spark, f"{out}/greatest", batch_id)
    accepted = parsed.where(F.col("reason").isNull())
    greatest = carry_maximum(accepted, "event_time", before, f"{out}/greatest", batch_id)

    def merge(windows: DataFrame, views: DataFrame) -> DataFrame:
        counted = windows.where("is_open").drop("is_open").unionByName(views)
        merged = counted.groupBy(*REPORT_COLUMNS[:-1]).agg(F.sum("views").alias("views"))
        return merged.withColumn("is_open", F.col("window_end") > F.lit(greatest).cast("long"))

    views = sliding_view_report(parsed, size_ms=size_ms, slide_ms=slide_ms, earlier_max=before)
    merge_batch(spark, views, batch_id, f"{out}/windows", WINDOWS_SCHEMA, merge)
    rejects = parsed.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    rejects.write.mode("overwrite").parquet(f"{out}/rejects/batch_id={batch_id}")


def view_report_query(lines: DataFrame, out: str, checkpoint: str, *, available_now: bool = False,
                      trigger_seconds: int | None = None, **windows: int) -> StreamingQuery:
    """Start the report on a stream of ``line_no`` and ``line``.

    Lines of later batches must have greater numbers than those of earlier
    ones.  Lines that cannot be parsed go to ``rejects`` with a reason.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        report_batch(batch, batch_id, out, **windows)

    writer = lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def read_view_report(spark: SparkSession, out: str, flush: bool = True) -> DataFrame:
    """All closed windows and, with ``flush``, those still open after the last batch."""
    versions = version_numbers(spark, f"{out}/windows")
    if not versions:
        return spark.createDataFrame([], WINDOWS_SCHEMA).select(*REPORT_COLUMNS)
    version = F.col(VERSION_PREFIX.rstrip("="))
    windows = spark.read.schema(f"{WINDOWS_SCHEMA}, {VERSION_PREFIX.rstrip('=')} int").parquet(f"{out}/windows")
    done = ~F.col("is_open") | (version == versions[-1]) if flush else ~F.col("is_open")
    return windows.where((version <= versions[-1]) & done).select(*REPORT_COLUMNS)


def run_view_report(spark: SparkSession, source: str, out: str, checkpoint: str, *, max_files: int | None = None,
                    **windows: int) -> DataFrame:
    """Report on all view lines that ``source`` holds beyond the checkpoint, then flush."""
    lines = parquet_stream(spark, source, VIEW_LINES_SCHEMA, max_files)
    run_to_end(view_report_query(lines, out, checkpoint, available_now=True, **windows))
    return read_view_report(spark, out)
