"""Exact lateness classification on a stream.

Spark's own watermark moves once per micro-batch, so it cannot say which rows
were late under a watermark that moves after every row.  Here each micro-batch
computes it exactly: the greatest event time of all earlier batches is carried
in a one-row table versioned by batch id, the prefix maximum inside the batch
comes from the ordered scan, and their maximum is each row's watermark.  The
classified rows are written to ``batch_id=<n>`` (overwritten on replay), and
the carried maximum to version ``<n>``, so a replayed batch changes nothing.
Rows of later batches must have larger ``seq`` than rows of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.operators.lateness import TOO_LATE, lateness_class
from rillet.operators.ordered import prior_maximum
from rillet.operators.windows import window_start_ms
from rillet.plans.keyed import LATENESS_MS, WINDOW_MS, window_firings
from rillet.streaming.sinks import read_version, version_numbers

CARRY_SCHEMA = "max_ts bigint"


def carried_maximum(spark: SparkSession, carry: str, batch_id: int) -> int | None:
    """The greatest value of all batches before ``batch_id``; none if there was no value."""
    earlier = [v for v in version_numbers(spark, carry) if v < batch_id]
    return read_version(spark, carry, earlier[-1], CARRY_SCHEMA).first()[0] if earlier else None


def carry_maximum(batch: DataFrame, column: str, before: int | None, carry: str, batch_id: int) -> int | None:
    """Write and return the greatest value up to this batch."""
    known = [v for v in (before, batch.agg(F.max(column)).first()[0]) if v is not None]
    greatest = max(known, default=None)
    batch.sparkSession.createDataFrame([(greatest,)], CARRY_SCHEMA).write.mode("overwrite").parquet(f"{carry}/v={batch_id}")
    return greatest


def classify_batch(batch: DataFrame, batch_id: int, out: str, carry: str, *, seq: str = "seq",
                   ts_ms: str = "ts_ms", size_ms: int = 10_000, lateness_ms: int = 2_000, delay_ms: int = 0) -> None:
    prev_max = carried_maximum(batch.sparkSession, carry, batch_id)
    scanned = prior_maximum(batch, seq, ts_ms, "__local_max")
    carried = F.lit(prev_max).cast("long")
    wm = F.greatest(carried, F.col("__local_max")) - F.lit(delay_ms)
    classified = scanned.select(
        *batch.columns,
        window_start_ms(ts_ms, size_ms).alias("window_start"),
        wm.alias("wm"),
        lateness_class(F.col(ts_ms), wm, size_ms, lateness_ms).alias("class"),
    )
    classified.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    carry_maximum(batch, ts_ms, prev_max, carry, batch_id)


def classify_lateness_stream(stream: DataFrame, out: str, carry: str, checkpoint: str, *,
                             available_now: bool = False, **rules) -> StreamingQuery:
    """Start a stream that classifies every row as on time, allowed-late or too late."""

    def each(batch: DataFrame, batch_id: int) -> None:
        classify_batch(batch, batch_id, out, carry, **rules)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def fire_windows(batch: DataFrame, batch_id: int, out: str, *, size_ms: int = WINDOW_MS, lateness_ms: int = LATENESS_MS, delay_ms: int = 0,
                 last: bool = False) -> None:
    """Window totals of a batch of keyed values: each window's on-time total once it is final, and a corrected total for each allowed-late row.

    Rows of windows that may still change are kept for the next batch, about
    ``size_ms`` plus ``lateness_ms`` of them.  Firings go to
    ``firings/batch_id=<n>``; ``last`` also fires the windows that are still open.
    """
    spark = batch.sparkSession
    before = carried_maximum(spark, f"{out}/greatest", batch_id)
    now = carry_maximum(batch, "ts_ms", before, f"{out}/greatest", batch_id)
    wm = F.greatest(F.lit(before).cast("long"), F.col("earlier")) - F.lit(delay_ms)
    new = prior_maximum(batch, "seq", "ts_ms", "earlier").select(
        "seq", "key", "value", window_start_ms("ts_ms", size_ms).alias("window_start"), lateness_class(F.col("ts_ms"), wm, size_ms, lateness_ms).alias("class"), F.lit(True).alias("new")
    )
    versions = [v for v in version_numbers(spark, f"{out}/open") if v < batch_id]
    kept = read_version(spark, f"{out}/open", versions[-1], new.schema) if versions else spark.createDataFrame([], new.schema)
    rows = kept.withColumn("new", F.lit(False)).union(new).where(F.col("class") != TOO_LATE).persist()
    final = F.col("window_start") + F.lit(size_ms - 1 + delay_ms)
    passed = lambda mark, time: F.lit(False) if time is None else F.lit(time) >= mark
    late = rows.where("new").select(F.col("seq").alias("late_seq"))
    firings = window_firings(rows, size_ms)
    on_time = firings.where((F.col("firing") == 0) & ~passed(final, before) & (F.lit(last) | passed(final, now)))
    on_time.union(firings.join(late, "late_seq", "left_semi").select(*on_time.columns)).write.mode("overwrite").parquet(f"{out}/firings/batch_id={batch_id}")
    rows.where(~passed(final + lateness_ms, now)).write.mode("overwrite").parquet(f"{out}/open/v={batch_id}")
    rows.unpersist()


def window_firing_query(stream: DataFrame, out: str, checkpoint: str, *, available_now: bool = False, **rules) -> StreamingQuery:
    """Start firing the windows of a stream of keyed values; later batches must have larger ``seq``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, n: fire_windows(batch, n, out, **rules))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def window_sums_update_stream(rows: DataFrame, *, size: str = "10 seconds", delay_ms: int = 0,
                              lateness_ms: int = 2_000) -> DataFrame:
    """Cheaper approximation of the lateness job on a stream: per-key sums in
    tumbling event-time windows kept open for ``delay + lateness``.  Run it in
    ``update`` output mode: a window's total is re-emitted whenever a row
    (on time or allowed-late) changes it, and rows behind the watermark are
    dropped by Spark.  The watermark moves per micro-batch, not per row."""
    timed = rows.select("key", "value", F.timestamp_millis("ts_ms").alias("event_ts"))
    sums = (
        timed.withWatermark("event_ts", f"{(delay_ms + lateness_ms) / 1000} seconds")
        .groupBy("key", F.window("event_ts", size).alias("w"))
        .agg(F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("total"))
    )
    return sums.select("key", F.unix_millis("w.start").alias("window_start"),
                       F.unix_millis("w.end").alias("window_end"), "total")
