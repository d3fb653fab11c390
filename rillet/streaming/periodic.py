"""Periodic totals per key on a stream: a processing-time timer that is set again after each report.

Each micro-batch brings sums and when they arrived.  A key's first arrival sets
its periods; a keyed table holds that time and how many periods have been
reported.  What a period has so far waits in a small table of running timers,
one row for each key with a sum since its last report.  A timer is due when any
key's clock has passed it, so a key reports without new rows of its own; the
periods in which it had none are reported as 0 with its next sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.streaming.keyed_table import merge_keyed_batch
from rillet.streaming.sinks import read_version, version_numbers

KEY_SCHEMA = "key string, first timestamp, reported bigint"
TIMER_SCHEMA = "key string, at timestamp, total bigint"


def report_batch(sums: DataFrame, batch_id: int, out: str, *, period_seconds: int = 30, last: bool = False) -> None:
    """Take in a batch of ``key``, ``at`` (ascending from batch to batch) and ``total``, and report all periods that are over.

    ``last`` also reports the periods that are still open, as at the end of a replay.
    """
    spark, period = sums.sparkSession, period_seconds * 1_000_000
    waiting = [v for v in version_numbers(spark, f"{out}/timers") if v < batch_id]
    timers = read_version(spark, f"{out}/timers", waiting[-1], TIMER_SCHEMA) if waiting else spark.createDataFrame([], TIMER_SCHEMA)
    sums = sums.select("key", "at", "total").where("key IS NOT NULL")
    now = sums.agg(F.max("at")).first()[0]
    over = F.lit(True) if last else F.coalesce(F.col("ends") <= F.lit(now), F.lit(False))

    def merge(keys: DataFrame, rows: DataFrame) -> DataFrame:
        known = rows.groupBy("key").agg(F.min("at").alias("at")).join(keys, "key", "full")
        known = known.select("key", F.coalesce("first", "at").alias("first"), F.coalesce("reported", F.lit(0)).alias("reported"))
        place = F.floor((F.unix_micros("at") - F.unix_micros("first")) / F.lit(period))
        totals = rows.join(known, "key").groupBy("key", "first", "reported", place.alias("period")).agg(F.sum("total").alias("total"))
        totals = totals.withColumn("ends", F.timestamp_micros(F.unix_micros("first") + (F.col("period") + 1) * period)).withColumn("over", over).persist()
        upto = totals.where("over").groupBy("key", "first", "reported").agg(F.max("period").alias("upto"))
        due = upto.select("key", "first", F.explode(F.sequence("reported", "upto")).alias("period"))
        reports = due.join(totals.select("key", "period", "total"), ["key", "period"], "left").select(
            "key", "period", F.timestamp_micros(F.unix_micros("first") + (F.col("period") + 1) * period).alias("report_at"), F.coalesce("total", F.lit(0)).alias("total")
        )
        reports.write.mode("overwrite").parquet(f"{out}/reports/batch_id={batch_id}")
        # An open period goes on as one sum that arrived at its start.
        start = F.timestamp_micros(F.unix_micros("first") + F.col("period") * period)
        totals.where("NOT over").select("key", start.alias("at"), "total").write.mode("overwrite").parquet(f"{out}/timers/v={batch_id}")
        totals.unpersist()
        return known.join(upto.select("key", "upto"), "key", "left").select("key", "first", F.coalesce(F.col("upto") + 1, "reported").alias("reported"))

    merge_keyed_batch(timers.union(sums), batch_id, f"{out}/keys", KEY_SCHEMA, ["key"], merge)


def periodic_query(sums: DataFrame, out: str, checkpoint: str, *, period_seconds: int = 30, available_now: bool = False) -> StreamingQuery:
    """Start reporting a stream of window sums (``key``, ``window_end``, ``total``), as ``plans.keyed.salted_sums`` gives them."""

    def each(batch: DataFrame, batch_id: int) -> None:
        report_batch(batch.withColumnRenamed("window_end", "at"), batch_id, out, period_seconds=period_seconds)

    writer = sums.writeStream.outputMode("append").foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_reports(spark: SparkSession, out: str) -> DataFrame:
    """All reports so far."""
    return spark.read.parquet(f"{out}/reports").drop("batch_id")
