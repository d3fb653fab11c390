"""Failure alerts and inactivity reports on a stream, equal to the batch jobs however disordered event times are.

Spark's own watermark drops rows behind it.  Here each micro-batch decides what
it can from its rows, what its keys had reached, and the timers that are still
running.  Both are kept by batch id, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.ordered import Agg, continued_scan, next_value, ordered_scan, previous_value, prior_maximum
from rillet.operators.timers import LONG_MIN, armed_timers, failure_events
from rillet.streaming.keyed_table import merge_keyed_batch
from rillet.streaming.lateness import carried_maximum, carry_maximum
from rillet.streaming.sinks import read_version, version_numbers

HOST_SCHEMA = "host string, previous struct<line_no: bigint, status: string>"
ARMED_SCHEMA = "host string, line_no bigint, received_at timestamp, event string"
COUNT_SCHEMA = "key string, count bigint"
QUIET_SCHEMA = "key string, seq bigint, ts_ms bigint, wm bigint, count bigint"


def waiting_rows(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """What the batch before ``batch_id`` left waiting."""
    versions = [v for v in version_numbers(spark, path) if v < batch_id]
    return read_version(spark, path, versions[-1], schema) if versions else spark.createDataFrame([], schema)


def alert_batch(lines: DataFrame, batch_id: int, out: str, *, delay_seconds: int = 20, last: bool = False) -> None:
    """Write the alerts that are certain after a batch of accepted host lines to ``alerts/batch_id=<n>``.

    Lines must arrive in the order of ``line_no`` and ``received_at``.  A timer
    that is not due waits for its host's next lines; ``last`` ends the wait.
    """
    armed = waiting_rows(lines.sparkSession, f"{out}/armed", ARMED_SCHEMA, batch_id)
    now = lines.agg(F.max("received_at")).first()[0]

    def merge(hosts: DataFrame, rows: DataFrame) -> DataFrame:
        status = previous_value(["line_no"], ["status"])
        marked = continued_scan(rows, hosts, ["host"], ["line_no"], {"previous": status}, exclusive=True)
        events = failure_events(marked, "host", "status", "received_at", "line_no")
        timers = armed_timers(events.union(armed.select(*events.columns)), "host", "received_at", "line_no", delay_seconds).where("NOT cancelled")
        open_ = F.col("newest") & ~F.coalesce(F.col("alert_at") <= F.lit(now), F.lit(False)) & F.lit(not last)
        timers = timers.withColumn("open", open_).persist()
        alerts = timers.where("NOT open").select("host", F.col("received_at").alias("armed_at"), "alert_at")
        alerts.write.mode("overwrite").parquet(f"{out}/alerts/batch_id={batch_id}")
        timers.where("open").select("host", "line_no", "received_at", F.lit("arm").alias("event")).write.mode("overwrite").parquet(f"{out}/armed/v={batch_id}")
        timers.unpersist()
        newest = rows.select("host", F.struct("line_no", "status").alias("previous"))
        return hosts.union(newest).groupBy("host").agg(F.max("previous").alias("previous"))

    merge_keyed_batch(lines.select("host", "line_no", "received_at", "status"), batch_id, f"{out}/hosts", HOST_SCHEMA, ["host"], merge)


def inactivity_batch(rows: DataFrame, batch_id: int, out: str, *, gap_ms: int = 9000, last: bool = False) -> None:
    """Write the inactivity reports that are certain after a batch of keyed values to ``reports/batch_id=<n>``.

    Rows must arrive in the order of ``seq``; their event times may have any
    order.  A key's last row waits until the greatest event time has passed it by
    ``gap_ms`` or the key has another row; ``last`` ends the wait.
    """
    spark = rows.sparkSession
    quiet = waiting_rows(spark, f"{out}/quiet", QUIET_SCHEMA, batch_id)
    before = carried_maximum(spark, f"{out}/greatest", batch_id)
    now = carry_maximum(rows, "ts_ms", before, f"{out}/greatest", batch_id)
    marked = prior_maximum(rows.select("key", "seq", "ts_ms"), "seq", "ts_ms", "wm").withColumn("wm", F.greatest("wm", F.lit(before).cast("long")))

    def merge(counts: DataFrame, rows: DataFrame) -> DataFrame:
        counted = continued_scan(rows, counts, ["key"], ["seq"], {"count": Agg("count", F.lit(1))})
        both = ordered_scan(counted.union(quiet), ["key"], ["seq"], {"following": next_value(["seq"], ["wm"])}, exclusive=True, reverse=True)
        newest = F.col("following").isNull()
        passed = F.when(newest, F.lit(now).cast("long")).otherwise(F.col("following.wm"))
        due = F.coalesce((passed >= F.col("ts_ms") + gap_ms) & (passed > F.coalesce("wm", F.lit(LONG_MIN))), F.lit(False))
        both = both.select(*counted.columns, newest.alias("newest"), (due | newest & F.lit(last)).alias("due")).persist()
        both.where("due").select("key", "seq", "count", F.col("ts_ms").alias("last_modified")).write.mode("overwrite").parquet(f"{out}/reports/batch_id={batch_id}")
        both.where("newest AND NOT due").select(*counted.columns).write.mode("overwrite").parquet(f"{out}/quiet/v={batch_id}")
        both.unpersist()
        return counts.union(counted.select("key", "count")).groupBy("key").agg(F.max("count").alias("count"))

    merge_keyed_batch(marked, batch_id, f"{out}/counts", COUNT_SCHEMA, ["key"], merge)
