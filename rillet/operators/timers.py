"""Timer-driven keyed logic in batch form: failure alerts, inactivity reports, periodic totals.

A keyed process function with timers reacts to each record of a key and to
timers that fire later.  When the records are in a table, each timer's fate is
decided by the records that follow it, so the logic becomes column expressions
over skew-safe ordered scans (previous row, next row, running counts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.ordered import Agg, next_value, ordered_scan, previous_value, prior_maximum

LONG_MIN = -(1 << 63)


def consecutive_failure_alerts(rows: DataFrame, key: str, status: str, clock: str, seq: str, *,
                               delay_seconds: int = 20, down: str = "DEAD", up: str = "RUNNING") -> DataFrame:
    """Alerts for keys reporting ``down`` twice in a row with no recovery in time.

    Per key in ``seq`` order: ``down`` after ``down`` arms a timer due at
    ``clock + delay``; ``up`` straight after ``down`` cancels the key's newest
    armed timer if it is not yet due (a cancel at or after the due time is too
    late).  An armed timer therefore survives unless the next arm-or-cancel
    event of its key is a cancel before its due time.  One row per surviving
    timer: key, ``armed_at``, ``alert_at``.
    """
    with_prev = ordered_scan(rows, [key], [seq], {"previous": previous_value([seq], [status])}, exclusive=True)
    timers = armed_timers(failure_events(with_prev, key, status, clock, seq, down, up), key, clock, seq, delay_seconds)
    return timers.where("NOT cancelled").select(key, F.col(clock).alias("armed_at"), "alert_at")


def failure_events(rows: DataFrame, key: str, status: str, clock: str, seq: str, down: str = "DEAD", up: str = "RUNNING") -> DataFrame:
    """The rows that arm or cancel a timer, as ``event``; ``previous`` holds the status of the key's row before."""
    after_down = F.col(f"previous.{status}") == down
    event = F.when(after_down & (F.col(status) == down), "arm").when(after_down & (F.col(status) == up), "cancel")
    return rows.select(key, seq, clock, event.alias("event")).where("event IS NOT NULL")


def armed_timers(events: DataFrame, key: str, clock: str, seq: str, delay_seconds: int) -> DataFrame:
    """Each timer with ``alert_at``, whether it is ``cancelled``, and whether it is the key's ``newest`` event, which a later one may still cancel."""
    with_next = ordered_scan(events, [key], [seq], {"following": next_value([seq], ["event", clock])}, exclusive=True, reverse=True)
    due = F.col(clock) + F.expr(f"INTERVAL {delay_seconds} SECONDS")
    cancelled = (F.col("following.event") == "cancel") & (F.col(f"following.{clock}") < due)
    return with_next.where("event = 'arm'").select(
        key, seq, clock, due.alias("alert_at"), F.coalesce(cancelled, F.lit(False)).alias("cancelled"), F.col("following").isNull().alias("newest")
    )


def inactivity_reports(rows: DataFrame, key: str, ts_ms: str, seq: str, *, gap_ms: int = 9000) -> DataFrame:
    """Lifetime row count of a key, emitted when the event-time watermark passes
    ``gap_ms`` after the key's last-arrived row.

    The watermark at a row is the greatest event time of all earlier rows.  A
    row emits if it is its key's last (end of input flushes every timer), or if
    the watermark in force when the key's next row arrives has reached
    ``ts + gap`` and moved past the row's own watermark.
    """
    with_wm = prior_maximum(rows, seq, ts_ms, "__wm")
    scanned = ordered_scan(
        with_wm, [key], [seq],
        {"count": Agg("count", F.lit(1))},
    )
    with_next = ordered_scan(scanned, [key], [seq], {"__next": next_value([seq], ["__wm"])},
                             exclusive=True, reverse=True)
    next_wm = F.col("__next.__wm")
    own_wm = F.coalesce(F.col("__wm"), F.lit(LONG_MIN))
    fires = F.col("__next").isNull() | ((next_wm >= F.col(ts_ms) + F.lit(gap_ms)) & (next_wm > own_wm))
    return with_next.where(fires).select(key, seq, "count", F.col(ts_ms).alias("last_modified"))


def periodic_totals(rows: DataFrame, key: str, value: str, clock: str, *, period_seconds: int = 30) -> DataFrame:
    """Per key, value totals of consecutive periods counted from when the key's first row arrives.

    Period ``i`` covers ``[t0 + i*p, t0 + (i+1)*p)``; every period up to the
    key's last non-empty one is reported at its end, empty ones with 0.
    """
    period_us = period_seconds * 1_000_000
    t0 = rows.groupBy(key).agg(F.min(clock).alias("__t0"))
    placed = rows.join(t0, key).select(
        key,
        "__t0",
        F.floor((F.unix_micros(clock) - F.unix_micros("__t0")) / F.lit(period_us)).cast("long").alias("period"),
        value,
    )
    totals = placed.groupBy(key, "__t0", "period").agg(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias("total"))
    # Each total also brings the empty periods up to the key's next one, so the many reports are never shuffled.
    following = F.lead("period").over(Window.partitionBy(key).orderBy("period"))
    spans = totals.select("*", F.coalesce(following - 1, "period").alias("__last"))
    # Few totals make many reports: Spark would choose too few tasks from their size.
    spans = spans.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key, "period")
    filled = spans.select(key, "__t0", "total", F.col("period").alias("__first"), F.explode(F.sequence("period", "__last")).alias("period"))
    return filled.select(
        key,
        "period",
        F.timestamp_micros(F.unix_micros("__t0") + (F.col("period") + 1) * F.lit(period_us)).alias("report_at"),
        F.when(F.col("period") == F.col("__first"), F.col("total")).otherwise(F.lit(0)).cast("long").alias("total"),
    )
