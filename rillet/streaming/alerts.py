"""Streaming failure alerts with keyed state and timers.

Per host the processor keeps the last status, the newest armed timer and the
pending arms.  Rows of a micro-batch are applied in line order: ``DEAD`` after
``DEAD`` arms a timer due at ``clock + delay``; ``RUNNING`` after ``DEAD``
cancels the newest armed timer if its due time has not been reached.  A timer
that fires emits the alert row.  The clock is the receive time, used as
the event time with a watermark, so results do not depend on wall-clock time.

A bounded replay ends with timers still pending; feed a sentinel row with a
far-future clock (any host) so the watermark passes every due time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from rillet.operators.enrich import ship_by_value
from rillet.plans.hosts import ALERT_TEXT

ALERT_SCHEMA = "host string, armed_at timestamp, alert_at timestamp, message string"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def alert_message(host: str, delay_seconds: int) -> str:
    return ALERT_TEXT % (host, delay_seconds)


class HostAlertProcessor(StatefulProcessor):
    """Keyed by host; input columns ``line_no``, ``clock_us`` (receive time in
    microseconds) and ``status``.

    State: the last status, the arm time of the newest armed timer, and the
    pending arms (arm time -> due time, microseconds).  Event-time timers
    (milliseconds) only trigger emission; the alert carries the exact times.
    """

    def __init__(self, delay_seconds: int = 20, down: str = "DEAD", up: str = "RUNNING"):
        self.delay_seconds = delay_seconds
        self.delay_us = delay_seconds * 1_000_000
        self.down = down
        self.up = up

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last_status = handle.getValueState("last_status", "status string")
        self.newest = handle.getValueState("newest_armed", "armed_us long")
        self.pending = handle.getMapState("pending", "armed_us long", "due_us long")

    @staticmethod
    def _timer_ms(due_us: int) -> int:
        return -(-due_us // 1000)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows)).sort_values("line_no")
        last = self.last_status.get()[0] if self.last_status.exists() else None
        newest = self.newest.get()[0] if self.newest.exists() else None
        for clock_us, status in zip(batch["clock_us"].tolist(), batch["status"].tolist()):
            clock_us = int(clock_us)
            if last == self.down and status == self.down:
                newest = clock_us
                due = clock_us + self.delay_us
                self.pending.updateValue((clock_us,), (due,))
                self.handle.registerTimer(self._timer_ms(due))
            elif last == self.down and status == self.up and newest is not None:
                if self.pending.containsKey((newest,)):
                    due = self.pending.getValue((newest,))[0]
                    if clock_us < due:
                        self.pending.removeKey((newest,))
                newest = None
            last = status
        self.last_status.update((last,))
        if newest is None:
            self.newest.clear()
        else:
            self.newest.update((newest,))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        expiry_ms = expiredTimerInfo.getExpiryTimeInMs()
        host = key[0]
        fired = []
        if self.pending.exists():
            for (armed_us,), (due_us,) in list(self.pending.iterator()):
                if self._timer_ms(due_us) <= expiry_ms:
                    fired.append((armed_us, due_us))
        for armed_us, _ in fired:
            self.pending.removeKey((armed_us,))
        if fired:
            yield pd.DataFrame({
                "host": [host] * len(fired),
                "armed_at": [pd.Timestamp(a * 1000, unit="ns", tz="UTC") for a, _ in fired],
                "alert_at": [pd.Timestamp(d * 1000, unit="ns", tz="UTC") for _, d in fired],
                "message": [alert_message(host, self.delay_seconds)] * len(fired),
            })

    def close(self) -> None:
        pass


def alert_stream(accepted: DataFrame, delay_seconds: int = 20, watermark: str = "0 seconds") -> DataFrame:
    """Alerts from a stream of accepted host lines (``line_no``, ``received_at``, ``host``, ``status``)."""
    spark = accepted.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    ship_by_value(HostAlertProcessor)
    rows = accepted.select("host", "line_no", "status", "received_at",
                           F.unix_micros("received_at").alias("clock_us"))
    return (
        rows.withWatermark("received_at", watermark)
        .groupBy("host")
        .transformWithStateInPandas(HostAlertProcessor(delay_seconds), ALERT_SCHEMA, "append", "EventTime")
    )
