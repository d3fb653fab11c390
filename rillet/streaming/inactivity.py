"""Streaming inactivity reports with keyed state and one event-time timer per key.

Per key the processor keeps the lifetime row count and the last-arrived row
(arrival number and event time).  Every batch re-arms the key's timer at the
last row's time plus the gap; a firing timer emits the count.  Counts never
reset.  A timer is never armed at or behind the current watermark, so it only
fires once the watermark has moved past the row that armed it; and a timer the
watermark has already passed is settled before a batch's new rows of the key
are applied, because Spark runs a batch's rows before its timers.

A bounded replay should end with a row whose event time lies beyond every
deadline, so all pending timers fire.  Spark drops rows that are already
behind the watermark when they arrive, so choose ``delay`` to cover the
expected disorder; the batch job (``operators.timers.inactivity_reports``)
keeps every row.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from rillet.operators.enrich import ship_by_value
from rillet.streaming.alerts import ROCKSDB_PROVIDER

REPORT_SCHEMA = "key string, seq bigint, count bigint, last_modified bigint"


class InactivityProcessor(StatefulProcessor):
    """Keyed by ``key``; input columns ``seq`` and ``ts_ms``."""

    def __init__(self, gap_ms: int = 9000):
        self.gap_ms = gap_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.count = handle.getValueState("count", "count long")
        self.last = handle.getValueState("last", "seq long, ts long")
        self.timer = handle.getValueState("timer", "at long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows)).sort_values("seq")
        watermark = timerValues.getCurrentWatermarkInMs()
        out = []
        if self.timer.exists():
            at = self.timer.get()[0]
            if at <= watermark:
                # The watermark passed the deadline before these rows arrived:
                # the report is due first, as it would have fired in between.
                out.append(self._report(key))
            self.handle.deleteTimer(at)
        count = (self.count.get()[0] if self.count.exists() else 0) + len(batch)
        last_seq, last_ts = int(batch["seq"].iloc[-1]), int(batch["ts_ms"].iloc[-1])
        at = max(last_ts + self.gap_ms, watermark + 1)
        self.handle.registerTimer(at)
        self.count.update((count,))
        self.last.update((last_seq, last_ts))
        self.timer.update((at,))
        return iter(out)

    def _report(self, key) -> pd.DataFrame:
        seq, ts = self.last.get()
        return pd.DataFrame({"key": [key[0]], "seq": [seq], "count": [self.count.get()[0]], "last_modified": [ts]})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.timer.clear()
        yield self._report(key)

    def close(self) -> None:
        pass


def inactivity_stream(rows: DataFrame, gap_ms: int = 9000, delay: str = "0 seconds") -> DataFrame:
    """Inactivity reports from a stream of ``seq``, ``key``, ``ts_ms`` rows."""
    rows.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    ship_by_value(InactivityProcessor)
    timed = rows.select("key", "seq", "ts_ms", F.timestamp_millis("ts_ms").alias("event_ts"))
    return (
        timed.withWatermark("event_ts", delay)
        .groupBy("key")
        .transformWithStateInPandas(InactivityProcessor(gap_ms), REPORT_SCHEMA, "append", "EventTime")
    )
