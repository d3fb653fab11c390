"""Streaming changelogs of a keyed count, and a sink that materialises them.

``count_changelog_stream`` keeps each key's count of non-null values in keyed
state and emits, per input row in arrival order, the changes the batch jobs in
``operators.changelog`` compute: a key's first row adds ``(key, cnt)``; a row
that changes the count removes the old row and adds the new one (retract), or
upserts the new count (upsert).  Rows of a key must not arrive out of
``seq`` order across micro-batches.

``materialize_retractions`` applies retract changes per micro-batch to a
versioned table of ``(key, cnt, multiplicity)``; a replayed batch id rewrites
its own version from the same predecessor, so it changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from rillet.operators.enrich import ship_by_value
from rillet.streaming.alerts import ROCKSDB_PROVIDER
from rillet.streaming.sinks import read_latest, versioned_merge

MULTISET_SCHEMA = "user string, cnt bigint, mult bigint"


class CountChangelogProcessor(StatefulProcessor):
    """Keyed by one key column; input columns ``order_value`` and ``counted_value``; output
    columns named after the caller's key, order and count columns."""

    def __init__(self, retract: bool = True, key: str = "user", seq: str = "seq", out: str = "cnt"):
        self.retract = retract
        self.key = key
        self.seq = seq
        self.out = out

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("cnt", "cnt long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows)).sort_values("order_value")
        key_value = key[0]
        seen = self.count.exists()
        cnt = self.count.get()[0] if seen else 0
        seqs, adds, cnts = [], [], []
        for seq, value in zip(batch["order_value"].tolist(), batch["counted_value"].tolist()):
            present = value is not None and value == value
            if not seen:
                cnt, seen = (1 if present else 0), True
                seqs.append(seq), adds.append(True), cnts.append(cnt)
            elif present:
                if self.retract:
                    seqs.append(seq), adds.append(False), cnts.append(cnt)
                cnt += 1
                seqs.append(seq), adds.append(True), cnts.append(cnt)
        self.count.update((cnt,))
        if seqs:
            frame = {self.seq: seqs, self.key: [key_value] * len(seqs), self.out: cnts}
            if self.retract:
                frame["is_add"] = adds
            yield pd.DataFrame(frame)

    def close(self) -> None:
        pass


def count_changelog_stream(rows: DataFrame, retract: bool = True, *, key: str = "user", value: str = "url",
                           seq: str = "seq", out: str = "cnt") -> DataFrame:
    """Per-row retract (or upsert) changelog of ``count(value)`` per ``key`` on a stream."""
    rows.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    ship_by_value(CountChangelogProcessor)
    key_type = rows.schema[key].dataType.simpleString()
    seq_type = rows.schema[seq].dataType.simpleString()
    schema = f"`{seq}` {seq_type}, `{key}` {key_type}, `{out}` bigint" + (", is_add boolean" if retract else "")
    return (
        rows.select(key, F.col(seq).alias("order_value"), F.col(value).alias("counted_value"))
        .groupBy(key)
        .transformWithStateInPandas(CountChangelogProcessor(retract, key, seq, out), schema, "append", "None")
    )


def apply_retraction_batch(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Add one batch of retract changes to a ``(user, cnt, mult)`` multiset."""
    signed = changes.select("user", "cnt", F.when(F.col("is_add"), 1).otherwise(-1).cast("long").alias("mult"))
    merged = current.unionByName(signed).groupBy("user", "cnt").agg(F.sum("mult").cast("long").alias("mult"))
    return merged.where(F.col("mult") != 0)


def materialize_retractions(changes: DataFrame, table: str, checkpoint: str, *, available_now: bool = False,
                            trigger_seconds: int | None = None):
    """Start a stream applying retract changes per batch id to a versioned table."""
    return versioned_merge(changes, table, checkpoint, MULTISET_SCHEMA, apply_retraction_batch,
                           available_now=available_now, trigger_seconds=trigger_seconds)


def read_materialized(spark, table: str) -> DataFrame:
    """The materialised table: one row per copy of each pair with positive multiplicity."""
    latest = read_latest(spark, table, MULTISET_SCHEMA).where(F.col("mult") > 0)
    return latest.select("user", "cnt", F.explode(F.array_repeat(F.lit(1), F.col("mult").cast("int"))).alias("__x")).drop("__x")
