"""Delivery of rows to external systems: chat alerts and key-value stores.

Effects run on executors, one client per partition, created by a factory the
caller injects (endpoints and credentials never live in this library).
Delivered alerts are logged, and logged ones are not posted again.  A task that
is lost between a post and its log entry posts its alerts again; each carries an
idempotency key by which the receiver can drop such repeats.  Key-value writes are
"set key to value" with one final value per key, so replays change nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


LOG_SCHEMA = "idempotency_key string"


class AlertTransport(Protocol):
    def post(self, endpoint: str, body: str, idempotency_key: str) -> None: ...

    def close(self) -> None: ...


class KeyValueClient(Protocol):
    def set(self, key: str, value: str) -> None: ...

    def close(self) -> None: ...


def alert_body(message: Column) -> Column:
    """Chat webhook body: ``{"msgtype": "text", "text": {"content": message}}``."""
    return F.to_json(F.struct(F.lit("text").alias("msgtype"), F.struct(message.alias("content")).alias("text")))


def alert_payloads(alerts: DataFrame, message: str, key_cols: Iterable[str]) -> DataFrame:
    """Alert rows with their JSON body and a stable idempotency key."""
    key = F.sha2(F.to_json(F.struct(*[F.col(c) for c in key_cols])), 256)
    return alerts.select(alert_body(F.col(message)).alias("body"), key.alias("idempotency_key"))


def deliver_alerts(payloads: DataFrame, transport_factory: Callable[[], AlertTransport], endpoint: str) -> None:
    """Post every alert body to ``endpoint``, one transport per partition."""

    def send(rows):
        transport = transport_factory()
        try:
            for row in rows:
                transport.post(endpoint, row["body"], row["idempotency_key"])
        finally:
            transport.close()

    payloads.foreachPartition(send)


def deliver_new_alerts(payloads: DataFrame, transport_factory: Callable[[], AlertTransport], endpoint: str, log: str) -> None:
    """Post the alerts whose idempotency keys are not in ``log``, once each, and add them to it.

    ``log`` is a folder that all executors reach.  Alerts are posted one small
    batch after the other, and each task's entries are kept when it ends.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transport = transport_factory()
        try:
            for batch in batches:
                for body, key in zip(*(c.to_pylist() for c in batch.columns)):
                    transport.post(endpoint, body, key)
                yield batch.select(["idempotency_key"])
        finally:
            transport.close()

    spark = payloads.sparkSession
    # Also makes the folder, so that the first delivery finds an empty log.
    spark.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(log)
    sent = spark.read.schema(LOG_SCHEMA).parquet(log)
    new = payloads.dropDuplicates(["idempotency_key"]).join(sent, "idempotency_key", "left_anti").select("body", "idempotency_key")
    new.mapInArrow(send, LOG_SCHEMA).write.mode("append").parquet(log)


def write_key_values(pairs: DataFrame, client_factory: Callable[[], KeyValueClient], key: str = "key",
                     value: str = "value") -> None:
    """Set each key to its value, one client per partition (last write wins)."""

    def write(rows):
        client = client_factory()
        try:
            for row in rows:
                client.set(row[key], row[value])
        finally:
            client.close()

    pairs.select(key, value).foreachPartition(write)
