"""Streaming delivery to external systems, one micro-batch at a time.

* ``key_value_stream``: the last value of each key (by timestamp, partition,
  offset) is kept as the stream's state.  Each batch sets the keys it touched
  to that value, with one client per task, so an older write that arrives late
  changes nothing; a replayed batch sets the same values again.
* ``alert_delivery_stream``: each batch of alert rows posted as chat messages.
  Posted alerts are logged beside the checkpoint, so a retried batch posts
  only what is not in the log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rillet.plans.hosts import post_host_alerts
from rillet.plans.messages import KEYED_JSON_TOPIC, last_writes
from rillet.sources.delivery import AlertTransport, KeyValueClient, write_key_values


def _start(stream: DataFrame, each, checkpoint: str, available_now: bool, trigger_seconds: int | None,
           mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(each).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def key_value_stream(records: DataFrame, client_factory: Callable[[], KeyValueClient], checkpoint: str, *,
                     topic: str = KEYED_JSON_TOPIC, available_now: bool = False,
                     trigger_seconds: int | None = None) -> StreamingQuery:
    """Start writing the topic's keyed records to a key-value store, last write wins.

    The state holds one value per key, as the store does.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        write_key_values(batch, client_factory)

    return _start(last_writes(records, topic), each, checkpoint, available_now, trigger_seconds, mode="update")


def alert_delivery_stream(alerts: DataFrame, transport_factory: Callable[[], AlertTransport], endpoint: str,
                          checkpoint: str, *, available_now: bool = False,
                          trigger_seconds: int | None = None) -> StreamingQuery:
    """Start posting each alert of a stream as a chat message."""

    def each(batch: DataFrame, batch_id: int) -> None:
        post_host_alerts(batch, transport_factory, endpoint, log=f"{checkpoint}-delivered")

    return _start(alerts, each, checkpoint, available_now, trigger_seconds)
