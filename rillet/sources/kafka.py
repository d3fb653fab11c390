"""Kafka as a source and a sink, plus decoding of consumed records.

A consumed record has the Kafka source schema: ``key`` and ``value`` (binary),
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``.  The
decoders work on any DataFrame of that shape, a live stream or a stored copy.
The connector itself (``spark-sql-kafka``) must be on the cluster's classpath.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_ID = ("topic", "partition", "offset")


def starting_offsets_json(offsets: Mapping[str, Mapping[int, int]]) -> str:
    """``{"topic": {"0": 10, ...}}`` for the ``startingOffsets`` option."""
    return json.dumps({t: {str(p): int(o) for p, o in parts.items()} for t, parts in offsets.items()})


def kafka_stream(spark: SparkSession, servers: str, topics: Iterable[str], starting: str = "earliest",
                 **options: str) -> DataFrame:
    """Subscribe to ``topics``; ``starting`` is ``earliest``, ``latest`` or a
    per-partition offsets JSON.  Progress lives in the query's checkpoint, so a
    restarted query resumes where it stopped."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
        .option("failOnDataLoss", "true")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def kafka_batch(spark: SparkSession, servers: str, topics: Iterable[str], starting: str = "earliest",
                ending: str = "latest") -> DataFrame:
    """Read a bounded range of ``topics`` as a batch DataFrame."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
        .option("endingOffsets", ending)
        .load()
    )


def utf8_text(col: Column | str) -> Column:
    """Bytes as UTF-8 text; invalid sequences become U+FFFD, null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): a record read twice counts once."""
    return records.dropDuplicates(list(RECORD_ID))


def decode_records(records: DataFrame) -> DataFrame:
    """Decoded records with ``key_text``/``value_text`` and the key-value text line
    ``key<key>  value:<value>`` (a null part written as ``null``)."""
    key_text = utf8_text("key")
    value_text = utf8_text("value")
    line = F.concat(F.lit("key"), F.coalesce(key_text, F.lit("null")), F.lit("  value:"),
                    F.coalesce(value_text, F.lit("null")))
    return records.select(
        "topic", "partition", "offset", "timestamp", F.col("timestampType").alias("timestamp_type"),
        key_text.alias("key_text"), value_text.alias("value_text"), line.alias("line"),
    )


def write_kafka(messages: DataFrame, servers: str, topic: str | None = None) -> None:
    """Publish ``key``/``value`` (and optionally ``topic``/``timestamp``) rows; at least once."""
    writer = messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic:
        writer = writer.option("topic", topic)
    writer.save()


def kafka_stream_sink(messages: DataFrame, servers: str, checkpoint: str, topic: str | None = None,
                      trigger_seconds: int = 5):
    """Start a streaming Kafka sink with a checkpoint; returns the query."""
    writer = (
        messages.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{trigger_seconds} seconds")
    )
    if topic:
        writer = writer.option("topic", topic)
    return writer.start()
