"""Jobs over consumed message-bus records (``kafka_messages``).

``kafka_messages`` holds records as a consumer receives them, in the Kafka
source schema; the same functions apply to ``sources.kafka.kafka_stream``.
A record read twice (same topic, partition and offset) counts once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.parsing import parse_keyed_json, parse_view_lines
from rillet.operators.windows import explode_sliding_ms
from rillet.sources.kafka import decode_records, distinct_records, utf8_text
from rillet.sources.tables import read_table

KEYED_JSON_TOPIC = "keyed_json"
VIEWS_TOPIC = "product_views"


def consumed_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "kafka_messages")


def kafka_consume_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct record decoded as UTF-8 and formatted as a key-value line."""
    return decode_records(distinct_records(consumed_records(spark, root)))


def records_from_offsets(records: DataFrame, topic: str, offsets: Mapping[int, int] | None = None,
                         default_start: int | None = None) -> DataFrame:
    """Records of ``topic`` at or after their partition's starting offset.

    ``offsets`` maps partition to start; partitions without a start give
    nothing.  ``default_start`` instead starts every partition at one offset.
    The offsets table has one row per listed partition, so it is broadcast.
    """
    rows = records.where(F.col("topic") == topic)
    if offsets is None:
        if default_start is None:
            raise ValueError("give offsets or default_start")
        return rows.where(F.col("offset") >= default_start)
    starts = records.sparkSession.createDataFrame(
        [(int(p), int(o)) for p, o in offsets.items()], "partition int, __start bigint"
    )
    return rows.join(F.broadcast(starts), "partition").where(F.col("offset") >= F.col("__start")).drop("__start")


def kafka_resume_from_offsets(spark: SparkSession, root: str, topic: str = KEYED_JSON_TOPIC,
                              offsets: Mapping[int, int] | None = None, default_start: int = 10) -> DataFrame:
    """Records of one topic resumed from per-partition offsets (default: 10 everywhere), decoded."""
    rows = records_from_offsets(consumed_records(spark, root), topic, offsets,
                                default_start if offsets is None else None)
    decoded = decode_records(rows.dropDuplicates(["partition", "offset"]))
    return decoded.select("partition", "offset", "timestamp", "key_text", "value_text")


def last_writes(records: DataFrame, topic: str = KEYED_JSON_TOPIC) -> DataFrame:
    """Final content of a key-value store fed the topic's records in
    (timestamp, partition, offset) order: each key's last value.

    A record read twice is an identical row, so it cannot change the winner;
    no separate de-duplication shuffle is needed.
    """
    rows = records.where(
        (F.col("topic") == topic) & F.col("key").isNotNull() & F.col("value").isNotNull()
    ).select(utf8_text("key").alias("key"), utf8_text("value").alias("value"), "partition", "offset", "timestamp")
    last = rows.groupBy("key").agg(
        F.max_by(F.struct("value", "partition", "offset"), F.struct("timestamp", "partition", "offset")).alias("w")
    )
    return last.select("key", F.col("w.value").alias("value"), F.col("w.partition").alias("partition"),
                       F.col("w.offset").alias("offset"))


def kv_last_write_sink(spark: SparkSession, root: str) -> DataFrame:
    """The key-value store's content after writing every keyed JSON record, last write wins.

    ``sources.delivery.write_key_values`` performs the writes with one client
    per task; because each key is written once with its final value, replays
    leave the store unchanged.
    """
    return last_writes(consumed_records(spark, root))


def consumer_offset_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and partition, where the consumer stands and how many records it read again or missed."""
    offsets = consumed_records(spark, root).groupBy("topic", "partition", "offset").agg(F.count("*").alias("reads"))
    ends = offsets.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("next_offset"), F.count("*").alias("records"), F.sum(F.col("reads") - 1).alias("rereads")
    )
    return ends.withColumn("missing", F.col("next_offset") - F.col("first_offset") - F.col("records"))


CONSUMER_OFFSET_AUDIT_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS next_offset, count(DISTINCT "offset") AS records,
       count(*) - count(DISTINCT "offset") AS rereads, max("offset") + 1 - min("offset") - count(DISTINCT "offset") AS missing
FROM kafka_messages GROUP BY 1, 2
"""


# ---------------------------------------------------------------- keyed JSON table

def keyed_json_changes(records: DataFrame, topic: str = KEYED_JSON_TOPIC) -> DataFrame:
    """The topic's keyed records with their typed fields, ``deleted`` (a null value) and the ``reason`` of rejected values."""
    rows = records.where((F.col("topic") == topic) & F.col("key").isNotNull()).select(
        utf8_text("key").alias("key"), utf8_text("value").alias("value"), "timestamp", "partition", "offset"
    )
    return parse_keyed_json(rows).withColumn("deleted", F.col("value").isNull())


def last_changes(changes: DataFrame) -> DataFrame:
    """Each key's last change by timestamp, partition and offset; rejected values change nothing."""
    if "reason" in changes.columns:
        changes = changes.where("reason IS NULL")
    row = F.struct("id", "ip", "date_text", "deleted", "timestamp", "partition", "offset")
    return changes.groupBy("key").agg(F.max_by(row, F.struct("timestamp", "partition", "offset")).alias("row")).select("key", "row.*")


def keyed_json_upsert_table(spark: SparkSession, root: str) -> DataFrame:
    """The typed table that keyed JSON messages leave: a message replaces its key's row, an empty one deletes it."""
    last = last_changes(keyed_json_changes(consumed_records(spark, root)))
    return last.where("NOT deleted").select("key", "id", "ip", "date_text", "partition", "offset")


def keyed_json_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Keyed JSON messages that change nothing, with the reason."""
    rejected = keyed_json_changes(consumed_records(spark, root)).where("reason IS NOT NULL")
    return rejected.select("partition", "offset", "key", "value", "reason").dropDuplicates(["partition", "offset"])


def kafka_views_sliding_counts(spark: SparkSession, root: str, size_ms: int = 3000, slide_ms: int = 2000) -> DataFrame:
    """Views per product in 3 s windows sliding by 2 s from view messages; no row is dropped as late."""
    records = distinct_records(
        consumed_records(spark, root).where((F.col("topic") == VIEWS_TOPIC) & F.col("value").isNotNull())
    )
    parsed = parse_view_lines(records.select(utf8_text("value").alias("line")))
    views = parsed.where(F.col("reason").isNull() & (F.col("event_type") == 1))
    windows = explode_sliding_ms(views.select("product_id", "event_time"), "event_time", size_ms, slide_ms)
    counted = windows.groupBy("product_id", "window_start").agg(F.count(F.lit(1)).alias("views"))
    return counted.select("product_id", "window_start", (F.col("window_start") + F.lit(size_ms)).alias("window_end"),
                          "views")
