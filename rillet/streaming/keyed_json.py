"""A typed table kept from keyed JSON messages: each message replaces its key's row, an empty one deletes it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.plans.messages import KEYED_JSON_TOPIC, keyed_json_changes, last_changes
from rillet.streaming.keyed_table import merge_keyed_batch, read_keyed_table

#: The table also keeps when each key last changed, deleted ones included, so that an older change read later does nothing.
TABLE_SCHEMA = "key string, id bigint, ip string, date_text string, deleted boolean, timestamp timestamp, partition int, offset bigint"
REJECT_COLUMNS = ("key", "value", "reason", "timestamp", "partition", "offset")


def apply_messages(records: DataFrame, batch_id: int, out: str, topic: str = KEYED_JSON_TOPIC) -> None:
    """Apply a batch of records to the table; rejected values go to ``rejects/batch_id=<n>``."""
    changes = keyed_json_changes(records, topic).persist()
    changes.where("reason IS NOT NULL").select(*REJECT_COLUMNS).write.mode("overwrite").parquet(f"{out}/rejects/batch_id={batch_id}")
    merge_keyed_batch(
        last_changes(changes), batch_id, f"{out}/table", TABLE_SCHEMA, ["key"], lambda current, batch: last_changes(current.unionByName(batch))
    )
    changes.unpersist()


def keyed_json_query(records: DataFrame, out: str, checkpoint: str, *, topic: str = KEYED_JSON_TOPIC, available_now: bool = False) -> StreamingQuery:
    """Start keeping the table from a stream of records."""
    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, n: apply_messages(batch, n, out, topic))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_keyed_json(spark: SparkSession, out: str) -> DataFrame:
    """The table after the latest finished batch."""
    return read_keyed_table(spark, f"{out}/table", TABLE_SCHEMA).where("NOT deleted").drop("deleted", "timestamp")
