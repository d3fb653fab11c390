"""Tables that a feed of text lines is loaded into batch by batch.

Rejected lines go to ``rejects/batch_id=<n>`` with the reason.  A replayed batch
writes what it wrote before, so a restarted load neither loses nor repeats
lines.  Later batches must hold later lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.operators.parsing import ACCOUNT_FIELDS, parse_exact_arity, parse_view_lines
from rillet.plans.accounts import record_versions
from rillet.plans.views import unique_views
from rillet.streaming.keyed_table import merge_keyed_batch, read_keyed_table
from rillet.streaming.sinks import earlier_batches, run_batches

VIEW_TABLE_SCHEMA = "line_no BIGINT, product_id STRING, user_name STRING, event_type INT, event_time BIGINT, day DATE"
HISTORY_SCHEMA = (
    "id STRING, version BIGINT, bid STRING, real_name STRING, id_card_number STRING, id_card_front STRING, status STRING, bank STRING, "
    "from_line BIGINT, to_line BIGINT"
)


def write_rejects(parsed: DataFrame, batch_id: int, out: str) -> None:
    rejects = parsed.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    rejects.write.mode("overwrite").parquet(f"{out}/rejects/batch_id={batch_id}")


def load_views(batch: DataFrame, batch_id: int, out: str) -> None:
    """Add the views of a batch of lines that the table does not hold yet, divided by day.

    Copies of a view have the same day, so only the batch's days are read.
    """
    parsed = parse_view_lines(batch.select("line_no", "line"))
    write_rejects(parsed, batch_id, out)
    views = unique_views(parsed).persist()
    days = [r[0] for r in views.select(F.unix_date("day")).distinct().collect()]
    in_days = F.unix_date("day").isin([d for d in days if d is not None])
    held = earlier_batches(batch.sparkSession, f"{out}/views", VIEW_TABLE_SCHEMA, batch_id)
    held = held.where(in_days | F.col("day").isNull() if None in days else in_days)
    new = views.join(held, ["product_id", "user_name", "event_type", "event_time"], "left_anti")
    # Few files for each day, but a day with most of the batch is written by many tasks.
    new.select(views.columns).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{out}/views/batch_id={batch_id}")
    views.unpersist()


def read_views(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(VIEW_TABLE_SCHEMA + ", batch_id BIGINT").parquet(f"{out}/views").drop("batch_id")


def load_account_history(batch: DataFrame, batch_id: int, out: str) -> None:
    """Merge a batch of account lines into the table of all record versions; only the parts with its ids are rewritten."""
    parsed = parse_exact_arity(batch.select("line_no", "line"), ACCOUNT_FIELDS)
    write_rejects(parsed, batch_id, out)

    def merge(held: DataFrame, records: DataFrame) -> DataFrame:
        known = held.select(*ACCOUNT_FIELDS, F.col("from_line").alias("line_no"))
        return record_versions(known.union(records))

    records = parsed.where(F.col("reason").isNull()).select(*ACCOUNT_FIELDS, "line_no")
    merge_keyed_batch(records, batch_id, f"{out}/history", HISTORY_SCHEMA, ["id"], merge)


def read_account_history(spark: SparkSession, out: str) -> DataFrame:
    return read_keyed_table(spark, f"{out}/history", HISTORY_SCHEMA)


def view_load_query(lines: DataFrame, out: str, checkpoint: str, *, available_now: bool = False) -> StreamingQuery:
    """Start loading a stream of ``line_no`` and ``line`` into the view table."""
    return run_batches(lines, checkpoint, lambda batch, n: load_views(batch, n, out), available_now=available_now)


def account_load_query(lines: DataFrame, out: str, checkpoint: str, *, available_now: bool = False) -> StreamingQuery:
    """Start loading a stream of ``line_no`` and ``line`` into the account history."""
    return run_batches(lines, checkpoint, lambda batch, n: load_account_history(batch, n, out), available_now=available_now)
