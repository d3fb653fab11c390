"""The users with the fewest visits, kept up to date on a stream.

Each batch updates the counts of its users, then the whole list is taken anew
and compared with the one before: ``lists/v=<batch id>`` holds the list and
``changes/batch_id=<batch id>`` the rows that left it and came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.plans.visits import LOWEST_LIMIT, lowest_counts, visit_counts
from rillet.streaming.keyed_table import merge_keyed_batch, read_keyed_table
from rillet.streaming.sinks import merge_batch, read_latest, read_version, run_batches, version_numbers

COUNT_SCHEMA = "user string, cnt bigint"
LIST_SCHEMA = "position int, user string, cnt bigint"


def update_lowest(batch: DataFrame, batch_id: int, out: str, n: int = LOWEST_LIMIT) -> None:
    """Add a batch of visits to the counts and write the new list and its changes."""
    spark = batch.sparkSession

    def add(held: DataFrame, visits: DataFrame) -> DataFrame:
        return held.union(visit_counts(visits)).groupBy("user").agg(F.sum("cnt").alias("cnt"))

    merge_keyed_batch(batch, batch_id, f"{out}/counts", COUNT_SCHEMA, ["user"], add)
    counts = read_keyed_table(spark, f"{out}/counts", COUNT_SCHEMA)
    merge_batch(spark, counts, batch_id, f"{out}/lists", LIST_SCHEMA, lambda _, counts: lowest_counts(counts, n))
    now = read_version(spark, f"{out}/lists", batch_id, LIST_SCHEMA).select("user", "cnt")
    earlier = [v for v in version_numbers(spark, f"{out}/lists") if v < batch_id]
    before = read_version(spark, f"{out}/lists", earlier[-1], LIST_SCHEMA).select("user", "cnt") if earlier else now.limit(0)
    changes = before.exceptAll(now).select(F.lit(False).alias("is_add"), "*").union(now.exceptAll(before).select(F.lit(True), "*"))
    changes.coalesce(1).write.mode("overwrite").parquet(f"{out}/changes/batch_id={batch_id}")


def lowest_query(visits: DataFrame, out: str, checkpoint: str, n: int = LOWEST_LIMIT, *, available_now: bool = False) -> StreamingQuery:
    """Start keeping the list for a stream of ``user`` and ``url``."""
    return run_batches(visits, checkpoint, lambda batch, k: update_lowest(batch, k, out, n), available_now=available_now)


def read_lowest(spark: SparkSession, out: str) -> DataFrame:
    """The list after the latest batch."""
    return read_latest(spark, f"{out}/lists", LIST_SCHEMA)
