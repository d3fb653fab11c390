"""Occurrence numbers with an expiring keyed state, on a stream.

Each micro-batch is numbered together with the last row of every key that has
not expired, by the same scans as the batch job, so results do not depend on
where batches are cut and a hot key is split as it is there.  The last rows are
kept in a table versioned by batch id and the numbered rows in
``rows/batch_id=<n>``; a replayed batch rewrites both from the version before.

Rows numbered 1 are those whose key is new or has been forgotten, so numbering
by a whole payload and keeping these drops re-sent rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from rillet.plans.visits import numbers_since_expiry
from rillet.streaming.sinks import merge_batch


def number_batch(batch: DataFrame, batch_id: int, out: str, *, keys: Sequence[str], seq: str, clock: str,
                 ttl_hours: int = 24) -> None:
    """Number one batch's rows and keep the last row of each key that can still count."""
    spark = batch.sparkSession
    kept = [*keys, seq, clock]
    state = StructType([*batch.select(*kept).schema]).add("occurrence", LongType())
    numbered = StructType([*batch.schema]).add("occurrence", LongType())
    rows_path = f"{out}/rows/batch_id={batch_id}"

    def merge(last: DataFrame, rows: DataFrame) -> DataFrame:
        earlier = last.withColumnRenamed("occurrence", "__so_far")
        both = rows.unionByName(earlier, allowMissingColumns=True)
        found = numbers_since_expiry(both, keys, seq, clock, ttl_hours, so_far="__so_far")
        found.where(F.col("__so_far").isNull()).select(*numbered.names).write.mode("overwrite").parquet(rows_path)
        seen = last.unionByName(spark.read.schema(numbered).parquet(rows_path).select(*state.names))
        latest = seen.groupBy(*keys).agg(F.max(F.struct(seq, clock, "occurrence")).alias("__last")).select(*keys, "__last.*")
        now = seen.agg(F.max(clock)).first()[0]
        return latest.where(F.col(clock) > F.lit(now) - F.expr(f"INTERVAL {ttl_hours} HOURS"))

    merge_batch(spark, batch, batch_id, f"{out}/last", state, merge)


def occurrence_query(stream: DataFrame, out: str, checkpoint: str, *, keys: Sequence[str], seq: str, clock: str,
                     ttl_hours: int = 24, available_now: bool = False) -> StreamingQuery:
    """Start numbering a stream's rows per key; a key is forgotten ``ttl_hours`` after its last row.

    ``seq`` and ``clock`` must ascend together, also from batch to batch.  Null
    keys form a key of their own.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        number_batch(batch, batch_id, out, keys=keys, seq=seq, clock=clock, ttl_hours=ttl_hours)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_occurrences(spark: SparkSession, out: str) -> DataFrame:
    """All rows numbered so far."""
    return spark.read.parquet(f"{out}/rows").drop("batch_id")
