"""Message-bus records read more than once count once, with little state.

What has been read is kept as ranges of offsets for each topic and partition.
A consumer reads offsets in order, so there are few ranges however many records
came, and a range grows when the records next to it arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.sources.kafka import RECORD_ID, decode_records
from rillet.streaming.sinks import merge_batch, read_latest, read_version, run_batches, version_numbers

RANGE_SCHEMA = "topic string, partition int, first bigint, last bigint"
#: Offsets of a partition that one task joins into ranges.
BLOCK = 1 << 20


def offset_ranges(records: DataFrame) -> DataFrame:
    """Longest runs of consecutive offsets within blocks of ``BLOCK``."""
    place = [F.col("topic"), F.col("partition"), F.floor(F.col("offset") / BLOCK).alias("block")]
    offsets = records.select(*place, "offset").distinct()
    run = F.col("offset") - F.row_number().over(Window.partitionBy("topic", "partition", "block").orderBy("offset"))
    runs = offsets.withColumn("run", run).groupBy("topic", "partition", "block", "run")
    return runs.agg(F.min("offset").alias("first"), F.max("offset").alias("last")).select("topic", "partition", "first", "last")


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that touch or overlap as one."""
    order = Window.partitionBy("topic", "partition").orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = ranges.withColumn("opens", F.coalesce((F.col("first") > reach + 1).cast("int"), F.lit(0)))
    groups = opens.withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = groups.groupBy("topic", "partition", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return joined.drop("run")


def unread(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each record outside the ranges, once."""
    lists = ranges.groupBy("topic", "partition").agg(F.collect_list(F.struct("first", "last")).alias("read"))
    found = records.dropDuplicates(list(RECORD_ID)).join(lists, ["topic", "partition"], "left")
    known = F.coalesce(F.exists("read", lambda r: F.col("offset").between(r["first"], r["last"])), F.lit(False))
    return found.where(~known).select(records.columns)


def consume_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Decode the new records of a batch into ``lines/batch_id=<n>`` and note their offsets."""
    spark = batch.sparkSession
    earlier = [v for v in version_numbers(spark, f"{out}/offsets") if v < batch_id]
    held = read_version(spark, f"{out}/offsets", earlier[-1], RANGE_SCHEMA) if earlier else spark.createDataFrame([], RANGE_SCHEMA)
    decode_records(unread(batch, held)).write.mode("overwrite").parquet(f"{out}/lines/batch_id={batch_id}")
    merge_batch(spark, batch, batch_id, f"{out}/offsets", RANGE_SCHEMA, lambda held, batch: joined_ranges(held.union(offset_ranges(batch))).coalesce(1))


def consumer_query(records: DataFrame, out: str, checkpoint: str, *, available_now: bool = False) -> StreamingQuery:
    """Start the consumer on a stream of bus records."""
    return run_batches(records, checkpoint, lambda batch, n: consume_batch(batch, n, out), available_now=available_now)


def read_lines(spark: SparkSession, out: str) -> DataFrame:
    """All decoded lines."""
    return spark.read.parquet(f"{out}/lines").drop("batch_id")


def read_offsets(spark: SparkSession, out: str) -> DataFrame:
    """The ranges of offsets read so far."""
    return read_latest(spark, f"{out}/offsets", RANGE_SCHEMA)
