"""Checkpointed streaming sinks.

* ``append_files``: insert-only rows to a parquet file sink.  The sink's own
  metadata log records which files each micro-batch committed, so a stopped
  and restarted query neither loses nor repeats rows.
* ``versioned_merge``: per micro-batch, merge the batch into the current
  table and write the result as version ``v=<batch_id>``.  A replayed batch
  recomputes the same version from the same predecessor and overwrites it, so
  applying a batch twice changes nothing.  Readers take the latest version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

VERSION_PREFIX = "v="


def append_files(stream: DataFrame, path: str, checkpoint: str, *, trigger_seconds: int | None = None,
                 available_now: bool = False, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Start an append-mode parquet file sink with a checkpoint."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return fs.exists(hpath)


def version_numbers(spark: SparkSession, path: str) -> list[int]:
    """Committed versions under ``path`` (folders ``v=<n>`` holding ``_SUCCESS``)."""
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    versions = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                versions.append(int(name[len(VERSION_PREFIX):]))
    return sorted(versions)


def read_version(spark: SparkSession, path: str, version: int, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{path}/{VERSION_PREFIX}{version}")


def read_latest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The latest committed version of a versioned table (empty if none)."""
    versions = version_numbers(spark, path)
    if not versions:
        return spark.createDataFrame([], schema)
    return read_version(spark, path, versions[-1], schema)


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, path: str, schema: str,
                merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Write version ``batch_id`` = merge(latest version before it, batch)."""
    earlier = [v for v in version_numbers(spark, path) if v < batch_id]
    current = read_version(spark, path, earlier[-1], schema) if earlier else spark.createDataFrame([], schema)
    merge(current, batch).write.mode("overwrite").parquet(f"{path}/{VERSION_PREFIX}{batch_id}")


def run_batches(stream: DataFrame, checkpoint: str, apply: Callable[[DataFrame, int], None], *, available_now: bool = False) -> StreamingQuery:
    """Start a stream that hands every micro-batch and its number to ``apply``, which must bear to be called again with the last one."""
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def earlier_batches(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """What the batches before ``batch_id`` wrote to their folders ``batch_id=<n>``."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch_id BIGINT").parquet(path).where(f"batch_id < {batch_id}").drop("batch_id")


def versioned_merge(stream: DataFrame, path: str, checkpoint: str, schema: str,
                    merge: Callable[[DataFrame, DataFrame], DataFrame], *, available_now: bool = False,
                    trigger_seconds: int | None = None) -> StreamingQuery:
    """Start a stream that merges every micro-batch into a versioned table."""

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, batch, batch_id, path, schema, merge)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish; with a time limit, stop it and fail beyond that."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
