"""Tables with one row per key that a stream changes batch by batch.

Rows are dealt by a hash of their key into a fixed number of parts.  A batch
reads and rewrites only the parts that hold its keys; all other parts keep
their files.  ``versions/v=<batch id>`` lists which batch wrote each part last,
so every version is a whole snapshot and a replayed batch, which starts from
the version before its own, changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.streaming.sinks import exists, read_version, version_numbers

PARTS = 64
VERSION_SCHEMA = "part int, written_by bigint, parts int"


def part_of(keys: Sequence[str], parts: int) -> Column:
    """The part that a key belongs to; null keys have one too."""
    return F.pmod(F.xxhash64(F.lit(0), *keys), F.lit(parts)).cast("int")


def part_versions(spark: SparkSession, path: str, before: int | None = None) -> tuple[dict[int, int], int | None]:
    """The batch that wrote each part last, and the number of parts; up to the latest version, or the one before ``before``."""
    versions = [v for v in version_numbers(spark, f"{path}/versions") if before is None or v < before]
    rows = read_version(spark, f"{path}/versions", versions[-1], VERSION_SCHEMA).collect() if versions else []
    return {r.part: r.written_by for r in rows if r.part is not None}, rows[0].parts if rows else None


def read_parts(spark: SparkSession, path: str, schema, versions: dict[int, int]) -> DataFrame:
    files = [f"{path}/parts/v={version}/part={part}" for part, version in sorted(versions.items())]
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def read_keyed_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows after the latest finished batch; none before the first."""
    return read_parts(spark, path, schema, part_versions(spark, path)[0])


def merge_keyed_batch(batch: DataFrame, batch_id: int, path: str, schema, keys: Sequence[str],
                      merge: Callable[[DataFrame, DataFrame], DataFrame], parts: int = PARTS) -> None:
    """Apply a batch to the table: ``merge(current, batch)`` gives the new rows of the parts that the batch touches.

    ``current`` holds these parts' rows.  What ``merge`` leaves out is deleted.
    The number of parts is fixed by the table's first batch.
    """
    spark = batch.sparkSession
    held, known = part_versions(spark, path, batch_id)
    parts = known or parts
    touched = [r[0] for r in batch.select(part_of(keys, parts)).distinct().collect()]
    current = read_parts(spark, path, schema, {p: held[p] for p in touched if p in held})
    written = f"{path}/parts/v={batch_id}"
    merged = merge(current, batch).withColumn("part", part_of(keys, parts))
    merged.repartition("part").write.mode("overwrite").partitionBy("part").parquet(written)
    now = {p: v for p, v in held.items() if p not in touched} | {p: batch_id for p in touched if exists(spark, f"{written}/part={p}")}
    # An empty table still has a version, which tells its number of parts.
    rows = [(p, v, parts) for p, v in now.items()] or [(None, None, parts)]
    spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/versions/v={batch_id}")
