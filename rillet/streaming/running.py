"""Running aggregates on a stream: each row's result carries on from all batches before.

The batch jobs scan a table in arrival order (``operators.ordered``).  Here the
same job runs on each micro-batch with a scan that adds what its keys had
reached.  These totals are a keyed table, of which a batch rewrites only the
parts that hold its keys; results go to ``rows/batch_id=<n>``.  A replayed
batch rewrites both from the version before, so results equal those of the
batch job wherever batches are cut and however often the query restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rillet.operators.ordered import Agg, continued_scan, ordered_scan
from rillet.streaming.keyed_table import merge_keyed_batch

#: A job over arriving rows; it gets the rows and the scan to use, which it calls once.
RunningJob = Callable[[DataFrame, Callable[..., DataFrame]], DataFrame]


def run_batch(batch: DataFrame, batch_id: int, out: str, job: RunningJob) -> None:
    """Write the results of one batch and what each of its keys has reached."""
    kept = []

    def scan(rows: DataFrame, keys: Sequence[str], order: Sequence[str], aggs: dict[str, Agg]) -> DataFrame:
        reached = StructType([f for f in ordered_scan(rows, keys, order, aggs).schema if f.name in {*keys, *aggs}])

        def merge(before: DataFrame, rows: DataFrame) -> DataFrame:
            found = continued_scan(rows, before, keys, order, aggs).persist()
            kept.append(found)
            at = lambda new: F.struct(F.lit(new), *[(F.col(c) if new else F.lit(None).cast(rows.schema[c].dataType)).alias(c) for c in order])
            totals = F.struct(*aggs).alias("totals")
            both = before.select(*keys, at(0).alias("at"), totals).union(found.select(*keys, at(1).alias("at"), totals))
            latest = both.groupBy(*keys).agg(F.max_by("totals", "at").alias("totals"))
            return latest.select(*keys, "totals.*").select(*reached.names)

        merge_keyed_batch(rows, batch_id, f"{out}/totals", reached, keys, merge)
        return kept[0]

    job(batch, scan).write.mode("overwrite").parquet(f"{out}/rows/batch_id={batch_id}")
    kept[0].unpersist()


def running_query(stream: DataFrame, job: RunningJob, out: str, checkpoint: str, *, available_now: bool = False) -> StreamingQuery:
    """Start a running aggregate; rows of later batches must come later in the job's order."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, n: run_batch(batch, n, out, job))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_results(spark: SparkSession, out: str) -> DataFrame:
    """The results of all rows so far."""
    return spark.read.parquet(f"{out}/rows").drop("batch_id")
