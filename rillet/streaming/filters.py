"""Running distinct counts by a Bloom filter on a stream.

Each batch writes the bits that it sets first to ``bits/batch_id=<n>``; the
filter is all of them together and is never rewritten.  The counts carry on as
in ``streaming.running``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rillet.operators.distinct import first_setters, running_bloom_distinct
from rillet.streaming.running import run_batch
from rillet.streaming.sinks import earlier_batches, run_batches


def count_batch(batch: DataFrame, batch_id: int, out: str, keys: Sequence[str], value: str, seq: str,
                capacity: int = 10_000_000, fpp: float = 0.03) -> None:
    """Per row of the batch, how many values of its key the filter has judged new since the first batch."""
    spark = batch.sparkSession
    rows = batch.select(seq, *keys, value)
    setters = first_setters(rows, keys, value, seq, capacity, fpp)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in setters.schema)
    held = earlier_batches(spark, f"{out}/bits", schema, batch_id)
    path = f"{out}/bits/batch_id={batch_id}"
    setters.join(held, (setters["__k"].eqNullSafe(held["__k"])) & (setters["__bit"] == held["__bit"]), "left_anti").write.mode("overwrite").parquet(path)
    new = spark.read.schema(schema).parquet(path)
    run_batch(rows, batch_id, out, lambda rows, scan: running_bloom_distinct(rows, keys, value, seq, setters=new, scan=scan))


def distinct_query(stream: DataFrame, out: str, checkpoint: str, keys: Sequence[str], value: str, seq: str,
                   capacity: int = 10_000_000, fpp: float = 0.03, *, available_now: bool = False) -> StreamingQuery:
    """Start the counts; rows of later batches must have greater ``seq``.  ``running.read_results`` reads them."""
    return run_batches(stream, checkpoint, lambda batch, n: count_batch(batch, n, out, keys, value, seq, capacity, fpp), available_now=available_now)
