"""Structured Streaming forms of the jobs.

Streams read files (or Kafka, see ``sources.kafka``) with a declared schema,
apply the same column logic as the batch jobs, and write through checkpointed
sinks.  Micro-batches replace per-record processing: a stream's watermark
advances between batches, so per-record lateness rules that the batch jobs
compute exactly are approximated by Spark's batch-granular watermark here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from rillet.plans.views import merge_view_counts, view_counts
from rillet.session import scratch_path
from rillet.sources.kafka import RECORD_ID, decode_records
from rillet.sources.tables import table_path
from rillet.streaming.keyed_table import merge_keyed_batch, read_keyed_table
from rillet.streaming.sinks import append_files, is_file, run_batches, run_to_end

PRODUCT_VIEWS_SCHEMA = (
    "seq BIGINT, product_id STRING, user_name STRING, event_type INT, event_time BIGINT, arrived_at TIMESTAMP"
)
VIEW_COUNTS_SCHEMA = "product_id STRING, views BIGINT, last_seq BIGINT"
KAFKA_RECORD_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"
)


def parquet_stream(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    """A stream over a parquet folder (files at any depth), or over one
    parquet file (its folder, filtered to that file name), with a declared
    schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.option("recursiveFileLookup", "true").parquet(path)


# ---------------------------------------------------------------- append-only file sink

def write_views_append(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
    """Copy the product view stream, insert-only, to a checkpointed parquet sink."""
    stream = parquet_stream(spark, source, PRODUCT_VIEWS_SCHEMA)
    run_to_end(append_files(stream, sink, checkpoint, available_now=True))


def append_sink_views(spark: SparkSession, root: str, sink: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """The product view stream written insert-only to a checkpointed file sink, read back."""
    sink = sink or scratch_path(spark, "views-append")
    checkpoint = checkpoint or sink + "-checkpoint"
    write_views_append(spark, table_path(root, "product_views"), sink, checkpoint)
    return spark.read.schema(PRODUCT_VIEWS_SCHEMA).parquet(sink)


APPEND_SINK_VIEWS_SQL = "SELECT seq, product_id, user_name, event_type, event_time, arrived_at FROM product_views"


# ---------------------------------------------------------------- per-batch merges

def merge_view_count_batches(spark: SparkSession, source: str, table: str, checkpoint: str,
                             max_files: int | None = None) -> DataFrame:
    """Per-product view counts merged batch by batch; only the parts of the table that hold a batch's products are rewritten."""
    stream = parquet_stream(spark, source, PRODUCT_VIEWS_SCHEMA, max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_keyed_batch(view_counts(batch), batch_id, table, VIEW_COUNTS_SCHEMA, ["product_id"], merge_view_counts)

    run_to_end(run_batches(stream, checkpoint, merge, available_now=True))
    return read_keyed_table(spark, table, VIEW_COUNTS_SCHEMA)


# ---------------------------------------------------------------- message-bus consumer

def decoded_stream(records: DataFrame) -> DataFrame:
    """Decode consumed records; a record read twice counts once, however late or old it is.

    The state holds the topic, partition and offset of every record read; a
    consumer that runs for long is better off with ``streaming.offsets``.
    """
    return decode_records(records.dropDuplicates(list(RECORD_ID)))


def consume_to_files(records: DataFrame, sink: str, checkpoint: str, trigger_seconds: int = 5):
    """Start the consumer: decoded lines to a checkpointed parquet sink every few seconds."""
    return append_files(decoded_stream(records), sink, checkpoint, trigger_seconds=trigger_seconds)


# ---------------------------------------------------------------- job-wide counters on streams

def observed(stream: DataFrame, name: str, column: str = "rows") -> DataFrame:
    """Rows pass through unchanged while a named observation counts them per micro-batch."""
    return stream.observe(name, F.count(F.lit(1)).alias(column))


class ObservedTotals(StreamingQueryListener):
    """Sums named observations over the progress events of every query.

    Each micro-batch reports its own rows once it commits, so a restarted
    query adds only what it newly reads.
    """

    def __init__(self):
        self.totals: dict[str, int] = {}

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        for name, row in (event.progress.observedMetrics or {}).items():
            for field, value in row.asDict().items():
                key = f"{name}.{field}"
                self.totals[key] = self.totals.get(key, 0) + int(value or 0)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass
