"""Stream forms equal their batch jobs on bounded replays."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from rillet.operators.parsing import parse_exact_arity
from rillet.plans import hosts, items, views, visits
from rillet.streaming.alerts import alert_stream
from rillet.streaming.expiry import occurrence_query, read_occurrences
from rillet.streaming.jobs import parquet_stream
from rillet.streaming.sinks import append_files, run_to_end
from rillet.streaming.view_report import VIEW_LINES_SCHEMA, read_view_report, report_batch, run_view_report

LINE_SCHEMA = "line_no BIGINT, received_at TIMESTAMP, line STRING"


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_streaming_alerts_equal_batch(spark, root):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A made-up far-future line for a made-up host: it moves the watermark past every due time.
    spark.createDataFrame([(10**12, "2030-01-01 00:00:00", "sentinel,2030-01-01 00:00,RUNNING")],
                          "line_no long, received_at string, line string").select(
        "line_no", F.to_timestamp("received_at").alias("received_at"), "line").write.parquet(d + "/sentinel")
    lines = parquet_stream(spark, f"{root}/host_status_lines.parquet", LINE_SCHEMA).unionByName(
        parquet_stream(spark, d + "/sentinel", LINE_SCHEMA))
    accepted = parse_exact_arity(lines, hosts.HOST_FIELDS).where(F.col("reason").isNull())
    run_to_end(append_files(alert_stream(accepted), d + "/alerts", d + "/ck", available_now=True), 300)
    got = sorted(tuple(r) for r in spark.read.parquet(d + "/alerts").select("host", "armed_at", "alert_at", "message").collect())
    want = sorted(tuple(r) for r in hosts.host_failure_alerts(spark, root).collect())
    assert got == want and len(got) > 0


def test_stream_stream_parity_join(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "seq BIGINT, name STRING, id INT, arrived_at TIMESTAMP"
    stream = parquet_stream(spark, f"{root}/catalog_items.parquet", schema)
    run_to_end(append_files(items.parity_join(stream), d + "/joined", d + "/ck", available_now=True), 300)
    got = sorted(tuple(r) for r in spark.read.parquet(d + "/joined").collect())
    want = sorted(tuple(r) for r in items.item_parity_self_join(spark, root).collect())
    assert got == want


def test_consumer_stream_dedupes_and_decodes(spark, root):
    from rillet.plans import messages
    from rillet.streaming.jobs import KAFKA_RECORD_SCHEMA, decoded_stream

    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = parquet_stream(spark, f"{root}/kafka_messages.parquet", KAFKA_RECORD_SCHEMA)
    run_to_end(append_files(decoded_stream(records), d + "/out", d + "/ck", available_now=True), 300)
    got = sorted(tuple(r) for r in spark.read.parquet(d + "/out").collect())
    want = sorted(tuple(r) for r in messages.kafka_consume_decode(spark, root).collect())
    assert got == want


def test_view_report_stream_equals_batch_over_restarts(spark, root):
    """Batches of a third of the lines each, the last two after a restart."""
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = spark.read.parquet(f"{root}/view_lines.parquet").select("line_no", "line")
    cuts = lines.approxQuantile("line_no", [0.33, 0.66], 0.01)
    part = F.when(F.col("line_no") <= cuts[0], 0).when(F.col("line_no") <= cuts[1], 1).otherwise(2)
    for k in range(3):
        lines.where(part == k).coalesce(1).write.mode("append").parquet(d + "/lines")
        report = run_view_report(spark, d + "/lines", d + "/out", d + "/ck")
    want = sorted(tuple(r) for r in views.product_view_window_report(spark, root).collect())
    assert sorted(tuple(r) for r in report.collect()) == want
    closed = {tuple(r) for r in read_view_report(spark, d + "/out", flush=False).collect()}
    assert closed < set(want)
    rejects = spark.read.parquet(d + "/out/rejects").select("line_no", "line", "reason")
    assert sorted(map(tuple, rejects.collect())) == sorted(map(tuple, views.view_line_rejects(spark, root).collect()))


def test_view_report_stream_repeats_a_batch_and_skips_late_views(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up lines: the second batch starts with a view whose windows the first has closed.
    first = spark.createDataFrame([(1, "p,u,1,1000"), (2, "p,u,2,9000")], VIEW_LINES_SCHEMA)
    second = spark.createDataFrame([(3, "p,u,1,1500"), (4, "p,u,1,9500"), (5, "broken", )], VIEW_LINES_SCHEMA)
    for batch, n in ((first, 0), (second, 1), (second, 1), (second.limit(0), 2)):
        report_batch(batch, n, d)
    assert sorted((r.window_start, r.views) for r in read_view_report(spark, d).collect()) == [(0, 1), (8000, 1)]
    assert [r.window_start for r in read_view_report(spark, d, flush=False).collect()] == [0]


def test_inactivity_stream_reports_each_key_once_per_quiet_period(spark, data_dir):
    from rillet.plans import keyed
    from rillet.streaming.inactivity import inactivity_stream

    root = f"{data_dir}/sf0.001"
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "seq BIGINT, key STRING, value BIGINT, ts_ms BIGINT, arrived_at TIMESTAMP"
    # A made-up row for a made-up key, far in the future: it moves the watermark past every deadline.
    spark.createDataFrame([(10**12, "~end", None, 4102444800000, None)], schema).write.parquet(d + "/end")
    rows = parquet_stream(spark, f"{root}/keyed_values.parquet", schema).unionByName(parquet_stream(spark, d + "/end", schema))
    run_to_end(append_files(inactivity_stream(rows), d + "/out", d + "/ck", available_now=True), 300)
    got = sorted(tuple(r) for r in spark.read.parquet(d + "/out").where(F.col("key") != "~end").collect())
    # With every row in one micro-batch the watermark only moves at the end, so
    # each key reports once: its lifetime count at its last row.
    kv = keyed.keyed_values(spark, root)
    last = kv.groupBy("key").agg(F.max_by(F.struct("seq", "ts_ms"), "seq").alias("l"), F.count(F.lit(1)).alias("n"))
    want = sorted((r.key, r.l.seq, r.n, r.l.ts_ms) for r in last.collect())
    assert got == want


def test_inactivity_stream_per_record_equals_batch(spark):
    from rillet.operators.timers import inactivity_reports
    from rillet.streaming.inactivity import inactivity_stream

    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up keyed rows (seq, key, ts_ms) with quiet gaps of varying length.  Event times
    # ascend: the stream form drops rows already behind its watermark, the batch job does not.
    rows = [(1, "a", 1000), (2, "b", 2000), (3, "a", 4000), (4, "c", 15000), (5, "a", 16000), (6, "b", 17000),
            (7, "c", 30000), (8, "b", 31000), (9, "a", 32000), (10, "c", 45000), (11, "d", 100000)]
    schema = "seq BIGINT, key STRING, ts_ms BIGINT"
    for r in rows:  # one file per row, read one file per micro-batch
        spark.createDataFrame([r], schema).write.parquet(f"{d}/in/part-{r[0]:03d}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").option("recursiveFileLookup", "true").parquet(d + "/in")
    run_to_end(append_files(inactivity_stream(stream), d + "/out", d + "/ck", available_now=True), 600)
    got = sorted(tuple(r) for r in spark.read.parquet(d + "/out").collect())
    want = sorted(tuple(r) for r in inactivity_reports(spark.createDataFrame(rows, schema), "key", "ts_ms", "seq").collect())
    # The last row's key ends the input; its own report needs a later watermark, so compare the rest.
    assert [w for w in want if w[0] != "d"] == [g for g in got if g[0] != "d"]


def _visit_batches(spark, root, folder, parts=4):
    """Write url_visits as several files by seq range, read one file per micro-batch."""
    from rillet.plans import visits

    rows = visits.visits(spark, root)
    seqs = sorted(r.seq for r in rows.select("seq").collect())
    cuts = [seqs[i * len(seqs) // parts] for i in range(parts)] + [seqs[-1] + 1]
    for i in range(parts):
        rows.where((F.col("seq") >= cuts[i]) & (F.col("seq") < cuts[i + 1])).coalesce(1).write.parquet(f"{folder}/in/p{i}")
    schema = "seq BIGINT, user STRING, url STRING, visit_time TIMESTAMP"
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").parquet(f"{folder}/in"))


def test_changelog_streams_equal_batch_and_materialize(spark, data_dir):
    from rillet.plans import visits
    from rillet.streaming.changelogs import (
        apply_retraction_batch, count_changelog_stream, materialize_retractions, read_materialized)
    from rillet.streaming.sinks import merge_batch

    root = f"{data_dir}/sf0.001"
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    retract = count_changelog_stream(_visit_batches(spark, root, d))
    run_to_end(append_files(retract, d + "/retract", d + "/ck1", available_now=True), 300)
    got = sorted(tuple(r) for r in spark.read.parquet(d + "/retract").select("seq", "is_add", "user", "cnt").collect())
    want = sorted(tuple(r) for r in visits.retract_visit_counts(spark, root).collect())
    assert got == want

    upsert = count_changelog_stream(_visit_batches(spark, root, d + "/u"), retract=False)
    run_to_end(append_files(upsert, d + "/upsert", d + "/ck2", available_now=True), 300)
    got = sorted(tuple(r) for r in spark.read.parquet(d + "/upsert").select("seq", "user", "cnt").collect())
    assert got == sorted(tuple(r) for r in visits.upsert_visit_counts(spark, root).collect())

    changes = spark.readStream.schema("seq BIGINT, user STRING, cnt BIGINT, is_add BOOLEAN").parquet(d + "/retract")
    run_to_end(materialize_retractions(changes, d + "/table", d + "/ck3", available_now=True), 300)
    final = sorted(tuple(r) for r in read_materialized(spark, d + "/table").collect())
    assert final == sorted(tuple(r) for r in visits.visit_counts_per_user(spark, root).collect())
    # Replaying the last batch id rewrites its version from the same predecessor: nothing changes.
    from rillet.streaming.sinks import version_numbers
    last = version_numbers(spark, d + "/table")[-1]
    merge_batch(spark, spark.read.parquet(d + "/retract"), last, d + "/table", "user string, cnt bigint, mult bigint",
                apply_retraction_batch)
    assert sorted(tuple(r) for r in read_materialized(spark, d + "/table").collect()) == final


def _split_files(spark, df, folder, order, parts):
    keys = sorted(r[0] for r in df.select(order).collect())
    cuts = [keys[i * len(keys) // parts] for i in range(parts)] + [keys[-1] + 1]
    return [df.where((F.col(order) >= cuts[i]) & (F.col(order) < cuts[i + 1])) for i in range(parts)]


def test_merge_restart_does_not_double_count(spark, data_dir):
    from rillet.plans import views
    from rillet.streaming.jobs import merge_view_count_batches

    root = f"{data_dir}/sf0.001"
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pieces = _split_files(spark, views.product_views(spark, root), d, "seq", 4)
    for i, piece in enumerate(pieces[:2]):
        piece.coalesce(1).write.parquet(f"{d}/in/p{i}")
    merge_view_count_batches(spark, d + "/in", d + "/table", d + "/ck", max_files=1)
    for i, piece in enumerate(pieces[2:], start=2):  # more input arrives after the stop
        piece.coalesce(1).write.parquet(f"{d}/in/p{i}")
    final = merge_view_count_batches(spark, d + "/in", d + "/table", d + "/ck", max_files=1)
    assert sorted(final.collect()) == sorted(views.view_counts_upsert_by_product(spark, root).collect())


def test_consumer_restart_loses_and_repeats_nothing(spark, data_dir):
    from rillet.plans import messages
    from rillet.streaming.jobs import KAFKA_RECORD_SCHEMA, consume_to_files

    root = f"{data_dir}/odd"
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = messages.consumed_records(spark, root)
    pieces = _split_files(spark, records.withColumn("__n", F.unix_micros("timestamp")), d, "__n", 3)
    schema = KAFKA_RECORD_SCHEMA

    def run():
        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
                  .option("recursiveFileLookup", "true").parquet(d + "/in"))
        query = consume_to_files(stream, d + "/out", d + "/ck")
        query.processAllAvailable()
        query.stop()

    pieces[0].drop("__n").coalesce(1).write.parquet(f"{d}/in/p0")
    run()
    for i, piece in enumerate(pieces[1:], start=1):
        piece.drop("__n").coalesce(1).write.parquet(f"{d}/in/p{i}")
    run()
    got = sorted(tuple(r) for r in spark.read.parquet(d + "/out").collect())
    want = sorted(tuple(r) for r in messages.kafka_consume_decode(spark, root).collect())
    assert got == want


def test_stream_row_counter_counts_each_row_once(spark, data_dir):
    from rillet.plans import views
    from rillet.streaming.jobs import PRODUCT_VIEWS_SCHEMA, ObservedTotals, observed

    root = f"{data_dir}/sf0.001"
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    listener = ObservedTotals()
    spark.streams.addListener(listener)
    try:
        for _ in range(2):  # the second run restarts from the checkpoint and reads nothing new
            stream = observed(parquet_stream(spark, f"{root}/product_views.parquet", PRODUCT_VIEWS_SCHEMA), "row_counter")
            run_to_end(append_files(stream, d + "/out", d + "/ck", available_now=True), 300)
        spark.streams.awaitAnyTermination(1)
        import time

        deadline = time.time() + 10
        while listener.totals.get("row_counter.rows") is None and time.time() < deadline:
            time.sleep(0.2)
        assert listener.totals.get("row_counter.rows") == views.product_views(spark, root).count()
    finally:
        spark.streams.removeListener(listener)


def test_stream_lateness_classes_equal_batch(spark, data_dir):
    from rillet.plans import keyed
    from rillet.streaming.lateness import classify_lateness_stream

    root = f"{data_dir}/odd"
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, piece in enumerate(_split_files(spark, keyed.keyed_values(spark, root), d, "seq", 4)):
        piece.coalesce(1).write.parquet(f"{d}/in/p{i}")
    schema = "seq BIGINT, key STRING, value BIGINT, ts_ms BIGINT, arrived_at TIMESTAMP"
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
              .option("recursiveFileLookup", "true").parquet(d + "/in"))
    run_to_end(classify_lateness_stream(stream, d + "/out", d + "/carry", d + "/ck", available_now=True), 300)
    got = sorted((r.seq, r.wm, r["class"]) for r in spark.read.parquet(d + "/out").collect())
    want = sorted((r.seq, r.wm, r["class"]) for r in keyed.classified_values(spark, root).collect())
    assert got == want
    assert {c for _, _, c in got} == {"on_time", "allowed_late", "too_late"}


def test_update_mode_window_sums_single_batch(spark, data_dir):
    from rillet.plans import keyed
    from rillet.streaming.lateness import window_sums_update_stream

    root = f"{data_dir}/sf0.001"
    schema = "seq BIGINT, key STRING, value BIGINT, ts_ms BIGINT, arrived_at TIMESTAMP"
    stream = parquet_stream(spark, f"{root}/keyed_values.parquet", schema)
    query = (window_sums_update_stream(stream).writeStream.outputMode("update").format("memory")
             .queryName("window_sums_update").trigger(availableNow=True).start())
    run_to_end(query, 300)
    got = sorted(tuple(r) for r in spark.table("window_sums_update").collect())
    # In one micro-batch nothing is behind the watermark yet, so every row counts.
    rows = keyed.keyed_values(spark, root)
    want = rows.groupBy("key", (F.col("ts_ms") - F.pmod("ts_ms", F.lit(10000))).alias("window_start")).agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("total"))
    assert got == sorted((r.key, r.window_start, r.window_start + 10000, r.total) for r in want.collect())


class TimedStore:
    """Test key-value client: each SET is logged with the time it was made."""

    def __init__(self, folder):
        import os

        self.handle = open(os.path.join(folder, f"kv-{os.getpid()}-{id(self)}.jsonl"), "a", encoding="utf-8")

    def set(self, key, value):
        import json
        import time

        self.handle.write(json.dumps([time.time_ns(), key, value]) + "\n")

    def close(self):
        self.handle.close()

    @staticmethod
    def content(folder):
        import json
        import os

        writes = []
        for name in os.listdir(folder):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                writes += [json.loads(line) for line in fh]
        return {k: v for _, k, v in sorted(writes, key=lambda w: w[0])}


def test_key_value_stream_ends_with_last_writes(spark, data_dir):
    import os

    from rillet.plans import messages
    from rillet.streaming.delivery import key_value_stream
    from rillet.streaming.jobs import KAFKA_RECORD_SCHEMA
    root = f"{data_dir}/odd"
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = messages.consumed_records(spark, root)
    for i, piece in enumerate(_split_files(spark, records.withColumn("__n", F.unix_micros("timestamp")), d, "__n", 3)):
        piece.drop("__n").coalesce(1).write.parquet(f"{d}/in/p{i}")
    stream = (spark.readStream.schema(KAFKA_RECORD_SCHEMA).option("maxFilesPerTrigger", "1")
              .option("recursiveFileLookup", "true").parquet(d + "/in"))
    os.makedirs(d + "/store")
    run_to_end(key_value_stream(stream, lambda: TimedStore(d + "/store"), d + "/ck", available_now=True), 300)
    assert TimedStore.content(d + "/store") == {r.key: r.value for r in messages.kv_last_write_sink(spark, root).collect()}


def test_older_write_in_a_later_batch_changes_nothing(spark):
    import os
    from datetime import datetime

    from rillet.plans.messages import KEYED_JSON_TOPIC
    from rillet.streaming.delivery import key_value_stream
    from rillet.streaming.jobs import KAFKA_RECORD_SCHEMA
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(d + "/store")

    def arrive(*writes):
        rows = [{"key": k.encode(), "value": v.encode(), "topic": KEYED_JSON_TOPIC, "partition": 0, "offset": offset,
                 "timestamp": datetime(2026, 3, 1, hour), "timestampType": 0} for k, v, hour, offset in writes]
        spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(d + "/in")
        stream = spark.readStream.schema(KAFKA_RECORD_SCHEMA).parquet(d + "/in")
        run_to_end(key_value_stream(stream, lambda: TimedStore(d + "/store"), d + "/ck", available_now=True), 300)
        return TimedStore.content(d + "/store")

    assert arrive(("a", "new", 9, 5), ("b", "first", 2, 1)) == {"a": "new", "b": "first"}
    # The stream restarts here; "a" then gets a write that is older than the stored one.
    assert arrive(("a", "old", 3, 2), ("b", "second", 4, 3)) == {"a": "new", "b": "second"}


def test_alert_delivery_stream_posts_every_alert(spark, data_dir):
    import json
    import os

    from rillet.streaming.delivery import alert_delivery_stream
    from test_sinks import FileTransport

    root = f"{data_dir}/sf0.001"
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A made-up far-future line for a made-up host: it moves the watermark past every due time.
    spark.createDataFrame([(10**12, "2030-01-01 00:00:00", "sentinel,2030-01-01 00:00,RUNNING")],
                          "line_no long, received_at string, line string").select(
        "line_no", F.to_timestamp("received_at").alias("received_at"), "line").write.parquet(d + "/sentinel")
    lines = parquet_stream(spark, f"{root}/host_status_lines.parquet", LINE_SCHEMA).unionByName(
        parquet_stream(spark, d + "/sentinel", LINE_SCHEMA))
    accepted = parse_exact_arity(lines, hosts.HOST_FIELDS).where(F.col("reason").isNull())
    os.makedirs(d + "/posts")
    query = alert_delivery_stream(alert_stream(accepted), lambda: FileTransport(d + "/posts"),
                                  "https://chat.invalid/hook", d + "/ck", available_now=True)
    run_to_end(query, 300)
    posts = []
    for name in os.listdir(d + "/posts"):
        with open(os.path.join(d + "/posts", name), encoding="utf-8") as fh:
            posts += [json.loads(line) for line in fh]
    assert len({p["key"] for p in posts}) == hosts.host_failure_alerts(spark, root).count() > 0


def test_changelog_stream_for_bank_status_counts(spark, data_dir):
    from rillet.operators.parsing import parse_typed_accounts
    from rillet.plans import accounts
    from rillet.streaming.changelogs import count_changelog_stream

    root = f"{data_dir}/odd"
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = parquet_stream(spark, f"{root}/account_lines.parquet", "line_no BIGINT, line STRING")
    records = parse_typed_accounts(lines).where(F.col("reason").isNull())
    changes = count_changelog_stream(records, key="bank", value="status", seq="line_no", out="count")
    run_to_end(append_files(changes, d + "/out", d + "/ck", available_now=True), 300)
    got = sorted(tuple(r) for r in spark.read.parquet(d + "/out").select("line_no", "is_add", "bank", "count").collect())
    want = sorted(tuple(r) for r in accounts.bank_status_count_changelog(spark, root).select(
        "line_no", "is_add", "bank", "count").collect())
    assert got == want


@pytest.mark.parametrize("table, keys, clock, job", [
    ("url_visits", ["user"], "visit_time", visits.ttl_occurrence_count),
    ("product_views", ["product_id", "user_name", "event_type", "event_time"], "arrived_at", views.first_seen_views),
])
def test_expiring_occurrences_equal_batch_over_restarts(spark, data_dir, table, keys, clock, job):
    root = f"{data_dir}/sf0.001"
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.read.parquet(f"{root}/{table}.parquet")
    cuts = rows.approxQuantile("seq", [0.4, 0.7], 0.01)
    part = F.when(F.col("seq") <= cuts[0], 0).when(F.col("seq") <= cuts[1], 1).otherwise(2)
    for k in range(3):
        rows.where(part == k).coalesce(1).write.mode("append").parquet(d + "/in")
        stream = spark.readStream.schema(rows.schema).parquet(d + "/in")
        run_to_end(occurrence_query(stream, d + "/out", d + "/ck", keys=keys, seq="seq", clock=clock, available_now=True))
    got = read_occurrences(spark, d + "/out")
    assert got.count() == rows.count()
    want = job(spark, root)
    got = got.where(F.col("user").isNotNull()) if table == "url_visits" else got.where("occurrence = 1")
    assert sorted(map(str, got.select(*want.columns).collect())) == sorted(map(str, want.collect()))
