"""Streams that carry keyed state from batch to batch equal the batch jobs, over any cut, replay and restart."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rillet.operators.timers import periodic_totals
from rillet.plans import hosts, keyed, messages, words
from rillet.plans.shopping import bought_pairs
from rillet.streaming import keyed_json, periodic, running, timers
from rillet.streaming.jobs import KAFKA_RECORD_SCHEMA
from rillet.streaming.keyed_table import merge_keyed_batch, part_versions, read_keyed_table
from rillet.streaming.lateness import fire_windows
from rillet.streaming.sinks import run_to_end
from test_sinks import FileTransport


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def pieces(df, order, n):
    """Consecutive stretches of ``df``."""
    cuts = df.approxQuantile(order, [k / n for k in range(1, n)], 0.01)
    bounds = [float("-inf"), *cuts, float("inf")]
    return [df.where((F.col(order) > a) & (F.col(order) <= b)) for a, b in zip(bounds, bounds[1:])]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_keyed_table_rewrites_touched_parts_only(spark):
    d, schema = scratch(), "k string, v long"
    frame = lambda *r: spark.createDataFrame(r, schema)

    def merge(current, batch):
        """A null value deletes."""
        kept = current.join(batch.select("k"), "k", "left_anti")
        return kept.union(batch.where("v IS NOT NULL"))

    apply = lambda n, *r: merge_keyed_batch(frame(*r), n, d, schema, ["k"], merge, parts=8)
    apply(0, *[(f"k{i}", i) for i in range(40)])
    first, _ = part_versions(spark, d)
    assert set(first.values()) == {0} and len(first) > 4
    apply(1, ("k3", 33), ("k4", None))
    second, _ = part_versions(spark, d)
    assert 1 <= sum(v == 1 for v in second.values()) <= 2 and second.keys() == first.keys()
    wanted = {f"k{i}": i for i in range(40) if i != 4} | {"k3": 33}
    assert dict(rows(read_keyed_table(spark, d, schema))) == wanted
    apply(1, ("k3", 33), ("k4", None))
    assert dict(rows(read_keyed_table(spark, d, schema))) == wanted
    apply(2, *[(f"k{i}", None) for i in range(40)])
    assert read_keyed_table(spark, d, schema).count() == 0


@pytest.mark.parametrize(
    ("table", "order", "job"),
    [
        ("keyed_values", "seq", keyed.running_sums),
        ("word_lines", "line_no", words.running_counts),
    ],
)
def test_running_jobs_carry_on(spark, odd_root, table, order, job):
    df = spark.read.parquet(f"{odd_root}/{table}.parquet")
    if table == "word_lines":
        df = df.where(F.length("line") < 300)
    df = df.dropDuplicates([order])
    d = scratch()
    for n, piece in enumerate(pieces(df, order, 3)):
        running.run_batch(piece, n, d, job)
    running.run_batch(piece, n, d, job)
    assert rows(running.read_results(spark, d)) == rows(job(df))


def test_periodic_reports_equal_the_batch_job(spark, small_root):
    sums = keyed.salted_window_sums(spark, small_root).withColumn("n", F.unix_seconds("window_end"))
    d = scratch()
    cut = pieces(sums, "n", 4)
    for n, piece in enumerate(cut):
        batch = piece.withColumnRenamed("window_end", "at")
        periodic.report_batch(batch, n, d, last=n == len(cut) - 1)
        if n == 2:
            periodic.report_batch(batch, n, d)
    assert rows(periodic.read_reports(spark, d)) == rows(periodic_totals(sums, "key", "total", "window_end"))


def test_periodic_timers_are_due_without_new_rows(spark):
    at = lambda *r: spark.createDataFrame(r, "key string, s long, total long").select("key", F.timestamp_seconds("s").alias("at"), "total")
    d = scratch()
    found = []
    for n, batch in enumerate([at(("a", 10, 1)), at(("a", 30, 2)), at(("b", 50, 5)), at(("a", 80, 4)), at(("b", 200, 0))]):
        periodic.report_batch(batch, n, d)
        found.append([(r.key, r.period, int(r.report_at.timestamp()), r.total) for r in spark.read.parquet(f"{d}/reports/batch_id={n}").orderBy("key", "period").collect()])
    assert found == [[], [], [("a", 0, 40, 3)], [("b", 0, 80, 5)], [("a", 1, 70, 0), ("a", 2, 100, 4)]]


def test_periodic_totals_from_a_stream_of_raw_rows(spark):
    d = scratch()
    frame = lambda *r: spark.createDataFrame(r, "seq long, key string, value long, s long").select("seq", "key", "value", F.timestamp_seconds("s").alias("arrived_at"))
    stream = spark.readStream.schema(frame().schema).option("recursiveFileLookup", "true")
    for n, batch in enumerate([frame((1, "k", 1, 5), (2, "k", 2, 20)), frame((3, "k", 4, 70)), frame((4, "end", 0, 1000)), frame((5, "end", 0, 2000))]):
        batch.coalesce(1).write.parquet(f"{d}/in/{n}")
        sums = keyed.salted_sums(stream.parquet(f"{d}/in").withWatermark("arrived_at", "0 seconds"))
        run_to_end(periodic.periodic_query(sums, f"{d}/out", f"{d}/checkpoint", available_now=True), 300)
    found = periodic.read_reports(spark, f"{d}/out").where("key = 'k'").orderBy("period").collect()
    assert [(r.period, int(r.report_at.timestamp()), r.total) for r in found] == [(0, 40, 3), (1, 70, 0), (2, 100, 4)]


@pytest.mark.parametrize(
    ("table", "order", "step", "found", "job"),
    [
        ("keyed_values", "seq", fire_windows, "firings", keyed.keyed_window_sums_with_lateness),
        ("keyed_values", "seq", timers.inactivity_batch, "reports", keyed.inactivity_counts),
        ("host_status_lines", "line_no", timers.alert_batch, "alerts", hosts.host_failure_alerts),
    ],
)
def test_timers_and_late_rows_over_batches(spark, small_root, table, order, step, found, job):
    rows_ = hosts.host_lines(spark, small_root).where("reason IS NULL") if table == "host_status_lines" else keyed.keyed_values(spark, small_root)
    d = scratch()
    cut = pieces(rows_, order, 5)
    for n, piece in enumerate(cut):
        step(piece, n, d, last=n == len(cut) - 1)
        if n == 3:
            step(piece, n, d)
    wanted = job(spark, small_root).drop("message")
    assert rows(spark.read.parquet(f"{d}/{found}").select(*wanted.columns)) == rows(wanted)


def plain_table(records):
    """The table that keyed messages leave, with one dictionary."""
    table = {}
    for r in sorted(records, key=lambda r: (r.timestamp, r.partition, r.offset)):
        if r.topic != "keyed_json" or r.key is None:
            continue
        key = bytes(r.key).decode("utf-8", "replace")
        if r.value is None:
            table.pop(key, None)
            continue
        try:
            value = json.loads(bytes(r.value).decode("utf-8", "replace"))
        except ValueError:
            continue
        if not isinstance(value, dict):
            continue
        i, ip, date = (value.get(f) for f in ("id", "ip", "date"))
        if (i is None or type(i) is int and -(2**63) <= i < 2**63) and all(x is None or isinstance(x, str) for x in (ip, date)):
            table[key] = (i, ip, date, r.partition, r.offset)
    return table


def test_keyed_json_table_and_its_stream(spark, odd_root):
    records = messages.consumed_records(spark, odd_root)
    # Made-up messages: wrong kinds, text around the object, deletes.
    values = ['{"id": 1, "ip": "x", "more": [1]}', ' {"id": null}\n', '{"id": "1"}', '{"id": 1.5}', '{"ip": 3}', "[1]", "{", '{"id": 9223372036854775808}', None, "{}", '{"id":2} {}']
    made = spark.createDataFrame(
        [(f"m{i % 4}", v, i) for i, v in enumerate(values)] + [(f"n{i}", v, i + 100) for i, v in enumerate(values)], "k string, v string, n int"
    ).selectExpr(
        "encode(k, 'UTF-8') AS key", "encode(v, 'UTF-8') AS value", "'keyed_json' AS topic", "7 AS partition", "cast(n AS long) AS offset",
        "timestamp_seconds(2000000000 + n) AS timestamp", "0 AS timestampType",
    )
    records = records.unionByName(made)
    wanted = plain_table(records.collect())
    d = scratch()
    records.write.parquet(f"{d}/root/kafka_messages.parquet")
    as_dict = lambda df: {r.key: tuple(r[c] for c in ("id", "ip", "date_text", "partition", "offset")) for r in df.collect()}
    assert as_dict(messages.keyed_json_upsert_table(spark, f"{d}/root")) == wanted
    assert messages.keyed_json_rejects(spark, f"{d}/root").count() >= 12
    # Batches in the wrong order, one of them twice.
    for n, piece in enumerate([*reversed(pieces(records.withColumn("n", F.unix_micros("timestamp")), "n", 3))]):
        keyed_json.apply_messages(piece, n, f"{d}/out")
    keyed_json.apply_messages(piece, n, f"{d}/out")
    assert as_dict(keyed_json.read_keyed_json(spark, f"{d}/out")) == wanted
    stream = spark.readStream.schema(KAFKA_RECORD_SCHEMA).parquet(f"{d}/root/kafka_messages.parquet")
    for _ in range(2):
        run_to_end(keyed_json.keyed_json_query(stream, f"{d}/streamed", f"{d}/checkpoint", available_now=True), 300)
    assert as_dict(keyed_json.read_keyed_json(spark, f"{d}/streamed")) == wanted


def test_logged_alerts_are_posted_once(spark, small_root):
    alerts = hosts.host_failure_alerts(spark, small_root).persist()
    folder, log = scratch(), scratch() + "/log"
    some = alerts.limit(2)
    for batch in (some, alerts, alerts.union(alerts)):
        hosts.post_host_alerts(batch, lambda: FileTransport(folder), "https://chat.invalid/hook", log)
    posts = [json.loads(line)["key"] for name in os.listdir(folder) for line in open(os.path.join(folder, name), encoding="utf-8")]
    assert len(posts) == len(set(posts)) == alerts.count()


def test_large_baskets_are_paired_in_blocks(spark):
    baskets = [("g", f"p{i}") for i in range(25)] + [("u", "p1"), ("u", "p2"), ("v", "p3")]
    rows_ = spark.createDataFrame(baskets, "basket string, product_id string")
    found = {(r.product_id, r.partner_id): r.baskets for r in bought_pairs(rows_, block=4).collect()}
    assert len(found) == 25 * 24 and found["p1", "p2"] == found["p2", "p1"] == 2 and found["p3", "p4"] == 1
