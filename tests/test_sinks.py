"""Sinks and streams: exact round trips, one client per task, restarts and replays."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from rillet.plans import accounts, hosts, views
from rillet.sources.delivery import alert_payloads, write_key_values
from rillet.sources.files import read_csv, write_csv
from rillet.streaming import jobs as streams
from rillet.streaming.sinks import merge_batch, read_latest, version_numbers


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_round_trip_keeps_text_exact(spark):
    rows = [("east", 3), (" West ", 2), ("", 1), (None, 4), ("a,b", 5), ('q"t', 6)]
    df = spark.createDataFrame(rows, "bank string, statusNum bigint")
    path = os.path.join(scratch(), "csv")
    write_csv(df, path)
    back = read_csv(spark, path, "bank STRING, status BIGINT", escaped=True)
    assert sorted(back.collect(), key=str) == sorted([tuple(r) for r in rows], key=str)


def test_bank_sums_read_back_from_sink(spark, small_root):
    path = os.path.join(scratch(), "sums")
    got = accounts.account_bank_status_sums(spark, small_root, sink=path)
    assert os.path.isdir(path)
    records = accounts.typed_accounts(spark, small_root).where(F.col("reason").isNull())
    assert sorted(got.collect()) == sorted(accounts.bank_status_sums(records).collect())


def test_side_outputs_written_once_partitioned(spark, small_root):
    from rillet.operators.routing import write_side_outputs

    tagged = views.side_output_tags(views.product_views(spark, small_root)).select("seq", "output")
    path = os.path.join(scratch(), "side")
    write_side_outputs(tagged, path)
    assert sorted(d for d in os.listdir(path) if d.startswith("output=")) == ["output=buy", "output=cart", "output=view"]
    assert spark.read.parquet(path).count() == tagged.count()


class FileTransport:
    """Test transport appending each post to a file in a shared folder."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"posts-{os.getpid()}-{id(self)}.jsonl")
        self.handle = open(self.path, "a", encoding="utf-8")

    def post(self, endpoint, body, idempotency_key):
        self.handle.write(json.dumps({"endpoint": endpoint, "body": body, "key": idempotency_key}) + "\n")

    def close(self):
        self.handle.close()


def test_alerts_posted_as_chat_json(spark, small_root):
    folder = scratch()
    alerts = hosts.host_failure_alerts(spark, small_root)
    hosts.post_host_alerts(alerts, lambda: FileTransport(folder), "https://chat.invalid/hook")
    posts = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            posts += [json.loads(line) for line in fh]
    assert len(posts) == alerts.count() > 0
    body = json.loads(posts[0]["body"])
    assert body["msgtype"] == "text" and "host" in body["text"]["content"]
    assert len({p["key"] for p in posts}) == len(posts)
    again = alert_payloads(alerts, "message", ["host", "armed_at"]).collect()
    assert {r.idempotency_key for r in again} == {p["key"] for p in posts}


class FileStore:
    """Test key-value client: one file per client, each line a SET."""

    def __init__(self, folder):
        self.handle = open(os.path.join(folder, f"kv-{os.getpid()}-{id(self)}.jsonl"), "a", encoding="utf-8")

    def set(self, key, value):
        self.handle.write(json.dumps([key, value]) + "\n")

    def close(self):
        self.handle.close()


def _store(folder):
    content, clients = {}, 0
    for name in sorted(os.listdir(folder)):
        clients += 1
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            for line in fh:
                k, v = json.loads(line)
                content[k] = v
    return content, clients


def test_key_value_store_last_write_and_replay(spark, small_root):
    from rillet.plans import messages

    folder = scratch()
    pairs = messages.kv_last_write_sink(spark, small_root).repartition(3)
    write_key_values(pairs, lambda: FileStore(folder))
    first, clients = _store(folder)
    assert clients <= 3
    write_key_values(pairs, lambda: FileStore(folder))
    assert _store(folder)[0] == first == {r.key: r.value for r in pairs.collect()}


def test_append_stream_restart_adds_nothing(spark, small_root):
    d = scratch()
    src = f"{small_root}/product_views.parquet"
    streams.write_views_append(spark, src, d + "/sink", d + "/ck")
    streams.write_views_append(spark, src, d + "/sink", d + "/ck")
    back = spark.read.parquet(d + "/sink")
    assert back.count() == views.product_views(spark, small_root).count()
    assert back.select("seq").distinct().count() == back.count()


def test_versioned_merge_in_batches_and_replays(spark, small_root):
    d = scratch()
    log = views.product_views(spark, small_root)
    seqs = [r.seq for r in log.select("seq").orderBy("seq").collect()]
    cuts = [seqs[len(seqs) // 3], seqs[2 * len(seqs) // 3]]
    batches = [log.where(F.col("seq") < cuts[0]), log.where((F.col("seq") >= cuts[0]) & (F.col("seq") < cuts[1])),
               log.where(F.col("seq") >= cuts[1])]
    schema = streams.VIEW_COUNTS_SCHEMA

    def merge(current, batch):
        return views.merge_view_counts(current, views.view_counts(batch))

    for i, batch in enumerate(batches):
        merge_batch(spark, batch, i, d, schema, merge)
    merge_batch(spark, batches[2], 2, d, schema, merge)
    assert version_numbers(spark, d) == [0, 1, 2]
    final = read_latest(spark, d, schema)
    whole = views.view_counts_upsert_by_product(spark, small_root)
    assert sorted(final.collect()) == sorted(whole.collect())


def test_latest_records_merge_is_idempotent(spark, small_root):
    records = accounts.validated_accounts(spark, small_root).where(F.col("reason").isNull()).select(
        *accounts.ACCOUNT_FIELDS, "line_no")
    once = accounts.merge_latest_records(spark.createDataFrame([], records.schema), records)
    twice = accounts.merge_latest_records(once, records)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_named_sink_table_insert(spark, small_root):
    got = accounts.account_id_insert(spark, small_root, account_id="2001")
    assert all(r.id == "2001" for r in got.collect())


def test_alert_payloads_one_per_alert(spark, small_root):
    payloads = hosts.host_alert_payloads(spark, small_root).collect()
    assert len(payloads) == hosts.host_failure_alerts(spark, small_root).count()
    assert all(json.loads(p.body)["msgtype"] == "text" for p in payloads)
