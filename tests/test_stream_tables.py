"""Tables and lists that streams keep up to date equal the batch jobs, wherever batches are cut and with the last one repeated."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rillet.operators.distinct import running_bloom_distinct
from rillet.plans import accounts, items, messages, views, visits
from rillet.streaming import filters, loads, lowest, offsets, running
from rillet.streaming.sinks import append_files, run_to_end
from test_carried_state import pieces, rows, scratch


def replay(df, order, apply, n=3):
    for k, piece in enumerate(pieces(df, order, n)):
        apply(piece, k)
    apply(piece, k)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_views_load(spark, data_dir, scale):
    root, d = f"{data_dir}/{scale}", scratch()
    lines = spark.read.parquet(f"{root}/view_lines.parquet")
    replay(lines, "line_no", lambda batch, n: loads.load_views(batch, n, d))
    assert rows(loads.read_views(spark, d)) == rows(views.daily_view_table(spark, root))
    assert rows(spark.read.parquet(f"{d}/rejects").drop("batch_id")) == rows(views.view_line_rejects(spark, root))


def test_days_beyond_the_calendar_load_once(spark):
    d = scratch()
    for n in range(3):
        # Made-up lines: the largest time, the first day of year 1 and a day of 1970.
        lines = [(3 * n + k, f"SKU-1,ann,1,{t}") for k, t in enumerate([2**63 - 1, -62135596800000, 5])]
        loads.load_views(spark.createDataFrame(lines, "line_no long, line string"), n, d)
    found = loads.read_views(spark, d).selectExpr("line_no", "string(day)")
    assert rows(found) == [(0, None), (1, "0001-01-01"), (2, "1970-01-01")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_account_history_load(spark, data_dir, scale):
    root, d = f"{data_dir}/{scale}", scratch()
    lines = spark.read.parquet(f"{root}/account_lines.parquet")
    replay(lines, "line_no", lambda batch, n: loads.load_account_history(batch, n, d))
    assert rows(loads.read_account_history(spark, d)) == rows(accounts.account_history(spark, root))


def test_account_history_restarts_as_a_stream(spark, small_root):
    d = scratch()
    lines = spark.read.parquet(f"{small_root}/account_lines.parquet").select("line_no", "line")
    stream = spark.readStream.schema(lines.schema).option("recursiveFileLookup", "true")
    for n, piece in enumerate(pieces(lines, "line_no", 2)):
        piece.coalesce(1).write.parquet(f"{d}/in/{n}")
        run_to_end(loads.account_load_query(stream.parquet(f"{d}/in"), f"{d}/out", f"{d}/checkpoint", available_now=True), 300)
    assert rows(loads.read_account_history(spark, f"{d}/out")) == rows(accounts.account_history(spark, small_root))


def test_lowest_counts_and_their_changes(spark, odd_root):
    d = scratch()
    seen = spark.read.parquet(f"{odd_root}/url_visits.parquet")
    before, kept = set(), []
    for n, piece in enumerate(pieces(seen, "seq", 3)):
        kept.append(piece)
        for _ in range(1 + n % 2):
            lowest.update_lowest(piece, n, d)
        so_far = kept[0]
        for other in kept[1:]:
            so_far = so_far.union(other)
        wanted = rows(visits.lowest_counts(visits.visit_counts(so_far)))
        assert rows(lowest.read_lowest(spark, d)) == wanted
        now = {r[1:] for r in wanted}
        changes = {tuple(r) for r in spark.read.parquet(f"{d}/changes/batch_id={n}").collect()}
        assert changes == {(True, *r) for r in now - before} | {(False, *r) for r in before - now}
        before = now


def test_consumer_keeps_ranges_not_records(spark, small_root):
    d = scratch()
    records = spark.read.parquet(f"{small_root}/kafka_messages.parquet")
    ordered = records.withColumn("n", F.unix_micros("timestamp"))
    cut = pieces(ordered, "n", 3)
    # The last batch brings everything that was read before once more.
    for n, batch in enumerate([*cut, ordered, ordered]):
        offsets.consume_batch(batch.drop("n"), min(n, 3), d)
    assert rows(offsets.read_lines(spark, d)) == rows(messages.kafka_consume_decode(spark, small_root))
    held = offsets.read_offsets(spark, d)
    gapless = records.groupBy("topic", "partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    assert rows(held) == rows(gapless)


def test_offset_ranges_join_where_they_touch(spark, monkeypatch):
    monkeypatch.setattr(offsets, "BLOCK", 4)
    read = spark.createDataFrame([("t", 0, k) for k in (0, 1, 2, 3, 4, 5, 9, 11, 12, 12)], "topic string, partition int, offset long")
    assert rows(offsets.joined_ranges(offsets.offset_ranges(read))) == [("t", 0, 0, 5), ("t", 0, 11, 12), ("t", 0, 9, 9)]


@pytest.mark.parametrize("capacity", [40, 100_000])
def test_filter_counts_carry_on(spark, small_root, capacity):
    """The small filter is overfull, so that it takes most new values for known ones."""
    d = scratch()
    seen = spark.read.parquet(f"{small_root}/product_views.parquet").select("seq", "product_id", "user_name")
    replay(seen, "seq", lambda batch, n: filters.count_batch(batch, n, d, ["product_id"], "user_name", "seq", capacity))
    assert rows(running.read_results(spark, d).select(*seen.columns, "seen")) == rows(
        running_bloom_distinct(seen, ["product_id"], "user_name", "seq", capacity=capacity).select(*seen.columns, "seen"))


def test_bounded_join_forgets_old_rows(spark, small_root):
    d = scratch()
    source = spark.read.parquet(f"{small_root}/catalog_items.parquet").withColumn("n", F.unix_micros("arrived_at"))
    for n, piece in enumerate(pieces(source, "n", 6)):
        piece.drop("n").coalesce(1).write.parquet(f"{d}/in/{n}")
        for name in os.listdir(f"{d}/in/{n}"):
            os.utime(f"{d}/in/{n}/{name}", (1_000_000 + n, 1_000_000 + n))
    stream = spark.readStream.schema(source.drop("n").schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", "1")
    stream = stream.parquet(f"{d}/in").withWatermark("arrived_at", "1 minute")
    query = append_files(items.parity_join(stream, within="10 minutes"), f"{d}/out", f"{d}/checkpoint", available_now=True)
    run_to_end(query, 300)
    assert rows(spark.read.parquet(f"{d}/out")) == rows(items.parity_join(source, within="10 minutes"))
    held = [p.stateOperators[0].numRowsTotal for p in query.recentProgress if p.stateOperators]
    assert held[-1] < source.count() / 2
