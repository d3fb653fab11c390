"""Inputs that once lost rows, broke a round trip or stopped a job."""

from __future__ import annotations

import time
import uuid

import pytest
from pyspark.sql import functions as F

from rillet.functions.text import is_blank
from rillet.operators.distinct import theta_distinct, theta_lg_k
from rillet.operators.enrich import async_lookup
from rillet.operators.parsing import parse_student_json, parse_view_lines
from rillet.operators.windows import format_ms
from rillet.plans import hosts, views, visits
from rillet.plans.views import late_view_windows, sliding_view_report
from rillet.session import scratch_path
from rillet.sources.files import read_csv, write_csv
from rillet.streaming.jobs import KAFKA_RECORD_SCHEMA, decoded_stream
from rillet.streaming.sinks import append_files, run_to_end


def test_text_after_a_json_object_is_rejected(spark):
    bodies = ['{"name":"a"}{"name":"b"}', '{"name":"a"} junk}', '{"name":"a"}}', '{"name":"a"},{"name":"b"}', ' {"name":"a"} ']
    rows = parse_student_json(spark.createDataFrame([(b,) for b in bodies], "body string")).collect()
    assert [r.ok for r in rows] == [False] * 4 + [True]
    assert all(r.reason for r in rows[:4]) and rows[4].name == "a"


def test_empty_value_counts_as_distinct(spark):
    rows = spark.createDataFrame([("k", ""), ("k", "a"), ("k", None)], "k string, v string")
    assert theta_distinct(rows, ["k"], "v").first().users_est == 2
    with pytest.raises(ValueError):
        theta_lg_k(1e-5)


def test_csv_keeps_line_ends_and_null_like_text(spark):
    rows = [("a\r", 1), ("\\N", 2), (None, 3), ("", 4), ("x\ny\\r,\"q\"", 5), (" s ", 6)]
    path = scratch_path(spark, "csv")
    write_csv(spark.createDataFrame(rows, "t string, n int"), path)
    assert sorted(map(tuple, read_csv(spark, path, "t string, n int", escaped=True).collect()), key=lambda r: r[1]) == rows


def test_csv_of_others_is_read_as_it_is(spark, tmp_path):
    (tmp_path / "paths.csv").write_text("C:\\reports\\new,1\n")
    assert read_csv(spark, str(tmp_path), "t string, n int").first().t == "C:\\reports\\new"


def test_rejected_bodies_are_parsed_once(spark):
    rejects = parse_student_json(spark.createDataFrame([("{",)], "body string")).where("reason IS NOT NULL")
    plan = rejects._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") == 1


def test_full_width_spaces_are_blank(spark):
    rows = spark.createDataFrame([("　　",), (" \t",), ("",), ("　a",)], "line string")
    assert [r[0] for r in rows.select(is_blank("line")).collect()] == [True, True, True, False]


def test_hanging_lookup_fails_near_its_limit(spark):
    def factory():
        def lookup(key):
            import time

            time.sleep(25)
            return key

        return lookup

    rows = spark.createDataFrame([("a",)], "k string")
    began = time.monotonic()
    with pytest.raises(Exception, match="exceeded"):
        async_lookup(rows, "k", "v", factory, timeout_s=0.5, tasks=2).collect()
    assert time.monotonic() - began < 15


@pytest.mark.parametrize("ms", [10**17, 2**63 - 1, -(2**63)])
def test_report_survives_extreme_times(spark, ms):
    lines = spark.createDataFrame([(1, "p,u,1,5000"), (2, f"p,u,1,{ms}")], "line_no long, line string")
    parsed = parse_view_lines(lines)
    found = {r.window_start: r.views for r in sliding_view_report(parsed).collect()}
    assert found[4000] == 1
    late_view_windows(parsed).collect()


def test_times_are_formatted_alike_in_any_session_zone(spark):
    row = spark.createDataFrame([(3_600_000,)], "ms long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Shanghai"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found = row.select(format_ms("ms", "yyyyMMdd HH"), format_ms("ms", "yyyyMMdd HH", "Asia/Shanghai")).first()
            assert tuple(found) == ("19700101 01", "19700101 09")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job", [
    views.month_rollup, views.week_rollup, views.anchor_rollup, views.quarter_hour_rollup, views.epoch_rollup,
    visits.user_day_spine, hosts.host_alert_daily_digest, hosts.shifted_day_rollup,
])
def test_days_and_hours_are_alike_in_any_session_zone(spark, odd_root, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for zone in ("UTC", "Asia/Shanghai", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found.append(sorted(map(str, job(spark, odd_root).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found[0] and found[0] == found[1] == found[2]


def test_consumer_keeps_old_records_of_later_batches(spark):
    root = scratch_path(spark, "consumer")
    source, sink, checkpoint = f"{root}/in", f"{root}/out", f"{root}/checkpoint"

    def read(hour, offsets):
        rows = spark.createDataFrame([(o,) for o in offsets], "offset long").select(
            F.lit(None).cast("binary").alias("key"), F.encode(F.col("offset").cast("string"), "UTF-8").alias("value"),
            F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset",
            F.lit(f"2026-03-01 {hour}:00:00").cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"),
        )
        rows.write.parquet(f"{source}/{uuid.uuid4().hex}")
        stream = spark.readStream.schema(KAFKA_RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(source)
        run_to_end(append_files(decoded_stream(stream), sink, checkpoint, available_now=True))

    read(20, [5, 6, 6])
    read(10, [1, 2])
    read(23, [2, 6, 7])
    assert spark.read.parquet(sink).count() == 5
