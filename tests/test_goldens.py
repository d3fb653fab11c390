"""Small hand-made fixtures with known outputs: click changelogs, running
scores, student reductions and folds, alert timers, periodic totals and
daily snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from rillet.operators.changelog import (
    apply_retractions,
    apply_upserts,
    retract_changes,
    running_count_changes,
    upsert_changes,
)
from rillet.operators.ordered import Agg, ordered_scan
from rillet.operators.timers import consecutive_failure_alerts, periodic_totals
from rillet.plans.keyed import salted_sums
from rillet.plans.visits import daily_lowest_snapshots, lowest_counts, occurrence_numbers, snapshot_changes

CLICKS = [("Mary", "./home"), ("Bob", "./cart"), ("Mary", "./prod?id=1"), ("Liz", "./home"), ("Bob", "./prod?id=3")]
UPSERT_CLICKS = [("Mary", "./home"), ("Bob", "./cart"), ("Mary", "./prod?id=1"), ("Liz", "./home"),
                 ("Liz", "./prod?id=3"), ("Mary", "./prod?id=7")]


def clicks(spark, rows):
    return spark.createDataFrame([(i + 1, u, url) for i, (u, url) in enumerate(rows)], "seq long, user string, url string")


def test_retract_golden(spark):
    scanned = running_count_changes(clicks(spark, CLICKS), ["user"], "url", "seq")
    got = [(r.is_add, r.user, r.cnt) for r in retract_changes(scanned, ["user"], "seq", "cnt").orderBy("seq", "is_add").collect()]
    assert got == [(True, "Mary", 1), (True, "Bob", 1), (False, "Mary", 1), (True, "Mary", 2), (True, "Liz", 1),
                   (False, "Bob", 1), (True, "Bob", 2)]


def test_upsert_golden(spark):
    scanned = running_count_changes(clicks(spark, UPSERT_CLICKS), ["user"], "url", "seq")
    got = [(r.user, r.cnt) for r in upsert_changes(scanned, ["user"], "seq", "cnt").orderBy("seq").collect()]
    assert got == [("Mary", 1), ("Bob", 1), ("Mary", 2), ("Liz", 1), ("Liz", 2), ("Mary", 3)]


def test_sorted_limit_golden(spark):
    counts = clicks(spark, UPSERT_CLICKS).groupBy("user").agg(F.count("url").alias("cnt"))
    assert [(r.user, r.cnt) for r in lowest_counts(counts, 22).orderBy("position").collect()] == [
        ("Bob", 1), ("Liz", 2), ("Mary", 3)]
    assert [r.user for r in lowest_counts(counts, 2).orderBy("position").collect()] == ["Bob", "Liz"]


def test_changelogs_apply_back_to_the_aggregate(spark):
    rows = CLICKS + [(None, "./x"), ("Mary", None), (None, None), ("Ann", None)]
    df = clicks(spark, rows)
    scanned = running_count_changes(df, ["user"], "url", "seq")
    final = {(r.user, r.cnt) for r in df.groupBy("user").agg(F.count("url").alias("cnt")).collect()}
    retract = retract_changes(scanned, ["user"], "seq", "cnt")
    assert {(r.user, r.cnt) for r in apply_retractions(retract, ["user", "cnt"]).collect()} == final
    upserts = upsert_changes(scanned, ["user"], "seq", "cnt")
    applied = apply_upserts(upserts, ["user"], ["seq"], ["cnt"], is_add=None)
    assert {(r.user, r.cnt) for r in applied.collect()} == final


def test_running_sum_scores(spark):
    rows = [(1, "Ines", 7), (2, "Odd", 3), (3, "Odd", 4), (4, "Ines", 1), (5, "Odd", 10), (6, "Ines", -2)]
    df = spark.createDataFrame(rows, "seq long, name string, score long")
    got = ordered_scan(df, ["name"], ["seq"], {"running": Agg("sum", F.col("score"))}, bucket_width=2)
    assert [r.running for r in got.orderBy("seq").collect()] == [7, 3, 7, 8, 17, 6]


STUDENTS = [("Ines", 1, 20, 51.5), ("Odd", 2, 22, 70.0), ("Ines", 1, 21, 52.0), ("Ruth", 3, 25, 60.5), ("Odd", 2, 23, 71.0),
            ("Ines", 1, 22, 50.0), ("Kai", 4, 30, 80.0)]


def students(spark):
    rows = [(i + 1, n, 12345678900 + s, a, w) for i, (n, s, a, w) in enumerate(STUDENTS)]
    return spark.createDataFrame(rows, "seq long, name string, personal_id long, age int, weight double")


def test_alert_timer_rules(spark):
    # Invented heartbeat rows for one host: (seq, second, status).
    rows = [(1, 0, "DEAD"), (2, 1, "DEAD"), (3, 5, "RUNNING"),          # armed at 1, cancelled at 5
            (4, 30, "DEAD"), (5, 31, "DEAD"), (6, 51, "RUNNING"),        # cancel exactly at due time: too late
            (7, 60, "DEAD"), (8, 61, "DEAD"), (9, 62, "DEAD"),           # two arms; recovery cancels the newest
            (10, 63, "RUNNING"), (11, 100, "dead"), (12, 101, "DEAD")]   # 'dead' is not DEAD
    df = spark.createDataFrame(rows, "seq long, sec long, status string").select(
        "seq", "status", F.lit("10.0.0.1").alias("host"), F.timestamp_seconds("sec").alias("clock"))
    alerts = consecutive_failure_alerts(df, "host", "status", "clock", "seq", delay_seconds=20)
    armed = sorted(int(r.armed_at.timestamp()) for r in alerts.collect())
    assert armed == [31, 61]


def test_periodic_totals_example(spark):
    df = spark.createDataFrame([(1, "k", 1, 5), (2, "k", 2, 20), (3, "k", 4, 70)], "seq long, key string, value long, sec long").select(
        "seq", "key", "value", F.timestamp_seconds("sec").alias("arrived_at"))
    # Window sums arrive at 10, 30 and 80 s.
    got = periodic_totals(salted_sums(df), "key", "total", "window_end", period_seconds=30).orderBy("period").collect()
    assert [(r.period, int(r.report_at.timestamp()), r.total) for r in got] == [(0, 40, 3), (1, 70, 0), (2, 100, 4)]


def test_empty_periods_are_filled_in_by_many_tasks(spark):
    # A total every 50 periods of 30 s.
    df = spark.range(40).select(F.expr("IF(id < 0, '', 'k')").alias("key"), F.col("id").alias("total"), F.timestamp_seconds(F.col("id") * 1500).alias("at"))
    got = periodic_totals(df, "key", "total", "at").select("period", "total", F.spark_partition_id().alias("task")).collect()
    assert sorted((r.period, r.total) for r in got) == [(i, 0 if i % 50 else i // 50) for i in range(39 * 50 + 1)]
    assert len({r.task for r in got}) > 2


def test_occurrence_example(spark):
    df = spark.createDataFrame([(1, "u", 0), (2, "u", 23), (3, "u", 46), (4, "u", 70), (5, None, 1)],
                               "seq long, user string, h long").select("seq", "user", F.timestamp_seconds(F.col("h") * 3600).alias("t"))
    got = occurrence_numbers(df, "user", "seq", "t").orderBy("seq").collect()
    assert [r.occurrence for r in got] == [1, 2, 3, 1]


def test_daily_snapshot_changes_apply_to_each_day(spark):
    rows = [(1, "a", "/x", "2026-03-01 01:00:00"), (2, "b", "/y", "2026-03-01 02:00:00"),
            (3, "a", "/z", "2026-03-02 03:00:00"), (4, "c", None, "2026-03-04 04:00:00")]
    df = spark.createDataFrame(rows, "seq long, user string, url string, ts string").select(
        "seq", "user", "url", F.to_timestamp("ts").alias("visit_time"))
    snaps = daily_lowest_snapshots(df, 2)
    changes = snapshot_changes(snaps).collect()
    by_day = {}
    state = set()
    for day in sorted({r.day for r in changes}):
        for r in sorted((r for r in changes if r.day == day), key=lambda r: r.is_add):
            (state.add if r.is_add else state.discard)((r.user, r.cnt))
        by_day[str(day)] = set(state)
    assert by_day["2026-03-01"] == {("a", 1), ("b", 1)}
    assert by_day["2026-03-02"] == {("b", 1), ("a", 2)}
    assert by_day["2026-03-04"] == {("c", 0), ("b", 1)}


def test_daily_snapshots_expand_only_the_lowest_counts(spark):
    # 40 users with ties; many counts hold over the same days.
    rows = [(f"u{u:02d}", "/x" if (u + d) % 7 else None, d) for u in range(40) for d in range(1, 9) if (u * d) % 5 < 2]
    df = spark.createDataFrame(rows, "user string, url string, d int").select(
        "user", "url", F.timestamp_seconds(F.col("d") * 86400).alias("visit_time"))
    want = set()
    for day in range(1, 9):
        counts = {}
        for user, url, d in rows:
            if d <= day:
                counts[user] = counts.get(user, 0) + (url is not None)
        want |= {(day, user, n) for n, user in sorted((n, user) for user, n in counts.items())[:3]}
    got = daily_lowest_snapshots(df, 3)
    assert {((r.day - date(1970, 1, 1)).days, r.user, r.cnt) for r in got.collect()} == want
    assert got._jdf.queryExecution().optimizedPlan().toString().count("WindowGroupLimit") == 2
