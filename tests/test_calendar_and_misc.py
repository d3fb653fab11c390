"""Calendar series and rollups with non-default parameters, and small jobs
checked by a direct reading of their rules."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
from pyspark.sql import functions as F

from rillet.operators.distinct import hll_estimate, hll_sketches, hll_union
from rillet.plans import views
from rillet.plans.visits import series_dates

D = dt.date


def _series(spark, begin, end, unit, step):
    df = spark.createDataFrame([(begin, end)], "b date, e date")
    return df.select(series_dates("b", "e", unit, step).alias("s")).first().s


def test_series_rules(spark):
    assert _series(spark, D(2026, 3, 4), D(2026, 3, 10), "day", 3) == [D(2026, 3, 4), D(2026, 3, 7), D(2026, 3, 10)]
    assert _series(spark, D(2026, 3, 4), D(2026, 3, 11), "day", 3) == [D(2026, 3, 4), D(2026, 3, 7), D(2026, 3, 10), D(2026, 3, 11)]
    assert _series(spark, D(2026, 3, 5), D(2026, 3, 5), "day", 1) == [D(2026, 3, 5)]
    # Week: from Monday of begin's week by days while before end, plus Monday of end's week.
    assert _series(spark, D(2026, 3, 4), D(2026, 3, 20), "week", 7) == [D(2026, 3, 2), D(2026, 3, 9), D(2026, 3, 16)]
    assert _series(spark, D(2026, 3, 8), D(2026, 3, 9), "week", 7) == [D(2026, 3, 2), D(2026, 3, 9)]
    # Month: from the first of begin's month, plus the first of end's month.
    assert _series(spark, D(2026, 3, 4), D(2026, 5, 10), "month", 1) == [D(2026, 3, 1), D(2026, 4, 1), D(2026, 5, 1)]
    assert _series(spark, D(2026, 1, 31), D(2026, 6, 1), "month", 2) == [D(2026, 1, 1), D(2026, 3, 1), D(2026, 5, 1), D(2026, 6, 1)]
    # Year: from begin, end left out; a 29 February start returns to the 29th in leap years.
    assert _series(spark, D(2024, 2, 29), D(2028, 3, 1), "year", 1) == [
        D(2024, 2, 29), D(2025, 2, 28), D(2026, 2, 28), D(2027, 2, 28), D(2028, 2, 29)]
    assert _series(spark, D(2026, 3, 1), D(2026, 3, 1), "year", 1) == []


def test_spine_credits_visits_to_series_dates(spark, tmp_path):
    # Made-up visits for two users.
    rows = [(1, "u", "/a", "2026-03-04 10:00:00"), (2, "u", "/b", "2026-03-12 10:00:00"),
            (3, "u", None, "2026-03-12 11:00:00"), (4, "u", "/c", "2026-03-20 09:00:00"),
            (5, "v", "/d", "2026-03-05 00:00:00"), (6, None, "/e", "2026-03-06 00:00:00")]
    df = spark.createDataFrame(rows, "seq long, user string, url string, t string").select(
        "seq", "user", "url", F.to_timestamp("t").alias("visit_time"))
    root = str(tmp_path)
    df.write.parquet(f"{root}/url_visits.parquet")
    from rillet.plans.visits import user_day_spine

    weekly = {(r.user, r.day): r.visits for r in user_day_spine(spark, root, unit="week", step=7).collect()}
    # The last date of a series counts all visits from then on.
    assert weekly == {("u", D(2026, 3, 2)): 1, ("u", D(2026, 3, 9)): 2, ("u", D(2026, 3, 16)): 1,
                      ("v", D(2026, 3, 2)): 1}
    for unit in ("day", "week", "month"):
        found = user_day_spine(spark, root, unit=unit).groupBy("user").agg(F.sum("visits").alias("n")).collect()
        assert {r.user: r.n for r in found} == {"u": 4, "v": 1}
    daily = {(r.user, r.day): r.visits for r in user_day_spine(spark, root).collect()}
    assert len([k for k in daily if k[0] == "u"]) == 17 and daily[("u", D(2026, 3, 12))] == 2
    assert daily[("u", D(2026, 3, 13))] == 0 and ("v", D(2026, 3, 5)) in daily


def test_anchor_codes(spark):
    df = spark.createDataFrame([(D(2026, 3, 11),)], "d date")  # a Wednesday
    got = {c: df.select(views.anchor_date("d", c).alias("a")).first().a for c in range(0, 11)}
    assert got[1] == D(2026, 3, 9) and got[3] == D(2026, 3, 11) and got[7] == D(2026, 3, 15)
    assert got[8] == D(2026, 3, 1) and got[9] == D(2026, 3, 31)
    assert got[0] == got[10] == D(2026, 3, 11)


def test_month_and_week_offsets(spark, small_root):
    base = {r.month_first: r.events for r in views.month_rollup(spark, small_root).collect()}
    shifted = {r.month_first: (r.month_last, r.events) for r in views.month_rollup(spark, small_root, offset=2).collect()}
    for first, events in base.items():
        target = (pd.Timestamp(first) + pd.DateOffset(months=2)).date()
        assert shifted[target][1] == events
        assert shifted[target][0] == (pd.Timestamp(target) + pd.offsets.MonthEnd(0)).date()
    weeks = views.week_rollup(spark, small_root, offset_days=3).collect()
    assert all(r.week_start.weekday() == 0 for r in weeks)
    assert sum(r.events for r in weeks) == sum(base.values())


def test_epoch_rollup_time_zone(spark, small_root):
    utc = {r.hour_text: r.events for r in views.epoch_rollup(spark, small_root).collect()}
    east = {r.hour_text: r.events for r in views.epoch_rollup(spark, small_root, tz="UTC+8").collect()}
    moved = {(dt.datetime.strptime(k, "%Y%m%d %H") + dt.timedelta(hours=8)).strftime("%Y%m%d %H"): v for k, v in utc.items()}
    assert east == moved


def test_key_partition_keeps_products_together(spark, small_root):
    rows = views.key_partition(spark, small_root, n=5).collect()
    parts = {}
    for r in rows:
        parts.setdefault(r.product_id, set()).add(r.part)
    assert all(len(p) == 1 for p in parts.values())
    assert {p for s in parts.values() for p in s} <= set(range(5))
    assert len(rows) == views.product_views(spark, small_root).count()


def test_published_json_parses_back(spark, odd_root):
    msgs = views.kafka_keyed_json_publish(spark, odd_root).collect()
    source = {r.seq: r for r in views.product_views(spark, odd_root).collect()}
    assert len(msgs) == len(source)
    for m in msgs:
        body = json.loads(bytes(m.value).decode("utf-8"))
        row = source[m.seq]
        assert set(body) == {"seq", "product_id", "user_name", "event_type", "event_time"}
        assert (body["seq"], body["product_id"], body["user_name"], body["event_type"], body["event_time"]) == (
            row.seq, row.product_id, row.user_name, row.event_type, row.event_time)
        assert bytes(m.key).decode("utf-8") == row.product_id and m.timestamp == row.arrived_at


def test_window_sketches_merge_into_days(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    pv = views.product_views(spark, root).where(F.col("event_time").isNotNull() & F.col("user_name").isNotNull())
    keyed = pv.select("product_id", "user_name", (F.col("event_time") - F.pmod("event_time", F.lit(3600000))).alias("w"),
                      F.to_date(F.timestamp_millis("event_time")).alias("day"))
    hourly = hll_sketches(keyed, ["product_id", "day", "w"], "user_name")
    daily = hll_union(hourly, ["product_id", "day"]).select("product_id", "day", hll_estimate("sketch").alias("est"))
    exact = keyed.groupBy("product_id", "day").agg(F.count_distinct("user_name").alias("n"))
    for r in daily.join(exact, ["product_id", "day"]).collect():
        assert abs(r.est - r.n) <= max(0.04 * r.n, 1)
