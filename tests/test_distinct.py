"""Approximate and exact distinct counting against exact counts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from rillet.operators.distinct import (
    bloom_geometry,
    distinct_ids,
    id_parts,
    running_bloom_distinct,
)
from rillet.plans import views


def _within(est, exact, rel=0.04):
    return abs(est - exact) <= max(rel * exact, 1)


def test_sketch_estimates_within_bound(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = views.product_views(spark, root).groupBy("product_id").agg(F.count_distinct("user_name").alias("n"))
    est = views.sketch_distinct_users(spark, root)
    for r in est.join(exact, "product_id").collect():
        assert _within(r.users_est, r.n), r


def test_window_viewer_estimates_within_bound(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    est = views.distinct_viewers_per_window(spark, root)
    pv = views.product_views(spark, root).where(F.col("event_time").isNotNull() & F.col("user_name").isNotNull())
    exact = pv.groupBy("product_id", (F.col("event_time") - F.pmod("event_time", F.lit(3600000))).alias("window_start")).agg(
        F.count_distinct("user_name").alias("n"))
    rows = est.join(exact, ["product_id", "window_start"]).collect()
    assert rows and all(_within(r.viewers, r.n) for r in rows)


def test_adaptive_is_exact_for_small_groups(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    est = views.adaptive_distinct_users(spark, root)
    pv = views.product_views(spark, root).where(F.col("event_time").isNotNull())
    exact = pv.groupBy("product_id", F.to_date(F.timestamp_millis("event_time")).alias("day")).agg(
        F.count_distinct("user_name").alias("n"))
    for r in est.join(exact, ["product_id", "day"]).collect():
        assert r.users_est == r.n if r.n < 16384 else _within(r.users_est, r.n)


def test_id_sets_merge_by_union(spark):
    ids = [0, -1, 9223372036854775807, -9223372036854775808, 5, 5, 40000, None]
    df = spark.createDataFrame([("k", i, i is not None and (i or 0) % 2 == 0) for i in ids],
                               "k string, id long, part boolean")
    parts = id_parts(df, ["k", "part"], "id")
    assert distinct_ids(parts, ["k"], "id").first().distinct_ids == 6


def test_bloom_running_distinct_laws(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = views.running_filter_distinct(spark, root).collect()
    pdf = pd.read_parquet(f"{root}/product_views.parquet").sort_values("seq")
    seen_by_seq = {r.seq: r.seen for r in rows}
    assert len(seen_by_seq) == len(pdf)
    for product, grp in pdf.groupby("product_id", dropna=False):
        users, prev = set(), 0
        for r in grp.itertuples():
            seen = seen_by_seq[r.seq]
            repeat = r.user_name is None or r.user_name in users
            if r.user_name is not None:
                users.add(r.user_name)
            assert seen - prev in (0, 1)
            assert not (repeat and seen > prev)
            assert seen <= len(users)
            prev = seen
        assert prev >= 0.99 * len(users)


def test_bloom_geometry_for_ten_million():
    bits, hashes = bloom_geometry(10_000_000)
    assert 70_000_000 < bits < 75_000_000 and hashes == 5


def test_bloom_on_tiny_input(spark):
    rows = [(1, "p", "u1"), (2, "p", "u1"), (3, "p", None), (4, "p", "u2"), (5, "q", "u1")]
    df = spark.createDataFrame(rows, "seq long, product_id string, user_name string")
    got = running_bloom_distinct(df, ["product_id"], "user_name", "seq", bucket_width=2).orderBy("seq").collect()
    assert [r.seen for r in got] == [1, 1, 1, 2, 1]
