"""Steps that hardly combine rows get more tasks as their rows grow, so that a task's memory stays the same."""

from __future__ import annotations

from rillet.operators import spread
from rillet.operators.distinct import first_setters
from rillet.plans.shopping import bought_pairs
from rillet.plans.views import salted_window_counts


def test_window_counts_get_tasks_by_rows(spark, monkeypatch):
    monkeypatch.setattr(spread, "TASK_ROWS", 10)
    views = spark.range(200).selectExpr("id AS seq", "concat('p', id % 3) AS product_id", "1 AS event_type", "id * 1000 AS event_time")
    counts = salted_window_counts(views)
    assert counts.rdd.getNumPartitions() == 40
    # Views at even seconds lie in two windows, those at odd seconds in one.
    assert sum(r.views for r in counts.collect()) == 300


def test_filter_bits_get_tasks_by_rows(spark, monkeypatch):
    monkeypatch.setattr(spread, "TASK_ROWS", 10)
    rows = spark.range(100).selectExpr("id AS seq", "concat('p', id % 3) AS product", "concat('u', id) AS user")
    setters = first_setters(rows, ["product"], "user", "seq", 10_000_000, 0.03)
    assert setters.rdd.getNumPartitions() == 50
    assert {r["__first"] for r in setters.collect()} == set(range(100))


def test_bought_pairs_get_tasks_by_pairs(spark, monkeypatch):
    monkeypatch.setattr(spread, "TASK_ROWS", 10)
    baskets = spark.range(40).selectExpr("id % 2 AS basket", "concat('p', id div 2) AS product_id")
    pairs = bought_pairs(baskets, block=6)
    # Two baskets of the same 20 products: 190 pairs each, in both directions.
    assert pairs.rdd.getNumPartitions() == 76
    found = pairs.collect()
    assert len({(r.product_id, r.partner_id) for r in found}) == len(found) == 380 and {r.baskets for r in found} == {2}
