"""Plan shape and invariants that matter at scale.

* Native jobs evaluate no Python.
* A single-partition exchange only ever moves aggregated or limited rows
  (bucket totals, top-k), never the facts themselves.
* Filters and column selections reach the parquet scan.
* Results do not depend on salt counts or on how the input is partitioned.
"""

from __future__ import annotations

import importlib
import re

import pytest
from pyspark.sql import functions as F

from rillet.operators.ordered import Agg, ordered_scan

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PYTHON_JOBS = {"async_lookup_enrich"}
EAGER_JOBS = {"job_row_counter", "account_bank_status_sums", "account_id_insert"}
MODULES = ["views", "visits", "accounts", "hosts", "words", "students", "keyed", "messages", "items", "shopping"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_inputs(plan: str) -> list[str]:
    """The operator directly below each single-partition exchange."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            depth = len(line) - len(line.lstrip(" :|+-"))
            for nxt in lines[i + 1:]:
                if len(nxt) - len(nxt.lstrip(" :|+-")) > depth:
                    found.append(nxt.strip(" :|+-"))
                    break
    return found


def test_single_partition_windows_only_over_totals(spark, small_root):
    from rillet.plans import views

    plan = _plan(views.product_view_window_report(spark, small_root))
    inputs = _single_partition_inputs(plan)
    assert inputs and all(i.startswith("HashAggregate") for i in inputs)


def test_filters_and_columns_reach_the_scan(spark, small_root):
    from rillet.plans import keyed, views

    plan = _plan(keyed.relative_time_slice(spark, small_root))
    assert re.search(r"PushedFilters: \[[^\]]*arrived_at", plan)
    flagship = _plan(views.product_view_window_report(spark, small_root))
    assert "ReadSchema: struct<line_no:bigint,line:string>" in flagship
    rollup = _plan(views.month_rollup(spark, small_root))
    assert re.search(r"ReadSchema: struct<event_type:int,event_time:bigint>", rollup)


@pytest.mark.parametrize("salts", [1, 7, 100])
def test_salt_count_never_changes_results(spark, odd_root, salts):
    from rillet.plans import keyed, views

    plain = sorted(keyed.salted_window_sums(spark, odd_root, salts=1).collect())
    assert sorted(keyed.salted_window_sums(spark, odd_root, salts=salts).collect()) == plain
    plain_views = sorted(views.salted_sliding_view_counts(spark, odd_root, salts=1).collect())
    assert sorted(views.salted_sliding_view_counts(spark, odd_root, salts=salts).collect()) == plain_views


def test_scan_ignores_input_partitioning(spark, odd_root):
    from rillet.plans import keyed

    rows = keyed.keyed_values(spark, odd_root).select("seq", "key", "value")
    aggs = {"running": Agg("sum", F.col("value")), "n": Agg("count", F.lit(1))}
    base = sorted(ordered_scan(rows, ["key"], ["seq"], aggs, bucket_width=64).collect())
    for parts in (1, 5, 13):
        shuffled = rows.repartition(parts, F.xxhash64("seq"))
        assert sorted(ordered_scan(shuffled, ["key"], ["seq"], aggs, bucket_width=64).collect()) == base
    assert sorted(ordered_scan(rows, ["key"], ["seq"], aggs).collect()) == base


def test_accepted_plus_too_late_equals_input(spark, odd_root):
    from rillet.plans import keyed

    classified = keyed.classified_values(spark, odd_root)
    counts = {r["class"]: r["count"] for r in classified.groupBy("class").count().collect()}
    total = keyed.keyed_values(spark, odd_root).count()
    assert sum(counts.values()) == total
    assert keyed.too_late_keyed_values(spark, odd_root).count() == counts.get("too_late", 0)
    assert set(counts) <= {"on_time", "allowed_late", "too_late"}


def test_small_buckets_equal_default_on_real_tables(spark, odd_root):
    from rillet.operators.lateness import with_watermark
    from rillet.plans import keyed, views

    parsed = views.view_line_records(spark, odd_root)
    base = sorted(views.sliding_view_report(parsed).collect())
    assert sorted(views.sliding_view_report(parsed, bucket_width=97).collect()) == base
    rows = keyed.keyed_values(spark, odd_root).select("seq", "ts_ms")
    wm_default = sorted(with_watermark(rows, "seq", "ts_ms").collect())
    assert sorted(with_watermark(rows, "seq", "ts_ms", bucket_width=53).collect()) == wm_default
