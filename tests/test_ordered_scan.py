"""The two-level ordered scan equals a plain per-key running aggregate for any
bucket width, including buckets of one row, null keys and null values."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.operators.ordered import Agg, next_value, ordered_scan, previous_value, prior_maximum

KEYS = st.sampled_from([None, "a", "b", "A", "a "])
ROWS = st.lists(st.tuples(KEYS, st.one_of(st.none(), st.integers(-50, 50))), min_size=1, max_size=40)


def brute(rows, exclusive=False, reverse=False):
    """rows: list of (seq, key, value). Returns {seq: (sum, count, max, min, concat)}."""
    out = {}
    for seq, key, _ in rows:
        if reverse:
            peers = [r for r in rows if r[1] == key and (r[0] > seq if exclusive else r[0] >= seq)]
            peers.sort(key=lambda r: -r[0])
        else:
            peers = [r for r in rows if r[1] == key and (r[0] < seq if exclusive else r[0] <= seq)]
            peers.sort(key=lambda r: r[0])
        vals = [r[2] for r in peers if r[2] is not None]
        out[seq] = (
            sum(vals) if vals else None,
            len(vals),
            max(vals) if vals else None,
            min(vals) if vals else None,
            "|".join(str(v) for v in vals),
        )
    return out


def frame(spark, rows):
    return spark.createDataFrame(rows, "seq long, key string, value long")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=ROWS, width=st.sampled_from([1, 2, 3, 7, 1000]), exclusive=st.booleans(), reverse=st.booleans(),
       spacing=st.sampled_from([1, 3]))
def test_scan_matches_brute_force(spark, data, width, exclusive, reverse, spacing):
    rows = [(i * spacing + 5, k, v) for i, (k, v) in enumerate(data)]
    v = F.col("value")
    got = ordered_scan(frame(spark, rows), ["key"], ["seq"], {
        "s": Agg("sum", v), "c": Agg("count", v), "mx": Agg("max", v), "mn": Agg("min", v),
        "cat": Agg("concat", v.cast("string"), "|"),
    }, exclusive=exclusive, reverse=reverse, bucket_width=width).collect()
    want = brute(rows, exclusive, reverse)
    for r in got:
        assert (r.s, r.c, r.mx, r.mn, r.cat or "") == want[r.seq], (r, want[r.seq])
    assert len(got) == len(rows)


def test_previous_and_next_values(spark):
    rows = [(1, "a", 10), (2, "b", 20), (4, "a", None), (9, "a", 40), (10, None, 1), (11, None, 2)]
    df = frame(spark, rows)
    prev = ordered_scan(df, ["key"], ["seq"], {"p": previous_value(["seq"], ["value"])}, exclusive=True,
                        bucket_width=2)
    nxt = ordered_scan(df, ["key"], ["seq"], {"n": next_value(["seq"], ["value"])}, exclusive=True, reverse=True,
                       bucket_width=2)
    p = {r.seq: (r.p.seq if r.p else None) for r in prev.collect()}
    n = {r.seq: (r.n.seq if r.n else None) for r in nxt.collect()}
    assert p == {1: None, 2: None, 4: 1, 9: 4, 10: None, 11: 10}
    assert n == {1: 4, 2: None, 4: 9, 9: None, 10: 11, 11: None}


def test_global_prior_maximum_is_a_watermark(spark):
    rows = [(1, "x", 5), (2, "y", 3), (3, "x", 9), (4, "z", 1), (5, "x", 2)]
    got = prior_maximum(frame(spark, rows), "seq", "value", "wm", bucket_width=2).collect()
    assert {r.seq: r.wm for r in got} == {1: None, 2: 5, 3: 5, 4: 9, 5: 9}


def test_scan_plan_has_no_single_partition_window_over_rows(spark):
    """With keys, the row-level window is partitioned by key and bucket."""
    rows = [(i, "hot", 1) for i in range(50)]
    plan = ordered_scan(frame(spark, rows), ["key"], ["seq"], {"s": Agg("sum", F.col("value"))},
                        bucket_width=8)._jdf.queryExecution().executedPlan().toString()
    assert "__scan_bucket" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_long_texts_of_one_key_are_built_by_many_tasks(spark):
    rows = spark.range(5000).selectExpr("id AS seq", "IF(id < 0, '', 'hot') AS key", "IF(id % 7 = 0, '', IF(id % 7 = 1, NULL, CAST(id AS STRING))) AS item")
    got = ordered_scan(rows, ["key"], ["seq"], {"trail": Agg("concat", F.col("item"), ",")})
    found = got.select("seq", "trail", F.spark_partition_id().alias("task")).collect()
    items = ["" if i % 7 == 0 else None if i % 7 == 1 else str(i) for i in range(5000)]
    assert {r.seq: r.trail for r in found if r.seq % 97 == 0 or r.seq % 512 < 2} == {
        i: ",".join(t for t in items[: i + 1] if t is not None) for i in range(5000) if i % 97 == 0 or i % 512 < 2}
    assert len(found) == 5000 and len({r.task for r in found}) > 2
