"""A two-phase user aggregate equals the built-in mergeable average."""

from __future__ import annotations

from rillet.operators.custom import custom_aggregate
from rillet.plans import keyed


def create():
    return [0, 0]


def add(acc, value):
    if value is not None and value == value:
        acc[0] += int(value)
        acc[1] += 1
    return acc


def merge(a, b):
    return [a[0] + b[0], a[1] + b[1]]


def finish(acc):
    return acc[0] / acc[1] if acc[1] else None


def test_custom_average_equals_builtin(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = keyed.keyed_values(spark, root).repartition(5)
    got = custom_aggregate(rows, ["key"], "value", create=create, add=add, merge=merge, finish=finish,
                           result_type="double", out="avg")
    want = {r.key: r.value_avg for r in keyed.mergeable_average(spark, root).collect()}
    result = {r.key: r.avg for r in got.collect()}
    assert result.keys() == want.keys()
    for k, v in want.items():
        assert (v is None and result[k] is None) or abs(result[k] - v) < 1e-9
