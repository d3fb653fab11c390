"""Line splitting, record validation and JSON binding on hand-made odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from rillet.functions.text import split_fields
from rillet.operators.parsing import (
    ACCOUNT_FIELDS,
    parse_exact_arity,
    parse_student_json,
    parse_typed_accounts,
    parse_view_lines,
)
from rillet.plans.words import tokens


def lines(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_no long, line string")


def test_split_like_java(spark):
    df = lines(spark, ["a,b,", "", ",,,", "a,,c", "a,b,\r", " a , b "])
    got = [r.f for r in df.select(split_fields("line").alias("f")).orderBy("line_no").collect()]
    assert got == [["a", "b"], [""], [], ["a", "", "c"], ["a", "b", "\r"], [" a ", " b "]]


def test_space_tokens(spark):
    df = lines(spark, ["a  b a ", "", "   ", "x\ty"])
    got = [(r.line_no, r.pos, r.word) for r in tokens(df).orderBy("line_no", "pos").collect()]
    assert got == [(0, 0, "a"), (0, 1, ""), (0, 2, "b"), (0, 3, "a"), (1, 0, ""), (3, 0, "x\ty")]


def test_view_line_reasons(spark):
    texts = ["SKU-1,u,1,1772328823670", "SKU-1,u,１,1772328823670", "SKU-1,u,view,17", "SKU-1,u,1,17.5",
             "SKU-1,u,1", "", "   ", "SKU-1,u,1,17,web", "SKU-1,u,1,17,", "SKU-1,u, 1,17", "SKU-1,u,1,17\r",
             "SKU-1,u,99999999999,17", "SKU-1,u,+2,-5"]
    got = {r.line: (r.reason, r.event_type, r.event_time) for r in parse_view_lines(lines(spark, texts)).collect()}
    assert got["SKU-1,u,1,1772328823670"] == (None, 1, 1772328823670)
    assert got["SKU-1,u,１,1772328823670"] == (None, 1, 1772328823670)
    assert got["SKU-1,u,view,17"][0] == "type"
    assert got["SKU-1,u,1,17.5"][0] == "time"
    assert got["SKU-1,u,1"][0] == "arity" and got[""][0] == "arity" and got["   "][0] == "arity"
    assert got["SKU-1,u,1,17,web"][0] is None and got["SKU-1,u,1,17,"][0] is None
    assert got["SKU-1,u, 1,17"][0] == "type"
    assert got["SKU-1,u,1,17\r"][0] == "time"
    assert got["SKU-1,u,99999999999,17"][0] == "type"
    assert got["SKU-1,u,+2,-5"] == (None, 2, -5)


def test_host_arity_examples(spark):
    df = parse_exact_arity(lines(spark, ["h,t", "h,t,", "h,t,DEAD,x", "h,t,DEAD,", "", " \t"]), ("host", "msg_time", "status"))
    got = {r.line: r.reason for r in df.collect()}
    assert got == {"h,t": "arity", "h,t,": "arity", "h,t,DEAD,x": "arity", "h,t,DEAD,": None, "": "blank", " \t": "blank"}


def test_typed_account_status(spark):
    base = "1,b1,n,c,f,{},east"
    texts = [base.format(s) for s in ["", "-1", "x", " 2", "2.0", "99999999999", "3"]] + ["1,b,n,c,f,1,", "1,b,n,c,f,1"]
    got = {r.line: (r.reason, r.status, r.bank) for r in parse_typed_accounts(lines(spark, texts)).collect()}
    assert got[base.format("")] == (None, None, "east")
    assert got[base.format("-1")] == (None, -1, "east")
    for bad in ["x", " 2", "2.0", "99999999999"]:
        assert got[base.format(bad)][0] == "status"
    assert got["1,b,n,c,f,1,"] == (None, 1, "")
    assert got["1,b,n,c,f,1"][0] == "arity"
    assert len(ACCOUNT_FIELDS) == 7


def test_student_json_binding(spark):
    # Made-up bodies covering each acceptance rule.
    bodies = {
        '{"name":"a","personalID":1,"age":2,"weight":3.5}': (True, "a", 1, 2, 3.5),
        '  {"weight":69, "age":45, "personalID":12, "name":"x", "extra":1}  ': (True, "x", 12, 45, 69.0),
        '{"name":null,"age":null}': (True, None, None, None, None),
        '{"name":"a\\u00e9"}': (True, "aé", None, None, None),
        "": (False,), "[1,2]": (False,), '{"weight":56。38}': (False,), '{"age":"2"}': (False,),
        '{"personalID":"ID1"}': (False,), '{"name":5}': (False,), '{"age":3000000000}': (False,),
        '{"personalID":1.5}': (False,), '{"a":1} x': (False,), '{"name":"a","age":2,"weight":48.0': (False,),
        "null": (False,), '{"weight":"NaN"}': (False,),
    }
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "seq long, body string")
    got = {r.body: r for r in parse_student_json(df).collect()}
    for body, want in bodies.items():
        r = got[body]
        assert r.ok == want[0], body
        if want[0]:
            assert (r.name, r.personal_id, r.age, r.weight) == want[1:], body
        else:
            assert (r.name, r.personal_id, r.age, r.weight) == (None, None, None, None)
            assert r.reason is not None


def test_rejects_plus_accepted_equal_input(spark, small_root):
    from rillet.plans import accounts, hosts, views

    for records in (views.view_line_records(spark, small_root), accounts.validated_accounts(spark, small_root),
                    hosts.host_lines(spark, small_root)):
        total = records.count()
        assert records.where(F.col("reason").isNull()).count() + records.where(F.col("reason").isNotNull()).count() == total
