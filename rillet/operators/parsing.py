"""Record ingestion: delimited lines and JSON bodies into typed rows plus rejects.

Every parser returns the input's columns, the typed fields and a ``reason``
column that is null for accepted rows.  Split fields and parsed values are
projected once and then referenced, because Spark does not share an
expression across the branches of conditional expressions.  Callers split accepted rows
from the quarantine with ``where(reason is null)`` / ``where(reason is not
null)``, so one scan feeds both outputs and accepted plus rejected rows always
equal the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import field, is_blank, java_int, split_fields, strict_int, split_all

VIEW_FIELDS = ("product_id", "user_name", "event_type", "event_time")
ACCOUNT_FIELDS = ("id", "bid", "real_name", "id_card_number", "id_card_front", "status", "bank")


def parse_view_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """``productId,userName,eventType,eventTime`` lines into typed rows.

    Trailing commas are stripped and fields are kept untrimmed.  At least four
    fields are needed (extra ones are ignored); the type must be INT text and
    the time BIGINT text (optional sign and decimal digits, full-width digits
    allowed).  ``reason`` is the first failing check: arity, type or time.
    """
    # The generator keeps filters on the reason above it, where each line has been split once.
    split = df.select("*", F.explode(F.array(split_fields(line))).alias("__fields"))
    fields = F.col("__fields")
    typed = split.select(
        "*",
        java_int(field(fields, 3), "int").alias("__etype"),
        java_int(field(fields, 4), "bigint").alias("__etime"),
    )
    etype, etime = F.col("__etype"), F.col("__etime")
    reason = (
        F.when(F.size(fields) < 4, F.lit("arity"))
        .when(etype.isNull(), F.lit("type"))
        .when(etime.isNull(), F.lit("time"))
    )
    return typed.select(
        *df.columns,
        field(fields, 1).alias("product_id"),
        field(fields, 2).alias("user_name"),
        etype.alias("event_type"),
        etime.alias("event_time"),
        reason.alias("reason"),
    )


def parse_exact_arity(df: DataFrame, names: tuple[str, ...], line: str = "line") -> DataFrame:
    """Lines that must have exactly ``len(names)`` comma fields after trailing
    commas are stripped; fields stay untrimmed text.  Reasons: ``blank`` for an
    empty or white-space line, else ``arity``."""
    split = df.select("*", split_fields(line).alias("__fields"))
    fields = F.col("__fields")
    reason = F.when(is_blank(line), F.lit("blank")).when(F.size(fields) != len(names), F.lit("arity"))
    checked = split.select("*", reason.alias("reason"))
    ok = F.col("reason").isNull()
    return checked.select(
        *df.columns,
        *[F.when(ok, field(fields, i + 1)).alias(n) for i, n in enumerate(names)],
        "reason",
    )


def parse_typed_accounts(df: DataFrame, line: str = "line") -> DataFrame:
    """Account lines as a typed 7-column CSV record: every field kept (trailing
    empty ones too), exactly seven fields, status empty (null) or strict INT
    text.  ``reason``: ``arity`` or ``status``."""
    split = df.select("*", split_all(line).alias("__fields"))
    fields = F.col("__fields")
    status_text = field(fields, 6)
    typed = split.select("*", strict_int(status_text, "int").alias("__status"))
    status = F.col("__status")
    reason = (
        F.when(F.size(fields) != 7, F.lit("arity"))
        .when((status_text != "") & status.isNull(), F.lit("status"))
    )
    checked = typed.select("*", reason.alias("reason"))
    ok = F.col("reason").isNull()
    out = [F.when(ok, field(fields, i + 1)).alias(n) for i, n in enumerate(ACCOUNT_FIELDS) if n != "status"]
    return checked.select(*df.columns, *out, F.when(ok, status).alias("status"), "reason")


def _absent(kind: Column) -> Column:
    return kind.isNull() | (kind == "VOID")


def _numeric(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def parse_json_fields(df: DataFrame, body: str, kinds: dict[str, str]) -> DataFrame:
    """Add the parsed body as ``__v`` (null if it isn't exactly one JSON value) and the kind of each named field.

    The generator keeps filters on the outcome above it, so each body is parsed
    once.  The parser stops after the first value; therefore the body is parsed
    as the first element of an array that must go on with the body's own hash.
    """
    end = F.sha2(F.col(body), 256)
    pair = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(',"'), end, F.lit('"]')))
    parsed = df.select("*", end.alias("__end"), F.explode(F.array(pair)).alias("__pair"))
    whole = F.try_variant_get("__pair", "$[1]", "string") == F.col("__end")
    value = parsed.select("*", F.when(whole, F.try_variant_get("__pair", "$[0]", "variant")).alias("__v")).drop("__end", "__pair")
    kind = lambda field: F.schema_of_variant(F.try_variant_get("__v", f"$.{field}", "variant"))
    return value.select("*", *[kind(field).alias(name) for field, name in kinds.items()])


def is_json_object(body: str) -> Column:
    """Whether valid JSON is an object: its text starts with ``{`` and ends with ``}``."""
    return F.regexp_like(F.col(body), F.lit(r"\A\s*\{[\s\S]*\}\s*\z"))


def parse_keyed_json(df: DataFrame, body: str = "value") -> DataFrame:
    """Message bodies as ``id bigint, ip string, date_text string`` with a ``reason``, null for accepted bodies.

    A body is one JSON object; a missing or null field gives null, any other
    field is ignored.  Reasons: ``malformed``, ``not_object``, ``id_type``,
    ``ip_type``, ``date_type``.  Null bodies have no reason and no values.
    """
    typed = parse_json_fields(df, body, {"id": "__id_k", "ip": "__ip_k", "date": "__date_k"})
    fits = lambda name, kind: _absent(F.col(name)) | (F.col(name) == kind)
    reason = F.when(F.col(body).isNotNull(), (
        F.when(F.col("__v").isNull(), F.lit("malformed"))
        .when(~is_json_object(body), F.lit("not_object"))
        .when(~fits("__id_k", "BIGINT"), F.lit("id_type"))
        .when(~fits("__ip_k", "STRING"), F.lit("ip_type"))
        .when(~fits("__date_k", "STRING"), F.lit("date_type"))
    ))
    checked = typed.select("*", reason.alias("reason"))
    value = lambda field, kind: F.when(F.col("reason").isNull(), F.try_variant_get("__v", f"$.{field}", kind))
    return checked.select(
        *df.columns, value("id", "bigint").alias("id"), value("ip", "string").alias("ip"), value("date", "string").alias("date_text"), "reason"
    )


def parse_student_json(df: DataFrame, body: str = "body") -> DataFrame:
    """JSON student bodies bound to ``name string, personalID bigint, age int,
    weight double``; the schema is declared, never inferred.

    A body is accepted when it is exactly one JSON object (white space around
    it allowed) whose known fields, where present, are null or of the right
    JSON kind: name a string, personalID an integer within BIGINT, age an
    integer within INT, weight any number.  Anything else is rejected with a
    reason and null values.
    """
    typed = parse_json_fields(df, body, {"name": "__name_k", "personalID": "__pid_k", "age": "__age_k", "weight": "__weight_k"}).select(
        "*", F.try_variant_get("__v", "$.age", "int").alias("__age")
    )
    v = F.col("__v")
    name_k, pid_k, age_k, weight_k = (F.col(c) for c in ("__name_k", "__pid_k", "__age_k", "__weight_k"))
    age_value = F.col("__age")
    reason = (
        F.when(v.isNull(), F.lit("malformed"))
        .when(~is_json_object(body), F.lit("not_object"))
        .when(~(_absent(name_k) | (name_k == "STRING")), F.lit("name_type"))
        .when(~(_absent(pid_k) | (pid_k == "BIGINT")), F.lit("personal_id_type"))
        .when(~(_absent(age_k) | ((age_k == "BIGINT") & age_value.isNotNull())), F.lit("age_type"))
        .when(~(_absent(weight_k) | _numeric(weight_k)), F.lit("weight_type"))
    )
    checked = typed.select("*", reason.alias("reason"))
    ok = F.col("reason").isNull()
    return checked.select(
        *df.columns,
        ok.alias("ok"),
        F.when(ok, F.try_variant_get(v, "$.name", "string")).alias("name"),
        F.when(ok, F.try_variant_get(v, "$.personalID", "bigint")).alias("personal_id"),
        F.when(ok, age_value).alias("age"),
        F.when(ok, F.try_variant_get(v, "$.weight", "double")).alias("weight"),
        "reason",
    )
