"""Jobs over the account record export (``account_lines``).

Account lines are meant as ``id,bid,realName,idCardNumber,idCardFront,status,bank``.
Two record rules are in use:

* the validated record: not blank, exactly seven fields after trailing commas
  are stripped, fields kept as untrimmed text (``parse_exact_arity``);
* the typed CSV record: every field kept, trailing empty ones too, exactly
  seven fields, ``status`` empty (null) or strict INT text (``parse_typed_accounts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import all_ascii_digits, field, split_all
from rillet.operators.changelog import retract_changes, running_count_changes
from rillet.operators.ordered import Agg, next_value, ordered_scan, previous_value
from rillet.operators.parsing import ACCOUNT_FIELDS, parse_exact_arity, parse_typed_accounts
from rillet.session import scratch_path
from rillet.sources.files import read_csv, write_csv
from rillet.sources.tables import read_table

SECOND_FIELD_FUNCTION = "second_field_rows"


def account_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "account_lines").select("line_no", "line")


def validated_accounts(spark: SparkSession, root: str) -> DataFrame:
    return parse_exact_arity(account_lines(spark, root), ACCOUNT_FIELDS)


def typed_accounts(spark: SparkSession, root: str) -> DataFrame:
    return parse_typed_accounts(account_lines(spark, root))


# ---------------------------------------------------------------- table function job

def register_second_field_function(spark: SparkSession) -> str:
    """Register the SQL function ``second_field_rows(line)``: the rows
    ``(word, one)`` a line yields - its second comma field once, or nothing for
    lines with fewer than two fields (trailing empty fields dropped).

    It returns an array of rows, expanded as a table with
    ``LATERAL VIEW inline(...)``; Spark inlines SQL functions, so the job runs
    as a native generator with no Python and no join.
    """
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {SECOND_FIELD_FUNCTION}(line STRING)
        RETURNS ARRAY<STRUCT<word: STRING, one: INT>>
        RETURN CASE
          WHEN line = '' THEN array()
          WHEN size(split(regexp_replace(line, ',+\\\\z', ''), ',', -1)) >= 2
               AND regexp_replace(line, ',+\\\\z', '') != ''
            THEN array(named_struct('word', get(split(regexp_replace(line, ',+\\\\z', ''), ',', -1), 1), 'one', 1))
          ELSE array()
        END
        """
    )
    return SECOND_FIELD_FUNCTION


def account_second_field_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running count of lines per second comma field, via a registered table
    function; the additions of the retract changelog (removals dropped)."""
    account_lines(spark, root).createOrReplaceTempView("account_lines_view")
    fn = register_second_field_function(spark)
    words = spark.sql(
        f"SELECT line_no, t.word, t.one FROM (SELECT line_no, {fn}(line) AS yielded FROM account_lines_view) "
        "LATERAL VIEW inline(yielded) t AS word, one"
    )
    counted = ordered_scan(words, ["word"], ["line_no"], {"count": Agg("sum", F.col("one").cast("long"))})
    return counted.select("line_no", "word", "count")


ACCOUNT_SECOND_FIELD_COUNTS_SQL = """
WITH p AS (
  SELECT line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM account_lines WHERE regexp_replace(line, ',+$', '') != ''
)
SELECT line_no, f[2] AS word, count(*) OVER (PARTITION BY f[2] ORDER BY line_no)::BIGINT AS count
FROM p WHERE len(f) >= 2
"""


# ---------------------------------------------------------------- typed CSV jobs

def bank_status_sums(records: DataFrame) -> DataFrame:
    return records.where(F.col("status") > 0).groupBy("bank").agg(F.sum("status").cast("long").alias("status_sum"))


def account_bank_status_sums(spark: SparkSession, root: str, sink: str | None = None) -> DataFrame:
    """Sum of positive status per bank, written to a comma-separated sink
    (overwrite) as ``bank,statusNum`` and read back with a declared schema."""
    records = typed_accounts(spark, root).where(F.col("reason").isNull())
    sums = bank_status_sums(records).select("bank", F.col("status_sum").alias("statusNum"))
    path = sink or scratch_path(spark, "bank-status-sums")
    write_csv(sums, path, mode="overwrite")
    back = read_csv(spark, path, "bank STRING, status BIGINT", escaped=True)
    return back.select("bank", F.col("status").alias("status_sum"))


def typed_account_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of the typed CSV jobs: account lines that are no typed record, with ``arity`` or ``status``."""
    return typed_accounts(spark, root).where(F.col("reason").isNotNull()).select("line_no", "line", "reason")


TYPED_ACCOUNT_REJECTS_SQL = """
SELECT line_no, line, CASE WHEN len(string_split(line, ',')) != 7 THEN 'arity' ELSE 'status' END AS reason
FROM account_lines
WHERE len(string_split(line, ',')) != 7 OR (string_split(line, ',')[6] != '' AND
  (NOT regexp_full_match(string_split(line, ',')[6], '-?[0-9]+') OR TRY_CAST(string_split(line, ',')[6] AS INTEGER) IS NULL))
"""


_TYPED_ACCOUNTS_SQL = """
typed AS (
  SELECT line_no, string_split(line, ',') AS f FROM account_lines
), rec AS (
  SELECT line_no, f[7] AS bank,
         CASE WHEN f[6] = '' THEN NULL ELSE TRY_CAST(f[6] AS INTEGER) END AS status
  FROM typed
  WHERE len(f) = 7 AND (f[6] = '' OR (regexp_full_match(f[6], '-?[0-9]+') AND TRY_CAST(f[6] AS INTEGER) IS NOT NULL))
)"""

ACCOUNT_BANK_STATUS_SUMS_SQL = "WITH " + _TYPED_ACCOUNTS_SQL + """
SELECT bank, sum(status)::BIGINT AS status_sum FROM rec WHERE status > 0 GROUP BY bank
"""


def bank_status_count_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Retract changelog of the non-null status count per bank, with a constant
    ``last_modified`` column."""
    records = typed_accounts(spark, root).where(F.col("reason").isNull()).select("line_no", "bank", "status")
    scanned = running_count_changes(records, ["bank"], "status", "line_no", out="count")
    changes = retract_changes(scanned, ["bank"], "line_no", "count")
    return changes.select("line_no", "is_add", "bank", "count", F.lit(1).cast("long").alias("last_modified"))


BANK_STATUS_COUNT_CHANGELOG_SQL = "WITH " + _TYPED_ACCOUNTS_SQL + """,
s AS (
  SELECT line_no, bank, status,
         count(status) OVER (PARTITION BY bank ORDER BY line_no) AS cnt,
         row_number() OVER (PARTITION BY bank ORDER BY line_no) AS rn
  FROM rec
)
SELECT line_no, true AS is_add, bank, cnt AS count, 1::BIGINT AS last_modified FROM s
  WHERE rn = 1 OR status IS NOT NULL
UNION ALL
SELECT line_no, false, bank, cnt - 1, 1::BIGINT FROM s WHERE rn > 1 AND status IS NOT NULL
"""


# ---------------------------------------------------------------- validated record jobs

_VALIDATED_SQL = """
parts AS (
  SELECT line_no, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM account_lines
), rec AS (
  SELECT line_no, line, f,
         CASE WHEN regexp_full_match(line, '\\s*') THEN 'blank' WHEN len(f) != 7 THEN 'arity' END AS reason
  FROM parts
)"""


def account_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Account lines failing record validation, with ``blank`` or ``arity``."""
    return validated_accounts(spark, root).where(F.col("reason").isNotNull()).select("line_no", "line", "reason")


ACCOUNT_LINE_REJECTS_SQL = "WITH " + _VALIDATED_SQL + """
SELECT line_no, line, reason FROM rec WHERE reason IS NOT NULL
"""

SINK_COLUMNS = ("line_no",) + ACCOUNT_FIELDS


def create_account_sink(spark: SparkSession, name: str, location: str) -> str:
    """Register a parquet sink table with the line number and the seven account columns."""
    cols = ", ".join(["line_no BIGINT"] + [f"{c} STRING" for c in ACCOUNT_FIELDS])
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet LOCATION '{location}'")
    return name


def account_id_insert(spark: SparkSession, root: str, account_id: str = "2096",
                      table: str | None = None) -> DataFrame:
    """Insert the validated records with the given id into a named sink table by SQL."""
    validated_accounts(spark, root).where(F.col("reason").isNull()).createOrReplaceTempView("validated_accounts")
    location = scratch_path(spark, "account-sink")
    name = table or "account_sink_" + location.rsplit("-", 1)[-1]
    create_account_sink(spark, name, location)
    cols = ", ".join(SINK_COLUMNS)
    spark.sql(f"INSERT INTO {name} SELECT {cols} FROM validated_accounts WHERE id = :id", args={"id": account_id})
    return spark.table(name)


ACCOUNT_ID_INSERT_SQL = "WITH " + _VALIDATED_SQL + """
SELECT line_no, f[1] AS id, f[2] AS bid, f[3] AS real_name, f[4] AS id_card_number, f[5] AS id_card_front,
       f[6] AS status, f[7] AS bank
FROM rec WHERE reason IS NULL AND f[1] = '2096'
"""


def merge_latest_records(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of records into the table keyed by id: the greatest
    line number wins, so replaying a batch leaves the table unchanged."""
    both = target.unionByName(batch)
    latest = both.groupBy("id").agg(F.max_by(F.struct(*ACCOUNT_FIELDS[1:], "line_no"), F.col("line_no")).alias("r"))
    return latest.select("id", *[F.col(f"r.{c}").alias(c) for c in ACCOUNT_FIELDS[1:]], F.col("r.line_no").alias("line_no"))


def account_latest_records(spark: SparkSession, root: str) -> DataFrame:
    """Each id's latest validated record."""
    records = validated_accounts(spark, root).where(F.col("reason").isNull()).select(*ACCOUNT_FIELDS, "line_no")
    empty = spark.createDataFrame([], records.schema)
    return merge_latest_records(empty, records)


ACCOUNT_LATEST_RECORDS_SQL = "WITH " + _VALIDATED_SQL + """
SELECT f[1] AS id, f[2] AS bid, f[3] AS real_name, f[4] AS id_card_number, f[5] AS id_card_front,
       f[6] AS status, f[7] AS bank, line_no
FROM rec WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY line_no DESC) = 1
"""


def record_versions(records: DataFrame) -> DataFrame:
    """Every version of each record with the lines between which it held.

    A record that equals its predecessor changes nothing.  Versions that are
    put in again as records of their first line give the same versions, so a
    history grows batch by batch.
    """
    values = ACCOUNT_FIELDS[1:]
    scanned = ordered_scan(records, ["id"], ["line_no"], {"before": previous_value(["line_no"], values)}, exclusive=True)
    same = F.struct(*values).eqNullSafe(F.struct(*[F.col(f"before.{c}") for c in values]))
    starts = scanned.where(F.col("before").isNull() | ~same).select(*ACCOUNT_FIELDS, "line_no")
    starts = ordered_scan(starts, ["id"], ["line_no"], {"version": Agg("count", F.lit(1))})
    starts = ordered_scan(starts, ["id"], ["line_no"], {"after": next_value(["line_no"], [])}, exclusive=True, reverse=True)
    return starts.select("id", "version", *values, F.col("line_no").alias("from_line"), F.col("after.line_no").alias("to_line"))


def account_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions of each validated account record, to look up earlier states."""
    return record_versions(validated_accounts(spark, root).where(F.col("reason").isNull()).select(*ACCOUNT_FIELDS, "line_no"))


ACCOUNT_HISTORY_SQL = "WITH " + _VALIDATED_SQL + """,
c AS (
  SELECT f, line_no FROM rec WHERE reason IS NULL
  QUALIFY f[2:7] IS DISTINCT FROM lag(f[2:7]) OVER (PARTITION BY f[1] ORDER BY line_no)
)
SELECT f[1] AS id, row_number() OVER w AS version, f[2] AS bid, f[3] AS real_name, f[4] AS id_card_number, f[5] AS id_card_front,
       f[6] AS status, f[7] AS bank, line_no AS from_line, lead(line_no) OVER w AS to_line
FROM c WINDOW w AS (PARTITION BY f[1] ORDER BY line_no)
"""


# ---------------------------------------------------------------- numeric audit

AUDITED_FIELDS = (("id", 1), ("id_card_number", 4), ("status", 6))


def numeric_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per audited field, how many values are purely ASCII digits (empty passes)."""
    fields = split_all("line")
    values = account_lines(spark, root).select(
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("field"), field(fields, pos).alias("value"))
            for name, pos in AUDITED_FIELDS
        ]))
    ).where(F.col("value").isNotNull())
    ok = all_ascii_digits(F.col("value"))
    return values.groupBy("field").agg(F.count_if(ok).alias("passed"), F.count_if(~ok).alias("failed"))


NUMERIC_AUDIT_SQL = """
WITH f AS (SELECT string_split(line, ',') AS f FROM account_lines),
v AS (
  SELECT 'id' AS field, f[1] AS value FROM f WHERE len(f) >= 1
  UNION ALL SELECT 'id_card_number', f[4] FROM f WHERE len(f) >= 4
  UNION ALL SELECT 'status', f[6] FROM f WHERE len(f) >= 6
)
SELECT field, count(*) FILTER (WHERE regexp_full_match(value, '[0-9]*'))::BIGINT AS passed,
       count(*) FILTER (WHERE NOT regexp_full_match(value, '[0-9]*'))::BIGINT AS failed
FROM v GROUP BY field
"""
