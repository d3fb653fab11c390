"""Jobs over keyed measurements (``keyed_values``): running sums, event-time
windows with lateness, inactivity timers, skew-resistant sums and periodic reports.

Keys compare exactly (``login``, ``Login`` and ``'login '`` are three keys).
``ts_ms`` is event time in epoch milliseconds; ``arrived_at`` is the
processing-time clock; ``seq`` is the arrival order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.lateness import ALLOWED_LATE, ON_TIME, TOO_LATE, lateness_class, with_watermark
from rillet.operators.ordered import Agg, ordered_scan
from rillet.operators.routing import tag_all
from rillet.operators.timers import inactivity_reports, periodic_totals
from rillet.operators.windows import utc_date, window_start_ms
from rillet.sources.tables import read_table

WINDOW_MS = 10_000
LATENESS_MS = 2_000


def keyed_values(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "keyed_values")


# ---------------------------------------------------------------- running and mergeable aggregates

def running_sums(rows: DataFrame, scan: Callable[..., DataFrame] = ordered_scan) -> DataFrame:
    """Running sums of keyed values; ``scan`` may carry on from earlier rows."""
    return scan(rows.select("seq", "key", "value"), ["key"], ["seq"], {"running": Agg("sum", F.col("value"))}).select("seq", "key", "running")


def keyed_running_sum(spark: SparkSession, root: str) -> DataFrame:
    """Running sum of non-null values per key, one row per input row in arrival order."""
    return running_sums(keyed_values(spark, root))


KEYED_RUNNING_SUM_SQL = """
SELECT seq, key, sum(value) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running
FROM keyed_values
"""


def average_parts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per-key (sum, count) of non-null values: partial results that add up."""
    return df.groupBy(*keys).agg(
        F.coalesce(F.sum(value), F.lit(0)).cast("long").alias("value_sum"), F.count(value).alias("value_count")
    )


def merge_average_parts(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Re-aggregate partial (sum, count) rows and derive the average."""
    merged = parts.groupBy(*keys).agg(
        F.sum("value_sum").cast("long").alias("value_sum"), F.sum("value_count").cast("long").alias("value_count")
    )
    return merged.select(*keys, "value_sum", "value_count",
                         F.try_divide(F.col("value_sum").cast("double"), F.col("value_count")).alias("value_avg"))


def mergeable_average(spark: SparkSession, root: str) -> DataFrame:
    """Average value per key with its sum and count, merged from per-day parts."""
    rows = keyed_values(spark, root).select("key", "value", utc_date("arrived_at").alias("day"))
    return merge_average_parts(average_parts(rows, ["key", "day"], "value"), ["key"])


MERGEABLE_AVERAGE_SQL = """
SELECT key, coalesce(sum(value), 0)::BIGINT AS value_sum, count(value)::BIGINT AS value_count,
       CASE WHEN count(value) > 0 THEN sum(value)::DOUBLE / count(value) END AS value_avg
FROM keyed_values GROUP BY key
"""


# ---------------------------------------------------------------- lateness

def classified_values(spark: SparkSession, root: str, size_ms: int = WINDOW_MS, lateness_ms: int = LATENESS_MS,
                      delay_ms: int = 0) -> DataFrame:
    rows = keyed_values(spark, root).select("seq", "key", "value", "ts_ms")
    marked = with_watermark(rows, "seq", "ts_ms", delay_ms=delay_ms)
    return marked.select(
        "*",
        window_start_ms("ts_ms", size_ms).alias("window_start"),
        lateness_class(F.col("ts_ms"), F.col("wm"), size_ms, lateness_ms).alias("class"),
    )


def window_firings(classified: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """The on-time total (firing 0) and one corrected total per allowed-late row."""
    on_time = classified.where(F.col("class") == ON_TIME).groupBy("key", "window_start").agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("total")
    )
    firing0 = on_time.select("key", "window_start", F.lit(0).alias("firing"), F.lit(None).cast("long").alias("late_seq"),
                             "total")
    late = classified.where(F.col("class") == ALLOWED_LATE).select("seq", "key", "window_start", "value")
    late_running = ordered_scan(late, ["key", "window_start"], ["seq"], {
        "__late_sum": Agg("sum", F.coalesce(F.col("value"), F.lit(0))),
        "firing": Agg("count", F.lit(1)),
    })
    base = on_time.select(F.col("key").alias("__k"), F.col("window_start").alias("__w"), F.col("total").alias("__base"))
    corrected = late_running.join(
        base, (late_running["key"] == base["__k"]) & (late_running["window_start"] == base["__w"]), "left"
    ).select(
        "key", "window_start", F.col("firing").cast("int").alias("firing"), F.col("seq").alias("late_seq"),
        (F.coalesce(F.col("__base"), F.lit(0)) + F.col("__late_sum")).cast("long").alias("total"),
    )
    both = firing0.select("key", "window_start", F.col("firing").cast("int"), "late_seq", "total").unionByName(corrected)
    return both.select("key", "window_start", (F.col("window_start") + F.lit(size_ms)).alias("window_end"),
                       "firing", "late_seq", "total")


def keyed_window_sums_with_lateness(spark: SparkSession, root: str, size_ms: int = WINDOW_MS,
                                    delay_ms: int = 0, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """10 s tumbling sums per key with zero delay and 2 s allowed lateness: the
    on-time total and a corrected total for each allowed-late row."""
    return window_firings(classified_values(spark, root, size_ms, lateness_ms, delay_ms), size_ms)


_CLASSIFIED_SQL = """
s AS (
  SELECT seq, key, value, ts_ms,
         max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
         (ts_ms // 10000) * 10000 AS window_start
  FROM keyed_values
), c AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < window_start + 9999 THEN 'on_time'
                 WHEN wm < window_start + 9999 + 2000 THEN 'allowed_late' ELSE 'too_late' END AS class
  FROM s
)"""

KEYED_WINDOW_SUMS_WITH_LATENESS_SQL = "WITH " + _CLASSIFIED_SQL + """,
base AS (
  SELECT key, window_start, coalesce(sum(value), 0)::BIGINT AS total FROM c WHERE class = 'on_time' GROUP BY 1, 2
), late AS (
  SELECT key, window_start, seq,
         row_number() OVER (PARTITION BY key, window_start ORDER BY seq) AS firing,
         sum(coalesce(value, 0)) OVER (PARTITION BY key, window_start ORDER BY seq) AS late_sum
  FROM c WHERE class = 'allowed_late'
)
SELECT key, window_start, window_start + 10000 AS window_end, 0 AS firing, NULL::BIGINT AS late_seq, total FROM base
UNION ALL
SELECT l.key, l.window_start, l.window_start + 10000, l.firing::INTEGER, l.seq, (coalesce(b.total, 0) + l.late_sum)::BIGINT
FROM late l LEFT JOIN base b ON b.key = l.key AND b.window_start = l.window_start
"""


def too_late_keyed_values(spark: SparkSession, root: str, size_ms: int = WINDOW_MS,
                          lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Side output of the lateness job: rows arriving after their window's allowed lateness."""
    classified = classified_values(spark, root, size_ms, lateness_ms)
    return classified.where(F.col("class") == TOO_LATE).select("seq", "key", "value", "ts_ms", "window_start", "wm")


TOO_LATE_KEYED_VALUES_SQL = "WITH " + _CLASSIFIED_SQL + """
SELECT seq, key, value, ts_ms, window_start, wm FROM c WHERE class = 'too_late'
"""


def keyed_value_watermarks(spark: SparkSession, root: str, delay_ms: int = 0) -> DataFrame:
    """Each row's bounded-disorder watermark and whether the row is behind it."""
    rows = keyed_values(spark, root).select("seq", "ts_ms")
    marked = with_watermark(rows, "seq", "ts_ms", delay_ms=delay_ms)
    behind = F.col("wm").isNotNull() & (F.col("ts_ms") <= F.col("wm"))
    return marked.select("seq", "ts_ms", "wm", behind.alias("behind"))


KEYED_VALUE_WATERMARKS_SQL = """
WITH s AS (
  SELECT seq, ts_ms, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM keyed_values
)
SELECT seq, ts_ms, wm, coalesce(ts_ms <= wm, false) AS behind FROM s
"""


# ---------------------------------------------------------------- timers

def inactivity_counts(spark: SparkSession, root: str, gap_ms: int = 9000) -> DataFrame:
    """Per key, its lifetime row count whenever the watermark passes 9 s after its last-arrived row."""
    rows = keyed_values(spark, root).select("seq", "key", "ts_ms")
    return inactivity_reports(rows, "key", "ts_ms", "seq", gap_ms=gap_ms)


INACTIVITY_COUNTS_SQL = """
WITH s AS (
  SELECT seq, key, ts_ms, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM keyed_values
), n AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq) AS cnt,
         lead(seq) OVER (PARTITION BY key ORDER BY seq) AS next_seq,
         lead(wm) OVER (PARTITION BY key ORDER BY seq) AS next_wm
  FROM s
)
SELECT key, seq, cnt::BIGINT AS count, ts_ms AS last_modified FROM n
WHERE next_seq IS NULL OR (next_wm >= ts_ms + 9000 AND next_wm > coalesce(wm, -9223372036854775808))
"""


def salted_sums(rows: DataFrame, duration: str = "10 seconds", salts: int = 100) -> DataFrame:
    """Per key and processing-time window, the value total, computed in two
    aggregates: first per (key, salt, window), then regrouped by the key.  The
    salt is a hash of the arrival number, so retries reproduce it."""
    salted = rows.select("key", "value", "arrived_at", F.pmod(F.xxhash64("seq"), F.lit(salts)).alias("salt"))
    partial = salted.groupBy("key", "salt", F.window("arrived_at", duration).alias("w")).agg(
        F.sum("value").alias("part")
    )
    total = partial.groupBy("key", "w").agg(F.coalesce(F.sum("part"), F.lit(0)).cast("long").alias("total"))
    return total.select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total")


def salted_window_sums(spark: SparkSession, root: str, salts: int = 100) -> DataFrame:
    """Skew-resistant 10 s processing-time window sums per key."""
    return salted_sums(keyed_values(spark, root), salts=salts)


SALTED_WINDOW_SUMS_SQL = """
SELECT key, time_bucket(INTERVAL 10 SECOND, timezone('UTC', arrived_at), TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 10 SECOND, timezone('UTC', arrived_at), TIMESTAMP '1970-01-01') + INTERVAL 10 SECOND AS window_end,
       coalesce(sum(value), 0)::BIGINT AS total
FROM keyed_values GROUP BY 1, 2, 3
"""


def periodic_key_totals(spark: SparkSession, root: str, salts: int = 100, period_seconds: int = 30) -> DataFrame:
    """Second stage of the skew job: per key, the window sums that arrive in each 30 s period from its first one on, empty periods as 0."""
    sums = salted_window_sums(spark, root, salts)
    return periodic_totals(sums, "key", "total", "window_end", period_seconds=period_seconds)


PERIODIC_KEY_TOTALS_SQL = """
WITH w AS (SELECT key, epoch_us(arrived_at) // 10000000 * 10000000 + 10000000 AS ends, value FROM keyed_values),
t AS (SELECT key, min(ends) AS t0 FROM w GROUP BY key),
p AS (SELECT w.key, t.t0, (w.ends - t.t0) // 30000000 AS period, w.value FROM w JOIN t USING (key)), tot AS (SELECT key, t0, period, coalesce(sum(value), 0) AS total FROM p GROUP BY 1, 2, 3),
last AS (SELECT key, t0, max(period) AS lp FROM tot GROUP BY 1, 2),
spine AS (SELECT key, t0, unnest(range(0, lp + 1)) AS period FROM last)
SELECT s.key, s.period::BIGINT AS period, make_timestamp(s.t0 + (s.period + 1) * 30000000) AS report_at,
       coalesce(tot.total, 0)::BIGINT AS total
FROM spine s LEFT JOIN tot USING (key, t0, period)
"""


# ---------------------------------------------------------------- relative periods

DEFAULT_AS_OF = dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)
PERIODS = (("day", "1 DAY"), ("hour", "1 HOUR"), ("minute", "1 MINUTE"))


def relative_time_slice(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows and value totals per key over the day, hour and minute before ``as_of``.

    The three periods nest, so one range filter on the widest (pushed to the
    scan) feeds all of them and each row is tagged with every period it is in.
    """
    end = F.lit(as_of)
    rows = keyed_values(spark, root).where(
        (F.col("arrived_at") >= end - F.expr("INTERVAL 1 DAY")) & (F.col("arrived_at") < end)
    )
    tagged = tag_all(rows, {name: F.col("arrived_at") >= end - F.expr(f"INTERVAL {span}") for name, span in PERIODS},
                     "period")
    return tagged.groupBy("period", "key").agg(
        F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("value_sum")
    )


RELATIVE_TIME_SLICE_SQL = """
WITH p AS (
  SELECT 'day' AS period, INTERVAL 1 DAY AS span UNION ALL SELECT 'hour', INTERVAL 1 HOUR
  UNION ALL SELECT 'minute', INTERVAL 1 MINUTE
)
SELECT p.period, v.key, count(*)::BIGINT AS events, coalesce(sum(v.value), 0)::BIGINT AS value_sum
FROM keyed_values v JOIN p
  ON v.arrived_at >= TIMESTAMPTZ '2026-03-31 00:00:00+00' - p.span AND v.arrived_at < TIMESTAMPTZ '2026-03-31 00:00:00+00'
GROUP BY 1, 2
"""
