"""Jobs over the product view feed (``view_lines``) and the typed view log (``product_views``).

Each public job takes ``(spark, root)``: ``root`` is the folder holding the
event tables.  Parameters have the defaults the jobs were designed with.  SQL
constants named ``*_SQL`` state the same results over the raw tables and are
used by the test suite as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rillet.operators.distinct import hll_estimate, hll_sketches, hll_union, running_bloom_distinct, theta_distinct
from rillet.operators.lateness import lateness_class, with_watermark
from rillet.operators.ordered import DEFAULT_BUCKET_WIDTH, ordered_scan, previous_value, prior_maximum
from rillet.operators.parsing import parse_view_lines
from rillet.operators.routing import tag_all, tag_first
from rillet.operators.spread import spread
from rillet.operators.windows import explode_sliding_ms, format_ms, utc_date, window_start_ms, window_end_ms
from rillet.sources.tables import read_table

DAY_MS = 86_400_000
# 0001-01-01 and 9999-12-31 in days from 1970-01-01.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896
VIEW = 1
CART = 2
BUY = 3
FAVOURITE = 4
HOT_PRODUCT = "SKU-99900777"


# ---------------------------------------------------------------- view feed report

def view_line_records(spark: SparkSession, root: str) -> DataFrame:
    """Parsed view lines with a ``reason`` (null when accepted)."""
    return parse_view_lines(read_table(spark, root, "view_lines").select("line_no", "line"))


def sliding_view_report(parsed: DataFrame, *, size_ms: int = 3000, slide_ms: int = 2000,
                        bucket_width: int = DEFAULT_BUCKET_WIDTH, earlier_max: int | None = None) -> DataFrame:
    """Views per product in sliding event-time windows under an ascending watermark.

    The watermark at a line is the greatest event time of earlier accepted
    lines (any product or type); a window has fired, and a row no longer counts
    toward it, once that maximum reached the window's end.  No lateness is
    allowed, and every window still open at the end of input is flushed.
    ``earlier_max`` is the greatest event time of lines before this input.
    """
    accepted = parsed.where(F.col("reason").isNull()).select("line_no", "product_id", "event_type", "event_time")
    scanned = prior_maximum(accepted, "line_no", "event_time", "prior_max", bucket_width=bucket_width)
    if earlier_max is not None:
        scanned = scanned.withColumn("prior_max", F.greatest("prior_max", F.lit(earlier_max).cast("long")))
    views = explode_sliding_ms(scanned.where(F.col("event_type") == VIEW), "event_time", size_ms, slide_ms)
    counted = (
        views.where(F.col("prior_max").isNull() | (F.col("prior_max") < window_end_ms("window_start", size_ms)))
        .groupBy("product_id", "window_start")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    window_end = window_end_ms("window_start", size_ms)
    return counted.select(
        "product_id",
        "window_start",
        window_end.alias("window_end"),
        format_ms(window_end, "yyyyMMdd HH:mm:ss").alias("window_end_text"),
        "views",
    )


def product_view_window_report(spark: SparkSession, root: str, size_ms: int = 3000, slide_ms: int = 2000) -> DataFrame:
    """Views per product in 3 s windows sliding by 2 s, read from the raw view feed."""
    return sliding_view_report(view_line_records(spark, root), size_ms=size_ms, slide_ms=slide_ms)


def late_view_windows(parsed: DataFrame, *, size_ms: int = 3000, slide_ms: int = 2000,
                      bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Side output of the report: each (view, window) the watermark had
    already closed when the view arrived, with the watermark's maximum then."""
    accepted = parsed.where(F.col("reason").isNull()).select("line_no", "product_id", "event_type", "event_time")
    scanned = prior_maximum(accepted, "line_no", "event_time", "prior_max", bucket_width=bucket_width)
    views = explode_sliding_ms(scanned.where(F.col("event_type") == VIEW), "event_time", size_ms, slide_ms)
    return views.where(F.col("prior_max") >= window_end_ms("window_start", size_ms)).select(
        "line_no", "product_id", "event_time", "window_start", "prior_max"
    )


def view_report_late_views(spark: SparkSession, root: str, size_ms: int = 3000, slide_ms: int = 2000) -> DataFrame:
    """Views the report could not count in a window because it had already fired."""
    return late_view_windows(view_line_records(spark, root), size_ms=size_ms, slide_ms=slide_ms)


def view_report_corrections(spark: SparkSession, root: str, size_ms: int = 3000, slide_ms: int = 2000) -> DataFrame:
    """Windows that the report counted too low, with the number of late views it missed."""
    accepted = view_line_records(spark, root).where(F.col("reason").isNull()).select("line_no", "product_id", "event_type", "event_time")
    scanned = prior_maximum(accepted, "line_no", "event_time", "prior_max")
    views = explode_sliding_ms(scanned.where(F.col("event_type") == VIEW), "event_time", size_ms, slide_ms)
    window_end = window_end_ms("window_start", size_ms)
    counts = views.groupBy("product_id", "window_start").agg(F.count("*").alias("complete"), F.count_if(F.col("prior_max") >= window_end).alias("missed"))
    return counts.where("missed > 0").select(
        "product_id", "window_start", window_end.alias("window_end"), (F.col("complete") - F.col("missed")).alias("reported"), "complete", "missed"
    )


def unique_views(parsed: DataFrame) -> DataFrame:
    """Accepted view lines, each view once with its first line, and the UTC day (null outside the years 1 to 9999)."""
    values = ["product_id", "user_name", "event_type", "event_time"]
    views = parsed.where(F.col("reason").isNull()).groupBy(*values).agg(F.min("line_no").alias("line_no"))
    days = F.floor(F.col("event_time") / F.lit(DAY_MS))
    day = F.when(days.between(FIRST_DAY, LAST_DAY), F.date_from_unix_date(days.cast("int")))
    return views.select("line_no", *values, day.alias("day"))


def daily_view_table(spark: SparkSession, root: str) -> DataFrame:
    """The view feed as a typed table that holds each view once, with its day."""
    return unique_views(view_line_records(spark, root))


def view_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """View lines the report cannot parse, with the first failing check."""
    return view_line_records(spark, root).where(F.col("reason").isNotNull()).select("line_no", "line", "reason")


_VIEW_LINE_FIELDS_SQL = """
parts AS (
  SELECT line_no, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM view_lines
), typed AS (
  SELECT line_no, line, len(f) AS n, f[1] AS product_id,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9０-９]+')
              THEN TRY_CAST(translate(f[3], '０１２３４５６７８９', '0123456789') AS INTEGER) END AS event_type,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9０-９]+')
              THEN TRY_CAST(translate(f[4], '０１２３４５６７８９', '0123456789') AS BIGINT) END AS event_time
  FROM parts
)"""

DAILY_VIEW_TABLE_SQL = "WITH " + _VIEW_LINE_FIELDS_SQL + """
SELECT min(line_no) AS line_no, product_id, f2 AS user_name, event_type, event_time,
       CASE WHEN event_time BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(event_time)::DATE END AS day
FROM (SELECT t.*, p.f[2] AS f2 FROM typed t JOIN parts p USING (line_no))
WHERE n >= 4 AND event_type IS NOT NULL AND event_time IS NOT NULL GROUP BY 2, 3, 4, 5
"""

PRODUCT_VIEW_WINDOW_REPORT_SQL = "WITH " + _VIEW_LINE_FIELDS_SQL + """,
acc AS (
  SELECT *, max(event_time) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM typed WHERE n >= 4 AND event_type IS NOT NULL AND event_time IS NOT NULL
), win AS (
  SELECT product_id, event_time, prior_max,
         unnest([(event_time // 2000) * 2000, (event_time // 2000) * 2000 - 2000]) AS window_start
  FROM acc WHERE event_type = 1
)
SELECT product_id, window_start, window_start + 3000 AS window_end,
       strftime(epoch_ms(window_start + 3000), '%Y%m%d %H:%M:%S') AS window_end_text,
       count(*)::BIGINT AS views
FROM win
WHERE event_time < window_start + 3000 AND (prior_max IS NULL OR prior_max < window_start + 3000)
GROUP BY product_id, window_start
"""

VIEW_REPORT_LATE_VIEWS_SQL = "WITH " + _VIEW_LINE_FIELDS_SQL + """,
acc AS (
  SELECT *, max(event_time) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM typed WHERE n >= 4 AND event_type IS NOT NULL AND event_time IS NOT NULL
), win AS (
  SELECT line_no, product_id, event_time, prior_max,
         unnest([(event_time // 2000) * 2000, (event_time // 2000) * 2000 - 2000]) AS window_start
  FROM acc WHERE event_type = 1
)
SELECT line_no, product_id, event_time, window_start, prior_max FROM win
WHERE event_time < window_start + 3000 AND prior_max >= window_start + 3000
"""

VIEW_REPORT_CORRECTIONS_SQL = "WITH " + _VIEW_LINE_FIELDS_SQL + """,
acc AS (
  SELECT *, max(event_time) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM typed WHERE n >= 4 AND event_type IS NOT NULL AND event_time IS NOT NULL
), win AS (
  SELECT product_id, event_time, prior_max, unnest([(event_time // 2000) * 2000, (event_time // 2000) * 2000 - 2000]) AS window_start
  FROM acc WHERE event_type = 1
), c AS (
  SELECT product_id, window_start, count(*) AS complete, count(*) FILTER (WHERE prior_max IS NULL OR prior_max < window_start + 3000) AS reported
  FROM win WHERE event_time < window_start + 3000 GROUP BY 1, 2
)
SELECT product_id, window_start, window_start + 3000 AS window_end, reported, complete, complete - reported AS missed
FROM c WHERE complete > reported
"""

VIEW_LINE_REJECTS_SQL = "WITH " + _VIEW_LINE_FIELDS_SQL + """
SELECT line_no, line,
       CASE WHEN n < 4 THEN 'arity' WHEN event_type IS NULL THEN 'type' ELSE 'time' END AS reason
FROM typed
WHERE n < 4 OR event_type IS NULL OR event_time IS NULL
"""


# ---------------------------------------------------------------- typed view log

def product_views(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_views")


def salted_window_counts(views: DataFrame, *, size_ms: int = 3000, slide_ms: int = 2000,
                         salts: int = 100) -> DataFrame:
    """Sliding-window view counts with the hot product spread over ``salts`` groups.

    The salt is a hash of the arrival number, not a random draw, so a retried
    task assigns the same salt and the result never depends on it.  The first
    aggregate runs per (product, salt, window); the second regroups by product.
    Windows are short and hold few views of a product, so counting hardly makes
    fewer rows: they are dealt out before each count, not after it.
    """
    most = views.count() * -(-size_ms // slide_ms)
    rows = views.where((F.col("event_type") == VIEW) & F.col("event_time").isNotNull()).select(
        "product_id", "event_time", F.pmod(F.xxhash64("seq"), F.lit(salts)).alias("salt")
    )
    windows = explode_sliding_ms(rows, "event_time", size_ms, slide_ms)
    partial = spread(windows, most, "product_id", "salt", "window_start").groupBy("product_id", "salt", "window_start").agg(F.count(F.lit(1)).alias("views"))
    return spread(partial, most, "product_id", "window_start").groupBy("product_id", "window_start").agg(F.sum("views").cast("long").alias("views")).select(
        "product_id", "window_start", (F.col("window_start") + F.lit(size_ms)).alias("window_end"), "views"
    )


def salted_sliding_view_counts(spark: SparkSession, root: str, salts: int = 100) -> DataFrame:
    """Views per product in 3 s windows sliding by 2 s, hot product salted."""
    return salted_window_counts(product_views(spark, root), salts=salts)


SALTED_SLIDING_VIEW_COUNTS_SQL = """
WITH win AS (
  SELECT product_id, event_time,
         unnest([(event_time // 2000) * 2000, (event_time // 2000) * 2000 - 2000]) AS window_start
  FROM product_views WHERE event_type = 1 AND event_time IS NOT NULL
)
SELECT product_id, window_start, window_start + 3000 AS window_end, count(*)::BIGINT AS views
FROM win WHERE event_time < window_start + 3000
GROUP BY product_id, window_start
"""


def view_routes_by_filter(spark: SparkSession, root: str) -> DataFrame:
    """Independent route filters (view, engaged, buy); a row reaches every route it passes."""
    views = product_views(spark, root)
    t = F.col("event_type")
    routed = tag_all(views, {"view": t == VIEW, "engaged": t.isin(CART, BUY, FAVOURITE), "buy": t == BUY}, "route")
    return routed.select("route", "seq")


VIEW_ROUTES_BY_FILTER_SQL = """
SELECT 'view' AS route, seq FROM product_views WHERE event_type = 1
UNION ALL SELECT 'engaged', seq FROM product_views WHERE event_type IN (2, 3, 4)
UNION ALL SELECT 'buy', seq FROM product_views WHERE event_type = 3
"""


def view_routes_by_tags(spark: SparkSession, root: str) -> DataFrame:
    """Each view carries the tags it earns (hot, view, delayed); untagged rows vanish."""
    views = product_views(spark, root)
    arrived_ms = F.unix_millis("arrived_at")
    tags = {
        "hot": F.col("product_id") == HOT_PRODUCT,
        "view": F.col("event_type") == VIEW,
        "delayed": F.col("event_time").isNotNull() & (arrived_ms - F.col("event_time") > 1000),
    }
    return tag_all(views, tags, "tag").select("tag", "seq")


VIEW_ROUTES_BY_TAGS_SQL = """
SELECT 'hot' AS tag, seq FROM product_views WHERE product_id = 'SKU-99900777'
UNION ALL SELECT 'view', seq FROM product_views WHERE event_type = 1
UNION ALL SELECT 'delayed', seq FROM product_views
  WHERE event_time IS NOT NULL AND epoch_us(arrived_at) // 1000 - event_time > 1000
"""


def side_output_tags(views: DataFrame) -> DataFrame:
    t = F.col("event_type")
    return tag_first(views, [("buy", t == BUY), ("cart", t == CART), ("view", t == VIEW)], "output")


def view_side_outputs(spark: SparkSession, root: str) -> DataFrame:
    """One pass, first matching rule wins (buy, cart, view); unmatched rows go nowhere."""
    return side_output_tags(product_views(spark, root)).select("output", "seq")


VIEW_SIDE_OUTPUTS_SQL = """
SELECT CASE event_type WHEN 3 THEN 'buy' WHEN 2 THEN 'cart' ELSE 'view' END AS output, seq
FROM product_views WHERE event_type IN (1, 2, 3)
"""


def key_partition(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """Hash-partition views by product into ``n`` partitions; rows unchanged."""
    views = product_views(spark, root).select("seq", "product_id")
    return views.repartition(n, "product_id").select("seq", "product_id", F.spark_partition_id().alias("part"))


def job_row_counter(spark: SparkSession, root: str) -> DataFrame:
    """Count rows with a job-wide counter while they pass through unchanged.

    ``observe`` metrics are merged only from successful task attempts, so a
    retried task is counted once.  The pass-through result is written to the
    no-op sink here; a caller can write it anywhere instead.
    """
    observation = Observation("row_counter")
    passed = product_views(spark, root).observe(observation, F.count(F.lit(1)).alias("rows"))
    passed.write.format("noop").mode("overwrite").save()
    return spark.createDataFrame([(int(observation.get["rows"]),)], "rows bigint")


JOB_ROW_COUNTER_SQL = "SELECT count(*)::BIGINT AS rows FROM product_views"


def event_time_order_violations(spark: SparkSession, root: str) -> DataFrame:
    """Views whose event time is below the greatest earlier event time."""
    views = product_views(spark, root).where(F.col("event_time").isNotNull()).select("seq", "product_id", "event_time")
    scanned = prior_maximum(views, "seq", "event_time", "prior_max")
    return scanned.where(F.col("event_time") < F.col("prior_max")).select(
        "seq", "product_id", "event_time", "prior_max", (F.col("prior_max") - F.col("event_time")).alias("behind_ms")
    )


EVENT_TIME_ORDER_VIOLATIONS_SQL = """
WITH s AS (
  SELECT seq, product_id, event_time,
         max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM product_views WHERE event_time IS NOT NULL
)
SELECT seq, product_id, event_time, prior_max, prior_max - event_time AS behind_ms
FROM s WHERE event_time < prior_max
"""


def view_lateness_classes(spark: SparkSession, root: str, size_ms: int = 10_000, lateness_ms: int = 2000) -> DataFrame:
    """Daily counts of on-time, allowed-late and too-late views for 10 s windows."""
    views = product_views(spark, root).where(F.col("event_time").isNotNull()).select("seq", "event_time")
    marked = with_watermark(views, "seq", "event_time")
    classed = marked.select(
        utc_date(F.timestamp_millis("event_time")).alias("day"),
        lateness_class(F.col("event_time"), F.col("wm"), size_ms, lateness_ms).alias("class"),
    )
    return classed.groupBy("day", "class").agg(F.count(F.lit(1)).alias("rows"))


VIEW_LATENESS_CLASSES_SQL = """
WITH s AS (
  SELECT event_time,
         max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM product_views WHERE event_time IS NOT NULL
), c AS (
  SELECT epoch_ms(event_time)::DATE AS day,
         CASE WHEN wm IS NULL OR wm < (event_time // 10000) * 10000 + 9999 THEN 'on_time'
              WHEN wm < (event_time // 10000) * 10000 + 9999 + 2000 THEN 'allowed_late'
              ELSE 'too_late' END AS class
  FROM s
)
SELECT day, class, count(*)::BIGINT AS rows FROM c GROUP BY day, class
"""


# ---------------------------------------------------------------- calendar rollups

def _dated_views(spark: SparkSession, root: str) -> DataFrame:
    views = product_views(spark, root).where(F.col("event_time").isNotNull()).select("event_type", "event_time")
    return views.select("event_type", utc_date(F.timestamp_millis("event_time")).alias("date"))


def _totals(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == BUY).alias("buys")
    )


def month_rollup(spark: SparkSession, root: str, offset: int = 0) -> DataFrame:
    """View totals per calendar month ``offset`` months after each event's month."""
    first = F.add_months(F.trunc("date", "month"), offset)
    dated = _dated_views(spark, root).select("event_type", first.alias("month_first"))
    return _totals(dated, "month_first").select(
        "month_first", F.last_day("month_first").alias("month_last"), "events", "buys"
    )


MONTH_ROLLUP_SQL = """
SELECT date_trunc('month', epoch_ms(event_time))::DATE AS month_first,
       last_day(epoch_ms(event_time))::DATE AS month_last,
       count(*)::BIGINT AS events, count(*) FILTER (WHERE event_type = 3)::BIGINT AS buys
FROM product_views WHERE event_time IS NOT NULL GROUP BY 1, 2
"""


def week_rollup(spark: SparkSession, root: str, offset_days: int = 0) -> DataFrame:
    """View totals per Monday-first week of each event date shifted by ``offset_days``."""
    dated = _dated_views(spark, root).select(
        "event_type", F.trunc(F.date_add("date", offset_days), "week").alias("week_start")
    )
    return _totals(dated, "week_start")


WEEK_ROLLUP_SQL = """
SELECT date_trunc('week', epoch_ms(event_time))::DATE AS week_start,
       count(*)::BIGINT AS events, count(*) FILTER (WHERE event_type = 3)::BIGINT AS buys
FROM product_views WHERE event_time IS NOT NULL GROUP BY 1
"""


def anchor_date(date: str, code: int):
    """Anchor of a date: weekday ``code`` (1 Monday .. 7 Sunday) of its
    Monday-first week, 8 the first and 9 the last day of its month, else the date."""
    if 1 <= code <= 7:
        return F.date_add(F.trunc(date, "week"), code - 1)
    if code == 8:
        return F.trunc(date, "month")
    if code == 9:
        return F.last_day(date)
    return F.col(date)


def anchor_rollup(spark: SparkSession, root: str, code: int = 9) -> DataFrame:
    """View totals per anchor date of each event date."""
    dated = _dated_views(spark, root).select("event_type", anchor_date("date", code).alias("anchor"))
    return _totals(dated, "anchor")


ANCHOR_ROLLUP_SQL = """
SELECT last_day(epoch_ms(event_time))::DATE AS anchor,
       count(*)::BIGINT AS events, count(*) FILTER (WHERE event_type = 3)::BIGINT AS buys
FROM product_views WHERE event_time IS NOT NULL GROUP BY 1
"""


def quarter_hour_rollup(spark: SparkSession, root: str) -> DataFrame:
    """View totals per quarter hour of arrival, labelled by the next quarter hour."""
    views = product_views(spark, root).select("arrived_at")
    counted = views.groupBy(F.window("arrived_at", "15 minutes").alias("w")).agg(F.count(F.lit(1)).alias("events"))
    return counted.select(
        F.col("w.start").alias("window_start"), format_ms(F.unix_millis("w.end"), "HH:mm").alias("label"), "events"
    )


QUARTER_HOUR_ROLLUP_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', arrived_at)) AS window_start,
       strftime(time_bucket(INTERVAL 15 MINUTE, timezone('UTC', arrived_at)) + INTERVAL 15 MINUTE, '%H:%M') AS label,
       count(*)::BIGINT AS events
FROM product_views GROUP BY 1, 2
"""


def epoch_rollup(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """View totals per hour of event time formatted ``yyyyMMdd HH`` in ``tz``."""
    views = product_views(spark, root).where(F.col("event_time").isNotNull()).select("event_time", "product_id")
    return views.groupBy(format_ms("event_time", "yyyyMMdd HH", tz).alias("hour_text")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("product_id").alias("products")
    )


EPOCH_ROLLUP_SQL = """
SELECT strftime(epoch_ms(event_time), '%Y%m%d %H') AS hour_text,
       count(*)::BIGINT AS events, count(DISTINCT product_id)::BIGINT AS products
FROM product_views WHERE event_time IS NOT NULL GROUP BY 1
"""


# ---------------------------------------------------------------- distinct users

def sketch_distinct_users(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Distinct users per product from HyperLogLog sketches kept per day and unioned."""
    views = product_views(spark, root).select(
        "product_id", "user_name", utc_date("arrived_at").alias("day")
    )
    daily = hll_sketches(views, ["product_id", "day"], "user_name", lg_k)
    whole = hll_union(daily, ["product_id"])
    return whole.select("product_id", hll_estimate("sketch").alias("users_est"))


SKETCH_DISTINCT_USERS_SQL = """
SELECT product_id, count(DISTINCT user_name)::DOUBLE AS users_est FROM product_views GROUP BY product_id
"""


def distinct_viewers_per_window(spark: SparkSession, root: str, size_ms: int = 3_600_000, lg_k: int = 14) -> DataFrame:
    """Estimated distinct users per product in hourly event-time windows (one sketch each)."""
    views = product_views(spark, root).where(F.col("event_time").isNotNull() & F.col("user_name").isNotNull())
    keyed = views.select("product_id", "user_name", window_start_ms("event_time", size_ms).alias("window_start"))
    sketches = hll_sketches(keyed, ["product_id", "window_start"], "user_name", lg_k)
    return sketches.select("product_id", "window_start", hll_estimate("sketch").alias("viewers"))


DISTINCT_VIEWERS_PER_WINDOW_SQL = """
SELECT product_id, (event_time // 3600000) * 3600000 AS window_start,
       count(DISTINCT user_name)::DOUBLE AS viewers
FROM product_views WHERE event_time IS NOT NULL AND user_name IS NOT NULL GROUP BY 1, 2
"""


def adaptive_distinct_users(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct users per product and day: exact while small, a Theta sketch when large."""
    views = product_views(spark, root).where(F.col("event_time").isNotNull())
    keyed = views.select("product_id", "user_name", utc_date(F.timestamp_millis("event_time")).alias("day"))
    return theta_distinct(keyed, ["product_id", "day"], "user_name", rsd)


ADAPTIVE_DISTINCT_USERS_SQL = """
SELECT product_id, epoch_ms(event_time)::DATE AS day, count(DISTINCT user_name)::DOUBLE AS users_est
FROM product_views WHERE event_time IS NOT NULL GROUP BY 1, 2
"""


def running_filter_distinct(spark: SparkSession, root: str, capacity: int = 10_000_000) -> DataFrame:
    """Per row, users a per-product Bloom filter (10 million values) has judged new so far."""
    views = product_views(spark, root).select("seq", "product_id", "user_name")
    return running_bloom_distinct(views, ["product_id"], "user_name", "seq", capacity=capacity).select(
        "seq", "product_id", "seen"
    )


def with_resent(views: DataFrame, ttl_hours: int = 24) -> DataFrame:
    """Mark as ``resent`` each view whose payload last arrived less than ``ttl_hours`` before."""
    payload = ["product_id", "user_name", "event_type", "event_time"]
    scanned = ordered_scan(views, payload, ["seq"], {"__prev": previous_value(["seq"], ["arrived_at"])},
                           exclusive=True)
    prev_at = F.col("__prev.arrived_at")
    repeat = prev_at.isNotNull() & (prev_at > F.col("arrived_at") - F.expr(f"INTERVAL {ttl_hours} HOURS"))
    return scanned.select(*views.columns, repeat.alias("resent"))


def first_seen_views(spark: SparkSession, root: str, ttl_hours: int = 24) -> DataFrame:
    """Drop re-sent views: a payload is forgotten ``ttl_hours`` after its last copy."""
    return with_resent(product_views(spark, root), ttl_hours).where("NOT resent").drop("resent")


FIRST_SEEN_VIEWS_SQL = """
WITH s AS (
  SELECT *, lag(arrived_at) OVER (PARTITION BY product_id, user_name, event_type, event_time ORDER BY seq) AS prev_at
  FROM product_views
)
SELECT seq, product_id, user_name, event_type, event_time, arrived_at FROM s
WHERE prev_at IS NULL OR prev_at <= arrived_at - INTERVAL 24 HOUR
"""


# ---------------------------------------------------------------- publishing and sinks

def keyed_json_messages(views: DataFrame, topic: str = "product_views_json") -> DataFrame:
    """Views as message-bus records: key = product id, value = JSON of the row
    (nulls written as JSON null), timestamp = arrival time."""
    payload = F.struct("seq", "product_id", "user_name", "event_type", "event_time")
    return views.select(
        "seq",
        F.encode(F.col("product_id"), "UTF-8").alias("key"),
        F.encode(F.to_json(payload, {"ignoreNullFields": "false"}), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.col("arrived_at").alias("timestamp"),
    )


def kafka_keyed_json_publish(spark: SparkSession, root: str, topic: str = "product_views_json") -> DataFrame:
    """Each product view as a keyed JSON message ready for a Kafka sink."""
    return keyed_json_messages(product_views(spark, root), topic)


def view_counts(views: DataFrame) -> DataFrame:
    """Per-product view count and greatest arrival number of one batch."""
    return views.where(F.col("event_type") == VIEW).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("views"), F.max("seq").alias("last_seq")
    )


def merge_view_counts(target: DataFrame, batch_counts: DataFrame) -> DataFrame:
    """Upsert one batch's per-product counts into the target table by product id."""
    both = target.unionByName(batch_counts)
    return both.groupBy("product_id").agg(
        F.sum("views").cast("long").alias("views"), F.max("last_seq").alias("last_seq")
    )


def view_counts_upsert_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Per-product view counts as the upsert table after merging the whole log."""
    empty = spark.createDataFrame([], "product_id string, views bigint, last_seq bigint")
    return merge_view_counts(empty, view_counts(product_views(spark, root)))


VIEW_COUNTS_UPSERT_BY_PRODUCT_SQL = """
SELECT product_id, count(*)::BIGINT AS views, max(seq) AS last_seq
FROM product_views WHERE event_type = 1 GROUP BY product_id
"""
