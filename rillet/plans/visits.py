"""Jobs over page visits (``url_visits``): SQL views, changelogs, top-k, calendar series.

The visit count of a user is ``count(url)``: rows with a null url do not count,
users compare exactly, and the null user is a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.operators.changelog import (
    apply_retractions,
    apply_upserts,
    retract_changes,
    running_count_changes,
    upsert_changes,
)
from rillet.operators.ordered import Agg, ordered_scan, previous_value
from rillet.operators.windows import utc_date
from rillet.session import checkpoint_root
from rillet.sources.tables import read_table

LOWEST_LIMIT = 22


def visits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "url_visits")


# ---------------------------------------------------------------- SQL over a named view

USER_VISITS_SQL_TEXT = "SELECT seq, user, url FROM url_visits_view WHERE user = :user"


def append_only_user_visits(spark: SparkSession, root: str, user: str = "guest") -> DataFrame:
    """One user's visits selected in SQL over the visits registered as a view.

    The query is insert-only, so on a stream it runs in append output mode.
    """
    visits(spark, root).createOrReplaceTempView("url_visits_view")
    return spark.sql(USER_VISITS_SQL_TEXT, args={"user": user})


APPEND_ONLY_USER_VISITS_SQL = "SELECT seq, user, url FROM url_visits WHERE user = 'guest'"


# ---------------------------------------------------------------- counts and changelogs

def visit_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("user").agg(F.count("url").alias("cnt"))


def visit_counts_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Non-null url count per user over all visits."""
    return visit_counts(visits(spark, root))


VISIT_COUNTS_PER_USER_SQL = "SELECT user, count(url)::BIGINT AS cnt FROM url_visits GROUP BY user"

CHANGELOG_INPUT_SQL_TEXT = "SELECT seq, user, url FROM url_visits_view"


def _changelog_input(spark: SparkSession, root: str, sql: str) -> DataFrame:
    visits(spark, root).createOrReplaceTempView("url_visits_view")
    return spark.sql(sql)


def retract_visit_counts(spark: SparkSession, root: str, sql: str = CHANGELOG_INPUT_SQL_TEXT) -> DataFrame:
    """Per-row retract changelog of ``count(url)`` per user.

    ``sql`` selects the changelog's input rows (``seq, user, url``) from the
    view ``url_visits_view``.
    """
    scanned = running_count_changes(_changelog_input(spark, root, sql), ["user"], "url", "seq")
    return retract_changes(scanned, ["user"], "seq", "cnt")


RETRACT_VISIT_COUNTS_SQL = """
WITH s AS (
  SELECT seq, user, url,
         count(url) OVER (PARTITION BY user ORDER BY seq) AS cnt,
         row_number() OVER (PARTITION BY user ORDER BY seq) AS rn
  FROM url_visits
)
SELECT seq, true AS is_add, user, cnt FROM s WHERE rn = 1 OR url IS NOT NULL
UNION ALL
SELECT seq, false AS is_add, user, cnt - 1 FROM s WHERE rn > 1 AND url IS NOT NULL
"""


def upsert_visit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Upsert changelog keyed by user of ``count(url)`` per user."""
    scanned = running_count_changes(visits(spark, root), ["user"], "url", "seq")
    return upsert_changes(scanned, ["user"], "seq", "cnt")


UPSERT_VISIT_COUNTS_SQL = """
WITH s AS (
  SELECT seq, user, url,
         count(url) OVER (PARTITION BY user ORDER BY seq) AS cnt,
         row_number() OVER (PARTITION BY user ORDER BY seq) AS rn
  FROM url_visits
)
SELECT seq, user, cnt FROM s WHERE rn = 1 OR url IS NOT NULL
"""


def retract_sink_materialize(spark: SparkSession, root: str) -> DataFrame:
    """The per-user count table rebuilt by applying the retract changelog."""
    return apply_retractions(retract_visit_counts(spark, root), ["user", "cnt"])


RETRACT_SINK_MATERIALIZE_SQL = VISIT_COUNTS_PER_USER_SQL


# ---------------------------------------------------------------- lowest counts

def lowest_counts(counts: DataFrame, n: int = LOWEST_LIMIT) -> DataFrame:
    """The ``n`` users with the smallest counts (ties by user, null first)."""
    ordering = [F.col("cnt").asc(), F.col("user").asc_nulls_first()]
    top = counts.orderBy(*ordering).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("position"), "user", "cnt")


def lowest_visit_counts(spark: SparkSession, root: str, n: int = LOWEST_LIMIT) -> DataFrame:
    """The 22 users with the fewest visits, ascending."""
    return lowest_counts(visit_counts(visits(spark, root)), n)


LOWEST_VISIT_COUNTS_SQL = """
SELECT row_number() OVER (ORDER BY cnt, user NULLS FIRST)::INTEGER AS position, user, cnt
FROM (SELECT user, count(url)::BIGINT AS cnt FROM url_visits GROUP BY user)
ORDER BY cnt, user NULLS FIRST LIMIT 22
"""


def daily_lowest_snapshots(df: DataFrame, n: int = LOWEST_LIMIT) -> DataFrame:
    """S(d): the lowest-count users over visits up to the end of each UTC day d.

    Per user, daily counts become cumulative counts that hold from their day
    until the user's next active day.  Of all counts that hold over the same
    days only the ``n`` smallest can be among a day's ``n`` smallest, so only
    these are expanded into days.  Both ``row_number <= n`` filters become
    group limits before their shuffle, so only ``n`` rows per group and map
    task move.
    """
    dated = df.select("user", "url", utc_date("visit_time").alias("day"))
    span = dated.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day")).first()
    if span is None or span["first_day"] is None:
        return df.sparkSession.createDataFrame([], "day date, user string, cnt bigint")
    daily = dated.groupBy("user", "day").agg(F.count("url").alias("n"))
    per_user = Window.partitionBy("user").orderBy("day")
    cumulative = daily.select(
        "user",
        "day",
        F.sum("n").over(per_user.rowsBetween(Window.unboundedPreceding, 0)).alias("cnt"),
        F.lead("day").over(per_user).alias("next_day"),
    )
    until = F.coalesce(F.date_sub("next_day", 1), F.lit(span["last_day"]))
    held = cumulative.select("user", "cnt", F.col("day").alias("since"), until.alias("until"))

    def lowest(rows: DataFrame, *group: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.col("cnt").asc(), F.col("user").asc_nulls_first()))
        return rows.withColumn("__rank", rank).where(F.col("__rank") <= n).drop("__rank")

    days = F.explode(F.sequence("since", "until")).alias("day")
    return lowest(lowest(held, "since", "until").select(days, "user", "cnt"), "day")


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Diff consecutive daily snapshots as sets of (user, cnt): deletes and adds dated d."""
    current = snapshots.select("day", "user", "cnt")
    previous = snapshots.select(F.date_add("day", 1).alias("day"), "user", "cnt")
    cur = current.alias("c")
    prev = previous.alias("p")
    joined = cur.join(
        prev,
        (F.col("c.day") == F.col("p.day")) & F.col("c.user").eqNullSafe(F.col("p.user")) & (F.col("c.cnt") == F.col("p.cnt")),
        "full_outer",
    )
    changes = joined.select(
        F.coalesce("c.day", "p.day").alias("day"),
        F.col("c.day").isNotNull().alias("is_add"),
        F.when(F.col("c.day").isNotNull(), F.col("c.user")).otherwise(F.col("p.user")).alias("user"),
        F.coalesce("c.cnt", "p.cnt").alias("cnt"),
        F.col("c.day").isNull().alias("__gone"),
        F.col("p.day").isNull().alias("__new"),
    ).where(F.col("__gone") | F.col("__new"))
    return changes.drop("__gone", "__new")


def lowest_visit_counts_changelog(spark: SparkSession, root: str, n: int = LOWEST_LIMIT) -> DataFrame:
    """Day-by-day upsert-and-delete changes of the 22 lowest-count users.

    The snapshots (at most ``n`` rows per day) are checkpointed to the shared
    checkpoint folder before the day-to-day diff reads them twice, so the
    per-user expansion behind them runs once.
    """
    checkpoint_root(spark)
    snapshots = daily_lowest_snapshots(visits(spark, root), n).checkpoint()
    last_day = snapshots.agg(F.max("day")).first()[0]
    return snapshot_changes(snapshots).where(F.col("day") <= F.lit(last_day))


LOWEST_VISIT_COUNTS_CHANGELOG_SQL = """
WITH bounds AS (
  SELECT min(visit_time::DATE) AS d0, max(visit_time::DATE) AS d1 FROM url_visits
), days AS (
  SELECT unnest(generate_series(d0, d1, INTERVAL 1 DAY))::DATE AS day FROM bounds
), users AS (
  SELECT DISTINCT user FROM url_visits
), per_day AS (
  SELECT d.day, u.user,
         (SELECT count(v.url) FROM url_visits v
          WHERE v.user IS NOT DISTINCT FROM u.user AND v.visit_time::DATE <= d.day)::BIGINT AS cnt,
         (SELECT count(*) FROM url_visits v
          WHERE v.user IS NOT DISTINCT FROM u.user AND v.visit_time::DATE <= d.day) AS seen
  FROM days d, users u
), snap AS (
  SELECT day, user, cnt FROM (
    SELECT day, user, cnt, row_number() OVER (PARTITION BY day ORDER BY cnt, user NULLS FIRST) AS r
    FROM per_day WHERE seen > 0) WHERE r <= 22
), prev AS (
  SELECT (day + 1)::DATE AS day, user, cnt FROM snap
)
SELECT c.day, true AS is_add, c.user, c.cnt FROM snap c
  WHERE NOT EXISTS (SELECT 1 FROM prev p WHERE p.day = c.day AND p.user IS NOT DISTINCT FROM c.user AND p.cnt = c.cnt)
UNION ALL
SELECT p.day, false AS is_add, p.user, p.cnt FROM prev p
  WHERE p.day <= (SELECT d1 FROM bounds)
    AND NOT EXISTS (SELECT 1 FROM snap c WHERE c.day = p.day AND c.user IS NOT DISTINCT FROM p.user AND c.cnt = p.cnt)
"""


def upsert_sink_materialize(spark: SparkSession, root: str, n: int = LOWEST_LIMIT) -> DataFrame:
    """Apply the lowest-count changelog keyed by user: the final table with each user's last add day."""
    changes = lowest_visit_counts_changelog(spark, root, n).withColumn("__day", F.col("day"))
    return apply_upserts(changes, ["user"], ["day", "is_add"], ["cnt", "__day"]).select(
        "user", "cnt", F.col("__day").alias("day")
    )


# ---------------------------------------------------------------- occurrences with expiry

def numbers_since_expiry(df: DataFrame, keys: Sequence[str], seq: str, clock: str, ttl_hours: int = 24,
                         so_far: str | None = None) -> DataFrame:
    """Add ``occurrence``, the number of each row per key, whose state expires
    ``ttl_hours`` after the key's last row: 1 when the key is new or returns
    after the gap, else the previous number + 1.  Null keys form one key.

    ``so_far`` may hold, for a key's first row, the number it got in an earlier
    run.  Three skew-safe scans: the previous row's clock, the row number, and
    the row number of the last reset, carried on as a running maximum.
    """
    with_prev = ordered_scan(df, keys, [seq], {"__prev": previous_value([seq], [clock])}, exclusive=True)
    prev_clock = F.col(f"__prev.{clock}")
    reset = prev_clock.isNull() | (prev_clock <= F.col(clock) - F.expr(f"INTERVAL {ttl_hours} HOURS"))
    flagged = with_prev.select("*", reset.cast("long").alias("__reset")).drop("__prev")
    counted = F.coalesce(F.col(so_far), F.lit(1)) if so_far else F.lit(1)
    numbered = ordered_scan(flagged, keys, [seq], {"__rownum": Agg("sum", counted)})
    before = F.when(F.col("__reset") == 1, F.col("__rownum") - counted)
    started = ordered_scan(numbered, keys, [seq], {"__before": Agg("max", before)})
    return started.select(*df.columns, (F.col("__rownum") - F.col("__before")).cast("long").alias("occurrence"))


def occurrence_numbers(df: DataFrame, key: str, seq: str, clock: str, ttl_hours: int = 24) -> DataFrame:
    """Occurrence numbers of all rows that have a key."""
    return numbers_since_expiry(df.where(F.col(key).isNotNull()), [key], seq, clock, ttl_hours)


def ttl_occurrence_count(spark: SparkSession, root: str, ttl_hours: int = 24) -> DataFrame:
    """Per visit, the user's occurrence number with a 24 h state lifetime refreshed on write."""
    df = visits(spark, root).select("seq", "user", "visit_time")
    return occurrence_numbers(df, "user", "seq", "visit_time", ttl_hours).select("seq", "user", "occurrence")


TTL_OCCURRENCE_COUNT_SQL = """
WITH s AS (
  SELECT seq, user, visit_time,
         lag(visit_time) OVER (PARTITION BY user ORDER BY seq) AS prev_t
  FROM url_visits WHERE user IS NOT NULL
), e AS (
  SELECT *, sum(CASE WHEN prev_t IS NULL OR prev_t <= visit_time - INTERVAL 24 HOUR THEN 1 ELSE 0 END)
              OVER (PARTITION BY user ORDER BY seq) AS epoch
  FROM s
)
SELECT seq, user, row_number() OVER (PARTITION BY user, epoch ORDER BY seq)::BIGINT AS occurrence FROM e
"""


# ---------------------------------------------------------------- sessions

def visit_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's visits grouped into sessions, split where ``gap_minutes`` or more pass without a visit."""
    rows = visits(spark, root).where("user IS NOT NULL").select(F.unix_seconds("visit_time").alias("second"), "visit_time", "seq", "user", "url")
    # The visits of a user with very many are cut by day; a session may still go on from one day to the next.
    order, width = ["second", "visit_time", "seq"], 86_400
    before = ordered_scan(rows, ["user"], order, {"before": previous_value(order, [])}, exclusive=True, bucket_width=width)
    goes_on = F.col("visit_time") < F.col("before.visit_time") + F.expr(f"INTERVAL {gap_minutes} MINUTES")
    starts = before.withColumn("start", F.when(~F.coalesce(goes_on, F.lit(False)), F.struct("visit_time", "seq"))).drop("before")
    sessions = ordered_scan(starts, ["user"], order, {"session": Agg("max", F.col("start"))}, bucket_width=width)
    at, page = F.struct("visit_time", "seq"), F.struct("url")
    found = sessions.groupBy("user", "session").agg(
        F.min("visit_time").alias("session_start"), F.max("visit_time").alias("session_end"), F.count("*").alias("visits"),
        F.count_distinct("url").alias("pages"), F.min_by(page, at).alias("entry"), F.max_by(page, at).alias("exit"),
    )
    return found.select("user", "session_start", "session_end", "visits", "pages", F.col("entry.url").alias("entry_url"), F.col("exit.url").alias("exit_url"))


VISIT_SESSIONS_SQL = """
WITH p AS (
  SELECT *, lag(visit_time) OVER w AS before FROM url_visits WHERE user IS NOT NULL WINDOW w AS (PARTITION BY user ORDER BY visit_time, seq)
), s AS (
  SELECT *, sum(CASE WHEN before IS NULL OR visit_time - before >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY user ORDER BY visit_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM p
)
SELECT user, min(visit_time) AS session_start, max(visit_time) AS session_end, count(*)::BIGINT AS visits,
       count(DISTINCT url)::BIGINT AS pages, (list(url ORDER BY visit_time, seq))[1] AS entry_url,
       (list(url ORDER BY visit_time, seq))[-1] AS exit_url
FROM s GROUP BY user, n
"""


# ---------------------------------------------------------------- calendar series

def series_dates(begin: str, end: str, unit: str, step: int):
    """Sorted distinct series dates for a [begin, end] date range.

    day: begin, begin+step, ... while before end, plus end.
    week: from Monday of begin's week by ``step`` days while before end, plus
    Monday of end's week.  month: from the first of begin's month by ``step``
    months while before end, plus the first of end's month.  year: from begin
    by ``step`` years while before end; end itself is left out.
    """
    b, e = F.col(begin), F.col(end)
    if unit == "day":
        start, interval, extra = b, F.expr(f"INTERVAL {step} DAYS"), e
    elif unit == "week":
        start, interval, extra = F.trunc(b, "week"), F.expr(f"INTERVAL {step} DAYS"), F.trunc(e, "week")
    elif unit == "month":
        start, interval, extra = F.trunc(b, "month"), F.expr(f"INTERVAL {step} MONTHS"), F.trunc(e, "month")
    elif unit == "year":
        start, interval, extra = b, F.expr(f"INTERVAL {step} YEARS"), None
    else:
        raise ValueError(f"unknown unit {unit!r}")
    if step < 1:
        raise ValueError("step must be positive")
    stepped = F.filter(
        F.when(start < e, F.sequence(start, e, interval)).otherwise(F.array().cast("array<date>")),
        lambda d: d < e,
    )
    dates = stepped if extra is None else F.array_append(stepped, extra)
    return F.array_sort(F.array_distinct(dates))


def user_day_spine(spark: SparkSession, root: str, unit: str = "day", step: int = 1) -> DataFrame:
    """Gap-free series of dates per user from first to last visit, with visits per step.

    A series date counts the user's visits from that date up to the next series
    date; the last counts all that follow.  Visit days and series dates are
    merged per user and each visit day is credited to the latest series date
    at or before it.  Rows per user are bounded by the days spanned, so the
    per-user window never grows with traffic.
    """
    dated = visits(spark, root).where(F.col("user").isNotNull()).select("user", utc_date("visit_time").alias("day"))
    per_day = dated.groupBy("user", "day").agg(F.count(F.lit(1)).alias("n"))
    ranges = per_day.groupBy("user").agg(F.min("day").alias("begin"), F.max("day").alias("end"))
    series = ranges.select("user", F.explode(series_dates("begin", "end", unit, step)).alias("day"))
    merged = series.select("user", "day", F.lit(0).alias("__kind"), F.lit(0).cast("long").alias("n")).unionByName(
        per_day.select("user", "day", F.lit(1).alias("__kind"), "n")
    )
    w = Window.partitionBy("user").orderBy("day", "__kind").rowsBetween(Window.unboundedPreceding, 0)
    credited = merged.select(
        "user", "n", F.max(F.when(F.col("__kind") == 0, F.col("day"))).over(w).alias("__slot")
    ).where(F.col("__slot").isNotNull())
    return credited.groupBy("user", F.col("__slot").alias("day")).agg(F.sum("n").cast("long").alias("visits"))


USER_DAY_SPINE_SQL = """
WITH d AS (SELECT user, visit_time::DATE AS day FROM url_visits WHERE user IS NOT NULL),
r AS (SELECT user, min(day) AS b, max(day) AS e FROM d GROUP BY user),
s AS (SELECT user, unnest(generate_series(b, e, INTERVAL 1 DAY))::DATE AS day FROM r)
SELECT s.user, s.day, (SELECT count(*) FROM d WHERE d.user = s.user AND d.day = s.day)::BIGINT AS visits FROM s
"""


def weekly_user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the users whose first visit was in a given week (from Monday, UTC), the share that came back in each later week."""
    day = utc_date("visit_time")
    weeks = visits(spark, root).where("user IS NOT NULL AND visit_time IS NOT NULL").select("user", F.date_sub(day, F.weekday(day)).alias("week"))
    # A user has one row for each week from here on, however many visits.
    weeks = weeks.distinct().withColumn("cohort_week", F.min("week").over(Window.partitionBy("user")))
    active = weeks.groupBy("cohort_week", "week").agg(F.count("*").alias("active"))
    cohorts = active.withColumn("last", F.max("week").over(Window.partitionBy())).where("week = cohort_week")
    spine = cohorts.select("cohort_week", F.col("active").alias("users"), F.explode(F.expr("sequence(cohort_week, last, INTERVAL 7 DAYS)")).alias("week"))
    came = F.coalesce("active", F.lit(0).cast("long"))
    return spine.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"), "users", came.alias("active"), (came / F.col("users")).alias("rate")
    )


WEEKLY_USER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user, date_trunc('week', timezone('UTC', visit_time))::DATE AS week FROM url_visits WHERE user IS NOT NULL),
f AS (SELECT user, min(week) AS cohort_week FROM w GROUP BY 1),
c AS (SELECT cohort_week, count(*) AS users FROM f GROUP BY 1),
s AS (SELECT cohort_week, users, unnest(range((SELECT max(week) FROM w) - cohort_week + 1)) AS days FROM c),
a AS (SELECT cohort_week, week - cohort_week AS days, count(*) AS active FROM w JOIN f USING (user) GROUP BY 1, 2)
SELECT cohort_week, (days // 7)::INTEGER AS weeks_since, users, coalesce(active, 0) AS active, coalesce(active, 0) / users AS rate
FROM s LEFT JOIN a USING (cohort_week, days) WHERE days % 7 = 0
"""
