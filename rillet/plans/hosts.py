"""Jobs over host heartbeat lines (``host_status_lines``): failure alerts and rollups.

Lines are meant as ``hostName,msgTime,status``.  A line is accepted when it is
not blank and has exactly three comma fields after trailing commas are
stripped; host and status are exact text (``dead`` is neither DEAD nor
RUNNING).  The clock is the receive time, so message times never drive timers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.ordered import Agg, next_value, ordered_scan, previous_value
from rillet.operators.parsing import parse_exact_arity
from rillet.operators.timers import consecutive_failure_alerts
from rillet.operators.windows import utc_date
from rillet.sources.delivery import AlertTransport, alert_payloads, deliver_alerts, deliver_new_alerts
from rillet.sources.tables import read_table

HOST_FIELDS = ("host", "msg_time", "status")
ALERT_DELAY_SECONDS = 20
DAY_SECONDS = 86_400
HOUR_US = 3_600_000_000
ALERT_TEXT = "host %s reported DEAD twice and did not recover within %d s"


def host_lines(spark: SparkSession, root: str) -> DataFrame:
    return parse_exact_arity(read_table(spark, root, "host_status_lines"), HOST_FIELDS)


def failure_alerts(lines: DataFrame, delay_seconds: int = ALERT_DELAY_SECONDS) -> DataFrame:
    accepted = lines.where(F.col("reason").isNull()).select("line_no", "received_at", "host", "status")
    alerts = consecutive_failure_alerts(accepted, "host", "status", "received_at", "line_no",
                                        delay_seconds=delay_seconds)
    message = F.format_string(ALERT_TEXT, F.col("host"), F.lit(delay_seconds))
    return alerts.select("host", "armed_at", "alert_at", message.alias("message"))


def host_failure_alerts(spark: SparkSession, root: str, delay_seconds: int = ALERT_DELAY_SECONDS) -> DataFrame:
    """Alerts for hosts with two consecutive DEAD lines and no RUNNING recovery in time."""
    return failure_alerts(host_lines(spark, root), delay_seconds)


def host_alert_payloads(spark: SparkSession, root: str, delay_seconds: int = ALERT_DELAY_SECONDS) -> DataFrame:
    """The chat messages the alert job posts: JSON body and idempotency key per alert."""
    return alert_payloads(host_failure_alerts(spark, root, delay_seconds), "message", ["host", "armed_at"])


def post_host_alerts(alerts: DataFrame, transport_factory: Callable[[], AlertTransport], endpoint: str, log: str | None = None) -> None:
    """Post each alert as a chat message; the idempotency key is (host, armed_at).

    With a ``log`` folder, alerts posted before are left out.
    """
    payloads = alert_payloads(alerts, "message", ["host", "armed_at"])
    if log:
        deliver_new_alerts(payloads, transport_factory, endpoint, log)
    else:
        deliver_alerts(payloads, transport_factory, endpoint)


_ACCEPTED_HOSTS_SQL = """
parts AS (
  SELECT line_no, received_at, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM host_status_lines
), rec AS (
  SELECT line_no, received_at, line, f,
         CASE WHEN regexp_full_match(line, '\\s*') THEN 'blank' WHEN len(f) != 3 THEN 'arity' END AS reason
  FROM parts
), acc AS (
  SELECT line_no, received_at, f[1] AS host, f[2] AS msg_time, f[3] AS status FROM rec WHERE reason IS NULL
)"""

_ALERTS_SQL = _ACCEPTED_HOSTS_SQL + """,
prev AS (
  SELECT *, lag(status) OVER (PARTITION BY host ORDER BY line_no) AS prev_status FROM acc
), ev AS (
  SELECT host, line_no, received_at,
         CASE WHEN status = 'DEAD' AND prev_status = 'DEAD' THEN 'arm' ELSE 'cancel' END AS event
  FROM prev
  WHERE prev_status = 'DEAD' AND status IN ('DEAD', 'RUNNING')
), nxt AS (
  SELECT *, lead(event) OVER (PARTITION BY host ORDER BY line_no) AS next_event,
            lead(received_at) OVER (PARTITION BY host ORDER BY line_no) AS next_at
  FROM ev
), alerts AS (
  SELECT host, received_at AS armed_at, received_at + INTERVAL 20 SECOND AS alert_at FROM nxt
  WHERE event = 'arm' AND NOT (coalesce(next_event = 'cancel', false)
                               AND next_at < received_at + INTERVAL 20 SECOND)
)"""

HOST_FAILURE_ALERTS_SQL = "WITH " + _ALERTS_SQL + """
SELECT host, armed_at, alert_at,
       printf('host %s reported DEAD twice and did not recover within %d s', host, 20) AS message
FROM alerts
"""


def host_alert_daily_digest(spark: SparkSession, root: str) -> DataFrame:
    """Failure alerts per host and UTC day of the alert."""
    alerts = host_failure_alerts(spark, root)
    return alerts.groupBy("host", utc_date("alert_at").alias("day")).agg(F.count(F.lit(1)).alias("alerts"))


HOST_ALERT_DAILY_DIGEST_SQL = "WITH " + _ALERTS_SQL + """
SELECT host, timezone('UTC', alert_at)::DATE AS day, count(*)::BIGINT AS alerts FROM alerts GROUP BY 1, 2
"""


def with_next_line(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted line with ``after``, the time and number of the host's next one."""
    lines = host_lines(spark, root).where(F.col("reason").isNull()).select(
        F.unix_seconds("received_at").alias("second"), "received_at", "line_no", "host", "status"
    )
    # The lines of a host with very many are cut by day.
    order = ["second", "received_at", "line_no"]
    return ordered_scan(lines, ["host"], order, {"after": next_value(order, [])}, exclusive=True, reverse=True, bucket_width=DAY_SECONDS)


def host_status_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per host and UTC day, how many seconds each status held, from each line to the host's next one."""
    held = with_next_line(spark, root)
    start, end = F.unix_micros("received_at"), F.unix_micros("after.received_at")
    day_us = F.lit(DAY_SECONDS * 1_000_000)
    days = held.select("host", "status", start.alias("start"), end.alias("end")).where("end > start")
    days = days.select("*", F.explode(F.sequence(F.floor(F.col("start") / day_us), F.floor((F.col("end") - 1) / day_us))).alias("day"))
    inside = F.least("end", (F.col("day") + 1) * day_us) - F.greatest("start", F.col("day") * day_us)
    return days.groupBy("host", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "status").agg((F.sum(inside) / 1e6).alias("seconds"))


HOST_STATUS_DURATIONS_SQL = "WITH " + _ACCEPTED_HOSTS_SQL + """,
h AS (
  SELECT host, status, epoch_us(received_at) AS a, epoch_us(lead(received_at) OVER (PARTITION BY host ORDER BY received_at, line_no)) AS b
  FROM acc
), d AS (SELECT *, unnest(range(a // 86400000000, (b - 1) // 86400000000 + 1)) AS day FROM h WHERE b > a)
SELECT host, (DATE '1970-01-01' + day::INTEGER)::DATE AS day, status,
       sum(least(b, (day + 1) * 86400000000) - greatest(a, day * 86400000000))::DOUBLE / 1e6 AS seconds
FROM d GROUP BY 1, 2, 3
"""


def silent_hosts(spark: SparkSession, root: str, limit_hours: int = 24) -> DataFrame:
    """Spells of ``limit_hours`` or more without a line from a host, up to its next line or the end of the feed.

    A crashed host cannot report itself, so silence is the only sign of it.
    """
    end = read_table(spark, root, "host_status_lines").agg(F.unix_micros(F.max("received_at"))).first()[0]
    until = F.coalesce(F.unix_micros("after.received_at"), F.lit(end).cast("long"))
    silence = until - F.unix_micros("received_at")
    return with_next_line(spark, root).where(silence >= limit_hours * HOUR_US).select(
        "host", F.col("received_at").alias("silent_from"), F.col("after.received_at").alias("back_at"),
        (silence / 1e6).alias("silent_seconds"), F.col("status").alias("last_status"),
    )


SILENT_HOSTS_SQL = "WITH " + _ACCEPTED_HOSTS_SQL + """,
n AS (SELECT *, lead(received_at) OVER (PARTITION BY host ORDER BY received_at, line_no) AS back_at FROM acc),
s AS (SELECT *, epoch_us(coalesce(back_at, (SELECT max(received_at) FROM host_status_lines))) - epoch_us(received_at) AS silence FROM n)
SELECT host, received_at AS silent_from, back_at, silence / 1e6 AS silent_seconds, status AS last_status
FROM s WHERE silence >= 86400000000
"""


def hourly_hosts_down(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour of the feed, how many hosts were down at once, how many at all, and for how long.

    A host is down from a DEAD line to its next line.  Hours without outages
    have a row too.
    """
    lines = with_next_line(spark, root)
    start, end = F.unix_micros("received_at").alias("start"), F.unix_micros("after.received_at").alias("end")
    down = lines.where("status = 'DEAD'").select("host", start, end).where("end > start")
    hours = F.explode(F.sequence(F.floor(F.col("start") / HOUR_US), F.floor((F.col("end") - 1) / HOUR_US)))
    next_hour = (F.col("hour") + 1) * HOUR_US
    down = down.select("*", hours.alias("hour")).select(
        "hour", "host", F.greatest("start", F.col("hour") * HOUR_US).alias("start"), F.least("end", next_hour).alias("end")
    )
    sums = down.groupBy("hour", "host").agg(F.sum(F.col("end") - F.col("start")).alias("us"))
    sums = sums.groupBy("hour").agg(F.count("*").alias("hosts_down"), (F.sum("us") / 1e6).alias("down_seconds"))
    # One row for each instant at which the number of hosts changes.
    edge = lambda at, change: F.struct(F.col(at).alias("at"), F.lit(change).alias("change"))
    edges = down.select("hour", F.inline(F.array(edge("start", 1), edge("end", -1)))).where(F.col("at") < next_hour)
    edges = edges.groupBy("hour", "at").agg(F.sum("change").alias("change"))
    counts = ordered_scan(edges, ["hour"], ["at"], {"down": Agg("sum", F.col("change"))})
    peaks = counts.groupBy("hour").agg(F.max(F.struct("down", (-F.col("at")).alias("before"))).alias("top"))
    hour_of = lambda moment: F.floor(F.unix_micros(moment) / HOUR_US)
    accepted = host_lines(spark, root).where(F.col("reason").isNull())
    spine = accepted.agg(F.min("received_at").alias("a"), F.max("received_at").alias("b")).select(
        F.explode(F.sequence(hour_of("a"), hour_of("b"))).alias("hour"))
    return spine.join(peaks, "hour", "left").join(sums, "hour", "left").select(
        F.timestamp_micros(F.col("hour") * HOUR_US).alias("hour_start"),
        F.coalesce("top.down", F.lit(0)).cast("long").alias("peak"),
        F.timestamp_micros(-F.col("top.before")).alias("peak_at"),
        F.coalesce("hosts_down", F.lit(0)).cast("long").alias("hosts_down"),
        F.coalesce("down_seconds", F.lit(0.0)).alias("down_seconds"),
    )


HOURLY_HOSTS_DOWN_SQL = "WITH " + _ACCEPTED_HOSTS_SQL + """,
h AS (
  SELECT host, status, epoch_us(received_at) AS a, epoch_us(lead(received_at) OVER (PARTITION BY host ORDER BY received_at, line_no)) AS b
  FROM acc
), hours AS (SELECT unnest(range(min(a) // 3600000000, max(a) // 3600000000 + 1)) AS hour FROM h
), d AS (
  SELECT hour, host, greatest(a, hour * 3600000000) AS a, least(b, (hour + 1) * 3600000000) AS b
  FROM (SELECT *, unnest(range(a // 3600000000, (b - 1) // 3600000000 + 1)) AS hour FROM h WHERE status = 'DEAD' AND b > a)
), p AS (
  SELECT x.hour, x.a AS moment, count(DISTINCT y.host) AS n
  FROM (SELECT DISTINCT hour, a FROM d) x JOIN d y ON x.hour = y.hour AND y.a <= x.a AND y.b > x.a GROUP BY 1, 2
), top AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY hour ORDER BY n DESC, moment) = 1
), s AS (SELECT hour, count(DISTINCT host) AS hosts_down, sum(b - a)::DOUBLE / 1e6 AS down_seconds FROM d GROUP BY 1)
SELECT make_timestamp(hour * 3600000000) AS hour_start, coalesce(n, 0) AS peak, make_timestamp(moment) AS peak_at,
       coalesce(hosts_down, 0) AS hosts_down, coalesce(down_seconds, 0) AS down_seconds
FROM hours LEFT JOIN top USING (hour) LEFT JOIN s USING (hour)
"""


def host_recovery_latency(spark: SparkSession, root: str, delay_seconds: int = ALERT_DELAY_SECONDS) -> DataFrame:
    """For each DEAD line after a DEAD line, the time to the host's next RUNNING line, and whether an alert would still wait."""
    lines = host_lines(spark, root).where(F.col("reason").isNull()).select("line_no", "received_at", "host", "status")
    running = Agg("min", F.when(F.col("status") == "RUNNING", F.struct("line_no", "received_at")))
    both = ordered_scan(lines, ["host"], ["line_no"], {"before": previous_value(["line_no"], ["status"])}, exclusive=True)
    both = ordered_scan(both, ["host"], ["line_no"], {"next_running": running}, exclusive=True, reverse=True)
    latency = F.unix_micros("next_running.received_at") - F.unix_micros("received_at")
    return both.where((F.col("status") == "DEAD") & (F.col("before.status") == "DEAD")).select(
        "line_no", "host", F.col("received_at").alias("armed_at"), F.col("next_running.received_at").alias("recovered_at"), latency.alias("latency_us"),
        F.coalesce(latency < delay_seconds * 1_000_000, F.lit(False)).alias("in_time"),
    )


HOST_RECOVERY_LATENCY_SQL = "WITH " + _ACCEPTED_HOSTS_SQL + """,
p AS (
  SELECT *, lag(status) OVER (PARTITION BY host ORDER BY line_no) AS prev_status,
         first_value(CASE WHEN status = 'RUNNING' THEN received_at END IGNORE NULLS)
           OVER (PARTITION BY host ORDER BY line_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS recovered_at
  FROM acc
)
SELECT line_no, host, received_at AS armed_at, recovered_at, epoch_us(recovered_at) - epoch_us(received_at) AS latency_us,
       coalesce(epoch_us(recovered_at) - epoch_us(received_at) < 20000000, false) AS in_time
FROM p WHERE status = 'DEAD' AND prev_status = 'DEAD'
"""


def host_status_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Host lines failing validation, with ``blank`` or ``arity``."""
    return host_lines(spark, root).where(F.col("reason").isNotNull()).select("line_no", "received_at", "line", "reason")


HOST_STATUS_REJECTS_SQL = "WITH " + _ACCEPTED_HOSTS_SQL + """
SELECT line_no, received_at, line, reason FROM rec WHERE reason IS NOT NULL
"""

MSG_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"


def shifted_day_rollup(spark: SparkSession, root: str, days: int = 1) -> DataFrame:
    """Status lines per message day shifted by ``days``, as ``yyyy-MM-dd`` text.

    The message time is parsed strictly as ``yyyy-MM-dd HH:mm``; lines with a
    blank or unparsable time are left out rather than defaulting to today.
    """
    accepted = host_lines(spark, root).where(F.col("reason").isNull())
    parsed = F.when(
        F.regexp_like(F.col("msg_time"), F.lit(MSG_TIME_PATTERN)),
        F.try_to_timestamp(F.col("msg_time"), F.lit("yyyy-MM-dd HH:mm")),
    )
    dated = accepted.select("status", parsed.alias("__t")).where(F.col("__t").isNotNull())
    shifted = F.date_format(F.date_add(F.to_date("__t"), days), "yyyy-MM-dd")
    return dated.groupBy(shifted.alias("shifted_day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("status") == "DEAD").alias("dead_lines")
    )


SHIFTED_DAY_ROLLUP_SQL = "WITH " + _ACCEPTED_HOSTS_SQL + """,
t AS (
  SELECT status, try_strptime(msg_time, '%Y-%m-%d %H:%M') AS ts FROM acc
  WHERE regexp_full_match(msg_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
)
SELECT strftime(ts::DATE + 1, '%Y-%m-%d') AS shifted_day, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE status = 'DEAD')::BIGINT AS dead_lines
FROM t WHERE ts IS NOT NULL GROUP BY 1
"""
