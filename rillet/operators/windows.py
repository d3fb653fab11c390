"""Event-time and processing-time windows.

Windows are half-open and aligned to the epoch.  Millisecond windows are
computed with integer arithmetic on BIGINT event times; timestamp windows use
Spark's ``window``.  A sliding window expands each row into the
``ceil(size / slide)`` windows that can hold it and keeps the ones that do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start_ms(ms: Column | str, size: int) -> Column:
    """Start of the tumbling window of ``size`` ms holding ``ms``."""
    ms = _col(ms)
    return ms - F.pmod(ms, F.lit(size))


def sliding_starts_ms(ms: Column | str, size: int, slide: int) -> Column:
    """Array of the starts ``s`` (multiples of ``slide``) with ``s <= ms < s + size``."""
    ms = _col(ms)
    # At the ends of the BIGINT range a window that would start beyond it is left out.
    newest = F.try_subtract(ms, F.pmod(ms, F.lit(slide)))
    span = (-(-size // slide) - 1) * slide
    candidates = F.sequence(F.coalesce(F.try_subtract(newest, F.lit(span)), newest), newest, F.lit(slide))
    return F.filter(candidates, lambda s: ms - s < F.lit(size))


def explode_sliding_ms(df: DataFrame, ms: str, size: int, slide: int, out: str = "window_start") -> DataFrame:
    """One row per (row, window) for sliding windows over epoch milliseconds."""
    if size == slide:
        return df.withColumn(out, window_start_ms(ms, size))
    return df.withColumn(out, F.explode(sliding_starts_ms(ms, size, slide)))


def ms_to_timestamp(ms: Column | str) -> Column:
    return F.timestamp_millis(_col(ms))


def window_end_ms(start: Column | str, size: int) -> Column:
    """End of the window, at most the greatest BIGINT."""
    return F.coalesce(F.try_add(_col(start), F.lit(size)), F.lit(2**63 - 1))


# Milliseconds that a timestamp can hold on either side of 1970.
TIMESTAMP_MS = 9_223_372_036_854_775


def utc_date(moment: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(moment)) / 86_400).cast("int"))


def format_ms(ms: Column | str, fmt: str = "yyyyMMdd HH:mm:ss", tz: str = "UTC") -> Column:
    """Format epoch milliseconds in time zone ``tz``, whatever the session's; null beyond the range of timestamps."""
    ms = _col(ms)
    # date_format knows only the session's zone, in which some local times don't exist; CSV text takes any.
    text = F.to_csv(F.struct(ms_to_timestamp(ms)), {"timestampFormat": fmt, "timeZone": tz})
    return F.when(ms.between(-TIMESTAMP_MS // 2, TIMESTAMP_MS // 2), text)
