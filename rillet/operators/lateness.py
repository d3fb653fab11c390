"""Watermarks and late-data classification in batch form.

A stream whose records arrive in ``seq`` order has, at each record, the
watermark ``wm = max(event time of earlier records) - delay``.  With windows
``[s, s + size)`` and ``last = s + size - 1`` a record is

* on time        when ``wm`` is null or ``wm < last``,
* allowed-late   when ``last <= wm < last + lateness``,
* too late       otherwise.

``with_watermark`` computes ``wm`` with the skew-safe ordered scan, so no task
ever holds more than one bucket of arrival numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.ordered import DEFAULT_BUCKET_WIDTH, prior_maximum
from rillet.operators.windows import window_start_ms

ON_TIME = "on_time"
ALLOWED_LATE = "allowed_late"
TOO_LATE = "too_late"


def with_watermark(df: DataFrame, seq: str, ts_ms: str, *, delay_ms: int = 0, out: str = "wm",
                   bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``out``: greatest ``ts_ms`` among rows with smaller ``seq`` minus ``delay_ms``."""
    scanned = prior_maximum(df, seq, ts_ms, "__prior_max", bucket_width=bucket_width)
    return scanned.withColumn(out, F.col("__prior_max") - F.lit(delay_ms)).drop("__prior_max")


def lateness_class(ts_ms: Column, wm: Column, size: int, lateness: int) -> Column:
    """Class of a record in its tumbling window of ``size`` ms."""
    last = window_start_ms(ts_ms, size) + F.lit(size - 1)
    return (
        F.when(wm.isNull() | (wm < last), F.lit(ON_TIME))
        .when(wm < last + F.lit(lateness), F.lit(ALLOWED_LATE))
        .otherwise(F.lit(TOO_LATE))
    )
