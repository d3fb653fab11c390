"""Skew-safe ordered scans: running aggregates, previous/next values, watermarks.

Stream jobs emit one result per record in arrival order: a running count per
word, a running sum per key, the greatest event time seen so far.  In Spark the
textbook form is ``agg.over(Window.partitionBy(key).orderBy(seq))``, which puts
every row of a key into one task.  A hot key holding a third of the data would
then serialise a third of the job, and a key-less scan (a global watermark)
would run the whole table in one task.

``ordered_scan`` computes the same results in two levels:

1. keys with more than ``bucket_width`` rows are *hot*: their rows are cut into
   ``bucket`` ranges of the order column (``floor(order / bucket_width)``);
   every other key stays in one bucket.  The window runs per ``(key, bucket)``,
   so no task holds more than ``bucket_width`` rows of a cold key or
   ``bucket_width`` order values of a hot one;
2. each hot ``(key, bucket)`` is aggregated to one row, a prefix over the
   buckets of the key runs on that small table, and the carry-in is joined
   back.  Only hot keys' later buckets carry anything, so the carry table has
   at most ``rows / bucket_width`` entries per hot key and AQE broadcasts it
   when it is small; the rows themselves are shuffled once, by the window.

Hot keys are found with one narrow aggregate (key counts, partially aggregated
on the map side).  Without keys (a global watermark) every bucket is a range
of the order column and the carry table has one row per bucket.

Only associative aggregates qualify: ``sum``, ``count``, ``max``, ``min`` and
``concat`` (ordered text concatenation with a separator).  A row of a ``concat``
scan holds the text of all rows before it, so there every key is cut into
buckets of at most ``TEXT_BUCKET_ROWS`` rows: the long texts of a hot key are put
together by many tasks, each from one carried text and its own few items.
``max``/``min`` over a struct whose first field is the order column give the
previous (or next) row's values, i.e. a skew-safe ``lag``/``lead``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 22
#: Rows of a key that one bucket of a ``concat`` scan holds (more if they are equal in the order columns).
TEXT_BUCKET_ROWS = 512

_BKT = "__scan_bucket"
_KEY = "__scan_key"
_HOT = "__scan_hot"


@dataclass(frozen=True)
class Agg:
    """One scan output: ``kind`` in sum/count/max/min/concat applied to ``expr``.

    ``concat`` joins the non-null text values in order with ``sep``."""

    kind: str
    expr: Column
    sep: str = ""


def _plain_agg(agg: Agg) -> Column:
    return {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[agg.kind](agg.expr)


def _joined_over(text: Column, sep: str, window) -> Column:
    """The window's texts in one, null if there are none."""
    return F.when(F.count(text).over(window) > 0, F.array_join(F.collect_list(text).over(window), sep))


def _window_agg(agg: Agg, window) -> Column:
    if agg.kind == "concat":
        return _joined_over(agg.expr, agg.sep, window)
    return _plain_agg(agg).over(window)


def _total_agg(agg: Agg, order: Sequence[str], reverse: bool) -> Column:
    if agg.kind == "concat":
        # collect_list has no order in a grouped aggregate: sort by the order columns first.
        item = F.when(agg.expr.isNotNull(), F.struct(*[F.col(c) for c in order], agg.expr.alias("__item")))
        items = F.array_sort(F.collect_list(item))
        if reverse:
            items = F.reverse(items)
        return F.when(F.count(agg.expr) > 0, F.array_join(F.transform(items, lambda s: s["__item"]), agg.sep))
    return _plain_agg(agg)


def _carry_agg(agg: Agg, col: Column, window) -> Column:
    # Bucket totals combine with: sum of sums, sum of counts, max of max, min of min,
    # ordered concatenation of texts.
    if agg.kind == "concat":
        return _joined_over(col, agg.sep, window)
    return {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}[agg.kind](col).over(window)


def _combine(agg: Agg, carry: Column, local: Column) -> Column:
    kind = agg.kind
    if kind == "concat":
        return F.concat_ws(agg.sep, carry, local)
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "sum":
        return F.when(carry.isNull() & local.isNull(), F.lit(None)).otherwise(
            F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
        )
    if kind == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: dict[str, Agg],
    *,
    exclusive: bool = False,
    reverse: bool = False,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add one column per ``aggs`` entry holding the aggregate over the key's
    rows up to this row in ``order`` (``reverse``: from this row to the end).

    ``exclusive`` leaves the current row out.  ``order[0]`` must be an integral
    column (arrival number, line number); it defines the buckets.  Keys compare
    exactly and a null key is a group of its own.
    """
    order = list(order)
    keys = list(keys)
    range_bucket = F.floor(F.col(order[0]) / F.lit(bucket_width))
    if keys:
        keyed = df.select("*", F.struct(*[F.col(k) for k in keys]).alias(_KEY))
        hot = (
            keyed.groupBy(_KEY).agg(F.count(F.lit(1)).alias("__rows"))
            .where(F.col("__rows") > bucket_width)
            .select(_KEY, F.lit(True).alias(_HOT))
        )
        # At most rows / bucket_width keys can exceed bucket_width rows, so the
        # hot-key table is bounded by the data size over the bucket width.
        staged = keyed.join(F.broadcast(hot), _KEY, "left").select(
            "*", F.when(F.col(_HOT), range_bucket).otherwise(F.lit(-1).cast("long")).alias(_BKT)
        ).drop(_HOT)
        part = [_KEY, _BKT]
    else:
        staged = df.select("*", range_bucket.alias(_BKT))
        part = [_BKT]

    texts = [a.expr for a in aggs.values() if a.kind == "concat"]
    if texts:
        place = F.rank().over(Window.partitionBy(*part).orderBy(*order))
        rows = min(bucket_width, TEXT_BUCKET_ROWS)
        staged = staged.withColumn(_BKT, F.struct(_BKT, F.floor((place - 1) / F.lit(rows)).alias("part")))
        # The results are far larger than these rows, from whose size Spark would choose too few tasks.
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        staged = staged.repartition(tasks, *part)

    if reverse:
        order_cols = [F.col(c).desc() for c in order]
    else:
        order_cols = [F.col(c).asc() for c in order]
    # Rows of equal order join their texts as the bucket totals do.
    order_cols += [t.desc() if reverse else t.asc() for t in texts]
    frame_end = -1 if exclusive else 0
    w_local = (
        Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, frame_end)
    )
    local_names = {name: f"__local_{name}" for name in aggs}
    windowed = staged.select(
        "*", *[_window_agg(a, w_local).alias(local_names[n]) for n, a in aggs.items()]
    )

    total_names = {name: f"__total_{name}" for name in aggs}
    # Cold keys sit in bucket -1 and never need a carry.  The totals come from
    # the window's output, which is already partitioned by (key, bucket): the
    # aggregate needs no exchange and the source is scanned once.
    totals = (windowed if texts else windowed.where(F.col(_BKT) >= 0)).groupBy(*part).agg(
        *[_total_agg(a, order, reverse).alias(total_names[n]) for n, a in aggs.items()]
    )
    bucket_order = F.col(_BKT).desc() if reverse else F.col(_BKT).asc()
    w_buckets = (Window.partitionBy(_KEY) if keys else Window).orderBy(bucket_order)
    w_carry = w_buckets.rowsBetween(Window.unboundedPreceding, -1)
    carry_names = {name: f"__carry_{name}" for name in aggs}
    # A key's first bucket carries nothing, so it is left out of the join.
    carry = totals.select(
        *part,
        *[_carry_agg(a, F.col(total_names[n]), w_carry).alias(carry_names[n]) for n, a in aggs.items()],
        F.row_number().over(w_buckets).alias("__pos"),
    ).where(F.col("__pos") > 1).drop("__pos")
    joined = windowed.join(carry, on=part, how="left")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[_combine(a, F.col(carry_names[n]), F.col(local_names[n])).alias(n) for n, a in aggs.items()],
    )
    return out


def continued_scan(df: DataFrame, before: DataFrame, keys: Sequence[str], order: Sequence[str], aggs: dict[str, Agg], *,
                   exclusive: bool = False, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """``ordered_scan`` over rows that follow earlier ones.

    ``before`` has one row per key with what each aggregate had reached; the new
    rows must come later in ``order`` than those it covers.
    """
    scanned = ordered_scan(df, keys, order, {f"__new_{n}": a for n, a in aggs.items()}, exclusive=exclusive, bucket_width=bucket_width)
    key = F.struct(F.lit(0), *[F.col(k) for k in keys])
    earlier = before.select(key.alias("__before_key"), *[F.col(n).alias(f"__before_{n}") for n in aggs])
    joined = scanned.withColumn(_KEY, key).join(earlier, F.col(_KEY) == F.col("__before_key"), "left")
    # A text without items is empty here, and adds no separator.
    reached = lambda a, c: F.nullif(F.col(c), F.lit("")) if a.kind == "concat" else F.col(c)
    return joined.select(*df.columns, *[_combine(a, reached(a, f"__before_{n}"), reached(a, f"__new_{n}")).alias(n) for n, a in aggs.items()])


def previous_value(order: Sequence[str], values: Sequence[str]) -> Agg:
    """Scan aggregate giving the latest earlier row's ``values`` (use with
    ``exclusive=True``); read fields with ``F.col(name)[value]``."""
    return Agg("max", F.struct(*[F.col(c) for c in order], *[F.col(v) for v in values]))


def next_value(order: Sequence[str], values: Sequence[str]) -> Agg:
    """Scan aggregate giving the earliest later row's ``values`` (use with
    ``exclusive=True, reverse=True``)."""
    return Agg("min", F.struct(*[F.col(c) for c in order], *[F.col(v) for v in values]))


def prior_maximum(df: DataFrame, seq: str, value: str, out: str, *, keys: Sequence[str] = (),
                  bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Greatest ``value`` among rows with a smaller ``seq`` (null for the first
    row).  With no keys this is the watermark of a stream whose records arrive
    in ``seq`` order, before any delay is subtracted."""
    return ordered_scan(df, keys, [seq], {out: Agg("max", F.col(value))}, exclusive=True,
                        bucket_width=bucket_width)
