"""Changelogs of a keyed aggregate, and sinks that apply them.

A streaming SQL aggregate publishes its evolving result as a changelog:

* append  - insert-only queries emit plain rows;
* retract - a key's first row adds ``(key, value)``; every later change removes
  the old row, then adds the new one (both stamped with the changing row's
  ``seq``; the removal sorts first because ``is_add`` false < true);
* upsert  - one ``(key, value)`` per change, keyed by ``key``.

Spark has no per-record retract mode, so these are computed explicitly from a
skew-safe running aggregate over ``seq``.  The apply functions turn a changelog
back into a table: a multiset for retractions, last-write-wins for upserts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.ordered import DEFAULT_BUCKET_WIDTH, Agg, ordered_scan


def running_count_changes(df: DataFrame, keys: Sequence[str], value: str, seq: str, out: str = "cnt",
                          bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per row: ``out`` = non-null ``value`` count of the key so far, ``__prev``
    = the count before this row and ``__first`` = whether it is the key's first row."""
    scanned = ordered_scan(
        df, keys, [seq],
        {out: Agg("count", F.col(value)), "__rows": Agg("count", F.lit(1))},
        bucket_width=bucket_width,
    )
    return scanned.select(
        "*",
        (F.col(out) - F.col(value).isNotNull().cast("long")).alias("__prev"),
        (F.col("__rows") == 1).alias("__first"),
    ).drop("__rows")


def retract_changes(scanned: DataFrame, keys: Sequence[str], seq: str, out: str) -> DataFrame:
    """Explode per-row running values into retract changelog rows."""
    add_new = F.struct(F.lit(True).alias("is_add"), F.col(out).alias("__v"))
    remove_old = F.struct(F.lit(False).alias("is_add"), F.col("__prev").alias("__v"))
    # Rows that change nothing get a null array, which explodes to no rows.
    changes = F.when(F.col("__first"), F.array(add_new)).when(
        F.col("__prev") != F.col(out), F.array(remove_old, add_new)
    )
    exploded = scanned.select(seq, *keys, F.explode(changes).alias("__c"))
    return exploded.select(seq, F.col("__c.is_add").alias("is_add"), *keys, F.col("__c.__v").alias(out))


def upsert_changes(scanned: DataFrame, keys: Sequence[str], seq: str, out: str) -> DataFrame:
    """One upsert per row that creates the key or changes its value."""
    changed = F.col("__first") | (F.col("__prev") != F.col(out))
    return scanned.where(changed).select(seq, *keys, out)


def apply_retractions(changes: DataFrame, payload: Sequence[str], is_add: str = "is_add") -> DataFrame:
    """Materialise a retract changelog: multiset of payload rows, keeping those
    with positive multiplicity (one row per copy)."""
    counted = changes.groupBy(*payload).agg(
        F.sum(F.when(F.col(is_add), 1).otherwise(-1)).alias("__mult")
    )
    positive = counted.where(F.col("__mult") > 0)
    return positive.select(*payload, F.explode(F.array_repeat(F.lit(True), F.col("__mult").cast("int"))).alias("__x")).drop("__x")


def apply_upserts(changes: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                  is_add: str | None = "is_add") -> DataFrame:
    """Materialise an upsert(-and-delete) changelog: per key, the last change in
    ``order`` wins; a final delete removes the key."""
    carried = list(values) + ([is_add] if is_add else [])
    last = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in carried]), F.struct(*[F.col(c) for c in order])).alias("__last")
    )
    if is_add:
        last = last.where(F.col(f"__last.{is_add}"))
    return last.select(*keys, *[F.col(f"__last.{v}").alias(v) for v in values])
