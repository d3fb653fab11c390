"""Parallel sorting by regular sampling: where to cut a table into even, sorted stretches."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rillet.llm.common import ship_package

#: Keys that are sampled for each stretch.
SAMPLES = 64
#: Spark numbers the rows of a partition in these low bits.
PLACE_BITS = 33


def regular_splitters(keys: DataFrame, order: Sequence[Column], parts: int) -> list[Row]:
    """At most ``parts`` - 1 rows of ``keys``, in order, that cut them into stretches of about equal size.

    Each partition is sorted where it is, and every so-manieth key of that run is
    a sample.  About ``SAMPLES`` keys a stretch reach the driver, whatever the
    table's size.  An empty table has no splitters.
    """
    step = max(1, keys.count() // (parts * SAMPLES))
    number = F.monotonically_increasing_id()
    runs = keys.sortWithinPartitions(*order).select(
        "*", F.shiftrightunsigned(number, PLACE_BITS).alias("run"), number.bitwiseAND((1 << PLACE_BITS) - 1).alias("place")
    )
    # Runs start at different places, so that many short runs don't give their first keys alone.
    taken = runs.where(F.col("place") % step == F.pmod(F.xxhash64("run"), F.lit(step)))
    samples = taken.select(*keys.columns).orderBy(*order).collect()
    cuts = sorted({k * len(samples) // parts for k in range(1, parts)} - {0})
    return [samples[k] for k in cuts]


def ranked_key(value: int, key: object) -> tuple:
    """A key that sorts by falling ``value``, then by rising ``key``, null last."""
    return -value, key is None, 0 if key is None else key


def stretch_of(splitters: list[Row], value: Column, key: Column) -> Column:
    """The number of the stretch that a row belongs to, from 0, if ``splitters`` hold ``value`` (falling) and ``key`` (rising)."""
    bounds = [ranked_key(*s) for s in splitters]

    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for values, keys in batches:
            yield pa.array([bisect_right(bounds, ranked_key(v, k)) for v, k in zip(values.to_pylist(), keys.to_pylist())], pa.int32())

    ship_package()
    return F.arrow_udf(find, "int")(value, key)
