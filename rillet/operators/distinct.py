"""Distinct counting: exact id sets, HyperLogLog and Theta sketches, Bloom filters.

All counters are mergeable: partial results of disjoint inputs combine by set
union (of ids or of sketches), never by adding counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.ordered import DEFAULT_BUCKET_WIDTH, Agg, ordered_scan
from rillet.operators.spread import spread


def id_parts(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Exact mergeable id sets: each id once per ``keys``.

    Repeats go on the map side already, and an id takes one row wherever it
    lies in the 64-bit range.  A null id is kept, so that a key with no other
    still appears in the counts.
    """
    return df.select(*keys, id_col).distinct()


def distinct_ids(parts: DataFrame, keys: Sequence[str], id_col: str, out: str = "distinct_ids") -> DataFrame:
    """Exact distinct count per ``keys`` over the union of id sets, whichever parts they come from."""
    return id_parts(parts, keys, id_col).groupBy(*keys).agg(F.count(id_col).alias(out))


def hll_sketches(df: DataFrame, keys: Sequence[Column | str], value: str, lg_k: int = 14) -> DataFrame:
    """One HyperLogLog sketch (binary) per group; nulls are ignored."""
    return df.groupBy(*keys).agg(F.hll_sketch_agg(F.col(value), lg_k).alias("sketch"))


def hll_union(sketches: DataFrame, keys: Sequence[str], lg_max_k: int = 14) -> DataFrame:
    return sketches.groupBy(*keys).agg(F.hll_union_agg("sketch", True).alias("sketch"))


def hll_estimate(sketch: Column | str) -> Column:
    return F.hll_sketch_estimate(sketch).cast("double")


def theta_lg_k(rsd: float) -> int:
    """Nominal-entries exponent for a target relative standard error: the sketch
    is exact while a group has fewer than ``2 ** lg_k`` distinct values."""
    lg_k = max(4, math.ceil(math.log2(1.0 / (rsd * rsd))))
    if lg_k > 26:
        raise ValueError(f"a relative error of {rsd} needs a larger sketch than Spark has (2^26 entries)")
    return lg_k


def theta_distinct(df: DataFrame, keys: Sequence[Column | str], value: str, rsd: float = 0.01,
                   out: str = "users_est") -> DataFrame:
    """Distinct count that is exact for small groups and a Theta sketch beyond."""
    lg_k = theta_lg_k(rsd)
    # Sketches skip empty texts, so every value gets a letter in front.
    named = F.concat(F.lit("v"), F.col(value).cast("string"))
    return df.groupBy(*keys).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(named, lg_k)).cast("double").alias(out)
    )


def bloom_geometry(capacity: int, fpp: float = 0.03) -> tuple[int, int]:
    """(bits, hash count) of a Bloom filter for ``capacity`` values at ``fpp``."""
    bits = int(math.ceil(-capacity * math.log(fpp) / (math.log(2) ** 2)))
    hashes = max(1, round(bits / capacity * math.log(2)))
    return bits, hashes


def bloom_positions(value: Column, bits: int, hashes: int) -> Column:
    """The filter's bit positions for ``value`` by double hashing of two 64-bit hashes."""
    # Each hash is reduced modulo the bit count first, so the sums never overflow 64 bits.
    h1 = F.pmod(F.xxhash64(value), F.lit(bits))
    h2 = F.pmod(F.xxhash64(value, F.lit("bloom-second-hash")), F.lit(bits))
    return F.transform(F.sequence(F.lit(0), F.lit(hashes - 1)),
                       lambda i: F.pmod(h1 + i.cast("long") * h2, F.lit(bits)))


def first_setters(df: DataFrame, keys: Sequence[str], value: str, seq: str, capacity: int, fpp: float) -> DataFrame:
    """For each key (struct ``__k``) and bit of its Bloom filter, the first row (``__first``) whose value sets it."""
    bits, hashes = bloom_geometry(capacity, fpp)
    key_struct = F.struct(*[F.col(k) for k in keys])
    # Most values and bits come once, so they are dealt out before they are grouped, not after.
    rows = df.count()
    values = df.where(F.col(value).isNotNull()).select(key_struct.alias("__k"), F.col(value).alias("__v"), F.col(seq).alias("__first"))
    firsts = spread(values, rows, "__k", "__v").groupBy("__k", "__v").agg(F.min("__first").alias("__first"))
    set_bits = firsts.select("__k", "__first", F.explode(bloom_positions(F.col("__v"), bits, hashes)).alias("__bit"))
    return spread(set_bits, rows * hashes, "__k", "__bit").groupBy("__k", "__bit").agg(F.min("__first").alias("__first"))


def running_bloom_distinct(df: DataFrame, keys: Sequence[str], value: str, seq: str, *,
                           capacity: int = 10_000_000, fpp: float = 0.03, out: str = "seen",
                           bucket_width: int = DEFAULT_BUCKET_WIDTH, setters: DataFrame | None = None,
                           scan: Callable[..., DataFrame] | None = None) -> DataFrame:
    """Per row, how many values of the key a Bloom filter has judged new so far.

    A value is judged new when at least one of its bit positions was unset,
    i.e. when its row is the first to set some bit of the key's filter.  Only a
    value's first row can be new, so the filter is replayed on first
    occurrences: the earliest setter of each (key, bit) is the row credited
    with a "new" verdict.  The per-row count is then a skew-safe running sum.

    To carry on from earlier rows, pass ``setters`` without the bits those had
    set and a ``scan`` that adds what their keys had reached.
    """
    if setters is None:
        setters = first_setters(df, keys, value, seq, capacity, fpp)
    # Each new verdict becomes a marker row at its arrival number; it sorts
    # before the data row of the same number, so the running sum over data and
    # markers counts it from that row on, with no join back to the data.
    data = df.select("*", F.lit(0).cast("long").alias("__is_new"), F.lit(1).alias("__kind"))
    markers = setters.select("__k", "__first").distinct().select(
        *[F.col(f"__k.{k}").alias(k) for k in keys],
        F.col("__first").alias(seq),
        F.lit(1).cast("long").alias("__is_new"),
        F.lit(0).alias("__kind"),
    )
    both = data.unionByName(markers, allowMissingColumns=True)
    scan = scan or partial(ordered_scan, bucket_width=bucket_width)
    scanned = scan(both, keys, [seq, "__kind"], {out: Agg("sum", F.col("__is_new"))})
    return scanned.where(F.col("__kind") == 1).drop("__is_new", "__kind")
