"""What the corpus operators share: intermediate tables, hashed words and byte views of texts."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.session import scratch_path

#: Texts are handled in pieces of about this many bytes, so that a task's memory does not depend on its share of rows.
PIECE_BYTES = 1 << 20
#: Multiplier of the polynomial hashes (odd, so that it has an inverse modulo 2^64).
BASE = 0x9E3779B97F4A7C15


def ship_package() -> None:
    """Send this package's functions with the tasks; executors need not have it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the table instead of repeating the work, also when
    executors are lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: str, rows: int, id_col: str, text_col: str) -> DataFrame:
    """At most ``rows`` labelled texts: ``text``, ``positive`` (label 1) and ``importance``.

    Half the rows are of either class where there are enough; those with the
    smallest hash of their id are taken.  ``importance`` is how many labelled
    texts of its class a row stands for.  Labels other than 0 and 1 are ignored;
    an id with both counts as 0.
    """
    known = labels.select(labels[id_col], labels[label].alias("label")).where(f"label IN (0, 1) AND ({usable})")
    known = known.groupBy(id_col).agg(F.min("label").alias("label"))
    there = dict(known.groupBy("label").count().collect())
    parts = []
    for value in (0, 1):
        others = min(there.get(1 - value, 0), rows // 2)
        take = min(there.get(value, 0), rows - others)
        part = known.where(F.col("label") == value).orderBy(F.xxhash64(id_col), id_col).limit(take)
        parts.append(part.withColumn("importance", F.lit(there.get(value, 0) / max(take, 1))))
    chosen = parts[0].union(parts[1])
    return docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(
        F.col(text_col).alias("text"), (F.col("label") == 1).alias("positive"), "importance"
    )


def text_pieces(column: pa.Array, most: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows of a string column as ``(first row, offsets, bytes)``; null counts as empty.

    A piece holds at most ``most`` bytes, or a single longer text.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
        last = min(last, len(column))
        yield first, ends[first : last + 1] - ends[first], data[ends[first] : ends[last]]
        first = last


_POWERS: dict[int, np.ndarray] = {}


def powers(n: int, base: int = BASE) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    if base not in _POWERS or len(_POWERS[base]) < n:
        out = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        out[0] = 1
        _POWERS[base] = np.multiply.accumulate(out)
    return _POWERS[base][:n]


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the runs codes[start:end], the same wherever a run stands."""
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes)), dtype=np.uint64, out=total[1:])
    back = powers(len(codes) + 1, pow(BASE, -1, 1 << 64))
    return mixed((total[ends] - total[starts]) * back[starts])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


#: For each byte, itself in lower case if it belongs to a word (digits, A-Z, a-z and all beyond ASCII), else 0.
WORD_BYTES = np.array([b if chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" or b > 127 else b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else 0 for b in range(256)], np.uint8)


def hashed_words(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of a piece: 64-bit hashes, first bytes, ends, and for each text the number of its first word.

    A word is a longest run of ASCII letters, digits and characters beyond
    ASCII; A-Z count as a-z.  No word reaches into the next text.
    """
    folded = WORD_BYTES[data]
    inside = folded != 0
    around = np.zeros(len(data) + 2, bool)
    around[1:-1] = inside
    edges = np.flatnonzero(around[1:] != around[:-1])
    # Where two texts touch inside a word, the word ends and another starts.
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    edges = np.sort(np.concatenate([edges, cuts, cuts]))
    starts, ends = edges[0::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    # Hashing takes many times the text's size, so it goes a stretch at a time; a word's hash does not depend on its place.
    while first < len(starts):
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, at + PIECE_BYTES, "right")))
        hashes[first:last] = run_hashes(folded[at : ends[last - 1]].astype(np.uint64), starts[first:last] - at, ends[first:last] - at)
        first = last
    return hashes, starts, ends, np.searchsorted(starts, offsets, "left")
