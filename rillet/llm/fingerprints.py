"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as a compressor would: each phrase is the shortest run of
symbols that hasn't been a phrase before.  Texts that compress well together
share many phrases.  The phrase set is hashed, and the smallest hash in each of
a fixed number of bins makes the fingerprint.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.llm.common import run_hashes, ship_package

#: A symbol: up to eight letters or digits with the character after them, or a single other character.
SYMBOL = re.compile(r"\w{1,8}\W?|\W")
#: Bins of a fingerprint (a power of two), and hexadecimal digits for each.
BINS, DIGITS = 128, 4


def phrase_ends(text: str) -> list[int]:
    """Where the phrases of a text end; what follows the last one is a phrase that has been there before."""
    seen: set[str] = set()
    start, ends = 0, []
    for symbol in SYMBOL.finditer(text):
        phrase = text[start : symbol.end()]
        if phrase not in seen:
            seen.add(phrase)
            start = symbol.end()
            ends.append(start)
    return ends


def signature(text: str) -> np.ndarray:
    """For each bin, 1 to 65535 from the smallest hash of the phrases in it, 0 if there are none."""
    ends = np.array(phrase_ends(text), np.int64)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    hashes = np.sort(run_hashes(codes, np.concatenate([[0], ends[:-1]]).astype(np.int64), ends))
    shift = np.uint64(64 - BINS.bit_length() + 1)
    bins, first = np.unique(hashes >> shift, return_index=True)
    out = np.zeros(BINS, np.uint16)
    out[bins.astype(np.int64)] = hashes[first] % np.uint64(0xFFFF) + np.uint64(1)
    return out


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, ``BINS`` times ``DIGITS`` hexadecimal digits.

    Equal texts have equal fingerprints.  Null counts as empty; the empty text's
    fingerprint is all zeros.
    """

    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([signature(t.as_py() or "").astype(">u2").tobytes().hex() for t in batch], pa.string())

    ship_package()
    return F.arrow_udf(prints, "string")(text)


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, 0 to 1: the estimated share of phrases that both texts have.

    Two empty texts are alike (1), an empty and another text are not (0).  Null
    if either fingerprint is.
    """

    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for pair in batches:
            blank = "0" * (BINS * DIGITS)
            a, b = (np.frombuffer(bytes.fromhex("".join(x or blank for x in side.to_pylist())), ">u2").reshape(-1, BINS) for side in pair)
            used = ((a > 0) | (b > 0)).sum(axis=1)
            same = ((a == b) & (a > 0)).sum(axis=1)
            yield pa.array(np.where(used > 0, same / np.maximum(used, 1), 1.0))

    ship_package()
    return F.when(one.isNotNull() & other.isNotNull(), F.arrow_udf(compare, "double")(one, other))
