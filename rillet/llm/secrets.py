"""Secret scanning with probabilistic automata inferred from labelled credentials.

Patterns find the credentials that name themselves.  Their values, labelled by
the pattern, make prefix trees, whose states are merged where their statistics
agree; the resulting automata know the formats and find the same kinds of value
where nothing names them.
"""

from __future__ import annotations

import hashlib
import math
import re
import unicodedata
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import ship_package, stored, text_pieces
from rillet.sources.tables import read_table

#: A value after a name for it; the name in either case.
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]+")
#: Shortest value of an assignment, shortest access key and shortest run of hexadecimal digits, in characters.
LEAST_ASSIGN, LEAST_ACCESS, LEAST_HEX = 6, 20, 24
#: Some part of each name that ASSIGN knows.
NAMES = (b"passw", b"secret", b"token", b"apikey", b"api_key")
KINDS = ("assign", "access", "hex", "format")

#: Characters that values are made of, and the shortest run of them that the automata look at.
VALUE_BYTES = np.isin(np.arange(256), np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-", np.uint8))
LEAST_RUN = 16
#: What the automata read: one letter for all digits, one for a-f, one for g-z, and so on; other characters stand for themselves.
CLASSES = bytes(
    ord("0") if 48 <= b < 58 else ord("a") if 97 <= b < 103 else ord("g") if 103 <= b < 123 else ord("A") if 65 <= b < 71 else ord("G") if 71 <= b < 91 else b
    for b in range(256)
)
#: The automata learn from the documents with the smallest hashes of their ids, so many at most with names of
#: credentials and so many others, and from so many values of a kind.
TRAIN_DOCS, TRAIN_VALUES = 2000, 3000
#: Confidence of the test that keeps two states apart, and how many values must have passed a state for a test.
DIFFERENT, LEAST_PASSES = 0.01, 12
#: Share of unnamed runs that are taken to be credentials before their format is seen.
EXPECTED = 1e-4


class Automaton:
    """A probabilistic automaton: for each state how many values passed, how many ended, and where each symbol leads."""

    def __init__(self, values: Iterable[bytes]):
        self.passed, self.ended, self.moves = [0], [0], [{}]
        for value in values:
            state = 0
            self.passed[0] += 1
            for symbol in value:
                if symbol not in self.moves[state]:
                    self.moves[state][symbol] = [len(self.moves), 0]
                    self.passed.append(0)
                    self.ended.append(0)
                    self.moves.append({})
                self.moves[state][symbol][1] += 1
                state = self.moves[state][symbol][0]
                self.passed[state] += 1
            self.ended[state] += 1
        self.merge_states()
        self.known: dict[bytes, float] = {}

    def differ(self, a: int, b: int, n: int, m: int) -> bool:
        """Whether a of n and b of m are too far apart for one share (Hoeffding's bound)."""
        return abs(a / n - b / m) > math.sqrt(0.5 * math.log(2 / DIFFERENT)) * (n**-0.5 + m**-0.5)

    def alike(self, one: int, other: int) -> bool:
        """Whether two states and all that follows them have the same statistics, as far as can be told."""
        pairs = [(one, other)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.passed[a], self.passed[b]
            if min(n, m) < LEAST_PASSES:
                continue
            if self.differ(self.ended[a], self.ended[b], n, m):
                return False
            for symbol in self.moves[a].keys() | self.moves[b].keys():
                left, right = self.moves[a].get(symbol, (None, 0)), self.moves[b].get(symbol, (None, 0))
                if self.differ(left[1], right[1], n, m):
                    return False
                if left[0] is not None and right[0] is not None:
                    pairs.append((left[0], right[0]))
        return True

    def fold(self, into: int, tree: int) -> None:
        """Add a subtree's counts to a state and to what follows it."""
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            self.passed[a] += self.passed[b]
            self.ended[a] += self.ended[b]
            for symbol, (target, count) in self.moves[b].items():
                if symbol in self.moves[a]:
                    self.moves[a][symbol][1] += count
                    pairs.append((self.moves[a][symbol][0], target))
                else:
                    self.moves[a][symbol] = [target, count]

    def merge_states(self) -> None:
        """Merge states from the root outwards (Carrasco and Oncina's order)."""
        settled, waiting = [0], deque([(0, s) for s in sorted(self.moves[0])])
        while waiting:
            source, symbol = waiting.popleft()
            state = self.moves[source][symbol][0]
            if state in settled:
                continue
            for other in settled:
                if self.alike(other, state):
                    self.moves[source][symbol][0] = other
                    self.fold(other, state)
                    # Folding may have given settled states new followers.
                    waiting.extend((s, x) for s in settled for x in sorted(self.moves[s]) if self.moves[s][x][0] not in settled)
                    break
            else:
                settled.append(state)
                waiting.extend((state, x) for x in sorted(self.moves[state]))

    def likelihood(self, value: bytes) -> float:
        """Log-probability of a value's format."""
        if value not in self.known:
            total, state = 0.0, 0
            for symbol in value:
                target, count = self.moves[state].get(symbol, (state, 0))
                total += math.log((count + 0.05) / (self.passed[state] + 1))
                state = target
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[value] = total + math.log((self.ended[state] + 0.05) / (self.passed[state] + 1))
        return self.known[value]


def scan(offsets: np.ndarray, data: np.ndarray) -> Iterator[tuple[bytes, list[tuple[int, int, int, bytes]], list[tuple[int, int]]]]:
    """For each text: its bytes, its named credentials as ``(start, kind, end, value)``, and all long runs of value characters."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = VALUE_BYTES[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    cuts = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    edges = np.sort(np.concatenate([edges, cuts, cuts]))
    long = edges[1::2] - edges[0::2] >= LEAST_RUN
    starts, ends = edges[0::2][long], edges[1::2][long]
    numbers = np.searchsorted(starts, offsets)
    for k in range(len(offsets) - 1):
        text = data[offsets[k] : offsets[k + 1]].tobytes()
        own = slice(numbers[k], numbers[k + 1])
        runs = list(zip((starts[own] - offsets[k]).tolist(), (ends[own] - offsets[k]).tolist()))
        found = []
        low = text.lower()
        if any(name in low for name in NAMES):
            found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGN]
        # The other kinds hold value characters alone, so each match lies in one run.
        for a, b in runs:
            if b - a >= min(LEAST_ACCESS, LEAST_HEX):
                for kind, pattern, least in ((1, ACCESS, LEAST_ACCESS), (2, HEX, LEAST_HEX)):
                    found += [(m.start(), kind, m.end(), m[0]) for m in pattern.finditer(text, a, b) if m.end() - m.start() >= least]
        yield text, sorted(found), runs


def in_word(beside: str) -> bool:
    """Whether a character beyond ASCII makes one word with Latin letters beside it, as accented letters do and quotes or ideographs don't."""
    return beside > "\x7f" and unicodedata.category(beside) in ("Lu", "Ll", "Lt", "Lm", "Mn", "Mc")


def unnamed(text: bytes, found: list[tuple], runs: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Runs that stand apart from words in other letters and from all named credentials."""
    for a, b in runs:
        before, after = text[max(a - 4, 0) : a].decode("utf-8", "ignore")[-1:], text[b : b + 4].decode("utf-8", "ignore")[:1]
        if not in_word(before) and not in_word(after) and not any(s < b and a < e for s, _, e, _ in found):
            yield a, b


def learned(docs: DataFrame, id_col: str, text_col: str) -> tuple[list[Automaton], Automaton | None]:
    """Automata of the named kinds, and one of ordinary runs, from a bounded sample of documents."""

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, formats = [], []
            for _, offsets, data in text_pieces(batch.column(0)):
                for text, found, runs in scan(offsets, data):
                    own = [(k, v) for _, k, _, v in found] + [(len(KINDS), text[a:b]) for a, b in unnamed(text, found, runs)]
                    kinds += [k for k, _ in own]
                    formats += [v.translate(CLASSES) for _, v in own]
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.int32()), pa.array(formats, pa.binary())], ["kind", "format"])

    rows = docs.select(F.xxhash64(id_col).alias("draw"), F.col(text_col).alias("text"))
    low = F.lower("text")
    named = F.contains("text", F.lit("AKIA"))
    for name in NAMES:
        named = named | F.contains(low, F.lit(name.decode()))
    # The texts are read again for the sample, so that only hashes are sorted.
    draws = stored(rows.select("draw", F.coalesce(named, F.lit(False)).alias("named")), "draws")
    last = lambda some: draws.where(some).orderBy("draw").limit(TRAIN_DOCS).agg(F.max("draw")).first()[0]
    chosen = F.when(named, F.col("draw") <= F.lit(last("named"))).otherwise(F.col("draw") <= F.lit(last("NOT named")))
    sample = stored(rows.where(chosen).select("text").mapInArrow(values, "kind int, format binary"), "secret-formats")
    kept = [
        [r[0] for r in sample.where(F.col("kind") == k).orderBy(F.xxhash64("format"), "format").limit(TRAIN_VALUES).select("format").collect()]
        for k in (0, 1, 2, len(KINDS))
    ]
    return [Automaton(v) for v in kept[:3] if v], Automaton(kept[3]) if kept[3] else None


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find credentials in each text.

    Kinds: ``assign`` (a value after a name such as ``token``), ``access`` (cloud
    access keys), ``hex`` (long hexadecimal runs) and ``format``: runs without a
    name that are likelier a credential of a learned format than an ordinary
    run, by more than chance has ordinary runs outnumber credentials.

    The formats are learned from a bounded sample (``TRAIN_DOCS``,
    ``TRAIN_VALUES``); every text is scanned whole.  Without any named
    credential in the sample there are no ``format`` spans.

    Returns one row per input row: the id and ``spans``, an array of kind, start
    and end in code points (end exclusive), by start, then in the order above.
    Null and empty texts have none.  Other columns are ignored.
    """
    ship_package()
    model = docs.sparkSession.sparkContext.broadcast(learned(docs, id_col, text_col))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    needed = -math.log(EXPECTED)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formats, ordinary = model.value
        for batch in batches:
            for first, offsets, data in text_pieces(batch.column(1)):
                out = []
                for text, found, runs in scan(offsets, data):
                    for a, b in unnamed(text, found, runs) if formats else ():
                        value = text[a:b].translate(CLASSES)
                        usual = ordinary.likelihood(value) if ordinary else -len(value) * math.log(64)
                        if max(f.likelihood(value) for f in formats) - usual > needed:
                            found.append((a, 3, b, b""))
                    if found and not text.isascii():
                        # Bytes that start a character, up to each byte.
                        before = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)]).tolist()
                        found = [(before[a], k, before[b], v) for a, k, b, v in found]
                    out.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b, _ in sorted(found)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(out)), pa.array(out, pa.list_(span))], [id_col, "spans"])

    rows = docs.select(docs[id_col], docs[text_col])
    return rows.mapInArrow(find, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, spans array<struct<kind: string, start: bigint, end: bigint>>")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts of the named kinds, a digest of their places, and all places."""
    found = secret_spans(read_table(spark, root, "documents"))
    places = lambda which: f"array_join(transform(filter(spans, s -> {which}), s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.selectExpr(
        "doc_id",
        *(f"cast(size(filter(spans, s -> s.kind = '{kind}')) AS bigint) AS n_{kind}" for kind in KINDS[:3]),
        f"sha2({places("s.kind != 'format'")}, 256) AS base_sha256",
        f"{places('true')} AS spans",
        "cast(size(filter(spans, s -> s.kind = 'format')) AS bigint) AS n_format",
    )
