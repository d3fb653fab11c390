"""Removal of long repeated strings with a sparse distributed suffix array.

Every repeated string holds an anchor, a place chosen by the text around it
alone.  Only suffixes at anchors that occur twice are sorted: each task sorts
its own into a run and sends it front-coded, as common prefix length and rest;
the receiving task merges runs with a loser tree that never compares a known
prefix again.  Neighbours in the merged order show what repeats.  Anchors with
more suffixes than a task should merge are settled by halving.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import BASE, mixed, powers, ship_package, stored, text_pieces
from rillet.llm.halving import spans_by_halving
from rillet.sources.tables import read_table

#: Bytes from which a string that occurs elsewhere is removed.
LENGTH = 400
#: An anchor is chosen by this share of a string's length: a longer one gives fewer false finds, a shorter one fewer anchors.
SHARE = 3
#: Text that repeats itself at up to so many bytes is one span, whatever its length.
MOST_PERIOD = 32
#: Suffixes that are compared at once; an anchor with more is not merged by one task.
CHUNK = 20_000
LARGEST = np.uint64(np.iinfo(np.uint64).max)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    blocks = np.full((len(values) // width + 2, width), LARGEST)
    blocks.ravel()[: len(values)] = values
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def anchors(offsets: np.ndarray, data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a third of ``length`` has the smallest hash of all in some string of ``length``, and those hashes.

    Equal strings have their anchors at equal places.  No string reaches into
    the next text.
    """
    gram = length // SHARE
    windows = length - gram + 1
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data)), dtype=np.uint64, out=total[1:])
    hashes = mixed((total[gram:] - total[:-gram]) * powers(len(data) + 1 - gram, pow(BASE, -1, 1 << 64))) | np.uint64(1)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    place = np.arange(len(hashes))
    hashes[place + gram > ends[: len(hashes)]] = LARGEST
    least = sliding_least(hashes, windows)
    least[np.arange(len(least)) + length > ends[: len(least)]] = 0
    # A place is chosen if the largest of the minima around it is its own.
    around = np.full(len(hashes) + windows - 1, LARGEST)
    around[windows - 1 : windows - 1 + len(least)] = ~least
    chosen = np.flatnonzero((~sliding_least(around, windows) == hashes) & (hashes != LARGEST))
    return chosen, hashes[chosen]


def periodic_stretches(places: np.ndarray, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Long stretches that repeat themselves every few bytes, such as rules of dashes: ``(anchors to keep, starts, ends)``.

    Equal anchors a short way apart show such a stretch.  All strings of
    ``length`` in it start again one period on or back, so it is a span.  Its
    inner anchors all have the same surroundings; one stays, for strings
    elsewhere that are part of such a stretch too.
    """
    gram = length // SHARE
    keep = np.ones(len(places), bool)
    if len(places) < 2:
        return keep, places[:0], places[:0]
    step = np.diff(places)
    linked = (hashes[1:] == hashes[:-1]) & (step <= min(MOST_PERIOD, gram))
    linked[1:] &= (step[1:] == step[:-1]) | ~linked[:-1]
    first = np.flatnonzero(np.concatenate([[True], ~linked]))
    last = np.append(first[1:], len(places)) - 1
    period = step[np.minimum(first, len(step) - 1)]
    starts, ends = places[first], places[last] + gram
    long = (last > first) & (ends - starts >= length + 2 * period)
    group = np.cumsum(np.concatenate([[True], ~linked])) - 1
    inner = long[group] & (places >= starts[group] + length - gram) & (places <= ends[group] - length)
    keep[inner] = False
    at = np.flatnonzero(inner)
    keep[at[np.unique(group[at], return_index=True)[1]]] = True
    return keep, starts[long], ends[long]


class Run:
    """A sorted run of equally long strings, front-coded."""

    def __init__(self, blob: bytes, width: int):
        count = int.from_bytes(blob[:8], "little")
        self.common = np.frombuffer(blob, np.uint16, count, 8).tolist()
        self.rest, self.at = memoryview(blob)[8 + 2 * count :], 0
        self.width, self.next, self.text = width, 0, b""

    @staticmethod
    def coded(rows: np.ndarray) -> bytes:
        """Front-code sorted rows of bytes."""
        differ = rows[1:] != rows[:-1]
        common = np.concatenate([[0], np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])]).astype(np.uint16)
        rest = rows[np.arange(rows.shape[1]) >= common[:, None]]
        return len(rows).to_bytes(8, "little") + common.tobytes() + rest.tobytes()

    def advance(self) -> int:
        """Go to the next string; returns how many bytes it shares with the one before, -1 at the end."""
        if self.next == len(self.common):
            return -1
        common = self.common[self.next]
        size = self.width - common
        self.text = self.text[:common] + bytes(self.rest[self.at : self.at + size])
        self.at += size
        self.next += 1
        return common


def merged(runs: list[Run]) -> Iterator[tuple[int, int, bytes]]:
    """All strings of the runs in order, each as ``(common prefix with the one before, run, string)``.

    A loser tree in which every waiting string knows what it shares with the
    last winner on its path.  Of two strings, the one that shares more comes
    first; bytes are compared only where both share equally much, and only from
    there on.
    """
    width = runs[0].width if runs else 0
    size = 1
    while size < len(runs):
        size *= 2
    shares = [run.advance() for run in runs] + [-1] * (size - len(runs))
    texts = [run.text for run in runs] + [b""] * (size - len(runs))
    losers = [0] * size

    def first(a: int, b: int) -> tuple[int, int]:
        """Winner and loser."""
        x, y = shares[a], shares[b]
        if x != y:
            return (a, b) if x > y else (b, a)
        if x < 0:
            return a, b
        one, other = texts[a][x:], texts[b][x:]
        if one == other:
            shares[b] = width
            return a, b
        bits = int.from_bytes(one, "big") ^ int.from_bytes(other, "big")
        common = x + (8 * len(one) - bits.bit_length()) // 8
        if one < other:
            shares[b] = common
            return a, b
        shares[a] = common
        return b, a

    def play(node: int) -> int:
        if node >= size:
            return node - size
        winner, losers[node] = first(play(2 * node), play(2 * node + 1))
        return winner

    winner = play(1)
    while shares[winner] >= 0:
        yield shares[winner], winner, texts[winner]
        shares[winner] = runs[winner].advance()
        texts[winner] = runs[winner].text
        node = (winner + size) // 2
        while node:
            winner, losers[node] = first(winner, losers[node])
            node //= 2


def repeated_starts(common: np.ndarray, rows: np.ndarray, after: np.ndarray, before: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor, how far ahead of it the first and the last repeated string of ``length`` start; (-1, -1): none.

    ``rows`` holds, in order, ``length`` bytes from the anchor on and then those
    before it, going back; ``common`` what each row shares with the one
    before; ``after`` and ``before`` how many of those bytes the text has.
    """
    gram = length // SHARE
    far = length - gram
    first, last = np.full(len(rows), -1), np.full(len(rows), -1)
    # Rows whose anchor string stands alone can't repeat; equal neighbours settle each other but stay as partners.
    group = np.cumsum(common < gram)
    live = np.flatnonzero(np.bincount(group)[group] > 1)
    if not len(live):
        return first, last
    back = np.zeros((len(live), far + 1), np.uint64)
    for k in range(far):
        back[:, k + 1] = (back[:, k] + rows[live, length + k].astype(np.uint64) + np.uint64(1)) * np.uint64(BASE)
    for ahead in range(far + 1):
        fits = (before[live] >= ahead) & (after[live] >= length - ahead)
        if not fits.any():
            continue
        same = np.cumsum(common < length - ahead)[live].astype(np.uint64)
        keys = mixed(mixed(back[:, ahead]) + same * np.uint64(BASE))[fits]
        order = np.argsort(keys)
        equal = keys[order][1:] == keys[order][:-1]
        found = np.zeros(len(keys), bool)
        found[order[1:][equal]] = found[order[:-1][equal]] = True
        hit = live[fits][found]
        last[hit[last[hit] < 0]] = ahead
        first[hit] = ahead
    return first, last


def surroundings(text: np.ndarray, places: np.ndarray, length: int, far: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each place, ``length`` bytes from it on and then ``far`` before it, going back; and how many of either the text has."""
    padded = np.concatenate([np.zeros(far, np.uint8), text, np.zeros(length, np.uint8)])
    around = np.lib.stride_tricks.sliding_window_view(padded, far + length)[places]
    rows = np.concatenate([around[:, far:], around[:, :far][:, ::-1]], axis=1)
    return rows, np.minimum(length, len(text) - places), np.minimum(far, places)


def repeated_spans(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text", most: int = CHUNK) -> DataFrame:
    """Find all bytes covered by a string of ``length`` bytes that also starts elsewhere.

    Texts count as UTF-8 bytes; strings lie within one text, but may repeat
    inside it, overlapping or not.  Returns one row per input row: id, ``text``
    (null as empty) and ``spans``, the covered stretches in order as
    ``start`` and ``end`` (exclusive).  Rows that repeat an id and its text
    repeat each other.  Other columns are ignored.

    Anchors are written once; those whose string occurs twice get the text
    around them, and spans go back to their texts.  The rows of an anchor that
    occurs up to ``most`` times meet in one task, which holds them, but no text;
    those of a more frequent one never do (see ``halving``).
    """
    gram = length // SHARE
    far = length - gram
    width = length + far
    spark = docs.sparkSession
    ship_package()
    texts = docs.select(
        docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"), F.xxhash64(docs[id_col], docs[text_col]).alias("row")
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for first, offsets, data in text_pieces(batch.column(1)):
                places, hashes = anchors(offsets, data, length)
                keep, starts, ends = periodic_stretches(places, hashes, length)
                # A stretch is a row without a hash.
                hashes = pa.array(np.append(hashes[keep].view(np.int64), np.zeros(len(starts), np.int64)), mask=np.arange(keep.sum() + len(starts)) >= keep.sum())
                places, ends = np.append(places[keep], starts), np.append(np.zeros(keep.sum(), np.int64), ends)
                doc = np.searchsorted(offsets, places, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [hashes, pa.array(rows[first + doc]), pa.array((places - offsets[doc]).astype(np.int32)), pa.array((ends - offsets[doc]).astype(np.int32))],
                    ["hash", "row", "place", "end"],
                )

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for row, text, places in zip(*(batch.column(k) for k in range(3))):
                text, row = np.frombuffer(text.as_buffer(), np.uint8), row.as_py()
                found = np.array([(x["place"], x["part"]) for x in places.as_py()], np.int64)
                rows, after, before = surroundings(text, found[:, 0], length, far)
                kept.append((rows, np.full(len(found), row), found[:, 0], after, before, found[:, 1]))
                if sum(len(x[0]) for x in kept) > CHUNK:
                    yield runs_of(kept)
                    kept = []
            if kept:
                yield runs_of(kept)

    def runs_of(kept: list[tuple]) -> pa.RecordBatch:
        rows, row, place, after, before, part = (np.concatenate(x) for x in zip(*kept))
        by_text = np.array(sorted(range(len(rows)), key=[r.tobytes() for r in rows].__getitem__))
        order = by_text[np.argsort(part[by_text], kind="stable")]
        cuts = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
        out = []
        for a, b in zip(cuts, cuts[1:]):
            own = order[a:b]
            notes = np.stack([row[own], place[own], after[own], before[own]], axis=1).astype(np.int64)
            run = Run.coded(rows[own])
            out.append((int(part[own[0]]), len(run), pa.compress(run, "zstd", asbytes=True), notes.tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), (pa.int32(), pa.int64(), pa.binary(), pa.binary()))], ["part", "size", "run", "notes"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, notes = [], []
        for batch in batches:
            for size, run, note in zip(*(batch.column(k) for k in (1, 2, 3))):
                runs.append(Run(pa.decompress(run.as_buffer(), size.as_py(), "zstd", asbytes=True), width))
                notes.append(np.frombuffer(note.as_buffer(), np.int64).reshape(-1, 4))
        seen = [0] * len(runs)
        common, strings, own = [], [], []

        def spans() -> pa.RecordBatch:
            row, place, after, before = np.array(own, np.int64).reshape(-1, 4).T
            rows = np.frombuffer(b"".join(strings), np.uint8).reshape(-1, width)
            first, last = repeated_starts(np.array([0, *common[1:]]), rows, after, before, length)
            hit = first >= 0
            return pa.RecordBatch.from_arrays(
                [pa.array(row[hit]), pa.array((place - first)[hit]), pa.array((place - last + length)[hit])], ["row", "start", "end"]
            )

        for share, run, text in merged(runs):
            # Only a new anchor string may open a new chunk.
            if share < gram and len(strings) >= CHUNK:
                yield spans()
                common, strings, own = [], [], []
            common.append(share)
            strings.append(text)
            own.append(notes[run][seen[run]])
            seen[run] += 1
        if strings:
            yield spans()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, places in zip(*(batch.column(k) for k in range(3))):
                text, places = np.frombuffer(text.as_buffer(), np.uint8), places.as_py()
                for i in range(0, len(places), CHUNK):
                    own = places[i : i + CHUNK]
                    place = np.array([x["place"] for x in own], np.int64)
                    rows, after, before = surroundings(text, place, length, far)
                    back = [r[length : length + n].tobytes() for r, n in zip(rows, before)]
                    ahead = [r[gram:n].tobytes() for r, n in zip(rows, after)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([x["hash"] for x in own], pa.int64()), pa.array([row.as_py()] * len(own), pa.int64()), pa.array(place), pa.array(back, pa.binary()), pa.array(ahead, pa.binary())],
                        ["hash", "row", "place", "back", "ahead"],
                    )

    found = stored(texts.select("row", "text").mapInArrow(find, "hash long, row long, place int, end int"), "anchors")
    stretches = found.where("hash IS NULL").select("row", F.col("place").cast("long").alias("start"), F.col("end").cast("long").alias("end"))
    twice = stored(found.where("hash IS NOT NULL").groupBy("hash").agg(F.count("*").alias("n")).where("n > 1"), "anchor-counts")
    rare, frequent = (twice.where(x).select("hash") for x in (F.col("n") <= most, F.col("n") > most))
    if not frequent.isEmpty():
        places = found.join(frequent, "hash", "left_semi").groupBy("row").agg(F.collect_list(F.struct("place", "hash")).alias("places"))
        # Written, its size is known: while it is small, the texts need no second exchange.
        around = texts.select("row", "text").join(stored(places, "frequent-places"), "row").select("row", "text", "places")
        around = stored(around.mapInArrow(cut, "hash long, row long, place long, back binary, ahead binary"), "surroundings")
        stretches = stretches.union(spans_by_halving(around, length, far))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    places = (
        found.join(rare, "hash", "left_semi")
        .select("row", F.struct("place", F.pmod("hash", F.lit(parts)).cast("int").alias("part")).alias("at"))
        .groupBy("row").agg(F.collect_list("at").alias("places"))
    )
    runs = texts.select("row", "text").join(places, "row").select("row", "text", "places").mapInArrow(sort, "part int, size long, run binary, notes binary")
    spans = stored(runs.repartition(parts, "part").mapInArrow(merge, "row long, start long, end long").union(stretches).distinct(), "repeats")
    spans = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("pieces"))
    joined = F.expr("""
        aggregate(pieces, cast(array() AS array<struct<start: bigint, end: bigint>>), (done, x) ->
            if(size(done) > 0 AND element_at(done, -1).end >= x.start,
               concat(slice(done, 1, size(done) - 1),
                      array(named_struct('start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, x.end)))),
               concat(done, array(x))))""")
    spans = spans.select("row", joined.alias("spans"))
    none = F.expr("cast(array() AS array<struct<start: bigint, end: bigint>>)")
    return texts.join(spans, "row", "left").select(F.col("id").alias(id_col), "text", F.coalesce("spans", none).alias("spans"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""

    def rest(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            out = []
            for text, own in zip(texts, spans):
                text, digest, at = text.as_buffer().to_pybytes() if text.is_valid else b"", hashlib.sha256(), 0
                for span in own.as_py() or ():
                    digest.update(text[at : span["start"]])
                    at = span["end"]
                digest.update(text[at:])
                out.append(digest.hexdigest())
            yield pa.array(out, pa.string())

    found = repeated_spans(read_table(spark, root, "documents"))
    return found.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.arrow_udf(rest, "string")("text", "spans").alias("kept_sha256"),
        "spans",
    )
