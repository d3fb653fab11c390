"""Near-duplicate documents by order min-hashing and banded alignment."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rillet.llm.common import BASE, hashed_words, mixed, ship_package, stored, text_pieces
from rillet.llm.graph import components
from rillet.sources.tables import read_table

#: Words of a shingle, and the share of aligned shingles from which two texts are near copies.
SHINGLE, SIMILAR = 5, 0.8
#: Sketches of a text, and smallest shingles in each.  Near copies at SIMILAR share a sketch with a chance of about
#: SIMILAR ** SMALLEST, so all but 3 in a million pairs of long texts share one of them.
SKETCHES, SMALLEST = 32, 5
#: Texts of up to so many shingles also meet by their rarest shingles, as short near copies share sketches less surely.
SHORT = 50
#: Shingles are also dealt into so many bins, of each of which a byte of the smallest is kept.  Texts of different groups
#: are aligned if they agree in this share of their bins: 3 standard errors below SIMILAR.
BINS, LIKELY = 512, 0.74
#: Larger buckets are compared in blocks of about this many rows, two blocks at a time.
BLOCK = 2048


def labelled_shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of a text's shingles in order, each with how often it has been there before.

    A text of fewer words is one shingle; one without words has none.
    """
    width = min(SHINGLE, len(words))
    if not width:
        return np.zeros(0, np.uint64)
    found = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        found = found * np.uint64(BASE) + words[k : len(words) - width + 1 + k]
    order = np.argsort(found, kind="stable")
    same = found[order][1:] == found[order][:-1]
    if same.any():
        firsts = np.concatenate([[0], np.flatnonzero(~same) + 1])
        place = np.arange(len(found))
        earlier = np.empty(len(found), np.uint64)
        earlier[order] = place - np.repeat(firsts, np.diff(np.append(firsts, len(found))))
        found = found + earlier * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed(found)


def order_sketches(shingles: np.ndarray) -> np.ndarray:
    """For each of several hashes, its smallest shingles, taken together in text order."""
    seeds = mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)
    chosen = np.tile(np.arange(min(len(shingles), SMALLEST)), (SKETCHES, 1))
    if len(shingles) > SMALLEST:
        for row, seed in zip(chosen, seeds):
            drawn = shingles * seed
            drawn ^= drawn >> np.uint64(29)
            drawn *= np.uint64(0xD6E8FEB86659FD93)
            row[:] = np.sort(np.argpartition(drawn, SMALLEST)[:SMALLEST])
    out = seeds.copy()
    for column in shingles[chosen].T:
        out = out * np.uint64(BASE) + column
    return mixed(out).view(np.int64)


def binned(shingles: np.ndarray) -> bytes:
    """For each bin, a byte from 1 on of its smallest shingle, or 0 if it is empty."""
    out = np.zeros(BINS, np.uint8)
    falling = np.sort(shingles)[::-1]
    out[falling % np.uint64(BINS)] = (falling >> np.uint64(16)) % np.uint64(255) + np.uint64(1)
    return out.tobytes()


def aligned_share(one: np.ndarray, other: np.ndarray) -> float:
    """Shingles that two texts share in the same order, over all of both.

    Labelled shingles are unique in a text, so the best alignment is the longest
    run of pairs that rises in both.  Pairs further off the diagonal than texts
    this similar can drift are outside the band.
    """
    n, m = len(one), len(other)
    if min(n, m) < SIMILAR * max(n, m):
        return 0.0
    _, here, there = np.intersect1d(one, other, return_indices=True)
    band = (n + m) * (1 - SIMILAR) / (1 + SIMILAR) + 1
    near = np.abs(here - there) <= band
    if near.sum() < SIMILAR * max(n, m):
        return 0.0
    ends: list[int] = []
    for place in there[near][np.argsort(here[near])].tolist():
        k = bisect_left(ends, place)
        ends[k : k + 1] = [place]
    return len(ends) / max(1, n + m - len(ends))


def sketched(docs: DataFrame) -> DataFrame:
    """What is compared of each text with words.

    ``id``, a digest of the words in order, the number of words, the sketches,
    the bins and, of short texts, the shingles.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_pieces(batch.column(1)):
                hashes, _, _, numbers = hashed_words(offsets, data)
                words = [hashes[a:b] for a, b in zip(numbers, numbers[1:])]
                found = [labelled_shingles(w) for w in words]
                same = [
                    int(np.add.reduce(mixed(w + np.arange(len(w), dtype=np.uint64) * np.uint64(BASE)), dtype=np.uint64).view(np.int64)) for w in words
                ]
                columns = [
                    batch.column(0).slice(first, len(words)), pa.array(same, pa.int64()), pa.array([len(w) for w in words], pa.int32()),
                    pa.array([order_sketches(f) for f in found], pa.list_(pa.int64())), pa.array([binned(f) for f in found], pa.binary()),
                    pa.array([f.view(np.int64) if len(f) <= SHORT else None for f in found], pa.list_(pa.int64())),
                ]
                rows = pa.RecordBatch.from_arrays(columns, ["id", "same", "words", "sketches", "bins", "short"])
                yield rows.filter(pa.array([len(w) > 0 for w in words]))

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"id {kind}, same long, words int, sketches array<long>, bins binary, short array<long>")


def rare_shingles(texts: DataFrame) -> DataFrame:
    """``id`` and ``value``: shingles of which any two short near copies have one in common.

    Near copies of n and m shingles share at least ``SIMILAR`` of the larger
    number.  With all shingles in one order, the rarest first, each text
    therefore needs only as many of its first ones as it may lack, and one more.
    """
    shingles = texts.where("short IS NOT NULL").select("id", F.size("short").alias("n"), F.explode("short").alias("value"))
    shared = shingles.groupBy("value").agg(F.count("*").alias("texts")).where("texts > 1")
    order = Window.partitionBy("id").orderBy(F.coalesce("texts", F.lit(1)), "value")
    # The small number keeps rounding errors from making a whole number larger.
    needed = F.col("n") - F.ceil(SIMILAR * F.col("n") - 1e-9) + 1
    ranked = shingles.join(shared, "value", "left").withColumn("place", F.row_number().over(order))
    return ranked.where((F.col("place") <= needed) & F.col("texts").isNotNull()).select("id", "value")


def listed(texts: DataFrame) -> DataFrame:
    """``id`` and the labelled shingles of each text in order, four bytes each."""

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_pieces(batch.column(1)):
                hashes, _, _, numbers = hashed_words(offsets, data)
                found = [labelled_shingles(hashes[a:b]).astype(np.uint32).tobytes() for a, b in zip(numbers, numbers[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(found)), pa.array(found, pa.binary())], ["id", "shingles"])

    return texts.select("id", "text").mapInArrow(lists, f"id {texts.schema['id'].dataType.simpleString()}, shingles binary")


def similar(pairs: DataFrame, lists: DataFrame) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose texts align well enough."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column(2), batch.column(3))
            good = [aligned_share(*(np.frombuffer(x.as_buffer(), np.uint32) for x in pair)) >= SIMILAR for pair in both]
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    return (
        pairs.join(lists.toDF("a", "of_a"), "a").join(lists.toDF("b", "of_b"), "b").select("a", "b", "of_a", "of_b").mapInArrow(align, f"a {kind}, b {kind}")
    )


def dealt(members: DataFrame) -> DataFrame:
    """Deal the rows of buckets with several groups out to ``task``s, in each of which they have a ``side``.

    ``members`` has ``bucket``, ``k``, ``id`` and ``grp``.  A bucket of up to
    ``BLOCK`` rows is one task with one side.  A larger one is cut into blocks,
    and each two of them are the sides of a task; a block of several groups
    also meets itself, as the only side.  Groups that fill a block have blocks
    of their own, which never meet each other.  So each two rows of different
    groups meet once for each bucket they share, and no task grows with its bucket.
    """
    several = members.groupBy("bucket").agg(F.min("grp").alias("low"), F.max("grp").alias("high"), F.count("*").alias("n")).where("low != high")
    rows = stored(members.join(several.select("bucket", "n"), "bucket"), "open-buckets")
    large = rows.where(F.col("n") > BLOCK)
    sizes = large.groupBy("bucket", "grp").agg(F.count("*").alias("size"))
    # A unit is a group with blocks of its own, or all the others of the bucket.
    alone = F.col("size") >= BLOCK
    units = stored(
        sizes.groupBy("bucket", alone.alias("alone"), F.when(alone, F.col("grp")).alias("unit"))
        .agg(F.ceil(F.sum("size") / BLOCK).cast("int").alias("blocks")),
        "units",
    )
    one, other = (units.select("bucket", F.struct("alone", "unit").alias(x), F.col("blocks").alias(f"{x}_blocks")) for x in ("one", "other"))
    met = (
        one.join(other, "bucket").where("one < other OR one = other AND NOT one.alone")
        .withColumn("x", F.explode(F.sequence(F.lit(0), F.col("one_blocks") - 1)))
        .withColumn("y", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)))
        .where("one < other OR x <= y")
        .withColumn("task", F.xxhash64("bucket", "one", "x", "other", "y"))
    )
    sides = met.select("bucket", "task", F.lit(0).alias("side"), "one.unit", F.col("x").alias("block")).union(
        met.where("one < other OR x < y").select("bucket", "task", F.lit(1), "other.unit", "y")
    )
    groups = units.where("alone").select("bucket", F.col("unit").alias("grp"), F.col("blocks").alias("own_blocks"))
    rest = units.where("NOT alone").select("bucket", F.col("blocks").alias("rest_blocks"))
    placed = (
        large.join(groups, ["bucket", "grp"], "left").join(rest, "bucket", "left")
        .withColumn("of", F.when(F.col("own_blocks").isNotNull(), F.col("grp")))
        .withColumn("at", F.pmod(F.xxhash64("id"), F.coalesce("own_blocks", "rest_blocks")))
        .withColumnRenamed("bucket", "in")
    )
    here = (placed["in"] == sides["bucket"]) & placed["of"].eqNullSafe(sides["unit"]) & (placed["at"] == sides["block"])
    return (
        rows.where(F.col("n") <= BLOCK).select(F.col("bucket").alias("task"), F.lit(0).alias("side"), "k", "id", "grp")
        .union(placed.join(sides, here).select("task", "side", "k", "id", "grp"))
    )


def pairs_across(tasks: DataFrame) -> DataFrame:
    """Pairs that meet in a task, belong to different groups and agree in enough bins.

    ``tasks`` has ``task``, ``side``, ``k`` (the number of the sketch that made
    the bucket, or of sketches if a shingle did), ``id``, ``grp``, ``bins``, ``sketches`` and ``short``.  Rows are compared
    with those of the other side, or with each other if there is one side only.
    Only pairs that promise to align are returned, each from the first bucket that
    both are in.
    """

    def compare(k: int, one: list[np.ndarray], other: list[np.ndarray] | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids, groups, bins, sketches, short = one
        their_ids, their_groups, their_bins, their_sketches, their_short = other or one
        step = max(1, (4 << 20) // their_bins.size)
        for first in range(0, len(ids), step):
            rows, after = slice(first, first + step), 0 if other else first
            equal = bins[rows, None] == their_bins[None, after:]
            shared = np.count_nonzero(equal, axis=2)
            empty = np.count_nonzero(equal & (their_bins[None, after:] == 0), axis=2)
            # With fewer than 5 bins in use, two shingles that fall into one bin weigh too much to tell.
            x, y = np.nonzero(((shared - empty >= LIKELY * (BINS - empty)) | (BINS - empty < 5)) & (groups[rows, None] != their_groups[None, after:]))
            x, y = x + first, y + after
            new = ~(sketches[x, :k] == their_sketches[y, :k]).any(axis=1)
            if not other:
                new &= x < y
            x, y = x[new], y[new]
            if k == SKETCHES:
                # Both are short and many such pairs are just below SIMILAR, so they are aligned here.
                good = np.array([aligned_share(short[i], their_short[j]) >= SIMILAR for i, j in zip(x, y)], bool)
                x, y = x[good], y[good]
            yield ids[x], their_ids[y]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list = []

        def pairs(parts: list) -> Iterator[pa.RecordBatch]:
            task, side, k, *columns = (np.concatenate(x) for x in zip(*parts))
            cuts = np.flatnonzero(np.diff(task)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(task)]):
                if b - a > 1:
                    half = a + int(np.searchsorted(side[a:b], 1))
                    for x, y in compare(int(k[a]), [c[a:half] for c in columns], [c[half:b] for c in columns] if half < b else None):
                        if len(x):
                            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in range(5)]
            columns.append(np.frombuffer(b"".join(batch.column(5).to_pylist()), np.uint8).reshape(-1, BINS))
            columns.append(batch.column(6).flatten().to_numpy().reshape(-1, SKETCHES))
            columns.append(batch.column(7).to_numpy(zero_copy_only=False))
            # The last task's rows may go on in the next batch.
            cut = int(np.searchsorted(columns[0], columns[0][-1]))
            if cut:
                yield from pairs([*rest, [c[:cut] for c in columns]])
                rest = []
            rest.append([c[cut:] for c in columns])
        if rest:
            yield from pairs(rest)

    kind = tasks.schema["id"].dataType.simpleString()
    parts = int(tasks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tasks.repartition(parts, "task").sortWithinPartitions("task", "side", "id").mapInArrow(search, f"a {kind}, b {kind}").distinct()


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are near copies.

    Two texts are linked if at least ``SIMILAR`` of their five-word shingles
    align in order; linked texts and all they are linked to make a group.

    Returns one row per input row: id, ``group_id`` (smallest id of the group)
    and ``group_size``.  Ids must be integers.  Texts with equal words count as
    one text first, so copies cost one comparison.  Texts without words, null
    ones too, are alone, as are rows without an id.  Other columns are ignored.

    Texts that share a sketch, or short ones a rare shingle, meet in a bucket.  Each is first aligned with one
    text of each bucket of a sketch, another one in each; then texts still in
    different groups are compared by their bins and promising pairs aligned
    as well, large buckets in blocks.  No bucket is cut short and no list of
    pairs within a group is made.
    """
    ship_package()
    docs = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    prints = stored(sketched(docs), "sketches")
    first = prints.where("id IS NOT NULL").groupBy("same", "words").agg(F.min("id").alias("id"))
    single = prints.join(first, ["same", "words", "id"], "left_semi").select("id", "sketches", "bins", "short").dropDuplicates(["id"])
    keys = single.select("id", F.posexplode("sketches").alias("k", "value")).union(rare_shingles(single).select("id", F.lit(SKETCHES), "value"))
    buckets = keys.select(F.xxhash64("k", "value").alias("bucket"), "k", "id")
    hubs = buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("id", "bucket"), "id"))["id"].alias("hub")).where("n > 1")
    met = stored(buckets.join(hubs, "bucket").select("bucket", "k", "id", "hub"), "buckets")
    lists = stored(listed(docs.join(met.select("id").distinct(), "id", "left_semi")).dropDuplicates(["id"]), "shingles")
    # Buckets of rare shingles only add pairs that sketches missed, so the texts in them need no hub.
    to_hub = met.where((F.col("id") != F.col("hub")) & (F.col("k") < SKETCHES)).select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
    links = stored(similar(to_hub, lists), "links")
    groups = stored(components(links), "groups")
    members = (
        met.join(groups, met["id"] == groups["node"], "left")
        .select("bucket", "k", "id", F.coalesce("component", "id").alias("grp"))
    )
    tasks = dealt(members).join(single, "id").select("task", "side", "k", "id", "grp", "bins", "sketches", "short")
    more = similar(pairs_across(tasks).join(to_hub, ["a", "b"], "left_anti"), lists)
    groups = stored(components(links.union(more)), "groups")
    own = prints.join(first.withColumnRenamed("id", "first"), ["same", "words"]).where("id IS NOT NULL").select("id", "first")
    own = own.join(groups, own["first"] == groups["node"], "left").select("id", F.coalesce("component", "first").alias("grp")).dropDuplicates(["id"])
    sizes = own.groupBy("grp").agg(F.count("*").alias("n"))
    own = own.join(sizes, "grp").select(F.col("id").alias("own_id"), "grp", "n")
    ids = docs.select("id")
    return ids.join(own, ids["id"] == own["own_id"], "left").select(
        F.col("id").alias(id_col), F.coalesce("grp", "id").alias("group_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size")
    )


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The near-copy group of every document."""
    return near_copies(read_table(spark, root, "documents"))
