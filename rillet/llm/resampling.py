"""Importance resampling: draw the documents that look most like a target text collection.

Each n-gram falls into one of a fixed number of buckets.  How much likelier a
bucket is in the target than in the documents makes an array of weights, with
which each text is scored in one pass.  Noise turns the highest scores into a
sample in proportion to the weights.  The scores are ranked by parallel sorting
with regular splitters.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.common import WORD_BYTES, hashed_words, ship_package, stored, text_pieces
from rillet.llm.sorting import regular_splitters, stretch_of
from rillet.sources.tables import read_table

#: Longest n-gram, buckets, fewest words of a document that can be drawn, percentage drawn, and seed of the noise.
NGRAM_WORDS, BUCKETS, LEAST_WORDS, PERCENT, SEED = 1, 10_000, 20, 10, 2024
#: Weights and scores are whole thousandths.
SCALE = 1000
#: Words up to this length are hashed together, byte by byte.
SHORT_BYTES = 64

#: Effect of each byte on a CRC-32 register.
CRC_TABLE = np.zeros(256, np.uint32)
CRC_TABLE[::-1] = [zlib.crc32(bytes([b])) ^ 0xFF000000 for b in range(256)]


def continued_crc(crc: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 values after also reading data[start:end] each."""
    state, sizes = ~crc, ends - starts
    left = np.flatnonzero(sizes <= SHORT_BYTES)
    for k in range(SHORT_BYTES):
        left = left[sizes[left] > k]
        if not len(left):
            break
        now = state[left]
        state[left] = CRC_TABLE[(now ^ data[starts[left] + k]) & 255] ^ (now >> np.uint32(8))
    state = ~state
    for i in np.flatnonzero(sizes > SHORT_BYTES):
        state[i] = zlib.crc32(data[starts[i] : ends[i]].tobytes(), int(crc[i]))
    return state


def features(offsets: np.ndarray, data: np.ndarray, most: int, buckets: int) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Words of each text, and for 1 to ``most`` words the ``(text, bucket)`` of every n-gram."""
    _, starts, ends, numbers = hashed_words(offsets, data)
    counts = np.diff(numbers)

    def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        folded = WORD_BYTES[data]
        text = np.repeat(np.arange(len(counts)), counts)
        last = np.repeat(numbers[1:], counts)
        first = np.arange(len(starts))
        crc = np.zeros(len(starts), np.uint32)
        space = np.array([32], np.uint8)
        for size in range(1, most + 1):
            fits = first + size <= last
            first, last, text, crc = first[fits], last[fits], text[fits], crc[fits]
            if size > 1:
                crc = continued_crc(crc, space, np.zeros(len(crc), np.int64), np.ones(len(crc), np.int64))
            crc = continued_crc(crc, folded, starts[first + size - 1], ends[first + size - 1])
            yield text, crc % np.uint32(buckets)

    return counts, found()


def bucket_counts(texts: DataFrame, text_col: str, most: int, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, offsets, data in text_pieces(batch.column(0)):
                for _, own in features(offsets, data, most, buckets)[1]:
                    total += np.bincount(own, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in texts.select(texts[text_col]).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, the floored log-ratio of its smoothed share in the target to that in the documents, in thousandths."""
    s, t, size = int(documents.sum()), int(target.sum()), len(documents)
    return np.array(
        [math.floor(SCALE * math.log((b + 1) * (s + size) / ((a + 1) * (t + size)))) for a, b in zip(documents.tolist(), target.tolist())], np.int64
    )


def resampled(
    docs: DataFrame,
    target: DataFrame,
    most: int = NGRAM_WORDS,
    buckets: int = BUCKETS,
    least_words: int = LEAST_WORDS,
    percent: int = PERCENT,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents by how likely their n-grams are in ``target``.

    Returns one row per document: the id, ``n_features`` (n-grams of 1 to
    ``most`` words, repeats counted), ``weight`` (mean log-ratio of its n-grams,
    floored, in thousandths), ``score`` (weight plus Gumbel noise that depends on
    ``seed`` and the id alone) and ``rank``: 1, 2, 3 ... for the drawn documents
    by score, then id; null for the rest.  Documents under ``least_words`` words
    are never drawn and don't count towards the percentage.

    Null and empty texts have no n-grams and weight 0.  Rows that repeat an id
    and its text have equal scores and successive ranks; a null id comes last
    among equal scores.  An empty target gives all documents low weights, an
    empty table an empty result.  Other columns are ignored.

    Only the array of buckets and the splitters of the sort pass through the
    driver.  Rows beyond the stretch that holds the last rank are not exchanged.
    """
    ship_package()
    spark = docs.sparkSession
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_counts(rows, "text", most, buckets), bucket_counts(target, target_text_col, most, buckets)))
    kinds = [("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())]

    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = []
            for _, offsets, data in text_pieces(batch):
                words, found = features(offsets, data, most, buckets)
                counts, sums = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
                for text, own in found:
                    # Texts follow each other, so sums of each are differences of running sums.
                    ends = np.cumsum(np.bincount(text, minlength=len(words)))
                    running = np.concatenate([[0], np.cumsum(gains.value[own])])
                    sums += np.diff(running[ends], prepend=0)
                    counts += np.diff(ends, prepend=0)
                parts.append(pa.StructArray.from_arrays([pa.array(x) for x in (words, counts, sums // np.maximum(counts, 1))], [n for n, _ in kinds]))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct(kinds))

    weighed = rows.select("id", F.arrow_udf(weigh, "n_words long, n_features long, weight long")("text").alias("w")).select("id", "w.*")
    draw = F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), F.lit(8)), 16, 10).cast("double")
    noise = F.floor(-SCALE * F.log(-F.log((draw + 0.5) / 2.0**32)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "scores")

    fit = scored.where(F.col("n_words") >= least_words).select("score", "id")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    splitters = regular_splitters(fit, [F.col("score").desc(), F.col("id").asc_nulls_last()], parts)
    stretch = stretch_of(splitters, F.col("score"), F.col("id"))
    sizes = dict(fit.groupBy(stretch.alias("stretch")).count().collect())
    wanted = percent * sum(sizes.values()) // 100
    before, starts = 0, []
    for k in range(len(splitters) + 1):
        starts.append((k, before))
        before += sizes.get(k, 0)
    starts = F.broadcast(spark.createDataFrame(starts, "stretch int, before long"))

    placed = scored.withColumn("stretch", F.when(F.col("n_words") >= least_words, stretch)).join(starts, "stretch", "left")
    reached = F.coalesce(F.col("before") < wanted, F.lit(False))
    place = F.row_number().over(Window.partitionBy("stretch").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last()))
    rank = F.col("before") + place
    out = lambda some, rank: some.select(F.col("id").alias(id_col), "n_features", "weight", "score", rank.alias("rank"))
    return out(placed.where(reached).withColumn("place", rank), F.when(F.col("place") <= wanted, F.col("place"))).union(
        out(placed.where(~reached), F.lit(None).cast("long"))
    )


def document_resampling(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn for their likeness to the benchmark texts."""
    return resampled(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
