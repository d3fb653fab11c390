"""Document quality by naive Bayes support vectors.

Indicators of byte n-grams are scaled by the log-ratio of their counts in good
and bad documents; a linear hinge-loss model is fitted to them by dual
coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import labelled_sample, mixed, ship_package, text_pieces
from rillet.sources.tables import read_table

#: Labelled documents that the model is fitted to, at most, half of them of each class where there are enough.
TRAIN_ROWS = 6000
#: Lengths of the n-grams, in characters of the text's form (see FORM).
NGRAMS = (3, 5)
#: N-grams are numbered by a hash of so many bits.
BITS = 18
#: Penalty of a training error, and passes over the training rows.
COST, PASSES = 10.0, 20

#: The form of a text: letters become a or A, digits 0, bytes beyond ASCII a; the rest stays.
FORM = np.array([ord("A") if 65 <= b < 91 else ord("a") if 97 <= b < 123 or b > 127 else ord("0") if 48 <= b < 58 else b for b in range(256)], np.uint8)


def indicators(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram numbers of each text of a piece, with the text's number, in text order."""
    forms = FORM[data].astype(np.uint64)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    found = []
    for n in NGRAMS:
        if len(data) < n:
            continue
        codes = np.zeros(len(data) - n + 1, np.uint64)
        for k in range(n):
            codes = codes << np.uint64(8) | forms[k : len(data) - n + 1 + k]
        fits = np.arange(len(codes)) + n <= ends[: len(codes)]
        found.append(((mixed(codes + np.uint64(n)) >> np.uint64(64 - BITS)).astype(np.int64) | doc[: len(codes)] << BITS)[fits])
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    keys = np.concatenate(found)
    # Most n-grams repeat within a text: a table that remembers the last one per slot drops nearly all repeats before sorting.
    slots = ((keys * 0x9E3779B1) >> 12) & (1 << BITS + 2) - 1
    order = np.arange(len(keys), dtype=np.int32)
    last = np.zeros(1 << BITS + 2, np.int32)
    last[slots] = order
    last = last[slots]
    keys = np.unique(keys[(last == order) | (keys != keys[last])])
    return keys >> BITS, keys & (1 << BITS) - 1


class Model:
    """Weights of all n-grams, a bias, and the slope and offset that turn margins into probabilities."""

    def __init__(self, rows: list[np.ndarray], good: np.ndarray, importance: np.ndarray):
        """``rows``: the distinct n-gram numbers of each training text; ``importance``: how many labelled texts it stands for."""
        size = 1 << BITS
        counts = [np.ones(size), np.ones(size)]
        for row, y in zip(rows, good):
            counts[int(y)][row] += 1
        self.ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
        self.weights, self.bias = np.zeros(size), 0.0
        self.slope, self.offset = 1.0, 0.0
        if len(set(good.tolist())) < 2:
            # With one class alone there is nothing to tell apart: every text gets that class.
            self.offset = 4.0 if len(good) and good[0] else -4.0
            return
        sign = np.where(good, 1.0, -1.0)
        # Each class as a whole weighs the same.
        cost = COST * len(good) / 2 / np.where(good, good.sum(), (~good).sum())
        values = [self.ratio[row] / max(1e-9, np.linalg.norm(self.ratio[row])) for row in rows]
        alpha = np.zeros(len(rows))
        random = np.random.default_rng(7)
        for _ in range(PASSES):
            for i in random.permutation(len(rows)):
                margin = sign[i] * (self.weights[rows[i]] @ values[i] + self.bias)
                # The norm of a row is 1, and 1 more for the bias.
                new = min(max(alpha[i] + (1 - margin) / 2, 0.0), cost[i])
                if new != alpha[i]:
                    step = (new - alpha[i]) * sign[i]
                    self.weights[rows[i]] += step * values[i]
                    self.bias += step
                    alpha[i] = new
        margins = np.array([self.weights[row] @ v + self.bias for row, v in zip(rows, values)])
        self.calibrate(margins, good, importance)

    def calibrate(self, margins: np.ndarray, good: np.ndarray, importance: np.ndarray) -> None:
        """Logistic regression of the labels on the margins (Newton steps)."""
        design = np.stack([margins, np.ones_like(margins)])
        theta = np.array([1.0, 0.0])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(theta @ design, -30, 30)))
            slope = design @ (importance * (p - good)) / importance.sum() + 1e-3 * (theta - [1, 0])
            curve = (design * (importance * p * (1 - p))) @ design.T / importance.sum() + 1e-3 * np.eye(2)
            theta = theta - np.linalg.solve(curve, slope)
        self.slope, self.offset = theta

    def scores(self, doc: np.ndarray, grams: np.ndarray, texts: int) -> np.ndarray:
        """Probability that a text is good, for each text of a piece."""
        norm = np.sqrt(np.bincount(doc, self.ratio[grams] ** 2, texts))
        margin = np.bincount(doc, self.weights[grams] * self.ratio[grams], texts) / np.maximum(norm, 1e-9) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def fitted(docs: DataFrame, labels: DataFrame, label: str, usable: str, id_col: str, text_col: str) -> Model:
    """Fit a model to a bounded sample of the labelled documents that meet ``usable``."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_pieces(batch.column(0)):
                doc, numbers = indicators(offsets, data)
                cuts = np.searchsorted(doc, np.arange(len(offsets)))
                numbers = numbers.astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([numbers[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                     *(batch.column(k).slice(first, len(offsets) - 1) for k in (1, 2))],
                    ["grams", "good", "importance"],
                )

    sample = labelled_sample(docs, labels, label, usable, TRAIN_ROWS, id_col, text_col)
    rows = sample.mapInArrow(grams, "grams binary, good boolean, importance double").toArrow().sort_by("grams")
    return Model(
        [np.frombuffer(x, np.int32) for x in rows["grams"].to_pylist()],
        rows["good"].to_numpy().astype(bool), rows["importance"].to_numpy(),
    )


def quality_of(docs: DataFrame, labels: DataFrame, label: str = "quality", usable: str = "true", id_col: str = "doc_id", text_col: str = "text") -> Column:
    """The quality of a text of ``docs``, from 0 to 1, as ``label`` (0 or 1) marks it.

    The model is fitted to at most ``TRAIN_ROWS`` labelled documents that meet
    the SQL condition ``usable``, half of them of each class if there are
    enough, chosen by a hash of the id.  Only the text is looked at.  Every text
    is scored whole.

    Null and empty texts have no n-grams and get the score of the bias alone.
    With labels of one class, or none, every text gets the same score.
    """
    ship_package()
    model = docs.sparkSession.sparkContext.broadcast(fitted(docs, labels, label, usable, id_col, text_col))

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            scores = [model.value.scores(*indicators(offsets, data), len(offsets) - 1) for _, offsets, data in text_pieces(batch)]
            yield pa.array(np.concatenate([np.zeros(0), *scores]))

    return F.arrow_udf(score, "double")(docs[text_col])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a third of the labels, chosen by a checksum of the id, is held out."""
    held_out = "crc32(cast(doc_id AS string)) % 3 = 1"
    docs = read_table(spark, root, "documents")
    scores = docs.select("doc_id", quality_of(docs, read_table(spark, root, "labels"), usable=f"NOT {held_out}").alias("score"))
    return scores.select("doc_id", F.expr(held_out).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
