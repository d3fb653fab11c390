"""Toxic passages as maximum-scoring segments of word log-odds.

Words get the log-odds of toxic against clean training text, smoothed by a
Dirichlet prior.  One pass over a text finds every segment that no longer or
shorter neighbour outscores; the scores of such segments in clean text follow
an extreme-value law, which tells significant passages from chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import hashed_words, labelled_sample, ship_package, text_pieces
from rillet.sources.tables import read_table

#: Labelled documents that the model is fitted to, at most, half of them of each class where there are enough.
TRAIN_ROWS = 8000
#: Weight of the Dirichlet prior: a share of the texts that hold a word, and so many texts for every word.
PRIOR, BASE_TEXTS = 0.01, 0.5
#: Standard errors from 0 at which a word's log-odds count, and texts that it must stand in.
SIGNIFICANT, LEAST_TEXTS = 2.5, 4
#: Score of every other word; below 0, so that segments end.
ORDINARY = -0.2
#: A passage is listed if chance gives one as good in fewer than this share of clean texts.
CHANCE = 0.01


def segments(places: list[int], scores: list[float], before: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, as ``(first place, last place, score)``.

    ``places`` are the words with positive ``scores``; ``before`` is the sum of
    all scores ahead of each.  Each word joins the list of candidates and is
    merged with earlier ones as long as that raises the score (Ruzzo and Tompa),
    in time linear in the number of words.
    """
    found: list[list[float]] = []  # first place, last place, sum before, sum after
    for place, score, left in zip(places, scores, before):
        own = [place, place, left, left + score]
        while found:
            # The nearest earlier candidate that starts lower than this one.
            k = len(found) - 1
            while k >= 0 and found[k][2] >= own[2]:
                k = int(found[k][4])
            if k < 0 or found[k][3] >= own[3]:
                own = [*own[:4], k]
                break
            own = [found[k][0], own[1], found[k][2], own[3]]
            del found[k:]
        else:
            own = [*own[:4], -1]
        found.append(own)
    return [(int(a), int(b), high - low) for a, b, low, high, _ in found]


def newton(features: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """Coefficients of a logistic regression; the first feature is constant."""
    theta = np.zeros(features.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ theta, -30, 30)))
        slope = features.T @ (importance * (p - labels)) / importance.sum() + 1e-4 * theta
        curve = (features.T * (importance * p * (1 - p))) @ features / importance.sum() + 1e-4 * np.eye(len(theta))
        step = np.linalg.solve(curve, slope)
        theta = theta - step / max(1.0, np.abs(step).max() / 2)
    return theta


class Model:
    """Word scores, the extreme-value law of segments in clean text, and what turns both into a probability."""

    def __init__(self, texts: list[np.ndarray], toxic: np.ndarray, importance: np.ndarray):
        """``texts``: the hashed words of each training text."""
        # Copies of a text say nothing new about its words, nor does a word that a text repeats.
        own = {t.tobytes(): (np.unique(t), bad) for t, bad in zip(texts, toxic)}.values()
        words, numbers = np.unique(np.concatenate([np.zeros(0, np.uint64), *(t for t, _ in own)]), return_inverse=True)
        of_toxic = np.repeat(np.array([bad for _, bad in own], bool), [len(t) for t, _ in own])
        counts = [np.bincount(numbers[of_toxic == side], minlength=len(words)).astype(float) for side in (False, True)]
        prior = PRIOR * sum(counts) + BASE_TEXTS
        odds = [np.log((c + prior) / (c.sum() + prior.sum() - c - prior + 1e-9)) for c in counts]
        self.scores = odds[1] - odds[0]
        error = np.sqrt(1 / (counts[0] + prior) + 1 / (counts[1] + prior))
        telling = (np.abs(self.scores) > SIGNIFICANT * error) & (sum(counts) >= LEAST_TEXTS)
        self.words, self.scores = words[telling], self.scores[telling]
        self.rate, self.size = self.law(texts, toxic)
        self.theta = np.array([-6.0, 0.0, 0.0])
        if toxic.any() and not toxic.all():
            features = np.concatenate([np.zeros((0, 3)), *(self.features(self.passages(t), len(t))[None] for t in texts)])
            self.theta = newton(features, toxic.astype(float), importance)

    def weigh(self, words: np.ndarray) -> np.ndarray:
        """The score of each word; one that repeats the word before it adds nothing."""
        if not len(self.words):
            return np.full(len(words), ORDINARY)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        tells = self.words[at] == words
        tells[1:] &= words[1:] != words[:-1]
        return np.where(tells, self.scores[at], ORDINARY)

    def law(self, texts: list[np.ndarray], toxic: np.ndarray) -> tuple[float, float]:
        """Rate and size of the extreme-value law: a clean text of n words has size * n * exp(-rate * s) segments of score s or more."""
        clean = [self.weigh(t) for t, bad in zip(texts, toxic) if not bad and len(t)]
        if not clean:
            return 1.0, 1.0
        scores, counts = np.unique(np.concatenate(clean), return_counts=True)
        share = counts / counts.sum()
        if scores.max() <= 0 or scores @ share >= 0:
            return 1.0, 1.0
        low, high = 1e-6, 50.0 / scores.max()
        for _ in range(80):
            rate = (low + high) / 2
            low, high = (rate, high) if share @ np.exp(rate * scores) < 1 else (low, rate)
        best = np.array([max([0.0, *(s for _, _, s in self.passages_of(w))]) for w in clean])
        lengths = np.array([len(w) for w in clean])
        return low, max(1e-9, (best > 0).sum() / (lengths * np.exp(-low * np.maximum(best, 1e-9))).sum())

    def passages_of(self, scores: np.ndarray) -> list[tuple[int, int, float]]:
        places = np.flatnonzero(scores > 0)
        before = np.concatenate([[0.0], np.cumsum(scores)])[places]
        return segments(places.tolist(), scores[places].tolist(), before.tolist())

    def passages(self, words: np.ndarray) -> list[tuple[int, int, float, float]]:
        """Maximal segments as ``(first word, last word, score, expected number by chance)``."""
        return [(a, b, s, self.size * len(words) * float(np.exp(-self.rate * s))) for a, b, s in self.passages_of(self.weigh(words))]

    def features(self, passages: list[tuple], words: int) -> np.ndarray:
        """A constant, the surprise of the best passage, and that of all significant ones together."""
        surprise = [-np.log(max(chance, 1e-300)) for *_, chance in passages]
        return np.array([1.0, np.clip(max(surprise, default=-np.log1p(words)), -10, 20), np.log1p(sum(s for s in surprise if s > -np.log(CHANCE)))])

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.theta, -30, 30)))


def fitted(docs: DataFrame, labels: DataFrame, label: str, usable: str, id_col: str, text_col: str) -> Model:
    """Fit a model to a bounded sample of the labelled documents that meet ``usable``."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_pieces(batch.column(0)):
                hashes, _, _, numbers = hashed_words(offsets, data)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([hashes[a:b].tobytes() for a, b in zip(numbers, numbers[1:])], pa.binary()),
                     *(batch.column(k).slice(first, len(offsets) - 1) for k in (1, 2))],
                    ["words", "toxic", "importance"],
                )

    sample = labelled_sample(docs, labels, label, usable, TRAIN_ROWS, id_col, text_col)
    rows = sample.mapInArrow(words, "words binary, toxic boolean, importance double").toArrow()
    return Model(
        [np.frombuffer(x, np.uint64) for x in rows["words"].to_pylist()],
        rows["toxic"].to_numpy().astype(bool), rows["importance"].to_numpy(),
    )


def toxic_passages(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", usable: str = "true", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score each text's toxicity from 0 to 1, as ``label`` (0 or 1) marks it, and list its toxic passages.

    The model is fitted to at most ``TRAIN_ROWS`` labelled documents that meet
    the SQL condition ``usable``.  Only the text is looked at, and all of it.

    Returns one row per input row: id, ``score`` and ``passages``: for each
    significant passage its first word (from 0), the word after its last, its
    score and the number of as good ones that chance would give.  Null and empty
    texts have no passage and the score of a clean text.  Without labels of both
    classes every text counts as clean.  Other columns are ignored.
    """
    ship_package()
    model = docs.sparkSession.sparkContext.broadcast(fitted(docs, labels, label, usable, id_col, text_col))
    passage = pa.struct([("first", pa.int32()), ("end", pa.int32()), ("score", pa.float64()), ("by_chance", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_pieces(batch.column(1)):
                hashes, _, _, numbers = hashed_words(offsets, data)
                found = [model.value.passages(hashes[a:b]) for a, b in zip(numbers, numbers[1:])]
                features = np.stack([model.value.features(p, n) for p, n in zip(found, np.diff(numbers).tolist())])
                listed = [[(a, b + 1, s, e) for a, b, s, e in p if e < CHANCE] for p in found]
                listed = pa.array([[dict(zip(("first", "end", "score", "by_chance"), x)) for x in p] for p in listed], pa.list_(passage))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(found)), pa.array(model.value.score(features)), listed], [id_col, "score", "passages"]
                )

    rows = docs.select(docs[id_col], docs[text_col])
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(score, f"`{id_col}` {kind}, score double, passages array<struct<first: int, end: int, score: double, by_chance: double>>")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels, chosen by a checksum of the id, is held out."""
    held_out = "crc32(cast(doc_id AS string)) % 4 = 2"
    found = toxic_passages(read_table(spark, root, "documents"), read_table(spark, root, "labels"), usable=f"NOT {held_out}")
    return found.select(
        "doc_id", F.expr(held_out).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "passages"
    )
