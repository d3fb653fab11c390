"""Importance resampling against a plain version; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from rillet.llm import resampling
from rillet.llm.sorting import regular_splitters

ODD = [None, "", " \t", "one", "A b-cé 中文 DÉ", "x" * 5000, "word " * 3000]


def grams(text, most):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def plain(docs, target, most, buckets, least_words, percent, seed):
    def bucket(g):
        return zlib.crc32(g.encode()) % buckets

    own = Counter(bucket(g) for _, t in docs for g in grams(t, most)[1])
    wanted = Counter(bucket(g) for t in target for g in grams(t, most)[1])
    s, t = sum(own.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((own[b] + 1) * (t + buckets)))) for b in own}
    out = {}
    for i, text in docs:
        n, found = grams(text, most)
        weight = sum(gain[bucket(g)] for g in found) // len(found) if found else 0
        draw = (int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        out[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log(draw))), n >= least_words)
    fit = sorted((i for i in out if out[i][3]), key=lambda i: (-out[i][2], i))
    rank = {i: k + 1 for k, i in enumerate(fit[: percent * len(fit) // 100])}
    return {i: (*v[:3], rank.get(i)) for i, v in out.items()}


@pytest.mark.parametrize(("most", "buckets", "percent"), [(1, 10_000, 10), (3, 97, 60)])
def test_equals_plain_version(spark, most, buckets, percent):
    rng = random.Random(4)
    prose = lambda letters: " ".join("".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(rng.randint(1, 60)))
    docs = list(enumerate(ODD + [prose("abcde") for _ in range(700)]))
    target = [None, *(prose("abfg") for _ in range(40))]
    frame = spark.createDataFrame([(i, t, 1, 2, 3) for i, t in docs], "doc_id long, text string, score int, id int, stretch int").repartition(5)
    found = resampling.resampled(frame, spark.createDataFrame([(t,) for t in target], "text string"), most, buckets, 5, percent, 7)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == plain(docs, target, most, buckets, 5, percent, 7)


def test_equal_scores_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "a b"), (1, None)], "doc_id long, text string")
    found = resampling.resampled(docs, docs.limit(0), least_words=1, percent=100)
    assert sorted((r.doc_id or 0, r["rank"] or 0) for r in found.collect() if r.doc_id == 3 or r.doc_id is None)[1:] in ([(3, 1), (3, 2)], [(3, 2), (3, 3)])
    assert resampling.resampled(docs.limit(0), docs).count() == 0


def test_splitters_cut_evenly(spark):
    rows = spark.range(10_000).selectExpr("id % 1000 AS score", "id").repartition(7)
    cuts = regular_splitters(rows, [rows.score.desc(), rows.id.asc()], 8)
    order = sorted(((-(i % 1000), i) for i in range(10_000)))
    places = [0, *(order.index((-c.score, c.id)) for c in cuts), 10_000]
    assert len(cuts) == 7 and all(600 < b - a < 2200 for a, b in zip(places, places[1:]))
