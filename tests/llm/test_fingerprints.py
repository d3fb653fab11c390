"""Phrase fingerprints; all texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rillet.llm import fingerprints
from rillet.llm.fingerprints import fingerprint, likeness, phrase_ends


def phrases(text):
    ends = phrase_ends(text)
    return {text[a:b] for a, b in zip([0, *ends], ends)}


def test_phrases_are_new_runs_of_symbols():
    assert phrases("a a a a a a ") == {"a ", "a a ", "a a a "}
    assert phrases("") == set()
    text = "the cat and the cat and the dog"
    ends = phrase_ends(text)
    assert len(phrases(text)) == len(ends) and "".join(text[a:b] for a, b in zip([0, *ends], ends)) == text[: ends[-1]]


def test_likeness_estimates_shared_phrases(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    pairs = [(prose(n), prose(n)) for n in (5, 50, 500, 5000)]
    pairs += [(a, a[: len(a) * 2 // 3] + b[: len(a) // 3]) for a, b in pairs] + [(a, a) for a, _ in pairs]
    pairs += [("", ""), ("", "a"), (None, ""), ("中" * 50, "中" * 51), ("x" * 100_000, "x" * 100_000), ("\x00", "\x01")]
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "n int, a string, b string")
    found = rows.select("*", fingerprint(F.col("a")).alias("x"), fingerprint(F.col("b")).alias("y")).select("*", likeness(F.col("x"), F.col("y")).alias("near")).collect()
    for r in found:
        one, other = phrases(r.a or ""), phrases(r.b or "")
        share = len(one & other) / len(one | other) if one | other else 1.0
        assert abs(r.near - share) < 0.16, r.n
        assert len(r.x) == fingerprints.BINS * fingerprints.DIGITS
        assert r.a != r.b or r.x == r.y and r.near == 1
