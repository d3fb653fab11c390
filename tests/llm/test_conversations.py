"""The prefix trie of conversations against a plain version; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from rillet.llm.conversations import prefix_trie


def plain(turns, ids):
    """The same trie with one dictionary entry for each prefix."""
    talks = {i: [] for i in ids if i is not None}
    for conv, turn, role, text in turns:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(own, key=lambda t: t[:2])] for c, own in talks.items()}
    members = {}
    for conv, own in talks.items():
        for d in range(len(own) + 1):
            members.setdefault(tuple(own[:d]), []).append(conv)
    out = {}
    for prefix, own in members.items():
        under = [p for p in members if p[: len(prefix)] == prefix]
        ends = sorted(c for c in own if len(talks[c]) == len(prefix))
        leaf = lambda p: not any(q[:-1] == p for q in members if q)
        out[min(own), len(prefix)] = (
            min(members[prefix[:-1]]) if prefix else None,
            len(own),
            sum(q[:-1] == prefix for q in members if q),
            sum(leaf(p) for p in under),
            sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in under if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )
    return out


def talks(rng, count, longest, texts):
    rows = []
    for conv in range(-2, count):
        rows += [(conv, turn * 3, rng.choice(["user", "bot"][: 1 + turn % 2]), rng.choice(texts)) for turn in range(rng.randint(1, longest))]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("task_nodes", [4, 1000])
def test_equals_plain_version(spark, task_nodes):
    rng = random.Random(task_nodes)
    rows = talks(rng, 40, 5, ["a b c", "x"])
    # A long conversation that two others share far down, missing values, and ids without turns.
    rows += [(100 + k, t, "user", f"word {t}") for k in range(3) for t in range(14 - 2 * k)]
    rows += [(7, None, None, None), (None, 1, "user", "nobody's"), (200, 0, None, ""), (201, 0, "", None)]
    ids = [-9, 500, None, 3]
    turns = spark.createDataFrame([(*r, 1, "z") for r in rows], "conv_id long, turn int, role string, text string, depth int, node string")
    listed = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    found = prefix_trie(turns, listed, task_nodes=task_nodes).collect()
    wanted = plain(rows, ids)
    assert len(found) == len(wanted)
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == wanted


def test_without_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie(none).count() == 0
    assert [tuple(r)[:7] for r in prefix_trie(none, spark.range(2).withColumnRenamed("id", "conv_id")).collect()] == [(0, 0, None, 2, 0, 1, 0)]
