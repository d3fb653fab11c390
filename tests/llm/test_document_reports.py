"""The reports over whole tables against brute force: digests, counts and groups, on tables made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm import decontaminate, exact_copies, languages, mixing, near_copies, quality, repeats, secrets, toxicity
from test_corpus_operators import ODD, by_id, frame, low_words, prose

#: Invented phrases that mark a document as toxic or of low quality, and one that many documents share.
INSULT, JUNK = " grumpf you blarg ", " BUY NOW!!! CLICK!!! "
SHARED = prose(random.Random(5), 110)
ITEMS = {7: prose(random.Random(6), 40), 12: "four words are enough", 3: None, 5: ""}


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(20)
    out = []
    for i in range(900):
        text = prose(rng, 40, ["abcdefg", "hijklmn", "opqrstu"][i % 3])
        text += INSULT if i % 5 == 0 else JUNK if i % 5 == 1 else ""
        text += SHARED if i % 50 == 7 else ""
        text += " " + ITEMS[7][20 * (i % 2) :] if i % 60 == 9 else ""
        text += " token: " + "".join(rng.choices("0123456789abcdef", k=30)) if i % 40 == 4 else ""
        out.append(text + " " + prose(rng, 40, ["abcdefg", "hijklmn", "opqrstu"][i % 3]))
    return [*out, *ODD, out[3], " " + out[3], "four WORDS are enough"]


@pytest.fixture(scope="module")
def root(spark, texts):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    frame(spark, texts, lang=["aa", "bb", "cc"]).write.parquet(f"{folder}/documents.parquet")
    marks = [(i, int(i % 5 != 1), int(i % 5 == 0)) for i in range(900)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(ITEMS.items()), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_repeats(spark, root, texts):
    found, data = by_id(repeats.document_repeats(spark, root)), [(t or "").encode() for t in texts]
    starts = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    assert len(found) == len(texts)
    for i, d in enumerate(data):
        covered = np.zeros(len(d), bool)
        for k in range(len(d) - 399):
            if starts[d[k : k + 400]] > 1:
                covered[k : k + 400] = True
        rest = np.frombuffer(d, np.uint8)[~covered].tobytes()
        runs = int(np.diff(covered.astype(int), prepend=0).clip(0).sum())
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, found[i].kept_sha256) == (len(d), covered.sum(), runs, sha(rest))
    assert found[7].n_removed >= 400


def test_benchmark_phrases(spark, root, texts):
    windows = {}
    for item, text in ITEMS.items():
        words = low_words(text)
        for k in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[k : k + 13]), set()).add(item)
    found = by_id(decontaminate.contaminated_documents(spark, root))
    for i, text in enumerate(texts):
        words, hit, items = low_words(text), set(), set()
        for window, own in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    items |= own
        digest = sha(",".join(sorted(map(str, items))))
        wanted = (len(words), len(hit), len(items), digest, len(hit) > 0 and 20 * len(hit) >= len(words))
        assert (found[i].n_words, found[i].n_hit, found[i].n_items, found[i].items_sha256, found[i].contaminated) == wanted
    assert found[9].contaminated and found[len(texts) - 1].contaminated


def test_secrets(spark, root, texts):
    found = by_id(secrets.document_secrets(spark, root))
    for i, text in enumerate(texts):
        named = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer("token: [0-9a-f]{30}", text or "")]
        named += [(m.start(), 1, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]{24,}", text or "")]
        assert found[i].base_sha256 == sha(",".join(s for _, _, s in sorted(named)))
        assert (found[i].n_assign, found[i].n_access, found[i].n_hex) == (sum(k == 0 for _, k, _ in named), 0, sum(k == 1 for _, k, _ in named))


def test_exact_copies(spark, root, texts):
    found, groups = by_id(exact_copies.document_copies(spark, root)), {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(i)
    for text, own in groups.items():
        keep = min(own, key=lambda i: (-len(texts[i] or ""), i))
        for i in own:
            assert (found[i].keep_id, found[i].group_size, found[i].kept, found[i].text_sha256) == (keep, len(own), i == keep, sha(text))


@pytest.mark.parametrize(
    ("job", "part", "of", "right"),
    [
        (languages.document_languages, 2, 4, lambda i, r: r.lang_pred == ["aa", "bb", "cc"][i % 3]),
        (toxicity.document_toxicity, 2, 4, lambda i, r: r.predicted == (i % 5 == 0) == (r.score >= 0.3)),
        (quality.document_quality, 1, 3, lambda i, r: r.predicted == (i % 5 != 1) == (r.score >= 0.5)),
    ],
)
def test_held_out_labels(spark, root, texts, job, part, of, right):
    found = by_id(job(spark, root))
    assert len(found) == len(texts)
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % of == part) and 0 <= r.score <= 1 for i, r in found.items())
    unseen = [right(i, found[i]) for i in range(900) if found[i].held_out]
    assert np.mean(unseen) > 0.97


def test_near_copies_against_all_pairs(spark):
    rng = random.Random(21)
    texts = []
    for _ in range(40):
        base = prose(rng, rng.randint(60, 200)).split()
        texts += [" ".join(prose(rng, 1) if rng.random() < part else w for w in base) for part in (0, 0.005, 0.01, 0.02, 0.05)]
    group = {i: r.group_id for i, r in by_id(near_copies.near_copies(frame(spark, texts))).items()}
    shingles = [{tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for t in texts]
    alike = {(i, j): len(a & b) / len(a | b) for i, a in enumerate(shingles) for j, b in enumerate(shingles) if i != j}
    assert all(group[i] == group[j] for (i, j), share in alike.items() if share >= 0.8)
    for i, own in group.items():
        assert own == i or any(share >= 0.8 and group[j] == own for (k, j), share in alike.items() if k == i)


def test_mix_against_plain_raking(spark):
    """Two sources and three topics, the latter from a column; all chances stay below 1."""
    rng = random.Random(22)
    docs = frame(spark, [prose(rng, rng.randint(5, 40)) for _ in range(600)])
    docs = docs.withColumn("source", F.expr("string(int(doc_id % 7 < 2))")).withColumn("subject", F.expr("string(doc_id * doc_id % 11 % 3)"))
    found = mixing.mixed_sources(docs, {"topic": {"0": 0.5, "1": 0.3, "2": 0.2}}, keep=0.2, topic_col="subject").collect()
    tokens = np.zeros((2, 3))
    for r in found:
        tokens[int(r.source), int(r.topic)] += r.tokens
    weight, want = tokens / tokens.sum(), np.array([0.5, 0.3, 0.2])
    own = tokens.sum(axis=1) ** 0.5
    for _ in range(12):
        weight *= (own / own.sum() / weight.sum(axis=1))[:, None]
        weight *= want / weight.sum(axis=0)
    chance = 0.2 * tokens.sum() * weight / tokens
    assert chance.max() < 1
    assert all(r.probability == pytest.approx(chance[int(r.source), int(r.topic)], rel=1e-6) for r in found)
