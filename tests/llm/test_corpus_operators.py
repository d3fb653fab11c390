"""The corpus operators against brute force and held-out labels, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from rillet.llm import decontaminate, exact_copies, languages, mixing, near_copies, pages, quality, repeats, secrets, toxicity
from rillet.llm.common import hashed_words

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, id string, n int, grp string"


def frame(spark, texts, first=0, **columns):
    """Documents with the given texts; the last columns clash with names that the operators use inside."""
    rows = [
        (first + i, t, columns.get("lang", ["en"])[i % len(columns.get("lang", ["en"]))], f"s{i % 3}", len(t or ""), 0.5, "x", 1, None)
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCS)


def prose(rng, words, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


ODD = [None, "", " \t\n", "a", "a", "é" * 3, "x y z", "word " * 3000, "\x00\x01", "日本語 テキスト"]


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_copies_follow_sql(spark, odd_root, small_root):
    for root in (odd_root, small_root):
        con = duck(root)
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{os.path.join(root, 'documents.parquet')}')")
        assert_same(exact_copies.document_copies(spark, root), con, exact_copies.EXACT_COPIES_SQL)


def test_exact_copies_keep_longest_then_first(spark):
    docs = frame(spark, ["a b", "ab", "a  b", "a  b", None, "", "c"])
    found = by_id(exact_copies.exact_copies(docs))
    assert [found[i].keep_id for i in range(7)] == [2, 2, 2, 2, 4, 4, 6]
    assert [found[i].group_size for i in range(7)] == [4, 4, 4, 4, 2, 2, 1]
    assert exact_copies.exact_copies(docs.limit(0)).count() == 0


def test_mix_meets_target_shares(spark):
    rng = random.Random(3)
    docs = frame(spark, [prose(rng, 20) for _ in range(3000)], lang=["en", "en", "en", "fr", None])
    mix = mixing.mixed_sources(docs, {"lang": {"en": 0.4, "fr": 0.3, None: 0.3}}, keep=0.4)
    rows = mix.groupBy("lang").agg(F.sum(F.col("tokens") * F.col("probability")).alias("t"), F.sum(F.expr("int(sampled)")).alias("n")).collect()
    total = sum(r.t for r in rows)
    assert total == pytest.approx(0.4 * 3000 * 20)
    assert {r.lang: r.t / total for r in rows} == pytest.approx({"en": 0.4, "fr": 0.3, None: 0.3}, abs=0.01)
    assert all(abs(r.n - r.t / 20) < 5 * (r.t / 20) ** 0.5 for r in rows)


def test_mix_of_odd_rows(spark):
    mix = by_id(mixing.mixed_sources(frame(spark, ODD)))
    assert len(mix) == len(ODD)
    assert not any(mix[i].sampled for i in (0, 1, 2))
    assert mixing.mixed_sources(frame(spark, ODD).limit(0)).count() == 0


def low_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_phrases_against_brute_force(spark):
    rng = random.Random(5)
    items = [(i, prose(rng, n, "abc")) for i, n in enumerate([20, 14, 13, 5, 1])] + [(8, None), (9, ""), (None, prose(rng, 15))]
    texts = [*ODD, "x " + items[0][1] + " y", "x " + items[1][1].upper() + "!" + items[2][1], items[3][1], items[7][1]]
    texts += [prose(rng, 300, "abc") + " " + items[k % 5][1] for k in range(20)]
    docs = frame(spark, texts)
    found = docs.select("doc_id", decontaminate.phrase_matches(docs, spark.createDataFrame(items, "item_id long, text string")).alias("f"))
    for row in found.collect():
        words, hit, own = low_words(texts[row.doc_id]), set(), set()
        for item, text in items:
            wanted = low_words(text)
            for k in range(max(1, len(wanted) - 12) if wanted else 0):
                phrase = wanted[k : k + 13]
                for at in range(len(words) - len(phrase) + 1):
                    if words[at : at + len(phrase)] == phrase:
                        hit.update(range(at, at + len(phrase)))
                        own |= {item} - {None}
        digest = hashlib.sha256(",".join(sorted(map(str, own))).encode()).hexdigest()
        assert (row.f.n_words, row.f.n_hit, row.f.n_items, row.f.items_sha256) == (len(words), len(hit), len(own), digest)


def test_words_of_long_texts_take_little_memory():
    data = np.frombuffer(b"some words of a long text " * 320_000, np.uint8)
    tracemalloc.start()
    hashes, starts, ends, _ = hashed_words(np.array([0, len(data)]), data)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * len(data)
    # A word has the same hash wherever it stands.
    assert len(hashes) == 6 * 320_000 and (hashes.reshape(-1, 6) == hashes[:6]).all()
    assert bytes(data[starts[-1] : ends[-1]]) == b"text"


def test_proximity_matches(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen"
    docs = frame(spark, [item.replace("seven", "seven odd"), item, item.replace("seven", "other")])
    items = spark.createDataFrame([("q", item)], "item_id string, text string")
    found = docs.select("doc_id", decontaminate.phrase_matches(docs, items)["n_near_items"].alias("n"))
    assert {r.doc_id: r.n for r in found.collect()} == {0: 1, 1: 0, 2: 0}


@pytest.mark.parametrize("length, most", [(12, 20_000), (12, 3), (400, 20_000), (400, 2)])
def test_repeats_against_brute_force(spark, length, most):
    rng = random.Random(length)
    parts = [prose(rng, length // 3, "ab") for _ in range(4)]
    texts = [*ODD, *("".join(rng.choices(["a", "é", " ", *parts], k=6)) for _ in range(25)), "ab" * length, "z" * (2 * length)]
    check_repeats(spark, texts, length, most)


def test_passage_in_most_texts(spark):
    """Its anchors are settled by halving: near its edges, where every text goes on differently, and inside."""
    rng = random.Random(8)
    passage = prose(rng, 40)
    texts = [prose(rng, rng.randint(0, 9)) + passage[rng.choice([0, 0, 3, 70]) :] + prose(rng, rng.randint(0, 9)) for _ in range(60)]
    check_repeats(spark, [*texts, *texts[:5], passage, passage[:59], prose(rng, 50)], 60, most=1)


@pytest.mark.parametrize("length", [30, 100])
def test_repeats_in_periodic_texts(spark, length):
    rng = random.Random(length)
    rule = lambda: (rng.choice(["-", "=-", "abc", "0123456789"]) * 4 * length)[rng.randint(0, 9) :][: rng.choice([length - 1, length, length + 1, length + 5, 3 * length])]
    texts = [prose(rng, rng.randint(0, length // 2), "ab") + rule() + rng.choice(["", "x", rule(), prose(rng, 9)]) for _ in range(60)]
    # Each character once, so that only the others decide.
    check_repeats(spark, [*texts, "#" * length, "x" + "~" * (length + 1), "+" * (length + 2)], length)


def test_long_rule_has_few_anchors():
    text = np.full(3_000_000, ord("-"), np.uint8)
    places, hashes = repeats.anchors(np.array([0, len(text)]), text, 400)
    keep, starts, ends = repeats.periodic_stretches(places, hashes, 400)
    assert keep.sum() < 1000 and (starts.tolist(), ends.tolist()) == ([0], [len(text)])


def check_repeats(spark, texts, length, most=repeats.CHUNK):
    """Spans equal those of a search for every string."""
    found = by_id(repeats.repeated_spans(frame(spark, texts), length, most=most))
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[k : k + length] for t in raw for k in range(len(t) - length + 1))
    for i, text in enumerate(raw):
        covered = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            if seen[text[k : k + length]] > 1:
                covered[k : k + length] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[0], covered, [0]])))
        assert [(s.start, s.end) for s in found[i].spans] == list(zip(edges[::2], edges[1::2])), i


def test_merged_runs_are_sorted(spark):
    rng = np.random.default_rng(1)
    parts = [np.sort(rng.integers(97, 99, (n, 8), np.uint8).view("S8").ravel()) for n in (1, 40, 7, 0, 90)]
    runs = [repeats.Run(repeats.Run.coded(p.view(np.uint8).reshape(-1, 8)), 8) for p in parts if len(p)]
    out = list(repeats.merged(runs))
    assert [t for _, _, t in out] == sorted(b for p in parts for b in p.tolist())
    for (_, _, before), (share, _, text) in zip(out, out[1:]):
        assert share == len(os.path.commonprefix([before, text]))


def test_near_copies_are_grouped(spark):
    rng = random.Random(9)
    base = [prose(rng, 200) for _ in range(30)]
    near = [" ".join("changed" if k in (40, 120) else w for k, w in enumerate(t.split())) for t in base]
    far = [" ".join("changed" if k % 12 == 0 else w for k, w in enumerate(t.split())) for t in base]
    found = by_id(near_copies.near_copies(frame(spark, [*base, *near, *far, base[0], base[0].upper(), *ODD])))
    for i in range(30):
        assert found[30 + i].group_id == i and found[60 + i].group_id == 60 + i
    assert found[90].group_id == found[91].group_id == 0 and found[0].group_size == 4
    odd = [found[92 + k].group_id - 92 for k in range(len(ODD))]
    assert odd == [0, 1, 2, 3, 3, 5, 6, 7, 8, 9]
    assert near_copies.near_copies(frame(spark, ODD).limit(0)).count() == 0


def test_large_buckets_are_dealt_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 50)
    # One group with a single outsider, two large groups with small ones, small groups only, a small bucket, a single group.
    groups = {1: [0] * 1000 + [7], 2: [0] * 200 + [1] * 120 + list(range(2, 90)), 3: list(range(300)), 4: [0, 0, 1], 5: [3] * 400}
    rows = [(b, 0, 10_000 * b + i, g) for b, members in groups.items() for i, g in enumerate(members)]
    tasks = {}
    for r in near_copies.dealt(spark.createDataFrame(rows, "bucket long, k int, id long, grp long")).collect():
        tasks.setdefault(r.task, ([], []))[r.side].append((r.id, r.grp))
    assert max(len(a) + len(b) for a, b in tasks.values()) < 4 * 50
    met = Counter()
    for one, other in tasks.values():
        both = [(x, y) for x in one for y in other] if other else [(x, y) for i, x in enumerate(one) for y in one[i + 1 :]]
        met.update((min(x, y), max(x, y)) for (x, g), (y, h) in both if g != h)
    own = {i: (b, g) for b, _, i, g in rows}
    want = {(x, y) for x in own for y in range(x + 1, 10_000 * own[x][0] + len(groups[own[x][0]])) if own[x][1] != own[y][1]}
    assert set(met) == want and set(met.values()) == {1}


def test_near_copies_meet_across_blocks(spark, monkeypatch):
    rng = random.Random(12)
    base = prose(rng, 200).split()
    # A chain of texts, each near the one before it but far from the first.
    texts = [" ".join(f"new{k}" if k < 9 * i else w for k, w in enumerate(base)) for i in range(12)]
    docs = frame(spark, [*texts, *(prose(rng, 100) for _ in range(20))])
    whole = {i: r.group_id for i, r in by_id(near_copies.near_copies(docs)).items()}
    monkeypatch.setattr(near_copies, "BLOCK", 2)
    assert {i: r.group_id for i, r in by_id(near_copies.near_copies(docs)).items()} == whole
    assert {whole[i] for i in range(12)} == {0}


def test_short_near_copies_are_grouped(spark):
    rng = random.Random(13)
    # Texts of 4, 5, 9 and 16 shingles, and each with as many more words as near copies may have.
    texts = [prose(rng, n + 4, "abcdefghijklmnop") for n in (4, 5, 9, 16) for _ in range(100)]
    longer = [t + " " + prose(rng, len(t.split()) // 5 or 1, "qrstuvwxyz") for t in texts]
    found = by_id(near_copies.near_copies(frame(spark, [*texts, *longer])))
    assert [found[400 + i].group_id for i in range(400)] == list(range(400))


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">%s</div>
<div id="content"><h2>Head &amp; line</h2><p>%s<p>Short.</p><script>var a="</p>";</script><p>x&nbsp;<b>y</b><br>z</p></div>
<div class="comments"><p>%s</p></div><footer>&copy; me</footer></body>""" % ("We use cookies. " * 20, "Long text. " * 30, "Nice! " * 50)


def test_main_text():
    assert pages.main_text(PAGE) == "\n".join(["Head & line", ("Long text. " * 30).strip(), "Short.", "x y z"])
    assert [pages.main_text(x) for x in (None, "", "<nav>menu</nav>", "<p", "a < b")] == ["", "", "", "", "a < b"]


def test_pages_keep_their_columns(spark):
    table = spark.createDataFrame([(1, "u", PAGE, "old"), (2, None, None, None)], "page_id long, url string, html string, text string")
    found = {r.page_id: r for r in pages.extracted_pages(table).collect()}
    assert found[1].n_chars == len(found[1].text) > 300 and found[2].text == "" and found[2].n_chars == 0


# Credentials below are made up for the test.
TOKENS = ['TOKEN = "%s"', "password:%s", "api_key=%s,", 'é passwd"= %s']


def test_secrets_base_patterns_and_learned_format(spark):
    rng = random.Random(4)
    value = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    texts = [f"é text {TOKENS[i % 4] % value(40)} and words " + prose(rng, 40) for i in range(200)]
    texts += [prose(rng, 60) + " " + "".join(rng.choices("abcdefghijklm", k=20)) for _ in range(300)]
    texts += [f"here {value(22)} it is", "token: abc", "AKIA" + "A1" * 8, *ODD]
    found = by_id(secrets.secret_spans(frame(spark, texts)))
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for i, text in enumerate(texts):
        text = text or ""
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if m.end() - m.start() >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if m.end() - m.start() >= 24]
        assert [(s.start, secrets.KINDS.index(s.kind), s.end) for s in found[i].spans if s.kind != "format"] == sorted(want)
    assert [(s.kind, s.start, s.end) for s in found[500].spans] == [("format", 5, 27)]
    beside = ["“%s”", "\u00a0%s：", "密钥%s。", "é%s", "%sß"]
    quoted = by_id(secrets.secret_spans(frame(spark, [*texts[:500], *(b % value(22) for b in beside)])))
    assert [len(quoted[500 + i].spans) for i in range(5)] == [1, 1, 1, 0, 0]
    assert not any(s.kind == "format" for i in range(200, 500) for s in found[i].spans)


def test_languages_of_unseen_texts(spark):
    rng = random.Random(6)
    sets = {"aa": "abcdefg", "bb": "efghijk", "cc": "klmnopé"}
    names = sorted(sets)
    docs = frame(spark, [prose(rng, 80, sets[names[i % 3]]) for i in range(120)], lang=names)
    more = frame(spark, [*(prose(rng, 30, sets[names[i % 3]]) for i in range(30)), None, "", "12 34"], first=1000, lang=[None])
    found = by_id(languages.language_scores(docs.union(more)))
    assert [found[1000 + i].lang_pred for i in range(30)] == [names[i % 3] for i in range(30)]
    assert [found[1030 + i].lang_pred for i in range(3)] == ["und"] * 3
    assert {r.lang_pred for r in languages.language_scores(more).collect()} == {"und"}
    # A language with a few short texts is learned too, and doesn't harm the others.
    few = frame(spark, [prose(rng, 12, "uvwxyz") for _ in range(4)], first=5000, lang=["dd"])
    unseen = frame(spark, [prose(rng, 12, "uvwxyz") for _ in range(10)], first=6000, lang=[None])
    found = by_id(languages.language_scores(docs.union(more).union(few).union(unseen)))
    assert [found[1000 + i].lang_pred for i in range(30)] == [names[i % 3] for i in range(30)]
    assert {found[6000 + i].lang_pred for i in range(10)} == {"dd"}


def test_suffix_automaton_knows_every_substring():
    rng = random.Random(2)
    text = rng.choices(range(3), k=60)
    moves = languages.suffix_automaton(text)
    known = {tuple(text[a:b]) for a in range(60) for b in range(a, 61)}
    for _ in range(500):
        tried, state = tuple(rng.choices(range(3), k=rng.randint(1, 6))), 0
        for c in tried:
            state = moves[state].get(c) if state is not None else None
        assert (state is not None) == (tried in known)


def labelled(spark, texts, marks, column):
    return frame(spark, texts), spark.createDataFrame([(i, int(m)) for i, m in enumerate(marks)], f"doc_id long, {column} int")


def test_quality_of_unseen_texts(spark):
    rng = random.Random(8)
    texts = [prose(rng, 60).upper() + "!!" if i % 4 == 0 else prose(rng, 60) + "." for i in range(400)]
    docs, labels = labelled(spark, texts + ODD, [i % 4 for i in range(400)], "quality")
    labels = labels.withColumn("quality", F.least("quality", F.lit(1)))
    found = {r.doc_id: r.s for r in docs.select("doc_id", quality.quality_of(docs, labels, usable="doc_id < 300").alias("s")).collect()}
    assert all((found[i] >= 0.5) == (i % 4 > 0) for i in range(300, 400))
    assert len(found) == len(texts + ODD) and all(0 <= s <= 1 for s in found.values())
    alone = docs.select(quality.quality_of(docs, labels.limit(0)).alias("s")).distinct().count()
    assert alone == 1


def test_toxic_passages_of_unseen_texts(spark):
    rng = random.Random(8)
    # Invented insults.
    texts = [prose(rng, 50) + (" grumpf you blarg " if i % 4 == 0 else " ") + prose(rng, 50) for i in range(600)]
    docs, labels = labelled(spark, texts + ODD, [i % 4 == 0 for i in range(600)], "toxic")
    found = by_id(toxicity.toxic_passages(docs, labels, usable="doc_id < 400"))
    assert all((found[i].score >= 0.3) == (i % 4 == 0) for i in range(400, 600))
    assert (found[400].passages[0].first, found[400].passages[0].end) == (50, 53)
    assert all(not found[600 + i].passages for i in range(len(ODD)))
    assert {r.score < 0.3 for r in toxicity.toxic_passages(docs, labels.limit(0)).collect()} == {True}


def test_segments_against_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        scores = [rng.choice([-3, -2, -1, 1, 2, 3]) for _ in range(12)]
        sums = np.concatenate([[0], np.cumsum(scores)])

        def maximal(a, b):
            """The best segment of a range, then those left and right of it."""
            best = max(((sums[y] - sums[x], x - y, -x) for x in range(a, b) for y in range(x + 1, b + 1)), default=(0,))
            if best[0] <= 0:
                return []
            x = -best[2]
            y = x - best[1]
            return [*maximal(a, x), int(best[0]), *maximal(y, b)]

        places = [i for i, s in enumerate(scores) if s > 0]
        found = toxicity.segments(places, [scores[i] for i in places], [int(sums[i]) for i in places])
        assert sorted(s for _, _, s in found) == sorted(maximal(0, 12))
