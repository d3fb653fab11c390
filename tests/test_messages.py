"""Message-bus jobs against a plain-Python reading of the same records
(``bytes.decode('utf-8', 'replace')`` for the UTF-8 repair)."""

from __future__ import annotations

import re

import pandas as pd
import pytest

from rillet.plans import messages
from rillet.sources.kafka import starting_offsets_json


def _records(root):
    pdf = pd.read_parquet(f"{root}/kafka_messages.parquet").drop_duplicates(["topic", "partition", "offset"])

    def dec(b):
        return None if b is None else bytes(b).decode("utf-8", "replace")

    pdf["key_text"] = pdf["key"].map(dec)
    pdf["value_text"] = pdf["value"].map(dec)
    return pdf


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_consume_decode(spark, root):
    pdf = _records(root)

    def text(x):
        return "null" if x is None else x

    want = sorted((r.topic, r.partition, r.offset, r.key_text, r.value_text,
                   "key" + text(r.key_text) + "  value:" + text(r.value_text)) for r in pdf.itertuples())
    got = sorted((r.topic, r.partition, r.offset, r.key_text, r.value_text, r.line)
                 for r in messages.kafka_consume_decode(spark, root).collect())
    assert got == want


def test_resume_from_offsets(spark, root):
    pdf = _records(root)
    k = pdf[(pdf.topic == "keyed_json") & (pdf.offset >= 10)]
    want = sorted((r.partition, r.offset, r.key_text, r.value_text) for r in k.itertuples())
    got = sorted((r.partition, r.offset, r.key_text, r.value_text)
                 for r in messages.kafka_resume_from_offsets(spark, root).collect())
    assert got == want
    explicit = messages.kafka_resume_from_offsets(spark, root, offsets={0: 10, 1: 3})
    k2 = pdf[(pdf.topic == "keyed_json") & (((pdf.partition == 0) & (pdf.offset >= 10)) | ((pdf.partition == 1) & (pdf.offset >= 3)))]
    assert explicit.count() == len(k2)


def test_last_write_store(spark, root):
    pdf = _records(root)
    k = pdf[(pdf.topic == "keyed_json") & pdf.key.notna() & pdf.value.notna()].sort_values(["timestamp", "partition", "offset"])
    store = {}
    for r in k.itertuples():
        store[r.key_text] = (r.value_text, r.partition, r.offset)
    got = {r.key: (r.value, r.partition, r.offset) for r in messages.kv_last_write_sink(spark, root).collect()}
    assert got == store


def test_sliding_counts_from_messages(spark, root):
    pdf = _records(root)
    full_width = str.maketrans("０１２３４５６７８９", "0123456789")
    counts = {}
    for r in pdf[(pdf.topic == "product_views") & pdf.value.notna()].itertuples():
        line = r.value_text
        stripped = re.sub(r",+\Z", "", line)
        f = [""] if line == "" else ([] if stripped == "" else stripped.split(","))
        if len(f) < 4 or not all(re.fullmatch(r"[+-]?[0-9０-９]+", x) for x in f[2:4]):
            continue
        etype, t = int(f[2].translate(full_width)), int(f[3].translate(full_width))
        if etype != 1:
            continue
        for s in (t - t % 2000, t - t % 2000 - 2000):
            if s <= t < s + 3000:
                counts[(f[0], s)] = counts.get((f[0], s), 0) + 1
    got = {(r.product_id, r.window_start): r.views for r in messages.kafka_views_sliding_counts(spark, root).collect()}
    assert got == counts


def test_offsets_json():
    assert starting_offsets_json({"keyed_json": {0: 10, 1: 10}}) == '{"keyed_json": {"0": 10, "1": 10}}'
