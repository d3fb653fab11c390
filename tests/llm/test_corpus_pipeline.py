"""The corpus pipeline on documents whose ids repeat or are missing; all rows are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_choose_rows_not_ids(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    a, b, c, d = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(4))
    rows = [(3, a), (7, a), (7, b), (8, c), (8, c), (None, d), (None, d), (None, d + " more")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t), "a", "b", len(t)) for i, t in rows],
        "doc_id long, text string, lang string, source string, n_chars long, row_number string, benchmark_phrases string, id long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    monkeypatch.setattr(corpus_pipeline, "quality_of", lambda docs, labels: F.lit(1.0))
    # The sample would leave out texts at random.
    sample = corpus_pipeline.mixed_sources
    monkeypatch.setattr(corpus_pipeline, "mixed_sources", lambda *args, **names: sample(*args, **names, keep=1.0))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == docs.columns
    assert all((r["row_number"], r["benchmark_phrases"], r["id"]) == ("a", "b", len(r.text)) for r in found.collect())
    kept = [(r.doc_id, r.text) for r in found.collect()]
    assert len(kept) == 4 and {t for _, t in kept} >= {a, b, c}
    assert sum(t.startswith(d) for _, t in kept) == 1
