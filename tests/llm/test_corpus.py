"""Stages of the corpus pipeline, on small rows made up for these tests."""

from __future__ import annotations

import copy

import numpy as np

import corpus_pipeline
from panelcraft.llm import byte_bpe

SCHEMA = "doc_id long, text string, lang string, source string"


def prose(start: int) -> str:
    return " ".join(f"plain{start + k}" for k in range(60))


def test_repeated_rows_and_missing_ids_leave_one_row_each(spark, tmp_path):
    rows = [(1, prose(0)), (1, prose(0)), (2, prose(100)), (None, prose(200)), (None, prose(300)), (None, prose(300)), (3, prose(100))]
    docs = spark.createDataFrame([(i, t, "en", "site") for i, t in rows], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for stage in (corpus_pipeline.good_quality, corpus_pipeline.within_rules):
        assert stage(spark, docs, str(tmp_path)).count() == len(rows)
    left = corpus_pipeline.without_copies(spark, docs, str(tmp_path)).collect()
    assert sorted(r["text"] for r in left) == sorted(prose(k) for k in (0, 100, 200, 300))
    assert all(r["doc_id"] is not None for r in left)


def test_ids_decode_to_the_text(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(i, t, "en", "site") for i, t in enumerate(["it's 5 o'clock, 你好!!", "", None])], SCHEMA)
    assert [r["restored"] for r in corpus_pipeline.encoded(spark, docs, str(tmp_path)).collect()] == [True] * 3
    damaged = copy.copy(byte_bpe.vocabulary(byte_bpe.rank_file()))
    damaged.data = np.roll(damaged.data, 1)
    monkeypatch.setattr(byte_bpe, "vocabulary", lambda path: damaged)
    assert [r["restored"] for r in corpus_pipeline.encoded(spark, docs, str(tmp_path)).collect()] == [False, True, True]
