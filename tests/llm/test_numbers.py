"""Vector links and source mixing, on small rows made up for these tests."""

from __future__ import annotations

import numpy as np

from panelcraft.llm import mixing, vector_links


def test_vector_links_match_all_cosines(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    vectors = np.concatenate([centres[rng.integers(0, 12, 250)] + rng.normal(size=(250, 16)) * 0.16, rng.normal(size=(40, 16))]).astype(np.float32)
    vectors[200:230] = vectors[0]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(1000 + i, v, None) for i, v in enumerate(odd)], "vec_id long, embedding array<float>, label int")
    monkeypatch.setattr(vector_links, "BLOCK", 100)
    got = {r["vec_id"]: r for r in vector_links.near_vectors(table).collect()}

    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    group = np.arange(len(unit))
    for _ in range(len(unit)):
        group = np.where(near, group[None, :], len(unit)).min(axis=1)
    assert near.sum() > 2 * len(unit)
    assert [got[i]["n_links"] for i in range(len(unit))] == (near.sum(axis=1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(len(unit))] == group.tolist()
    assert all(got[1000 + i]["n_links"] == 0 and got[1000 + i]["kept"] for i in range(len(odd)))


def test_mix_comes_near_its_targets(spark):
    rows = [(i, f"s{min(i % 7, 3)}" if i % 11 else None, "word " * (i % 50)) for i in range(2000)] + [(5000, "s9", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mix = mixing.mix_to_weights(docs, mixing.tiered_weights(docs)).toPandas()
    again = mixing.mix_to_weights(docs, mixing.tiered_weights(docs)).toPandas()
    assert mix.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    assert len(mix) == len(rows) and (mix.taken <= 3 * mix["size"]).all()
    sums = mix.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert (abs(sums.taken - sums.target) <= 2 + 0.01 * sums.target).all()
    assert abs(sums.target.sum() - mix["size"].sum()) < 1
    assert mixing.mix_to_weights(docs.limit(0), mixing.tiered_weights(docs)).count() == 0


def test_small_sources_keep_their_share_of_a_large_mix(spark):
    large = spark.range(12).selectExpr("id AS doc_id", "'large' AS source", "repeat('a ', 1000000) AS text")
    small = spark.createDataFrame([(100, "one", "word"), (101, "seven", "word " * 7)], large.schema)
    docs = large.union(small)
    weights = spark.createDataFrame([("large", 1.0), ("one", 1.0), ("seven", 1.0)], "source string, weight double")
    taken = {r["doc_id"]: r["taken"] for r in mixing.mix_to_weights(docs, weights).collect()}
    assert (taken[100], taken[101]) == (3, 21)
    assert sum(taken.values()) == 12_000_008
