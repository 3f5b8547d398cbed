"""Nearest neighbours by way of clusters equal those from comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from lakeworks.operators import vectors


@pytest.mark.parametrize("spread", [0.1, 5.0])
def test_clustered_search_is_exact_and_skips_most_pairs(spark, monkeypatch, spread):
    rng = np.random.default_rng(4)
    hubs = rng.normal(size=(12, 16))
    points = hubs[rng.integers(0, 12, 600)] + spread * rng.normal(size=(600, 16))
    points[50:60] = points[50]  # equal vectors: ties go to the smaller id
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    table = vectors.usable(spark.createDataFrame([*rows, (900, None), (901, [0.0] * 16)], "i long, v array<double>"), "i", "v")
    pairs = spark.sparkContext.accumulator(0)
    score = vectors._score_block

    def counted(k, exclude_self):
        def run(group):
            pairs.add(int((group["role"] == 0).sum() * (group["role"] == 1).sum()))
            return score(k, exclude_self)(group)
        return run
    monkeypatch.setattr(vectors, "_score_block", counted)
    found = vectors.topk_clustered(table, table, 4, block_rows=25, exclude_self=True).collect()
    compared = pairs.value
    assert spread > 1 or compared < 0.4 * 600 * 600
    monkeypatch.undo()
    plain = vectors.topk_cosine(table, table, 4, exclude_self=True).collect()
    key = lambda r: (r["query_id"], r["rank"])
    assert [(*key(r), r["vec_id"]) for r in sorted(found, key=key)] == [(*key(r), r["vec_id"]) for r in sorted(plain, key=key)]
    assert np.allclose([r["score"] for r in sorted(found, key=key)], [r["score"] for r in sorted(plain, key=key)])
    monkeypatch.setattr(vectors, "topk_cosine", None)  # many candidates of one length are searched by clusters
    assert vectors.topk(table, table, 4, block_rows=25, exclude_self=True).count() == len(found)
    monkeypatch.undo()
    none = table.filter("false")
    assert vectors.topk_clustered(none, none).count() == 0 and vectors.topk_clustered(none, table).count() == 0


def test_vectors_without_clusters_are_not_sent_to_many(spark, monkeypatch):
    points = np.random.default_rng(5).normal(size=(600, 16))
    table = vectors.usable(spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "i long, v array<double>"), "i", "v")
    sent = spark.sparkContext.accumulator(0)
    score = vectors._score_block

    def counted(k, exclude_self):
        def run(group):
            sent.add(len(group))
            return score(k, exclude_self)(group)
        return run
    monkeypatch.setattr(vectors, "_score_block", counted)
    monkeypatch.setattr(vectors, "PROBES", 25, raising=False)
    assert vectors.topk(table, table, 4, block_rows=25, exclude_self=True).count() == 4 * 600
    assert sent.value < 3 * 600
