"""Ranked text search against a plain scorer, and retrieval over the support pages."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeworks.operators import text_index
from lakeworks.plans import documents


def plain_search(texts: dict[int, str], query: str, k: int) -> list[int]:
    words = {i: Counter(re.findall(r"[a-z0-9]+", t.lower())) for i, t in texts.items()}
    words = {i: w for i, w in words.items() if w}
    mean = sum(map(Counter.total, words.values())) / len(words)
    scores = {}
    for term in set(re.findall(r"[a-z0-9]+", query.lower())):
        holders = [i for i, w in words.items() if term in w]
        rarity = math.log((len(words) - len(holders) + 0.5) / (len(holders) + 0.5))
        for i in holders:
            if rarity > 0:
                times = words[i][term]
                scores[i] = scores.get(i, 0) + rarity * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * words[i].total() / mean))
    return sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:k]


@pytest.mark.parametrize("block", [3, 100_000])
def test_search_equals_a_plain_scorer(spark, monkeypatch, block):
    monkeypatch.setattr(text_index, "BLOCK", block)
    rng = random.Random(block)
    words = "reset pair clean strap display buckle green light the of and tracker".split()
    text = lambda n: " ".join(rng.choices(words, weights=range(1, 13), k=n))
    texts = {i: text(rng.randint(1, 30)) for i in range(60)} | {100: "", 101: "Strap. strap!"}
    queries = {i: text(rng.randint(1, 5)) for i in range(30)} | {50: "unknown words", 51: ""}
    table = spark.createDataFrame([*texts.items(), (102, None)], "id long, text string")
    index = text_index.inverted_index(table, "id", "text")
    found = text_index.search(spark.createDataFrame(list(queries.items()), "q long, text string"), index, "q", "text", 5).collect()
    assert {r["q"]: r["found"] for r in found} == {i: plain_search(texts, q, 5) for i, q in queries.items()}
    none = text_index.inverted_index(table.filter("false"), "id", "text")
    assert none.count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_relevant_support_pages_are_found(spark, request, tmp_path, which):
    found = documents.retrieval_evaluate(spark, request.getfixturevalue(which), report=str(tmp_path / "report"))
    rows = found.collect()
    assert len({r["question_id"] for r in rows}) == len(rows)
    for r in rows:
        assert len(set(r["retrieved"])) == len(r["retrieved"]) <= 5
        assert r["reciprocal_rank"] == (1 / r["found_rank"] if r["found_rank"] else r["reciprocal_rank"] and 0.0)
    report = spark.read.parquet(str(tmp_path / "report")).first()
    assert report["judged"] == sum(r["reciprocal_rank"] is not None for r in rows) and report["hit_rate"] >= 0.8


def test_texts_with_only_common_words_are_left_out(spark):
    texts = spark.createDataFrame([(i, f"clean strap{i % 3} model{i // 6}") for i in range(300)], "id long, text string")
    index = text_index.inverted_index(texts, "id", "text")
    words = spark.createDataFrame([(1, "strap1"), (1, "model7")], "query long, term string")
    words = words.join(index.groupBy("term").agg(F.max("weight").alias("most")), "term")
    assert {r["id"] for r in text_index.promising(words, index, 5).collect()} == set(range(42, 48))
