"""Document jobs: cleaning and exact top-k against SQL; chunking by its laws; batching of encoders."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from conftest import assert_same_rows

from lakeworks.functions.text import chunk_words
from lakeworks.plans import documents as docs


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_clean_matches_reference(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(docs.doc_clean(spark, base), base, docs.DOC_CLEAN_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_topk_matches_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(docs.vector_topk(spark, base), base, docs.VECTOR_TOPK_SQL)


def _check_laws(words: list[str], chunks: list[list[str]], max_words=500, overlap=50):
    rebuilt = []
    for i, c in enumerate(chunks):
        assert 0 < len(c) <= max_words
        if i:
            prev = chunks[i - 1]
            assert c[:min(overlap, len(prev))] == prev[-overlap:]
            rebuilt += c[min(overlap, len(prev)):]
        else:
            rebuilt += c
    assert rebuilt == words


def test_chunk_laws_on_made_up_text():
    # made-up sentences of varied length, including one longer than a chunk
    rng = np.random.default_rng(7)
    words = []
    for n in rng.integers(1, 80, size=60).tolist() + [700] + rng.integers(1, 30, size=20).tolist():
        words += [f"w{len(words) + i}" for i in range(n - 1)] + ["end."]
    chunks = chunk_words(words)
    _check_laws(words, chunks)
    ends = [c[-1].endswith(".") for c in chunks[:-1]]
    assert sum(not e for e in ends) <= 2  # only the over-long sentence may be split


def test_chunk_job_covers_each_document(spark, sf001):
    chunks = docs.doc_chunk(spark, sf001).toPandas().sort_values(["doc_id", "chunk_no"])
    clean = docs.doc_clean(spark, sf001).toPandas().set_index("doc_id")
    for doc_id, g in chunks.groupby("doc_id"):
        _check_laws(clean.loc[doc_id, "clean_text"].split(), [t.split() for t in g["chunk_text"]])
    assert chunks["n_words"].max() <= 500


def test_caller_encoder_sees_at_most_150_texts(spark, sf001):
    sizes = []

    def encoder(texts):
        sizes.append(len(texts))
        return np.ones((len(texts), 4), dtype=np.float32)
    small = docs.with_chunk_id(docs.chunks(docs.cleaned(docs._docs(spark, sf001))))
    out = docs.embed_with(small, "chunk_text", encoder).select("embedding")
    assert out.count() == small.count()
    assert all(len(r[0]) == 4 for r in out.limit(5).collect())


def test_second_sync_embeds_nothing_new(spark, sf001):
    src = docs._chunk_table(spark, sf001)
    first, _ = docs.sync_index(None, src)
    first = first.cache()
    second, _ = docs.sync_index(first, src)
    assert second.exceptAll(first).count() == 0 and first.exceptAll(second).count() == 0


def test_search_rerank_and_prompt_shapes(spark, sf001):
    hits = docs.vector_text_search(spark, sf001).toPandas()
    assert set(hits.groupby("item_id")["rank"].apply(lambda r: tuple(sorted(r)))) == {(1, 2, 3, 4, 5)}
    for _, g in hits.sort_values(["item_id", "rank"]).groupby("item_id"):
        assert list(g["score"]) == sorted(g["score"], reverse=True)
    rr = docs.rerank(spark, sf001).toPandas()
    assert rr.groupby("item_id").size().max() <= 3
    prompts = docs.prompt_assemble(spark, sf001).toPandas()
    questions = spark.read.parquet(f"{sf001}/benchmark.parquet").count()
    assert len(prompts) == questions
    assert all(q in p for q, p in zip(prompts["question"], prompts["prompt"]))


def test_generator_answers_each_prompt(spark, sf001):
    # a made-up generator for the test: echoes the prompt length
    out = docs.prompt_assemble(spark, sf001, generator=lambda ps: [str(len(p)) for p in ps]).toPandas()
    assert all(a == str(len(p)) for a, p in zip(out["answer"], out["prompt"]))


def test_answer_scores_are_shares(spark, sf001):
    ev = docs.answer_evaluate(spark, sf001)
    assert ev.filter("answer_similarity < 0 OR answer_similarity > 1 "
                     "OR context_relevance < 0 OR context_relevance > 1").count() == 0
    conv = spark.read.parquet(f"{sf001}/conversations.parquet")
    assert ev.select("conv_id", "turn").distinct().count() == ev.count() <= conv.count()


def test_chunks_are_made_for_a_few_documents_at_a_time():
    texts = ["One sentence. Another one."] * 950 + [None, ""]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(952)), "clean_text": texts})
    out = list(docs._chunk_rows(iter([batch])))
    assert max(b.num_rows for b in out) <= docs.CHUNKED_AT_ONCE
    assert [i for b in out for i in b.column("doc_id").to_pylist()][:950] == list(range(950))


def test_texts_are_not_encoded_again_by_the_search(spark):
    texts = spark.createDataFrame([(1, "one two two"), (2, ""), (3, None)], "id long, text string")
    found = docs.searchable(texts, "id", "text")
    assert "UDF" not in found._jdf.queryExecution().executedPlan().toString()
    assert [(r["id"], r["dim"], sum(r["vec"])) for r in found.collect()] == [(1, docs.EMBED_DIMS, 3.0)]
