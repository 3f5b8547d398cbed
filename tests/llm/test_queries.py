"""Values of the registered corpus jobs, column by column, on a small folder of documents made up for the tests."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from test_corpus_operators import PIECE_MODEL, WORD_MODEL, brute_fingerprint, text_statistics
from tokenizers import Tokenizer

from lakeworks.llm import queries

TEXTS = {1: "Under the MIT License. Häuser, mit license!", 2: "", 3: None, 4: "one two\nthree four five", 5: "one two\nthree four five",
         6: "water stone " * 3000, 7: "GNU General Public License and CC BY"}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "web") for i, t in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    return folder


def rows(found, *columns: str) -> dict:
    return {r[0]: tuple(r)[1:] for r in found.select("doc_id", *columns).collect()}


def octets(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_shards(spark, base):
    found = rows(queries.shard_documents(spark, base), "size", "text_crc32", "law", "grown_shard")
    assert found == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "rows", None) for i, t in TEXTS.items()}


def test_token_counts(spark, base):
    model = SentencePieceProcessor(model_file=PIECE_MODEL)
    counts = {i: len(model.encode(t or "")) for i, t in TEXTS.items()}
    found = rows(queries.document_token_counts(spark, base, os.path.dirname(PIECE_MODEL)), "n_bytes", "n_tokens", "over_limit")
    assert found == {i: (len((t or "").encode()), counts[i], counts[i] > 4096) for i, t in TEXTS.items()}


def test_licenses(spark, base):
    found = rows(queries.document_licenses(spark, base), "n_words", "n_base", "first_word", "last_word", "base_labels", "score")
    assert found[1] == (7, 2, 2, 5, "mit", 1.0) and found[7] == (7, 2, 0, 5, "cc-by,gpl", 1.0)
    assert found[2] == found[3] == (0, 0, None, None, "", 0.0)


def test_fingerprints(spark, base):
    found = rows(queries.near_duplicate_documents(spark, base), "fingerprint", "component_id")
    assert {i: r[0] for i, r in found.items()} == {i: f"{brute_fingerprint(t):016x}" for i, t in TEXTS.items()}
    assert (found[3][1], found[5][1]) == (2, 4)


def test_packed_places(spark, base):
    model = Tokenizer.from_file(WORD_MODEL)
    found = queries.packed_documents(spark, base, os.path.dirname(WORD_MODEL)).select("doc_id", "piece", "start", "length", "ids_crc32").collect()
    ids = {i: [*model.encode(t or "", add_special_tokens=False).ids, 1] for i, t in TEXTS.items()}
    assert sorted(map(tuple, found)) == [(i, k // 4096, k, len(x[k:k + 4096]), zlib.crc32(octets(x[k:k + 4096])))
                                         for i, x in ids.items() for k in range(0, len(x), 4096)]


def test_round_trip(spark, base):
    model, sha = Tokenizer.from_file(WORD_MODEL), lambda data: hashlib.sha256(data).hexdigest()
    found = rows(queries.document_round_trip(spark, base, os.path.dirname(WORD_MODEL)), "n_tokens", "ids_sha256", "decoded_sha256")
    ids = {i: model.encode(t or "", add_special_tokens=False).ids for i, t in TEXTS.items()}
    assert found == {i: (len(x), sha(octets(x)), sha(model.decode(x, skip_special_tokens=False).encode())) for i, x in ids.items()}


def test_quality(spark, base):
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = rows(queries.document_quality(spark, base), *counts, "base_failed")
    assert found == {i: (*s, s[0] < 10 or 100 * s[4] > 20 * s[0]) for i, t in TEXTS.items() for s in [text_statistics(t)]}


def test_embedding_links(spark, tmp_path):
    vectors = [(5, [1.0, 0.0, 0.0]), (3, [2.0, 0.1, 0.0]), (9, [0.0, 1.0, 0.0]), (4, [1.0, 0.0, 0.0]), (2, None), (7, [0.0, 0.0, 0.0])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.near_duplicate_embeddings(spark, str(tmp_path)).select("vec_id", "n_links", "component_id", "kept").collect()
    assert sorted(map(tuple, found)) == [(2, 0, 2, True), (3, 2, 3, True), (4, 2, 3, False), (5, 2, 3, False), (7, 0, 7, True), (9, 0, 9, True)]
