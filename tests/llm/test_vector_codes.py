"""Vector codes against a plain search through the whole codebook, on vectors made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from lakeworks.llm import queries, vector_codes
from lakeworks.llm.totals import with_total

PARTS = 16


def plain_codes(rows: list[tuple]) -> tuple[dict, str]:
    """Code and error by id, and the digest of the codebooks, by comparing every part with every entry."""
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v, _ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    step = len(kept[0][1]) // PARTS
    part = lambda v, p: v[p * step:(p + 1) * step]
    books = [[part(v, p) for _, v in kept[:64]] for p in range(PARTS)]
    nearest = lambda v, p: min((sum((a - b) ** 2 for a, b in zip(part(v, p), e)), n) for n, e in enumerate(books[p]))
    for _ in range(2):
        members = defaultdict(list)
        for _, v in kept:
            for p in range(PARTS):
                members[p, nearest(v, p)[1]].append(part(v, p))
        for (p, n), found in members.items():
            books[p][n] = [sum(x) // len(found) for x in zip(*found)]
    codes = {i: [nearest(v, p) for p in range(PARTS)] for i, v in kept}
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return ({i: ("".join(f"{n:02x}" for _, n in c), sum(d for d, _ in c)) for i, c in codes.items()},
            hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("count", [40, 300])
def test_codes_equal_a_search_through_all_entries(spark, tmp_path, count):
    rng = random.Random(count)
    rows = [(i, [rng.choice([-1, 1]) * rng.choice([0.0, 0.25, rng.random(), 2 * rng.random()]) for _ in range(32)], rng.choice([1, 1, 2, None]))
            for i in range(count)]
    rows += [(900 + i, rows[3][1], 3) for i in range(5)]
    rows += [(990, None, 1), (991, [None] * 32, 1), (992, [float("nan")] * 32, 2), (993, [float("inf")] + [0.0] * 31, 2)]
    rng.shuffle(rows)
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    single = [(i, v and [x if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    codes, digest = plain_codes(single)
    by_label = defaultdict(int)
    for i, _, label in rows:
        by_label[label] += codes.get(i, (0, 0))[1]
    label_of = {i: label for i, _, label in rows}
    found = queries.embedding_codes(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in found} == {(i, *c, by_label[label_of[i]], digest) for i, c in codes.items()}
    assert len(found) == len(codes)


def test_slices_hold_every_nearest_entry():
    rng = np.random.default_rng(3)
    book = vector_codes.Codebook(rng.integers(-90, 90, (64, 4)))
    points = rng.integers(-99, 99, (2000, 4))
    distance = np.square(points[:, None] - book.entries[None]).sum(axis=2)
    entry, least = book.nearest(points)
    assert (entry == distance.argmin(axis=1)).all() and (least == distance.min(axis=1)).all()
    sizes = np.bitwise_count(book.candidates(points))
    assert sizes.mean() < 20  # most entries are never measured


def test_odd_vectors_have_a_defined_code(spark):
    schema = "vec_id long, embedding array<double>, code string, error string, id string, vector string"
    rows = [(1, [0.5] * 16), (2, [1e300] * 16), (None, [0.1] * 16), (1, [0.5] * 16), (3, [1.0, 2.0]), (4, []), (5, None)]
    vectors = spark.createDataFrame([(*r, "a", "b", "c", "d") for r in rows], schema)
    books = vector_codes.learn(vectors)
    assert len(books) == 16 and len(books[0].entries) == 4
    found = vectors.select("vec_id", vector_codes.encoded("embedding", books).alias("found")).collect()
    assert {r["vec_id"]: r["found"] is not None for r in found} == {1: True, 2: True, None: True, 3: False, 4: False, 5: False}
    assert vector_codes.learn(vectors.filter("false")) == []
    assert vectors.select(vector_codes.encoded("embedding", []).alias("found")).filter("found is not null").count() == 0
    short = vectors.filter("vec_id = 3")
    assert short.select(vector_codes.encoded("embedding", vector_codes.learn(short)).alias("found")).first()["found"]["error"] == 0


def test_totals_join_heavy_and_rare_groups(spark):
    rows = spark.createDataFrame([(i, None if i % 3 else i % 7) for i in range(3000)] + [(i, i) for i in range(100, 200)], "n long, k long")
    wanted = defaultdict(int)
    for n, k in rows.collect():
        wanted[k] += n
    found = with_total(rows, "k", "n", "total").collect()
    assert len(found) == 3100 and all(r["total"] == wanted[r["k"]] for r in found)
