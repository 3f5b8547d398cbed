"""Filter interactions against a plain count over all orders, on documents made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from lakeworks.llm import filter_audit, queries


def plain_audit(docs: list[tuple], labels: dict[int, tuple]) -> set[tuple]:
    """One row for each source, order and step, by applying the filters one after the other."""
    least = {}
    for i, text, _ in docs:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    parts = defaultdict(list)
    for i, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and least[text] < i}
        parts[source or ""].append(({k for k, v in fails.items() if v}, *labels.get(i, (0, 0))))
    out = set()
    for part, rows in parts.items():
        removed_by, steps = Counter(), []
        for order in permutations("ABCDE"):
            left = rows
            for step, letter in enumerate(order, 1):
                gone = [r for r in left if letter in r[0]]
                left = [r for r in left if letter not in r[0]]
                removed_by[letter] += len(gone)
                redundant = sum(letter in r[0] for r in rows) - len(gone)
                steps.append((letter, "".join(order), step, len(left), len(gone), redundant, sum(r[0] == {letter} for r in rows),
                              sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone)))
        out |= {(part, *s[1:], removed_by[s[0]]) for s in steps}
    return out


@pytest.fixture(scope="module")
def made_up() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 6)))
    text = lambda n: " ".join(rng.choice([word(), word(), word().upper(), "of"]) for _ in range(n))
    shared = text(80)
    docs = [(i, text(rng.choice([10, 60, 90])) + rng.choice(["", "", " $5", "\x85\x1c"]), f"s{i % 3}") for i in range(60)]
    docs += [(rng.randrange(100, 400), shared, rng.choice(["s0", None])) for _ in range(50)]
    docs += [(400 + i, shared[:i * 40], "s1") for i in range(12)] + [(430 + i, shared + " é" * i, "") for i in range(9)]
    docs += [(500, None, None), (501, "", "s1"), (None, shared, "s0"), (None, None, "s0"), (502, "x " * 30000, "s2"), (503, "x " * 30000, "s2")]
    docs += [(7, docs[7][1], "s1"), docs[8], docs[8]]
    rng.shuffle(docs)
    ids = sorted({d[0] for d in docs if d[0] is not None})
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in ids if i % 3]
    return docs, labels


@pytest.mark.parametrize("range_bytes", [2_000, 32 << 20])
def test_every_order_equals_filters_applied_one_by_one(spark, tmp_path, made_up, range_bytes, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_BYTES", range_bytes)
    docs, labels = made_up
    rows = [(*d, "n", 1) for d in docs]
    spark.createDataFrame(rows, "doc_id long, text string, source string, mask string, rows long").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = queries.document_filter_audit(spark, str(tmp_path)).collect()
    assert len(found) == 4 * 600
    assert {tuple(r) for r in found} == plain_audit(docs, {i: (q, t) for i, q, t in labels})


def test_ranges_begin_with_the_shortest_text_that_tells_neighbours_apart(spark):
    same = "the same long passage at the beginning of every text " * 20
    texts = spark.createDataFrame([(f"{same}{i:04d}",) for i in range(800)] * 2, "text string").selectExpr("cast(text as binary) text")
    starts = filter_audit.range_starts(texts, 5, 1600 * (len(same) + 4))
    assert 3 <= len(starts) <= 16 and all(same.encode() in s and len(s) <= len(same) + 3 for s in starts)


def test_an_empty_table_has_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.audit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
