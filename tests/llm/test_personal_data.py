"""Personal data by plain patterns and on labelled sentences. All names and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
import pytest

from lakeworks.llm import personal_data, queries

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for n, d in enumerate(map(int, reversed(digits))):
        d = d * 2 if n % 2 else d
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if {"email": True, "ip": all(int(p) <= 255 for p in m.group().split(".")) if kind == "ip" else True,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), order, m.end(), kind))
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


def test_fixed_patterns_equal_a_plain_search():
    rng = random.Random(1)
    pieces = ["a.b@c.de", "@", ".", "-", " ", "+1", "+", "(555) ", "12", "1.2.3.4", "999.1.1.1", "4111111111111111", "4111 1111-1111 1111", "é", "x_y%z",
              "0", "\n", "  ", "example.com", "--", "7"]
    for _ in range(30_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 12)))
        assert personal_data.base_spans(text) == plain_spans(text), text


OPEN = {
    "phone": r"(?<![\w+.-])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?![\w-])",
    "number": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "name": r"\b[A-Z][a-z]+(?: [A-Z][a-z]+){1,2}\b",
}


def test_open_places_equal_a_plain_search():
    plain = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in OPEN.items()))
    rng = random.Random(3)
    pieces = ["555", "(555)", "(", ")", " ", ".", "-", "+", "1", "22", "0199", "555-0199", "123-45-6789", "Maria", "Ma", "M", "a", "_", "é", "É",
              "\n", "٣", "٣٣٣", " Lopez", "555 555-0199", "123-45-", "Maria Lopez"]
    found = set()
    for _ in range(60_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 9)))
        places = [(*m.span(), m.lastgroup) for m in plain.finditer(text)]
        assert [(*m.span(), m.lastgroup) for m in personal_data.OPEN.finditer(text)] == places, text
        found |= {(kind, text[a]) for a, _, kind in places}
    assert found >= {("phone", "("), ("phone", "5"), ("phone", "٣"), ("number", "1"), ("name", "M")}


def test_patterns_begin_with_the_characters_to_look_for():
    """Behind a condition or an optional part, the search would try the whole pattern at every character."""
    for pattern in (personal_data.DOMAIN, personal_data.ADDRESS, personal_data.DIGITS, personal_data.PHONE, personal_data.OPEN):
        assert re.match(r"@|\\\+|\[[^\]]+\](?![*?])", pattern.pattern), pattern.pattern


@pytest.mark.parametrize("text", ["a" * 500_000, "a@" * 250_000, "1" * 500_000, "1 " * 250_000, "1.2." * 125_000, "+1" * 250_000, "+1" + "(" * 500_000,
                                  "a@b" + "-" * 500_000, "Ab " * 170_000, "@a.b" * 125_000, "a@b.c " * 80_000, "name " * 100_000, "111-22-3333 " * 40_000])
def test_long_runs_take_linear_time(text):
    start = time.process_time()
    personal_data.judged_spans(text)
    assert time.process_time() - start < 10


def test_estimated_reliabilities_follow_the_truth():
    rng = np.random.default_rng(2)
    truth = rng.random(20_000) < 0.4
    right = np.array([0.95, 0.9, 0.7, 0.6])
    said = np.where(rng.random((20_000, 4)) < right, 1, -1) * np.where(truth, 1, -1)[:, None]
    said[rng.random(said.shape) < 0.2] = 0
    patterns, where, counts = np.unique(said, axis=0, return_inverse=True, return_counts=True)
    chance, rates = personal_data.estimate(np.full(len(patterns), 4), patterns, counts)
    assert np.abs(rates[:, 2, 1] / (rates[:, 2, 1] + rates[:, 0, 1]) - right).max() < 0.04
    assert ((chance[where.ravel()] > 0.5) == truth).mean() > 0.92


def sentences(rng: random.Random, count: int) -> list[tuple[str, list[str]]]:
    """Made-up sentences with the further personal data that they hold."""
    digits = lambda k: "".join(rng.choices("23456789", k=k))
    name = lambda: f"{rng.choice(['Maria', 'John', 'Laura', 'Peter'])} {rng.choice(['Hansen', 'Miller', 'Lopez', 'Quandt'])}"
    out = []
    for _ in range(count):
        who, call, number = name(), f"{digits(3)}-{digits(3)}-{digits(4)}", f"{digits(3)}-{digits(2)}-{digits(4)}"
        out.append(rng.choice([
            (f"Please contact {who} by phone: {call} or {digits(2)}@mail.example.com today.", [who, call]),
            (f"My name is {who} and my SSN is {number}.", [who, number]),
            (f"The Northern Harbour opened in order {digits(3)}.{digits(3)}.{digits(4)}1 years.", []),
            (f"We saw the River Valley and the Old Bridge near part 1{digits(2)}-1{digits(2)}-{digits(4)} of it.", []),
            ("Rain fell on the hills, and the water rose until the evening.", []),
        ]))
    return out


def test_votes_find_further_data_and_leave_clean_texts_alone(spark):
    made = sentences(random.Random(6), 600)
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(made)], "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs).collect()}
    hits = extra = wanted = 0
    for i, (text, data) in enumerate(made):
        more = [text[s["start"]:s["end"]] for s in found[i] if not s["base"]]
        hits, extra, wanted = hits + len(set(more) & set(data)), extra + len(set(more) - set(data)), wanted + len(data)
    assert hits >= 0.9 * wanted and extra <= 0.05 * wanted


def test_documents_and_odd_rows(spark, tmp_path):
    texts = ["Mail a.b@c.example.org, é +1 (555) 010-9999 and 10.0.0.1", None, "", "nothing here", "4111 1111 1111 1111", "4111 1111 1111 1112"]
    rows = [(i, t, "s", "b") for i, t in enumerate(texts)] + [(0, texts[0], "s", "b"), (None, texts[4], None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, spans string, base string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.document_personal_data(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for r in found:
        spans = plain_spans(dict(enumerate(texts)).get(r["doc_id"], texts[4]) or "")
        line = ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)
        assert r["base_sha256"] == hashlib.sha256(line.encode()).hexdigest() and r["spans"] == line
        assert [r[f"n_{k}"] for k in PATTERNS] == [sum(s[2] == k for s in spans) for k in PATTERNS]
    none = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.find_personal_data(none).count() == 0
