"""Personal data in texts: fixed patterns, and further spans by weak supervision.

Places that may hold personal data are judged by several labelers that are often wrong: the form
of the span, a gazetteer, words before it and other personal data near it. Each votes for, against
or not at all. Expectation-maximisation estimates from all votes of the corpus how reliable each
labeler is, and a classifier learns from the resulting probabilities which spans to report.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.session import stored

BASE = ["email", "ip", "card", "phone"]
KINDS = [*BASE, "name", "number"]  # number: one of an identity document, such as a social security number

# Each finds the same matches as a plain search would, but in time linear to the text's length. A pattern begins with
# the characters that a match begins with, as a search skips all others fast; what may not stand before is checked next.
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
NUMBERS = re.compile(r"[0-9][0-9 .-]{6,}")  # holds all IP addresses and card numbers, so texts are searched for digits once
ADDRESS = re.compile(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9][0-9 -]{10,}")
CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Places that only votes can settle: phone numbers without a country, document numbers, capitalised names.
OPEN = re.compile(r"[A-Z(\d](?<!\w.)(?:"
                  r"(?P<phone>(?<![+.-].)(?:(?<=\()\d{3}|(?<=\d)\d{2})\)?[ .-]\d{3}[ .-]\d{4}(?![\w-]))"
                  r"|(?P<number>(?<!-.)(?<=\d)\d{2}-\d{2}-\d{4}(?![\w-]))"
                  r"|(?P<name>(?<=[A-Z])[a-z]+(?: [A-Z][a-z]+){1,2}\b))")

GIVEN_NAMES = frozenset("""
    Alexander Alice Amelia Andrew Anna Anne Anthony Barbara Benjamin Carlos Carmen Charles Charlotte Christopher Claire Daniel
    David Elena Elizabeth Emily Emma Eric Eva Francisco Frank George Hans Helen Henry Isabel Jack James Jan Javier Jean Jennifer
    John Jose Joseph Juan Julia Karen Karl Kevin Laura Linda Louis Lucas Lucia Luis Margaret Maria Marie Mark Martin Mary Matthew
    Michael Miguel Nancy Nicolas Oliver Olivia Patricia Paul Peter Philip Pierre Richard Robert Sarah Sofia Sophie Stephen Susan
    Thomas William""".split())
CUES = {
    "phone": re.compile(r"\b(?:phone|tel|telephone|mobile|cell|call|fax|contact)\W{1,3}(?:\w+\W{1,2}){0,2}\Z", re.I),
    "number": re.compile(r"\b(?:ssn|social security|passport|identity|tax id)\W{1,3}(?:\w+\W{1,2}){0,2}\Z", re.I),
    "name": re.compile(r"\b(?:mr|mrs|ms|dr|prof|name|named|contact|dear|signed|regards)\W{1,3}(?:\w+\W{1,2})?\Z", re.I),
    "email": re.compile(r"\b(?:mail|e-mail|email|contact|write)\W{1,3}(?:\w+\W{1,2}){0,2}\Z", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|payment)\W{1,3}(?:\w+\W{1,2}){0,2}\Z", re.I),
    "ip": re.compile(r"\b(?:ip|address|host|from)\W{1,3}(?:\w+\W{1,2}){0,2}\Z", re.I),
}
OTHER_CUES = re.compile(r"\b(?:order|invoice|item|part|version|isbn|page|figure|table|university|street|river|mount|the)\W{1,3}\Z", re.I)
BEFORE = 40  # characters before a span in which its cues are sought
NEAR = 80    # characters within which other personal data supports a span

LABELERS = ["form", "gazetteer", "cue", "company"]
VOTES = (-1, 0, 1)


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Places of e-mail and IP addresses, card and phone numbers, by start and then by kind."""
    found, end = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            found.append((start, end, "email"))
    for numbers in NUMBERS.finditer(text):
        for m in ADDRESS.finditer(text, *numbers.span()):
            parts = [p.lstrip("0") for p in m.group().split(".")]
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
                found.append((*m.span(), "ip"))
        for run in DIGITS.finditer(text, *numbers.span()):
            for m in CARD.finditer(text, *run.span()):
                digits = m.group().replace(" ", "").replace("-", "") if len(m.group()) < 40 else ""
                if 12 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append((*m.span(), "card"))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m.group())) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], BASE.index(s[2])))


def votes(text: str, start: int, end: int, kind: str, base: bool, company: bool) -> list[int]:
    """What each labeler says about a span, in the order of ``LABELERS``."""
    words, before = text[start:end], text[max(0, start - BEFORE):start]
    digits = [c for c in words if c.isdigit()]
    if kind == "phone" and not base:  # neither an area nor an exchange begins with 0 or 1
        form = 1 if digits[0] > "1" and digits[3] > "1" else -1
    elif kind == "number":
        form = -1 if words[:3] in ("000", "666") or words[0] == "9" or words[4:6] == "00" or words[7:] == "0000" else 1
    else:
        form = int(base)
    gazetteer = (1 if words.split()[0] in GIVEN_NAMES else -1) if kind == "name" else 0
    cue = 1 if CUES[kind].search(before) else -1 if OTHER_CUES.search(before) else 0
    return [form, gazetteer, cue, int(company)]


def judged_spans(text: str) -> list[dict]:
    """Base spans and open ones that don't touch them, each with the numbers of its features."""
    base = base_spans(text)
    spans, at = [(*s, True) for s in base], 0
    for m in OPEN.finditer(text):
        while at < len(base) and base[at][0] < m.end() and base[at][1] <= m.start():
            at += 1
        if not any(a < m.end() and m.start() < b for a, b, _ in base[at:at + len(BASE)]):
            spans.append((*m.span(), m.lastgroup, False))
    spans.sort(key=lambda s: (s[0], KINDS.index(s[2])))
    starts = [a for a, _, _ in base]
    out = []
    for start, end, kind, is_base in spans:
        company = bisect_left(starts, end + NEAR) - bisect_left(starts, start - NEAR) > is_base
        said = votes(text, start, end, kind, is_base, company)
        out.append({"kind": kind, "start": start, "end": end, "base": is_base, "features": features(kind, said, end - start)})
    return out


LENGTHS = 6  # classes of span length, each twice as long as the one before


def features(kind: str, said: list[int], length: int) -> list[int]:
    """Numbers of the features that are on: one for the kind, for each vote and for the length."""
    size = min(max(length.bit_length() - 2, 0), LENGTHS - 1)
    return [KINDS.index(kind), *(len(KINDS) + 3 * n + v + 1 for n, v in enumerate(said)), len(KINDS) + 3 * len(said) + size]


FEATURES = len(KINDS) + 3 * len(LABELERS) + LENGTHS


def estimate(kinds: np.ndarray, said: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each pattern of votes is personal data, and each labeler's rates of votes.

    Expectation-maximisation over all spans. The rates have the shape (labeler, vote, truth). Before
    any span is seen, labelers are taken to be right more often than wrong.
    """
    seen = np.stack([said == v for v in VOTES], axis=2).astype(float)  # pattern, labeler, vote
    chance = 1 / (1 + np.exp(-said.sum(axis=1, dtype=float)))
    belief = np.array([[4.0, 1.0], [4.0, 4.0], [1.0, 4.0]])            # vote, truth
    while True:
        weight = counts[:, None] * np.stack([1 - chance, chance], axis=1)
        rates = np.einsum("plv,pt->lvt", seen, weight) + belief
        rates /= rates.sum(axis=1, keepdims=True)
        share = np.stack([np.bincount(kinds, weight[:, t], len(KINDS)) + 1 for t in (0, 1)], axis=1)
        odds = np.log(share / share.sum(axis=1, keepdims=True))[kinds] + np.einsum("plv,lvt->pt", seen, np.log(rates))
        moved = 1 / (1 + np.exp(np.clip(odds[:, 0] - odds[:, 1], -500, 500)))
        if np.abs(moved - chance).max(initial=0) < 1e-6:
            return moved, rates
        chance = moved


def train(found: DataFrame) -> list[float]:
    """Weights of the features and the intercept, from all spans (``features``) of a corpus.

    The driver gets one count for each combination of features, a few thousand at most.
    """
    rows = found.groupBy("features").count().orderBy("features").collect()
    if not rows:
        return [0.0] * (FEATURES + 1)
    on = np.array([r["features"] for r in rows])
    said = on[:, 1:-1] - len(KINDS) - 3 * np.arange(len(LABELERS)) - 1
    counts = np.array([r["count"] for r in rows], float)
    chance, _ = estimate(on[:, 0], said, counts)
    data = [(label, float(n * p), Vectors.sparse(FEATURES, sorted(f), [1.0] * len(f)))
            for f, n, c in zip(on.tolist(), counts, chance) for label, p in ((1.0, c), (0.0, 1 - c)) if n * p > 0]
    table = found.sparkSession.createDataFrame(data, ["label", "weight", "features"])
    model = LogisticRegression(weightCol="weight", regParam=1e-3, standardization=False).fit(table)
    return [*model.coefficients.toArray().tolist(), float(model.intercept)]


def accepted(span: Column, weights: list[float]) -> Column:
    """Whether a span is reported: base spans always, others if the classifier and a labeler support them."""
    table = F.array(*[F.lit(w) for w in weights[:-1]])
    score = F.aggregate(span["features"], F.lit(weights[-1]), lambda all, f: all + F.get(table, f))
    supported = F.exists(span["features"], lambda f: f.isin([len(KINDS) + 3 * n + 2 for n in range(1, len(LABELERS))]))
    return span["base"] | ((score > 0) & supported)


def find_personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in every whole text: the id column and ``spans``, one row per row of ``docs``.

    A span has its ``kind``, ``start`` and ``end`` (characters from 0, end exclusive) and whether it
    is ``base``, that is found by a fixed pattern alone. Spans are ordered by start, then by kind. A
    null text has none; repeated rows give repeated results; an empty table gives no rows.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_()),
                      ("features", pa.list_(pa.int32()))])

    @F.arrow_udf("array<struct<kind: string, start: long, end: long, base: boolean, features: array<int>>>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([judged_spans(t.as_py().decode("utf-8", "replace")) for t in texts], pa.list_(span))

    content = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    rows = stored(docs.select(F.col(f"`{id}`").alias("id"), judge(content).alias("spans")), "personal-data")
    weights = train(rows.select(F.explode("spans").alias("span")).select("span.features"))
    kept = F.transform(F.filter("spans", lambda s: accepted(s, weights)), lambda s: s.dropFields("features"))
    return rows.select(F.col("id").alias(id), kept.alias("spans"))
