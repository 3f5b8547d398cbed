"""Corpus operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.ml.linalg import DenseVector
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakeworks.llm import (components, embedding_links, language_id, lexicon, licenses, packing, quality, sharding, simhash,
                           token_counts, url_reputation, word_encoding)

WORD_MODEL = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
PIECE_MODEL = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"

# Names that the operators use themselves.
SCHEMA = ("doc_id long, text string, lang string, source string, row string, stats long, shard long, slot long, ids long, "
          "fingerprint string, component long, length long, words long, number long")


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(["water", "stone", "River,", "green", "light.", "häuser", "42", "mountain", "of", "the"])
                    + rng.choice(["", "", "s", "ing"]) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    copy = sentence(rng, 60)
    rows = [(i, sentence(rng, rng.randint(8, 90))) for i in range(40)]
    rows += [(100 + i, copy) for i in range(12)] + [(120, copy + " end")]
    rows += [(200, None), (201, ""), (202, " \n\t "), (203, "word"), (204, "one two\nthree  four "), (None, copy), (None, None)]
    rows += [(300, sentence(rng, 9000)), (300, "again"), (301, "same row"), (301, "same row")]
    rows += [(302, "a b c d e f g a b c d e x\na line\na line\n\n"), (303, "x " * 300), (304, "$$$ ### |||"), (305, "\0 \x1c \x85")]
    return rows + [(306, "Released under the MIT License. mit license"), (307, "Licensed under the GNU General Public License v3 mit"),
                   *[(308, f"Under the Apache License. {end}") for end in "\x85\u2028\u2029"]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if k % 7 == 0 else "en", None if k % 11 == 0 else f"s{k % 3 // 2}", "r", *[k] * 4, "f", *[k] * 4)
            for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(docs):
    return docs.filter("false")


def same(found, wanted) -> bool:
    return Counter(map(tuple, found)) == Counter(map(tuple, wanted))


def test_shards_have_the_same_size_and_mixture(docs, none, texts, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BUCKET", 7)
    found = sharding.interleave(docs, 4).select("doc_id", "text", "source", "shard", "slot").collect()
    assert same([r[:2] for r in found], texts)
    sizes = Counter(r["shard"] for r in found)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and set(sizes) == {0, 1, 2, 3}
    assert {(r["shard"], r["slot"]) for r in found} == {(s, k) for s, n in sizes.items() for k in range(n)}
    mixture = Counter((r["source"], r["shard"]) for r in found)
    for source in {r["source"] for r in found}:
        counts = [mixture[source, s] for s in range(4)]
        assert max(counts) - min(counts) <= 2
    assert sharding.interleave(none, 4).count() == 0


def text_statistics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


def test_quality_statistics_and_fixed_limits(docs, none, texts):
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = quality.judge(docs).select("row.doc_id", *[f"stats.{c}" for c in counts], "base_failed", "kept").collect()
    wanted = [(i, *s, s[0] < 10 or 100 * s[4] > 20 * s[0]) for i, t in texts for s in [text_statistics(t)]]
    assert same([r[:-1] for r in found], wanted)
    assert not any(r["kept"] for r in found if r["base_failed"])
    assert quality.judge(none).count() == 0


def test_quality_rejects_symbols_among_clean_texts(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, 80), "en", "web") for i in range(120)]
    rows += [(1000 + i, " ### ".join(sentence(rng, 40).split()), "en", "web") for i in range(5)]
    found = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), carry=["doc_id"])
    assert {r[0] for r in found.filter("not kept").select("row.doc_id").collect()} == set(range(1000, 1005))


def test_languages_are_told_apart_on_held_out_texts(spark, docs, none):
    rng = random.Random(3)
    common = {"en": "the of and with water from over house through", "de": "der und mit dem wasser über das haus durch",
              "fr": "le de et avec eau depuis sur maison dans", "es": "el de y con agua desde sobre casa por"}
    make = lambda lang: " ".join(rng.choices(common[lang].split(), k=30))
    known = spark.createDataFrame([(make(x), x) for x in common for _ in range(30)] + [(None, "en"), ("text", None)],
                                  "text string, lang string")
    model = language_id.fit(known)
    held_out = spark.createDataFrame([(make(x), x) for x in common for _ in range(10)], "text string, lang string")
    found = held_out.select("lang", language_id.identified(model, F.col("text")).alias("f")).collect()
    assert all(r["f"]["lang"] == r["lang"] and 0 <= r["f"]["score"] <= 1 for r in found)
    odd = docs.select("text", language_id.identified(model, F.col("text")).alias("f")).collect()
    assert all((r["f"]["lang"] == "und") == (not any(c.isalpha() for c in r["text"] or "")) for r in odd)
    assert language_id.fit(none) is None


def test_an_empty_language_label_is_one_of_the_languages(spark):
    words = {"": "1a 2b 3c", "en": "the of and", "fr": "le de et"}
    rng = random.Random(2)
    rows = [(" ".join(rng.choices(w.split(), k=20)), x) for x, w in words.items() for _ in range(20)]
    known = spark.createDataFrame(rows, "text string, lang string")
    found = known.select("lang", language_id.identified(language_id.fit(known), F.col("text")).alias("f")).collect()
    assert all(r["f"]["lang"] == r["lang"] for r in found)


def test_copies_count_once_among_the_texts_to_learn_from(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_PER_LANGUAGE", 20)
    seen = []
    monkeypatch.setattr(language_id.LinearSVC, "fit", lambda self, pair: seen.append(pair.groupBy("lang").count().collect()) or Machine())
    rows = [(f"copied text {i}", "en") for i in range(5) for _ in range(200)] + [(f"texte {i}", "fr") for i in range(15)]
    language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert [dict(map(tuple, x)) for x in seen] == [{"en": 5, "fr": 15}]


class Machine:
    coefficients, intercept = DenseVector([0.0] * language_id.BINS), 0.0


def brute_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(nodes: list, linked) -> dict:
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if lowest[b] < lowest[a] and linked(a, b):
                    lowest[a], changed = lowest[b], True
    return lowest


def test_simhash_clusters(docs, none, texts):
    rows = simhash.with_fingerprint(docs).select("doc_id", "fingerprint").cache()
    prints = {t: brute_fingerprint(t) for _, t in texts}
    assert same([(r[0], r[1] % 2**64) for r in rows.collect()], [(i, prints[t]) for i, t in texts])
    part = brute_components(sorted(set(prints.values())), lambda a, b: (a ^ b).bit_count() <= 4)
    first = {}
    for i, t in texts:
        if i is not None:
            first[part[prints[t]]] = min(i, first.get(part[prints[t]], i))
    found = simhash.clusters(rows, "doc_id").select("doc_id", "component").collect()
    assert same(found, [(i, first[part[prints[t]]]) for i, t in texts])
    assert simhash.clusters(simhash.with_fingerprint(none), "doc_id").count() == 0


def test_simhash_links_survive_cutting_a_large_bucket(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    rng = random.Random(1)
    prints = {sum(1 << b for b in rng.sample(range(20), rng.randint(0, 4))) for _ in range(120)}
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(sorted(prints))], "id long, fingerprint long")
    for radius in (1, 2, 4):
        part = brute_components(sorted(prints), lambda a, b: (a ^ b).bit_count() <= radius)
        ids = {p: i for i, p in enumerate(sorted(prints))}
        found = simhash.clusters(rows, "id", radius).select("fingerprint", "component").collect()
        assert dict(map(tuple, found)) == {p: ids[part[p]] for p in prints}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = dict(map(tuple, components.connected(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}


def test_packing_is_exact_and_tight(docs, none, texts):
    model = Tokenizer.from_file(WORD_MODEL)
    found = packing.pack(packing.token_pieces(docs, WORD_MODEL, capacity=64), 64).collect()
    wanted = []
    for i, t in texts:
        ids = [*model.encode(t or "", add_special_tokens=False).ids, 1]
        wanted += [(i, k // 64, k, tuple(ids[k:k + 64])) for k in range(0, len(ids), 64)]
    assert same([(r["row"]["doc_id"], r["piece"], r["start"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in found], wanted)
    sequences: dict[int, list] = {}
    for r in found:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)]).tolist()
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(sequences) <= 1.05 * sum(r["length"] for r in found) / 64 + 1
    assert packing.pack(packing.token_pieces(none, WORD_MODEL)).count() == 0


def test_repeated_rows_are_packed_in_many_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_TOKENS", 300)
    rows = spark.createDataFrame([(1, "the same row again")] * 600, "doc_id long, text string")
    for docs in (rows, rows.select("text")):
        groups = Counter(r[0] >> 32 for r in packing.pack(packing.token_pieces(docs, WORD_MODEL, capacity=64), 64).select("sequence_id").collect())
        assert sum(groups.values()) == 600 and max(groups.values()) < 150


def test_remembered_words_are_bounded_by_bytes(monkeypatch):
    monkeypatch.setattr(word_encoding, "REMEMBERED", 100_000)
    rng, model = random.Random(7), Tokenizer.from_file(WORD_MODEL)
    encoder = word_encoding.WordEncoder(WORD_MODEL)
    for _ in range(30):  # lines without a space beside short words
        texts = [f"{''.join(rng.choices('abcdefgh', k=3000))} {sentence(rng, 20)} {rng.random()}" for _ in range(20)]
        assert encoder.ids([t.encode() for t in texts]) == [np.array(model.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
        short = sum(len(w) + len(x) for w, x in encoder.known.items() if len(w) <= word_encoding.LONGEST)
        assert short < 120_000 and sum(len(w) > word_encoding.LONGEST for w in encoder.known) <= 40


def test_best_fit_takes_the_tightest_bin():
    rng = random.Random(4)
    for _ in range(200):
        lengths = sorted((rng.randint(1, 40) for _ in range(rng.randint(1, 50))), reverse=True)
        plain: list[int] = []
        for n in lengths:
            fitting = [(40 - used, i) for i, used in enumerate(plain) if 40 - used >= n]
            if fitting:
                plain[min(fitting)[1]] += n
            else:
                plain.append(n)
        bins = Counter()
        for n, number in zip(lengths, packing.best_fit(lengths, 40)[0]):
            bins[number] += n
        assert sorted(bins.values()) == sorted(plain)


def test_token_counts(docs, none, texts, monkeypatch):
    monkeypatch.setattr(token_counts, "FREQUENT", 10)
    model = SentencePieceProcessor(model_file=PIECE_MODEL)
    found = token_counts.count_tokens(docs, PIECE_MODEL).collect()
    assert same(found, [(i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in texts])
    assert token_counts.count_tokens(none, PIECE_MODEL).count() == 0


def test_pre_tokens_add_up_to_the_text():
    rng, model = random.Random(6), SentencePieceProcessor(model_file=PIECE_MODEL)
    parts = [*"abTh   \n\n\t\r▁1,.'é漢\0\x85<>/", "<s>", "</s>", "<0x0A>", "ing", "  "]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert sum(token_counts.piece_counts(model, token_counts.pre_tokens(text.encode()))) == len(model.encode(text)), repr(text)


def test_round_trip_through_the_lexicon(docs, none, texts):
    model = Tokenizer.from_file(WORD_MODEL)
    name = lexicon.build_lexicon(docs, WORD_MODEL, limit=15)
    found = lexicon.round_trip(docs, WORD_MODEL, name).collect()
    wanted = [(i, tuple(ids), model.decode(ids, skip_special_tokens=False))
              for i, t in texts for ids in [model.encode(t or "", add_special_tokens=False).ids]]
    assert same([(r["row"]["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist()), r["decoded"]) for r in found], wanted)
    assert lexicon.round_trip(none, WORD_MODEL, lexicon.build_lexicon(none, WORD_MODEL)).count() == 0


def test_lexicon_has_no_long_words_and_few_bytes(spark, monkeypatch):
    monkeypatch.setattr(lexicon, "OCTETS", 12)
    texts = ["often " * 9 + "rarer " * 5 + "rare " * 2 + ("水" * 30 + " ") * 20] * 3
    assert lexicon.frequent_words(spark.createDataFrame([(t,) for t in texts], "text string"), "text", 100) == [b"often", b"rarer"]


def test_transducer_is_minimal_and_finds_its_words_only():
    words = sorted(b"tap taps top tops star stars a ab abc sing xing".split())
    transducer = lexicon.Transducer(lexicon.compiled({w: bytes([i, 0, 0, 0]) * (i % 3) for i, w in enumerate(words)}))
    assert transducer.find([*words, b"ta", b"", b"tapsx", b"zz"]).tolist() == [*range(len(words)), -1, -1, -1, -1]
    assert [transducer.ids(i) for i in range(len(words))] == [bytes([i, 0, 0, 0]) * (i % 3) for i in range(len(words))]
    suffixes = {frozenset(w[len(p):] for w in words if w.startswith(p)) for w in words for p in (w[:k] for k in range(len(w) + 1))}
    assert len(lexicon.minimal_automaton(words)) == len(suffixes)


def test_license_places(docs, none, texts):
    found = licenses.find_licenses(docs).collect()
    wanted = []
    for i, t in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
        places = sorted((label, k) for label, phrase in licenses.PHRASES for k in range(len(words))
                        if words[k:k + len(phrase.split())] == phrase.split())
        wanted.append((i, len(words), tuple(places)))
    assert same([(r["doc_id"], r["n_words"], tuple(map(tuple, r["places"]))) for r in found], wanted)
    assert licenses.find_licenses(none).count() == 0


def test_a_long_run_of_symbols_takes_no_longer_than_words(spark):
    text = "mit" + " -" * 1_000_000 + "license" + "=" * 1_000_000
    start = time.monotonic()
    found = licenses.find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found["n_words"] == 2 and found["places"][0]["start"] == 0 and time.monotonic() - start < 20


def test_license_statement_with_a_changed_word(spark):
    text = ("Intro. Permission is hereby kindly granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files")
    rows = spark.createDataFrame([(1, text), (2, "a person with a copy of this software")], "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in licenses.find_licenses(rows).collect()}
    assert [(s["label"], s["start"], s["end"]) for s in found[1]] == [("mit", 1, 21)] and found[2] == []


def test_url_rules_and_reputation(spark):
    rules = [("net/", "block"), ("good.net/en/", "allow")]
    urls = ["http://A.net/x", "http://www.good.net/en/1?q", "https://good.net/de/", "http://xgood.net/en/", "http://a.net", "no url", None]
    rows = [(i, u, None, "h") for i, u in enumerate(urls)]
    rows += [(10 + i, f"http://bad.example.org/{i}#f", False, "h") for i in range(30)]
    rows += [(50 + i, f"http://fine.example.org/{i}", True, "h") for i in range(60)] + [(200, "http://new.example.org/", None, "h")]
    pages = spark.createDataFrame(rows, "page_id long, url string, good boolean, host string")
    found = {r["row"]["page_id"]: r for r in url_reputation.judge_urls(pages, rules).collect()}
    assert [found[i]["rule"] for i in range(7)] == ["net/", "good.net/en/", "net/", "net/", None, None, None]
    assert (found[1]["host"], found[1]["path"], found[5]["host"]) == ("www.good.net", "/en/1", "")
    assert found[10]["verdict"] == "block" and found[50]["verdict"] == "allow" and found[200]["verdict"] == "allow"
    assert found[10]["good_share"] < found[200]["good_share"] < found[50]["good_share"]
    assert url_reputation.judge_urls(pages.filter("false"), rules).count() == 0


def test_embedding_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "BLOCK", 16)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 32))
    vectors = [c + rng.normal(size=32) * rng.choice([0.0, 0.2, 0.4]) for c in centres for _ in range(8)]
    vectors += [centres[0] + rng.normal(size=32) * 0.05 for _ in range(60)] + [vectors[3] * 2e200, vectors[3]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 32, [None, *[1.0] * 31], [float("nan"), *[1.0] * 31], [float("inf"), *[1.0] * 31]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in embedding_links.link_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    units = np.stack([v / np.abs(v).max() for v in vectors])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    n_links = linked.sum(axis=1) - 1
    got = np.array([found[i]["n_links"] for i in range(len(vectors))])
    assert (got <= n_links).all() and got.sum() >= 0.98 * n_links.sum()
    part = brute_components(list(range(len(vectors))), lambda a, b: linked[a, b])
    assert np.mean([found[i]["component"] == part[i] for i in part]) >= 0.98
    assert all(found[1000 + i][1:] == (0, 1000 + i) for i in range(len(odd)))


def test_more_fingerprints_need_more_bands_and_lose_no_link(spark, monkeypatch):
    assert [simhash.agreeing_bands(n, 4) for n in (0, 10**7, 10**10, 10**12)] == [2, 2, 3, 4]
    rng = random.Random(4)
    prints = [rng.getrandbits(63) for _ in range(20)]
    prints = sorted({p ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 4))) for p in prints for _ in range(8)})
    rows = spark.createDataFrame(list(enumerate(prints)), "id long, fingerprint long")
    part = brute_components(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    monkeypatch.setattr(simhash, "agreeing_bands", lambda count, radius: 4)
    found = simhash.clusters(rows, "id").select("fingerprint", "component").collect()
    assert dict(map(tuple, found)) == {p: prints.index(part[p]) for p in prints}


def test_estimates_find_the_tight_core_among_outliers(spark):
    rng = np.random.default_rng(6)
    spread = np.linalg.cholesky(np.eye(5) * 0.3 + 0.7)
    core = rng.normal(size=(1500, 5)) @ spread.T + [3, 1, 0, -1, 2]
    junk = rng.normal(size=(400, 5)) * 0.2 + [9, -6, 6, 5, -4]
    rows = spark.createDataFrame([("en", x.tolist()) for x in np.concatenate([core, junk])], "language string, x array<double>").cache()
    found = quality.estimates(rows, ["language"]).first()
    assert np.abs(np.array(found["centre"]) - [3, 1, 0, -1, 2]).max() < 0.3
    root = np.array(found["root"]).reshape(5, 5)
    distance = lambda x: (((x - found["centre"]) @ root.T) ** 2).sum(axis=1) / found["scale"]
    limit = quality.chi_square_quantile(quality.REJECT_BEYOND, 5)
    assert (distance(junk) > limit).all() and (distance(core) <= limit).mean() > 0.999
