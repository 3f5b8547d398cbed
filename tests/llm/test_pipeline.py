"""The corpus pipeline over documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest


def test_stages_drop_junk_and_copies_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(9)
    words = {"en": "the water of house and light from with river stone over".split(),
             "fr": "le eau de maison et avec depuis dans sur pierre rivière".split()}
    text = lambda lang: " ".join(rng.choice(words[lang]) + rng.choice(["", "s", "er", "ing"]) for _ in range(70))
    rows = [(i, text(lang), lang, "web") for i, lang in enumerate(["en", "fr"] * 30)]
    rows += [(100 + i, rows[4][1], "en", "web") for i in range(3)] + [(200, None, "en", None), (201, "short", "en", "web"),
                                                                    (202, "1 2 3 " * 30, "en", "web")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()
    kept = {r["doc_id"] for r in found}
    assert len(kept) == 60 and len(kept & {4, 100, 101, 102}) == 1 and kept - {100, 101, 102} >= set(range(60)) - {4}


@pytest.mark.parametrize("known", [["en", "fr"], ["en", "de", "fr", "es"]])
def test_texts_in_an_unknown_language_go_and_clean_ones_stay(spark, known):
    rng = random.Random(4)
    words = {"en": "the of and with water from over house through", "de": "der und mit dem wasser über das haus durch",
             "fr": "le de et avec eau depuis sur maison dans", "es": "el de y con agua desde sobre casa por",
             "ru": "и в не на что он с как это вода дом", "ar": "في من على إلى عن مع هذا التي الماء البيت", "zh": "的 一是不 了人我 在有他 这中大 来上"}
    rows = [(lang, " ".join(rng.choices(words[lang].split(), k=60)), lang) for lang in known for _ in range(40)]
    rows += [(lang, " ".join(rng.choices(words[lang].split(), k=60)), None) for lang in [*known, "ru", "ar", "zh"] for _ in range(10)]
    docs = spark.createDataFrame(rows, "name string, text string, lang string")
    left = corpus_pipeline.keep_known_language(spark, docs, "").groupBy("name").count().collect()
    assert dict(map(tuple, left)) == dict.fromkeys(known, 50)
