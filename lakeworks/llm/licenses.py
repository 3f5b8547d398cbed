"""Licence statements in texts, found by votes for the diagonals on which they match.

Every pair of neighbouring words of a text is looked up among those of the licence templates. A
match at text word i and template word j votes for the diagonal i - j: a statement that is quoted
word for word puts all its votes on one diagonal, and one with a word more or less continues on a
neighbouring one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Phrases whose every place is reported, with their labels.
PHRASES = [("gpl", "gnu general public license"), ("apache", "apache license"), ("cc-by", "cc by"), ("mit", "mit license")]

# Statements that are recognised even if a few words differ.
STATEMENTS = [
    ("agpl", "gnu affero general public license"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "licensed under the gnu general public license version 3"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "released under the mit license"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
]

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
DRIFT = 3        # words by which neighbouring diagonals of one statement may differ
GAP = 4          # words that may lie between their matches
COVERED = 0.75   # part of a statement's word pairs that a span must match


def _templates(docs: DataFrame) -> DataFrame:
    """Word pairs of all templates: a fixed table of a few hundred rows."""
    rows = [(n, n < len(PHRASES), label, j, len(words) - 1, *words[j:j + 2])
            for n, (label, text) in enumerate(PHRASES + STATEMENTS)
            for words in [text.split()] for j in range(len(words) - 1)]
    table = docs.sparkSession.createDataFrame(
        rows, "template int, phrase boolean, label string, j int, pairs int, one string, two string")
    return table.withColumn("pair", F.xxhash64("one", "two")).drop("one", "two")


def find_licenses(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence statements of every text, one row per row of ``docs``.

    Returns the id column, ``n_words``, ``places`` (start words of the phrases, with their
    labels) and ``spans`` (label, first word, last word and matched part of each statement), both
    arrays, empty if nothing is found. Words are runs of digits, letters a-z and characters beyond
    ASCII, after lower-casing. A null text has no words. Repeated rows give repeated results.
    """
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = docs.select(F.col(f"`{id}`").alias("id"), F.xxhash64(content, F.length(content)).alias("content"),
                       F.array_remove(F.split(F.lower(content), BETWEEN_WORDS), "").alias("words"))
    # Each text also sends a row of its own, so that texts without a match stay.
    word, own = F.col("words"), F.lit(-1)
    pairs = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))),
                        lambda w, i: F.struct(i.alias("i"), F.xxhash64(w, F.get(word, i + 1)).alias("pair")))
    rows = rows.select("id", "content", F.size("words").alias("n_words"),
                       F.explode(F.concat(F.array(F.struct(own.alias("i"), F.lit(0).cast("bigint").alias("pair"))), pairs)).alias("at"))
    templates = _templates(docs)
    marker = templates.limit(1).select(*[(F.lit(0) if c == "pair" else F.lit(None)).cast(t).alias(c) for c, t in templates.dtypes])
    hits = (rows.select("id", "content", "n_words", "at.i", "at.pair")
            .join(F.broadcast(templates.unionByName(marker)), "pair")
            .filter((F.col("i") == own) == F.col("template").isNull()))

    key = ["id", "content", "n_words"]
    diagonals = hits.groupBy(*key, "template", "phrase", "label", "pairs", (F.col("i") - F.col("j")).alias("diagonal")).agg(
        F.count("*").alias("rows"), F.collect_set("j").alias("matched"))
    statement = Window.partitionBy(*key, "template").orderBy("start", "diagonal")
    diagonals = (diagonals.withColumn("start", F.col("diagonal") + F.array_min("matched"))
                 .withColumn("end", F.col("diagonal") + F.array_max("matched") + 1))
    near = ((F.abs(F.col("diagonal") - F.lag("diagonal").over(statement)) <= DRIFT)
            & (F.col("start") <= F.lag("end").over(statement) + GAP) & ~F.col("phrase"))
    spans = (diagonals.withColumn("new", F.when(near, 0).otherwise(1))
             .withColumn("span", F.sum("new").over(statement))
             .groupBy(*key, "template", "phrase", "label", "pairs", "span")
             .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.max("rows").alias("rows"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("matched")))).alias("matched")))
    part = F.col("matched") / F.col("pairs")
    place = F.when(F.col("phrase") & (part == 1), F.struct("label", F.col("start").cast("bigint").alias("start")))
    span = F.when(~F.col("phrase") & (part >= COVERED), F.struct(
        "label", F.col("start").cast("bigint").alias("start"), F.col("end").cast("bigint").alias("end"), part.alias("part")))
    found = spans.groupBy(*[F.col(k) for k in key]).agg(
        F.max(F.when(F.col("template").isNull(), F.col("rows"))).alias("copies"),
        F.array_sort(F.collect_list(place)).alias("places"), F.array_sort(F.collect_list(span)).alias("spans"))
    return (found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
            .select(F.col("id").alias(id), F.col("n_words").cast("bigint").alias("n_words"), "places", "spans"))
