"""Token counts of whole texts without their ids.

A sentence-piece model whose pieces hold a space at their start only never merges across a space
or a line break, so a text can be counted by its pre-tokens. Each distinct pre-token of the corpus
is encoded once; the counts are joined to the pre-tokens of every document and summed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lakeworks.llm.frequency import most_frequent
from lakeworks.session import stored

SPACE_MARK = "▁".encode()          # the model's own sign for a space; in a text it counts as one
PRE_TOKEN = re.compile(rb" +[^ \n]*|\n[^ \n]*")
FREQUENT = 300_000                      # pre-tokens whose counts are broadcast; some 20 MB at most
LONGEST_SENT = 64                       # bytes of a pre-token up to which it may be among them


def pre_tokens(text: bytes) -> list[bytes]:
    """The parts of a UTF-8 text, with the space that the model puts before it."""
    return PRE_TOKEN.findall(b" " + text.replace(SPACE_MARK, b" ")) if text else []


def piece_counts(model: SentencePieceProcessor, parts: list[bytes]) -> list[int]:
    """Pieces of each pre-token. The model adds a space of its own, which a line break must not count."""
    found = model.encode([p[p[:1] == b" ":].decode() for p in parts], num_threads=1)
    return [1 if p == b" " else len(ids) - (p[:1] == b"\n") for p, ids in zip(parts, found)]


def counted_pre_tokens(docs: DataFrame, model_file: str, text: str) -> DataFrame:
    """Every distinct pre-token of the corpus: (``part``, ``times``, ``pieces``)."""
    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            times = Counter()
            for value in batch["text"]:
                times.update(pre_tokens(value))
            yield pd.DataFrame(times.items(), columns=["part", "times"])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = SentencePieceProcessor(model_file=model_file)
        for batch in batches:
            yield batch.assign(pieces=piece_counts(model, batch["part"].tolist()))

    texts = docs.select(F.col(f"`{text}`").cast("binary").alias("text")).dropna()
    times = texts.mapInPandas(seen, "part binary, times long").groupBy("part").agg(F.sum("times").alias("times"))
    return times.mapInPandas(encode, "part binary, times long, pieces long")


def count_tokens(docs: DataFrame, model_file: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every whole text, as the model's library gives them without begin or end.

    Returns the id column, ``n_bytes`` (UTF-8) and ``n_tokens``, one row per row of ``docs``; a null
    text counts as empty. The most frequent pre-tokens are joined from a broadcast table of bounded
    size, as a shuffle would send most of the corpus to a few tasks; the others by a shuffle.
    """
    counted = stored(counted_pre_tokens(docs, model_file, text), "pre-tokens")
    top = most_frequent(counted.filter(F.octet_length("part") <= LONGEST_SENT), "times", FREQUENT)
    frequent = docs.sparkSession.sparkContext.broadcast(dict(zip(top["part"].to_pylist(), top["pieces"].to_pylist())))

    def known(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = frequent.value
        for batch in batches:
            sums, others = [], []
            for value in batch["text"]:
                parts = pre_tokens(value)
                found = [pieces.get(p, 0) for p in parts]
                sums.append(sum(found))
                rare = Counter([p for p, n in zip(parts, found) if not n]) if 0 in found else {}
                others.append([{"part": p, "times": n} for p, n in rare.items()])
            yield pd.DataFrame({"id": batch["id"], "n_bytes": batch["text"].map(len), "known": sums, "others": others})

    kind = dict(docs.dtypes)[id]
    rows = docs.select(F.col(f"`{id}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("text"))
    # Stored rows keep their number, which tells repeated documents apart.
    rows = stored(rows.mapInPandas(known, f"id {kind}, n_bytes long, known long, others array<struct<part: binary, times: long>>")
                  .withColumn("number", F.monotonically_increasing_id()), "document-pre-tokens")
    rest = (rows.select("number", F.inline("others")).join(counted.select("part", "pieces"), "part")
            .groupBy("number").agg(F.sum(F.col("times") * F.col("pieces")).alias("rest")))
    return rows.select("number", "id", "n_bytes", "known").join(rest, "number", "left").select(
        F.col("id").alias(id), "n_bytes", (F.col("known") + F.coalesce("rest", F.lit(0))).alias("n_tokens"))
