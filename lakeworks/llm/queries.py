"""Jobs that apply the corpus operators to the tables of a data folder.

Each takes a session and the folder, works on the whole table and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm import (embedding_links, filter_audit, language_id, lexicon, licenses, packing, personal_data, quality, sharding,
                           simhash, token_counts, url_reputation, vector_codes)
from lakeworks.llm.totals import with_total
from lakeworks.session import stored
from lakeworks.sources.tables import read_table

SHARDS = 8


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents in eight training shards, each with the corpus's mixture of sources."""
    placed = sharding.interleave(read_table(spark, base, "documents"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = quality.judge(read_table(spark, base, "documents"), carry=["doc_id"])
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("row.doc_id", *[f"stats.{c}" for c in counts], "base_failed", "kept", "distance")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document its near copies lead to."""
    prints = simhash.with_fingerprint(read_table(spark, base, "documents")).select("doc_id", "fingerprint")
    return simhash.clusters(stored(prints, "fingerprints"), "doc_id").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    model = language_id.fit(docs.filter(part != 2))
    return docs.select("doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"),
                       language_id.identified(model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def packed_documents(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every document stands in training sequences of 4,096 tokens."""
    return packed(read_table(spark, base, "documents").select("doc_id", "text"), tokenizers)


def packed(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """The places of the pieces, by document, with a checksum of their ids."""
    pieces = packing.token_pieces(docs, f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return packing.pack(pieces.select("row.doc_id", F.col("piece").cast("int").alias("piece"), "start", "length",
                                      F.crc32("ids").alias("ids_crc32")))


URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def page_urls(spark: SparkSession, base: str) -> DataFrame:
    """Verdict on every page's URL; a page's outcome is the quality label under its id, if it has one."""
    labels = read_table(spark, base, "labels").groupBy(F.col("doc_id").alias("page_id")).agg(
        (F.avg("quality") >= 0.5).alias("good"))
    pages = read_table(spark, base, "pages").select("page_id", "url").join(labels, "page_id", "left")
    return url_reputation.judge_urls(pages, URL_RULES).select(
        "row.page_id", "host", "path", "rule", "verdict", "good_share")


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence phrases and statements of every document."""
    found = licenses.find_licenses(read_table(spark, base, "documents"))
    names = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    starts = F.col("places.start")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), names(F.col("places.label")).alias("base_labels"),
        names(F.concat("places.label", "spans.label")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.part"), F.lit(0.0))).alias("score"))


def document_round_trip(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Checksums of every document's token ids and of the text they decode to."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    model = f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    found = lexicon.round_trip(docs, model, lexicon.build_lexicon(docs, model))
    return found.select("row.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


CONTEXT = 4096


def document_token_counts(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    model = f"{tokenizers or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    return token_counts.count_tokens(read_table(spark, base, "documents"), model).withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT)


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links of every embedding at a cosine of 0.9 or more, and the one that stands for its component."""
    found = embedding_links.link_embeddings(read_table(spark, base, "embeddings"))
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"),
                        F.coalesce(F.col("vec_id") == F.col("component"), F.lit(False)).alias("kept"))


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """Sixteen-byte code of every embedding with its error, and the error of all that share its label."""
    vectors = read_table(spark, base, "embeddings")
    books = vector_codes.learn(vectors)
    entries = ",".join(str(x) for book in books for x in book.entries.ravel().tolist())
    rows = vectors.filter(vector_codes.usable("embedding")).select("vec_id", "label", vector_codes.encoded("embedding", books).alias("found"))
    rows = stored(rows.select("vec_id", "label", F.lower(F.hex("found.code")).alias("code"), "found.error"), "vector-codes")
    return with_total(rows, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.sha2(F.lit(entries), 256).alias("codebooks_sha256"))


def document_filter_audit(spark: SparkSession, base: str) -> DataFrame:
    """What five filters remove from each source of the documents, in every order of applying them."""
    return filter_audit.audit(read_table(spark, base, "documents"), read_table(spark, base, "labels"))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: counts by kind, a checksum of the fixed patterns' places, and all places."""
    found = personal_data.find_personal_data(read_table(spark, base, "documents"))
    fixed = F.filter("spans", lambda s: s["base"])
    count = lambda kind: F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in personal_data.BASE],
        F.sha2(places(fixed), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
