"""Document retrieval jobs: clean, chunk, embed, keep an index in sync, search, re-rank, prompt and evaluate.

Model calls are caller-supplied batch functions. The default encoder is lexical feature
hashing computed inside the JVM, so the whole flow runs offline and deterministically;
it exercises the data flow and does not claim a neural model's retrieval quality.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.functions.text import chunk_words, clean_text, split_words, tokens, word_count
from lakeworks.operators.keys import assign_surrogate_keys
from lakeworks.operators.text_index import inverted_index, search
from lakeworks.operators.vectors import topk, topk_cosine, usable
from lakeworks.session import scratch_path, ship_by_value, stored
from lakeworks.sources.files import exists, publish_load, read_published
from lakeworks.sources.tables import read_table

MAX_WORDS, OVERLAP = 500, 50
EMBED_BATCH = 150
EMBED_DIMS = 256
TOP_K = 5
RERANK_POOL, RERANK_KEEP = 10, 3
ship_by_value(__name__)

PROMPT_TEMPLATE = ("Answer the question using only the context.\n\nContext:\n%s\n\n"
                   "Question: %s\nAnswer:")

CHUNK_TYPE = T.ArrayType(T.StructType([
    T.StructField("chunk_no", T.IntegerType()),
    T.StructField("chunk_text", T.StringType()),
    T.StructField("n_words", T.IntegerType()),
]))


def _docs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "documents")


def cleaned(docs: DataFrame) -> DataFrame:
    c = clean_text(F.col("text"))
    return docs.select("doc_id", c.alias("clean_text"), word_count(c).alias("n_words"))


def _chunk_series(texts: pd.Series) -> pd.Series:
    out = []
    for t in texts:
        parts = chunk_words(split_words(t), MAX_WORDS, OVERLAP)
        out.append([{"chunk_no": i, "chunk_text": " ".join(p), "n_words": len(p)} for i, p in enumerate(parts)])
    return pd.Series(out)


chunk_udf = F.pandas_udf(_chunk_series, CHUNK_TYPE)


def register_sql_udfs(spark: SparkSession) -> None:
    """Make the chunker callable from SQL as ``chunk_document(text)``."""
    spark.udf.register("chunk_document", chunk_udf)


CHUNKED_AT_ONCE = 100  # documents whose chunks a Python worker holds


def _chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNKED_AT_ONCE):
            docs = batch.slice(start, CHUNKED_AT_ONCE)
            found = [(i, c) for i, parts in enumerate(_chunk_series(docs.column("clean_text").to_pandas())) for c in parts]
            columns = [pa.array([c[f.name] for _, c in found], t) for f, t in zip(CHUNK_TYPE.elementType, (pa.int32(), pa.string(), pa.int32()))]
            ids = docs.column("doc_id").take(pa.array([i for i, _ in found], pa.int32()))
            yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", *CHUNK_TYPE.elementType.names])


def chunks(clean: DataFrame) -> DataFrame:
    """One row per chunk; the packing runs per document, for a few documents at a time."""
    schema = T.StructType([clean.schema["doc_id"], *CHUNK_TYPE.elementType.fields])
    return clean.select("doc_id", "clean_text").mapInArrow(_chunk_rows, schema)


def with_chunk_id(ch: DataFrame) -> DataFrame:
    return ch.withColumn("chunk_id", F.concat_ws("-", F.col("doc_id").cast("string"), F.col("chunk_no").cast("string")))


def hashed_embedding(df: DataFrame, text_col: str, out: str = "embedding", dims: int = EMBED_DIMS) -> DataFrame:
    """Default encoder: hashed term counts of the lower-cased tokens, computed in the JVM."""
    tok = df.withColumn("__tok", F.coalesce(tokens(F.col(text_col)), F.array().cast("array<string>")))
    tf = HashingTF(inputCol="__tok", outputCol="__tf", numFeatures=dims).transform(tok)
    return tf.withColumn(out, vector_to_array("__tf", "float32")).drop("__tok", "__tf")


def embed_with(df: DataFrame, text_col: str, encoder: Callable[[list[str]], np.ndarray],
               out: str = "embedding", batch: int = EMBED_BATCH) -> DataFrame:
    """Apply a caller's batch encoder, calling it with at most ``batch`` texts at a time."""
    def run(it: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in it:
            vecs = []
            texts = s.fillna("").tolist()
            for i in range(0, len(texts), batch):
                vecs.extend(np.asarray(encoder(texts[i:i + batch]), dtype=np.float32).tolist())
            yield pd.Series(vecs)
    udf = F.pandas_udf(run, T.ArrayType(T.FloatType()))
    return df.withColumn(out, udf(F.col(text_col)))


def embed(df: DataFrame, text_col: str, encoder=None) -> DataFrame:
    return hashed_embedding(df, text_col) if encoder is None else embed_with(df, text_col, encoder)


def searchable(df: DataFrame, id: str, text: str, encoder=None) -> DataFrame:
    """Usable vectors of texts, stored first: Spark would encode a text again for each condition on its vector."""
    return usable(stored(embed(df.select(id, text), text, encoder).select(id, "embedding"), "text-vectors"), id, "embedding")


def _chunk_table(spark: SparkSession, base: str) -> DataFrame:
    return with_chunk_id(chunks(cleaned(_docs(spark, base))))


# ---------------------------------------------------------------- jobs

def doc_clean(spark: SparkSession, base: str) -> DataFrame:
    """Document text with line breaks as spaces and no stray spaces before full stops, with word counts."""
    return cleaned(_docs(spark, base))


def doc_chunk(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Sentence-aware chunks of at most 500 words with a 50-word overlap; written with a unique chunk id."""
    out = out_dir or scratch_path(spark, "doc_chunks")
    _chunk_table(spark, base).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("doc_id", "chunk_no", "chunk_text", "n_words")


def doc_embed(spark: SparkSession, base: str, encoder=None) -> DataFrame:
    """A float vector per chunk from the encoder (default: hashed term counts)."""
    return embed(_chunk_table(spark, base), "chunk_text", encoder).select(
        "chunk_id", "doc_id", "chunk_no", "embedding")


def sync_index(index: DataFrame | None, source_chunks: DataFrame, encoder=None) -> tuple[DataFrame, dict]:
    """Bring an embedding index in step with its source by primary key (chunk_id).

    Only new or changed chunks (by content hash) are embedded; chunks gone from the source
    are removed; unchanged rows are kept as they are. Returns the new index and counts.
    """
    src = source_chunks.withColumn("content_hash", F.sha2(F.col("chunk_text"), 256))
    if index is None:
        new = embed(src, "chunk_text", encoder)
        return new, {"mode": "full"}
    cur = index.select("chunk_id", F.col("content_hash").alias("__old_hash"))
    joined = src.join(cur, "chunk_id", "left")
    changed = joined.filter(F.col("__old_hash").isNull() | (F.col("__old_hash") != F.col("content_hash"))).drop("__old_hash")
    kept = index.join(src.select("chunk_id", "content_hash"), ["chunk_id", "content_hash"], "left_semi")
    kept = kept.select(*index.columns)
    return kept.unionByName(embed(changed, "chunk_text", encoder).select(*index.columns)), {"mode": "incremental"}


def vector_sync(spark: SparkSession, base: str, index_dir: str | None = None) -> DataFrame:
    """Embedding index brought in step with the documents.

    An index that ``index_dir`` holds already is updated: only new and changed chunks are embedded.
    """
    index_dir = index_dir or scratch_path(spark, "vector_index")
    index = read_published(spark, index_dir) if exists(spark, f"{index_dir}/_current") else None
    synced, _ = sync_index(index, stored(_chunk_table(spark, base), "chunks"))
    columns = ["chunk_id", "doc_id", "chunk_no", "content_hash", "embedding"]
    publish_load(spark, synced.select(*columns), index_dir)
    return read_published(spark, index_dir)


def vector_topk(spark: SparkSession, base: str, k: int = TOP_K) -> DataFrame:
    """For every stored vector, its k most cosine-similar other vectors."""
    vecs = usable(read_table(spark, base, "embeddings"), "vec_id", "embedding")
    return topk(vecs, vecs, k, exclude_self=True)


def _search(spark: SparkSession, base: str, k: int, encoder=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    qs = read_table(spark, base, "benchmark")
    # Numbering reads the chunks twice, and each step of the search reads the numbered ones again.
    ch = stored(_chunk_table(spark, base).select("chunk_id", "doc_id", "chunk_no", "chunk_text"), "chunks")
    ch_ids = stored(assign_surrogate_keys(ch, ["doc_id", "chunk_no"], "cid"), "numbered-chunks")  # unique, no hash collisions
    hits = topk(searchable(qs, "item_id", "text", encoder), searchable(ch_ids, "cid", "chunk_text", encoder), k)
    return hits, qs, ch_ids


def vector_text_search(spark: SparkSession, base: str, k: int = TOP_K) -> DataFrame:
    """Nearest document chunks of each benchmark question."""
    hits, _, ch = _search(spark, base, k)
    return (hits.join(ch, hits["vec_id"] == ch["cid"])
            .select(F.col("query_id").alias("item_id"), "rank", "doc_id", "chunk_no", "score"))


def overlap_score(question: str, passage: str) -> F.Column:
    """Default pair scorer: share of the question's distinct tokens found in the passage."""
    q = F.array_distinct(tokens(F.col(question)))
    p = F.array_distinct(tokens(F.col(passage)))
    return F.size(F.array_intersect(q, p)) / F.greatest(F.size(q), F.lit(1))


def reranked(spark: SparkSession, base: str) -> DataFrame:
    hits, qs, ch = _search(spark, base, RERANK_POOL)
    pairs = (hits.join(ch, hits["vec_id"] == ch["cid"])
             .join(qs.select(F.col("item_id").alias("query_id"), F.col("text").alias("question")), "query_id"))
    scored = pairs.withColumn("rerank_score", overlap_score("question", "chunk_text"))
    w = Window.partitionBy("query_id").orderBy(F.desc("rerank_score"), F.asc("rank"))
    return (scored.withColumn("new_rank", F.row_number().over(w)).filter(F.col("new_rank") <= RERANK_KEEP)
            .select(F.col("query_id").alias("item_id"), F.col("new_rank").cast("int").alias("rank"), "doc_id",
                    "chunk_no", F.col("rank").alias("retrieval_rank"), "rerank_score", "question", "chunk_text"))


def rerank(spark: SparkSession, base: str) -> DataFrame:
    """Top retrieved passages per question rescored by the pair scorer; best three kept."""
    return reranked(spark, base).drop("question", "chunk_text")


def prompt_assemble(spark: SparkSession, base: str, generator: Callable[[list[str]], list[str]] | None = None) -> DataFrame:
    """One prompt per question with its re-ranked passages in order; optionally the generator's answer."""
    r = reranked(spark, base)
    ctx = (r.groupBy("item_id", "question")
           .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("rank", "chunk_text"))),
                                         lambda x: x["chunk_text"]), "\n\n").alias("context"),
                F.count(F.lit(1)).alias("passages")))
    out = ctx.select("item_id", "question", "passages",
                     F.format_string(PROMPT_TEMPLATE, F.col("context"), F.col("question")).alias("prompt"))
    if generator is None:
        return out.withColumn("answer", F.lit(None).cast("string"))

    def gen(it: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in it:
            yield pd.Series(list(generator(s.tolist())))
    return out.withColumn("answer", F.pandas_udf(gen, T.StringType())(F.col("prompt")))


def token_f1(a: str, b: str) -> F.Column:
    """Token-overlap F1 between two texts (bag of distinct tokens)."""
    x, y = F.array_distinct(tokens(F.col(a))), F.array_distinct(tokens(F.col(b)))
    common = F.size(F.array_intersect(x, y))
    prec = common / F.greatest(F.size(x), F.lit(1))
    rec = common / F.greatest(F.size(y), F.lit(1))
    return F.when(common == 0, F.lit(0.0)).otherwise(2 * prec * rec / (prec + rec))


def answer_evaluate(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Score each assistant answer against a reference and the retrieved context.

    Questions are user turns; the answer is the next assistant turn of the same conversation.
    Context is the question's ``k`` nearest benchmark passages, the nearest being the
    reference. answer_similarity is token F1 with the reference; context_relevance the
    share of the answer's tokens found in the context.
    """
    conv = read_table(spark, base, "conversations").distinct()
    w = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    pairs = (conv.withColumn("next_role", F.lead("role").over(w)).withColumn("next_text", F.lead("text").over(w))
             .filter((F.col("role") == "user") & (F.col("next_role") == "assistant"))
             .select("conv_id", "turn", F.col("text").alias("question"), F.col("next_text").alias("answer")))
    pairs = stored(assign_surrogate_keys(pairs, ["conv_id", "turn", "question", "answer"], "qid"), "questions")
    bench = read_table(spark, base, "benchmark")
    hits = topk_cosine(searchable(pairs, "qid", "question"), searchable(bench, "item_id", "text"), k)
    ctx = (hits.join(bench, hits["vec_id"] == bench["item_id"])
           .groupBy("query_id")
           .agg(F.min_by("text", "rank").alias("reference"),
                F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("rank", "text"))),
                                         lambda x: x["text"]), " ").alias("context")))
    j = pairs.join(ctx, pairs["qid"] == ctx["query_id"], "left")
    ans = F.array_distinct(tokens(F.col("answer")))
    ctx_t = F.array_distinct(tokens(F.col("context")))
    relevance = F.size(F.array_intersect(ans, ctx_t)) / F.greatest(F.size(ans), F.lit(1))
    return j.select("conv_id", "turn", token_f1("answer", "reference").alias("answer_similarity"),
                    F.when(F.col("context").isNotNull(), relevance).alias("context_relevance"))


# ---------------------------------------------------------------- support pages

def retrieval_evaluate(spark: SparkSession, base: str, k: int = TOP_K, report: str | None = None) -> DataFrame:
    """Support articles found for each question by its text, and the place of the one known to be relevant.

    A question is judged if its relevant article exists. The hit rate and the mean reciprocal rank over
    all judged questions are written to ``report``.
    """
    articles = read_table(spark, base, "support_articles").groupBy("article_id").agg(F.min(F.struct("title", "body")).alias("page"))
    # A word of the title counts twice: it says what the page is about.
    index = inverted_index(articles.withColumn("text", F.concat_ws(" ", "page.title", "page.title", "page.body")), "article_id", "text")
    asked = (read_table(spark, base, "support_questions").filter("question IS NOT NULL")
             .groupBy("question_id").agg(F.min(F.struct("question", "article_id")).alias("q")).select("question_id", "q.*"))
    known = articles.select("article_id", F.lit(True).alias("judged"))
    place = F.nullif(F.array_position("found", F.col("article_id")), F.lit(0)).cast("int")
    found = (asked.join(search(asked, index, "question_id", "question", k), "question_id").join(known, "article_id", "left")
             .select("question_id", F.col("found").alias("retrieved"), F.when(F.col("judged"), place).alias("found_rank"),
                     F.when(F.col("judged"), F.coalesce(1 / place, F.lit(0.0))).alias("reciprocal_rank")))
    found = stored(found, "retrieved-articles")
    retrieval_quality(found).write.mode("overwrite").parquet(report or scratch_path(spark, "retrieval_report"))
    return found


def retrieval_quality(found: DataFrame) -> DataFrame:
    """Judged questions, the share whose relevant article was found, and the mean reciprocal rank."""
    judged = found.filter("reciprocal_rank IS NOT NULL")
    return judged.agg(F.count("*").alias("judged"), F.avg(F.col("found_rank").isNotNull().cast("int")).alias("hit_rate"),
                      F.avg("reciprocal_rank").alias("mean_reciprocal_rank"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

DOC_CLEAN_SQL = r"""
  SELECT doc_id, c AS clean_text, CAST(len(regexp_extract_all(c, '\S+')) AS INTEGER) AS n_words
  FROM (SELECT doc_id, regexp_replace(regexp_replace(text, '\r\n|\n|\r', ' ', 'g'), '[ \t]+\.', '.', 'g') AS c
        FROM documents)"""

VECTOR_TOPK_SQL = """
  WITH v AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
             WHERE embedding IS NOT NULL AND len(embedding) > 0
               AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x)))
               AND list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * x)) > 0),
  p AS (SELECT a.vec_id AS q, b.vec_id AS c,
               list_dot_product(a.e, b.e) / (sqrt(list_dot_product(a.e, a.e)) * sqrt(list_dot_product(b.e, b.e))) AS s
        FROM v a JOIN v b ON a.vec_id <> b.vec_id AND len(a.e) = len(b.e))
  SELECT q AS query_id, CAST(rk AS INTEGER) AS rank, c AS vec_id, s AS score
  FROM (SELECT *, row_number() OVER (PARTITION BY q ORDER BY s DESC, c) AS rk FROM p) WHERE rk <= 5"""
