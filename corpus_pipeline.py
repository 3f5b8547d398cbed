"""The corpus pipeline: documents in, packed training sequences out.

Each stage is a function of (spark, docs, sf_dir). Its result is written as Parquet and read
again as the next stage's documents, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm import language_id, quality, queries, simhash
from lakeworks.session import stored
from lakeworks.sources.tables import read_table

# Language score below which no language fits. Most texts in a language without labelled documents lie
# below it, if that is no close relative of a known one, and about one in a thousand others.
LEAST_SURE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.judge(docs).filter("kept").select("row.*")


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told. Without any labelled document, all stay."""
    model = language_id.fit(docs)
    if model is None:
        return docs
    found = language_id.identified(model, F.col("text"))
    return docs.filter(found["score"] >= LEAST_SURE)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates, and all that have none."""
    rows = simhash.with_fingerprint(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text"))
    # Stored rows keep their number, which tells repeated documents apart.
    rows = stored(rows.select("row", "fingerprint", F.monotonically_increasing_id().alias("number")), "fingerprints")
    # Few documents go. Their numbers are stored, so that Spark sees whether it can spare the texts a shuffle.
    others = stored(simhash.clusters(rows.select("fingerprint", "number"), "number").filter("number != component").select("number"), "copies")
    return rows.join(others, "number", "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of the remaining documents stands in the training sequences."""
    return queries.packed(docs.select("doc_id", "text"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("language", keep_known_language),
    ("near duplicates", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
