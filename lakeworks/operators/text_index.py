"""Ranked text search over an inverted index, as joins and aggregations.

A text scores for each query word that it holds: more for a rare word and for a repeated one, less
in a long text. Words of more than half of all texts tell nothing apart and have no weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.functions.text import tokens
from lakeworks.session import stored

SATURATION = 1.2     # how soon repeating a word stops to raise the score
LENGTH_SHARE = 0.75  # how much of the score depends on a text's length
BLOCK = 100_000      # texts of one word that a single task may meet with the queries
FIRST_WORDS = 2      # words of a query whose heaviest texts are scored first


def inverted_index(texts: DataFrame, id: str, text: str) -> DataFrame:
    """Weight of each word in each text: (``term``, ``block``, ``id``, ``weight``), stored.

    Ids must be unique. A common word's texts are dealt into blocks by a hash, so that no task gets
    all of them. Texts without a word have no entry.
    """
    counts = stored(texts.select(F.col(id).alias("id"), F.explode(tokens(F.col(text))).alias("term"))
                    .groupBy("id", "term").agg(F.count("*").alias("times")), "term-counts")
    length = counts.groupBy("id").agg(F.sum("times").alias("length"))
    total = length.agg(F.count("*").alias("n"), F.avg("length").alias("mean")).first()
    frequency = counts.groupBy("term").agg(F.count("*").alias("texts"))
    rarity = F.log((total["n"] - F.col("texts") + 0.5) / (F.col("texts") + 0.5))
    frequency = frequency.select("term", rarity.alias("rarity"), F.ceil(F.col("texts") / BLOCK).alias("blocks")).filter("rarity > 0")
    share = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(total["mean"] or 1.0)
    weight = F.col("rarity") * F.col("times") * (SATURATION + 1) / (F.col("times") + SATURATION * share)
    return stored(counts.join(length, "id").join(frequency, "term").select(
        "term", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"), "id", weight.alias("weight")), "inverted-index")


def scored(pairs: DataFrame, words: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of the given pairs of ``query`` and text ``id`` by their whole score, with their ``place``."""
    scores = (pairs.distinct().join(words.select("query", "term"), "query").join(index.select("term", "id", "weight"), ["term", "id"])
              .groupBy("query", "id").agg(F.round(F.sum("weight"), 9).alias("score")))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return scores.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k)


def promising(words: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """Pairs of ``query`` and text ``id`` that hold every query's ``k`` best texts.

    A few texts with much weight are scored first. The worst of the ``k`` best among them bounds the score
    that any other text must reach, so texts that share only common words with a query are left out.
    ``words`` has each ``query`` and ``term``, and the ``most`` that the term weighs in any text.
    """
    heaviest = index
    for group in (["term", "block"], ["term"]):  # by block first: a common word's texts don't meet in one task
        order = Window.partitionBy(*group).orderBy(F.desc("weight"), "id")
        heaviest = heaviest.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k)
    heaviest = stored(heaviest.select("term", "id", "weight", "place"), "heaviest-texts")
    telling = Window.partitionBy("query").orderBy(F.desc("weight"), "term")
    first = (words.join(heaviest.filter(F.col("place") == k).select("term", "weight"), "term")
             .withColumn("nth", F.row_number().over(telling)).filter(F.col("nth") <= FIRST_WORDS).select("query", "term"))
    bound = (scored(first.join(heaviest, "term").select("query", "id"), words, index, k)
             .filter(F.col("place") == k).select("query", F.col("score").alias("bound")))
    # A text whose first word in common is this one gets at most its weight here and the most that the later words give.
    later = Window.partitionBy("query").orderBy(F.desc("most"), "term").rowsBetween(1, Window.unboundedFollowing)
    needed = (words.withColumn("later", F.coalesce(F.sum("most").over(later), F.lit(0.0))).join(bound, "query", "left")
              .select("query", "term", "most", (F.coalesce("bound", F.lit(0.0)) - F.col("later") - 1e-6).alias("least"))
              .filter("most >= least").drop("most"))
    blocks = index.select("term", "block").distinct()
    return needed.join(blocks, "term").join(index, ["term", "block"]).filter("weight >= least").select("query", "id")


def search(queries: DataFrame, index: DataFrame, id: str, text: str, k: int) -> DataFrame:
    """The ``k`` best texts of each query: its id column and ``found``, the ids of texts, best first.

    Texts with equal scores are ordered by id. A query that shares no weighted word with any text
    finds nothing.
    """
    words = queries.select(F.col(id).alias("query"), F.explode(F.array_distinct(tokens(F.col(text)))).alias("term")).distinct()
    words = stored(words.join(index.groupBy("term").agg(F.max("weight").alias("most")), "term"), "query-words")
    top = (scored(promising(words, index, k), words, index, k)
           .groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "id"))).alias("top")))
    found = F.coalesce("top.id", F.array().cast(f"array<{dict(index.dtypes)['id']}>"))
    return queries.select(F.col(id).alias("query")).join(top, "query", "left").select(F.col("query").alias(id), found.alias("found"))
