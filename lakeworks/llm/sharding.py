"""Shards that all carry the corpus's mixture of sources.

Rows are shuffled within their source by a seeded hash, and each gets its fractional rank
there. Sorting the whole corpus by that fraction interleaves the sources in proportion to
their sizes, so any run of consecutive rows, and with it every shard, matches the mixture.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 4_000
HASH_SPAN = 2**63


def ranked(rows: DataFrame, group: list[str], bucket: str, order: list[str], out: str) -> DataFrame:
    """Add ``out``, the row's position from 0 within ``group`` when sorted by ``bucket``, then ``order``.

    Only the rows of one bucket meet in a task; the positions before a bucket come from the
    bucket counts, so a group of any size is ranked in parallel.
    """
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*group, bucket).count()
              .withColumn("_start", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
              .drop("count"))
    keys = [*group, bucket]
    inside = Window.partitionBy(*keys).orderBy(*order)
    return (rows.join(starts, keys)
            .withColumn(out, F.col("_start") + F.row_number().over(inside) - 1)
            .drop("_start"))


def _fraction(value: Column) -> Column:
    """A 64-bit hash as a number from 0 to 1."""
    return (F.shiftrightunsigned(value, 1) / F.lit(float(HASH_SPAN))).cast("double")


def interleave(docs: DataFrame, shards: int, source: str = "source", seed: int = 17) -> DataFrame:
    """Deal all rows into ``shards`` shards with the same mixture of sources.

    Returns the input's columns with ``shard`` (from 0) and ``slot`` (the row's place in its
    shard, gapless from 0) in place of any columns of those names. Shard sizes differ by one
    row at most. A null source is a source of its own. Repeated rows each get a slot; rows equal
    in every column are interchangeable. An empty table gives no rows.
    """
    total = docs.count()
    buckets = max(1, math.ceil(total / ROWS_PER_BUCKET))
    content = [F.col(f"`{name}`") for name, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.coalesce(F.col(f"`{source}`").cast("string"), F.lit("")).alias("stratum"),
        F.col(f"`{source}`").isNull().alias("no_stratum"),
        F.xxhash64(F.lit(seed), *content).alias("h"))
    rows = rows.withColumn("hash_bucket", F.floor(_fraction(F.col("h")) * buckets))
    stratum = ["stratum", "no_stratum"]
    sizes = rows.groupBy(*stratum).agg(F.count("*").alias("stratum_rows"))
    # The phase keeps sources of a few rows each from all falling on the same fractions.
    phase = _fraction(F.xxhash64(F.lit(seed), *[F.col(c) for c in stratum]))
    rows = (ranked(rows, stratum, "hash_bucket", ["h"], "rank").join(sizes, stratum)
            .withColumn("share", (F.col("rank") + phase) / F.col("stratum_rows"))
            .withColumn("share_bucket", F.floor(F.col("share") * buckets)))
    placed = ranked(rows, [], "share_bucket", ["share", *stratum], "place")
    shard = F.expr(f"(place * {shards}L) div {max(total, 1)}L")
    kept = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return (placed.withColumn("_shard", shard)
            .select(*kept, F.col("_shard").cast("int").alias("shard"),
                    F.expr(f"place - (_shard * {total}L + {shards - 1}L) div {shards}L").alias("slot")))
