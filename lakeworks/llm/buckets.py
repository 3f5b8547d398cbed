"""Buckets whose rows are compared with each other, whatever the size of the largest one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.session import stored


def in_buckets(rows: DataFrame, keys: list[str], unique: str, size: int) -> DataFrame:
    """Partition and sort rows so that those with equal ``keys`` follow each other under one ``bucket``.

    Keys with more than ``size`` rows are cut into blocks by a hash of ``unique``, and every pair of
    blocks becomes a bucket. Rows that share a ``block`` then meet in several buckets; in just one
    of them ``home`` is true for both.
    """
    # Few keys are that frequent. Their table is stored, so that Spark sees that it is small.
    large = stored(rows.groupBy(*keys).count().filter(F.col("count") > size)
                   .select(*keys, F.ceil(F.col("count") / size).alias("blocks")), "large-buckets")
    blocks = F.coalesce("blocks", F.lit(1))
    rows = rows.join(large, keys, "left").withColumn("blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64(unique), F.col("blocks")))
    others = F.when(F.col("blocks") > 1, F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("block"))) \
        .otherwise(F.array(F.lit(0).cast("bigint")))
    rows = rows.withColumn("other", F.explode(others))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    home = F.col("other") == (F.col("block") + 1) % F.col("blocks")
    return (rows.withColumn("bucket", F.xxhash64(*keys, low, high)).withColumn("home", home)
            .drop("blocks", "other", *keys).repartition("bucket").sortWithinPartitions("bucket"))


def whole_buckets(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same sorted rows in parts that never end within a bucket."""
    rest = None
    for part in parts:
        rows = part if rest is None else pd.concat([rest, part], ignore_index=True)
        last = int(np.searchsorted(rows["bucket"].to_numpy(), rows["bucket"].iloc[-1])) if len(rows) else 0
        rest = rows.iloc[last:]
        if last:
            yield rows.iloc[:last]
    if rest is not None and len(rest):
        yield rest


def join_clusters(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows ``a`` and ``b``, and all joined to them before, the same lowest ``root``."""
    while len(apart := np.flatnonzero(root[a] != root[b])):
        low, high = np.sort([root[a[apart[0]]], root[b[apart[0]]]])
        root[root == high] = low
        a, b = a[apart], b[apart]
