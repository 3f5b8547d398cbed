"""Data layout for skipping: Z-order keys from per-column quantile buckets, and clustered rewrites."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 8  # 256 buckets per column


def _boundaries(df: DataFrame, cols: list[str], relative_error: float) -> dict[str, list[float]]:
    probs = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    qs = df.approxQuantile(cols, probs, relative_error)  # 255 numbers per column
    out = {}
    for c, q in zip(cols, qs):
        cuts = sorted({float(x) for x in q})
        out[c] = [float("-inf"), *cuts, float("inf")]
    return out


def zorder_key(df: DataFrame, cols: list[str], out: str = "__z", relative_error: float = 0.01) -> DataFrame:
    """Add a Z-order key: each column's quantile bucket (0..255), bits interleaved across columns.

    Rows close in every listed column get close keys, so sorting by the key lets min/max
    statistics of the row groups skip data for filters on any of the columns. Only the
    bucket boundaries (255 numbers per column) are computed on the driver.
    """
    bounds = _boundaries(df.select(*[F.col(c).cast("double").alias(c) for c in cols]), cols, relative_error)
    tmp = df
    bucket_cols = []
    for c in cols:
        b = f"__b_{c}"
        tmp = tmp.withColumn(f"__d_{c}", F.col(c).cast("double"))
        tmp = Bucketizer(splits=bounds[c], inputCol=f"__d_{c}", outputCol=b, handleInvalid="keep").transform(tmp)
        bucket_cols.append(b)
    key: Column = F.lit(0).cast("long")
    k = len(cols)
    for bit in range(BITS):
        for i, b in enumerate(bucket_cols):
            bit_val = F.shiftright(F.col(b).cast("long"), bit).bitwiseAND(F.lit(1))
            key = key.bitwiseOR(F.shiftleft(bit_val, bit * k + i))
    drop = [f"__d_{c}" for c in cols] + bucket_cols
    return tmp.withColumn(out, key).drop(*drop)


def zorder_cluster(df: DataFrame, cols: list[str], files: int) -> DataFrame:
    """Rows range-partitioned and sorted by their Z-order key, ready to be written as ``files`` files."""
    keyed = zorder_key(df, cols)
    return keyed.repartitionByRange(files, "__z").sortWithinPartitions("__z").drop("__z")
