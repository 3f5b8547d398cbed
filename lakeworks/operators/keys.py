"""Surrogate keys assigned in parallel, above every key already in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_surrogate_keys(rows: DataFrame, natural_key: list[str], key_col: str,
                          start_after: int = 0, buckets: int = 1024) -> DataFrame:
    """Give every row a unique ``key_col`` greater than ``start_after``.

    Rows are spread over hash buckets of the natural key; each bucket numbers its rows by
    the natural key, and a bucket's offset is the row count of the buckets before it. Only
    the per-bucket counts (``buckets`` numbers) reach the driver, so no task or driver
    ever holds all rows, and the result is the same on every run. Many small buckets keep
    each numbering window small however large a load is.
    """
    b = F.pmod(F.xxhash64(*[F.col(c) for c in natural_key]), F.lit(buckets)).cast("int")
    tagged = rows.withColumn("__bucket", b)
    counts = {r["__bucket"]: r["n"] for r in
              tagged.groupBy("__bucket").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], start_after
    for i in range(buckets):
        offsets.append(running)
        running += counts.get(i, 0)
    offset_col = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("__bucket") + 1)
    w = Window.partitionBy("__bucket").orderBy(*[F.col(c).asc_nulls_first() for c in natural_key])
    return (tagged.withColumn(key_col, offset_col + F.row_number().over(w))
            .drop("__bucket"))


def add_new_members(dim: DataFrame | None, candidates: DataFrame, natural_key: list[str],
                    key_col: str, buckets: int = 1024) -> DataFrame:
    """Incremental dimension load: unseen natural keys get new keys above the current maximum."""
    if dim is None:
        return assign_surrogate_keys(candidates.distinct(), natural_key, key_col, 0, buckets)
    current_max = dim.agg(F.max(key_col)).first()[0] or 0
    cond = None
    for c in natural_key:  # NULL-safe, so a NULL natural key is one member, not a new one per load
        e = F.col(f"c.{c}").eqNullSafe(F.col(f"d.{c}"))
        cond = e if cond is None else cond & e
    unseen = (candidates.distinct().alias("c")
              .join(dim.select(*natural_key).alias("d"), cond, "left_anti"))
    added = assign_surrogate_keys(unseen, natural_key, key_col, current_max, buckets)
    return dim.unionByName(added.select(*dim.columns))
