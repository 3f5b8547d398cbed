"""Joins Spark has no single operator for: point-in-interval and as-of."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts_col, bucket_seconds: int):
    return F.floor(F.unix_micros(ts_col) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def interval_join(points: DataFrame, intervals: DataFrame, key: str, time_col: str,
                  start_col: str, end_col: str, bucket_seconds: int = 3600) -> DataFrame:
    """Inner join each point to every interval of its key with start <= time <= end (both inclusive).

    The equality key is widened with a time bucket: every interval is exploded over the
    buckets it spans and every point lands in exactly one bucket, so a hot key is spread
    over many join partitions instead of pairing all its points with all its intervals.
    A point still meets each containing interval exactly once. Intervals with a NULL
    end match nothing.
    """
    b = "__bucket"
    pts = points.withColumn(b, _bucket(F.col(time_col), bucket_seconds))
    ivs = (intervals.filter(F.col(start_col).isNotNull() & F.col(end_col).isNotNull()
                            & (F.col(end_col) >= F.col(start_col)))
           .withColumn(b, F.explode(F.sequence(_bucket(F.col(start_col), bucket_seconds),
                                               _bucket(F.col(end_col), bucket_seconds)))))
    pts_a, ivs_a = pts.alias("p"), ivs.alias("i")
    cond = ((F.col(f"p.{key}") == F.col(f"i.{key}")) & (F.col(f"p.{b}") == F.col(f"i.{b}"))
            & (F.col(f"p.{time_col}") >= F.col(f"i.{start_col}"))
            & (F.col(f"p.{time_col}") <= F.col(f"i.{end_col}")))
    return pts_a.join(ivs_a, cond, "inner")


def asof_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
              right_cols: list[str]) -> DataFrame:
    """Attach to every left row the latest right row of its key with right_time <= left_time.

    Both sides are unioned and scanned once per key in time order, carrying the last right
    row forward (``last(..., ignorenulls)``); this is linear in the input, unlike a range
    join. Right rows sort before left rows at equal times, so an equal time matches.
    Left rows with no earlier right row get NULLs.
    """
    payload = "__right"
    lcols = left.columns
    l2 = left.select(*[F.col(c) for c in lcols],
                     F.col(left_time).alias("__t"), F.lit(1).alias("__side"),
                     F.lit(None).cast(right.select(F.struct(*right_cols)).schema[0].dataType).alias(payload))
    r2 = right.select(*[F.lit(None).cast(left.schema[c].dataType).alias(c) if c != key else F.col(key)
                        for c in lcols],
                      F.col(right_time).alias("__t"), F.lit(0).alias("__side"),
                      F.struct(*right_cols).alias(payload))
    w = (Window.partitionBy(key).orderBy("__t", "__side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = (l2.unionByName(r2)
              .withColumn(payload, F.last(payload, ignorenulls=True).over(w))
              .filter(F.col("__side") == 1))
    return joined.select(*lcols, *[F.col(f"{payload}.{c}").alias(c) for c in right_cols])


def next_in_sequence(df: DataFrame, keys: list[str], seq: str, out: str, bucket: Column) -> DataFrame:
    """Add ``out`` = the key's next ``seq`` value, without a window over a whole key.

    Rows are ordered within (key, bucket) groups; the last row of a group takes the first
    value of the key's next non-empty bucket, found by a window over one summary row per
    bucket. A key holding a third of all rows is thus spread over its buckets.
    """
    b = df.withColumn("__b", bucket)
    inner = Window.partitionBy(*keys, "__b").orderBy(seq)
    b = b.withColumn("__next_in", F.lead(seq).over(inner))
    per_bucket = Window.partitionBy(*keys).orderBy("__b")
    firsts = (b.groupBy(*keys, "__b").agg(F.min(seq).alias("__first"))
              .withColumn("__next_first", F.lead("__first").over(per_bucket))
              .drop("__first"))
    joined = b.join(firsts, [*keys, "__b"])
    return joined.withColumn(out, F.coalesce("__next_in", "__next_first")).drop("__b", "__next_in", "__next_first")


def asof_join_bucketed(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                       right_cols: list[str], bucket_seconds: int = 86_400) -> DataFrame:
    """As-of join that spreads a hot key over time buckets.

    Within a (key, bucket) group the last right row at or before each left row is carried
    forward as in ``asof_join``; a left row with none in its own bucket takes the last
    right row of the key's earlier buckets, found from one summary row per bucket.
    Right sorts before left at equal times.
    """
    def bucket_of(c):
        return F.floor(F.unix_micros(F.col(c)) / F.lit(bucket_seconds * 1_000_000)).cast("long")
    payload_type = right.select(F.struct(*right_cols)).schema[0].dataType
    lcols = left.columns
    l2 = left.select(*lcols, F.col(left_time).alias("__t"), F.lit(1).alias("__side"),
                     F.lit(None).cast(payload_type).alias("__r"), bucket_of(left_time).alias("__b"))
    r2 = right.select(*[F.col(key) if c == key else F.lit(None).cast(left.schema[c].dataType).alias(c) for c in lcols],
                      F.col(right_time).alias("__t"), F.lit(0).alias("__side"),
                      F.struct(*right_cols).alias("__r"), bucket_of(right_time).alias("__b"))
    both = l2.unionByName(r2)
    inner = (Window.partitionBy(key, "__b").orderBy("__t", "__side")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lefts = both.withColumn("__r", F.last("__r", ignorenulls=True).over(inner)).filter(F.col("__side") == 1)
    # One summary row per (key, bucket): the bucket's last right row, if any. Carrying the
    # latest summary from strictly earlier buckets gives the fallback for each bucket.
    last_right = r2.groupBy(key, "__b").agg(F.max_by("__r", "__t").alias("__last"))
    left_buckets = lefts.select(key, "__b").distinct().withColumn("__last", F.lit(None).cast(payload_type))
    timeline = (last_right.unionByName(left_buckets)
                .groupBy(key, "__b").agg(F.first("__last", ignorenulls=True).alias("__last")))
    earlier = Window.partitionBy(key).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    fallback = timeline.withColumn("__prev", F.last("__last", ignorenulls=True).over(earlier)).drop("__last")
    out = lefts.join(fallback, [key, "__b"], "left").withColumn("__r", F.coalesce("__r", "__prev"))
    return out.select(*lcols, *[F.col(f"__r.{c}").alias(c) for c in right_cols])


def running_totals(rows: DataFrame, keys: list[str], order: list[str], values: list[str], bucket: Column) -> DataFrame:
    """Replace each of ``values`` by its sum over the key's rows up to this one, nulls counting as 0.

    ``bucket`` rises with ``order``. Rows are only put in order within a bucket; what came before it is
    the sum of one summary row per earlier bucket, so a key may hold a large part of all rows.
    """
    others = [c for c in rows.columns if c not in values and c not in keys]
    rows = rows.withColumn("__b", bucket)
    here = Window.partitionBy(*keys, "__b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    earlier = rows.groupBy(*keys, "__b").agg(*[F.sum(v).alias(v) for v in values]).select(
        *keys, "__b", *[F.coalesce(F.sum(v).over(before), zero).alias(f"__{v}") for v in values])
    return rows.join(earlier, [*keys, "__b"]).select(
        *keys, *others, *[(F.coalesce(F.sum(v).over(here), zero) + F.col(f"__{v}")).alias(v) for v in values])
