"""Change-data-capture folds: latest row per key (SCD 1) and validity intervals (SCD 2).

Both work on an unordered feed: the sequence columns, not arrival order, decide which
change wins, and delete markers are kept while folding so that an older change arriving
late can never revive a deleted key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(events: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The last event of every key by ``order`` (ascending; the greatest wins), tombstones included.

    ``max_by`` is a declarative aggregate, so Spark combines map-side before the shuffle and
    a hot key costs one partial row per task, not one task holding all its rows.
    """
    cols = events.columns
    return (events.groupBy(*keys)
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]),
                          F.struct(*[F.col(c) for c in order])).alias("__r"))
            .select("__r.*"))


def scd1(events: DataFrame, keys: list[str], order: list[str], is_delete: Column,
         drop_cols: list[str] | None = None) -> DataFrame:
    """Current table: per key the latest change wins; a key whose latest change is a delete is absent."""
    latest = latest_per_key(events, keys, order)
    out = latest.filter(~F.coalesce(is_delete, F.lit(False)))
    return out.drop(*(drop_cols or []))


def scd2(events: DataFrame, keys: list[str], seq: str, is_delete: Column,
         valid_from: str = "valid_from", valid_to: str = "valid_to",
         tie_order: list[str] | None = None, bucket: Column | None = None) -> DataFrame:
    """One row per non-delete change with a half-open interval [valid_from, valid_to).

    Events are first reduced to one per (key, sequence) -- the greatest ``tie_order`` wins --
    then each interval closes at the key's next change of any kind. A delete closes the
    previous interval and opens none. The current row has a NULL ``valid_to``.

    With ``bucket`` (an expression of the sequence, such as its day) the next change is
    found per (key, bucket) and across bucket boundaries from per-bucket summaries, so a
    key with a large share of the changes does not fall into one task.
    """
    one = latest_per_key(events, keys + [seq], tie_order or [seq]) if tie_order else \
        events.dropDuplicates(keys + [seq])
    flagged = one.withColumn("__del", F.coalesce(is_delete, F.lit(False)))
    if bucket is not None:
        from lakeworks.operators.joins import next_in_sequence
        with_next = next_in_sequence(flagged, keys, seq, valid_to, bucket).withColumn(valid_from, F.col(seq))
    else:
        w = Window.partitionBy(*keys).orderBy(F.col(seq))
        with_next = (flagged.withColumn(valid_to, F.lead(F.col(seq)).over(w))
                     .withColumn(valid_from, F.col(seq)))
    return with_next.filter(~F.col("__del")).drop("__del")
