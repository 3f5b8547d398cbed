"""Versioned table history kept as ordinary data.

A history table holds the change rows of a keyed table: ``_commit_version``,
``_change_type`` ('insert', 'update', 'delete'), ``_commit_timestamp`` and the row's
columns (the new row, or the last row for a delete). Snapshots, change feeds, restore,
retention and sync are all queries over it, so no storage engine is needed.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

META_COLS = ["_commit_version", "_change_type", "_commit_timestamp"]


def history_from_events(events: DataFrame, keys: list[str], seq: str, version: F.Column,
                        commit_ts: F.Column, is_delete: F.Column, value_cols: list[str]) -> DataFrame:
    """Change rows of the table that folds ``events`` (latest ``seq`` wins) at every version.

    ``version`` maps an event to the first version that includes it. Per key and version only
    the last event counts; each resulting state is compared with the key's state at the
    previous version. One aggregation and one window per key: linear in the events.
    """
    ev = events.withColumn("__v", version).withColumn("__del", F.coalesce(is_delete, F.lit(False)))
    cols = keys + value_cols
    per_version = (ev.groupBy(*keys, "__v")
                   .agg(F.max_by(F.struct(*[F.col(c) for c in value_cols + ["__del"]]), F.col(seq)).alias("__s"))
                   .select(*keys, "__v", *[F.col(f"__s.{c}").alias(c) for c in value_cols],
                           F.col("__s.__del").alias("__del")))
    w = Window.partitionBy(*keys).orderBy("__v")
    prev = per_version.select(
        "*",
        F.lag(F.struct(*[F.col(c) for c in value_cols]), 1).over(w).alias("__prev"),
        F.lag("__del", 1).over(w).alias("__prev_del"))
    was = F.col("__prev").isNotNull() & ~F.coalesce(F.col("__prev_del"), F.lit(True))
    now = ~F.col("__del")
    changed = F.lit(False)
    for c in value_cols:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"__prev.{c}"))
    ctype = (F.when(~was & now, F.lit("insert"))
             .when(was & ~now, F.lit("delete"))
             .when(was & now & changed, F.lit("update")))
    rows = prev.withColumn("_change_type", ctype).filter(F.col("_change_type").isNotNull())
    payload = [F.when(F.col("_change_type") == "delete", F.col(f"__prev.{c}")).otherwise(F.col(c)).alias(c)
               for c in value_cols]
    return rows.withColumn("_commit_timestamp", commit_ts).select(
        *[F.col(k) for k in keys], F.col("__v").cast("long").alias("_commit_version"),
        "_change_type", "_commit_timestamp", *payload)


def last_version(history: DataFrame) -> int:
    return history.agg(F.max("_commit_version")).first()[0]


def snapshot_as_of(history: DataFrame, keys: list[str], version: int) -> DataFrame:
    """The table at ``version``: each key's last change at or before it, unless that change is a delete."""
    value_cols = [c for c in history.columns if c not in keys and c not in META_COLS]
    upto = history.filter(F.col("_commit_version") <= version)
    last = (upto.groupBy(*keys)
            .agg(F.max_by(F.struct(*[F.col(c) for c in ["_change_type"] + value_cols]),
                          F.col("_commit_version")).alias("__r")))
    return (last.filter(F.col("__r._change_type") != "delete")
            .select(*keys, *[F.col(f"__r.{c}").alias(c) for c in value_cols]))


def diff_snapshots(before: DataFrame, after: DataFrame, keys: list[str], version: int,
                   images: bool = True) -> DataFrame:
    """Change rows turning ``before`` into ``after``.

    With ``images`` an update yields 'update_preimage' and 'update_postimage' rows;
    without, a single 'update' row with the new values.
    """
    value_cols = [c for c in after.columns if c not in keys]
    a = before.select(*keys, F.struct(*value_cols).alias("__a"))
    b = after.select(*keys, F.struct(*value_cols).alias("__b"))
    j = a.join(b, keys, "full")
    changed = F.lit(False)
    for c in value_cols:
        changed = changed | ~F.col(f"__a.{c}").eqNullSafe(F.col(f"__b.{c}"))
    has_a, has_b = F.col("__a").isNotNull(), F.col("__b").isNotNull()
    ins = F.struct(F.lit("insert").alias("t"), F.col("__b").alias("r"))
    dele = F.struct(F.lit("delete").alias("t"), F.col("__a").alias("r"))
    if images:
        upd = F.array(F.struct(F.lit("update_preimage").alias("t"), F.col("__a").alias("r")),
                      F.struct(F.lit("update_postimage").alias("t"), F.col("__b").alias("r")))
    else:
        upd = F.array(F.struct(F.lit("update").alias("t"), F.col("__b").alias("r")))
    out = (F.when(has_b & ~has_a, F.array(ins))
           .when(has_a & ~has_b, F.array(dele))
           .when(has_a & has_b & changed, upd))
    rows = j.select(*keys, F.explode(out).alias("__c"))
    return rows.select(*keys, F.col("__c.t").alias("_change_type"),
                       F.lit(version).cast("long").alias("_commit_version"),
                       *[F.col(f"__c.r.{c}").alias(c) for c in value_cols])


def email_audit(history: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Old and new value of ``col`` for each update row where it changed (NULL-safe)."""
    w = Window.partitionBy(*keys).orderBy("_commit_version")
    prev = history.select(*keys, "_commit_version", "_change_type", col,
                          F.lag(col).over(w).alias("__old"))
    return (prev.filter((F.col("_change_type") == "update") & ~F.col("__old").eqNullSafe(F.col(col)))
            .select(*keys, "_commit_version", F.col("__old").alias(f"old_{col}"), F.col(col).alias(f"new_{col}")))


def summarize(history: DataFrame) -> DataFrame:
    """Inserted, updated and deleted counts per version, and the row count after it."""
    per = history.groupBy("_commit_version").agg(
        F.count_if(F.col("_change_type") == "insert").alias("inserted"),
        F.count_if(F.col("_change_type") == "update").alias("updated"),
        F.count_if(F.col("_change_type") == "delete").alias("deleted"))
    # One row per version remains here, so this ordered running sum is over a small table.
    w = Window.orderBy("_commit_version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.withColumn("rows_after", F.sum(F.col("inserted") - F.col("deleted")).over(w))


def retain(history: DataFrame, keys: list[str], horizon: int, dry_run: bool = False) -> DataFrame:
    """Keep each key's live state at ``horizon`` plus every later change; a dry run returns what would go."""
    w = Window.partitionBy(*keys)
    old = history.filter(F.col("_commit_version") <= horizon)
    latest_old = old.withColumn("__mx", F.max("_commit_version").over(w))
    keep_old = latest_old.filter((F.col("_commit_version") == F.col("__mx"))
                                 & (F.col("_change_type") != "delete")).drop("__mx")
    if dry_run:
        return old.exceptAll(keep_old)
    return keep_old.unionByName(history.filter(F.col("_commit_version") > horizon))


def apply_changes(table: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Apply change rows (in version order) to a copy of the table: the key's last change decides."""
    value_cols = table.columns
    last = (changes.groupBy(*keys)
            .agg(F.max_by(F.struct(*[F.col(c) for c in ["_change_type"] + [v for v in value_cols if v not in keys]]),
                          F.col("_commit_version")).alias("__r")))
    upserts = (last.filter(F.col("__r._change_type") != "delete")
               .select(*keys, *[F.col(f"__r.{c}").alias(c) for c in value_cols if c not in keys]))
    return (table.join(last.select(*keys), keys, "left_anti").unionByName(upserts.select(*value_cols)))


def write_sync_state(spark: SparkSession, path: str, version: int) -> None:
    spark.createDataFrame([(json.dumps({"version": version}),)], "state STRING") \
        .coalesce(1).write.mode("overwrite").text(path)


def read_sync_state(spark: SparkSession, path: str) -> int:
    return json.loads(spark.read.text(path).first()[0])["version"]
