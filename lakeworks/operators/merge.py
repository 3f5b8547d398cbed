"""MERGE semantics over plain tables: upsert, ordered conditional clauses, insert-only, changed-only.

Every merge returns the new table state as a DataFrame; writing it is the caller's step.
NULL keys never match. A side's presence is tracked with a marker column because keys
themselves may be NULL.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MergeConflict(Exception):
    """Several source rows would change the same target row, or source keys repeat."""


def assert_unique_keys(df: DataFrame, keys: list[str], what: str = "source") -> None:
    """Raise when any key value occurs in more than one row (checked with one aggregation)."""
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise MergeConflict(f"{what} keys are not unique, e.g. {dup[0].asDict()}")


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Matched rows take every source value; unmatched source rows are inserted; the rest stay."""
    assert_unique_keys(source, keys)
    src = source.select(*target.columns)
    return target.join(src.select(*keys), keys, "left_anti").unionByName(src)


def merge_insert_only(target: DataFrame, source: DataFrame, keys: list[str],
                      condition: Column | None = None) -> DataFrame:
    """Append source rows whose key is not in the target yet (optionally only those meeting ``condition``)."""
    src = source.select(*target.columns)
    if condition is not None:
        src = src.filter(condition)
    return target.unionByName(src.join(target.select(*keys), keys, "left_anti"))


def differs(cols: list[str], left: str = "t", right: str = "s") -> Column:
    """True when any column differs, NULL-safe (a change to or from NULL counts)."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


@dataclass
class Clause:
    """One WHEN clause. ``kind`` is 'matched' or 'not_matched'; ``action`` is 'update', 'delete' or 'insert'.

    Conditions and assignments refer to the target as ``t.<col>`` and the source as ``s.<col>``.
    An update without assignments copies every source value.
    """
    kind: str
    action: str
    condition: Column | None = None
    assignments: dict[str, Column] = field(default_factory=dict)


def merge_clauses(target: DataFrame, source: DataFrame, keys: list[str], clauses: list[Clause],
                  with_action: bool = False) -> DataFrame:
    """Ordered conditional MERGE: for each row the first clause whose condition holds wins.

    A full outer join pairs target and source rows by key; one CASE picks the action.
    Assignments read pre-merge values. Raises when two source rows match one target row.
    With ``with_action`` the result carries ``__action`` ('update', 'insert', 'keep').
    """
    cols = target.columns
    t = target.select(*[F.col(c) for c in cols], F.lit(True).alias("__t_present"))
    s = source.select(*[F.col(c) for c in source.columns], F.lit(True).alias("__s_present"))
    multi = (s.filter(F.struct(*keys).isNotNull()).groupBy(*keys).count().filter(F.col("count") > 1)
             .join(t.select(*keys), keys, "left_semi").limit(1).collect())
    if multi:
        raise MergeConflict(f"several source rows match one target row: {multi[0].asDict()}")
    cond = None
    for k in keys:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    j = t.alias("t").join(s.alias("s"), cond, "full")
    matched = F.col("t.__t_present").isNotNull() & F.col("s.__s_present").isNotNull()
    only_s = F.col("t.__t_present").isNull()
    action = None
    for i, cl in enumerate(clauses):
        side = matched if cl.kind == "matched" else only_s
        test = side if cl.condition is None else side & F.coalesce(cl.condition, F.lit(False))
        action = F.when(test, F.lit(i)) if action is None else action.when(test, F.lit(i))
    j = j.withColumn("__clause", action if action is not None else F.lit(None).cast("int"))
    out_cols = {}
    for c in cols:
        expr = F.col(f"t.{c}")
        for i, cl in enumerate(clauses):
            if cl.action == "update":
                val = cl.assignments.get(c, F.col(f"s.{c}") if not cl.assignments else F.col(f"t.{c}"))
                expr = F.when(F.col("__clause") == i, val).otherwise(expr)
            elif cl.action == "insert":
                val = cl.assignments.get(c, F.col(f"s.{c}"))
                expr = F.when(F.col("__clause") == i, val).otherwise(expr)
        out_cols[c] = expr.alias(c)
    deletes = [i for i, cl in enumerate(clauses) if cl.action == "delete"]
    inserts = [i for i, cl in enumerate(clauses) if cl.action == "insert"]
    keep = (F.col("t.__t_present").isNotNull()
            & ~F.coalesce(F.col("__clause").isin(deletes), F.lit(False))) if deletes else \
        F.col("t.__t_present").isNotNull()
    keep = keep | (only_s & F.coalesce(F.col("__clause").isin(inserts), F.lit(False))) if inserts else keep
    acts = F.lit("keep")
    for i, cl in enumerate(clauses):
        acts = F.when(F.col("__clause") == i, F.lit(cl.action)).otherwise(acts)
    extra = [acts.alias("__action")] if with_action else []
    return j.filter(keep).select(*out_cols.values(), *extra)


def merge_changed_only(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Rows a changed-only merge writes: matched rows whose values differ, and new rows, with ``action``."""
    value_cols = [c for c in target.columns if c not in keys]
    clauses = [Clause("matched", "update", differs(value_cols)), Clause("not_matched", "insert")]
    merged = merge_clauses(target, source.select(*target.columns), keys, clauses, with_action=True)
    return (merged.filter(F.col("__action").isin("update", "insert"))
            .withColumnRenamed("__action", "action"))


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """UPDATE ... SET ... WHERE: assign expressions on rows where ``condition`` is TRUE (NULL leaves the row)."""
    hit = F.coalesce(condition, F.lit(False))
    return df.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
                       for c in df.columns])


def delete_where(df: DataFrame, condition: Column | None = None) -> DataFrame:
    """DELETE ... WHERE: drop rows where ``condition`` is TRUE; a NULL condition keeps the row."""
    if condition is None:
        return df.limit(0)
    return df.filter(~F.coalesce(condition, F.lit(False)))
