"""Expectations: named SQL rules that keep, drop or fail rows, quarantine flags and rule counts.

A rule passes only when its predicate is TRUE; a NULL result fails. Every rule is
counted on the whole input, independently of the others, in one aggregate.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Rule:
    name: str
    condition: str
    action: str = "drop"  # "warn" keeps the row, "drop" removes it, "fail" aborts the load


class ExpectationFailed(Exception):
    """Raised before any write when a rule with action 'fail' is broken."""


def passes(rule: Rule) -> Column:
    return F.coalesce(F.expr(rule.condition), F.lit(False))


def all_pass(rules: list[Rule]) -> Column:
    """TRUE exactly when every rule is TRUE (NULL counts as failing): for flags and counts."""
    cond = F.lit(True)
    for r in rules:
        cond = cond & passes(r)
    return cond


def keep_passing(rules: list[Rule]) -> Column:
    """Filter condition keeping rows where every rule is TRUE.

    A filter already drops rows whose condition is NULL, so the bare predicates are used;
    unlike a NULL-safe wrapper, they can be pushed into the Parquet scan.
    """
    cond = None
    for r in rules:
        e = F.expr(r.condition)
        cond = e if cond is None else cond & e
    return cond if cond is not None else F.lit(True)


def rule_counts(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule: rule, passed_records, failed_records (a single pass over ``df``)."""
    aggs = []
    for i, r in enumerate(rules):
        aggs.append(F.count_if(passes(r)).alias(f"p{i}"))
    aggs.append(F.count(F.lit(1)).alias("n"))
    one = df.agg(*aggs)
    stacked = [F.struct(F.lit(r.name).alias("rule"), F.col(f"p{i}").alias("passed_records"),
                        (F.col("n") - F.col(f"p{i}")).alias("failed_records"))
               for i, r in enumerate(rules)]
    return one.select(F.explode(F.array(*stacked)).alias("r")).select("r.*")


def failed_rule_names(rules: list[Rule]) -> Column:
    """Sorted array of the names of the rules the row breaks."""
    flags = [F.when(~passes(r), F.lit(r.name)) for r in rules]
    return F.sort_array(F.filter(F.array(*flags), lambda x: x.isNotNull()))


def apply_expectations(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Drop rows breaking a 'drop' rule; 'warn' rules keep rows; 'fail' rules raise first."""
    fail_rules = [r for r in rules if r.action == "fail"]
    if fail_rules:
        check_or_raise(df, fail_rules)
    drop_rules = [r for r in rules if r.action == "drop"]
    return df.filter(keep_passing(drop_rules)) if drop_rules else df


def check_or_raise(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Count violations of ``rules``; raise naming the broken rules when any count is positive."""
    counts = rule_counts(df, rules).select("rule", F.col("failed_records").alias("failed_rows"))
    rows = counts.collect()  # one row per rule: bounded
    broken = [f"{r['rule']} ({r['failed_rows']} rows)" for r in rows if r["failed_rows"] > 0]
    if broken:
        raise ExpectationFailed("expectation violated: " + ", ".join(broken))
    return counts


def rules_from_table(rule_table: DataFrame, topic: str, tag: str | None = None) -> list[Rule]:
    """Read a topic's rules (name, condition, tag, topic) from a rule table; a topic without rules is an error."""
    selected = rule_table.filter(F.col("topic") == topic)
    if tag is not None:
        selected = selected.filter(F.col("tag") == tag)
    rows = selected.select("name", "condition").orderBy("name").collect()  # rule tables are small
    if not rows:
        raise ValueError(f"no rules stored for topic {topic!r}")
    return [Rule(r["name"], r["condition"]) for r in rows]


RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("run_time", T.TimestampType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("passed_records", T.LongType()),
    T.StructField("failed_records", T.LongType()),
    T.StructField("inputs", T.ArrayType(T.StringType())),
    T.StructField("user", T.StringType()),
    T.StructField("action", T.StringType()),
])


def new_run_id() -> str:
    return uuid.uuid4().hex


def append_rule_counts(counts: DataFrame, log_path: str, run_id: str, dataset: str,
                       inputs: list[str], user: str | None = None, run_time: _dt.datetime | None = None,
                       action: str = "validate") -> None:
    """Append one run's rule counts to the run-log table at ``log_path``.

    The log also names the run's inputs, what it did with the data set, and who ran it: the session's
    user, unless another is given.
    """
    when = run_time or _dt.datetime.now(_dt.timezone.utc)
    (counts.select(
        F.lit(run_id).alias("run_id"),
        F.lit(when).cast("timestamp").alias("run_time"),
        F.lit(dataset).alias("dataset"),
        F.lit("flow_progress").alias("event"),
        F.col("rule"),
        F.col("passed_records").cast("long"),
        F.col("failed_records").cast("long"),
        F.array(*[F.lit(i) for i in inputs]).alias("inputs"),
        F.lit(user or counts.sparkSession.sparkContext.sparkUser()).alias("user"),
        F.lit(action).alias("action"))
     .write.mode("append").parquet(log_path))


def read_run_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(log_path)


def latest_rule_counts(run_log: DataFrame) -> DataFrame:
    """Passed and failed counts per dataset and rule for each dataset's latest run."""
    latest = (run_log.filter(F.col("event") == "flow_progress")
              .groupBy("dataset").agg(F.max_by("run_id", "run_time").alias("run_id")))
    return (run_log.join(latest, ["dataset", "run_id"])
            .groupBy("dataset", "rule")
            .agg(F.sum("passed_records").alias("passed_records"),
                 F.sum("failed_records").alias("failed_records")))
