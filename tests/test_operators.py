"""Operators on small rows built here, including NULL keys, ties, late rows and repeats."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeworks.operators import cdc
from lakeworks.operators.joins import asof_join, interval_join
from lakeworks.operators.keys import add_new_members, assign_surrogate_keys
from lakeworks.operators.merge import Clause, MergeConflict, merge_clauses, merge_insert_only, merge_upsert
from lakeworks.operators.privacy import age_band, mask_all_but_last, pseudonym
from lakeworks.operators.quality import ExpectationFailed, Rule, apply_expectations, failed_rule_names, rule_counts


def T(h, m=0, s=0):
    return dt.datetime(2024, 6, 1, h, m, s)


def test_rule_counts_treat_null_as_failure(spark):
    df = spark.createDataFrame([(1, 5), (None, 5), (3, None), (4, -1)], "a INT, b INT")
    rules = [Rule("a_not_null", "a IS NOT NULL"), Rule("b_positive", "b > 0")]
    got = {r["rule"]: (r["passed_records"], r["failed_records"]) for r in rule_counts(df, rules).collect()}
    assert got == {"a_not_null": (3, 1), "b_positive": (2, 2)}
    assert apply_expectations(df, rules).count() == 1
    names = [r[0] for r in df.select(failed_rule_names(rules)).collect()]
    assert names == [[], ["a_not_null"], ["b_positive"], ["b_positive"]]
    with pytest.raises(ExpectationFailed, match="a_not_null"):
        apply_expectations(df, [Rule("a_not_null", "a IS NOT NULL", "fail")])


def test_merge_clauses_first_true_clause_wins_and_null_keys_never_match(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (None, "n", 0)], "k INT, v STRING, t INT")
    source = spark.createDataFrame([(1, "x", 5), (2, "del", 30), (3, "new", 1), (None, "nn", 9)],
                                   "k INT, v STRING, t INT")
    clauses = [Clause("matched", "delete", F.col("s.v") == "del"),
               Clause("matched", "update", F.col("s.t") > F.col("t.t")),
               Clause("not_matched", "insert")]
    got = sorted(merge_clauses(target, source, ["k"], clauses).collect(), key=lambda r: (r.k is None, r.k or 0, r.v))
    assert [tuple(r) for r in got] == [(1, "a", 10), (3, "new", 1), (None, "n", 0), (None, "nn", 9)]


def test_merge_refuses_two_source_rows_for_one_target_row(spark):
    target = spark.createDataFrame([(1, "a")], "k INT, v STRING")
    source = spark.createDataFrame([(1, "x"), (1, "y")], "k INT, v STRING")
    with pytest.raises(MergeConflict):
        merge_clauses(target, source, ["k"], [Clause("matched", "update")])
    with pytest.raises(MergeConflict):
        merge_upsert(target, source, ["k"])


def test_upsert_and_insert_only_are_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k INT, v STRING")
    source = spark.createDataFrame([(2, "B"), (3, "c")], "k INT, v STRING")
    once = merge_upsert(target, source, ["k"])
    twice = merge_upsert(once, source, ["k"])
    assert sorted(map(tuple, twice.collect())) == [(1, "a"), (2, "B"), (3, "c")]
    ins = merge_insert_only(merge_insert_only(target, source, ["k"]), source, ["k"])
    assert sorted(map(tuple, ins.collect())) == [(1, "a"), (2, "b"), (3, "c")]


def test_scd1_out_of_order_delete_is_not_revived(spark):
    ev = spark.createDataFrame([(1, "NEW", 1, "a"), (1, "DELETE", 5, None), (1, "UPDATE", 3, "late"),
                                (2, "NEW", 1, "b"), (2, "NEW", 1, "b")], "id INT, op STRING, ts INT, v STRING")
    cur = cdc.scd1(ev, ["id"], ["ts"], F.col("op") == "DELETE")
    assert [tuple(r) for r in cur.select("id", "v").collect()] == [(2, "b")]


def test_scd2_intervals_split_by_late_events(spark):
    ev = spark.createDataFrame([(1, "NEW", 1, "a"), (1, "UPDATE", 9, "c"), (1, "UPDATE", 5, "b"),
                                (1, "DELETE", 12, None), (1, "NEW", 20, "d")], "id INT, op STRING, ts INT, v STRING")
    rows = cdc.scd2(ev, ["id"], "ts", F.col("op") == "DELETE").select("v", "valid_from", "valid_to")
    assert sorted(map(tuple, rows.collect()), key=lambda r: r[1]) == [
        ("a", 1, 5), ("b", 5, 9), ("c", 9, 12), ("d", 20, None)]


def test_interval_join_matches_brute_force(spark):
    pts = spark.createDataFrame([(1, T(1)), (1, T(2)), (1, T(3, 30)), (1, T(5)), (2, T(2)), (3, T(2))],
                                "u INT, t TIMESTAMP")
    ivs = spark.createDataFrame([(1, "s1", T(1), T(2)), (1, "s2", T(1, 30), T(6)), (2, "s3", T(3), T(4)),
                                 (3, "open", T(1), None)], "u INT, sid STRING, a TIMESTAMP, b TIMESTAMP")
    got = interval_join(pts, ivs, "u", "t", "a", "b", bucket_seconds=1800).select("p.u", "p.t", "i.sid")
    brute = pts.alias("p").join(ivs.alias("i"), (F.col("p.u") == F.col("i.u"))
                                & F.col("p.t").between(F.col("i.a"), F.col("i.b"))).select("p.u", "p.t", "i.sid")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, brute.collect()))


def test_asof_join_takes_latest_row_at_or_before(spark):
    left = spark.createDataFrame([(1, 5), (1, 10), (2, 1), (3, 7)], "k INT, t INT")
    right = spark.createDataFrame([(1, 5, "a"), (1, 8, "b"), (2, 3, "c"), (3, 7, "d"), (3, 7, "d")],
                                  "k INT, rt INT, v STRING")
    got = asof_join(left, right, "k", "t", "rt", ["v"])
    assert sorted(map(tuple, got.collect())) == [(1, 5, "a"), (1, 10, "b"), (2, 1, None), (3, 7, "d")]


def test_surrogate_keys_unique_above_existing(spark):
    rows = spark.range(0, 500).select(F.col("id").cast("string").alias("nk"))
    keyed = assign_surrogate_keys(rows, ["nk"], "sk", start_after=100, buckets=7)
    keys = [r[0] for r in keyed.select("sk").collect()]
    assert len(set(keys)) == 500 and min(keys) == 101 and max(keys) == 600
    grown = add_new_members(keyed, spark.range(450, 520).select(F.col("id").cast("string").alias("nk")), ["nk"], "sk")
    again = dict(grown.select("nk", "sk").collect())
    assert all(again[r["nk"]] == r["sk"] for r in keyed.collect())
    assert len(again) == 520 and min(v for k, v in again.items() if int(k) >= 500) > 600


def test_privacy_helpers(spark):
    df = spark.createDataFrame([("ab",), ("abcdef",), (None,)], "e STRING")
    assert [r[0] for r in df.select(mask_all_but_last("e")).collect()] == ["ab", "****ef", None]
    ages = spark.createDataFrame([(dt.date(2006, 9, 2),), (dt.date(2006, 9, 1),), (dt.date(1920, 1, 1),), (None,)],
                                 "dob DATE")
    got = [r[0] for r in ages.select(age_band("dob", F.lit(dt.date(2024, 9, 1)))).collect()]
    assert got == ["under 18", "18-25", "95+", "invalid age"]
    h = spark.createDataFrame([(1,)], "id BIGINT").select(pseudonym("id", "s")).first()[0]
    import hashlib
    assert h == hashlib.sha256(b"1s").hexdigest()


def test_bucketed_forms_equal_per_key_windows_on_a_hot_key(spark):
    """One key holds most rows, spread over many time buckets; results equal the plain forms."""
    from lakeworks.operators.joins import asof_join_bucketed, next_in_sequence
    rows = [(1, T(h % 24, (h * 7) % 60), "NEW" if h == 0 else ("DELETE" if h % 17 == 0 else "UPDATE"), f"v{h}")
            for h in range(0, 200)]
    rows = [(k, dt.datetime(2024, 6, 1) + dt.timedelta(hours=3 * i), op, v) for i, (k, _, op, v) in enumerate(rows)]
    rows += [(2, T(5), "NEW", "x"), (2, T(5), "NEW", "x")]
    ev = spark.createDataFrame(rows, "id INT, ts TIMESTAMP, op STRING, v STRING")
    day = F.floor(F.unix_micros("ts") / F.lit(86_400_000_000))
    plain = cdc.scd2(ev, ["id"], "ts", F.col("op") == "DELETE")
    split = cdc.scd2(ev, ["id"], "ts", F.col("op") == "DELETE", bucket=day)
    assert sorted(map(tuple, plain.select("id", "v", "valid_from", "valid_to").collect())) == \
        sorted(map(tuple, split.select("id", "v", "valid_from", "valid_to").collect()))
    nxt = next_in_sequence(ev.dropDuplicates(["id", "ts"]), ["id"], "ts", "n", day)
    assert nxt.filter("n IS NOT NULL AND n <= ts").count() == 0
    left = spark.createDataFrame([(1, dt.datetime(2024, 6, 1) + dt.timedelta(hours=5 * i)) for i in range(120)]
                                 + [(2, T(4)), (3, T(1))], "id INT, t TIMESTAMP")
    right = ev.select("id", "ts", "v")
    a = asof_join(left, right, "id", "t", "ts", ["v"])
    b = asof_join_bucketed(left, right, "id", "t", "ts", ["v"], bucket_seconds=7200)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
