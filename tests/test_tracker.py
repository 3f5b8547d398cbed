"""Tracker jobs against their DuckDB reference statements, on sf0.01 and on the odd tables."""

from __future__ import annotations

import hashlib

import pytest
from conftest import assert_same_rows, rows_of_spark, rows_of_sql
from pyspark.sql import functions as F

from lakeworks.plans import tracker

CASES = [
    (tracker.bpm_topic_parse, tracker.BPM_TOPIC_PARSE_SQL),
    (tracker.workout_topic_parse, tracker.WORKOUT_TOPIC_PARSE_SQL),
    (tracker.user_info_topic_parse, tracker.USER_INFO_TOPIC_PARSE_SQL),
    (tracker.device_heartrate_average, tracker.DEVICE_HEARTRATE_AVERAGE_SQL),
    (tracker.bpm_quarantine, tracker.BPM_QUARANTINE_SQL),
    (tracker.workout_sessions, tracker.WORKOUT_SESSIONS_SQL),
    (tracker.workout_bpm, tracker.WORKOUT_BPM_SQL),
    (tracker.bpm_daily_avg, tracker.BPM_DAILY_AVG_SQL),
    (tracker.tracker_users_scd1, tracker.TRACKER_USERS_SCD1_SQL),
    (tracker.tracker_users_scd2, tracker.TRACKER_USERS_SCD2_SQL),
    (tracker.user_pii_lookup, tracker.USER_PII_LOOKUP_SQL),
    (tracker.user_age_bins, tracker.USER_AGE_BINS_SQL),
    (tracker.erasure_requests, tracker.ERASURE_REQUESTS_SQL),
    (tracker.user_info_payload_dedup, tracker.USER_INFO_PAYLOAD_DEDUP_SQL),
    (tracker.workout_device_enrich, tracker.WORKOUT_DEVICE_ENRICH_SQL),
    (tracker.profile_as_of_workout, tracker.PROFILE_AS_OF_WORKOUT_SQL),
    (tracker.tracker_bronze_ingest, tracker.TRACKER_BRONZE_INGEST_SQL),
    (tracker.tracker_rule_quarantine, tracker.TRACKER_RULE_QUARANTINE_SQL),
    (tracker.workouts_quarantine, tracker.WORKOUTS_QUARANTINE_SQL),
    (tracker.workout_bpm_summary, tracker.WORKOUT_BPM_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, sql)


def test_silver_keys_and_flags(spark, odd):
    got = tracker.bpm_silver(spark, odd)
    assert rows_of_spark(got.select("device_id", "time")) == rows_of_sql(odd, tracker.BPM_SILVER_KEYS_SQL)
    bad = got.filter("(heartrate <= 0) <> (bpm_check = 'Negative BPM')").count()
    assert bad == 0


def test_quarantine_and_valid_cover_input_once(spark, odd):
    bpm = tracker.bpm_topic_parse(spark, odd)
    valid = tracker.bpm_valid(bpm).count()
    assert valid + tracker.bpm_quarantine(spark, odd).count() == bpm.count()


def test_erasure_removes_every_subject(spark, odd, tmp_path):
    closed = tracker.erasure_propagate(spark, odd, out_dir=str(tmp_path))
    assert closed.filter("status <> 'deleted'").count() == 0
    reqs = {r[0] for r in tracker.erasure_requests(spark, odd).select("alt_id").collect()}
    for name in ["tracker_users_scd1", "tracker_users_scd2", "user_pii_lookup", "workout_sessions",
                 "workout_bpm", "bpm_daily_avg"]:
        t = spark.read.parquet(f"{tmp_path}/{name}")
        left = t.select(tracker.pseudonym("user_id").alias("a")).distinct().collect()
        assert not ({r[0] for r in left} & reqs), name


def test_erasure_over_repeated_requests_and_devices_without_an_owner(spark, sf001, tmp_path):
    data, out = f"{tmp_path}/data", f"{tmp_path}/out"
    base = sf001.replace("sf0.01", "sf0.001")
    log = spark.read.parquet(f"{base}/tracker_log.parquet")
    deletes = log.filter("topic = 'user_info' AND string(value) LIKE '%delete%'")
    # Made up for the test: a user whom no table holds, and a delete without a user.
    unknown = spark.createDataFrame([('{"user_id": -7, "update_type": "delete", "timestamp": 1700000000}',),
                                     ('{"user_id": null, "update_type": "delete", "timestamp": 1700000000}',)], "text string")
    made = unknown.crossJoin(deletes.limit(1)).withColumn("value", F.col("text").cast("binary")).select(*log.columns)
    log.unionAll(deletes).unionAll(made).write.parquet(f"{data}/tracker_log.parquet")
    registry = spark.read.parquet(f"{base}/device_registry.parquet")
    ownerless = registry.limit(1).withColumns({"device_id": F.lit(-1).cast("long"), "user_id": F.lit(None).cast("long")})
    registry.unionAll(registry).unionAll(ownerless.select(*registry.columns)).write.parquet(f"{data}/device_registry.parquet")

    closed = tracker.erasure_propagate(spark, data, out)
    requests = {r["alt_id"]: r for r in tracker.erasure_requests(spark, data).collect()}
    found = closed.collect()
    assert len(found) == len(requests) > 1 and {r["status"] for r in found} == {"deleted"}
    assert all((r["requested"], r["deadline"]) == (requests[r["alt_id"]]["requested"], requests[r["alt_id"]]["deadline"]) for r in found)
    assert not [f for f in closed.inputFiles() if "tracker_log" in f]  # the log isn't searched for deletes again

    for name, before in tracker.erasure_dependents(spark, data).items():
        subjects = {r["device_id"] for r in registry.collect() if r["user_id"] is not None and pseudonym_of(r["user_id"]) in requests}
        kept = [r for r in before.collect() if not (r["user_id"] is not None and pseudonym_of(r["user_id"]) in requests
                                                    or "device_id" in before.columns and r["device_id"] in subjects)]
        assert sorted(map(str, kept)) == sorted(map(str, spark.read.parquet(f"{out}/{name}").select(*before.columns).collect())), name
    assert spark.read.parquet(f"{out}/user_pii_lookup").filter("user_id IS NULL AND device_id = -1").count() == 1


def pseudonym_of(user: int) -> str:
    return hashlib.sha256(f"{user}{tracker.DEFAULT_SALT}".encode()).hexdigest()


def test_workouts_silver_keys(spark, odd):
    got = tracker.workouts_silver(spark, odd).select("user_id", "time")
    assert rows_of_spark(got) == rows_of_sql(odd, tracker.WORKOUTS_SILVER_KEYS_SQL)


def test_silver_stream_with_watermark_equals_batch(spark, odd, tmp_path):
    """One landed file is one micro-batch, so no row is behind the watermark."""
    from lakeworks.streaming.runner import run_available, table_stream
    stream = tracker.bpm_rows(table_stream(spark, odd, "tracker_log"))
    out = str(tmp_path / "silver")
    run_available(tracker.bpm_silver_rows(stream), str(tmp_path / "ckpt"), fmt="parquet", path=out)
    got = spark.read.parquet(out).select("device_id", "time")
    assert rows_of_spark(got) == rows_of_sql(odd, tracker.BPM_SILVER_KEYS_SQL)
