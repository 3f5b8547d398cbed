"""Stream-stream pairing of workout messages and streaming payload deduplication over landed files."""

from __future__ import annotations

from conftest import assert_same_rows, rows_of_spark
from pyspark.sql import functions as F

from lakeworks.plans import documents, tracker
from lakeworks.sources.tables import read_table
from lakeworks.streaming.joins import pair_sessions_stream
from lakeworks.streaming.runner import run_available, table_stream


def test_inner_pairs_equal_batch_pairs(spark, odd, tmp_path):
    stream = tracker.workout_rows(table_stream(spark, odd, "tracker_log"))
    out = str(tmp_path / "pairs")
    run_available(pair_sessions_stream(stream), str(tmp_path / "ckpt"), fmt="parquet", path=out)
    got = spark.read.parquet(out).select("user_id", "session_id", "start_time", "end_time")
    w = tracker.workout_rows(read_table(spark, odd, "tracker_log")).filter(
        "user_id IS NOT NULL AND session_id IS NOT NULL AND time IS NOT NULL")
    s = w.filter("action = 'start'").alias("s")
    e = w.filter("action = 'stop'").alias("e")
    want = s.join(e, (F.col("s.user_id") == F.col("e.user_id")) & (F.col("s.session_id") == F.col("e.session_id"))
                  & (F.col("e.time") >= F.col("s.time"))
                  & (F.col("e.time") <= F.col("s.time") + F.expr("INTERVAL 1 day"))).select(
        "s.user_id", "s.session_id", F.col("s.time").alias("start_time"), F.col("e.time").alias("end_time"))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_left_pairs_emit_open_sessions_after_the_watermark(spark, odd, tmp_path):
    landing = tmp_path / "landing"
    log = read_table(spark, odd, "tracker_log")
    log.write.parquet(str(landing / "tracker_log.parquet"))
    # A made-up start message far in the future moves the watermark past every real session.
    sentinel = spark.createDataFrame(
        [(None, bytearray(b'{"user_id":1,"workout_id":1,"timestamp":1893456000.0,"action":"start","session_id":1}'),
          "workout", 0, 10 ** 9, 1893456000000)], log.schema)
    stream = tracker.workout_rows(table_stream(spark, str(landing), "tracker_log", max_files_per_trigger=1))
    out, ckpt = str(tmp_path / "pairs"), str(tmp_path / "ckpt")
    run_available(pair_sessions_stream(stream, how="left"), ckpt, fmt="parquet", path=out)
    sentinel.write.mode("append").parquet(str(landing / "tracker_log.parquet"))
    run_available(pair_sessions_stream(table_stream(spark, str(landing), "tracker_log").transform(tracker.workout_rows),
                                       how="left"), ckpt, fmt="parquet", path=out)
    got = spark.read.parquet(out)
    opened = got.filter("in_progress").select("user_id", "session_id").distinct().count()
    assert opened > 0
    assert got.filter("NOT in_progress").count() > 0


def test_the_earliest_delivery_of_a_payload_wins_even_if_it_arrives_last(spark, odd, tmp_path):
    log = read_table(spark, odd, "tracker_log")
    landing, target = tmp_path / "landing" / "tracker_log.parquet", str(tmp_path / "payloads")
    middle = log.selectExpr("percentile_approx(timestamp, 0.5) m").first()["m"]
    for part in (F.col("timestamp") > middle, F.col("timestamp") <= middle):  # later messages land first
        log.filter(part).write.mode("append").parquet(str(landing))
        found = tracker.user_info_payload_dedup(spark, str(tmp_path / "landing"), target)
    assert_same_rows(found, odd, tracker.USER_INFO_PAYLOAD_DEDUP_SQL)


def test_chunker_is_callable_from_sql(spark):
    documents.register_sql_udfs(spark)
    # made-up text for the test
    got = spark.sql("SELECT size(chunk_document('One two. Three four five.')) AS n").first()["n"]
    assert got == 1
