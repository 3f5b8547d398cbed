"""Streams over files landed in stages: restarts from the checkpoint neither lose nor repeat rows."""

from __future__ import annotations

from conftest import rows_of_spark
from pyspark.sql import functions as F

from lakeworks.plans import customers, tracker
from lakeworks.sources.tables import read_table
from lakeworks.streaming.pipelines import apply_changes_stream, current_from_log, ingest_log, ingest_log_timed, read_bronze
from lakeworks.streaming.runner import table_stream


def _land(df, folder, parts):
    """Write ``df`` as ``parts`` files, in order of the given column ranges."""
    df.repartitionByRange(parts, "__order").drop("__order").write.mode("append").parquet(folder)


def test_bronze_restart_neither_loses_nor_repeats(spark, odd, tmp_path):
    log = read_table(spark, odd, "tracker_log")
    landing = tmp_path / "landing"
    table = landing / "tracker_log.parquet"
    early = log.filter(F.col("timestamp") < 1720000000000).withColumn("__order", F.col("timestamp"))
    late = log.filter(F.col("timestamp") >= 1720000000000).withColumn("__order", F.col("timestamp"))
    _land(early, str(table), 2)
    cal = read_table(spark, odd, "calendar_parts")
    target, ckpt = str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    ingest_log(spark, str(landing), "tracker_log", cal, target, ckpt, max_files_per_trigger=1)
    assert read_bronze(spark, target).count() == early.count()
    ingest_log(spark, str(landing), "tracker_log", cal, target, ckpt)  # rerun: nothing new
    _land(late, str(table), 2)
    ingest_log(spark, str(landing), "tracker_log", cal, target, ckpt)
    got = read_bronze(spark, target)
    want = tracker.bronze_rows(log, cal)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_cdc_applied_per_batch_equals_batch_fold(spark, odd, tmp_path):
    """Changes land newest first, so older changes arrive in later micro-batches."""
    feed = read_table(spark, odd, "customer_cdc")
    landing = tmp_path / "landing" / "customer_cdc.parquet"
    _land(feed.withColumn("__order", -F.col("timestamp")), str(landing), 4)
    changes = customers.clean_feed(table_stream(spark, str(tmp_path / "landing"), "customer_cdc",
                                                max_files_per_trigger=1))
    log_dir = str(tmp_path / "changes")
    apply_changes_stream(spark, changes, log_dir, str(tmp_path / "ckpt"))
    assert spark.read.parquet(log_dir).select("batch_id").distinct().count() == 4
    cur = current_from_log(spark, log_dir, customers.KEYS, ["timestamp"], F.col("operation") == "DELETE")
    batch = customers.current_rows(customers.clean_feed(feed))
    tied = (customers.clean_feed(feed).groupBy("customer_id", "timestamp")
            .agg(F.count_distinct(F.struct(*feed.columns)).alias("n")).filter("n > 1").select("customer_id"))
    got = cur.select(*customers.KEYS, *customers.VALUE_COLS).join(tied, "customer_id", "left_anti")
    assert rows_of_spark(got) == rows_of_spark(batch.join(tied, "customer_id", "left_anti"))


def test_upsert_per_micro_batch_equals_batch_upsert(spark, sf001, tmp_path):
    from lakeworks.operators import history as hist
    from lakeworks.streaming.pipelines import latest_version, upsert_sink
    from lakeworks.streaming.runner import run_available
    h = customers.customer_history(spark, sf001)
    target = hist.snapshot_as_of(h, customers.KEYS, 30).select(*customers.KEYS, *customers.VALUE_COLS)
    source = hist.snapshot_as_of(h, customers.KEYS, 60).select(*customers.KEYS, *customers.VALUE_COLS)
    target.write.parquet(str(tmp_path / "initial"))
    landing = tmp_path / "landing" / "updates.parquet"
    source.repartitionByRange(3, "customer_id").write.parquet(str(landing))
    stream = table_stream(spark, str(tmp_path / "landing"), "updates", max_files_per_trigger=1)
    run_available(stream, str(tmp_path / "ckpt"), upsert_sink(str(tmp_path / "table"), customers.KEYS,
                                                              str(tmp_path / "initial")))
    got = latest_version(spark, str(tmp_path / "table"))
    assert rows_of_spark(got) == rows_of_spark(customers.customer_upsert(spark, sf001))


def test_raw_scoring_stream_equals_batch(spark, sf001, tmp_path):
    from lakeworks.plans import churn
    batch = churn.churn_score_raw(spark, sf001, out_dir=str(tmp_path / "b"))
    stream = churn.churn_score_raw(spark, sf001, out_dir=str(tmp_path / "s"), stream=True)
    assert rows_of_spark(stream) == rows_of_spark(batch)


def test_change_stream_restart_continues_after_the_last_version(spark, sf001, tmp_path):
    from lakeworks.operators import history as hist
    from lakeworks.streaming.runner import run_available
    h = customers.history_rows(customers.clean_feed(read_table(spark, sf001, "customer_cdc")))
    changes = str(tmp_path / "changes")
    h.write.partitionBy("_commit_version").parquet(changes)
    schema = spark.read.parquet(changes).schema
    stream = spark.readStream.schema(schema).parquet(changes).filter(F.col("_commit_version") >= 40)
    out, ckpt = str(tmp_path / "consumed"), str(tmp_path / "ckpt")
    run_available(stream, ckpt, fmt="parquet", path=out)
    first = spark.read.parquet(out).count()
    latest = hist.last_version(h)
    now = hist.snapshot_as_of(h, customers.KEYS, latest).select(*customers.KEYS, *customers.VALUE_COLS)
    then = hist.snapshot_as_of(h, customers.KEYS, 30).select(*customers.KEYS, *customers.VALUE_COLS)
    restore = hist.diff_snapshots(now, then, customers.KEYS, latest + 1, images=False).withColumn(
        "_commit_timestamp", F.current_timestamp())
    restore.select(*h.columns).write.mode("append").partitionBy("_commit_version").parquet(changes)
    stream = spark.readStream.schema(schema).parquet(changes).filter(F.col("_commit_version") >= 40)
    run_available(stream, ckpt, fmt="parquet", path=out)
    consumed = spark.read.parquet(out)
    assert consumed.count() == first + restore.count()
    assert consumed.groupBy("customer_id", "_commit_version").count().filter("count > 1").count() == 0


def test_enrichment_reads_the_registry_anew_and_does_not_retry(spark, odd, tmp_path):
    base = tmp_path / "base"
    log = read_table(spark, odd, "tracker_log")
    registry = read_table(spark, odd, "device_registry")
    workouts = tracker.workout_rows(log).filter("user_id IS NOT NULL")
    user = workouts.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").first()["user_id"]
    cut = 1720000000000
    log.filter(F.col("timestamp") < cut).write.parquet(str(base / "tracker_log.parquet"))
    registry.filter(F.col("user_id") != user).write.parquet(str(base / "device_registry.parquet"))
    out = str(tmp_path / "enriched")
    tracker.workout_device_enrich(spark, str(base), out_dir=out)
    log.filter(F.col("timestamp") >= cut).write.mode("append").parquet(str(base / "tracker_log.parquet"))
    registry.write.mode("overwrite").parquet(str(tmp_path / "registry_full"))
    spark.read.parquet(str(tmp_path / "registry_full")).write.mode("overwrite").parquet(
        str(base / "device_registry.parquet"))
    got = tracker.workout_device_enrich(spark, str(base), out_dir=out).filter(F.col("user_id") == user)
    late_offsets = (tracker.workout_rows(log.filter(F.col("timestamp") >= cut))
                    .filter(F.col("user_id") == user).select("offset").distinct())
    assert got.count() > 0
    assert got.join(late_offsets, "offset", "left_anti").count() == 0


def test_progress_of_a_timed_ingest_goes_on_after_a_restart(spark, odd, tmp_path):
    log = read_table(spark, odd, "tracker_log")
    landing = str(tmp_path / "landing")
    for n in (3, 0, 2):
        if n:
            log.repartition(n).write.mode("append").parquet(f"{landing}/tracker_log.parquet")
        found = ingest_log_timed(spark, landing, "tracker_log", read_table(spark, odd, "calendar_parts"), str(tmp_path / "bronze"),
                                 "200 milliseconds", max_files_per_trigger=1).orderBy("batch_id").collect()
    assert [r["batch_id"] for r in found] == [0, 1, 2, 3, 4]
    assert sum(r["input_rows"] for r in found) == 2 * log.count() == spark.read.parquet(f"{tmp_path}/bronze/rows").count()
    assert [r["started"] for r in found] == sorted(r["started"] for r in found) and all(r["duration_ms"] >= 0 for r in found)


def test_later_batches_are_added_to_the_latest_changes(spark, tmp_path):
    log = str(tmp_path / "changes")
    land = lambda batch, *rows: spark.createDataFrame(list(rows), "id int, at int, gone boolean").write.parquet(f"{log}/batch_id={batch}")
    current = lambda: rows_of_spark(current_from_log(spark, log, ["id"], ["at"], F.col("gone"), ["gone"]))
    land(0, (1, 5, False), (2, 5, True), (3, 5, False))
    assert current() == current() == [(1, 5), (3, 5)]
    land(1, (2, 4, False), (3, 6, True), (1, 3, False), (4, 1, None))
    assert current() == [(1, 5), (4, 1)]
