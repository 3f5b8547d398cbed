"""Jobs that keep state must give the same result when they run again over the same folders."""

from __future__ import annotations

import pytest

from lakeworks.plans import churn, customers, documents, orders, tracker
from lakeworks.sources.files import load_new_files
from lakeworks.streaming import drift
from pyspark.sql import types as T


@pytest.fixture(scope="module")
def base(sf001) -> str:
    return sf001.replace("sf0.01", "sf0.001")


def rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job, folder", [
    (customers.customer_history, "history_dir"), (customers.customer_change_stream, "history_dir"),
    (customers.table_sync, "copy_dir"), (churn.churn_score_batch, "model_dir"), (documents.vector_sync, "index_dir")])
def test_second_run_changes_nothing(spark, base, tmp_path, job, folder):
    first = rows(job(spark, base, **{folder: str(tmp_path)}))
    assert first and rows(job(spark, base, **{folder: str(tmp_path)})) == first


def land(spark, base, table, folder, part) -> None:
    """Add a part of a table to a landed copy of it."""
    spark.read.parquet(f"{base}/{table}.parquet").filter(part).write.mode("append").parquet(f"{folder}/{table}.parquet")


def test_readings_landed_in_two_drops(spark, base, tmp_path):
    data, state = f"{tmp_path}/data", f"{tmp_path}/state"
    land(spark, base, "device_registry", data, "true")
    for part in ("offset % 2 = 0", "offset % 2 = 1"):
        land(spark, base, "tracker_log", data, part)
        found = rows(tracker.workout_bpm(spark, data, state))
    assert found == rows(tracker.workout_bpm(spark, base))


def test_daily_orders_show_the_current_name(spark, base, tmp_path):
    data, state = f"{tmp_path}/data", f"{tmp_path}/state"
    for part in ("timestamp % 2 = 0", "timestamp % 2 = 1"):
        land(spark, base, "customer_cdc", data, part)
        land(spark, base, "shop_orders", data, part.replace("timestamp", "order_timestamp"))
        found = rows(orders.orders_daily_customer(spark, data, state))
    assert found == rows(orders.orders_daily_customer(spark, base))


def test_each_restore_adds_a_version(spark, base, tmp_path):
    at_30 = rows(customers.snapshot_restore(spark, base, 30, str(tmp_path)))
    at_40 = rows(customers.snapshot_restore(spark, base, 40, str(tmp_path)))
    assert at_30 != at_40
    commits = spark.read.parquet(f"{tmp_path}/commits").select("version").collect()
    assert len({r[0] for r in commits}) == 2


def test_days_after_a_restore_change_the_restored_table(spark, base, tmp_path):
    data, history = f"{tmp_path}/data", f"{tmp_path}/history"
    day = customers.HISTORY_EPOCH + 80 * customers.DAY
    land(spark, base, "customer_cdc", data, f"timestamp < {day}")
    restored = {r["customer_id"]: r for r in customers.snapshot_restore(spark, data, 30, history).collect()}
    feed = spark.read.parquet(f"{data}/customer_cdc.parquet")
    # Made-up changes of the next day: a new customer, a known one, and one that leaves.
    known, leaving = sorted(restored)[:2]
    new = [(-5, "NEW", "New Person", "new@example.com"), (known, "UPDATE", "Other Name", "other@example.com"), (leaving, "DELETE", None, None)]
    rows = spark.createDataFrame([(i, op, day + 60, name, mail, "1 Road", "Town", "CA", "1") for i, op, name, mail in new],
                                 "customer_id long, operation string, timestamp long, name string, email string, address string, "
                                 "city string, state string, zip_code string")
    rows.select(*feed.columns).write.mode("append").parquet(f"{data}/customer_cdc.parquet")
    found = {r["customer_id"]: r for r in customers.bring_up_to_date(spark, data, history).collect()}
    assert found.keys() == restored.keys() - {leaving} | {-5}
    assert found[-5]["name"] == "New Person" and found[known]["name"] == "Other Name"
    assert all(found[i] == restored[i] for i in restored.keys() - {known, leaving})
    versions = spark.read.parquet(f"{history}/changes").groupBy("_commit_version").agg({"_change_type": "collect_set"}).collect()
    assert sorted(dict(map(tuple, versions))[max(r[0] for r in versions)]) == ["delete", "insert", "update"]


@pytest.mark.parametrize(("job", "folder"), [(churn.churn_score_batch, "model_dir"), (churn.churn_score_raw, "out_dir")])
def test_customers_keep_their_scores_when_others_land(spark, base, tmp_path, job, folder):
    data, state = f"{tmp_path}/data", {folder: f"{tmp_path}/state"}
    land(spark, base, "subscribers", data, "crc32(customerID) % 3 > 0")
    first = {r["customerID"]: r["probability_yes"] for r in job(spark, data, **state).collect()}
    land(spark, base, "subscribers", data, "crc32(customerID) % 3 = 0")
    second = {r["customerID"]: r["probability_yes"] for r in job(spark, data, **state).collect()}
    assert len(second) > len(first) and first.items() <= second.items()


def test_rules_come_from_the_stored_table(spark, base, tmp_path):
    rules = tracker.rule_table(spark, f"{tmp_path}/usual").filter("topic != 'bpm'").collect()
    stricter = [*rules, ("no_reading", "device_id IS NULL AND device_id IS NOT NULL", "validity", "bpm")]
    spark.createDataFrame(stricter, "name STRING, condition STRING, tag STRING, topic STRING").write.parquet(f"{tmp_path}/rules")
    found = tracker.tracker_rule_quarantine(spark, base, f"{tmp_path}/rules").filter("topic = 'bpm'")
    assert {tuple(r["failed_rules"]) for r in found.collect()} == {("no_reading",)}


def test_no_allowed_state_shows_no_customer(spark, base):
    assert customers.customer_safe_extract(spark, base, allowed_states=[]).count() == 0
    assert customers.customer_safe_extract(spark, base).count() > 0


def test_every_erasure_request_is_closed(spark, base):
    assert {r["status"] for r in tracker.erasure_propagate(spark, base).collect()} == {"deleted"}


def test_facts_have_one_row_per_order_line(spark, odd):
    facts = orders.fact_sales_load(spark, odd)
    assert facts.count() == facts.select("order_id", "line").distinct().count()


def test_answers_without_a_question_text(spark, odd):
    assert documents.answer_evaluate(spark, odd).count() > 0


def test_a_file_name_with_special_characters_loads_once(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a b+c%20.json").write_text('{"a": 1}\n')
    loads = [load_new_files(spark, f"{tmp_path}/in", f"{tmp_path}/t", "a long") for _ in range(3)]
    assert [len(x) for x in loads] == [1, 0, 0]


def test_a_malformed_line_is_rescued(spark):
    lines = spark.createDataFrame([('{"a": 1, "b": 2}',), ('{"a": 1',)], "value string")
    found = drift.parse_with_rescue(lines, T.StructType([T.StructField("a", T.LongType())])).collect()
    assert [(r["a"], r["_rescued_data"]) for r in found] == [(1, '{"b":"2"}'), (None, '{"a": 1')]


def test_event_times_keep_their_digits(spark):
    body = '{"user_id": 1, "workout_id": 2, "timestamp": 1717200000.123999999999, "action": "start", "session_id": 3}'
    log = spark.createDataFrame([(body.encode(), "workout")], "value binary, topic string")
    value = tracker.topic_body(log, "workout").select("v.timestamp").first()[0]
    assert str(value) == "1717200000.123999999999"
