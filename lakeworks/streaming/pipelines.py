"""Incremental pipelines: each step is a checkpointed stream over the files of the step before.

- bronze ingestion of the multiplexed log with a declared envelope schema;
- change application per micro-batch into an append-only change log, folded with its delete
  markers, so that a late change can never revive a deleted key;
- bronze, silver and gold order tables, each its own query and checkpoint;
- stream-to-table joins that re-read the newest dimension in every micro-batch.

A replayed micro-batch rewrites the folder named by its batch id, so restarts neither
lose nor repeat rows.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.operators import cdc
from lakeworks.sources.files import exists, list_files, point_to, pointed_to
from lakeworks.sources.parts import PartedTable
from lakeworks.streaming.runner import run_available, run_timed, table_stream

# ---------------------------------------------------------------- bronze ingestion of the log

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.LongType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.LongType()),
])
BRONZE_SCHEMA = T.StructType(ENVELOPE_SCHEMA.fields + [
    T.StructField("date", T.DateType()), T.StructField("week_part", T.StringType())])


def ingest_log(spark: SparkSession, landing_dir: str, table: str, calendar: DataFrame, target: str,
               checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Stream landed log files (declared schema, nothing inferred) into a bronze table partitioned by topic and week."""
    from lakeworks.plans.tracker import bronze_rows
    stream = table_stream(spark, landing_dir, table, ENVELOPE_SCHEMA, max_files_per_trigger)
    run_available(bronze_rows(stream, calendar), checkpoint, fmt="parquet", path=target,
                  partition_by=["topic", "week_part"])


PROGRESS_SCHEMA = "batch_id BIGINT, started TIMESTAMP, duration_ms BIGINT, input_rows BIGINT"


def ingest_log_timed(spark: SparkSession, landing_dir: str, table: str, calendar: DataFrame, target: str, interval: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed log files into bronze, one micro-batch per ``interval``, and return the progress table.

    Each micro-batch stores when it began, how long it took and how many rows it read before the
    stream counts it as done. One that is repeated after a restart writes its files and its progress
    again, so both hold every row once, and numbering goes on where it stopped.
    """
    from lakeworks.plans.tracker import bronze_rows

    def sink(batch: DataFrame, batch_id: int) -> None:
        started, clock = time.time(), time.monotonic()
        (bronze_rows(batch, calendar).write.mode("overwrite").partitionBy("topic", "week_part").parquet(f"{target}/rows/batch_id={batch_id}"))
        rows = batch.count()  # from the files' footers
        done = (batch_id, dt.datetime.fromtimestamp(started, dt.timezone.utc), round(1000 * (time.monotonic() - clock)), rows)
        spark.createDataFrame([done], PROGRESS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{target}/progress/part={batch_id}")
    run_timed(table_stream(spark, landing_dir, table, ENVELOPE_SCHEMA, max_files_per_trigger), f"{target}/_ckpt", sink, interval)
    if not exists(spark, f"{target}/progress"):
        return spark.createDataFrame([], PROGRESS_SCHEMA)
    return spark.read.schema(PROGRESS_SCHEMA).parquet(f"{target}/progress").filter("input_rows > 0")


def read_bronze(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(BRONZE_SCHEMA).parquet(target).select(*BRONZE_SCHEMA.fieldNames())


# ---------------------------------------------------------------- change application

def change_log_sink(log_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink appending each micro-batch's changes under its batch id (a replay overwrites it)."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")
    return sink


def current_from_log(spark: SparkSession, log_dir: str, keys: list[str], order: list[str],
                     is_delete: Column, drop_cols: list[str] | None = None) -> DataFrame:
    """The current table: the latest change of each key by sequence, without keys whose latest is a delete.

    The latest changes, delete markers included, are kept beside the log. A later call only adds the
    micro-batches written since, and never reads the older ones again.
    """
    folded = f"{log_dir}_folded"
    state = json.loads(pointed_to(spark, folded)) if exists(spark, f"{folded}/_current") else {"upto": -1}
    new = [b for b in _batches(spark, log_dir) if b > state["upto"]]
    if new:
        changes = spark.read.parquet(*[f"{log_dir}/batch_id={b}" for b in new])
        if "folder" in state:
            changes = changes.unionByName(spark.read.parquet(state["folder"]))
        state = {"upto": max(new), "folder": f"{folded}/{uuid.uuid4().hex[:12]}"}
        cdc.latest_per_key(changes, keys, order).write.parquet(state["folder"])
        point_to(spark, folded, json.dumps(state))
    latest = spark.read.parquet(state["folder"])
    return latest.filter(~F.coalesce(is_delete, F.lit(False))).drop(*(drop_cols or []))


def _batches(spark: SparkSession, log_dir: str) -> list[int]:
    """Numbers of the micro-batches that are completely written."""
    return [int(f.split("batch_id=")[1].split("/")[0]) for f in list_files(spark, log_dir, "_SUCCESS", hidden=True)]


def apply_changes_stream(spark: SparkSession, changes: DataFrame, log_dir: str, checkpoint: str) -> None:
    """Apply a stream of validated changes, one micro-batch at a time, into the change log."""
    run_available(changes, checkpoint, change_log_sink(log_dir))


# ---------------------------------------------------------------- stream-to-table joins with fresh dimensions

def fresh_dimension_sink(dimension: Callable[[SparkSession], DataFrame],
                         transform: Callable[[DataFrame, DataFrame], DataFrame],
                         out_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink that reads the dimension anew for every micro-batch before joining.

    A Parquet DataFrame keeps the file list it was created with, so the dimension is
    rebuilt inside the batch; rows that find no match are not retried later.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        transform(batch, dimension(spark)).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return sink


def read_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).drop("batch_id")


# ---------------------------------------------------------------- bronze, silver and gold orders

def orders_medallion(spark: SparkSession, base: str, root: str, customers: Callable[[SparkSession], DataFrame],
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Three checkpointed steps: raw orders to bronze, distinct orders to silver, daily totals to gold.

    Silver drops repeated orders with streaming deduplication (its state holds one entry
    per distinct order). Customers are joined when gold is written, at the end of each run:
    names are then current, and an order may arrive before its customer.
    """
    from lakeworks.functions.time import utc_date_from_seconds
    orders = table_stream(spark, base, "shop_orders", max_files_per_trigger=max_files_per_trigger)
    run_available(orders, f"{root}/_ckpt_bronze", fmt="parquet", path=f"{root}/bronze")

    bronze_schema = spark.read.parquet(f"{root}/bronze").schema
    bronze = spark.readStream.schema(bronze_schema).parquet(f"{root}/bronze")
    row_hash = F.sha2(F.to_json(F.struct(*[F.col(c) for c in bronze.columns])), 256)
    distinct = (bronze.filter(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
                .withColumn("__row", row_hash).dropDuplicates(["order_id", "__row"]).drop("__row")
                .withColumn("order_date", utc_date_from_seconds("order_timestamp")))

    run_available(distinct, f"{root}/_ckpt_silver", fmt="parquet", path=f"{root}/silver")

    daily, keys = PartedTable(spark, f"{root}/daily", "order_date"), ["customer_id", "order_date"]

    def added_up(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.unionByName(new).groupBy(*keys).agg(F.sum("orders").alias("orders"), F.sum("units").alias("units"))

    def add(batch: DataFrame, batch_id: int) -> None:  # rewrites only the days that the new orders fall on
        totals = batch.groupBy(*keys).agg(F.count("*").alias("orders"), F.sum("quantity").alias("units"))
        daily.merge(totals, added_up, step=("silver", batch_id))
    run_available(spark.readStream.schema(distinct.schema).parquet(f"{root}/silver"), f"{root}/_ckpt_gold", add)
    if not daily.folders():
        return spark.createDataFrame([], "customer_id BIGINT, name STRING, order_date DATE, orders BIGINT, units BIGINT")
    (daily.read().join(customers(spark).select("customer_id", "name"), "customer_id")
     .select("customer_id", "name", "order_date", "orders", "units").write.mode("overwrite").parquet(f"{root}/gold"))
    return spark.read.parquet(f"{root}/gold")


# ---------------------------------------------------------------- keyed upserts per micro-batch

def upsert_sink(target_dir: str, keys: list[str], initial: str | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink merging each micro-batch into a keyed table (matched rows replaced, new rows added).

    Batch ``n`` reads the version written by the batch before it (or ``initial``) and writes
    version ``n``; a replayed batch rewrites its own version from the same inputs, so the
    merge is idempotent. Source keys within a batch must be unique.
    """
    from lakeworks.operators.merge import merge_upsert

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev_dir = f"{target_dir}/version={batch_id - 1}"
        if batch_id > 0 and exists(spark, prev_dir):
            prev = spark.read.parquet(prev_dir)
        elif initial is not None:
            prev = spark.read.parquet(initial)
        else:
            prev = batch.limit(0)
        merge_upsert(prev, batch.select(*prev.columns), keys).write.mode("overwrite").parquet(
            f"{target_dir}/version={batch_id}")
    return sink


def latest_version(spark: SparkSession, target_dir: str) -> DataFrame:
    df = spark.read.parquet(target_dir)
    last = df.agg(F.max("version")).first()[0]
    return df.filter(F.col("version") == last).drop("version")
