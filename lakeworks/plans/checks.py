"""Data tests written as queries (a non-empty result flags a problem), constraints and run-log reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.quality import latest_rule_counts, read_run_log
from lakeworks.session import scratch_path
from lakeworks.sources.tables import read_table

ACCEPTED_STATUSES = ["placed", "preparing", "on the way", "delivered", "canceled"]

# Declared constraints of the trips table: name, kind and predicate or column.
TRIP_CONSTRAINTS = [
    ("dropoff_after_pickup", "check", "tpep_dropoff_datetime >= tpep_pickup_datetime"),
    ("vendor_not_null", "not_null", "VendorID"),
    ("passengers_positive", "check", "passenger_count > 0"),
]
TRIP_NUMERIC_COLS = ["VendorID", "passenger_count", "trip_distance", "PULocationID", "DOLocationID",
                     "payment_type", "fare_amount", "tip_amount", "total_amount"]


class ConstraintViolation(Exception):
    """A write was refused because rows break a declared constraint."""


def check_unique_keys(spark: SparkSession, base: str) -> DataFrame:
    """Repeated order ids, and MAC addresses (case-insensitive) registered to several devices."""
    orders = (read_table(spark, base, "shop_orders").filter(F.col("order_id").isNotNull())
              .groupBy("order_id").agg(F.count(F.lit(1)).alias("occurrences"))
              .filter(F.col("occurrences") > 1)
              .select(F.lit("order_id").alias("check_name"), F.col("order_id").cast("string").alias("key_value"),
                      "occurrences"))
    macs = (read_table(spark, base, "device_registry")
            .groupBy(F.lower("mac_address").alias("key_value"))
            .agg(F.count_distinct("device_id").alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit("mac_address").alias("check_name"), "key_value", "occurrences"))
    return orders.unionByName(macs)


def _views(spark: SparkSession, base: str, *names: str) -> dict[str, str]:
    """Register tables as session views under unique names; returns table name -> view name."""
    suffix = uuid.uuid4().hex[:8]
    out = {}
    for n in names:
        view = f"{n}_{suffix}"
        read_table(spark, base, n).createOrReplaceTempView(view)
        out[n] = view
    return out


def check_accepted_values(spark: SparkSession, base: str) -> DataFrame:
    """Non-null status values outside the accepted set, with counts (a data test written as SQL)."""
    v = _views(spark, base, "order_status")
    accepted = ", ".join(f"'{s}'" for s in ACCEPTED_STATUSES)
    return spark.sql(f"""
        WITH statuses AS (SELECT order_status FROM {v['order_status']} WHERE order_status IS NOT NULL)
        SELECT order_status, count(*) AS occurrences FROM statuses
        WHERE order_status NOT IN ({accepted}) GROUP BY order_status""")


def check_relationships(spark: SparkSession, base: str) -> DataFrame:
    """Status rows whose order id matches no order (NOT EXISTS, planned as an anti join)."""
    v = _views(spark, base, "order_status", "shop_orders")
    return spark.sql(f"""
        SELECT s.order_id, count(*) AS orphan_rows FROM {v['order_status']} s
        WHERE s.order_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM {v['shop_orders']} o WHERE o.order_id = s.order_id)
        GROUP BY s.order_id""")


def check_temporal_order(spark: SparkSession, base: str) -> DataFrame:
    """Per customer, orders placed before the customer's first NEW change."""
    created = (read_table(spark, base, "customer_cdc").filter(F.col("operation") == "NEW")
               .groupBy("customer_id").agg(F.min("timestamp").alias("created")))
    orders = (read_table(spark, base, "shop_orders")
              .filter(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()).distinct())
    early = orders.join(created, "customer_id").filter(F.col("order_timestamp") < F.col("created"))
    return early.groupBy("customer_id", "created").agg(F.count(F.lit(1)).alias("early_orders"))


def check_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct order ids in orders versus in statuses, with absolute and relative difference."""
    a = read_table(spark, base, "shop_orders").agg(F.count_distinct("order_id").alias("a"))
    b = read_table(spark, base, "order_status").agg(F.count_distinct("order_id").alias("b"))
    diff = F.abs(F.col("a") - F.col("b"))
    return a.crossJoin(b).select("a", "b", diff.alias("abs_diff"),
                                 (diff / F.nullif(F.col("a"), F.lit(0))).cast("double").alias("rel_diff"))


def check_aggregate_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Maximum distance, vendor count and null passenger share of the raw trips, one check per row."""
    t = read_table(spark, base, "taxi_trips")
    one = t.agg(F.max("trip_distance").cast("double").alias("max_d"),
                F.count_distinct("VendorID").cast("double").alias("vendors"),
                (F.count_if(F.col("passenger_count").isNull()) / F.count(F.lit(1))).alias("null_share"))
    checks = F.array(
        F.struct(F.lit("max_trip_distance").alias("check_name"), F.col("max_d").alias("value"),
                 (F.col("max_d") <= 200).alias("passed")),
        F.struct(F.lit("distinct_vendors").alias("check_name"), F.col("vendors").alias("value"),
                 (F.col("vendors") == 2).alias("passed")),
        F.struct(F.lit("null_passenger_share").alias("check_name"), F.col("null_share").alias("value"),
                 (F.col("null_share") <= 0.05).alias("passed")))
    return one.select(F.explode(checks).alias("c")).select("c.*")


def _violates(kind: str, expr: str) -> F.Column:
    if kind == "not_null":
        return F.col(expr).isNull()
    return F.coalesce(~F.expr(expr), F.lit(False))  # a CHECK that is NULL passes, as in SQL


def constraint_violations(df: DataFrame, constraints=TRIP_CONSTRAINTS) -> DataFrame:
    one = df.agg(*[F.count_if(_violates(k, e)).alias(n) for n, k, e in constraints])
    arr = F.array(*[F.struct(F.lit(n).alias("constraint_name"), F.col(n).alias("violations"))
                    for n, _, _ in constraints])
    return one.select(F.explode(arr).alias("c")).select("c.*")


def write_with_constraints(df: DataFrame, path: str, constraints=TRIP_CONSTRAINTS, mode: str = "append") -> None:
    """Write ``df`` only if no row breaks a constraint; otherwise raise and write nothing.

    Constraints that were declared on the stored table count as well as those given.
    """
    constraints = [*constraints, *(c for c in declared_constraints(df.sparkSession, path) if c not in constraints)]
    bad = [r for r in constraint_violations(df, constraints).collect() if r["violations"] > 0]
    if bad:
        raise ConstraintViolation(", ".join(f"{r['constraint_name']}: {r['violations']}" for r in bad))
    df.write.mode(mode).parquet(path)


def add_constraint(spark: SparkSession, path: str, constraint: tuple[str, str, str]) -> list[tuple]:
    """Declare a constraint on a stored table after checking its existing rows.

    Raises (and declares nothing) when existing rows break it; otherwise returns the
    table's constraints, which ``write_with_constraints`` enforces on every later write.
    """
    import json
    existing = spark.read.parquet(path)
    bad = constraint_violations(existing, [constraint]).first()["violations"]
    if bad:
        raise ConstraintViolation(f"{constraint[0]}: {bad} existing rows")
    declared = declared_constraints(spark, path) + [constraint]
    spark.createDataFrame([(json.dumps(declared),)], "value STRING").coalesce(1).write.mode("overwrite").text(
        f"{path}_constraints")
    return declared


def declared_constraints(spark: SparkSession, path: str) -> list[tuple]:
    import json

    from lakeworks.sources.files import exists
    if not exists(spark, f"{path}_constraints"):
        return []
    return [tuple(c) for c in json.loads(spark.read.text(f"{path}_constraints").first()[0])]


def table_constraints(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the incoming trips breaking each declared constraint."""
    return constraint_violations(read_table(spark, base, "taxi_trips"))


def column_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows, nulls, distinct non-null values, min and max per column, via one unpivot and one aggregation."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value")
    return (long.groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("nulls"),
                 F.count_distinct("value").alias("distinct_values"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value")))


def table_column_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-column statistics of the numeric trip columns."""
    return column_stats(read_table(spark, base, "taxi_trips"), TRIP_NUMERIC_COLS)


def validating_jobs(spark: SparkSession, base: str, log_path: str) -> None:
    """Run the jobs that validate their input; each appends its rule counts to the run log."""
    from lakeworks.plans import customers, taxi, tracker
    tracker.bpm_silver(spark, base, log_path)
    customers.customer_cdc_clean(spark, base, log_path)
    taxi.taxi_trips_silver(spark, base, run_log=log_path)


def _run_log(spark: SparkSession, base: str, log_path: str | None) -> DataFrame:
    """The log at ``log_path``; without a path, that of validating jobs run for it."""
    if log_path is None:
        log_path = scratch_path(spark, "run_log")
        validating_jobs(spark, base, log_path)
    return read_run_log(spark, log_path)


def quality_report(spark: SparkSession, base: str, log_path: str | None = None) -> DataFrame:
    """Passed and failed records per dataset and rule of the latest validating run, from the run log."""
    return latest_rule_counts(_run_log(spark, base, log_path))


def lineage_audit_report(spark: SparkSession, base: str, log_path: str | None = None) -> DataFrame:
    """Input-to-output dataset edges of each logged run, with who ran it and what it did."""
    runs = (_run_log(spark, base, log_path)
            .groupBy("run_id", "run_time", "dataset", "user", "action").agg(F.first("inputs").alias("inputs")))
    return runs.select("run_id", "run_time", F.explode("inputs").alias("input_dataset"),
                       F.col("dataset").alias("output_dataset"), "user", "action")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

CHECK_UNIQUE_KEYS_SQL = """
  SELECT 'order_id' AS check_name, CAST(order_id AS VARCHAR) AS key_value, count(*) AS occurrences
  FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
  UNION ALL
  SELECT 'mac_address', lower(mac_address), count(DISTINCT device_id) FROM device_registry
  GROUP BY lower(mac_address) HAVING count(DISTINCT device_id) > 1"""

CHECK_ACCEPTED_VALUES_SQL = """
  SELECT order_status, count(*) AS occurrences FROM order_status
  WHERE order_status IS NOT NULL AND order_status NOT IN ('placed', 'preparing', 'on the way', 'delivered', 'canceled')
  GROUP BY order_status"""

CHECK_RELATIONSHIPS_SQL = """
  SELECT order_id, count(*) AS orphan_rows FROM order_status
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
  GROUP BY order_id"""

CHECK_TEMPORAL_ORDER_SQL = """
  WITH c AS (SELECT customer_id, min(timestamp) AS created FROM customer_cdc WHERE operation = 'NEW' GROUP BY ALL),
  o AS (SELECT DISTINCT * FROM shop_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL)
  SELECT c.customer_id, c.created, count(*) AS early_orders FROM o JOIN c ON o.customer_id = c.customer_id
  WHERE o.order_timestamp < c.created GROUP BY ALL"""

CHECK_ROW_COUNTS_SQL = """
  WITH a AS (SELECT count(DISTINCT order_id) AS a FROM shop_orders),
  b AS (SELECT count(DISTINCT order_id) AS b FROM order_status)
  SELECT a, b, abs(a - b) AS abs_diff, CAST(abs(a - b) AS DOUBLE) / nullif(a, 0) AS rel_diff FROM a, b"""

CHECK_AGGREGATE_BOUNDS_SQL = """
  WITH s AS (SELECT max(trip_distance) AS m, count(DISTINCT VendorID) AS v,
                    count(*) FILTER (WHERE passenger_count IS NULL) / count(*) AS n FROM taxi_trips)
  SELECT 'max_trip_distance' AS check_name, CAST(m AS DOUBLE) AS value, m <= 200 AS passed FROM s
  UNION ALL SELECT 'distinct_vendors', CAST(v AS DOUBLE), v = 2 FROM s
  UNION ALL SELECT 'null_passenger_share', n, n <= 0.05 FROM s"""

TABLE_CONSTRAINTS_SQL = """
  SELECT 'dropoff_after_pickup' AS constraint_name,
         count(*) FILTER (WHERE NOT coalesce(tpep_dropoff_datetime >= tpep_pickup_datetime, true)) AS violations
  FROM taxi_trips
  UNION ALL SELECT 'vendor_not_null', count(*) FILTER (WHERE VendorID IS NULL) FROM taxi_trips
  UNION ALL SELECT 'passengers_positive', count(*) FILTER (WHERE NOT coalesce(passenger_count > 0, true)) FROM taxi_trips"""

TABLE_COLUMN_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values, CAST(min({c}) AS DOUBLE) AS min_value, "
    f"CAST(max({c}) AS DOUBLE) AS max_value FROM taxi_trips" for c in TRIP_NUMERIC_COLS)

QUALITY_REPORT_SQL = """
  WITH b AS (SELECT TRY_CAST(json_extract(decode(value), '$.device_id') AS BIGINT) AS device_id,
                    TRY_CAST(json_extract(decode(value), '$.heartrate') AS DOUBLE) AS heartrate
             FROM tracker_log WHERE topic = 'bpm')
  SELECT 'bpm_silver' AS dataset, 'heartrate_not_null' AS rule, count(*) FILTER (WHERE heartrate IS NOT NULL),
         count(*) FILTER (WHERE heartrate IS NULL) FROM b
  UNION ALL SELECT 'bpm_silver', 'device_id_not_null', count(*) FILTER (WHERE device_id IS NOT NULL),
         count(*) FILTER (WHERE device_id IS NULL) FROM b
  UNION ALL SELECT 'bpm_silver', 'device_id_valid_range', count(*) FILTER (WHERE device_id > 110000),
         count(*) FILTER (WHERE NOT coalesce(device_id > 110000, false)) FROM b
  UNION ALL SELECT 'customer_cdc_clean', 'valid_id', count(*) FILTER (WHERE customer_id IS NOT NULL),
         count(*) FILTER (WHERE customer_id IS NULL) FROM customer_cdc
  UNION ALL SELECT 'customer_cdc_clean', 'valid_operation', count(*) FILTER (WHERE operation IS NOT NULL),
         count(*) FILTER (WHERE operation IS NULL) FROM customer_cdc
  UNION ALL SELECT 'customer_cdc_clean', 'valid_name', count(*) FILTER (WHERE coalesce(name IS NOT NULL OR operation = 'DELETE', false)),
         count(*) FILTER (WHERE NOT coalesce(name IS NOT NULL OR operation = 'DELETE', false)) FROM customer_cdc
  UNION ALL SELECT 'customer_cdc_clean', 'valid_address',
         count(*) FILTER (WHERE coalesce((address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND zip_code IS NOT NULL) OR operation = 'DELETE', false)),
         count(*) FILTER (WHERE NOT coalesce((address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND zip_code IS NOT NULL) OR operation = 'DELETE', false))
         FROM customer_cdc
  UNION ALL SELECT 'customer_cdc_clean', 'valid_email',
         count(*) FILTER (WHERE coalesce(regexp_matches(email, '^([a-zA-Z0-9_\\-\\.]+)@([a-zA-Z0-9_\\-\\.]+)\\.([a-zA-Z]{2,5})$') OR operation = 'DELETE', false)),
         count(*) FILTER (WHERE NOT coalesce(regexp_matches(email, '^([a-zA-Z0-9_\\-\\.]+)@([a-zA-Z0-9_\\-\\.]+)\\.([a-zA-Z]{2,5})$') OR operation = 'DELETE', false))
         FROM customer_cdc
  UNION ALL SELECT 'taxi_trips_silver', 'valid_total_amount', count(*) FILTER (WHERE total_amount > 0),
         count(*) FILTER (WHERE NOT coalesce(total_amount > 0, false)) FROM taxi_trips
  UNION ALL SELECT 'taxi_trips_silver', 'valid_trip_distance', count(*) FILTER (WHERE trip_distance > 0),
         count(*) FILTER (WHERE NOT coalesce(trip_distance > 0, false)) FROM taxi_trips"""
