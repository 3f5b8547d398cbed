"""Series over days and hours without gaps: order backlogs, turbine readings, and days of high resting heart rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions.time import utc_date, utc_date_from_seconds
from lakeworks.plans import tracker
from lakeworks.plans.orders import STATUS_ORDER
from lakeworks.session import stored
from lakeworks.sources.tables import read_table

HIGH_HEART_RATE = 120.0


def status_levels(updates: DataFrame) -> DataFrame:
    """Orders in each status at the end of every UTC day, from the first to the last day with an update.

    An order only counts where its status changes: one more in the new status, one less in the old one.
    Running sums of these steps give the levels, so no order is repeated for the days in between.
    """
    rows = updates.select("order_id", F.lower(F.trim("order_status")).alias("status"), "status_timestamp").dropna()
    rank = F.array_position(F.array(*[F.lit(s) for s in STATUS_ORDER]), F.col("status"))
    last = rows.groupBy("order_id", utc_date_from_seconds("status_timestamp").alias("date")).agg(
        F.max(F.struct("status_timestamp", rank.alias("rank"), "status")).alias("last"))
    following = F.lead("date").over(Window.partitionBy("order_id").orderBy("date"))
    steps = last.select(F.col("last.status").alias("status"), "date", following.alias("until")).select("status", F.explode(F.array(
        F.struct(F.col("date"), F.lit(1).alias("step")), F.struct(F.col("until").alias("date"), F.lit(-1).alias("step")))).alias("s"))
    net = stored(steps.filter("s.date is not null").groupBy("status", "s.date").agg(F.sum("s.step").alias("orders")), "status-steps")
    days = Window.partitionBy("status").orderBy("date")
    levels = net.select("status", "date", F.sum("orders").over(days).alias("orders"), F.lead("date").over(days).alias("until"))
    end = net.agg(F.max("date")).first()[0]
    return levels.filter("orders > 0").select(
        F.explode(F.sequence("date", F.coalesce(F.date_sub("until", 1), F.lit(end).cast("date")))).alias("date"), "status", "orders")


def order_status_by_day(spark: SparkSession, base: str) -> DataFrame:
    """How many orders stood in each status at the end of every day."""
    return status_levels(read_table(spark, base, "order_status"))


def hourly(readings: DataFrame, values: list[str]) -> DataFrame:
    """Mean of each of ``values`` per device and UTC hour, from the device's first to its last hour.

    An hour without a value lies on the line between the means before and after it, or is null where one of
    them is missing. Only hours with readings are put in order; the others are filled in between two of them.
    """
    some = F.coalesce(*values).isNotNull() & F.col("timestamp").isNotNull()
    hours = readings.filter(some).distinct().groupBy("deviceId", F.floor(F.unix_seconds("timestamp") / 3600).alias("h")).agg(
        F.count("*").alias("readings"), *[F.avg(v).alias(v) for v in values])
    forth, back = Window.partitionBy("deviceId").orderBy("h"), Window.partitionBy("deviceId").orderBy(F.desc("h"))
    known = lambda v: F.when(F.col(v).isNotNull(), F.struct(F.col("h"), F.col(v).alias("v")))
    hours = hours.select(
        "*", F.lead("h").over(forth).alias("next"),
        *[F.last(known(v), True).over(forth.rowsBetween(Window.unboundedPreceding, 0)).alias(f"{v}_before") for v in values],
        *[F.last(known(v), True).over(back.rowsBetween(Window.unboundedPreceding, -1)).alias(f"{v}_after") for v in values])
    hours = hours.withColumn("at", F.explode(F.sequence("h", F.coalesce(F.col("next") - 1, F.col("h")))))
    own = F.col("at") == F.col("h")

    def value(v: str) -> F.Column:
        a, b = F.col(f"{v}_before"), F.col(f"{v}_after")
        between = a["v"] + (b["v"] - a["v"]) * (F.col("at") - a["h"]) / (b["h"] - a["h"])
        return F.when(own & F.col(v).isNotNull(), F.col(v)).otherwise(between).alias(v)
    return hours.select("deviceId", F.timestamp_seconds(F.col("at") * 3600).alias("hour"),
                        F.when(own, F.col("readings")).otherwise(0).alias("readings"), *[value(v) for v in values])


def turbine_hourly_series(spark: SparkSession, base: str) -> DataFrame:
    """Hourly rotor speed and blade angle of each turbine without gaps, as input for forecasts."""
    return hourly(read_table(spark, base, "sensor_readings"), ["rpm", "angle"])


def resting_heart_rate_alerts(spark: SparkSession, base: str, limit: float = HIGH_HEART_RATE) -> DataFrame:
    """Days on which a user's heart rate reached ``limit`` outside any completed workout."""
    log = read_table(spark, base, "tracker_log")
    owners = tracker.device_owners(read_table(spark, base, "device_registry"))
    readings = stored(tracker.clean_readings(tracker.bpm_rows(log)).filter("time is not null"), "readings")
    active = tracker.readings_in_sessions(readings, owners, tracker.sessions(tracker.workout_rows(log)))
    resting = readings.join(owners, "device_id").join(active, ["user_id", "device_id", "time", "heartrate"], "left_anti")
    return resting.groupBy("user_id", utc_date("time").alias("date")).agg(
        F.count_if(F.col("heartrate") >= limit).alias("high_readings"), F.count("*").alias("resting_readings"),
        F.max("heartrate").alias("max_heartrate")).filter("high_readings > 0")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

ORDER_STATUS_BY_DAY_SQL = f"""
  WITH r AS (SELECT order_id, lower(trim(order_status, ' ')) AS status, status_timestamp AS at,
                    CAST(make_timestamp(status_timestamp * 1000000) AS DATE) AS day
             FROM order_status WHERE order_id IS NOT NULL AND order_status IS NOT NULL AND status_timestamp IS NOT NULL),
  d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS date FROM r),
  l AS (SELECT d.date, r.status, row_number() OVER (PARTITION BY d.date, r.order_id
               ORDER BY r.at DESC, coalesce(list_position({STATUS_ORDER}, r.status), 0) DESC, r.status DESC) AS n
        FROM d JOIN r ON r.day <= d.date)
  SELECT date, status, count(*) AS orders FROM l WHERE n = 1 GROUP BY ALL"""

TURBINE_HOURLY_SERIES_SQL = """
  WITH r AS (SELECT DISTINCT * FROM sensor_readings WHERE rpm IS NOT NULL OR angle IS NOT NULL),
  m AS (SELECT deviceId, CAST(floor(epoch_us("timestamp") / 3600000000) AS BIGINT) AS h, count(*) AS readings, avg(rpm) AS rpm, avg(angle) AS angle
        FROM r GROUP BY ALL),
  g AS (SELECT deviceId, unnest(generate_series(min(h), max(h))) AS h FROM m GROUP BY deviceId),
  f AS (SELECT g.deviceId, g.h, coalesce(m.readings, 0) AS readings, m.rpm, m.angle,
               (SELECT max_by({'h': b.h, 'v': b.rpm}, b.h) FROM m b WHERE b.deviceId = g.deviceId AND b.h < g.h AND b.rpm IS NOT NULL) AS r0,
               (SELECT min_by({'h': b.h, 'v': b.rpm}, b.h) FROM m b WHERE b.deviceId = g.deviceId AND b.h > g.h AND b.rpm IS NOT NULL) AS r1,
               (SELECT max_by({'h': b.h, 'v': b.angle}, b.h) FROM m b WHERE b.deviceId = g.deviceId AND b.h < g.h AND b.angle IS NOT NULL) AS a0,
               (SELECT min_by({'h': b.h, 'v': b.angle}, b.h) FROM m b WHERE b.deviceId = g.deviceId AND b.h > g.h AND b.angle IS NOT NULL) AS a1
        FROM g LEFT JOIN m ON m.deviceId = g.deviceId AND m.h = g.h)
  SELECT deviceId, to_timestamp(h * 3600) AS hour, readings,
         coalesce(rpm, r0.v + (r1.v - r0.v) * (h - r0.h) / (r1.h - r0.h)) AS rpm,
         coalesce(angle, a0.v + (a1.v - a0.v) * (h - a0.h) / (a1.h - a0.h)) AS angle FROM f"""

RESTING_HEART_RATE_ALERTS_SQL = f"""
  WITH r AS (SELECT DISTINCT o.user_id, r.* FROM ({tracker._READINGS}) r JOIN device_registry o ON o.device_id = r.device_id WHERE r.time IS NOT NULL),
  s AS (SELECT * FROM ({tracker.WORKOUT_SESSIONS_SQL}) WHERE NOT in_progress),
  q AS (SELECT * FROM r WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.user_id = r.user_id AND r.time BETWEEN s.start_time AND s.end_time))
  SELECT user_id, CAST(time AS DATE) AS date, count(*) FILTER (heartrate >= {HIGH_HEART_RATE}) AS high_readings,
         count(*) AS resting_readings, max(heartrate) AS max_heartrate
  FROM q GROUP BY ALL HAVING count(*) FILTER (heartrate >= {HIGH_HEART_RATE}) > 0"""
