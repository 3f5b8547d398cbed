"""Web-shop click-stream jobs: flatten nested events, item lines, per-user paths and stream totals."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.time import utc_date
from lakeworks.session import scratch_path
from lakeworks.sources.tables import read_table
from lakeworks.streaming.runner import run_available, table_stream

# Event names that become one column each in the click-path report, in column order.
CLICKPATH_EVENTS = ["main", "home", "product_page", "search", "add_item", "cart", "checkout",
                    "finalize", "email_coupon", "register", "login", "warranty", "faq", "reviews"]


def _events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shop_events")


def extract_rows(ev: DataFrame) -> DataFrame:
    return ev.select(
        "user_id", "device", "event_name",
        F.timestamp_micros("event_timestamp").alias("event_ts"),
        F.timestamp_micros("event_previous_timestamp").alias("previous_ts"),
        "traffic_source",
        F.timestamp_micros("user_first_touch_timestamp").alias("first_touch_ts"),
        F.col("geo.city").alias("city"), F.col("geo.state").alias("state"),
        F.col("ecommerce.purchase_revenue_in_usd").alias("revenue"),
        F.col("ecommerce.total_item_quantity").alias("total_item_quantity"),
        F.col("ecommerce.unique_items").alias("unique_items"),
        F.coalesce(F.size("items"), F.lit(0)).cast("int").alias("item_count"))


def shop_events_extract(spark: SparkSession, base: str) -> DataFrame:
    """Click events flattened into typed columns with real timestamps."""
    return extract_rows(_events(spark, base))


def shop_item_lines(spark: SparkSession, base: str) -> DataFrame:
    """One row per item of each event, with its 0-based position."""
    ev = _events(spark, base)
    lines = ev.select("user_id", "event_name", F.timestamp_micros("event_timestamp").alias("event_ts"),
                      F.posexplode("items").alias("pos", "it"))
    return lines.select("user_id", "event_name", "event_ts", F.col("pos").cast("int").alias("pos"),
                        F.col("it.item_id").alias("item_id"), F.col("it.item_name").alias("item_name"),
                        F.col("it.coupon").alias("coupon"), F.col("it.price_in_usd").alias("price_in_usd"),
                        F.col("it.quantity").alias("quantity"),
                        F.col("it.item_revenue_in_usd").alias("item_revenue_in_usd"))


def item_revenue_by_product(spark: SparkSession, base: str) -> DataFrame:
    """Units, revenue and distinct purchases per catalogue product, joined on the nested item id."""
    purchases = _events(spark, base).filter(F.col("event_name") == "finalize").distinct()
    lines = purchases.select(F.posexplode("items").alias("pos", "it"), F.col("items.item_id").alias("ids"))
    # A purchase counts at the first line of a product, so purchases need not be told apart again.
    first = F.array_position("ids", F.col("it.item_id")) == F.col("pos") + 1
    products = read_table(spark, base, "products").groupBy("item_id", "name", "category").agg(F.count("*").alias("rows"))
    joined = lines.select("it", first.alias("first")).join(products, F.col("it.item_id") == products["item_id"])
    return joined.groupBy("item_id", "name", "category").agg(
        F.sum(F.col("it.quantity") * F.col("rows")).alias("units"), F.sum(F.col("it.item_revenue_in_usd") * F.col("rows")).alias("revenue"),
        F.count_if("first").alias("purchases"))


def clickpaths(spark: SparkSession, base: str) -> DataFrame:
    """Per-user event counts pivoted into one column per event name, for users who purchased.

    One pivot aggregation computes the count and the revenue of every listed event name;
    a missing (user, event) cell is NULL. Purchases and revenue are the finalize cells.
    """
    ev = _events(spark, base)
    cells = (ev.groupBy("user_id").pivot("event_name", CLICKPATH_EVENTS)
             .agg(F.count(F.lit(1)).alias("n"), F.sum("ecommerce.purchase_revenue_in_usd").alias("rev")))
    return (cells.filter(F.col("finalize_n") > 0)
            .select("user_id", *[F.col(f"{e}_n").alias(e) for e in CLICKPATH_EVENTS],
                    F.col("finalize_n").alias("purchases"), F.col("finalize_rev").alias("revenue")))


def cart_history(spark: SparkSession, base: str) -> DataFrame:
    """Per user, sorted distinct event names and sorted distinct item ids seen in any event."""
    ev = _events(spark, base)
    names = ev.groupBy("user_id").agg(F.sort_array(F.collect_set("event_name")).alias("event_history"))
    items = (ev.select("user_id", F.explode("items.item_id").alias("item_id"))
             .filter(F.col("item_id").isNotNull()).distinct()
             .groupBy("user_id").agg(F.sort_array(F.collect_set("item_id")).alias("cart_history")))
    return (names.join(items, "user_id", "left")
            .select("user_id", "event_history",
                    F.coalesce("cart_history", F.array().cast("array<string>")).alias("cart_history")))


def purchase_item_filters(spark: SparkSession, base: str) -> DataFrame:
    """Filter, transform and test the nested items of each purchase without exploding them."""
    ev = _events(spark, base).filter(F.col("event_name") == "finalize")
    return ev.select(
        "user_id", F.timestamp_micros("event_timestamp").alias("event_ts"),
        F.transform(F.filter("items", lambda x: x["coupon"].isNotNull()), lambda x: x["item_id"]).alias("coupon_items"),
        F.transform("items", lambda x: F.upper(x["item_name"])).alias("item_names_upper"),
        F.coalesce(F.exists("items", lambda x: x["quantity"] >= 3), F.lit(False)).alias("has_bulk"))


def shopper_first_touch(spark: SparkSession, base: str) -> DataFrame:
    """One row per shopper with the latest recorded first-touch time, consolidating repeats."""
    ev = _events(spark, base)
    agg = ev.groupBy("user_id").agg(F.max("user_first_touch_timestamp").alias("ft"))
    ts = F.timestamp_micros("ft")
    return agg.select("user_id", ts.alias("first_touch"), utc_date(ts).alias("first_touch_date"))


def shop_null_counts(spark: SparkSession, base: str) -> DataFrame:
    """Whole-table null and distinct counts of the click events."""
    ev = _events(spark, base)
    counts = ev.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("user_first_touch_timestamp").isNull()).alias("null_first_touch"),
        F.count_if(F.col("event_previous_timestamp").isNull()).alias("null_previous"),
        F.count_if(F.col("geo.city").isNull()).alias("null_city"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.struct("user_id", "event_timestamp")).alias("user_times"))
    distinct_rows = ev.distinct().agg(F.count(F.lit(1)).alias("distinct_events"))
    return counts.crossJoin(distinct_rows).select(
        "rows", "null_first_touch", "null_previous", "null_city", "users", "distinct_events", "user_times")


def active_users_query(stream: DataFrame, rsd: float = 0.01) -> DataFrame:
    return stream.groupBy("traffic_source").agg(F.approx_count_distinct("user_id", rsd).alias("active_users"))


def active_users_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct users per traffic source, kept current in a queryable memory sink."""
    name = f"active_users_{uuid.uuid4().hex[:8]}"
    stream = table_stream(spark, base, "shop_events")
    run_available(active_users_query(stream), scratch_path(spark, "active_users_ckpt"),
                  output_mode="complete", fmt="memory", query_name=name)
    return spark.table(name).orderBy(F.desc("active_users"))


RUNNING_TOTALS_SQL = """
  SELECT traffic_source,
         count_if(event_name = 'finalize') AS purchases,
         sum(CASE WHEN event_name = 'finalize' THEN ecommerce.purchase_revenue_in_usd END) AS revenue
  FROM {view} GROUP BY traffic_source"""


def running_totals(df: DataFrame) -> DataFrame:
    """Running totals written as SQL over a (streaming) view of the events."""
    view = f"shop_events_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(RUNNING_TOTALS_SQL.format(view=view))


def revenue_running_totals(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Running purchases and revenue per source; each micro-batch rewrites the stored result in full."""
    target = target or scratch_path(spark, "revenue_totals")
    stream = table_stream(spark, base, "shop_events")

    def overwrite(batch: DataFrame, batch_id: int) -> None:
        batch.filter(F.col("purchases") > 0).write.mode("overwrite").parquet(target)

    run_available(running_totals(stream), f"{target}_ckpt", overwrite, output_mode="complete")
    return spark.read.parquet(target)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

SHOP_EVENTS_EXTRACT_SQL = """
  SELECT user_id, device, event_name, make_timestamp(event_timestamp) AS event_ts,
         make_timestamp(event_previous_timestamp) AS previous_ts, traffic_source,
         make_timestamp(user_first_touch_timestamp) AS first_touch_ts, geo.city AS city, geo.state AS state,
         ecommerce.purchase_revenue_in_usd AS revenue, ecommerce.total_item_quantity AS total_item_quantity,
         ecommerce.unique_items AS unique_items, CAST(coalesce(len(items), 0) AS INTEGER) AS item_count
  FROM shop_events"""

SHOP_ITEM_LINES_SQL = """
  SELECT user_id, event_name, make_timestamp(event_timestamp) AS event_ts, CAST(pos - 1 AS INTEGER) AS pos,
         it.item_id, it.item_name, it.coupon, it.price_in_usd, it.quantity, it.item_revenue_in_usd
  FROM (SELECT user_id, event_name, event_timestamp, unnest(items) AS it, generate_subscripts(items, 1) AS pos
        FROM shop_events WHERE len(items) > 0)"""

ITEM_REVENUE_BY_PRODUCT_SQL = """
  WITH p AS (SELECT DISTINCT * FROM shop_events WHERE event_name = 'finalize'),
  e AS (SELECT row_number() OVER () AS eid, items FROM p),
  l AS (SELECT eid, unnest(items) AS it FROM e)
  SELECT pr.item_id, pr.name, pr.category, sum(it.quantity) AS units, sum(it.item_revenue_in_usd) AS revenue,
         count(DISTINCT eid) AS purchases
  FROM l JOIN products pr ON l.it.item_id = pr.item_id GROUP BY pr.item_id, pr.name, pr.category"""

CLICKPATHS_SQL = ("SELECT user_id, "
                  + ", ".join(f"nullif(count(*) FILTER (WHERE event_name = '{e}'), 0) AS \"{e}\"" for e in CLICKPATH_EVENTS)
                  + """, count(*) FILTER (WHERE event_name = 'finalize') AS purchases,
  sum(ecommerce.purchase_revenue_in_usd) FILTER (WHERE event_name = 'finalize') AS revenue
  FROM shop_events GROUP BY user_id HAVING count(*) FILTER (WHERE event_name = 'finalize') > 0""")

CART_HISTORY_SQL = """
  WITH n AS (SELECT user_id, list_sort(list_distinct(list(event_name))) AS eh FROM shop_events GROUP BY user_id),
  i AS (SELECT user_id, list_sort(list_distinct(list(iid))) AS ch
        FROM (SELECT user_id, unnest(items).item_id AS iid FROM shop_events) WHERE iid IS NOT NULL GROUP BY user_id)
  SELECT n.user_id, n.eh AS event_history, coalesce(i.ch, CAST([] AS VARCHAR[])) AS cart_history
  FROM n LEFT JOIN i ON n.user_id = i.user_id"""

PURCHASE_ITEM_FILTERS_SQL = """
  SELECT user_id, make_timestamp(event_timestamp) AS event_ts,
         list_transform(list_filter(items, lambda x: x.coupon IS NOT NULL), lambda x: x.item_id) AS coupon_items,
         list_transform(items, lambda x: upper(x.item_name)) AS item_names_upper,
         coalesce(list_bool_or(list_transform(items, lambda x: x.quantity >= 3)), false) AS has_bulk
  FROM shop_events WHERE event_name = 'finalize'"""

SHOPPER_FIRST_TOUCH_SQL = """
  SELECT user_id, make_timestamp(max(user_first_touch_timestamp)) AS first_touch,
         CAST(make_timestamp(max(user_first_touch_timestamp)) AS DATE) AS first_touch_date
  FROM shop_events GROUP BY user_id"""

SHOP_NULL_COUNTS_SQL = """
  SELECT count(*) AS rows, count(*) FILTER (WHERE user_first_touch_timestamp IS NULL) AS null_first_touch,
         count(*) FILTER (WHERE event_previous_timestamp IS NULL) AS null_previous,
         count(*) FILTER (WHERE geo.city IS NULL) AS null_city, count(DISTINCT user_id) AS users,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_events)) AS distinct_events,
         count(DISTINCT {'u': user_id, 't': event_timestamp}) AS user_times
  FROM shop_events"""

REVENUE_RUNNING_TOTALS_SQL = """
  SELECT traffic_source, count(*) FILTER (WHERE event_name = 'finalize') AS purchases,
         sum(ecommerce.purchase_revenue_in_usd) FILTER (WHERE event_name = 'finalize') AS revenue
  FROM shop_events GROUP BY traffic_source HAVING count(*) FILTER (WHERE event_name = 'finalize') > 0"""

ACTIVE_USERS_EXACT_SQL = """
  SELECT traffic_source, count(DISTINCT user_id) AS active_users FROM shop_events GROUP BY traffic_source"""
