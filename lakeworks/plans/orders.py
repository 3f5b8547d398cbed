"""Shop order jobs: bronze/silver/gold order totals, status merges, star-schema dimensions and facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.time import utc_date, utc_date_from_seconds
from lakeworks.operators.keys import add_new_members
from lakeworks.operators.merge import Clause, merge_clauses, merge_insert_only
from lakeworks.operators.schema import Migration, append_generated, migrate_table
from lakeworks.plans.customers import CUSTOMERS_SCD1_SQL as _CUSTOMERS
from lakeworks.plans.customers import clean_feed, current_rows
from lakeworks.session import scratch_path
from lakeworks.sources.tables import read_table

# Order load boundary used by the two-step dimension and fact loads, and by the status merge.
LOAD_CUTOFF = 1721001600
NOTIFY_AFTER = 1640995200
# Order status life cycle, earliest first; breaks ties between updates with equal timestamps.
STATUS_ORDER = ["placed", "preparing", "on the way", "delivered", "canceled"]


def _orders(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shop_orders")


def _customers(spark: SparkSession, base: str) -> DataFrame:
    return current_rows(clean_feed(read_table(spark, base, "customer_cdc")))


def silver_orders(orders: DataFrame) -> DataFrame:
    """Distinct orders with both ids, dated by their UTC order day."""
    return (orders.filter(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()).distinct()
            .withColumn("order_date", utc_date_from_seconds("order_timestamp")))


def order_notifications(spark: SparkSession, base: str) -> DataFrame:
    """Status updates of opted-in orders with the customer's current email."""
    subscribed = (_orders(spark, base).filter(F.col("notifications") == "Y")
                  .select("order_id", "customer_id").distinct()
                  .join(_customers(spark, base).select("customer_id", "email"), "customer_id"))
    statuses = read_table(spark, base, "order_status").filter(F.col("status_timestamp") > NOTIFY_AFTER)
    return (statuses.join(subscribed, "order_id")
            .select("order_id", "order_status", "status_timestamp", "customer_id", "email"))


def gold_daily_customer(silver: DataFrame) -> DataFrame:
    return (silver.groupBy("customer_id", "name", "order_date")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units")))


def orders_daily_customer(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Bronze, silver and gold orders as three checkpointed incremental steps; gold holds daily
    order count and units per customer with the customer's current name."""
    from lakeworks.streaming.pipelines import orders_medallion
    root = root or scratch_path(spark, "orders_medallion")
    return orders_medallion(spark, base, root, lambda s: _customers(s, base))


def orders_daily_customer_batch(spark: SparkSession, base: str) -> DataFrame:
    """Batch form of ``orders_daily_customer``."""
    silver = silver_orders(_orders(spark, base)).join(
        _customers(spark, base).select("customer_id", "name"), "customer_id")
    return gold_daily_customer(silver).select("customer_id", "name", "order_date", "orders", "units")


def daily_order_counts(orders: DataFrame) -> DataFrame:
    return (orders.filter(F.col("order_id").isNotNull()).distinct()
            .groupBy(utc_date_from_seconds("order_timestamp").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("total_daily_orders")))


def orders_by_date_refresh(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Daily order counts, fully recomputed and overwritten on every refresh."""
    target = target or scratch_path(spark, "orders_by_date")
    daily_order_counts(_orders(spark, base)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def city_sales(spark: SparkSession, base: str) -> DataFrame:
    """Sales, units and distinct products per customer city, day and customer."""
    orders = silver_orders(_orders(spark, base)).join(
        _customers(spark, base).select("customer_id", "name", "city"), "customer_id")
    lines = orders.select("city", "order_date", "customer_id", "name", F.explode("items").alias("it"))
    return (lines.groupBy("city", "order_date", "customer_id", "name")
            .agg(F.sum("it.subtotal").alias("total_sales"), F.sum("it.quantity").alias("total_quantity"),
                 F.count_distinct("it.item_id").alias("product_count")))


def migrate_orders(spark: SparkSession, table_dir: str) -> None:
    """Bring a stored order table to real times, a true or false wish for updates, and a derived order date."""
    wants = F.when(F.col("notifications") == "Y", True).when(F.col("notifications") == "N", False)
    migrate_table(spark, table_dir, Migration(
        rename={"order_timestamp": "ordered_at", "notifications": "wants_updates"},
        convert={"order_timestamp": F.timestamp_seconds("order_timestamp"), "notifications": wants},
        add={"order_date": utc_date_from_seconds("order_timestamp")}))


def append_orders(spark: SparkSession, orders: DataFrame, table_dir: str) -> None:
    """Append to a migrated order table. An order date is derived, and refused with all rows if it is another."""
    append_generated(spark, orders, table_dir, {"order_date": utc_date("ordered_at")})


def latest_status(rows: DataFrame) -> DataFrame:
    rank = F.array_position(F.array(*[F.lit(s) for s in STATUS_ORDER]), F.col("status"))
    return (rows.groupBy("order_id")
            .agg(F.max_by(F.struct("order_id", "status", "status_timestamp"),
                          F.struct("status_timestamp", rank)).alias("r"))
            .select("r.*"))


def order_status_merge(spark: SparkSession, base: str, cutoff: int = LOAD_CUTOFF) -> DataFrame:
    """Current status table after merging late updates with ordered conditional clauses."""
    raw = read_table(spark, base, "order_status").filter(
        F.col("order_id").isNotNull() & F.col("order_status").isNotNull())
    rows = raw.select("order_id", F.lower(F.trim("order_status")).alias("status"), "status_timestamp")
    target = latest_status(rows.filter(F.col("status_timestamp") < cutoff))
    source = latest_status(rows.filter(F.col("status_timestamp") >= cutoff))
    clauses = [
        Clause("matched", "delete", F.col("s.status") == "canceled"),
        Clause("matched", "update", F.col("s.status_timestamp") > F.col("t.status_timestamp"),
               {"status": F.col("s.status"), "status_timestamp": F.col("s.status_timestamp")}),
        Clause("not_matched", "insert", F.col("s.status") != "canceled"),
    ]
    return merge_clauses(target, source, ["order_id"], clauses)


def dim_date(spark: SparkSession, base: str) -> DataFrame:
    """Calendar attributes of the dates on which orders were placed."""
    d = (_orders(spark, base).filter(F.col("order_id").isNotNull())
         .select(utc_date_from_seconds("order_timestamp").alias("order_date")).distinct())
    return d.select("order_date", F.dayofmonth("order_date").alias("day"), F.month("order_date").alias("month"),
                    F.year("order_date").alias("year"),
                    F.date_format("order_date", "MMM-yyyy").alias("mmmyyyy"),
                    F.date_format("order_date", "yyyyMM").alias("yyyymm"))


def _two_loads(orders: DataFrame, cutoff: int):
    first = orders.filter(F.col("order_timestamp") < cutoff)
    return first, orders


def _persisted(df: DataFrame, path: str | None) -> DataFrame:
    """Write a load's result and read it back, so the next load starts from stored keys."""
    if path is None:
        return df
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def customer_dimension(orders: DataFrame, customers: DataFrame, cutoff: int = LOAD_CUTOFF,
                       store: str | None = None) -> DataFrame:
    o = orders.filter(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
    dim = None
    for i, load in enumerate(_two_loads(o, cutoff)):
        dim = add_new_members(dim, load.select("customer_id"), ["customer_id"], "customer_key")
        dim = _persisted(dim, f"{store}/load{i}" if store else None)
    names = customers.select("customer_id", "name")
    return dim.join(names, "customer_id", "left").select("customer_key", "customer_id", "name")


def product_dimension(orders: DataFrame, products: DataFrame, cutoff: int = LOAD_CUTOFF,
                      store: str | None = None) -> DataFrame:
    dim = None
    for i, load in enumerate(_two_loads(orders, cutoff)):
        items = load.select(F.explode("items.item_id").alias("item_id"))
        dim = add_new_members(dim, items, ["item_id"], "product_key")
        dim = _persisted(dim, f"{store}/load{i}" if store else None)
    return (dim.join(products.select("item_id", "name", "category"), "item_id", "left")
            .select("product_key", "item_id", "name", "category"))


def dim_customer_incremental(spark: SparkSession, base: str) -> DataFrame:
    """Customer dimension after two incremental loads; existing surrogate keys never change."""
    return customer_dimension(_orders(spark, base), _customers(spark, base),
                              store=scratch_path(spark, "dim_customer"))


def dim_product_incremental(spark: SparkSession, base: str) -> DataFrame:
    """Product dimension for ordered items after two incremental loads."""
    return product_dimension(_orders(spark, base), read_table(spark, base, "products"),
                             store=scratch_path(spark, "dim_product"))


def fact_rows(orders: DataFrame, cust_dim: DataFrame, prod_dim: DataFrame) -> DataFrame:
    lines = silver_orders(orders).select("order_id", "customer_id", "order_date",
                                         F.posexplode("items").alias("pos", "it"))
    facts = lines.select("order_id", (F.col("pos") + 1).cast("int").alias("line"), "customer_id",
                         F.col("it.item_id").alias("item_id"), "order_date",
                         F.col("it.quantity").alias("quantity"), F.col("it.subtotal").alias("subtotal"))
    facts = facts.join(cust_dim.select("customer_id", "customer_key"), "customer_id", "left")
    p = prod_dim.select("item_id", "product_key")
    facts = facts.join(p, facts["item_id"].eqNullSafe(p["item_id"]), "left").drop(p["item_id"])
    return facts.select("order_id", "line", "customer_key", "product_key", "customer_id", "item_id",
                        "order_date", "quantity", "subtotal")


def fact_sales_load(spark: SparkSession, base: str, cutoff: int = LOAD_CUTOFF) -> DataFrame:
    """Order-line facts loaded twice (early orders, then all) with an insert-only merge on the grain."""
    orders = _orders(spark, base)
    cust = customer_dimension(orders, _customers(spark, base), cutoff, scratch_path(spark, "dim_customer"))
    prod = product_dimension(orders, read_table(spark, base, "products"), cutoff, scratch_path(spark, "dim_product"))
    fact = None
    for load in _two_loads(orders, cutoff):
        # An order id with several versions gives one fact per line: the least by its values.
        rows = fact_rows(load, cust, prod)
        values = [c for c in rows.columns if c not in ("order_id", "line")]
        rows = rows.groupBy("order_id", "line").agg(F.min(F.struct(*values)).alias("v")).select("order_id", "line", "v.*")
        fact = rows if fact is None else merge_insert_only(fact, rows, ["order_id", "line"])
    return fact


def customer_month_retention(spark: SparkSession, base: str) -> DataFrame:
    """Customers ordering in June, July or both, by set intersection and differences."""
    o = _orders(spark, base).filter(F.col("customer_id").isNotNull()).withColumn(
        "d", utc_date_from_seconds("order_timestamp"))
    june = o.filter((F.year("d") == 2024) & (F.month("d") == 6)).select("customer_id")
    july = o.filter((F.year("d") == 2024) & (F.month("d") == 7)).select("customer_id")
    both = june.intersect(july).withColumn("segment", F.lit("both"))
    june_only = june.subtract(july).withColumn("segment", F.lit("june_only"))
    july_only = july.subtract(june).withColumn("segment", F.lit("july_only"))
    return both.unionByName(june_only).unionByName(july_only)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)


_SILVER = """
  SELECT *, CAST(make_timestamp(order_timestamp * 1000000) AS DATE) AS order_date
  FROM (SELECT DISTINCT * FROM shop_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL)"""

ORDER_NOTIFICATIONS_SQL = f"""
  WITH sub AS (SELECT DISTINCT order_id, customer_id FROM shop_orders WHERE notifications = 'Y'),
  c AS ({_CUSTOMERS})
  SELECT s.order_id, s.order_status, s.status_timestamp, sub.customer_id, c.email
  FROM order_status s JOIN sub ON s.order_id = sub.order_id JOIN c ON sub.customer_id = c.customer_id
  WHERE s.status_timestamp > {NOTIFY_AFTER}"""

ORDERS_DAILY_CUSTOMER_SQL = f"""
  SELECT o.customer_id, c.name, o.order_date, count(*) AS orders, sum(o.quantity) AS units
  FROM ({_SILVER}) o JOIN ({_CUSTOMERS}) c ON o.customer_id = c.customer_id GROUP BY ALL"""

ORDERS_BY_DATE_REFRESH_SQL = """
  SELECT CAST(make_timestamp(order_timestamp * 1000000) AS DATE) AS order_date, count(*) AS total_daily_orders
  FROM (SELECT DISTINCT * FROM shop_orders WHERE order_id IS NOT NULL) GROUP BY ALL"""

CITY_SALES_SQL = f"""
  WITH o AS (SELECT o.*, c.name, c.city FROM ({_SILVER}) o JOIN ({_CUSTOMERS}) c ON o.customer_id = c.customer_id),
  l AS (SELECT city, order_date, customer_id, name, unnest(items) AS it FROM o)
  SELECT city, order_date, customer_id, name, sum(it.subtotal) AS total_sales, sum(it.quantity) AS total_quantity,
         count(DISTINCT it.item_id) AS product_count
  FROM l GROUP BY city, order_date, customer_id, name"""

ORDER_STATUS_MERGE_SQL = f"""
  WITH r AS (SELECT order_id, lower(trim(order_status)) AS status, status_timestamp FROM order_status
             WHERE order_id IS NOT NULL AND order_status IS NOT NULL),
  ranked AS (SELECT *, CASE status WHEN 'placed' THEN 1 WHEN 'preparing' THEN 2 WHEN 'on the way' THEN 3
                         WHEN 'delivered' THEN 4 WHEN 'canceled' THEN 5 ELSE 0 END AS sr FROM r),
  t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY status_timestamp DESC, sr DESC)
                       AS rn FROM ranked WHERE status_timestamp < {LOAD_CUTOFF}) WHERE rn = 1),
  s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY status_timestamp DESC, sr DESC)
                       AS rn FROM ranked WHERE status_timestamp >= {LOAD_CUTOFF}) WHERE rn = 1)
  SELECT t.order_id, CASE WHEN s.status_timestamp > t.status_timestamp THEN s.status ELSE t.status END AS status,
         CASE WHEN s.status_timestamp > t.status_timestamp THEN s.status_timestamp ELSE t.status_timestamp END
           AS status_timestamp
  FROM t LEFT JOIN s ON t.order_id = s.order_id WHERE s.status IS DISTINCT FROM 'canceled'
  UNION ALL
  SELECT s.order_id, s.status, s.status_timestamp FROM s
  WHERE s.order_id NOT IN (SELECT order_id FROM t) AND s.status <> 'canceled'"""

DIM_DATE_SQL = """
  SELECT d AS order_date, CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
         CAST(year(d) AS INTEGER) AS year, strftime(d, '%b-%Y') AS mmmyyyy, strftime(d, '%Y%m') AS yyyymm
  FROM (SELECT DISTINCT CAST(make_timestamp(order_timestamp * 1000000) AS DATE) AS d FROM shop_orders
        WHERE order_id IS NOT NULL)"""

DIM_CUSTOMER_MEMBERS_SQL = f"""
  SELECT o.customer_id, c.name FROM (SELECT DISTINCT customer_id FROM shop_orders
                                     WHERE order_id IS NOT NULL AND customer_id IS NOT NULL) o
  LEFT JOIN ({_CUSTOMERS}) c ON o.customer_id = c.customer_id"""

DIM_PRODUCT_MEMBERS_SQL = """
  SELECT i.item_id, p.name, p.category FROM (SELECT DISTINCT unnest(items).item_id AS item_id FROM shop_orders) i
  LEFT JOIN products p ON i.item_id = p.item_id"""

FACT_SALES_LINES_SQL = f"""
  SELECT order_id, CAST(pos AS INTEGER) AS line, customer_id, it.item_id AS item_id, order_date, it.quantity AS quantity,
         it.subtotal AS subtotal
  FROM (SELECT order_id, customer_id, order_date, unnest(items) AS it, generate_subscripts(items, 1) AS pos
        FROM ({_SILVER}))"""

CUSTOMER_MONTH_RETENTION_SQL = """
  WITH d AS (SELECT customer_id, CAST(make_timestamp(order_timestamp * 1000000) AS DATE) AS d FROM shop_orders
             WHERE customer_id IS NOT NULL),
  j AS (SELECT customer_id FROM d WHERE year(d) = 2024 AND month(d) = 6),
  k AS (SELECT customer_id FROM d WHERE year(d) = 2024 AND month(d) = 7)
  (SELECT customer_id, 'both' AS segment FROM j INTERSECT SELECT customer_id, 'both' FROM k)
  UNION ALL (SELECT customer_id, 'june_only' FROM j EXCEPT SELECT customer_id, 'june_only' FROM k)
  UNION ALL (SELECT customer_id, 'july_only' FROM k EXCEPT SELECT customer_id, 'july_only' FROM j)"""
