"""What shoppers may buy next, and which traffic sources led them to what they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.operators.joins import next_in_sequence, running_totals
from lakeworks.session import stored
from lakeworks.sources.tables import read_table

RECOMMENDED = 5
TOUCH_DAYS = 30
DAY = 86_400_000_000  # microseconds


def recommend(orders: DataFrame, count: int = RECOMMENDED) -> DataFrame:
    """For each customer, the ``count`` products not ordered yet that are most similar to those ordered.

    Two products are similar if many of their buyers bought both: shared buyers over the geometric
    mean of their numbers of buyers. A product's score is the sum over what the customer ordered. A
    customer's products are held together; they are never more than the catalogue has.
    """
    lines = orders.filter("order_id is not null and customer_id is not null").select("customer_id", F.explode("items.item_id").alias("item_id"))
    baskets = stored(lines.filter("item_id is not null").groupBy("customer_id").agg(F.collect_set("item_id").alias("ordered")), "baskets")
    owned = baskets.withColumn("item", F.explode("ordered"))
    buyers = owned.groupBy("item").agg(F.count("*").alias("buyers"))
    shared = (owned.select("item", F.explode("ordered").alias("other")).filter("item != other")
              .groupBy("item", "other").agg(F.count("*").alias("shared")))
    # At most one row for each pair of the catalogue's products; stored, so that Spark sees the size.
    similar = stored(shared.join(buyers, "item").join(buyers.toDF("other", "others"), "other").select(
        "item", "other", (F.col("shared") / F.sqrt(F.col("buyers") * F.col("others"))).alias("similarity")), "similar-products")
    scores = (owned.join(similar, "item").filter(~F.array_contains("ordered", F.col("other")))
              .groupBy("customer_id", F.col("other").alias("item_id")).agg(F.round(F.sum("similarity"), 6).alias("score")))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "item_id")
    return scores.filter("score > 0").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count).select(
        "customer_id", "rank", "item_id", "score")


def product_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Five products for each customer to order next, judged by what customers with the same products ordered."""
    return recommend(read_table(spark, base, "shop_orders"))


def attribute(events: DataFrame, days: int = TOUCH_DAYS) -> DataFrame:
    """Revenue of purchases by traffic source, shared equally among the shopper's events of the last ``days``.

    Purchases are never paired with events. A purchase's number of touches is a difference of two running
    totals, and what a touch earns is again the difference of the running shares at both ends of the time in
    which purchases count it. Events without a time are left out.
    """
    bought, reach = F.col("event_name") == "finalize", days * DAY
    # Structs as keys, because two unknown sources are equal then.
    moments = stored(
        events.distinct().filter("event_timestamp is not null")
        .groupBy(F.struct("user_id").alias("who"), F.struct("traffic_source").alias("source"), F.col("event_timestamp").alias("at"))
        .agg(F.count("*").alias("touches"), F.count_if(bought).alias("purchases"),
             F.sum(F.when(bought, F.coalesce("ecommerce.purchase_revenue_in_usd", F.lit(0.0)))).alias("revenue")), "touches")
    bucket = F.floor(F.col("at") / DAY)
    purchases = moments.filter("purchases > 0").groupBy("who", "at").agg(F.sum("revenue").alias("revenue"), F.sum("purchases").alias("purchases"))

    # side: 0 asks for the total before a moment, 2 for the total up to and with it.
    none = F.lit(None).cast("long")
    ask = lambda at, side, sign: purchases.select("who", at.alias("at"), F.lit(side).alias("side"), none.alias("touches"),
                                                  F.col("at").alias("purchase"), F.lit(sign).alias("sign"))
    asked = moments.select("who", "at", F.lit(1).alias("side"), "touches", none.alias("purchase"), F.lit(0).alias("sign")).unionByName(
        ask(F.col("at"), 2, 1)).unionByName(ask(F.col("at") - reach, 0, -1))
    counted = (running_totals(asked, ["who"], ["at", "side"], ["touches"], bucket).filter("purchase is not null")
               .groupBy("who", F.col("purchase").alias("at")).agg(F.sum(F.col("sign") * F.col("touches")).alias("touches")))
    shares = purchases.join(counted, ["who", "at"]).select(
        "who", "at", F.lit(1).alias("side"), (F.col("revenue") / F.col("touches")).alias("share"), "purchases")

    # A purchase with several touches of one source is counted at the last of them.
    touched = next_in_sequence(moments, ["who", "source"], "at", "next", bucket)
    end = F.col("at") + reach
    asks = F.explode(F.array(
        F.struct(F.col("at"), F.lit(0).alias("side"), (-F.col("touches")).alias("earn"), F.lit(-1).alias("count")),
        F.struct(end.alias("at"), F.lit(2).alias("side"), F.col("touches").alias("earn"), F.lit(0).alias("count")),
        F.struct(F.least(end, F.col("next") - 1).alias("at"), F.lit(2).alias("side"), F.lit(0).cast("long").alias("earn"), F.lit(1).alias("count"))))
    rows = touched.select("who", "source", asks.alias("ask")).select("who", "source", "ask.*").unionByName(shares, allowMissingColumns=True)
    earned = running_totals(rows, ["who"], ["at", "side"], ["share", "purchases"], bucket).filter("earn is not null").select(
        "source", (F.col("count") * F.col("purchases")).alias("purchases"), (F.col("earn") * F.col("share")).alias("revenue"), F.lit(0.0).alias("last"))
    last = moments.filter("purchases > 0").select("source", F.lit(0).cast("long").alias("purchases"), F.lit(0.0).alias("revenue"), F.col("revenue").alias("last"))
    return earned.unionByName(last).groupBy("source").agg(
        F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"), F.sum("last").alias("last_touch_revenue")
    ).filter("purchases > 0").select("source.traffic_source", "purchases", "revenue", "last_touch_revenue")


def purchase_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Revenue of each traffic source: shared among all touches of the last 30 days, and by the purchase's own source."""
    return attribute(read_table(spark, base, "shop_events"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

PRODUCT_RECOMMENDATIONS_SQL = """
  WITH o AS (SELECT DISTINCT customer_id, item_id FROM (
               SELECT customer_id, unnest(items).item_id AS item_id FROM shop_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL)
             WHERE item_id IS NOT NULL),
  b AS (SELECT item_id, count(*) AS n FROM o GROUP BY item_id),
  s AS (SELECT x.item_id AS a, y.item_id AS b, count(*) AS n FROM o x JOIN o y USING (customer_id) WHERE x.item_id <> y.item_id GROUP BY ALL),
  v AS (SELECT s.a, s.b, s.n / sqrt(p.n * q.n) AS v FROM s JOIN b p ON p.item_id = s.a JOIN b q ON q.item_id = s.b),
  c AS (SELECT o.customer_id, v.b AS item_id, round(sum(v.v), 6) AS score FROM o JOIN v ON v.a = o.item_id
        WHERE NOT EXISTS (SELECT 1 FROM o h WHERE h.customer_id = o.customer_id AND h.item_id = v.b) GROUP BY ALL)
  SELECT customer_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, item_id) AS rank FROM c WHERE score > 0) WHERE rank <= 5"""

PURCHASE_ATTRIBUTION_SQL = f"""
  WITH e AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM shop_events)),
  p AS (SELECT id, user_id, event_timestamp AS at, traffic_source AS own, coalesce(ecommerce.purchase_revenue_in_usd, 0) AS revenue
        FROM e WHERE event_name = 'finalize'),
  t AS (SELECT p.id, p.revenue, e.traffic_source, e.id = p.id AS own, count(*) OVER (PARTITION BY p.id) AS n
        FROM p JOIN e ON e.user_id = p.user_id AND e.event_timestamp BETWEEN p.at - {TOUCH_DAYS * DAY} AND p.at)
  SELECT traffic_source, count(DISTINCT id) AS purchases, sum(revenue / n) AS revenue,
         sum(CASE WHEN own THEN revenue ELSE 0 END) AS last_touch_revenue FROM t GROUP BY traffic_source"""
