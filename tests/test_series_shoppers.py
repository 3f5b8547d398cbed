"""Series without gaps, recommendations and attribution against DuckDB statements of them."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, rows_of_spark

from lakeworks.plans import series, shoppers

CASES = [
    (series.order_status_by_day, series.ORDER_STATUS_BY_DAY_SQL),
    (series.turbine_hourly_series, series.TURBINE_HOURLY_SERIES_SQL),
    (series.resting_heart_rate_alerts, series.RESTING_HEART_RATE_ALERTS_SQL),
    (shoppers.product_recommendations, shoppers.PRODUCT_RECOMMENDATIONS_SQL),
    (shoppers.purchase_attribution, shoppers.PURCHASE_ATTRIBUTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, sql)


EVENT = ("user_id string, event_name string, event_timestamp long, traffic_source string, "
         "ecommerce struct<purchase_revenue_in_usd: double>")


def test_touches_count_from_both_ends_of_their_time(spark):
    day, at = shoppers.DAY, 100 * shoppers.DAY
    rows = [("a", "main", at - 30 * day, "mail", None), ("a", "main", at - 30 * day - 1, "search", None),
            ("a", "cart", at, "mail", None), ("a", "finalize", at, None, (90.0,)),
            ("b", "finalize", at, "search", (None,)), ("b", "main", at + 1, "mail", None)]
    found = {r[0]: r[1:] for r in rows_of_spark(shoppers.attribute(spark.createDataFrame(rows + rows, EVENT)))}
    assert found == {"mail": (1, 60.0, 0.0), None: (1, 30.0, 90.0), "search": (1, 0.0, 0.0)}


def test_empty_tables_give_no_rows(spark, odd):
    none = lambda name: spark.read.parquet(f"{odd}/{name}.parquet").filter("false")
    assert series.status_levels(none("order_status")).count() == 0
    assert series.hourly(none("sensor_readings"), ["rpm"]).count() == 0
    assert shoppers.recommend(none("shop_orders")).count() == 0
    assert shoppers.attribute(none("shop_events")).count() == 0
