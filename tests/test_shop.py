"""Click-stream jobs against their DuckDB reference statements."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, rows_of_sql

from lakeworks.plans import shop

CASES = [
    (shop.shop_events_extract, shop.SHOP_EVENTS_EXTRACT_SQL),
    (shop.shop_item_lines, shop.SHOP_ITEM_LINES_SQL),
    (shop.item_revenue_by_product, shop.ITEM_REVENUE_BY_PRODUCT_SQL),
    (shop.clickpaths, shop.CLICKPATHS_SQL),
    (shop.cart_history, shop.CART_HISTORY_SQL),
    (shop.purchase_item_filters, shop.PURCHASE_ITEM_FILTERS_SQL),
    (shop.shopper_first_touch, shop.SHOPPER_FIRST_TOUCH_SQL),
    (shop.shop_null_counts, shop.SHOP_NULL_COUNTS_SQL),
    (shop.revenue_running_totals, shop.REVENUE_RUNNING_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, sql)


def test_active_users_within_error_bound(spark, sf001):
    got = {r["traffic_source"]: r["active_users"] for r in shop.active_users_approx(spark, sf001).collect()}
    exact = dict(rows_of_sql(sf001, shop.ACTIVE_USERS_EXACT_SQL))
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.15 * n
    ordered = [r["active_users"] for r in shop.active_users_approx(spark, sf001).collect()]
    assert ordered == sorted(ordered, reverse=True)
