"""Order, dimension, taxi and data-check jobs against their DuckDB reference statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from conftest import rows_of_spark, rows_of_sql

from lakeworks.plans import checks, orders


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dimensions_keep_keys_and_members(spark, request, which):
    base = request.getfixturevalue(which)
    cust = orders.dim_customer_incremental(spark, base)
    assert rows_of_spark(cust.select("customer_id", "name")) == rows_of_sql(base, orders.DIM_CUSTOMER_MEMBERS_SQL)
    keys = [r[0] for r in cust.select("customer_key").collect()]
    assert len(keys) == len(set(keys)) and min(keys) > 0
    prod = orders.dim_product_incremental(spark, base)
    assert rows_of_spark(prod.select("item_id", "name", "category")) == rows_of_sql(base, orders.DIM_PRODUCT_MEMBERS_SQL)
    # keys of the first load are unchanged by the second
    o = orders._orders(spark, base)
    first = orders.customer_dimension(o.filter(f"order_timestamp < {orders.LOAD_CUTOFF}"),
                                      orders._customers(spark, base), cutoff=0)
    both = first.join(cust, "customer_id").filter(first["customer_key"] != cust["customer_key"]).count()
    assert both == 0


def test_fact_load_has_each_line_once(spark, sf001):
    facts = orders.fact_sales_load(spark, sf001)
    got = rows_of_spark(facts.select("order_id", "line", "customer_id", "item_id", "order_date", "quantity", "subtotal"))
    assert got == rows_of_sql(sf001, orders.FACT_SALES_LINES_SQL)
    assert facts.filter("customer_key IS NULL").count() == 0


def test_constrained_write_is_refused(spark, sf001, tmp_path):
    with pytest.raises(checks.ConstraintViolation):
        checks.write_with_constraints(checks.read_table(spark, sf001, "taxi_trips"), str(tmp_path / "t"))
    assert not (tmp_path / "t").exists()


def test_adding_a_constraint_checks_existing_rows(spark, sf001, tmp_path):
    path = str(tmp_path / "trips")
    checks.read_table(spark, sf001, "taxi_trips").filter("VendorID IS NOT NULL").write.parquet(path)
    declared = checks.add_constraint(spark, path, ("vendor_not_null", "not_null", "VendorID"))
    assert declared == [("vendor_not_null", "not_null", "VendorID")]
    with pytest.raises(checks.ConstraintViolation):
        checks.add_constraint(spark, path, ("passengers_positive", "check", "passenger_count > 0"))
    assert checks.declared_constraints(spark, path) == declared
    with pytest.raises(checks.ConstraintViolation):  # a declared constraint holds for every later write
        checks.write_with_constraints(spark.read.parquet(path).limit(1).withColumn("VendorID", F.lit(None).cast("long")), path, [])


def test_accepted_values_are_compared_exactly(spark, tmp_path):
    spark.createDataFrame([(1, "placed"), (1, " PLACED"), (2, " PLACED"), (3, None), (None, "lost")], "order_id long, order_status string"
                          ).write.parquet(f"{tmp_path}/order_status.parquet")
    assert sorted(map(tuple, checks.check_accepted_values(spark, str(tmp_path)).collect())) == [(" PLACED", 2), ("lost", 1)]


def test_statuses_without_an_order_are_counted(spark, tmp_path):
    spark.createDataFrame([(1,), (None,)], "order_id long").write.parquet(f"{tmp_path}/shop_orders.parquet")
    spark.createDataFrame([(1,), (2,), (2,), (None,)], "order_id long").write.parquet(f"{tmp_path}/order_status.parquet")
    assert checks.check_relationships(spark, str(tmp_path)).collect() == [(2, 2)]
