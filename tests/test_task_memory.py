"""A task's share of the rows stays the same however many rows there are."""

import datetime as dt

import pytest

from ledgerline import settings
from ledgerline.operators import quality, skew
from ledgerline.plans import gold, planning


@pytest.fixture()
def small_tasks(spark):
    spark.conf.set(settings.HOT_KEY_ROWS_KEY, "20")
    spark.conf.set(settings.BROADCAST_ROWS_KEY, "5")
    yield
    spark.conf.unset(settings.HOT_KEY_ROWS_KEY)
    spark.conf.unset(settings.BROADCAST_ROWS_KEY)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_rows_are_counted_in_tasks_of_bounded_size(spark, small_tasks):
    rows = [(i, str(i)) for i in range(1990)] + [(None, "x")] * 7 + [(5, None)] * 2 + [(5, "5")]
    found = quality.duplicate_rows(spark.createDataFrame(rows, "a int, b string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(None, "x", 7), (5, None, 2), (5, "5", 2)], key=str)
    assert ", 200), REPARTITION_BY_NUM" in plan(found)


def test_daily_sales_are_added_up_in_tasks_of_bounded_size(spark, small_tasks):
    day = dt.date(2013, 1, 1)
    sales = spark.createDataFrame([(str(i % 1000), day, 2, 1) for i in range(2000)],
                                  "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int")
    products = spark.createDataFrame([("7", day, 1, 5, "a")], "prd_key string, prd_start_dt date, prd_id long, prd_cost int, cat_id string")
    daily = planning.sales_with_version(sales, products)
    assert daily.where("lines = 2 AND sales_amount = 4").count() == 1000
    assert ", 200), REPARTITION_BY_NUM" in plan(daily)


def test_lines_are_not_shuffled_by_customer_for_a_report_by_product(spark, small_tasks):
    sales = spark.createDataFrame([("o", "p", c, None, None, None, 2, 1, 2) for c in [*range(30), None, 99]],
                                  "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_ship_dt date, "
                                  "sls_due_dt date, sls_sales int, sls_quantity int, sls_price int")
    # Customer 3 has three dimension rows, so its line counts three times.
    customers = spark.createDataFrame(list(enumerate([*range(30), 3, 3])), "customer_key long, customer_id long")
    products = spark.createDataFrame([(1, "p", "Bikes")], "product_key long, product_number string, category string")
    fact = gold.fact_by_product(sales, products, customers, ("category",))
    whole = gold.fact_with_attributes(sales, products, customers, ("category",)).drop("customer_key")
    assert fact.columns == whole.columns and fact.count() == 34
    assert fact.exceptAll(whole).isEmpty() and whole.exceptAll(fact).isEmpty()
    lines = plan(fact).split("BroadcastExchange")[0]
    assert "BroadcastHashJoin" in lines and "SortMergeJoin" not in lines


def test_keys_are_counted_one_by_one_only_where_one_may_be_hot(spark):
    rows = spark.createDataFrame([(i, "a") for i in range(300)] + [(7, "b")] * 40 + [(None, "c")] * 50, "id long, t string")
    assert sorted(map(tuple, skew.hot_keys(rows, ["id"], 30).collect()), key=str) == [(7, 41), (None, 50)]
    none = skew.hot_keys(rows, ["id"], 60)
    assert none.isEmpty() and "Aggregate" not in plan(none)
