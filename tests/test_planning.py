"""Scores and forecasts on small tables and against last year's figures."""

import datetime as dt

from pyspark.sql import functions as F

import oracle
from ledgerline.operators import ordering
from ledgerline.plans import planning
from ledgerline.plans.model import SalesWarehouse


def test_rows_below_counts_strictly_lower_rows(spark):
    values = [None, None, 3, 1, 3, 2, 1, 1] * 5
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    rank = [-1 if v is None else v for v in values]
    expected = {i: sum(other < own for other in rank) for i, own in enumerate(rank)}
    assert {r["id"]: r["n"] for r in ordering.rows_below(df, "v", "n").collect()} == expected


def test_each_day_meets_the_version_in_force(spark):
    days = [dt.date(2013, 1, d) for d in range(1, 31)]
    sales = spark.createDataFrame([("p", day, 2, 1) for day in days] + [(None, days[0], 2, 1)],
                                  "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int")
    versions = [("p", days[9], 1, 5, "a"), ("p", days[9], 2, None, "b"), ("p", days[19], 1, 7, None), ("p", None, 9, 9, "c"), (None, days[0], 9, 9, "c")]
    products = spark.createDataFrame(versions, "prd_key string, prd_start_dt date, prd_id long, prd_cost int, cat_id string")
    got = planning.sales_with_version(sales, products)
    ids = {(r["sls_prd_key"], r["sls_order_dt"]): r["version"] and tuple(r["version"])[1:] for r in got.collect()}
    assert ids == {("p", day): None if i < 9 else (2, None, "b") if i < 19 else (1, 7, None) for i, day in enumerate(days)} | {(None, days[0]): None}
    # Joined rows are complete: nothing has to be sorted and grouped after the join.
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")


def test_forecast_beats_the_same_month_of_the_year_before(spark):
    wh = SalesWarehouse(spark, oracle.data_dir("sf0.1"))
    months = planning.category_months(wh.silver_sales, wh.silver_products, wh.silver_categories).where("category IS NOT NULL").checkpoint()
    real = {(r["category"], r["month"]): r["sales_amount"] for r in months.collect()}
    for year in (2013, 2014):
        forecast = planning.seasonal_forecast(months, dt.date(year, 1, 1)).collect()
        assert len(forecast) == 12 * len({category for category, _ in real})
        ours = sum(abs(r["sales_forecast"] - real.get((r["category"], r["order_month"]), 0)) for r in forecast)
        naive = sum(abs(real.get((r["category"], r["order_month"].replace(year=year - 1)), 0) - real.get((r["category"], r["order_month"]), 0)) for r in forecast)
        assert ours < naive


def test_forecast_follows_a_strong_season_and_short_histories(spark):
    # Invented sales: umbrellas sell ten times as well in November; kites have one month on record.
    rows = [("umbrellas", dt.date(y, m, 1), 1000.0 if m == 11 else 100.0) for y in (2011, 2012, 2013) for m in range(1, 13)]
    months = spark.createDataFrame([*rows, ("kites", dt.date(2013, 5, 1), 12.0), (None, dt.date(2013, 5, 1), None)],
                                   "category string, month date, sales_amount double")
    got = {(r["category"], r["order_month"]): r["sales_forecast"] for r in planning.seasonal_forecast(months, dt.date(2014, 1, 1)).collect()}
    assert got["umbrellas", dt.date(2014, 11, 1)] == 1000 and got["umbrellas", dt.date(2014, 3, 1)] == 100
    assert abs(sum(v for (c, _), v in got.items() if c == "kites") - 12) < 0.1 and len(got) == 36


def test_scores_by_hand(spark):
    # Five customers with 1 to 5 orders; the third has no dates, the fourth no amounts.
    rows = [(c, f"{c}-{o}", None if c == 3 else dt.date(2014, 1, c), None if c == 4 else 10) for c in range(1, 6) for o in range(c)]
    sales = spark.createDataFrame([*rows, (None, "x", None, 1)], "sls_cust_id long, sls_ord_num string, sls_order_dt date, sls_sales int")
    got = {r["sls_cust_id"]: (r["recency_score"], r["frequency_score"], r["monetary_score"]) for r in planning.rfm_scores(sales).collect()}
    assert got == {1: (2, 1, 2), 2: (3, 2, 3), 3: (1, 3, 4), 4: (4, 4, 1), 5: (5, 5, 5)}
    assert planning.rfm_scores(sales.where(F.lit(False))).count() == 0
