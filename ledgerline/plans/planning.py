"""Reports for planning and campaigns: customer scores, margins and a sales forecast."""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerline.functions.dates import month_start
from ledgerline.operators import ordering, skew
from ledgerline.plans import sql_parts as _sp
from ledgerline.plans.model import SalesWarehouse

#: Scores run from 1 (worst) to this (best).
SCORES = 5
#: A year's growth seldom lasts, so a forecast takes over this much of it.
LASTING_GROWTH = 0.25
#: How much of the seasonal pattern of earlier years a forecast may take over; the best of these is chosen per category.
SEASON_SHARES = (0.0, 0.25, 0.5, 0.75, 1.0)


# ---------------------------------------------------------------- builders

def rfm_scores(sales: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores per customer: their fifth among all customers, equal values alike."""
    customers = (sales.where(F.col("sls_cust_id").isNotNull()).groupBy("sls_cust_id")
                 .agg(F.max("sls_order_dt").alias("last_order_date"), F.count_distinct("sls_ord_num").alias("orders"),
                      F.sum("sls_sales").cast("bigint").alias("sales_amount")).checkpoint())
    number = customers.count()
    scored = customers
    for value, score in (("last_order_date", "recency_score"), ("orders", "frequency_score"), ("sales_amount", "monetary_score")):
        below = ordering.rows_below(scored, value, "_below")
        scored = below.withColumn(score, (F.expr(f"{SCORES} * _below div {max(number, 1)}") + 1).cast("int")).drop("_below")
    return scored


def sales_with_version(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per product number and order date, with ``version``: the product version in force on that date, or NULL.

    The version is the latest one that started by then; of several, the one with the largest id, cost and category.
    Lines are added up per product and day before they meet the versions, so a best seller is a few thousand rows.
    Each version lasts until the next one starts, so a day meets one version at most.
    ``known_lines``, ``sales_amount`` and ``quantity`` cover lines with both an amount and a quantity.
    """
    known = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    daily = (skew.deal_by(sales, ["sls_prd_key", "sls_order_dt"]).where(F.col("sls_order_dt").isNotNull()).groupBy("sls_prd_key", "sls_order_dt")
             .agg(F.count(F.lit(1)).alias("lines"), F.count_if(known).alias("known_lines"),
                  F.sum(F.when(known, F.col("sls_sales"))).alias("sales_amount"), F.sum(F.when(known, F.col("sls_quantity"))).alias("quantity")))
    started = Window.partitionBy("prd_key").orderBy("_from")
    versions = (products.where(F.col("prd_start_dt").isNotNull()).groupBy("prd_key", F.col("prd_start_dt").alias("_from"))
                .agg(F.max(F.struct("prd_start_dt", "prd_id", "prd_cost", "cat_id")).alias("version"))
                .withColumn("_until", F.lead("_from").over(started)))
    fits = ((F.col("sls_prd_key") == F.col("prd_key")) & (F.col("_from") <= F.col("sls_order_dt"))
            & (F.col("_until").isNull() | (F.col("sls_order_dt") < F.col("_until"))))
    return daily.join(versions, fits, "left").select(*daily.columns, "version")


def category_margins(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, cost and margin per order month and category, over lines whose cost is known."""
    costed = F.col("version.prd_cost") > 0

    def total(value) -> F.Column:
        return F.coalesce(F.sum(F.when(costed, value)), F.lit(0)).cast("bigint")
    return (sales_with_version(sales, products)
            .groupBy(month_start("sls_order_dt").alias("order_month"), F.col("version.cat_id").alias("category_id"))
            .agg(F.sum("lines").alias("lines"), total(F.col("known_lines")).alias("costed_lines"), total(F.col("sales_amount")).alias("sales_amount"),
                 total(F.col("quantity") * F.col("version.prd_cost")).alias("cost_amount"))
            .withColumn("margin", F.col("sales_amount") - F.col("cost_amount")))


def category_months(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Sales amount per product category and order month; products of no known category count as one."""
    names = categories.groupBy("id").agg(F.min("cat").alias("category"))
    return (sales_with_version(sales, products).withColumn("id", F.col("version.cat_id")).join(names, "id", "left")
            .groupBy("category", month_start("sls_order_dt").alias("month")).agg(F.sum("sales_amount").cast("double").alias("sales_amount")))


def forecast_year(years: np.ndarray, share: float) -> np.ndarray:
    """The year after ``years`` (one row of twelve monthly amounts for each, the latest last).

    Its total is last year's, changed by a part of last year's growth.  It is spread over the months evenly and,
    to the given share, as in all earlier years.
    """
    totals = years.sum(axis=1)
    growth = totals[-1] / totals[-2] - 1 if len(totals) > 1 and totals[-2] > 0 else 0.0
    season = (years[totals > 0] / totals[totals > 0, None]).mean(axis=0) if totals.any() else np.full(12, 1 / 12)
    return totals[-1] * (1 + LASTING_GROWTH * growth) * (share * season + (1 - share) / 12)


def seasonal_forecast(months: DataFrame, first_month: _dt.date) -> DataFrame:
    """Forecast the twelve months from ``first_month`` on, per category, from the months before it.

    ``months`` has a ``category``, ``month`` and ``sales_amount``, one row per category and month, so a category is
    a few dozen rows.  Its seasonal share is the one that would have forecast the last known year best.
    """
    def fit(key: tuple, history: pd.DataFrame) -> pd.DataFrame:
        ago = (first_month.year - history["month"].map(lambda m: m.year)) * 12 + first_month.month - history["month"].map(lambda m: m.month)
        count = 12 * -(-int(ago.max()) // 12)
        amounts = np.zeros(count)
        amounts[count - ago.to_numpy()] = history["sales_amount"].fillna(0)
        years = amounts.reshape(-1, 12)
        share = SEASON_SHARES[len(SEASON_SHARES) // 2]
        if len(years) > 2:
            share = min(SEASON_SHARES, key=lambda x: np.abs(forecast_year(years[:-1], x) - years[-1]).sum())
        ahead = [_dt.date(first_month.year + (first_month.month - 1 + i) // 12, (first_month.month - 1 + i) % 12 + 1, 1) for i in range(12)]
        return pd.DataFrame({"category": key[0], "order_month": ahead, "sales_forecast": forecast_year(years, share).round(2)})

    past = months.where(F.col("month") < F.lit(first_month)).select("category", "month", "sales_amount")
    return past.groupBy("category").applyInPandas(fit, "category string, order_month date, sales_forecast double")


# ---------------------------------------------------------------- queries

def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How recently, how often and for how much each customer bought, as scores."""
    return rfm_scores(SalesWarehouse(spark, source_dir).silver_sales)


def margin_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross margin by order month and product category."""
    wh = SalesWarehouse(spark, source_dir)
    return category_margins(wh.silver_sales, wh.silver_products)


def forecast_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per product category for the year after the last month on record."""
    wh = SalesWarehouse(spark, source_dir)
    months = category_months(wh.silver_sales, wh.silver_products, wh.silver_categories).checkpoint()
    last = months.agg(F.max("month")).first()[0]
    first = _dt.date(last.year + last.month // 12, last.month % 12 + 1, 1) if last else _dt.date(1970, 1, 1)
    return seasonal_forecast(months, first)


# ---------------------------------------------------------------- DuckDB statements of the same results

CUSTOMER_RFM_SCORES_SQL = _sp.with_ctes(_sp.SILVER + ("""
customers AS (
  SELECT sls_cust_id, max(sls_order_dt) AS last_order_date, count(DISTINCT sls_ord_num) AS orders, CAST(sum(sls_sales) AS BIGINT) AS sales_amount
  FROM silver_sales WHERE sls_cust_id IS NOT NULL GROUP BY 1)""",), f"""
SELECT *,
  CAST(1 + {SCORES} * (rank() OVER (ORDER BY last_order_date NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + {SCORES} * (rank() OVER (ORDER BY orders NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + {SCORES} * (rank() OVER (ORDER BY sales_amount NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM customers""")

MARGIN_BY_CATEGORY_MONTH_SQL = _sp.with_ctes(_sp.SILVER + ("""
lines AS (SELECT row_number() OVER () AS n, * FROM silver_sales WHERE sls_order_dt IS NOT NULL)""", """
costed AS (
  SELECT l.n, any_value(l.sls_order_dt) AS day, any_value(l.sls_sales) AS amount, any_value(l.sls_quantity) AS quantity,
    first(p.cat_id ORDER BY p.prd_start_dt DESC NULLS LAST, p.prd_id DESC NULLS LAST, p.prd_cost DESC NULLS LAST, p.cat_id DESC NULLS LAST) AS cat_id,
    first(p.prd_cost ORDER BY p.prd_start_dt DESC NULLS LAST, p.prd_id DESC NULLS LAST, p.prd_cost DESC NULLS LAST, p.cat_id DESC NULLS LAST) AS cost
  FROM lines l LEFT JOIN silver_products p ON l.sls_prd_key = p.prd_key AND p.prd_start_dt <= l.sls_order_dt GROUP BY l.n)"""), """
SELECT CAST(date_trunc('month', day) AS DATE) AS order_month, cat_id AS category_id, count(*) AS lines,
  count(*) FILTER (WHERE cost > 0 AND amount IS NOT NULL AND quantity IS NOT NULL) AS costed_lines,
  CAST(coalesce(sum(amount) FILTER (WHERE cost > 0 AND quantity IS NOT NULL), 0) AS BIGINT) AS sales_amount,
  CAST(coalesce(sum(quantity * cost) FILTER (WHERE cost > 0 AND amount IS NOT NULL), 0) AS BIGINT) AS cost_amount,
  CAST(coalesce(sum(amount - quantity * cost) FILTER (WHERE cost > 0), 0) AS BIGINT) AS margin
FROM costed GROUP BY 1, 2""")
