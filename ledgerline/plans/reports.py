"""Sales reports over the gold model.

Every report aggregates with Spark's two-phase (map-side partial, then
final) aggregation, so a customer, product or month that holds a large share
of the lines is pre-reduced on every task before anything is shuffled.
Windows only run over already-aggregated rows whose count is bounded by the
calendar (months) or are computed with range partitioning (ranks).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerline import session, settings
from ledgerline.functions.dates import month_start
from ledgerline.operators import joins, ordering, skew
from ledgerline.plans import sql_parts as _sp
from ledgerline.plans.model import SalesWarehouse


def _sum_long(c: str) -> F.Column:
    return F.sum(c).cast("bigint")


# ---------------------------------------------------------------- builders

def sales_by_month_category_country_report(fact: DataFrame) -> DataFrame:
    """Amount, quantity and lines by order month, category and country.

    ``fact`` carries ``category`` and ``country`` from the dimensions.
    """
    return (fact.groupBy(month_start("order_date").alias("order_month"), "category", "country")
            .agg(_sum_long("sales_amount").alias("sales_amount"),
                 _sum_long("quantity").alias("quantity"),
                 F.count(F.lit(1)).alias("lines")))


def customer_behaviour(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Orders, sales, quantity, products and order date span per customer."""
    per_customer = (fact.where(F.col("customer_key").isNotNull())
                    .groupBy("customer_key")
                    .agg(F.count_distinct("order_number").alias("orders"),
                         _sum_long("sales_amount").alias("sales_amount"),
                         _sum_long("quantity").alias("quantity"),
                         F.count_distinct("product_key").alias("products"),
                         F.min("order_date").alias("first_order_date"),
                         F.max("order_date").alias("last_order_date")))
    dim = dim_customers.select("customer_key", "customer_number", "country")
    return per_customer.join(dim, "customer_key").select(
        "customer_key", "customer_number", "country", "orders", "sales_amount", "quantity",
        "products", "first_order_date", "last_order_date")


def product_totals(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Lines, sales, quantity and buyers per product that sold."""
    per_product = (fact.where(F.col("product_key").isNotNull())
                   .groupBy("product_key")
                   .agg(F.count(F.lit(1)).alias("lines"),
                        _sum_long("sales_amount").alias("sales_amount"),
                        _sum_long("quantity").alias("quantity"),
                        F.count_distinct("customer_key").alias("buyers")))
    dim = dim_products.select("product_key", "product_number", "category")
    return per_product.join(dim, "product_key")


def maintenance_report(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Products, lines and sales by category, subcategory and maintenance need, unsold products included."""
    sold = fact.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.count(F.lit(1)).alias("lines"), _sum_long("sales_amount").alias("sales_amount"))
    return (dim_products.join(sold, "product_key", "left").groupBy("category", "subcategory", "maintenance")
            .agg(F.count(F.lit(1)).alias("products"), F.coalesce(_sum_long("lines"), F.lit(0)).alias("lines"),
                 F.coalesce(_sum_long("sales_amount"), F.lit(0)).alias("sales_amount")))


def product_performance(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Product totals with the dense rank of sales within the category."""
    totals = product_totals(fact, dim_products)
    # A category holds at most as many sold products as the dimension lists,
    # so hot categories are found on the (stored) dimension, not the fact.
    hot = skew.hot_keys(dim_products.select("category"), ["category"],
                        session.hot_key_rows(fact.sparkSession)).select("category")
    ranked = ordering.dense_rank_within(totals, ["category"], "sales_amount", "category_rank", hot=hot)
    return ranked.select("product_key", "product_number", "category", "lines", "sales_amount",
                         "quantity", "buyers", F.col("category_rank").cast("int").alias("category_rank"))


def top_products(fact: DataFrame, dim_products: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` best-selling products of each category, ties included.

    Spark applies the rank limit on each task before the shuffle, so only
    candidate rows per category travel, however large a category is.
    """
    totals = product_totals(fact, dim_products).where(F.col("sales_amount").isNotNull())
    w = Window.partitionBy("category").orderBy(F.col("sales_amount").desc())
    return (totals.withColumn("rnk", F.rank().over(w)).where(F.col("rnk") <= top)
            .select("category", "product_key", "product_number", "sales_amount",
                    F.col("rnk").cast("int").alias("rnk")))


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Monthly totals with running total and change on the previous month.

    The window runs over one row per month, a calendar-bounded set.
    """
    # Both distinct counts share one Expand; the partial aggregation then runs
    # on (month, value), so a busy month never meets in a single task.
    monthly = (fact.where(F.col("order_date").isNotNull())
               .groupBy(month_start("order_date").alias("order_month"))
               .agg(_sum_long("sales_amount").alias("sales_amount"),
                    _sum_long("quantity").alias("quantity"),
                    F.count_distinct("order_number").alias("orders"),
                    F.count_distinct("customer_key").alias("customers")))
    running = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous = Window.orderBy("order_month")
    return monthly.select(
        "order_month", "sales_amount", "quantity", "orders", "customers",
        F.sum("sales_amount").over(running).cast("bigint").alias("running_sales"),
        (F.col("sales_amount") - F.lag("sales_amount").over(previous)).cast("bigint").alias("sales_change"))


def sales_by_country_year_report(fact: DataFrame) -> DataFrame:
    """Amount, lines and customers by country and order year (fact carries country)."""
    return (fact.groupBy("country", F.year("order_date").alias("order_year"))
            .agg(_sum_long("sales_amount").alias("sales_amount"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("customer_key").alias("customers")))


AGE_BANDS = (
    # (lower bound in whole years, label), checked from the oldest band down.
    (70, "70 and over"), (60, "60-69"), (50, "50-59"), (40, "40-49"), (30, "30-39"), (0, "under 30"))
UNKNOWN_BAND = "unknown"


def age_in_years(birthdate: F.Column, as_of: _dt.date) -> F.Column:
    """Whole years completed from ``birthdate`` to ``as_of``."""
    ref = F.lit(as_of)
    before_birthday = (F.month(ref) < F.month(birthdate)) | (
        (F.month(ref) == F.month(birthdate)) & (F.dayofmonth(ref) < F.dayofmonth(birthdate)))
    return F.year(ref) - F.year(birthdate) - F.when(before_birthday, 1).otherwise(0)


def age_band(age: F.Column) -> F.Column:
    expr = F.when(age.isNull(), F.lit(UNKNOWN_BAND))
    for low, label in AGE_BANDS:
        expr = expr.when(age >= low, F.lit(label))
    return expr.otherwise(F.lit(AGE_BANDS[-1][1]))


def age_band_sales_report(fact: DataFrame, as_of: _dt.date) -> DataFrame:
    """Sales, lines and customers by age band (fact carries ``birthdate``)."""
    band = age_band(age_in_years(F.col("birthdate"), as_of)).alias("age_band")
    return (fact.groupBy(band)
            .agg(_sum_long("sales_amount").alias("sales_amount"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("customer_key").alias("customers")))


def shipping_lead_time(sales: DataFrame) -> DataFrame:
    """Monthly lines, mean and longest shipping lead time, and early shipments."""
    days = F.datediff("sls_ship_dt", "sls_order_dt")
    return (sales.where(F.col("sls_order_dt").isNotNull())
            .groupBy(month_start("sls_order_dt").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.avg(days).cast("double").alias("avg_ship_days"),
                 F.max(days).cast("int").alias("max_ship_days"),
                 F.count(F.when(F.col("sls_ship_dt") < F.col("sls_order_dt"), 1)).alias("shipped_before_order")))


def cohorts(sales: DataFrame) -> DataFrame:
    """Active customers by first-order-month cohort and months since.

    Lines are first reduced to distinct (customer, month) pairs, so the
    per-customer window sees at most one row per calendar month.
    """
    active = (sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
              .select("sls_cust_id", month_start("sls_order_dt").alias("month")).distinct())
    first = F.min("month").over(Window.partitionBy("sls_cust_id"))
    with_cohort = active.withColumn("cohort_month", first)
    offset = (F.months_between("month", "cohort_month")).cast("int")
    return (with_cohort.groupBy("cohort_month", offset.alias("month_offset"))
            .agg(F.count(F.lit(1)).alias("customers")))


def approx_monthly_customers(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per month (HyperLogLog++) and exact lines."""
    return (sales.where(F.col("sls_order_dt").isNotNull())
            .groupBy(month_start("sls_order_dt").alias("order_month"))
            .agg(F.approx_count_distinct("sls_cust_id", rsd).alias("customers"),
                 F.count(F.lit(1)).alias("lines")))


def order_values(sales: DataFrame) -> DataFrame:
    """Value and year of each order (a non-NULL order number) with a dated line."""
    return (sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_ord_num").isNotNull())
            .groupBy("sls_ord_num")
            .agg(F.sum("sls_sales").alias("order_value"),
                 F.year(F.min("sls_order_dt")).alias("order_year")))


def approx_order_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of order value per year."""
    values = order_values(sales).where(F.col("order_value").isNotNull())
    q = F.percentile_approx("order_value", [0.5, 0.9], accuracy)
    return (values.groupBy("order_year")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select(F.col("order_year").cast("int").alias("order_year"), "orders",
                    F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))


def order_summaries(sales: DataFrame) -> DataFrame:
    """One row per order: lines, amount, quantity, customers and date span."""
    return (sales.where(F.col("sls_ord_num").isNotNull())
            .groupBy("sls_ord_num")
            .agg(F.count(F.lit(1)).alias("lines"),
                 _sum_long("sls_sales").alias("sales_amount"),
                 _sum_long("sls_quantity").alias("quantity"),
                 F.count_distinct("sls_cust_id").alias("customers"),
                 F.min("sls_order_dt").alias("first_order_date"),
                 F.max("sls_order_dt").alias("last_order_date")))


def reconcile(sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Monthly lines and amounts of silver sales against the fact.

    Both sides are aggregated first and then stacked, so there is no join.
    """
    source = (sales.groupBy(month_start("sls_order_dt").alias("order_month"))
              .agg(F.count(F.lit(1)).alias("source_lines"), F.sum("sls_sales").alias("source_sales"))
              .withColumns({"fact_lines": F.lit(0).cast("bigint"), "fact_sales": F.lit(None).cast("bigint")}))
    target = (fact.groupBy(month_start("order_date").alias("order_month"))
              .agg(F.count(F.lit(1)).alias("fact_lines"), F.sum("sales_amount").alias("fact_sales"))
              .withColumns({"source_lines": F.lit(0).cast("bigint"), "source_sales": F.lit(None).cast("bigint")}))
    both = source.unionByName(target)
    out = both.groupBy("order_month").agg(
        F.sum("source_lines").alias("source_lines"),
        F.coalesce(F.sum("source_sales"), F.lit(0)).alias("source_sales"),
        F.sum("fact_lines").alias("fact_lines"),
        F.coalesce(F.sum("fact_sales"), F.lit(0)).alias("fact_sales"))
    return out.select("order_month", *[F.col(c).cast("bigint").alias(c) for c in
                                       ("source_lines", "source_sales", "fact_lines", "fact_sales")],
                      (F.col("fact_lines") - F.col("source_lines")).cast("bigint").alias("extra_lines"))


def category_year_rollup(fact: DataFrame) -> DataFrame:
    """Sales by (category, year), by category and in total, told apart by level."""
    rolled = (fact.rollup("category", F.year("order_date").alias("order_year"))
              .agg(_sum_long("sales_amount").alias("sales_amount"),
                   F.count(F.lit(1)).alias("lines"),
                   F.grouping_id().alias("_gid")))
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "category",
                         F.col("order_year").cast("int").alias("order_year"), "sales_amount", "lines")


def lines_before_version(fact: DataFrame) -> DataFrame:
    """Per sold product version, lines dated before the version started.

    The fact attributes every line to the current version whatever its order
    date; this shows how many lines and how much revenue that moves.  ``fact``
    carries ``product_number`` and ``start_date`` from the product dimension.
    """
    early = (F.col("order_date") < F.col("start_date"))
    return (fact.where(F.col("product_key").isNotNull())
            .groupBy("product_key", "product_number", "start_date")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(early, 1)).alias("lines_before_start"),
                 F.coalesce(F.sum(F.when(early, F.col("sales_amount"))), F.lit(0)).cast("bigint")
                 .alias("sales_before_start")))


def order_frequency_report(fact: DataFrame) -> DataFrame:
    """Customers and revenue by the number of distinct orders each placed.

    The per-customer distinct count is pre-aggregated on (customer, order),
    so a customer with a large share of the lines never meets in one task.
    """
    per_customer = (fact.where(F.col("customer_key").isNotNull())
                    .groupBy("customer_key")
                    .agg(F.count_distinct("order_number").alias("orders"),
                         F.sum("sales_amount").alias("_sales")))
    return (per_customer.groupBy("orders")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("_sales").cast("bigint").alias("sales_amount")))


VERSION_COLUMNS = ("prd_id", "cat_id", "prd_key", "prd_start_dt", "prd_end_dt")


def sales_by_version(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and sales per product version, each line attributed to the
    version of its product number whose validity range holds its order date.

    A range join written as an equi-join on the product number (a product has
    a handful of versions) through the skew-aware join, then a range filter;
    a product holding many lines is salted rather than sent to one task.
    Versions with no attributed line report 0 lines.
    """
    versions = products.select(*VERSION_COLUMNS).distinct()
    right = versions.select(*[F.col(c).alias(f"_v_{c}") for c in VERSION_COLUMNS])
    lines = sales.where(F.col("sls_order_dt").isNotNull()).select("sls_prd_key", "sls_order_dt", "sls_sales")
    matched = joins.balanced_join(lines, right, ["sls_prd_key"], ["_v_prd_key"], "inner").where(
        (F.col("sls_order_dt") >= F.col("_v_prd_start_dt"))
        & (F.col("_v_prd_end_dt").isNull() | (F.col("sls_order_dt") <= F.col("_v_prd_end_dt"))))
    per_version = matched.groupBy(*[f"_v_{c}" for c in VERSION_COLUMNS]).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").cast("bigint").alias("sales_amount"))
    same = None
    for c in VERSION_COLUMNS:
        part = versions[c].eqNullSafe(per_version[f"_v_{c}"])
        same = part if same is None else same & part
    return versions.join(per_version, same, "left").select(
        *VERSION_COLUMNS, F.coalesce("lines", F.lit(0)).alias("lines"), "sales_amount")


# ------------------------------------------------------- queries by source

def sales_by_month_category_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship report: sales by order month, product category and customer country."""
    wh = SalesWarehouse(spark, source_dir)
    return sales_by_month_category_country_report(wh.fact_with(("category",), ("country",)))


def sales_before_current_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines attributed to a product version that started after they were ordered."""
    wh = SalesWarehouse(spark, source_dir)
    return lines_before_version(wh.fact_by_product(("product_number", "start_date")))


def sales_by_product_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and sales per product version, by the version current on each order date."""
    wh = SalesWarehouse(spark, source_dir)
    return sales_by_version(wh.silver_sales, wh.silver_products)


def order_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeat-purchase distribution: customers by number of orders placed."""
    return order_frequency_report(SalesWarehouse(spark, source_dir).fact_sales)


def agg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: orders, sales, quantity, distinct products and first and last order date."""
    wh = SalesWarehouse(spark, source_dir)
    return customer_behaviour(wh.fact_sales, wh.dim_customers)


def agg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sold product: lines, sales, quantity, buyers and dense sales rank within its category."""
    wh = SalesWarehouse(spark, source_dir)
    return product_performance(wh.fact_sales, wh.dim_products)


def agg_sales_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: sales, quantity, orders, customers, running sales and change on the previous month."""
    return monthly_trend(SalesWarehouse(spark, source_dir).fact_sales)


def sales_by_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, lines and distinct customers by customer country and order year."""
    wh = SalesWarehouse(spark, source_dir)
    return sales_by_country_year_report(wh.fact_with((), ("country",)))


def top_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three best-selling products of each category, ties included."""
    wh = SalesWarehouse(spark, source_dir)
    return top_products(wh.fact_sales, wh.dim_products)


def customer_age_band_sales(spark: SparkSession, source_dir: str,
                            as_of: _dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    """Sales, lines and customers by customer age band at the as-of date."""
    wh = SalesWarehouse(spark, source_dir, as_of=as_of)
    return age_band_sales_report(wh.fact_with((), ("birthdate",)), as_of)


def shipping_lead_time_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order month: lines, mean and longest shipping lead time, and lines shipped before ordered."""
    return shipping_lead_time(SalesWarehouse(spark, source_dir).silver_sales)


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers by first-order-month cohort and months since the first order."""
    return cohorts(SalesWarehouse(spark, source_dir).silver_sales)


def approx_distinct_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month (within 5 %), with exact lines."""
    return approx_monthly_customers(SalesWarehouse(spark, source_dir).silver_sales)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of order value per order year."""
    return approx_order_quantiles(SalesWarehouse(spark, source_dir).silver_sales)


def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: lines, amount, quantity, distinct customers and order date span."""
    return order_summaries(SalesWarehouse(spark, source_dir).silver_sales)


def reconcile_fact_to_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly lines and sales of silver sales against the fact, exposing fan-out or loss."""
    wh = SalesWarehouse(spark, source_dir)
    return reconcile(wh.silver_sales, wh.fact_sales)


def sales_rollup_category_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and lines by category and year, with category subtotals and a grand total."""
    wh = SalesWarehouse(spark, source_dir)
    return category_year_rollup(wh.fact_by_product(("category",)))


# ------------------------------------------------------------ DuckDB statements of the same results


_MONTH = "CAST(date_trunc('month', {}) AS DATE)"

SALES_BY_MONTH_CATEGORY_COUNTRY_SQL = _sp.with_ctes(_sp.GOLD, f"""
SELECT {_MONTH.format('f.order_date')} AS order_month, p.category, c.country,
  CAST(sum(f.sales_amount) AS BIGINT) AS sales_amount, CAST(sum(f.quantity) AS BIGINT) AS quantity,
  count(*) AS lines
FROM fact_sales f
LEFT JOIN dim_products p ON f.product_key = p.product_key
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY ALL""")

AGG_CUSTOMERS_SQL = _sp.with_ctes(_sp.GOLD, """
SELECT f.customer_key, c.customer_number, c.country, count(DISTINCT f.order_number) AS orders,
  CAST(sum(f.sales_amount) AS BIGINT) AS sales_amount, CAST(sum(f.quantity) AS BIGINT) AS quantity,
  count(DISTINCT f.product_key) AS products, min(f.order_date) AS first_order_date,
  max(f.order_date) AS last_order_date
FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY f.customer_key, c.customer_number, c.country""")

_PRODUCT_TOTALS = """
totals AS (
  SELECT f.product_key, p.product_number, p.category, count(*) AS lines,
    CAST(sum(f.sales_amount) AS BIGINT) AS sales_amount, CAST(sum(f.quantity) AS BIGINT) AS quantity,
    count(DISTINCT f.customer_key) AS buyers
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
  GROUP BY f.product_key, p.product_number, p.category)"""

AGG_PRODUCTS_SQL = _sp.with_ctes(_sp.GOLD + (_PRODUCT_TOTALS,), """
SELECT product_key, product_number, category, lines, sales_amount, quantity, buyers,
  CAST(dense_rank() OVER (PARTITION BY category ORDER BY sales_amount DESC NULLS LAST) AS INTEGER) AS category_rank
FROM totals""")

TOP_PRODUCTS_BY_CATEGORY_SQL = _sp.with_ctes(_sp.GOLD + (_PRODUCT_TOTALS,), """
SELECT * FROM (
  SELECT category, product_key, product_number, sales_amount,
    CAST(rank() OVER (PARTITION BY category ORDER BY sales_amount DESC) AS INTEGER) AS rnk
  FROM totals WHERE sales_amount IS NOT NULL)
WHERE rnk <= 3""")

AGG_SALES_MONTHLY_SQL = _sp.with_ctes(_sp.GOLD, f"""
SELECT order_month, sales_amount, quantity, orders, customers,
  CAST(sum(sales_amount) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
    AS running_sales,
  CAST(sales_amount - lag(sales_amount) OVER (ORDER BY order_month) AS BIGINT) AS sales_change
FROM (
  SELECT {_MONTH.format('order_date')} AS order_month, CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
    CAST(sum(quantity) AS BIGINT) AS quantity, count(DISTINCT order_number) AS orders,
    count(DISTINCT customer_key) AS customers
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)""")

SALES_BY_COUNTRY_YEAR_SQL = _sp.with_ctes(_sp.GOLD, """
SELECT c.country, CAST(year(f.order_date) AS INTEGER) AS order_year,
  CAST(sum(f.sales_amount) AS BIGINT) AS sales_amount, count(*) AS lines,
  count(DISTINCT f.customer_key) AS customers
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY 1, 2""")

CUSTOMER_AGE_BAND_SALES_SQL = _sp.with_ctes(_sp.GOLD, f"""
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age >= 70 THEN '70 and over' WHEN age >= 60 THEN '60-69'
    WHEN age >= 50 THEN '50-59' WHEN age >= 40 THEN '40-49' WHEN age >= 30 THEN '30-39'
    ELSE 'under 30' END AS age_band,
  CAST(sum(sales_amount) AS BIGINT) AS sales_amount, count(*) AS lines,
  count(DISTINCT customer_key) AS customers
FROM (
  SELECT f.sales_amount, f.customer_key,
    year({_sp.AS_OF}) - year(c.birthdate) - CASE WHEN month({_sp.AS_OF}) < month(c.birthdate)
      OR (month({_sp.AS_OF}) = month(c.birthdate) AND day({_sp.AS_OF}) < day(c.birthdate)) THEN 1 ELSE 0 END AS age
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key)
GROUP BY 1""")

SHIPPING_LEAD_TIME_BY_MONTH_SQL = _sp.with_ctes(_sp.SILVER, f"""
SELECT {_MONTH.format('sls_order_dt')} AS order_month, count(*) AS lines,
  avg(sls_ship_dt - sls_order_dt) AS avg_ship_days,
  CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_ship_days,
  count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS shipped_before_order
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1""")

CUSTOMER_COHORTS_SQL = _sp.with_ctes(_sp.SILVER, f"""
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_offset,
  count(*) AS customers
FROM (
  SELECT *, min(month) OVER (PARTITION BY sls_cust_id) AS cohort_month
  FROM (SELECT DISTINCT sls_cust_id, {_MONTH.format('sls_order_dt')} AS month FROM silver_sales
        WHERE sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL))
GROUP BY 1, 2""")

ORDER_SUMMARY_SQL = _sp.with_ctes(_sp.SILVER, """
SELECT sls_ord_num, count(*) AS lines, CAST(sum(sls_sales) AS BIGINT) AS sales_amount,
  CAST(sum(sls_quantity) AS BIGINT) AS quantity, count(DISTINCT sls_cust_id) AS customers,
  min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date
FROM silver_sales WHERE sls_ord_num IS NOT NULL GROUP BY 1""")

RECONCILE_FACT_TO_SOURCE_SQL = _sp.with_ctes(_sp.GOLD, f"""
SELECT coalesce(s.order_month, f.order_month) AS order_month,
  CAST(coalesce(s.n, 0) AS BIGINT) AS source_lines, CAST(coalesce(s.v, 0) AS BIGINT) AS source_sales,
  CAST(coalesce(f.n, 0) AS BIGINT) AS fact_lines, CAST(coalesce(f.v, 0) AS BIGINT) AS fact_sales,
  CAST(coalesce(f.n, 0) - coalesce(s.n, 0) AS BIGINT) AS extra_lines
FROM (SELECT {_MONTH.format('sls_order_dt')} AS order_month, count(*) AS n, sum(sls_sales) AS v
      FROM silver_sales GROUP BY 1) s
FULL JOIN (SELECT {_MONTH.format('order_date')} AS order_month, count(*) AS n, sum(sales_amount) AS v
           FROM fact_sales GROUP BY 1) f
ON s.order_month IS NOT DISTINCT FROM f.order_month""")

SALES_ROLLUP_CATEGORY_YEAR_SQL = _sp.with_ctes(_sp.GOLD, """
SELECT CAST(CASE grouping(category, order_year) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
  category, order_year, CAST(sum(sales_amount) AS BIGINT) AS sales_amount, count(*) AS lines
FROM (SELECT p.category, CAST(year(f.order_date) AS INTEGER) AS order_year, f.sales_amount
      FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key)
GROUP BY ROLLUP (category, order_year)""")

SALES_BEFORE_CURRENT_VERSION_SQL = _sp.with_ctes(_sp.GOLD, """
SELECT f.product_key, p.product_number, p.start_date, count(*) AS lines,
  count(*) FILTER (WHERE f.order_date < p.start_date) AS lines_before_start,
  CAST(coalesce(sum(f.sales_amount) FILTER (WHERE f.order_date < p.start_date), 0) AS BIGINT) AS sales_before_start
FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
GROUP BY f.product_key, p.product_number, p.start_date""")

ORDER_FREQUENCY_SQL = _sp.with_ctes(_sp.GOLD, """
SELECT orders, count(*) AS customers, CAST(sum(sales) AS BIGINT) AS sales_amount
FROM (SELECT customer_key, count(DISTINCT order_number) AS orders, sum(sales_amount) AS sales
      FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key)
GROUP BY orders""")

SALES_BY_PRODUCT_VERSION_SQL = _sp.with_ctes(_sp.SILVER, """
SELECT v.prd_id, v.cat_id, v.prd_key, v.prd_start_dt, v.prd_end_dt, coalesce(a.lines, 0) AS lines,
  CAST(a.sales AS BIGINT) AS sales_amount
FROM (SELECT DISTINCT prd_id, cat_id, prd_key, prd_start_dt, prd_end_dt FROM silver_products) v
LEFT JOIN (
  SELECT v.prd_id, v.cat_id, v.prd_key, v.prd_start_dt, v.prd_end_dt, count(*) AS lines, sum(s.sls_sales) AS sales
  FROM silver_sales s
  JOIN (SELECT DISTINCT prd_id, cat_id, prd_key, prd_start_dt, prd_end_dt FROM silver_products) v
    ON s.sls_prd_key = v.prd_key AND s.sls_order_dt >= v.prd_start_dt
   AND (v.prd_end_dt IS NULL OR s.sls_order_dt <= v.prd_end_dt)
  GROUP BY ALL) a
ON v.prd_id IS NOT DISTINCT FROM a.prd_id AND v.cat_id IS NOT DISTINCT FROM a.cat_id
 AND v.prd_key IS NOT DISTINCT FROM a.prd_key AND v.prd_start_dt IS NOT DISTINCT FROM a.prd_start_dt
 AND v.prd_end_dt IS NOT DISTINCT FROM a.prd_end_dt""")
