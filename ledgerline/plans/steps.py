"""Single cleansing, ordering and join steps shown on the real extracts.

Each query applies one operator to the table it was made for and returns the
raw value next to the result, so a data team can inspect exactly what the
step changes.  ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline import settings
from ledgerline.functions import codes, dates, text
from ledgerline.operators import cleanse, joins, ordering
from ledgerline.plans import silver, sql_parts as sp
from ledgerline.plans.model import SalesWarehouse
from ledgerline.sources import extracts as ex


def _raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return SalesWarehouse(spark, source_dir).raw(table)


def drop_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer records that carry a business key."""
    return cleanse.drop_null_keys(_raw(spark, source_dir, ex.CUSTOMERS), ["cst_id"])


def trim_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer names without outer spaces."""
    raw = _raw(spark, source_dir, ex.CUSTOMERS).select("cst_id", "cst_key", "cst_firstname", "cst_lastname")
    return cleanse.trim_columns(raw, ["cst_firstname", "cst_lastname"])


def decode_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer marital and gender codes next to their labels."""
    raw = _raw(spark, source_dir, ex.CUSTOMERS).select("cst_id", "cst_marital_status", "cst_gndr")
    out = cleanse.decode_codes(raw, "cst_marital_status", codes.MARITAL_STATUS, out="marital_label")
    return cleanse.decode_codes(out, "cst_gndr", codes.CRM_GENDER, out="gender_label")


def decode_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category maintenance flags next to their exact-match labels."""
    raw = _raw(spark, source_dir, ex.CATEGORIES).select("id", "maintenance")
    return cleanse.decode_flag(raw, "maintenance", codes.MAINTENANCE_FLAG, out="maintenance_label")


def standardize_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw countries next to their standard names."""
    raw = _raw(spark, source_dir, ex.LOCATIONS).select("cid", "cntry")
    return cleanse.standardize_names(raw, "cntry", codes.COUNTRY_ALIASES, out="country")


def split_composite_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product keys split into category id and product number."""
    raw = _raw(spark, source_dir, ex.PRODUCTS).select("prd_id", "prd_key")
    return cleanse.split_composite_key(raw, "prd_key", 5, "cat_id", "product_number")


def strip_key_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP demographic ids without their NAS prefix."""
    raw = _raw(spark, source_dir, ex.DEMOGRAPHICS).select("cid")
    return cleanse.strip_key_prefix(raw, "cid", "NAS", out="conformed_cid")


def strip_key_separator(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP location ids without dashes."""
    raw = _raw(spark, source_dir, ex.LOCATIONS).select("cid")
    return cleanse.strip_key_separator(raw, "cid", "-", out="conformed_cid")


def fill_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product costs with NULL replaced by zero."""
    raw = _raw(spark, source_dir, ex.PRODUCTS).select("prd_id", "prd_cost")
    return cleanse.fill_missing(raw, {"prd_cost": 0})


SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def null_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales date texts stripped, with blanks and placeholders as NULL."""
    raw = _raw(spark, source_dir, ex.SALES).select("sls_ord_num", "sls_prd_key", *SALES_DATES)
    return cleanse.null_tokens(raw, SALES_DATES)


def parse_compact_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-date texts read as yyyyMMdd."""
    raw = _raw(spark, source_dir, ex.SALES).select("sls_ord_num", "sls_order_dt")
    return raw.withColumn("order_date", dates.compact_date(text.clean_text("sls_order_dt")))


def parse_day_first_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer create-date texts read as d/M/yyyy."""
    raw = _raw(spark, source_dir, ex.CUSTOMERS).select("cst_id", "cst_create_date")
    return raw.withColumn("create_date", dates.day_first_date(text.strip_whitespace("cst_create_date")))


def parse_mixed_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales date texts read as compact or ISO by their exact shape."""
    raw = _raw(spark, source_dir, ex.SALES)
    return raw.select("sls_ord_num", dates.mixed_date("sls_order_dt").alias("order_date"),
                      dates.mixed_date("sls_ship_dt").alias("shipping_date"),
                      dates.mixed_date("sls_due_dt").alias("due_date"))


def null_future_dates(spark: SparkSession, source_dir: str,
                      as_of: _dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    """Birthdates after the as-of date blanked."""
    raw = _raw(spark, source_dir, ex.DEMOGRAPHICS).select("cid", "bdate")
    return cleanse.null_future_dates(raw, "bdate", as_of, out="birthdate")


MEASURES = ("sls_ord_num", "sls_sales", "sls_quantity", "sls_price")


def repair_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line amounts rebuilt from quantity and price where wrong."""
    raw = _raw(spark, source_dir, ex.SALES).select(*MEASURES)
    return cleanse.repair_amount(raw, "sls_sales", "sls_quantity", "sls_price", out="sales_amount")


def repair_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit prices rebuilt from the raw amount where missing or not positive."""
    raw = _raw(spark, source_dir, ex.SALES).select(*MEASURES)
    return cleanse.repair_price(raw, "sls_sales", "sls_quantity", "sls_price", out="price")


def current_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open-ended product versions."""
    products = SalesWarehouse(spark, source_dir).silver_products
    return cleanse.current_rows(products, "prd_end_dt").select("prd_id", "cat_id", "prd_key", "prd_start_dt")


def prefer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer gender from the CRM, falling back to the ERP."""
    wh = SalesWarehouse(spark, source_dir)
    demo = wh.silver_demographics.select(F.col("cid").alias("_cid"), F.col("gen").alias("erp_gender"))
    joined = joins.balanced_join(wh.silver_customers.select("cst_id", "cst_key", F.col("cst_gndr").alias("crm_gender")),
                                 demo, ["cst_key"], ["_cid"], "left")
    return cleanse.prefer_master(joined, "crm_gender", "erp_gender", out="gender").select(
        "cst_id", "crm_gender", "erp_gender", "gender")


# Fact column names, sources and types after conforming silver sales.
FACT_CONFORM = (
    ("order_number", "sls_ord_num", "string"), ("product_number", "sls_prd_key", "string"),
    ("customer_id", "sls_cust_id", "bigint"), ("order_date", "sls_order_dt", "date"),
    ("shipping_date", "sls_ship_dt", "date"), ("due_date", "sls_due_dt", "date"),
    ("sales_amount", "sls_sales", "int"), ("quantity", "sls_quantity", "int"), ("price", "sls_price", "int"))


def conform_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales renamed, ordered and cast to the fact's schema."""
    return cleanse.conform_columns(SalesWarehouse(spark, source_dir).silver_sales, FACT_CONFORM)


def stamp_load_time(spark: SparkSession, source_dir: str,
                    loaded_at: _dt.datetime = settings.DEFAULT_LOADED_AT) -> DataFrame:
    """Category rows stamped with the run's load time."""
    return cleanse.stamp_load_time(_raw(spark, source_dir, ex.CATEGORIES), loaded_at)


def keep_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest whole raw record per customer id."""
    raw = _raw(spark, source_dir, ex.CUSTOMERS)
    return silver.latest_customer_records(raw).drop("_created")


def derive_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product version's end rebuilt from the next version's start."""
    raw = _raw(spark, source_dir, ex.PRODUCTS).select("prd_id", "prd_key", "prd_start_dt")
    return ordering.derive_validity(raw, ["prd_key"], "prd_start_dt", ["prd_id"], "valid_to")


def assign_surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense 1..N keys for cleansed customers in id order."""
    customers = SalesWarehouse(spark, source_dir).silver_customers.select("cst_id")
    return ordering.assign_surrogate_key(customers, "customer_key", [F.col("cst_id").asc()]).select(
        "cst_id", "customer_key")


def integrate_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed customers with ERP birthdate, gender and country attached."""
    from ledgerline.plans import gold
    wh = SalesWarehouse(spark, source_dir)
    joined = gold.integrated_customers(wh.silver_customers, wh.silver_demographics, wh.silver_locations)
    return joined.select("cst_id", "cst_key", "bdate", F.col("_erp_gen").alias("gen"), "cntry")


def enrich_from_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product version with its category attributes."""
    wh = SalesWarehouse(spark, source_dir)
    lookup = wh.silver_categories.select(F.col("id").alias("_id"), "cat", "subcat", "maintenance")
    joined = joins.enrich_from_lookup(wh.silver_products, lookup, "cat_id", "_id")
    return joined.select("prd_id", "cat_id", "prd_key", "cat", "subcat", "maintenance")


def lookup_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines with natural keys next to their surrogate keys."""
    from ledgerline.plans import gold
    wh = SalesWarehouse(spark, source_dir)
    keyed = gold.keyed_sales(wh.silver_sales, wh.dim_products, wh.dim_customers)
    return keyed.select(F.col("sls_ord_num").alias("order_number"),
                        F.col("sls_prd_key").alias("product_number"),
                        F.col("sls_cust_id").alias("customer_id"), "product_key", "customer_key")


# ------------------------------------------------------------ DuckDB statements of the same results

DROP_NULL_KEYS_SQL = "SELECT * FROM crm_cust_info WHERE cst_id IS NOT NULL"

TRIM_COLUMNS_SQL = """
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname
FROM crm_cust_info"""

DECODE_CODES_SQL = f"""
SELECT cst_id, cst_marital_status, cst_gndr,
  {sp.decode(sp.trimmed_upper('cst_marital_status'), codes.MARITAL_STATUS, codes.MISSING)} AS marital_label,
  {sp.decode(sp.trimmed_upper('cst_gndr'), codes.CRM_GENDER, codes.MISSING)} AS gender_label
FROM crm_cust_info"""

DECODE_FLAG_SQL = f"""
SELECT id, maintenance, {sp.decode('maintenance', codes.MAINTENANCE_FLAG, codes.UNKNOWN)} AS maintenance_label
FROM erp_px_cat_g1v2"""

STANDARDIZE_NAMES_SQL = f"SELECT cid, cntry, {sp.standard_country('cntry')} AS country FROM erp_loc_a101"

SPLIT_COMPOSITE_KEY_SQL = """
SELECT prd_id, prd_key, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
  substring(prd_key, 7) AS product_number
FROM crm_prd_info"""

STRIP_KEY_PREFIX_SQL = """
SELECT cid, CASE WHEN starts_with(cid, 'NAS') THEN substring(cid, 4) ELSE cid END AS conformed_cid
FROM erp_cust_az12"""

STRIP_KEY_SEPARATOR_SQL = "SELECT cid, replace(cid, '-', '') AS conformed_cid FROM erp_loc_a101"

FILL_MISSING_SQL = "SELECT prd_id, coalesce(prd_cost, 0) AS prd_cost FROM crm_prd_info"

NULL_TOKENS_SQL = f"""
SELECT sls_ord_num, sls_prd_key, {sp.clean_text('sls_order_dt')} AS sls_order_dt,
  {sp.clean_text('sls_ship_dt')} AS sls_ship_dt, {sp.clean_text('sls_due_dt')} AS sls_due_dt
FROM crm_sales_details"""

PARSE_COMPACT_DATES_SQL = f"""
SELECT sls_ord_num, sls_order_dt, {sp.compact_date(sp.clean_text('sls_order_dt'))} AS order_date
FROM crm_sales_details"""

PARSE_DAY_FIRST_DATES_SQL = f"""
SELECT cst_id, cst_create_date,
  {sp.day_first_date(sp.strip_ws('cst_create_date'))} AS create_date
FROM crm_cust_info"""

PARSE_MIXED_DATES_SQL = f"""
SELECT sls_ord_num,
  coalesce({sp.compact_date('sls_order_dt')}, {sp.iso_date('sls_order_dt')}) AS order_date,
  coalesce({sp.compact_date('sls_ship_dt')}, {sp.iso_date('sls_ship_dt')}) AS shipping_date,
  coalesce({sp.compact_date('sls_due_dt')}, {sp.iso_date('sls_due_dt')}) AS due_date
FROM crm_sales_details"""

NULL_FUTURE_DATES_SQL = f"""
SELECT cid, bdate, CASE WHEN bdate > {sp.AS_OF} THEN NULL ELSE bdate END AS birthdate FROM erp_cust_az12"""

REPAIR_AMOUNT_SQL = """
SELECT sls_ord_num, sls_sales, sls_quantity, sls_price,
  CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
    THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sales_amount
FROM crm_sales_details"""

REPAIR_PRICE_SQL = """
SELECT sls_ord_num, sls_sales, sls_quantity, sls_price,
  CASE WHEN sls_price IS NULL OR sls_price <= 0
    THEN CAST(sls_sales // NULLIF(sls_quantity, 0) AS INTEGER) ELSE sls_price END AS price
FROM crm_sales_details"""

CURRENT_ROWS_SQL = sp.with_ctes(sp.SILVER, """
SELECT prd_id, cat_id, prd_key, prd_start_dt FROM silver_products WHERE prd_end_dt IS NULL""")

PREFER_MASTER_SQL = sp.with_ctes(sp.SILVER, """
SELECT c.cst_id, c.cst_gndr AS crm_gender, d.gen AS erp_gender,
  coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender
FROM silver_customers c LEFT JOIN silver_demographics d ON c.cst_key = d.cid""")

CONFORM_COLUMNS_SQL = sp.with_ctes(sp.SILVER, """
SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_cust_id AS customer_id,
  sls_order_dt AS order_date, sls_ship_dt AS shipping_date, sls_due_dt AS due_date,
  sls_sales AS sales_amount, sls_quantity AS quantity, sls_price AS price
FROM silver_sales""")

STAMP_LOAD_TIME_SQL = f"SELECT *, {sp.LOADED_AT} AS dwh_create_date FROM erp_px_cat_g1v2"

KEEP_LATEST_SQL = f"""
WITH dated AS (
  SELECT *, {sp.clean_text('cst_create_date')} AS _t FROM crm_cust_info WHERE cst_id IS NOT NULL),
parsed AS (SELECT *, coalesce({sp.day_first_date('_t')}, {sp.iso_date('_t')}) AS _created FROM dated),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY _created DESC NULLS FIRST,
    cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
    cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST, cst_create_date ASC NULLS FIRST) AS _rn
  FROM parsed)
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
FROM ranked WHERE _rn = 1"""

DERIVE_VALIDITY_SQL = """
SELECT prd_id, prd_key, prd_start_dt,
  CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS LAST,
    prd_id ASC NULLS LAST) - INTERVAL 1 DAY AS DATE) AS valid_to
FROM crm_prd_info"""

ASSIGN_SURROGATE_KEY_SQL = sp.with_ctes(sp.SILVER, """
SELECT cst_id, CAST(row_number() OVER (ORDER BY cst_id) AS BIGINT) AS customer_key FROM silver_customers""")

INTEGRATE_SOURCES_SQL = sp.with_ctes(sp.SILVER, """
SELECT c.cst_id, c.cst_key, d.bdate, d.gen, l.cntry
FROM silver_customers c
LEFT JOIN silver_demographics d ON c.cst_key = d.cid
LEFT JOIN silver_locations l ON c.cst_key = l.cid""")

ENRICH_FROM_LOOKUP_SQL = sp.with_ctes(sp.SILVER, """
SELECT p.prd_id, p.cat_id, p.prd_key, g.cat, g.subcat, g.maintenance
FROM silver_products p LEFT JOIN silver_categories g ON p.cat_id = g.id""")

LOOKUP_SURROGATE_KEYS_SQL = sp.with_ctes(sp.GOLD, """
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_cust_id AS customer_id,
  p.product_key, c.customer_key
FROM silver_sales s
LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number
LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id""")
