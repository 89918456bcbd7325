"""Silver layer: one cleansed table per extract.

Each builder takes the raw (bronze) DataFrame and returns the silver table.
Only customers and products shuffle (latest record per id, version ranges);
the other four are single narrow projections of their scan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F

from ledgerline.functions import codes, dates, text
from ledgerline.operators import cleanse, ordering

# Raw customer columns that break ties between records of one id dated alike.
SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")

CUSTOMER_TIEBREAK = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status",
                     "cst_gndr", "cst_create_date")


def customer_created(raw: DataFrame) -> "F.Column":
    """The create date of a raw customer record as a date."""
    return dates.customer_date("cst_create_date", raw.schema["cst_create_date"].dataType)


def latest_customer_records(raw: DataFrame) -> DataFrame:
    """The newest raw record per non-NULL ``cst_id``, with ``_created`` added.

    An undated record counts as newest; ties fall to the smallest raw values.
    """
    dated = cleanse.drop_null_keys(raw, ["cst_id"]).withColumn("_created", F.col("cst_create_date"))
    dated = dates.parse_text_dates(dated, {"_created": dates.day_first_or_iso_date})
    return ordering.keep_latest(dated, ["cst_id"], customer_order())


def customer_order() -> list:
    """Newest create date first (undated first of all), then smallest raw values."""
    return [F.col("_created").desc_nulls_first()] + [F.col(c).asc_nulls_first() for c in CUSTOMER_TIEBREAK]


def customers_from_latest(latest: DataFrame, loaded_at: _dt.datetime) -> DataFrame:
    """Silver customer columns from latest raw records carrying ``_created``."""
    out = latest.select(
        "cst_id", "cst_key",
        text.trim_spaces("cst_firstname").alias("cst_firstname"),
        text.trim_spaces("cst_lastname").alias("cst_lastname"),
        codes.lookup(F.upper(text.trim_spaces("cst_marital_status")), codes.MARITAL_STATUS,
                     codes.MISSING).alias("cst_marital_status"),
        codes.lookup(F.upper(text.trim_spaces("cst_gndr")), codes.CRM_GENDER,
                     codes.MISSING).alias("cst_gndr"),
        F.col("_created").alias("cst_create_date"))
    return cleanse.stamp_load_time(out, loaded_at)


def cleanse_customers(raw: DataFrame, loaded_at: _dt.datetime) -> DataFrame:
    """One clean row per customer id: newest record, trimmed names, decoded codes."""
    return customers_from_latest(latest_customer_records(raw), loaded_at)


def cleanse_products(raw: DataFrame, loaded_at: _dt.datetime) -> DataFrame:
    """Product versions with split keys, repaired cost, decoded line and
    end dates rebuilt from the next version's start (on the full raw key)."""
    ranged = ordering.derive_validity(raw, ["prd_key"], "prd_start_dt", ["prd_id"], "_valid_to")
    return cleanse_products_columns(ranged.drop("prd_end_dt").withColumnRenamed("_valid_to", "prd_end_dt"),
                                    loaded_at)


def cleanse_products_columns(ranged: DataFrame, loaded_at: _dt.datetime) -> DataFrame:
    """Silver product columns from raw versions whose ``prd_end_dt`` is already rebuilt."""
    split = cleanse.split_composite_key(ranged, "prd_key", 5, "cat_id", "_short_key")
    out = split.select(
        "prd_id", "cat_id", F.col("_short_key").alias("prd_key"), "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        codes.lookup(F.upper(text.trim_spaces("prd_line")), codes.PRODUCT_LINE, codes.MISSING).alias("prd_line"),
        "prd_start_dt", "prd_end_dt")
    return cleanse.stamp_load_time(out, loaded_at)


def cleanse_sales(raw: DataFrame, loaded_at: _dt.datetime) -> DataFrame:
    """Order lines with checked dates and repaired amount and price.

    Both measure repairs read the raw values, so they share one projection.
    """
    parsed = raw.withColumns({c: dates.sales_date(c, raw.schema[c].dataType) for c in SALES_DATES})
    out = parsed.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", *SALES_DATES,
        cleanse.repaired_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        cleanse.repaired_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"))
    return cleanse.stamp_load_time(out, loaded_at)


def cleanse_demographics(raw: DataFrame, as_of: _dt.date, loaded_at: _dt.datetime) -> DataFrame:
    """ERP birthdates and genders keyed like CRM customers; future birthdates blanked."""
    out = raw.select(
        cleanse.strip_key_prefix_expr("cid", "NAS").alias("cid"),
        cleanse.null_future_dates_expr("bdate", as_of).alias("bdate"),
        codes.lookup(F.upper(text.trim_spaces("gen")), codes.ERP_GENDER, codes.MISSING).alias("gen"))
    return cleanse.stamp_load_time(out, loaded_at)


def cleanse_locations(raw: DataFrame, loaded_at: _dt.datetime) -> DataFrame:
    """ERP countries keyed like CRM customers, with standard country names."""
    out = raw.select(
        F.replace(F.col("cid"), F.lit("-"), F.lit("")).alias("cid"),
        cleanse.standardize_name_expr("cntry", codes.COUNTRY_ALIASES).alias("cntry"))
    return cleanse.stamp_load_time(out, loaded_at)


def cleanse_categories(raw: DataFrame, loaded_at: _dt.datetime, flags: Mapping[str, str] = codes.MAINTENANCE_FLAG) -> DataFrame:
    """Category lookup with trimmed names and the maintenance flag decoded exactly."""
    out = raw.select(
        "id", text.trim_spaces("cat").alias("cat"), text.trim_spaces("subcat").alias("subcat"),
        codes.lookup(F.col("maintenance"), flags, codes.UNKNOWN).alias("maintenance"))
    return cleanse.stamp_load_time(out, loaded_at)
