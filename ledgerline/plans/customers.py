"""Customers over time: incremental loads and the history of their records.

The store keeps each customer's winning raw record (with its parsed create
date), because ties between records are broken on raw values; the silver
customer table is a projection of it.  A batch merged twice changes nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerline import settings
from ledgerline.operators import merge, ordering
from ledgerline.plans import silver, sql_parts as _sp
from ledgerline.sources import extracts as ex

#: A change of any of these starts a new version of a customer.
VERSIONED = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")


def merge_customer_batch(batch_raw: DataFrame, store_path: str, buckets: int = 64) -> None:
    """Merge raw customer records into the store, newest record per id winning."""
    dated = batch_raw.where(F.col("cst_id").isNotNull()).withColumn("_created", silver.customer_created(batch_raw))
    merge.upsert_latest(dated, store_path, ["cst_id"], silver.customer_order(), buckets)


def stored_silver_customers(spark: SparkSession, store_path: str,
                            loaded_at: _dt.datetime = settings.DEFAULT_LOADED_AT) -> DataFrame:
    """The silver customer table of the store."""
    return silver.customers_from_latest(merge.read_latest(spark, store_path), loaded_at)


def customer_versions(raw: DataFrame) -> DataFrame:
    """Every version of each customer's cleansed record, with the days on which it was in force.

    Of several records with one create date, the one that the silver table would prefer counts; an undated record is
    the newest.  A record that changes nothing continues the version before it.  With one record left per customer
    and day, no customer is too large for a task, however often records were repeated.
    """
    dated = raw.where(F.col("cst_id").isNotNull()).withColumn("_created", silver.customer_created(raw))
    daily = silver.customers_from_latest(ordering.keep_latest(dated, ["cst_id", "_created"], silver.customer_order()), settings.DEFAULT_LOADED_AT)
    order = Window.partitionBy("cst_id").orderBy(F.col("cst_create_date").asc_nulls_last())
    values = F.struct(*VERSIONED)
    changes = daily.withColumn("_same", F.lag(values).over(order).eqNullSafe(values)).where(~F.col("_same"))
    return changes.select("cst_id", *VERSIONED, F.col("cst_create_date").alias("valid_from"),
                          F.date_sub(F.lead("cst_create_date").over(order), 1).alias("valid_to"),
                          F.lead(F.lit(True)).over(order).isNull().alias("is_current"))


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """All versions of the CRM's customer records."""
    return customer_versions(ex.Extracts(spark, source_dir).read(ex.CUSTOMERS))


# The same cleansing as the silver table, applied to the preferred record of each customer and day.
CUSTOMER_HISTORY_SQL = _sp.with_ctes((_sp.SILVER_CUSTOMERS.replace("PARTITION BY cst_id ORDER BY", "PARTITION BY cst_id, _created ORDER BY"), """
marked AS (
  SELECT *, lag({k: cst_key, f: cst_firstname, l: cst_lastname, m: cst_marital_status, g: cst_gndr}) OVER w
    IS NOT DISTINCT FROM {k: cst_key, f: cst_firstname, l: cst_lastname, m: cst_marital_status, g: cst_gndr} AS same
  FROM silver_customers WINDOW w AS (PARTITION BY cst_id ORDER BY cst_create_date ASC NULLS LAST))"""), """
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date AS valid_from,
  CAST(lead(cst_create_date) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to, lead(1) OVER w IS NULL AS is_current
FROM marked WHERE NOT same WINDOW w AS (PARTITION BY cst_id ORDER BY cst_create_date ASC NULLS LAST)""")
