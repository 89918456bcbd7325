"""Erasing the personal data of customers who stopped ordering.

An erasure writes a new run of every layer without these customers; their order lines stay, without the customer id, so
all totals stay as they are.  A stopped erasure goes on when it is started again with the same run id.

Earlier runs still hold the erased rows.  Their folders belong to the warehouse's operator, so this module leaves them
alone; the erasure is complete once they are deleted.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline import session, settings
from ledgerline.functions import codes
from ledgerline.operators.joins import balanced_join
from ledgerline.plans import jobs, sql_parts as _sp
from ledgerline.plans.key_repairs import PREFIX, normal_key
from ledgerline.plans.silver import cleanse_sales
from ledgerline.sources import extracts as ex, tables

#: Customers without an order since this day are inactive.
ACTIVE_SINCE = _dt.date(2012, 1, 1)
#: The tables that hold customers, with the column that tells whose row it is.
PERSONAL = {ex.CUSTOMERS: "cst_id", ex.DEMOGRAPHICS: "cid", ex.LOCATIONS: "cid", ex.SALES: "sls_cust_id"}


def inactive_customers(customers: DataFrame, sales: DataFrame, since: _dt.date = ACTIVE_SINCE) -> DataFrame:
    """The ``cst_id`` of every customer without an order line dated ``since`` or later."""
    active = sales.where(F.col("sls_order_dt") >= F.lit(since)).select(F.col("sls_cust_id").alias("cst_id")).distinct()
    return customers.select("cst_id").where(F.col("cst_id").isNotNull()).distinct().join(active, "cst_id", "left_anti")


def numbers_to_erase(customers: DataFrame, inactive: DataFrame) -> DataFrame:
    """The customer numbers of inactive customers in their normal form, less those that an active customer has too."""
    marked = balanced_join(customers.where(F.col("cst_id").isNotNull()).select("cst_id", normal_key("cst_key", PREFIX).alias("_number")),
                           inactive.select(F.col("cst_id").alias("_inactive")), ["cst_id"], ["_inactive"], "left")
    return (marked.where(F.col("_number") != "").groupBy("_number").agg(F.bool_and(F.col("_inactive").isNotNull()).alias("_gone"))
            .where("_gone").select("_number"))


def without_customers(bronze: Mapping[str, DataFrame], inactive: DataFrame, numbers: DataFrame) -> dict[str, DataFrame]:
    """The raw tables without the rows of some customers, and their order lines without the customer id."""
    ids, listed = inactive.select(F.col("cst_id").alias("_inactive")), numbers.select(F.col("_number").alias("_erased"))

    def keep_others(table: DataFrame, number: F.Column) -> DataFrame:
        marked = balanced_join(table.withColumn("_number", number), listed, ["_number"], ["_erased"], "left")
        return marked.where(F.col("_erased").isNull()).select(table.columns)

    customers, sales = bronze[ex.CUSTOMERS], bronze[ex.SALES]
    known = balanced_join(customers, ids, ["cst_id"], ["_inactive"], "left").where(F.col("_inactive").isNull()).select(customers.columns)
    blanked = F.when(F.col("_inactive").isNull(), F.col("sls_cust_id")).alias("sls_cust_id")
    return dict(bronze) | {
        # A row with an id is judged by it, any other by its number.
        ex.CUSTOMERS: keep_others(known, F.when(F.col("cst_id").isNull(), normal_key("cst_key", PREFIX))),
        ex.DEMOGRAPHICS: keep_others(bronze[ex.DEMOGRAPHICS], normal_key("cid", PREFIX)),
        ex.LOCATIONS: keep_others(bronze[ex.LOCATIONS], normal_key("cid", PREFIX)),
        ex.SALES: balanced_join(sales, ids, ["sls_cust_id"], ["_inactive"], "left").select(
            *[blanked if c == "sls_cust_id" else c for c in sales.columns])}


def erase_customers(spark: SparkSession, warehouse_root: str, run_id: str, since: _dt.date = ACTIVE_SINCE,
                    as_of: _dt.date = settings.DEFAULT_AS_OF, loaded_at: _dt.datetime = settings.DEFAULT_LOADED_AT,
                    maintenance_flags: Mapping[str, str] = codes.MAINTENANCE_FLAG) -> None:
    """Erase inactive customers from bronze, and rebuild silver and gold from what is left."""
    if not jobs.layer_committed(spark, warehouse_root, jobs.BRONZE, run_id):
        bronze = {t: jobs.read_layer(spark, warehouse_root, jobs.BRONZE, t) for t in ex.TABLES}
        # Cached rather than checkpointed, as a checkpoint would be one more copy of what is to be erased.
        inactive = inactive_customers(bronze[ex.CUSTOMERS], cleanse_sales(bronze[ex.SALES], loaded_at), since).persist()
        numbers = numbers_to_erase(bronze[ex.CUSTOMERS], inactive).persist()
        jobs.write_layer(jobs.BRONZE, warehouse_root, run_id, without_customers(bronze, inactive, numbers))
        numbers.unpersist()
        inactive.unpersist()
    if not jobs.layer_committed(spark, warehouse_root, jobs.SILVER, run_id):
        jobs.load_silver_layer(spark, warehouse_root, run_id, as_of, loaded_at, maintenance_flags)
    if not jobs.layer_committed(spark, warehouse_root, jobs.GOLD, run_id):
        jobs.publish_gold_layer(spark, warehouse_root, run_id, as_of)


def _personal_rows(spark: SparkSession, warehouse_root: str) -> dict[tuple[str, str], tuple[int, int]]:
    """Per layer and table with customers: its rows, and those that name one."""
    return {(layer, table): tuple(jobs.read_layer(spark, warehouse_root, layer, table).agg(F.count(F.lit(1)), F.count(column)).first())
            for layer in (jobs.BRONZE, jobs.SILVER) for table, column in PERSONAL.items()}


def erase_inactive_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load bronze and silver, erase inactive customers, and count the rows left and changed per table."""
    root, loaded = session.scratch_path(spark, "warehouse"), tables.new_run_id()
    jobs.load_bronze_layer(spark, source_dir, root, loaded)
    jobs.load_silver_layer(spark, root, loaded)
    before = _personal_rows(spark, root)
    erase_customers(spark, root, tables.new_run_id())
    # The first run was written just above, for this report alone, so its tables can be emptied.
    for layer, table in before:
        path = f"{tables.run_path(jobs.layer_root(root, layer), loaded)}/{table}"
        spark.createDataFrame([], spark.read.parquet(path).schema).write.mode("overwrite").parquet(path)
    after = _personal_rows(spark, root)
    rows = [(*key, after[key][0], before[key][key[1] == ex.SALES] - after[key][key[1] == ex.SALES]) for key in after]
    return spark.createDataFrame(rows, "layer string, table_name string, rows long, changed_rows long")


# ---------------------------------------------------------------- DuckDB statement of the same result

def _number(key: str) -> str:
    return rf"regexp_replace(regexp_replace(upper({key}), '[ \t\n\r-]', '', 'g'), '^{PREFIX}', '')"


ERASE_INACTIVE_CUSTOMERS_SQL = _sp.with_ctes(_sp.SILVER + (f"""
inactive AS (
  SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL
  EXCEPT SELECT sls_cust_id FROM silver_sales WHERE sls_order_dt >= DATE '{ACTIVE_SINCE}')""", f"""
numbers AS (
  SELECT {_number('cst_key')} AS k FROM crm_cust_info WHERE cst_id IN (FROM inactive) AND {_number('cst_key')} <> ''
  EXCEPT SELECT {_number('cst_key')} FROM crm_cust_info WHERE cst_id NOT IN (FROM inactive))""", f"""
changed AS (
  SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, count(*) AS n,
    count(*) FILTER (WHERE cst_id IN (FROM inactive) OR cst_id IS NULL AND {_number('cst_key')} IN (FROM numbers)) AS gone FROM crm_cust_info
  UNION ALL SELECT 'silver', 'crm_cust_info', count(*), count(*) FILTER (WHERE cst_id IN (FROM inactive)) FROM silver_customers
  UNION ALL SELECT unnest(['bronze', 'silver']), 'erp_cust_az12', count(*), count(*) FILTER (WHERE {_number('cid')} IN (FROM numbers)) FROM erp_cust_az12
  UNION ALL SELECT unnest(['bronze', 'silver']), 'erp_loc_a101', count(*), count(*) FILTER (WHERE {_number('cid')} IN (FROM numbers)) FROM erp_loc_a101)"""), """
SELECT layer, table_name, n - gone AS rows, gone AS changed_rows FROM changed
UNION ALL SELECT unnest(['bronze', 'silver']), 'crm_sales_details', count(*), count(*) FILTER (WHERE sls_cust_id IN (FROM inactive)) FROM crm_sales_details""")
