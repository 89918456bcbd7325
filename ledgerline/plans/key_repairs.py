"""Suggestions for keys that match no master key only because of how they are written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerline.operators.joins import balanced_join
from ledgerline.plans import sql_parts as _sp
from ledgerline.plans.model import SalesWarehouse
from ledgerline.sources import extracts as ex

#: The ERP puts this before some customer numbers.
PREFIX = "NAS"


def normal_key(key: str | Column, prefix: str = "") -> Column:
    """A key in upper case without spaces, tabs, line breaks and dashes, and then without one leading ``prefix``."""
    plain = F.translate(F.upper(key), " \t\n\r-", "")
    return F.when(F.startswith(plain, F.lit(prefix)), F.substring(plain, len(prefix) + 1, F.length(plain))).otherwise(plain) if prefix else plain


def repairs(sent: DataFrame, key: str, master: DataFrame, master_key: str, prefix: str = "") -> DataFrame:
    """For each distinct sent key that equals no master key but is written like some: their number, and the key if it is one.

    Both sides are reduced to distinct keys first, so frequent keys don't meet in one task.
    """
    keys = master.select(F.col(master_key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    alike = (keys.withColumn("_normal", normal_key("_key")).where(F.col("_normal") != "")
             .groupBy("_normal").agg(F.count(F.lit(1)).alias("candidates"), F.min("_key").alias("_only")))
    counted = sent.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("sent_key")).agg(F.count(F.lit(1)).alias("rows"))
    unmatched = counted.join(keys, F.col("sent_key") == F.col("_key"), "left_anti").withColumn("_form", normal_key("sent_key", prefix))
    return (balanced_join(unmatched, alike, ["_form"], ["_normal"], "inner")
            .select("sent_key", F.when(F.col("candidates") == 1, F.col("_only")).alias("suggested_key"), "candidates", "rows"))


def suggest_key_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master keys for product and customer numbers that match none as they were sent."""
    wh = SalesWarehouse(spark, source_dir)
    checked = {ex.SALES: (wh.silver_sales, "sls_prd_key", wh.silver_products, "prd_key", ""),
               ex.DEMOGRAPHICS: (wh.silver_demographics, "cid", wh.silver_customers, "cst_key", PREFIX),
               ex.LOCATIONS: (wh.silver_locations, "cid", wh.silver_customers, "cst_key", "")}
    result = None
    for table, arguments in checked.items():
        part = repairs(*arguments).select(F.lit(table).alias("table_name"), "*")
        result = part if result is None else result.unionByName(part)
    return result


_NORMAL = r"regexp_replace(upper({}), '[ \t\n\r-]', '', 'g')"


def _repairs_sql(table: str, sent: str, key: str, master: str, master_key: str, prefix: str = "") -> str:
    normal = _NORMAL.format("k")
    return f"""
SELECT '{table}' AS table_name, s.k AS sent_key, CASE WHEN count(*) = 1 THEN min(m.k) END AS suggested_key, count(*) AS candidates, any_value(s.n) AS rows
FROM (SELECT {key} AS k, count(*) AS n FROM {sent} WHERE {key} IS NOT NULL GROUP BY 1) s
JOIN (SELECT DISTINCT {master_key} AS k FROM {master} WHERE {master_key} IS NOT NULL) m
  ON regexp_replace({normal.replace('(k)', '(s.k)')}, '^{prefix}', '') = {normal.replace('(k)', '(m.k)')} AND {normal.replace('(k)', '(m.k)')} <> ''
WHERE s.k NOT IN (SELECT {master_key} FROM {master} WHERE {master_key} IS NOT NULL) GROUP BY s.k"""


SUGGEST_KEY_REPAIRS_SQL = _sp.with_ctes(_sp.SILVER, " UNION ALL ".join([
    _repairs_sql(ex.SALES, "silver_sales", "sls_prd_key", "silver_products", "prd_key"),
    _repairs_sql(ex.DEMOGRAPHICS, "silver_demographics", "cid", "silver_customers", "cst_key", PREFIX),
    _repairs_sql(ex.LOCATIONS, "silver_locations", "cid", "silver_customers", "cst_key")]))
