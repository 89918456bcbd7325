"""Quality checks over the silver and gold tables, as queries.

Each query takes a session and the extracts folder; ``*_SQL`` constants state
the same result in DuckDB SQL over the raw extracts.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline import session, settings
from ledgerline.functions import codes, dates, text
from ledgerline.operators import quality
from ledgerline.plans import sql_parts as sp
from ledgerline.plans.model import SalesWarehouse
from ledgerline.sources import extracts as ex

OLDEST_BIRTHDATE = _dt.date(1924, 1, 1)


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids of the raw extract that repeat or are NULL, with counts."""
    raw = SalesWarehouse(spark, source_dir).raw(ex.CUSTOMERS)
    return quality.check_primary_key(raw, ["cst_id"])


def value_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct product line labels after cleansing."""
    return quality.value_domain(SalesWarehouse(spark, source_dir).silver_products, "prd_line")


def sorted_value_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct standardised countries in code point order, NULL last."""
    return quality.sorted_value_domain(SalesWarehouse(spark, source_dir).silver_locations, "cntry")


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each silver table, named after its source."""
    return quality.table_row_counts(SalesWarehouse(spark, source_dir).silver_tables())


def check_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer keys with leading or trailing spaces."""
    customers = SalesWarehouse(spark, source_dir).silver_customers
    return quality.check_whitespace(customers, "cst_key").select("cst_id", "cst_key")


def check_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product versions with a negative or missing cost."""
    raw = SalesWarehouse(spark, source_dir).raw(ex.PRODUCTS)
    return quality.check_non_negative(raw, "prd_cost").select("prd_id", "prd_key", "prd_cost")


def check_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver product versions whose rebuilt end precedes their start."""
    return quality.check_date_order(SalesWarehouse(spark, source_dir).silver_products,
                                    "prd_start_dt", "prd_end_dt")


def check_date_range(spark: SparkSession, source_dir: str,
                     as_of: _dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    """Distinct implausible birthdates: before 1924 or after the as-of date."""
    demo = SalesWarehouse(spark, source_dir, as_of=as_of).silver_demographics
    return quality.check_date_range(demo, "bdate", OLDEST_BIRTHDATE, as_of)


def dimension_key_repeats(dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Natural keys that occur in more than one dimension row, and a NULL
    natural key whenever one occurs."""
    cust = quality.check_primary_key(dim_customers.select(F.col("customer_id").cast("string").alias("natural_key")),
                                     ["natural_key"])
    prod = quality.check_primary_key(dim_products.select(F.col("product_number").alias("natural_key")),
                                     ["natural_key"])
    return (cust.select(F.lit("customers").alias("dimension"), "natural_key", "row_count")
            .unionByName(prod.select(F.lit("products").alias("dimension"), "natural_key", "row_count")))


def check_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural keys repeated in the dimensions, exposing join fan-out."""
    wh = SalesWarehouse(spark, source_dir)
    return dimension_key_repeats(wh.dim_customers, wh.dim_products)


def check_orphan_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines without a product or a customer dimension row."""
    fact = SalesWarehouse(spark, source_dir).fact_sales
    return quality.orphan_counts(fact, {"product": "product_key", "customer": "customer_key"})


def check_sales_identity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver lines whose amount is not quantity times price."""
    sales = SalesWarehouse(spark, source_dir).silver_sales
    return quality.check_identity(sales, "sls_sales", "sls_quantity", "sls_price").select(
        "sls_ord_num", "sls_prd_key", "sls_sales", "sls_quantity", "sls_price")


def accepted_value_violations(dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    checks = [(dim_customers, "marital_status", codes.ALLOWED_MARITAL_STATUS),
              (dim_customers, "gender", codes.ALLOWED_GENDER),
              (dim_products, "maintenance", codes.ALLOWED_MAINTENANCE)]
    out = None
    for dim, col, allowed in checks:
        part = quality.check_accepted_values(dim, col, allowed).select(
            F.lit(col).alias("column_name"), F.col(col).alias("value"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension values outside their documented domains, with row counts."""
    wh = SalesWarehouse(spark, source_dir)
    return accepted_value_violations(wh.dim_customers, wh.dim_products)


def duplicate_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines sent more than once, identical in every field."""
    return quality.duplicate_rows(SalesWarehouse(spark, source_dir).raw(ex.SALES))


def silver_quality_report(wh: SalesWarehouse) -> DataFrame:
    """The eleven silver checks, each summarised as one counted row; every table is read once."""
    def outside(day: str) -> F.Column:
        return (F.col(day) < F.lit(OLDEST_BIRTHDATE)) | (F.col(day) > F.lit(wh.as_of))

    repeated, distinct, rows = quality.REPEATED, quality.DISTINCT, quality.ROWS
    checks = {
        ex.CUSTOMERS: (wh.silver_customers, {
            "cust_id_unique": (repeated, "cst_id", None), "cust_key_spaces": (rows, None, text.has_outer_spaces("cst_key")),
            "marital_values": (distinct, "cst_marital_status", None)}),
        ex.PRODUCTS: (wh.silver_products, {
            "prd_id_unique": (repeated, "prd_id", None), "prd_name_spaces": (rows, None, text.has_outer_spaces("prd_nm")),
            "prd_cost_negative": (rows, None, (F.col("prd_cost") < 0) | F.col("prd_cost").isNull()),
            "prd_line_values": (distinct, "prd_line", None), "prd_date_order": (rows, None, F.col("prd_end_dt") < F.col("prd_start_dt"))}),
        ex.DEMOGRAPHICS: (wh.silver_demographics, {
            "bdate_range": (distinct, "bdate", outside("bdate")), "gender_values": (distinct, "gen", None)}),
        ex.LOCATIONS: (wh.silver_locations, {"country_values": (distinct, "cntry", None)})}
    found = None
    for df, named in checks.values():
        part = quality.count_violations(df, named)
        found = part if found is None else found.unionByName(part)
    # A check that found nothing is listed too.
    listed = wh.spark.createDataFrame([(name, table) for table, (_, named) in checks.items() for name in named], "check_name string, table_name string")
    return listed.join(found, "check_name", "left").fillna(0, ["violations"])


def quality_report(spark: SparkSession, source_dir: str,
                   as_of: _dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    """Counted summary of the eleven silver data-quality checks, stored as the
    run's summary table and returned from storage."""
    from ledgerline.sources import tables
    root = session.scratch_path(spark, "quality-report")
    tables.full_refresh(silver_quality_report(SalesWarehouse(spark, source_dir, as_of=as_of)), root)
    return tables.read_table(spark, root)


# Text columns that must fit the warehouse width, per extract.
TEXT_COLUMNS = {
    ex.CUSTOMERS: ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr",
                   "cst_create_date"),
    ex.PRODUCTS: ("prd_key", "prd_nm", "prd_line"),
    ex.SALES: ("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_ship_dt", "sls_due_dt"),
}
# Date texts and the parser each must satisfy.
DATE_COLUMNS = {
    ex.CUSTOMERS: {"cst_create_date": dates.customer_date},
    ex.SALES: {c: dates.sales_date for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")},
}


def violation_array(table: str, width: int = settings.TEXT_WIDTH):
    """Column: the array of (column_name, value, reason) violations of a raw row."""
    found = []
    for col in TEXT_COLUMNS.get(table, ()):
        found.append(F.when(F.char_length(col) > width, F.struct(
            F.lit(col).alias("column_name"), F.col(col).alias("value"), F.lit("too_long").alias("reason"))))
    for col, parser in DATE_COLUMNS.get(table, {}).items():
        bad = text.clean_text(col).isNotNull() & parser(col).isNull()
        found.append(F.when(bad, F.struct(
            F.lit(col).alias("column_name"), F.col(col).alias("value"), F.lit("bad_date").alias("reason"))))
    return F.filter(F.array(*found), lambda s: s.isNotNull())


def extract_violations(raw: DataFrame, table: str, width: int = settings.TEXT_WIDTH) -> DataFrame:
    """Per-row violations of one extract, exploded to one row each.

    Checks are evaluated in one projection per row, so the scan is read once
    and nothing shuffles.
    """
    return (raw.select(F.explode(violation_array(table, width)).alias("_v"))
            .select(F.lit(table).alias("table_name"), "_v.column_name", "_v.value", "_v.reason"))


def valid_rows(raw: DataFrame, table: str, width: int = settings.TEXT_WIDTH) -> DataFrame:
    """The rows of an extract with no violation, unchanged."""
    return raw.where(F.size(violation_array(table, width)) == 0)


def validation_failures(wh: SalesWarehouse) -> DataFrame:
    out = None
    for table in TEXT_COLUMNS:
        part = extract_violations(wh.raw(table), table)
        out = part if out is None else out.unionByName(part)
    return out


def quarantine_extracts(spark: SparkSession, source_dir: str, target_root: str,
                        write_valid: bool = True) -> None:
    """Store the violations as ``<target>/quarantine``.  The extracts are left
    untouched and stay loadable; with ``write_valid`` the rows without any
    violation are also stored as ``<target>/valid/<table>``."""
    wh = SalesWarehouse(spark, source_dir)
    outputs = {f"{target_root}/quarantine": validation_failures(wh)}
    for table in ex.TABLES if write_valid else ():
        raw = wh.raw(table)
        outputs[f"{target_root}/valid/{table}"] = valid_rows(raw, table) if table in TEXT_COLUMNS else raw
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        list(pool.map(lambda item: item[1].write.mode("errorifexists").parquet(item[0]), outputs.items()))


def validate_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine raw values that would not fit the typed warehouse columns,
    with a reason; returns the stored quarantine table."""
    target = session.scratch_path(spark, "quarantine")
    quarantine_extracts(spark, source_dir, target, write_valid=False)
    return spark.read.parquet(f"{target}/quarantine")


def orphan_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Category ids of product versions that the lookup does not list, with
    the number of versions and of current versions carrying each."""
    lookup = categories.select(F.col("id").alias("_id")).distinct()
    small = F.broadcast(lookup) if lookup.count() <= session.broadcast_rows(products.sparkSession) else lookup
    missing = products.join(small, products["cat_id"] == small["_id"], "left_anti")
    return missing.groupBy("cat_id").agg(
        F.count(F.lit(1)).alias("product_versions"),
        F.count(F.when(F.col("prd_end_dt").isNull(), 1)).alias("current_versions"))


def orphan_category_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product category ids missing from the category lookup."""
    wh = SalesWarehouse(spark, source_dir)
    return orphan_categories(wh.silver_products, wh.silver_categories)


def match_coverage(customers: DataFrame, erp: DataFrame, source: str) -> DataFrame:
    """How one ERP source matches CRM customers by customer number.

    Both sides are first reduced to one row per key, so the joins that follow
    are one-to-one and no key, however frequent, meets in a single task.
    """
    crm = customers.where(F.col("cst_key").isNotNull()).groupBy(F.col("cst_key").alias("key")).agg(
        F.count(F.lit(1)).alias("_crm"))
    ids = erp.where(F.col("cid").isNotNull()).groupBy(F.col("cid").alias("key")).agg(F.count(F.lit(1)).alias("_erp"))
    both = crm.join(ids, "key", "full")
    return both.agg(
        F.sum(F.coalesce("_crm", F.lit(0))).alias("customers"),
        F.sum(F.when(F.col("_erp").isNotNull(), F.col("_crm")).otherwise(0)).alias("matched"),
        F.sum(F.when(F.col("_erp").isNull(), F.col("_crm")).otherwise(0)).alias("unmatched"),
        F.count(F.when(F.col("_crm").isNull(), 1)).alias("erp_only_ids"),
        F.count(F.when(F.col("_erp") > 1, 1)).alias("repeated_ids"),
    ).select(F.lit(source).alias("source"), *[F.col(c).cast("bigint").alias(c) for c in
                                              ("customers", "matched", "unmatched", "erp_only_ids", "repeated_ids")])


def erp_match_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each ERP source, CRM customers matched and unmatched, ERP-only ids
    and repeated ids, after both sides' keys are conformed."""
    wh = SalesWarehouse(spark, source_dir)
    customers = wh.silver_customers.select("cst_key")
    return (match_coverage(customers, wh.silver_demographics, ex.DEMOGRAPHICS)
            .unionByName(match_coverage(customers, wh.silver_locations, ex.LOCATIONS)))


# ------------------------------------------------------------ DuckDB statements of the same results

CHECK_PRIMARY_KEY_SQL = """
SELECT cst_id, count(*) AS row_count FROM crm_cust_info GROUP BY cst_id
HAVING count(*) > 1 OR cst_id IS NULL"""

VALUE_DOMAIN_SQL = sp.with_ctes(sp.SILVER, "SELECT DISTINCT prd_line FROM silver_products")

SORTED_VALUE_DOMAIN_SQL = sp.with_ctes(
    sp.SILVER, "SELECT DISTINCT cntry FROM silver_locations ORDER BY cntry ASC NULLS LAST")

TABLE_ROW_COUNTS_SQL = sp.with_ctes(sp.SILVER, """
SELECT 'crm_cust_info' AS table_name, count(*) AS rows FROM silver_customers
UNION ALL SELECT 'crm_prd_info', count(*) FROM silver_products
UNION ALL SELECT 'crm_sales_details', count(*) FROM silver_sales
UNION ALL SELECT 'erp_cust_az12', count(*) FROM silver_demographics
UNION ALL SELECT 'erp_loc_a101', count(*) FROM silver_locations
UNION ALL SELECT 'erp_px_cat_g1v2', count(*) FROM silver_categories""")

CHECK_WHITESPACE_SQL = sp.with_ctes(
    sp.SILVER, "SELECT cst_id, cst_key FROM silver_customers WHERE cst_key <> trim(cst_key, ' ')")

CHECK_NON_NEGATIVE_SQL = """
SELECT prd_id, prd_key, prd_cost FROM crm_prd_info WHERE prd_cost < 0 OR prd_cost IS NULL"""

CHECK_DATE_ORDER_SQL = sp.with_ctes(sp.SILVER, "SELECT * FROM silver_products WHERE prd_end_dt < prd_start_dt")

CHECK_DATE_RANGE_SQL = sp.with_ctes(sp.SILVER, f"""
SELECT DISTINCT bdate FROM silver_demographics
WHERE bdate < DATE '1924-01-01' OR bdate > {sp.AS_OF}""")

CHECK_DIMENSION_KEYS_SQL = sp.with_ctes(sp.GOLD, """
SELECT 'customers' AS dimension, CAST(customer_id AS VARCHAR) AS natural_key, count(*) AS row_count
FROM dim_customers GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'products', product_number, count(*) FROM dim_products GROUP BY product_number
HAVING count(*) > 1 OR product_number IS NULL""")

CHECK_ORPHAN_FACTS_SQL = sp.with_ctes(sp.GOLD, """
SELECT 'product' AS missing, count(*) FILTER (WHERE product_key IS NULL) AS lines FROM fact_sales
UNION ALL
SELECT 'customer', count(*) FILTER (WHERE customer_key IS NULL) FROM fact_sales""")

CHECK_SALES_IDENTITY_SQL = sp.with_ctes(sp.SILVER, """
SELECT sls_ord_num, sls_prd_key, sls_sales, sls_quantity, sls_price FROM silver_sales
WHERE sls_sales IS DISTINCT FROM sls_quantity * sls_price""")

CHECK_ACCEPTED_VALUES_SQL = sp.with_ctes(sp.GOLD, """
SELECT 'marital_status' AS column_name, marital_status AS value, count(*) AS row_count FROM dim_customers
WHERE marital_status IS NULL OR marital_status NOT IN ('Single', 'Married') GROUP BY marital_status
UNION ALL
SELECT 'gender', gender, count(*) FROM dim_customers
WHERE gender IS NULL OR gender NOT IN ('Male', 'Female') GROUP BY gender
UNION ALL
SELECT 'maintenance', maintenance, count(*) FROM dim_products
WHERE maintenance IS NULL OR maintenance NOT IN ('Yes', 'No') GROUP BY maintenance""")

DUPLICATE_SALES_LINES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
  sls_quantity, sls_price, count(*) AS copies
FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1"""

QUALITY_REPORT_SQL = sp.with_ctes(sp.SILVER, f"""
SELECT 'cust_id_unique' AS check_name, 'crm_cust_info' AS table_name,
  (SELECT count(*) FROM (SELECT cst_id FROM silver_customers GROUP BY cst_id
   HAVING count(*) > 1 OR cst_id IS NULL)) AS violations
UNION ALL SELECT 'cust_key_spaces', 'crm_cust_info',
  (SELECT count(*) FROM silver_customers WHERE cst_key <> trim(cst_key, ' '))
UNION ALL SELECT 'marital_values', 'crm_cust_info',
  (SELECT count(*) FROM (SELECT DISTINCT cst_marital_status FROM silver_customers))
UNION ALL SELECT 'prd_id_unique', 'crm_prd_info',
  (SELECT count(*) FROM (SELECT prd_id FROM silver_products GROUP BY prd_id
   HAVING count(*) > 1 OR prd_id IS NULL))
UNION ALL SELECT 'prd_name_spaces', 'crm_prd_info',
  (SELECT count(*) FROM silver_products WHERE prd_nm <> trim(prd_nm, ' '))
UNION ALL SELECT 'prd_cost_negative', 'crm_prd_info',
  (SELECT count(*) FROM silver_products WHERE prd_cost < 0 OR prd_cost IS NULL)
UNION ALL SELECT 'prd_line_values', 'crm_prd_info',
  (SELECT count(*) FROM (SELECT DISTINCT prd_line FROM silver_products))
UNION ALL SELECT 'prd_date_order', 'crm_prd_info',
  (SELECT count(*) FROM silver_products WHERE prd_end_dt < prd_start_dt)
UNION ALL SELECT 'bdate_range', 'erp_cust_az12',
  (SELECT count(DISTINCT bdate) FROM silver_demographics
   WHERE bdate < DATE '1924-01-01' OR bdate > {sp.AS_OF})
UNION ALL SELECT 'gender_values', 'erp_cust_az12',
  (SELECT count(*) FROM (SELECT DISTINCT gen FROM silver_demographics))
UNION ALL SELECT 'country_values', 'erp_loc_a101',
  (SELECT count(*) FROM (SELECT DISTINCT cntry FROM silver_locations))""")


def _too_long(table: str, col: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, {col} AS value, 'too_long' AS reason "
            f"FROM {table} WHERE length({col}) > 50")


def _bad_sales_date(col: str) -> str:
    t = sp.clean_text(col)
    return (f"SELECT 'crm_sales_details', '{col}', {col}, 'bad_date' FROM crm_sales_details "
            f"WHERE {t} IS NOT NULL AND coalesce({sp.compact_date(t)}, {sp.iso_date(t)}) IS NULL")


def _bad_customer_date() -> str:
    t = sp.clean_text("cst_create_date")
    return ("SELECT 'crm_cust_info', 'cst_create_date', cst_create_date, 'bad_date' FROM crm_cust_info "
            f"WHERE {t} IS NOT NULL AND coalesce({sp.day_first_date(t)}, {sp.iso_date(t)}) IS NULL")


VALIDATE_EXTRACTS_SQL = "\nUNION ALL\n".join(
    [_too_long(table, col) for table, cols in TEXT_COLUMNS.items() for col in cols]
    + [_bad_customer_date()]
    + [_bad_sales_date(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")])

ORPHAN_CATEGORY_PRODUCTS_SQL = sp.with_ctes(sp.SILVER, """
SELECT cat_id, count(*) AS product_versions, count(*) FILTER (WHERE prd_end_dt IS NULL) AS current_versions
FROM silver_products p
WHERE NOT EXISTS (SELECT 1 FROM silver_categories g WHERE g.id = p.cat_id)
GROUP BY cat_id""")


def _coverage_sql(source: str, cte: str) -> str:
    return f"""
SELECT '{source}' AS source,
  CAST(coalesce(sum(c.n), 0) AS BIGINT) AS customers,
  CAST(coalesce(sum(c.n) FILTER (WHERE e.n IS NOT NULL), 0) AS BIGINT) AS matched,
  CAST(coalesce(sum(c.n) FILTER (WHERE e.n IS NULL), 0) AS BIGINT) AS unmatched,
  count(*) FILTER (WHERE c.n IS NULL) AS erp_only_ids,
  count(*) FILTER (WHERE e.n > 1) AS repeated_ids
FROM (SELECT cst_key AS k, count(*) AS n FROM silver_customers WHERE cst_key IS NOT NULL GROUP BY 1) c
FULL JOIN (SELECT cid AS k, count(*) AS n FROM {cte} WHERE cid IS NOT NULL GROUP BY 1) e ON c.k = e.k"""


ERP_MATCH_COVERAGE_SQL = sp.with_ctes(sp.SILVER, _coverage_sql(ex.DEMOGRAPHICS, "silver_demographics")
                                      + "\nUNION ALL" + _coverage_sql(ex.LOCATIONS, "silver_locations"))
