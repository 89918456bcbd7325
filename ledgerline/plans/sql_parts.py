"""DuckDB SQL fragments that state the warehouse rules independently of Spark.

The ``*_SQL`` constants of the query modules are assembled from these
pieces.  They read the six extracts as tables named after them and serve as a
test oracle: an independent statement of each rule, run by another engine.
"""

from __future__ import annotations

AS_OF = "DATE '2025-01-01'"
LOADED_AT = "TIMESTAMP '2025-01-01 00:00:00'"

_WS = r"^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$"


def strip_ws(col: str) -> str:
    return f"regexp_replace({col}, '{_WS}', '', 'g')"


def clean_text(col: str) -> str:
    stripped = strip_ws(col)
    return f"(CASE WHEN lower({stripped}) IN ('', 'null', 'nan', 'na') THEN NULL ELSE {stripped} END)"


def compact_date(t: str) -> str:
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN CAST(try_strptime({t}, '%Y%m%d') AS DATE) END)"


def iso_date(t: str) -> str:
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS DATE) END)"


def sales_date(col: str) -> str:
    t = clean_text(col)
    return f"coalesce({compact_date(t)}, {iso_date(t)})"


def day_first_date(t: str) -> str:
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]+/[0-9]+/[0-9]{{4}}') THEN "
            f"TRY(make_date(CAST(split_part({t}, '/', 3) AS BIGINT), TRY_CAST(split_part({t}, '/', 2) AS BIGINT), "
            f"TRY_CAST(split_part({t}, '/', 1) AS BIGINT))) END)")


def title_case(x: str) -> str:
    runs = fr"regexp_extract_all(lower({x}), '[\p{{L}}\p{{N}}]+|[^\p{{L}}\p{{N}}]+')"
    return f"array_to_string(list_transform({runs}, lambda w: upper(w[1]) || w[2:]), '')"


def standard_country(col: str) -> str:
    t = f"trim({col}, ' ')"
    return (f"(CASE WHEN {t} IS NULL OR {t} = '' THEN 'n/a' WHEN {t} = 'DE' THEN 'Germany' "
            f"WHEN {t} IN ('US', 'USA') THEN 'United States' ELSE {title_case(t)} END)")


def decode(x: str, mapping: dict[str, str], default: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"(CASE {x} {whens} ELSE '{default}' END)"


def trimmed_upper(col: str) -> str:
    return f"upper(trim({col}, ' '))"


SILVER_CUSTOMERS = f"""
silver_customers AS (
  WITH dated AS (
    SELECT *, {clean_text('cst_create_date')} AS _t FROM crm_cust_info WHERE cst_id IS NOT NULL),
  parsed AS (
    SELECT *, coalesce({day_first_date('_t')}, {iso_date('_t')}) AS _created FROM dated),
  ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY _created DESC NULLS FIRST,
      cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
      cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST, cst_create_date ASC NULLS FIRST) AS _rn
    FROM parsed)
  SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
    {decode(trimmed_upper('cst_marital_status'), {'S': 'Single', 'M': 'Married'}, 'n/a')} AS cst_marital_status,
    {decode(trimmed_upper('cst_gndr'), {'F': 'Female', 'M': 'Male'}, 'n/a')} AS cst_gndr,
    _created AS cst_create_date, {LOADED_AT} AS dwh_create_date
  FROM ranked WHERE _rn = 1)"""

SILVER_PRODUCTS = f"""
silver_products AS (
  WITH versions AS (
    SELECT *, lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS LAST,
      prd_id ASC NULLS LAST) AS _next_start FROM crm_prd_info)
  SELECT prd_id, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id, substring(prd_key, 7) AS prd_key,
    prd_nm, coalesce(prd_cost, 0) AS prd_cost,
    {decode(trimmed_upper('prd_line'), {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}, 'n/a')} AS prd_line,
    prd_start_dt, CAST(_next_start - INTERVAL 1 DAY AS DATE) AS prd_end_dt, {LOADED_AT} AS dwh_create_date
  FROM versions)"""

SILVER_SALES = f"""
silver_sales AS (
  WITH texts AS (
    SELECT *, {clean_text('sls_order_dt')} AS _o, {clean_text('sls_ship_dt')} AS _s,
      {clean_text('sls_due_dt')} AS _d FROM crm_sales_details)
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
    coalesce({compact_date('_o')}, {iso_date('_o')}) AS sls_order_dt,
    coalesce({compact_date('_s')}, {iso_date('_s')}) AS sls_ship_dt,
    coalesce({compact_date('_d')}, {iso_date('_d')}) AS sls_due_dt,
    CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
      THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
    sls_quantity,
    CASE WHEN sls_price IS NULL OR sls_price <= 0
      THEN CAST(sls_sales // NULLIF(sls_quantity, 0) AS INTEGER) ELSE sls_price END AS sls_price,
    {LOADED_AT} AS dwh_create_date
  FROM texts)"""

SILVER_DEMOGRAPHICS = f"""
silver_demographics AS (
  SELECT CASE WHEN starts_with(cid, 'NAS') THEN substring(cid, 4) ELSE cid END AS cid,
    CASE WHEN bdate > {AS_OF} THEN NULL ELSE bdate END AS bdate,
    {decode(trimmed_upper('gen'), {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}, 'n/a')} AS gen,
    {LOADED_AT} AS dwh_create_date
  FROM erp_cust_az12)"""

SILVER_LOCATIONS = f"""
silver_locations AS (
  SELECT replace(cid, '-', '') AS cid, {standard_country('cntry')} AS cntry,
    {LOADED_AT} AS dwh_create_date
  FROM erp_loc_a101)"""

SILVER_CATEGORIES = f"""
silver_categories AS (
  SELECT id, trim(cat, ' ') AS cat, trim(subcat, ' ') AS subcat,
    {decode('maintenance', {'Y': 'Yes', 'N': 'No'}, 'Unknown')} AS maintenance,
    {LOADED_AT} AS dwh_create_date
  FROM erp_px_cat_g1v2)"""

DIM_CUSTOMERS = """
dim_customers AS (
  WITH joined AS (
    SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
      c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
      coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender, d.bdate AS birthdate,
      c.cst_create_date AS create_date
    FROM silver_customers c
    LEFT JOIN silver_demographics d ON c.cst_key = d.cid
    LEFT JOIN silver_locations l ON c.cst_key = l.cid)
  SELECT CAST(row_number() OVER (ORDER BY customer_id ASC NULLS FIRST, country ASC NULLS FIRST,
      birthdate ASC NULLS FIRST, gender ASC NULLS FIRST) AS BIGINT) AS customer_key, *
  FROM joined)"""

DIM_PRODUCTS = """
dim_products AS (
  WITH joined AS (
    SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
      p.cat_id AS category_id, g.cat AS category, g.subcat AS subcategory, g.maintenance,
      p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
    FROM silver_products p LEFT JOIN silver_categories g ON p.cat_id = g.id
    WHERE p.prd_end_dt IS NULL)
  SELECT CAST(row_number() OVER (ORDER BY start_date ASC NULLS LAST, product_number ASC NULLS FIRST,
      product_id ASC NULLS FIRST, subcategory ASC NULLS FIRST) AS BIGINT) AS product_key, *
  FROM joined)"""

FACT_SALES = """
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
    s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
    s.sls_quantity AS quantity, s.sls_price AS price
  FROM silver_sales s
  LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id)"""

SILVER = (SILVER_CUSTOMERS, SILVER_PRODUCTS, SILVER_SALES, SILVER_DEMOGRAPHICS, SILVER_LOCATIONS,
          SILVER_CATEGORIES)
GOLD = SILVER + (DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES)


def with_ctes(ctes: tuple[str, ...], select: str) -> str:
    """A full statement: the given common table expressions, then ``select``."""
    return "WITH " + ",".join(ctes) + "\n" + select.strip()
