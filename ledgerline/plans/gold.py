"""Gold layer: the customer and product dimensions and the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerline.operators import cleanse, joins, ordering

CUSTOMER_KEY_ORDER = ("customer_id", "country", "birthdate", "gender")


def integrated_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers left-matched to ERP demographics and locations on the
    customer number; repeated ERP ids multiply rows, ERP-only ids drop out."""
    demo = demographics.select(F.col("cid").alias("_demo_cid"), "bdate", F.col("gen").alias("_erp_gen"))
    loc = locations.select(F.col("cid").alias("_loc_cid"), "cntry")
    return joins.integrate_sources(customers.drop("dwh_create_date"),
                                   [(demo, "cst_key", "_demo_cid"), (loc, "cst_key", "_loc_cid")])


def build_dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension with a dense surrogate key."""
    joined = integrated_customers(customers, demographics, locations)
    shaped = joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        cleanse.prefer_master_expr("cst_gndr", "_erp_gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"))
    order = [F.col(c).asc_nulls_first() for c in CUSTOMER_KEY_ORDER]
    return ordering.assign_surrogate_key(shaped, "customer_key", order)


def build_dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with category attributes and a dense surrogate key."""
    current = cleanse.current_rows(products, "prd_end_dt")
    lookup = categories.select(F.col("id").alias("_category_id"), "cat", "subcat", "maintenance")
    joined = joins.enrich_from_lookup(current, lookup, "cat_id", "_category_id")
    shaped = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"))
    order = [F.col("start_date").asc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in ("product_number", "product_id", "subcategory")]
    return ordering.assign_surrogate_key(shaped, "product_key", order)


def keyed_sales(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame,
                product_cols: tuple[str, ...] = (), customer_cols: tuple[str, ...] = ()) -> DataFrame:
    """Silver sales lines with product and customer surrogate keys attached,
    plus any dimension attributes asked for (taken in the same join)."""
    prod = dim_products.select(F.col("product_number").alias("_product_number"), "product_key", *product_cols)
    cust = dim_customers.select(F.col("customer_id").alias("_customer_id"), "customer_key", *customer_cols)
    out = joins.balanced_join(sales, prod, ["sls_prd_key"], ["_product_number"], "left")
    out = joins.balanced_join(out, cust, ["sls_cust_id"], ["_customer_id"], "left")
    return out.drop("_product_number", "_customer_id")


FACT_COLUMNS = ("order_number", "product_key", "customer_key", "order_date", "shipping_date",
                "due_date", "sales_amount", "quantity", "price")


def fact_columns(keyed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rename keyed silver lines to the fact's columns, keeping ``extra`` columns."""
    return keyed.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *extra)


def repeated_customers(dim_customers: DataFrame) -> DataFrame:
    """The rows of customers that have more than one in the dimension."""
    repeated = dim_customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    return dim_customers.join(repeated.select("customer_id"), "customer_id", "left_semi")


def fact_by_product(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame, product_cols: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows with chosen product attributes and without the customer key.

    A customer with one dimension row, or none, leaves a line as it is, so lines are only matched to the customers
    that repeat them.  These are few as a rule, and then no line is shuffled.
    """
    keyed = keyed_sales(sales, dim_products, repeated_customers(dim_customers), product_cols)
    return fact_columns(keyed, tuple(product_cols)).drop("customer_key")


def fact_with_attributes(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame,
                         product_cols: tuple[str, ...] = (), customer_cols: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows with chosen dimension attributes, equal to joining the fact
    to the dimensions on their surrogate keys but with one join per dimension."""
    keyed = keyed_sales(sales, dim_products, dim_customers, product_cols, customer_cols)
    return fact_columns(keyed, tuple(product_cols) + tuple(customer_cols))


def build_fact_sales(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Sales fact: every silver line, natural keys swapped for surrogate keys;
    orphans keep a NULL key and fan-out repeats a line per matching dimension row."""
    return fact_columns(keyed_sales(sales, dim_products, dim_customers))


def attach_attributes(fact: DataFrame, dim_products: DataFrame, dim_customers: DataFrame,
                      product_cols: tuple[str, ...] = (), customer_cols: tuple[str, ...] = ()) -> DataFrame:
    """Published fact rows with chosen dimension attributes, matched on the
    surrogate keys (unique in each dimension, so no row is multiplied)."""
    out = fact
    if product_cols:
        prod = dim_products.select(F.col("product_key").alias("_pk"), *product_cols)
        out = joins.balanced_join(out, prod, ["product_key"], ["_pk"], "left").drop("_pk")
    if customer_cols:
        cust = dim_customers.select(F.col("customer_key").alias("_ck"), *customer_cols)
        out = joins.balanced_join(out, cust, ["customer_key"], ["_ck"], "left").drop("_ck")
    return out
