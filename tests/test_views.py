"""Gold under its names: live views that follow silver, and stored tables."""

import oracle
import pytest

from ledgerline.plans import jobs, layers
from ledgerline.sources import extracts as ex, tables

GOLD = {"dim_customers": layers.DIM_CUSTOMERS_SQL, "dim_products": layers.DIM_PRODUCTS_SQL, "fact_sales": layers.FACT_SALES_SQL}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_live_views_equal_the_dimensions_and_the_fact(spark, folder):
    source = oracle.data_dir(folder)
    counts = {r["view_name"]: r["rows"] for r in jobs.publish_views(spark, source).collect()}
    for name, sql in GOLD.items():
        oracle.assert_same_rows(spark.table(name), source, sql)
        assert counts[name] == spark.table(name).count()


def test_views_follow_silver(spark, scratch):
    source, root = oracle.data_dir("sf0.001"), f"{scratch}/warehouse"
    jobs.load_bronze_layer(spark, source, root, "one")
    jobs.load_silver_layer(spark, root, "one")
    jobs.views.publish_live_gold(spark)
    before, lines = spark.table("dim_customers").count(), spark.table("fact_sales").count()
    # Rows added to the current run, for a customer who comes first.
    customers = jobs.read_layer(spark, root, jobs.SILVER, ex.CUSTOMERS)
    new = customers.limit(1).selectExpr("CAST(-5 AS BIGINT) AS cst_id", *[c for c in customers.columns if c != "cst_id"])
    new.write.mode("append").parquet(tables.table_path(spark, jobs.layer_root(root, jobs.SILVER), ex.CUSTOMERS))
    assert spark.table("dim_customers").where("customer_key = 1").first()["customer_id"] == -5
    assert spark.table("dim_customers").count() > before
    # A new run of silver, from fewer lines.
    sales = ex.Extracts(spark, source).read(ex.SALES).limit(10)
    jobs.write_layer(jobs.BRONZE, root, "two", {t: sales if t == ex.SALES else ex.Extracts(spark, source).read(t) for t in ex.TABLES})
    jobs.load_silver_layer(spark, root, "two")
    assert spark.table("dim_customers").count() == before and spark.table("fact_sales").count() < lines


def test_stored_gold_is_published_under_its_names(spark, scratch):
    source, root = oracle.data_dir("odd"), f"{scratch}/warehouse"
    jobs.refresh_warehouse(spark, source, root, "one").collect()
    for name, sql in GOLD.items():
        oracle.assert_same_rows(spark.sql(f"SELECT * FROM {name}"), source, sql)
