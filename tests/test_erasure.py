"""Erasing customers from every layer of a stored warehouse."""

import oracle
from ledgerline.plans import erasure, jobs
from ledgerline.sources import extracts as ex


def test_erasure_keeps_totals_and_repeats_without_effect(spark, scratch):
    root = f"{scratch}/warehouse"
    jobs.load_bronze_layer(spark, oracle.data_dir("sf0.001"), root, "loaded")
    jobs.load_silver_layer(spark, root, "loaded")

    def state():
        return {(layer, t): oracle.normalise(oracle.spark_rows(jobs.read_layer(spark, root, layer, t)))
                for layer, names in ((jobs.BRONZE, ex.TABLES), (jobs.SILVER, ex.TABLES)) for t in names}

    def total():
        return jobs.read_layer(spark, root, jobs.SILVER, ex.SALES).selectExpr("count(*)", "sum(sls_sales)", "sum(sls_quantity)").first()
    before, sold = state(), total()
    gone = {r[0] for r in erasure.inactive_customers(jobs.read_layer(spark, root, jobs.BRONZE, ex.CUSTOMERS),
                                                     jobs.read_layer(spark, root, jobs.SILVER, ex.SALES)).collect()}
    assert gone
    erasure.erase_customers(spark, root, "erased")
    once = state()
    assert total() == sold and once != before and once[jobs.BRONZE, ex.PRODUCTS] == before[jobs.BRONZE, ex.PRODUCTS]
    left = {r[0] for layer in (jobs.BRONZE, jobs.SILVER) for r in jobs.read_layer(spark, root, layer, ex.CUSTOMERS).select("cst_id").collect()}
    ordered = {r[0] for r in jobs.read_layer(spark, root, jobs.SILVER, ex.SALES).select("sls_cust_id").collect()}
    published = {r[0] for r in jobs.read_layer(spark, root, jobs.GOLD, "dim_customers").select("customer_id").collect()}
    assert not gone & (left | ordered | published)
    erasure.erase_customers(spark, root, "again")
    assert state() == once


def test_numbers_shared_with_active_customers_stay(spark):
    # Made-up customers: 1 and 2 stopped ordering, and 2 has the number of customer 3, written in another way.
    customers = spark.createDataFrame([(1, "cx-1"), (2, "CX2"), (3, "NASCX 2"), (None, "CX1"), (None, "CX2"), (None, None), (1, " - ")], "cst_id long, cst_key string")
    people = spark.createDataFrame([("NASCX1",), ("CX2",), ("",), (None,)], "cid string")
    sales = spark.createDataFrame([(1, "a"), (3, "b"), (None, "c"), (9, "d")], "sls_cust_id long, sls_ord_num string")
    inactive = spark.createDataFrame([(1,), (2,)], "cst_id long")
    bronze = {ex.CUSTOMERS: customers, ex.DEMOGRAPHICS: people, ex.LOCATIONS: people, ex.SALES: sales}
    left = {t: {tuple(r) for r in df.collect()} for t, df in erasure.without_customers(bronze, inactive, erasure.numbers_to_erase(customers, inactive)).items()}
    assert left[ex.CUSTOMERS] == {(3, "NASCX 2"), (None, "CX2"), (None, None)}
    assert left[ex.DEMOGRAPHICS] == left[ex.LOCATIONS] == {("CX2",), ("",), (None,)}
    assert left[ex.SALES] == {(None, "a"), (3, "b"), (None, "c"), (9, "d")}
