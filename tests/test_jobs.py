import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import oracle
from ledgerline.plans import customers, jobs, layers
from ledgerline.sources import csv, extracts as ex, tables

# Made-up customer rows for the CSV round trip: quotes, commas, line breaks,
# padding, tabs, empty text next to NULL, and non-ASCII letters.
TRICKY = [
    (1, "CX1 ", ' Ann "Jr"', "O'Neil, Smith", "S", "F", "1/2/2010"),
    (2, "", "", None, None, "m ", ""),
    (3, "CX3", "Line\nbreak", "\tTab", " ", "", None),
    (None, "CX4", "Zoë", "Øster", "M", None, "2012-03-04"),
    (3, "CX3", "Line\nbreak", "\tTab", " ", "", None),
]


def test_csv_round_trip_keeps_every_value(spark, scratch):
    df = spark.createDataFrame(TRICKY, ex.SCHEMAS[ex.CUSTOMERS])
    path = os.path.join(scratch, "customers")
    csv.write_csv(df, path)
    back = ex.read_extract(spark, path, ex.CUSTOMERS, fmt="csv")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(TRICKY, key=repr)


def write_text(path, text):
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)


HEADER = "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date\n"


@pytest.mark.parametrize("body", [
    "1,CX1,A,B,S,F,1/1/2010\n2,CX2,A,B,S,F,1/1/2010,extra\n",   # a row with too many fields
    "x1,CX1,A,B,S,F,1/1/2010\n",                               # a non-integer id
])
def test_malformed_csv_fails(spark, scratch, body):
    path = os.path.join(scratch, "bad")
    write_text(path, HEADER + body)
    with pytest.raises(Exception):
        ex.read_extract(spark, path, ex.CUSTOMERS, fmt="csv").collect()


def test_full_refresh_replaces_rows_and_failed_load_keeps_them(spark, scratch):
    root = os.path.join(scratch, "table")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    second = spark.createDataFrame([(3, "c")], "id int, v string")
    tables.full_refresh(first, root)
    tables.full_refresh(second, root)
    assert [tuple(r) for r in tables.read_table(spark, root).collect()] == [(3, "c")]
    failing = spark.createDataFrame([(4, "0")], "id int, v string").select(
        "id", F.col("v").cast("int").cast("string").alias("v"))
    failing = failing.select("id", F.when(F.col("id") == 4, F.raise_error("boom")).otherwise(F.col("v")).alias("v"))
    with pytest.raises(Exception):
        tables.full_refresh(failing, root)
    assert [tuple(r) for r in tables.read_table(spark, root).collect()] == [(3, "c")]


def test_layer_failure_names_table_and_keeps_layer(spark, scratch):
    source = oracle.data_dir("sf0.001")
    run = tables.new_run_id()
    jobs.load_bronze_layer(spark, source, scratch, run)
    bad = {"good": spark.range(3), "broken": spark.range(1).select(F.raise_error("boom").alias("x"))}
    with pytest.raises(jobs.LoadError) as err:
        jobs.write_layer(jobs.BRONZE, scratch, "second", bad)
    assert err.value.table == "broken"
    assert tables.current_run(spark, jobs.layer_root(scratch, jobs.BRONZE)) == run


def test_bad_extract_schema_names_extract(spark, scratch):
    source = oracle.data_dir("sf0.001")
    spark.read.parquet(f"{source}/crm_prd_info.parquet").drop("prd_end_dt").write.parquet(
        f"{scratch}/src/crm_prd_info.parquet")
    with pytest.raises(jobs.LoadError) as err:
        jobs.load_bronze_layer(spark, f"{scratch}/src", f"{scratch}/wh", "r1")
    assert err.value.table in ex.TABLES


def test_merge_twice_is_a_no_op(spark, scratch):
    source = oracle.data_dir("odd")
    raw = ex.Extracts(spark, source).read(ex.CUSTOMERS)
    store = os.path.join(scratch, "store")
    customers.merge_customer_batch(raw.where(F.col("cst_id") % 2 == 0), store)
    customers.merge_customer_batch(raw, store)
    once = sorted(map(tuple, customers.stored_silver_customers(spark, store).collect()), key=repr)
    customers.merge_customer_batch(raw, store)
    twice = sorted(map(tuple, customers.stored_silver_customers(spark, store).collect()), key=repr)
    assert once == twice
    oracle.assert_same_rows(customers.stored_silver_customers(spark, store), source, layers.SILVER_CUSTOMERS_SQL)


def test_refresh_resumes_and_repeats_identically(spark, scratch):
    source = oracle.data_dir("sf0.001")
    root = os.path.join(scratch, "wh")
    run = "run-1"
    # A refresh stopped after its bronze layer.
    jobs.load_bronze_layer(spark, source, root, run, iso_dates=True)
    resumed = sorted(map(tuple, jobs.refresh_warehouse(spark, source, root, run).collect()))
    fresh = sorted(map(tuple, jobs.refresh_warehouse(spark, source, os.path.join(scratch, "wh2"), "x").collect()))
    assert resumed == fresh
    gold_a = jobs.read_layer(spark, root, jobs.GOLD, "fact_sales")
    gold_b = jobs.read_layer(spark, os.path.join(scratch, "wh2"), jobs.GOLD, "fact_sales")
    assert sorted(map(tuple, gold_a.collect()), key=repr) == sorted(map(tuple, gold_b.collect()), key=repr)
    oracle.assert_same_rows(jobs.read_layer(spark, root, jobs.GOLD, "dim_products"), source, layers.DIM_PRODUCTS_SQL)


def test_normalized_extract_is_stable(spark, scratch):
    source = oracle.data_dir("odd")
    first, second = os.path.join(scratch, "n1"), os.path.join(scratch, "n2")
    jobs.rewrite_extract_dates(spark, source, first)
    for table in (ex.PRODUCTS, ex.DEMOGRAPHICS, ex.LOCATIONS, ex.CATEGORIES):
        spark.read.parquet(ex.extract_path(source, table)).write.parquet(ex.extract_path(first, table))
    jobs.rewrite_extract_dates(spark, first, second)
    for table in (ex.SALES, ex.CUSTOMERS):
        a = spark.read.parquet(ex.extract_path(first, table)).collect()
        b = spark.read.parquet(ex.extract_path(second, table)).collect()
        assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_load_report_rows_and_totals(spark):
    source = oracle.data_dir("sf0.001")
    report = {(r["layer"], r["table_name"]): r for r in jobs.load_report(spark, source).collect()}
    assert len(report) == 14
    for layer in ("bronze", "silver"):
        parts = [r for (lay, t), r in report.items() if lay == layer and t != "*"]
        assert report[(layer, "*")]["rows"] == sum(r["rows"] for r in parts)
        assert report[(layer, "*")]["seconds"] >= max(r["seconds"] for r in parts) > 0
    raw_sales = spark.read.parquet(f"{source}/crm_sales_details.parquet").count()
    assert report[("bronze", ex.SALES)]["rows"] == raw_sales == report[("silver", ex.SALES)]["rows"]


def test_quarantine_keeps_clean_rows_loadable(spark, scratch):
    from ledgerline.plans import checks
    source = oracle.data_dir("odd")
    checks.quarantine_extracts(spark, source, scratch)
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert bad.count() > 0
    for table in ex.TABLES:
        raw = spark.read.parquet(ex.extract_path(source, table))
        valid = ex.read_extract(spark, f"{scratch}/valid/{table}", table)
        if table not in checks.TEXT_COLUMNS:
            assert valid.count() == raw.count()
            continue
        flagged = checks.violation_array(table)
        assert valid.count() == raw.where(F.size(flagged) == 0).count()
        assert valid.where(F.size(flagged) > 0).count() == 0


def test_new_warehouse_has_empty_typed_tables(spark, scratch):
    jobs.create_layers(spark, scratch)
    bronze = jobs.read_layer(spark, scratch, jobs.BRONZE, ex.SALES)
    assert bronze.count() == 0 and bronze.schema == ex.SCHEMAS[ex.SALES]
    silver = jobs.read_layer(spark, scratch, jobs.SILVER, ex.PRODUCTS)
    assert silver.count() == 0
    assert [f.name for f in silver.schema.fields] == [
        "prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt",
        "dwh_create_date"]
    jobs.create_layers(spark, scratch)
    assert tables.current_run(spark, jobs.layer_root(scratch, jobs.BRONZE)) == jobs.SETUP_RUN


def test_csv_extract_dates_rewritten_as_csv(spark, scratch):
    source = oracle.data_dir("sf0.001")
    csv_dir = os.path.join(scratch, "csv")
    for table in (ex.SALES, ex.CUSTOMERS):
        csv.write_csv(ex.Extracts(spark, source).read(table), ex.extract_path(csv_dir, table, "csv"))
    out = os.path.join(scratch, "out")
    jobs.rewrite_extract_dates(spark, csv_dir, out, fmt="csv")
    rewritten = ex.read_extract(spark, ex.extract_path(out, ex.SALES, "csv"), ex.SALES, "csv")
    oracle.assert_same_rows(jobs.sales_with_typed_dates(rewritten), source, jobs.NORMALIZE_EXTRACT_DATES_SQL)


def test_reports_over_published_gold_match(spark, scratch):
    from ledgerline.plans import reports
    source = oracle.data_dir("odd")
    jobs.refresh_warehouse(spark, source, scratch, "r1")
    wh = jobs.published_warehouse(spark, scratch)
    oracle.assert_same_rows(reports.sales_by_month_category_country_report(wh.fact_with(("category",), ("country",))),
                            source, reports.SALES_BY_MONTH_CATEGORY_COUNTRY_SQL)
    oracle.assert_same_rows(reports.product_performance(wh.fact_sales, wh.dim_products), source,
                            reports.AGG_PRODUCTS_SQL)


def test_collation_numbering(spark):
    d = dt.date(2012, 7, 1)
    # Made-up product numbers that code point order and ICU order sort differently.
    rows = [(1, "b-2", "x", d), (2, "B-1", "x", d), (3, "a-9", "x", d), (4, "A-3", "x", None), (5, None, "x", d)]
    df = spark.createDataFrame(rows, "product_id long, product_number string, subcategory string, start_date date")
    got = [r["product_id"] for r in jobs.number_products_by_collation(df).orderBy("product_key").collect()]
    assert got == [5, 3, 2, 1, 4]


def test_collation_keys_cover_the_dimension(spark):
    source = oracle.data_dir("odd")
    keyed = jobs.collation_product_keys(spark, source)
    assert sorted(r["product_key"] for r in keyed.collect()) == list(range(1, keyed.count() + 1))
    plain = layers.dim_products(spark, source).drop("product_key").collect()
    assert sorted(map(tuple, keyed.drop("product_key").collect()), key=repr) == sorted(map(tuple, plain), key=repr)


def test_command_line_report_and_refresh(spark, scratch):
    from ledgerline.__main__ import main
    source = oracle.data_dir("sf0.001")
    out = os.path.join(scratch, "orders")
    main(["report", "order_summary", "--source", source, "--out", out])
    from ledgerline.plans import reports
    oracle.assert_same_rows(spark.read.parquet(out), source, reports.ORDER_SUMMARY_SQL)
    main(["refresh", "--source", source, "--warehouse", os.path.join(scratch, "wh"), "--run-id", "cli"])
    oracle.assert_same_rows(jobs.read_layer(spark, os.path.join(scratch, "wh"), jobs.GOLD, "fact_sales"),
                            source, layers.FACT_SALES_SQL)


def test_report_tables_from_published_gold(spark, scratch):
    from ledgerline.plans import reports
    source = oracle.data_dir("sf0.001")
    jobs.refresh_warehouse(spark, source, scratch, "r1")
    written = {t: n for _, t, n, _ in jobs.publish_report_tables(spark, scratch, "r1")}
    assert set(written) == {"agg_customers", "agg_products", "agg_sales_monthly"}
    oracle.assert_same_rows(jobs.read_layer(spark, scratch, jobs.REPORTS, "agg_sales_monthly"), source,
                            reports.AGG_SALES_MONTHLY_SQL)


def test_csv_binds_fields_by_position(spark, scratch):
    path = os.path.join(scratch, "renamed")
    # Made-up extract whose header names differ from the declared schema.
    write_text(path, "id,key,first,last,marital,gender,created\n7,CX7, Al ,Bo,S,M,1/2/2011\n")
    row = ex.read_extract(spark, path, ex.CUSTOMERS, fmt="csv").first()
    assert tuple(row) == (7, "CX7", " Al ", "Bo", "S", "M", "1/2/2011")


def test_refresh_of_empty_extracts(spark, scratch):
    source = os.path.join(scratch, "empty")
    for table in ex.TABLES:
        spark.createDataFrame([], ex.SCHEMAS[table]).write.parquet(ex.extract_path(source, table))
    counts = {(r["layer"], r["table_name"]): r["rows"]
              for r in jobs.refresh_warehouse(spark, source, os.path.join(scratch, "wh"), "r1").collect()}
    assert len(counts) == 15 and set(counts.values()) == {0}
    from ledgerline.plans import reports
    assert reports.agg_sales_monthly(spark, source).count() == 0
