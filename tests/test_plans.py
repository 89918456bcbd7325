"""Plan shape: no Python in the hot path, narrow silver builds, pruned scans."""

import oracle
from ledgerline.plans import layers, reports


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_narrow_silver_tables_do_not_shuffle(spark):
    source = oracle.data_dir("sf0.001")
    for build in (layers.silver_sales, layers.silver_demographics, layers.silver_locations, layers.silver_categories):
        text = plan_text(build(spark, source))
        # No operator asks for a shuffle; the only exchange allowed is the
        # spread of an order-line extract that arrived in too few splits.
        assert "ENSURE_REQUIREMENTS" not in text, build.__name__
        assert "PythonUDF" not in text and "EvalPython" not in text


def test_spread_only_when_under_split(spark, scratch):
    from ledgerline.sources import extracts as ex
    source = oracle.data_dir("sf0.001")
    cores = spark.sparkContext.defaultParallelism
    one_file = ex.Extracts(spark, source).read(ex.SALES)
    assert one_file.rdd.getNumPartitions() >= cores
    many = spark.read.parquet(f"{source}/{ex.SALES}.parquet").repartition(cores * 2)
    many.write.parquet(f"{scratch}/{ex.SALES}.parquet")
    assert "REPARTITION_BY_NUM" not in plan_text(ex.Extracts(spark, scratch).read(ex.SALES))


def test_flagship_reads_only_needed_columns(spark):
    source = oracle.data_dir("sf0.001")
    df = reports.sales_by_month_category_country(spark, source)
    text = plan_text(df)
    assert "EvalPython" not in text
    assert "sls_ord_num" not in text.split("ReadSchema")[1].split("\n")[0] if "ReadSchema" in text else True
    assert "BroadcastHashJoin" in text


def test_customers_cut_to_one_row_per_id_before_shuffle(spark):
    source = oracle.data_dir("sf0.001")
    text = plan_text(layers.silver_customers(spark, source))
    assert "WindowGroupLimit" in text



def query_functions():
    from ledgerline.plans import checks, steps
    out = []
    for mod in (layers, steps, checks, reports):
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                out.append((mod, name[:-4].lower()))
    return out


def test_no_python_in_any_query_plan(spark):
    source = oracle.data_dir("sf0.001")
    for mod, name in query_functions():
        text = plan_text(getattr(mod, name)(spark, source))
        assert "EvalPython" not in text and "PythonUDF" not in text, name


def test_single_partition_exchanges_only_carry_aggregates(spark):
    source = oracle.data_dir("sf0.001")
    for build in (layers.dim_customers, layers.fact_sales, reports.agg_sales_monthly,
                  reports.sales_by_month_category_country, reports.agg_products):
        lines = plan_text(build(spark, source)).splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                assert "HashAggregate" in lines[i + 1], (build.__name__, lines[i:i + 2])
