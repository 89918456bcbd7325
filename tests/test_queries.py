"""Every query with a DuckDB statement beside it gives the same rows as DuckDB on the
table copies with nulls, repeated rows and repeated keys."""

import pytest

import oracle
from ledgerline.plans import checks, customers, layers, reports
from ledgerline.streaming import customers as stream_customers
from ledgerline.streaming import sales as stream_sales


@pytest.mark.parametrize("mod,name", [(stream_sales, "stream_sales_to_silver"), (stream_sales, "stream_daily_sales"),
                                      (stream_customers, "stream_customer_upsert")])
def test_streams_equal_batch(spark, mod, name):
    source = oracle.data_dir("sf0.001")
    oracle.assert_same_rows(getattr(mod, name)(spark, source), source, getattr(mod, name.upper() + "_SQL"))


def test_sorted_value_domain_is_ordered(spark):
    source = oracle.data_dir("odd")
    got = [r[0] for r in checks.sorted_value_domain(spark, source).collect()]
    want = [r[0] for r in oracle.duckdb_rows(source, checks.SORTED_VALUE_DOMAIN_SQL)]
    assert got == want


def test_approx_distinct_customers_within_five_percent(spark):
    source = oracle.data_dir("sf0.01")
    got = {r["order_month"]: (r["customers"], r["lines"])
           for r in reports.approx_distinct_customers_monthly(spark, source).collect()}
    sql = layers.sp.with_ctes(layers.sp.SILVER, """
        SELECT CAST(date_trunc('month', sls_order_dt) AS DATE), count(DISTINCT sls_cust_id), count(*)
        FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1""")
    want = {m: (c, n) for m, c, n in oracle.duckdb_rows(source, sql)}
    assert got.keys() == want.keys()
    for month, (c, n) in want.items():
        assert got[month][1] == n
        assert abs(got[month][0] - c) <= 0.05 * c


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_value_quantiles_within_rank_tolerance(spark, folder):
    source = oracle.data_dir(folder)
    got = {r["order_year"]: r for r in reports.approx_order_value_quantiles(spark, source).collect()}
    sql = layers.sp.with_ctes(layers.sp.SILVER, """
        SELECT year(min(sls_order_dt)) AS y, sum(sls_sales) AS v FROM silver_sales
        WHERE sls_order_dt IS NOT NULL AND sls_ord_num IS NOT NULL GROUP BY sls_ord_num""")
    by_year = {}
    for y, v in oracle.duckdb_rows(source, sql):
        if v is not None:
            by_year.setdefault(y, []).append(int(v))
    assert set(got) == set(by_year)
    for year, values in by_year.items():
        values.sort()
        n = len(values)
        assert got[year]["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact_rank = next(i for i, v in enumerate(values) if i + 1 >= q * n)
            lo, hi = max(0, exact_rank - int(0.01 * n)), min(n - 1, exact_rank + int(0.01 * n))
            assert values[lo] <= got[year][col] <= values[hi]
