"""The paths taken at large scale give the same rows as the small-scale ones.

With the broadcast limit at zero and the hot-key threshold tiny, every join
is salted, product version ranges go through the global ordinal and category
ranks through the hot-group path; results must still equal the DuckDB
statements.
"""

import pytest

import oracle
from ledgerline import settings
from ledgerline.plans import checks, layers, reports, steps


@pytest.fixture()
def forced_scale_paths(spark):
    spark.conf.set(settings.BROADCAST_ROWS_KEY, "0")
    spark.conf.set(settings.HOT_KEY_ROWS_KEY, "40")
    yield
    spark.conf.unset(settings.BROADCAST_ROWS_KEY)
    spark.conf.unset(settings.HOT_KEY_ROWS_KEY)


@pytest.mark.parametrize("mod,name", [
    (layers, "silver_products"), (layers, "dim_customers"), (layers, "dim_products"), (layers, "fact_sales"),
    (steps, "integrate_sources"), (steps, "derive_validity"), (reports, "agg_products"),
    (reports, "sales_by_month_category_country"), (checks, "check_orphan_facts"),
    (reports, "sales_by_product_version"),
])
def test_large_scale_paths_match(spark, forced_scale_paths, mod, name):
    source = oracle.data_dir("odd")
    oracle.assert_same_rows(getattr(mod, name)(spark, source), source, getattr(mod, name.upper() + "_SQL"))


def test_forced_paths_really_salt(spark, forced_scale_paths):
    source = oracle.data_dir("sf0.001")
    text = layers.fact_sales(spark, source)._jdf.queryExecution().executedPlan().toString()
    # Hot keys are copied across salt buckets (Generate) and joined with a shuffle.
    assert "Generate" in text
    assert "SortMergeJoin" in text or "ShuffledHashJoin" in text
