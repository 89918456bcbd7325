"""Deliveries in several files, unreadable commit logs, and sessions without settings."""

import os
import subprocess
import sys

import pytest

from oracle import data_dir

from ledgerline.operators import quality
from ledgerline.plans import layers
from ledgerline.sources import tables
from ledgerline.streaming import customers, sales


def test_streams_read_extracts_of_several_files(spark, scratch):
    source = data_dir("sf0.001")
    for table in ("crm_sales_details", "crm_cust_info"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    silver = sales.stream_sales_to_silver(spark, scratch)
    expected = layers.silver_sales(spark, source).select(silver.columns)
    assert silver.exceptAll(expected).count() == 0 and silver.count() == expected.count()
    assert sales.stream_daily_sales(spark, scratch).exceptAll(sales.stream_daily_sales(spark, source)).count() == 0
    assert customers.stream_customer_upsert(spark, scratch).count() == layers.silver_customers(spark, source).count()


def test_unreadable_commit_log_is_no_empty_table(spark, scratch, monkeypatch):
    assert tables.current_run(spark, f"{scratch}/none") is None
    tables.full_refresh(spark.range(5), f"{scratch}/table")

    def fail(root):
        raise TimeoutError(root)
    monkeypatch.setattr(tables, "_commit_path", fail)
    with pytest.raises(TimeoutError):
        tables.current_run(spark, f"{scratch}/table")


def test_domain_of_an_empty_table_counts_zero(spark):
    assert spark.range(0).agg(quality.distinct_count(None, "id")).first()[0] == 0


def test_local_session_needs_no_settings(scratch):
    code = ("from pyspark.sql import SparkSession; from ledgerline import session; "
            "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate(); "
            "session.ensure_checkpoint_dir(s); session.scratch_path(s, 'x'); print(s.range(3).checkpoint().count())")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=120, check=False)
    assert done.stdout.strip().endswith("3"), done.stderr[-500:]
