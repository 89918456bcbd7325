import os

from pyspark.sql import functions as F

import oracle
from ledgerline.plans import layers
from ledgerline.sources import extracts as ex
from ledgerline.streaming import customers as stream_customers
from ledgerline.streaming import sales as stream_sales


def landing_files(spark, source, table, folder, pieces=4):
    """Split a table into several files that arrive in reverse order of their rows."""
    df = spark.read.parquet(ex.extract_path(source, table))
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(pieces))
    for i in reversed(range(pieces)):
        df.where(bucket == i).write.parquet(os.path.join(folder, f"part-{pieces - i:02d}"))
    return folder


def run_in_two_goes(start):
    """Process one file, stop, then restart from the saved progress and finish."""
    first = start(1)
    first.awaitTermination()
    second = start(None)
    second.awaitTermination()


def test_sales_stream_restart_loses_and_repeats_nothing(spark, scratch):
    source = oracle.data_dir("sf0.001")
    land = landing_files(spark, source, ex.SALES, os.path.join(scratch, "land"))
    sink, cp = os.path.join(scratch, "silver"), os.path.join(scratch, "cp")
    run_in_two_goes(lambda n: stream_sales.start_sales_to_silver(
        spark, f"{land}/*", sink, cp, max_files_per_trigger=n))
    oracle.assert_same_rows(spark.read.parquet(sink).drop("dwh_create_date"), source,
                            stream_sales.STREAM_SALES_TO_SILVER_SQL)


def test_daily_totals_restart(spark, scratch):
    source = oracle.data_dir("sf0.001")
    land = landing_files(spark, source, ex.SALES, os.path.join(scratch, "land"))
    totals, cp = os.path.join(scratch, "totals"), os.path.join(scratch, "cp")
    run_in_two_goes(lambda n: stream_sales.start_daily_sales(
        spark, f"{land}/*", totals, cp, max_files_per_trigger=n))
    oracle.assert_same_rows(stream_sales.read_daily_totals(spark, totals), source,
                            stream_sales.STREAM_DAILY_SALES_SQL)


def test_customer_stream_restart(spark, scratch):
    source = oracle.data_dir("odd")
    land = landing_files(spark, source, ex.CUSTOMERS, os.path.join(scratch, "land"))
    store, cp = os.path.join(scratch, "store"), os.path.join(scratch, "cp")
    run_in_two_goes(lambda n: stream_customers.start_customer_upsert(
        spark, f"{land}/*", store, cp, max_files_per_trigger=n))
    from ledgerline.plans import customers
    oracle.assert_same_rows(customers.stored_silver_customers(spark, store), source, layers.SILVER_CUSTOMERS_SQL)
