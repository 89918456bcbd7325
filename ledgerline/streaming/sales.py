"""Streaming sales: cleansed lines appended to silver, and running daily totals.

Both streams keep their progress in a checkpoint folder.  The silver stream
writes through Spark's file sink, which commits each micro-batch exactly
once.  The daily totals live in Spark's state store (one row per order date,
a calendar-bounded state) with no watermark, so a line that arrives years
late still lands in its own day; each micro-batch replaces the totals of the
dates it changed, an idempotent write that is safe to replay.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline import session, settings
from ledgerline.operators import merge
from ledgerline.plans import silver, sql_parts as sp
from ledgerline.sources import extracts as ex
from ledgerline.streaming.sources import delivered, extract_stream


def start_sales_to_silver(spark: SparkSession, landing_dir: str, silver_path: str, checkpoint_path: str,
                          file_glob: str | None = None, available_now: bool = True,
                          max_files_per_trigger: int | None = None,
                          loaded_at: _dt.datetime = settings.DEFAULT_LOADED_AT) -> StreamingQuery:
    """Append every arriving sales line, cleansed, to the silver table at ``silver_path``."""
    lines = silver.cleanse_sales(
        extract_stream(spark, landing_dir, ex.SALES, file_glob, max_files_per_trigger), loaded_at)
    writer = (lines.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(silver_path)


def daily_totals(lines: DataFrame) -> DataFrame:
    """Lines, amount and quantity per order date of cleansed lines."""
    return (lines.where(F.col("sls_order_dt").isNotNull())
            .groupBy(F.col("sls_order_dt").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("sls_sales").cast("bigint").alias("sales_amount"),
                 F.sum("sls_quantity").cast("bigint").alias("quantity")))


def start_daily_sales(spark: SparkSession, landing_dir: str, totals_path: str, checkpoint_path: str,
                      file_glob: str | None = None, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep running daily totals of arriving sales lines in the table at ``totals_path``."""
    lines = silver.cleanse_sales(extract_stream(spark, landing_dir, ex.SALES, file_glob, max_files_per_trigger),
                                 settings.DEFAULT_LOADED_AT)

    def replace_changed_days(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        merge.upsert_latest(stamped, totals_path, ["order_date"], [F.col("_batch").desc()], buckets=16)

    writer = (daily_totals(lines).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path).foreachBatch(replace_changed_days))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    return merge.read_latest(spark, totals_path).drop("_batch")


def stream_sales_to_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the sales extract of ``source_dir`` into silver; return the silver lines."""
    root = session.scratch_path(spark, "stream-sales")
    query = start_sales_to_silver(spark, delivered(source_dir, ex.SALES), f"{root}/silver", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/silver").drop("dwh_create_date")


def stream_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the sales extract of ``source_dir`` into daily totals; return them."""
    root = session.scratch_path(spark, "stream-daily")
    query = start_daily_sales(spark, delivered(source_dir, ex.SALES), f"{root}/totals", f"{root}/checkpoint")
    query.awaitTermination()
    return read_daily_totals(spark, f"{root}/totals")


STREAM_SALES_TO_SILVER_SQL = sp.with_ctes(sp.SILVER, """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
  sls_quantity, sls_price
FROM silver_sales""")

STREAM_DAILY_SALES_SQL = sp.with_ctes(sp.SILVER, """
SELECT sls_order_dt AS order_date, count(*) AS lines, CAST(sum(sls_sales) AS BIGINT) AS sales_amount,
  CAST(sum(sls_quantity) AS BIGINT) AS quantity
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1""")
