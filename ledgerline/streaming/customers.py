"""Streaming customer merge: arriving CRM records applied to the stored customers.

Each micro-batch is merged into the bucketed customer store (see
``ledgerline.operators.merge``); the merge keeps the newest record per id
whatever the arrival order, and replaying a batch after a restart changes
nothing, so progress saved in the checkpoint folder is enough to resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline import session
from ledgerline.plans import customers, sql_parts as sp
from ledgerline.sources import extracts as ex
from ledgerline.streaming.sources import delivered, extract_stream


def start_customer_upsert(spark: SparkSession, landing_dir: str, store_path: str, checkpoint_path: str,
                          file_glob: str | None = None, available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge arriving customer records into the store at ``store_path``."""
    records = extract_stream(spark, landing_dir, ex.CUSTOMERS, file_glob, max_files_per_trigger)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        customers.merge_customer_batch(batch, store_path)

    writer = records.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(merge_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_customer_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the customer extract of ``source_dir`` into the store; return silver customers."""
    root = session.scratch_path(spark, "stream-customers")
    query = start_customer_upsert(spark, delivered(source_dir, ex.CUSTOMERS), f"{root}/store", f"{root}/checkpoint")
    query.awaitTermination()
    return customers.stored_silver_customers(spark, f"{root}/store")


STREAM_CUSTOMER_UPSERT_SQL = sp.with_ctes(sp.SILVER, "SELECT * FROM silver_customers")
