"""Adding batches of customers and order lines to a stored fact.

Every load writes one new run folder with the keys of customers seen for the first time and the lines of the batch.
Customers keep their key for good.  Lines whose customer isn't known yet wait in a partition of their own: the next
load takes them along, and stores those whose customer has arrived by then with the key.  So lines that have their key
are never rewritten.

A record appended to the log makes a load count.  Until then readers see the state before it, and a load that was
stopped can be repeated.  A batch that is in the log already changes nothing.  Only one load may run at a time.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from ledgerline import session
from ledgerline.operators import joins, ordering
from ledgerline.sources import tables

_LOG_SCHEMA = "number long, batch string, run string, customers long, lines string"
_KEYS = StructType([StructField("id", LongType()), StructField("customer_key", LongType())])
WAITING = "waiting"


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/_loads"


def _loads(spark: SparkSession, root: str) -> list[Row]:
    """The log, one small record for each batch loaded so far."""
    try:
        return spark.read.schema(_LOG_SCHEMA).json(_log_path(root)).orderBy("number").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _read(spark: SparkSession, folders: list[str], schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def customer_keys(spark: SparkSession, root: str) -> DataFrame:
    """The register: the ``id`` and ``customer_key`` of every customer loaded so far."""
    return _read(spark, [f"{tables.run_path(root, load['run'])}/keys" for load in _loads(spark, root)], _KEYS)


def load_batch(spark: SparkSession, root: str, batch: str, customers: DataFrame, sales: DataFrame,
               customer_id: str = "cst_id", sales_customer_id: str = "sls_cust_id") -> None:
    """Add a batch to the fact stored under ``root``.

    New customers are numbered on from the last key, in ascending order of their ids; NULL ids are no customers.
    All lines are kept, repeated ones too.  Every batch must have the same columns.
    """
    loads = _loads(spark, root)
    if any(load["batch"] == batch for load in loads):
        return
    run, known = tables.new_run_id(), loads[-1]["customers"] if loads else 0
    folder = tables.run_path(root, run)
    register = customer_keys(spark, root)
    ids = customers.select(F.col(customer_id).cast("long").alias("id")).where(F.col("id").isNotNull()).distinct()
    new = ordering.with_ordinal(ids.join(register, "id", "left_anti"), "customer_key", [F.col("id").asc()])
    new.select("id", (F.col("customer_key") + known).alias("customer_key")).write.parquet(f"{folder}/keys")
    added = spark.read.schema(_KEYS).parquet(f"{folder}/keys")

    lines = sales
    if loads:
        lines = sales.unionByName(_stored_lines(spark, root, loads[-1:]).where(WAITING).select(sales.columns))
    keyed = joins.balanced_join(lines, register.unionByName(added).withColumnRenamed("id", "_id"), [sales_customer_id], ["_id"], "left").drop("_id")
    waiting = F.col("customer_key").isNull() & F.col(sales_customer_id).isNotNull()
    with session.open_partitions(spark, 2):
        keyed.withColumn(WAITING, waiting).write.partitionBy(WAITING).parquet(f"{folder}/lines")
    record = (len(loads) + 1, batch, run, known + added.count(), keyed.schema.json())
    spark.createDataFrame([record], _LOG_SCHEMA).coalesce(1).write.mode("append").json(_log_path(root))


def _stored_lines(spark: SparkSession, root: str, loads: list[Row]) -> DataFrame:
    """The lines that some loads stored, with ``waiting``."""
    schema = StructType.fromJson(json.loads(loads[-1]["lines"])).add(WAITING, BooleanType())
    parts = [spark.read.schema(schema).parquet(f"{tables.run_path(root, load['run'])}/lines") for load in loads]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def stored_fact(spark: SparkSession, root: str) -> DataFrame:
    """All lines loaded so far with their ``customer_key``, NULL where the customer is unknown."""
    loads = _loads(spark, root)
    if not loads:
        raise tables.TableMissing(f"nothing loaded under {root}")
    settled = _stored_lines(spark, root, loads).where(~F.col(WAITING))
    return settled.unionByName(_stored_lines(spark, root, loads[-1:]).where(WAITING)).drop(WAITING)
