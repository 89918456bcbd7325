"""Stored tables that readers never see half replaced.

A stored table (or a whole layer of tables) lives under a root folder.  Each
load writes a new run folder next to the previous ones and only then appends
one record to the root's commit log; readers resolve the latest committed run.
A load that fails before its commit leaves the previous run in place, and a
layer of several tables switches to its new run in one step.  All reads and
writes go through Spark, so the root can be any shared file system.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

_COMMIT_SCHEMA = StructType([StructField("committed_at", LongType()),
                             StructField("run_id", StringType())])


class TableMissing(LookupError):
    """No committed run exists yet."""


def new_run_id() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def run_path(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/run={run_id}"


def _commit_path(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a table in a folder; any failure but a missing folder is raised."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def create_table_root(spark: SparkSession, root: str) -> None:
    """Create an empty commit log under ``root`` if it has none; harmless if it exists."""
    spark.createDataFrame([], _COMMIT_SCHEMA).write.mode("append").json(_commit_path(root))


def commit(spark: SparkSession, root: str, run_id: str) -> None:
    """Make ``run_id`` the current run of ``root``."""
    record = spark.createDataFrame([(time.time_ns(), run_id)], _COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").json(_commit_path(root))


def current_run(spark: SparkSession, root: str) -> str | None:
    """The latest committed run of ``root``, or None before the first commit.

    Only a missing log means that nothing was committed; any other failure to read it is raised.
    """
    try:
        log = spark.read.schema(_COMMIT_SCHEMA).json(_commit_path(root))
        latest = log.orderBy(F.col("committed_at").desc(), F.col("run_id").desc()).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return None if latest is None else latest["run_id"]


def table_path(spark: SparkSession, root: str, table: str | None = None) -> str:
    run = current_run(spark, root)
    if run is None:
        raise TableMissing(f"nothing committed under {root}")
    base = run_path(root, run)
    return base if table is None else f"{base}/{table}"


def read_table(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Read the current run of a stored table (or of one table of a layer)."""
    return spark.read.parquet(table_path(spark, root, table))


def full_refresh(df: DataFrame, root: str, run_id: str | None = None) -> str:
    """Replace all rows of the table stored under ``root`` with ``df``.

    The new rows are written to a fresh run folder; the table switches to it
    only after the write succeeded, so a failed load keeps the old rows.
    """
    run_id = run_id or new_run_id()
    df.write.mode("errorifexists").parquet(run_path(root, run_id))
    commit(df.sparkSession, root, run_id)
    return run_id
