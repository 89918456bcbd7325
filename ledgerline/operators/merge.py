"""Merging a batch of records into a stored table, newest record per key winning.

The store is Parquet, dealt into buckets by a hash of the key.  A merge reads
only the buckets the batch touches, keeps the winning record per key over the
stored and incoming rows, and writes these buckets into a new run folder.  One
record appended to the store's log then names the run that holds each bucket.

A merge that stops before that record leaves the store as it was, and readers
never see half of a merge.  Applying the same batch twice gives the same store,
so a batch can be replayed after a failure.  Only one merge may run on a store
at a time.  Folders of earlier runs are kept.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F
from pyspark.sql.types import StructType

from ledgerline import session
from ledgerline.operators.ordering import keep_latest
from ledgerline.sources import tables

BUCKET = "_bucket"
_LOG_SCHEMA = "version long, buckets int, runs map<string,string>, columns string"


def _log_path(path: str) -> str:
    return f"{path.rstrip('/')}/_merges"


def _last_merge(spark: SparkSession, path: str) -> Row | None:
    """The newest log record, or None if the store has no log; other failures to read it are raised."""
    try:
        return spark.read.schema(_LOG_SCHEMA).json(_log_path(path)).orderBy(F.desc("version")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _commit_merge(spark: SparkSession, path: str, version: int, buckets: int, runs: dict[str, str], schema: StructType) -> None:
    record = spark.createDataFrame([(version, buckets, runs, schema.json())], _LOG_SCHEMA)
    record.coalesce(1).write.mode("append").json(_log_path(path))


def _read_buckets(spark: SparkSession, path: str, runs: dict[str, str], columns: str) -> DataFrame:
    schema = StructType.fromJson(json.loads(columns))
    folders = [f"{tables.run_path(path, run)}/{BUCKET}={bucket}" for bucket, run in runs.items()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def upsert_latest(batch: DataFrame, path: str, keys: Sequence[str], order: Sequence[Column],
                  buckets: int = 64) -> None:
    """Merge ``batch`` into the store at ``path``; per key the first row under
    ``order`` among stored and incoming rows survives.  The first merge fixes
    the number of ``buckets``."""
    spark = batch.sparkSession
    session.ensure_checkpoint_dir(spark)
    last = _last_merge(spark, path)
    version, runs = (last["version"], dict(last["runs"])) if last else (0, {})
    buckets = last["buckets"] if last else buckets
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets))
    merged = keep_latest(batch, keys, order).withColumn(BUCKET, bucket).checkpoint()
    # At most ``buckets`` small numbers.
    touched = [str(row[0]) for row in merged.select(BUCKET).distinct().collect()]
    if held := {b: runs[b] for b in touched if b in runs}:
        stored = _read_buckets(spark, path, held, last["columns"]).withColumn(BUCKET, bucket)
        merged = keep_latest(stored.unionByName(merged), keys, order)
    run_id = tables.new_run_id()
    if touched:
        # Rows of a bucket go to one task, or to several if it is large, so that few files are written.
        merged.hint("rebalance", F.col(BUCKET)).write.partitionBy(BUCKET).parquet(tables.run_path(path, run_id))
    _commit_merge(spark, path, version + 1, buckets, runs | dict.fromkeys(touched, run_id), batch.schema)


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the store after its last complete merge."""
    last = _last_merge(spark, path)
    if last is None:
        raise tables.TableMissing(f"nothing merged under {path}")
    return _read_buckets(spark, path, last["runs"], last["columns"])
