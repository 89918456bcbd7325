"""Spark session defaults and shared scratch locations."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from ledgerline import settings


def build_session(app_name: str = "ledgerline", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session tuned for the warehouse jobs.

    Adaptive execution re-plans joins and splits skewed shuffle partitions at
    run time; the session time zone is pinned so dates never shift.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def conf_int(spark: SparkSession, key: str, default: int) -> int:
    """Read an integer session setting, falling back to ``default``."""
    value = spark.conf.get(key, None)
    return default if value in (None, "") else int(value)


def broadcast_rows(spark: SparkSession) -> int:
    return conf_int(spark, settings.BROADCAST_ROWS_KEY, settings.BROADCAST_ROWS_DEFAULT)


def hot_key_rows(spark: SparkSession) -> int:
    return conf_int(spark, settings.HOT_KEY_ROWS_KEY, settings.HOT_KEY_ROWS_DEFAULT)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It comes from ``spark.checkpoint.dir`` (or a directory already set on the
    context).  Only a local-mode session without either gets a private
    temporary folder; a cluster session must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="ledgerline-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared checkpoint folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/ledgerline-work/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def open_partitions(spark: SparkSession, number: int) -> Iterator[None]:
    """Within this block, a task that writes to at most ``number`` partition folders keeps a file open for each.

    Spark otherwise sorts a task's rows by folder first, which takes memory for all of them.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, str(number))
    try:
        yield
    finally:
        spark.conf.set(key, before)
