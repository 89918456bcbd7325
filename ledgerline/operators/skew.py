"""Finding keys that hold too many rows for one task.

A key is *hot* when more rows share it than one task should process.  The
count per key is a partial (map-side) aggregation, so even a key that holds a
third of the table sends one row per map task through the shuffle.  The hot
list is bounded: at most ``total_rows / threshold`` keys can exceed the
threshold, which is what makes it safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from ledgerline import session

#: Rows are first counted in this many groups of keys; only the keys of a group that is hot as a whole are counted one by one.
KEY_GROUPS = 4096
#: A shuffle into at most this many partitions goes straight to files; with more, each task sorts its rows in memory.
DIRECT_PARTITIONS = 200


def key_counts(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def hot_keys(df: DataFrame, keys: Sequence[str], threshold: int,
             count_col: str = "_rows") -> DataFrame:
    """Keys with more than ``threshold`` rows, with their row counts.

    Without a hot key, as is usual, this takes one count with few groups, however many keys there are.
    """
    group = F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS))
    full = [row["_group"] for row in key_counts(df.select(group.alias("_group")), ["_group"], "_n").where(F.col("_n") > threshold).collect()]
    return key_counts(df.where(group.isin(full)), keys, count_col).where(F.col(count_col) > threshold)


def deal_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Shuffle ``df`` by ``keys``, into more partitions the more rows there are.

    Grouping by these keys then needs no further shuffle.  It suits keys of which most are different: Spark would
    otherwise first build a hash table of nearly all rows that a task reads, which saves nothing and takes memory.
    A partition gets a quarter of the rows that one task should take, or all of them once there are many partitions.
    """
    spark, rows = df.sparkSession, df.count()
    most = session.hot_key_rows(spark)
    return df.repartition(max(spark.sparkContext.defaultParallelism, min(-(-4 * rows // most), DIRECT_PARTITIONS), -(-rows // most)), *keys)


def null_safe_match(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
                    right_keys: Sequence[str]) -> Column:
    cond = None
    for lk, rk in zip(left_keys, right_keys):
        part = left[lk].eqNullSafe(right[rk])
        cond = part if cond is None else cond & part
    return cond


def split_by_keys(df: DataFrame, keys: Sequence[str], hot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is in ``hot`` and the rest.

    ``hot`` is bounded (see module notes), so both semi and anti joins are
    broadcast and neither side of ``df`` is shuffled.  NULL keys compare equal.
    """
    renamed = hot.select([F.col(k).alias(f"_hot_{i}") for i, k in enumerate(keys)])
    small = F.broadcast(renamed)
    cond = null_safe_match(df, small, keys, [f"_hot_{i}" for i in range(len(keys))])
    return df.join(small, cond, "left_semi"), df.join(small, cond, "left_anti")
