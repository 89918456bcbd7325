"""Equi-joins that stay balanced at any scale.

``balanced_join`` is the one join used for every fact-to-dimension and
source-to-source match in the warehouse:

* a right side with a proven row bound (counted, at most the broadcast
  limit) is broadcast, so the left side is never shuffled;
* otherwise rows whose key is NULL are scattered over the shuffle (they
  cannot match, so they need not meet in one partition);
* keys that hold more rows than one task should take, on either side, are
  salted: the hot side's rows are spread over several buckets and the other
  side's rows for that key are copied into each bucket.  The result is exact:
  every left row meets every matching right row exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from ledgerline import session
from ledgerline.operators import skew


def _equal_keys(left: DataFrame, right: DataFrame, left_on: Sequence[str], right_on: Sequence[str]):
    cond = None
    for lk, rk in zip(left_on, right_on):
        part = left[lk] == right[rk]
        cond = part if cond is None else cond & part
    return cond


def _any_null(cols: Sequence[str]):
    cond = None
    for c in cols:
        part = F.col(c).isNull()
        cond = part if cond is None else cond | part
    return cond


def balanced_join(left: DataFrame, right: DataFrame, left_on: Sequence[str],
                  right_on: Sequence[str], how: str = "left", *,
                  broadcast_rows: int | None = None, hot_rows: int | None = None) -> DataFrame:
    """Join ``left`` to ``right`` on ``left_on == right_on`` (``how`` is
    ``left`` or ``inner``), returning the columns of both sides.

    Column names of the two sides must not overlap.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"unsupported join type {how!r}")
    spark = left.sparkSession
    broadcast_rows = session.broadcast_rows(spark) if broadcast_rows is None else broadcast_rows
    hot_rows = session.hot_key_rows(spark) if hot_rows is None else hot_rows

    # The right side is counted (a map-side partial count, no data moves); only
    # a side proven to fit is broadcast.
    if right.count() <= broadcast_rows:
        small = F.broadcast(right)
        return left.join(small, _equal_keys(left, small, left_on, right_on), how)

    keys = [f"_key_{i}" for i in range(len(left_on))]
    left_hot = skew.hot_keys(left.select([F.col(c).alias(k) for c, k in zip(left_on, keys)]),
                             keys, hot_rows, "_left_rows")
    right_hot = skew.hot_keys(right.select([F.col(c).alias(k) for c, k in zip(right_on, keys)]),
                              keys, hot_rows, "_right_rows")
    hot = (left_hot.join(right_hot, keys, "full")
           .where(~_any_null(keys))
           .select(*keys,
                   F.coalesce(F.ceil(F.col("_left_rows") / hot_rows), F.lit(1)).cast("int").alias("_left_splits"),
                   F.coalesce(F.ceil(F.col("_right_rows") / hot_rows), F.lit(1)).cast("int").alias("_right_splits")))

    if how == "inner":
        left = left.where(~_any_null(left_on))
    if hot.isEmpty():
        # Rows with a NULL key cannot match; a spread value scatters them over
        # the shuffle instead of sending all of them to one partition.
        spread_left = left.withColumn("_spread", _null_spread(left, left_on))
        # Always 0 on the right, written so that the optimizer keeps it as a
        # join key (a literal would be folded into a filter after the shuffle).
        spread_right = right.withColumn("_rspread", F.pmod(F.xxhash64(F.col(right_on[0])), F.lit(1)))
        cond = _equal_keys(spread_left, spread_right, left_on, right_on) & (
            spread_left["_spread"] == spread_right["_rspread"])
        return spread_left.join(spread_right, cond, how).drop("_spread", "_rspread")
    return _salted_join(left, right, left_on, right_on, how, keys, hot)


def _null_spread(df: DataFrame, keys: Sequence[str]):
    """0 for rows with a full key; a hash bucket for rows with a NULL key part."""
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return F.when(_any_null(keys), F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))).otherwise(0)


def _salted_join(left: DataFrame, right: DataFrame, left_on: Sequence[str], right_on: Sequence[str],
                 how: str, keys: Sequence[str], hot: DataFrame) -> DataFrame:
    """Join with hot keys spread over a grid of buckets.

    A key with ``a`` left splits and ``b`` right splits gets ``a * b`` buckets.
    Each left row picks one row of the grid by hash and is copied across its
    ``b`` columns; each right row picks one column and is copied across the
    ``a`` rows.  Every pair of matching rows meets in exactly one bucket.
    """
    hot_b = F.broadcast(hot)
    left_cols, right_cols = left.columns, right.columns

    lrenamed = hot_b.withColumnsRenamed({k: f"_l{k}" for k in keys})
    lk = left.join(lrenamed, _equal_keys(left, lrenamed, left_on, [f"_l{k}" for k in keys]), "left")
    a = F.coalesce(F.col("_left_splits"), F.lit(1))
    b = F.coalesce(F.col("_right_splits"), F.lit(1))
    row_hash = F.xxhash64(*[F.col(c) for c in left_cols])
    # Rows with a NULL key never match; they are scattered like a hot key.
    buckets = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    row = F.when(_any_null(left_on), F.pmod(row_hash, F.lit(buckets))).otherwise(F.pmod(row_hash, a))
    lk = (lk.withColumn("_row", row.cast("int"))
          .withColumn("_col", F.explode(F.sequence(F.lit(0), b - 1)))
          .withColumn("_needs_match", b > 1)
          .select(*left_cols, "_row", "_col", "_needs_match"))

    renamed = hot_b.withColumnsRenamed({k: f"_r{k}" for k in keys})
    rk = right.join(renamed, _equal_keys(right, renamed, right_on, [f"_r{k}" for k in keys]), "left")
    rk = (rk.withColumn("_rcol", F.pmod(F.xxhash64(*[F.col(c) for c in right_cols]), b).cast("int"))
          .withColumn("_rrow", F.explode(F.sequence(F.lit(0), a - 1)))
          .withColumn("_matched", F.lit(True))
          .select(*right_cols, "_rrow", "_rcol", "_matched"))

    cond = _equal_keys(lk, rk, left_on, right_on) & (lk["_row"] == rk["_rrow"]) & (lk["_col"] == rk["_rcol"])
    joined = lk.join(rk, cond, how)
    # A key split on the right always has matches; copies of a left row that
    # met no right row in their bucket are artefacts of the split.
    joined = joined.where(~(F.col("_needs_match") & F.col("_matched").isNull()))
    return joined.select(*left_cols, *right_cols)


def integrate_sources(master: DataFrame, others: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Attach each other source to the master rows by a left match of
    ``master[left_key] == other[right_key]``; repeated right keys multiply
    rows and right-only keys are dropped."""
    out = master
    for other, left_key, right_key in others:
        out = balanced_join(out, other, [left_key], [right_key], "left")
    return out


def enrich_from_lookup(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Attach lookup attributes by a left match; unmatched rows keep NULLs."""
    return balanced_join(df, lookup, [left_key], [right_key], "left")


def lookup_surrogate_keys(fact: DataFrame,
                          dims: Sequence[tuple[DataFrame, str, str, str]]) -> DataFrame:
    """Swap natural keys for surrogate keys, one ``(dim, fact_key, natural,
    surrogate)`` at a time; lines with no dimension row keep a NULL key."""
    out = fact
    for dim, fact_key, natural, surrogate in dims:
        pairs = dim.select(F.col(natural).alias(f"_nat_{surrogate}"), F.col(surrogate))
        out = balanced_join(out, pairs, [fact_key], [f"_nat_{surrogate}"], "left").drop(f"_nat_{surrogate}")
    return out
