"""Order-dependent operators: latest row per key, validity ranges and dense keys.

Window functions partition by their key, so a key that holds a large share of
the rows would land in a single task.  ``keep_latest`` is safe as is, because
Spark cuts each key to its best row on the map side (a partial window group
limit) before the shuffle.  ``derive_validity`` splits hot keys off and orders
them with ``with_ordinal``, which numbers rows globally through range
partitioning, so no task ever holds more than its share of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerline import session
from ledgerline.operators import skew

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (top 1 per group)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def _tiebreak(df: DataFrame) -> Column:
    """A deterministic hash of the whole row, used last in orderings so that
    rows tied on the requested order are still spread across range partitions."""
    return F.xxhash64(*[F.col(c) for c in df.columns])


def with_ordinal(df: DataFrame, name: str, order: Sequence[Column],
                 partitions: int | None = None) -> DataFrame:
    """Number all rows 1..N, densely and without gaps, in ``order``.

    A global ``row_number`` would move every row into one task.  Instead the
    rows are range-partitioned and sorted on ``order``, each row records its
    partition and position, and the result is checkpointed so that numbering
    and counting see the same rows even if tasks are retried or executors are
    lost.  Per-partition counts (one row per partition) give each partition
    its offset, which is broadcast back.
    """
    session.ensure_checkpoint_dir(df.sparkSession)
    # Rows equal in every column share the sort key and hash; a per-row value
    # taken once before the shuffle still spreads such copies over partitions
    # (copies are interchangeable, so their mutual order does not matter).
    spread = df.withColumn("_spread", F.monotonically_increasing_id())
    order = list(order) + [_tiebreak(df).asc(), F.col("_spread").asc()]
    parted = spread.repartitionByRange(partitions, *order) if partitions else spread.repartitionByRange(*order)
    tagged = (parted.sortWithinPartitions(*order)
              .drop("_spread")
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    index = F.col("_pos").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + index + 1).cast("bigint"))
            .drop("_part", "_pos", "_offset"))


def rows_below(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``: how many rows have a strictly lower ``value``, NULL being lower than any value.

    Rows are counted per distinct value, and these counts are added up over range partitions, so neither a
    value that many rows share nor a column of different values moves the table into one task.
    """
    from ledgerline.operators import joins

    session.ensure_checkpoint_dir(df.sparkSession)
    order = F.col("_value").asc_nulls_first()
    counts = (df.groupBy(F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
              .repartitionByRange(order).withColumn("_part", F.spark_partition_id()).checkpoint())
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("_part").agg(F.sum("_n").alias("_n"))
    offsets = parts.select("_part", F.coalesce(F.sum("_n").over(earlier.orderBy("_part")), F.lit(0)).alias("_offset"))
    inside = F.coalesce(F.sum("_n").over(earlier.partitionBy("_part").orderBy(order)), F.lit(0))
    below = counts.withColumn("_inside", inside).join(F.broadcast(offsets), "_part")
    keys = _null_safe_keys(["_value"], "_b")
    below = below.select(*[c.alias(k) for k, c in keys.items()], (F.col("_offset") + F.col("_inside")).cast("bigint").alias(out))
    own = _null_safe_keys([value], "_v")
    return joins.balanced_join(df.withColumns(own), below, list(own), list(keys), "left").select(*df.columns, out)


def assign_surrogate_key(df: DataFrame, name: str, order: Sequence[Column]) -> DataFrame:
    """Add a dense 1..N key in ``order`` as the first column."""
    numbered = with_ordinal(df, name, order)
    return numbered.select(name, *df.columns)


def _next_by_window(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    value: str, out: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(out, F.lead(value).over(w))


def _next_by_ordinal(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                     value: str, out: str) -> DataFrame:
    numbered = with_ordinal(df, "_ord", [F.col(k).asc_nulls_first() for k in keys] + list(order))
    following = numbered.select(
        (F.col("_ord") - 1).alias("_ord"),
        *[F.col(k).alias(f"_next_{i}") for i, k in enumerate(keys)],
        F.col(value).alias("_next_value"))
    same_key = None
    for i, k in enumerate(keys):
        part = F.col(k).eqNullSafe(F.col(f"_next_{i}"))
        same_key = part if same_key is None else same_key & part
    joined = numbered.join(following, "_ord", "left")
    return (joined.withColumn(out, F.when(same_key, F.col("_next_value")))
            .select(*df.columns, out))


def next_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  value: str, out: str, hot_rows: int | None = None) -> DataFrame:
    """Add ``out``: the ``value`` of the next row of the same key under ``order``.

    Ordinary keys use a window; keys with more than ``hot_rows`` rows are
    numbered globally and matched to their successor by an equi-join on the
    ordinal, which spreads them over all tasks.
    """
    hot_rows = hot_rows if hot_rows is not None else session.hot_key_rows(df.sparkSession)
    hot = skew.hot_keys(df, keys, hot_rows)
    if hot.isEmpty():
        return _next_by_window(df, keys, order, value, out)
    hot_part, cold_part = skew.split_by_keys(df, keys, hot)
    return _next_by_window(cold_part, keys, order, value, out).unionByName(
        _next_by_ordinal(hot_part, keys, order, value, out))


def derive_validity(df: DataFrame, keys: Sequence[str], start: str, tiebreak: Sequence[str],
                    out: str, hot_rows: int | None = None) -> DataFrame:
    """Each version ends the day before the next version of its key starts.

    Versions are ordered by ``start`` ascending with NULL last, then by the
    ``tiebreak`` columns; the last version, or one followed by a NULL start,
    stays open (NULL).
    """
    order = [F.col(start).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    with_next = next_in_group(df, keys, order, start, "_next_start", hot_rows)
    return with_next.withColumn(out, F.date_sub(F.col("_next_start"), 1)).drop("_next_start")


def _null_safe_keys(cols: Sequence[str], prefix: str) -> dict[str, Column]:
    """Key columns that compare NULL equal to NULL under plain equality."""
    out = {}
    for i, c in enumerate(cols):
        out[f"{prefix}{i}_null"] = F.col(c).isNull()
        out[f"{prefix}{i}_value"] = F.coalesce(F.col(c).cast("string"), F.lit(""))
    return out


def dense_rank_within(df: DataFrame, groups: Sequence[str], value: str, out: str,
                      hot_rows: int | None = None, hot: DataFrame | None = None) -> DataFrame:
    """Dense rank of ``value``, highest first and NULL last, within each group
    (a NULL group is one group); equal values share a rank.

    Ordinary groups use a window.  A group with more than ``hot_rows`` rows
    would fill one task, so its distinct values are numbered globally with
    ``with_ordinal`` and the rank is the ordinal minus the group's first one.
    ``hot`` may list the hot groups up front (for example from a dimension
    that bounds the group sizes) so that ``df`` is not evaluated twice.
    """
    from ledgerline.operators import joins

    hot_rows = hot_rows if hot_rows is not None else session.hot_key_rows(df.sparkSession)
    order = F.col(value).desc_nulls_last()
    hot = skew.hot_keys(df, groups, hot_rows) if hot is None else hot
    if hot.isEmpty():
        return df.withColumn(out, F.dense_rank().over(Window.partitionBy(*groups).orderBy(order)))
    hot_part, cold_part = skew.split_by_keys(df, groups, hot)
    cold = cold_part.withColumn(out, F.dense_rank().over(Window.partitionBy(*groups).orderBy(order)))

    values = hot_part.select(*groups, value).distinct()
    numbered = with_ordinal(values, "_ord", [F.col(g).asc_nulls_first() for g in groups] + [order])
    gkeys = _null_safe_keys(groups, "_g")
    first = (numbered.withColumns(gkeys).groupBy(*gkeys.keys()).agg(F.min("_ord").alias("_first")))
    ranked = joins.balanced_join(numbered.withColumns(gkeys), first.withColumnsRenamed(
        {k: f"_f{k}" for k in gkeys}), list(gkeys), [f"_f{k}" for k in gkeys], "inner")
    vkeys = _null_safe_keys(list(groups) + [value], "_v")
    ranks = ranked.select(*[e.alias(f"_r{k}") for k, e in vkeys.items()],
                          (F.col("_ord") - F.col("_first") + 1).alias(out))
    hot_ranked = joins.balanced_join(hot_part.withColumns(vkeys), ranks, list(vkeys),
                                     [f"_r{k}" for k in vkeys], "left")
    return cold.unionByName(hot_ranked.select(*df.columns, out))
