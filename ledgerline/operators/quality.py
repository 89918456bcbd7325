"""Data-quality checks: each returns the offending rows or values.

All checks are filters or grouped counts, so they run as narrow scans or
two-phase aggregations; none collects anything to the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.functions import text
from ledgerline.operators import skew


def check_primary_key(df: DataFrame, keys: Sequence[str], count_col: str = "row_count") -> DataFrame:
    """Key values that repeat, and a NULL key if any, with their row counts."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    any_null = None
    for k in keys:
        part = F.col(k).isNull()
        any_null = part if any_null is None else any_null | part
    return counted.where((F.col(count_col) > 1) | any_null)


def value_domain(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of a column."""
    return df.select(col).distinct()


def sorted_value_domain(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of a column in ascending order, NULL last."""
    return df.select(col).distinct().orderBy(F.col(col).asc_nulls_last())


def distinct_count(df: DataFrame, col: str) -> Column:
    """Aggregate: number of distinct values, NULL counted as one value."""
    return (F.count_distinct(F.col(col)) + F.coalesce(F.max(F.when(F.col(col).isNull(), 1).otherwise(0)), F.lit(0)))


def table_row_counts(tables: Mapping[str, DataFrame], name_col: str = "table_name",
                     count_col: str = "rows") -> DataFrame:
    """One row per named table with its row count, as one union of aggregates."""
    parts = [df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(name).alias(name_col), count_col)
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def check_whitespace(df: DataFrame, col: str) -> DataFrame:
    """Rows whose text has leading or trailing spaces (U+0020)."""
    return df.where(text.has_outer_spaces(col))


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is negative or NULL; zero passes."""
    return df.where((F.col(col) < 0) | F.col(col).isNull())


def check_date_order(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows that end before they start; NULLs pass."""
    return df.where(F.col(end) < F.col(start))


def check_date_range(df: DataFrame, col: str, low: _dt.date, high: _dt.date) -> DataFrame:
    """Distinct non-NULL dates before ``low`` or after ``high``."""
    c = F.col(col)
    return df.where((c < F.lit(low)) | (c > F.lit(high))).select(col).distinct()


def check_identity(df: DataFrame, total: str, qty: str, price: str) -> DataFrame:
    """Rows whose total is not null-safely equal to quantity times price."""
    return df.where(~F.col(total).eqNullSafe(F.col(qty) * F.col(price)))


def check_accepted_values(df: DataFrame, col: str, allowed: Sequence[str],
                          count_col: str = "row_count") -> DataFrame:
    """Values outside ``allowed`` (NULL included) with their row counts."""
    c = F.col(col)
    return (df.where(c.isNull() | ~c.isin(*allowed))
            .groupBy(col).agg(F.count(F.lit(1)).alias(count_col)))


def duplicate_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Distinct rows that occur more than once (NULL equals NULL), with counts."""
    return (skew.deal_by(df, df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def orphan_counts(fact: DataFrame, keys: Mapping[str, str], label_col: str = "missing",
                  count_col: str = "lines") -> DataFrame:
    """For each ``label: key`` pair, the number of fact rows with a NULL key."""
    aggs = [F.count(F.when(F.col(key).isNull(), 1)).alias(label) for label, key in keys.items()]
    counted = fact.agg(*aggs)
    stack = ", ".join(f"'{label}', `{label}`" for label in keys)
    return counted.selectExpr(f"stack({len(keys)}, {stack}) AS ({label_col}, {count_col})")


#: What a check counts: values that repeat or are NULL, distinct values (NULL is one), or rows.
REPEATED, DISTINCT, ROWS = "repeated", "distinct", "rows"


def count_violations(df: DataFrame, checks: Mapping[str, tuple[str, str | None, Column | None]]) -> DataFrame:
    """Run several checks in one pass: ``check_name`` and ``violations`` of each that found something.

    A check names what it counts, the column to count values of, and a condition for the rows that matter (None: all).
    Rows are counted per check and value before the shuffle, so a frequent value doesn't fill a task.
    """
    entries = [F.when(F.lit(True) if applies is None else applies,
                      F.struct(F.lit(name).alias("check_name"), F.lit(kind).alias("kind"),
                               (F.lit(None) if col is None else F.col(col)).cast("string").alias("value")))
               for name, (kind, col, applies) in checks.items()]
    counted = (df.select(F.explode(F.array_compact(F.array(*entries))).alias("_entry")).select("_entry.*")
               .groupBy("check_name", "kind", "value").agg(F.count(F.lit(1)).alias("n")))
    violations = (F.when(F.col("kind") == ROWS, F.col("n")).when(F.col("kind") == DISTINCT, 1)
                  .otherwise(((F.col("n") > 1) | F.col("value").isNull()).cast("long")))
    return counted.groupBy("check_name").agg(F.sum(violations).alias("violations"))
