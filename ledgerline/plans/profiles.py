"""A profile of every column of the raw extracts, for writing and revising cleansing rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from ledgerline.sources import extracts as ex

#: What a text may hold and still count as blank.
BLANKS = " \t\n\r"


def column_profile(table: DataFrame) -> DataFrame:
    """One row per column: rows, NULLs, blanks, distinct values, smallest, largest, longest and most frequent value.

    Columns of one type are turned into rows of column name and value, and these are counted per value first, so
    neither a frequent value nor a long column fills one task.  Values are compared in their own type and shown as text.
    """
    types = {field.dataType for field in table.schema}
    parts = [_same_type_profile(table.select([f.name for f in table.schema if f.dataType == kind]), kind == StringType()) for kind in types]
    found = reduce(DataFrame.unionByName, parts)
    # A table without rows has no values to group, but its columns are listed all the same.
    columns = table.sparkSession.createDataFrame([(c,) for c in table.columns], "column_name string")
    return columns.join(found, "column_name", "left").fillna(0, ["rows", "nulls", "blanks", "distinct_values", "top_rows"])


def _same_type_profile(table: DataFrame, is_text: bool) -> DataFrame:
    counts = table.unpivot([], table.columns, "column_name", "value").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    blank = F.translate("value", BLANKS, "") == "" if is_text else F.lit(False)
    profile = counts.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("nulls"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blanks"), F.count("value").alias("distinct_values"),
        F.min("value").cast("string").alias("min_value"), F.max("value").cast("string").alias("max_value"),
        F.max(F.length("value") if is_text else F.lit(None).cast("int")).alias("max_length"),
        # The highest count comes first, and the smallest value among equal counts.
        F.min(F.when(known, F.struct((-F.col("n")).alias("n"), "value"))).alias("top"))
    return profile.withColumns({"top_value": F.col("top.value").cast("string"), "top_rows": -F.col("top.n")}).drop("top")


def profile_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the sources really send: one row for each column of the seven extracts."""
    source = ex.Extracts(spark, source_dir)
    return reduce(DataFrame.unionByName, [column_profile(source.read(table)).select(F.lit(table).alias("table_name"), "*")
                                          for table in (*ex.TABLES, ex.DELIVERIES)])


def _column_sql(table: str, column: str, is_text: bool) -> str:
    blank = f"count(*) FILTER (WHERE regexp_full_match({column}, '[ \\t\\n\\r]*'))" if is_text else "0"
    top = f"FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, count(*) - count({column}) AS nulls, {blank} AS blanks,
  count(DISTINCT {column}) AS distinct_values, CAST(min({column}) AS VARCHAR) AS min_value, CAST(max({column}) AS VARCHAR) AS max_value,
  {f'CAST(max(length({column})) AS INTEGER)' if is_text else 'NULL'} AS max_length,
  (SELECT CAST({column} AS VARCHAR) {top}) AS top_value, coalesce((SELECT count(*) {top}), 0) AS top_rows
FROM {table}"""


PROFILE_EXTRACTS_SQL = " UNION ALL ".join(
    _column_sql(table, field.name, field.dataType == StringType()) for table in (*ex.TABLES, ex.DELIVERIES) for field in ex.SCHEMAS[table])
