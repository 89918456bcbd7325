"""Splitting the extracts into rows that the typed load can take and rows that it can't."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from ledgerline import session, settings
from ledgerline.functions import text
from ledgerline.plans.checks import DATE_COLUMNS
from ledgerline.sources import extracts as ex


def reasons(table: str, width: int = settings.TEXT_WIDTH) -> Column:
    """What is wrong with a row, as ``column:reason`` in column order; an empty list for a clean row."""
    found = []
    for field in ex.SCHEMAS[table]:
        if field.dataType == StringType():
            found.append(F.when(F.char_length(field.name) > width, F.lit(f"{field.name}:too_long")))
        if parse := DATE_COLUMNS.get(table, {}).get(field.name):
            found.append(F.when(text.clean_text(field.name).isNotNull() & parse(field.name).isNull(), F.lit(f"{field.name}:bad_date")))
    return F.array_compact(F.array(*found))


def split_extracts(source: ex.Extracts, folder: str) -> None:
    """Store the rows of each extract under ``<folder>/<table>``: clean ones as ``kind=clean``, others as ``kind=quarantine``.

    Each extract is read once, and a row with any reason is quarantined whole.  Both kinds keep the extract's columns.
    """
    def split(table: str) -> None:
        judged = source.read(table).withColumn("reasons", reasons(table))
        kind = F.when(F.size("reasons") > 0, "quarantine").otherwise("clean")
        judged.withColumn("kind", kind).write.partitionBy("kind").parquet(f"{folder}/{table}")
    with session.open_partitions(source.spark, 2), ThreadPoolExecutor(max_workers=len(ex.TABLES)) as pool:
        list(pool.map(split, ex.TABLES))


def quarantine_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """All rows of the six extracts, clean or quarantined, with their values as text and the reasons."""
    folder = session.scratch_path(spark, "quarantine")
    split_extracts(ex.Extracts(spark, source_dir), folder)
    result = None
    for table in ex.TABLES:
        columns = ex.SCHEMAS[table].fieldNames()
        record = F.array(*[F.col(c).cast("string") for c in columns]).alias("record")
        part = spark.read.parquet(f"{folder}/{table}").select(F.lit(table).alias("table_name"), record, "reasons")
        result = part if result is None else result.unionByName(part)
    return result
