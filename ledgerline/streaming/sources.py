"""Extract files read as streams with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources import extracts as ex


def delivered(source_dir: str, table: str) -> str:
    """The path of one table's extract as a stream source, whether it is a file or a folder of part files.

    Streams take a single file only by a pattern, so the last letter is written as one.
    """
    return f"{source_dir}/{table}.parque[t]"


def extract_stream(spark: SparkSession, landing_dir: str, table: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet extract files of ``table`` arriving in ``landing_dir``, a folder or a pattern.

    ``file_glob`` picks the table's files when several extracts share the
    folder; ``max_files_per_trigger`` bounds the size of one micro-batch.
    """
    reader = spark.readStream.schema(ex.SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)
