"""Headed CSV files that keep every value exactly.

Padding is kept, an empty quoted field is empty text while an empty unquoted
field is NULL, quotes are doubled inside quoted fields, and a malformed row
fails the read instead of being dropped or nulled.

A large file is read by many tasks, each of which takes a block of it.  Where
quoted fields hold line breaks, a block may start inside a field.  The number of
quotes before a block tells whether it does, so one count per block is enough to
find where records end, and only the pieces cut by a block's edge are put
together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Marker no extract contains: the reader maps an unquoted empty field to it
# (and so to NULL) while a quoted empty field stays empty text.
_NULL_MARK = "\u0000NULL\u0000"

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV extract, binding fields to ``schema`` by position.

    Records end with a line feed, which a carriage return may precede; quoted fields keep both as they are.  A quote
    inside a field must be doubled, and the field quoted.  Files are looked through once for quoted line breaks.
    Spark parses only the columns a query reads, so a malformed value fails
    the first action that reads its column; the bronze load reads them all.
    """
    options = _COMMON | {"mode": "FAILFAST", "nullValue": _NULL_MARK}
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_path").alias("file"),
                                                                 F.col("_metadata.file_block_start").alias("block"))
    odd = (F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))) % 2
    blocks = lines.groupBy("file", "block").agg((F.sum(odd) % 2).alias("odd"), F.max((odd == 1) | F.contains("value", F.lit("\r"))).alias("broken"))
    if not blocks.agg(F.max("broken")).first()[0]:
        return spark.read.options(**options).option("enforceSchema", "true").option("lineSep", "\n").schema(schema).csv(path)

    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each block of the files, a few bytes for every 128 MB.
    starts = blocks.select("file", "block", (F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2).cast("long").alias("inside"))
    pieces = lines.join(F.broadcast(starts), ["file", "block"]).select("value", "file", "block", "inside").mapInArrow(
        _records, "file string, block long, piece int, record string")
    parsed = F.from_csv("record", schema.toDDL(), options)
    return (pieces.where(F.col("piece") == _WHOLE).select("record").unionByName(_joined_pieces(pieces))
            .where(F.col("record") != "").select(parsed.alias("row")).select("row.*"))


#: A record that lies in one block, the rest of one that began in an earlier block, and one that a later block goes on with.
_WHOLE, _REST, _BEGUN = 0, 1, 2


def _joined_pieces(pieces: DataFrame) -> DataFrame:
    """Records that were cut by the edges of blocks: at most one for each block."""
    so_far = Window.partitionBy("file").orderBy("block", "piece").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (pieces.where(F.col("piece") != _WHOLE).withColumn("number", F.count_if(F.col("piece") == _BEGUN).over(so_far))
            .groupBy("file", "number").agg(F.sort_array(F.collect_list(F.struct("block", "piece", "record"))).alias("parts"))
            .select(F.regexp_replace(F.array_join("parts.record", "\n"), "\r$", "").alias("record")))


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each block into records; a file's first record, its header, is left out.

    Lines come in the order of the file, one block after the other.
    """
    names = ["file", "block", "piece", "record"]
    held, current, inside, header = [], None, 0, False

    def piece(kind: int, lines: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current[0]]), pa.array([current[1]]), pa.array([kind], pa.int32()), pa.array(["\n".join(lines)])], names=names)

    for batch in batches:
        files, blocks = batch.column(1).to_pylist(), batch.column(2).to_pylist()
        edges = [i for i in range(len(files)) if i == 0 or (files[i], blocks[i]) != (files[i - 1], blocks[i - 1])]
        for start, end in zip(edges, [*edges[1:], len(files)], strict=True):
            if (files[start], blocks[start]) != current:
                if held:
                    yield piece(_REST if rest else _BEGUN, held)
                current, inside, held = (files[start], blocks[start]), batch.column(3)[start].as_py(), []
                rest, header = bool(inside), current[1] == 0
            lines = batch.column(0).slice(start, end - start)
            open_after = (inside + np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False))) % 2
            inside = int(open_after[-1])
            ends = np.flatnonzero(open_after == 0) + 1
            if not len(ends):
                held += lines.to_pylist()
                continue
            first = "\n".join(held + lines.slice(0, int(ends[0])).to_pylist())
            held = lines.slice(int(ends[-1])).to_pylist()
            if rest:
                yield piece(_REST, [first])
            later = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lines.cast(pa.string()))
            whole = pa.concat_arrays([pa.array([] if rest or header else [first], pa.string()), pc.binary_join(later, "\n")])
            whole = pc.replace_substring_regex(whole, "\r$", "")
            rest = header = False
            yield pa.RecordBatch.from_arrays([pa.repeat(current[0], len(whole)), pa.repeat(current[1], len(whole)),
                                              pa.repeat(pa.scalar(_WHOLE, pa.int32()), len(whole)), whole], names=names)
    if held:
        yield piece(_REST if rest else _BEGUN, held)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV in its column order, NULL as an empty field."""
    (df.write.options(**_COMMON)
     .option("nullValue", "")
     .option("emptyValue", '""')
     .mode("errorifexists")
     .csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a headed CSV back with every column as text."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return read_typed_csv(spark, path, schema)


def csv_text_columns(df: DataFrame) -> DataFrame:
    """Render every column as the text ``write_csv`` writes for it."""
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        kind = field.dataType.typeName()
        if kind == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        elif kind in ("timestamp_ntz", "timestamp"):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        out.append(c.cast("string").alias(field.name))
    return df.select(out)
