"""Columns computed from whole texts, many texts at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructField, StructType

from ledgerline.llm.words import text_slices

#: Gets the UTF-8 bytes of some texts and their offsets; returns one array for each new column.
Compute = Callable[[np.ndarray, np.ndarray], list[pa.Array]]


def refuse_clash(documents: DataFrame, names: Iterable[str]) -> None:
    """Raise an error if the documents have a column that a result needs for itself."""
    if clash := set(names) & set(documents.columns):
        raise ValueError(f"rename these columns first: {sorted(clash)}")


def free_name(name: str, documents: DataFrame) -> str:
    """A column name for passing use that the documents don't have."""
    while name in documents.columns:
        name = f"_{name}"
    return name


def with_text_columns(documents: DataFrame, text: str, fields: list[StructField], prepare: Callable[[], Compute],
                      keep_text: bool = False) -> DataFrame:
    """Add ``fields`` to every row; ``prepare`` is called once in each task and returns the function to apply.

    NULL texts count as empty.  Without ``keep_text`` the text column is left out of the result.
    """
    refuse_clash(documents, (f.name for f in fields))
    kept = [c for c in documents.columns if keep_text or c != text]
    # A text that stays in the result is sent once and read from its own column.
    marked = documents if keep_text else documents.select(*kept, F.col(text).cast("binary").alias("_bytes"))
    source = documents.columns.index(text) if keep_text else len(kept)
    schema = StructType([documents.schema[c] for c in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(source)):
                rest = [batch.column(i).slice(first, last - first) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*rest, *compute(data, offsets)], names=schema.names)

    return marked.mapInArrow(run, schema)


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Cut ``values`` into one list for each count."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(values))
