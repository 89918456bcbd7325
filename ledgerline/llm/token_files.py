"""Tokenised corpora as binary files: one long array of ids with Elias-Fano document boundaries.

A file holds, in this order: the ids of its documents end to end (unsigned 16-bit if the
vocabulary allows, else 32-bit, little-endian); the Elias-Fano code of each document's end;
that of the document ids, less the smallest; and a footer with the sizes of these parts.
Documents stand in ascending order of their ids, within a file and from file to file, so a
reader finds any document with two look-ups and no table of 64-bit offsets.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerline.llm.elias_fano import EliasFano
from ledgerline.llm.shared_files import new_file, open_output, open_random_access
from ledgerline.llm.tokens import encoder
from ledgerline.session import scratch_path

#: Bytes per id, documents without an id, smallest id, bytes of the boundaries, bytes of the document ids, mark.
_FOOTER = "<QQqQQ8s"
_MARK = b"TOKENS01"
READ_DOCUMENTS = 1_000
#: Texts are encoded in slices of so many bytes.
ENCODED_BYTES = 1_000_000

MANIFEST = "shard long, file string, n_documents long, n_tokens long"
DOCUMENT = "doc_id long, start long, n_tokens long, ids binary"


class TokenFile:
    """Read access to one file: documents by number, without reading the rest."""

    def __init__(self, uri: str):
        self.file = open_random_access(uri)
        size = self.file.size()
        self.width, self.without_id, self.smallest, ends, ids, mark = struct.unpack(_FOOTER, self._read(size - struct.calcsize(_FOOTER), struct.calcsize(_FOOTER)))
        if mark != _MARK:
            raise ValueError(f"{uri} is no token file")
        self.ends = EliasFano.from_bytes(self._read(size - struct.calcsize(_FOOTER) - ids - ends, ends))
        self.doc_ids = EliasFano.from_bytes(self._read(size - struct.calcsize(_FOOTER) - ids, ids))

    def __len__(self) -> int:
        return self.ends.count

    def _read(self, place: int, size: int) -> bytes:
        self.file.seek(place)
        return self.file.read(size)

    def tokens(self, first: int, last: int | None = None) -> np.ndarray:
        """The ids of documents ``first`` to ``last`` (exclusive; by default one document), end to end."""
        start = self.ends.select(first - 1) if first else 0
        end = self.ends.select((first + 1 if last is None else last) - 1)
        return np.frombuffer(self._read(start * self.width, (end - start) * self.width), f"<u{self.width}")


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents, each ended with ``end_id``, and return the stored list of files.

    The documents are sorted by id across files; equal ids are ordered by a hash of the text and
    NULL ids come first.  A NULL or empty text is the end id alone.  An empty table gives no files.
    Only files of finished tasks are listed, so tasks may be repeated.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file, tokenizer_dir)
        width = 2 if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        end = np.array([end_id], f"<u{width}").tobytes()
        uri, output = "", None
        lengths: list[int] = []
        doc_ids: list[int | None] = []
        for batch in batches:
            if output is None and batch.num_rows:
                uri = new_file(folder, f"tokens-{TaskContext.get().partitionId():06d}", ".bin")
                output = open_output(uri)
            doc_ids += batch.column(0).to_pylist()
            for encoded in encode.encode(batch.column(1), ENCODED_BYTES) if batch.num_rows else ():
                output.write((encoded if width == 4 else np.frombuffer(encoded, "<u4").astype("<u2").tobytes()) + end)
                lengths.append(len(encoded) // 4 + 1)
        if output is None:
            return
        known = [x for x in doc_ids if x is not None]
        smallest = known[0] if known else 0
        ends = EliasFano.encode(np.cumsum(lengths)).to_bytes()
        ids = EliasFano.encode(np.array([x - smallest for x in known], np.uint64)).to_bytes()
        output.write(ends + ids + struct.pack(_FOOTER, width, len(doc_ids) - len(known), smallest, len(ends), len(ids), _MARK))
        output.close()
        yield pa.RecordBatch.from_pydict({"shard": [TaskContext.get().partitionId()], "file": [uri],
                                          "n_documents": [len(lengths)], "n_tokens": [sum(lengths)]})

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    source = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    listing = f"{folder.rstrip('/')}/files"
    (source.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(run, MANIFEST).write.parquet(listing))
    return documents.sparkSession.read.parquet(listing)


def read_token_files(files: DataFrame) -> DataFrame:
    """Read every document back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit.  Each file is read by one task, some documents at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for before, uri in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                file = TokenFile(uri)
                for first in range(0, len(file), READ_DOCUMENTS):
                    last = min(first + READ_DOCUMENTS, len(file))
                    start = file.ends.select(first - 1) if first else 0
                    ends = file.ends.values(first, last).astype(np.int64)
                    starts = np.concatenate(([start], ends[:-1]))
                    tokens = file.tokens(first, last).astype("<u4").tobytes()
                    known = file.doc_ids.values(max(first - file.without_id, 0), max(last - file.without_id, 0))
                    doc_ids = [None] * (last - first - len(known)) + [int(x) + file.smallest for x in known]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(doc_ids, pa.int64()), pa.array(before + starts, pa.int64()), pa.array(ends - starts, pa.int64()),
                        pa.array([tokens[4 * (a - start):4 * (b - start)] for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    ], names=["doc_id", "start", "n_tokens", "ids"])

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return (files.select(F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"), "file")
            .repartition(max(1, files.count())).mapInArrow(run, DOCUMENT))


def token_file_round_trip(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and give each document's place and checksum."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    files = write_token_files(documents, scratch_path(spark, "token-files"), "byte_bpe_50k.json", end_id=2, tokenizer_dir=tokenizer_dir)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
