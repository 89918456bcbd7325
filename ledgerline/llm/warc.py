"""Web archives written from and read back as tables of chunks.

A record is a run of rows: its number, a chunk number and at most ``CHUNK_BYTES`` of payload.  Writer and reader handle
one chunk at a time and carry the payload's digest along, so no task holds a whole payload
in Python, however large it is.  Of records with equal payloads only one is stored as a response;
the others are revisits that refer to it.

Archives are ``.warc.gz`` files with one gzip member for each record, in the storage that all executors share.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.llm.shared_files import new_file, open_output, open_stream
from ledgerline.session import scratch_path

CHUNK_BYTES = 64_000
BATCH_BYTES = 4_000_000

RECORD = "urn:page:"
FILES = "file string, n_records long"
CHUNKS = ("page_id long, url string, record_type string, refers_to long, chunk long, data binary, "
          "payload_bytes long, payload_digest string, is_last boolean")


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _number(value: object) -> str:
    return f"<{RECORD}{'' if value is None else value}>"


def _page_id(value: str) -> int | None:
    digits = value.removeprefix(f"<{RECORD}").removesuffix(">")
    return int(digits) if digits else None


def _clean(value: str | None) -> str:
    """A header value: line ends would start a new header."""
    return "".join(c if c >= " " else "%%%02X" % ord(c) for c in value or "")


def _header(page_id: int | None, url: str | None, refers_to: int | None, revisit: bool, size: int, digest: str) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_number(page_id)}",
             f"WARC-Target-URI: {_clean(url)}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
             f"Payload-Length: {size}", "Content-Type: application/http; msgtype=response"]
    if revisit:
        lines += [f"WARC-Refers-To: {_number(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines.append(f"Content-Length: {len(http) + (0 if revisit else size)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
                   least_shared: int = 0) -> DataFrame:
    """Write one record for each page and return the stored list of archives.

    Of pages with equal payloads of at least ``least_shared`` bytes, that with the largest id is the
    response.  A NULL payload counts as empty; repeated rows of the largest id are all responses, as are pages whose
    payload has no page with an id.  An empty table gives no archives.  Only files of finished tasks are listed.
    """
    source = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                          F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    source = source.withColumns({"size": F.octet_length("payload").cast("long"), "sha1": F.sha1("payload")})
    shared = (source.groupBy("sha1", "size").agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
              .filter((F.col("copies") > 1) & (F.col("size") >= least_shared)).select("sha1", "original"))
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("original")) & F.col("original").isNotNull(), F.lit(False))
    records = source.join(shared, "sha1", "left").withColumn("revisit", revisit)
    last = F.when(F.col("revisit") | (F.col("size") == 0), 0).otherwise(F.floor((F.col("size") - 1) / CHUNK_BYTES))
    start = (F.col("chunk") * CHUNK_BYTES + 1).cast("int")
    chunks = (records.withColumn("last", last).withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
              .select("page_id", "url", "original", "revisit", "size", "sha1", "chunk", "last",
                      F.when(~F.col("revisit"), F.substring("payload", start, F.lit(CHUNK_BYTES))).alias("data")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, output, count = "", None, 0
        member, digest = None, None
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(batch.num_columns)), strict=True):
                number, target, original, is_revisit, size, sha1, chunk, end, data = (x.as_py() for x in row)
                if output is None:
                    uri = new_file(folder, f"pages-{TaskContext.get().partitionId():06d}", ".warc.gz")
                    output = open_output(uri)
                if chunk == 0:
                    member, digest = zlib.compressobj(1, wbits=31), hashlib.sha1()
                    output.write(member.compress(_header(number, target, original, is_revisit, size, base32(bytes.fromhex(sha1)))))
                if not is_revisit:
                    digest.update(data)
                    output.write(member.compress(data))
                if chunk == end:
                    if not is_revisit and digest.hexdigest() != sha1:
                        raise ValueError(f"the chunks of page {number} do not add up to its payload")
                    output.write(member.compress(b"\r\n\r\n") + member.flush())
                    count += 1
        if output is not None:
            output.close()
            yield pa.RecordBatch.from_pydict({"file": [uri], "n_records": [count]})

    listing = f"{folder.rstrip('/')}/files"
    chunks.mapInArrow(run, FILES).write.parquet(listing)
    return pages.sparkSession.read.parquet(listing)


def _records(file: gzip.GzipFile) -> Iterator[tuple]:
    """The chunks of an archive's records, each with the payload's size and digest so far."""
    while version := file.readline():
        if not version.strip():
            continue
        headers = {}
        while line := file.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        left = int(headers["Content-Length"])
        while left and (line := file.readline()):
            left -= len(line)
            if not line.strip():
                break
        page, kind = _page_id(headers["WARC-Record-ID"]), headers["WARC-Type"]
        known = (page, headers["WARC-Target-URI"], kind)
        if kind == "revisit":
            yield (*known, _page_id(headers["WARC-Refers-To"]), 0, None, int(headers["Payload-Length"]),
                   headers["WARC-Payload-Digest"].removeprefix("sha1:"), True)
            continue
        digest, chunk, size = hashlib.sha1(), 0, 0
        while left or not chunk:
            data = file.read(min(left, CHUNK_BYTES))
            if left and not data:
                raise ValueError(f"the record of page {page} is cut off")
            digest.update(data)
            left, size = left - len(data), size + len(data)
            yield (*known, None, chunk, data, size, base32(digest.digest()), not left)
            chunk += 1


def read_archives(files: DataFrame) -> DataFrame:
    """Read archives back as chunks: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``chunk``, ``data``, and the payload's
    ``payload_bytes`` and ``payload_digest`` up to and with this chunk; ``is_last`` marks a record's last chunk.

    A revisit has one chunk without data, with the size and digest of the payload it refers to.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                with gzip.GzipFile(fileobj=open_stream(uri)) as file:
                    rows, held = [], 0
                    for row in _records(file):
                        rows.append(row)
                        held += 200 + len(row[5] or b"")
                        if held >= BATCH_BYTES:
                            yield _batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield _batch(rows)

    return files.select("file").repartition(max(1, files.count())).mapInArrow(run, CHUNKS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                      names=[part.split()[0] for part in CHUNKS.split(", ")])


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages as archives, read them back and describe each record."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    chunks = read_archives(write_archives(pages, scratch_path(spark, "archives")))
    return chunks.filter("is_last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
