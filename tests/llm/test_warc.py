"""Archives: an exact round trip of payloads and revisits."""

import base64
import gzip
import hashlib
from collections import Counter, defaultdict

from tests.oracle import data_dir

from ledgerline.llm import warc


def expected(rows, least=0):
    largest = {}
    for page_id, html in rows:
        data = (html or "").encode()
        if page_id is not None:
            largest[data] = max(largest.get(data, page_id), page_id)
    for page_id, html in rows:
        data = (html or "").encode()
        first = largest.get(data)
        again = first is not None and first != page_id and len(data) >= least
        yield (page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if again else "response", first if again else None)


def test_whole_tables(spark):
    for name in ("odd", "sf0.01"):
        rows = [tuple(r) for r in spark.read.parquet(f"{data_dir(name)}/pages.parquet").select("page_id", "html").collect()]
        got = [tuple(r) for r in warc.archived_pages(spark, data_dir(name)).collect()]
        assert Counter(got) == Counter(expected(rows))


def test_long_payloads_and_odd_rows(spark, scratch):
    long_page = "<p>é</p>\r\n\r\n" * 40_000
    rows = [(1, long_page), (2, long_page), (3, None), (4, ""), (4, ""), (None, "x"), (None, long_page), (5, "\r\n"), (6, "y"), (7, "y")]
    pages = spark.createDataFrame([(i, "http://a/\r\nWARC-Type: x", h) for i, h in rows], "page_id long, url string, html string")
    files = warc.write_archives(pages, f"{scratch}/a", least_shared=2)
    chunks = warc.read_archives(files).collect()
    assert Counter((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in chunks if r["is_last"]) == Counter(expected(rows, 2))
    assert max(len(r["data"] or b"") for r in chunks) == warc.CHUNK_BYTES
    parts = defaultdict(bytes)
    for r in sorted((r for r in chunks if r["page_id"] == 2), key=lambda r: r["chunk"]):
        parts[2] += bytes(r["data"])
    assert parts[2].decode() == long_page
    for r in files.collect():
        with gzip.open(r["file"].removeprefix("file://")) as file:
            assert file.read().count(b"WARC/1.1\r\nWARC-Type: re") == r["n_records"]
    assert warc.read_archives(warc.write_archives(pages.limit(0), f"{scratch}/b")).count() == 0
