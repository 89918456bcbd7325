"""Benchmark decontamination: find the words of training texts that repeat benchmark items.

Words are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z
in lower case.  A window is a run of ``window`` consecutive words of an item; a shorter item
is one window.  All windows go into one Aho-Corasick automaton, which reads each text once,
in its normalised form (words between single spaces), and its hits are mapped back to the
words and to the characters of the original text.

Texts never move: the scan is a map over the documents.  The benchmark is cut into blocks
of at most ``block_bytes`` bytes of text, each with an automaton of its own, so that neither
the driver nor a worker ever holds more than one block's automaton, however many items there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

WINDOW = 10
BLOCK_BYTES = 8_000_000

#: Bytes of words (0-9, a-z after folding, all beyond ASCII); every other byte becomes a space.
_NORMAL = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
                for b in range(256))

HITS = StructType([
    StructField("n_words", LongType()),
    StructField("hit_words", ArrayType(LongType())),
    StructField("items", ArrayType(StringType())),
    StructField("spans", ArrayType(ArrayType(LongType()))),
])


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMAL).split()


def item_windows(text: bytes, window: int) -> list[bytes]:
    """The item's windows as the automaton reads them: words between spaces."""
    words = normal_words(text)
    return [b" " + b" ".join(words[i:i + window]) + b" " for i in range(max(1, len(words) - window + 1))] if words else []


def _automaton(items: list[tuple[str | None, bytes]], window: int) -> ahocorasick.Automaton | None:
    owners: dict[str, set[str | None]] = {}
    for item_id, text in items:
        for pattern in item_windows(text, window):
            owners.setdefault(pattern.decode("latin-1"), set()).add(item_id)
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for pattern, ids in owners.items():
        automaton.add_word(pattern, (len(pattern), ids))
    automaton.make_automaton()
    return automaton


def _scan(text: bytes, automaton: ahocorasick.Automaton | None) -> tuple[int, np.ndarray, set[str]]:
    """The number of words, the numbers of the words that are hit, and the ids of the items found."""
    words = normal_words(text)
    if automaton is None or not words:
        return len(words), np.zeros(0, np.int64), set()
    line = b" " + b" ".join(words) + b" "
    found = [(end - length + 1, end, ids) for end, (length, ids) in automaton.iter(line.decode("latin-1"))]
    if not found:
        return len(words), np.zeros(0, np.int64), set()
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20)
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, np.searchsorted(gaps, [start for start, _, _ in found]), 1)
    np.add.at(steps, np.searchsorted(gaps, [end for _, end, _ in found]), -1)
    items = set().union(*(ids for _, _, ids in found))
    return len(words), np.flatnonzero(np.cumsum(steps)[:-1] > 0), items - {None}


def _original_spans(text: bytes, hit: list[int]) -> list[list[int]]:
    """Character ranges (end exclusive) of runs of hit words in the original text."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_NORMAL))]
    spans: list[list[int]] = []
    before = -2
    for word in hit:
        start, end = places[word]
        if word == before + 1:
            spans[-1][1] = end
        else:
            spans.append([start, end])
        before = word
    return [[len(text[:start].decode("utf-8", "replace")), len(text[:end].decode("utf-8", "replace"))] for start, end in spans]


def find_benchmark_words(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                         item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add a struct column ``benchmark_hits`` to every row of ``documents``.

    It holds ``n_words``, ``hit_words`` (numbers of the words inside any window's
    occurrence, from 0), ``items`` (ids of the items found, as sorted strings) and ``spans``
    (character ranges of the hit words in the original text).  NULL or empty texts have no
    words and no hits, repeated rows are judged one by one, and an empty benchmark hits
    nothing.  Items without words are skipped; an item with a NULL id marks words but is not
    listed.
    """
    if "benchmark_hits" in documents.columns:
        raise ValueError("documents already have a column benchmark_hits")
    items = benchmark.select(F.col(item_id).cast("string").alias("id"),
                             F.coalesce(F.col(item_text).cast("binary"), F.lit(b"")).alias("text"))
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + total // block_bytes
    spark = documents.sparkSession
    result = documents.withColumn("benchmark_hits", F.lit(None).cast(HITS))
    for block in range(blocks):
        part = items if blocks == 1 else items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast([(r["id"], bytes(r["text"])) for r in part.collect()])
        result = _scan_block(result, shared, text, window, block == blocks - 1)
    return result


def _scan_block(documents: DataFrame, shared, text: str, window: int, last: bool) -> DataFrame:
    place = documents.columns.index(text)
    hits_place = documents.columns.index("benchmark_hits")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(shared.value, window)
        for batch in batches:
            hits = []
            earlier = batch.column(hits_place).to_pylist()
            for value, old in zip(batch.column(place).cast(pa.binary()), earlier, strict=True):
                content = value.as_py() or b""
                count, hit, items = _scan(content, automaton)
                if old:
                    hit, items = np.union1d(hit, np.array(old["hit_words"], np.int64)), items | set(old["items"])
                hit = hit.tolist()
                hits.append({"n_words": count, "hit_words": hit, "items": sorted(items),
                             "spans": _original_spans(content, hit) if last and hit else []})
            column = pa.array(hits, batch.schema.field(hits_place).type)
            yield pa.RecordBatch.from_arrays([column if i == hits_place else c for i, c in enumerate(batch.columns)],
                                             schema=batch.schema)

    return documents.mapInArrow(scan, documents.schema)


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document, how many of its words repeat benchmark items, and which items."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    hits = F.col("benchmark_hits")
    return (find_benchmark_words(documents, benchmark)
            .select("doc_id", hits["n_words"].alias("n_words"),
                    F.size(hits["hit_words"]).cast("long").alias("n_hit"),
                    F.size(hits["items"]).cast("long").alias("n_items"),
                    F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
                    (F.size(hits["hit_words"]) > 0).alias("contaminated"),
                    hits["spans"].alias("spans")))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with the benchmark, with their columns unchanged."""
    return (find_benchmark_words(documents, benchmark)
            .filter(F.size("benchmark_hits.hit_words") == 0).drop("benchmark_hits"))
