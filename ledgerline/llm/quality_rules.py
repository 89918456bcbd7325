"""Rule-based quality of documents, with lines that many documents of a host repeat.

Each text is measured once: its words, symbols, repeated lines and repeated word windows.
The same pass hashes its normalised lines.  Spark then counts, for each host, how many
documents hold a line; lines above the limit are boilerplate.  A document
that is mostly boilerplate is depleted and rejected.  For this only hashes and counts are shuffled,
never texts.  ``drop_boilerplate`` returns the texts without such lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from ledgerline.llm.text_columns import lists, refuse_clash, with_text_columns
from ledgerline.llm.words import FOLD, SPACE, Words, mix, split_words, text_slices, windows
from ledgerline.session import ensure_checkpoint_dir

#: A line is boilerplate when more documents of one host hold it.
MOST_TEXTS = 20
#: A document is depleted when less than this share of its words is outside boilerplate lines.
LEAST_KEPT = 0.2
#: A frequent line is looked up in this many partitions, so that no task gets all its documents.
SALTS = 32

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_LINE_END = np.arange(256) == 0x0A

MEASURES = [StructField(x, LongType()) for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "text_hash")]
LINES = [StructField("line_hashes", ArrayType(LongType())), StructField("line_words", ArrayType(IntegerType()))]


def _totals(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum ``values`` over consecutive runs of the given lengths."""
    sums = np.concatenate(([0], np.cumsum(values)))
    ends = np.cumsum(counts)
    return sums[ends] - sums[ends - counts]


def _repeats(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """How often the same owner has each hash."""
    order = np.lexsort((hashes, owners))
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owners[order][1:] != owners[order][:-1])
    groups = np.cumsum(new) - 1
    times = np.zeros(len(hashes), np.int64)
    times[order] = np.bincount(groups)[groups] if len(hashes) else 0
    return times


@dataclass
class Lines:
    """The lines that hold words: byte ranges, the text of each, its first word, its number of words and two hashes."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    before: np.ndarray
    n_words: np.ndarray
    exact: np.ndarray
    normal: np.ndarray


def _split_lines(data: np.ndarray, offsets: np.ndarray, words: Words, folded: np.ndarray) -> Lines:
    """Find the lines; their ``normal`` hashes ignore case and spacing."""
    lines = split_words(data, offsets, _LINE_END)
    before = np.searchsorted(words.starts, lines.starts)
    n_words = np.searchsorted(words.starts, lines.ends) - before
    full = n_words > 0
    owners = np.repeat(np.arange(len(offsets) - 1), lines.counts)[full]
    exact, before, n_words = lines.hashes()[full], before[full], n_words[full]
    place = np.arange(len(folded)) - np.repeat(before, n_words) if len(folded) else np.zeros(0, np.int64)
    placed = mix(folded + mix(place.astype(np.uint64)))
    normal = np.add.reduceat(placed, before) if len(before) else placed
    return Lines(lines.starts[full], lines.ends[full], owners, before, n_words, exact, normal)


def measure(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    texts = np.arange(len(offsets) - 1)
    words = split_words(data, offsets)
    folded = words.hashes(FOLD)
    in_words = np.concatenate(([0], np.cumsum(~SPACE[data] & ((data & 0xC0) != 0x80))))
    chars = in_words[offsets[1:]] - in_words[offsets[:-1]]
    symbols = np.concatenate(([0], np.cumsum(_SYMBOL[data])))[offsets]

    triples, firsts, number = windows(words.hashes(), words.counts, 3)
    again = firsts[_repeats(triples, np.repeat(texts, number)) > 1]
    repeated = np.zeros(len(folded), bool)
    for k in range(3):
        repeated[again + k] = True

    lines = _split_lines(data, offsets, words, folded)
    owners, normal = lines.owners, lines.normal
    line_counts = np.bincount(owners, minlength=len(texts))
    times = _repeats(lines.exact, owners)
    distinct = np.bincount(owners, 1 / np.maximum(times, 1), len(texts))

    text_hash = np.zeros(len(texts), np.uint64)
    np.add.at(text_hash, owners, mix(normal + (np.arange(len(owners)) - np.searchsorted(owners, owners)).astype(np.uint64)))
    columns = [words.counts, chars, np.diff(symbols), line_counts - np.rint(distinct).astype(np.int64),
               _totals(repeated, words.counts), text_hash.view(np.int64)]
    return [*(pa.array(c.astype(np.int64)) for c in columns),
            lists(normal.view(np.int64), line_counts), lists(lines.n_words.astype(np.int32), line_counts)]


def _comparable(field: StructField) -> Column:
    """A column as it can be hashed: maps have no order, so they are written out."""
    return F.to_json(F.struct(field.name)) if "map<" in field.dataType.simpleString() else F.col(field.name)


def _measured(documents: DataFrame, text: str, host: str, keep_text: bool = False) -> DataFrame:
    refuse_clash(documents, ("_host", "_document"))
    ensure_checkpoint_dir(documents.sparkSession)
    return (with_text_columns(documents, text, MEASURES + LINES, lambda: measure, keep_text)
            .withColumns({"_host": F.xxhash64(F.col(host)), "_document": F.xxhash64(*(_comparable(f) for f in documents.schema if f.name != text))}))


def _boilerplate(measured: DataFrame, most_texts: int) -> DataFrame:
    """``_host``, ``text_hash``, ``line`` and ``words`` for the boilerplate lines of each distinct text."""
    full = measured.filter("n_words > 0")
    copies = full.select("_host", "text_hash", "_document").distinct().groupBy("_host", "text_hash").agg(F.count("*").alias("copies"))
    texts = full.dropDuplicates(["_host", "text_hash"]).join(copies, ["_host", "text_hash"])
    lines = (texts.select("_host", "text_hash", "copies", F.explode(F.arrays_zip("line_hashes", "line_words")).alias("line"))
             .groupBy("_host", "text_hash", "copies", F.col("line.line_hashes").alias("line")).agg(F.sum("line.line_words").alias("words")))
    frequent = lines.groupBy("_host", "line").agg(F.sum("copies").alias("documents")).filter(F.col("documents") > most_texts)
    salted = frequent.select("_host", "line", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    return lines.withColumn("salt", F.pmod("text_hash", F.lit(SALTS)).cast("int")).join(salted, ["_host", "line", "salt"])


def judge(documents: DataFrame, text: str = "text", host: str = "source", most_texts: int = MOST_TEXTS,
          least_kept: float = LEAST_KEPT) -> DataFrame:
    """Replace the text of every document by its measures and the verdict ``kept``.

    The measures are ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in windows of three that occur
    again), ``base_failed`` (under 50 words, or over half of them repeated) and
    ``n_boilerplate_words`` (words in lines that more than ``most_texts`` documents of the
    host hold, ignoring case and spacing).  NULL and empty texts fail; documents without a
    host share one.  Copies of a text all count and get the same verdict; rows that are equal in all columns are
    one document.  Columns named like a new one must be renamed first.
    """
    refuse_clash(documents, ("n_boilerplate_words", "base_failed", "kept"))
    measured = _measured(documents, text, host).checkpoint()
    lost = _boilerplate(measured, most_texts).groupBy("_host", "text_hash").agg(F.sum("words").alias("n_boilerplate_words"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("n_words") - F.col("n_boilerplate_words")
    return (measured.drop("line_hashes", "line_words").join(lost, ["_host", "text_hash"], "left").drop("_host", "text_hash", "_document")
            .fillna(0, ["n_boilerplate_words"]).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (left >= least_kept * F.col("n_words"))))


def _without_lines(data: np.ndarray, offsets: np.ndarray, gone: np.ndarray, gone_owners: np.ndarray) -> pa.Array:
    """Cut the lines with the given normal hashes, and their line ends, out of each text."""
    words = split_words(data, offsets)
    lines = _split_lines(data, offsets, words, words.hashes(FOLD))
    cut = np.isin(mix(lines.normal + mix(lines.owners.astype(np.uint64))), mix(gone + mix(gone_owners.astype(np.uint64))))
    ends = np.minimum(lines.ends + 1, offsets[lines.owners + 1])[cut]
    steps = np.zeros(len(data) + 1, np.int64)
    np.add.at(steps, lines.starts[cut], 1)
    np.add.at(steps, ends, -1)
    kept = np.cumsum(steps)[:-1] == 0
    places = np.concatenate(([0], np.cumsum(kept)))[offsets].astype(np.int64)
    left = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(places), pa.py_buffer(data[kept])])
    return left.cast(pa.binary())


def drop_boilerplate(documents: DataFrame, text: str = "text", host: str = "source", most_texts: int = MOST_TEXTS) -> DataFrame:
    """The documents with their boilerplate lines, as ``judge`` counts them, cut out of the texts.

    All other lines stay as they are, and so do NULL texts.  No document is dropped.
    """
    measured = _measured(documents, text, host)
    lost = _boilerplate(measured.checkpoint(), most_texts).groupBy("_host", "text_hash").agg(F.collect_list("line").alias("_gone"))
    others = [c for c in documents.columns if c != text]
    marked = (_measured(documents, text, host, keep_text=True).join(lost, ["_host", "text_hash"], "left")
              .select(*others, F.col(text).cast("binary").alias("_bytes"), "_gone"))
    schema = StructType([documents.schema[c] for c in others] + [StructField("_left", BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(len(others))):
                part = batch.slice(first, last - first)
                gone = part.column(len(others) + 1)
                owners = np.repeat(np.arange(len(gone)), pc.fill_null(pc.list_value_length(gone), 0).to_numpy())
                left = _without_lines(data, offsets, gone.flatten().to_numpy().view(np.uint64), owners)
                left = pc.if_else(pc.is_null(part.column(len(others))), pa.scalar(None, pa.binary()), left)
                yield pa.RecordBatch.from_arrays([*part.columns[:len(others)], left], names=schema.names)

    return marked.mapInArrow(cut, schema).withColumn(text, F.col("_left").cast("string")).select(documents.columns)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of every document, with sources as hosts."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "source", "text")
    return judge(documents).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                   "base_failed", "kept", "n_boilerplate_words")
