"""Choosing documents that look like a target collection, by importance resampling.

1. A pre-tokeniser without any trained model cuts the texts, A-Z taken as a-z, into words with their offsets.
   Every run of one to ``longest`` consecutive words, joined by one space, is a feature.
2. Features are dealt to ``buckets`` by their CRC-32.  Counting them over all documents and over all target
   texts gives one gain for each bucket: how much likelier its features are in the target.
3. A document's weight is the mean gain of its features.  Adding fixed random noise that depends only on the
   document's id (the Gumbel trick) turns a draw without replacement, in proportion to the exponentials of the
   weights, into taking the highest scores.

The texts are read once, by a map that stores the buckets of each document's features.  Only the bucket counts
(``buckets`` numbers a task) and a few numbers a document are shuffled.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, LongType, StructField
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from ledgerline.llm.text_columns import with_text_columns
from ledgerline.llm.words import text_slices
from ledgerline.operators.ordering import with_ordinal
from ledgerline.session import scratch_path

BUCKETS = 10_000
SEED = 2024
PERCENT = 10
LEAST_WORDS = 20
#: Gains, weights and scores are whole thousandths.
SCALE = 1_000

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_GAP = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
#: Longer texts are cut at the next gap between words, so that the list of words stays small.
PIECE_BYTES = 1 << 20


def pieces(text: bytes) -> Iterator[str]:
    """A text with A-Z as a-z, cut between words into parts of about ``PIECE_BYTES`` bytes."""
    start = 0
    while start < len(text):
        gap = _GAP.search(text, start + PIECE_BYTES)
        end = gap.start() if gap else len(text)
        yield text[start:end].lower().decode("utf-8", "replace")  # bytes.lower changes A-Z only
        start = end


class Features:
    """Finds the bucket of each feature of a text."""

    #: Words remembered with their bucket; beyond that all are forgotten.
    REMEMBERED = 200_000

    def __init__(self, buckets: int, longest: int):
        self.buckets, self.longest = buckets, longest
        self.split = Split(Regex(_WORD), behavior="removed", invert=True)
        self.known: dict[str, int] = {}

    def bucket(self, feature: str) -> int:
        found = self.known.get(feature)
        if found is None:
            if len(self.known) >= self.REMEMBERED:
                self.known.clear()
            found = self.known[feature] = zlib.crc32(feature.encode()) % self.buckets
        return found

    def of(self, text: bytes) -> tuple[np.ndarray, int]:
        """The buckets of all features, repeats included, and the number of words."""
        found, words, before = [np.zeros(0, np.int64)], 0, []
        for piece in pieces(text):
            spans = self.split.pre_tokenize_str(piece)
            words += len(spans)
            if self.longest == 1:
                found.append(np.fromiter((self.bucket(word) for word, _ in spans), np.int64, len(spans)))
                continue
            # Windows of neighbouring offset pairs; the last words of the piece before open windows too.
            run = before + [piece[start:end] for _, (start, end) in spans]
            ends = range(len(before) + 1, len(run) + 1)
            found.append(np.fromiter((self.bucket(" ".join(run[end - size:end])) for end in ends for size in range(1, min(self.longest, end) + 1)), np.int64))
            before = run[-(self.longest - 1):]
        return np.concatenate(found), words


def with_features(texts: DataFrame, text: str, buckets: int, longest: int) -> DataFrame:
    """Replace the text by ``n_words`` and ``features``, the bucket of each feature as 32-bit numbers; NULL has none."""
    def prepare():
        features = Features(buckets, longest)

        def compute(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
            found = [features.of(data[start:end].tobytes()) for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            return [pa.array([words for _, words in found], pa.int64()), pa.array([numbers.astype("<u4").tobytes() for numbers, _ in found], pa.binary())]
        return compute
    return with_text_columns(texts, text, [StructField("n_words", LongType()), StructField("features", BinaryType())], prepare)


def bucket_counts(featured: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, _ in text_slices(batch.column(0)):
                total += np.bincount(data.view("<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = featured.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)  # at most one row a bucket came back
    total[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The floored logarithm, in thousandths, of how much likelier each bucket is in the target; each count starts at one."""
    source, target = source.astype(np.float64), target.astype(np.float64)
    size = len(source)
    return np.floor(SCALE * np.log((target + 1) * (source.sum() + size) / ((source + 1) * (target.sum() + size)))).astype(np.int64)


def with_weights(featured: DataFrame, gain: np.ndarray) -> DataFrame:
    """Replace the features by ``n_features`` and ``weight``, the floored mean of their gains (none: 0)."""
    shared = featured.sparkSession.sparkContext.broadcast(gain)

    def weigh(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        sums = np.append(0, np.cumsum(shared.value[data.view("<u4")]))
        ends = offsets // 4
        counts = np.diff(ends)
        return [pa.array(counts), pa.array(np.diff(sums[ends]) // np.maximum(counts, 1))]
    return with_text_columns(featured, "features", [StructField(name, LongType()) for name in ("n_features", "weight")], lambda: weigh)


def noise(key: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the key."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def resample(documents: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT,
             least_words: int = LEAST_WORDS, buckets: int = BUCKETS, longest: int = 1, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` per cent of the documents with at least ``least_words`` words, preferring those like the target's texts.

    Returns the key of every document with ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``: 1 for the
    highest score, then 2 and so on, ties to smaller keys, NULL for documents not drawn.  NULL texts have no words.
    Rows with a NULL key have no noise, so they get no score and are never drawn.  Rows with equal keys are drawn one by
    one.
    """
    spark, folder = documents.sparkSession, scratch_path(documents.sparkSession, "importance")
    with_features(documents.select(F.col(key).alias("key"), text), text, buckets, longest).write.parquet(f"{folder}/features")
    featured = spark.read.parquet(f"{folder}/features")
    wanted = with_features(target.select(text), text, buckets, longest)
    # Ordering reads the rows several times, so their scores are stored first.
    weighted = with_weights(featured, gains(bucket_counts(featured, buckets), bucket_counts(wanted, buckets)))
    weighted.withColumn("score", F.col("weight") + noise(F.col("key"), seed)).write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")
    eligible = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    drawn = scored.filter(eligible).count() * percent // 100
    numbered = with_ordinal(scored, "place", [eligible.desc(), F.col("score").desc(), F.col("key").asc()])
    return (numbered.withColumn("rank", F.when(eligible & (F.col("place") <= drawn), F.col("place")))
            .select(F.col("key").alias(key), "n_words", "n_features", "weight", "score", "rank"))


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts in their words."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return resample(documents, benchmark).select("doc_id", "n_features", "weight", "score", "rank")
