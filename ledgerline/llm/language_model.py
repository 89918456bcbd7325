"""Scoring texts with a stupid-backoff language model over word pairs, counted and looked up by Spark.

1. Words are counted over all documents.  The ``VOCABULARY`` most frequent ones get numbers; this table has a fixed size
   and goes to every task.  Its size changes the speed, not the scores.
2. Pairs of two such words are dealt into parts by a hash.  Each part counts its pairs and scores their occurrences at once, so the
   count table is never gathered in one place, and a part's size does not depend on the corpus.
3. Each part sends one list of scores back to each batch of documents that dealt it pairs.  A batch adds up its
   lists, so no row is made for every document and part.
4. Pairs with a rarer word are rows of a table keyed by that word, where it and its pairs are counted.  No rare word has
   more rows than twice its occurrences, so no key is hot.

A pair seen at least twice scores count(pair) / count(first word); others back off to 0.4 x the second word's
share of the corpus.  Pairs of the ``HOT`` most frequent words could overfill a part.  They are few, so
they are counted in a small table and scored where they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerline.llm.text_columns import lists
from ledgerline.llm.words import FOLD, mix, split_words, text_slices
from ledgerline.session import ensure_checkpoint_dir

VOCABULARY = 500_000
HOT = 256
BACKOFF = 0.4
PART_PAIRS = 4_000_000

#: Part -1 names the documents of a batch, with their numbers of words and first sums.  The other parts
#: refer to documents by their places in the batch, with their numbers of pairs or the sums of these pairs' scores.
DEALT = "part int, batch long, documents array<long>, numbers array<int>, sums array<double>, pairs binary"
RETURNED = "part int, batch long, documents array<long>, numbers array<int>, sums array<double>"

#: A rare word with its neighbour and the neighbour's count, or 0 if that is rare too.
RARE = "doc_id long, word long, role int, other long, other_n long"
#: The rare word opens a text, follows the neighbour (of any kind), or stands before a frequent one.
OPENS, FOLLOWS, LEADS = range(3)


@dataclass
class Vocabulary:
    """Word hashes in ascending order with their numbers, and each number's count; 0 stands for all rarer words."""

    hashes: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64)
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[place] == hashes, self.numbers[place], 0)

    def score(self, first: np.ndarray, second: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Natural logarithms of the pairs' scores, given how often each pair was seen."""
        share = self.counts / max(1, self.counts.sum())
        return np.log(np.where(times > 1, times / np.maximum(self.counts[first], 1), BACKOFF * np.maximum(share[second], 1e-30)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [split_words(data, offsets).hashes(FOLD) for _, _, data, offsets in text_slices(batch.column(0))]
        if hashes:
            words, times = np.unique(np.concatenate(hashes), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], names=["word", "n"])


def learn_vocabulary(texts: DataFrame, size: int = VOCABULARY) -> tuple[DataFrame, Vocabulary]:
    """Count the words of a binary column over all rows (``word``, ``n``) and number the most frequent ones."""
    counts = texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = counts.orderBy(F.desc("n"), "word").limit(size).toArrow()
    words, times = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.argsort(words)
    return counts, Vocabulary(words[order], order + 1, np.append(total - times.sum(), times))


def _pairs(vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Word numbers, the owner of each word, and the places of words that follow another one."""
    words = split_words(data, offsets)
    numbers = vocabulary.look_up(words.hashes(FOLD))
    owners = np.repeat(np.arange(len(words.counts)), words.counts)
    return numbers, owners, np.flatnonzero(owners[1:] == owners[:-1]) + 1, words.counts


def _rare_rows(vocabulary: Vocabulary, ids: pa.Array, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
    words = split_words(data, offsets)
    hashes = words.hashes(FOLD)
    numbers = vocabulary.look_up(hashes)
    rare = numbers == 0
    counts = np.where(rare, 0, vocabulary.counts[numbers])
    owners = np.repeat(np.arange(len(words.counts)), words.counts)
    opens = np.ones(len(owners), bool)
    opens[1:] = owners[1:] != owners[:-1]
    first, later = np.flatnonzero(rare & opens), np.flatnonzero(rare & ~opens)
    before = np.flatnonzero(rare[:-1] & ~rare[1:] & ~opens[1:])
    nothing = np.zeros(len(first), np.int64)
    columns = [np.concatenate((hashes[first], hashes[later], hashes[before])).view(np.int64),
               np.repeat(np.array([OPENS, FOLLOWS, LEADS], np.int32), [len(first), len(later), len(before)]),
               np.concatenate((nothing, hashes[later - 1].view(np.int64), hashes[before + 1].view(np.int64))),
               np.concatenate((nothing, counts[later - 1], counts[before + 1]))]
    owner = ids.take(pa.array(owners[np.concatenate((first, later, before))]))
    return pa.RecordBatch.from_arrays([owner, *map(pa.array, columns)], names=["doc_id", "word", "role", "other", "other_n"])


def _score_rare(rows: DataFrame, words: DataFrame, total: int) -> DataFrame:
    """``doc_id`` and ``sum`` for each occurrence of a pair with a rare word, and for each rare word that opens a text.

    Every occurrence of a rare word opens a text or follows a word, so the rows of a word also give its count.  Only the
    first word of a repeated pair of two rare words has to be looked up.
    """
    times = F.count("*").over(Window.partitionBy("word", "role", "other"))
    counted = (rows.withColumn("word_n", F.count(F.when(F.col("role") != LEADS, 1)).over(Window.partitionBy("word")))
               .withColumn("times", times))
    both_rare = (F.col("role") == FOLLOWS) & (F.col("other_n") == 0)
    first_n = F.when(F.col("role") == LEADS, F.col("word_n")).otherwise(F.col("other_n"))
    second_n = F.when(F.col("role") == LEADS, F.col("other_n")).otherwise(F.col("word_n"))
    score = (F.when(F.col("role") == OPENS, F.col("word_n") / total).when(F.col("times") > 1, F.col("times") / first_n)
             .otherwise(BACKOFF * second_n / total))
    looked_up = rows.filter(both_rare).withColumn("times", times).filter("times > 1").join(words.toDF("other", "n"), "other")
    return (counted.filter(~(both_rare & (F.col("times") > 1))).select("doc_id", F.log(score).alias("sum"))
            .union(looked_up.select("doc_id", F.log(F.col("times") / F.col("n")))))


def _pack(pairs: np.ndarray) -> bytes:
    """Compress 64-bit values byte by byte, since their high bytes hardly differ."""
    return pa.compress(np.ascontiguousarray(pairs.view(np.uint8).reshape(-1, 8).T).tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, number: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * number, "zstd"), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def score_texts(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", vocabulary: int = VOCABULARY) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` (a sum of natural logarithms) and ``mean_score`` for each document.

    The model is counted over the same documents, with all their words.  ``vocabulary`` is how many frequent words every
    task holds.  Rows with one id, or with none, count as one document.  A
    document without words has the sum 0 and no mean.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    source = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    words, learned = learn_vocabulary(source.select("text"), vocabulary)
    shared = spark.sparkContext.broadcast(learned)

    def count_hot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(HOT * HOT, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                numbers, _, later, _ = _pairs(shared.value, data, offsets)
                first, second = numbers[later - 1], numbers[later]
                hot = (first < HOT) & (second < HOT) & (first > 0) & (second > 0)
                table += np.bincount(first[hot] * HOT + second[hot], minlength=HOT * HOT)
        seen = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(table[seen])], names=["pair", "n"])

    hot_counts = source.select("text").mapInArrow(count_hot, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    hot_table = np.zeros(HOT * HOT, np.int64)
    hot_table[hot_counts["pair"].to_numpy()] = hot_counts["n"].to_numpy()
    parts = int(1 + learned.counts.sum() // PART_PAIRS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        share = known.counts / max(1, known.counts.sum())
        sender = (TaskContext.get().partitionId() << 32) - 1
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                sender += 1
                numbers, owners, later, counts = _pairs(known, data, offsets)
                ids = batch.column(0).slice(row, end - row)
                first, second, owner = numbers[later - 1], numbers[later], owners[later]
                both = (first > 0) & (second > 0)
                hot = both & (first < HOT) & (second < HOT)
                rest = both & ~hot
                sums = np.bincount(owner[hot], known.score(first[hot], second[hot], hot_table[first[hot] * HOT + second[hot]]), len(counts)).astype(np.float64)
                full = np.flatnonzero(counts)
                opening = numbers[(np.cumsum(counts) - counts)[full]]
                sums[full[opening > 0]] += np.log(share[opening[opening > 0]])
                pair = (first[rest] << 32 | second[rest]).astype(np.uint64)
                part = (mix(pair) % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                pair, owner = pair[order], owner[rest][order]
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                yield _row(-1, sender, ids, counts, sums, b"")
                for number in np.flatnonzero(np.diff(cuts)).tolist():
                    mine = slice(cuts[number], cuts[number + 1])
                    has, times = np.unique(owner[mine], return_counts=True)
                    yield _row(number, sender, pa.array(has), times, np.zeros(0), _pack(pair[mine]))

    def score_part(table: pa.Table) -> pa.Table:
        known = shared.value
        numbers, owners = _flat(table["numbers"]), pc.list_value_length(table["documents"]).to_numpy()
        sizes = np.add.reduceat(numbers, np.cumsum(owners) - owners, dtype=np.int64)
        pairs = np.concatenate([_unpack(x, n) for x, n in zip(table["pairs"].to_pylist(), sizes.tolist(), strict=True)])
        distinct, place, times = np.unique(pairs, return_inverse=True, return_counts=True)
        scores = known.score((distinct >> np.uint64(32)).astype(np.int64), (distinct & np.uint64(0xFFFFFFFF)).astype(np.int64), times)[place]
        sums = np.add.reduceat(scores, np.cumsum(numbers) - numbers)
        return table.drop_columns(["sums", "pairs"]).append_column("sums", lists(sums, owners))

    def add_up(table: pa.Table) -> pa.Table:
        named = pc.less(table["part"], 0)
        batch, scored = table.filter(named), table.filter(pc.invert(named))
        places, scores, sums = (_flat(x) for x in (scored["documents"], scored["sums"], batch["sums"]))
        return pa.table({"doc_id": batch["documents"].combine_chunks().flatten(), "n_words": _flat(batch["numbers"]).astype(np.int64),
                         "sum": sums + np.bincount(places, scores, len(sums))})

    def list_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                yield _rare_rows(shared.value, batch.column(0).slice(row, end - row), data, offsets)

    rare = _score_rare(source.mapInArrow(list_rare, RARE), words, int(learned.counts.sum()))
    dealt = source.mapInArrow(deal, DEALT).checkpoint()
    scored = dealt.filter("part >= 0").groupBy("part").applyInArrow(score_part, RETURNED)
    return (dealt.filter("part < 0").drop("pairs").union(scored)
            .groupBy("batch").applyInArrow(add_up, "doc_id long, n_words long, sum double")
            .union(rare.select("doc_id", F.lit(0).cast("long"), "sum"))
            .groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("sum").alias("log_score"))
            .withColumn("mean_score", F.expr("log_score / nullif(n_words, 0)")))


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy()


def _row(part: int, batch: int, documents: pa.Array, numbers: np.ndarray, sums: np.ndarray, pairs: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array([part], pa.int32()), pa.array([batch], pa.int64()),
        pa.ListArray.from_arrays(pa.array([0, len(documents)], pa.int32()), documents),
        lists(numbers.astype(np.int32), np.array([len(numbers)])), lists(sums.astype(np.float64), np.array([len(sums)])),
        pa.array([pairs], pa.binary())], names=["part", "batch", "documents", "numbers", "sums", "pairs"])


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well the corpus as a whole predicts each document's words."""
    return score_texts(spark.read.parquet(f"{source_dir}/documents.parquet"))
