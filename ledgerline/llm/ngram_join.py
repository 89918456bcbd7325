"""Linking texts whose sets of word n-grams are similar, with a count-vector R-tree.

1. Every text becomes a set of hashed n-grams, and texts with equal sets become one node.
2. Nodes are dealt into buckets by minima of their sets under random orders.  Two nodes at the threshold miss each other
   in all buckets with a probability below ``MISS``; more similar nodes still less often.
3. In each bucket an R-tree over the nodes' count vectors finds those that can be similar.
   What hangs together this way is a cluster.
4. The sets of clusters with several nodes are gathered, once each, and the same tree proposes pairs
   that are compared exactly.

Buckets and clusters above a size are cut into blocks, and every pair of blocks is compared in a task of its own.  A task
reports a label for each node, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from ledgerline.llm.bloom import build_filter, holds, places
from ledgerline.llm.components import connected_components
from ledgerline.llm.count_tree import GROUPS, count_vectors, least_overlap, link_sets
from ledgerline.llm.text_columns import lists, with_text_columns
from ledgerline.llm.words import FOLD, mix, split_words, text_slices, windows
from ledgerline.session import ensure_checkpoint_dir

WORDS = 4
PERCENT = 85
MISS = 1e-9
#: Minima in one bucket key: the more, the fewer texts meet by chance.
MINIMA = 3
BLOCK_NODES = 10_000
BLOCK_SHINGLES = 4_000_000


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed n-grams of each text in ascending order, and their numbers; a shorter text is one n-gram."""
    words = split_words(data, offsets)
    hashes = words.hashes(FOLD)
    grams, _, number = windows(hashes, words.counts, size)
    owners = np.repeat(np.arange(len(number)), number)
    short = np.flatnonzero((number == 0) & (words.counts > 0))
    if len(short):
        first = (np.cumsum(words.counts) - words.counts)[short]
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            more = words.counts[short] > k
            whole[more] = mix(whole[more] + hashes[first[more] + k] + np.uint64(k + 1))
        grams, owners = np.concatenate((grams, whole)), np.concatenate((owners, short))
    order = np.lexsort((grams, owners))
    grams, owners = grams[order], owners[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
    return grams[new], np.bincount(owners[new], minlength=len(number))


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of a matrix."""
    width = rows.shape[1] * rows.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def _set_ids(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """128 bits that depend on the whole set; zeros for empty sets."""
    ids = np.zeros((len(counts), 2), np.uint64)
    full = counts > 0
    if full.any():
        starts = (np.cumsum(counts) - counts)[full]
        ids[full, 0] = np.add.reduceat(mix(grams), starts)
        ids[full, 1] = np.add.reduceat(mix(~grams), starts)
    return ids


def _signatures(size: int, bands: int) -> Callable[[np.ndarray, np.ndarray], list[pa.Array]]:
    factors = mix(np.arange(1, bands * MINIMA + 1, dtype=np.uint64)) | np.uint64(1)

    def compute(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        grams, counts = shingles(data, offsets, size)
        full = counts > 0
        keys = np.zeros((int(full.sum()), bands), np.uint64)
        if full.any():
            starts = (np.cumsum(counts) - counts)[full]
            for k, factor in enumerate(factors):
                keys[:, k // MINIMA] = mix(keys[:, k // MINIMA] + np.minimum.reduceat(grams * factor, starts) + np.uint64(k))
        return [pa.array(counts.astype(np.int64)), _binary(_set_ids(grams, counts)), lists(keys.view(np.int64).ravel(), full * bands),
                _binary(count_vectors(grams, counts))]
    return compute


def _sets(size: int) -> Callable[[np.ndarray, np.ndarray], list[pa.Array]]:
    def compute(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        grams, counts = shingles(data, offsets, size)
        ends = np.cumsum(counts)
        return [_binary(_set_ids(grams, counts)), pa.array([grams[e - n:e].tobytes() for e, n in zip(ends, counts, strict=True)], pa.binary())]
    return compute


def _sets_of_members(documents: DataFrame, members: np.ndarray, size: int) -> DataFrame:
    """``set_id`` and ``grams`` of the documents whose ids the filter may hold.

    The filter is tested where the sets are computed, so each task keeps one Python worker, not two.
    """
    shared = documents.sparkSession.sparkContext.broadcast(members)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = _sets(size)
        for batch in batches:
            wanted = holds(shared.value, batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy())
            for _, _, data, offsets in text_slices(batch.column(2).filter(pa.array(wanted))):
                yield pa.RecordBatch.from_arrays(compute(data, offsets), names=["set_id", "grams"])
    return (documents.select(*places(F.xxhash64("doc_id"), members), F.col("text").cast("binary")).toDF("block", "bits", "text")
            .mapInArrow(run, "set_id binary, grams binary"))


def _in_blocks(rows: DataFrame, key: str, blocks: Column) -> DataFrame:
    """Copy each row into every pair of blocks that its own block is part of; ``task`` numbers the pairs."""
    own = F.pmod(F.xxhash64("set_id"), "blocks")
    return (rows.withColumn("blocks", blocks.cast("long")).withColumns({"own": own})
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("task", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other"))))


def _link_tasks(rows: DataFrame, link: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Bring the rows of each ``task`` together and link all nodes that ``link`` gives one label to the first of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            tasks = batch.column(0).to_numpy()
            if not len(tasks):
                continue
            cut = int(np.searchsorted(tasks, tasks[-1]))
            if cut or (held and held[-1].column(0)[-1].as_py() != tasks[0]):
                yield from _edges(held + [batch.slice(0, cut)], link)
                held = []
            held.append(batch.slice(cut))
        yield from _edges(held, link)

    return rows.repartition("task").sortWithinPartitions("task", "set_id").mapInArrow(run, "a binary, b binary")


def _edges(batches: list[pa.RecordBatch], link: Callable[[pa.Table], np.ndarray]) -> Iterator[pa.RecordBatch]:
    if not sum(b.num_rows for b in batches):
        return
    table = pa.Table.from_batches(batches)
    tasks = table.column(0).to_numpy()
    starts = np.flatnonzero(np.append(True, tasks[1:] != tasks[:-1]))
    ends = np.append(starts[1:], len(tasks))
    nodes, firsts = [], []
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        if end - start < 2:
            continue
        labels = link(table.slice(start, end - start))
        _, first, label = np.unique(labels, return_index=True, return_inverse=True)
        linked = np.flatnonzero(first[label] != np.arange(len(labels)))
        nodes.append(linked + start)
        firsts.append(first[label][linked] + start)
    if nodes:
        ids = table.column(1)
        pairs = [pa.array(ids.take(pa.array(np.concatenate(x))).to_pylist(), pa.binary()) for x in (nodes, firsts)]
        yield pa.RecordBatch.from_arrays(pairs, names=["a", "b"])


def _link_points(percent: int) -> Callable[[pa.Table], np.ndarray]:
    def link(table: pa.Table) -> np.ndarray:
        points = np.frombuffer(b"".join(table.column(3).to_pylist()), np.uint16).reshape(-1, GROUPS)
        sizes = table.column(2).to_numpy()
        if len(sizes) == 2:
            fits = np.minimum(points[0], points[1]).sum(dtype=np.int64) >= least_overlap(int(sizes[0]), int(sizes[1]), percent)
            return np.array([0, 0 if fits else 1])
        return link_sets(points, sizes, percent)
    return link


def _link_exactly(percent: int) -> Callable[[pa.Table], np.ndarray]:
    def link(table: pa.Table) -> np.ndarray:
        # The sets stay in Arrow's buffer: a copy of a large cluster would take much of a worker's memory.
        _, _, data, offsets = next(text_slices(table.column(2), table.nbytes))
        grams, ends = data.view(np.uint64), offsets // 8
        sets, sizes = [grams[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], np.diff(ends)

        def similar(a: int, b: int) -> bool:
            both = np.concatenate((sets[a], sets[b]))
            both.sort(kind="stable")
            return int((both[1:] == both[:-1]).sum()) >= least_overlap(len(sets[a]), len(sets[b]), percent)
        return link_sets(count_vectors(grams, sizes), sizes, percent, similar)
    return link


def link_texts(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    Two documents are linked when their sets of ``words``-grams share at least ``percent`` per cent of their union;
    ``component_id`` is the smallest id that can be reached over links.  Case (A-Z) is ignored.  A text with
    fewer words is one n-gram; NULL, empty and blank texts have none and are linked with nothing.  Repeated
    rows are linked; rows with a NULL id take part and have the component of their group, or NULL.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    bands = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** MINIMA))
    source = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    fields = [StructField("n_shingles", LongType()), StructField("set_id", BinaryType()), StructField("keys", ArrayType(LongType())),
              StructField("point", BinaryType())]
    signed = with_text_columns(source, "text", fields, lambda: _signatures(words, bands)).checkpoint()
    full = signed.filter("n_shingles > 0")
    nodes = full.dropDuplicates(["set_id"])
    firsts = full.groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))

    keys = nodes.select("set_id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    placed = _in_blocks(keys.join(shared, "key"), "key", F.ceil(F.col("n") / BLOCK_NODES)).select("task", "set_id")
    points = placed.join(nodes.select("set_id", "n_shingles", "point"), "set_id").select("task", "set_id", "n_shingles", "point")
    clusters = connected_components(_link_tasks(points, _link_points(percent)))

    members = (clusters.toDF("set_id", "cluster").join(full.select("set_id", "n_shingles").distinct(), "set_id")
               .join(firsts, "set_id").checkpoint())
    sizes = members.groupBy("cluster").agg(F.sum("n_shingles").alias("total"))
    wanted = members.join(sizes, "cluster").select("set_id", "cluster", "total")
    holders = build_filter(members.select(F.xxhash64("first_id").alias("hash")))
    sets = _sets_of_members(source, holders, words).dropDuplicates(["set_id"]).join(wanted, "set_id")
    dealt = _in_blocks(sets, "cluster", F.ceil(F.col("total") / BLOCK_SHINGLES)).select("task", "set_id", "grams")
    linked = connected_components(_link_tasks(dealt, _link_exactly(percent))).toDF("set_id", "component")

    groups = firsts.join(linked, "set_id", "left").filter("copies > 1 OR component IS NOT NULL").withColumn("component", F.coalesce("component", "set_id"))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = groups.select("set_id", "component").join(smallest, "component").select("set_id", "component_id")
    return (signed.select("doc_id", "n_shingles", "set_id").join(found, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component_id")), "doc_id").alias("component_id")))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return link_texts(spark.read.parquet(f"{source_dir}/documents.parquet"))


def drop_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents without those that are linked to a document of a smaller id.

    Columns stay as they are, and so do rows without an id and rows that repeat the id of a kept document.
    """
    later = link_texts(documents, doc_id, text, words, percent).filter("component_id < doc_id").select(F.col("doc_id").alias(doc_id)).distinct()
    return documents.join(later, doc_id, "left_anti").select(documents.columns)
