"""Packing documents into training sequences of a fixed length with little padding.

Every document is encoded and ended with an end id.  Whole windows are cut off its front; the
rest, its tail, is shorter than a window.  Tails are packed in blocks of a bounded number of
tokens, each within one task, so texts and ids are never shuffled:

1. the tails' lengths are counted in a histogram of ``BINS`` bins, rounded up;
2. all combinations of up to three bins that fill a window exactly are listed;
3. non-negative least squares finds how often to repeat each combination so that together
   they use up the histogram;
4. the repeats are rounded and handed out to the tails, each of which stays whole;
5. the tails left over are laid end to end, longest first, and cut where a window is full.

Only the last window of a block stays partly empty, besides the gaps (about one per cent)
that rounding lengths up leaves in the planned windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ledgerline.llm.tokens import encoder

WINDOW = 2048
BINS = 128
BLOCK_TOKENS = 8_000_000
ROWS_OUT = 2_000

PIECE = [StructField("start", LongType()), StructField("length", LongType()), StructField("ids", BinaryType()),
         StructField("doc_tokens", LongType()), StructField("sequence_id", LongType()), StructField("offset", LongType())]


def combinations(bins: int) -> np.ndarray:
    """All ways to fill ``bins`` units with two or three lengths of 1 to ``bins`` - 1, as columns of counts."""
    pairs = [(a, bins - a) for a in range(1, bins // 2 + 1)]
    triples = [(a, b, bins - a - b) for a in range(1, bins // 3 + 1) for b in range(a, (bins - a) // 2 + 1)]
    counts = np.zeros((bins, len(pairs) + len(triples)))
    for column, lengths in enumerate(pairs + triples):
        for length in lengths:
            counts[length, column] += 1
    return counts


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings a @ x closest to b, by an active set of columns (Lawson and Hanson)."""
    products, target = a.T @ a, a.T @ b
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        slope = target - products @ x
        slope[active] = 0
        best = int(np.argmax(slope))
        if slope[best] <= 1e-6 * max(1.0, np.abs(target).max()):
            break
        active[best] = True
        while True:
            chosen = np.flatnonzero(active)
            solved = np.linalg.solve(products[np.ix_(chosen, chosen)] + 1e-9 * np.eye(len(chosen)), target[chosen])
            if (solved > 0).all():
                x[:] = 0
                x[chosen] = solved
                break
            falls = solved <= 0
            old = x[chosen]
            step = np.min(old[falls] / np.maximum(old[falls] - solved[falls], 1e-12))
            x[chosen] = np.maximum(old + step * (solved - old), 0)
            active[chosen[falls & (x[chosen] <= 1e-9)]] = False
            x[~active] = 0
            if not active.any():
                return x
    return x


def plan_tails(tails: np.ndarray, window: int, combos: np.ndarray) -> tuple[list[list[int]], list[int]]:
    """Group the numbers of tails that share a window; return the groups and the numbers left over."""
    bins = combos.shape[0]
    unit = window // bins
    of_bin: list[list[int]] = [[] for _ in range(bins + 1)]
    for number in np.argsort(tails, kind="stable").tolist():
        of_bin[-(-int(tails[number]) // unit)].append(number)
    left = np.array([len(x) for x in of_bin[:bins]])
    repeats = np.rint(nonnegative_least_squares(combos, left.astype(float))).astype(int)
    groups = []
    for column in np.argsort(-repeats, kind="stable"):
        if repeats[column] <= 0:
            break
        slots = np.repeat(np.arange(bins), combos[:, column].astype(int)).tolist()
        for _ in range(int(min(repeats[column], *(len(of_bin[s]) // slots.count(s) for s in slots)))):
            groups.append([of_bin[s].pop() for s in slots])
    return groups, [number for numbers in reversed(of_bin) for number in reversed(numbers)]


def pack_lengths(lengths: list[int], window: int, combos: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document number, start, length, sequence number, offset) that cover documents of these lengths."""
    pieces, sequence = [], 0
    tails, owners = [], []
    for number, length in enumerate(lengths):
        for start in range(0, length - window + 1, window):
            pieces.append((number, start, window, sequence, 0))
            sequence += 1
        if length % window:
            tails.append(length % window)
            owners.append(number)
    groups, rest = plan_tails(np.array(tails, int), window, combos)
    for group in groups:
        offset = 0
        for tail in group:
            pieces.append((owners[tail], lengths[owners[tail]] - tails[tail], tails[tail], sequence, offset))
            offset += tails[tail]
        sequence += 1
    filled = 0
    for tail in rest:
        start, remaining = lengths[owners[tail]] - tails[tail], tails[tail]
        while remaining:
            taken = min(remaining, window - filled)
            pieces.append((owners[tail], start, taken, sequence, filled))
            start, remaining, filled = start + taken, remaining - taken, filled + taken
            if filled == window:
                sequence, filled = sequence + 1, 0
    return pieces


def pack(documents: DataFrame, tokenizer_file: str, end_id: int, text: str = "text", window: int = WINDOW,
         tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens; return one row per piece of a document.

    The columns of ``documents`` except the text come first, then ``start`` (ids of the document
    before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (the piece's place in its sequence).  A NULL or empty text is
    the end id alone.  Repeated rows are packed as often as they come.  An empty table gives no rows.
    ``window`` must be a multiple of ``BINS``.
    """
    if window % BINS:
        raise ValueError(f"window must be a multiple of {BINS}")
    kept = [c for c in documents.columns if c != text]
    if clash := {x.name for x in PIECE} & set(kept):
        raise ValueError(f"rename these columns first: {sorted(clash)}")
    source = documents.select(*kept, text)
    schema = StructType([source.schema[c] for c in kept] + PIECE)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file, tokenizer_dir).encode
        combos = combinations(BINS)
        next_id = TaskContext.get().partitionId() << 32
        rows: list[pa.RecordBatch] = []
        ids: list[bytes] = []
        tokens = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal next_id, rows, ids, tokens
            pieces = pack_lengths([len(x) // 4 for x in ids], window, combos)
            table = pa.Table.from_batches(rows)
            for first in range(0, len(pieces), ROWS_OUT):
                number, start, length, sequence, offset = map(list, zip(*pieces[first:first + ROWS_OUT], strict=True))
                cut = [ids[n][4 * s:4 * (s + k)] for n, s, k in zip(number, start, length, strict=True)]
                columns = [table.column(c).take(pa.array(number)).combine_chunks() for c in range(len(kept))]
                columns = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(cut, pa.binary()),
                     pa.array([len(ids[n]) // 4 for n in number], pa.int64()),
                     pa.array([next_id + x for x in sequence], pa.int64()), pa.array(offset, pa.int64())],
                    names=schema.names)
            next_id += 1 + max((p[3] for p in pieces), default=-1)
            rows, ids, tokens = [], [], 0

        for batch in batches:
            first = 0
            for last, encoded in enumerate(encode(batch.column(len(kept))), 1):
                ids.append(encoded + end)
                tokens += len(ids[-1]) // 4
                if tokens >= BLOCK_TOKENS or last == batch.num_rows:
                    rows.append(batch.slice(first, last - first).select(list(range(len(kept)))))
                    first = last
                if tokens >= BLOCK_TOKENS:
                    yield from flush()
        if ids:
            yield from flush()

    return source.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return (pack(documents, "word_bpe_49k.json", end_id=1, tokenizer_dir=tokenizer_dir)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))
