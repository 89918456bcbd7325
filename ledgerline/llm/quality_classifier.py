"""A quality classifier for texts: random-indexing word vectors and a small neural network.

Tokens are runs of letters, digits or one kind of other character; case counts, and a token
that repeats one of the two before it becomes the token REPEAT.  Tokens are hashed to ``ROWS`` rows.

1. Random indexing: every row has a fixed sparse random vector; a row's word vector is the sum
   of the random vectors of the tokens seen around it.
2. A document is the mean of its tokens' word vectors.
3. A network with one hidden layer maps that to a probability; a temperature fitted on rows
   that it has not seen calibrates it.

The model is fitted on at most ``TRAINING_ROWS`` labelled documents and has a fixed size, so
it can be sent to every task.  Scoring is a map over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField

from ledgerline.llm.text_columns import lists, with_text_columns
from ledgerline.llm.words import SPACE, mix, text_slices, Words
from ledgerline.session import ensure_checkpoint_dir

TRAINING_ROWS = 8_000
ROWS = 1 << 15
SIZE = 48
HIDDEN = 32
REPEAT = 0
#: Texts with a score of at least this are taken for good ones.
THRESHOLD = 0.3

_KIND = np.arange(256) + 10
_KIND[0x30:0x3A] = 1
_KIND[0x41:0x5B] = 2
_KIND[0x61:0x7B] = 3
_KIND[0x80:] = 3
_KIND[SPACE] = 0


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row of each token, and the number of tokens of each text."""
    kind = _KIND[data]
    starts_here = np.ones(len(data), bool)
    starts_here[1:] = kind[1:] != kind[:-1]
    starts_here[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(starts_here)
    ends = np.append(starts[1:], len(data))
    full = kind[starts] > 0 if len(starts) else np.zeros(0, bool)
    starts, ends = starts[full], ends[full]
    counts = np.diff(np.searchsorted(starts, offsets))
    rows = (Words(data, starts, ends, counts).hashes() % np.uint64(ROWS - 1)).astype(np.int64) + 1
    place = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    same = np.zeros(len(rows), bool)
    for back in (1, 2):
        same[back:] |= (rows[back:] == rows[:-back]) & (place[back:] >= back)
    rows[same] = REPEAT
    return rows, counts


def random_vectors() -> np.ndarray:
    """For each row, a fixed vector with a few ones and minus ones."""
    bits = mix(np.arange(ROWS * 6, dtype=np.uint64)).reshape(ROWS, 6)
    vectors = np.zeros((ROWS, SIZE), np.float32)
    for k in range(6):
        vectors[np.arange(ROWS), (bits[:, k] % np.uint64(SIZE)).astype(int)] += np.where(bits[:, k] >> np.uint64(63), 1, -1)
    return vectors


def context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of the random vectors around each row's tokens, over one task's texts."""
    near, sums = random_vectors(), np.zeros((ROWS, SIZE), np.float32)
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column(0)):
            rows, counts = tokens(data, offsets)
            text = np.repeat(np.arange(len(counts)), counts)
            for away in (1, 2):
                together = np.flatnonzero(text[away:] == text[:-away])
                np.add.at(sums, rows[together], near[rows[together + away]])
                np.add.at(sums, rows[together + away], near[rows[together]])
    used = np.flatnonzero(sums.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used), lists(sums[used].ravel().astype(np.int32), np.full(len(used), SIZE))], names=["row", "sums"])


def pool(vectors: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The mean word vector of each text; zeros for texts without tokens."""
    rows, counts = tokens(data, offsets)
    pooled = np.zeros((len(counts), SIZE), np.float32)
    full = counts > 0
    if full.any():
        starts = (np.cumsum(counts) - counts)[full]
        pooled[full] = np.add.reduceat(vectors[rows], starts, axis=0) / counts[full, None]
    return pooled


@dataclass
class Model:
    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        inner = np.tanh(((pooled - self.mean) / self.spread) @ self.hidden + self.hidden_bias)
        return inner @ self.out + self.out_bias

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -30, 30)))


def fit_network(vectors: np.ndarray, pooled: np.ndarray, labels: np.ndarray, steps: int = 1500) -> Model:
    """Fit the network by Adam on four fifths of the rows and its temperature on the rest."""
    random = np.random.default_rng(0)
    held = np.arange(len(labels)) % 5 == 0 if len(labels) >= 50 else np.zeros(len(labels), bool)
    mean, spread = (pooled.mean(axis=0), pooled.std(axis=0) + 1e-6) if len(labels) else (np.zeros(SIZE), np.ones(SIZE))
    model = Model(vectors, mean, spread, random.normal(0, SIZE ** -0.5, (SIZE, HIDDEN)), np.zeros(HIDDEN),
                  np.zeros(HIDDEN), 0.0, 1.0)
    x, y = ((pooled - mean) / spread)[~held], labels[~held]
    weights = [model.hidden, model.hidden_bias, model.out, np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1 if len(y) else 0):
        rows = random.integers(0, len(y), 512)
        inner = np.tanh(x[rows] @ weights[0] + weights[1])
        error = (1 / (1 + np.exp(-np.clip(inner @ weights[2] + weights[3], -30, 30))) - y[rows]) / len(rows)
        back = np.outer(error, weights[2]) * (1 - inner ** 2)
        slopes = [x[rows].T @ back + 1e-4 * weights[0], back.sum(axis=0), inner.T @ error + 1e-4 * weights[2], error.sum(keepdims=True)]
        for w, g, a, b in zip(weights, slopes, first, second, strict=True):
            a += 0.1 * (g - a)
            b += 0.001 * (g * g - b)
            w -= 0.005 * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)
    model.out_bias = float(weights[3][0])
    if held.any():
        logits = model.logits(pooled[held])

        def loss(temperature: float) -> float:
            signed = np.where(labels[held] > 0, -1, 1) * logits / temperature
            return float(np.logaddexp(0, signed).mean())
        model.temperature = float(min(np.geomspace(1, 16, 41), key=loss))
    return model


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)


def train(examples: DataFrame, text: str = "text", label: str = "quality", rows: int = TRAINING_ROWS) -> Model:
    """Fit a model on at most ``rows`` labelled texts, chosen by a hash of the text.

    Rows without a label are skipped and NULL texts count as empty.  Without any label every text scores 0.5.
    """
    ensure_checkpoint_dir(examples.sparkSession)
    sample = (examples.filter(F.col(label).isNotNull())
              .select(F.coalesce(text, F.lit("")).cast("binary").alias("text"), F.col(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("text", "label")).limit(rows)
              .repartition(max(2, min(24, rows // 300))).checkpoint())
    added = F.aggregate(F.collect_list("sums"), F.array_repeat(F.lit(0), SIZE), lambda total, x: F.zip_with(total, x, lambda a, b: a + b))
    sums = (sample.select("text").mapInArrow(context_sums, "row long, sums array<int>")
            .groupBy("row").agg(added.alias("sums")).toArrow())
    vectors = np.zeros((ROWS, SIZE), np.float32)
    if sums.num_rows:
        found = _matrix(sums["sums"]).astype(np.float32)
        vectors[sums["row"].to_numpy()] = found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-6)
    pooled = _pooled(sample, vectors).select("label", "pooled").toArrow()
    features = _matrix(pooled["pooled"]).astype(np.float64)
    order = np.lexsort(features.T)
    return fit_network(vectors, features[order], pooled["label"].to_numpy()[order])


def _pooled(texts: DataFrame, vectors: np.ndarray) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(vectors)

    def prepare():
        return lambda data, offsets: [lists(pool(shared.value, data, offsets).ravel(), np.full(len(offsets) - 1, SIZE))]
    return with_text_columns(texts, "text", [StructField("pooled", ArrayType(FloatType()))], prepare)


def score(documents: DataFrame, model: Model, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``score``, the probability that a text is good (0 to 1), to every row; NULL counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def prepare():
        return lambda data, offsets: [pa.array(shared.value.scores(pool(shared.value.vectors, data, offsets)).astype(np.float64))]
    return with_text_columns(documents, text, [StructField("score", DoubleType())], prepare, keep_text)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is one of the fifth whose labels are never learned from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def train_on_labels(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit a model on the labelled documents that are not held out; at most ``rows`` labels are read."""
    chosen = (labels.filter(~held_out() & F.col("quality").isNotNull()).select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id"), "quality").limit(rows))
    return train(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), rows=rows)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    model = train_on_labels(documents, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return (score(documents, model)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
