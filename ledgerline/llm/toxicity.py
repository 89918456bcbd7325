"""A toxicity classifier for texts: a small convolutional network over hashed words.

Words are runs of letters and digits, A-Z taken as a-z.

1. A word's vector is the sum of four learned vectors: those of its first 5, 6 and 7 bytes and of the whole
   word, each hashed to one of ``ROWS`` rows.  Inflected forms of one stem so share most of their vector.
2. Filters that span one, two and three words run over the whole text; of each filter only its ``HIGHEST``
   largest values count, so a few words decide however long the text is.
3. A linear layer turns these maxima into a probability.
4. For each language, the threshold that separates labelled texts best becomes part of the model.
   The probability itself comes from the text alone.

Learning starts on ``STARTING_TEXTS`` texts at most, gone over many times.  Then every labelled text is learned from once:
tasks go on from that start with their share of the texts, and the mean of their changes is the model.  Each text is scored
before it is learned from, and these scores set the thresholds.  The model has a fixed size, so it can be sent to every task.
Scoring is a map over the documents that reads every text to its end.
"""

from __future__ import annotations

import copy
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField

from ledgerline.llm.quality_classifier import held_out
from ledgerline.llm.text_columns import with_text_columns
from ledgerline.llm.words import FOLD, mix, split_words, text_slices
from ledgerline.operators import joins
from ledgerline.session import ensure_checkpoint_dir

STARTING_TEXTS = 8_000
STARTING_BYTES = 20_000
#: About so many texts are learned from in one task.
TASK_TEXTS = 10_000
BATCH = 32
ROWS = 1 << 16
SIZE = 16
WIDTHS = (1, 2, 3)
FILTERS = 12
#: A single odd word can stand in a clean text, so the network also sees the second and third largest values.
HIGHEST = 3
#: The start goes over its texts until it has taken so many texts, so that small samples are learned as well as large ones.
TEXTS_TAKEN = 48_000
MOST_PASSES = 200
#: Each pass at the start takes at most so many texts of the commoner label for each text of the other.  Later, when all are
#: taken, the commoner ones weigh as much less.
COMMONER = 3
#: Texts with a score of at least this are taken for toxic where no language says otherwise.
THRESHOLD = 0.5
#: A language needs so many labelled texts, toxic ones among them, for a threshold of its own.
LEAST_TEXTS, LEAST_TOXIC = 50, 5

_BYTES = np.arange(256)
_GAP = (_BYTES < 0x30) | ((_BYTES > 0x39) & (_BYTES < 0x41)) | ((_BYTES > 0x5A) & (_BYTES < 0x61)) | ((_BYTES > 0x7A) & (_BYTES < 0x80))
_STEMS = (5, 6, 7)


def word_rows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of each word's stems and of the word itself, and the number of words of each text."""
    words = split_words(data, offsets, _GAP)
    lengths = words.ends - words.starts
    first = np.zeros(len(lengths), np.uint64)
    rows = np.empty((len(lengths), len(_STEMS) + 1), np.int64)
    for place in range(max(_STEMS)):
        inside = np.flatnonzero(lengths > place)
        first[inside] |= FOLD[data[words.starts[inside] + place]].astype(np.uint64) << np.uint64(8 * place)
        if place + 1 in _STEMS:
            rows[:, _STEMS.index(place + 1)] = (mix(first + np.uint64(1)) % np.uint64(ROWS)).astype(np.int64)
    rows[:, -1] = (words.hashes(FOLD) % np.uint64(ROWS)).astype(np.int64)
    return rows, words.counts


@dataclass
class Model:
    """``filters`` holds one array (width, SIZE, FILTERS) for each of ``WIDTHS``."""

    vectors: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    thresholds: dict[str, float] = field(default_factory=dict)

    def pool(self, rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest values in each text, at least 0, and the words where they start (-1: nowhere).

        Both are arrays (text, filter, ``HIGHEST``), with the filters of all widths in a row.
        """
        vectors = self.vectors[rows[:, 0]]
        for piece in range(1, rows.shape[1]):
            vectors += self.vectors[rows[:, piece]]
        best = np.zeros((len(counts), len(WIDTHS) * FILTERS, HIGHEST), np.float32)
        where = np.full(best.shape, -1)
        ends, every = np.cumsum(counts), np.arange(FILTERS)
        for number, (width, weights) in enumerate(zip(WIDTHS, self.filters, strict=True)):
            columns = slice(number * FILTERS, (number + 1) * FILTERS)
            full = np.flatnonzero(counts >= width)
            if not len(full):
                continue
            values = np.zeros((FILTERS, len(rows) - width + 1), np.float32) + self.bias[columns, None]
            for place in range(width):
                values += weights[place].T @ vectors[place:place + values.shape[1]].T
            for text, start, end in zip(full.tolist(), (ends - counts)[full].tolist(), ends[full].tolist(), strict=True):
                window = values[:, start:end - width + 1]
                for rank in range(min(HIGHEST, window.shape[1])):
                    top = window.argmax(axis=1)
                    high = window[every, top]
                    window[every, top] = -np.inf
                    best[text, columns, rank] = np.maximum(high, 0)
                    where[text, columns, rank] = np.where(high > 0, start + top, -1)
        return best, where

    def scores(self, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _probability(self.pool(rows, counts)[0].reshape(len(counts), -1) @ self.out + self.out_bias)


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def new_model(random: np.random.Generator) -> Model:
    filters = [random.normal(0, (SIZE * width) ** -0.5, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
    total = FILTERS * len(WIDTHS)
    return Model(random.normal(0, 0.3, (ROWS, SIZE)).astype(np.float32), filters, np.zeros(total, np.float32),
                 np.zeros(total * HIGHEST, np.float32), np.zeros(1, np.float32))


class Steps:
    """Adagrad: each weight moves less the more it has moved already."""

    def __init__(self, weights: np.ndarray, rate: float):
        self.weights, self.rate, self.seen = weights, rate, np.full(weights.shape, 1e-6, np.float32)

    def move(self, slope: np.ndarray) -> None:
        self.seen += slope * slope
        self.weights -= self.rate * slope / np.sqrt(self.seen)

    def move_rows(self, rows: np.ndarray, slopes: np.ndarray) -> None:
        """As ``move``, where only some rows have a slope; a row may come several times."""
        rows, place = np.unique(rows, return_inverse=True)
        total = np.zeros((len(rows), slopes.shape[1]), np.float32)
        np.add.at(total, place, slopes)
        self.seen[rows] += total * total
        self.weights[rows] -= self.rate * total / np.sqrt(self.seen[rows])


class Learner:
    """A model and how far each of its weights has moved, so that learning can go on in another place."""

    def __init__(self, model: Model):
        self.model = model
        self.vectors, self.bias = Steps(model.vectors, 0.05), Steps(model.bias, 0.02)
        self.out, self.out_bias = Steps(model.out, 0.05), Steps(model.out_bias, 0.05)
        self.filters = [Steps(weights, 0.02) for weights in model.filters]

    def parts(self) -> list[np.ndarray]:
        """All weights, the word vectors in several pieces."""
        model = self.model
        return [*np.array_split(model.vectors, 16), *model.filters, model.bias, model.out, model.out_bias]

    def learn(self, rows: np.ndarray, counts: np.ndarray, labels: np.ndarray, random: np.random.Generator,
              weights: np.ndarray | float = 1.0) -> np.ndarray:
        """Learn from a few texts; returns their logits as they were before."""
        model = self.model
        pooled, where = model.pool(rows, counts)
        before = pooled.reshape(len(counts), -1) @ model.out + model.out_bias
        # Filters are left out at random, so that no single one decides.
        kept = ((random.random(pooled.shape[:2]) < 0.7) / 0.7).astype(np.float32)[:, :, None]
        seen = (pooled * kept).reshape(len(counts), -1)
        error = (weights * (_probability(seen @ model.out + model.out_bias) - labels) / len(counts)).astype(np.float32)
        back = (error[:, None] * model.out).reshape(pooled.shape) * kept * (where >= 0)
        self.out.move(seen.T @ error + np.float32(1e-5) * model.out)
        self.out_bias.move(error.sum(keepdims=True))
        self.bias.move(back.sum(axis=(0, 2)))
        touched, slopes = [], []
        for number, (width, steps) in enumerate(zip(WIDTHS, self.filters, strict=True)):
            columns = slice(number * FILTERS, (number + 1) * FILTERS)
            used = np.nonzero(back[:, columns])
            slope, at, column = back[:, columns][used], where[:, columns][used], used[1]
            change = np.zeros_like(steps.weights)
            for place in range(width):
                pieces = rows[at + place]
                np.add.at(change[place].T, column, model.vectors[pieces].sum(axis=1) * slope[:, None])
                touched.append(pieces.ravel())
                slopes.append(np.repeat(steps.weights[place].T[column] * slope[:, None], pieces.shape[1], axis=0))
            steps.move(change)
        self.vectors.move_rows(np.concatenate(touched), np.concatenate(slopes))
        return before


def fit(texts: list[np.ndarray], labels: np.ndarray, taken: int = TEXTS_TAKEN, learner: Learner | None = None) -> Model:
    """Fit a model on the word rows of some texts and their labels (0 or 1), as if both labels were about as common."""
    random = np.random.default_rng(0)
    learner = learner or Learner(new_model(random))
    if not len(texts):
        return learner.model
    toxic, clean = np.flatnonzero(labels > 0), np.flatnonzero(labels <= 0)
    most = COMMONER * max(1, min(len(toxic), len(clean)))
    for _ in range(min(MOST_PASSES, -(-taken // (min(len(toxic), most) + min(len(clean), most))))):
        order = random.permutation(np.concatenate([random.permutation(x)[:most] for x in (toxic, clean)]))
        for start in range(0, len(order), BATCH):
            chosen = order[start:start + BATCH]
            learner.learn(np.concatenate([texts[i] for i in chosen]), np.array([len(texts[i]) for i in chosen]), labels[chosen], random)
    return learner.model


def best_threshold(scores: np.ndarray, labels: np.ndarray, texts: np.ndarray | int = 1) -> float:
    """The threshold with the best F1 measure: halfway between the lowest score taken for toxic and the next lower one.

    ``texts`` says how many texts each score and label stand for.
    """
    order = np.argsort(-scores, kind="stable")
    texts = np.broadcast_to(texts, len(order))[order]
    found = np.cumsum(labels[order] * texts)
    measure = 2 * found / (np.cumsum(texts) + found[-1])
    ordered = np.append(scores[order], 0.0)
    measure[ordered[:-1] == ordered[1:]] = -1  # equal scores stay together
    last = int(measure.argmax())
    return float((ordered[last] + ordered[last + 1]) / 2)


def train(examples: DataFrame, text: str = "text", label: str = "toxic", language: str | None = "lang",
          rows: int = STARTING_TEXTS) -> Model:
    """Fit a model on all labelled texts; learning starts on ``rows`` of them, chosen by a hash of the text.

    Rows without a label are skipped; NULL texts count as empty.  The start leaves out a tenth of the texts and those over
    ``STARTING_BYTES`` bytes.  Each language's threshold comes from all texts that were not part of the start.
    Without any label every text scores 0.5.
    """
    ensure_checkpoint_dir(examples.sparkSession)
    labelled = (examples.filter(F.col(label).isNotNull())
                .select(F.coalesce(text, F.lit("")).cast("binary").alias("text"), F.col(label).cast("int").alias("label"),
                        (F.col(language).cast("string") if language else F.lit(None).cast("string")).alias("language"))
                .withColumn("hash", F.xxhash64("text")))
    early = (F.octet_length("text") <= STARTING_BYTES) & (F.pmod("hash", F.lit(10)) != 0)

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(0)):
                found, counts = word_rows(data, offsets)
                content = found.astype("<i4").tobytes()
                ends = np.cumsum(counts) * 4 * found.shape[1]
                cut = [content[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(cut, pa.binary()), *(batch.column(i).slice(first, last - first) for i in (1, 2))],
                                                 names=["words", "label", "hash"])
    start = labelled.filter(early).select("text", "label", "hash").orderBy("hash", "label").limit(rows)
    table = start.mapInArrow(hash_words, "words binary, label int, hash long").toArrow()
    learner = Learner(new_model(np.random.default_rng(0)))
    fit([np.frombuffer(words, "<i4").reshape(-1, len(_STEMS) + 1) for words in table["words"].to_pylist()],
        table["label"].to_numpy().astype(np.float32), learner=learner)
    last = max(table["hash"].to_pylist(), default=None)
    return learn_all(labelled.withColumn("early", early & (F.col("hash") <= last) if last is not None else F.lit(False)), learner)


def learn_all(labelled: DataFrame, learner: Learner) -> Model:
    """Go on learning from every row of ``text``, ``label`` and ``language``; rows that are ``early`` set no threshold."""
    number = {bool(toxic): count for toxic, count in labelled.groupBy(F.col("label") > 0).count().collect()}
    toxic, clean = number.get(True, 0), number.get(False, 0)
    if not toxic + clean:
        return learner.model
    most = COMMONER * max(1, min(toxic, clean))
    weights = np.array([min(1, most / max(clean, 1)), min(1, most / max(toxic, 1))])
    # The weights make the rarer label seem more frequent than it is, which this undoes.
    shift = np.float32(np.log(weights[0] / weights[1])) if toxic and clean else np.float32(0)
    shared = labelled.sparkSession.sparkContext.broadcast(learner)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, random, scored = copy.deepcopy(shared.value), np.random.default_rng(0), Counter()
        for batch in batches:
            labels, early = batch.column(1).to_numpy() > 0, batch.column(3).to_numpy(zero_copy_only=False)
            languages = batch.column(2).to_pylist()
            for first, last, data, offsets in text_slices(batch.column(0)):
                for start in range(first, last, BATCH):
                    end = min(start + BATCH, last)
                    ends = offsets[start - first:end - first + 1]
                    rows, counts = word_rows(data[ends[0]:ends[-1]], ends - ends[0])
                    truth = labels[start:end].astype(np.int64)
                    before = own.learn(rows, counts, truth, random, weights[truth])
                    scores = np.rint(1000 * _probability(before + shift)).astype(int).tolist()
                    scored.update(x for x, known in zip(zip(languages[start:end], scores, truth.tolist()), early[start:end]) if not known)
        changes = [(new - old).tobytes() for new, old in zip(own.parts(), shared.value.parts(), strict=True)]
        yield pa.RecordBatch.from_pylist(
            [{"part": i, "change": x} for i, x in enumerate(changes)]
            + [{"language": k[0], "score": k[1], "label": k[2], "texts": n} for k, n in scored.items()],
            pa.schema([("part", pa.int32()), ("change", pa.binary()), ("language", pa.string()), ("score", pa.int32()), ("label", pa.int32()),
                       ("texts", pa.int64())]))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, change in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                values = np.frombuffer(change.as_buffer(), np.float32)
                totals.setdefault(part, np.zeros((2, len(values)), np.float32))
                totals[part] += np.stack((values, values != 0))
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([x.tobytes() for x in totals.values()], pa.binary())],
                                         names=["part", "total"])

    learned = (labelled.select("text", "label", "language", "early").coalesce(-(-(toxic + clean) // TASK_TEXTS))
               .mapInArrow(learn, "part int, change binary, language string, score int, label int, texts long").checkpoint())
    parts = learner.parts()
    for row in learned.filter("part IS NOT NULL").select("part", "change").repartition("part").mapInArrow(add_up, "part int, total binary").collect():
        change, tasks = np.frombuffer(row["total"], np.float32).reshape(2, *parts[row["part"]].shape)
        # A word's vector is changed only by tasks that met the word, so only they count.
        parts[row["part"]] += change / np.maximum(tasks, 1)
    learner.model.out_bias += shift
    counted = learned.filter("language IS NOT NULL").groupBy("language", "score", "label").agg(F.sum("texts").alias("texts")).toPandas()
    for name, same in counted.groupby("language"):
        found = int(same["texts"][same["label"] > 0].sum())
        if same["texts"].sum() >= LEAST_TEXTS and LEAST_TOXIC <= found < same["texts"].sum():
            learner.model.thresholds[name] = best_threshold(same["score"].to_numpy() / 1000, same["label"].to_numpy(), same["texts"].to_numpy())
    return learner.model


def score(documents: DataFrame, model: Model, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``score``, the probability that a text is toxic (0 to 1), to every row; NULL counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def prepare():
        return lambda data, offsets: [pa.array(shared.value.scores(*word_rows(data, offsets)).astype(np.float64))]
    return with_text_columns(documents, text, [StructField("score", DoubleType())], prepare, keep_text)


def is_toxic(model: Model, score: str = "score", language: str = "lang") -> Column:
    """Whether a score reaches the threshold of the row's language, or ``THRESHOLD`` where that has none."""
    threshold = F.lit(THRESHOLD)
    for name, value in sorted(model.thresholds.items()):
        threshold = F.when(F.col(language) == name, F.lit(value)).otherwise(threshold)
    return F.col(score) >= threshold


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled documents that are not held out.

    ``predicted`` uses one threshold for all documents, ``toxic`` that of each language.
    """
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    labels = (spark.read.parquet(f"{source_dir}/labels.parquet").filter(~held_out() & F.col("toxic").isNotNull())
              .select(F.col("doc_id").alias("_labelled"), "toxic").distinct())
    model = train(joins.balanced_join(documents, labels, ["doc_id"], ["_labelled"], "inner"))
    return (score(documents, model)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
                    is_toxic(model).alias("toxic")))
