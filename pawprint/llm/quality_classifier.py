"""A factorisation machine that scores the quality of texts.

A text's features are its hashed words, its structure statistics and numeric metadata, the
last two cut into bins. The machine adds a weight for each feature and, for each two features,
the product of their values and low-rank factors. The sum over all pairs takes linear time:

    sum over i < j of <v_i, v_j> x_i x_j  =  1/2 sum over f of (sum v_if x_i)^2 - sum (v_if x_i)^2
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawprint.llm.packing import packed, unpacked
from pawprint.llm.storage import stored, text_batches
from pawprint.llm.words import SPACED, hash_words, text_runs
from pawprint.tables import read_table

#: Slots of the hashed words, rank of the pairwise factors, and bins of each statistic.
WORD_SLOTS = 1 << 13
RANK = 8
BINS = 12
#: Texts that score less are rejected.
THRESHOLD = 0.3
#: Labelled texts that the machine is fitted on at most; a hash of the id picks them.
TRAINING_ROWS = 20_000
#: Training steps and the texts that each takes.
STEPS = 800
BATCH = 128
STATISTICS = 12


def _byte_class(wanted: str) -> np.ndarray:
    return np.isin(np.arange(256), list(wanted.encode()))


_CLASSES = [_byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _byte_class("0123456789"), _byte_class(".,;:?'\"-"),
            _byte_class("!#$%&*+/<=>@\\^_`{|}~()[]"), _byte_class("\n"), np.arange(256) >= 128]


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield for runs of texts: word slots, their values, first slot of each text and the end, statistics.

    The statistics are the shares of six classes of bytes, word length, text length, the shares
    of distinct words, word pairs and neighbours that differ, and that of the commonest word.
    """
    for _, data, at in text_runs(texts):
        words, edges = hash_words(data, at, SPACED)
        length, n = np.diff(at), np.diff(edges)
        table = np.zeros((len(n), STATISTICS))
        for k, members in enumerate(_CLASSES):
            table[:, k] = np.diff(np.r_[0, np.cumsum(members[data])][at]) / np.maximum(length, 1)
        table[:, 6], table[:, 7] = length / np.maximum(n, 1), np.log1p(length)
        slots, values = [], []
        for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
            some = words[a:b]
            distinct, count = np.unique(some, return_counts=True)
            if len(some):
                pairs = some[1:] * np.uint64(3) + some[:-1]
                table[k, 8:] = (len(distinct) / len(some), len(np.unique(pairs)) / max(1, len(pairs)),
                                np.count_nonzero(some[1:] != some[:-1]) / max(1, len(pairs)), count.max() / len(some))
            slots.append((distinct % np.uint64(WORD_SLOTS)).astype(np.int32))
            weight = np.log1p(count)
            values.append((weight / np.sqrt((weight ** 2).sum() or 1)).astype(np.float32))
        yield np.concatenate(slots), np.concatenate(values), np.cumsum([0, *map(len, slots)]), table


@dataclass
class FactorisationMachine:
    """Weights of a fitted machine and the bin edges of its statistics."""

    edges: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def binned(self, slots: np.ndarray, values: np.ndarray, at: np.ndarray,
               table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Add one feature of value 1 per statistic, in the bin that holds it; a missing one has its own bin."""
        bins = np.stack([np.searchsorted(e, column, "right") for e, column in zip(self.edges, table.T, strict=True)], 1)
        bins[np.isnan(table)] = BINS
        bins += WORD_SLOTS + np.arange(table.shape[1]) * (BINS + 1)
        ends = np.repeat(at[1:], table.shape[1])
        return (np.insert(slots, ends, bins.reshape(-1)), np.insert(values, ends, np.float32(1)),
                at + np.arange(len(at)) * table.shape[1])

    def margins(self, slots: np.ndarray, values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The margin of each text, with the factor products that a training step needs."""
        products = self.factors[slots] * values[:, None]
        sums = np.add.reduceat(products, at[:-1])
        squares = np.add.reduceat((products ** 2).sum(1), at[:-1])
        linear = np.add.reduceat(self.weights[slots] * values, at[:-1])
        return self.bias + linear + ((sums ** 2).sum(1) - squares) / 2, products, sums


def _probability(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def fit(slots: np.ndarray, values: np.ndarray, at: np.ndarray, table: np.ndarray,
        labels: np.ndarray) -> FactorisationMachine:
    """Fit a machine to texts with 0 or 1 as labels by AdaGrad; small sets are gone through more often."""
    rng = np.random.default_rng(7)
    edges = np.nanquantile(np.where(np.isnan(table).all(0), 0, table), np.arange(1, BINS) / BINS, axis=0).T
    size = WORD_SLOTS + table.shape[1] * (BINS + 1)
    share = np.clip(labels.mean(), 0.01, 0.99)
    machine = FactorisationMachine(edges, float(np.log(share / (1 - share))), np.zeros(size, np.float32),
                                   rng.normal(0, 0.02, (size, RANK)).astype(np.float32))
    slots, values, at = machine.binned(slots, values, at, table)
    step = np.full((size, RANK + 1), 1e-2)
    rounds = -(-STEPS * BATCH // len(labels))
    order = np.concatenate([rng.permutation(len(labels)) for _ in range(rounds)])
    for batch in order[:STEPS * BATCH].reshape(STEPS, BATCH):
        lengths = at[batch + 1] - at[batch]
        starts = np.r_[0, np.cumsum(lengths)]
        where = np.arange(starts[-1]) - np.repeat(starts[:-1] - at[batch], lengths)
        some, x = slots[where], values[where]
        margins, products, sums = machine.margins(some, x, starts)
        error = (_probability(margins) - labels[batch]) / len(batch)
        pull = np.repeat(error, lengths) * x
        pulls = np.column_stack([pull, pull[:, None] * (np.repeat(sums, lengths, axis=0) - products)])
        gradient = np.stack([np.bincount(some, column, size) for column in pulls.T], 1)
        gradient[:, 0] += 1e-5 * machine.weights
        gradient[:, 1:] += 1e-4 * machine.factors
        step += gradient ** 2
        change = 0.1 * gradient / np.sqrt(step)
        machine.weights -= change[:, 0].astype(np.float32)
        machine.factors -= change[:, 1:].astype(np.float32)
        machine.bias -= 0.1 * float(error.sum())
    return machine


def train(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = ()) -> FactorisationMachine:
    """Fit a machine to the texts of ``docs`` that ``labels`` (doc_id, quality) marks with 0 or 1.

    Features are made on the executors; the fit takes those of at most TRAINING_ROWS texts.
    Without any label every text scores 0.5.
    """
    picked = (labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    # At most TRAINING_ROWS labels.
    rows = docs.join(F.broadcast(picked), "doc_id").select("text", "quality", _numbers(metadata).alias("metadata"), "doc_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for slots, values, at, table in features(batch.column("text")):
                part = batch.slice(first, len(table))
                table = np.column_stack([table, _metadata(part)])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "quality": part.column("quality"),
                    "slots": packed(slots, at), "values": packed(values, at),
                    "table": packed(table.reshape(-1), np.arange(len(table) + 1) * table.shape[1])})
                first += len(table)

    found = rows.mapInArrow(extract, "doc_id long, quality int, slots binary, values binary, table binary")
    with text_batches(docs.sparkSession):
        found = found.toArrow().sort_by("doc_id")
    slots, at = unpacked(found["slots"], np.int32)
    table, _ = unpacked(found["table"], np.float64)
    width = STATISTICS + len(metadata)
    if not len(found):
        size = WORD_SLOTS + width * (BINS + 1)
        return FactorisationMachine(np.zeros((width, BINS - 1)), 0.0, np.zeros(size, np.float32), np.zeros((size, RANK), np.float32))
    return fit(slots, unpacked(found["values"], np.float32)[0], at, table.reshape(-1, width),
               found["quality"].to_numpy().astype(float))


def _numbers(metadata: tuple[str, ...]) -> Column:
    return F.array(*(F.col(c).cast("double") for c in metadata)).cast("array<double>")


def _metadata(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("metadata")
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(batch), -1)


def score(docs: DataFrame, machine: FactorisationMachine, metadata: tuple[str, ...] = (),
          keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and a score for every row: the probability, 0 to 1, that the text is of good quality.

    Null and empty texts are scored like any other, by their statistics; missing metadata
    counts as a value of its own. A column of ``keep`` that is named like the score gives way to it.
    """
    kept = F.struct(*keep).alias("kept")
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = shared.value
        for batch in batches:
            extra, first = _metadata(batch), 0
            for slots, values, at, table in features(batch.column("text")):
                last = first + len(table)
                margins, _, _ = machine.margins(*machine.binned(slots, values, at, np.column_stack([table, extra[first:last]])))
                yield pa.RecordBatch.from_pydict({"kept": batch.column("kept").slice(first, len(table)),
                                                  "score": pa.array(_probability(margins).astype(float))})
                first = last

    rows = docs.select(kept, "text", _numbers(metadata).alias("metadata"))
    schema = T.StructType([rows.schema["kept"], T.StructField("score", T.DoubleType())])
    return stored(rows.mapInArrow(apply, schema).select(*[F.col("kept")[c].alias(c) for c in keep if c != "score"], "score"),
                  "quality")


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, by their CRC-32, whose labels are kept for judging the scores."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents: (doc_id, held_out, score, predicted)."""
    return quality_of(read_table(spark, folder, "documents"), spark, folder)


def machine_of(spark: SparkSession, folder: str) -> FactorisationMachine:
    """A machine fitted to the labels of the table folder, but for the held-out ones."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return train(read_table(spark, folder, "documents"), labels, ("n_chars",))


def quality_of(docs: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of ``docs`` by a machine fitted to the labels of the table folder."""
    return score(docs, machine_of(spark, folder), ("n_chars",)).select(
        F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
