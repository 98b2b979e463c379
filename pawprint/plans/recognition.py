"""Tell which class a sample shows: by competing models, or by its likeness to the classes' means.

Both jobs compare every sample with all classes. Weights or means are broadcast in groups of
bounded size, and the best class so far is carried from one group to the next inside the same
pass, so that one small row per sample leaves the workers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawprint.operators import svm
from pawprint.operators.samples import ALL_CLASSES, DEFAULT_ITERATIONS, DEFAULT_THRESHOLD
from pawprint.session import written
from pawprint.sources.model_store import USABLE_DIM

_CARRIED = "class_name string, sample_index int, features array<double>, best_class string, best double, own double"


def _with_best(rows: DataFrame) -> DataFrame:
    """Samples with no best class yet."""
    return rows.select("class_name", "sample_index", "features", F.lit(None).cast("string").alias("best_class"),
                       F.lit(None).cast("double").alias("best"), F.lit(None).cast("double").alias("own"))


def _compete(rows: DataFrame, group: dict, score: Callable, dim: int) -> DataFrame:
    """Let the classes of ``group`` compete with the best of earlier groups; the greatest score wins.

    ``group`` has the sorted ``names`` of its classes, all after those of earlier groups, so a tie
    goes to the first name. ``score(group, names, x)`` gives the scores (rows x classes) and, per
    row, the score of its own class or NaN.
    """
    state = rows.sparkSession.sparkContext.broadcast(group)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = np.array(state.value["names"], dtype=object)
        for batch in batches:
            if not len(batch):
                continue
            names, _, x = svm._batch_arrays(batch, dim)
            scores, own = score(state.value, names, x)
            first = scores.argmax(axis=1)
            top = scores[np.arange(len(x)), first]
            best = batch.column("best").to_numpy(zero_copy_only=False)
            won = (top > -np.inf) & ~(best >= top)
            known = np.array(batch.column("best_class").to_pylist(), dtype=object)
            earlier = batch.column("own").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("class_name", "sample_index", "features")),
                 pa.array(np.where(won, classes[first], known), pa.string()),
                 pa.array(np.where(won, top, best), pa.float64(), from_pandas=True),
                 pa.array(np.where(np.isnan(own), earlier, own), pa.float64(), from_pandas=True)],
                names=["class_name", "sample_index", "features", "best_class", "best", "own"])

    return rows.mapInArrow(run, _CARRIED)


def _negative_margins(group: dict, names: list, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return -(x @ group["weights"].T), np.full(len(x), np.nan)


def recognise_classes(samples: DataFrame, n: int = DEFAULT_THRESHOLD, iterations: int = DEFAULT_ITERATIONS,
                      dim: int = USABLE_DIM) -> DataFrame:
    """The class that each held-out sample (index above ``n``) most likely shows.

    A one-vs-rest model of every class with training rows gives a margin. A model's own class lies
    on its negative side, so the smallest margin wins, ties by name. Samples of classes without a
    model are judged too. Without any model, class and margin are null.
    """
    classes = [r[0] for r in samples.where(F.col("sample_index") <= n).select("class_name").distinct().collect()]
    rows = _with_best(samples.where(F.col("sample_index") > n))
    for trained in svm.train_groups(samples, [svm.Experiment(c, ALL_CLASSES, n, iterations) for c in classes], dim):
        models = sorted(trained.items(), key=lambda item: item[0].class1)
        group = {"names": [e.class1 for e, _ in models], "weights": np.stack([m.weights for _, m in models])}
        rows = _compete(rows, group, _negative_margins, dim)
    return written(rows.select(
        "class_name", "sample_index", F.col("best_class").alias("predicted_class"), (-F.col("best")).alias("margin"),
        F.coalesce(F.col("best_class") == F.col("class_name"), F.lit(False)).alias("correct")), "recognised")


def _cosines(group: dict, names: list, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cosine of each row with each class's mean, its own class left out, and with the others of its own class."""
    codes = {name: k for k, name in enumerate(group["names"])}
    code = np.array([codes.get(name, -1) for name in names])
    size = np.linalg.norm(x, axis=1)
    size[size == 0] = np.inf
    scores = x @ group["directions"].T / size[:, None]
    inside = np.flatnonzero(code >= 0)
    scores[inside, code[inside]] = -np.inf
    own = np.full(len(x), np.nan)
    inside = inside[group["counts"][code[inside]] > 1]
    others = group["sums"][code[inside]] - x[inside]
    length = np.linalg.norm(others, axis=1)
    length[length == 0] = np.inf
    own[inside] = (others * x[inside]).sum(axis=1) / length / size[inside]
    return scores, own


def _class_groups(samples: DataFrame) -> Iterator[dict]:
    """Sums and row counts of the classes in order of their names, in groups of bounded size."""
    sums = written(samples.groupBy("class_name").agg(
        F.count(F.lit(1)).alias("rows"), vector_to_array(Summarizer.sum(array_to_vector("features"))).alias("total")),
        "class-sums").orderBy("class_name")
    names, counts, totals = [], [], []

    def group() -> dict:
        matrix = np.array(totals)
        length = np.linalg.norm(matrix, axis=1)
        length[length == 0] = np.inf
        return {"names": names, "counts": np.array(counts), "sums": matrix, "directions": matrix / length[:, None]}

    for row in sums.toLocalIterator():
        names.append(row["class_name"])
        counts.append(row["rows"])
        totals.append(row["total"])
        if len(names) == svm.MAX_MODELS_PER_PASS:
            yield group()
            names, counts, totals = [], [], []
    if names:
        yield group()


def suspect_labels(samples: DataFrame, dim: int = USABLE_DIM) -> DataFrame:
    """Samples that look more like another class than like the rest of their own.

    Likeness is the cosine with a class's mean, 0 where either is all zeros; for the own class, the
    sample itself is left out of the mean. A sample alone in its class has a null own_similarity
    and is always listed, unless there is no other class.
    """
    rows = _with_best(samples)
    for group in _class_groups(samples):
        rows = _compete(rows, group, _cosines, dim)
    return written(rows.where(F.col("best_class").isNotNull() & (F.col("own").isNull() | (F.col("best") > F.col("own"))))
                   .select("class_name", "sample_index", F.col("own").alias("own_similarity"),
                           F.col("best_class").alias("nearest_class"), F.col("best").alias("nearest_similarity")),
                   "suspects")
