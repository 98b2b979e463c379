"""Binary linear SVMs: full-batch sub-gradient training and batched scoring.

Training follows the hinge-loss recurrence with the classic defaults (step
1.0, L2 penalty 0.01, no intercept, zero start, tolerance 0.001, whole
training set per step). With ``s = 2 * label - 1`` (the target class gives -1)
and ``N`` training rows, for ``t = 1 .. iterations``::

    eta = 1 / sqrt(t)
    g   = (1 / N) * sum of s * x over rows with s * (w . x) < 1
    w'  = (1 - 0.01 * eta) * w + eta * g
    stop after the update if t > 1 and |w' - w| < 0.001 * max(|w'|, 1)

How it runs on Spark
--------------------
* Training rows are packed once into binary blocks, which every pass reads.
* Many experiments train together. Each Spark pass scores every training row
  against the weights of every experiment still running (a NumPy matrix
  product inside ``mapInArrow``). Each task emits its partial gradients packed
  in binary slices of a few experiments; these are shuffled by slice, added and
  applied to the weights on the executors. The weights of a slice are a file in
  the shared folder, which the next pass reads. The executors also tell which
  experiments are done and keep the weights of those in files, from which they are
  scored and saved. The driver receives two marks per experiment and pass; samples
  and weights never pass through it.
* The step size depends only on ``t``, so experiments that differ only in
  their iteration count share one trajectory and read snapshots from it.
* A one-vs-one experiment (a, b) is the exact mirror of (b, a): labels flip,
  so the weights are negated. Only one of each mirrored pair is trained.
* Passes hold at most :data:`MAX_MODELS_PER_PASS` experiments, so the weights that
  a task reads stay bounded, and more experiments run in further groups of passes.
"""

from __future__ import annotations

import contextlib
import math
import uuid
from dataclasses import dataclass, fields, replace
from typing import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from pawprint.operators.samples import ALL_CLASSES, DEFAULT_ITERATIONS, DEFAULT_THRESHOLD
from pawprint.session import file_system, materialize, release, remove_folder, small_arrow_batches, work_dir

#: Training defaults of the classic SGD trainer.
STEP_SIZE = 1.0
REG_PARAM = 0.01
CONVERGENCE_TOL = 0.001
#: Most experiments whose weights one pass reads together.
MAX_MODELS_PER_PASS = 1024
#: Experiments whose partial gradients are packed into one row and whose weights share a file, 1 MiB at 4,096 weights.
MODELS_PER_SLICE = 32
#: Rows of a batch multiplied at once inside a task.
ROWS_PER_PRODUCT = 1024
#: Margins that a task holds at once where it keeps them row by row.
MARGINS_AT_ONCE = 1 << 17
#: Tasks of a pass for each core. Every task adds gradients of all experiments to the shuffle, however few rows it reads.
TASKS_PER_CORE = 2
#: Blocks of packed training rows that a worker receives at once.
BLOCKS_PER_BATCH = 1


@dataclass(frozen=True)
class Experiment:
    """A binary experiment: target class, other class or ``All``, threshold, iterations.

    With ``folds``, the training rows whose index leaves the remainder ``fold`` are set aside for
    validation.
    """

    class1: str
    class2: str = ALL_CLASSES
    n: int = DEFAULT_THRESHOLD
    iterations: int = DEFAULT_ITERATIONS
    folds: int = 0
    fold: int = 0


@dataclass(frozen=True)
class WeightFile:
    """Where the weights of a model lie: row ``place`` of a file in the shared folder, times ``sign``.

    Without a file, all weights are 0.
    """

    path: str | None
    place: int = 0
    sign: float = 1.0


@dataclass
class TrainedModel:
    """A trained model. ``source`` holds its weights or names their file, which ``weights`` reads."""

    source: np.ndarray | WeightFile
    iterations_run: int
    train_rows: int
    dim: int

    @property
    def weights(self) -> np.ndarray:
        return read_weights([self.source], self.dim)[0]


@dataclass
class ModelBank:
    """Models to evaluate together: per-model selection rule and linear parameters."""

    class1: list
    class2: list
    n: np.ndarray
    weights: np.ndarray | list  # of files, where tasks are to read the weights themselves
    intercept: np.ndarray
    threshold: np.ndarray  # NaN where the model answers with raw margins
    folds: np.ndarray | None = None  # folds and the one set aside, for scores of the "fold" split
    fold: np.ndarray | None = None

    @property
    def size(self) -> int:
        return len(self.class1)


# --------------------------------------------------------------------------
# Partition kernels (run inside Python workers on Arrow batches)
# --------------------------------------------------------------------------

def _batch_arrays(batch: pa.RecordBatch, dim: int):
    names = batch.column(batch.schema.get_field_index("class_name")).to_pylist()
    idx = batch.column(batch.schema.get_field_index("sample_index")).to_numpy(zero_copy_only=False)
    feats = batch.column(batch.schema.get_field_index("features"))
    x = np.asarray(feats.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(len(batch), dim)
    return names, idx.astype(np.int64), x


def _selection(names, idx, codes, c1, c2, rest, n, train: bool):
    """Membership (rows x models) and signs s (-1 for the target class)."""
    code = np.fromiter((codes.get(v, -1) for v in names), dtype=np.int64, count=len(names))
    is_c1 = code[:, None] == c1[None, :]
    in_pair = rest[None, :] | is_c1 | (code[:, None] == c2[None, :])
    if train:
        member = in_pair & (idx[:, None] <= n[None, :])
    else:
        member = in_pair & (idx[:, None] > n[None, :])
    sign = np.where(is_c1, -1.0, 1.0)
    return member, sign


def _encode(class1: Sequence[str], class2: Sequence[str]):
    names = sorted({c for c in class1} | {c for c in class2 if c != ALL_CLASSES})
    codes = {c: i for i, c in enumerate(names)}
    c1 = np.array([codes[c] for c in class1], dtype=np.int64)
    c2 = np.array([codes.get(c, -2) if c != ALL_CLASSES else -2 for c in class2], dtype=np.int64)
    rest = np.array([c == ALL_CLASSES for c in class2], dtype=bool)
    return codes, c1, c2, rest


def _relevance(c1: np.ndarray, c2: np.ndarray, rest: np.ndarray):
    """Models each class code takes part in; one-vs-rest models take every class."""
    rest_idx = np.nonzero(rest)[0]
    pairs: dict[int, list] = {}
    for m in np.nonzero(~rest)[0]:
        pairs.setdefault(int(c1[m]), []).append(m)
        pairs.setdefault(int(c2[m]), []).append(m)
    for m in rest_idx:
        pairs.setdefault(int(c1[m]), [])
    relevant = {c: np.union1d(np.array(v, dtype=np.int64), rest_idx) for c, v in pairs.items()}
    return relevant, rest_idx


def _blocks(names, codes, c1, relevant, rest_idx):
    """Split a batch into (rows, models, signs) blocks: rows of one class against the
    models that class takes part in. With only one-vs-rest models the batch is one
    dense block."""
    code = np.fromiter((codes.get(v, -1) for v in names), dtype=np.int64, count=len(names))
    if len(rest_idx) == len(c1):
        models = np.arange(len(c1))
        yield np.arange(len(code)), models, np.where(code[:, None] == c1[None, :], -1.0, 1.0)
        return
    for c in np.unique(code):
        models = relevant.get(int(c), rest_idx)
        if len(models) == 0:
            continue
        rows = np.nonzero(code == c)[0]
        sign = np.where(c1[models] == c, -1.0, 1.0)
        yield rows, models, np.broadcast_to(sign, (len(rows), len(models)))


def _set_aside(idx: np.ndarray, folds: np.ndarray, fold: np.ndarray) -> np.ndarray:
    """Whether each row belongs to the fold that each model leaves out (rows x models)."""
    return (folds > 0)[None, :] & (idx[:, None] % np.maximum(folds, 1)[None, :] == fold[None, :])


def _slices(models: np.ndarray) -> Iterator[tuple[int, slice]]:
    """(first number, part of ``models``) of each slice that holds some of these experiments of a group, in order."""
    starts = models - models % MODELS_PER_SLICE
    for start in np.unique(starts):
        yield int(start), slice(*np.searchsorted(starts, [start, start + 1]))


def _read_weights(folder: str, files: dict[int, str], models: np.ndarray, dim: int) -> np.ndarray:
    """Weights of experiments of a group, from the files of their slices; zeros where a slice has none yet."""
    w = np.zeros((len(models), dim))
    store, path = file_system(folder)
    for start, part in _slices(models):
        if start in files:
            with store.open_input_stream(f"{path}/{files[start]}") as file:
                w[part] = np.frombuffer(file.read(), np.float64).reshape(-1, dim)[models[part] - start]
    return w


def read_weights(models: np.ndarray | Sequence, dim: int) -> np.ndarray:
    """Weights (models x dim) of models given as arrays or as :class:`WeightFile`; each file is read once."""
    if isinstance(models, np.ndarray):
        return models
    w, wanted = np.zeros((len(models), dim)), {}
    for k, model in enumerate(models):
        if isinstance(model, (np.ndarray, list)):
            w[k] = model
        elif model.path:
            wanted.setdefault(model.path, []).append(k)
    for file_path, own in wanted.items():
        store, path = file_system(file_path)
        with store.open_input_stream(path) as file:
            rows = np.frombuffer(file.read(), np.float64).reshape(-1, dim)
        for k in own:
            w[k] = models[k].sign * rows[models[k].place]
    return w


def _gradient_kernel(bc, dim: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = bc.value
        codes, c1, c2, rest, n = (state[k] for k in ("codes", "c1", "c2", "rest", "n"))
        folds, fold = state["folds"], state["fold"]
        w = _read_weights(state["folder"], state["files"], state["live"], dim)
        relevant, rest_idx = _relevance(c1, c2, rest)
        k = len(c1)
        grad = np.zeros((k, dim))
        count = np.zeros(k, dtype=np.int64)
        for batch in batches:
            for packed_names, packed_idx, packed_x in zip(*batch.columns, strict=True):
                names = packed_names.as_py()
                idx = np.frombuffer(packed_idx.as_buffer(), dtype=np.int64)
                x = np.frombuffer(packed_x.as_buffer(), dtype=np.float64).reshape(-1, dim)
                for rows, models, sign in _blocks(names, codes, c1, relevant, rest_idx):
                    xb = x[rows]
                    member = idx[rows][:, None] <= n[models][None, :]
                    if folds.any():
                        member &= ~_set_aside(idx[rows], folds[models], fold[models])
                    active = member & (sign * (xb @ w[models].T) < 1.0)
                    grad[models] += (active * sign).T @ xb
                    count[models] += member.sum(axis=0)
        for start, part in _slices(state["live"]):
            if count[part].any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([start], pa.int32()), pa.array([count[part].tobytes()], pa.binary()),
                     pa.array([grad[part].tobytes()], pa.binary())], names=["start", "n_rows", "grad"])
    return run


def _step_kernel(bc, dim: int, eta: float):
    """Add the packed gradients of equal slices and move the weights of each slice by one step, into a new file.

    Weights that are wanted after this pass go to another file as well: those of experiments that stop
    here, and at iteration counts on their way. The files' names are part of the result, so files of
    repeated or failed task attempts are never read.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, sums = bc.value, {}
        for batch in batches:
            for start, n_rows, grad in zip(*batch.columns, strict=True):
                parts = np.frombuffer(n_rows.as_buffer(), np.int64), np.frombuffer(grad.as_buffer(), np.float64)
                total = sums.setdefault(start.as_py(), tuple(map(np.zeros_like, parts)))
                for whole, part in zip(total, parts, strict=True):
                    whole += part
        store, path = file_system(state["folder"])
        members, t = dict(_slices(state["live"])), state["t"]
        for start, (n_rows, grad) in sums.items():
            part = members[start]
            own = state["live"][part]
            old = _read_weights(state["folder"], state["files"], own, dim)
            new = (1.0 - REG_PARAM * eta) * old + eta * (grad.reshape(-1, dim) / np.maximum(n_rows, 1)[:, None])
            moved, norm = np.linalg.norm(new - old, axis=1), np.linalg.norm(new, axis=1)
            idle = (n_rows == 0) | (state["goal"][part] == 0)
            stop = idle | ((t > 1) & (moved < CONVERGENCE_TOL * np.maximum(norm, 1.0))) | (t >= state["goal"][part])
            due = ~idle & (stop | state["wanted"][part])
            weights = np.zeros((MODELS_PER_SLICE, dim))
            weights[own - start] = new
            name = f"{start}-{uuid.uuid4().hex}"
            for kept, rows in ((name, weights[:own[-1] - start + 1]), (f"{name}-due", new[due])):
                if len(rows):
                    with store.open_output_stream(f"{path}/{kept}") as file:
                        file.write(rows.tobytes())
            yield pa.RecordBatch.from_pydict({
                "start": pa.array([start], pa.int32()), "file": [name], "stop": [stop.tobytes()], "due": [due.tobytes()],
                "n_rows": pa.array([n_rows.tobytes() if t == 1 else None], pa.binary())})
    return run


def _bank_state(bank: ModelBank) -> dict:
    codes, c1, c2, rest = _encode(bank.class1, bank.class2)
    return {"codes": codes, "c1": c1, "c2": c2, "rest": rest, "n": np.asarray(bank.n, dtype=np.int64),
            "w": bank.weights, "b": bank.intercept, "thr": bank.threshold, "folds": bank.folds, "fold": bank.fold}


def _predict(margins: np.ndarray, thr: np.ndarray) -> np.ndarray:
    cleared = np.isnan(thr)
    hard = np.where(margins > np.where(cleared, 0.0, thr)[None, :], 1.0, 0.0)
    return np.where(cleared[None, :], margins, hard)


def _score_kernel(bc, dim: int, split: str):
    """Per-model counts over the selected rows: rows, wrong, target rows, target wrong, hinge sum,
    and the row count of the other split."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = bc.value
        w = read_weights(s["w"], dim)
        relevant, rest_idx = _relevance(s["c1"], s["c2"], s["rest"])
        k = len(s["c1"])
        acc = np.zeros((k, 6))
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_PRODUCT):
                part = batch.slice(start, ROWS_PER_PRODUCT)
                names, idx, x = _batch_arrays(part, dim)
                for rows, models, sign in _blocks(names, s["codes"], s["c1"], relevant, rest_idx):
                    below = idx[rows][:, None] <= s["n"][models][None, :]
                    if split == "fold":
                        member = below & _set_aside(idx[rows], s["folds"][models], s["fold"][models])
                    else:
                        member = below if split == "train" else ~below
                    margins = x[rows] @ w[models].T + s["b"][models][None, :]
                    label = (sign > 0).astype(np.float64)
                    pred = _predict(margins, s["thr"][models])
                    wrong = member & (pred != label)
                    target = member & (label == 0.0)
                    hinge = np.where(member, np.maximum(0.0, 1.0 - sign * margins), 0.0)
                    acc[models, 0] += member.sum(axis=0)
                    acc[models, 1] += wrong.sum(axis=0)
                    acc[models, 2] += target.sum(axis=0)
                    acc[models, 3] += (wrong & target).sum(axis=0)
                    acc[models, 4] += hinge.sum(axis=0)
                    acc[models, 5] += (~member).sum(axis=0)
        keep = np.nonzero(acc[:, 0] + acc[:, 5])[0]
        if len(keep):
            yield pa.RecordBatch.from_arrays(
                [pa.array(keep.astype(np.int32))] + [pa.array(acc[keep, j].astype(np.int64)) for j in range(4)]
                + [pa.array(acc[keep, 4]), pa.array(acc[keep, 5].astype(np.int64))],
                names=["model", "rows", "wrong", "target_rows", "target_wrong", "hinge_sum", "other_rows"],
            )
    return run


def _rows_at_once(n_models: int) -> int:
    """Rows to multiply at once, so that the margins take the same memory for any number of models."""
    return max(1, min(ROWS_PER_PRODUCT, MARGINS_AT_ONCE // max(1, n_models)))


def _rows_kernel(bc, dim: int, split: str | None):
    """One output row per (selected row, model): label, margin and prediction."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = bc.value
        w = read_weights(s["w"], dim)
        n_rows = _rows_at_once(len(s["c1"]))
        for batch in batches:
            for start in range(0, len(batch), n_rows):
                part = batch.slice(start, n_rows)
                names, idx, x = _batch_arrays(part, dim)
                if split is None:
                    member, sign = _selection(names, idx, s["codes"], s["c1"], s["c2"],
                                              np.ones(len(s["c1"]), dtype=bool),
                                              np.full(len(s["c1"]), np.iinfo(np.int64).min), train=False)
                else:
                    member, sign = _selection(names, idx, s["codes"], s["c1"], s["c2"], s["rest"], s["n"],
                                              train=(split == "train"))
                margins = x @ w.T + s["b"][None, :]
                pred = _predict(margins, s["thr"])
                label = (sign > 0).astype(np.float64)
                r, m = np.nonzero(member)
                if len(r) == 0:
                    continue
                yield pa.RecordBatch.from_arrays(
                    [pa.array(m.astype(np.int32)), pa.array([names[i] for i in r], pa.string()),
                     pa.array(idx[r].astype(np.int32)), pa.array(label[r, m]),
                     pa.array(margins[r, m]), pa.array(pred[r, m])],
                    names=["model", "class_name", "sample_index", "label", "margin", "prediction"],
                )
    return run


# --------------------------------------------------------------------------
# Training
# --------------------------------------------------------------------------

def _trajectory_rows(samples: DataFrame, trajectories: Sequence[tuple]) -> DataFrame:
    """The rows any of the trajectories trains on, pruned to the needed columns."""
    max_n = max(t[2] for t in trajectories)
    rows = samples.select("class_name", "sample_index", "features").where(F.col("sample_index") <= F.lit(max_n))
    if not any(t[1] == ALL_CLASSES for t in trajectories):
        classes = sorted({t[0] for t in trajectories} | {t[1] for t in trajectories})
        rows = rows.where(F.col("class_name").isin(classes))
    return rows


def _blocks_of_rows(rows: DataFrame, dim: int) -> DataFrame:
    """Training rows packed into one binary block per Arrow batch, which each pass reads without conversion."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                names, idx, x = _batch_arrays(batch, dim)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names], pa.list_(pa.string())), pa.array([idx.tobytes()], pa.binary()),
                     pa.array([np.ascontiguousarray(x).tobytes()], pa.binary())],
                    names=["class_names", "indexes", "vectors"])
    return rows.mapInArrow(run, "class_names array<string>, indexes binary, vectors binary")


def _step(blocks: DataFrame, state: dict, dim: int, eta: float) -> list:
    """Run one pass. A row per slice with training rows names its new weight file and marks what stops and is due."""
    context = blocks.sparkSession.sparkContext
    bc = context.broadcast(state)
    n_slices = len(dict(_slices(state["live"])))
    try:
        return (blocks.mapInArrow(_gradient_kernel(bc, dim), "start int, n_rows binary, grad binary")
                .repartition(min(n_slices, context.defaultParallelism), "start")
                .mapInArrow(_step_kernel(bc, dim, eta), "start int, file string, stop binary, due binary, n_rows binary")
                .collect())
    finally:
        bc.destroy()


@contextlib.contextmanager
def _weight_folder(spark: SparkSession) -> Iterator[str]:
    """A fresh folder for weight files, which is removed when the block ends."""
    folder = work_dir(spark, "weights")
    store, path = file_system(folder)
    store.create_dir(path, recursive=True)
    try:
        yield folder
    finally:
        remove_folder(spark, folder)


def _train_group(blocks: DataFrame, trajectories: list[tuple], dim: int, snapshots: dict[tuple, set[int]],
                 folder: str) -> dict[tuple, dict[int, TrainedModel]]:
    """Run a group of trajectories to their largest iteration count, with the weights in files of ``folder``."""
    store, path = file_system(folder)
    codes, c1, c2, rest = _encode([t[0] for t in trajectories], [t[1] for t in trajectories])
    n, folds, fold = (np.array([t[k] for t in trajectories], dtype=np.int64) for k in (2, 3, 4))
    goal = np.array([max(snapshots[t]) for t in trajectories], dtype=np.int64)
    live, counts = np.arange(len(trajectories)), np.zeros(len(trajectories), dtype=np.int64)
    files: dict[int, str] = {}
    out: dict[tuple, dict[int, TrainedModel]] = {t: {} for t in trajectories}
    t = 0
    while len(live):
        t += 1
        wanted = np.array([t in snapshots[trajectories[m]] for m in live])
        state = {"codes": codes, "c1": c1[live], "c2": c2[live], "rest": rest[live], "n": n[live],
                 "folds": folds[live], "fold": fold[live], "live": live, "folder": folder, "files": files,
                 "t": t, "goal": goal[live], "wanted": wanted}
        slices, runs_on = dict(_slices(live)), np.zeros(len(trajectories), dtype=bool)
        for r in _step(blocks, state, dim, STEP_SIZE / math.sqrt(t)):
            own = live[slices[r["start"]]]
            stop, due = (np.frombuffer(r[k], bool) for k in ("stop", "due"))
            if t == 1:
                counts[own] = np.frombuffer(r["n_rows"], np.int64)
            if r["start"] in files:
                store.delete_file(f"{path}/{files[r['start']]}")
            files = files | {r["start"]: r["file"]}
            runs_on[own[~stop]] = True
            # A model that stops serves all its later counts too.
            for place, k in enumerate(np.flatnonzero(due)):
                traj = trajectories[own[k]]
                model = TrainedModel(WeightFile(f"{folder}/{r['file']}-due", place), t, int(counts[own[k]]), dim)
                out[traj].update({it: model for it in snapshots[traj] if it == t or (stop[k] and it > t)})
        if t == 1:
            for traj, count in zip(trajectories, counts):
                out[traj].update({it: TrainedModel(WeightFile(None), 0, int(count), dim)
                                  for it in snapshots[traj] if it == 0 or count == 0})
        live = live[runs_on[live]]
    return out


def _trajectory(e: Experiment) -> tuple[tuple, float]:
    """The shared training run of an experiment, and the sign of its weights there."""
    mirrored = e.class2 != ALL_CLASSES and e.class2 < e.class1
    pair = (e.class2, e.class1) if mirrored else (e.class1, e.class2)
    return (*pair, e.n, e.folds, e.fold), -1.0 if mirrored else 1.0


def train_groups(samples: DataFrame, experiments: Iterable[Experiment],
                 dim: int = 4096) -> Iterator[dict[Experiment, TrainedModel]]:
    """Train every distinct experiment, and yield the models of one bounded group after the other.

    ``samples`` has ``class_name``, ``sample_index`` and ``features`` of length ``dim``. The weights
    of a group lie in files, which are gone when the next group is asked for. Experiments with no training rows keep zero weights and report 0
    iterations.
    """
    spark = samples.sparkSession
    # One trajectory per pair of classes, threshold and fold; its experiments differ in iterations and orientation.
    members: dict[tuple, list[Experiment]] = {}
    for e in dict.fromkeys(experiments):
        members.setdefault(_trajectory(e)[0], []).append(e)
    if not members:
        return
    # Those of most iterations come first: a group takes as many passes as its longest run.
    groups, size = [[]], 0
    for traj in sorted(members, key=lambda t: (-max(e.iterations for e in members[t]), t)):
        if groups[-1] and size + len(members[traj]) > MAX_MODELS_PER_PASS:
            groups.append([])
            size = 0
        groups[-1].append(traj)
        size += len(members[traj])
    with small_arrow_batches(spark):
        blocks = materialize(_blocks_of_rows(_trajectory_rows(samples, list(members)), dim),
                             TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    try:
        for group in groups:
            snapshots = {traj: {max(int(e.iterations), 0) for e in members[traj]} for traj in group}
            with _weight_folder(spark) as folder:
                with small_arrow_batches(spark, BLOCKS_PER_BATCH):
                    results = _train_group(blocks, group, dim, snapshots, folder)
                trained = {}
                for traj in group:
                    for e in members[traj]:
                        m = results[traj][max(int(e.iterations), 0)]
                        trained[e] = replace(m, source=replace(m.source, sign=_trajectory(e)[1]))
                yield trained
    finally:
        release(blocks)


def train_many(samples: DataFrame, experiments: Iterable[Experiment], dim: int = 4096) -> dict[Experiment, TrainedModel]:
    """Train every distinct experiment as :func:`train_groups` does, and keep all their models."""
    return {e: replace(m, source=m.weights) for group in train_groups(samples, experiments, dim) for e, m in group.items()}


# --------------------------------------------------------------------------
# Scoring
# --------------------------------------------------------------------------

@contextlib.contextmanager
def weights_in_files(models: DataFrame, dim: int = 4096) -> Iterator[list[dict]]:
    """The rows of ``models``, with a :class:`WeightFile` as weights, which lasts as long as the block.

    The executors write the files, so the driver receives the other columns only. All models have
    ``dim`` weights.
    """
    kept = models.drop("weights").schema

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        for batch in batches:
            for start in range(0, len(batch), MODELS_PER_SLICE):
                part, name = batch.slice(start, MODELS_PER_SLICE), uuid.uuid4().hex
                weights = part.column("weights").flatten().to_numpy(zero_copy_only=False)
                with store.open_output_stream(f"{path}/{name}") as file:
                    file.write(weights.astype(np.float64).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept.names), pa.array([name] * len(part)),
                     pa.array(np.arange(len(part), dtype=np.int32))], names=[*kept.names, "_file", "_place"])

    with _weight_folder(models.sparkSession) as folder:
        schema = StructType(kept.fields + [StructField("_file", StringType()), StructField("_place", IntegerType())])
        with small_arrow_batches(models.sparkSession):
            rows = models.mapInArrow(write, schema).collect()
        yield [{**dict(zip(kept.names, r)), "weights": WeightFile(f"{folder}/{r['_file']}", r["_place"])} for r in rows]


def bank_from_rows(rows: Sequence, dim: int = 4096) -> ModelBank:
    """Build a bank from driver-side model rows with class1, class2, n, weights, intercept, threshold."""
    weights = [r["weights"] for r in rows]
    if not any(isinstance(w, WeightFile) for w in weights):
        weights = np.array([np.asarray(w, dtype=np.float64) for w in weights]).reshape(len(rows), dim)
    return ModelBank(
        class1=[r["class1"] for r in rows],
        class2=[r["class2"] for r in rows],
        n=np.array([r["n"] for r in rows], dtype=np.int64),
        weights=weights,
        intercept=np.array([float(r["intercept"] or 0.0) for r in rows]),
        threshold=np.array([np.nan if r["threshold"] is None else float(r["threshold"]) for r in rows]),
    )


def _groups(bank: ModelBank):
    for start in range(0, bank.size, MAX_MODELS_PER_PASS):
        stop = min(start + MAX_MODELS_PER_PASS, bank.size)
        parts = {f.name: getattr(bank, f.name) for f in fields(bank)}
        yield start, ModelBank(**{name: part if part is None else part[start:stop] for name, part in parts.items()})


def score_counts(samples: DataFrame, bank: ModelBank, split: str = "test", dim: int = 4096) -> DataFrame:
    """Per model: selected rows, wrong predictions, target-class rows and errors, hinge sum.

    ``split`` is ``"test"`` (index above the threshold), ``"train"``, or ``"fold"`` for the training
    rows of the fold that each model leaves out. Each
    task adds its rows into one small vector of counts per model; a grouped sum
    combines the tasks. Returns columns model, rows, wrong, target_rows,
    target_wrong, hinge_sum and other_rows (rows of the opposite split);
    models without any row in either split are absent.
    """
    spark = samples.sparkSession
    rows = samples.select("class_name", "sample_index", "features")
    if not isinstance(bank.weights, np.ndarray):  # which every task reads
        rows = rows.coalesce(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    parts = []
    for offset, group in _groups(bank):
        bc = spark.sparkContext.broadcast(_bank_state(group))
        scored = rows.mapInArrow(
            _score_kernel(bc, dim, split),
            "model int, rows long, wrong long, target_rows long, target_wrong long, hinge_sum double, "
            "other_rows long",
        ).withColumn("model", F.col("model") + F.lit(offset))
        parts.append(scored)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("model").agg(
        *[F.sum(c).alias(c) for c in ("rows", "wrong", "target_rows", "target_wrong", "hinge_sum", "other_rows")]
    )


def score_rows(samples: DataFrame, bank: ModelBank, split: str | None = "test", dim: int = 4096) -> DataFrame:
    """Per selected row and model: label, margin and prediction.

    ``split`` is ``"test"``, ``"train"`` or ``None`` for every row whatever its
    class or index (bulk inference; the label then says whether the row is of
    the model's target class).
    """
    spark = samples.sparkSession
    rows = samples.select("class_name", "sample_index", "features")
    parts = []
    for offset, group in _groups(bank):
        bc = spark.sparkContext.broadcast(_bank_state(group))
        parts.append(rows.mapInArrow(
            _rows_kernel(bc, dim, split),
            "model int, class_name string, sample_index int, label double, margin double, prediction double",
        ).withColumn("model", F.col("model") + F.lit(offset)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _agreement_kernel(bc, dim: int):
    """Per pair of models over the same test rows: rows and rows with equal predictions."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = bc.value
        a, b, w = s["pair_a"], s["pair_b"], read_weights(s["w"], dim)
        acc = np.zeros((len(a), 2), dtype=np.int64)
        n_rows = _rows_at_once(max(len(a), len(s["c1"])))
        for batch in batches:
            for start in range(0, len(batch), n_rows):
                part = batch.slice(start, n_rows)
                names, idx, x = _batch_arrays(part, dim)
                member, _ = _selection(names, idx, s["codes"], s["c1"], s["c2"], s["rest"], s["n"], train=False)
                pred = _predict(x @ w.T + s["b"][None, :], s["thr"])
                both = member[:, a] & member[:, b]
                acc[:, 0] += both.sum(axis=0)
                acc[:, 1] += (both & (pred[:, a] == pred[:, b])).sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(a), dtype=np.int32)), pa.array(acc[:, 0]), pa.array(acc[:, 1])],
            names=["pair", "rows", "agree"],
        )
    return run


def agreement_counts(samples: DataFrame, bank: ModelBank, pairs: Sequence[tuple[int, int]],
                     dim: int = 4096) -> dict[int, tuple[int, int]]:
    """For pairs of bank models with the same selection: test rows and agreeing predictions."""
    spark = samples.sparkSession
    state = _bank_state(bank)
    state["pair_a"] = np.array([p[0] for p in pairs], dtype=np.int64)
    state["pair_b"] = np.array([p[1] for p in pairs], dtype=np.int64)
    bc = spark.sparkContext.broadcast(state)
    try:
        rows = samples.select("class_name", "sample_index", "features").mapInArrow(
            _agreement_kernel(bc, dim), "pair int, rows long, agree long",
        ).groupBy("pair").agg(F.sum("rows").alias("rows"), F.sum("agree").alias("agree")).collect()
    finally:
        bc.destroy()
    return {r["pair"]: (r["rows"], r["agree"]) for r in rows}
