"""Choose iteration counts and decision thresholds, and check that shared training equals separate runs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pawprint.operators import svm
from pawprint.operators.samples import ALL_CLASSES, DEFAULT_THRESHOLD
from pawprint.plans.experiments import _experiment_rows, _score
from pawprint.session import materialize, release, small_arrow_batches, written
from pawprint.sources.model_store import CONFIG, USABLE_DIM, model_groups


def _bank(models: Sequence[tuple[svm.Experiment, np.ndarray]]) -> svm.ModelBank:
    """Freshly trained models, with intercept and threshold 0."""
    experiments, zeros = [e for e, _ in models], np.zeros(len(models))
    n, folds, fold = np.array([(e.n, e.folds, e.fold) for e in experiments], dtype=np.int64).T
    return svm.ModelBank([e.class1 for e in experiments], [e.class2 for e in experiments], n,
                         np.stack([w for _, w in models]), zeros, zeros, folds, fold)


def tune_iterations(samples: DataFrame, class1: str, class2: str = ALL_CLASSES, n: int = DEFAULT_THRESHOLD,
                    iterations: Iterable[int] = (10, 25, 50), folds: int = 5, dim: int = USABLE_DIM) -> DataFrame:
    """Choose an iteration count by cross-validation on the training rows, then test the chosen model.

    A training row's fold is the remainder of its index divided by ``folds``. The models of all
    folds, counts and of the whole training set advance in the same passes; a fold is a mask inside
    them. The count with the fewest wrong predictions is chosen, ties to the smallest. One row per
    count; only the chosen one has test results, and test rows never affect the choice.
    """
    counts = sorted(set(iterations))
    whole = {it: svm.Experiment(class1, class2, n, it) for it in counts}
    parts = [replace(e, folds=folds, fold=fold) for e in whole.values() for fold in range(folds)]
    rows = materialize(_experiment_rows(samples, list(whole.values())))
    seen, wrong, weights = dict.fromkeys(counts, 0), dict.fromkeys(counts, 0), {}
    try:
        for trained in svm.train_groups(rows, [*whole.values(), *parts], dim):
            weights.update((e.iterations, m.weights) for e, m in trained.items() if not e.folds)
            held = [(e, m.weights) for e, m in trained.items() if e.folds]
            if held:
                with small_arrow_batches(samples.sparkSession):
                    for r in svm.score_counts(rows, _bank(held), "fold", dim).collect():
                        count = held[r["model"]][0].iterations
                        seen[count] += r["rows"]
                        wrong[count] += r["wrong"]
        chosen = min(counts, key=lambda it: (wrong[it], it), default=None)
        tested = _score(rows, [(chosen, whole[chosen], (weights[chosen], 0.0, 0.0))], dim) if counts else {}
    finally:
        release(rows)
    out = []
    for it in counts:
        test = tested.get(it)
        out.append((it, seen[it], wrong[it], wrong[it] / seen[it] if seen[it] else None, it == chosen,
                    *((test.test_rows, test.wrong, test.error) if test else (None,) * 3)))
    return samples.sparkSession.createDataFrame(
        out, "iteration_model int, cv_rows long, cv_wrong long, cv_error double, chosen boolean, test_rows long, "
             "wrong long, error double")


def shared_and_separate_sweeps(samples: DataFrame, class1: str, class2: str = ALL_CLASSES,
                               ns: Sequence[int] = (DEFAULT_THRESHOLD,), iterations: Sequence[int] = (10, 25, 50),
                               dim: int = USABLE_DIM) -> DataFrame:
    """Train every cell of a sweep's grid twice, together with the others and alone, and compare.

    ``equal`` is true where both models predict the same for every test row and no weight differs
    by more than a millionth.
    """
    cells = [svm.Experiment(class1, class2, n, it) for it in dict.fromkeys(iterations) for n in dict.fromkeys(ns)]
    rows = materialize(_experiment_rows(samples, cells))
    training = None
    out = []
    try:
        # Training reads few of the rows over and over; all models then meet the test rows in the same passes.
        training = materialize(rows.where(F.col("sample_index") <= max((e.n for e in cells), default=0)))
        shared = svm.train_many(training, cells, dim)
        alone = {e: svm.train_many(training, [e], dim)[e] for e in cells}
        for start in range(0, len(cells), svm.MAX_MODELS_PER_PASS // 2):
            some = cells[start:start + svm.MAX_MODELS_PER_PASS // 2]
            models = [(e, trained[e].weights) for e in some for trained in (shared, alone)]
            with small_arrow_batches(samples.sparkSession):
                agreed = svm.agreement_counts(rows, _bank(models), [(2 * k, 2 * k + 1) for k in range(len(some))], dim)
            scored = _score(rows, [(k, e, (w, 0.0, 0.0)) for k, (e, w) in enumerate(models)], dim)
            for k, e in enumerate(some):
                total, same = agreed.get(k, (0, 0))
                differs = float(np.abs(shared[e].weights - alone[e].weights).max())
                out.append((e.n, e.iterations, total, scored[2 * k].wrong, scored[2 * k + 1].wrong, differs,
                            total == same and differs <= 1e-6))
    finally:
        for table in filter(None, (training, rows)):
            release(table)
    return samples.sparkSession.createDataFrame(
        out, "nb_training_data int, iteration_model int, test_rows long, shared_wrong long, serial_wrong long, "
             "max_weight_diff double, equal boolean")


def best_cuts(margins: DataFrame) -> DataFrame:
    """Per model, the margin that as a cut gives the least balanced error: (model, cut).

    ``margins`` has model, label (0.0 or 1.0) and margin. Rows above the cut are predicted 1.0.
    Margins are range-partitioned; running counts inside the parts, and over the parts, give the
    errors of all cuts at once, so a model with many rows is spread over many tasks. Errors are
    compared as exact fractions, ties go to the smallest margin. Models that lack a label are absent.
    """
    counted = margins.groupBy("model", "margin").agg(
        F.count_if(F.col("label") == 0).alias("zeros"), F.count_if(F.col("label") == 1).alias("ones"))
    counted = written(counted.repartitionByRange("model", "margin").withColumn("part", F.spark_partition_id()), "margins")
    parts = counted.groupBy("model", "part").agg(F.sum("zeros").alias("part_zeros"), F.sum("ones").alias("part_ones"))
    every, before = Window.partitionBy("model"), Window.partitionBy("model").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    parts = parts.select(
        "model", "part", *[F.sum(f"part_{c}").over(every).alias(f"all_{c}") for c in ("zeros", "ones")],
        *[F.coalesce(F.sum(f"part_{c}").over(before), F.lit(0)).alias(f"{c}_before") for c in ("zeros", "ones")])
    upto = Window.partitionBy("model", "part").orderBy("margin").rowsBetween(Window.unboundedPreceding, 0)
    running = counted.select("model", "part", "margin", F.sum("zeros").over(upto).alias("zeros"),
                             F.sum("ones").over(upto).alias("ones")).join(parts, ["model", "part"])

    def whole(column: Column) -> Column:
        return column.cast("decimal(19,0)")

    above = F.col("all_zeros") - F.col("zeros_before") - F.col("zeros")
    below = F.col("ones_before") + F.col("ones")
    # Both shares over the common denominator all_zeros * all_ones.
    error = whole(above) * whole(F.col("all_ones")) + whole(below) * whole(F.col("all_zeros"))
    return (running.where((F.col("all_zeros") > 0) & (F.col("all_ones") > 0))
            .groupBy("model").agg(F.min_by("margin", F.struct(error.alias("error"), "margin")).alias("cut")))


def _balanced_error(cut: str) -> Column:
    """Balanced error of a group of rows at a cut; null without a cut or where a label is missing."""
    zero, one, above = F.col("label") == 0, F.col("label") == 1, F.col("margin") > F.col(cut)
    return F.when(F.first(cut).isNotNull(), (F.try_divide(F.count_if(zero & above), F.count_if(zero))
                                             + F.try_divide(F.count_if(one & ~above), F.count_if(one))) / 2)


def recalibrate_thresholds(models: DataFrame, samples: DataFrame, dim: int = USABLE_DIM) -> DataFrame:
    """Choose each stored model's threshold on its training rows, and show the effect on its test rows.

    Errors are balanced: the mean of the error among rows of the target class and among the
    others. One row per usable model; a threshold is null where a label has no training rows, and an
    error where its threshold is or a label has no test rows.
    """
    spark = samples.sparkSession
    rows = materialize(samples.select("class_name", "sample_index", "features"))
    done = []
    try:
        for group in model_groups(models, svm.MAX_MODELS_PER_PASS, dim):
            bank = svm.bank_from_rows([{**r.asDict(), "n": r["nb_training_data"]} for r in group], dim)
            with small_arrow_batches(spark):
                cuts = best_cuts(svm.score_rows(rows, bank, "train", dim))
            names = spark.createDataFrame([(k, *r[:4], r["threshold"]) for k, r in enumerate(group)],
                                          "model int, class1 string, class2 string, nb_training_data int, "
                                          "iteration_model int, old_threshold double")
            named = written(names.join(cuts.withColumnRenamed("cut", "new_threshold"), "model", "left"), "thresholds")
            tested = (svm.score_rows(rows, bank, "test", dim).select("model", "label", "margin")
                      .join(named.select("model", "old_threshold", "new_threshold"), "model").groupBy("model")
                      .agg(_balanced_error("old_threshold").alias("old_error"),
                           _balanced_error("new_threshold").alias("new_error")))
            done.append(written(named.join(tested, "model", "left").select(
                *CONFIG, "old_threshold", "new_threshold", "old_error", "new_error"), "recalibrated"))
    finally:
        release(rows)
    return reduce(DataFrame.unionByName, done) if done else spark.createDataFrame(
        [], "class1 string, class2 string, nb_training_data int, iteration_model int, old_threshold double, "
            "new_threshold double, old_error double, new_error double")
