"""Competing models, suspect labels, tuned iterations, thresholds and upkeep, against NumPy."""

import os
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from pawprint.operators import svm
from pawprint.plans import recognition, tuning
from pawprint.sources.model_store import ModelStore

DIM = 3


def _rows(seed=4, classes="abcd", size=9):
    # Made-up vectors around one centre per class; class "e" has no training rows, "D" a single sample.
    rng = np.random.default_rng(seed)
    centres = rng.random((len(classes), DIM)) * 3
    rows = [(c, i, np.maximum(centres[k] + rng.normal(0, 0.8, DIM), 0)) for k, c in enumerate(classes) for i in range(size)]
    return rows + [("e", 20, rng.random(DIM)), ("e", 21, np.zeros(DIM)), ("D", 2, rng.random(DIM))]


def _frame(spark, rows, written="2026-01-01"):
    return spark.createDataFrame([(c, i, [float(v) for v in x]) for c, i, x in rows],
                                 "class_name string, sample_index int, features array<double>").withColumn(
        "written_at", F.to_timestamp(F.lit(written))).repartition(3).persist()


def _train(rows, class1, class2, n, iterations, leave=lambda i: False):
    """The recurrence on one machine."""
    picked = [(c, x) for c, i, x in rows if i <= n and not leave(i) and class2 in ("All", c) or
              c == class1 and i <= n and not leave(i)]
    w = np.zeros(DIM)
    for t in range(1, iterations + 1 if picked else 1):
        g, eta = np.zeros(DIM), t ** -0.5
        for c, x in picked:
            s = -1 if c == class1 else 1
            g += s * x * (s * (w @ x) < 1)
        new = (1 - 0.01 * eta) * w + eta * g / len(picked)
        stop = t > 1 and np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1)
        w = new
        if stop:
            break
    return w


def test_models_of_all_classes_compete(spark, monkeypatch):
    monkeypatch.setattr(svm, "MAX_MODELS_PER_PASS", 2)
    rows = _rows()
    weights = {c: _train(rows, c, "All", 5, 7) for c in sorted({c for c, i, _ in rows if i <= 5})}
    found = {(r[0], r[1]): r for r in recognition.recognise_classes(_frame(spark, rows), 5, 7, DIM).collect()}
    held = [(c, i, x) for c, i, x in rows if i > 5]
    assert len(found) == len(held)
    for c, i, x in held:
        margins = {name: w @ x for name, w in weights.items()}
        best = min(margins, key=lambda name: (margins[name], name))
        assert found[c, i][2] == best and found[c, i][4] == (best == c)
        assert found[c, i][3] == pytest.approx(margins[best])
    tied = recognition.recognise_classes(_frame(spark, rows), 5, 0, DIM).collect()
    assert {(r[2], r[3]) for r in tied} == {("D", 0.0)}
    alone = recognition.recognise_classes(_frame(spark, rows).where("class_name = 'e'"), 5, 7, DIM).collect()
    assert {tuple(r)[2:] for r in alone} == {(None, None, False)}


def test_labels_that_look_like_another_class(spark, monkeypatch):
    monkeypatch.setattr(svm, "MAX_MODELS_PER_PASS", 2)
    rows = _rows()

    def cosine(x, y):
        return float(x @ y / np.linalg.norm(x) / np.linalg.norm(y)) if x.any() and y.any() else 0.0

    expected = {}
    for c, i, x in rows:
        others = [y for d, j, y in rows if d == c and j != i]
        own = cosine(x, np.mean(others, axis=0)) if others else None
        means = {d: cosine(x, np.mean([y for e, _, y in rows if e == d], axis=0)) for d in "Dabcde" if d != c}
        nearest = min(means, key=lambda d: (-means[d], d))
        if own is None or means[nearest] > own:
            expected[c, i] = (own, nearest, means[nearest])
    found = {(r[0], r[1]): tuple(r)[2:] for r in recognition.suspect_labels(_frame(spark, rows), DIM).collect()}
    assert found.keys() == expected.keys() and ("D", 2) in found
    for key, (own, nearest, likeness) in expected.items():
        assert found[key][1] == nearest and found[key][2] == pytest.approx(likeness)
        assert found[key][0] == (None if own is None else pytest.approx(own))
    assert recognition.suspect_labels(_frame(spark, rows).where("class_name = 'a'"), DIM).count() == 0


def test_iterations_are_chosen_on_training_rows(spark):
    rows = _rows(7)
    for pair in (("a", "All"), ("b", "a")):
        used = [r for r in rows if pair[1] == "All" or r[0] in pair]
        expected = {}
        for count in (1, 3, 8):
            models = [_train(used, *pair, 6, count, lambda i: i % 3 == fold) for fold in range(3)]
            expected[count] = sum((models[i % 3] @ x > 0) != (c != pair[0]) for c, i, x in used if i <= 6)
        found = {r[0]: r for r in tuning.tune_iterations(_frame(spark, rows), *pair, 6, [8, 1, 3, 3], 3, DIM).collect()}
        assert {count: r["cv_wrong"] for count, r in found.items()} == expected
        assert {r["cv_rows"] for r in found.values()} == {sum(i <= 6 for _, i, _ in used)}
        chosen = min(expected, key=lambda count: (expected[count], count))
        assert [count for count, r in found.items() if r["chosen"]] == [chosen]
        w, test = _train(used, *pair, 6, chosen), [(c, x) for c, i, x in used if i > 6]
        assert (found[chosen]["test_rows"], found[chosen]["wrong"]) == (
            len(test), sum((w @ x > 0) != (c != pair[0]) for c, x in test))


def test_cuts_with_the_least_balanced_error(spark):
    # Made-up margins with many ties; one model lacks a label.
    rng = np.random.default_rng(2)
    rows = [(m, float(rng.random() < 0.3), float(rng.integers(-6, 7)) / 4) for m in range(12) for _ in range(60)]
    rows += [(20, 1.0, 0.5), (20, 1.0, 0.25)]
    expected = {}
    for m in range(12):
        zeros, ones = ([v for k, label, v in rows if k == m and label == want] for want in (0, 1))
        expected[m] = min({*zeros, *ones}, key=lambda cut: (
            Fraction(sum(v > cut for v in zeros), len(zeros)) + Fraction(sum(v <= cut for v in ones), len(ones)), cut))
    frame = spark.createDataFrame(rows, "model int, label double, margin double").repartition(4)
    assert dict(map(tuple, tuning.best_cuts(frame).collect())) == expected


def _store(spark, scratch):
    # Made-up models: one saved before the samples were written, one after, one of another length.
    models = [("a", "All", 5, 4, [1.0, 0.0, -1.0], 0.0, 0.3, "2025-12-01"), ("b", "c", 5, 4, [0.0, 1.0, -1.0], 0.1, None, "2026-02-01"),
              ("a", "b", 5, 4, [1.0], 0.0, 0.0, "2025-12-01")]
    base = spark.createDataFrame(models, "class1 string, class2 string, nb_training_data int, iteration_model int, "
                                         "weights array<double>, intercept double, threshold double, day string")
    return ModelStore(spark, os.path.join(scratch, "models"), base.withColumns(
        {"saved_at": F.to_timestamp("day"), "model_key": F.lit("model")}))


def test_thresholds_of_stored_models(spark, scratch):
    rows = _rows(9)
    found = {tuple(r)[:2]: r for r in
             tuning.recalibrate_thresholds(_store(spark, scratch).latest(), _frame(spark, rows), DIM).collect()}
    assert len(found) == 2 and found["b", "c"]["old_error"] is None
    w, r = np.array([1.0, 0.0, -1.0]), found["a", "All"]

    def error(cut, test):
        sides = [[w @ x > cut for c, i, x in rows if (i > 5) == test and (c == "a") == target] for target in (True, False)]
        return (np.mean(sides[0]) + 1 - np.mean(sides[1])) / 2

    assert r["old_error"] == pytest.approx(error(0.3, True)) and r["new_error"] == pytest.approx(error(r["new_threshold"], True))
    assert error(r["new_threshold"], False) == pytest.approx(min(error(w @ x, False) for _, i, x in rows if i <= 5))


def test_shared_and_separate_training_agree(spark):
    cells = tuning.shared_and_separate_sweeps(_frame(spark, _rows(5)), "a", "All", [3, 6], [2, 5], DIM).collect()
    assert len(cells) == 4 and all(r["equal"] and r["shared_wrong"] == r["serial_wrong"] for r in cells)


def test_all_cells_of_a_sweep_meet_the_test_rows_together(spark, monkeypatch):
    passes = []
    for name in ("agreement_counts", "score_counts"):
        monkeypatch.setattr(svm, name, lambda *args, name=name, count=getattr(svm, name): (passes.append(name), count(*args))[1])
    cells = tuning.shared_and_separate_sweeps(_frame(spark, _rows(5)), "a", "All", [3, 6], [2, 5], DIM).collect()
    assert len(cells) == 4 and all(r["equal"] for r in cells)
    assert sorted(passes) == ["agreement_counts", "score_counts"]
