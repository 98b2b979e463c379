import math
import pickle

import numpy as np
from pyspark.sql import functions as F

from pawprint.operators import svm
from pawprint.operators.samples import latest_samples, train_split
from pawprint.session import materialize
from pawprint.sources.feature_lines import parse_feature_lines
from pawprint.tables import read_table

TWO_ROWS = [("a", 1, [2.0, 0.0]), ("b", 2, [0.0, 2.0])]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "class_name string, sample_index int, features array<double>")


def brute_force(x, s, iterations):
    """The training recurrence written out directly in NumPy."""
    w = np.zeros(x.shape[1])
    t_run = 0
    for t in range(1, iterations + 1):
        eta = 1.0 / math.sqrt(t)
        active = s * (x @ w) < 1.0
        g = (s[active, None] * x[active]).sum(axis=0) / len(x)
        new = (1 - 0.01 * eta) * w + eta * g
        diff = np.linalg.norm(new - w)
        w, t_run = new, t
        if t > 1 and diff < 0.001 * max(np.linalg.norm(new), 1.0):
            break
    return w, t_run


def test_two_row_fixture_weights_and_early_stop(spark):
    df = _frame(spark, TWO_ROWS)
    exps = [svm.Experiment("a", "b", 10, 1), svm.Experiment("a", "b", 10, 2), svm.Experiment("a", "All", 10, 200),
            svm.Experiment("b", "a", 10, 2)]
    out = svm.train_many(df, exps, dim=2)
    assert np.allclose(out[exps[0]].weights, [-1.0, 1.0])
    assert np.allclose(out[exps[1]].weights, [-0.99292893, 0.99292893])
    assert out[exps[2]].iterations_run == 101
    assert np.allclose(out[exps[2]].weights, [-0.83769483, 0.83769483])
    assert np.allclose(out[exps[3]].weights, -out[exps[1]].weights)


def test_no_training_rows_keeps_zero_weights(spark):
    df = _frame(spark, TWO_ROWS)
    e = svm.Experiment("a", "b", 0, 10)
    m = svm.train_many(df, [e], dim=2)[e]
    assert m.iterations_run == 0 and m.train_rows == 0 and not m.weights.any()


def test_matches_brute_force_on_real_samples(spark, data_root):
    samples = latest_samples(parse_feature_lines(read_table(spark, f"{data_root}/sf0.001", "feature_lines")))
    target = samples.groupBy("class_name").count().orderBy(F.desc("count"), "class_name").first()[0]
    exps = [svm.Experiment(target, "All", 120, 10), svm.Experiment(target, "All", 120, 4)]
    out = svm.train_many(samples, exps)
    rows = train_split(samples.select("class_name", "sample_index", "features"), target, "All", 120).collect()
    x = np.array([r["features"] for r in rows])
    s = np.array([2 * r["label"] - 1 for r in rows])
    for e in exps:
        w, t = brute_force(x, s, e.iterations)
        assert out[e].iterations_run == t and out[e].train_rows == len(rows)
        assert np.allclose(out[e].weights, w, rtol=1e-9, atol=1e-12)


def test_zero_margin_predicts_target_class(spark):
    df = _frame(spark, [("a", 5, [1.0, 1.0]), ("b", 6, [0.0, 2.0])])
    bank = svm.ModelBank(["a"], ["b"], np.array([1]), np.array([[-1.0, 1.0]]), np.array([0.0]), np.array([0.0]))
    rows = {r["class_name"]: r for r in svm.score_rows(df, bank, "test", dim=2).collect()}
    assert rows["a"]["margin"] == 0.0 and rows["a"]["prediction"] == 0.0
    assert rows["b"]["prediction"] == 1.0
    counts = svm.score_counts(df, bank, "test", dim=2).first()
    assert (counts["rows"], counts["wrong"], counts["target_rows"]) == (2, 0, 1)
    cleared = svm.ModelBank(["a"], ["b"], np.array([1]), np.array([[-1.0, 1.0]]), np.array([0.5]),
                            np.array([np.nan]))
    raw = {r["class_name"]: r["prediction"] for r in svm.score_rows(df, cleared, "test", dim=2).collect()}
    assert raw == {"a": 0.5, "b": 2.5}


def test_mirrored_pair_matches_brute_force(spark, data_root):
    samples = latest_samples(parse_feature_lines(read_table(spark, f"{data_root}/sf0.01", "feature_lines")))
    top = [r[0] for r in samples.groupBy("class_name").count().orderBy(F.desc("count"), "class_name").limit(2).collect()]
    high, low = max(top), min(top)
    e = svm.Experiment(high, low, 150, 20)
    got = svm.train_many(samples, [e])[e]
    rows = train_split(samples.select("class_name", "sample_index", "features"), high, low, 150).collect()
    x = np.array([r["features"] for r in rows])
    s = np.array([2 * r["label"] - 1 for r in rows])
    w, t = brute_force(x, s, 20)
    assert got.iterations_run == t and np.allclose(got.weights, w, rtol=1e-9, atol=1e-12)


def test_passes_send_no_weights_to_the_driver(spark, monkeypatch):
    rng = np.random.default_rng(3)
    df = _frame(spark, [(c, i, x.tolist()) for c in "abcd" for i, x in enumerate(rng.normal(size=(5, 256)))])
    received = []

    def watched(action):
        def run(self):
            received.append(len(pickle.dumps(action(self))))
            return action(self)
        return run

    for name in ("collect", "toArrow"):
        monkeypatch.setattr(type(df), name, watched(getattr(type(df), name)))
    exps = [svm.Experiment(a, b, 3, 6) for a in "abcd" for b in "abcd" if a < b]
    trained = svm.train_many(df, exps, dim=256)
    assert all(trained[e].iterations_run == 6 and trained[e].weights.any() for e in exps)
    assert received and max(received) < len(exps) * 256 * 8 / 4


def test_a_pass_has_no_more_tasks_for_more_partitions(spark, monkeypatch):
    parts, step = [], svm._step
    monkeypatch.setattr(svm, "_step", lambda blocks, *rest: parts.append(blocks.rdd.getNumPartitions()) or step(blocks, *rest))
    monkeypatch.setattr(svm, "materialize", lambda df, *rest: materialize(df.repartition(40), *rest))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        model = svm.train_many(_frame(spark, TWO_ROWS * 50), [svm.Experiment("a", "b", 10, 2)], dim=2)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert np.allclose(next(iter(model.values())).weights, [-0.99292893, 0.99292893])
    assert max(parts) <= 2 * spark.sparkContext.defaultParallelism


def test_short_runs_do_not_wait_for_long_ones_of_other_groups(spark, monkeypatch):
    passes, step = [], svm._step
    monkeypatch.setattr(svm, "_step", lambda *args: passes.append(1) or step(*args))
    monkeypatch.setattr(svm, "MAX_MODELS_PER_PASS", 2)
    exps = [svm.Experiment("a", "b", n, iterations) for n, iterations in ((10, 6), (11, 1), (12, 2), (13, 5))]
    out = svm.train_many(_frame(spark, TWO_ROWS), exps, dim=2)
    assert [out[e].iterations_run for e in exps] == [6, 1, 2, 5]
    assert np.allclose(out[exps[2]].weights, [-0.99292893, 0.99292893])
    assert len(passes) == 6 + 2
