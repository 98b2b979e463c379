import math
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pawprint.operators import samples as so
from pawprint.operators import svm
from pawprint.plans import report
from pawprint.sources.feature_lines import parse_feature_lines
from pawprint.sources.model_store import latest_models
from pawprint.tables import read_table


def _inputs(spark, root):
    samples = so.latest_samples(parse_feature_lines(read_table(spark, root, "feature_lines")))
    models = latest_models(read_table(spark, root, "svm_models"))
    return samples, models


def _brute(samples, model, split):
    rows = samples.collect()
    out = []
    for r in rows:
        if model["class2"] != "All" and r["class_name"] not in (model["class1"], model["class2"]):
            continue
        below = r["sample_index"] <= model["nb_training_data"]
        if below != (split == "train"):
            continue
        label = 0.0 if r["class_name"] == model["class1"] else 1.0
        margin = float(np.dot(r["features"], model["weights"])) + model["intercept"]
        if model["threshold"] is None:
            pred = margin
        else:
            pred = 1.0 if margin > model["threshold"] else 0.0
        out.append((label, margin, pred))
    return out


def test_score_and_objective_match_brute_force(spark, data_root):
    samples, models = _inputs(spark, f"{data_root}/sf0.01")
    scored = {tuple(r[c] for c in ("class1", "class2", "nb_training_data", "iteration_model")): r
              for r in report.score_stored_models(models, samples).collect()}
    hinge = {tuple(r[c] for c in ("class1", "class2", "nb_training_data", "iteration_model")): r
             for r in report.hinge_objective(models, samples).collect()}
    for m in models.collect():
        key = (m["class1"], m["class2"], m["nb_training_data"], m["iteration_model"])
        if len(m["weights"]) != 4096:
            assert scored[key]["usable"] is False and scored[key]["test_rows"] is None
            continue
        test = _brute(samples, m, "test")
        wrong = sum(1 for lab, _, p in test if p != lab)
        assert scored[key]["test_rows"] == len(test) and scored[key]["wrong"] == wrong
        assert scored[key]["class1_rows"] == sum(1 for lab, _, _ in test if lab == 0.0)
        train = _brute(samples, m, "train")
        if train:
            mean = sum(max(0.0, 1.0 - (2 * lab - 1) * mg) for lab, mg, _ in train) / len(train)
            assert math.isclose(hinge[key]["mean_hinge"], mean, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(hinge[key]["l2_term"], 0.005 * float(np.dot(m["weights"], m["weights"])), rel_tol=1e-9)


def test_margin_quantiles_are_within_rank_tolerance(spark, data_root):
    samples, models = _inputs(spark, f"{data_root}/sf0.01")
    q = {(r["class1"], r["class2"], r["nb_training_data"], r["iteration_model"]): r
         for r in report.margin_quantiles(models, samples).collect()}
    for m in models.collect():
        if len(m["weights"]) != 4096:
            continue
        margins = sorted(mg for _, mg, _ in _brute(samples, m, "test"))
        key = (m["class1"], m["class2"], m["nb_training_data"], m["iteration_model"])
        if not margins:
            assert key not in q
            continue
        n = len(margins)
        for p, col in ((0.01, "p01"), (0.5, "p50"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(margins) if math.isclose(v, q[key][col], rel_tol=1e-9, abs_tol=1e-12)]
            assert any(abs(rk - math.ceil(p * n)) <= 0.01 * n + 1e-9 for rk in ranks)


def test_model_agreement_counts_equal_predictions(spark):
    # Made-up samples and three stored models of one experiment trained for different counts.
    rows = [("a", i, [1.0 * i] + [0.0] * 4095) for i in range(1, 6)] + \
           [("b", i, [0.0, 1.0 * i] + [0.0] * 4094) for i in range(1, 6)]
    samples = spark.createDataFrame(rows, "class_name string, sample_index int, features array<double>")
    w1 = [-1.0, 1.0] + [0.0] * 4094
    w2 = [1.0, 1.0] + [0.0] * 4094
    models = spark.createDataFrame(
        [("a", "b", 2, 10, w1, 0.0, 0.0), ("a", "b", 2, 20, w1, 0.0, 0.0), ("a", "b", 2, 30, w2, 0.0, 0.0),
         ("a", "b", 2, 40, w2, 0.0, None)],
        "class1 string, class2 string, nb_training_data int, iteration_model int, weights array<double>, "
        "intercept double, threshold double")
    got = {(r["iter_a"], r["iter_b"]): r for r in report.model_agreement(models, samples).collect()}
    assert set(got) == {(10, 20), (10, 30), (20, 30)}
    assert got[(10, 20)]["test_rows"] == 6 and got[(10, 20)]["agreement"] == 1.0
    assert got[(10, 30)]["n_agree"] == 3


def test_sample_statistics_match_numpy(spark, data_root):
    parsed = parse_feature_lines(read_table(spark, f"{data_root}/sf0.01", "feature_lines"))
    samples = so.latest_samples(parsed)
    local = samples.collect()
    profile = {(r["class_name"], r["position"]): r for r in so.class_feature_profile(samples).collect()}
    by_class = {}
    for r in local:
        by_class.setdefault(r["class_name"], []).append(r["features"])
    for c, vecs in by_class.items():
        x = np.array(vecs)
        for pos in (0, 7, 4095):
            r = profile[(c, pos)]
            assert math.isclose(r["mean_value"], x[:, pos].mean(), rel_tol=1e-9, abs_tol=1e-12)
            assert math.isclose(r["nonzero_share"], (x[:, pos] != 0).mean())
            assert r["n_samples"] == len(x)
    quant = {r["class_name"]: r for r in so.feature_value_quantiles(samples).collect()}
    for c, vecs in by_class.items():
        values = np.sort(np.array(vecs).ravel())
        values = values[values != 0]
        n = len(values)
        assert quant[c]["n_values"] == n
        for p, col in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            ranks = np.nonzero(values == quant[c][col])[0] + 1
            assert np.any(np.abs(ranks - math.ceil(p * n)) <= 0.01 * n)
    distinct = {r["class_name"]: r for r in so.approx_distinct_samples(parsed).collect()}
    exact = {r[0]: r[1] for r in parsed.groupBy("class_name").agg(F.countDistinct("sample_index")).collect()}
    assert all(abs(distinct[c]["approx_distinct"] - e) <= 0.05 * e for c, e in exact.items())


def test_sample_drift_matches_numpy(spark, data_root):
    parsed = parse_feature_lines(read_table(spark, f"{data_root}/sf0.01", "feature_lines"))
    rows = parsed.collect()
    groups = {}
    for r in rows:
        groups.setdefault((r["class_name"], r["sample_index"]), []).append(r)
    want = {}
    for key, rs in groups.items():
        if len({tuple(r["features"]) for r in rs}) < 2:
            continue
        first = min(rs, key=lambda r: (r["written_at"], r["file_path"], r["line_no"]))
        last = min(rs, key=lambda r: (-r["written_at"].timestamp(), r["file_path"], r["line_no"]))
        d = np.array(last["features"]) - np.array(first["features"])
        want[key] = (float(np.sqrt((d * d).sum())), float(np.abs(d).max()), int((d != 0).sum()))
    got = {(r["class_name"], r["sample_index"]): r for r in so.sample_drift(parsed).collect()}
    assert set(got) == set(want)
    for key, (l2, mx, changed) in want.items():
        assert math.isclose(got[key]["l2_distance"], l2, rel_tol=1e-9)
        assert math.isclose(got[key]["max_abs_diff"], mx, rel_tol=1e-12)
        assert got[key]["n_changed"] == changed


def test_agreement_takes_bounded_groups_and_misses_no_pair():
    models = [{"class1": "a", "class2": c, "nb_training_data": 5, "iteration_model": k}
              for c, n in (("b", 3), ("c", 1), ("d", 11), ("e", 2)) for k in range(n)]
    groups = list(report._comparisons(models, 6))
    assert max(len(held) for held, _ in groups) <= 6
    found = [(held[a]["class2"], held[a]["iteration_model"], held[b]["iteration_model"]) for held, pairs in groups for a, b in pairs]
    assert sorted(found) == [(c, a, b) for c, n in (("b", 3), ("d", 11), ("e", 2)) for a in range(n) for b in range(a + 1, n)]


def test_margins_of_many_models_leave_a_worker_in_parts():
    n = 2000
    bank = svm.ModelBank(["a"] * n, ["All"] * n, np.zeros(n), np.ones((n, 1)), np.zeros(n), np.zeros(n))
    rows = pa.record_batch({"class_name": ["a"] * 300, "sample_index": list(range(1, 301)), "features": [[1.0]] * 300})
    sizes = [len(b) for b in svm._rows_kernel(SimpleNamespace(value=svm._bank_state(bank)), 1, "test")([rows])]
    assert sum(sizes) == 300 * n and max(sizes) <= svm.MARGINS_AT_ONCE
