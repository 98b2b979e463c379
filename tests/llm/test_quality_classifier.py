import random

import numpy as np

from pawprint.llm.quality_classifier import RANK, FactorisationMachine, held_out, score, train
from pyspark.sql import functions as F


def test_linear_time_margin_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    machine = FactorisationMachine(np.zeros((0, 1)), 0.3, rng.normal(size=20), rng.normal(size=(20, RANK)))
    slots, values = rng.integers(0, 20, 9), rng.normal(size=9)
    margins, _, _ = machine.margins(slots, values, np.array([0, 4, 9]))
    for found, (a, b) in zip(margins, [(0, 4), (4, 9)], strict=True):
        pairs = sum(machine.factors[slots[i]] @ machine.factors[slots[j]] * values[i] * values[j]
                    for i in range(a, b) for j in range(i + 1, b))
        assert np.isclose(found, 0.3 + machine.weights[slots[a:b]] @ values[a:b] + pairs)


def _docs(spark):
    """Invented good prose and invented junk in capitals."""
    rng = random.Random(2)
    words = [f"{a}{b}" for a in "bcdfgh" for b in ("an", "or", "it", "es")]
    rows = []
    for k in range(900):
        text = " ".join(rng.choices(words, k=rng.randint(5, 80))) + "."
        rows.append((k, text if k % 4 else text.upper().replace(" ", "!! "), len(text) if k % 7 else None, int(k % 4 > 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, n_chars long, quality int")


def test_held_out_accuracy(spark):
    rows = _docs(spark)
    docs, labels = rows.drop("quality"), rows.select("doc_id", "quality").where(~held_out(F.col("doc_id")))
    found = score(docs, train(docs, labels, ("n_chars",)), ("n_chars",)).join(rows, "doc_id").where(held_out(F.col("doc_id"))).collect()
    assert len(found) > 100
    assert np.mean([(r.score >= 0.3) == r.quality for r in found]) > 0.97


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", 0), (None, "a", 1), (3, "x " * 50000, 5), (3, "y", 5)],
                                 "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    found = score(docs, train(docs, labels, ("n_chars",)), ("n_chars",)).collect()
    assert len(found) == 5 and {r.score for r in found} == {0.5}
    assert score(docs.limit(0), train(docs.limit(0), labels)).collect() == []
    some = train(docs, spark.createDataFrame([(1, 0), (2, 1), (3, 1)], "doc_id long, quality int"))
    assert all(0 <= r.score <= 1 for r in score(docs, some).collect())
