import pytest

from pawprint.llm.source_mixing import fill_targets, mix


def _targets(rows, epochs):
    """Clamp and share anew until nothing is above its limit, in plain Python."""
    total, open_rows, out = sum(r[2] for r in rows), list(rows), {}
    while open_rows:
        level = (total - sum(out.values())) / (sum(r[1] for r in open_rows) or 1)
        over = [r for r in open_rows if r[2] * epochs <= r[1] * level]
        if not over:
            return out | {r[0]: r[1] * level for r in open_rows}
        out |= {r[0]: r[2] * epochs for r in over}
        open_rows = [r for r in open_rows if r not in over]
    return out


@pytest.mark.parametrize("rows", [
    [("a", 1, 100), ("b", 2, 100), ("c", 3, 100)],
    [("a", 1, 1000), ("b", 50, 10), ("c", 30, 20), ("d", 2, 400), (None, 1, 5)],
    [("a", 0, 10), ("b", 1, 10)],
    [("a", 1, 0)],
])
def test_targets_equal_repeated_clamping(spark, rows):
    frame = spark.createDataFrame(rows, "source string, weight int, source_size long")
    found = {r.source: r.target for r in fill_targets(frame, 3.0).collect()}
    assert found == pytest.approx(_targets(rows, 3))


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rows = [(k, " ".join(["w"] * (1 + k * 37 % 90)), "s" + str(k % 5), 1) for k in range(3000)]
    rows += [(5000 + k, t, s, 1) for k, (t, s) in enumerate([
        (None, "s0"), ("", "s1"), ("x " * 40000, "s2"), ("one\x0btwo", None), ("  three", None), ("z", "s0")])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, weight int").repartition(5)
    found = mix(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.size for r in found if r.doc_id >= 5000} == {5000: 0, 5001: 0, 5002: 40000, 5003: 2, 5004: 2, 5005: 1}
    for source in ("s0", "s1", "s2", "s3", "s4", None):
        some = [r for r in found if r.source == source]
        assert abs(sum(r["size"] * r.repeats for r in some) - some[0].target) <= max(60, 0.002 * some[0].source_size)
        assert max(r.repeats for r in some) <= 3
    again = {r.doc_id: r.repeats for r in mix(docs.repartition(2)).collect()}
    assert again == {r.doc_id: r.repeats for r in found}


def test_empty_table_and_given_weights(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix(docs).collect() == []
    docs = spark.createDataFrame([(1, "a b", "x"), (2, "c d", "y")], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("x", 1.0)], "source string, weight double")
    assert {r.doc_id: r.repeats for r in mix(docs, weights).collect()} == {1: 2, 2: 0}
