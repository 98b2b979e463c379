from pyspark.sql import functions as F

from pawprint.operators import samples as so
from pawprint.sources.feature_lines import parse_feature_lines
from pawprint.tables import read_table

PARSED = "file_path string, line_no int, written_at timestamp, class_name string, sample_index int, features array<double>"


def _parsed(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no int, ts string, class_name string, "
                                       "sample_index int, features array<double>").select(
        "file_path", "line_no", F.to_timestamp("ts").alias("written_at"), "class_name", "sample_index", "features")


def test_latest_sample_wins_with_ties_broken_by_path_then_line(spark):
    rows = [
        ("b.json", 1, "2026-02-01 00:00:00", "dog", 1, [1.0]),
        ("a.json", 2, "2026-02-01 00:00:00", "dog", 1, [2.0]),
        ("a.json", 1, "2026-02-01 00:00:00", "dog", 1, [3.0]),
        ("z.json", 1, "2026-01-01 00:00:00", "dog", 1, [4.0]),
        ("z.json", 1, "2026-01-01 00:00:00", "Dog", 1, [5.0]),
        ("z.json", 1, "2026-01-01 00:00:00", "Dog", 1, [5.0]),
    ]
    out = {(r["class_name"], r["sample_index"]): r for r in so.latest_samples(_parsed(spark, rows)).collect()}
    assert out[("dog", 1)]["features"] == [3.0] and out[("dog", 1)]["n_rows"] == 4
    assert out[("Dog", 1)]["n_rows"] == 2


def test_gaps_sum_to_missing_and_splits_partition(spark, data_root):
    samples = so.latest_samples(parse_feature_lines(read_table(spark, f"{data_root}/sf0.01", "feature_lines")))
    counts = {r["class_name"]: r["n_missing"] for r in so.class_sample_counts(samples).collect()}
    gaps = {r["class_name"]: r["g"] for r in so.index_gaps(samples).groupBy("class_name").agg(
        F.sum("gap_length").alias("g")).collect()}
    assert all(gaps.get(c, 0) == m for c, m in counts.items())
    target = samples.groupBy("class_name").count().orderBy(F.desc("count"), "class_name").first()[0]
    for class2 in ("All", "Ashmoor"):
        selected = so.binary_labels(samples, target, class2).count()
        train = so.train_split(samples, target, class2, 100).count()
        test = so.holdout_split(samples, target, class2, 100).count()
        assert train + test == selected
        c = so.split_counts(samples, target, class2, 100).first()
        assert (c["train_rows"], c["test_rows"]) == (train, test)


def test_split_counts_are_zero_on_empty_input(spark):
    empty = spark.createDataFrame([], "class_name string, sample_index int, features array<double>")
    c = so.split_counts(empty, "dog").first()
    assert tuple(c) == (0, 0, 0, 0)
