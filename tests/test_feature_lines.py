import math

from pyspark.sql import functions as F

from pawprint.sources.feature_lines import feature_line, parse_feature_lines, quarantine_feature_lines
from pawprint.tables import read_table

SCHEMA = "file_path string, line_no int, line string, written_at timestamp"


def _lines(spark, texts):
    rows = [(f"features/f{i}.json", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_path string, line_no int, line string").withColumn(
        "written_at", F.to_timestamp(F.lit("2026-01-05 00:00:00")))


# Lines made up for the test: three values per vector, with odd and broken ones.
ODD = [
    "cat, 1, 0.0, 1.5, 2e-05",          # valid, exponent
    "cat, 2, 0.0, 1.5, 2.0\r",          # valid, trailing carriage return
    "Cat, +3, 1E3, .5, 7.",             # valid, sign on index, other spellings
    "cat, 4, 0.0, 1.5",                 # field_count
    ", 5, 0.0, 1.5, 2.0",               # empty_class
    "cat, 12a, 0.0, 1.5, 2.0",          # bad_index
    "cat, 12.0, 0.0, 1.5, 2.0",         # bad_index
    "cat, , 0.0, 1.5, 2.0",             # bad_index
    "cat, NaN, 0.0, 1.5, 2.0",          # bad_index
    "cat, 6, NaN, 1.5, 2.0",            # bad_value
    "cat, 7, inf, 1.5, 2.0",            # bad_value
    "cat, 8, 1.0d, 1.5, 2.0",           # bad_value
    "cat, 9, 0x1p3, 1.5, 2.0",          # bad_value
    "cat, 10, 1e999, 1.5, 2.0",         # bad_value (not finite)
    "cat, 11, 1.5.2, 1.5, 2.0",         # bad_value
    "cat, 12, , 1.5, 2.0",              # bad_value
    "cat, 13, 1,5, 2.0",                # field_count (a comma without space joins fields)
    "",                                 # blank
    "   \t",                            # blank
]


def test_parse_and_quarantine_partition_the_input(spark):
    lines = _lines(spark, ODD)
    parsed = {r["line_no"]: r for r in parse_feature_lines(lines, dim=3).collect()}
    reasons = {r["line_no"]: r["reason"] for r in quarantine_feature_lines(lines, dim=3).collect()}
    assert sorted(parsed) == [1, 2, 3]
    assert parsed[1]["features"] == [0.0, 1.5, 2e-05]
    assert parsed[2]["features"] == [0.0, 1.5, 2.0]
    assert parsed[3]["class_name"] == "Cat" and parsed[3]["sample_index"] == 3
    assert parsed[3]["features"] == [1000.0, 0.5, 7.0]
    assert reasons == {4: "field_count", 5: "empty_class", 6: "bad_index", 7: "bad_index", 8: "bad_index",
                       9: "bad_index", 10: "bad_value", 11: "bad_value", 12: "bad_value", 13: "bad_value",
                       14: "bad_value", 15: "bad_value", 16: "bad_value", 17: "field_count"}
    blank = {18, 19}
    assert set(parsed) | set(reasons) | blank == set(range(1, len(ODD) + 1))
    assert not (set(parsed) & set(reasons))


def test_written_lines_parse_back_exactly(spark, data_root):
    lines = read_table(spark, f"{data_root}/sf0.001", "feature_lines")
    parsed = parse_feature_lines(lines)
    written = parsed.select(
        "file_path", "line_no", "written_at",
        feature_line(F.col("class_name"), F.col("sample_index"), F.col("features")).alias("line"))
    back = parse_feature_lines(written)
    cols = ["class_name", "sample_index", "features"]
    assert back.count() == parsed.count() > 0
    assert back.select(cols).exceptAll(parsed.select(cols)).count() == 0
    assert parsed.select(cols).exceptAll(back.select(cols)).count() == 0


def test_repeated_rows_stay_repeated(spark):
    lines = _lines(spark, ["dog, 1, 1.0, 2.0, 3.0"]).unionAll(_lines(spark, ["dog, 1, 1.0, 2.0, 3.0"]))
    assert parse_feature_lines(lines, dim=3).count() == 2
    assert not any(math.isnan(v) for r in parse_feature_lines(lines, dim=3).collect() for v in r["features"])


def test_ingest_rerun_keeps_each_key_once(spark, data_root, scratch):
    from pawprint.plans.ingest import ingest_feature_lines

    lines = read_table(spark, f"{data_root}/sf0.001", "feature_lines")
    first = ingest_feature_lines(lines, scratch)
    n = first.count()
    again = ingest_feature_lines(lines, scratch)
    assert again.count() == n == again.select("class_name", "sample_index").distinct().count()
    quarantined = spark.read.parquet(f"{scratch}/quarantine").count()
    assert quarantined == quarantine_feature_lines(lines).count()
