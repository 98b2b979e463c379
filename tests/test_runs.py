import json

from pyspark.sql import functions as F
from pawprint.sources import run_files as rf

REC = {"class1": "pug", "class2": "All", "nb_training_data": 10, "iteration_model": 25, "error": 0.0269,
       "training_duration": 405.7657001018524, "prediction_duration": 92.28, "total_duration": 498.0457}


def _files(spark, items):
    return spark.createDataFrame(items, "file_name string, body string").withColumn(
        "landed_at", F.to_timestamp(F.lit("2026-02-01 00:00:00")))


def test_every_layout_and_both_spellings(spark):
    short = dict(REC)
    short["train_duration"] = short.pop("training_duration")
    short["predict_duration"] = short.pop("prediction_duration")
    files = _files(spark, [
        ("pug_All_20260101000000.json", json.dumps([short], indent=2)),
        ("result_pug_All_10_25_20260102000000.json", json.dumps(REC)),
        ("pug_All_20260103000000.json", json.dumps([REC, dict(REC, error=0.5)])),
        ("empty_20260104000000.json", "   "),
        ("cut_20260105000000.json", json.dumps([REC])[:-5]),
        ("trail_20260106000000.json", json.dumps(REC) + " {}"),
        ("num_20260107000000.json", "[1, 2]"),
        ("nan_20260108000000.json", '{"error": NaN}'),
    ])
    recs = rf.scan_run_files(files).collect()
    assert len(recs) == 4
    first = [r for r in recs if r["file_name"].startswith("pug_All_2026010100")][0]
    assert first["training_duration"] == REC["training_duration"] and first["position"] == 0
    assert str(first["run_ts"]) == "2026-01-01 00:00:00"
    q = {r["file_name"].split("_")[0]: r["reason"] for r in rf.quarantine_run_files(files).collect()}
    assert q == {"empty": "empty", "cut": "malformed", "trail": "malformed", "num": "not_records",
                 "nan": "malformed"}
