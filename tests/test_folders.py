import json
import os

from pyspark.sql import functions as F

from pawprint.operators.samples import latest_samples
from pawprint.sources import feature_lines as fl
from pawprint.sources import run_files as rf
from pawprint.tables import read_table


def test_feature_files_round_trip(spark, data_root, scratch):
    samples = latest_samples(fl.parse_feature_lines(read_table(spark, f"{data_root}/sf0.001", "feature_lines")))
    lines = samples.select(fl.feature_line(F.col("class_name"), F.col("sample_index"), F.col("features")).alias("l"))
    folder = os.path.join(scratch, "features")
    lines.coalesce(3).write.text(folder)
    # One more file holding a single line without a trailing line break, and a blank line.
    with open(os.path.join(folder, "extra.json"), "w") as f:
        f.write("pug, 3, " + ", ".join(["0.0"] * 4095 + ["1e-05"]) + "\n\npug, 4, 1.0")
    raw = fl.read_feature_files(spark, folder)
    back = latest_samples(fl.parse_feature_lines(raw))
    cols = ["class_name", "sample_index", "features"]
    assert back.select(cols).exceptAll(samples.select(cols)).count() == 1
    assert samples.select(cols).exceptAll(back.select(cols)).count() == 0
    extra = raw.where(F.col("file_path").endswith("extra.json")).orderBy("line_no").collect()
    assert [r["line_no"] for r in extra] == [1, 2, 3]
    assert fl.quarantine_feature_lines(raw).where(F.col("file_path").endswith("extra.json")).first()["reason"] \
        == "field_count"


def test_result_folder_reads_every_layout(spark, scratch):
    folder = os.path.join(scratch, "results")
    os.makedirs(folder)
    rec = {"class1": "pug", "class2": "All", "nb_training_data": 10, "iteration_model": 25, "error": 0.5,
           "train_duration": 3.0, "predict_duration": 1.0, "total_duration": 4.0}
    with open(os.path.join(folder, "pug_All_20260101000000.json"), "w") as f:
        json.dump([rec], f, indent=2)
    with open(os.path.join(folder, "result_pug_All_10_25_20260102000000.json"), "w") as f:
        json.dump(dict(rec, error=0.25), f)
    files = rf.read_run_files(spark, folder)
    recs = {r["file_name"]: r for r in rf.scan_run_files(files).collect()}
    assert len(recs) == 2
    assert recs["pug_All_20260101000000.json"]["training_duration"] == 3.0


def _mean_network():
    """A stand-in network for the test: every output is the mean of the input tensor."""
    import numpy as np

    return lambda batch: np.repeat(batch.reshape(len(batch), -1).mean(axis=1, keepdims=True), 4096, axis=1)
