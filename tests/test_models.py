import os

from pyspark.mllib.classification import SVMModel
from pyspark.mllib.linalg import Vectors

from pawprint.sources.model_store import first_saved_models, latest_models, read_saved_models, top_weight_dimensions


def test_saved_mllib_models_import_with_ambiguous_keys(spark, scratch):
    sc = spark.sparkContext
    models = {"model_pug_All_100_10": [1.0, -2.0], "model_jack_russell_pug_30_50": [0.5, 0.25],
              "model_a_b_c_5_5": [3.0, 4.0]}
    for name, w in models.items():
        SVMModel(Vectors.dense(w), 0.0).save(sc, os.path.join(scratch, name))
    # Made-up class list: "a_b" and "b_c" make the last key ambiguous.
    known = spark.createDataFrame([(c,) for c in ["pug", "jack_russell", "a", "a_b", "b_c", "c"]], "class_name string")
    got = {r["model_key"]: r for r in read_saved_models(spark, scratch, known).collect()}
    assert (got["model_pug_All_100_10"]["class1"], got["model_pug_All_100_10"]["class2"]) == ("pug", "All")
    assert got["model_pug_All_100_10"]["weights"] == [1.0, -2.0]
    assert got["model_pug_All_100_10"]["nb_training_data"] == 100
    r = got["model_jack_russell_pug_30_50"]
    assert (r["class1"], r["class2"], r["iteration_model"]) == ("jack_russell", "pug", 50)
    assert not got["model_a_b_c_5_5"]["key_resolved"] and got["model_a_b_c_5_5"]["class1"] is None


def test_store_resolution_and_top_weights(spark):
    rows = [("model_a_b_1_1", "a", "b", 1, 1, [0.1, -3.0, 3.0, 0.0], 0.0, 0.0, "2026-01-01 00:00:00"),
            ("model_a_b_1_1", "a", "b", 1, 1, [9.0, 0.0, 0.0, 0.0], 0.0, None, "2026-02-01 00:00:00")]
    store = spark.createDataFrame(rows, "model_key string, class1 string, class2 string, nb_training_data int, "
                                        "iteration_model int, weights array<double>, intercept double, "
                                        "threshold double, ts string").selectExpr("*", "to_timestamp(ts) AS saved_at")
    latest = latest_models(store).first()
    first = first_saved_models(store).first()
    assert latest["weights"][0] == 9.0 and latest["n_saves"] == 2 and latest["threshold"] is None
    assert first["weights"][1] == -3.0
    top = [(r["rank"], r["position"], r["weight"]) for r in
           top_weight_dimensions(first_saved_models(store)).orderBy("rank").collect()]
    assert top == [(1, 1, -3.0), (2, 2, 3.0), (3, 0, 0.1), (4, 3, 0.0)]
