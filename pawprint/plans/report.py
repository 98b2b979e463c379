"""Report jobs over requests, stored models and run records."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, groupby, product

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pawprint.operators import svm
from pawprint.operators.runs import report_lines
from pawprint.operators.samples import ALL_CLASSES, DEFAULT_ITERATIONS, DEFAULT_THRESHOLD, SAMPLE_CTES_SQL
from pawprint.functions.timestamps import utc_hour, utc_stamp
from pawprint.functions.vectors import squared_norm
from pawprint.session import has_files, materialize, release, small_arrow_batches
from pawprint.sources import run_files as rf
from pawprint.sources.model_store import CONFIG, LATEST_MODELS_SQL, USABLE_DIM, model_groups, model_key, usable
from pawprint.sources.requests import REQUEST_CTES_SQL

#: Half the L2 penalty of training: the objective's weight term is 0.005 * |w|^2.
HALF_REG = svm.REG_PARAM / 2
#: Stored models are streamed to the driver in groups of this many.
MODELS_PER_GROUP = svm.MAX_MODELS_PER_PASS


def split_counts_by_request(valid_requests: DataFrame, samples: DataFrame) -> DataFrame:
    """Train and test counts of every runnable request, in total and of its target class.

    Samples are counted per class and index, and once more per index for the requests against
    all classes. A running sum over the indexes then answers every threshold that is asked for.
    """
    configs = valid_requests.select("class1", "class2", F.col("nb_training_data").alias("n")).distinct()
    counted = samples.groupBy("class_name", "sample_index").agg(F.count(F.lit(1)).alias("rows"))
    counted = counted.select(F.col("class_name").alias("name"), F.lit(False).alias("every"),
                             F.col("sample_index").alias("n"), "rows").unionByName(
        counted.groupBy(F.col("sample_index").alias("n")).agg(F.sum("rows").alias("rows"))
        .withColumns({"name": F.lit(ALL_CLASSES), "every": F.lit(True)}))
    asked = configs.select("n", F.explode(F.array(
        F.struct(F.col("class1").alias("name"), F.lit(False).alias("every")),
        F.struct(F.col("class2").alias("name"), (F.col("class2") == ALL_CLASSES).alias("every")))).alias("side"))
    asked = asked.select("side.name", "side.every", "n").distinct()
    upto = Window.partitionBy("name", "every").orderBy("n").rangeBetween(Window.unboundedPreceding, 0)
    answers = (counted.withColumn("asked", F.lit(False))
               .unionByName(asked.withColumns({"rows": F.lit(0).cast("long"), "asked": F.lit(True)}))
               .withColumn("train", F.sum("rows").over(upto)).where("asked")
               .join(counted.groupBy("name", "every").agg(F.sum("rows").alias("total")), ["name", "every"])
               .select("name", "every", "n", F.struct("train", (F.col("total") - F.col("train")).alias("test")).alias("c")))
    target = answers.where(~F.col("every")).select(F.col("name").alias("class1"), "n", F.col("c").alias("one"))
    other = answers.select(F.col("name").alias("class2"), "every", "n", F.col("c").alias("two"))
    table = (configs.withColumn("every", F.col("class2") == ALL_CLASSES)
             .join(target, ["class1", "n"], "left").join(other, ["class2", "every", "n"], "left"))

    def both(split: str) -> Column:
        one, two = (F.coalesce(F.col(f"{side}.{split}"), F.lit(0)) for side in ("one", "two"))
        return F.when(F.col("every") | (F.col("class1") == F.col("class2")), two).otherwise(one + two)

    table = table.select("class1", "class2", F.col("n").alias("nb_training_data"),
                         both("train").alias("train_rows"), both("test").alias("test_rows"),
                         F.col("one.train").alias("train_class1_rows"), F.col("one.test").alias("test_class1_rows"))
    return valid_requests.join(table, ["class1", "class2", "nb_training_data"], "left").select(
        "request_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("train_rows", "test_rows", "train_class1_rows", "test_class1_rows")])


def majority_baseline_error(counts: DataFrame) -> DataFrame:
    """Errors of always predicting 1.0 and of predicting the training majority."""
    test = F.col("test_rows")
    majority_is_target = F.col("train_class1_rows") * 2 >= F.col("train_rows")
    return counts.select(
        "request_id", "test_rows",
        F.when(test > 0, F.col("test_class1_rows") / test).alias("rest_error"),
        F.when(test > 0, F.when(majority_is_target, (test - F.col("test_class1_rows")) / test)
               .otherwise(F.col("test_class1_rows") / test)).alias("majority_error"),
    )


def run_keys(valid_requests: DataFrame) -> DataFrame:
    """Model key, single-run file name and sweep file name of each request."""
    stamp = utc_stamp(F.col("requested_at"))
    return valid_requests.select(
        "request_id",
        model_key(F.col("class1"), F.col("class2"), F.col("nb_training_data"), F.col("iteration_model"))
        .alias("model_key"),
        F.concat_ws("_", "class1", "class2", stamp).alias("_single"),
        F.concat_ws("_", F.lit("result"), "class1", "class2", F.col("nb_training_data").cast("string"),
                    F.col("iteration_model").cast("string"), stamp).alias("_sweep"),
    ).select("request_id", "model_key", F.concat("_single", F.lit(".json")).alias("single_name"),
             F.concat("_sweep", F.lit(".json")).alias("sweep_name"))


def pending_configs(valid_requests: DataFrame, models: DataFrame) -> DataFrame:
    """Distinct requested configurations, their request span and whether a usable model exists."""
    stored = usable(models).select(*CONFIG).distinct().withColumn("has_model", F.lit(True))
    grouped = valid_requests.groupBy(*CONFIG).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
        F.bool_or("force").alias("any_force"),
    )
    return grouped.join(stored, list(CONFIG), "left").withColumn(
        "has_model", F.coalesce(F.col("has_model"), F.lit(False)))


# --------------------------------------------------------------------------
# Scoring stored models
# --------------------------------------------------------------------------

def _bank(group: list) -> svm.ModelBank:
    return svm.bank_from_rows([{"class1": r["class1"], "class2": r["class2"], "n": r["nb_training_data"],
                                "weights": r["weights"], "intercept": r["intercept"],
                                "threshold": r["threshold"]} for r in group], USABLE_DIM)


def predict_with_model(samples: DataFrame, models: DataFrame, config, split: str | None = "test") -> DataFrame:
    """Rows scored by one stored model: its test rows, or every sample when ``split`` is None."""
    spark = samples.sparkSession
    cols = "class_name string, sample_index int, label double, margin double, prediction double"
    if split is None:
        cols = "class_name string, sample_index int, margin double, prediction double"
    if config is None:
        return spark.createDataFrame([], cols)
    found = usable(models).where(
        (F.col("class1") == config[0]) & (F.col("class2") == config[1])
        & (F.col("nb_training_data") == config[2]) & (F.col("iteration_model") == config[3])
    ).select(*CONFIG, "weights", "intercept", "threshold").collect()
    if not found:
        return spark.createDataFrame([], cols)
    scored = svm.score_rows(samples, _bank(found[:1]), split, USABLE_DIM)
    return scored.select(*[c.split()[0] for c in cols.split(", ")])


def score_stored_models(models: DataFrame, samples: DataFrame) -> DataFrame:
    """Held-out error of every resolved model; unusable models get null counts."""
    spark = samples.sparkSession
    rows = materialize(samples.select("class_name", "sample_index", "features"))
    results = []
    try:
        for group in model_groups(models, MODELS_PER_GROUP):
            with small_arrow_batches(spark):
                counts = {r["model"]: r for r in svm.score_counts(rows, _bank(group), "test", USABLE_DIM).collect()}
            for i, m in enumerate(group):
                c = counts.get(i)
                test_rows = c["rows"] if c else 0
                wrong = c["wrong"] if c else 0
                results.append((m["class1"], m["class2"], m["nb_training_data"], m["iteration_model"],
                                test_rows, wrong, c["target_rows"] if c else 0, c["target_wrong"] if c else 0,
                                wrong / test_rows if test_rows else None))
    finally:
        release(rows)
    scored = spark.createDataFrame(results, "class1 string, class2 string, nb_training_data int, "
                                            "iteration_model int, test_rows long, wrong long, class1_rows long, "
                                            "class1_wrong long, error double")
    return models.select(*CONFIG, (F.size("weights") == USABLE_DIM).alias("usable")).join(
        scored, list(CONFIG), "left").select(*CONFIG, "usable", "test_rows", "wrong", "class1_rows",
                                              "class1_wrong", "error")


def hinge_objective(models: DataFrame, samples: DataFrame) -> DataFrame:
    """Mean hinge loss on the training rows plus 0.005 times the squared weight norm."""
    spark = samples.sparkSession
    rows = materialize(samples.select("class_name", "sample_index", "features"))
    results = []
    try:
        for group in model_groups(models, MODELS_PER_GROUP):
            with small_arrow_batches(spark):
                counts = {r["model"]: r for r in svm.score_counts(rows, _bank(group), "train", USABLE_DIM).collect()}
            for i, m in enumerate(group):
                c = counts.get(i)
                n = c["rows"] if c else 0
                results.append((m["class1"], m["class2"], m["nb_training_data"], m["iteration_model"], n,
                                c["hinge_sum"] / n if n else None))
    finally:
        release(rows)
    scored = spark.createDataFrame(results, "class1 string, class2 string, nb_training_data int, "
                                            "iteration_model int, train_rows long, mean_hinge double")
    l2 = usable(models).select(*CONFIG, (F.lit(HALF_REG) * squared_norm("weights")).alias("l2_term"))
    return scored.join(l2, list(CONFIG)).select(
        *CONFIG, "train_rows", "mean_hinge", "l2_term", (F.col("mean_hinge") + F.col("l2_term")).alias("objective"))


def margin_quantiles(models: DataFrame, samples: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentile of each usable model's test margins."""
    spark = samples.sparkSession
    parts = []
    for group in model_groups(models, MODELS_PER_GROUP):
        meta = spark.createDataFrame([(i,) + tuple(m[c] for c in CONFIG) for i, m in enumerate(group)],
                                     "model int, class1 string, class2 string, nb_training_data int, "
                                     "iteration_model int")
        margins = svm.score_rows(samples, _bank(group), "test", USABLE_DIM)
        q = margins.groupBy("model").agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.percentile_approx("margin", [0.01, 0.5, 0.99], accuracy).alias("_q"))
        parts.append(q.join(F.broadcast(meta), "model").select(
            *CONFIG, "test_rows", F.get("_q", 0).alias("p01"), F.get("_q", 1).alias("p50"),
            F.get("_q", 2).alias("p99")))
    if not parts:
        return spark.createDataFrame([], "class1 string, class2 string, nb_training_data int, iteration_model int, "
                                         "test_rows long, p01 double, p50 double, p99 double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _comparisons(models: Iterable, size: int) -> Iterator[tuple[list, list[tuple[int, int]]]]:
    """Models, ``size`` at most, and the pairs of their places to compare, from models sorted by configuration.

    Models are compared if they differ in nothing but the iteration count. Those without a partner are left out.
    """
    held, pairs = [], []
    for _, same in groupby(models, key=lambda m: (m["class1"], m["class2"], m["nb_training_data"])):
        same = list(same)
        parts = [same[k:k + size // 2] for k in range(0, len(same), size // 2)]
        for i, first in enumerate(parts):
            for second in parts[i:]:
                if first is second:
                    some, places = first, combinations(range(len(first)), 2)
                else:
                    some, places = first + second, product(range(len(first)), range(len(first), len(first) + len(second)))
                places = [(a, b) for a, b in places if some[a]["iteration_model"] < some[b]["iteration_model"]]
                if not places:
                    continue
                if len(held) + len(some) > size:
                    yield held, pairs
                    held, pairs = [], []
                pairs += [(len(held) + a, len(held) + b) for a, b in places]
                held += some
    if pairs:
        yield held, pairs


def model_agreement(models: DataFrame, samples: DataFrame) -> DataFrame:
    """How often models of one experiment, trained for different iteration counts, agree on test rows."""
    spark = samples.sparkSession
    hard = usable(models.where(F.col("threshold").isNotNull())).select(*CONFIG, "weights", "intercept", "threshold")
    samples = materialize(samples.select("class_name", "sample_index", "features"))
    rows = []
    try:
        for held, pairs in _comparisons(hard.orderBy(*CONFIG).toLocalIterator(), MODELS_PER_GROUP):
            with small_arrow_batches(spark):
                counts = svm.agreement_counts(samples, _bank(held), pairs, USABLE_DIM)
            for p, (a, b) in enumerate(pairs):
                t, agree = counts.get(p, (0, 0))
                rows.append((*(held[a][c] for c in CONFIG), held[b]["iteration_model"], t, agree, agree / t if t else None))
    finally:
        release(samples)
    return spark.createDataFrame(rows, "class1 string, class2 string, nb_training_data int, iter_a int, iter_b int, "
                                       "test_rows long, n_agree long, agreement double")


def train_svm(samples: DataFrame, class1: str, class2: str = ALL_CLASSES, n: int = DEFAULT_THRESHOLD,
              iterations: int = DEFAULT_ITERATIONS, dim: int = USABLE_DIM) -> DataFrame:
    """Weights of one experiment as (position, weight) rows with the iterations run and N."""
    spark = samples.sparkSession
    e = svm.Experiment(class1, class2, n, iterations)
    m = svm.train_many(samples, [e], dim)[e]
    row = spark.createDataFrame([([float(v) for v in m.weights], m.iterations_run, m.train_rows)],
                                "weights array<double>, iterations_run int, train_rows long")
    return row.select(F.posexplode("weights").alias("position", "weight"), "iterations_run", "train_rows").select(
        F.col("position").cast("int"), "weight", "iterations_run", "train_rows")


# --------------------------------------------------------------------------
# Run-file reports
# --------------------------------------------------------------------------

def request_results(recorded: DataFrame | None) -> DataFrame:
    """The result columns of recorded request runs."""
    cols = ("request_id", "class1", "class2", "nb_training_data", "iteration_model", "reused_model",
            "train_rows", "test_rows", "wrong", "error", "training_duration", "prediction_duration",
            "total_duration")
    return recorded.select(*cols)


def write_run_report(runs: DataFrame, path: str) -> DataFrame:
    """Write the report lines as a text folder without header and return them."""
    report_lines(runs).write.mode("overwrite").text(path)
    return runs.sparkSession.read.text(path)


def convert_run_files(files: DataFrame, path: str) -> DataFrame:
    """Append normalised JSON-lines records of files not converted before; return all written."""
    spark = files.sparkSession
    pending = files
    if has_files(spark, path):
        done = rf.read_runs(spark, path).select("file_name").distinct()
        pending = files.join(done, "file_name", "left_anti")
    rf.write_runs(rf.scan_run_files(pending), path)
    return rf.read_runs(spark, path)


def late_run_files(files: DataFrame, hours: int = 24) -> DataFrame:
    """Files whose run time is over ``hours`` before the newest run time landed strictly earlier.

    The running maximum needs no global sort: landing times are first reduced to one row each,
    every hour of landing looks back within itself, and the hours' own maxima, one small row
    each, carry what landed before.
    """
    meta = files.select("file_name", rf.run_ts_from_name(F.col("file_name")).alias("run_ts"), "landed_at")
    times = meta.groupBy("landed_at").agg(F.max("run_ts").alias("newest")).withColumn("hour", utc_hour(F.col("landed_at")))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    hourly = times.groupBy("hour").agg(F.max("newest").alias("newest")).select(
        "hour", F.max("newest").over(earlier.orderBy("hour")).alias("before"))
    within = F.max("newest").over(earlier.partitionBy("hour").orderBy("landed_at"))
    prior = times.withColumn("within", within).join(hourly, "hour").select(
        "landed_at", F.greatest("before", "within").alias("prior_max_run_ts"))
    lateness = F.unix_micros("prior_max_run_ts") - F.unix_micros("run_ts")
    return (meta.join(prior, "landed_at").where(lateness > hours * 3_600_000_000)
            .select("file_name", "run_ts", "landed_at", "prior_max_run_ts",
                    (F.unix_seconds("prior_max_run_ts") - F.unix_seconds("run_ts")).alias("lateness_seconds")))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw table views.
# --------------------------------------------------------------------------

_COUNTS_SQL = f"""
WITH {REQUEST_CTES_SQL},
configs AS (SELECT DISTINCT class1, class2, nb_training_data FROM runnable),
config_counts AS (
    SELECT c.class1, c.class2, c.nb_training_data,
        count(l.class_name) FILTER (WHERE l.sample_index <= c.nb_training_data) AS train_rows,
        count(l.class_name) FILTER (WHERE l.sample_index > c.nb_training_data) AS test_rows,
        count(l.class_name) FILTER (WHERE l.sample_index <= c.nb_training_data AND l.class_name = c.class1)
            AS train_class1_rows,
        count(l.class_name) FILTER (WHERE l.sample_index > c.nb_training_data AND l.class_name = c.class1)
            AS test_class1_rows
    FROM configs c LEFT JOIN latest l
      ON c.class2 = 'All' OR l.class_name = c.class1 OR l.class_name = c.class2
    GROUP BY c.class1, c.class2, c.nb_training_data
),
by_request AS (
    SELECT r.request_id, k.train_rows, k.test_rows, k.train_class1_rows, k.test_class1_rows
    FROM runnable r JOIN config_counts k USING (class1, class2, nb_training_data)
)
"""

SPLIT_COUNTS_BY_REQUEST_SQL = _COUNTS_SQL + """
SELECT request_id, train_rows, test_rows, train_class1_rows, test_class1_rows FROM by_request
"""

MAJORITY_BASELINE_ERROR_SQL = _COUNTS_SQL + """
SELECT request_id, test_rows,
    CASE WHEN test_rows > 0 THEN test_class1_rows / test_rows END AS rest_error,
    CASE WHEN test_rows > 0 THEN
        CASE WHEN train_class1_rows * 2 >= train_rows THEN (test_rows - test_class1_rows) / test_rows
             ELSE test_class1_rows / test_rows END
    END AS majority_error
FROM by_request
"""

RUN_KEYS_SQL = f"""
WITH {REQUEST_CTES_SQL}
SELECT request_id,
    concat_ws('_', 'model', class1, class2, CAST(nb_training_data AS VARCHAR), CAST(iteration_model AS VARCHAR))
        AS model_key,
    concat_ws('_', class1, class2, strftime(requested_at AT TIME ZONE 'UTC', '%Y%m%d%H%M%S')) || '.json'
        AS single_name,
    concat_ws('_', 'result', class1, class2, CAST(nb_training_data AS VARCHAR), CAST(iteration_model AS VARCHAR),
              strftime(requested_at AT TIME ZONE 'UTC', '%Y%m%d%H%M%S')) || '.json' AS sweep_name
FROM runnable
"""

PENDING_CONFIGS_SQL = f"""
WITH {REQUEST_CTES_SQL},
models AS ({LATEST_MODELS_SQL}),
stored AS (SELECT DISTINCT class1, class2, nb_training_data, iteration_model FROM models WHERE len(weights) = 4096)
SELECT r.class1, r.class2, r.nb_training_data, r.iteration_model, count(*) AS n_requests,
       min(r.requested_at) AS first_requested_at, max(r.requested_at) AS last_requested_at,
       bool_or(r.force) AS any_force,
       bool_or(s.class1 IS NOT NULL) AS has_model
FROM runnable r LEFT JOIN stored s USING (class1, class2, nb_training_data, iteration_model)
GROUP BY r.class1, r.class2, r.nb_training_data, r.iteration_model
"""

_SCORING_CTES_SQL = f"""
WITH {SAMPLE_CTES_SQL},
models AS ({LATEST_MODELS_SQL}),
usable_models AS (SELECT * FROM models WHERE len(weights) = 4096),
chosen AS (SELECT * FROM usable_models ORDER BY saved_at DESC, model_key LIMIT 1),
margins AS (
    SELECT m.class1, m.class2, m.nb_training_data, m.iteration_model, m.threshold, l.class_name, l.sample_index,
           l.sample_index <= m.nb_training_data AS in_train,
           CASE WHEN l.class_name = m.class1 THEN 0.0 ELSE 1.0 END AS label,
           list_inner_product(m.weights, l.features) + m.intercept AS margin
    FROM usable_models m JOIN latest l
      ON m.class2 = 'All' OR l.class_name = m.class1 OR l.class_name = m.class2
),
scored AS (
    SELECT *, CASE WHEN threshold IS NULL THEN margin WHEN margin > threshold THEN 1.0 ELSE 0.0 END AS prediction
    FROM margins
)
"""

PREDICT_MARGINS_SQL = _SCORING_CTES_SQL + """
SELECT s.class_name, s.sample_index, s.label, s.margin, s.prediction
FROM scored s JOIN chosen c USING (class1, class2, nb_training_data, iteration_model)
WHERE NOT s.in_train
"""

CLASSIFY_SAMPLES_SQL = f"""
WITH {SAMPLE_CTES_SQL},
models AS ({LATEST_MODELS_SQL}),
chosen AS (SELECT * FROM models WHERE len(weights) = 4096 ORDER BY saved_at DESC, model_key LIMIT 1),
margins AS (
    SELECT l.class_name, l.sample_index, c.threshold,
           list_inner_product(c.weights, l.features) + c.intercept AS margin
    FROM latest l, chosen c
)
SELECT class_name, sample_index, margin,
       CASE WHEN threshold IS NULL THEN margin WHEN margin > threshold THEN 1.0 ELSE 0.0 END AS prediction
FROM margins
"""

SCORE_STORED_MODELS_SQL = _SCORING_CTES_SQL + """,
tested AS (SELECT * FROM scored WHERE NOT in_train),
counts AS (
    SELECT class1, class2, nb_training_data, iteration_model, count(*) AS test_rows,
           count(*) FILTER (WHERE prediction <> label) AS wrong,
           count(*) FILTER (WHERE label = 0.0) AS class1_rows,
           count(*) FILTER (WHERE label = 0.0 AND prediction <> label) AS class1_wrong
    FROM tested GROUP BY class1, class2, nb_training_data, iteration_model
)
SELECT m.class1, m.class2, m.nb_training_data, m.iteration_model, len(m.weights) = 4096 AS usable,
       CASE WHEN len(m.weights) = 4096 THEN coalesce(c.test_rows, 0) END AS test_rows,
       CASE WHEN len(m.weights) = 4096 THEN coalesce(c.wrong, 0) END AS wrong,
       CASE WHEN len(m.weights) = 4096 THEN coalesce(c.class1_rows, 0) END AS class1_rows,
       CASE WHEN len(m.weights) = 4096 THEN coalesce(c.class1_wrong, 0) END AS class1_wrong,
       CASE WHEN len(m.weights) = 4096 AND c.test_rows > 0 THEN c.wrong / c.test_rows END AS error
FROM models m LEFT JOIN counts c USING (class1, class2, nb_training_data, iteration_model)
"""

HINGE_OBJECTIVE_SQL = _SCORING_CTES_SQL + """,
trained AS (
    SELECT class1, class2, nb_training_data, iteration_model, count(*) AS train_rows,
           avg(greatest(0.0, 1.0 - (2 * label - 1) * margin)) AS mean_hinge
    FROM scored WHERE in_train GROUP BY class1, class2, nb_training_data, iteration_model
)
SELECT m.class1, m.class2, m.nb_training_data, m.iteration_model, coalesce(t.train_rows, 0) AS train_rows,
       t.mean_hinge, 0.005 * list_sum(list_transform(m.weights, lambda w: w * w)) AS l2_term,
       t.mean_hinge + 0.005 * list_sum(list_transform(m.weights, lambda w: w * w)) AS objective
FROM usable_models m LEFT JOIN trained t USING (class1, class2, nb_training_data, iteration_model)
"""

MODEL_AGREEMENT_SQL = _SCORING_CTES_SQL + """,
hard_models AS (SELECT * FROM usable_models WHERE threshold IS NOT NULL),
model_pairs AS (
    SELECT a.class1, a.class2, a.nb_training_data, a.iteration_model AS iter_a, b.iteration_model AS iter_b
    FROM hard_models a JOIN hard_models b
      ON a.class1 = b.class1 AND a.class2 = b.class2 AND a.nb_training_data = b.nb_training_data
     AND a.iteration_model < b.iteration_model
),
tested AS (SELECT * FROM scored WHERE NOT in_train AND threshold IS NOT NULL),
agreeing AS (
    SELECT a.class1, a.class2, a.nb_training_data, a.iteration_model AS iter_a, b.iteration_model AS iter_b,
           count(*) AS test_rows, count(*) FILTER (WHERE a.prediction = b.prediction) AS n_agree
    FROM tested a JOIN tested b
      ON a.class1 = b.class1 AND a.class2 = b.class2 AND a.nb_training_data = b.nb_training_data
     AND a.iteration_model < b.iteration_model AND a.class_name = b.class_name AND a.sample_index = b.sample_index
    GROUP BY 1, 2, 3, 4, 5
)
SELECT p.class1, p.class2, p.nb_training_data, p.iter_a, p.iter_b, coalesce(g.test_rows, 0) AS test_rows,
       coalesce(g.n_agree, 0) AS n_agree, CASE WHEN g.test_rows > 0 THEN g.n_agree / g.test_rows END AS agreement
FROM model_pairs p LEFT JOIN agreeing g USING (class1, class2, nb_training_data, iter_a, iter_b)
"""
