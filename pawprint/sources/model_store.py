"""The model store: linear models saved under their experiment configuration.

A configuration is (class1, class2, nb_training_data, iteration_model),
always compared column by column: the ``model_<c1>_<c2>_<n>_<i>`` key string
is ambiguous because class names contain ``_``. The store is append-only;
resolving it picks one row per configuration, either the latest save (a
forced retrain replaces the model) or the first (save-if-absent semantics).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.functions.vectors import l2_norm, nonzero_count, vector_sum
from pawprint.session import child_folders, create_file, has_files, path_exists

CONFIG = ("class1", "class2", "nb_training_data", "iteration_model")
MODEL_COLUMNS = ("model_key", "weights", "intercept", "threshold", "saved_at")
STORE_SCHEMA = ("model_key string, class1 string, class2 string, nb_training_data int, "
                "iteration_model int, weights array<double>, intercept double, threshold double, "
                "saved_at timestamp")
#: Number of weights a model must have to score feature vectors.
USABLE_DIM = 4096


def model_key(class1: Column, class2: Column, n: Column, iterations: Column) -> Column:
    """``model_<class1>_<class2>_<n>_<iterations>`` with plain decimal numbers."""
    return F.concat_ws("_", F.lit("model"), class1, class2, n.cast("string"), iterations.cast("string"))


def _resolve(store: DataFrame, newest: bool) -> DataFrame:
    stamp = F.unix_micros("saved_at")
    order = F.struct((stamp if newest else -stamp).alias("t"), F.col("model_key"))
    payload = F.struct(*MODEL_COLUMNS)
    return (
        store.groupBy(*CONFIG)
        .agg(F.max_by(payload, order).alias("_m"), F.count(F.lit(1)).alias("n_saves"))
        .select(*CONFIG, *[F.col(f"_m.{c}").alias(c) for c in MODEL_COLUMNS], "n_saves")
    )


def latest_models(store: DataFrame) -> DataFrame:
    """One model per configuration: the greatest ``saved_at`` wins."""
    return _resolve(store, newest=True)


def first_saved_models(store: DataFrame) -> DataFrame:
    """One model per configuration: the least ``saved_at`` stays."""
    return _resolve(store, newest=False)


def load_model(models: DataFrame, class1: str, class2: str, nb_training_data: int,
               iteration_model: int) -> DataFrame:
    """The resolved model of one exact configuration, or no row."""
    return models.where(
        (F.col("class1") == F.lit(class1)) & (F.col("class2") == F.lit(class2))
        & (F.col("nb_training_data") == F.lit(nb_training_data))
        & (F.col("iteration_model") == F.lit(iteration_model))
    )


def usable(models: DataFrame, dim: int = USABLE_DIM) -> DataFrame:
    """Models whose weights fit the feature vectors."""
    return models.where(F.size("weights") == dim)


def model_groups(models: DataFrame, size: int, dim: int = USABLE_DIM, more: tuple[str, ...] = ()) -> Iterator[list]:
    """Usable models (configuration, weights, intercept, threshold and ``more``) on the driver, ``size`` at a time."""
    group = []
    for row in usable(models, dim).select(*CONFIG, "weights", "intercept", "threshold", *more).toLocalIterator():
        group.append(row)
        if len(group) == size:
            yield group
            group = []
    if group:
        yield group


def model_weight_summary(models: DataFrame) -> DataFrame:
    """Per configuration: weight count, norm, non-zeros, extremes and sum."""
    return models.select(
        *CONFIG,
        F.size("weights").alias("n_weights"),
        l2_norm("weights").alias("l2_norm"),
        nonzero_count("weights").alias("n_nonzero"),
        F.array_min("weights").alias("min_weight"),
        F.array_max("weights").alias("max_weight"),
        vector_sum("weights").alias("weight_sum"),
    )


def top_weight_dimensions(models: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` positions of largest absolute weight per model, signed weights kept.

    Ranking happens inside each model's own array (sort of (|w|, position)
    structs), so no shuffle is needed.
    """
    ranked = F.slice(
        F.array_sort(
            F.transform("weights", lambda w, i: F.struct((-F.abs(w)).alias("a"), i.alias("position"),
                                                         w.alias("weight")))
        ),
        1, k,
    )
    return (
        models.select(*CONFIG, F.posexplode(ranked).alias("_r", "_t"))
        .select(*CONFIG, (F.col("_r") + 1).cast("int").alias("rank"),
                F.col("_t.position").cast("int").alias("position"), F.col("_t.weight").alias("weight"))
    )


#: Marks a version of a store whose models are all there.
COMPLETE = "_COMPLETE"


class ModelStore:
    """An append-only model store: a read-only base table plus saved models.

    ``base`` is the existing store table (may be None); new saves are appended
    as Parquet under ``path``. Models that belong together are saved as a
    :meth:`version`, which readers see as a whole or not at all. Reading unions
    everything.
    """

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = base

    def read(self) -> DataFrame:
        parts = []
        if self.base is not None:
            parts.append(self.base.select(*[F.col(c) for c in
                                            ("model_key",) + CONFIG + MODEL_COLUMNS[1:]]))
        saved = [self.path] if has_files(self.spark, self.path) else []
        saved += [v for v in child_folders(self.spark, f"{self.path}-versions")
                  if path_exists(self.spark, f"{v}/{COMPLETE}") and has_files(self.spark, v)]
        parts += [self.spark.read.schema(STORE_SCHEMA).parquet(folder) for folder in saved]
        if not parts:
            return self.spark.createDataFrame([], STORE_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def latest(self) -> DataFrame:
        return latest_models(self.read())

    def usable_configs(self, dim: int = USABLE_DIM) -> DataFrame:
        """Configurations whose latest save has ``dim`` weights (weights are not carried)."""
        stamp = F.struct(F.unix_micros("saved_at"), F.col("model_key"))
        return (self.read().groupBy(*CONFIG).agg(F.max_by(F.size("weights"), stamp).alias("_n"))
                .where(F.col("_n") == dim).select(*CONFIG))

    @contextmanager
    def version(self) -> Iterator[str]:
        """A folder for saves that replace older models together, when the block ends without an error.

        Until then, and after a stop inside the block, readers find the store as it was.
        """
        folder = f"{self.path}-versions/{uuid.uuid4().hex}"
        yield folder
        create_file(self.spark, f"{folder}/{COMPLETE}")

    def save(self, models: DataFrame, folder: str | None = None) -> None:
        """Append models with class1, class2, nb_training_data, iteration_model, weights, intercept and threshold.

        The key is added, and the save time where ``models`` has no saved_at. ``folder`` is that
        of a :meth:`version`.
        """
        saved_at = F.col("saved_at") if "saved_at" in models.columns else F.current_timestamp()
        out = models.select(
            model_key(F.col("class1"), F.col("class2"), F.col("nb_training_data"),
                      F.col("iteration_model")).alias("model_key"),
            *CONFIG, "weights", "intercept", "threshold", saved_at.alias("saved_at"),
        )
        out.write.mode("append").parquet(folder or self.path)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over an ``svm_models`` view.
# --------------------------------------------------------------------------

_RESOLVED_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY class1, class2, nb_training_data, iteration_model
                                 ORDER BY saved_at {direction}, model_key) AS rn,
           count(*) OVER (PARTITION BY class1, class2, nb_training_data, iteration_model) AS n_saves
    FROM svm_models
)
SELECT class1, class2, nb_training_data, iteration_model, model_key, weights, intercept, threshold, saved_at,
       n_saves
FROM ranked WHERE rn = 1
"""

LATEST_MODELS_SQL = _RESOLVED_SQL.format(direction="DESC")
FIRST_SAVED_MODELS_SQL = _RESOLVED_SQL.format(direction="ASC")

MODEL_WEIGHT_SUMMARY_SQL = f"""
WITH latest AS ({LATEST_MODELS_SQL})
SELECT class1, class2, nb_training_data, iteration_model, CAST(len(weights) AS INTEGER) AS n_weights,
       sqrt(list_sum(list_transform(weights, lambda w: w * w))) AS l2_norm,
       CAST(len(list_filter(weights, lambda w: w <> 0)) AS INTEGER) AS n_nonzero,
       list_min(weights) AS min_weight, list_max(weights) AS max_weight, list_sum(weights) AS weight_sum
FROM latest
"""

TOP_WEIGHT_DIMENSIONS_SQL = f"""
WITH latest AS ({LATEST_MODELS_SQL}),
exploded AS (
    SELECT class1, class2, nb_training_data, iteration_model, CAST(i - 1 AS INTEGER) AS position, weights[i] AS weight
    FROM latest, range(1, len(weights) + 1) AS t(i)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY class1, class2, nb_training_data, iteration_model
                                 ORDER BY abs(weight) DESC, position) AS rnk
    FROM exploded
)
SELECT class1, class2, nb_training_data, iteration_model, CAST(rnk AS INTEGER) AS rank, position, weight
FROM ranked WHERE rnk <= 10
"""

LOAD_MODEL_SQL = f"""
WITH latest AS ({LATEST_MODELS_SQL}),
chosen AS (
    SELECT class1, class2, nb_training_data, iteration_model FROM latest WHERE len(weights) = 4096
    ORDER BY saved_at DESC, model_key LIMIT 1
)
SELECT latest.* FROM latest JOIN chosen USING (class1, class2, nb_training_data, iteration_model)
"""


def read_saved_models(spark: SparkSession, path: str, known_classes: DataFrame) -> DataFrame:
    """Import models saved in MLlib's SVMModel layout: ``<path>/model_<c1>_<c2>_<n>_<i>/data``.

    The directory name is the only record of the configuration, and it is
    ambiguous because class names contain ``_``. Every split of ``<c1>_<c2>``
    at an underscore is tried; a split counts when class1 is a known class and
    class2 is ``All`` or a known class. ``known_classes`` has a ``class_name``
    column (for example the sample keys). Directories with no or several
    matching splits keep null classes and ``key_resolved`` false. Returns the
    store columns plus ``key_resolved``; ``saved_at`` is the file time.
    """
    from pyspark.ml.functions import vector_to_array

    data = spark.read.parquet(f"{path.rstrip('/')}/model_*/data").select(
        F.regexp_extract(F.col("_metadata.file_path"), r"/(model_[^/]+)/data/", 1).alias("model_key"),
        vector_to_array("weights").alias("weights"), "intercept", "threshold",
        F.col("_metadata.file_modification_time").alias("saved_at"))
    parts = F.regexp_extract("model_key", r"^model_(.+)_(-?[0-9]+)_(-?[0-9]+)$", 1)
    keyed = data.select(
        "*", parts.alias("_pair"),
        F.regexp_extract("model_key", r"_(-?[0-9]+)_(-?[0-9]+)$", 1).try_cast("int").alias("nb_training_data"),
        F.regexp_extract("model_key", r"_(-?[0-9]+)$", 1).try_cast("int").alias("iteration_model"))
    cuts = F.filter(F.sequence(F.lit(2), F.greatest(F.length("_pair") - 1, F.lit(2))),
                    lambda i: F.substring("_pair", i, 1) == F.lit("_"))
    splits = keyed.select("model_key", F.explode(cuts).alias("_i"), "_pair").select(
        "model_key", F.expr("substring(_pair, 1, _i - 1)").alias("_c1"), F.expr("substring(_pair, _i + 1)").alias("_c2"))
    known = known_classes.select(F.col("class_name").alias("_k")).distinct()
    matched = (splits.join(known.withColumnRenamed("_k", "_c1"), "_c1")
               .join(known.withColumnRenamed("_k", "_c2").unionByName(
                   known.sparkSession.createDataFrame([("All",)], "_c2 string")), "_c2"))
    unique = matched.groupBy("model_key").agg(
        F.count(F.lit(1)).alias("_n"), F.first("_c1").alias("_c1"), F.first("_c2").alias("_c2"))
    resolved = keyed.join(unique, "model_key", "left").withColumn("key_resolved", F.coalesce(F.col("_n") == 1, F.lit(False)))
    return resolved.select(
        "model_key",
        F.when(F.col("key_resolved"), F.col("_c1")).alias("class1"),
        F.when(F.col("key_resolved"), F.col("_c2")).alias("class2"),
        "nb_training_data", "iteration_model", "weights", "intercept", "threshold", "saved_at", "key_resolved")
