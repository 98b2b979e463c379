"""Ingest and export jobs for samples and stored models.

The samples table is written keyed by (class_name, sample_index) with
overwrite semantics: Spark commits the whole output at the end of the job, so
a rerun, or a rerun after a stop part-way, leaves exactly one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawprint.operators.samples import latest_samples
from pawprint.sources import feature_lines as fl
from pawprint.sources import model_store as ms

SAMPLE_COLUMNS = ("class_name", "sample_index", "features", "file_path", "written_at", "n_rows")


def ingest_feature_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Validate, quarantine, de-duplicate and write the samples table; return it.

    Writes ``<out_dir>/quarantine`` (invalid non-blank lines with reasons) and
    ``<out_dir>/samples`` (one row per key, sorted within files by key so
    lookups by class prune row groups).
    """
    spark = lines.sparkSession
    fl.quarantine_feature_lines(lines).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    samples = latest_samples(fl.parse_feature_lines(lines)).select(*SAMPLE_COLUMNS)
    (samples.repartition("class_name", "sample_index")
     .sortWithinPartitions("class_name", "sample_index")
     .write.mode("overwrite").parquet(f"{out_dir}/samples"))
    return spark.read.parquet(f"{out_dir}/samples")


def write_feature_files(samples: DataFrame, out_dir: str) -> DataFrame:
    """Write samples as feature-line text files, many lines per file; return the lines."""
    lines = samples.select(
        "class_name", "sample_index",
        fl.feature_line(F.col("class_name"), F.col("sample_index"), F.col("features")).alias("line"))
    lines.select("line").write.mode("overwrite").text(f"{out_dir}/features")
    return lines


def write_first_saved_models(store: DataFrame, out_dir: str) -> DataFrame:
    """Resolve saves with save-if-absent semantics and write the resulting store.

    Saving again under a stored configuration changes nothing: the table is
    the first save of every configuration.
    """
    spark = store.sparkSession
    ms.first_saved_models(store).write.mode("overwrite").parquet(f"{out_dir}/models")
    return spark.read.parquet(f"{out_dir}/models")
