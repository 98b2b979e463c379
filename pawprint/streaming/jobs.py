"""Structured Streaming versions of the ingest, extraction and report jobs.

Each job reads arriving Parquet files with ``readStream`` and handles every
micro-batch in ``foreachBatch``. Samples and runs are stored as tables that each
batch updates by key. Counts and photo features write the batch's own result
under a folder named by the batch id, which a replay overwrites, and add the
folders up when they are read; quarantined rows are kept the same way. Results
equal those of the batch jobs whatever the arrival order or batch sizes. The
checkpoint folder keeps the source progress, so a restart neither loses nor
repeats input.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.functions.timestamps import utc_date, utc_hour
from pawprint.operators import runs as run_ops
from pawprint.operators.photos import embed_photos
from pawprint.operators.samples import KEY
from pawprint.session import has_files
from pawprint.sources import feature_lines as fl
from pawprint.sources import run_files as rf
from pawprint.streaming.upserts import UpsertTable


def stream_parquet(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A stream over Parquet files landing in a folder (or one named file)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def _run(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _batch_path(out_dir: str, part: str, batch_id: int) -> str:
    return f"{out_dir}/{part}/batch={batch_id}"


def _read_parts(spark: SparkSession, out_dir: str, part: str) -> DataFrame | None:
    path = f"{out_dir}/{part}"
    return spark.read.parquet(path) if has_files(spark, path) else None


# --------------------------------------------------------------------------
# Feature lines -> samples table
# --------------------------------------------------------------------------

def _newest_first():
    return F.struct((-F.unix_micros("written_at")).alias("t"), F.col("file_path"), F.col("line_no"))


SAMPLES = ("class_name string, sample_index int, features array<double>, file_path string, written_at timestamp, "
           "line_no int, n_rows bigint")


def _fold_samples(rows: DataFrame) -> DataFrame:
    """One row per sample: the newest version wins, row counts add up.

    The winner's line number is kept, so ties across batches resolve as in the batch job.
    """
    payload = ("features", "file_path", "written_at", "line_no")
    return rows.groupBy(*KEY).agg(
        F.min_by(F.struct(*payload), _newest_first()).alias("_w"), F.sum("n_rows").alias("n_rows")
    ).select(*KEY, *(f"_w.{c}" for c in payload), "n_rows")


def samples_table(spark: SparkSession, out_dir: str) -> UpsertTable:
    """The samples table that :func:`stream_feature_files` keeps under ``out_dir``."""
    return UpsertTable(spark, f"{out_dir}/samples", KEY, _fold_samples)


def stream_feature_files(lines: DataFrame, out_dir: str) -> DataFrame:
    """Upsert arriving feature lines into the samples table; returns the table."""
    table = samples_table(lines.sparkSession, out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fl.quarantine_feature_lines(batch).write.mode("overwrite").parquet(
            _batch_path(out_dir, "quarantine", batch_id))
        table.upsert(fl.parse_feature_lines(batch).withColumn("n_rows", F.lit(1).cast("bigint")), batch_id)

    _run(lines, handle, f"{out_dir}/_checkpoint")
    return table.read(SAMPLES).drop("line_no")


def stream_extraction_counts(lines: DataFrame, out_dir: str) -> DataFrame:
    """Valid lines and distinct samples per UTC day of writing and class, over a stream."""
    spark = lines.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = fl.parse_feature_lines(batch)
        (parsed.groupBy(utc_date(F.col("written_at")).alias("day"), "class_name", "sample_index")
         .agg(F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").parquet(_batch_path(out_dir, "changes", batch_id)))

    _run(lines, handle, f"{out_dir}/_checkpoint")
    changes = _read_parts(spark, out_dir, "changes")
    if changes is None:
        return spark.createDataFrame([], "day date, class_name string, n_lines bigint, n_samples bigint")
    per_sample = changes.groupBy("day", "class_name", "sample_index").agg(F.sum("n").alias("n"))
    return per_sample.groupBy("day", "class_name").agg(
        F.sum("n").cast("bigint").alias("n_lines"), F.count(F.lit(1)).alias("n_samples"))


# --------------------------------------------------------------------------
# Run files -> runs table
# --------------------------------------------------------------------------

RUNS = ("class1 string, class2 string, nb_training_data int, error double, iteration_model int, training_duration double, "
        "prediction_duration double, total_duration double, run_ts timestamp, file_name string, position int")


def runs_table(spark: SparkSession, out_dir: str) -> UpsertTable:
    """The table of de-duplicated runs that :func:`stream_run_report` keeps under ``out_dir``."""
    return UpsertTable(spark, f"{out_dir}/runs", run_ops.RUN_KEY, run_ops.dedupe_runs)


def stream_run_report(files: DataFrame, out_dir: str) -> DataFrame:
    """Upsert records of arriving result files into the de-duplicated runs table; returns the table."""
    table = runs_table(files.sparkSession, out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rf.quarantine_run_files(batch).write.mode("overwrite").parquet(
            _batch_path(out_dir, "quarantine", batch_id))
        table.upsert(rf.scan_run_files(batch), batch_id)

    _run(files, handle, f"{out_dir}/_checkpoint")
    return table.read(RUNS)


def hourly_run_counts(files: DataFrame, out_dir: str) -> DataFrame:
    """Records and distinct files per hour of run time and mode, over a stream."""
    spark = files.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = rf.scan_run_files(batch).where(F.col("run_ts").isNotNull())
        (records.groupBy(utc_hour(F.col("run_ts")).alias("window_start"),
                         run_ops.mode_of(F.col("class2")).alias("mode"), "file_name")
         .agg(F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").parquet(_batch_path(out_dir, "changes", batch_id)))

    _run(files, handle, f"{out_dir}/_checkpoint")
    changes = _read_parts(spark, out_dir, "changes")
    if changes is None:
        return spark.createDataFrame([], "window_start timestamp, mode string, n_records bigint, n_files bigint")
    per_file = changes.groupBy("window_start", "mode", "file_name").agg(F.sum("n").alias("n"))
    return per_file.groupBy("window_start", "mode").agg(
        F.sum("n").cast("bigint").alias("n_records"), F.count(F.lit(1)).alias("n_files"))


# --------------------------------------------------------------------------
# Photos -> feature rows
# --------------------------------------------------------------------------

def stream_extract_features(photos: DataFrame, out_dir: str, model_factory) -> DataFrame:
    """Embed photos as they land, skipping paths whose current or a newer version is already embedded."""
    spark = photos.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        done = _read_parts(spark, out_dir, "features")
        fresh = batch
        if done is not None:
            # A version is skipped when the same or a newer one of its path is already embedded.
            # A replayed batch must not take its own earlier output for work already done.
            newest = done.where(F.col("batch") != batch_id).groupBy("path").agg(F.max("modified_at").alias("_embedded_at"))
            fresh = (batch.join(newest, "path", "left")
                     .where(F.col("_embedded_at").isNull() | (F.col("modified_at") > F.col("_embedded_at")))
                     .drop("_embedded_at"))
        embed_photos(fresh, model_factory).write.mode("overwrite").parquet(
            _batch_path(out_dir, "features", batch_id))

    _run(photos, handle, f"{out_dir}/_checkpoint")
    done = _read_parts(spark, out_dir, "features")
    if done is None:
        return spark.createDataFrame([], "path string, modified_at timestamp, class_name string, "
                                         "sample_index int, features array<double>")
    return done.drop("batch")
