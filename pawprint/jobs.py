"""Named jobs over an experiment store folder: one ``(spark, root)`` function each.

``root`` is a folder holding the raw tables as Parquet (see
:mod:`pawprint.tables`). Jobs that take parameters use the command defaults
(class2 'All', threshold 100, 100 iterations) and pick the rest from the data
by a fixed rule, stated in each docstring, so every job runs on any store.
Jobs that write (ingest, report, model saves, run records) write under a fresh
folder from :func:`pawprint.session.work_dir` and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.operators import photos as photo_ops
from pawprint.operators import runs as run_ops
from pawprint.operators import samples as sample_ops
from pawprint.plans import experiments as exp
from pawprint.plans import archive, extraction, ingest, recognition, report, tuning, upkeep
from pawprint.session import work_dir
from pawprint.sources import feature_lines as fl
from pawprint.sources import model_store as ms
from pawprint.sources import photos as ph
from pawprint.sources import requests as rq
from pawprint.sources import run_files as rf
from pawprint.streaming import jobs as streams
from pawprint.tables import parallelism, read_table, table_path

#: Grid of the sweep jobs: thresholds and iteration counts.
SWEEP_THRESHOLDS = (50, 100, 150)
SWEEP_ITERATIONS = (10, 25, 50)


# --------------------------------------------------------------------------
# Shared inputs
# --------------------------------------------------------------------------

def parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    return fl.parse_feature_lines(read_table(spark, root, "feature_lines", parallelism(spark)))


def samples_of(spark: SparkSession, root: str) -> DataFrame:
    return sample_ops.latest_samples(parsed_lines(spark, root))


def sample_keys(spark: SparkSession, root: str) -> DataFrame:
    """The (class_name, sample_index) keys of latest_samples, without carrying vectors."""
    return parsed_lines(spark, root).select("class_name", "sample_index").distinct()


def sample_versions(spark: SparkSession, root: str) -> DataFrame:
    """Keys of latest_samples with the ``written_at`` of their latest version."""
    return parsed_lines(spark, root).groupBy("class_name", "sample_index").agg(
        F.max("written_at").alias("written_at"))


def scanned_runs(spark: SparkSession, root: str) -> DataFrame:
    return rf.scan_run_files(read_table(spark, root, "run_files"))


def deduped_runs(spark: SparkSession, root: str) -> DataFrame:
    return run_ops.dedupe_runs(scanned_runs(spark, root))


def models_of(spark: SparkSession, root: str) -> DataFrame:
    return ms.latest_models(read_table(spark, root, "svm_models"))


def normalized_requests(spark: SparkSession, root: str) -> DataFrame:
    return rq.normalize_requests(read_table(spark, root, "run_requests"), sample_keys(spark, root))


def largest_class(samples: DataFrame) -> str | None:
    """The class with the most samples (ties: smallest name); the target of parameterised jobs."""
    row = (samples.groupBy("class_name").count()
           .orderBy(F.col("count").desc(), F.col("class_name")).select("class_name").first())
    return row[0] if row else None


def newest_usable_model(models: DataFrame):
    """The usable model saved last (ties: smallest key); the model of single-model jobs."""
    return (ms.usable(models).orderBy(F.col("saved_at").desc(), F.col("model_key"))
            .select(*ms.CONFIG).first())


def _store(spark: SparkSession, root: str, job: str) -> ms.ModelStore:
    return ms.ModelStore(spark, work_dir(spark, job) + "/models", read_table(spark, root, "svm_models"))


def _network(spark: SparkSession, root: str):
    return photo_ops.stored_network(read_table(spark, root, "network_files"))


# --------------------------------------------------------------------------
# Feature lines and samples
# --------------------------------------------------------------------------

def parse_feature_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid feature lines parsed into class, index and vector."""
    return parsed_lines(spark, root)


def quarantine_feature_lines(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank invalid feature lines with the first rule they break."""
    return fl.quarantine_feature_lines(read_table(spark, root, "feature_lines", parallelism(spark)))


def latest_samples(spark: SparkSession, root: str) -> DataFrame:
    """One sample per (class, index): the latest written valid version."""
    return samples_of(spark, root)


def ingest_feature_files(spark: SparkSession, root: str) -> DataFrame:
    """Validate, quarantine and de-duplicate feature lines into a written samples table."""
    return ingest.ingest_feature_lines(read_table(spark, root, "feature_lines", parallelism(spark)),
                                       work_dir(spark, "ingest_feature_files"))


def sample_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Sample keys whose valid versions carry different vectors."""
    return sample_ops.sample_conflicts(parsed_lines(spark, root))


def sample_drift(spark: SparkSession, root: str) -> DataFrame:
    """Distance between the earliest and latest vector of re-extracted samples."""
    return sample_ops.sample_drift(parsed_lines(spark, root))


def write_feature_files(spark: SparkSession, root: str) -> DataFrame:
    """Samples written back as feature-line text files; returns the lines."""
    return ingest.write_feature_files(samples_of(spark, root), work_dir(spark, "write_feature_files"))


def class_sample_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per class: sample count, index range and missing indices."""
    return sample_ops.class_sample_counts(sample_keys(spark, root))


def index_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing sample indices inside each class's range."""
    return sample_ops.index_gaps(sample_keys(spark, root))


def feature_vector_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per sample: non-zeros, norm, largest value and sum of its vector."""
    return sample_ops.feature_vector_stats(samples_of(spark, root))


def class_feature_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per class and position: mean value and non-zero share."""
    return sample_ops.class_feature_profile(samples_of(spark, root))


def feature_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of each class's non-zero feature values."""
    return sample_ops.feature_value_quantiles(samples_of(spark, root))


def approx_distinct_samples(spark: SparkSession, root: str) -> DataFrame:
    """Per class: valid rows and an estimate of distinct sample indices."""
    return sample_ops.approx_distinct_samples(parsed_lines(spark, root))


# --------------------------------------------------------------------------
# Experiment selection and requests
# --------------------------------------------------------------------------

def select_classes(spark: SparkSession, root: str) -> DataFrame:
    """Samples of the one-vs-rest experiment of the largest class."""
    s = sample_keys(spark, root)
    return sample_ops.select_classes(s, largest_class(s)).select("class_name", "sample_index")


def binary_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels of the one-vs-rest experiment of the largest class."""
    s = sample_keys(spark, root)
    return sample_ops.binary_labels(s, largest_class(s)).select("class_name", "sample_index", "label")


def train_split(spark: SparkSession, root: str) -> DataFrame:
    """Training rows of the largest class's one-vs-rest experiment at threshold 100."""
    s = sample_keys(spark, root)
    return sample_ops.train_split(s, largest_class(s)).select("class_name", "sample_index", "label")


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Test rows of the largest class's one-vs-rest experiment at threshold 100."""
    s = sample_keys(spark, root)
    return sample_ops.holdout_split(s, largest_class(s)).select("class_name", "sample_index", "label")


def split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Train and test counts of the largest class's one-vs-rest experiment."""
    s = sample_keys(spark, root)
    return sample_ops.split_counts(s, largest_class(s))


def normalize_requests(spark: SparkSession, root: str) -> DataFrame:
    """Run requests with defaults applied and the first reason each cannot run, kept in two folders."""
    return rq.write_requests(normalized_requests(spark, root), work_dir(spark, "normalize_requests"))


def split_counts_by_request(spark: SparkSession, root: str) -> DataFrame:
    """Train and test counts of every runnable request."""
    return report.split_counts_by_request(rq.runnable(normalized_requests(spark, root)), sample_keys(spark, root))


def majority_baseline_error(spark: SparkSession, root: str) -> DataFrame:
    """Errors of never predicting the target and of the training majority, per request."""
    counts = report.split_counts_by_request(rq.runnable(normalized_requests(spark, root)), sample_keys(spark, root))
    return report.majority_baseline_error(counts)


def run_keys(spark: SparkSession, root: str) -> DataFrame:
    """Model key and result file names of every runnable request."""
    return report.run_keys(rq.runnable(normalized_requests(spark, root)))


def pending_configs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requested configurations and whether a usable model is stored."""
    return report.pending_configs(rq.runnable(normalized_requests(spark, root)), models_of(spark, root))


# --------------------------------------------------------------------------
# Model store
# --------------------------------------------------------------------------

def latest_models(spark: SparkSession, root: str) -> DataFrame:
    """One model per configuration, the latest saved."""
    return models_of(spark, root)


def first_saved_models(spark: SparkSession, root: str) -> DataFrame:
    """One model per configuration, the first saved (save-if-absent)."""
    return ingest.write_first_saved_models(read_table(spark, root, "svm_models"),
                                           work_dir(spark, "first_saved_models"))


def load_model(spark: SparkSession, root: str) -> DataFrame:
    """The stored model of one exact configuration: the newest usable model's."""
    models = models_of(spark, root)
    key = newest_usable_model(models)
    if key is None:
        return models.limit(0)
    return ms.load_model(models, *key)


def model_weight_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per stored model: weight count, norm, non-zeros, extremes and sum."""
    return ms.model_weight_summary(models_of(spark, root))


def top_weight_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """The ten positions of largest absolute weight of each stored model."""
    return ms.top_weight_dimensions(models_of(spark, root))


# --------------------------------------------------------------------------
# Scoring stored models
# --------------------------------------------------------------------------

def predict_margins(spark: SparkSession, root: str) -> DataFrame:
    """Margins and predictions of the newest usable model on its test rows."""
    models = models_of(spark, root)
    return report.predict_with_model(samples_of(spark, root), models, newest_usable_model(models), split="test")


def classify_samples(spark: SparkSession, root: str) -> DataFrame:
    """Bulk inference: every sample scored by the newest usable model."""
    models = models_of(spark, root)
    return report.predict_with_model(samples_of(spark, root), models, newest_usable_model(models), split=None)


def score_stored_models(spark: SparkSession, root: str) -> DataFrame:
    """Held-out error of every stored model, with per-label counts."""
    return report.score_stored_models(models_of(spark, root), samples_of(spark, root))


def model_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of test predictions between models differing only in iteration count."""
    return report.model_agreement(models_of(spark, root), samples_of(spark, root))


def hinge_objective(spark: SparkSession, root: str) -> DataFrame:
    """Training objective (mean hinge loss plus L2 term) of every usable stored model."""
    return report.hinge_objective(models_of(spark, root), samples_of(spark, root))


def margin_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentile of test margins per usable model."""
    return report.margin_quantiles(models_of(spark, root), samples_of(spark, root))


# --------------------------------------------------------------------------
# Training and experiments
# --------------------------------------------------------------------------

def train_svm(spark: SparkSession, root: str) -> DataFrame:
    """Weights of the largest class's one-vs-rest model (threshold 100, 100 iterations)."""
    s = samples_of(spark, root)
    return report.train_svm(s, largest_class(s))


def train_or_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Reuse or train the model of every runnable request, storing new models."""
    return exp.train_or_reuse(rq.runnable(normalized_requests(spark, root)), samples_of(spark, root),
                              _store(spark, root, "train_or_reuse"))


def run_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Single run of the largest class against all others with the command defaults."""
    s = samples_of(spark, root)
    out = work_dir(spark, "run_experiment")
    store = ms.ModelStore(spark, out + "/models", read_table(spark, root, "svm_models"))
    return exp.run_experiment(s, store, largest_class(s), results_path=out + "/results")


def run_requests_batch(spark: SparkSession, root: str) -> DataFrame:
    """Run every runnable request, recording each result and storing new models."""
    out = work_dir(spark, "run_requests_batch")
    store = ms.ModelStore(spark, out + "/models", read_table(spark, root, "svm_models"))
    requests = rq.write_requests(normalized_requests(spark, root), out + "/requests")
    recorded = exp.run_requests_batch(rq.runnable(requests), samples_of(spark, root), store, out + "/results")
    return report.request_results(recorded)


def sweep(spark: SparkSession, root: str) -> DataFrame:
    """Sweep of the largest class against all others over the default grid."""
    s = samples_of(spark, root)
    return exp.sweep(s, largest_class(s), "All", SWEEP_THRESHOLDS, SWEEP_ITERATIONS,
                     work_dir(spark, "sweep") + "/results")


def resume_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Resume the default sweep from the recorded result files, running missing cells."""
    s = samples_of(spark, root)
    return exp.resume_sweep(s, scanned_runs(spark, root), largest_class(s), "All", SWEEP_THRESHOLDS,
                            SWEEP_ITERATIONS, work_dir(spark, "resume_sweep") + "/results")


def one_vs_rest_all_classes(spark: SparkSession, root: str) -> DataFrame:
    """One-vs-rest model of every class at threshold 100 and 100 iterations."""
    return exp.one_vs_rest_all_classes(samples_of(spark, root))


def one_vs_one_all_pairs(spark: SparkSession, root: str) -> DataFrame:
    """One-vs-one model of every ordered class pair at threshold 100 and 100 iterations."""
    return exp.one_vs_one_all_pairs(samples_of(spark, root))


def train_many_configs(spark: SparkSession, root: str) -> DataFrame:
    """Train and score every configuration that a runnable request asks for, without stored models."""
    configs = rq.runnable(normalized_requests(spark, root)).select(*ms.CONFIG).distinct()
    return exp.train_many_configs(samples_of(spark, root), map(tuple, configs.toLocalIterator()))


def recognise_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class that each held-out sample shows, by the one-vs-rest models of all classes."""
    return recognition.recognise_classes(samples_of(spark, root))


def suspect_labels(spark: SparkSession, root: str) -> DataFrame:
    """Samples that look more like another class than like their own."""
    return recognition.suspect_labels(samples_of(spark, root))


def tune_iterations(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated iteration count for the largest class against all others."""
    s = samples_of(spark, root)
    return tuning.tune_iterations(s, largest_class(s), iterations=SWEEP_ITERATIONS)


def sweep_shared_vs_serial(spark: SparkSession, root: str) -> DataFrame:
    """The default sweep's cells trained together and alone, compared."""
    s = samples_of(spark, root)
    return tuning.shared_and_separate_sweeps(s, largest_class(s), "All", SWEEP_THRESHOLDS, SWEEP_ITERATIONS)


def recalibrate_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """A better decision threshold for every stored model, and its effect on test rows."""
    return tuning.recalibrate_thresholds(models_of(spark, root), samples_of(spark, root))


def reproduce_recorded_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded experiment run again on the samples of today, next to its recorded error."""
    return archive.reproduce_runs(deduped_runs(spark, root), samples_of(spark, root))


def retrain_stale_models(spark: SparkSession, root: str) -> DataFrame:
    """Retrain the stored models whose training samples were written after them."""
    return upkeep.retrain_stale_models(_store(spark, root, "retrain_stale_models"), samples_of(spark, root))


# --------------------------------------------------------------------------
# Run files and reports
# --------------------------------------------------------------------------

def scan_run_files(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every readable result file."""
    return scanned_runs(spark, root)


def quarantine_run_files(spark: SparkSession, root: str) -> DataFrame:
    """Result files without readable records, with the reason."""
    return rf.quarantine_run_files(read_table(spark, root, "run_files"))


def dedupe_runs(spark: SparkSession, root: str) -> DataFrame:
    """One record per run; the last recorded wins."""
    return deduped_runs(spark, root)


def run_report(spark: SparkSession, root: str) -> DataFrame:
    """The semicolon report of de-duplicated runs, written as text."""
    return report.write_run_report(deduped_runs(spark, root), work_dir(spark, "run_report"))


def convert_run_files(spark: SparkSession, root: str) -> DataFrame:
    """Readable result files rewritten as normalised JSON lines."""
    return report.convert_run_files(read_table(spark, root, "run_files"), work_dir(spark, "convert_run_files"))


def run_config_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per configuration: runs, errors and total-duration summary."""
    return run_ops.run_config_summary(deduped_runs(spark, root))


def conflicting_run_errors(spark: SparkSession, root: str) -> DataFrame:
    """Configurations recorded with different errors."""
    return run_ops.conflicting_run_errors(deduped_runs(spark, root))


def inferred_model_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Runs probably served by a stored model (training under 30 s)."""
    return run_ops.inferred_model_reuse(deduped_runs(spark, root))


def best_run_per_pair(spark: SparkSession, root: str) -> DataFrame:
    """The lowest-error run of each class pair."""
    return run_ops.best_run_per_pair(deduped_runs(spark, root))


def error_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Errors by (pair, threshold) with one column per iteration count."""
    return run_ops.error_pivot(deduped_runs(spark, root))


def duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate total-duration quantiles per experiment mode."""
    return run_ops.duration_quantiles(deduped_runs(spark, root))


def approx_distinct_runs(spark: SparkSession, root: str) -> DataFrame:
    """Per target class: records and an estimate of distinct runs."""
    return run_ops.approx_distinct_runs(scanned_runs(spark, root))


def late_run_files(spark: SparkSession, root: str) -> DataFrame:
    """Result files that landed over a day after newer runs had landed."""
    return report.late_run_files(read_table(spark, root, "run_files"))


# --------------------------------------------------------------------------
# Photos and extraction
# --------------------------------------------------------------------------

def decode_photos(spark: SparkSession, root: str) -> DataFrame:
    """Every listed photo decoded by its bytes: size, channels and pixels, or not decodable."""
    return ph.decode_photos(read_table(spark, root, "image_files", parallelism(spark)))


def photo_class_index(spark: SparkSession, root: str) -> DataFrame:
    """Class name and sample index of every listed path, as extraction names rows."""
    return ph.photo_class_index(read_table(spark, root, "image_files", parallelism(spark)))


def quarantine_photos(spark: SparkSession, root: str) -> DataFrame:
    """Latest photos that cannot enter extraction, with the first reason."""
    return photo_ops.quarantine_photos(read_table(spark, root, "image_files", parallelism(spark)))


def resize_photos(spark: SparkSession, root: str) -> DataFrame:
    """Usable photos resized to 224 x 224 RGB by nearest neighbour."""
    return photo_ops.resize_photos(read_table(spark, root, "image_files", parallelism(spark)))


def normalize_photos(spark: SparkSession, root: str) -> DataFrame:
    """Resized photos as network input tensors."""
    return photo_ops.normalize_photos(photo_ops.resize_photos(read_table(spark, root, "image_files", parallelism(spark))))


def embed_photos(spark: SparkSession, root: str) -> DataFrame:
    """Usable photos embedded to 4,096 values by the newest stored network."""
    return photo_ops.embed_photos(read_table(spark, root, "image_files", parallelism(spark)),
                                  _network(spark, root))


def extract_features(spark: SparkSession, root: str) -> DataFrame:
    """Whole extraction: decode, resize, normalise, embed and write feature rows."""
    return extraction.extract_features(read_table(spark, root, "image_files", parallelism(spark)),
                                       work_dir(spark, "extract_features"), _network(spark, root))


def extract_uploaded_photos(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded photos of any format embedded by the newest stored network, also written as feature lines."""
    return extraction.extract_uploaded_photos(read_table(spark, root, "photo_uploads", parallelism(spark)),
                                              work_dir(spark, "extract_uploaded_photos"), _network(spark, root))


def photo_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per class: decodable, grey, alpha, non-square and failed photos."""
    return photo_ops.photo_quality_counts(read_table(spark, root, "image_files", parallelism(spark)))


def duplicate_photo_content(spark: SparkSession, root: str) -> DataFrame:
    """Groups of different paths with identical latest bytes."""
    return photo_ops.duplicate_photo_content(read_table(spark, root, "image_files", parallelism(spark)))


def photos_pending_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Usable photos without a sample yet or changed after it; written as the next run's input."""
    return extraction.write_pending(read_table(spark, root, "image_files", parallelism(spark)),
                                    sample_versions(spark, root),
                                    work_dir(spark, "photos_pending_extraction"))


def feature_photo_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per class: samples with and without a photo, and photos without a sample."""
    return photo_ops.feature_photo_coverage(read_table(spark, root, "image_files", parallelism(spark)),
                                            sample_keys(spark, root))


# --------------------------------------------------------------------------
# Streaming
# --------------------------------------------------------------------------

def _stream_of(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = table_path(root, name)
    return streams.stream_parquet(spark, path, spark.read.parquet(path).schema)


def stream_feature_files(spark: SparkSession, root: str) -> DataFrame:
    """Samples table kept by a stream over arriving feature lines."""
    return streams.stream_feature_files(_stream_of(spark, root, "feature_lines"),
                                        work_dir(spark, "stream_feature_files"))


def stream_extraction_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily valid lines and distinct samples per class, kept by a stream."""
    return streams.stream_extraction_counts(_stream_of(spark, root, "feature_lines"),
                                            work_dir(spark, "stream_extraction_counts"))


def stream_run_report(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated runs table kept by a stream over landing result files."""
    return streams.stream_run_report(_stream_of(spark, root, "run_files"), work_dir(spark, "stream_run_report"))


def hourly_run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly records and files per mode, kept by a stream over landing result files."""
    return streams.hourly_run_counts(_stream_of(spark, root, "run_files"), work_dir(spark, "hourly_run_counts"))


def stream_extract_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows appended by a stream that embeds photos as they land."""
    return streams.stream_extract_features(_stream_of(spark, root, "image_files"),
                                           work_dir(spark, "stream_extract_features"), _network(spark, root))
