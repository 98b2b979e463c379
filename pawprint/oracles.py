"""Reference SQL (DuckDB dialect) stating what jobs return, by job name.

Each statement reads the raw tables as views named after them
(``feature_lines``, ``image_files``, ``svm_models``, ``run_files``,
``run_requests``) and returns the columns of the job of the same name, with
the same parameter choices (the class with the most samples as target, the
newest usable model for single-model jobs). The statements live beside the
code of their jobs; this module only indexes them. Jobs whose results depend
on training, sketches or measured time have no entry.
"""
from pawprint.operators import samples
from pawprint.plans import report
from pawprint.sources import feature_lines, model_store, run_files

ORACLES: dict[str, str] = {
    "parse_feature_lines": feature_lines.PARSE_FEATURE_LINES_SQL,
    "quarantine_feature_lines": feature_lines.QUARANTINE_FEATURE_LINES_SQL,
    "latest_samples": samples.LATEST_SAMPLES_SQL,
    "ingest_feature_files": samples.LATEST_SAMPLES_SQL,
    "stream_feature_files": samples.LATEST_SAMPLES_SQL,
    "class_sample_counts": samples.CLASS_SAMPLE_COUNTS_SQL,
    "stream_extraction_counts": samples.EXTRACTION_COUNTS_SQL,
    "index_gaps": samples.INDEX_GAPS_SQL,
    "feature_vector_stats": samples.FEATURE_VECTOR_STATS_SQL,
    "class_feature_profile": samples.CLASS_FEATURE_PROFILE_SQL,
    "sample_drift": samples.SAMPLE_DRIFT_SQL,
    "sample_conflicts": samples.SAMPLE_CONFLICTS_SQL,
    "select_classes": samples.SELECT_CLASSES_SQL,
    "binary_labels": samples.BINARY_LABELS_SQL,
    "train_split": samples.TRAIN_SPLIT_SQL,
    "holdout_split": samples.HOLDOUT_SPLIT_SQL,
    "split_counts": samples.SPLIT_COUNTS_SQL,
    "split_counts_by_request": report.SPLIT_COUNTS_BY_REQUEST_SQL,
    "majority_baseline_error": report.MAJORITY_BASELINE_ERROR_SQL,
    "run_keys": report.RUN_KEYS_SQL,
    "pending_configs": report.PENDING_CONFIGS_SQL,
    "predict_margins": report.PREDICT_MARGINS_SQL,
    "classify_samples": report.CLASSIFY_SAMPLES_SQL,
    "score_stored_models": report.SCORE_STORED_MODELS_SQL,
    "hinge_objective": report.HINGE_OBJECTIVE_SQL,
    "model_agreement": report.MODEL_AGREEMENT_SQL,
    "latest_models": model_store.LATEST_MODELS_SQL,
    "first_saved_models": model_store.FIRST_SAVED_MODELS_SQL,
    "load_model": model_store.LOAD_MODEL_SQL,
    "model_weight_summary": model_store.MODEL_WEIGHT_SUMMARY_SQL,
    "top_weight_dimensions": model_store.TOP_WEIGHT_DIMENSIONS_SQL,
    "scan_run_files": run_files.SCAN_RUN_FILES_SQL,
    "convert_run_files": run_files.SCAN_RUN_FILES_SQL,
    "quarantine_run_files": run_files.QUARANTINE_RUN_FILES_SQL,
    "late_run_files": run_files.LATE_RUN_FILES_SQL,
}
