"""Run result files: every layout the experiment scripts have written.

A result file holds one JSON value: a bare record object, or an array of
record objects (indented or on one line). Older files spell two durations
``train_duration`` and ``predict_duration``; newer ones ``training_duration``
and ``prediction_duration``. The time in the file name is the run time.

One strict parser (one complete JSON value, no trailing text, no non-standard
numbers) decides what is readable and rewrites it as plain JSON. Fields are then
read with Spark's VARIANT type, so key order and spelling never matter.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawprint.functions.timestamps import parse_utc

#: Record fields and their Spark types.
RECORD_FIELDS = (
    ("class1", "string"),
    ("class2", "string"),
    ("nb_training_data", "int"),
    ("iteration_model", "int"),
    ("error", "double"),
    ("training_duration", "double"),
    ("prediction_duration", "double"),
    ("total_duration", "double"),
)
#: Older spellings accepted for two duration fields.
SHORT_SPELLINGS = {"training_duration": "train_duration", "prediction_duration": "predict_duration"}

RUN_COLUMNS = ("file_name", "position", "run_ts") + tuple(name for name, _ in RECORD_FIELDS)


def _reject_constant(name: str):
    raise ValueError(f"not a JSON number: {name}")


def _shape(body: str | None) -> str:
    """'empty', 'malformed', 'not_records' or 'records' for one file body."""
    if body is None or body.strip() == "":
        return "empty"
    try:
        value = json.loads(body, parse_constant=_reject_constant)
    except ValueError:
        return "malformed"
    if isinstance(value, dict):
        return "records"
    if isinstance(value, list) and value and all(isinstance(v, dict) for v in value):
        return "records"
    return "not_records"


@F.pandas_udf(T.StringType())
def body_shape(bodies: pd.Series) -> pd.Series:
    """Classify file bodies; see :func:`_shape`."""
    return bodies.map(_shape)


@F.pandas_udf(T.StringType())
def readable_records(bodies: pd.Series) -> pd.Series:
    """The records of readable bodies as plain JSON, with the last value of a repeated key; else null."""
    return bodies.map(lambda body: json.dumps(json.loads(body)) if _shape(body) == "records" else None)


def run_ts_from_name(file_name: Column) -> Column:
    """The 14 digits before the final ``.json`` of a file name, as a UTC timestamp."""
    digits = F.regexp_extract(file_name, r"([0-9]{14})\.json$", 1)
    return F.when(digits != "", parse_utc(digits, "yyyyMMddHHmmss"))


def scan_run_files(files: DataFrame) -> DataFrame:
    """One row per record of every readable file, repeats across files kept.

    ``position`` is the record's place in its array (0 for a bare object);
    ``run_ts`` comes from the file name; the two duration spellings are
    joined, the long one first.
    """
    parsed = (files.select("file_name", F.try_parse_json(readable_records("body")).alias("_v"))
              .where(F.col("_v").isNotNull()))
    as_array = F.when(
        F.schema_of_variant("_v").startswith("ARRAY"),
        F.try_variant_get("_v", "$", "array<variant>"),
    ).otherwise(F.array("_v"))
    records = parsed.select("file_name", F.posexplode(as_array).alias("position", "_r"))

    def field(name: str, kind: str) -> Column:
        value = F.try_variant_get("_r", f"$.{name}", kind)
        if name in SHORT_SPELLINGS:
            value = F.coalesce(value, F.try_variant_get("_r", f"$.{SHORT_SPELLINGS[name]}", kind))
        return value.alias(name)

    return records.select(
        "file_name",
        F.col("position").cast("int").alias("position"),
        run_ts_from_name(F.col("file_name")).alias("run_ts"),
        *[field(name, kind) for name, kind in RECORD_FIELDS],
    )


def quarantine_run_files(files: DataFrame) -> DataFrame:
    """Files that hold no readable record, with 'empty', 'malformed' or 'not_records'."""
    return (
        files.withColumn("reason", body_shape("body"))
        .where(F.col("reason") != "records")
        .select("file_name", "landed_at", "reason")
    )


def write_runs(runs: DataFrame, path: str, mode: str = "append") -> None:
    """Store run records as JSON lines with the long field spellings and run_ts."""
    runs.select(*[c for c in RUN_COLUMNS if c in runs.columns],
                *[c for c in runs.columns if c not in RUN_COLUMNS]).write.mode(mode).json(path)


def run_schema() -> str:
    """DDL schema of stored run records."""
    return ("file_name string, position int, run_ts timestamp, "
            + ", ".join(f"{name} {kind}" for name, kind in RECORD_FIELDS))


def read_runs(spark, path: str, extra: str = "") -> DataFrame:
    """Read run records written by :func:`write_runs`."""
    schema = run_schema() + (", " + extra if extra else "")
    return spark.read.schema(schema).json(path)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over a ``run_files`` view.
# --------------------------------------------------------------------------

#: ``shaped`` classifies each file; ``records`` flattens readable files.
RUN_FILE_CTES_SQL = r"""
typed AS (
    SELECT file_name, body, landed_at,
        CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) END AS kind
    FROM run_files
),
shaped AS (
    SELECT file_name, body, landed_at,
        CASE
            WHEN regexp_full_match(body, '\s*') THEN 'empty'
            WHEN kind IS NULL THEN 'malformed'
            WHEN kind = 'OBJECT' THEN 'records'
            WHEN kind = 'ARRAY' AND json_array_length(CAST(body AS JSON)) > 0
                 AND list_bool_and(list_transform(json_extract(CAST(body AS JSON), '$[*]'),
                                                  lambda x: json_type(x) = 'OBJECT')) THEN 'records'
            ELSE 'not_records'
        END AS shape
    FROM typed
),
lists AS (
    SELECT file_name,
        CASE WHEN json_type(CAST(body AS JSON)) = 'ARRAY' THEN json_extract(CAST(body AS JSON), '$[*]')
             ELSE [CAST(body AS JSON)] END AS recs
    FROM shaped WHERE shape = 'records'
),
records AS (
    SELECT file_name, CAST(i - 1 AS INTEGER) AS position,
        try_strptime(regexp_extract(file_name, '([0-9]{14})\.json$', 1), '%Y%m%d%H%M%S') AS run_ts,
        json_extract_string(recs[i], '$.class1') AS class1,
        json_extract_string(recs[i], '$.class2') AS class2,
        TRY_CAST(json_extract_string(recs[i], '$.nb_training_data') AS INTEGER) AS nb_training_data,
        TRY_CAST(json_extract_string(recs[i], '$.iteration_model') AS INTEGER) AS iteration_model,
        TRY_CAST(json_extract_string(recs[i], '$.error') AS DOUBLE) AS error,
        coalesce(TRY_CAST(json_extract_string(recs[i], '$.training_duration') AS DOUBLE),
                 TRY_CAST(json_extract_string(recs[i], '$.train_duration') AS DOUBLE)) AS training_duration,
        coalesce(TRY_CAST(json_extract_string(recs[i], '$.prediction_duration') AS DOUBLE),
                 TRY_CAST(json_extract_string(recs[i], '$.predict_duration') AS DOUBLE)) AS prediction_duration,
        TRY_CAST(json_extract_string(recs[i], '$.total_duration') AS DOUBLE) AS total_duration
    FROM lists, range(1, len(recs) + 1) AS t(i)
)
"""

SCAN_RUN_FILES_SQL = f"""
WITH {RUN_FILE_CTES_SQL}
SELECT * FROM records
"""

QUARANTINE_RUN_FILES_SQL = f"""
WITH {RUN_FILE_CTES_SQL}
SELECT file_name, landed_at, shape AS reason FROM shaped WHERE shape <> 'records'
"""

LATE_RUN_FILES_SQL = r"""
WITH files AS (
    SELECT file_name, landed_at,
        try_strptime(regexp_extract(file_name, '([0-9]{14})\.json$', 1), '%Y%m%d%H%M%S') AS run_ts
    FROM run_files
),
prior AS (
    SELECT a.file_name, a.run_ts, a.landed_at, max(b.run_ts) AS prior_max_run_ts
    FROM files a LEFT JOIN files b ON b.landed_at < a.landed_at
    GROUP BY a.file_name, a.run_ts, a.landed_at
)
SELECT file_name, run_ts, landed_at, prior_max_run_ts,
       CAST(epoch(prior_max_run_ts) - epoch(run_ts) AS BIGINT) AS lateness_seconds
FROM prior WHERE run_ts < prior_max_run_ts - INTERVAL 24 HOUR
"""


def read_run_files(spark, path: str) -> DataFrame:
    """Read a folder of result files as (file_name, body, landed_at).

    ``file_name`` is the base name, ``landed_at`` the file's modification
    time. Each file is read whole, whatever its layout.
    """
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )
