"""Samples: the de-duplicated, labelled vectors every experiment trains on.

``latest_samples`` resolves the raw parse to one sample per (class, index).
The resolution is a single grouped aggregate with map-side partial
aggregation, so a key repeated millions of times never lands whole in one
task. The experiment operators below are narrow filters and projections over
it, which Catalyst pushes into the scan.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawprint.functions.vectors import l2_norm, nonzero_count, vector_sum
from pawprint.operators.sequence import next_in_group
from pawprint.sources.feature_lines import FEATURE_LINE_CTES_SQL

#: The class2 value that turns an experiment into one-vs-rest.
ALL_CLASSES = "All"
#: Default index threshold and iteration count of an experiment.
DEFAULT_THRESHOLD = 100
DEFAULT_ITERATIONS = 100

KEY = ("class_name", "sample_index")


def latest_samples(parsed: DataFrame) -> DataFrame:
    """One sample per exact (class_name, sample_index): the latest written.

    The winner has the greatest ``written_at``, then the smallest
    ``file_path``, then the smallest ``line_no``; ``n_rows`` counts every valid
    row of the key, repeats included.
    """
    order = F.struct(
        (-F.unix_micros("written_at")).alias("newest_first"),
        F.col("file_path"),
        F.col("line_no"),
    )
    payload = F.struct("features", "file_path", "written_at")
    return (
        parsed.groupBy(*KEY)
        .agg(F.min_by(payload, order).alias("_w"), F.count(F.lit(1)).alias("n_rows"))
        .select(*KEY, "_w.features", "_w.file_path", "_w.written_at", "n_rows")
    )


def select_classes(samples: DataFrame, class1: str, class2: str = ALL_CLASSES) -> DataFrame:
    """Rows an experiment uses: all of them for one-vs-rest, two classes otherwise."""
    if class2 == ALL_CLASSES:
        return samples
    return samples.where(F.col("class_name").isin(class1, class2))


def binary_labels(samples: DataFrame, class1: str, class2: str = ALL_CLASSES) -> DataFrame:
    """Selected rows with ``label`` 0.0 for the target class and 1.0 otherwise."""
    return select_classes(samples, class1, class2).withColumn(
        "label", F.when(F.col("class_name") == F.lit(class1), F.lit(0.0)).otherwise(F.lit(1.0))
    )


def train_split(samples: DataFrame, class1: str, class2: str = ALL_CLASSES,
                n: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Training rows: labelled, selected samples with ``sample_index <= n``."""
    return binary_labels(samples, class1, class2).where(F.col("sample_index") <= F.lit(n))


def holdout_split(samples: DataFrame, class1: str, class2: str = ALL_CLASSES,
                  n: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Test rows: labelled, selected samples with ``sample_index > n``."""
    return binary_labels(samples, class1, class2).where(F.col("sample_index") > F.lit(n))


def split_counts(samples: DataFrame, class1: str, class2: str = ALL_CLASSES,
                 n: int = DEFAULT_THRESHOLD) -> DataFrame:
    """One row counting training and test rows, in total and of the target class."""
    labelled = binary_labels(samples, class1, class2).select("sample_index", "label")
    train = F.col("sample_index") <= F.lit(n)
    target = F.col("label") == 0.0
    return labelled.agg(
        F.count_if(train).alias("train_rows"),
        F.count_if(~train).alias("test_rows"),
        F.count_if(train & target).alias("train_class1_rows"),
        F.count_if(~train & target).alias("test_class1_rows"),
    )


def class_sample_counts(samples: DataFrame) -> DataFrame:
    """Per class: sample count, index range and how many indices it misses."""
    return (
        samples.groupBy("class_name")
        .agg(
            F.count(F.lit(1)).alias("n_samples"),
            F.min("sample_index").alias("min_index"),
            F.max("sample_index").alias("max_index"),
        )
        .withColumn(
            "n_missing",
            (F.col("max_index").cast("bigint") - F.col("min_index") + 1 - F.col("n_samples")),
        )
        .select("class_name", "n_samples", "min_index", "max_index", "n_missing")
    )


def index_gaps(samples: DataFrame) -> DataFrame:
    """Maximal runs of missing indices inside each class's index range.

    Each sample is compared with the next present index of its class. The
    neighbours come from range-partitioned chunks (see
    :func:`pawprint.operators.sequence.next_in_group`), so a hot class is
    spread over many tasks instead of one window partition.
    """
    linked = next_in_group(samples, "class_name", "sample_index")
    return (
        linked.where(F.col("next") - F.col("sample_index") > 1)
        .select(
            "class_name",
            (F.col("sample_index") + 1).alias("gap_start"),
            (F.col("next") - 1).alias("gap_end"),
        )
        .withColumn("gap_length", (F.col("gap_end") - F.col("gap_start") + 1).cast("bigint"))
    )


def feature_vector_stats(samples: DataFrame) -> DataFrame:
    """Per sample: non-zero count, Euclidean norm, largest value and sum."""
    return samples.select(
        *KEY,
        nonzero_count("features").alias("n_nonzero"),
        l2_norm("features").alias("l2_norm"),
        F.array_max("features").alias("max_value"),
        vector_sum("features").alias("value_sum"),
    )


def class_feature_profile(samples: DataFrame) -> DataFrame:
    """Per class and position: mean value and share of samples where it is non-zero.

    One ``Summarizer`` aggregate per class (sum and non-zero count of every
    position) with map-side combining: each task sends one pair of vectors per
    class, whatever the class sizes; positions are exploded only at the end.
    """
    stats = Summarizer.metrics("sum", "numNonZeros", "count").summary(array_to_vector("features"))
    per_class = samples.groupBy("class_name").agg(stats.alias("_s"))
    zipped = F.arrays_zip(vector_to_array("_s.sum").alias("total"), vector_to_array("_s.numNonZeros").alias("nnz"))
    return per_class.select(
        "class_name", F.col("_s.count").alias("n_samples"), F.posexplode(zipped).alias("position", "_v")
    ).select(
        "class_name", F.col("position").cast("int"),
        (F.col("_v.total") / F.col("n_samples")).alias("mean_value"),
        (F.col("_v.nnz") / F.col("n_samples")).alias("nonzero_share"),
        "n_samples",
    )


def feature_value_quantiles(samples: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each class's non-zero values.

    ``percentile_approx`` keeps a bounded sketch per group, with rank error
    at most ``n / accuracy``.
    """
    values = samples.select("class_name", F.explode("features").alias("value")).where(F.col("value") != 0.0)
    return values.groupBy("class_name").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select(
        "class_name", "n_values",
        F.get("_q", 0).alias("q50"), F.get("_q", 1).alias("q90"), F.get("_q", 2).alias("q99"),
    )


def approx_distinct_samples(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact valid row count and a HyperLogLog++ estimate of distinct indices per class."""
    return parsed.groupBy("class_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("sample_index", rsd).alias("approx_distinct"),
    )


def sample_conflicts(parsed: DataFrame) -> DataFrame:
    """Keys whose valid versions carry two or more distinct vectors.

    Vectors are compared exactly. The distinct count is planned as an
    aggregate on (key, vector) first, so the versions of one hot key spread
    over many tasks.
    """
    return (
        parsed.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("features").alias("n_vectors"),
            F.min("written_at").alias("first_written_at"),
            F.max("written_at").alias("last_written_at"),
        )
        .where(F.col("n_vectors") >= 2)
    )


def sample_drift(parsed: DataFrame) -> DataFrame:
    """How far the latest vector of a re-extracted sample moved from the earliest.

    The earliest and latest versions are picked by one aggregate per key, then
    compared position by position.
    """
    newest = F.struct(
        (-F.unix_micros("written_at")).alias("t"), F.col("file_path"), F.col("line_no"))
    oldest = F.struct(F.unix_micros("written_at").alias("t"), F.col("file_path"), F.col("line_no"))
    picked = (
        parsed.groupBy(*KEY)
        .agg(
            F.count_distinct("features").alias("_n_vectors"),
            F.min_by(F.struct("features", "written_at"), oldest).alias("_first"),
            F.min_by(F.struct("features", "written_at"), newest).alias("_last"),
        )
        .where(F.col("_n_vectors") >= 2)
    )
    diffs = F.zip_with("_first.features", "_last.features", lambda a, b: b - a)
    return picked.select(
        *KEY,
        F.col("_first.written_at").alias("first_written_at"),
        F.col("_last.written_at").alias("last_written_at"),
        diffs.alias("_d"),
    ).select(
        *KEY, "first_written_at", "last_written_at",
        F.sqrt(F.aggregate("_d", F.lit(0.0), lambda acc, d: acc + d * d)).alias("l2_distance"),
        F.aggregate("_d", F.lit(0.0), lambda acc, d: F.greatest(acc, F.abs(d))).alias("max_abs_diff"),
        F.size(F.filter("_d", lambda d: d != 0.0)).alias("n_changed"),
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over a ``feature_lines`` view.
# --------------------------------------------------------------------------

#: Adds ``latest`` (one sample per key) and ``target`` (the class with the
#: most samples, ties to the smallest name) to the feature-line expressions.
SAMPLE_CTES_SQL = FEATURE_LINE_CTES_SQL + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY class_name, sample_index
                                 ORDER BY written_at DESC, file_path, line_no) AS rn,
           count(*) OVER (PARTITION BY class_name, sample_index) AS n_rows
    FROM parsed
),
latest AS (
    SELECT class_name, sample_index, features, file_path, written_at, n_rows FROM ranked WHERE rn = 1
),
target AS (
    SELECT class_name AS class1 FROM latest GROUP BY class_name
    ORDER BY count(*) DESC, class_name LIMIT 1
)
"""

LATEST_SAMPLES_SQL = f"""
WITH {SAMPLE_CTES_SQL}
SELECT class_name, sample_index, features, file_path, written_at, n_rows FROM latest
"""

CLASS_SAMPLE_COUNTS_SQL = f"""
WITH {SAMPLE_CTES_SQL}
SELECT class_name, count(*) AS n_samples, min(sample_index) AS min_index, max(sample_index) AS max_index,
       max(sample_index) - min(sample_index) + 1 - count(*) AS n_missing
FROM latest GROUP BY class_name
"""

INDEX_GAPS_SQL = f"""
WITH {SAMPLE_CTES_SQL},
nexts AS (
    SELECT class_name, sample_index,
           lead(sample_index) OVER (PARTITION BY class_name ORDER BY sample_index) AS nxt
    FROM latest
)
SELECT class_name, sample_index + 1 AS gap_start, nxt - 1 AS gap_end,
       CAST(nxt - sample_index - 1 AS BIGINT) AS gap_length
FROM nexts WHERE nxt - sample_index > 1
"""

FEATURE_VECTOR_STATS_SQL = f"""
WITH {SAMPLE_CTES_SQL}
SELECT class_name, sample_index,
       CAST(len(list_filter(features, lambda v: v <> 0)) AS INTEGER) AS n_nonzero,
       sqrt(list_sum(list_transform(features, lambda v: v * v))) AS l2_norm,
       list_max(features) AS max_value,
       list_sum(features) AS value_sum
FROM latest
"""

SAMPLE_CONFLICTS_SQL = f"""
WITH {SAMPLE_CTES_SQL}
SELECT class_name, sample_index, count(*) AS n_rows, count(DISTINCT features) AS n_vectors,
       min(written_at) AS first_written_at, max(written_at) AS last_written_at
FROM parsed GROUP BY class_name, sample_index HAVING count(DISTINCT features) >= 2
"""

SELECT_CLASSES_SQL = f"""
WITH {SAMPLE_CTES_SQL}
SELECT class_name, sample_index FROM latest
"""

BINARY_LABELS_SQL = f"""
WITH {SAMPLE_CTES_SQL}
SELECT class_name, sample_index, CASE WHEN class_name = (SELECT class1 FROM target) THEN 0.0 ELSE 1.0 END AS label
FROM latest
"""

TRAIN_SPLIT_SQL = f"""
WITH {SAMPLE_CTES_SQL}
SELECT class_name, sample_index, CASE WHEN class_name = (SELECT class1 FROM target) THEN 0.0 ELSE 1.0 END AS label
FROM latest WHERE sample_index <= 100
"""

HOLDOUT_SPLIT_SQL = f"""
WITH {SAMPLE_CTES_SQL}
SELECT class_name, sample_index, CASE WHEN class_name = (SELECT class1 FROM target) THEN 0.0 ELSE 1.0 END AS label
FROM latest WHERE sample_index > 100
"""

SPLIT_COUNTS_SQL = f"""
WITH {SAMPLE_CTES_SQL}
SELECT count(*) FILTER (WHERE sample_index <= 100) AS train_rows,
       count(*) FILTER (WHERE sample_index > 100) AS test_rows,
       count(*) FILTER (WHERE sample_index <= 100 AND class_name = (SELECT class1 FROM target)) AS train_class1_rows,
       count(*) FILTER (WHERE sample_index > 100 AND class_name = (SELECT class1 FROM target)) AS test_class1_rows
FROM latest
"""

APPROX_DISTINCT_SAMPLES_EXACT_SQL = f"""
WITH {SAMPLE_CTES_SQL}
SELECT class_name, count(*) AS n_rows, count(DISTINCT sample_index) AS approx_distinct
FROM parsed GROUP BY class_name
"""

EXTRACTION_COUNTS_SQL = f"""
WITH {SAMPLE_CTES_SQL}
SELECT CAST(written_at AT TIME ZONE 'UTC' AS DATE) AS day, class_name, count(*) AS n_lines,
       count(DISTINCT sample_index) AS n_samples
FROM parsed GROUP BY 1, 2
"""

CLASS_FEATURE_PROFILE_SQL = f"""
WITH {SAMPLE_CTES_SQL},
exploded AS (
    SELECT class_name, CAST(i - 1 AS INTEGER) AS position, features[i] AS v
    FROM latest, range(1, len(features) + 1) AS t(i)
)
SELECT class_name, position, avg(v) AS mean_value,
       count(*) FILTER (WHERE v <> 0) / count(*) AS nonzero_share, count(*) AS n_samples
FROM exploded GROUP BY class_name, position
"""

SAMPLE_DRIFT_SQL = f"""
WITH {SAMPLE_CTES_SQL},
changed AS (
    SELECT class_name, sample_index FROM parsed GROUP BY class_name, sample_index
    HAVING count(DISTINCT features) >= 2
),
ordered AS (
    SELECT p.*,
        row_number() OVER (PARTITION BY p.class_name, p.sample_index
                           ORDER BY p.written_at, p.file_path, p.line_no) AS from_first,
        row_number() OVER (PARTITION BY p.class_name, p.sample_index
                           ORDER BY p.written_at DESC, p.file_path, p.line_no) AS from_last
    FROM parsed p JOIN changed USING (class_name, sample_index)
),
pairs AS (
    SELECT f.class_name, f.sample_index, f.written_at AS first_written_at, l.written_at AS last_written_at,
           list_transform(range(1, len(f.features) + 1), lambda i: l.features[i] - f.features[i]) AS d
    FROM ordered f JOIN ordered l USING (class_name, sample_index)
    WHERE f.from_first = 1 AND l.from_last = 1
)
SELECT class_name, sample_index, first_written_at, last_written_at,
       sqrt(list_sum(list_transform(d, lambda x: x * x))) AS l2_distance,
       list_max(list_transform(d, lambda x: abs(x))) AS max_abs_diff,
       CAST(len(list_filter(d, lambda x: x <> 0)) AS INTEGER) AS n_changed
FROM pairs
"""
