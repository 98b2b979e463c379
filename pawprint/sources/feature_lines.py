"""Feature lines: the raw text form of one sample.

A line is ``class, index, f1, ..., f4096``: fields separated by a comma and one
space. The class and index inside the line are authoritative, never the path of
the file the line came from. Validation is one pass of built-in expressions, so
parsing stays inside the JVM and is split across the scan's partitions.

Rules, checked in this order:

``field_count``  the line does not split into exactly 4,098 fields
``empty_class``  field 0 is empty (it is taken exactly: no trimming)
``bad_index``    field 1 is not a decimal int (optional sign, no point,
                 exponent or letters; white space around it is ignored)
``bad_value``    some value is not a finite decimal number, plain or with
                 exponent (white space around it is ignored)

A line that is empty or only white space is blank: neither valid nor listed in
the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Length of a feature vector produced by the extraction network.
FEATURE_DIM = 4096
#: Separator between the fields of a line.
SEPARATOR = ", "
#: A decimal int with optional sign and surrounding white space.
INDEX_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
#: Characters a run of valid values may contain: digits, sign, point,
#: exponent marker, the separator and white space.
VALUES_ALPHABET = r"^[0-9eE+.,\s-]*$"
#: A blank line: empty or only white space.
BLANK_PATTERN = r"^\s*$"

LINE_COLUMNS = ("file_path", "line_no", "written_at")


def _checked(lines: DataFrame, dim: int) -> DataFrame:
    """Split each line once and attach the reason it fails, null when valid.

    A value is valid when it is a finite decimal number, plain or with
    exponent, with optional white space around it. This is checked without a
    per-value regular expression: the text after the first two fields may only
    hold digits, signs, points, exponent markers, separators and white space,
    and within that alphabet a value is a decimal number exactly when the
    double cast accepts it (that cast refuses empty text, a lone sign or
    point, and misplaced signs or markers). Overflow to infinity is refused
    afterwards.
    """
    fields = F.col("_fields")
    values = F.col("_values")
    tail_start = F.length(F.get(fields, 0)) + F.length(F.get(fields, 1)) + 5
    tail_ok = F.substring(F.col("line"), tail_start, 1 << 30).rlike(VALUES_ALPHABET)
    finite_ok = (
        (F.size(F.array_compact(values)) == dim)
        & (F.array_max(values) < F.lit(float("inf")))
        & (F.array_min(values) > F.lit(float("-inf")))
    )
    index_text = F.get(fields, 1)
    index = index_text.try_cast("int")
    reason = (
        F.when(F.col("_n_fields") != dim + 2, F.lit("field_count"))
        .when(F.get(fields, 0) == "", F.lit("empty_class"))
        .when(~index_text.rlike(INDEX_PATTERN) | index.isNull(), F.lit("bad_index"))
        .when(~tail_ok | ~finite_ok, F.lit("bad_value"))
    )
    # The split and the cast are pinned behind one-row generators so that the
    # filters on ``reason`` do not get re-expanded into many copies of them.
    split_once = (
        lines.where(~F.col("line").rlike(BLANK_PATTERN))
        .select("*", F.inline(F.array(F.struct(F.split(F.col("line"), SEPARATOR, -1).alias("_fields")))))
        .withColumn("_n_fields", F.size("_fields"))
    )
    cast_once = split_once.select("*", F.inline(F.array(F.struct(
        F.when(F.col("_n_fields") == dim + 2, F.slice(fields, 3, dim).try_cast("array<double>")).alias("_values")
    ))))
    return cast_once.withColumn("reason", reason)


def parse_feature_lines(lines: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    """Valid lines as samples: one row per valid input row, repeats kept.

    Columns: file_path, line_no, written_at, class_name, sample_index, features.
    """
    checked = _checked(lines, dim)
    return checked.where(F.col("reason").isNull()).select(
        *LINE_COLUMNS,
        F.get(F.col("_fields"), 0).alias("class_name"),
        F.get(F.col("_fields"), 1).try_cast("int").alias("sample_index"),
        F.col("_values").alias("features"),
    )


def quarantine_feature_lines(lines: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    """Non-blank invalid lines with the first rule each breaks.

    Columns: file_path, line_no, written_at, n_fields, reason.
    """
    checked = _checked(lines, dim)
    return checked.where(F.col("reason").isNotNull()).select(
        *LINE_COLUMNS,
        F.col("_n_fields").cast("int").alias("n_fields"),
        "reason",
    )


def feature_line(class_name: Column, sample_index: Column, features: Column) -> Column:
    """Render a sample as a feature line that parses back to the same values.

    Values are written with Spark's double-to-text cast, which prints the
    shortest digits that read back as the same double.
    """
    return F.concat_ws(
        SEPARATOR,
        class_name,
        sample_index.cast("string"),
        F.array_join(F.transform(features, lambda v: v.cast("string")), SEPARATOR),
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over a ``feature_lines`` view, stating the same rules.
# --------------------------------------------------------------------------

#: Common table expressions: ``checked`` (non-blank lines with their first
#: failing rule) and ``parsed`` (valid lines as samples).
FEATURE_LINE_CTES_SQL = r"""
nonblank AS (
    SELECT file_path, line_no, written_at, line, string_split(line, ', ') AS f
    FROM feature_lines
    WHERE NOT regexp_full_match(line, '\s*')
),
checked AS (
    SELECT file_path, line_no, written_at, f, CAST(len(f) AS INTEGER) AS n_fields,
        CASE
            WHEN len(f) <> 4098 THEN 'field_count'
            WHEN f[1] = '' THEN 'empty_class'
            WHEN NOT regexp_full_match(f[2], '\s*[+-]?[0-9]+\s*')
                 OR TRY_CAST(trim(f[2], E' \t\r\n\f\v') AS INTEGER) IS NULL THEN 'bad_index'
            WHEN NOT list_bool_and(list_transform(f[3:], lambda x: regexp_full_match(
                     x, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))) THEN 'bad_value'
            WHEN NOT list_bool_and(list_transform(f[3:], lambda x: coalesce(
                     isfinite(TRY_CAST(trim(x, E' \t\r\n\f\v') AS DOUBLE)), false))) THEN 'bad_value'
        END AS reason
    FROM nonblank
),
parsed AS (
    SELECT file_path, line_no, written_at, f[1] AS class_name,
        CAST(trim(f[2], E' \t\r\n\f\v') AS INTEGER) AS sample_index,
        list_transform(f[3:], lambda x: CAST(trim(x, E' \t\r\n\f\v') AS DOUBLE)) AS features
    FROM checked
    WHERE reason IS NULL
)
"""

PARSE_FEATURE_LINES_SQL = f"""
WITH {FEATURE_LINE_CTES_SQL}
SELECT file_path, line_no, written_at, class_name, sample_index, features FROM parsed
"""

QUARANTINE_FEATURE_LINES_SQL = f"""
WITH {FEATURE_LINE_CTES_SQL}
SELECT file_path, line_no, written_at, n_fields, reason FROM checked WHERE reason IS NOT NULL
"""


def read_feature_files(spark, path: str, min_partitions: int | None = None) -> DataFrame:
    """Read feature files (one or many lines each) into the raw feature-line layout.

    ``path`` is a folder or glob such as ``<dir>/features/*.json``. Each file
    is read whole, so lines keep their 1-based line number; ``written_at`` is
    the file's modification time. Despite the suffix the files are not JSON.
    A trailing line break does not make an extra line.
    """
    files = (spark.read.text(path, wholetext=True)
             .select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_modification_time").alias("written_at"),
                     F.col("value")))
    if min_partitions and files.rdd.getNumPartitions() < min_partitions:
        files = files.repartition(min_partitions)
    text = F.regexp_replace(F.col("value"), r"\n$", "")
    return files.select(
        "file_path", "written_at", F.posexplode(F.split(text, "\n", -1)).alias("_pos", "line")
    ).select("file_path", (F.col("_pos") + 1).cast("int").alias("line_no"), "line", "written_at")
