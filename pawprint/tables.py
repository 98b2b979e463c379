"""Readers of the raw tables of an experiment store.

A store folder holds one Parquet data set per table: ``feature_lines``,
``image_files``, ``svm_models``, ``run_files`` and ``run_requests``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("feature_lines", "image_files", "svm_models", "run_files", "run_requests")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, min_partitions: int | None = None) -> DataFrame:
    """Read one raw table of the store folder ``root``.

    With ``min_partitions``, a scan that yields fewer splits (a small file
    written as one row group) is spread round-robin over that many partitions
    so the parse runs in parallel; a large input already has more splits and
    is left unshuffled.
    """
    df = spark.read.parquet(table_path(root, name))
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df


def parallelism(spark: SparkSession) -> int:
    """Task slots of the session, the default minimum of read partitions."""
    return spark.sparkContext.defaultParallelism
