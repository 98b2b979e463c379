"""Session settings, durable scratch space and lineage cutting.

Iterative training reads the same training rows once per iteration, so those
rows are materialised once. Where the cluster names a shared checkpoint folder
(``spark.checkpoint.dir``) they are written there as a table, which survives
the loss of executors without recomputing the parse and de-duplication.
Without one the rows are persisted with spill to disk and Spark recomputes
lost blocks from lineage.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid

import pyarrow.fs
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

#: Rows per Arrow batch handed to Python workers. A feature row is 32 KiB, so
#: this keeps a batch near 32 MiB.
ARROW_BATCH_ROWS = 1024


def build_session(master: str = "local[*]", app: str = "pawprint", shuffle_partitions: int = 8,
                  driver_memory: str | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    In local mode the executors live in the driver JVM, so ``driver_memory``
    is their heap too; it only takes effect when the JVM is started here.
    """
    builder = SparkSession.builder.master(master).appName(app)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (
        builder
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_BATCH_ROWS))
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if the cluster names one."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


_WRITTEN: dict[int, str] = {}


def materialize(df: DataFrame, parts: int | None = None) -> DataFrame:
    """Compute ``df`` once for repeated use and cut its lineage when possible.

    With a shared checkpoint folder the rows are written there once as a
    Parquet table and read back, so the plan is computed a single time and a
    lost executor re-reads the table instead of recomputing the plan. The
    result is also kept in executor memory, spilling to disk, for fast
    repeated passes, in at most ``parts`` partitions if given. :func:`release`
    drops the cache and the table.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    path = None
    if folder:
        path = f"{folder.rstrip('/')}/pawprint-rows-{uuid.uuid4().hex}"
        df.write.parquet(path)
        df = spark.read.parquet(path)
    if parts:
        df = df.coalesce(parts)
    persisted = df.persist(StorageLevel.MEMORY_AND_DISK)
    persisted.count()
    if path:
        _WRITTEN[id(persisted)] = path
    return persisted


def release(df: DataFrame) -> None:
    """Drop the cached blocks of a DataFrame made by :func:`materialize`, and its table."""
    df.unpersist(blocking=False)
    path = _WRITTEN.pop(id(df), None)
    if path:
        remove_folder(df.sparkSession, path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for a job run when the caller gives none.

    It lies under the session's ``pawprint.output.dir`` setting, else under the
    shared checkpoint folder. Only a local-mode session may fall back to a new
    machine-local temporary folder.
    """
    base = spark.conf.get("pawprint.output.dir", None)
    if not base:
        cp = checkpoint_dir(spark)
        if cp:
            base = cp.rstrip("/") + "/pawprint-output"
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError("set pawprint.output.dir or spark.checkpoint.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="pawprint-")
    return f"{base.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, job: str) -> DataFrame:
    """Write a job's result under a fresh :func:`work_dir` and read it back, so that it is computed once."""
    spark = df.sparkSession
    path = work_dir(spark, job)
    with small_arrow_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so a local folder can be listed with ``os``."""
    if uri.startswith("file:"):
        uri = uri[len("file:"):]
        while uri.startswith("//"):
            uri = uri[1:]
    return uri


def file_system(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder named by path or URI, and the folder's path there."""
    return pyarrow.fs.FileSystem.from_uri(local_path(folder))


def path_exists(spark: SparkSession, uri: str) -> bool:
    """Whether a path exists on any Hadoop file system the session can reach."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(uri)
    return bool(path.getFileSystem(conf).exists(path))


def has_files(spark: SparkSession, uri: str) -> bool:
    """Whether a folder exists and holds at least one committed data file."""
    if not path_exists(spark, uri):
        return False
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(conf)
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if not name.startswith("_") and not name.startswith("."):
            return True
    return False


def child_folders(spark: SparkSession, uri: str) -> list[str]:
    """The folders directly inside a folder, sorted; none where it doesn't exist."""
    if not path_exists(spark, uri):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return sorted(status.getPath().toString() for status in found if status.isDirectory())


def create_file(spark: SparkSession, uri: str) -> None:
    """Create an empty file, which must not exist yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, False).close()


@contextlib.contextmanager
def small_arrow_batches(spark: SparkSession, rows: int = ARROW_BATCH_ROWS):
    """Cap the rows per Arrow batch for the actions run inside the block.

    Feature rows are 32 KiB, so the default of 10,000 rows per batch would hand
    each Python worker 320 MiB at once. A smaller setting already in place is
    kept; the previous value is restored afterwards.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(key, None)
    if previous is None or int(previous) <= 0 or int(previous) > rows:
        spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)

