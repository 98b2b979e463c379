"""Intermediate tables on the folder that driver and executors share."""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.session import work_dir

#: Folders of the tables that the running operator has stored.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)

#: Rows and bytes of one Arrow batch when whole texts go to Python workers.
TEXT_BATCH_ROWS = 4000
TEXT_BATCH_BYTES = 16 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    A table that several later steps read is computed a single time, and a lost executor
    costs a reread instead of the whole plan.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    with text_batches(spark):
        df.write.parquet(path)
    if _made.get() is not None:
        _made.get().append(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a lasting number for every row, and that column's name.

    The number is made of the row's file and its place there, so it needs neither a copy of the
    texts nor equal splits in later reads. Only the names of the files are broadcast. Documents
    that are not read straight from files are stored first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = stored(docs, "rows")
    row = "row_number"
    while row in docs.columns:
        row += "_"
    placed = docs.select(F.struct(*docs.columns).alias("doc"), F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.row_index").alias("place"))
    files = sorted(r[0] for r in placed.select("file").distinct().collect())
    numbers = docs.sparkSession.createDataFrame([(f, k << 40) for k, f in enumerate(files)], "file string, first long")
    return placed.join(F.broadcast(numbers), "file").select("doc.*", (F.col("first") + F.col("place")).alias(row)), row


def tidy(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store an operator's result and remove the tables that it stored on the way."""

    @wraps(operator)
    def run(*args, **kwargs) -> DataFrame:
        outer, inner = _made.get(), []
        _made.set(inner)
        try:
            result = operator(*args, **kwargs)
            _made.set(outer)
            result = stored(result, operator.__name__)
        finally:
            _made.set(outer)
        spark = result.sparkSession
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        for folder in inner:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)
        return result

    return run


@contextlib.contextmanager
def text_batches(spark: SparkSession) -> Iterator[None]:
    """Bound the Arrow batches of the actions run inside, so that long texts fit a worker's memory."""
    wanted = {"spark.sql.execution.arrow.maxRecordsPerBatch": TEXT_BATCH_ROWS,
              "spark.sql.execution.arrow.maxBytesPerBatch": TEXT_BATCH_BYTES}
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
