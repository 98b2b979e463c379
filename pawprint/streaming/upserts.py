"""A Parquet table that the batches of a stream update by key."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pawprint.session import child_folders, path_exists, remove_folder


class UpsertTable:
    """A table whose rows are spread over ``buckets`` by a hash of their keys.

    A batch rewrites the buckets that it touches as new folders, then commits a list of the folders
    that make up the table. Readers take the last complete list, so they see a batch as a whole or
    not at all. A batch that is replayed after its commit changes nothing; one that stopped before
    it starts anew from the list of the batch before. Folders that a batch replaces are removed after
    the next one; those left by an earlier process stay for the user to remove.

    ``merge`` folds stored and new rows to one row per key, in whatever order they come, and keeps
    the columns.
    """

    def __init__(self, spark: SparkSession, path: str, keys: tuple[str, ...], merge: Callable[[DataFrame], DataFrame],
                 buckets: int = 16):
        self.spark, self.path, self.keys, self.merge, self.buckets = spark, path, keys, merge, buckets
        self._made: set[str] = set()
        self._replaced: list[str] = []

    def _commit(self, batch_id: int) -> str:
        return f"{self.path}/commits/batch={batch_id}"

    def _folders(self) -> dict[int, str]:
        """The folder of each bucket, below the table's own, after the last complete batch."""
        commits = [int(path.rsplit("=", 1)[1]) for path in child_folders(self.spark, f"{self.path}/commits")
                   if path_exists(self.spark, f"{path}/_SUCCESS")]
        if not commits:
            return {}
        found = self.spark.read.schema("bucket int, folder string").parquet(self._commit(max(commits)))
        return {r.bucket: r.folder for r in found.collect()}

    def _write(self, rows: DataFrame, folder: str) -> None:
        # large buckets are split over several tasks, small ones are written by one
        bucket = F.pmod(F.hash(*self.keys), F.lit(self.buckets)).alias("bucket")
        (rows.select("*", bucket).hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket")
         .parquet(f"{self.path}/{folder}"))

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Merge the rows of a batch, which may repeat keys, into the table."""
        if path_exists(self.spark, f"{self._commit(batch_id)}/_SUCCESS"):
            return
        table, arrived, merged = self._folders(), f"arrived/batch={batch_id}", f"data/batch={batch_id}"
        rows = self.merge(rows)
        self._write(rows, arrived)
        touched = [int(path.rsplit("=", 1)[1]) for path in child_folders(self.spark, f"{self.path}/{arrived}")
                   if "/bucket=" in path]
        if touched:
            both = [f"{arrived}/bucket={k}" for k in touched] + [table[k] for k in touched if k in table]
            self._write(self.merge(self._read(both, rows.schema)), merged)
        new = {k: f"{merged}/bucket={k}" for k in touched}
        self.spark.createDataFrame(list((table | new).items()), "bucket int, folder string").coalesce(1).write.mode(
            "overwrite").parquet(self._commit(batch_id))
        for folder in [arrived, *self._replaced]:
            remove_folder(self.spark, f"{self.path}/{folder}")
        self._replaced = [table[k] for k in touched if table.get(k) in self._made]
        self._made.update(new.values())

    def _read(self, folders: Iterable[str], schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*(f"{self.path}/{folder}" for folder in folders))

    def read(self, schema: StructType | str) -> DataFrame:
        """The table after the last complete batch."""
        folders = self._folders()
        return self._read(folders.values(), schema) if folders else self.spark.createDataFrame([], schema)
