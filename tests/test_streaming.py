import os
import random

import pytest
from pyspark.sql import functions as F
from pawprint.operators.samples import latest_samples
from pawprint.sources.feature_lines import parse_feature_lines
from pawprint.sources.run_files import scan_run_files
from pawprint.streaming import jobs as streams
from pawprint.streaming.upserts import UpsertTable
from pawprint.tables import read_table


def _land(df, folder, pieces, seed):
    """Write a table as several files in a shuffled order, as if they landed one by one."""
    parts = df.randomSplit([1.0] * pieces, seed=seed)
    random.Random(seed).shuffle(parts)
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stream_feature_files_equals_latest_samples(spark, data_root, scratch):
    lines = read_table(spark, f"{data_root}/sf0.001", "feature_lines")
    landing = os.path.join(scratch, "lines")
    _land(lines, landing, 3, seed=5)
    out = os.path.join(scratch, "samples")
    table = streams.stream_feature_files(streams.stream_parquet(spark, landing, lines.schema, max_files=1), out)
    want = latest_samples(parse_feature_lines(lines))
    cols = ["class_name", "sample_index", "features", "file_path", "written_at", "n_rows"]
    assert _rows(table.select(cols)) == _rows(want.select(cols))
    again = streams.stream_feature_files(streams.stream_parquet(spark, landing, lines.schema, max_files=1), out)
    assert _rows(again.select(cols)) == _rows(want.select(cols))


def test_stored_table_follows_every_batch_and_ignores_replays(spark, scratch):
    """Made-up rows: the greatest value of each key stays, and rows are counted."""
    def merge(rows):
        return rows.groupBy("k").agg(F.max("v").alias("v"), F.sum("n").alias("n"))

    batches = [[(1, 5, 1), (2, 1, 1), (None, 7, 1)], [(1, 4, 1), (1, 9, 1), (3, 0, 1)], [], [(None, 8, 1), (2, 0, 1)], [(1, 10, 1)]]
    schema, seen, path = "k int, v int, n long", [], os.path.join(scratch, "table")
    table = UpsertTable(spark, path, ("k",), merge, buckets=3)
    assert table.read(schema).collect() == []
    for number, rows in enumerate(batches):
        seen += rows
        expected = _rows(merge(spark.createDataFrame(seen, schema)))
        if number == 3:
            # a process that stops while it writes the batch leaves the table as it was
            broken = UpsertTable(spark, path, ("k",), lambda df: merge(df).withColumn("v", F.raise_error(F.lit("stop")).cast("int")), 3)
            before = _rows(table.read(schema))
            with pytest.raises(Exception, match="stop"):
                broken.upsert(spark.createDataFrame(rows, schema), number)
            assert _rows(table.read(schema)) == before
            table = UpsertTable(spark, path, ("k",), merge, buckets=3)
        for _ in range(2):
            table.upsert(spark.createDataFrame(rows, schema), number)
            assert _rows(table.read(schema)) == expected
