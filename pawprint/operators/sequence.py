"""Ordered neighbours within groups, without gathering a group in one task.

A window partitioned by group puts every row of a group in one task, so a group
holding a third of all rows would make one task do a third of the work. Here
rows are range-partitioned by (group, order) instead, which splits even a hot
group over many tasks; each range chunk is then sorted on its own, and the
first key of every chunk (one row per chunk) links each chunk's last row to
its successor.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawprint.session import materialize, release


def _link(boundaries: dict[int, tuple], group: str, order: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([group, order], kind="stable").reset_index(drop=True)
        nxt = pdf[order].shift(-1)
        same = pdf[group].shift(-1) == pdf[group]
        nxt = nxt.where(same)
        if len(pdf):
            following = boundaries.get(int(pdf["_chunk"].iloc[0]))
            if following is not None and following[0] == pdf[group].iloc[-1]:
                nxt.iloc[-1] = following[1]
        return pd.DataFrame({group: pdf[group], order: pdf[order], "next": nxt.astype("Int64")})
    return run


def next_in_group(df: DataFrame, group: str, order: str) -> DataFrame:
    """Rows of (group, order) with ``next``: the following ``order`` value in the same group, or null.

    ``order`` must be an integer column; rows are distinct keys.
    """
    spark = df.sparkSession
    keys = df.select(group, order)
    chunks = materialize(keys.repartitionByRange(group, order).withColumn("_chunk", F.spark_partition_id()))
    try:
        firsts = sorted((r["_chunk"], r["k"][group], r["k"][order]) for r in
                        chunks.groupBy("_chunk").agg(F.min(F.struct(group, order)).alias("k")).collect())
        boundaries = {}
        for i, (chunk, _, _) in enumerate(firsts):
            if i + 1 < len(firsts):
                boundaries[chunk] = (firsts[i + 1][1], firsts[i + 1][2])
        schema = f"{group} string, {order} int, next long"
        linked = chunks.groupBy("_chunk").applyInPandas(_link(boundaries, group, order), schema)
        return materialize(linked.withColumn("next", F.col("next").cast("int")))
    finally:
        release(chunks)
