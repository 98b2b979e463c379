"""Prepare a corpus for training: filter, de-duplicate, decontaminate, mix and tokenize documents.

Each stage takes (spark, docs, folder): the documents that the stage before kept, and the
folder of the tables ``documents``, ``labels`` and ``benchmark``. All but the last return
documents with their columns. Documents are judged row by row, also where ids are missing or
repeat: stages that look at many documents number the rows first and find them by that number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.llm.ngram_jaccard_join import near_duplicate_groups
from pawprint.llm.phrase_index import contamination
from pawprint.llm.quality_classifier import THRESHOLD, machine_of, score
from pawprint.llm.source_mixing import mix
from pawprint.llm.storage import numbered, stored
from pawprint.llm.token_records import write_documents
from pawprint.tables import read_table


def _without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` but those whose numbers ``rejected`` returns, given (doc_id, text) with numbers as ids."""
    rows, row = numbered(docs)
    found = rejected(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row))
    # The numbers grow with the corpus, so they are never broadcast.
    return rows.join(found.hint("merge"), row, "left_anti").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = score(docs.withColumn("kept_row", F.struct(*docs.columns)), machine_of(spark, folder), ("n_chars",), ("kept_row",))
    return scored.where(F.col("score") >= THRESHOLD).select("kept_row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return _without(docs, lambda rows: near_duplicate_groups(rows, size=5, percent=80).where("doc_id <> component_id"))


def decontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold ten neighbouring words, or a whole short item, of a benchmark."""
    return _without(docs, lambda rows: contamination(rows, read_table(spark, folder, "benchmark")).where("contaminated"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out or repeat documents so that the sources reach their target weights."""
    mixed = mix(docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("kept_row")))
    return mixed.select("kept_row", F.explode(F.array_repeat(F.lit(0), F.col("repeats")))).select("kept_row.*")


def token_records(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token records of the mix and describe each."""
    return write_documents(spark, docs)


STAGES = [
    ("quality classifier", good_quality),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", decontaminated),
    ("source mixing", mixed_sources),
    ("token records", token_records),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's result is stored for the next."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
