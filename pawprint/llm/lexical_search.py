"""Rank documents for the texts of items by the terms that they share, without an index of documents.

All terms of the items form one Aho-Corasick automaton, each between two spaces. Documents are
lower-cased, everything that parts terms becomes a space, and one pass of the automaton finds
every whole term in a text; its outputs map to items. A first pass over the documents counts how
many hold each term and how long they are; a second one scores them and keeps the best of each
task, which Spark merges.

A term's weight w is 1000 * ln((2 N + 2) / (2 df + 1)), rounded down, for N documents with terms, of
which df hold it. With tf occurrences in a document of n terms it adds
w * (1000000000 tf div (1000 tf + 8 m)), where m = 10 + 90 n N div L grows with the document's length
relative to the average L / N.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pawprint.llm.storage import stored, text_batches
from pawprint.tables import read_table

#: Characters of item texts whose terms form one automaton; more items take further passes.
ITEM_CHARACTERS = 4 << 20
#: Scores (documents times items) that a task holds at once.
SCORES = 1 << 20
#: Lower-cases A-Z and turns all other ASCII characters but letters and digits into spaces.
PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
_FOUND = itemgetter(1)


@dataclass
class Terms:
    """The terms of some items: the automaton, and the items of term k at ``items[at[k]:at[k + 1]]``."""

    automaton: ahocorasick.Automaton
    items: np.ndarray
    at: np.ndarray


def item_terms(texts: list[str | None]) -> Terms:
    """Compile the terms of item texts; an item holds each of its terms once."""
    holders: dict[bytes, list[int]] = {}
    for item, text in enumerate(texts):
        for term in set((text or "").encode().translate(PLAIN).split(b" ")) - {b""}:
            holders.setdefault(term, []).append(item)
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(holders):
        automaton.add_word(f" {term.decode()} ", number)
    automaton.make_automaton()
    lists = list(holders.values())
    return Terms(automaton, np.array([i for some in lists for i in some], np.int64), np.cumsum([0, *map(len, lists)]))


def count_terms(text: str, automaton: ahocorasick.Automaton) -> tuple[int, Counter[int]]:
    """The number of terms in a text, and how often each item term stands in it."""
    plain = text.encode().translate(PLAIN)
    counts = Counter(map(_FOUND, automaton.iter(f" {plain.decode()} "))) if len(automaton) else Counter()
    return len(plain.split()), counts


def _statistics(texts: DataFrame, terms) -> tuple[int, int, dict[int, int]]:
    """Documents with terms, all their terms, and the documents that hold each item term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = terms.value.automaton
        found = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                n, held = count_terms(text or "", automaton)
                found.update(held.keys())
                found[-1] += n > 0
                found[-2] += n
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int32()), pa.array(found.values(), pa.int64())],
                                         ["term", "n"])

    rows = texts.select("text").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    counts = {r.term: r.n for r in rows}
    return counts.pop(-1, 0), counts.pop(-2, 0), counts


def _best(rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best rows (item, -score, id unknown, id) of each item, best first."""
    rows = rows[np.lexsort(rows.T[::-1])]
    first = np.searchsorted(rows[:, 0], rows[:, 0])
    return rows[np.arange(len(rows)) - first < k]


def _ranked(texts: DataFrame, terms, n_items: int, weights: np.ndarray, documents: int, length: int, k: int) -> DataFrame:
    """The ``k`` best documents of each item among those of a task: (item, doc_id, score)."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, items, at = terms.value.automaton, terms.value.items, terms.value.at
        best = np.zeros((0, 4), np.int64)
        least = np.ones(n_items)
        for batch in batches:
            ids, bodies = batch.column("doc_id"), batch.column("text").to_pylist()
            block = max(1, SCORES // n_items)
            for start in range(0, len(bodies), block):
                some = bodies[start:start + block]
                owner, found, tf, norm = [], [], [], []
                for number, text in enumerate(some):
                    n, counts = count_terms(text or "", automaton)
                    owner += [number] * len(counts)
                    found += counts.keys()
                    tf += counts.values()
                    norm += [8 * (10 + 90 * n * documents // length)] * len(counts)
                if not found:
                    continue
                found, tf = np.array(found), np.array(tf, np.int64)
                gain = weights[found] * (1_000_000_000 * tf // (1000 * tf + np.array(norm, np.int64)))
                holders = at[found + 1] - at[found]
                place = np.arange(holders.sum()) + np.repeat(at[found] - np.cumsum(holders) + holders, holders)
                cells = np.repeat(np.array(owner) * n_items, holders) + items[place]
                # Sums of whole numbers below 2^53 are exact in doubles.
                scores = np.bincount(cells, np.repeat(gain, holders), len(some) * n_items).reshape(-1, n_items)
                rows, columns = np.nonzero(scores >= least)
                known = ids.slice(start, len(some)).take(pa.array(rows))
                new = np.column_stack([columns, -scores[rows, columns].astype(np.int64), known.is_null(),
                                       known.fill_null(0)]).astype(np.int64)
                best = _best(np.concatenate([best, new]), k)
                full, counts = np.unique(best[:, 0], return_counts=True)
                last = np.cumsum(counts) - 1
                least[full[counts == k]] = -best[last[counts == k], 1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(best[:, 0]), pa.array(best[:, 3], mask=best[:, 2] > 0), pa.array(-best[:, 1])],
            ["item", "doc_id", "score"])

    return texts.mapInArrow(score, "item long, doc_id long, score long")


def _blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """The items (id, text) in blocks of bounded size."""
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append(tuple(row))
        size += len(row[1] or "") + 1
        if size >= ITEM_CHARACTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each item: (item_id, rank, doc_id, score), only scores above 0.

    Terms are stretches of ASCII letters, digits and all characters beyond ASCII; only A-Z are
    lower-cased. Equal scores go by ascending id, null ids last. Null texts hold no terms. Every
    row counts as a document or item of its own, also where ids repeat; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    wanted = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    results = [spark.createDataFrame([], f"item_id {wanted.schema['item_id'].dataType.simpleString()}, rank int, "
                                         "doc_id long, score long")]
    for block in _blocks(wanted):
        compiled = item_terms([text for _, text in block])
        terms = spark.sparkContext.broadcast(compiled)
        with text_batches(spark):
            documents, length, held = _statistics(texts, terms)
        if not held:
            continue
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(t, 0) + 1)))
                            for t in range(len(compiled.at) - 1)], np.int64)
        found = _ranked(texts, terms, len(block), weights, documents, length, k)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        names = spark.createDataFrame([(number, item) for number, (item, _) in enumerate(block)],
                                      f"item long, item_id {wanted.schema['item_id'].dataType.simpleString()}")
        top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        results.append(stored(top.join(names, "item").select("item_id", "rank", "doc_id", "score"), "ranked"))
        terms.unpersist()
    return reduce(DataFrame.unionByName, results[1:] or results)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents nearest to each benchmark item."""
    return ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
