"""Find benchmark passages in a corpus with a distributed positional inverted index.

The index is cut by documents into shards and stored: for each shard and term, the positions
of the term in the shard's texts. A phrase is found by intersecting the position lists of its
terms, each moved back by the term's place in the phrase, from the rarest term on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pawprint.llm.packing import packed, unpacked
from pawprint.llm.storage import stored, tidy
from pawprint.llm.words import ALPHANUMERIC, hashed_runs
from pawprint.tables import read_table

#: Positions left free between two texts of a shard, so that no phrase runs over both.
GAP = 64
#: Words of test passages that are looked up at a time; larger sets take further blocks.
BLOCK_WORDS = 250_000
#: Candidate positions that one intersection holds in memory.
CANDIDATES = 2_000_000


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the positional index of all texts: (shard, term, hits, postings, ids).

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case. One
    row without a term per shard lists its texts: the first position of each in ``postings``,
    followed by the end, and their ids. Null ids are kept as the smallest long.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            terms, places, starts, end = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [], 0
            for _, hashes, edges in hashed_runs(batch.column("text"), ALPHANUMERIC):
                lengths = np.diff(edges)
                begins = end + edges[:-1] + GAP * np.arange(len(lengths))
                terms.append(hashes)
                places.append(np.arange(len(hashes)) + np.repeat(begins - edges[:-1], lengths))
                starts.append(begins)
                end = begins[-1] + lengths[-1] + GAP
            if not starts:
                continue
            terms, places = np.concatenate(terms).view(np.int64), np.concatenate(places).astype(np.uint32)
            order = np.argsort(terms, kind="stable")
            terms, places = terms[order], places[order]
            edges = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1], True]) if len(terms) else np.zeros(1, np.int64)
            ids = batch.column("id").fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
            shard = (TaskContext.get().partitionId() << 32) + number
            texts = np.concatenate([*starts, [end]]).astype(np.uint32)
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int64()), "term": pa.array([None], pa.int64()),
                "hits": pa.array([len(ids)], pa.int64()), "postings": packed(texts, [0, len(texts)]),
                "ids": packed(ids, [0, len(ids)])})
            for a in range(0, len(edges) - 1, 1 << 16):
                part = edges[a:a + (1 << 16) + 1]
                n = len(part) - 1
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard] * n, pa.int64()), "term": pa.array(terms[part[:-1]]),
                    "hits": pa.array(np.diff(part)), "postings": packed(places[part[0]:part[-1]], part - part[0]),
                    "ids": pa.nulls(n, pa.binary())})

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return stored(texts.mapInArrow(index, "shard long, term long, hits long, postings binary, ids binary"), "phrases")


class Phrases:
    """The distinct phrases of a block of test passages, and the passages that hold each."""

    def __init__(self, items: pa.Table, window: int) -> None:
        rows, lengths, owners = [], [], []
        for first, hashes, edges in hashed_runs(items["text"], ALPHANUMERIC):
            for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                size = min(window, b - a)
                if size:
                    found = np.lib.stride_tricks.sliding_window_view(hashes[a:b].view(np.int64), size)
                    rows.append(np.pad(found, ((0, 0), (0, window - size))))
                    lengths.append(np.full(len(found), size))
                    owners.append(np.full(len(found), first + k))
        table = np.column_stack([np.concatenate(lengths), np.concatenate(rows)]) if rows else np.zeros(
            (0, window + 1), np.int64)
        table, phrase = np.unique(table, axis=0, return_inverse=True)
        self.lengths, self.terms = table[:, 0], table[:, 1:]
        pairs = np.unique(np.column_stack([phrase.reshape(-1), np.concatenate([np.zeros(0, np.int64), *owners])]), axis=0)
        self.items = items["id"].to_numpy()[pairs[:, 1]]
        self.item_edges = np.searchsorted(pairs[:, 0], np.arange(len(table) + 1))

    def rank(self, hits: dict[int, int]) -> None:
        """Order the terms of each phrase from the rarest in the whole corpus on."""
        self.vocabulary = np.array(sorted(hits), np.int64)
        count = np.array([hits[t] for t in self.vocabulary.tolist()], np.int64)
        inside = np.arange(self.terms.shape[1]) < self.lengths[:, None]
        place = np.searchsorted(self.vocabulary, self.terms).clip(max=max(0, len(count) - 1))
        known = (self.vocabulary[place] == self.terms) if len(count) else np.zeros(self.terms.shape, bool)
        self.possible = (known | ~inside).all(axis=1)
        frequency = np.where(inside, count[place] if len(count) else 0, np.iinfo(np.int64).max)
        self.order, self.place = np.argsort(frequency, axis=1, kind="stable"), place

    def find(self, terms: np.ndarray, postings: np.ndarray, edges: np.ndarray,
             slop: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (phrase, first position) of the matches in one shard.

        With ``slop`` above 0 a term may stand that many words off its place.
        """
        rank = np.searchsorted(self.vocabulary, terms)
        sizes = np.zeros(len(self.vocabulary) + 1, np.int64)
        sizes[rank] = np.diff(edges)
        keys = np.sort((np.repeat(rank, np.diff(edges)).astype(np.int64) << 33) + postings)
        begins = np.r_[0, np.cumsum(sizes)]
        phrases = np.flatnonzero(self.possible)
        rarest = self.place[phrases, self.order[phrases, 0]]
        total = np.cumsum(sizes[rarest])
        steps = np.searchsorted(total, np.arange(CANDIDATES, total[-1] if len(total) else 0, CANDIDATES))
        cuts = np.unique(np.r_[0, steps, len(phrases)])
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield self._intersect(keys, begins, sizes, phrases[a:b], slop)

    def _intersect(self, keys: np.ndarray, begins: np.ndarray, sizes: np.ndarray, phrases: np.ndarray,
                   slop: int) -> tuple[np.ndarray, np.ndarray]:
        first = self.order[phrases, 0]
        rank = self.place[phrases, first]
        n = sizes[rank]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(begins[rank], n)
        phrase = np.repeat(phrases, n)
        start = (keys[at] & ((1 << 33) - 1)) - np.repeat(first, n)
        for k in range(1, self.terms.shape[1]):
            more = k < self.lengths[phrase]
            offset = self.order[phrase, k]
            wanted = (self.place[phrase, offset] << 33) + start + offset
            nearest = keys[np.searchsorted(keys, wanted - slop).clip(max=len(keys) - 1)]
            keep = ~more | ((nearest >= wanted - slop) & (nearest <= wanted + slop))
            phrase, start = phrase[keep], start[keep]
        return phrase, start


def find_passages(index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0, id_col: str = "item_id",
                  text_col: str = "text") -> DataFrame:
    """Where runs of ``window`` words of the test passages stand in the indexed texts.

    A passage of fewer words is looked up whole; one without words never matches. With ``slop``
    (at most half of GAP) each word may stand up to that many words off its place.

    Returns (shard, text, items, spans) for each text with matches: ``text`` is its place in the
    shard, ``items`` the matching passages' ids, ``spans`` the first and last word of each
    stretch of matches. Passages are looked up in blocks of about BLOCK_WORDS words, so a text
    has a row for each block that it matches.
    """
    if not 0 <= slop <= GAP // 2:
        raise ValueError(f"slop must be from 0 to {GAP // 2}")
    spark = index.sparkSession
    items = items.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    words = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-words // (BLOCK_WORDS * 6)))
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        matches = _matches(index, Phrases(part.toArrow(), window), slop, spark)
        found = matches if found is None else found.unionByName(matches)
    return found


def _matches(index: DataFrame, phrases: Phrases, slop: int, spark: SparkSession) -> DataFrame:
    terms = pa.table({"term": np.unique(phrases.terms)})
    wanted = F.broadcast(spark.createDataFrame(terms))
    postings = index.join(wanted, "term", "left_semi")
    counts = postings.groupBy("term").agg(F.sum("hits").alias("hits")).toArrow()
    phrases.rank(dict(zip(counts["term"].to_pylist(), counts["hits"].to_pylist(), strict=True)))
    shared = spark.sparkContext.broadcast(phrases)

    def match(group: pa.Table) -> pa.Table:
        phrases = shared.value
        listing = group.filter(group["term"].is_null())
        starts, _ = unpacked(listing["postings"], np.uint32)
        group = group.filter(group["term"].is_valid()).sort_by("term")
        positions, edges = unpacked(group["postings"], np.uint32)
        out = {"shard": [], "text": [], "items": [], "spans": []}
        found = list(phrases.find(group["term"].to_numpy(), positions.astype(np.int64), edges, slop))
        phrase, start = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found, strict=True) if found else ((), ())))
        text = np.searchsorted(starts[:-1], start, "right") - 1
        order = np.lexsort((start, text))
        phrase, start, text = phrase[order], start[order], text[order]
        cuts = np.flatnonzero(np.r_[True, text[1:] != text[:-1], True]) if len(text) else [0]
        for a, b in zip(cuts, cuts[1:], strict=False):
            some = np.unique(phrase[a:b])
            items = np.unique(np.concatenate([phrases.items[phrases.item_edges[p]:phrases.item_edges[p + 1]] for p in some]))
            first = start[a:b] - int(starts[text[a]])
            last = np.maximum.accumulate(first + phrases.lengths[phrase[a:b]] - 1)
            new = np.flatnonzero(np.r_[True, first[1:] > last[:-1] + 1])
            ends = last[np.r_[new[1:] - 1, len(last) - 1]]
            out["shard"].append(listing["shard"][0].as_py())
            out["text"].append(int(text[a]))
            out["items"].append(items[~np.isnan(items)].astype(np.int64).tolist())
            out["spans"].append([{"first": int(x), "last": int(y)} for x, y in zip(first[new], ends, strict=True)])
        return pa.table(out, schema=pa.schema([
            ("shard", pa.int64()), ("text", pa.int32()), ("items", pa.list_(pa.int64())),
            ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))]))

    return (postings.unionByName(index.where("term is null")).select("shard", "term", "postings").groupBy("shard")
            .applyInArrow(match, "shard long, text int, items array<long>, spans array<struct<first: long, last: long>>"))


@tidy
def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """How much of each text also stands in the test passages ``items`` (item_id, text).

    Returns for each row of ``docs`` (doc_id, text): doc_id, n_words, n_hit (words inside an
    occurrence of ``window`` neighbouring words of a passage), n_items (passages that occur so),
    items_sha256 (of their ids, sorted as strings and joined by commas) and contaminated. A null
    or empty text has no words. Rows that repeat an id are judged one by one; passages that
    repeat an id count once, and those without an id only add to n_hit.
    """
    index = build_index(docs)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, starts, ids in zip(*(batch.column(c) for c in ("shard", "postings", "ids")), strict=True):
                ids = np.frombuffer(ids.as_buffer(), np.int64)
                starts = np.frombuffer(starts.as_buffer(), np.uint32).astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard.as_py()] * len(ids), pa.int64()), "text": pa.array(np.arange(len(ids), dtype=np.int32)),
                    "doc_id": pa.array(ids, mask=ids == np.iinfo(np.int64).min), "n_words": pa.array(np.diff(starts) - GAP)})

    texts = (index.where("term is null").select("shard", "postings", "ids")
             .mapInArrow(listed, "shard long, text int, doc_id long, n_words long"))
    found = stored(find_passages(index, items, window), "passages")
    spans = found.select("shard", "text", F.explode("spans").alias("s")).select("shard", "text", "s.*")
    before = F.max("last").over(Window.partitionBy("shard", "text").orderBy("first", "last").rowsBetween(
        Window.unboundedPreceding, -1))
    hits = (spans.withColumn("new", F.greatest(F.lit(0), F.col("last") - F.greatest(F.col("first") - 1, F.coalesce(
        before, F.lit(-1))))).groupBy("shard", "text").agg(F.sum("new").alias("n_hit")))
    named = (found.groupBy("shard", "text").agg(F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")))
    names = F.array_sort(F.transform(F.coalesce("items", F.array().cast("array<long>")), lambda x: x.cast("string")))
    return (texts.join(hits.join(named, ["shard", "text"]), ["shard", "text"], "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.size(names).cast("long").alias("n_items"), F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                    (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of all documents by the benchmark's passages, ten words at a time."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
