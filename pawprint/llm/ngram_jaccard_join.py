"""Near-duplicate texts by the Jaccard similarity of their word n-gram sets.

The join partitions vertically: n-grams have one global order, the order is cut into
fragments, overlaps are counted in each fragment on its own, and the counts of a pair are
summed before the threshold is applied. Three exact steps come first, so that only texts
that can have a partner are compared:

1. A text can only link when a threshold's share of its n-grams also occurs elsewhere.
   Fragments report how many of a text's n-grams are shared; most texts leave here.
2. Texts with equal n-gram sets are represented by the smallest id.
3. Two linked texts share one of their rarest n-grams (prefix filter). Texts joined by such
   n-grams form clusters, and pairs are only compared within a cluster. Large clusters are
   cut into blocks by set size, and only blocks of compatible sizes meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.llm.components import connected_components
from pawprint.llm.packing import packed, unpacked
from pawprint.llm.storage import stored, tidy
from pawprint.llm.words import SPACED, hashed_runs, shingle_set
from pawprint.tables import read_table

#: Bytes of text whose n-grams one fragment receives when shared n-grams are counted.
FRAGMENT_BYTES = 16 << 20
#: Fragments of the global n-gram order in which the overlaps of a pair are counted.
OVERLAP_FRAGMENTS = 4
#: Texts of one block; two blocks are compared at a time.
BLOCK = 1024


def _sets_of_texts(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    for first, hashes, edges in hashed_runs(batch.column("text"), SPACED):
        for k in range(len(edges) - 1):
            yield first + k, shingle_set(hashes[edges[k]:edges[k + 1]], size)


def _stored_sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for k, grams in enumerate(batch.column("grams")):
        yield k, np.frombuffer(grams.as_py(), np.uint64)


def _dealt(rows: DataFrame, sets: Callable, fragments: int, sizes: bool = False) -> DataFrame:
    """Deal the n-grams of all rows to the fragments of the global order, packed: one row for
    each fragment and Arrow batch, with the owner's id and 32 further bits of each n-gram.

    With ``sizes``, a row with a negative fragment per batch holds the sizes of its sets instead.
    """
    width = (1 << 32) // fragments + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            owners, grams = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for k, found in sets(batch):
                owners.append(np.full(len(found), ids[k]))
                grams.append(found)
            source = (TaskContext.get().partitionId() << 32) + number
            if sizes and len(ids):
                found = np.array([len(x) for x in grams[1:]], np.uint32)
                yield pa.RecordBatch.from_pydict({
                    "fragment": pa.array([-1 - source % fragments]), "source": pa.array([source]),
                    "ids": packed(ids, [0, len(ids)]), "grams": packed(found, [0, len(ids)])})
            owners, grams = np.concatenate(owners), np.concatenate(grams)
            part = (grams >> np.uint64(32)).astype(np.int64) // width
            order = np.argsort(part.astype(np.uint16) if fragments <= 1 << 16 else part, kind="stable")
            part, owners, grams = part[order], owners[order], grams[order].astype(np.uint32)
            edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else np.zeros(1, np.int64)
            yield pa.RecordBatch.from_pydict({
                "fragment": pa.array(part[edges[:-1]], pa.int64()),
                "source": pa.array([source] * (len(edges) - 1), pa.int64()),
                "ids": packed(owners, edges), "grams": packed(grams, edges)})

    return rows.mapInArrow(deal, "fragment long, source long, ids binary, grams binary")


def _shared_counts(texts: DataFrame, size: int, fragments: int) -> DataFrame:
    """For each id: the size of its n-gram set, and how many of them other ids have too.

    A fragment compares 32 bits of each hash, so a count can be slightly too high but never too
    low. Its answer is packed like the question: one row for each batch of texts.
    """

    def count(group: pa.Table) -> pa.Table:
        (ids, rows), (grams, _) = unpacked(group["ids"], np.int64), unpacked(group["grams"], np.uint32)
        if group["fragment"][0].as_py() < 0:
            return pa.table({"source": group["source"], "ids": group["ids"], "n": packed(grams.astype(np.int32), rows),
                             "shared": packed(np.zeros(len(ids), np.int32), rows)})
        order = np.lexsort((ids, grams))
        same = grams[order[1:]] == grams[order[:-1]]
        shared = np.zeros(len(grams), np.int32)
        shared[order[1:]] = same
        shared[order[:-1]] |= same
        begins = np.r_[True, ids[1:] != ids[:-1]]
        begins[rows[:-1]] = True
        starts = np.flatnonzero(begins)
        edges = np.searchsorted(starts, rows)
        return pa.table({"source": group["source"], "ids": packed(ids[starts], edges),
                         "n": packed(np.zeros(len(starts), np.int32), edges),
                         "shared": packed(np.add.reduceat(shared, starts, dtype=np.int32), edges)})

    def total(group: pa.Table) -> pa.Table:
        ids, place = np.unique(unpacked(group["ids"], np.int64)[0], return_inverse=True)
        n = np.zeros(len(ids), np.int64)
        np.maximum.at(n, place, unpacked(group["n"], np.int32)[0])
        shared = np.bincount(place, unpacked(group["shared"], np.int32)[0]).astype(np.int64)
        return pa.table({"id": ids, "n": n, "shared": shared})

    return (_dealt(texts, lambda batch: _sets_of_texts(batch, size), fragments, sizes=True)
            .groupBy("fragment").applyInArrow(count, "source long, ids binary, n binary, shared binary")
            .groupBy("source").applyInArrow(total, "id long, n long, shared long")
            .groupBy("id").agg(F.max("n").alias("n"), F.sum("shared").alias("shared")))


def _gram_sets(texts: DataFrame, size: int) -> DataFrame:
    """(id, n, grams) with the sorted distinct n-gram hashes of each text as packed bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [found for _, found in _sets_of_texts(batch, size)]
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "n": pa.array([len(x) for x in sets], pa.int64()),
                "grams": pa.array([x.tobytes() for x in sets], pa.binary())})

    return texts.mapInArrow(pack, "id long, n long, grams binary")


def _clusters(sets: DataFrame, percent: int, fragments: int) -> DataFrame:
    """(id, cluster) of the texts that share one of their rarest n-grams with another text.

    The global order ranks n-grams by the number of texts that have them, ties by hash. Each
    fragment tells a text which of its n-grams are shared, by how many and from which id on.
    """
    entry = np.dtype([("df", np.uint32), ("gram", np.uint32), ("least", np.int64)])

    def rank(group: pa.Table) -> pa.Table:
        (ids, rows), (grams, _) = unpacked(group["ids"], np.int64), unpacked(group["grams"], np.uint32)
        order = np.lexsort((ids, grams))
        starts = np.flatnonzero(np.r_[True, grams[order[1:]] != grams[order[:-1]]])
        df = np.diff(starts, append=len(grams))
        entries = np.empty(len(grams), entry)
        entries["gram"] = grams
        entries["df"][order] = np.repeat(df, df)
        entries["least"][order] = np.repeat(ids[order[starts]], df)
        return pa.table({"source": group["source"], "fragment": group["fragment"], "ids": group["ids"],
                         "entries": packed(entries, rows)})

    def prefix(group: pa.Table) -> pa.Table:
        (ids, rows), (entries, _) = unpacked(group["ids"], np.int64), unpacked(group["entries"], entry)
        fragment = np.repeat(group["fragment"].to_numpy(), np.diff(rows))
        order = np.lexsort((entries["gram"], fragment, entries["df"], ids))
        ids, entries = ids[order], entries[order]
        starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        n = np.diff(starts, append=len(ids))
        place = np.arange(len(ids)) - np.repeat(starts, n)
        joins = (place <= np.repeat(n - -(-n * percent // 100), n)) & (entries["df"] > 1)
        return pa.table({"a": ids[joins], "b": entries["least"][joins]})

    edges = (_dealt(sets.select("id", "grams"), _stored_sets, fragments)
             .groupBy("fragment").applyInArrow(rank, "source long, fragment long, ids binary, entries binary")
             .groupBy("source").applyInArrow(prefix, "a long, b long"))
    return connected_components(edges).toDF("id", "cluster")


def _blocks(members: DataFrame, percent: int) -> DataFrame:
    """(id, cluster, pairings): the block pairs in which each member (id, n, cluster) is compared.

    A cluster of one block is a single pairing. In larger ones a member meets the blocks of its
    own size band and of the two next to it; sets further apart cannot reach the threshold.
    """
    band = F.floor(F.log("n") / F.lit(np.log(100 / percent)) + F.lit(1e-9)).cast("int")
    members = members.withColumn("band", band)
    counts = members.groupBy("cluster", "band").agg(F.count("*").alias("k"))
    sizes = (counts.groupBy("cluster").agg(
        F.sum("k").alias("size"),
        F.map_from_entries(F.collect_list(F.struct("band", F.ceil(F.col("k") / BLOCK).cast("int")))).alias("salts"))
        .where("size > 1"))

    def blocks_of(shift: int) -> Column:
        count = F.coalesce(F.col("salts")[F.col("band") + shift], F.lit(0))
        return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))

    own = F.pmod(F.xxhash64("id"), F.col("salts")[F.col("band")]).cast("int")
    pairings = F.concat(
        F.transform(blocks_of(0), lambda s: F.concat_ws(":", "band", F.least("own", s), F.greatest("own", s))),
        F.transform(blocks_of(1), lambda s: F.concat_ws(":", "band", "own", s, F.lit("next"))),
        F.transform(blocks_of(-1), lambda s: F.concat_ws(":", F.col("band") - 1, s, "own", F.lit("next"))))
    return (members.join(sizes, "cluster").withColumn("own", own)
            .withColumn("pairings", F.when(F.col("size") <= BLOCK, F.array(F.lit(""))).otherwise(pairings))
            .select("id", "cluster", "pairings"))


def _links(blocks: DataFrame, percent: int, lots: int) -> DataFrame:
    """Edges (a, b) that join the same texts as all links at the threshold do.

    Small clusters share a task group (a lot); each pairing of blocks is a lot of its own.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = [np.uint64(k * (1 << 64) // OVERLAP_FRAGMENTS) for k in range(1, OVERLAP_FRAGMENTS)]
        for batch in batches:
            cuts = []
            for _, grams in _stored_sets(batch):
                at = [0, *np.searchsorted(grams, bounds), len(grams)]
                cuts.append([grams[a:b].tobytes() for a, b in zip(at, at[1:], strict=False)])
            for k in range(OVERLAP_FRAGMENTS):
                yield pa.RecordBatch.from_pydict({
                    "lot": batch.column("lot"), "pairing": batch.column("pairing"), "id": batch.column("id"),
                    "n": batch.column("n"), "fragment": pa.array([k] * len(batch), pa.int32()),
                    "grams": pa.array([x[k] for x in cuts], pa.binary())})

    def overlaps(group: pa.Table) -> pa.Table:
        out = {"lot": [], "pairing": [], "ids": [], "sizes": [], "counts": []}
        group = group.sort_by([("pairing", "ascending"), ("id", "ascending")])
        names = group["pairing"].to_numpy()
        ids, sizes = group["id"].to_numpy(), group["n"].to_numpy()
        grams = [np.frombuffer(x.as_py(), np.uint64) for x in group["grams"]]
        edges = np.flatnonzero(np.r_[True, names[1:] != names[:-1], True])
        for a, b in zip(edges, edges[1:], strict=False):
            out["lot"].append(group["lot"][0].as_py())
            out["pairing"].append(names[a])
            out["ids"].append(ids[a:b].tobytes())
            out["sizes"].append(sizes[a:b].tobytes())
            out["counts"].append(_overlap_counts(grams[a:b]).tobytes())
        return pa.table(out, schema=pa.schema([("lot", pa.string()), ("pairing", pa.string()), ("ids", pa.binary()),
                                               ("sizes", pa.binary()), ("counts", pa.binary())]))

    def forest(group: pa.Table) -> pa.Table:
        totals, about = {}, {}
        for name, ids, sizes, counts in zip(*(group[c].to_pylist() for c in ("pairing", "ids", "sizes", "counts")),
                                            strict=True):
            counts = np.frombuffer(counts, np.int32)
            totals[name] = totals[name] + counts if name in totals else counts
            about[name] = (np.frombuffer(ids, np.int64), np.frombuffer(sizes, np.int64))
        edges = [_spanning_edges(ids, sizes, totals[name].reshape(len(ids), -1), percent)
                 for name, (ids, sizes) in about.items()]
        a, b = (np.concatenate(x) for x in zip(*edges, strict=True))
        return pa.table({"a": a, "b": b})

    lot = F.when(F.col("pairing") == "", F.pmod(F.xxhash64("cluster"), F.lit(lots)).cast("string")).otherwise(
        F.concat_ws("/", "cluster", "pairing"))
    rows = (blocks.select("id", "n", "grams", "cluster", F.explode("pairings").alias("pairing"))
            .select("id", "n", "grams", lot.alias("lot"), F.concat_ws("/", "cluster", "pairing").alias("pairing")))
    return (rows.mapInArrow(cut, "lot string, pairing string, id long, n long, fragment int, grams binary")
            .groupBy("lot", "fragment")
            .applyInArrow(overlaps, "lot string, pairing string, ids binary, sizes binary, counts binary")
            .groupBy("lot").applyInArrow(forest, "a long, b long"))


def _overlap_counts(grams: list[np.ndarray]) -> np.ndarray:
    """How many n-grams of one fragment each two sets have in common, as a square matrix."""
    k = len(grams)
    total = np.zeros((k, k), np.int32)
    if not sum(map(len, grams)):
        return total
    owner = np.repeat(np.arange(k), [len(x) for x in grams])
    values, column, count = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1
    keep = count[column] > 1
    owner, column = owner[keep], shared[column[keep]]
    step = max(1, (8 << 20) // k)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(shared[-1]) + 1 if len(values) else 0, step):
        a, b = np.searchsorted(column, (low, low + step))
        present = np.zeros((k, min(step, int(shared[-1]) + 1 - low)), np.float32)
        present[owner[a:b], column[a:b] - low] = 1
        total += (present @ present.T).astype(np.int32)
    return total


def _spanning_edges(ids: np.ndarray, sizes: np.ndarray, common: np.ndarray,
                    percent: int) -> tuple[np.ndarray, np.ndarray]:
    """One edge from each text to the first text of its group, over all links at the threshold."""
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    root = np.full(len(ids), -1)
    for k in range(len(ids)):
        if root[k] >= 0:
            continue
        root[k], front = k, np.array([k])
        while len(front):
            front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
            root[front] = k
    far = root != np.arange(len(ids))
    return ids[far], ids[root[far]]


@tidy
def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Group texts whose word n-gram sets have a Jaccard similarity of ``percent`` / 100 or more.

    Words are parted by ASCII white space and compared with A-Z in lower case. A text of fewer
    than ``size`` words is one n-gram; a null or blank text has none and links with nothing.
    Ids are integers. Rows that repeat an id count as one text: n_shingles is that of the largest
    set, links are those of the greatest text. Rows with a null id are left out.

    Returns one row per id: the id, n_shingles (size of the set) and component_id (the smallest
    id reachable over links, its own where it has none).
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"),
                                                         F.col(text_col).alias("text"))
    length = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = -(-length // FRAGMENT_BYTES) or 1
    counts = stored(_shared_counts(texts, size, fragments), "ngram-counts")
    can_link = counts.where((F.col("n") > 0) & (F.col("shared") * 100 >= F.col("n") * percent))

    # The ids grow with the corpus, so they are never broadcast.
    able = texts.join(can_link.select("id").hint("merge"), "id", "left_semi").groupBy("id").agg(F.max("text").alias("text"))
    sets = stored(_gram_sets(able, size), "ngram-sets")
    digests = sets.select("id", F.sha2("grams", 256).alias("digest"))
    copies = stored(digests.join(digests.groupBy("digest").agg(F.min("id").alias("first")), "digest")
                    .select(F.col("id").alias("a"), F.col("first").alias("b")), "ngram-copies")
    single = stored(sets.join(copies.where("a = b").select(F.col("a").alias("id")), "id", "left_semi"), "ngram-single")
    members = single.select("id", "n").join(_clusters(single, percent, fragments), "id")
    links = _links(single.join(_blocks(members, percent), "id"), percent, lots=max(8, 4 * fragments))
    groups = connected_components(links.unionByName(copies)).toDF("id", "component")
    return (texts.select("id").distinct().join(counts.select("id", "n"), "id", "left").join(groups, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their 4-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), size=4, percent=85)
