"""Ranked search against a plain computation over all pairs of items and documents."""

import math
import random
import re
from collections import Counter

from pawprint.llm import lexical_search
from pawprint.llm.lexical_search import benchmark_matches, ranked_documents
from pawprint.tables import read_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def brute_force(docs, items, k):
    docs = [(key, _terms(text)) for key, text in docs]
    n_docs = sum(1 for _, held in docs if held)
    length = sum(held.total() for _, held in docs)
    df = Counter(term for _, held in docs for term in held)
    expected = []
    for item, text in items:
        scored = []
        for key, held in docs:
            score = 0
            for term in _terms(text):
                if term in held:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                    size = 100 - 90 + 90 * held.total() * n_docs // length
                    score += weight * (1000000000 * held[term] // (1000 * held[term] + 8 * size))
            if score > 0:
                scored.append((-score, key is None, key or 0))
        expected += [(item, rank, None if unknown else key, -score)
                     for rank, (score, unknown, key) in enumerate(sorted(scored)[:k], 1)]
    return sorted(expected, key=repr)


def test_random_texts(spark, monkeypatch):
    # Small limits make several automata and many blocks of scores.
    monkeypatch.setattr(lexical_search, "ITEM_CHARACTERS", 300)
    monkeypatch.setattr(lexical_search, "SCORES", 64)
    pick = random.Random(8)
    vocabulary = ["the", "The", "of", "x1", "ÉÉ", "éé", "İ", "日本", "a", "b", "ab", "\x7f", "_", "[q]", "don't", "K"]

    def text(n):
        return pick.choice([" ", "-", "\n", ". "]).join(pick.choices(vocabulary, range(1, 17), k=pick.randrange(1, n)))

    docs = [(k // 2 * 5, text(30)) for k in range(150)] + [(1, None), (2, ""), (None, "x1 ab"), (3, "the " * 5000), (4, "...")]
    items = [(k, text(12)) for k in range(40)] + [(50, None), (51, "unseen"), (52, "_"), (None, "the a")]
    found = ranked_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5),
                             spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert sorted(map(tuple, found.collect()), key=repr) == brute_force(docs, items, 7)


def test_benchmark_items(spark, data_root):
    folder = data_root + "/sf0.001"
    docs, items = ([tuple(r) for r in read_table(spark, folder, name).select(key, "text").collect()]
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, benchmark_matches(spark, folder).collect()), key=repr) == brute_force(docs, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_documents(docs.limit(0), items).collect() == []
    assert ranked_documents(docs, items.limit(0)).collect() == []
