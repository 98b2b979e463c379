import hashlib
import random
import re

import pytest

from pawprint.llm import phrase_index
from pawprint.llm.phrase_index import build_index, contamination, find_passages


def _words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, items, size=10):
    out = []
    for i, text in docs:
        words, hit, found = _words(text), set(), set()
        for item, passage in items:
            wanted = _words(passage)
            n = min(size, len(wanted))
            phrases = {tuple(wanted[k:k + n]) for k in range(len(wanted) - n + 1)} if n else set()
            for k in range(len(words) - n + 1 if n else 0):
                if tuple(words[k:k + n]) in phrases:
                    hit |= set(range(k, k + n))
                    found.add(item)
        names = ",".join(sorted(map(str, found - {None})))
        out.append((i, len(words), len(hit), len(found - {None}), hashlib.sha256(names.encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


def _rows():
    """Invented passages, some of them copied whole or in part into the texts."""
    rng = random.Random(3)
    vocabulary = ["the", "of", "a", "Größe", "x1", "año", *(f"v{k}" for k in range(30))]
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.choice([2, 5, 12, 30])))) for k in range(25)]
    items += [(3, "repeated id with another passage of some eleven words in all here"), (90, None), (91, ""), (92, "!?"),
              (None, "words without an id"), (93, items[4][1]), (94, "the")]
    docs = [(1, None), (2, ""), (3, "..."), (4, "the"), (5, "words WITHOUT an id"), (5, "the the the"), (None, "of the a")]
    for k in range(60):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 40)))]
        for _ in range(rng.randint(0, 3)):
            passage = (rng.choice(items)[1] or "").split(" ")
            parts += [", ".join(passage[rng.randint(0, 2):]), " ".join(rng.choices(vocabulary, k=rng.randint(0, 9)))]
        docs.append((10 + k, "\n".join(parts)))
    return docs, items


def test_contamination_equals_brute_force(spark, monkeypatch):
    docs, items = _rows()
    texts = spark.createDataFrame([(*r, 0) for r in docs], "doc_id long, text string, shard int").repartition(3)
    passages = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, contamination(texts, passages).collect()), key=str) == _expected(docs, items)
    monkeypatch.setattr(phrase_index, "BLOCK_WORDS", 100)
    monkeypatch.setattr(phrase_index, "CANDIDATES", 50)
    assert sorted(map(tuple, contamination(texts, passages).collect()), key=str) == _expected(docs, items)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert contamination(none, items).collect() == []
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [r.n_hit for r in contamination(one, items).collect()] == [0]


def test_proximity_matches_allow_words_off_their_place(spark):
    docs = spark.createDataFrame([(1, "red big old fox"), (2, "red fox big old"), (3, "old one two big")],
                                 "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(7, "red old fox")], "item_id long, text string")
    index = build_index(docs)
    assert find_passages(index, items).collect() == []
    assert {r.text for r in find_passages(index, items, slop=1).collect()} == {0}
    with pytest.raises(ValueError):
        find_passages(index, items, slop=1000)
