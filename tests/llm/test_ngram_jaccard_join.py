import random

from pawprint.llm import ngram_jaccard_join
from pawprint.llm.ngram_jaccard_join import near_duplicate_groups


def _shingles(text, size):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").split(" ") if w]
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _expected(rows, size, percent):
    sets = {i: _shingles(text, size) for i, text in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {(i, len(sets[i]), find(i)) for i in sets}


def _texts(seed):
    """Invented word salad: copies, edits of a base, chains, shared passages, short and odd texts."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    texts = [None, "", " \n ", "one", "ONE", "one two", "a b c d", "A B  C\nD", "ünï wörd x y z", "Ünï wörd x y z"]
    for _ in range(6):
        base = rng.choices(words, k=rng.choice([20, 80, 300]))
        texts += [" ".join(base)] * 2
        for _ in range(12):
            edited = list(base)
            for _ in range(rng.randint(1, 4)):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            texts.append(" ".join(edited))
        for _ in range(12):
            base = list(base)
            base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(" ".join(base))
    texts += [f"{passage} {' '.join(rng.choices(words, k=rng.randint(1, 60)))}" for _ in range(30)]
    rng.shuffle(texts)
    return list(enumerate(texts, start=5))


def test_groups_equal_brute_force(spark, monkeypatch):
    rows = _texts(1)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, id string").repartition(3)
    got = near_duplicate_groups(docs, size=4, percent=85)
    assert set(map(tuple, got.collect())) == _expected(rows, 4, 85)
    monkeypatch.setattr(ngram_jaccard_join, "BLOCK", 5)
    monkeypatch.setattr(ngram_jaccard_join, "FRAGMENT_BYTES", 4000)
    assert set(map(tuple, near_duplicate_groups(docs, size=4, percent=85).collect())) == _expected(rows, 4, 85)


def test_empty_table_repeated_rows_and_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(empty).collect() == []
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "z")],
                                 "doc_id long, text string")
    assert set(map(tuple, near_duplicate_groups(docs).collect())) == {(1, 2, 1), (2, 1, 2)}


def test_sets_of_very_long_texts_are_counted_exactly(spark):
    # So many n-grams that some share 32 bits of their hashes.
    docs = spark.createDataFrame([(1, " ".join(map(str, range(300_004)))), (2, "a b")], "doc_id long, text string")
    assert set(map(tuple, near_duplicate_groups(docs).collect())) == {(1, 300_000, 1), (2, 1, 2)}
