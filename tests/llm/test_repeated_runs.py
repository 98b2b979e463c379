"""Run detection against brute force over all periods."""

import hashlib
import random

from pawprint.llm.repeated_runs import repeated_runs, run_digests, word_runs


def brute_force(words, periods=4, least=6):
    """Every stretch of one period that no neighbour extends, with its smallest period."""
    found, n = {}, len(words)
    for period in range(1, n // periods + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least, periods * period):
                found.setdefault((start, length), period)
            start = end + 1 if end > start else start + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def random_words(pick):
    """Random words with loops inside, made up for the test."""
    words = []
    for _ in range(pick.randrange(1, 7)):
        words += pick.choices("abcdefgh"[:pick.randrange(1, 9)], k=pick.randrange(1, 12)) * pick.choice([1, 1, 3, 4, 5, 9])
        words += words[-pick.randrange(1, 9):][:pick.randrange(9)]
    return words


def test_runs_of_random_words():
    pick = random.Random(3)
    for _ in range(1500):
        words = random_words(pick)
        for periods, least in ((4, 6), (2, 2)):
            assert word_runs(words, periods, least) == brute_force(words, periods, least), words


def test_texts_and_their_digests(spark):
    pick = random.Random(4)
    texts = [" ".join(random_words(pick)) for _ in range(300)]
    texts += [None, "", " \n", "x", "no " * 5, "no " * 6, "No no " * 9, " a " * 8, "a  " * 8 + "b", "a\tb\n" * 4000]
    docs = spark.createDataFrame([(k // 2, t, "x") for k, t in enumerate(texts)] + [(None, "a " * 7, "y")],
                                 "doc_id long, text string, runs string").repartition(3)
    found = run_digests(repeated_runs(docs))
    expected = []
    for key, text in [(k // 2, t) for k, t in enumerate(texts)] + [(None, "a " * 7)]:
        words = (text or "").encode().split()
        runs = brute_force(words) if len(words) < 5000 else [(0, 8000, 2)]
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        expected.append((key, len(runs), *best, best[0] if best[0] is None else 1000 * best[1] // best[2],
                         hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest(),
                         hashlib.sha256(b" ".join(w for k, w in enumerate(words) if k not in gone)).hexdigest()))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert run_digests(repeated_runs(docs.limit(0))).count() == 0
