"""Find stretches of words that repeat with a period, and cut each to a single period.

A run is a stretch of words with smallest period q (words q apart are equal) that no neighbouring
word extends. Texts stuck in a loop hold runs of many periods.

Each text's suffix automaton is built; its suffix links form a tree in which the path from the
state of a prefix to the root stands for all words' stretches that end there, longest first.
Words are then appended one by one. Appending word i gives the whole path of its prefix the
colour i, the latest end of those stretches, as the access operation of a link-cut tree does.
Before that, the path consists of segments of one colour each. If a segment with colour e reaches
stretches of n words and i - e <= n, the words up to i hold a square with period i - e, which is
the smallest one, and the text repeats from word e - n + 1 on. The last i with the same beginning
and period ends the run. Colours are held per heavy path of the tree, so an access changes
O(log n) of them on average.

In a run of k periods every word stands k times. Words that are rarer in their stretch part it,
again and again, and only what remains goes through the automaton; no run is lost by that.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawprint.llm.words import SPACED, hash_words, text_runs

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _automaton(words: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix automaton: longest stretch and suffix link of each state, and the state of each prefix."""
    steps: list[dict[int, int]] = [{}]
    longest, link, prefixes = [0], [-1], []
    last = 0
    for word in words:
        new = len(steps)
        steps.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and word not in steps[state]:
            steps[state][word] = new
            state = link[state]
        if state >= 0:
            target = steps[state][word]
            if longest[target] > longest[state] + 1:
                copy = len(steps)
                steps.append(steps[target].copy())
                longest.append(longest[state] + 1)
                link.append(link[target])
                while state >= 0 and steps[state].get(word) == target:
                    steps[state][word] = copy
                    state = link[state]
                link[target] = target = copy
            link[new] = target
        prefixes.append(new)
        last = new
    return longest, link, prefixes


def _heavy_paths(longest: list[int], link: list[int]) -> list[int]:
    """The topmost state of each state's heavy path in the tree of suffix links."""
    order = np.argsort(longest, kind="stable").tolist()
    below, heavy = [1] * len(link), [0] * len(link)
    for state in reversed(order[1:]):
        parent = link[state]
        below[parent] += below[state]
        if not heavy[parent] or below[state] > below[heavy[parent]]:
            heavy[parent] = state
    top = list(range(len(link)))
    for state in order[1:]:
        if heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def word_runs(words: Sequence[int], periods: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """All runs of at least ``periods`` (two or more) periods and ``least`` words: (start, length, period), in order."""
    longest, link, prefixes = _automaton(words)
    top = _heavy_paths(longest, link)
    # Per heavy path, (longest stretch, latest end) of its coloured segments; the topmost is last.
    colours: dict[int, list[tuple[int, int]]] = {}
    ends: dict[tuple[int, int], int] = {}
    for i, state in enumerate(prefixes):
        seen = -1
        while state > 0:
            head, reach = top[state], longest[state]
            segments = colours.setdefault(head, [])
            passed = [(0, -1)]
            while segments and segments[-1][0] <= reach:
                passed.append(segments.pop())
            if segments and passed[-1][0] < reach:
                passed.append((reach, segments[-1][1]))
            segments.append((reach, i))
            for n, end in reversed(passed):
                if n and end != seen:
                    seen, period = end, i - end
                    if n + period >= least and n >= (periods - 1) * period:
                        ends[end - n + 1, period] = i
            state = link[head]
    return sorted((start, end - start + 1, period) for (start, period), end in ends.items())


def repetitive(hashes: np.ndarray, at: np.ndarray, periods: int, least: int) -> list[tuple[int, int, int]]:
    """Stretches of texts in which every word stands ``periods`` times: (text, first word, end).

    ``at`` holds the first word of each text and the end. Every run lies within one of them.
    """
    place = np.arange(at[-1])
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    part = owner
    while len(place):
        keys = hashes[place] + part.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        order = np.argsort(keys)
        groups = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        often = np.empty(len(keys), bool)
        often[order] = np.repeat(np.diff(groups, append=len(keys)) >= periods, np.diff(groups, append=len(keys)))
        kept, part = place[often], part[often]
        begins = np.flatnonzero((np.diff(kept, prepend=-2) != 1) | (np.diff(part, prepend=-1) != 0))
        sizes = np.diff(begins, append=len(kept))
        long = np.repeat(sizes >= least, sizes)
        part = np.repeat(np.arange(len(begins)), sizes)[long]
        if long.sum() == len(place):
            begins = begins.tolist()
            firsts, texts = kept[begins], owner[kept[begins]]
            return list(zip(texts.tolist(), (firsts - at[texts]).tolist(), (firsts - at[texts] + sizes).tolist()))
        place = kept[long]
    return []


def collapse(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of a text, a space between each two, without those that repeat a run's first period."""
    words = text.split()
    for start, length, period in runs:
        words[start + period:start + length] = [None] * (length - period)
    return b" ".join([w for w in words if w is not None] if runs else words)


def repeated_runs(docs: DataFrame, periods: int = 4, least: int = 6, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The runs of every text: (doc_id, runs, collapsed), one row per row of ``docs``.

    Words are parted by white space (space and the bytes 9 to 13) and compared exactly. ``runs``
    are those of at least ``periods`` periods (two or more) and ``least`` words, as (start, length,
    period) counted in words, by start, then period. ``collapsed`` is the text with one period of
    each run left, words joined by one space. A null or empty text has no runs and collapses to an
    empty one. Repeated and null ids keep their rows; other columns are ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for first, data, at in text_runs(batch.column("text")):
                for text, begin, end in repetitive(*hash_words(data, at, SPACED), periods, least):
                    numbers: dict[bytes, int] = {}
                    words = [numbers.setdefault(w, len(numbers)) for w in texts[first + text].split()[begin:end]]
                    runs[first + text] += [(s + begin, n, p) for s, n, p in word_runs(words, periods, least)]
            collapsed = [collapse(text or b"", found).decode() for text, found in zip(texts, runs)]
            found = pa.array([[dict(zip(("start", "length", "period"), r)) for r in some] for some in runs], pa.list_(RUN))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found, pa.array(collapsed, pa.string())],
                                             ["doc_id", "runs", "collapsed"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(
        find, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Number, strongest run and digests of the result of :func:`repeated_runs`.

    The strongest run has the most periods, ties to the smallest start, then period; its columns
    are null where there is none.
    """
    strongest = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return found.withColumn("best", strongest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
