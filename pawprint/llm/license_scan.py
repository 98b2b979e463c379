"""Find licence notices in texts by their likeness to templates."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.tables import read_table

#: Customary one-line notices of common licences: (SPDX identifier, text).
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
]


def normalised(text: Column) -> Column:
    """Lower case, with each run of other characters than letters and digits as one space."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def bigrams(words: Column) -> Column:
    """Distinct pairs of neighbouring words; a single word pairs with nothing."""
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b)))


def telling_words(pairs: list[str], common: float) -> set[str]:
    """Words of a template, long ones first, of which every text that shares ``common`` bigrams has one."""
    found, left = set(), [set(p.split(" ")) for p in pairs]
    while left and len(left) >= common:
        found.add(max(set().union(*left), key=lambda w: (len(w), w)))
        left = [p for p in left if not p & found]
    return found


def scan_licences(docs: DataFrame, templates: Iterable[tuple[str, str]] = tuple(TEMPLATES), percent: int = 80,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines of the texts that are ``percent`` or more alike to a licence template.

    Likeness is the Dice coefficient of the sets of word bigrams, twice the common ones by the sum
    of both sizes. Sets whose sizes alone rule the threshold out are never compared, and lines
    without a telling word of any template are not even split. Each line is
    judged where it is read, without a shuffle, so common lines and long texts need no care.

    Returns (id, line_no from 1, licence, likeness); of several templates the most alike, then the
    first identifier. Null and empty texts, and lines of one word, match nothing.
    """
    low, high = percent / (200 - percent), (200 - percent) / percent
    known = docs.sparkSession.createDataFrame(list(templates), "licence string, text string").select(
        "licence", bigrams(F.split(normalised(F.col("text")), " ")).alias("pairs")).where("size(pairs) > 0").collect()
    if not known:
        raise ValueError("no template has two words")
    shapes = F.array(*(F.struct(F.lit(t.licence).alias("licence"), F.array(*map(F.lit, t.pairs)).alias("pairs")) for t in known))
    sizes = [len(t.pairs) for t in known]
    words = sorted(set().union(*(telling_words(t.pairs, percent / 200 * (1 + low) * len(t.pairs)) for t in known)))
    lines = docs.select(F.col(id_col), F.posexplode(F.split(F.lower(text_col), "\n")).alias("line_no", "line"))
    lines = lines.where(reduce(or_, (F.contains(F.col("line"), F.lit(w)) for w in words)))
    # explode() of a single value keeps Spark from computing it again for each later use
    lines = lines.select(id_col, "line_no", F.explode(F.array(F.split(normalised(F.col("line")), " "))).alias("words"))
    lines = (lines.where(F.size("words") > min(sizes) * low)
             .select(id_col, "line_no", F.explode(F.array(bigrams(F.col("words")))).alias("pairs"))
             .where(F.size("pairs").between(min(sizes) * low, max(sizes) * high)))
    near = F.filter(shapes, lambda t: F.size("pairs").between(F.size(t["pairs"]) * low, F.size(t["pairs"]) * high))
    rated = F.transform(near, lambda t: F.struct(
        (-2.0 * F.size(F.array_intersect("pairs", t["pairs"])) / (F.size("pairs") + F.size(t["pairs"]))).alias("unlike"),
        t["licence"].alias("licence")))
    return (lines.select(id_col, "line_no", F.explode(F.array(F.array_min(rated))).alias("best")).where(F.col("best.unlike") * -100 >= percent - 1e-9)
            .select(id_col, (F.col("line_no") + 1).alias("line_no"), "best.licence", (-F.col("best.unlike")).alias("likeness")))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licences(read_table(spark, folder, "documents"))
