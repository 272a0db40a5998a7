"""The licence of every file, from its own notice or the nearest licence file above it.

A file states its licence in one of four ways, the surest first: an SPDX tag, a passage (a whole licence
text or the header that a licence asks for), a licence's title on a line of its own, or a short notice.
A passage counts by the share of its three-word phrases that the file holds, so line breaks, comment
marks, filled-in names and the code around it don't matter.

Other lines are compared with short notices by the cosine of their TF-IDF vectors.  Document counts of
the notices' words come from all files.  Only lines that hold a heavy word of a notice can reach the
threshold, so all others are left out before any vector is built: what the light words of a notice
could add up to stays below it.  Files without a notice take the licence of the closest directory
above them that has a licence file.  All steps are DataFrame operations.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtherm.llm.stored import stored

#: Short notices of common licences, as authors put them into files.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, version 2.0.",
}
FREE = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License "
LATER = FREE + "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
ONLY = FREE + "version {} as published by the Free Software Foundation."
CREATIVE_COMMONS = (
    "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of "
    "this Creative Commons {} 4.0 International Public License (\"Public License\").")
#: Headers and opening passages, each with the licence it stands for.
HEADERS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("MIT", "Use of this source code is governed by an MIT-style license"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may "
                "not use this file except in compliance with the License."),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    *((f"{name}-{version}", header.format(work, kind, version.removesuffix(".0"))) for header in (LATER, ONLY) for name, kind, work, versions in (
        ("GPL", "General", "program", ("1.0", "2.0", "3.0")), ("AGPL", "Affero General", "program", ("3.0",)),
        ("LGPL", "Library General", "library", ("2.0",)), ("LGPL", "Lesser General", "library", ("2.1", "3.0")),
    ) for version in versions),
    *((f"CC-{code}-4.0", CREATIVE_COMMONS.format(name)) for code, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))),
]
#: Titles as words; a line that holds nothing else states the licence.
TITLES = {
    "0BSD": ["bsd zero clause license", "zero clause bsd license"],
    "Apache-2.0": ["apache license 2 0", "apache license version 2 0", "apache 2 0 license"],
    "BSD-2-Clause": ["bsd 2 clause license", "the 2 clause bsd license", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "the 3 clause bsd license", "new bsd license"],
    "GPL-2.0": ["gnu general public license version 2", "gnu general public license v2 0"],
    "GPL-3.0": ["gnu general public license version 3", "gnu general public license v3 0"],
    "ISC": ["isc license", "the isc license"],
    "MIT": ["mit license", "the mit license", "the mit license mit"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license 2 0"],
}
#: Every tag, passage and title speaks of a licence, a copyright or a permission.
STATEMENT = "(?i)licen[cs]e|copyright|permission"
SPDX_ID = r"\(*[a-z0-9][a-z0-9.+-]*(?<![.-])\)*"
SPDX_TAG = rf"(?i)SPDX-License-Identifier:[ \t]*({SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{SPDX_ID})*)"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.[a-z]+)?$"
WORD_BREAK = "[^a-z0-9]+"


def words_of(text: str) -> list[str]:
    return [w for w in re.split(WORD_BREAK, text.lower()) if w]


def word_array(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), WORD_BREAK), lambda w: w != "")


def phrases(words: str) -> Column:
    """The distinct runs of three words of an array of words."""
    later = lambda n: F.slice(words, n + 1, F.size(words))
    join = lambda a, b: F.concat(a, F.lit(" "), b)  # null past the last word
    return F.array_distinct(F.array_compact(F.zip_with(F.zip_with(words, later(1), join), later(2), join)))


def passages() -> list[tuple[str, str]]:
    """Licence texts and headers, each with its licence."""
    texts = [f for f in package_files(__package__).joinpath("licence_texts").iterdir() if f.name.endswith(".txt")]
    return HEADERS + sorted((f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in texts)


def stated_licences(files: DataFrame, least: float) -> DataFrame:
    """(_file, sure, held, score, licence) of every SPDX tag, known passage and title in the files."""
    spark = files.sparkSession
    files = stored(files.where(F.col("text").rlike(STATEMENT)).select("_file", "text"), "licence_statements")
    # "or later" and "only" say which versions apply, not which licence
    tag = F.regexp_replace(F.regexp_extract("text", SPDX_TAG, 1), r"(?i)(-only|-or-later|\+)(?![a-z0-9.+-])", "")
    tags = files.select("_file", F.lit(3).alias("sure"), F.lit(0).cast("long").alias("held"), F.lit(1.0).alias("score"),
                        tag.alias("licence")).where("licence <> ''")

    known = spark.createDataFrame([(n, *x) for n, x in enumerate(passages())], "passage int, licence string, text string")
    known = known.select("passage", "licence", word_array(F.col("text")).alias("words")).select("passage", "licence", phrases("words").alias("all"))
    known = known.select("passage", "licence", F.size("all").alias("size"), F.explode("all").alias("phrase"))
    held = (files.select("_file", word_array(F.col("text")).alias("words")).select("_file", F.explode(phrases("words")).alias("phrase"))
            .join(F.broadcast(known), "phrase").groupBy("_file", "passage", "licence", "size").agg(F.count_distinct("phrase").alias("held")))
    texts = held.select("_file", F.lit(2).alias("sure"), "held", F.round(F.col("held") / F.col("size"), 6).alias("score"), "licence")

    names = spark.createDataFrame([(t, name) for name, titles in TITLES.items() for t in titles], "title string, licence string")
    lines = files.select("_file", F.explode(F.split("text", "\n")).alias("line")).where(F.col("line").rlike(STATEMENT))
    titles = (lines.select("_file", F.concat_ws(" ", word_array(F.col("line"))).alias("title")).join(F.broadcast(names), "title")
              .select("_file", F.lit(1).alias("sure"), F.lit(0).cast("long").alias("held"), F.lit(1.0).alias("score"), "licence"))
    return reduce(DataFrame.unionByName, [tags, texts.where(F.col("score") >= least), titles])


def notice_weights(files: DataFrame, notices: dict[str, str]) -> tuple[dict[str, float], float]:
    """The inverse document frequency of each notice word, and that of a word in no file."""
    terms = sorted({w for text in notices.values() for w in words_of(text)})
    held = F.array_intersect(word_array(F.col("text")), F.array(*map(F.lit, terms)))
    count = {r["term"]: r["count"] for r in files.select(F.explode(held).alias("term")).groupBy("term").count().collect()}
    total = files.count()
    return {w: math.log((1 + total) / (1 + count.get(w, 0))) + 1 for w in terms}, math.log(1 + total) + 1


def notice_vectors(notices: dict[str, str], weight: dict[str, float]) -> dict[str, dict[str, float]]:
    """Each notice as words with weights of length one."""
    vectors = {}
    for name, text in notices.items():
        words = words_of(text)
        vector = {w: words.count(w) * weight[w] for w in words}
        norm = math.sqrt(sum(x * x for x in vector.values()))
        vectors[name] = {w: x / norm for w, x in vector.items()}
    return vectors


def heavy_words(vectors: dict[str, dict[str, float]], least: float) -> set[str]:
    """Words of which a line needs one to reach ``least``: the lighter rest of a notice can't."""
    heavy = set()
    for vector in vectors.values():
        rest = 0.0
        for word, x in sorted(vector.items(), key=lambda item: item[1]):
            rest += x * x
            if math.sqrt(rest) >= least - 1e-9:
                heavy.add(word)
    return heavy


def noticed_licences(files: DataFrame, notices: dict[str, str], least: float) -> DataFrame:
    """(_file, score, licence) of every line that is like a notice."""
    spark = files.sparkSession
    weight, unseen = notice_weights(files, notices)
    vectors = notice_vectors(notices, weight)
    # the notices' words are a fixed table of some dozens of rows
    terms = F.broadcast(spark.createDataFrame(
        [(w, name, x) for name, vector in vectors.items() for w, x in vector.items()], "word string, licence string, part double"))
    weights = F.broadcast(spark.createDataFrame(sorted(weight.items()), "word string, weight double"))
    heavy = r"(?i)(?<![a-z0-9])(" + "|".join(sorted(heavy_words(vectors, least))) + ")(?![a-z0-9])"
    lines = (files.where(F.col("text").rlike(heavy)).select("_file", F.explode(F.split("text", "\n")).alias("line"))
             .where(F.col("line").rlike(heavy)).distinct())
    words = (lines.select("_file", "line", F.explode(word_array(F.col("line"))).alias("word"))
             .groupBy("_file", "line", "word").count()
             .join(weights, "word", "left").withColumn("x", F.col("count") * F.coalesce("weight", F.lit(unseen))))
    norms = words.groupBy("_file", "line").agg(F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("norm"))
    products = words.join(terms, "word").groupBy("_file", "line", "licence").agg(F.sum(F.col("x") * F.col("part")).alias("dot"))
    scored = products.join(norms, ["_file", "line"]).withColumn("score", F.round(F.col("dot") / F.col("norm"), 6))
    return scored.where(F.col("score") >= least).select("_file", "score", "licence")


def own_licences(files: DataFrame, notices: dict[str, str], least: float) -> DataFrame:
    """(_file, licence, score) of each file that states a licence: the surest statement, of passages the longest."""
    noticed = noticed_licences(files, notices, least).select(
        "_file", F.lit(0).alias("sure"), F.lit(0).cast("long").alias("held"), "score", "licence")
    best = F.max(F.struct("sure", "held", "score", "licence")).alias("best")
    return (stated_licences(files, least).unionByName(noticed).groupBy("_file").agg(best)
            .select("_file", "best.licence", "best.score"))


def scan_licences(files: DataFrame, notices: dict[str, str] | None = None, least: float = 0.7) -> DataFrame:
    """Every file without its text, but with ``licence``, ``score`` and ``found_in``.

    ``files`` has ``path``, with ``/`` between directories, and ``text``; other columns stay, save those
    with the name of a new one.  ``found_in`` is the file's own path where it has a notice, else the directory whose licence
    file counts, else null, as is the licence then.  Null texts have no notice, and rows without a path
    no licence.  Of a text's notices the best counts; ties go to the last name.  Rows of one path may have different
    texts: each has its own licence, and a directory passes on the best of its licence files.
    ``notices`` replace the short notices; tags, passages and titles always count.  ``least`` is the cosine that a
    line needs with a notice, and the share of a passage's phrases that a file needs.
    """
    # a text's licence depends on nothing else, so path and text are key enough
    files = (files.drop("licence", "score", "found_in", "directory")
             .withColumn("_file", F.struct("path", F.md5(F.col("text").cast("binary")).alias("digest"))))
    own = own_licences(files.where("path is not null"), notices or NOTICES, least)
    parent = lambda path: F.regexp_replace(path, "/?[^/]*$", "")
    licensed = (own.where(F.col("_file.path").rlike(LICENCE_FILE)).groupBy(parent(F.col("_file.path")).alias("above"))
                .agg(F.max(F.struct("score", "licence")).alias("given")))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    directories = files.where("path is not null").select(parent(F.col("path")).alias("directory")).distinct()
    nearest = (directories.select("directory", F.explode(F.array_distinct(above)).alias("above")).join(licensed, "above")
               .groupBy("directory").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("_near")))
    kept = files.drop("text")
    return (kept.withColumn("directory", parent(F.col("path"))).join(own, "_file", "left")
            .join(nearest, "directory", "left")
            .select(*kept.drop("_file").columns, F.coalesce("licence", "_near.given.licence").alias("licence"),
                    F.coalesce("score", "_near.given.score").alias("score"),
                    F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("_near.above")).alias("found_in")))
