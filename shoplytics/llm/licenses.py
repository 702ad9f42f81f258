"""Finding license statements in documents.

Every run of five words of a text is a window, compared with the windows of known
statements by MinHash over its word pairs: each band keeps the smallest of the pairs'
hashes under its own order. Windows that share a band point to a template and a place,
where the statement's own word pairs are counted exactly.

One pair per band makes misses rare: two windows with three of their five pairs in common
share one of the four bands with a probability of 1 - 0.4^4 = 97 %, equal ones always do,
and each further window of a longer statement is another chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 5
BANDS = 4

# Common statements by which works name their license, with its SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
]


def _words(text: Column) -> Column:
    """Runs of letters and digits in lower case (``2.0`` is two)."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def _neighbours(words: Column, join: Callable[[Column, Column], Column]) -> Column:
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), join)


def _pairs(words: Column) -> Column:
    return F.array_distinct(_neighbours(words, lambda a, b: F.concat(a, F.lit(" "), b)))


def _pair_hashes(words: Column) -> Column:
    return _neighbours(words, lambda a, b: F.xxhash64(a, b))


def _windows(df: DataFrame, *columns: str) -> DataFrame:
    """A row for each window and band: ``columns``, the text's ``words``, ``at`` (from 1) and ``band``."""
    last = F.greatest(F.size("words") - (WINDOW - 1), F.lit(1))
    places = df.select(*columns, "words", F.explode(F.when(F.size("words") > 1, F.sequence(F.lit(1), last))).alias("at"))
    word = [F.try_element_at("words", F.col("at") + i) for i in range(WINDOW)]
    hashed = places.select(*columns, "words", "at", *(F.xxhash64(a, b).alias(f"pair_{i}") for i, (a, b) in enumerate(zip(word, word[1:]))))
    # Hashing the pairs' hashes once more, with the band's number, gives each band its own order.
    bands = F.array(*(F.least(*(F.xxhash64(f"pair_{i}", F.lit(band)) for i in range(WINDOW - 1))) for band in range(BANDS)))
    return hashed.select(*columns, "words", "at", F.explode(bands).alias("band"))


def _segments(texts: DataFrame, longest: int) -> DataFrame:
    """Texts cut into segments of bounded length that overlap by ``longest`` words, with the word before each (``offset``)."""
    step = 4 * longest
    begins = F.sequence(F.lit(0), F.size("words") - 1, F.lit(step))
    cut = F.transform(begins, lambda i: F.struct(i.alias("offset"), F.slice("words", i + 1, step + longest).alias("words")))
    return texts.select("doc_id", "text_hash", F.inline(cut))


def find_licenses(docs: DataFrame, templates: DataFrame | None = None, min_containment: float = 0.8, max_words: int = 100_000) -> DataFrame:
    """Each place where a document holds a license statement: ``doc_id, license, first_word, containment``.

    ``templates`` has ``license, text``; statements of less than two words are left out. Their
    windows go to every task, so more than ``max_words`` words in all are refused.
    ``containment`` is the share of the statement's word pairs found at that place, at least
    ``min_containment``. Of overlapping places of one license the fullest stays, then the one of
    the longest statement, then the first.

    Null and empty texts hold none. Repeated documents give their places once. Other columns are ignored.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(TEMPLATES, "license string, text string") if templates is None else templates
    known = known.where("text is not null").select("license", _words(F.col("text")).alias("words")).where(F.size("words") > 1)
    total, longest = known.agg(F.coalesce(F.sum(F.size("words")), F.lit(0)), F.coalesce(F.max(F.size("words")), F.lit(1))).first()
    if total > max_words:
        raise ValueError(f"the license statements have {total} words, more than {max_words}")
    listed = known.withColumns({"pairs": _pairs(F.col("words")), "size": F.size("words")})
    targets = _windows(listed, "license", "pairs", "size").select("license", "pairs", "size", F.col("at").alias("template_at"), "band").distinct()

    # A window without any pair of a statement agrees with none in any band, so only segments with such a pair go on.
    pairs = [r[0] for r in known.select(F.explode(_pair_hashes(F.col("words")))).distinct().collect()]
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _words(F.col("text")).alias("words"))
    near = _segments(texts, longest).where(F.arrays_overlap(_pair_hashes(F.col("words")), F.lit(pairs).cast("array<bigint>")))
    met = _windows(near, "doc_id", "text_hash", "offset").join(F.broadcast(targets), "band")
    first = F.greatest(F.col("at") - F.col("template_at") + 1, F.lit(1))
    placed = met.select("doc_id", "text_hash", "license", "size", "pairs", (F.col("offset") + first).alias("first_word"), F.slice("words", first, F.col("size")).alias("own"))
    held = F.size(F.array_intersect("pairs", _pairs(F.col("own")))) / F.size("pairs")
    found = placed.select("doc_id", "text_hash", "license", "size", "first_word", held.alias("containment")).where(F.col("containment") >= min_containment)
    # Places of one license in one document that overlap form a run; each run gives one row.
    own = Window.partitionBy("doc_id", "text_hash", "license").orderBy("first_word", "size")
    reach = F.max(F.col("first_word") + F.col("size")).over(own.rowsBetween(Window.unboundedPreceding, -1))
    runs = found.distinct().withColumn("begins", F.coalesce((F.col("first_word") >= reach).cast("int"), F.lit(1))).withColumn("run", F.sum("begins").over(own))
    best = F.max(F.struct("containment", "size", (-F.col("first_word")).alias("before"))).alias("best")
    return runs.groupBy("doc_id", "text_hash", "license", "run").agg(best).select("doc_id", "license", (-F.col("best.before")).alias("first_word"), "best.containment")
