"""Finding licence notices by diagonal voting.

Every run of ``GRAM`` words of every document is joined with the places it has in the licence
templates. Matches of one notice lie on one diagonal (document position less template position);
an added or missing word moves the rest to the next one. Matches are gathered by diagonal,
neighbouring diagonals are merged, and a span counts when its matches cover enough words of its
template, among them the names that tell the notice from those of other licences.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.session import read_table

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 3
SLACK = 3
MIN_COVER = 0.6

#: Phrases that name a licence wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices as projects put them into their files, each with its label and the names, if any, that
#: must stand in it unbroken: "Released under the BSD License" is no edited MIT notice.
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache", "version 2"),
    ("apache-2.0", "Licensed under the Apache License v2.0", "apache", "v2"),
    ("apache-2.0", "Licensed under the Apache License 2.0", "apache", "license 2"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("mit", "Released under the MIT License", "mit"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3", "gnu general", "version 3"),
    ("gpl-3.0", "licensed under the GNU General Public License v3", "gnu general", "v3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", "by nc 4"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", "by sa 4"),
    ("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License", "attribution 4"),
)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def grams(words: str) -> Column:
    """Hashes of all runs of GRAM words of the array column ``words``."""
    count = F.greatest(F.size(words) - (GRAM - 1), F.lit(0))
    runs = F.arrays_zip(*(F.slice(words, k + 1, count).alias(f"w{k}") for k in range(GRAM)))
    return F.transform(runs, lambda x: F.xxhash64(x))


def _places(words: str, phrase: str) -> Column:
    """Where the words of ``phrase`` stand one after the other."""
    parts = phrase.split()
    here = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: reduce(
        Column.__and__, (F.coalesce(F.get(words, i + k) == p, F.lit(False)) for k, p in enumerate(parts))))
    return F.when(F.array_contains(words, parts[0]), here).otherwise(F.array().cast("array<int>"))


def _marks(first: int, count: int) -> range:
    """Marks of ``count`` words from ``first`` on: 2i for word i, 2i + 1 for its standing right before the next."""
    return range(2 * first, 2 * (first + count) - 1)


def _name_marks(text: str, names: list[str]) -> list[int]:
    """The marks of the first place of each name in a template."""
    words = [w for w in re.split(NOT_WORD, text.lower()) if w]
    parts = [name.split() for name in names]
    return [m for p in parts for m in _marks(next(i for i in range(len(words)) if words[i:i + len(p)] == p), len(p))]


def template_places(spark: SparkSession, templates=TEMPLATES) -> DataFrame:
    """(template, label, size in words, needed marks, hash, at) of every run of words of the templates."""
    notices = F.array(*(F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(text).alias("text"),
                                 F.array(*map(F.lit, _name_marks(text, names))).cast("array<int>").alias("needed"))
                        for i, (label, text, *names) in enumerate(templates)))
    rows = spark.range(1).select(F.inline(notices)).withColumn("words", words_of(F.col("text")))
    return rows.select("template", "label", F.size("words").alias("size"), "needed",
                       F.posexplode(grams("words")).alias("at", "hash"))


def licence_spans(docs: DataFrame, templates=TEMPLATES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Verified spans: ``id, content, label, start, words, cover``.

    ``start`` and ``words`` are positions and counts of words in the text, ``cover`` is the share of
    the template's words that stand in matching runs.
    """
    words = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("content"),
                        words_of(F.col(text_col)).alias("words"))
    runs = words.select("id", "content", F.posexplode(grams("words")).alias("place", "hash"))
    # The templates are a fixed list, so their places can be sent to every executor.
    votes = (runs.join(F.broadcast(template_places(docs.sparkSession, templates)), "hash")
             .withColumn("diagonal", F.col("place") - F.col("at")))
    notice = ["id", "content", "template", "label", "size", "needed"]
    lines = votes.groupBy(*notice, "diagonal").agg(
        F.min("place").alias("start"), F.max("place").alias("stop"), F.collect_set("at").alias("at"))
    order = Window.partitionBy("id", "content", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > SLACK, F.lit(True))
    spans = (lines.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(order))
             .groupBy(*notice, "span")
             .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.flatten(F.collect_set("at")).alias("at")))
    marks = F.array_distinct(F.flatten(F.transform("at", lambda a: F.sequence(2 * a, 2 * a + 2 * (GRAM - 1)))))
    cover = F.size(F.filter("marks", lambda m: m % 2 == 0)) / F.col("size")
    return (spans.withColumn("marks", marks).withColumn("cover", cover)
            .where((F.col("cover") >= MIN_COVER) & (F.size(F.array_except("needed", "marks")) == 0))
            .select("id", "content", "label", "start", (F.col("stop") - F.col("start") + GRAM).alias("words"), "cover"))


def scan_licences(docs: DataFrame, templates=TEMPLATES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence labels of every row of ``docs``.

    ``id_col, n_words, n_base, first_word, last_word, base_labels, labels, score``: the number of
    places where one of ``PHRASES`` stands, the first and last of them in words from 0, the labels of
    these phrases, the same with those of verified template spans, and the best cover of a span (0
    without one). A null text is empty: no words and no labels. Repeated rows get the same labels,
    an empty table gives an empty result, and further columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("content"),
                       words_of(F.col(text_col)).alias("words"))
    rows = rows.select("id", "content", F.size("words").cast("long").alias("n_words"),
                       *(_places("words", p).alias(label) for p, label in PHRASES.items()))
    every = F.concat(*(F.col(f"`{label}`") for label in PHRASES.values()))
    base = F.array_compact(F.array(*(F.when(F.size(f"`{label}`") > 0, F.lit(label)) for label in PHRASES.values())))
    rows = rows.select("id", "content", "n_words", every.alias("places"), base.alias("base"))
    found = (licence_spans(docs, templates, id_col, text_col)
             .groupBy(F.col("id").alias("of"), F.col("content").alias("text_hash"))
             .agg(F.collect_set("label").alias("found"), F.max("cover").alias("cover")))
    joined = rows.join(found, F.col("id").eqNullSafe(F.col("of")) & (F.col("content") == F.col("text_hash")), "left")
    both = F.array_union("base", F.coalesce("found", F.array().cast("array<string>")))
    return joined.select(
        F.col("id").alias(id_col), "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join(F.array_sort("base"), ",").alias("base_labels"), F.array_join(F.array_sort(both), ",").alias("labels"),
        F.coalesce("cover", F.lit(0.0)).alias("score"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every document of the ``documents`` table."""
    return scan_licences(read_table(spark, root, "documents"))
