"""License notices in documents, found by diagonal voting over word pairs.

Every pair of neighbouring words of a document is joined with the places of
the same pair in known phrases and notices. Hits of one copied passage share
the difference between document and template position, its diagonal. Votes are added up by diagonal and diagonals a
few words apart are merged. Each merged span is then verified: it counts if enough different places of its template
are found in the template's order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license, with the license's label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Notices in common use, of at most 64 words, with the license's label.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Released under the MIT License": "mit",
    "Licensed under the Apache License, Version 2.0": "apache",
    "you may not use this file except in compliance with the License": "apache",
    "licensed under the GNU General Public License, version 3": "gpl",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
}

#: Pairs of these words alone say nothing about a license and are not indexed.
COMMON_WORDS = {"a", "and", "any", "are", "by", "can", "in", "is", "it", "may", "not", "of", "or", "the", "this", "to", "under", "with", "you"}
SHIFT = 3
COVERAGE = 0.8


def _template_rows() -> list[tuple[int, str, bool, int, int, str, str]]:
    rows = []
    for number, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()]):
        words = [w for w in re.split(NOT_WORD, text.lower()) if w]
        pairs = [(at, *pair) for at, pair in enumerate(zip(words, words[1:])) if not set(pair) <= COMMON_WORDS]
        rows += [(number, label, text in PHRASES, len(pairs), *pair) for pair in pairs]
    return rows


def _in_order(diagonals: Column) -> Column:
    """Most template places that hits of merged diagonals (diagonal, places as bits) find in order.

    Each place counts once, and from one to the next the text may gain or lose SHIFT words, so the
    length of a span is bounded by that of its template.
    """
    hit = lambda diagonal, at: F.struct((diagonal + at).alias("place"), at.alias("at"), diagonal.alias("diagonal"))
    places = lambda bits: F.filter(F.sequence(F.lit(0), F.lit(63)), lambda at: F.getbit(bits, at) == 1)
    hits = F.array_sort(F.flatten(F.transform(diagonals, lambda d: F.transform(places(d["places"]), lambda at: hit(d["diagonal"], at)))))
    chain = "struct<best:int,near:array<struct<place:int,at:int,diagonal:int,found:int>>>"

    def add(done: Column, new: Column) -> Column:
        near = F.filter(done["near"], lambda h: h["place"] >= new["place"] - F.lit(64 + SHIFT))
        fits = lambda h: (h["at"] < new["at"]) & (h["place"] < new["place"]) & (F.abs(new["diagonal"] - h["diagonal"]) <= SHIFT)
        found = F.coalesce(F.array_max(F.transform(F.filter(near, fits), lambda h: h["found"])), F.lit(0)) + 1
        added = F.array(F.struct(new["place"].alias("place"), new["at"].alias("at"), new["diagonal"].alias("diagonal"), found.alias("found")))
        return F.struct(F.greatest(done["best"], found).alias("best"), F.concat(near, added).alias("near")).cast(chain)

    none = F.struct(F.lit(0).alias("best"), F.array().alias("near")).cast(chain)
    return F.aggregate(hits, none, add, lambda done: done["best"])


def license_scan(docs: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``n_base`` counts the places of the phrases, ``first_word`` and
    ``last_word`` are their smallest and largest start. ``labels`` adds those
    of notices of which at least ``coverage`` is found; ``score`` is the best coverage of any notice. Null texts have
    no words. Rows that repeat a doc_id are scanned each.
    """
    templates = docs.sparkSession.createDataFrame(
        _template_rows(), "template int, label string, phrase boolean, pairs int, at int, left string, right string"
    ).select("template", "label", "phrase", "pairs", "at", F.xxhash64("left", "right").alias("pair"))
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), NOT_WORD), "")
    pairs = F.expr("transform(sequence(0, greatest(size(words) - 2, 0)), i -> xxhash64(get(words, i), get(words, i + 1)))")
    hits = (
        docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words.alias("words"))
        .select("doc_id", "row", F.size("words").cast("long").alias("n_words"), F.posexplode(pairs).alias("place", "pair"))
        .join(F.broadcast(templates), "pair", "left")
        .filter("template is not null or place = 0")
        .withColumn("diagonal", F.col("place") - F.col("at"))
    )
    key = ["doc_id", "row", "n_words", "template", "label", "phrase", "pairs"]
    votes = hits.groupBy(*key, "diagonal").agg(F.coalesce(F.bit_or(F.expr("shiftleft(1L, at)")), F.lit(0)).alias("places"))
    in_order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order) > SHIFT
    runs = votes.withColumn("run", F.sum(F.when(F.col("phrase") | F.coalesce(apart, F.lit(True)), 1).otherwise(0)).over(in_order))
    spans = runs.groupBy(*key, "run").agg(
        F.min("diagonal").alias("start"), F.bit_or("places").alias("places"), F.collect_list(F.struct("diagonal", "places")).alias("diagonals")
    )
    in_order = F.when(F.size("diagonals") > 1, _in_order(F.col("diagonals"))).otherwise(F.bit_count("places"))
    spans = spans.withColumn("votes", in_order)
    covered = F.col("votes") / F.col("pairs")
    base = F.col("phrase") & (F.col("votes") == F.col("pairs"))
    found = base | (~F.col("phrase") & (covered >= coverage))

    def labels(wanted):
        return F.array_join(F.array_sort(F.collect_set(F.when(wanted, F.col("label")))), ",")

    return spans.groupBy("row", "doc_id", "n_words").agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        labels(base).alias("base_labels"),
        labels(found).alias("labels"),
        F.coalesce(F.max(F.when(~F.col("phrase"), covered)), F.lit(0.0)).alias("score"),
    ).drop("row")
