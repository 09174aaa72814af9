"""Find licence notices: exact phrases, and lines that contain a known notice's words.

The second part is an exact set-similarity join.  The words of the notices are
ordered by their frequency in the whole corpus, rarest first.  A block that
holds enough of a notice's words must share one of the rarest of them, so only
blocks with such a word are compared; a block with too few words, or whose shared
word comes too late in either order, is left out before the exact comparison.
A block is a few consecutive lines, since notices are often wrapped.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.frames import row_key, saved

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Lines over which a notice may be wrapped.
BLOCK_LINES = 3

#: Label and words of known notices; a label may have several.
NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("apache-2", "you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]


def _plain(text: Column) -> Column:
    """The words of a text in lower case with one space between."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.trim(F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def find_phrases(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``key, doc_id, n_words, n_base, first_word, last_word, base_labels`` (array) per document."""
    rows = docs.select(row_key(docs).alias("key"), "doc_id", _plain(F.coalesce("text", F.lit(""))).alias("plain"))
    rows = rows.withColumn("n_words", F.when(F.col("plain") == "", 0).otherwise(_spaces(F.col("plain")) + 1).cast("long"))
    has = F.lit(False)
    for phrase in phrases:
        has = has | F.contains("plain", F.lit(phrase))
    # every word stands between spaces of its own, so that neighbouring phrases share none
    wide = F.concat(F.lit(" "), F.replace("plain", F.lit(" "), F.lit("  ")), F.lit(" "))
    rows = rows.select("key", "doc_id", "n_words", F.when(has, wide).alias("wide"))
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in phrases.items():
        spaced = " " + phrase.replace(" ", "  ") + " "
        n = (F.length("wide") - F.length(F.replace("wide", F.lit(spaced), F.lit("")))) / len(spaced)
        found = F.contains("wide", F.lit(spaced))
        before, after = F.substring_index("wide", spaced, 1), F.substring_index("wide", spaced, -1)
        counts.append(F.when(found, n).otherwise(0))
        firsts.append(F.when(found, _spaces(before) / 2))
        lasts.append(F.when(found, F.col("n_words") - _spaces(after) / 2 - len(phrase.split())))
        labels.append(F.when(found, label))
    return rows.select(
        "key",
        "doc_id",
        "n_words",
        sum(counts).cast("long").alias("n_base"),
        F.array_min(F.array(*firsts)).cast("long").alias("first_word"),
        F.array_max(F.array(*lasts)).cast("long").alias("last_word"),
        F.array_distinct(F.array_compact(F.array(*labels))).alias("base_labels"),
    )


def join_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, threshold: float = 0.92) -> DataFrame:
    """Blocks that hold at least ``threshold`` of a notice's distinct words: ``key, line, label, score``.

    A block begins with a line that has a notice's word, numbered from 0 by
    ``line``, and holds the next ``BLOCK_LINES - 1`` lines as well.
    """
    sets = [(label, list(dict.fromkeys(words.split()))) for label, words in notices]
    vocabulary = sorted({word for _, words in sets for word in words})
    literal = lambda words: F.array(*map(F.lit, words))
    needs = [math.ceil(threshold * len(words)) for _, words in sets]
    # a line keeps only words of notices, so joining lines costs little
    lines = F.transform(F.split("text", "\n"), lambda line: F.array_intersect(literal(vocabulary), F.split(_plain(line), " ")))
    lines = docs.select(row_key(docs).alias("key"), F.explode(F.array(lines)).alias("lines"))
    block = lambda line, at: F.when(F.size(line) > 0, F.array_distinct(F.flatten(F.slice("lines", at + 1, BLOCK_LINES))))
    blocks = lines.select("key", F.posexplode(F.transform("lines", block)).alias("line", "words"))
    blocks = saved(blocks.where(F.size("words") >= min(needs)), "notice_blocks")

    counted = blocks.select(F.explode("words").alias("word")).groupBy("word").count().collect()
    frequency = {row["word"]: row["count"] for row in counted}
    order = sorted(vocabulary, key=lambda word: (frequency.get(word, 0), word))
    heads = []
    for (label, words), need in zip(sets, needs):
        ranked = sorted(words, key=order.index)
        heads += [(label, ranked, need, word, place) for place, word in enumerate(ranked[: len(ranked) - need + 1])]
    # as many rows as the notices have words, whatever the corpus
    heads = docs.sparkSession.createDataFrame(heads, "label string, notice array<string>, need int, head string, place int")

    ranked = blocks.select("key", "line", F.array_intersect(literal(order), "words").alias("words"))
    shared = F.slice("words", F.lit(1), F.size("words") - min(needs) + 1)
    pairs = ranked.select("*", F.posexplode(shared).alias("at", "head")).join(F.broadcast(heads), "head")
    left = F.least(F.size("words") - F.col("at"), F.size("notice") - F.col("place"))
    common = F.size(F.array_intersect("words", "notice"))
    pairs = pairs.where((F.size("words") >= F.col("need")) & (left >= F.col("need"))).where(common >= F.col("need"))
    return pairs.groupBy("key", "line", "label").agg(F.max(common / F.size("notice")).alias("score"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES, threshold: float = 0.92) -> DataFrame:
    """Licence labels of every document.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score``: labels as arrays; the score is the best share of a notice's
    words in one block of lines, 1 where a phrase occurs and 0 where nothing is found.  A
    null text counts as empty.  Rows that agree in id and text get equal
    results; an empty table gives an empty one.
    """
    found = join_notices(docs, notices, threshold).groupBy("key").agg(F.collect_set("label").alias("found"), F.max("score").alias("best"))
    found = found.select(F.col("key.a").alias("a"), F.col("key.b").alias("b"), "found", "best")
    base = find_phrases(docs, phrases).select("*", "key.a", "key.b")
    none = F.array().cast("array<string>")
    return base.join(found, ["a", "b"], "left").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_sort("base_labels").alias("base_labels"),
        F.array_sort(F.array_union("base_labels", F.coalesce("found", none))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )
