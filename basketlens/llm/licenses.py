"""Finding license notices in documents, in DataFrame functions only.

Documents are cut into overlapping blocks of words. A block matches a notice if
it holds at least nine tenths of the notice's distinct words. Matches come from
an exact set-similarity join: the words of all notices are ordered by how many
documents hold them, rarest first, and a block meets a notice only through the
rare words at the beginning of both (prefix filter), if it has enough words
(length filter) and enough words left after the one they meet on (positional
filter). What remains is counted exactly.
"""

from __future__ import annotations

import json
import re
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.plans.io import table_path

#: Phrases that name a license or a reserved right wherever their words stand together.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

#: Wordings by which works state their license: (label, wording).
NOTICES = (
    ("mit", "released under the MIT License"),
    ("mit", "licensed under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            " associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache-2.0", "licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"
            " provided that the following conditions are met"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published"
            " by the Free Software Foundation"),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc-4.0", "licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "licensed under CC BY-SA 4.0"),
    ("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("public-domain", "dedicated to the public domain"),
)

#: A notice of up to one word more than one of these reaches is looked for in
#: blocks of twice the reach that begin every reach words, so it always lies
#: whole in a block.
REACHES = (8, 32, 128)

_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_INDEX_SCHEMA = "array<struct<reach int, token string, place int, required int, label string, notice array<string>>>"


def words_of(text: Column) -> Column:
    """The words of a text: runs of digits, letters and characters beyond
    ASCII, with A-Z as a-z. A null text has none."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, _GAPS), "")


def _array(words: list[str]) -> Column:
    return F.array(*[F.lit(word) for word in words]).cast("array<string>")


def _rarest_first(docs: DataFrame, words: set[str]) -> list[str]:
    """``words`` by the number of documents that hold them. Gathers a number per word of the notices."""
    found = docs.select(F.explode(F.array_intersect(_array(sorted(words)), words_of(F.col("text")))).alias("word"))
    counts = dict(found.groupBy("word").count().collect())
    return sorted(words, key=lambda word: (counts.get(word, 0), word))


def _notice_index(notices, order: list[str], percent: int) -> list[dict]:
    """One entry per notice and word of its prefix."""
    index = []
    for label, wording in notices:
        words = re.split(_GAPS, wording.lower().strip(string.punctuation + " "))
        tokens = sorted(set(words), key=order.index)
        required = -(-percent * len(tokens) // 100)
        reach = next((r for r in REACHES if len(words) <= r + 1), None)
        if reach is None:
            raise ValueError(f"the notice for {label} has more than {REACHES[-1] + 1} words")
        index += [{"reach": reach, "token": token, "place": i, "required": required, "label": label, "notice": tokens}
                  for i, token in enumerate(tokens[: len(tokens) - required + 1])]
    return index


def license_blocks(docs: DataFrame, notices=NOTICES, percent: int = 90) -> DataFrame:
    """Every block of words that holds ``percent`` of a notice's words.

    Takes ``doc_id`` and ``text``. Returns per block and notice ``doc_id``,
    ``text_hash`` (xxhash64 of the text), ``first_word`` (where the block
    begins, in words from 0), ``n_words`` (the block's full length), ``label``
    and ``containment``, the share of the notice's distinct words in it.
    Neighbouring blocks overlap, so one notice can be found in two. Repeated
    rows give repeated blocks; null and empty texts give none.
    """
    plain = [(label, re.split(_GAPS, wording.lower().strip(string.punctuation + " "))) for label, wording in notices]
    order = _rarest_first(docs, {word for _, words in plain for word in words})
    index = _notice_index(notices, order, percent)
    in_reach = {reach: [entry for entry in index if entry["reach"] == reach] for reach in REACHES}

    def blocks(reach: int) -> Column:
        entries = in_reach[reach]
        known = {word for entry in entries for word in entry["notice"]}
        vocabulary = _array([word for word in order if word in known])
        last = F.greatest(F.ceil(F.size("words") / reach).cast("int") - 2, F.lit(0))
        cut = F.transform(F.sequence(F.lit(0), last), lambda k: F.struct(
            F.lit(reach).alias("reach"), (k * reach).alias("first_word"),
            F.array_intersect(vocabulary, F.slice("words", k * reach + 1, 2 * reach)).alias("tokens")))
        return F.filter(cut, lambda block: F.size(block["tokens"]) >= min(entry["required"] for entry in entries))

    texts = docs.select("doc_id", F.xxhash64(F.col("text").cast("string")).alias("text_hash"), words_of(F.col("text")).alias("words"))
    texts = texts.where(F.arrays_overlap("words", _array(sorted({entry["token"] for entry in index}))))
    cut = texts.select("doc_id", "text_hash", F.inline(F.concat(*[blocks(reach) for reach in REACHES if in_reach[reach]])))
    tokens = cut.select("*", F.posexplode("tokens").alias("at", "token"))
    table = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(index)), _INDEX_SCHEMA)))
    left = lambda tokens, place: F.size(tokens) - F.col(place)
    met = tokens.join(F.broadcast(table), ["reach", "token"]).where(
        (F.size("tokens") >= F.col("required")) & (F.least(left("tokens", "at"), left("notice", "place")) >= F.col("required")))
    shared = met.withColumn("shared", F.array_intersect("tokens", "notice"))
    # a block and a notice may meet on several words; the first one they share stands for the pair
    return shared.where((F.size("shared") >= F.col("required")) & (F.get("shared", F.lit(0)) == F.col("token"))).select(
        "doc_id", "text_hash", F.col("first_word").cast("long").alias("first_word"), (F.col("reach") * 2).cast("long").alias("n_words"),
        "label", (F.size("shared") / F.size("notice")).alias("containment"))


def _phrase_places(phrase: str) -> Column:
    """Where the words of ``phrase`` stand together, in words from 0."""
    parts = phrase.split()
    stands = lambda i: reduce(Column.__and__, [F.get("words", i + j) == part for j, part in enumerate(parts)])
    places = F.filter(F.sequence(F.lit(0), F.size("words") - len(parts)), stands)
    return F.when(F.col("joined").contains(f" {phrase} "), places).otherwise(F.array().cast("array<int>"))


def scan_licenses(docs: DataFrame, notices=NOTICES, percent: int = 90) -> DataFrame:
    """The licenses that each document names.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per row: ``doc_id``, ``n_words``, ``n_base`` (places of the ``PHRASES``),
    ``first_word`` and ``last_word`` (their smallest and largest place, in words
    from 0, or null), ``base_labels`` (of the phrases), ``labels`` (also of the
    notices found by :func:`license_blocks`), both sorted and joined by commas,
    and ``score``: 1 with a phrase, else the highest containment of a notice,
    else 0. Null and empty texts have no words and no labels. An empty table
    gives an empty result. Rows may repeat or lack an id.
    """
    texts = docs.select("doc_id", F.xxhash64(F.col("text").cast("string")).alias("text_hash"), words_of(F.col("text")).alias("words"))
    texts = texts.withColumn("joined", F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")))
    found = texts.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"),
                         F.array(*[_phrase_places(phrase) for phrase, _ in PHRASES]).alias("places"))
    base = F.array_compact(F.array(*[F.when(F.size(F.get("places", F.lit(i))) > 0, F.lit(label)) for i, (_, label) in enumerate(PHRASES)]))
    found = found.withColumns({"base": base, "places": F.flatten("places")})
    noticed = license_blocks(docs, notices, percent).groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(
        F.collect_set("label").alias("noticed"), F.max("containment").alias("containment"))
    joined = found.join(noticed, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
    text_of = lambda labels: F.array_join(F.sort_array(labels), ",")
    return joined.select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        text_of(F.col("base")).alias("base_labels"),
        text_of(F.array_union("base", F.coalesce("noticed", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named in all documents."""
    return scan_licenses(spark.read.parquet(table_path(tables_dir, "documents")))
