"""License phrases and notices in texts, found by voting on diagonals.

Every run of ``GRAM`` words of a text is joined with the places where the
license templates have it. A template that stands in a text from word ``d``
on meets it at equal offsets, so all its hits fall on diagonal ``d``:

* a phrase is found where every one of its grams votes for one diagonal;
* a notice may have words added, left out or changed. Its hits then lie on
  neighbouring diagonals, which are merged. A merged span is verified by the
  words of the notice that its hits cover: nearly all of them must be there.

Only hits are shuffled. A hit means equal words, so spans are verified word by
word without reading the text again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.llm.words import ALPHANUMERIC, range_keys, slices, windows, words

GRAM = 3
SLACK = 3  # words that may be added or left out between two hits of one notice
LEAST_COVER = 0.9
MOST_TEMPLATE_WORDS = 100_000  # bounds the table of grams that every task receives


class Template(NamedTuple):
    """Words that stand for a license; ``exact`` ones count only word for word."""

    label: str
    text: str
    exact: bool = False


# Phrases that name a license.
PHRASES = (
    Template("mit", "under the mit license", True),
    Template("apache-2", "apache license version 2", True),
    Template("cc-by-nc", "cc by nc", True),
)
# Sentences from the public texts of licenses and from their usual notices.
NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Template("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    Template("gpl-3", "licensed under the GNU General Public License, version 3"),
    Template("gpl-2", "licensed under the GNU General Public License, version 2"),
    Template("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    Template("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
    Template("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial"),
    Template("cc0", "has waived all copyright and related or neighboring rights"),
)


def _grams(docs: DataFrame) -> DataFrame:
    """Every run of ``GRAM`` words: ``doc_id``, ``text_key``, ``place`` and ``gram``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                found = words(texts, ALPHANUMERIC, lower=True)
                at, key = windows(found, GRAM)
                row = found.row[at]
                ids = batch["doc_id"].slice(texts.first, len(texts)).take(pa.array(row))
                text_key = range_keys(texts.data, texts.offsets[:-1], texts.offsets[1:])[row]
                cells = [ids, pa.array(text_key.view("int64")), pa.array(at - found.offsets[row]), pa.array(key.view("int64"))]
                yield pa.RecordBatch.from_arrays(cells, ["doc_id", "text_key", "place", "gram"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, text_key long, place long, gram long")


def _counts(docs: DataFrame) -> DataFrame:
    """Number of words of every row, with the key that tells its text from others under its id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                found = words(texts, ALPHANUMERIC, lower=True)
                text_key = range_keys(texts.data, texts.offsets[:-1], texts.offsets[1:])
                ids = batch["doc_id"].slice(texts.first, len(texts))
                cells = [ids, pa.array(text_key.view("int64")), pa.array(found.offsets[1:] - found.offsets[:-1])]
                yield pa.RecordBatch.from_arrays(cells, ["doc_id", "text_key", "n_words"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, text_key long, n_words long")


def license_spans(docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES, least_cover: float = LEAST_COVER) -> DataFrame:
    """Where templates stand in the texts of ``docs``.

    One row for each span: ``doc_id``, ``text_key`` (tells apart texts under one
    id), ``label``, ``exact``, ``first_word``, ``last_word`` (from 0) and
    ``cover``, the share of the template's words that the span has. Equal rows
    of ``docs`` give one set of spans. A template needs ``GRAM`` words or more.
    """
    spark = docs.sparkSession
    own = spark.createDataFrame([(i, t.text) for i, t in enumerate(templates)], "doc_id int, text string")
    lengths = {r.doc_id: r.n_words for r in _counts(own).collect()}
    if min(lengths.values()) < GRAM or sum(lengths.values()) > MOST_TEMPLATE_WORDS:
        raise ValueError(f"templates need {GRAM} words or more each, and at most {MOST_TEMPLATE_WORDS} in all")
    about = [(i, t.label, t.exact, lengths[i]) for i, t in enumerate(templates)]
    named = spark.createDataFrame(about, "template int, label string, exact boolean, length long")
    places = _grams(own).select(F.col("doc_id").alias("template"), F.col("place").alias("offset"), "gram")

    text = ["doc_id", "text_key"]
    votes = (
        _grams(docs)
        .join(F.broadcast(places), "gram")
        .groupBy(*text, "template", (F.col("place") - F.col("offset")).alias("diagonal"))
        .agg(F.array_sort(F.collect_set("offset")).alias("offsets"))  # no longer than a template
        .join(F.broadcast(named), "template")
    )
    # Diagonals of a notice that lie close together are one span; a phrase keeps to its own.
    order = Window.partitionBy(*text, "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -(10**9)).over(order) > SLACK)
    spans = (
        votes.withColumn("apart", apart.cast("long"))
        .withColumn("span", F.sum("apart").over(order))
        .groupBy(*text, "template", "label", "exact", "length", "span")
        .agg(
            F.array_distinct(F.flatten(F.collect_set("offsets"))).alias("offsets"),
            F.min(F.col("diagonal") + F.element_at("offsets", 1)).alias("first_word"),
            F.max(F.col("diagonal") + F.element_at("offsets", -1) + GRAM - 1).alias("last_word"),
        )
    )
    covered = F.size(F.array_distinct(F.flatten(F.transform("offsets", lambda x: F.sequence(x, x + GRAM - 1)))))
    return (
        spans.withColumn("cover", covered / F.col("length"))
        .where(F.when(F.col("exact"), F.size("offsets") == F.col("length") - GRAM + 1).otherwise(F.col("cover") >= least_cover))
        .select(*text, "label", "exact", "first_word", "last_word", "cover")
    )


def license_labels(docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES, least_cover: float = LEAST_COVER) -> DataFrame:
    """The licenses that each row of ``docs`` names.

    Returns ``doc_id``, ``n_words``, ``n_phrases`` (places of exact templates),
    ``first_word`` and ``last_word`` (the least and greatest word, from 0, at
    which one begins, else null), ``phrase_labels`` and ``labels`` (sorted
    arrays: of exact templates, and of all) and ``score``, the greatest share
    of a template that was found, 0 without any.

    Words are letters, digits and characters beyond ASCII, with A-Z in lower
    case. Null and empty texts have none. Every row gives one row, repeated
    rows and null ids too. Other columns are not read.
    """
    text = ["doc_id", "text_key"]
    begin = F.when(F.col("exact"), F.col("first_word"))
    found = (
        license_spans(docs, templates, least_cover)
        .groupBy(*text)
        .agg(
            F.count(begin).alias("n_phrases"),
            F.min(begin).alias("first_word"),
            F.max(begin).alias("last_word"),
            F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))).alias("phrase_labels"),
            F.array_sort(F.collect_set("label")).alias("labels"),
            F.max("cover").alias("score"),
        )
        .withColumnsRenamed({c: f"found_{c}" for c in text})
    )
    same = F.col("doc_id").eqNullSafe(F.col("found_doc_id")) & (F.col("text_key") == F.col("found_text_key"))
    none = F.array().cast("array<string>")
    return (
        _counts(docs)
        .join(found, same, "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_phrases", F.lit(0)).alias("n_phrases"),
            "first_word",
            "last_word",
            F.coalesce("phrase_labels", none).alias("phrase_labels"),
            F.coalesce("labels", none).alias("labels"),
            F.coalesce("score", F.lit(0.0)).alias("score"),
        )
    )
