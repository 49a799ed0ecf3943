"""Licence notices in texts, found by an exact set-similarity join.

A template is a licence phrase or notice, seen as a set of words. Texts are cut
into overlapping blocks, and a block matches a template if it contains at least
a given share of the template's words. All template words are put in one order,
the globally rarest first. A block that reaches the share must then hold one of
the template's first few words, so only blocks with such a word are joined with
templates; the number of template words in the block and the places of the
shared word in both orders drop further pairs before sets are compared. Phrases
must be contained whole, and their words must stand side by side.

Everything runs in Spark's own expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import written
from tidewater.session import read_table

# Phrases that name a licence.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Phrases that name a narrower licence than the one above that they contain.
VARIANTS = {
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "gnu lesser general public license": "lgpl",
}
# Opening words of common licence notices, found even if some words differ.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met": "bsd",
    "this work is licensed under a creative commons attribution international license": "cc-by",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}
NOTICE_SHARE = 0.8
# A block starts every so many words and reaches beyond the next start by the longest template's length.
BLOCK_STEP = 64

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """Words to look for, the label they stand for, and the share of them that a block must contain."""

    words: tuple[str, ...]
    label: str
    share: float = 1.0
    phrase: bool = False

    def required(self) -> int:
        return math.ceil(round(self.share * len(set(self.words)), 9))


TEMPLATES = tuple(
    [Template(tuple(text.split()), label, phrase=True) for text, label in (PHRASES | VARIANTS).items()]
    + [Template(tuple(text.split()), label, NOTICE_SHARE) for text, label in NOTICES.items()])


def _strings(words: list[str] | tuple[str, ...]) -> Column:
    return F.array(*map(F.lit, words)).cast("array<string>")


def text_words(text: Column) -> Column:
    """The words of a text: runs of digits, letters and characters beyond ASCII; A-Z are lower-cased."""
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.regexp_extract_all(lower, F.lit(_WORD), 0)


def word_order(docs: DataFrame, templates: tuple[Template, ...]) -> list[str]:
    """All words of the templates, the rarest in ``docs`` first."""
    known = sorted({w for t in templates for w in t.words})
    counts = dict(docs.select(F.explode(text_words(F.col("text"))).alias("word")).where(
        F.col("word").isin(known)).groupBy("word").count().collect())  # one row per template word at most
    return sorted(known, key=lambda w: (counts.get(w, 0), w))


def _first_words(template: Template, order: list[str]) -> list[str]:
    """The template's rarest words, one of which every matching block holds."""
    ranked = sorted(set(template.words), key=order.index)
    return ranked[:len(ranked) - template.required() + 1]


def _template_rows(spark: SparkSession, templates: tuple[Template, ...], order: list[str]) -> DataFrame:
    """One row for each template and each of its first words."""
    rows = []
    for number, t in enumerate(templates):
        ranked = sorted(set(t.words), key=order.index)
        for place, word in enumerate(_first_words(t, order)):
            rows.append(F.struct(
                F.lit(word).alias("word"), F.lit(place).alias("place"), F.lit(number).alias("template"),
                F.lit(t.label).alias("label"), F.lit(" ".join(t.words)).alias("text"), F.lit(t.phrase).alias("phrase"), F.lit(t.required()).alias("required"),
                _strings(t.words).alias("in_text"), _strings(ranked).alias("ranked")))
    return spark.range(1).select(F.inline(F.array(*rows)))


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Licence matches of every text: ``doc_id, n_words, matches``.

    ``matches`` lists ``start`` (number of the phrase's first word or, for a
    notice, of the block's, from 0), ``label``, the template's ``text`` and the
    ``share`` of its words that were found. Every place of a phrase is
    listed. A notice counts if it lies in one block, which holds for any that
    is no longer than the longest template. Null text counts as empty and, like
    a text without words, has no matches. There is one result row for each
    row of ``docs``, repeated ones and a null ``doc_id`` included. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    order = word_order(docs, templates)
    reach = BLOCK_STEP + max(len(t.words) for t in templates) - 1
    rare = _strings(sorted({w for t in templates for w in _first_words(t, order)}))

    starts = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1, F.lit(BLOCK_STEP))).otherwise(
        F.array().cast("array<int>"))
    blocks = F.transform(starts, lambda s: F.struct(
        s.alias("start"), F.slice(F.col("words"), s + 1, F.lit(reach)).alias("block")))
    # Written once: the few blocks that hold a first word, and a number for each row.
    texts = written(
        docs.select("doc_id", text_words(F.col("text")).alias("words")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("long").alias("n_words"),
            F.filter(blocks, lambda b: F.arrays_overlap(b.block, rare)).alias("blocks")),
        "license-blocks")

    # array_intersect keeps the order of its first argument: the block's template words, rarest first.
    held = (texts.select("row", F.inline("blocks"))
            .select("row", "start", "block", F.array_intersect(_strings(order), "block").alias("held"))
            .select("*", F.posexplode("held").alias("at", "word")))
    left_over = 1 + F.least(F.size("ranked") - F.col("place") - 1, F.size("held") - F.col("at") - 1)
    # The templates are a handful of constants.
    pairs = held.join(F.broadcast(_template_rows(spark, templates, order)), "word").where(
        (F.size("held") >= F.col("required")) & (left_over >= F.col("required")))
    shared = pairs.withColumn("shared", F.array_intersect("ranked", "held")).where(
        # The same block and template meet at every shared first word; the first one counts.
        (F.size("shared") >= F.col("required")) & (F.col("shared")[0] == F.col("word")))
    places = F.filter(
        F.sequence(F.lit(0), F.least(F.lit(BLOCK_STEP), F.size("block")) - 1),
        lambda k: F.slice(F.col("block"), k + 1, F.size("in_text")) == F.col("in_text"))
    places = F.when(F.col("phrase"), places).otherwise(F.array(F.lit(0)))
    matches = (shared.select("row", "label", "text", "start", F.explode(places).alias("offset"),
                             (F.size("shared") / F.size("ranked")).alias("share"))
               .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                   (F.col("start") + F.col("offset")).cast("long").alias("start"), "label", "text", "share")))
                   .alias("matches")))
    none = F.array().cast(matches.schema["matches"].dataType)
    return texts.drop("blocks").join(matches, "row", "left").select(
        "doc_id", "n_words", F.coalesce("matches", none).alias("matches"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of the documents table, with the number and range of licence phrases."""
    found = find_licenses(read_table(spark, tables_dir, "documents"))
    phrases = F.filter("matches", lambda m: m.text.isin(list(PHRASES)))

    def labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(F.transform(matches, lambda m: m.label))), ",")

    return found.select("doc_id", "n_words", "matches", phrases.alias("phrases")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        labels(F.col("phrases")).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.share"), F.lit(0.0)).alias("score"))
