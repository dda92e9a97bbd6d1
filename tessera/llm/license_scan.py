"""Licence notices found through an index of rare words and their positions.

Each licence template is a short run of words. Of its words the one that
the fewest documents contain is its anchor. Only where a document has an
anchor is the template laid over the text, at the relative position that
the anchor gives, and compared word by word.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import bound, runs_between, text_or_empty
from tessera.sources.tables import read_table

# ASCII characters that are neither digits nor lower-case letters part the words.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Template(NamedTuple):
    """A licence's label, words of its notice, and those that must stand there exactly.

    ``key`` and those in ``also`` are (first word, number of words) runs within ``notice``; the
    other words may differ as long as ``share`` of all of them agree.
    """

    label: str
    notice: str
    key: tuple[int, int]
    share: float = 1.0
    also: tuple[tuple[int, int], ...] = ()


def exact(label: str, phrase: str) -> Template:
    return Template(label, phrase, (0, len(phrase.split())))


PHRASES = (
    exact("mit", "under the mit license"),
    exact("apache-2", "apache license version 2"),
    exact("cc-by-nc", "cc by nc"),
)
_GPL_HEADER = "gnu general public license as published by the free software foundation"
# Notices as the licences' own texts word them.
NOTICES = (
    Template("gpl-3", "gnu general public license version 3", (0, 4)),
    Template("gpl-2", "gnu general public license version 2", (0, 4)),
    Template("lgpl", "gnu lesser general public license", (0, 5)),
    Template("agpl-3", "gnu affero general public license", (0, 5)),
    Template("mpl-2", "mozilla public license version 2", (0, 3)),
    Template("cc-by-sa", "cc by sa", (0, 3)),
    Template("cc-by-nd", "cc by nd", (0, 3)),
    Template(
        "mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", (0, 7), 0.8
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
        (0, 8),
        0.8,
    ),
    # Headers of source files. The version tells the licences apart, so it has to agree as well.
    *[
        Template(f"gpl-{n}", f"{_GPL_HEADER} {between}version {n}", (0, 4), 0.8, ((11 + bool(between), 2),))
        for n in (2, 3)
        for between in ("either ", "")
    ],
    exact("mpl-2", "mozilla public license v 2"),
)


def words_of(text: Column | str) -> Column:
    """The text's words: runs of ASCII letters, digits and any non-ASCII characters, A-Z lower-cased."""
    return runs_between(F.translate(text_or_empty(text), UPPER, LOWER), BETWEEN)


def anchors(words: DataFrame, templates: Sequence[Template]) -> list[int]:
    """For each template the place of its rarest word (highest inverse document frequency) in its notice.

    ``words`` has one ``words`` array per document. Counts the documents
    that contain each word of the templates' vocabulary, over all documents.
    """
    vocabulary = sorted({w for t in templates for w in t.notice.split()})
    found = words.select(F.explode(F.array_intersect("words", F.lit(vocabulary))).alias("word"))
    frequency = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}

    def rarest(template: Template) -> int:
        first, length = template.key
        notice = template.notice.split()
        return min(range(first, first + length), key=lambda k: (frequency.get(notice[k], 0), -len(notice[k]), k))

    return [rarest(t) for t in templates]


def licence_places(words: Column, templates: Sequence[Template], places: Sequence[int]) -> Column:
    """Where the templates stand: an array of ``{template, start, score}``.

    ``places`` are the anchors. ``start`` is a word position from 0, ``score`` the share of
    the notice's words that agree; only places with the key words and at least the template's share are kept.
    """
    rare = sorted({t.notice.split()[k] for t, k in zip(templates, places, strict=True)})
    spots = F.filter(
        F.transform(words, lambda w, at: F.when(w.isin(rare), F.struct(w.alias("word"), at.alias("at")))),
        lambda s: s.isNotNull(),
    )

    def tried(found: Column, number: int, template: Template, place: int) -> Column:
        notice = template.notice.split()

        def laid(spot: Column) -> Column:
            start = spot["at"] - place
            fits = start >= 0
            for first, length in (template.key, *template.also):
                fits &= F.slice(words, start + first + 1, length) == F.lit(notice[first : first + length])
            there = F.slice(words, start + 1, len(notice))
            agreed = F.filter(F.zip_with(there, F.lit(notice), lambda a, b: a == b), lambda same: same)
            return F.when(
                fits,
                F.struct(
                    F.lit(number).alias("template"),
                    start.cast("long").alias("start"),
                    (F.size(agreed) / float(len(notice))).alias("score"),
                ),
            )

        here = F.filter(found, lambda s: s["word"] == notice[place])
        return F.filter(F.transform(here, laid), lambda p: p["score"] >= template.share)

    def all_tried(found: Column) -> Column:
        numbered = enumerate(zip(templates, places, strict=True))
        return F.flatten(F.array(*[tried(found, n, t, k) for n, (t, k) in numbered]))

    # Most documents have no anchor, so no template is tried on them.
    none = F.array().cast("array<struct<template:int,start:bigint,score:double>>")
    return bound(spots, lambda found: F.when(F.size(found) > 0, all_tried(found)).otherwise(none))


def scan_licences(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Add ``words`` (the text's words) and ``places`` (see ``licence_places``) to the documents.

    A null text has no words and no places. Every place of a phrase is
    found, since each holds the phrase's anchor word.
    """
    split = docs.withColumn("words", words_of("text"))
    found = anchors(split.select("words"), templates)
    return split.withColumn("places", licence_places(F.col("words"), templates, found))


def document_licences_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of every document.

    Returns ``[doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score]``: the number of places of the three base phrases, the
    smallest and largest of their first words' positions (null without
    one), their labels, all labels found, and the best agreement with any notice (0 without one).
    """
    templates = (*PHRASES, *NOTICES)
    names = F.lit([t.label for t in templates])
    docs = scan_licences(read_table(spark, data_dir, "documents").select("doc_id", "text"), templates).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "places",
        F.filter("places", lambda p: p["template"] < len(PHRASES)).alias("base"),
    )

    def labels(places: str) -> Column:
        found = F.transform(places, lambda p: F.get(names, p["template"]))
        return F.array_join(F.array_sort(F.array_distinct(found)), ",")

    starts = F.transform("base", lambda p: p["start"])
    return docs.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("base").alias("base_labels"),
        labels("places").alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"),
    )
