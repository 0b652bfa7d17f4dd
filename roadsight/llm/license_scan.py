"""Find licence statements by an exact set-similarity join.

Each line of a text is a block, a set of words; each licence template too.  A
block meets a template if it holds at least ``CONTAINMENT`` of its words.
Statements are often wrapped, so overlapping runs of words that cross line
breaks are blocks too; there the words must stand as close as in the template.

Template words are ordered by how many blocks of the corpus have them, rarest
first.  A block that meets a template must have one of the template's first
words in that order (prefix filter), enough template words at all (length
filter), and enough behind the first common one (positional filter).  Only such
pairs are compared.  Phrases are templates that must be contained entirely, in
the whole text, and whose words must then stand in a row.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.llm.tables import documents, let, small_or_shuffled, stored, words

CONTAINMENT = 0.8

#: Phrases and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Licence statements and their labels.
TEMPLATES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
}


def _needed(template: str, containment: float) -> int:
    """How many different words of a template a block has to hold."""
    return math.ceil(containment * len(set(template.split())) - 1e-9)


def _literals(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)) if values else F.array().cast("array<string>")


def _runs(text_words: Column, templates: dict[str, str], containment: float) -> Column:
    """Overlapping runs of words, each template's length within one of them, that may meet a template.

    Whatever meets a template lacks too few of its words to lack all of a
    certain number of them. The longest words are taken, as they are rare.
    """
    longest = max((len(t.split()) for t in templates), default=1)
    telling = {w for t in templates for w in sorted(set(t.split()), key=lambda w: (-len(w), w))[:len(set(t.split())) - _needed(t, containment) + 1]}
    starts = F.sequence(F.lit(1), F.greatest(F.size(text_words), F.lit(1)), F.lit(longest))
    return F.filter(F.transform(starts, lambda at: F.slice(text_words, at, 2 * longest)),
                    lambda run: F.arrays_overlap(run, _literals(sorted(telling))))


def _phrase_places(found: Column, phrase: str) -> Column:
    """Positions where the phrase's words stand in a row; ``found`` lists words with their positions."""
    def begins(k: int, word: str) -> Column:
        return F.transform(F.filter(found, lambda x: x["word"] == word), lambda x: x["at"] - k)

    return reduce(F.array_intersect, (begins(k, word) for k, word in enumerate(phrase.split())))


def _reduced(docs: DataFrame, phrases: dict[str, str], templates: dict[str, str], containment: float) -> DataFrame:
    """Per row its number of words, and what matters here: template words by line, runs of words, phrase words by position."""
    vocabulary = _literals(sorted({w for t in templates for w in t.split()}))
    phrase_words = sorted({w for p in phrases for w in p.split()})
    least = min((_needed(t, containment) for t in templates), default=0)
    lines = F.filter(F.transform(F.split("text", "\n"), lambda line: F.array_intersect(words(line), vocabulary)),
                     lambda block: F.size(block) >= max(least, 1))
    placed = let(words(F.col("text")), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), F.filter(
        F.transform(w, lambda word, at: F.when(word.isin(phrase_words), F.struct(at.cast("long").alias("at"), word.alias("word")))),
        lambda x: x.isNotNull()).alias("phrase_words"), _runs(w, templates, containment).alias("runs")))
    return docs.select("doc_id", F.monotonically_increasing_id().alias("row"), placed.alias("placed"), lines.alias("blocks")).select(
        "doc_id", "row", "placed.*", "blocks")


def _template_matches(rows: DataFrame, templates: dict[str, str], containment: float) -> DataFrame:
    """``row, label, score``: the share of a template's words in a line or run, where it reaches ``containment``."""
    spark = rows.sparkSession
    blocks = rows.select("row", F.explode("blocks").alias("words"), F.lit(False).alias("is_run")).union(
        rows.select("row", F.explode("runs"), F.lit(True)))
    vocabulary = sorted({w for t in templates for w in t.split()})
    counted = blocks.select(F.explode("words").alias("word")).where(F.col("word").isin(vocabulary)).groupBy("word").count().collect()
    order = {r["word"]: r["count"] for r in counted}
    by_rarity = {t: sorted(set(t.split()), key=lambda w: (order.get(w, 0), w)) for t in templates}
    prefixes = [(w, at, t, _needed(t, containment), ws, len(t.split()), templates[t]) for t, ws in by_rarity.items()
                for at, w in enumerate(ws[:len(ws) - _needed(t, containment) + 1])]
    table = spark.createDataFrame(
        prefixes,
        "word string, at int, template string, needed int, template_words array<string>, length int, label string")
    first = sorted({p[0] for p in prefixes})
    probes = blocks.select("row", "is_run", "words", F.explode(F.array_intersect("words", _literals(first))).alias("word"))
    met = probes.join(F.broadcast(table), "word").where(  # as many rows as the template list has words
        (F.size("words") >= F.col("needed")) & (F.size("template_words") - F.col("at") >= F.col("needed")))
    closest = F.array_max(F.transform(F.sequence(F.lit(1), F.size("words")), lambda at: F.size(
        F.array_intersect(F.slice("words", at, F.col("length")), "template_words"))))
    shared = F.size(F.array_intersect("words", "template_words"))
    met = met.where(shared >= F.col("needed"))
    shared = F.when(F.col("is_run"), closest).otherwise(shared)
    return met.where(shared >= F.col("needed")).select("row", "label", (shared / F.size("template_words")).alias("score"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """Licence labels of every row of ``docs``.

    Returns ``doc_id``; ``n_words``; ``n_base``, the number of places where a
    phrase stands; ``first_word`` and ``last_word``, the first and last of them
    (words from 0); ``base_labels`` of the phrases and ``labels`` of phrases and
    templates, both distinct, sorted and joined by commas; ``score``, the largest
    share of a template found (1 for a phrase, 0 for nothing).

    Words are lower-cased runs of ASCII letters, digits and non-ASCII
    characters. Null and empty texts have no words and no labels. Repeated rows
    get equal answers; an empty table gives an empty result.
    """
    rows = stored(_reduced(docs, phrases, templates, containment), "license_words")
    matches = _template_matches(rows, templates, containment).groupBy("row").agg(
        F.collect_set("label").alias("template_labels"), F.max("score").alias("template_score"))
    whole = rows.where(reduce(Column.__or__, (F.forall(_literals(p.split()), lambda word: F.exists(
        "phrase_words", lambda x: x["word"] == word)) for p in phrases), F.lit(False)))
    places = whole.select("row", F.array(*(F.struct(F.lit(label).alias("label"), _phrase_places(F.col("phrase_words"), p).alias("at"))
                                           for p, label in phrases.items())).alias("found"))
    base = places.select("row", F.flatten(F.transform("found", lambda f: f["at"])).alias("at"), F.transform(
        F.filter("found", lambda f: F.size(f["at"]) > 0), lambda f: f["label"]).alias("phrase_labels")).where(F.size("at") > 0)
    none = F.array().cast("array<string>")
    found = stored(matches.join(base, "row", "full"), "license_labels")
    joined = rows.select("doc_id", "row", "n_words").join(small_or_shuffled(found), "row", "left")
    labels = F.coalesce("phrase_labels", none)
    return joined.select(
        "doc_id", "n_words", F.coalesce(F.size("at"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("at").alias("first_word"), F.array_max("at").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels, F.coalesce("template_labels", none))), ",").alias("labels"),
        F.when(F.col("at").isNotNull(), 1.0).otherwise(F.coalesce("template_score", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence statements in every row of ``documents``."""
    return scan_licenses(documents(spark, tables_dir))
