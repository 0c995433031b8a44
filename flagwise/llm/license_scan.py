"""Find license notices in texts: fixed phrases, and passages that hold the words of a notice template.

A passage is a window of words, half as long again as the template, wherever it lies in the text and
however its lines are broken. It matches when it holds at least ``threshold`` of the template's
distinct words, in any order, and all of those that tell licenses apart.

Passages and templates are joined as sets, exactly. The templates' words are ordered by how often
they occur in the whole corpus. A matching passage lacks only a few of a template's words, so it holds
one of its few rarest: only places of these words are joined with the templates (prefix filter).
A place is left when the text has too few of the template's words (length filter), or when too few
lie near the place or come later in the order (positional filter). The windows around the remaining
places are then compared in full.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagwise.llm.scratch import Scratch
from flagwise.llm.text import ascii_lower

#: Anything but digits, lower-case letters and characters beyond ASCII separates words.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that alone show a license, with its label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Wording of common license notices, with the license's label.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "licensed under the gnu lesser general public license"),
    ("agpl", "licensed under the gnu affero general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "this work is licensed under a creative commons attribution license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("all-rights-reserved", "all rights reserved"),
]

#: Words that tell licenses apart. A passage needs all of those that its template has.
NAMES = frozenset("2 3 affero apache attribution by cc commons creative gnu lesser mit mozilla nc sa".split())

#: Lets some three words of a long notice differ, and none of a short one.
THRESHOLD = 0.85


def _joined(text: Column) -> Column:
    """The words of a text, each between two spaces of its own, so that neighbours don't share one."""
    spaced = F.regexp_replace(text, NOT_WORD, "  ")
    return F.concat(F.lit(" "), F.trim(spaced), F.lit(" "))


def _n_words(joined: Column) -> Column:
    """Words in a text that :func:`_joined` made: one more than its gaps."""
    gaps = F.length(joined) - F.length(F.replace(joined, F.lit("  "), F.lit(" ")))
    return F.when(F.length(joined) <= 2, F.lit(0)).otherwise(gaps + 1).cast("long")


def find_phrases(joined: Column, phrases: dict[str, str] = PHRASES) -> Column:
    """The places of each phrase in a joined text: label, count, first and last word."""
    found = []
    for phrase, label in phrases.items():
        words = phrase.split()
        sought = " " + "  ".join(words) + " "
        parts = F.split(joined, sought)
        # What stands before a place ends with its last word's space, or is empty.
        before = F.element_at(parts, 1)
        after = F.element_at(parts, -1)
        count_in = lambda part: F.when(F.trim(part) == "", F.lit(0)).otherwise(_n_words(F.concat(F.lit(" "), F.trim(part), F.lit(" "))))
        found.append(
            F.when(
                F.contains(joined, F.lit(sought)),
                F.struct(
                    F.lit(label).alias("label"),
                    (F.size(parts) - 1).cast("long").alias("n"),
                    count_in(before).alias("first"),
                    (_n_words(joined) - count_in(after) - len(words)).alias("last"),
                ),
            )
        )
    return F.filter(F.array(*found), lambda x: x.isNotNull())


def template_rows(templates: list[tuple[str, str]], threshold: float, counts: dict[str, int]) -> list[tuple]:
    """A row for each template and word of its prefix: the words of which a match holds at least one.

    ``counts`` says how often each word occurs in the corpus. ``later`` counts the template's words from this one on.
    """
    rows = []
    for number, (label, wording) in enumerate(templates):
        own = sorted(set(wording.split()), key=lambda w: (counts.get(w, 0), w))
        need = max(1, math.ceil(threshold * len(own) - 1e-9))
        names = [w for w in own if w in NAMES]
        span = math.ceil(1.5 * len(wording.split()))
        rows += [(own[i], number, label, own, names, need, span, len(own) - i) for i in range(len(own) - need + 1)]
    return rows


def match_templates(texts: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """The templates that each text holds: ``row``, ``label`` and ``containment``, that of the best window.

    ``texts`` has ``row``, which tells texts apart, and ``hits``: the places ``at`` and words ``word`` of
    all of the templates' words, in order. It is read twice.
    """
    counts = texts.select(F.explode("hits.word").alias("word")).groupBy("word").count()
    # At most one row for each word of the templates.
    rows = template_rows(templates, threshold, {r["word"]: r["count"] for r in counts.collect()})
    table = texts.sparkSession.createDataFrame(
        rows, "word string, template int, label string, own array<string>, names array<string>, need int, span int, later int"
    )
    numbered = F.transform("hits", lambda h, i: F.struct(i.alias("index"), h.alias("hit")))
    rare = F.filter(numbered, lambda p: p["hit"]["word"].isin(sorted({r[0] for r in rows})))
    places = texts.select("row", "hits", F.explode(rare).alias("place")).select("row", "hits", "place.*")
    found = places.join(F.broadcast(table), F.col("hit.word") == F.col("word")).where((F.size("hits") >= F.col("need")) & (F.col("later") >= F.col("need")))
    # A window holds no more hits than words, so those near a place are near it in the list, too.
    first = F.greatest(F.col("index") - F.col("span") + 2, F.lit(1))
    near = F.filter(
        F.slice("hits", first, 2 * F.col("span")), lambda h: F.array_contains("own", h["word"]) & (F.abs(h["at"] - F.col("hit.at")) < F.col("span"))
    )
    found = found.select("row", "label", "template", "own", "names", "need", "span", "hit", near.alias("near")).where(F.size("near") >= F.col("need"))

    def shared(start: Column) -> Column:
        """How many of the template's words a window holds; null if too few, or if a name is missing."""
        held = F.array_distinct(F.transform(F.filter("near", lambda h: (h["at"] >= start) & (h["at"] < start + F.col("span"))), lambda h: h["word"]))
        return F.when((F.size(held) >= F.col("need")) & (F.size(F.array_except("names", held)) == 0), F.size(held))

    # A window may as well begin with a word of the template.
    best = F.array_max(F.transform("near", lambda h: shared(h["at"])))
    scored = found.select("row", "label", (best / F.size("own")).alias("containment")).where("containment is not null")
    return scored.groupBy("row", "label").agg(F.max("containment").alias("containment"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: object) -> DataFrame:
    """License labels of every row.

    Returns per row: ``doc_id``, ``n_words``, ``n_base`` (places of fixed phrases), ``first_word``
    and ``last_word`` (the smallest and largest word at which one starts, else null), ``base_labels``,
    ``labels`` (with those of matching templates; sorted, comma-joined) and ``score`` (1 for a fixed
    phrase, else the best containment, else 0).

    A null or empty text has no words and no labels. Repeated rows each get the same result. Other
    columns are ignored; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "license-scan")
    templates = options.get("templates", TEMPLATES)
    vocabulary = sorted({w for _, wording in templates for w in wording.split()})
    words = F.transform(F.split(F.trim("joined"), "  "), lambda w, i: F.struct(i.alias("at"), w.alias("word")))
    joined = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), _joined(ascii_lower(text_col)).alias("joined"))
    texts = joined.select(
        "row",
        "doc_id",
        _n_words(F.col("joined")).alias("n_words"),
        find_phrases(F.col("joined")).alias("places"),
        F.filter(words, lambda w: w["word"].isin(vocabulary)).alias("hits"),
    )
    texts = scratch.save(texts, "texts")
    matches = match_templates(texts, **options).groupBy("row").agg(F.collect_set("label").alias("found"), F.max("containment").alias("best"))
    labels = F.transform("places", lambda p: p["label"])
    every = F.array_sort(F.array_distinct(F.concat(labels, F.coalesce("found", F.array().cast("array<string>")))))
    return texts.drop("hits").join(matches, "row", "left").select(
        "doc_id",
        "n_words",
        F.aggregate("places", F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["last"])).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )
