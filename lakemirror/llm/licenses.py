"""Find license notices in documents with an exact set-similarity join.

Blocks of text (short lines, and overlapping runs of words across and within lines) are joined with templates:
a block matches where it holds at least a given share of a template's distinct words. Words are ordered by how rare they are in the documents, so a
match must share one of the template's few rarest words (prefix filter), have enough words (length
filter) and have enough words left after the first shared one (positional filter). Short phrases are
templates of the whole document that must be held in full; their words' places are then looked up.
Everything is built-in Spark SQL.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases whose words must stand side by side, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Usual wording of license notices, with their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "this program is free software you can redistribute it and or modify it under the terms of the "
    "gnu general public license": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "redistribution and use in source and binary forms with or without modification are permitted":
        "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: Share of a notice's distinct words that a block must hold.
CONTAINMENT = 0.9

# Outside words, before A-Z are put in lower case: all ASCII but letters and digits.
# Each character is named, which Java's patterns look up faster than ranges.
_GAP = "[" + "".join(f"\\x{b:02X}" for b in range(128) if not chr(b).isalnum()) + "]"
_WORD = _GAP.replace("[", "[^", 1)


def _words(text: Column) -> Column:
    """Distinct words of a text in lower case, an empty one among them where gaps lead."""
    return F.split(F.lower(text), f"{_GAP}+")


def _side_by_side(phrases: list[str]) -> str:
    """Matches the words of any phrase side by side; A-Z in any case, no other letters folded."""
    each = "|".join(p.replace(" ", f"{_GAP}+") for p in sorted(phrases))
    return f"(?i)(?<!{_WORD})(?:{each})(?!{_WORD})"


#: One row per element. Arrays are never empty here, and for the plain ``explode`` the optimizer
#: would split each text once more to find that out.
_each = F.explode_outer


def _count_words(text: Column) -> Column:
    return F.size(F.array_remove(F.split(text, f"{_GAP}+"), "")).cast("long")


def _rare_first(docs: DataFrame, templates: list[str]) -> list[str]:
    """The templates' words, rarest in the documents first: one pass that counts only them."""
    vocabulary = sorted({w for t in templates for w in t.split()})
    counts = dict(docs.select(_each(_words(F.col("text"))).alias("word"))
                  .where(F.col("word").isin(vocabulary)).groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def _prefixes(order: list[str], phrases: dict[str, str], notices: dict[str, str], share: float
              ) -> list[Column]:
    """One row per template and word that a match may begin with."""
    out = []
    for kinds, least in ((phrases, 1.0), (notices, share)):
        for text, label in kinds.items():
            words = sorted(set(text.split()), key=order.index)
            needed = ceil(least * len(words) - 1e-9)
            for i, word in enumerate(words[:len(words) - needed + 1]):
                out.append(F.struct(
                    F.lit(word).alias("word"), F.lit(i).alias("place"), F.lit(needed).alias("needed"),
                    F.array(*map(F.lit, words)).alias("template"), F.lit(label).alias("label"), F.lit(len(text.split())).alias("length"),
                    F.lit(_side_by_side([text]) if kinds is phrases else None).cast("string").alias("pattern")))
    return out


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """Add to each document ``n_words``; for the phrases ``n_base`` (all their places),
    ``first_word`` and ``last_word`` (first and last start in words from 0, else NULL) and
    ``base_labels``; ``labels`` of phrases and notices together (distinct, sorted, comma-joined);
    and ``score``: the largest share of a template that was found (0 if none reaches its threshold).

    NULL text is an empty one, with no words and no labels. Repeated documents get equal results;
    ties don't matter, since all matches count. Columns of these names are replaced, and ``text`` is
    dropped. Phrases and notices are a handful of short texts, so they are sent to every task.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    order = _rare_first(docs, [*phrases, *notices])
    prefixes = spark.range(1).select(F.inline(F.array(*_prefixes(order, phrases, notices, containment))))
    rare = F.array(*map(F.lit, order))

    # Notices may be wrapped: any run of words as long as a notice is also in one of the runs here.
    reach = max((len(n.split()) for n in notices), default=1)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - reach), F.lit(reach))
    runs = F.transform(starts, lambda i: F.struct(F.slice("words", i, F.lit(2 * reach)).alias("words"), F.lit(True).alias("run")))
    lines = F.transform(F.split("text", "\n"), lambda x: F.struct(_words(x).alias("words"), F.lit(False).alias("run")))
    blocks = (docs.select(text.alias("text"))
              .select("text", _each(F.array(_words(F.col("text")))).alias("words"))
              .select("text", _each(F.concat(lines, runs)).alias("b"))
              .select("text", "b.words", "b.run"))
    # In a longer line than a run a notice's words may be scattered; it has runs of its own.
    near = F.col("run") | (F.size(F.array_remove("words", "")) <= 2 * reach)
    met = (blocks.select("text", "words", "run", _each("words").alias("word"))
           .join(F.broadcast(prefixes), "word").where(F.when(F.col("pattern").isNull(), near).otherwise(~F.col("run"))))
    # A block's words that occur in templates, rarest first: what the filters and the overlap need.
    whole = F.when(F.col("pattern").isNotNull(), _words(F.col("text"))).otherwise(F.col("words"))
    block = F.array_intersect(F.array(*map(F.lit, order)), whole)
    left = F.least(F.size("template") - F.col("place"),
                   F.size("block") - F.array_position("block", F.col("word")).cast("int") + 1)
    matches = (met.withColumn("block", _each(F.array(block)))  # worked out once, used often
               .where((F.size("block") >= F.col("needed")) & (F.col("place") + left >= F.col("needed")))
               .withColumn("held", F.size(F.array_intersect("template", "block")))
               .where(F.col("held") >= F.col("needed")))
    places = F.when(F.col("pattern").isNull(), 0).otherwise(F.regexp_count("text", F.col("pattern")))
    before_first = F.substring(F.col("text"), F.lit(1), F.regexp_instr("text", F.col("pattern")) - 1)
    to_last = F.regexp_substr("text", F.concat(F.lit("(?s)^.*"), F.col("pattern")))
    checked = (matches.withColumn("places", places.cast("long"))
               .where(F.col("pattern").isNull() | (F.col("places") > 0))
               .select(*_text_key(F.col("text")), "label", "places", (F.col("held") / F.size("template")).alias("share"),
                       F.when(F.col("places") > 0, _count_words(before_first)).alias("first"),
                       F.when(F.col("places") > 0, _count_words(to_last) - F.col("length")).alias("last")))
    key = ["_text", "_size"]
    # A template may be met through several words and lines; then its places still count once.
    once = checked.groupBy(*key, "label", "first", "last").agg(
        F.max("places").alias("places"), F.max("share").alias("share"))
    found = once.groupBy(*key).agg(
        F.sum("places").alias("_places"), F.min("first").alias("_first"), F.max("last").alias("_last"),
        F.collect_set(F.when(F.col("places") > 0, F.col("label"))).alias("_base"),
        F.collect_set("label").alias("_labels"), F.max("share").alias("_share"))

    def joined(labels: str) -> Column:
        return F.coalesce(F.array_join(F.array_sort(labels), ","), F.lit(""))

    return (docs.withColumns({"_text": _text_key(text)[0], "_size": _text_key(text)[1],
                              "n_words": _count_words(text)}).drop("text")
            .join(found, key, "left")
            .withColumns({"n_base": F.coalesce("_places", F.lit(0)), "first_word": F.col("_first"),
                          "last_word": F.col("_last"), "base_labels": joined("_base"),
                          "labels": joined("_labels"), "score": F.coalesce("_share", F.lit(0.0))})
            .drop(*key, "_places", "_first", "_last", "_base", "_labels", "_share"))


def _text_key(text: Column) -> tuple[Column, Column]:
    """What texts are joined by: equal texts are looked at as one."""
    return F.xxhash64(text).alias("_text"), F.length(text).alias("_size")
