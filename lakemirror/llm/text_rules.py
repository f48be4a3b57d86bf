"""Quality rules for documents: simple counts, and distance from what texts of a language look like.

Each language has a reference, learned from all texts that carry its label: how its characters spread
over a few classes, and how its most common words spread among themselves. A document is compared with
the reference of its language by Jensen-Shannon distance (0: same histogram, 1: nothing in common).
Everything is built from SQL functions; apart from word counts per language no row is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemirror.llm.text import stored

#: White space between words, besides blanks.
BLANKS = "\t\n\v\f\r"
#: Classes of characters that are neither lower-case letters nor white space: the runs outside each. Two more
#: classes are lower-case letters with white space, and all the rest.
CLASSES = {"upper": r"[^\p{Lu}]+", "other letter": r"[^\p{Lo}\p{Lm}\p{M}]+", "digit": r"[^\p{N}]+",
           "stop": r"[^.,;:'\"()-]+"}
SYMBOLS = "#*$%&|<>"
#: Words of a window that is looked for elsewhere in the text.
WINDOW = 8
#: Common words per language.
COMMON = 32
#: Languages with a smaller share of all labelled words have no reference, so there are at most 1,000.
LEAST_SHARE = 0.001


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used, in lambdas too."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    """Runs of anything but white space. One blank as the only separator splits much faster than a pattern."""
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _characters(text: Column) -> Column:
    """``classes`` (number of characters of each class) and ``symbols``."""
    def of(rest: Column) -> Column:
        known = F.array(*(F.length(F.regexp_replace(rest, outside, "")) for outside in CLASSES.values()))
        symbols = "[^" + "".join("\\" + c for c in SYMBOLS) + "]+"
        return F.struct(
            _let(known, lambda n: F.concat(n, F.array(
                F.length(text) - F.length(rest),
                F.length(rest) - F.aggregate(n, F.lit(0), lambda a, b: a + b)))).alias("classes"),
            F.length(F.regexp_replace(rest, symbols, "")).alias("symbols"))

    return _let(F.regexp_replace(text, r"[\p{Ll}\s]+", ""), of)


def _repeated_words(words: Column) -> Column:
    """Number of words inside windows of :data:`WINDOW` words that occur at least twice."""
    def doubled(hashes: Column, reach: int) -> Column:
        """Hashes of windows twice as long, from those of ``reach`` words; each word's bits end up shifted by its
        place in the window."""
        return _let(hashes, lambda h: F.zip_with(
            F.slice(h, 1, F.greatest(F.lit(0), F.size(h) - reach)), F.slice(h, reach + 1, F.size(h)),
            lambda a, b: a.bitwiseXOR(F.shiftleft(b, reach))))

    hashes, reach = F.transform(words, lambda w: F.xxhash64(w)), 1
    while reach < WINDOW:
        hashes, reach = doubled(hashes, reach), 2 * reach

    def covered(hashes: Column) -> Column:
        places = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(places, lambda p: F.filter(p, lambda x, i: x.h.eqNullSafe(F.get(p, i - 1).h)
                                                | x.h.eqNullSafe(F.get(p, i + 1).h)))
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda x: x.i)), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda a, i: F.struct((i + WINDOW).alias("end"), (a.n + i + WINDOW - F.greatest(i, a.end)).alias("n")),
            lambda a: a.n)

    return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def _common_counts(words: Column, names: Column) -> Column:
    """How often each of ``names`` stands in a text, and how many other words it has."""
    longest = F.array_max(F.transform(names, F.octet_length))
    short = _let(longest, lambda n: F.filter(words, lambda w: F.octet_length(w) <= n))  # most words can't match
    places = F.filter(F.transform(short, lambda w: F.array_position(names, w)), lambda i: i > 0)
    return _let(places, lambda p: F.concat(
        F.transform(names, lambda _, i: F.size(p) - F.size(F.array_remove(p, (i + 1).cast("long")))),
        F.array(F.size(words) - F.size(p)))).cast("array<double>")


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms, given as arrays of counts or shares of any sum above 0."""
    def part(x: Column, m: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)

    def of(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2)),
                           F.lit(0.0), lambda s, x: s + x)

    def shares(counts: Column) -> Column:
        return _let(counts, lambda x: _let(F.aggregate(x, F.lit(0.0), lambda s, v: s + v),
                                           lambda n: F.transform(x, lambda v: F.try_divide(v, n))))

    return F.sqrt(F.greatest(F.lit(0.0), _let(shares(p), lambda a: _let(shares(q), lambda b: of(a, b))) / 2))


def language_references(docs: DataFrame) -> DataFrame:
    """``lang, class_counts, common_words, common_counts`` for each language of ``docs`` (``text, lang``)
    that holds at least :data:`LEAST_SHARE` of all labelled words; at most 1,000 rows, and one more.

    Words count as they stand between white space; the last of ``common_counts`` is for all others. The one
    row more, with NULL as language and no words, sums up the characters of all texts.
    """
    text, places = F.coalesce("text", F.lit("")), range(len(CLASSES) + 2)
    classes = stored(docs.select("lang", _characters(text).classes.alias("_n")).groupBy("lang").agg(
        F.array(*(F.sum(F.col("_n")[i]).cast("double") for i in places)).alias("class_counts")), "text-classes")
    words = stored(docs.where("lang is not null").select("lang", F.explode(_words(text)).alias("word"))
                   .groupBy("lang", "word").agg(F.count("*").alias("n")), "words-by-language")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("_size"))
    least = LEAST_SHARE * (sizes.agg(F.sum("_size")).first()[0] or 0)
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    common = (words.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= COMMON)
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("_rank", "word", "n"))).alias("_top"),
                                   F.sum("n").alias("_common"))
              .join(sizes.where(F.col("_size") >= least), "lang")
              .select("lang", F.col("_top.word").alias("common_words"), F.concat(
                  "_top.n", F.array(F.col("_size") - F.col("_common"))).cast("array<double>").alias("common_counts")))
    whole = classes.agg(F.array(*(F.coalesce(F.sum(F.col("class_counts")[i]), F.lit(0.0)) for i in places))
                        .alias("class_counts"))
    return stored(classes.join(common, "lang").unionByName(whole.select(
        F.lit(None).cast("string").alias("lang"), "class_counts", F.lit(None).cast("array<string>").alias("common_words"),
        F.lit(None).cast("array<double>").alias("common_counts"))), "language-references")


def check_texts(docs: DataFrame, references: DataFrame, max_class_distance: float = 0.25,
                max_word_distance: float = 0.4, least_words: int = 60) -> DataFrame:
    """Add to each row of ``docs`` (``text, lang``) what the rules count, and whether the text passes them.

    * ``n_words``; ``word_chars`` (characters in words); ``n_symbols``; ``n_dup_lines`` (lines with a word
      that equal an earlier line); ``n_repeat_words`` (words in windows of eight that occur twice or more).
    * ``base_failed``: under 20 words, or over 30 % of them in repeated windows.
    * ``class_distance`` and ``word_distance`` to the reference of the text's language. They are NULL, and
      judge nothing, for texts with fewer than ``least_words`` words. Texts without a referenced language are
      compared with the characters of all texts, and not by words.
    * ``kept``: not ``base_failed``, and neither distance above its limit.

    NULL text is an empty one. Columns of ``docs`` with these names are replaced, all others stay.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.broadcast(references.select(F.col("lang").alias("_lang"), F.struct(
        "class_counts", "common_words", "common_counts").alias("_ref")))
    whole = references.where("lang is null").first().class_counts
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    found = docs.join(known, F.col("lang") == F.col("_lang"), "left").withColumn("_found", _let(F.struct(
        _let(_words(text), lambda w: F.struct(
            F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), _repeated_words(w).alias("repeated"),
            F.when((F.size(w) >= least_words) & F.col("_ref").isNotNull(), _distance(
                _common_counts(w, F.col("_ref.common_words")), F.col("_ref.common_counts"))).alias("distance"),
        )).alias("words"),
        _let(_characters(text), lambda c: F.struct(c.symbols.alias("symbols"), _distance(
            c.classes.cast("array<double>"), F.coalesce("_ref.class_counts", F.lit(whole))).alias("distance"))).alias("chars"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("dup_lines")), lambda x: x))
    long_enough = F.col("_found.words.n") >= least_words
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (found.withColumns({
        "n_words": F.col("_found.words.n").cast("long"), "word_chars": F.col("_found.words.chars").cast("long"),
        "n_symbols": F.col("_found.chars.symbols").cast("long"),
        "n_dup_lines": F.col("_found.dup_lines").cast("long"),
        "n_repeat_words": F.col("_found.words.repeated").cast("long"),
        "class_distance": F.when(long_enough, F.col("_found.chars.distance")),
        "word_distance": F.col("_found.words.distance")})
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.coalesce("class_distance", F.lit(0.0)) <= max_class_distance)
                    & (F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance))
        .drop("_lang", "_ref", "_found"))
