"""Line-first document cleaning with SQL functions only.

Every line is judged by itself: lines of navigation, of boilerplate or of broken punctuation are removed,
and a document that loses too much of its text that way is rejected as a whole. Basic figures of the
document (length, symbols, repeated lines and phrases) are reported beside the verdict.

Defined results: a missing text counts as one without words and is rejected; repeated rows are judged
each by itself; other columns pass through `apply_quality_rules` unchanged.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
POSITION_BITS = 26
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A document must keep at least this share of its letters, in percent.
MIN_KEPT_PERCENT = 50
#: Menus and link lists: three or more of these separators, and one in every 40 characters at least.
SEPARATORS = "|»›•·"
#: Notices that sites and software repeat on every page, in lower case; a line is one of them if the phrases make up
#: one in NOTICE_EVERY of its characters at least. A longer line only mentions them.
NOTICE_EVERY = 8
BOILERPLATE = ("all rights reserved", "terms of service", "terms of use", "privacy policy", "accept cookies",
               "accept all cookies", "enable javascript", "lorem ipsum", "permission is hereby granted",
               "licensed under the")
#: Broken punctuation: three or more of these marks, and one in every 15 characters at least.
BROKEN_MARKS = "#*$%&<>!"


def bind(value: Column, use) -> Column:
    """`use(value)` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def n_repeated_words(words: Column) -> Column:
    """Number of words that lie in a three-word window whose words occur twice or more in the array.

    Windows are sorted by a hash with their position in the low bits, so equal windows become neighbours;
    neighbours then compare by their words. The position has room for texts of 67 million words.
    """
    place = (1 << POSITION_BITS) - 1

    def windows(h: Column) -> Column:
        return F.sort_array(F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))),
            lambda x, i: F.shiftleft(F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)), POSITION_BITS)
            .bitwiseOR(i.cast("long"))))

    def same(h: Column, a: Column, b: Column) -> Column:
        at, other = (x.bitwiseAND(F.lit(place)).cast("int") for x in (a, b))
        equal = F.shiftright(a.bitwiseXOR(b), POSITION_BITS) == 0
        for step in range(3):
            equal = equal & (F.get(h, at + step) == F.get(h, other + step))
        return F.when(equal, F.array(at, other))

    def repeated(h: Column) -> Column:
        return bind(windows(h), lambda s: F.sort_array(F.array_distinct(F.flatten(F.filter(
            F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: same(h, a, b)), lambda x: x.isNotNull())))))

    covered = bind(bind(F.transform(words, lambda x: F.xxhash64(x)), repeated), lambda p: F.aggregate(
        F.zip_with(p, F.slice(p, 2, F.size(p)), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3)))),
        F.lit(0), lambda total, x: total + x))
    return F.when(F.size(words) < 4, 0).otherwise(covered).cast("long")


def crowded(line: Column, marks: str, every: int) -> Column:
    """Whether the line has three or more of the marks, and one in so many characters."""
    n = F.length(line) - F.length(F.regexp_replace(line, f"[{marks}]", ""))
    return bind(n, lambda x: (x >= 3) & (x * every >= F.length(line)))


def is_notice(line: Column) -> Column:
    """Whether notices make up enough of the line, which is in lower case; only lines that hold one are measured."""
    found = reduce(or_, (F.contains(line, F.lit(phrase)) for phrase in BOILERPLATE))
    rest = F.length(F.regexp_replace(line, "|".join(BOILERPLATE), ""))
    return F.when(found, (F.length(line) - rest) * NOTICE_EVERY >= F.length(line)).otherwise(False)


def good_line(line: Column) -> Column:
    return ~(crowded(line, SEPARATORS, 40) | crowded(line, BROKEN_MARKS, 15) | bind(F.lower(line), is_notice))


def n_letters(text: Column) -> Column:
    return F.length(F.regexp_replace(text, SPACES, "")).cast("long")


def document_figures(docs: DataFrame) -> DataFrame:
    """Adds one struct column `quality` with the figures, the cleaned text and the verdict of every document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    counted = bind(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                             F.length(F.array_join(w, "")).cast("long").alias("chars"),
                                             n_repeated_words(w).alias("n_repeat_words")))
    lined = bind(lines, lambda x: F.struct(
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.array_join(F.filter(x, good_line), "\n").alias("clean_text")))
    figures = F.struct(
        counted.alias("words"), lined.alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, f"[{SYMBOLS}]", ""))).cast("long").alias("n_symbols"))

    def verdict(q: Column) -> Column:
        n, chars, repeated = (q["words"][x] for x in ("n_words", "chars", "n_repeat_words"))
        failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
        kept_chars = n_letters(q["lines"]["clean_text"])
        return F.struct(
            n.alias("n_words"), chars.alias("word_chars"), q["n_symbols"].alias("n_symbols"),
            q["lines"]["n_dup_lines"].alias("n_dup_lines"), repeated.alias("n_repeat_words"),
            failed.alias("base_failed"),
            (~failed & (100 * kept_chars >= MIN_KEPT_PERCENT * chars)).alias("kept"),
            q["lines"]["clean_text"].alias("clean_text"))

    return docs.withColumn("quality", bind(figures, verdict))


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """The documents that pass, with failing lines taken out of their texts; the columns stay the same."""
    judged = document_figures(docs).where("quality.kept").withColumn("text", F.col("quality.clean_text"))
    if "n_chars" in docs.columns:
        judged = judged.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return judged.select(*docs.columns)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and verdict for every document of the folder's `documents` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return document_figures(docs).select("doc_id", "quality.*").drop("clean_text")
