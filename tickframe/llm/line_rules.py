"""Line-first cleaning: judge each line, drop the ones that fail, then judge what is left.

A line fails as navigation (short items between separators), for its marks (symbols, shouting), for repeating
words, or as boilerplate (a stock phrase of page furniture). A document that keeps too little
of its text is rejected. Everything is built-in column functions over the arrays of one row:
no text is shuffled, and a row's cost follows its own length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Share of the text (in characters) that the kept lines must hold.
MIN_KEPT = 0.5
#: Marks between the items of a menu; those in the second group only count between spaces.
SEPARATORS, SPACED_SEPARATORS = "|·•»›", ">/→"
#: Words that an item of a menu has at most.
ITEM_WORDS = 4
#: Symbols or exclamation marks per word that a line may have.
MAX_MARKS = 0.4
#: Share of a line that may repeat the word before it.
MAX_STUTTER = 0.4

#: Phrases of page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy",
    "use of cookies", "accept cookies", "javascript is disabled", "enable javascript", "lorem ipsum",
    "sign in to", "log in to", "subscribe to our", "click here", "read more", "share on",
)


def _with(df: DataFrame, **columns: Column) -> DataFrame:
    """Add computed columns through a one-row generator, so that later steps reuse their values."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def _count(line: Column, marks: str) -> Column:
    """How many of the characters `marks` a text has."""
    return F.length(line) - F.length(F.translate(line, marks, ""))


def _is_navigation(line: Column) -> Column:
    """True for two or more separators with only short items between them and no sentence end."""
    items = F.filter(F.split(line, rf"\s*[{SEPARATORS}]\s*|\s+[{SPACED_SEPARATORS}]\s+"), lambda x: F.trim(x) != "")
    short = F.forall(items, lambda x: ~x.rlike(rf"\S(?:\s+\S+){{{ITEM_WORDS}}}"))
    separated = F.size(F.split(line, rf"[{SEPARATORS}]|\s[{SPACED_SEPARATORS}](?=\s)")) > 2
    menu = separated & (F.size(items) > 1) & short & ~line.rlike(r"[.!?…。]\W*$")
    # Most lines have no separators and are not split.
    return F.when(_count(line, SEPARATORS + SPACED_SEPARATORS) >= 2, menu).otherwise(False)


def line_fails(line: Column) -> Column:
    """True for a line of navigation, marks, repeated words or boilerplate."""
    spaces = _count(line, " ") + 1
    stutter = F.length(line) - F.length(F.regexp_replace(line, r"(?<!\S)(\S++)(?: \1(?!\S))++", "$1"))
    phrase = F.lower(line).rlike("|".join(BOILERPLATE)) & (spaces <= 30)
    return (_count(line, SYMBOLS + "!") > MAX_MARKS * spaces) | (stutter > MAX_STUTTER * F.length(line)) | phrase | _is_navigation(line)


def _repeated_words(runs: Column, size: int) -> Column:
    """Words in runs that occur twice or more, from (hash, place) pairs in sorted order."""
    # One pass finds the places of repeated hashes; the array grows only by repeated ones.
    nothing = F.array(F.lit(None).cast("struct<h:bigint,i:int>"))
    n = F.size(runs)
    before = F.concat(nothing, F.slice(runs, 1, F.greatest(n - 1, F.lit(0))))
    after = F.concat(F.slice(runs, 2, F.greatest(n, F.lit(1))), nothing)
    same_before = F.zip_with(runs, before, lambda r, o: r["h"].eqNullSafe(o["h"]))
    same_after = F.zip_with(runs, after, lambda r, o: F.when(r["h"].eqNullSafe(o["h"]), r["i"]).otherwise(-1 - r["i"]))
    places = F.filter(F.zip_with(same_before, same_after, lambda b, i: F.when(i >= 0, i).when(b, -1 - i)), lambda i: i.isNotNull())
    start = F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last"))
    return F.aggregate(
        F.sort_array(places),
        start,
        lambda acc, i: F.struct((acc["n"] + F.least(i - acc["last"], F.lit(size))).alias("n"), i.alias("last")),
        lambda acc: acc["n"],
    )


def clean_lines(docs: DataFrame, run: int = 3) -> DataFrame:
    """The documents with the counts of their texts, the text of their good lines and a verdict.

    Adds n_words, word_chars, n_symbols, n_dup_lines (lines with a word that equal an earlier
    line), n_repeat_words (words in three-word runs found twice or more), base_failed (under
    `MIN_WORDS` words or too many repeated ones), clean_text and kept. A null or blank text has
    no words and fails. Repeated rows get equal results and an empty table stays empty. Columns
    of the input with one of the added names are replaced.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "kept"]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    base = docs.drop(*added).select(F.struct("*").alias("row"), text.alias("t"))
    split = _with(base, words=F.filter(F.split("t", SPACE), lambda w: w != ""), lines=F.filter(F.split("t", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    words, last = F.col("words"), F.size("words") - run
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(run)]).alias("h"), i.alias("i")))
    counted = _with(
        split,
        runs=F.when(last >= 0, F.sort_array(runs)).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")),
        good=F.filter("lines", lambda x: ~line_fails(x)),
        n_words=F.size("words").cast("long"),
        word_chars=F.length(F.array_join("words", "")).cast("long"),
        n_symbols=_count(F.col("t"), SYMBOLS).cast("long"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
    )
    judged = _with(counted, n_repeat_words=_repeated_words(F.col("runs"), run).cast("long"), clean_text=F.array_join("good", "\n"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    enough = F.length("clean_text") >= MIN_KEPT * F.length("t")
    return judged.select("row.*", *added[:5], failed.alias("base_failed"), "clean_text", (~failed & enough).alias("kept"))
