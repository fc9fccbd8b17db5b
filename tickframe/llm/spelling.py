"""Group spelling variants: words of a corpus that differ by one letter, found over a trie.

The vocabulary is stored as a table of trie edges (node, letter, child), once for words read
forwards and once for words read backwards. Two words one edit apart agree on all letters
before the edit and on all behind it, so at least one half of a word is free of the edit.
A search therefore starts in the middle of a word, where a node has few children: the forward
trie looks for edits in the second half, the backward trie for those in the first.

States are rows of (word, node, letters still to read). The first step spends the edit: it
leaves out a letter or takes a sibling edge. Every further level joins the states with the
edges that carry their next letter, and what reaches the end of a word is a neighbour. All
steps are joins of distributed tables; the frontier shrinks from level to level.

Every table here grows with the vocabulary and is small only while compressed in its files, by
which Spark would choose to broadcast it through the driver. So all joins are merge joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.staging import staged

#: Words have at least this many letters, and occur at least this often.
MIN_LETTERS = 5
MIN_COUNT = 3
#: A variant's form must be this many times as frequent.
DOMINANCE = 2
#: Longer words skip the trie, which would take a level per letter, and are matched by halves.
LONGEST_IN_TRIE = 40

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Latin letters with the accented ones of Western European languages, A-Z taken as a-z.
LETTERS = "[a-zÀ-ÿ]+"


def letter_runs(docs: DataFrame, *keep: Column | str) -> DataFrame:
    """One row per maximal run of letters in each row's `text`, as `word`, after the `keep` columns.

    A-Z become a-z; other letters stay as they are. A null text has no runs.
    """
    text = F.translate(F.col("text").cast("string"), _CAPITALS, _CAPITALS.lower())
    return docs.select(*keep, F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def _joined(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """A join that never collects one of its tables on the driver."""
    return left.join(right.hint("merge"), on, how)


def _at(path: Column, i: Column | int, n: Column | int = 1) -> Column:
    """`n` letters of `path` from place `i`, counted from 0."""
    i, n = (x if isinstance(x, Column) else F.lit(x) for x in (i, n))
    return F.substr(path, (i + 1).cast("int"), n.cast("int"))


def _readings(words: DataFrame) -> DataFrame:
    """word, n, way, path, size, middle: each word in both directions, and where its second half starts."""
    size, half = F.length("word"), F.floor(F.length("word") / 2)
    both = F.array(
        F.struct(F.lit(0).alias("way"), F.col("word").alias("path"), half.alias("middle")),
        F.struct(F.lit(1).alias("way"), F.reverse("word").alias("path"), (size - half).alias("middle")),
    )
    return words.select("word", "n", size.alias("size"), F.inline(both))


def _node(i: Column) -> Column:
    """The trie node reached after `i` letters of a path."""
    return F.xxhash64("way", _at(F.col("path"), 0, i))


def _edges(readings: DataFrame) -> DataFrame:
    """node, letter, child of both tries, from the middle of each word on."""
    steps = F.transform(
        F.sequence("middle", F.col("size") - 1),
        lambda i: F.struct(_node(i).alias("node"), _at(F.col("path"), i).alias("letter"), _node(i + 1).alias("child")),
    )
    return readings.select(F.inline(steps)).distinct()


def _one_edit(readings: DataFrame, edges: DataFrame) -> DataFrame:
    """word, n, node, rest: states that have spent their edit.

    A pair of equal length is found from the word with the smaller letter, and a pair of
    unequal length from the longer word, so each is found once. Of equal letters in a row, the
    last is left out.
    """
    places = readings.withColumn("i", F.explode(F.sequence("middle", F.col("size") - 1)))
    letter, rest = _at(F.col("path"), F.col("i")), F.substr("path", (F.col("i") + 2).cast("int"))
    places = places.select("word", "n", _node(F.col("i")).alias("node"), letter.alias("own"), rest.alias("rest"))
    left_out = places.where(~F.startswith("rest", "own") | (F.col("rest") == "")).select("word", "n", "node", "rest")
    replaced = _joined(places, edges, "node").where("letter > own").select("word", "n", F.col("child").alias("node"), "rest")
    return left_out.unionByName(replaced)


def _long_pairs(words: DataFrame) -> DataFrame:
    """word, n, near, near_n among very long words: such pairs share a half of the shorter one."""
    long = words.where(F.length("word") >= LONGEST_IN_TRIE)
    size = F.length("word")
    halves = F.explode(F.array_distinct(F.array(F.floor(size / 2), F.floor((size - 1) / 2))))
    keyed = long.withColumn("half", halves).select(
        "word", "n", F.explode(F.array(F.xxhash64("half", F.substr("word", F.lit(1), F.col("half").cast("int"))), F.xxhash64(-F.col("half"), F.expr("right(word, half)")))).alias("key")
    )
    other = keyed.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    return _joined(keyed, other, "key").where("word < near").select("word", "n", "near", "near_n").distinct()


def near_words(words: DataFrame) -> DataFrame:
    """word, n, near, near_n: all pairs of `words` (word, n) one edit apart, in both directions."""
    spark = words.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    readings = _readings(words.where(F.length("word") <= LONGEST_IN_TRIE))
    edges = staged(_edges(readings))
    # Dealt once by what every level joins on, so that only the frontier moves from then on.
    levels = edges.repartition(parts, "node", "letter").persist()
    frontier, ended = staged(_one_edit(readings, edges)), []
    try:
        while not frontier.isEmpty():
            ended.append(frontier.where("rest = ''").select("word", "n", "node"))
            moving = frontier.where("rest != ''").withColumn("letter", _at(F.col("rest"), 0))
            frontier = staged(_joined(moving, levels, ["node", "letter"]).select("word", "n", F.col("child").alias("node"), F.substr("rest", F.lit(2)).alias("rest")))
    finally:
        levels.unpersist()
    leaves = readings.select(F.xxhash64("way", "path").alias("node"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = _long_pairs(words)
    if ended:
        found = _joined(reduce(DataFrame.unionByName, ended), leaves, "node")
        pairs = pairs.unionByName(found.select("word", "n", "near", "near_n"))
    # Nodes are hashes: a pair counts only if the words themselves are one edit apart.
    pairs = staged(pairs.where(F.levenshtein("word", "near", 1) == 1).distinct())
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def _roots(links: DataFrame) -> DataFrame:
    """word, root: the end of the chain of forms that starts at each word of `links` (word, form)."""
    roots = staged(links.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = staged(_joined(roots, onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = further.drop("moved")
        if further.where("moved").isEmpty():
            return roots


def spelling_variants(runs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """word, form, root, n, n_near, form_n for every word of the corpus.

    `runs` has one row per use of a `word`; words shorter than `min_letters` or used less than
    `min_count` times are left out, as are nulls. Two words are near if they differ by one
    inserted, deleted or replaced letter. A word's `form` is its most frequent near word (the
    first in code-point order of equally frequent ones), provided that it is at least twice as
    frequent; `root` is where following the forms ends. Words without a form are their own root.
    Other columns are ignored, and an empty table gives an empty result.
    """
    counted = runs.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    words = staged(counted.where(F.col("n") >= min_count))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    dominant = -F.col("best.order") >= DOMINANCE * F.col("n")
    formed = staged(
        _joined(words, best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(dominant, F.col("best.near")).alias("form"), F.when(dominant, -F.col("best.order")).alias("form_n"),
        )
    )
    roots = _roots(formed.where("form is not null"))
    return _joined(formed, roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
