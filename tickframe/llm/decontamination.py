"""Find short test items inside long documents by size-partitioned MinHash containment.

A whole-document signature says nothing about a short passage in a long text, so the search
compares the other way round: each item keeps the shingles that are its minima under several
hash orders, and a document that contains the item must hold most of them. Items are
partitioned by size: classes of short items keep all their shingles, the others one minimum per
order. A document with four fifths of an item lacks all twelve minima once in 200 million times.

Hits are only candidates. Each candidate pair is confirmed by the exact share of the item's
distinct shingles found in the document. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.staging import joinable

SHINGLE = 5
CONTAINMENT = 0.8
#: Hash orders; each gives one minimum of an item.
ORDERS = 12

_SPACE = r"[\x20\x09-\x0D]+"


def word_list(text: Column) -> Column:
    """The words of a text in lower case; none for a null or blank text."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _SPACE), lambda w: w != "")


def shingles(words: Column, size: int = SHINGLE) -> Column:
    """Distinct hashes of `size` words in a row; a shorter text is one shingle of all its words.

    `words` must be a plain column: the hashes read it once per place.
    """
    last = F.size(words) - size
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))
    short = F.when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))
    return F.array_distinct(F.when(last >= 0, runs).otherwise(short))


def _with(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a computed column through a one-row generator, so that later steps reuse its value."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def _document_shingles(texts: DataFrame, *more: str) -> DataFrame:
    words = _with(texts, "words", word_list(F.col("text"))).select("doc_id", *more, "words")
    return _with(words, "held", shingles(F.col("words"))).select("doc_id", *more, "held")


def _size_class(n: Column) -> Column:
    """Items whose shingle counts share a power of two are searched alike."""
    return F.floor(F.log2(n.cast("double"))).cast("int")


def item_minima(items: DataFrame) -> DataFrame:
    """item_id, shingle: the distinct minima of each item, a row each.

    Classes of items with up to `ORDERS` shingles keep them all, which is exact and cheaper.
    """
    few = F.pow(F.lit(2), F.col("size_class") + 1) <= ORDERS
    minima = F.array(*[F.array_min(F.transform("shingles", lambda s, k=k: F.struct(F.xxhash64(s, F.lit(k)).alias("h"), s.alias("s"))))["s"] for k in range(ORDERS)])
    return items.select("item_id", F.explode(F.array_distinct(F.when(few, F.col("shingles")).otherwise(minima))).alias("shingle"))


def contaminated_pairs(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """doc_id, item_id, item_shingles, shared, containment: test items found in documents.

    A pair is returned if the document holds at least `containment` of the item's distinct
    five-word shingles, words taken in lower case. Null or blank items and documents match
    nothing, an item with one to four words matches only a document of just those words, and
    repeated rows give one pair. Rows without an id are skipped. Other columns are ignored.
    """
    words = _with(benchmark.where("item_id is not null").select("item_id", "text").distinct(), "words", word_list(F.col("text")))
    items = _with(words, "shingles", shingles(F.col("words"))).where(F.size("shingles") > 0)
    items = items.select("item_id", "shingles", _size_class(F.size("shingles")).alias("size_class"))
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    held = _document_shingles(texts).select("doc_id", F.explode("held").alias("shingle"))
    found = joinable(held.join(joinable(item_minima(items)), "shingle").select("doc_id", "item_id").distinct())
    # Only documents with a candidate are taken apart again, for the exact share.
    checked = _document_shingles(texts.join(found, "doc_id"), "item_id").join(items.select("item_id", "shingles"), "item_id").select(
        "doc_id", "item_id", F.size("shingles").alias("item_shingles"), F.size(F.array_intersect("shingles", "held")).alias("shared")
    )
    share = F.col("shared") / F.col("item_shingles")
    return checked.where(share >= containment).groupBy("doc_id", "item_id").agg(F.max("item_shingles").alias("item_shingles"), F.max("shared").alias("shared"), F.max(share).alias("containment"))
