"""Score texts with a bigram model whose frequent counts sit in a log-frequency Bloom filter.

A word's chance mixes how often it follows the word before it with how often it occurs at all.
The word before counts through its context, a 20-bit part of its hash, so the totals of all
contexts have a fixed size.

Counts of pairs (context, word) are kept as levels: level 1 for one occurrence, and one more each
time it doubles. The filter holds (pair, 1), (pair, 2), ... up to that level, so a reader finds a
count by probing rising levels until one is missing. It is broadcast, and holds only pairs that
make up at least about a millionth of all tokens, of which there can be only so many. Every other
pair of a text is sent to the partition that counted it, which answers from the same levels. So
every pair counts at every size of the corpus, and no partition receives a frequent word or pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.staging import staged
from tickframe.llm.words import chunks, hash_words, mix

#: 2**28 bits are 32 MB on the driver and on each worker.
FILTER_BITS = 1 << 28
PROBES = 3
MAX_LEVEL = 40
#: At most this many words, and this many pairs, are frequent.
FREQUENT_WORDS = 1 << 17
FREQUENT_PAIRS = 1 << 20
CONTEXT_BITS = 20
#: A pair is its word's code in the low 40 bits and the context above. The code of a frequent word is
#: its place in the vocabulary, marked by the highest bit; that of another is a part of its hash, and
#: the rest of the hash chooses the partition.
CODE_BITS = 40
#: Distinct entries that a task gathers before it sends them on.
GATHERED = 2_000_000
#: Training tokens that one partition counts, at most, if there are more than the usual partitions take.
BUCKET_TOKENS = 20_000_000
SMOOTHING = 0.1
#: Weight of the pair model. A small one costs new text little, and text that the training
#: documents already hold still scores far higher.
PAIR_SHARE = 0.05
END = mix(np.array([0x5EED], dtype=np.uint64))[0]

#: Per document: tokens, known tokens, log10 probabilities without and with pairs, and rows that hold it.
SUMS = 5
_USED = "bucket int, keys binary, uses binary"
_VOCABULARY = "bucket int, tokens long, distinct long, totals binary, words binary, uses binary"
_COUNTED = "bucket int, bits binary, least int, words binary, word_uses binary, pairs binary, levels binary"
_ASKED = "bucket int, docs binary, pairs binary, uses binary, sums binary"
_CODE = np.uint64((1 << CODE_BITS) - 1)
_FREQUENT = np.uint64(1 << (CODE_BITS - 1))
_SUMS = "part int, docs binary, sums binary"


class Vocabulary(NamedTuple):
    """Training totals, the tokens behind each context, and the frequent words with their counts."""

    tokens: int
    distinct: int
    totals: np.ndarray
    words: np.ndarray
    uses: np.ndarray

    @property
    def whole(self) -> float:
        return max(self.tokens + SMOOTHING * (self.distinct + 1), SMOOTHING)

    def codes(self, words: np.ndarray) -> np.ndarray:
        """The code of each word, which tells a frequent word by its highest bit."""
        place = _looked_up(self.words, np.arange(1, len(self.words) + 1), words).astype(np.uint64)
        return np.where(place > 0, _FREQUENT + place - np.uint64(1), words & (_FREQUENT - np.uint64(1)))

    def counts(self, codes: np.ndarray) -> np.ndarray:
        """Counts of frequent words, and 0 for others."""
        if not len(self.uses):
            return np.zeros(len(codes), np.int64)
        return np.where(codes >= _FREQUENT, self.uses[(codes & (_FREQUENT - np.uint64(1))).astype(np.int64) % len(self.uses)], 0)


class PairFilter(NamedTuple):
    """The filter in one slice per bucket, and the least level of the pairs each slice holds."""

    bits: np.ndarray
    least: np.ndarray

    def levels(self, pairs: np.ndarray) -> np.ndarray:
        """The level of each frequent pair, found by probing rising levels; 0 for others."""
        out, left = np.zeros(len(pairs), dtype=np.int64), np.arange(len(pairs))
        size, bucket = slice_bits(len(self.least)), (mix(pairs) % np.uint64(len(self.least))).astype(np.int64)
        for level in range(1, MAX_LEVEL + 1):
            found = np.ones(len(left), dtype=bool)
            for place in _places(pairs[left], level, size):
                at = bucket[left] * size + place
                found &= (self.bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
            left = left[found]
            if not len(left):
                break
            out[left] = level
        return np.where(out >= self.least[bucket], out, 0)


def slice_bits(buckets: int) -> int:
    """Bits of each bucket's slice of the filter, a whole number of bytes."""
    return max(8, FILTER_BITS // buckets // 8 * 8)


def _places(pairs: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
    x = mix(pairs + np.uint64(level << (CODE_BITS + CONTEXT_BITS - 2)))
    low, high = x & np.uint64(0xFFFFFFFF), (x >> np.uint64(32)) | np.uint64(1)
    for k in range(PROBES):
        yield ((low + np.uint64(k) * high) % np.uint64(size)).astype(np.int64)


def level_of(counts: np.ndarray) -> np.ndarray:
    """0 for no occurrence, 1 for one, and one more for each doubling."""
    return np.where(counts > 0, np.minimum(np.log2(np.maximum(counts, 1)).astype(np.int64) + 1, MAX_LEVEL), 0)


def probabilities(count: np.ndarray, level: np.ndarray, total: np.ndarray, whole: float) -> np.ndarray:
    """Probability of words with these counts, whose pairs have these levels, in contexts of these totals.

    A pair takes the least count of its level, so what can follow a word never adds up to more than 1.
    """
    together = np.where(level > 0, 2.0 ** (level - 1), 0)
    return PAIR_SHARE * together / np.maximum(total, 1) + (1 - PAIR_SHARE) * (count + SMOOTHING) / whole


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each text followed by the end token, and each text's offset."""
    words = hash_words(texts, lower=True)
    counts = words.counts() + 1
    first = np.concatenate(([0], np.cumsum(counts)))
    out = np.full(first[-1], END, dtype=np.uint64)
    keep = np.ones(first[-1], dtype=bool)
    keep[first[1:] - 1] = False
    out[keep] = words.hashes
    return out, first


def _contexts(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The context of each token; the first of a text follows an end token."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[first[:-1]] = END
    return _context(before)


def _context(words: np.ndarray) -> np.ndarray:
    return words >> np.uint64(64 - CONTEXT_BITS)


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, and the sum of each one's values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), dtype=bool), keys[1:] != keys[:-1])))
    return keys[new], np.add.reduceat(values[order], new) if len(new) else values[:0]


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, and 0 for keys that are not there; `keys` are sorted."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0).astype(np.int64)


def _batch(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "binary": pa.binary()}
    fields = [c.split() for c in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)], names=[n for n, _ in fields])


def _dealt(bucket: np.ndarray, buckets: int, *columns: np.ndarray) -> Iterator[tuple]:
    """A row for each bucket in use, with its entries of every column."""
    order = np.argsort(bucket, kind="stable")
    cut = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(cut)):
        own = order[cut[b] : cut[b + 1]]
        yield int(b), *(c[own].tobytes() for c in columns)


def _joined(table: pa.Table, name: str, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(v for v in table.column(name).to_pylist() if v), dtype=dtype)


def _gathered(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and their uses, summed over many chunks at a time."""
    held, n = [], 0
    for part in parts:
        held.append(part)
        n += len(part[0])
        if n >= GATHERED:
            held = [_summed(*map(np.concatenate, zip(*held, strict=True)))]
            n = len(held[0][0])
            if n >= GATHERED // 2:
                yield held[0]
                held, n = [], 0
    if held:
        yield _summed(*map(np.concatenate, zip(*held, strict=True)))


def _used_words(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (np.unique(_tokens(batch.column("text"))[0], return_counts=True) for batch in chunks(batches))
        for words, uses in _gathered(parts):
            # By context, so that one bucket knows the whole total of a context.
            yield _batch(_USED, list(_dealt((_context(words) % np.uint64(buckets)).astype(np.int64), buckets, words, uses)))

    return run


def _count_words(buckets: int):
    def run(table: pa.Table) -> pa.Table:
        words, uses = _summed(_joined(table, "keys", "<u8"), _joined(table, "uses", "<i8"))
        totals = np.bincount((_context(words) // np.uint64(buckets)).astype(np.int64), weights=uses).astype("<i8")
        often = uses * FREQUENT_WORDS >= uses.sum() * buckets
        row = (table.column("bucket")[0].as_py(), int(uses.sum()), len(words), totals.tobytes(), words[often].tobytes(), uses[often].tobytes())
        return pa.Table.from_batches([_batch(_VOCABULARY, [row])])

    return run


def _fit_vocabulary(texts: DataFrame) -> Vocabulary:
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tokens = distinct = 0
    totals, words, uses = np.zeros(1 << CONTEXT_BITS, np.int64), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    counted = texts.mapInArrow(_used_words(buckets), _USED).groupBy("bucket").applyInArrow(_count_words(buckets), _VOCABULARY)
    # The totals of 2**20 contexts and at most FREQUENT_WORDS words, whatever the size of the corpus.
    for r in counted.collect():
        tokens, distinct = tokens + r.tokens, distinct + r.distinct
        own = np.frombuffer(r.totals, "<i8")
        totals[r.bucket :: buckets][: len(own)] = own
        words.append(np.frombuffer(r.words, "<u8"))
        uses.append(np.frombuffer(r.uses, "<i8"))
    order = np.argsort(np.concatenate(words))
    return Vocabulary(tokens, distinct, totals, np.concatenate(words)[order], np.concatenate(uses)[order])


def _home(words: np.ndarray, pairs: np.ndarray, buckets: int) -> np.ndarray:
    """Where a pair is counted: with its word, or apart from it if the word is frequent."""
    apart = (pairs & _FREQUENT) > 0
    return (np.where(apart, mix(pairs), words >> np.uint64(CODE_BITS - 1)) % np.uint64(buckets)).astype(np.int64)


def _used_pairs(vocabulary, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            tokens, first = _tokens(batch.column("text"))
            pairs = vocabulary.value.codes(tokens) | _contexts(tokens, first) << np.uint64(CODE_BITS)
            home = _home(tokens, pairs, buckets)
            order = np.lexsort((pairs, home))
            home, pairs = home[order], pairs[order]
            new = np.flatnonzero(np.concatenate(([True], (pairs[1:] != pairs[:-1]) | (home[1:] != home[:-1]))))
            uses = np.diff(np.append(new, len(pairs))).astype("<u4")
            yield _batch(_USED, list(_dealt(home[new], buckets, pairs[new], uses)))

    return run


def _count_pairs(buckets: int):
    def run(table: pa.Table) -> pa.Table:
        pairs, uses = _summed(_joined(table, "keys", "<u8"), _joined(table, "uses", "<u4").astype(np.int64))
        codes = pairs & _CODE
        apart = codes >= _FREQUENT
        words, word_uses = _summed(codes[~apart], uses[~apart])
        levels = level_of(uses)
        least = int(np.ceil(np.log2(max(1.0, uses.sum() * buckets / FREQUENT_PAIRS)))) + 1
        held = (levels >= least) & apart
        size = slice_bits(buckets)
        bits = np.zeros(size, dtype=bool)
        for level in range(1, int(levels[held].max(initial=0)) + 1):
            for place in _places(pairs[held & (levels >= level)], level, size):
                bits[place] = True
        row = (table.column("bucket")[0].as_py(), np.packbits(bits).tobytes(), least, words.tobytes(), word_uses.tobytes(), pairs.tobytes(), levels.astype("u1").tobytes())
        return pa.Table.from_batches([_batch(_COUNTED, [row])])

    return run


def _document_sums(owner: np.ndarray, n: int, uses: np.ndarray, count: np.ndarray, level: np.ndarray, total: np.ndarray, whole: float) -> np.ndarray:
    """The sums of `n` documents over their pairs; the last one is left at zero."""
    base, score = np.log10((count + SMOOTHING) / whole), np.log10(probabilities(count, level, total, whole))
    return np.stack([np.bincount(owner, weights=uses * w, minlength=n) for w in (np.ones(len(uses)), count > 0, base, score, np.zeros(len(uses)))], axis=1).astype("<f8")


def _score(vocabulary, pair_filter, buckets: int):
    """Sums over the frequent pairs of each document, and its other pairs for the buckets that know them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_known: Vocabulary = vocabulary.value
        for batch in chunks(batches):
            tokens, first = _tokens(batch.column("text"))
            ids, text = batch.column("id").to_numpy(), np.repeat(np.arange(batch.num_rows), np.diff(first))
            used = words_known.codes(tokens) | _contexts(tokens, first) << np.uint64(CODE_BITS)
            # Rare words may share a code if their partitions differ, so words tell pairs apart too.
            order = np.lexsort((used, tokens, text))
            used, tokens, text = used[order], tokens[order], text[order]
            new = np.flatnonzero(np.concatenate(([True], (used[1:] != used[:-1]) | (tokens[1:] != tokens[:-1]) | (text[1:] != text[:-1]))))
            uses, used, tokens, text = np.diff(np.append(new, len(used))), used[new], tokens[new], text[new]
            level = np.zeros(len(used), np.int64)
            apart = (used & _FREQUENT) > 0
            level[apart] = pair_filter.value.levels(used[apart])
            here = level > 0
            total = words_known.totals[(used[here] >> np.uint64(CODE_BITS)).astype(np.int64)]
            sums = _document_sums(text[here], batch.num_rows, uses[here], words_known.counts(used[here] & _CODE), level[here], total, words_known.whole)
            sums[:, -1] = 1
            home = _home(tokens[~here], used[~here], buckets)
            asked = _dealt(home, buckets, ids[text[~here]], used[~here], uses[~here].astype("<u4"))
            parts = (ids % buckets).astype(np.int64)
            done = ((b, i, None, None, v) for b, i, v in _dealt(parts, buckets, ids, sums))
            yield _batch(_ASKED, [*((*row, None) for row in asked), *done])

    return run


def _answer(vocabulary, buckets: int):
    def run(asked: pa.Table, counted: pa.Table) -> pa.Table:
        words_known: Vocabulary = vocabulary.value
        is_done = np.array([v is not None for v in asked.column("sums").to_pylist()], dtype=bool)
        done, asked = asked.filter(pa.array(is_done)), asked.filter(pa.array(~is_done))
        ids, owner = np.unique(_joined(asked, "docs", "<i8"), return_inverse=True)
        pairs = _joined(asked, "pairs", "<u8")
        codes = pairs & _CODE
        rare = _looked_up(_joined(counted, "words", "<u8"), _joined(counted, "word_uses", "<i8"), codes)
        count = np.where(codes >= _FREQUENT, words_known.counts(codes), rare)
        level = _looked_up(_joined(counted, "pairs", "<u8"), _joined(counted, "levels", "u1"), pairs)
        total = words_known.totals[(pairs >> np.uint64(CODE_BITS)).astype(np.int64)]
        sums = _document_sums(owner, len(ids), _joined(asked, "uses", "<u4"), count, level, total, words_known.whole)
        ids = np.concatenate([ids, _joined(done, "docs", "<i8")])
        sums = np.concatenate([sums, _joined(done, "sums", "<f8").reshape(-1, SUMS)])
        return pa.Table.from_batches([_batch(_SUMS, list(_dealt((ids % buckets).astype(np.int64), buckets, ids, sums)))])

    return run


def _add_up(table: pa.Table) -> pa.Table:
    """The sums of each document over all buckets."""
    sums = _joined(table, "sums", "<f8").reshape(-1, SUMS)
    ids, owner = np.unique(_joined(table, "docs", "<i8"), return_inverse=True)
    columns = [np.bincount(owner, weights=sums[:, k], minlength=len(ids)).astype("<f8") for k in range(SUMS)]
    return pa.table([pa.array(ids), *map(pa.array, columns)], names=["id", "tokens", "known", "base", "score", "copies"])


def score_texts(docs: DataFrame, held_out: Column, *keep: Column | str) -> DataFrame:
    """The `keep` columns with the log10 probability of each row's `text`.

    The model learns from the rows where `held_out` is not true. Words are taken with A-Z as
    a-z, and each text ends with an end token, so a null or empty text is that token alone.
    `n_tokens` and `n_known` count a text's tokens and those seen in training, `train_tokens`
    all training tokens, and `base_score` is the score of exact smoothed word counts without
    pairs. Repeated rows count as often as they occur and score alike; an empty table gives an
    empty result. A very long text is a chunk of its own and needs memory in proportion.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    learned = docs.where(~F.coalesce(held_out, F.lit(False))).select(text.alias("text"))
    vocabulary = _fit_vocabulary(learned)
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), vocabulary.tokens // BUCKET_TOKENS)
    shared = spark.sparkContext.broadcast(vocabulary)
    counted = staged(learned.mapInArrow(_used_pairs(shared, buckets), _USED).groupBy("bucket").applyInArrow(_count_pairs(buckets), _COUNTED))
    size = slice_bits(buckets) // 8
    pairs = PairFilter(np.zeros(size * buckets, dtype=np.uint8), np.ones(buckets, dtype=np.int64))
    # One slice per bucket, FILTER_BITS in all whatever the size of the corpus.
    for r in counted.select("bucket", "bits", "least").toLocalIterator():
        pairs.bits[r.bucket * size : (r.bucket + 1) * size] = np.frombuffer(r.bits, np.uint8)
        pairs.least[r.bucket] = r.least
    rows = docs.select(F.struct(*keep).alias("key"), F.xxhash64(F.col("doc_id").cast("string"), text).alias("id"), text.alias("text"))
    asked = rows.select("id", "text").mapInArrow(_score(shared, spark.sparkContext.broadcast(pairs), buckets), _ASKED)
    answers = asked.groupBy("bucket").cogroup(counted.drop("bits", "least").groupBy("bucket")).applyInArrow(_answer(shared, buckets), _SUMS)
    sums = answers.groupBy("part").applyInArrow(_add_up, "id long, tokens double, known double, base double, score double, copies double")
    return rows.select("key", "id").join(sums, "id").select(
        "key.*",
        F.round(F.col("tokens") / F.col("copies")).cast("long").alias("n_tokens"),
        F.round(F.col("known") / F.col("copies")).cast("long").alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") / F.col("copies")).alias("base_score"),
        (F.col("score") / F.col("copies")).alias("score"),
    )
