"""Remove long passages that an earlier document already holds.

Every run of `size` consecutive words is an edge of a De Bruijn graph (its nodes are the
runs one word shorter). An edge that also occurs in a document with a smaller id is repeated.
Edges are dealt out by an anchor, the smallest hash among their four-word parts: consecutive
edges mostly share it, so each task sees stretches of a path and compacts them where both the
document and its source advance word by word. Stretches that meet are then joined in Spark by
document and source position, which gives whole repeated spans with the place they come from.

Before anything is shuffled, each chunk of documents keeps one copy of an edge, that of its
smallest document; the others are already known to be repeated. A passage that a third of all
documents share therefore costs one entry per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.words import chunks, find_words, hash_words, text_bytes, window_rows, windows

SIZE = 13
ANCHOR = 4
HASH_BYTES = 6
BUCKETS_PER_PARTITION = 4

_BLOCK = "bucket int, known boolean, docs binary, starts binary, lengths binary, anchors binary, hashes binary, source_docs binary, source_starts binary"
_STRETCH = "doc_id long, start long, edges long, source_doc long, source_start long"


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new stretch begins: the other columns change or do not advance by one."""
    fixed, moving = columns[0], columns[1:]
    new = np.ones(len(fixed), dtype=bool)
    if len(fixed) > 1:
        new[1:] = fixed[1:] != fixed[:-1]
        for c in moving:
            new[1:] |= c[1:] != c[:-1] + 1
    return np.flatnonzero(new)


def _smallest(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each entry, the smallest place among the entries with its key."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    begins = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    least = np.minimum.reduceat(places[order], begins)
    out = np.empty_like(places)
    out[order] = np.repeat(least, np.diff(np.append(begins, len(keys))))
    return out


def _anchors(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    parts = windows(hashes, min(ANCHOR, size))
    out = parts[at]
    for k in range(1, size - min(ANCHOR, size) + 1):
        np.minimum(out, parts[at + k], out=out)
    return out


def _edges(size: int, buckets: int):
    """Blocks of edges per bucket, and stretches already known to repeat within the chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = hash_words(batch.column("text"))
            at, counts = window_rows(words.first, size)
            if not len(at):
                continue
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            rank = np.empty(len(ids), dtype=np.int64)
            by_id = np.argsort(ids, kind="stable")
            rank[by_id] = np.arange(len(ids))
            sorted_ids = ids[by_id]
            text = np.repeat(np.arange(len(ids)), counts)
            start = at - words.first[text]
            keys, anchors = windows(words.hashes, size)[at], _anchors(words.hashes, at, size)
            place = (rank[text] << 32) | start
            least = _smallest(keys, place)
            source = sorted_ids[least >> 32]
            known = source < ids[text]
            if known.any():
                k = np.flatnonzero(known)
                s_doc, s_at = source[k], least[k] & 0xFFFFFFFF
                cut = _runs(text[k], start[k], s_at)
                cut = np.union1d(cut, np.flatnonzero(np.diff(s_doc, prepend=s_doc[:1]) != 0))
                yield _block(-1 - int(ids[0]) % buckets, True, ids[text[k]][cut], start[k][cut], np.diff(np.append(cut, len(k))), source_docs=s_doc[cut], source_starts=s_at[cut])
            keep = np.flatnonzero(~known)
            text, start, keys, anchors = text[keep], start[keep], keys[keep], anchors[keep]
            bucket = (anchors % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for b in range(buckets):
                own = order[edges[b] : edges[b + 1]]
                if len(own):
                    cut = _runs(anchors[own], start[own])
                    cut = np.union1d(cut, np.flatnonzero(np.diff(text[own], prepend=text[own[:1]]) != 0))
                    hashes = keys[own].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
                    yield _block(b, False, ids[text[own]][cut], start[own][cut], np.diff(np.append(cut, len(own))), anchors=anchors[own][cut], hashes=hashes)

    return run


def _block(bucket: int, known: bool, docs, starts, lengths, **more: np.ndarray) -> pa.RecordBatch:
    names = [c.split()[0] for c in _BLOCK.split(", ")]
    values = {"docs": docs.astype("<i8"), "starts": starts.astype("<u4"), "lengths": lengths.astype("<u4")} | more
    cells = [pa.array([bucket], pa.int32()), pa.array([known])]
    cells += [pa.array([values[n].tobytes() if n in values else None], pa.binary()) for n in names[2:]]
    return pa.RecordBatch.from_arrays(cells, names=names)


def _joined(table: pa.Table, name: str, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in table.column(name).to_pylist() if x), dtype=dtype)


def _stretches(docs, starts, edges, source_docs, source_starts) -> pa.Table:
    names = [c.split()[0] for c in _STRETCH.split(", ")]
    return pa.table([pa.array(np.asarray(c).astype(np.int64)) for c in (docs, starts, edges, source_docs, source_starts)], names=names)


def _compact(table: pa.Table) -> pa.Table:
    """Repeated edges of one bucket, compacted where document and source advance together."""
    if table.column("known")[0].as_py():
        return _stretches(*(_joined(table, c, t) for c, t in (("docs", "<i8"), ("starts", "<u4"), ("lengths", "<u4"), ("source_docs", "<i8"), ("source_starts", "<i8"))))
    docs, starts, lengths = _joined(table, "docs", "<i8"), _joined(table, "starts", "<u4").astype(np.int64), _joined(table, "lengths", "<u4").astype(np.int64)
    raw = np.frombuffer(b"".join(table.column("hashes").to_pylist()), dtype=np.uint8).reshape(-1, HASH_BYTES)
    keys = np.zeros((len(raw), 8), dtype=np.uint8)
    keys[:, :HASH_BYTES] = raw
    keys = keys.view("<u8").ravel()
    keys *= np.uint64(0x9E3779B97F4A7C15)
    keys += np.repeat(_joined(table, "anchors", "<u8"), lengths)
    known_ids, rank = np.unique(docs, return_inverse=True)
    first = np.cumsum(lengths) - lengths
    start = np.arange(len(keys)) + np.repeat(starts - first, lengths)
    doc = np.repeat(rank, lengths)
    least = _smallest(keys, (doc << 32) | start)
    again = np.flatnonzero((least >> 32) < doc)
    if not len(again):
        return _stretches(*[np.zeros(0)] * 5)
    cut = _runs(doc[again], start[again], least[again])
    return _stretches(known_ids[doc[again][cut]], start[again][cut], np.diff(np.append(cut, len(again))), known_ids[least[again][cut] >> 32], least[again][cut] & 0xFFFFFFFF)


def repeated_spans(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """doc_id, start, length, source_doc, source_start: repeated spans in words.

    Each span of a document is made of runs of `size` words that also occur in the earlier
    document `source_doc`, where they begin at word `source_start`. Spans with different
    sources may overlap. Rows without an id, text or `size` words have none.
    """
    spark = docs.sparkSession
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    blocks = rows.mapInArrow(_edges(size, buckets), _BLOCK)
    stretches = blocks.groupBy("bucket").applyInArrow(_compact, _STRETCH)
    order = Window.partitionBy("doc_id").orderBy("start", "source_doc", "source_start")
    before = F.lag(F.struct((F.col("start") + F.col("edges")).alias("a"), "source_doc", (F.col("source_start") + F.col("edges")).alias("b"))).over(order)
    here = F.struct(F.col("start").alias("a"), "source_doc", F.col("source_start").alias("b"))
    joined = stretches.withColumn("new", F.when(before == here, 0).otherwise(1)).withColumn("span", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return joined.groupBy("doc_id", "span").agg(
        F.min("start").alias("start"),
        (F.sum("edges") + (size - 1)).alias("length"),
        F.min("source_doc").alias("source_doc"),
        F.min("source_start").alias("source_start"),
    ).drop("span")


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        raw, offsets = text_bytes(batch.column("text"))
        starts, _, first = find_words(raw, offsets)
        texts, removed = batch.column("text").to_pylist(), []
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            if not spans:
                removed.append(0)
                continue
            at = starts[first[i] : first[i + 1]]
            change = np.zeros(len(at) + 1, dtype=np.int64)
            for s in spans:
                change[s["start"]] += 1
                change[s["start"] + s["length"]] -= 1
            gone = np.cumsum(change[:-1]) > 0
            removed.append(int(gone.sum()))
            # Cut from the first word removed to the next word kept.
            edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
            bounds = np.append(at, offsets[i + 1])[edges].reshape(-1, 2)
            text, kept = raw[offsets[i] : offsets[i + 1]].tobytes(), []
            last = 0
            for a, b in bounds - offsets[i]:
                kept.append(text[last:a])
                last = b
            texts[i] = b"".join([*kept, text[last:]]).decode()
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(texts, pa.string()), pa.array(np.diff(first).astype(np.int64)), pa.array(removed, pa.int64())],
            names=["row", "text", "n_words", "n_removed"],
        )


def remove_repeated_passages(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """The documents without words inside repeated runs, plus `n_words` and `n_removed`.

    A word goes if a run of `size` words around it also starts in a document with a smaller
    `doc_id`; runs are judged on the texts as given. White space around kept words stays.
    Null texts stay null with no words, and rows without an id are kept whole. Repeated rows
    are treated alike and never repeat each other; rows that share an id but not their text are
    kept whole, though later documents lose what these already hold. An empty table stays empty. Other columns pass through unchanged, except ones named `n_words` or `n_removed`,
    which are replaced.
    """
    others = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    # Places in a document mean nothing if its id stands for several texts.
    prints = docs.groupBy(F.col("doc_id").alias("id")).agg(F.min(F.xxhash64("text")).alias("low"), F.max(F.xxhash64("text")).alias("high"))
    spans = repeated_spans(docs, size).join(prints.where("low != high"), F.col("doc_id") == F.col("id"), "left_anti")
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    row = F.struct(*[F.col(f"d.`{c}`").alias(c) for c in others])
    joined = docs.alias("d").join(spans.alias("s"), F.col("d.doc_id") == F.col("s.doc_id"), "left").select(row.alias("row"), F.col("d.text").cast("string").alias("text"), "s.spans")
    kind = joined.schema["row"].dataType.simpleString()
    cut = joined.mapInArrow(_cut_out, f"row {kind}, text string, n_words long, n_removed long")
    return cut.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in ("n_words", "n_removed")], "n_words", "n_removed")
