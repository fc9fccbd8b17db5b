"""Near-duplicate documents by an LSH forest over MinHash signatures.

Each distinct shingle set has one signature of `SKETCH` minima. The forest has several orders
of the signature, each starting with its own four minima; documents are sorted in every order,
so those with a long common prefix are neighbours. A region is a run of documents that agree
on the prefix.

Links are found in two steps. First each document is checked against its most similar
neighbours, which joins most groups of copies. The second step looks only at regions whose
documents are still in different groups, and searches them for every link that joins two
groups, on full shingle sets. It reports a link only if it joins something, so a group of
thousands of copies gives a few rows per document, not all pairs.

Regions that are too large for one task are searched at a greater depth: with longer prefixes,
and with as many more orders as keep the chance to miss a link as small as before. What is
still too large at the greatest depth is cut into tiles that together hold every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.components import connected_components
from tickframe.llm.staging import joinable, staged
from tickframe.llm.words import chunks, hash_words, mix, window_rows, windows

SHINGLE = 5
PERCENT = 85
TREES = 16
PREFIX = 4
SKETCH = TREES * PREFIX
#: Largest regions compared whole: in the first step, and between documents still apart.
REGION, REGION_APART = 48, 4096
#: Longer prefixes for regions above that size, and the chance to miss a link they may leave.
DEPTHS = (8, 16)
MISSED = 1e-5
NEIGHBOURS = 4
BEST = 2
#: Minima for a closer estimate, taken only of documents that have a candidate.
FINE = 256
#: Estimates may fall this far below the threshold (about four deviations) with either number.
SLACK, SLACK_FINE = 0.18, 0.09

_FACTORS = np.random.default_rng(7).integers(1, 2**63, FINE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = np.random.default_rng(8).integers(1, 2**63, FINE, dtype=np.uint64)


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted within it, and the offset of each text's set.

    A text with fewer than `size` words has its whole word sequence as its only shingle;
    one without words has none.
    """
    words = hash_words(texts, lower=True)
    at, counts = window_rows(words.first, size)
    values = windows(words.hashes, size)[at] if len(at) else np.zeros(0, np.uint64)
    n_words = words.counts()
    ends = np.cumsum(counts)
    sets = []
    for i, (n, end) in enumerate(zip(counts, ends, strict=True)):
        if n:
            sets.append(np.unique(values[end - n : end]))
        elif n_words[i]:
            short = words.hashes[words.first[i] : words.first[i + 1]]
            sets.append(mix(windows(short, len(short)) + np.uint64(len(short))))
        else:
            sets.append(values[:0])
    offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int64)
    return (np.concatenate(sets) if sets else values), offsets


def minima_of(values: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The first `n` MinHash values of each set (zeros for an empty one)."""
    full = np.flatnonzero(np.diff(offsets))
    out = np.zeros((len(offsets) - 1, n), dtype=np.uint64)
    for k in range(n) if len(full) else ():
        out[full, k] = np.minimum.reduceat(values * _FACTORS[k] + _TERMS[k], offsets[full])
    return mix(out)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        values, offsets = shingle_sets(batch.column("text"))
        sizes = np.diff(offsets)
        full = np.flatnonzero(sizes)
        prints = np.zeros((batch.num_rows, 2), dtype=np.uint64)
        if len(full):
            prints[full, 0] = np.add.reduceat(values, offsets[full])
            prints[full, 1] = np.add.reduceat(mix(values), offsets[full])
        mixed = minima_of(values, offsets, SKETCH)
        trees = mix((mixed.reshape(-1, TREES, PREFIX) * np.array([3, 5, 7, 11], dtype=np.uint64)).sum(axis=2, dtype=np.uint64))
        sketch = (mixed & np.uint64(0xFF)).astype(np.uint8)
        cells = [batch.column("doc_id"), pa.array(sizes.astype(np.int64))]
        cells += [pa.array([r.tobytes() if n else None for r, n in zip(m, sizes, strict=True)], pa.binary()) for m in (prints, sketch, trees.astype(">u8"))]
        yield pa.RecordBatch.from_arrays(cells, names=["doc_id", "n_shingles", "print", "sketch", "trees"])


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, and a fingerprint and MinHash signature of each shingle set."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_signatures, "doc_id long, n_shingles long, print binary, sketch binary, trees binary")


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and tree; the key is the tree's own order of the signature."""
    for batch in batches:
        for at in range(0, batch.num_rows, 4000):
            part = batch.slice(at, 4000)
            n = part.num_rows
            sketch = np.frombuffer(b"".join(part.column("sketch").to_pylist()), np.uint8).reshape(n, SKETCH)
            trees = np.frombuffer(b"".join(part.column("trees").to_pylist()), np.uint8).reshape(n, TREES, 8)
            for t in range(TREES):
                # Rows of different trees never share a prefix, so one sort serves all orders.
                keys = np.hstack([trees[:, t], np.roll(sketch, -PREFIX * (t + 1), axis=1)])
                yield pa.RecordBatch.from_arrays([pa.array([k.tobytes() for k in keys], pa.binary()), part.column("node")], names=["key", "node"])


def _regions(keys: np.ndarray, low: int, high: int) -> Iterator[tuple[int, int, bool]]:
    """Regions between two rows: small ones whole, larger ones split by longer prefixes."""
    todo = [(low, high, 0)]
    while todo:
        low, high, depth = todo.pop()
        if high - low <= REGION:
            if high - low > 1:
                yield low, high, True
            continue
        yield low, high, False
        if depth < keys.shape[1]:
            cut = np.flatnonzero(keys[low + 1 : high, depth] != keys[low : high - 1, depth]) + low + 1
            bounds = [low, *cut.tolist(), high]
            todo.extend((a, b, depth + 1) for a, b in zip(bounds, bounds[1:], strict=False) if b - a > 1)


def _groups(batches: Iterator[pa.RecordBatch], length: int | None = None) -> Iterator[pa.Table]:
    """Rows of sorted batches in tables that never part rows with equal keys (or key beginnings)."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [k[:length] for k in batch.column("key").to_pylist()]
        cut = next((i for i in range(len(keys) - 1, -1, -1) if keys[i] != keys[-1]), -1) + 1
        if cut or (held and held[-1].column("key")[-1].as_py()[:length] != keys[-1]):
            if cut:
                held.append(batch.slice(0, cut))
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _neighbours(limit: float):
    """Pairs of close neighbours that may reach the threshold: the best of each document."""

    def pairs(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prefix = keys[:, :8].copy().view(">u8").ravel()
        sketch = np.ascontiguousarray(keys[:, 8:])
        cut = np.flatnonzero(np.concatenate(([True], prefix[1:] != prefix[:-1], [True])))
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for low, high in zip(cut[:-1][np.diff(cut) > 1], cut[1:][np.diff(cut) > 1], strict=True):
            for a, b, whole in _regions(sketch, low, high):
                if whole:
                    like = (sketch[a:b, None, :] == sketch[None, a:b, :]).mean(axis=2)
                    np.fill_diagonal(like, 0)
                    best = np.argsort(-like, axis=1, kind="stable")[:, :BEST]
                    i, k = np.nonzero(np.take_along_axis(like, best, axis=1) >= limit)
                    left.append(nodes[a + i])
                    right.append(nodes[a + best[i, k]])
                else:
                    for step in range(1, NEIGHBOURS + 1):
                        i = np.arange(a, b - step)
                        i = i[(sketch[i] == sketch[i + step]).mean(axis=1) >= limit]
                        left.append(nodes[i])
                        right.append(nodes[i + step])
        return np.concatenate(left), np.concatenate(right)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, 8):
            keys = np.frombuffer(b"".join(table.column("key").to_pylist()), np.uint8).reshape(table.num_rows, -1)
            a, b = pairs(keys, table.column("node").to_numpy())
            if len(a):
                both = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(both[:, 0].copy()), pa.array(both[:, 1].copy())], names=["a", "b"])

    return run


def _neighbour_pairs(nodes: DataFrame, limit: float) -> DataFrame:
    """a, b: candidate pairs among rows of node, sketch and trees."""
    grown = nodes.select("node", "sketch", "trees").mapInArrow(_grow, "key binary, node long")
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Ranges of the whole key: even a region with most documents is shared by several tasks.
    ordered = grown.repartitionByRange(parts, "key", "node").sortWithinPartitions("key", "node")
    return ordered.mapInArrow(_neighbours(limit), "a long, b long").distinct()


def _reaches(p: np.ndarray, q: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(p, q, assume_unique=True))
    return 100 * both >= percent * (len(p) + len(q) - both)


def _joining_links(percent: int):
    """Within each region, links between full sets that join two groups, until none is left."""
    limit = percent / 100 - SLACK_FINE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            keys, nodes = table.column("key").to_pylist(), table.column("node").to_numpy()
            labels = table.column("label").to_numpy().copy()
            fine = np.frombuffer(b"".join(table.column("fine").to_pylist()), np.uint8).reshape(len(keys), -1)
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
            cut = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
            links = []
            for low, high in zip(cut, cut[1:], strict=False):
                own = labels[low:high]  # a view, so that joined groups stay joined
                for c in range(low, high, 32):
                    rows = slice(c, min(c + 32, high))
                    like = (fine[rows, None, :] == fine[None, c:high, :]).mean(axis=2)
                    i, j = np.nonzero((like >= limit) & (labels[rows, None] != labels[None, c:high]))
                    order = np.argsort(-like[i, j], kind="stable")
                    i, j = c + i[order], c + j[order]
                    at = 0
                    while at < len(i):
                        x, y = i[at], j[at]
                        at += 1
                        if labels[x] != labels[y] and _reaches(sets[x], sets[y], percent):
                            links.append((nodes[x], nodes[y]))
                            own[own == labels[y]] = labels[x]
                            apart = labels[i[at:]] != labels[j[at:]]
                            i, j, at = i[at:][apart], j[at:][apart], 0
            if links:
                a, b = np.array(links, dtype=np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a.copy()), pa.array(b.copy())], names=["a", "b"])

    return run


def _deeper_keys(depth: int, percent: int):
    """Keys of `depth` minima each, in as many orders as keep the chance to miss a link small."""
    orders = int(np.ceil(np.log(MISSED) / np.log1p(-((percent / 100) ** depth))))
    rng = np.random.default_rng(depth)
    picked = np.stack([rng.permutation(FINE)[:depth] for _ in range(orders)])
    factors = rng.integers(1, 2**63, (orders, depth), dtype=np.uint64) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                part = batch.slice(row, 500)
                fine = np.frombuffer(b"".join(part.column("fine").to_pylist()), np.uint8).reshape(part.num_rows, FINE).astype(np.uint64)
                keys = mix(((fine[:, picked] + np.uint64(1)) * factors).sum(axis=2, dtype=np.uint64) + np.arange(orders, dtype=np.uint64))
                cells = [part.column(c).take(pa.array(np.repeat(np.arange(part.num_rows), orders))) for c in ("node", "label")]
                yield pa.RecordBatch.from_arrays([*cells, pa.array([k.tobytes() for k in keys.ravel()], pa.binary())], names=["node", "label", "key"])

    return run


def _tiles(crowded: DataFrame) -> DataFrame:
    """Regions of any size as tiles of bounded size; every two of its documents share a tile."""
    cells = F.ceil(F.col("n") / (REGION_APART / 2)).cast("int")
    cell = F.pmod(F.xxhash64("node"), cells).cast("int")
    other = F.explode(F.sequence(F.lit(0), cells - 1))
    spread = crowded.select("key", "node", "label", cell.alias("cell"), other.alias("other"))
    name = F.concat(F.col("key"), F.concat_ws(":", F.least("cell", "other"), F.greatest("cell", "other")).cast("binary"))
    return spread.select(name.alias("key"), "node", "label")


def _tree_keys(rows: DataFrame, *keep: str) -> DataFrame:
    """The `keep` columns with the prefix of each tree, as `key`."""
    place = F.sequence(F.lit(0), F.lit(TREES - 1))
    return rows.select(*keep, F.explode(F.transform(place, lambda t: F.substring("trees", t * 8 + 1, F.lit(8)))).alias("key"))


def _in_large_regions(nodes: DataFrame) -> DataFrame:
    """Documents of regions in which the first step does not compare all pairs."""
    keys = _tree_keys(nodes, "node")
    large = keys.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > REGION)
    return keys.join(large, "key").select("node").distinct()


def _links_between_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """a, b: links that join all groups (`label`) of `members` that belong together."""
    keys, links = _tree_keys(members, "node", "label"), []
    for depth in (*DEPTHS, None):
        sizes = keys.groupBy("key").agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high"))
        mixed = staged(keys.join(sizes.where("low != high").select("key", "n"), "key"))
        links.append((mixed.where(F.col("n") <= REGION_APART)).select("key", "node", "label"))
        crowded = mixed.where(F.col("n") > REGION_APART)
        if crowded.isEmpty():
            break
        if depth is None:
            links.append(_tiles(crowded))
        else:
            again = crowded.select("node", "label").distinct().join(sets.select("node", "fine"), "node")
            keys = again.mapInArrow(_deeper_keys(depth, percent), "node long, label long, key binary")
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    regions = reduce(DataFrame.unionByName, links).join(sets, "node").repartition(parts, "key").sortWithinPartitions("key", "node")
    return regions.mapInArrow(_joining_links(percent), "a long, b long").distinct()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        values, offsets = shingle_sets(batch.column("text"))
        sets = [values[a:b].tobytes() for a, b in zip(offsets, offsets[1:], strict=False)]
        fine = (minima_of(values, offsets, FINE) & np.uint64(0xFF)).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.binary()), pa.array([f.tobytes() for f in fine], pa.binary())], names=["node", "shingles", "fine"])


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("x"), batch.column("y"), strict=True)
            keep = [_reaches(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), percent) for x, y in pairs]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    x = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(_confirm(percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id, kept: the group of near copies of every document.

    Documents are linked if the Jaccard similarity of their sets of distinct five-word
    shingles (A-Z taken as a-z) is at least `percent`; a group is all that is reachable, and
    its smallest id names it and is kept. A text with one to four words is one shingle; a
    null or empty one is linked with nothing. Ids should be unique; of rows that repeat an id,
    each gets its own result row. Rows without an id have a null group and are kept. Other
    columns are ignored; an empty table gives an empty result.
    """
    known = staged(signatures(docs))
    # Equal sets are one node, named by the smallest document.
    prints = known.where("print is not null and doc_id is not null").groupBy("print").agg(F.min(F.struct("doc_id", "sketch", "trees")).alias("s"))
    nodes = staged(prints.select("print", F.col("s.doc_id").alias("node"), "s.sketch", "s.trees"))
    near = staged(_neighbour_pairs(nodes, percent / 100 - SLACK))
    paired = near.select(F.col("a").alias("node")).union(near.select("b"))
    involved = joinable(paired.union(_in_large_regions(nodes)).distinct())
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string")).join(involved, "node", "left_semi")
    sets = staged(texts.mapInArrow(_sets, "node long, shingles binary, fine binary").dropDuplicates(["node"]))
    groups = staged(connected_components(_confirmed(near, sets, percent)))
    members = nodes.select("node", "trees").join(involved, "node", "left_semi").join(groups, "node", "left")
    more = _links_between_groups(members.select("node", F.coalesce("component", "node").alias("label"), "trees"), sets, percent)
    group_links = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    final = connected_components(more.unionByName(group_links))
    named = nodes.select("print", "node").join(final, "node", "left").select("print", F.coalesce("component", "node").alias("component"))
    joined = known.select("doc_id", "n_shingles", "print").join(named, "print", "left")
    component = F.coalesce("component", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
