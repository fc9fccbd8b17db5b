"""Hard negatives for contrastive training, found in blocks ordered along a Hilbert curve.

Vectors are sorted by their place on a Hilbert curve through their main directions and stored
in Parquet as blocks of neighbours, each with a zone map: the least and greatest value of every
coordinate, and the labels it holds. From a zone map, interval arithmetic gives the range in
which all scores (inner products) of an anchor with the block must lie. A block is read for an
anchor only if that range meets a window of scores in which the anchor still looks for rows.

Every search runs over all blocks, so results are exact. Anchors are taken in slices of bounded
size, which are broadcast; tasks keep the best few rows per anchor over all blocks they read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.staging import staged
from tickframe.workspace import run_folder

BLOCK_ROWS = 512
#: Searches that are broadcast at once; each takes about a kilobyte.
SLICE = 8192
#: Rows from which the curve's directions and the first lower bounds are taken.
SAMPLE = 4096
CURVE_AXES, CURVE_BITS = 8, 4
#: Rounding of bounds, relative to the largest score that a block allows.
SLACK = 1e-9

_BLOCK = "area int, block int, low binary, high binary, held binary, ids binary, labels binary, vectors binary"
_FOUND = "search int, match_id long, score double"


class Space(NamedTuple):
    """Main directions of the vectors, the curve's cell borders, and a sample of rows."""

    axes: np.ndarray  # dimensions x dimensions
    borders: np.ndarray  # curve axes x (cells - 1)
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


class Searches(NamedTuple):
    """A slice of searches: whose best rows of the same or another label, in which window."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of cell numbers (one column per axis)."""
    x = [c.astype(np.uint64) for c in cells.T]
    one = np.uint64(1)
    for level in range(bits - 1, 0, -1):
        bit, below = one << np.uint64(level), (one << np.uint64(level)) - one
        for i in range(len(x)):
            upper = (x[i] & bit) != 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & below).astype(np.uint64)
            x[0] = np.where(upper, x[0] ^ below, x[0]) ^ swap
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros(len(cells), dtype=np.uint64)
    for level in range(bits - 1, 0, -1):
        turn = np.where(x[-1] & (one << np.uint64(level)), turn ^ ((one << np.uint64(level)) - one), turn)
    place = np.zeros(len(cells), dtype=np.uint64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            place = (place << one) | (((axis ^ turn) >> np.uint64(level)) & one)
    return place.astype(np.int64)


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Rows of a list column; a shorter vector is filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (sizes == dimensions).all():
        return flat.reshape(len(vectors), dimensions)
    out = np.zeros((len(vectors), dimensions))
    out[np.arange(dimensions) < sizes[:, None]] = flat
    return out


def usable_vectors(rows: DataFrame) -> DataFrame:
    """vec_id, label, vector: one row per id, without rows that hold a null or non-finite value.

    Of rows that repeat an id, the one with the smallest label, then vector, counts.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("vector").cast("array<double>"))
    whole = known.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    return whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("r")).select("vec_id", F.xxhash64("r.label").alias("label"), "r.vector")


def _space(vectors: DataFrame, dimensions: int) -> Space:
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow().combine_chunks()
    matrix = _matrix(sample.column("vector").chunk(0), dimensions) if sample.num_rows else np.zeros((0, dimensions))
    _, axes = np.linalg.eigh(np.cov(matrix, rowvar=False).reshape(dimensions, dimensions) if len(matrix) > 1 else np.eye(dimensions))
    axes = axes[:, ::-1]
    main = matrix @ axes[:, :CURVE_AXES]
    cells = 1 << CURVE_BITS
    borders = np.quantile(main, np.arange(1, cells) / cells, axis=0).T if len(main) else np.zeros((min(dimensions, CURVE_AXES), cells - 1))
    return Space(axes, borders, sample.column("vec_id").to_numpy(), sample.column("label").to_numpy(), matrix)


def _place(space: Space):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            main = _matrix(batch.column("vector"), len(space.axes)) @ space.axes[:, :CURVE_AXES]
            cells = np.stack([np.searchsorted(b, v) for b, v in zip(space.borders, main.T, strict=True)], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(hilbert_places(cells, CURVE_BITS)), *batch.columns], names=["place", *batch.schema.names])

    return run


def _pack(space: Space):
    """Blocks of neighbours in curve order; rows inside a block are in order of their ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        area, number, held = TaskContext.get().partitionId(), 0, []

        def block(rows: pa.Table) -> pa.RecordBatch:
            nonlocal number
            ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
            matrix = _matrix(rows.column("vector").combine_chunks(), len(space.axes))
            turned, order = matrix @ space.axes, np.argsort(ids, kind="stable")
            cells = [turned.min(axis=0), turned.max(axis=0), np.unique(labels), ids[order], labels[order], matrix[order]]
            number += 1
            return pa.RecordBatch.from_arrays(
                [pa.array([area], pa.int32()), pa.array([number], pa.int32()), *(pa.array([np.ascontiguousarray(c).tobytes()], pa.binary()) for c in cells)],
                names=[c.split()[0] for c in _BLOCK.split(", ")],
            )

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK_ROWS:
                rows = pa.Table.from_batches(held)
                whole = rows.num_rows // BLOCK_ROWS * BLOCK_ROWS
                for at in range(0, whole, BLOCK_ROWS):
                    yield block(rows.slice(at, BLOCK_ROWS))
                held = rows.slice(whole).to_batches()
        if sum(b.num_rows for b in held):
            yield block(pa.Table.from_batches(held))

    return run


def build_blocks(vectors: DataFrame, space: Space) -> DataFrame:
    """The blocks of all vectors, stored in one folder per stretch of the curve."""
    spark = vectors.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = vectors.mapInArrow(_place(space), "place long, vec_id long, label long, vector array<double>")
    ordered = placed.repartitionByRange(parts, "place", "vec_id").sortWithinPartitions("place", "vec_id")
    path = run_folder(spark, "vector_blocks")
    ordered.mapInArrow(_pack(space), _BLOCK).write.partitionBy("area").parquet(path)
    return spark.read.schema(_BLOCK).parquet(path)


def _allowed(s: Searches, rows: slice | np.ndarray, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The scores that count for each search; minus infinity for all others."""
    fits = (s.labels[rows, None] == labels) == s.same
    fits &= s.ids[rows, None] != ids
    fits &= (scores >= s.low[rows, None]) & (scores <= s.high[rows, None])
    return np.where(fits, scores, -np.inf)


def _floors(space: Space, s: Searches, best: int) -> np.ndarray:
    """A score that the last wanted row of each search reaches at least, judged by the sample."""
    floors = s.low.copy()
    if len(space.ids) >= best:
        for at in range(0, len(s.ids), 1024):
            rows = slice(at, at + 1024)
            scores = _allowed(s, rows, space.ids, space.labels, s.vectors[rows] @ space.vectors.T)
            floors[rows] = np.maximum(floors[rows], np.partition(scores, -best, axis=1)[:, -best])
    return floors


def _choose(shared):
    """Which searches must read which block, from the zone maps alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, s, floors = shared.value
        turned = s.vectors @ space.axes
        up, down = np.maximum(turned, 0), np.minimum(turned, 0)
        for batch in batches:
            areas, numbers, wanted = [], [], []
            for area, number, low, high, held in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                low, high, held = np.frombuffer(low), np.frombuffer(high), np.frombuffer(held, np.int64)
                slack = SLACK * (np.abs(turned) @ np.maximum(np.abs(low), np.abs(high)))
                meets = (up @ high + down @ low + slack >= floors) & (up @ low + down @ high - slack <= s.high)
                meets &= np.isin(s.labels, held) if s.same else (len(held) > 1) | (s.labels != held[0])
                if meets.any():
                    areas.append(area)
                    numbers.append(number)
                    wanted.append(np.flatnonzero(meets).astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(areas, pa.int32()), pa.array(numbers, pa.int32()), pa.array(wanted, pa.binary())], names=["area", "block", "wanted"])

    return run


def _search(shared, best: int):
    """The best rows of each search over all blocks that a task reads."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, s, floors = shared.value
        top = np.full((len(s.ids), best), -np.inf)
        top_ids = np.full((len(s.ids), best), np.iinfo(np.int64).max)
        for batch in batches:
            for wanted, ids, labels, vectors in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                wanted, ids, labels = np.frombuffer(wanted, np.int32), np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
                vectors = np.frombuffer(vectors).reshape(len(ids), -1)
                for at in range(0, len(wanted), 1024):
                    rows = wanted[at : at + 1024]
                    scores = _allowed(s, rows, ids, labels, s.vectors[rows] @ vectors.T)
                    better = (scores.max(axis=1) >= np.maximum(top[rows, -1], floors[rows])) & (scores.max(axis=1) > -np.inf)
                    rows, scores = rows[better], scores[better]
                    # Rows are in order of their ids, so a stable sort settles ties.
                    order = np.argsort(-scores, axis=1, kind="stable")[:, :best]
                    both = np.hstack([top[rows], np.take_along_axis(scores, order, axis=1)])
                    both_ids = np.hstack([top_ids[rows], ids[order]])
                    order = np.lexsort((both_ids, -both), axis=-1)[:, :best]
                    top[rows], top_ids[rows] = np.take_along_axis(both, order, axis=1), np.take_along_axis(both_ids, order, axis=1)
        search, place = np.nonzero(top > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(search.astype(np.int32)), pa.array(top_ids[search, place]), pa.array(top[search, place])], names=["search", "match_id", "score"])

    return run


def _best_rows(blocks: DataFrame, space: Space, searches: DataFrame, same: bool, best: int) -> DataFrame:
    """anchor_id, window, rank, match_id, score: the best rows in each window of each anchor.

    `searches` has anchor_id, window, label, vector, low and high. Ranks start at 1; ties go to
    the smaller id.
    """
    spark = blocks.sparkSession
    searches = staged(searches)
    slices = searches.count() // SLICE + 1
    found = []
    for k in range(slices):
        part = searches.where(F.pmod(F.xxhash64("anchor_id", "window"), F.lit(slices)) == k).toArrow().combine_chunks()
        if not part.num_rows:
            continue
        column = {n: part.column(n).to_numpy() for n in ("anchor_id", "label", "low", "high")}
        s = Searches(column["anchor_id"], column["label"], _matrix(part.column("vector").chunk(0), len(space.axes)), column["low"], column["high"], same)
        shared = spark.sparkContext.broadcast((space._replace(ids=None, labels=None, vectors=None), s, _floors(space, s, best)))
        zones = blocks.select("area", "block", "low", "high", "held")
        chosen = staged(zones.mapInArrow(_choose(shared), "area int, block int, wanted binary"))
        # There are as many areas as partitions; the folders of all others are not opened.
        areas = [r.area for r in chosen.select("area").distinct().collect()]
        read = blocks.where(F.col("area").isin(areas)).join(chosen, ["area", "block"]).select("wanted", "ids", "labels", "vectors")
        names = spark.createDataFrame(pa.table({"search": np.arange(part.num_rows, dtype=np.int32), "anchor_id": part.column("anchor_id"), "window": part.column("window")}))
        found.append(staged(read.mapInArrow(_search(shared, best), _FOUND).join(F.broadcast(names), "search").drop("search")))
        shared.unpersist()
    if not found:
        return spark.createDataFrame([], "anchor_id long, window int, rank int, match_id long, score double")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "match_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= best).select("anchor_id", "window", "rank", "match_id", "score")


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    `rows` has vec_id, label and vector; `is_anchor` picks the anchors. An anchor's positives are
    the rows of its label with the greatest inner products. For each of them, the negatives are
    the best rows of other labels that score at least `least_percent` of the positive and no
    more than it. Ties go to the smaller id, and an anchor is never its own positive.

    Rows with a null id, label or vector, or a null or non-finite component, take no part; of a
    repeated id, one row does. Shorter vectors count as filled up with zeros. Other columns are
    ignored, and an empty table gives an empty result.
    """
    vectors = staged(usable_vectors(rows))
    dimensions = max(1, vectors.agg(F.max(F.size("vector"))).first()[0] or 0)
    space = _space(vectors, dimensions)
    blocks = build_blocks(vectors, space)
    anchors = vectors.where(is_anchor).withColumnRenamed("vec_id", "anchor_id")
    everything = [F.lit(0).alias("window"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")]
    near = staged(_best_rows(blocks, space, anchors.select("*", *everything), same=True, best=positives))
    near = near.select("anchor_id", F.col("rank").alias("window"), F.col("match_id").alias("positive_id"), F.col("score").alias("positive_score"))
    least = F.col("positive_score") * least_percent / 100
    windows = near.join(anchors, "anchor_id").select("anchor_id", "window", "label", "vector", least.alias("low"), F.col("positive_score").alias("high"))
    hard = _best_rows(blocks, space, windows, same=False, best=negatives)
    return hard.join(near, ["anchor_id", "window"]).select("anchor_id", "positive_id", "rank", F.col("match_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
