"""Packing series into arrays, unpacking them, and ordering bars globally."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.cleaning import SERIES_KEYS


def collect_series(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """One row per series: ``prices`` and ``timestamps`` arrays in ascending time order.

    The sort happens inside each array after the shuffle, so no earlier ordering
    needs to survive it. Each output row holds a whole series by definition; time
    filters belong before this step.
    """
    points = F.array_sort(F.collect_list(F.struct("timestamp", "last"))).alias("pts")
    return bars.groupBy(*keys).agg(points).select(
        *keys,
        F.transform("pts", lambda p: p["last"]).alias("prices"),
        F.transform("pts", lambda p: p["timestamp"]).alias("timestamps"),
    )


def zip_arrays(*arrays: str, names: Sequence[tuple[str, str]]) -> F.Column:
    """Zip parallel arrays by position into an array of structs named by (field, type) pairs.

    A shorter array is padded with nulls.
    """
    fields = ",".join(f"`{n}`:{t}" for n, t in names)
    return F.arrays_zip(*[F.col(a) for a in arrays]).cast(f"array<struct<{fields}>>")


def zip_series(
    docs: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """One row per stored series: ``points`` = array of (last, ema, timestamp).

    Points are ordered by timestamp, then document id; repeated documents give
    repeated points. Built as three parallel arrays zipped by position.
    """
    ordered = F.array_sort(
        F.collect_list(F.struct("timestamp", "_id", "last", "ema"))
    ).alias("rows")
    packed = docs.groupBy(*keys).agg(ordered).select(
        *keys,
        F.transform("rows", lambda r: r["last"]).alias("lasts"),
        F.transform("rows", lambda r: r["ema"]).alias("emas"),
        F.transform("rows", lambda r: r["timestamp"]).alias("times"),
    )
    points = zip_arrays(
        "lasts", "emas", "times",
        names=[("last", "double"), ("ema", "double"), ("timestamp", "timestamp_ntz")],
    )
    return packed.select(*keys, points.alias("points"))


def explode_series(packed: DataFrame, keys: Sequence[str] = SERIES_KEYS, points: str = "points") -> DataFrame:
    """One row per array element, its fields lifted to columns; empty arrays give no row."""
    return packed.select(*keys, F.inline(points))


def sort_series(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Bars in one global order by id, sectype, timestamp (nulls first), numbered by ``pos``.

    The position is computed without a single-task window over the bars: one
    window per series gives each bar its rank and the series its size; the first
    bar of every series carries that size into a small table (one row per series)
    whose running sum gives each series' offset. Both branches share the same
    shuffle of the bars, so the bars are computed once. The final ``orderBy`` is a
    range-partitioned sort.
    """
    order = [F.col(k).asc_nulls_first() for k in keys]
    per_series = Window.partitionBy(*keys)
    within = bars.withColumn(
        "rank_in_series", F.row_number().over(per_series.orderBy("timestamp"))
    ).withColumn("series_size", F.count(F.lit(1)).over(per_series))
    firsts = within.where(F.col("rank_in_series") == 1).select(
        *[F.col(k).alias(f"o_{k}") for k in keys], "series_size"
    )
    running = Window.orderBy(*[F.col(f"o_{k}").asc_nulls_first() for k in keys]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = firsts.select(
        *[f"o_{k}" for k in keys], F.coalesce(F.sum("series_size").over(running), F.lit(0)).alias("offset")
    )
    cond = [within[k].eqNullSafe(offsets[f"o_{k}"]) for k in keys]
    joined = within.join(offsets, cond, "inner")
    return joined.select(
        (F.col("offset") + F.col("rank_in_series")).cast("bigint").alias("pos"),
        *[within[k] for k in keys],
        "last",
        "timestamp",
        "bucket_start",
    ).orderBy(*order, "timestamp")
