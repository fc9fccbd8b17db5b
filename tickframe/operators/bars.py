"""Last-price bars: each series' newest tick in every non-empty time bucket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators.cleaning import SERIES_KEYS, with_time_bucket


def last_per_bucket(
    timed: DataFrame,
    width_seconds: int = 300,
    keys: Sequence[str] = SERIES_KEYS,
    tiebreak: str = "last",
) -> DataFrame:
    """One row per series and non-empty bucket: the tick with the greatest timestamp.

    Ties on timestamp go to the greatest ``tiebreak`` (the price by default; pass a
    sequence column when there is one). Null keys form their own series. The output
    time is the winning tick's own time, not the bucket edge.

    Planned as one aggregate with a map-side partial step, so a hot instrument is
    reduced to at most one row per bucket per input partition before the shuffle.
    """
    bucketed = with_time_bucket(timed, width_seconds)
    order = ["timestamp"] + ([tiebreak] if tiebreak != "last" else []) + ["last"]
    winner = F.max(F.struct(*[F.col(c) for c in order])).alias("w")
    return bucketed.groupBy(*keys, "bucket_start").agg(winner).select(
        *keys,
        F.col("w.last").alias("last"),
        F.col("w.timestamp").alias("timestamp"),
        "bucket_start",
    )


def last_price_bars(timed: DataFrame, width_seconds: int = 300) -> DataFrame:
    """Five-minute (by default) last-price bars: id, sectype, last, timestamp, bucket_start."""
    return last_per_bucket(timed, width_seconds)


def bar_coverage(bars: DataFrame, width_seconds: int = 300) -> DataFrame:
    """Per series and day: how many buckets have a bar, and the longest run without one.

    Output: id, sectype, day, bars, first_bar, last_bar, longest_gap_buckets (the
    most consecutive empty buckets between two bars of the day). The previous bar
    comes from a window per series and day, so no task holds more than one day of
    one series.
    """
    from pyspark.sql import Window

    day = F.to_date("timestamp")
    w = Window.partitionBy("id", "sectype", "day").orderBy("bucket_start")
    gaps = bars.withColumn("day", day).withColumn(
        "gap", (F.col("bucket_start") - F.lag("bucket_start").over(w)) / F.lit(width_seconds) - F.lit(1)
    )
    return gaps.groupBy("id", "sectype", "day").agg(
        F.count(F.lit(1)).alias("bars"),
        F.min("timestamp").alias("first_bar"),
        F.max("timestamp").alias("last_bar"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("bigint").alias("longest_gap_buckets"),
    )
