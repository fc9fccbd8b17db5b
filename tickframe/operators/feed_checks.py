"""Checks of the tick channels: bars that two of them disagree on, and the cost of late ticks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.ticks import epoch_micros
from tickframe.operators.cleaning import SERIES_KEYS, with_time_bucket


def compare_bars(file_bars: DataFrame, topic_bars: DataFrame) -> DataFrame:
    """Bars that only one side has, or whose price or time differs, with both sides' values.

    Both sides are stacked and met in one aggregate, where null keys are equal.
    """
    def side(bars: DataFrame, name: str) -> DataFrame:
        return bars.select(*SERIES_KEYS, "bucket_start", F.lit(name).alias("side"), F.struct("last", "timestamp").alias("bar"))

    both = side(file_bars, "file").unionByName(side(topic_bars, "topic")).groupBy(*SERIES_KEYS, "bucket_start").agg(
        *[F.max(F.when(F.col("side") == name, F.col("bar"))).alias(name) for name in ("file", "topic")]
    )
    status = F.when(F.col("topic").isNull(), "only_file").when(F.col("file").isNull(), "only_topic").otherwise("differs")
    return both.where(~F.col("file").eqNullSafe(F.col("topic"))).select(
        *SERIES_KEYS, "bucket_start", status.alias("status"),
        *[F.col(f"{name}.{c}").alias(f"{name}_{c}") for name in ("file", "topic") for c in ("last", "timestamp")],
    )


def with_lateness(ticks: DataFrame, arrival: str = "broker_time", block_seconds: int = 60) -> DataFrame:
    """Add `late_us`: how far a tick lies behind the newest tick that arrived before it.

    The newest tick so far is a running maximum over all ticks. It is taken inside blocks of
    arrival time, and a window over one row per block carries it on.
    """
    timed = ticks.withColumn("arrived", F.unix_micros(arrival)).withColumn("at", epoch_micros("timestamp"))
    timed = timed.withColumn("block", F.floor(F.col("arrived") / F.lit(block_seconds * 1_000_000)))
    inside = Window.partitionBy("block").orderBy("arrived").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = timed.groupBy("block").agg(F.max("at").alias("newest")).select("block", F.max("newest").over(earlier).alias("carried"))
    joined = timed.withColumn("newest", F.max("at").over(inside)).join(carried, "block")
    late = F.greatest(F.greatest("newest", "carried") - F.col("at"), F.lit(0))
    return joined.withColumn("late_us", F.coalesce(late, F.lit(0))).select(*ticks.columns, "late_us")


def late_tick_impact(ticks: DataFrame, allowed_minutes: Sequence[int], width_seconds: int = 300) -> DataFrame:
    """Per allowed lateness: ticks that come later, and bars that dropping them loses or changes.

    `ticks` holds the series keys, `last`, `timestamp` and `late_us`. One aggregate takes each
    bar from all ticks and from those in time for every setting.
    """
    def late(m: int) -> F.Column:
        return F.col("late_us") > m * 60_000_000

    tick = F.struct("timestamp", "last")
    bars = with_time_bucket(ticks, width_seconds).groupBy(*SERIES_KEYS, "bucket_start").agg(
        F.max(tick).alias("bar"),
        F.count("*").alias("n"),
        F.array(*[
            F.struct(F.lit(m).alias("allowed_minutes"), F.count_if(late(m)).alias("late"), F.max(F.when(~late(m), tick)).alias("kept"))
            for m in allowed_minutes
        ]).alias("settings"),
    )
    return bars.select("bar", "n", F.inline("settings")).groupBy("allowed_minutes").agg(
        F.sum("n").alias("ticks"),
        F.sum("late").alias("late_ticks"),
        F.count("*").alias("bars"),
        F.count_if(F.col("kept").isNull()).alias("lost_bars"),
        F.count_if(F.col("kept") != F.col("bar")).alias("changed_bars"),
    )
