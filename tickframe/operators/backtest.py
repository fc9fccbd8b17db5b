"""Back-test of the EMA crossover rule for several pairs of spans."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.ticks import ntz_literal
from tickframe.operators.cleaning import SERIES_KEYS
from tickframe.operators.smoothing import crossing, multi_span_ema


def crossover_trades(bars: DataFrame, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Closed trades of every (short, long) pair of spans.

    A buy signal opens a trade unless one is open, and the next sell signal closes it. All EMAs
    come from one walk over the bars; only signals are shuffled after it. Trades with a price
    of zero or less are left out.
    """
    emas = multi_span_ema(bars, spans=sorted({s for pair in pairs for s in pair}), previous=True)
    judged = [F.struct(F.lit(a).alias("short_span"), F.lit(b).alias("long_span"), crossing(f"ema_{a}", f"ema_{b}").alias("signal")) for a, b in pairs]
    signals = emas.select(*SERIES_KEYS, "timestamp", "last", F.inline(F.array(*judged))).where("signal is not null")
    order = Window.partitionBy(*SERIES_KEYS, "short_span", "long_span").orderBy("timestamp")
    # Of several equal signals in a row only the first counts.
    turns = signals.withColumn("before", F.lag("signal").over(order)).where("before is null or before != signal")
    closed = turns.withColumn("sold", F.lead(F.struct("timestamp", "last")).over(order)).where("signal = 'buy' and sold is not null and last > 0 and sold.last > 0")
    gain = F.col("sold.last").cast("double") / F.col("last").cast("double") - 1
    return closed.select(*SERIES_KEYS, "short_span", "long_span", F.col("timestamp").alias("bought_at"), F.col("sold.timestamp").alias("sold_at"), gain.alias("gain"))


def rank_span_pairs(bars: DataFrame, short: Sequence[int], long: Sequence[int], split: dt.datetime) -> DataFrame:
    """Mean return per trade of each pair of spans before and after `split`, ranked by the first.

    Training trades close before `split`, test trades open at or after it. Every pair has a row.
    """
    pairs = list(product(short, long))
    train, test = F.col("sold_at") < ntz_literal(split), F.col("bought_at") >= ntz_literal(split)
    figures = crossover_trades(bars, pairs).groupBy("short_span", "long_span").agg(
        F.count_if(train).alias("train_trades"), F.avg(F.when(train, F.col("gain"))).alias("train_return"),
        F.count_if(test).alias("test_trades"), F.avg(F.when(test, F.col("gain"))).alias("test_return"),
    )
    every = bars.sparkSession.createDataFrame(pairs, "short_span int, long_span int")
    # One row per pair of spans, so one task ranks them.
    order = Window.orderBy(F.desc_nulls_last("train_return"), "short_span", "long_span")
    return every.join(figures, ["short_span", "long_span"], "left").select(
        "short_span", "long_span", F.coalesce("train_trades", F.lit(0)).alias("train_trades"), "train_return",
        F.coalesce("test_trades", F.lit(0)).alias("test_trades"), "test_return", F.row_number().over(order).alias("rank"),
    )
