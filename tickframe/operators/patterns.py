"""Patterns in an instrument's trading: bursts, price bands, level breaks and days that look alike."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators.cleaning import SERIES_KEYS
from tickframe.operators.market import countable_volume, distinct_trades

#: Size of a day's quantile sketch; its ranks are off by about 0.4 percent of the ticks.
SKETCH_SIZE = 800
BAND_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
#: Half-hourly points of a day's price curve, in seconds after midnight: 08:30 to 17:30.
CURVE_POINTS = tuple(range(30600, 63001, 1800))
MIN_BARS = 10


def trading_bursts(raw: DataFrame, pause_seconds: int = 300, min_trades: int = 5) -> DataFrame:
    """Spells in which a series trades without a pause of more than `pause_seconds`.

    Repeated raw rows count once. Output: id, sectype, start_time, end_time, trades, volume,
    low, high; spells with fewer than `min_trades` trades are left out.
    """
    # Sessions end where a gap is reached, so one of exactly the pause must still fit in.
    gap = f"{pause_seconds * 1000 * 1000 + 500} microseconds"
    spells = distinct_trades(raw).groupBy(*SERIES_KEYS, F.session_window("timestamp", gap)).agg(
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        F.count("*").alias("trades"),
        F.sum(countable_volume()).alias("volume"),
        F.min("last").alias("low"),
        F.max("last").alias("high"),
    )
    return spells.where(F.col("trades") >= min_trades).drop("session_window")


def daily_price_sketches(timed: DataFrame) -> DataFrame:
    """One small summary per series and day: id, sectype, trading_date, ticks, prices (a sketch)."""
    return timed.groupBy(*SERIES_KEYS, F.to_date("timestamp").alias("trading_date")).agg(
        F.count("*").alias("ticks"), F.kll_sketch_agg_float("last", SKETCH_SIZE).alias("prices")
    )


def rolling_price_bands(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Per series and day of `summaries`, ticks and price quantiles of the `days` that end with it.

    Sketches are mergeable, so any range of days is answered from the summaries alone.
    """
    ends = F.explode(F.sequence("trading_date", F.date_add("trading_date", days - 1))).alias("end")
    spread = summaries.select(*SERIES_KEYS, "trading_date", "ticks", "prices", ends)
    merged = spread.groupBy(*SERIES_KEYS, F.col("end").alias("trading_date")).agg(
        F.sum("ticks").alias("ticks"), F.kll_merge_agg_float("prices").alias("prices"), F.max("trading_date").alias("newest")
    )
    bands = [F.kll_sketch_get_quantile_float("prices", F.lit(q)).alias(name) for name, q in BAND_QUANTILES.items()]
    # Days on which a series did not trade have no row of their own.
    return merged.where("newest = trading_date").select(*SERIES_KEYS, "trading_date", "ticks", *bands)


def day_curves(bars: DataFrame) -> DataFrame:
    """id, sectype, trading_date, curve: prices at the half-hourly points over the first of them.

    The price at a point is that of the latest bar up to it, or of the day's first bar. Days
    with fewer than ten bars, or a first price of zero or less, have no curve.
    """
    day = F.to_date("timestamp").alias("trading_date")
    second = F.unix_seconds(F.date_trunc("second", "timestamp").cast("timestamp")) - F.unix_seconds(F.date_trunc("day", "timestamp").cast("timestamp"))
    late = F.date_trunc("second", "timestamp") < F.col("timestamp")
    at = (second + late.cast("int")).alias("at")  # rounded up: a bar counts from its own time on
    # At most one bar per bucket: a few hundred a day.
    days = bars.select(*SERIES_KEYS, day, F.struct("timestamp", at, F.col("last").cast("double").alias("price")).alias("bar")).groupBy(*SERIES_KEYS, "trading_date").agg(F.array_sort(F.collect_list("bar")).alias("bars"))
    points = F.array(*[F.lit(p) for p in CURVE_POINTS])
    reached = F.transform(points, lambda p: F.coalesce(F.try_element_at(F.filter("bars", lambda b: b["at"] <= p), F.lit(-1)), F.get("bars", F.lit(0)))["price"])
    curves = days.where(F.size("bars") >= MIN_BARS).select(*SERIES_KEYS, "trading_date", reached.alias("prices")).where("prices[0] > 0")
    return curves.select(*SERIES_KEYS, "trading_date", F.transform("prices", lambda p: p / F.get("prices", F.lit(0))).alias("curve"))


def _similar(best: int):
    def run(days):
        import pandas as pd

        days = days.sort_values("trading_date", kind="stable").reset_index(drop=True)
        curves, rows = np.array(days["curve"].tolist()), []
        for i in range(1, len(days)):
            distance = np.sqrt(((curves[:i] - curves[i]) ** 2).sum(axis=1))
            # Of equal distances, the later day comes first.
            for rank, j in enumerate(np.lexsort((-np.arange(i), distance))[:best], 1):
                rows.append((days["id"][i], days["sectype"][i], days["trading_date"][i], rank, days["trading_date"][j], distance[j]))
        return pd.DataFrame(rows, columns=["id", "sectype", "trading_date", "rank", "similar_date", "distance"])

    return run


def similar_days(curves: DataFrame, best: int = 3) -> DataFrame:
    """For each day of a series, the `best` earlier days with the closest curves, nearest first.

    A task holds one short curve per day of a series: a few hundred kilobytes for decades.
    """
    return curves.groupBy(*SERIES_KEYS).applyInPandas(
        _similar(best), "id string, sectype string, trading_date date, rank int, similar_date date, distance double"
    )


def best_breaks(prices: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Where to cut a sequence so that squared distances to the means plus penalties are least.

    Dynamic programming over the place of the last cut. A place that another one beats already
    is dropped as soon as that other place may be used, which keeps few places in play.
    """
    n, x = len(prices), prices - prices.mean()
    sums, squares = np.concatenate(([0.0], np.cumsum(x))), np.concatenate(([0.0], np.cumsum(x * x)))
    total, before = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
    total[0] = -penalty
    places, until = np.zeros(1, dtype=np.int64), np.full(1, n + 1)
    for end in range(shortest, n + 1):
        if end - shortest >= shortest:
            places, until = np.append(places, end - shortest), np.append(until, n + 1)
        keep = until > end
        places, until = places[keep], until[keep]
        apart = sums[end] - sums[places]
        costs = total[places] + squares[end] - squares[places] - apart * apart / (end - places)
        best = int(costs.argmin())
        total[end], before[end] = costs[best] + penalty, places[best]
        until = np.where(costs >= total[end] + 1e-9 * abs(total[end]), np.minimum(until, end + shortest), until)
    cuts, end = [], n
    while before[end] > 0:
        end = int(before[end])
        cuts.append(end)
    return cuts[::-1]


def _breaks(shortest: int, strictness: float):
    def run(bars):
        import pandas as pd

        columns = ["id", "sectype", "timestamp", "level_before", "level_after"]
        bars = bars.sort_values("timestamp", kind="stable").reset_index(drop=True)
        prices = bars["last"].to_numpy(dtype=np.float64)
        noise = float(np.mean(np.diff(prices) ** 2)) if len(prices) >= 2 * shortest else 0.0
        if not noise:
            return pd.DataFrame([], columns=columns)
        edges = [0, *best_breaks(prices, shortest, strictness * noise * np.log(len(prices))), len(prices)]
        levels = [prices[a:b].mean() for a, b in zip(edges, edges[1:], strict=False)]
        rows = [(bars["id"][at], bars["sectype"][at], bars["timestamp"][at], levels[k], levels[k + 1]) for k, at in enumerate(edges[1:-1])]
        return pd.DataFrame(rows, columns=columns)

    return run


def level_breaks(bars: DataFrame, shortest: int = 10, strictness: float = 3.0) -> DataFrame:
    """Bars from which on a series trades at a new level: its time, and the means on both sides.

    Runs between breaks have at least `shortest` bars. A break must lower the squared distances
    to the level by `strictness` times the usual squared step times the log of the series'
    length. A task holds the bars of one series, at most one per bucket of time.
    """
    return bars.select(*SERIES_KEYS, "timestamp", "last").groupBy(*SERIES_KEYS).applyInPandas(
        _breaks(shortest, strictness), "id string, sectype string, timestamp timestamp_ntz, level_before double, level_after double"
    )
