"""Trading patterns and alerts, against plain Python and on small invented inputs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_streaming import TOPIC, _rows, message_log_path
from tickframe.operators import patterns
from tickframe.operators.bars import last_price_bars
from tickframe.operators.messages import parse_tick_messages
from tickframe.operators.smoothing import crossover_signals, multi_span_ema
from tickframe.plans import tick_jobs
from tickframe.sources.message_log import read_log
from tickframe.streaming import alerts
from tickframe.streaming import bars as bar_stream
from tickframe.streaming.common import run_to_end


def test_bursts_end_after_a_longer_pause(spark):
    # Invented trades: a pause of exactly 300 s goes on, one of 300.001 s does not.
    def row(time, price="1", volume="2", series="A", day="03-03-2031"):
        return (series, "E", price, volume, time, day)

    times = ["23:50:00.000", "23:55:00.000", "23:55:00.000", "23:59:59.000"]
    rows = [row(t, str(k + 1)) for k, t in enumerate(times)] + [row("00:04:59.000", "9", "x", day="04-03-2031")] * 2
    rows += [row("00:09:59.001", day="04-03-2031"), row("12:00:00.000", series=None), (None, None, None, None, None, None)]
    raw = spark.createDataFrame(rows, "id string, sectype string, last string, last_volume string, trading_time string, trading_date string")
    (burst,) = patterns.trading_bursts(raw).collect()
    at = dt.datetime
    assert tuple(burst) == ("A", "E", at(2031, 3, 3, 23, 50), at(2031, 3, 4, 0, 4, 59), 5, 8.0, 1.0, 9.0)
    assert patterns.trading_bursts(raw, min_trades=1).count() == 3
    assert patterns.trading_bursts(raw.limit(0)).count() == 0


def test_bands_hold_the_quantiles_of_the_week(spark, data_root):
    timed = tick_jobs.build_event_time(spark, f"{data_root}/sf0.01")
    ticks = {}
    for r in timed.collect():
        ticks.setdefault((r.id, r.sectype), []).append((r.timestamp.date(), r.last))
    summaries = patterns.daily_price_sketches(timed)
    got = patterns.rolling_price_bands(summaries).collect()
    assert {(r.id, r.sectype, r.trading_date) for r in got} == {(*k, d) for k, rows in ticks.items() for d, _ in rows}
    for r in got:
        prices = np.array([p for d, p in ticks[r.id, r.sectype] if dt.timedelta(0) <= r.trading_date - d < dt.timedelta(7)])
        assert r.ticks == len(prices)
        assert r.p05 <= r.p50 <= r.p95
        for q, value in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert (prices < value).mean() <= q + 0.01 and (prices <= value).mean() >= q - 0.01


def test_similar_days_match_all_pairs(spark, data_root):
    bars = tick_jobs.last_price_bars_job(spark, f"{data_root}/sf0.01")
    days = {}
    for r in sorted(bars.collect(), key=lambda r: r.timestamp):
        days.setdefault((r.id, r.sectype), {}).setdefault(r.timestamp.date(), []).append((r.timestamp, r.last))
    want = {}
    for series, own in days.items():
        curves = {}
        for day, rows in own.items():
            points = [dt.datetime.combine(day, dt.time(8, 30)) + dt.timedelta(minutes=30 * k) for k in range(19)]
            prices = [next((p for at, p in reversed(rows) if at <= point), rows[0][1]) for point in points]
            if len(rows) >= 10 and prices[0] > 0:
                curves[day] = np.array(prices) / prices[0]
        for day, curve in curves.items():
            near = sorted((float(np.sqrt(((c - curve) ** 2).sum())), -d.toordinal()) for d, c in curves.items() if d < day)
            want |= {(*series, day, rank): near[rank - 1][0] for rank in range(1, min(3, len(near)) + 1)}
    got = patterns.similar_days(patterns.day_curves(bars)).collect()
    assert {(r.id, r.sectype, r.trading_date, r.rank): r.distance for r in got} == pytest.approx(want)
    assert all(r.similar_date < r.trading_date for r in got)


def _least_cost(x: np.ndarray, shortest: int, penalty: float) -> float:
    best = {0: -penalty}
    for end in range(shortest, len(x) + 1):
        options = [best[a] + ((x[a:end] - x[a:end].mean()) ** 2).sum() + penalty for a in best if end - a >= shortest]
        if options:
            best[end] = min(options)
    return best[len(x)]


@pytest.mark.parametrize("seed", range(12))
def test_breaks_cost_least(seed):
    rng = np.random.default_rng(seed)
    x = np.repeat(rng.normal(0, 3, 8), rng.integers(3, 30, 8))
    x = x + rng.normal(0, rng.choice([0.2, 1.0, 2.0]), len(x))
    penalty = 3 * float(np.mean(np.diff(x) ** 2)) * np.log(len(x))
    edges = [0, *patterns.best_breaks(x, 10, penalty), len(x)]
    assert min(np.diff(edges)) >= 10
    cost = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:], strict=False)) + penalty * (len(edges) - 2)
    assert cost == pytest.approx(_least_cost(x, 10, penalty))


def test_a_split_is_a_level_break(spark):
    # Invented prices that halve after 15 bars, and series too short or too still to judge.
    start = dt.datetime(2031, 3, 3, 9)
    rows = [("A", None, start + dt.timedelta(minutes=5 * k), (10.0 if k < 15 else 5.0) + k % 2 / 10) for k in range(40)]
    rows += [("B", "E", start + dt.timedelta(minutes=5 * k), 1.0 + 9 * (k > 9)) for k in range(19)]
    rows += [("C", "E", start + dt.timedelta(minutes=5 * k), 1.0) for k in range(50)]
    bars = spark.createDataFrame(rows, "id string, sectype string, timestamp timestamp_ntz, last float")
    (found,) = patterns.level_breaks(bars).collect()
    assert (found.id, found.sectype, found.timestamp) == ("A", None, start + dt.timedelta(minutes=75))
    assert (found.level_before, found.level_after) == pytest.approx((10.0 + 0.7 / 15, 5.052), abs=1e-3)


def test_alerts_are_published_once_across_restarts(spark, data_root, scratch):
    parsed = parse_tick_messages(read_log(spark, message_log_path(f"{data_root}/sf0.01"), TOPIC), TOPIC)
    # Every second day the prices are turned upside down, which makes the averages cross.
    turned = F.when(F.dayofmonth("timestamp") % 2 == 0, 1 / (F.abs("last") + 1)).otherwise(F.col("last")).cast("float")
    bars = last_price_bars(parsed.withColumn("last", turned)).select(*[f.split()[0] for f in bar_stream.BAR_SCHEMA.split(", ")])
    for k, part in enumerate((F.col("timestamp") < "2031-03-07", F.col("timestamp") >= "2031-03-07", F.lit(False))):
        bars.where(part).write.parquet(f"{scratch}/bars/{k}")
        run_to_end(alerts.start_signal_alerts(spark, f"{scratch}/bars/*", f"{scratch}/log", "alerts", f"{scratch}/c"))
    want = _rows(crossover_signals(multi_span_ema(bars, previous=True)))
    assert len(want) > 20
    assert _rows(alerts.read_alerts(spark, f"{scratch}/log", "alerts")) == want
    positions = spark.read.parquet(f"{scratch}/log/alerts").select("partition", "offset")
    assert positions.distinct().count() == len(want)
