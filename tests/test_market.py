"""Market analysis and feed checks: against reference SQL, and on small invented inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from tickframe.operators import backtest
from tickframe.operators.bars import last_price_bars
from tickframe.operators.feed_checks import compare_bars
from tickframe.operators.smoothing import alpha
from tickframe.plans import tick_jobs


def test_equal_bars_need_no_reconciling(spark, data_root):
    bars = last_price_bars(tick_jobs.build_event_time(spark, f"{data_root}/sf0.001"))
    assert compare_bars(bars, bars).count() == 0


def test_span_pairs_follow_the_trading_rule(spark, data_root):
    bars = tick_jobs.last_price_bars_job(spark, f"{data_root}/sf0.01")
    split, series = dt.datetime(2031, 3, 10), {}
    for r in sorted(bars.collect(), key=lambda r: r.timestamp):
        series.setdefault((r.id, r.sectype), []).append((r.timestamp, r.last))
    want = []
    for short in (12, 26, 38):
        for long in (50, 100, 200):
            train, test = [], []
            for rows in series.values():
                fast = slow = 0.0
                before = held = None
                for at, price in rows:
                    fast += (price - fast) * alpha(short)
                    slow += (price - slow) * alpha(long)
                    if before and fast > slow and before[0] <= before[1]:
                        held = held or (at, price)
                    elif before and fast < slow and before[0] >= before[1] and held:
                        if min(price, held[1]) > 0:
                            train += [price / held[1] - 1] if at < split else []
                            test += [price / held[1] - 1] if held[0] >= split else []
                        held = None
                    before = fast, slow
            want.append((short, long, len(train), sum(train) / len(train) if train else None, len(test), sum(test) / len(test) if test else None))
    want.sort(key=lambda w: (w[3] is None, -(w[3] or 0), w[0], w[1]))
    got = sorted(backtest.rank_span_pairs(bars, (12, 26, 38), (50, 100, 200), split).collect(), key=lambda r: r.rank)
    assert [tuple(r)[:6] for r in got] == [pytest.approx(w) for w in want]
    assert [r.rank for r in got] == list(range(1, 10))
