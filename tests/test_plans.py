"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

from tickframe.plans import serving_jobs, tick_jobs


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def _exchanges(plan: str) -> list[str]:
    """The partitioning argument of every shuffle in a formatted plan."""
    return re.findall(r"\(\d+\) Exchange\s*\nInput[^\n]*\nArguments: (\w+)", plan)


def test_bars_prune_columns_and_push_filters(spark, data_root, capsys):
    plan = _plan(tick_jobs.last_price_bars_job(spark, f"{data_root}/sf0.001"), capsys)
    read = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert read == "struct<id:string,sectype:string,last:string,trading_time:string,trading_date:string>"
    pushed = re.search(r"PushedFilters: \[([^\n]*)\]", plan).group(1)
    for col in ("last", "trading_time", "trading_date"):
        assert f"IsNotNull({col})" in pushed
    # One shuffle, after a map-side partial aggregate.
    assert _exchanges(plan) == ["hashpartitioning"]
    assert plan.index("partial_max") < plan.index("hashpartitioning(")


def test_ema_and_crossovers_shuffle_once_more_than_bars(spark, data_root, capsys):
    folder = f"{data_root}/sf0.001"
    for job in (tick_jobs.tick_ema, tick_jobs.ema_multi_span, tick_jobs.ema_crossover_signals):
        plan = _plan(job(spark, folder), capsys)
        assert _exchanges(plan) == ["hashpartitioning", "hashpartitioning"], job.__name__
        assert len(re.findall(r"\(\d+\) MapInPandas", plan)) == 1


def test_listing_is_a_top_k(spark, data_root, capsys):
    plan = _plan(serving_jobs.list_trade_events(spark, f"{data_root}/sf0.001"), capsys)
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in _exchanges(plan)


def test_stored_series_scan_reads_needed_columns_only(spark, data_root, capsys):
    plan = _plan(serving_jobs.chart_series(spark, f"{data_root}/sf0.001"), capsys)
    read = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert "last" not in read


def test_time_range_reaches_the_scan(spark, data_root, capsys):
    plan = _plan(serving_jobs.chart_series_between(spark, f"{data_root}/sf0.001"), capsys)
    pushed = re.search(r"PushedFilters: \[([^\n]*)\]", plan).group(1)
    assert "GreaterThanOrEqual(timestamp," in pushed and "LessThan(timestamp," in pushed
