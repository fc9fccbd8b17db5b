"""Results do not depend on the session time zone: event times are wall-clock values."""

from __future__ import annotations

import pytest

from tickframe.plans import message_jobs, serving_jobs, store_jobs, tick_jobs
from tickframe.plans.stream_jobs import stream_last_price_bars

JOBS = {
    "time_bucket": tick_jobs.time_bucket,
    "tick_ema": tick_jobs.tick_ema,
    "bar_coverage_report": tick_jobs.bar_coverage_report,
    "ema_incremental_update": store_jobs.ema_incremental_update,
    "chart_series_range": serving_jobs.chart_series_between,
    "ema_from_messages": message_jobs.ema_from_messages,
    "stream_last_price_bars": stream_last_price_bars,
}


def _rows(df):
    return sorted((repr(tuple(r)) for r in df.collect()))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_result_in_any_session_time_zone(spark, data_root, name):
    folder = f"{data_root}/sf0.001"
    job = JOBS[name]
    base = _rows(job(spark, folder))
    try:
        for zone in ("America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert _rows(job(spark, folder)) == base, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
