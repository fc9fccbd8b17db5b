"""Each job against its reference SQL on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tickframe.plans import (
    message_jobs,
    message_sql,
    record_jobs,
    record_sql,
    serving_jobs,
    serving_sql,
    store_jobs,
    tick_jobs,
    tick_sql,
)

CASES = {
    "cast_price": (tick_jobs.cast_price_report, tick_sql.CAST_PRICE_SQL),
    "parse_trading_date": (tick_jobs.parse_trading_date_report, tick_sql.PARSE_TRADING_DATE_SQL),
    "project_ticks": (tick_jobs.project_ticks, tick_sql.PROJECT_TICKS_SQL),
    "drop_incomplete_ticks": (tick_jobs.drop_incomplete_ticks, tick_sql.DROP_INCOMPLETE_TICKS_SQL),
    "clean_ticks": (tick_jobs.clean_ticks, tick_sql.CLEAN_TICKS_SQL),
    "build_event_time": (tick_jobs.build_event_time, tick_sql.BUILD_EVENT_TIME_SQL),
    "time_bucket": (tick_jobs.time_bucket, tick_sql.TIME_BUCKET_SQL),
    "quarantine_bad_ticks": (tick_jobs.quarantine_bad_ticks, tick_sql.QUARANTINE_BAD_TICKS_SQL),
    "tick_quality_report": (tick_jobs.tick_quality_report, tick_sql.TICK_QUALITY_REPORT_SQL),
    "last_price_bars": (tick_jobs.last_price_bars_job, tick_sql.LAST_PRICE_BARS_SQL),
    "last_per_bucket": (tick_jobs.last_per_minute, tick_sql.LAST_PER_MINUTE_SQL),
    "sort_series": (tick_jobs.sort_series, tick_sql.SORT_SERIES_SQL),
    "collect_series": (tick_jobs.collect_series, tick_sql.COLLECT_SERIES_SQL),
    "tick_ema": (tick_jobs.tick_ema, tick_sql.TICK_EMA_SQL),
    "ema_multi_span": (tick_jobs.ema_multi_span, tick_sql.EMA_MULTI_SPAN_SQL),
    "ema_crossover_signals": (tick_jobs.ema_crossover_signals, tick_sql.EMA_CROSSOVER_SQL),
    "latest_ema_per_series": (tick_jobs.latest_ema_per_series, tick_sql.LATEST_EMA_PER_SERIES_SQL),
    "sink_documents": (store_jobs.sink_ema_documents, tick_sql.SINK_DOCUMENTS_SQL),
    "chart_from_ticks": (store_jobs.chart_from_ticks, tick_sql.CHART_FROM_TICKS_SQL),
    "ema_incremental_update": (store_jobs.ema_incremental_update, tick_sql.EMA_INCREMENTAL_UPDATE_SQL),
    "upsert_ema_store": (store_jobs.upsert_ema_store, tick_sql.UPSERT_EMA_STORE_SQL),
    "scan_documents": (serving_jobs.documents, serving_sql.SCAN_DOCUMENTS_SQL),
    "trade_event_view": (serving_jobs.trade_event_view, serving_sql.TRADE_EVENT_VIEW_SQL),
    "list_trade_events": (serving_jobs.list_trade_events, serving_sql.LIST_TRADE_EVENTS_SQL),
    "chart_series": (serving_jobs.chart_series, serving_sql.CHART_SERIES_SQL),
    "chart_series_range": (serving_jobs.chart_series_between, serving_sql.CHART_SERIES_RANGE_SQL),
    "zip_series": (serving_jobs.zip_stored_series, serving_sql.ZIP_SERIES_SQL),
    "explode_series": (serving_jobs.explode_stored_series, serving_sql.EXPLODE_SERIES_SQL),
    "stored_series_ema": (serving_jobs.stored_series_ema, serving_sql.STORED_SERIES_EMA_SQL),
    "dedupe_ema_store": (serving_jobs.dedupe_ema_store, serving_sql.DEDUPE_EMA_STORE_SQL),
    "decode_messages": (message_jobs.decode_messages, message_sql.DECODE_MESSAGES_SQL),
    "topic_partition_offsets": (message_jobs.topic_partition_offsets, message_sql.TOPIC_PARTITION_OFFSETS_SQL),
    "parse_tick_messages": (message_jobs.parse_tick_messages, message_sql.PARSE_TICK_MESSAGES_SQL),
    "ema_from_messages": (message_jobs.ema_from_messages, message_sql.EMA_FROM_MESSAGES_SQL),
    "validate_records": (record_jobs.validate_records, record_sql.VALIDATE_RECORDS_SQL),
    "lookup_records": (record_jobs.lookup_records, record_sql.LOOKUP_RECORDS_SQL),
    "ema_store_drift": (serving_jobs.ema_store_drift, serving_sql.EMA_STORE_DRIFT_SQL),
    "bar_coverage_report": (tick_jobs.bar_coverage_report, tick_sql.BAR_COVERAGE_SQL),
    "ema_signal_returns": (tick_jobs.ema_signal_returns, tick_sql.EMA_SIGNAL_RETURNS_SQL),
    "ema_store_state": (store_jobs.ema_store_state, serving_sql.EMA_STORE_STATE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), folder, sql)
