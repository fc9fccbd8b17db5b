"""Every job runnable over a data folder, by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickframe.plans import market_jobs, message_jobs, record_jobs, serving_jobs, store_jobs, stream_jobs, tick_jobs

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, tuple[Job, str]] = {
    "tick_quality_report": (tick_jobs.tick_quality_report, "raw rows per outcome: kept or first rejection reason"),
    "clean_ticks": (tick_jobs.clean_ticks, "typed ticks with a usable price and date"),
    "quarantine_bad_ticks": (tick_jobs.quarantine_bad_ticks, "raw rows the EMA job cannot use, with the reason"),
    "build_event_time": (tick_jobs.build_event_time, "clean ticks with their event timestamp"),
    "time_bucket": (tick_jobs.time_bucket, "timed ticks with their five-minute bucket start"),
    "last_price_bars": (tick_jobs.last_price_bars_job, "each series' last price per five-minute bucket"),
    "last_per_minute": (tick_jobs.last_per_minute, "the same ranking with one-minute buckets"),
    "sort_series": (tick_jobs.sort_series, "bars in one global order with their position"),
    "collect_series": (tick_jobs.collect_series, "each series packed into price and time arrays"),
    "tick_ema": (tick_jobs.tick_ema, "the 38-span EMA over five-minute bars"),
    "ema_multi_span": (tick_jobs.ema_multi_span, "38- and 100-span EMAs side by side"),
    "ema_crossover_signals": (tick_jobs.ema_crossover_signals, "buy and sell crossings of the two EMAs"),
    "ema_signal_returns": (tick_jobs.ema_signal_returns, "closed crossover trades and their returns"),
    "latest_ema_per_series": (tick_jobs.latest_ema_per_series, "each series' newest bar and EMA"),
    "bar_coverage_report": (tick_jobs.bar_coverage_report, "bars and longest empty stretch per series and day"),
    "candle_bars": (market_jobs.candle_bars, "five-minute candles with volume and number of trades"),
    "flag_price_spikes": (market_jobs.flag_price_spikes, "ticks far from their series' median price of the day"),
    "match_trades_to_quotes": (market_jobs.match_trades_to_quotes, "every trade with the quote in force"),
    "index_breadth": (market_jobs.index_breadth, "members of each index that rose or fell per day"),
    "tune_signal_spans": (market_jobs.tune_signal_spans, "span pairs of the crossover rule, back-tested and ranked"),
    "reconcile_feed_and_topic": (market_jobs.reconcile_feed_and_topic, "bars that the tick file and the tick topic disagree on"),
    "late_tick_impact": (market_jobs.late_tick_impact, "ticks and bars lost under several allowed latenesses"),
    "find_trading_bursts": (market_jobs.find_trading_bursts, "spells of trading without a longer pause"),
    "rolling_price_bands": (market_jobs.rolling_price_bands, "price quantiles of the past week, from day summaries"),
    "find_similar_days": (market_jobs.find_similar_days, "earlier days with a similar price curve"),
    "find_level_breaks": (market_jobs.find_level_breaks, "moments at which a price settles on a new level"),
    "stream_signal_alerts": (stream_jobs.stream_signal_alerts, "buy and sell alerts published as bars close"),
    "sink_documents": (store_jobs.sink_ema_documents, "EMA rows appended to a fresh store and read back"),
    "upsert_ema_store": (store_jobs.upsert_ema_store, "fresh EMA rows merged into the stored documents"),
    "ema_incremental_update": (store_jobs.ema_incremental_update, "EMA store extended past a cutoff"),
    "ema_store_state": (store_jobs.ema_store_state, "each stored series' latest bar time and EMA"),
    "chart_from_ticks": (store_jobs.chart_from_ticks, "EMA rows shaped into per-instrument charts"),
    "scan_documents": (serving_jobs.documents, "stored EMA documents"),
    "trade_event_view": (serving_jobs.trade_event_view, "stored documents as trade events"),
    "trade_events_json": (serving_jobs.trade_events_json, "trade events as JSON"),
    "list_trade_events": (serving_jobs.list_trade_events, "the first 100 trade events in stable order"),
    "chart_series": (serving_jobs.chart_series, "per-symbol chart series"),
    "chart_series_range": (serving_jobs.chart_series_between, "per-symbol chart series for a time range"),
    "zip_series": (serving_jobs.zip_stored_series, "stored series packed as points"),
    "explode_series": (serving_jobs.explode_stored_series, "packed points back to rows"),
    "ema": (serving_jobs.stored_series_ema, "EMA recomputed over the stored series"),
    "ema_store_drift": (serving_jobs.ema_store_drift, "stored EMA values that disagree with a recomputation"),
    "dedupe_ema_store": (serving_jobs.dedupe_ema_store, "the store without repeated documents"),
    "decode_messages": (message_jobs.decode_messages, "message log rows as text"),
    "topic_partition_offsets": (message_jobs.topic_partition_offsets, "offset and time ranges per topic partition"),
    "parse_tick_messages": (message_jobs.parse_tick_messages, "usable ticks from the tick topic"),
    "ema_from_messages": (message_jobs.ema_from_messages, "bars and EMA from the tick topic"),
    "encode_messages": (message_jobs.encode_trade_events, "trade events as key and value text"),
    "publish_tick_feed": (message_jobs.publish_tick_feed, "raw ticks published as messages, read back"),
    "sink_messages": (message_jobs.sink_messages, "tick messages republished, read back"),
    "publish_ema_messages": (message_jobs.publish_ema_messages, "trade events published as messages, read back"),
    "validate_records": (record_jobs.validate_records, "missing required fields of insert requests"),
    "insert_records": (record_jobs.insert_records, "outcome of each insert request"),
    "lookup_records": (record_jobs.lookup_records, "records named by any request"),
    "patch_records": (record_jobs.patch_records, "outcome of each patch request"),
    "delete_records": (record_jobs.delete_records, "outcome of each delete request"),
    "record_change_outcomes": (record_jobs.record_change_outcomes, "outcome of every request in the log"),
    "apply_record_changes": (record_jobs.apply_record_changes, "the collection after the whole log"),
    "record_history": (record_jobs.record_history, "every version each record had"),
    "records_json": (record_jobs.records_json, "records as JSON"),
    "stream_ingest": (stream_jobs.stream_ingest, "the tick topic ingested by a stream"),
    "stream_parse_ticks": (stream_jobs.stream_parse_ticks, "ticks parsed by a stream"),
    "stream_last_price_bars": (stream_jobs.stream_last_price_bars, "bars from a watermarked stream"),
    "stream_ema": (stream_jobs.stream_ema, "EMA rows from a stream with per-series state"),
    "stream_apply_record_changes": (stream_jobs.stream_apply_record_changes, "the collection kept by a stream"),
}
