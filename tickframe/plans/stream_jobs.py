"""Streaming jobs run over a data folder until its input is drained.

Each function starts the stream with a drain-and-stop trigger in a fresh run
folder, waits for it, and returns what the sink holds. Long-running deployments
call the ``tickframe.streaming`` start functions directly with a processing-time
trigger and stop the returned query when done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.plans.message_jobs import TICK_TOPIC, log_location
from tickframe.sources.tables import table_path
from tickframe.streaming import bars as bar_stream
from tickframe.streaming import alerts, ingest, records, ticks
from tickframe.streaming.common import run_to_end
from tickframe.workspace import run_folder


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The tick topic ingested by a stream, decoded to text, read back from its sink."""
    work = run_folder(spark, "stream_ingest")
    run_to_end(ingest.start_ingest(spark, log_location(folder), TICK_TOPIC, f"{work}/sink", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/sink")


def scan_message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The tick topic captured by a stream with its seven source columns."""
    work = run_folder(spark, "scan_message_stream")
    run_to_end(
        ingest.start_raw_capture(spark, log_location(folder), TICK_TOPIC, f"{work}/sink", f"{work}/checkpoint")
    )
    return spark.read.parquet(f"{work}/sink")


def stream_parse_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks parsed from the tick topic by a stream; bad payloads go to a quarantine sink."""
    work = run_folder(spark, "stream_parse_ticks")
    run_to_end(
        ticks.start_parse_ticks(
            spark, log_location(folder), TICK_TOPIC, f"{work}/ticks", f"{work}/quarantine", f"{work}/checkpoint"
        )
    )
    return ticks.read_batches(spark, f"{work}/ticks")


def _bars_to_end(spark: SparkSession, folder: str, work: str) -> list[str]:
    """Run the bar stream over the whole log, then flush the open buckets; returns bar folders."""
    run_to_end(
        bar_stream.start_bars(spark, log_location(folder), TICK_TOPIC, f"{work}/bars", f"{work}/bars_checkpoint")
    )
    bar_stream.flush_open_bars(spark, log_location(folder), TICK_TOPIC, f"{work}/bars", f"{work}/bars_flushed")
    return [f"{work}/bars", f"{work}/bars_flushed"]


def stream_last_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bars emitted by a watermarked stream, plus the buckets still open at the end."""
    work = run_folder(spark, "stream_last_price_bars")
    closed, flushed = _bars_to_end(spark, folder, work)
    return spark.read.parquet(closed).unionByName(spark.read.parquet(flushed))


def stream_ema(spark: SparkSession, folder: str) -> DataFrame:
    """EMA rows of closed bars from a stream with per-series state, then those of bars still open."""
    work = run_folder(spark, "stream_ema")
    closed, flushed = _bars_to_end(spark, folder, work)
    run_to_end(bar_stream.start_ema(spark, closed, f"{work}/ema", f"{work}/ema_checkpoint"))
    emas = spark.read.schema(bar_stream.EMA_SCHEMA).parquet(f"{work}/ema")
    return emas.unionByName(bar_stream.open_ema(spark.read.parquet(flushed), emas))


def stream_signal_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Buy and sell alerts published as bars close, read back from their topic.

    At the end of input, the bars still open are released to the alert stream as well.
    """
    work = run_folder(spark, "stream_signal_alerts")
    run_to_end(bar_stream.start_bars(spark, log_location(folder), TICK_TOPIC, f"{work}/bars/closed", f"{work}/bars_checkpoint"))
    bar_stream.flush_open_bars(spark, log_location(folder), TICK_TOPIC, f"{work}/bars/closed", f"{work}/bars/released")
    run_to_end(alerts.start_signal_alerts(spark, f"{work}/bars/*", f"{work}/log", "signal-alerts", f"{work}/alerts_checkpoint"))
    return alerts.read_alerts(spark, f"{work}/log", "signal-alerts")


def stream_apply_record_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The record collection after a stream has applied the whole change log."""
    work = run_folder(spark, "stream_apply_record_changes")
    initial = table_path(folder, "books")
    run_to_end(
        records.start_record_changes(
            spark, initial, table_path(folder, "book_changes"), f"{work}/state", f"{work}/checkpoint"
        )
    )
    return records.current_snapshot(spark, f"{work}/state", initial)
