"""Jobs over the raw tick feed: cleaning, bars, EMAs and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.ticks import cast_price, parse_trading_date
from tickframe.operators import cleaning, series
from tickframe.operators.bars import bar_coverage, last_per_bucket, last_price_bars
from tickframe.operators.smoothing import bar_ema, crossover_signals, latest_per_series, multi_span_ema, signal_trades
from tickframe.sources.tables import read_table
from tickframe.workspace import run_folder

BUCKET_SECONDS = 300
SPAN = 38


def raw_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """The raw tick feed of a data folder (text columns, normalised names)."""
    return read_table(spark, folder, "ticks")


def ema_pipeline(raw: DataFrame, width_seconds: int = BUCKET_SECONDS, span: int = SPAN) -> DataFrame:
    """Raw feed rows -> clean ticks -> last-price bars -> zero-seeded EMA rows.

    Two shuffles: ticks partly reduced by (series, bucket), then bars by series.
    Output: id, sectype, last (float32), ema, timestamp.
    """
    bars = last_price_bars(cleaning.timed_ticks(raw), width_seconds)
    return bar_ema(bars, span)


def cast_price_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw price text next to its float32 reading."""
    return raw_ticks(spark, folder).select(
        F.col("last").alias("last_text"), cast_price("last").alias("last")
    )


def parse_trading_date_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw trading date text next to its parsed date."""
    return raw_ticks(spark, folder).select(
        F.col("trading_date").alias("trading_date_text"),
        parse_trading_date("trading_date").alias("trading_date"),
    )


def project_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """The five tick columns of the raw feed, text unchanged."""
    return cleaning.project_ticks(cleaning.normalize_columns(raw_ticks(spark, folder)))


def drop_incomplete_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ticks that have a price, trading time and trading date."""
    return cleaning.drop_incomplete_ticks(project_ticks(spark, folder))


def clean_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ticks with a finite float32 price and a real trading date."""
    return cleaning.clean_ticks(raw_ticks(spark, folder))


def build_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Clean ticks with a valid time, combined into one event timestamp."""
    return cleaning.timed_ticks(raw_ticks(spark, folder))


def time_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Timed ticks with the start of their five-minute bucket."""
    return cleaning.with_time_bucket(build_event_time(spark, folder), BUCKET_SECONDS)


def quarantine_bad_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ticks the EMA job cannot use, with the first reason each fails.

    They are written to a quarantine table next to the clean ticks, in a fresh folder.
    """
    raw, path = raw_ticks(spark, folder), run_folder(spark, "quarantine_bad_ticks")
    cleaning.timed_ticks(raw).write.parquet(f"{path}/clean")
    cleaning.quarantine_ticks(raw).write.parquet(f"{path}/quarantine")
    return spark.read.parquet(f"{path}/quarantine")


def tick_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tick count per outcome: kept or the first rejection reason."""
    return cleaning.tick_quality_report(raw_ticks(spark, folder))


def last_price_bars_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' last price in every non-empty five-minute bucket."""
    return last_price_bars(build_event_time(spark, folder), BUCKET_SECONDS)


def last_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """The ranking step alone, with one-minute buckets."""
    return last_per_bucket(build_event_time(spark, folder), width_seconds=60)


def sort_series(spark: SparkSession, folder: str) -> DataFrame:
    """The bars in one global order with their position."""
    return series.sort_series(last_price_bars_job(spark, folder))


def collect_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' bars packed into price and time arrays in time order."""
    return series.collect_series(last_price_bars_job(spark, folder))


def tick_ema(spark: SparkSession, folder: str) -> DataFrame:
    """EMA rows over the folder's tick table (already text columns with normalised names)."""
    return ema_pipeline(raw_ticks(spark, folder))


def ema_multi_span(spark: SparkSession, folder: str) -> DataFrame:
    """The 38- and 100-span EMAs side by side over the five-minute bars."""
    return multi_span_ema(last_price_bars_job(spark, folder), spans=(38, 100))


def ema_crossover_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Bars where the 38-span EMA crosses the 100-span EMA, as buy or sell."""
    bars = last_price_bars_job(spark, folder)
    return crossover_signals(multi_span_ema(bars, spans=(38, 100), previous=True))


def latest_ema_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' newest bar with its EMA and the series' bar count."""
    return latest_per_series(tick_ema(spark, folder))


def bar_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and trading day: bars, first and last bar time, longest empty stretch."""
    return bar_coverage(last_price_bars_job(spark, folder), BUCKET_SECONDS)


def ema_signal_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Each closed trade of the 38/100 crossover rule: buy at a buy signal, sell at the next sell."""
    return signal_trades(ema_crossover_signals(spark, folder))
