"""Streaming last-price bars and their EMA.

Bars: ticks parsed from the topic are grouped into tumbling event-time windows with
a watermark (30 minutes of allowed lateness by default). Each bar is appended once,
when the watermark passes its bucket's end; ticks arriving for a closed bucket are
dropped by Spark. A stream has no natural end, so the buckets still open when the
input is exhausted are released by ``flush_open_bars``, which computes them from the topic.

EMA: a second query reads the closed bars as a stream and advances a per-series
state (last EMA value) with ``applyInPandasWithState``. Spark does not allow that
operator after a streaming aggregation in append mode, hence two queries with the
bar files between them. Bars still open never enter that state: ``open_ema`` continues the
series over them apart, and its rows are replaced on the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tickframe.functions.ticks import epoch_micros
from tickframe.operators.bars import last_price_bars
from tickframe.operators.messages import parse_tick_messages
from tickframe.operators.smoothing import alpha, continued_ema, latest_per_series
from tickframe.sources.message_log import read_log, scan_message_stream
from tickframe.sources.snapshots import read_if_written
from tickframe.sources.tables import stream_table
from tickframe.streaming.common import with_trigger

BAR_SCHEMA = "id string, sectype string, last float, timestamp timestamp_ntz, bucket_start bigint"
EMA_SCHEMA = "id string, sectype string, last float, ema double, timestamp timestamp_ntz"


def event_instant(ts: str = "timestamp") -> F.Column:
    """A wall-clock ``timestamp_ntz`` read as UTC, as an instant for watermarks and windows.

    Independent of the session time zone, so bucket edges match the batch bars.
    """
    return F.timestamp_micros(epoch_micros(ts))


def streaming_bars(ticks: DataFrame, width_seconds: int = 300, lateness: str = "30 minutes") -> DataFrame:
    """Last-price bars of a tick stream, emitted in append mode once their bucket closes."""
    timed = ticks.withColumn("event_time", event_instant())
    winner = F.max(F.struct("timestamp", "last")).alias("w")
    return (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", f"{width_seconds} seconds"), "id", "sectype")
        .agg(winner)
        .select(
            "id",
            "sectype",
            F.col("w.last").alias("last"),
            F.col("w.timestamp").alias("timestamp"),
            F.unix_seconds(F.col("window.start")).alias("bucket_start"),
        )
    )


def start_bars(
    spark: SparkSession,
    source: str,
    topic: str,
    sink: str,
    checkpoint: str,
    width_seconds: int = 300,
    lateness: str = "30 minutes",
    trigger: str | None = None,
    **reading,
) -> StreamingQuery:
    """Append closed bars of the topic's ticks to Parquet files at ``sink``.

    ``reading`` holds further arguments of ``scan_message_stream``.
    """
    stream = scan_message_stream(spark, source, topic, positions=f"{checkpoint}_start", **reading)
    ticks = parse_tick_messages(stream, topic).select("id", "sectype", "last", "timestamp")
    writer = (
        streaming_bars(ticks, width_seconds, lateness)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start(sink)


def open_bars(spark: SparkSession, source: str, topic: str, closed: str, width_seconds: int = 300, **reading) -> DataFrame:
    """Bars of the topic's ticks in buckets later than any that the bar stream has closed.

    The watermark closes a bucket for all series at once, so every bucket after the last one at
    `closed` is open. `reading` holds further arguments of ``read_log``.
    """
    last_closed = read_if_written(spark, closed, BAR_SCHEMA).agg(F.max("bucket_start")).first()[0]
    ticks = parse_tick_messages(read_log(spark, source, topic, **reading), topic)
    bars = last_price_bars(ticks.select("id", "sectype", "last", "timestamp"), width_seconds)
    return bars if last_closed is None else bars.where(F.col("bucket_start") > last_closed)


def flush_open_bars(spark: SparkSession, source: str, topic: str, closed: str, target: str, width_seconds: int = 300, **reading) -> None:
    """At the end of input, write the still-open bars to ``target``, a new folder.

    The rows are provisional: when the stream goes on, their buckets may still change, and
    appear among the closed bars in the end.
    """
    open_bars(spark, source, topic, closed, width_seconds, **reading).write.parquet(target)


def _ema_step(span: int):
    a = alpha(span)
    b = 1.0 - a

    def step(key, frames, state):
        import pandas as pd

        e = state.get[0] if state.exists else 0.0
        bars = pd.concat(list(frames), ignore_index=True).sort_values("timestamp", kind="stable")
        values = []
        for p in bars["last"].astype("float64").tolist():
            e = p * a + e * b
            values.append(e)
        state.update((e,))
        bars = bars.assign(ema=values)
        yield bars[["id", "sectype", "last", "ema", "timestamp"]]

    return step


def streaming_ema(bars: DataFrame, span: int = 38) -> DataFrame:
    """Per-series EMA over a stream of closed bars; state is one double per series."""
    return bars.groupBy("id", "sectype").applyInPandasWithState(
        _ema_step(span), EMA_SCHEMA, "ema double", "append", GroupStateTimeout.NoTimeout
    )


def start_ema(
    spark: SparkSession,
    bars: str,
    sink: str,
    checkpoint: str,
    span: int = 38,
    trigger: str | None = None,
) -> StreamingQuery:
    """Append one EMA row per closed bar that the bar stream has written to ``bars``."""
    writer = (
        streaming_ema(stream_table(spark, bars, BAR_SCHEMA), span)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start(sink)


def open_ema(open_rows: DataFrame, closed_emas: DataFrame, span: int = 38) -> DataFrame:
    """Provisional EMA rows of bars still open, continuing each series from its last closed bar."""
    return continued_ema(open_rows, latest_per_series(closed_emas).withColumnRenamed("ema", "seed"), span)
