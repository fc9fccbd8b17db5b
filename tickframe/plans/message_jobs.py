"""Jobs over the message log: decoding, parsing ticks, offsets, EMAs and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import messages
from tickframe.operators.bars import last_price_bars
from tickframe.operators.smoothing import bar_ema
from tickframe.plans.serving_jobs import trade_events
from tickframe.operators.serving import trade_event_json
from tickframe.sources import message_log
from tickframe.sources.tables import read_table, table_path
from tickframe.workspace import run_folder

TICK_TOPIC = "tick-feed"


def log_location(folder: str) -> str:
    """The folder's message log (a file-backed log holding every topic)."""
    return table_path(folder, "trade_messages")


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of the log with key and value as text."""
    return messages.decode_messages(message_log.read_log(spark, log_location(folder)))


def topic_partition_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Message count, offset range and broker time range per topic partition."""
    return messages.topic_partition_offsets(message_log.read_log(spark, log_location(folder)))


def stage_tick_messages(log: DataFrame, work: str, topic: str = TICK_TOPIC) -> tuple[DataFrame, DataFrame]:
    """Parse the topic's payloads once into a staged table under ``work``; write the
    failing messages (position, payload, reason) to ``work/quarantine`` and return
    (usable ticks, quarantine) read back from files."""
    spark = log.sparkSession
    messages.classify_tick_messages(log, topic).write.parquet(f"{work}/classified")
    staged = spark.read.parquet(f"{work}/classified")
    messages.rejected_messages(staged).write.parquet(f"{work}/quarantine")
    return messages.usable_ticks(staged), spark.read.parquet(f"{work}/quarantine")


def parse_tick_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Usable ticks of the tick topic; failing messages go to a quarantine table."""
    ticks, _ = stage_tick_messages(
        message_log.read_log(spark, log_location(folder)), run_folder(spark, "parse_tick_messages")
    )
    return ticks


def ema_from_log(log: DataFrame, work: str | None = None, topic: str = TICK_TOPIC) -> DataFrame:
    """Bars and the 38-span EMA from a message log's tick payloads.

    With ``work``, payloads are parsed once into a staged table there and the
    messages that are not valid ticks are written to ``work/quarantine``.
    Producer retries repeat a tick exactly and so never change a bar.
    """
    if work:
        ticks, _ = stage_tick_messages(log, work, topic)
    else:
        ticks = messages.parse_tick_messages(log, topic)
    return bar_ema(last_price_bars(ticks.select("id", "sectype", "last", "timestamp")))


def ema_from_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Bars and the 38-span EMA from the tick topic; bad payloads go to a quarantine table."""
    return ema_from_log(message_log.read_log(spark, log_location(folder)), run_folder(spark, "ema_from_messages"))


def _published(spark: SparkSession, job: str, rows: DataFrame, topic: str, order_by=None) -> DataFrame:
    """Publish rows to a fresh file-backed log, then read the topic back as text."""
    location = f"{run_folder(spark, job)}/log"
    message_log.publish(rows, location, topic, order_by=order_by)
    back = message_log.read_log(spark, f"{location}/{topic}", topic)
    return messages.decode_messages(back).select("key", "value")


def tick_feed_messages(raw_ticks: DataFrame) -> DataFrame:
    """One message per raw tick row: key = id, value = JSON of its five non-null raw texts."""
    return messages.encode_messages(messages.tick_payload(raw_ticks), "id", "payload")


def publish_tick_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw tick published as one message keyed by instrument, read back as text."""
    rows = tick_feed_messages(read_table(spark, folder, "ticks"))
    return _published(spark, "publish_tick_feed", rows, "tick-feed-replay")


def sink_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The tick topic's (key, value) pairs republished to a new topic, read back as text."""
    decoded = messages.decode_messages(message_log.read_log(spark, log_location(folder), TICK_TOPIC))
    return _published(
        spark, "sink_messages", decoded.select("key", "value", "partition", "offset"), "tick-feed-copy",
        order_by=["offset", "partition"],
    )


def encode_trade_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trade events as (key = symbol, value = JSON document) text."""
    events = trade_events(spark, folder)
    return messages.encode_messages(events, F.col("symbol"), trade_event_json())


def publish_ema_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trade events published as messages keyed by symbol, read back as text."""
    return _published(spark, "publish_ema_messages", encode_trade_events(spark, folder), "trade-events")
