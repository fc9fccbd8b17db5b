"""Message-log rows: decoding, encoding, parsing tick payloads and offset summaries.

A message-log row has the columns a broker source delivers: key and value bytes,
topic, partition, offset, timestamp and timestampType.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.encoding import bytes_to_text
from tickframe.functions.ticks import event_time, finite_price, parse_trading_date
from tickframe.operators.cleaning import TICK_COLUMNS, rejection_reason

POSITION = ("topic", "partition", "offset")
MALFORMED = "malformed_json"
NOT_OBJECT = "not_an_object"
EMPTY = "empty_payload"


def decode_messages(log: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text; topic, partition, offset, timestamp kept.

    Works the same on a batch and on a stream; ``timestampType`` is dropped.
    """
    return log.select(
        bytes_to_text("key").alias("key"),
        bytes_to_text("value").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def encode_messages(df: DataFrame, key: Column | str, value: Column | str) -> DataFrame:
    """Shape any table as (key, value) text for publishing."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return df.select(k.cast("string").alias("key"), v.cast("string").alias("value"))


def tick_payload(df: DataFrame, fields: Sequence[str] = TICK_COLUMNS) -> DataFrame:
    """Add a ``payload`` column: the raw tick as a JSON object of its non-null text fields."""
    return df.withColumn("payload", F.to_json(F.struct(*[F.col(f) for f in fields])))


def topic_partition_offsets(log: DataFrame) -> DataFrame:
    """Per topic partition: message count, offset range and broker time range."""
    return log.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


_PAYLOAD_SCHEMA = ", ".join(f"{c} string" for c in TICK_COLUMNS) + ", _corrupt string"
_PARSING = {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"}
_OBJECT_START = r"^\s*\{"


def classify_tick_messages(log: DataFrame, topic: str | None = "tick-feed", keep: Sequence[str] = ()) -> DataFrame:
    """Parse every message of ``topic`` as a tick, keeping position, fields and a reason.

    The payload is parsed once with ``from_json``; the tick fields are read as text
    (a JSON number is read as its decimal text, an absent field or JSON null is null, extra
    fields are ignored). ``reason`` is null for a usable tick, else the first
    failing check: empty payload, malformed JSON, not a JSON object, then the tick
    rules (incomplete, bad_price, bad_date, bad_time). The message key is not used.
    ``keep`` names further columns of the log to pass on.
    """
    msgs = log if topic is None else log.where(F.col("topic") == topic)
    text = bytes_to_text("value")
    # The parse runs inside a generator (one struct per message, lifted to columns):
    # filters on its output cannot be pushed beneath it, so each payload is parsed
    # exactly once however many checks read the fields.
    parsed = msgs.select(
        *POSITION,
        *keep,
        text.alias("payload"),
        F.inline(F.array(F.from_json(text, _PAYLOAD_SCHEMA, _PARSING))),
    )
    payload = F.col("payload")
    # The parser stops after the first value. Put before a second element of an array, a
    # payload that holds more than its object, or closes the array early, does not give two.
    single = F.coalesce(F.json_array_length(F.concat(F.lit("["), payload, F.lit(",0]"))) == 2, F.lit(False))
    fields = parsed.select(
        *POSITION,
        *keep,
        "payload",
        F.when(payload.isNull(), F.lit(EMPTY))
        .when(~payload.rlike(_OBJECT_START), F.lit(NOT_OBJECT))
        .when(F.col("_corrupt").isNotNull() | ~single, F.lit(MALFORMED))
        .alias("format_error"),
        *TICK_COLUMNS,
    )
    reason = F.coalesce(
        F.col("format_error"),
        rejection_reason(F.col("last"), F.col("trading_time"), F.col("trading_date")),
    )
    return fields.withColumn("reason", reason)


def parse_tick_messages(log: DataFrame, topic: str | None = "tick-feed", keep: Sequence[str] = ()) -> DataFrame:
    """Usable ticks of a topic: topic, partition, offset, id, sectype, last, timestamp (after ``keep``)."""
    return usable_ticks(classify_tick_messages(log, topic, keep), keep)


def usable_ticks(classified: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed ticks from the rows of ``classify_tick_messages`` that have no reason."""
    rows = classified.where(F.col("reason").isNull())
    return rows.select(
        *POSITION,
        *keep,
        "id",
        "sectype",
        finite_price("last").alias("last"),
        event_time(parse_trading_date("trading_date"), F.col("trading_time")).alias("timestamp"),
    )


def quarantine_tick_messages(log: DataFrame, topic: str | None = "tick-feed") -> DataFrame:
    """Messages that are not usable ticks: position, raw payload text and reason."""
    return rejected_messages(classify_tick_messages(log, topic))


def rejected_messages(classified: DataFrame) -> DataFrame:
    """Position, raw payload text and reason of the rows of ``classify_tick_messages`` with a reason."""
    return classified.where(F.col("reason").isNotNull()).select(*POSITION, "payload", "reason")
