"""Reference SQL (DuckDB dialect) for jobs over the message log (view ``trade_messages``)."""

from tickframe.plans.tick_sql import tick_steps

DECODE_MESSAGES_SQL = """
SELECT decode("key") AS "key", decode("value") AS "value", topic, "partition", "offset", "timestamp"
FROM trade_messages"""

TOPIC_PARTITION_OFFSETS_SQL = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset,
       max("offset") AS max_offset, min("timestamp") AS first_time, max("timestamp") AS last_time
FROM trade_messages GROUP BY topic, "partition\""""

# Tick-topic payloads as the five raw text fields of a tick, usable or not.
_PAYLOAD_TICKS = """
WITH payloads AS (
  SELECT topic, "partition", "offset", decode("value") AS payload FROM trade_messages
  WHERE topic = 'tick-feed'
), objects AS (
  SELECT * FROM payloads
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), message_ticks AS (
  SELECT topic, "partition", "offset",
    json_extract_string(payload, '$.id') AS id, json_extract_string(payload, '$.sectype') AS sectype,
    json_extract_string(payload, '$.last') AS "last",
    json_extract_string(payload, '$.trading_time') AS trading_time,
    json_extract_string(payload, '$.trading_date') AS trading_date
  FROM objects
)"""


def _message_ticks() -> str:
    return _PAYLOAD_TICKS + ", " + tick_steps("message_ticks", 'topic, "partition", "offset",')


PARSE_TICK_MESSAGES_SQL = _message_ticks() + """
SELECT topic, "partition", "offset", id, sectype, "last", "timestamp" FROM timed"""

EMA_FROM_MESSAGES_SQL = _message_ticks() + """
, bucketed AS (
  SELECT *, CAST(floor(epoch_us("timestamp") / 300000000.0) AS BIGINT) * 300 AS bucket_start FROM timed
), bars AS (
  SELECT id, sectype, "last", "timestamp" FROM bucketed
  QUALIFY row_number() OVER (
    PARTITION BY id, sectype, bucket_start ORDER BY "timestamp" DESC, "last" DESC) = 1
)
SELECT id, sectype, "last",
  list_reduce(list_prepend(0::DOUBLE, list("last"::DOUBLE) OVER (
    PARTITION BY id, sectype ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING)),
    lambda e, p: p * (2::DOUBLE / 39) + e * (1 - 2::DOUBLE / 39)) AS ema, "timestamp"
FROM bars"""

TICK_TOPIC_DECODED_SQL = """
SELECT decode("key") AS "key", decode("value") AS "value", topic, "partition", "offset", "timestamp"
FROM trade_messages WHERE topic = 'tick-feed'"""

TICK_TOPIC_RAW_SQL = """
SELECT "key", "value", topic, "partition", "offset", "timestamp", timestampType
FROM trade_messages WHERE topic = 'tick-feed'"""

TICK_TOPIC_KEY_VALUE_SQL = """
SELECT decode("key") AS "key", decode("value") AS "value" FROM trade_messages WHERE topic = 'tick-feed'"""

STREAM_LAST_PRICE_BARS_SQL = _message_ticks() + """
, bucketed AS (
  SELECT *, CAST(floor(epoch_us("timestamp") / 300000000.0) AS BIGINT) * 300 AS bucket_start FROM timed
)
SELECT id, sectype, "last", "timestamp", bucket_start FROM bucketed
QUALIFY row_number() OVER (PARTITION BY id, sectype, bucket_start ORDER BY "timestamp" DESC, "last" DESC) = 1"""
