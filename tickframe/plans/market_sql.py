"""Reference SQL (DuckDB dialect) for the market analysis jobs, over ``ticks`` and ``trade_messages``."""

from tickframe.plans.message_sql import PARSE_TICK_MESSAGES_SQL
from tickframe.plans.tick_sql import BUILD_EVENT_TIME_SQL, LAST_PRICE_BARS_SQL, tick_steps


def _number(text: str) -> str:
    return (
        rf"CASE WHEN regexp_matches({text}, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') "
        f"THEN TRY_CAST(trim({text}) AS FLOAT) END"
    )


_BUCKET = """CAST(floor(epoch_us("timestamp") / 300000000.0) AS BIGINT) * 300"""

CANDLE_BARS_SQL = "WITH " + tick_steps("(SELECT DISTINCT * FROM ticks)", "last_volume,") + f"""
, sized AS (SELECT *, {_number("last_volume")}::DOUBLE AS size, {_BUCKET} AS bucket_start FROM timed)
SELECT id, sectype, bucket_start,
  first("last" ORDER BY "timestamp", "last") AS "open", max("last") AS high, min("last") AS low,
  first("last" ORDER BY "timestamp" DESC, "last" DESC) AS "close",
  coalesce(sum(size) FILTER (WHERE isfinite(size) AND size >= 0), 0) AS volume, count(*) AS trades
FROM sized GROUP BY ALL"""

FLAG_PRICE_SPIKES_SQL = f"""
WITH timed AS ({BUILD_EVENT_TIME_SQL}), levels AS (
  SELECT *, median("last"::DOUBLE) OVER (PARTITION BY id, sectype, CAST("timestamp" AS DATE)) AS level FROM timed
)
SELECT id, sectype, "timestamp", "last", level FROM levels WHERE abs("last"::DOUBLE - level) > 0.5 * abs(level)"""

# A quote's own time is read like a trade's, with the feed's columns in place of the trade's.
_QUOTES = "WITH " + tick_steps(
    """(SELECT id, sectype, '1' AS "last", "time" AS trading_time, "date" AS trading_date, ask, bid FROM ticks)""", "ask, bid,"
) + f"""
SELECT id, sectype, {_number("bid")} AS bid, {_number("ask")} AS ask, "timestamp" AS quote_time FROM timed"""

MATCH_TRADES_TO_QUOTES_SQL = f"""
WITH trades AS ({BUILD_EVENT_TIME_SQL}), quotes AS (
  SELECT * FROM ({_QUOTES}) WHERE isfinite(bid) AND isfinite(ask)
  QUALIFY row_number() OVER (PARTITION BY id, sectype, quote_time ORDER BY bid DESC, ask) = 1
), keyed_trades AS (
  SELECT *, coalesce('=' || id, '') AS a, coalesce('=' || sectype, '') AS b FROM trades
), keyed_quotes AS (
  SELECT coalesce('=' || id, '') AS a, coalesce('=' || sectype, '') AS b, bid, ask, quote_time FROM quotes
)
SELECT t.id, t.sectype, t."timestamp", t."last", q.bid, q.ask, q.quote_time,
  CASE WHEN t."last" >= q.ask THEN 'at_ask' WHEN t."last" <= q.bid THEN 'at_bid' WHEN q.bid IS NOT NULL THEN 'inside' END AS place
FROM keyed_trades t ASOF LEFT JOIN keyed_quotes q ON t.a = q.a AND t.b = q.b AND t."timestamp" >= q.quote_time"""

INDEX_BREADTH_SQL = f"""
WITH bars AS ({LAST_PRICE_BARS_SQL}), members AS (
  SELECT DISTINCT id, sectype, trim(name) AS index_id
  FROM (SELECT id, sectype, unnest(string_split(related_indices, ';')) AS name FROM ticks) WHERE trim(name) != ''
), daily AS (
  SELECT id, sectype, CAST("timestamp" AS DATE) AS trading_date, arg_max("last", "timestamp")::DOUBLE AS price FROM bars GROUP BY ALL
), compared AS (
  SELECT *, lag(price) OVER (PARTITION BY id, sectype ORDER BY trading_date) AS previous FROM daily
)
SELECT index_id, trading_date, count(*) AS members, count(*) FILTER (WHERE price > previous) AS up,
  count(*) FILTER (WHERE price < previous) AS down, count(*) FILTER (WHERE price = previous) AS unchanged,
  avg(price / previous - 1) AS mean_change
FROM compared c JOIN members m ON c.id IS NOT DISTINCT FROM m.id AND c.sectype IS NOT DISTINCT FROM m.sectype
WHERE previous > 0 GROUP BY ALL"""


def _topic_bars() -> str:
    return f"""
  SELECT id, sectype, "last", "timestamp", {_BUCKET} AS bucket_start FROM ({PARSE_TICK_MESSAGES_SQL})
  QUALIFY row_number() OVER (PARTITION BY id, sectype, {_BUCKET} ORDER BY "timestamp" DESC, "last" DESC) = 1"""


RECONCILE_FEED_AND_TOPIC_SQL = f"""
WITH file AS ({LAST_PRICE_BARS_SQL}), topic AS ({_topic_bars()})
SELECT coalesce(f.id, t.id) AS id, coalesce(f.sectype, t.sectype) AS sectype,
  coalesce(f.bucket_start, t.bucket_start) AS bucket_start,
  CASE WHEN t.bucket_start IS NULL THEN 'only_file' WHEN f.bucket_start IS NULL THEN 'only_topic' ELSE 'differs' END AS status,
  f."last" AS file_last, f."timestamp" AS file_timestamp, t."last" AS topic_last, t."timestamp" AS topic_timestamp
FROM file f FULL JOIN topic t
  ON f.id IS NOT DISTINCT FROM t.id AND f.sectype IS NOT DISTINCT FROM t.sectype AND f.bucket_start = t.bucket_start
WHERE f."last" IS DISTINCT FROM t."last" OR f."timestamp" IS DISTINCT FROM t."timestamp\""""

LATE_TICK_IMPACT_SQL = f"""
WITH ticks_in AS ({PARSE_TICK_MESSAGES_SQL}), arrived AS (
  SELECT i.*, m."timestamp" AS broker_time FROM ticks_in i
  JOIN (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM trade_messages) m USING (topic, "partition", "offset")
), judged AS (
  SELECT *, {_BUCKET} AS bucket_start, greatest(0, coalesce(epoch_us(max("timestamp") OVER (
    ORDER BY broker_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) - epoch_us("timestamp"), 0)) AS late
  FROM arrived
), settings AS (SELECT unnest([0, 1, 5, 10, 15, 30])::INT AS allowed_minutes
), bars AS (
  SELECT allowed_minutes, id, sectype, bucket_start, count(*) AS n, count(*) FILTER (WHERE late > allowed_minutes * 60000000) AS late_n,
    max(("timestamp", "last")) AS full_bar, max(("timestamp", "last")) FILTER (WHERE late <= allowed_minutes * 60000000) AS kept
  FROM judged, settings GROUP BY ALL
)
SELECT allowed_minutes, sum(n)::BIGINT AS ticks, sum(late_n)::BIGINT AS late_ticks, count(*) AS bars,
  count(*) FILTER (WHERE kept IS NULL) AS lost_bars, count(*) FILTER (WHERE kept != full_bar) AS changed_bars
FROM bars GROUP BY allowed_minutes"""
