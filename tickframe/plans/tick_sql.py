"""Reference SQL (DuckDB dialect) for the tick jobs, over a view named ``ticks``.

Each statement restates a job's result declaratively, row by row, so the Spark
plans can be checked against an independent engine. The EMA statements fold a
growing list per bar and are quadratic in series length: use them on small data.
"""

def tick_steps(source: str = "ticks", carry: str = "") -> str:
    """CTEs ``typed``, ``checked`` (raw rows with the reason they fail, null when usable)
    and ``timed`` (usable ticks with event times) over the raw text columns of ``source``.

    ``carry`` lists extra leading columns to keep, with a trailing comma.
    """
    return rf"""
typed AS (
  SELECT {carry} id, sectype, "last" AS last_text, trading_time, trading_date AS date_text,
    CASE WHEN regexp_matches("last", '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
              THEN TRY_CAST(trim("last") AS FLOAT)
         WHEN regexp_matches("last", '^\s*NaN\s*$') THEN CAST('NaN' AS FLOAT) END AS price,
    CASE WHEN regexp_matches(trading_date, '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}$')
              THEN CAST(try_strptime(trading_date, '%d-%m-%Y') AS DATE) END AS day,
    regexp_extract(trading_time,
      '^\s*([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])(?:\.([0-9]{{1,3}}))?\s*$',
      ['h', 'm', 's', 'f']) AS tp
  FROM {source}
), checked AS (
  SELECT *, CASE
      WHEN last_text IS NULL OR trading_time IS NULL OR date_text IS NULL THEN 'incomplete'
      WHEN price IS NULL OR NOT isfinite(price) THEN 'bad_price'
      WHEN day IS NULL THEN 'bad_date'
      WHEN tp.h = '' THEN 'bad_time' END AS reason
  FROM typed
), timed AS (
  SELECT {carry} id, sectype, price AS "last",
    CAST(day AS TIMESTAMP) + to_milliseconds(
      ((CAST(tp.h AS BIGINT) * 60 + CAST(tp.m AS BIGINT)) * 60 + CAST(tp.s AS BIGINT)) * 1000
      + CAST(rpad(tp.f, 3, '0') AS BIGINT)) AS "timestamp"
  FROM checked WHERE reason IS NULL
)"""


_TICK_STEPS = "WITH " + tick_steps()


def _bars(width: int) -> str:
    return f"""
, bucketed AS (
  SELECT *, CAST(floor(epoch_us("timestamp") / {width * 1_000_000}.0) AS BIGINT) * {width} AS bucket_start
  FROM timed
), bars AS (
  SELECT id, sectype, "last", "timestamp", bucket_start FROM bucketed
  QUALIFY row_number() OVER (
    PARTITION BY id, sectype, bucket_start ORDER BY "timestamp" DESC, "last" DESC) = 1
)"""


def _ema(span: int, price: str = '"last"', keys: str = "id, sectype", order: str = '"timestamp"') -> str:
    a = f"(2::DOUBLE / {span + 1})"
    return (
        f"list_reduce(list_prepend(0::DOUBLE, list({price}::DOUBLE) OVER ("
        f"PARTITION BY {keys} ORDER BY {order} ROWS UNBOUNDED PRECEDING)), "
        f"lambda e, p: p * {a} + e * (1 - {a}))"
    )


CAST_PRICE_SQL = _TICK_STEPS + """
SELECT last_text, price AS "last" FROM typed"""

PARSE_TRADING_DATE_SQL = _TICK_STEPS + """
SELECT date_text AS trading_date_text, day AS trading_date FROM typed"""

PROJECT_TICKS_SQL = """
SELECT id, sectype, "last", trading_time, trading_date FROM ticks"""

DROP_INCOMPLETE_TICKS_SQL = """
SELECT id, sectype, "last", trading_time, trading_date FROM ticks
WHERE "last" IS NOT NULL AND trading_time IS NOT NULL AND trading_date IS NOT NULL"""

CLEAN_TICKS_SQL = _TICK_STEPS + """
SELECT id, sectype, price AS "last", trading_time, day AS trading_date FROM checked
WHERE reason IS NULL OR reason = 'bad_time'"""

BUILD_EVENT_TIME_SQL = _TICK_STEPS + """
SELECT id, sectype, "last", "timestamp" FROM timed"""

TIME_BUCKET_SQL = _TICK_STEPS + _bars(300) + """
SELECT id, sectype, "last", "timestamp", bucket_start FROM bucketed"""

QUARANTINE_BAD_TICKS_SQL = _TICK_STEPS + """
SELECT id, sectype, last_text AS "last", trading_time, date_text AS trading_date, reason
FROM checked WHERE reason IS NOT NULL"""

TICK_QUALITY_REPORT_SQL = _TICK_STEPS + """
SELECT coalesce(reason, 'kept') AS status, count(*) AS "rows" FROM checked GROUP BY 1"""

LAST_PRICE_BARS_SQL = _TICK_STEPS + _bars(300) + """
SELECT * FROM bars"""

LAST_PER_MINUTE_SQL = _TICK_STEPS + _bars(60) + """
SELECT * FROM bars"""

SORT_SERIES_SQL = _TICK_STEPS + _bars(300) + """
SELECT row_number() OVER (ORDER BY id NULLS FIRST, sectype NULLS FIRST, "timestamp") AS pos, *
FROM bars"""

COLLECT_SERIES_SQL = _TICK_STEPS + _bars(300) + """
SELECT id, sectype, list("last" ORDER BY "timestamp") AS prices,
       list("timestamp" ORDER BY "timestamp") AS timestamps
FROM bars GROUP BY id, sectype"""

TICK_EMA_SQL = _TICK_STEPS + _bars(300) + f"""
SELECT id, sectype, "last", {_ema(38)} AS ema, "timestamp" FROM bars"""

EMA_MULTI_SPAN_SQL = _TICK_STEPS + _bars(300) + f"""
SELECT id, sectype, "last", "timestamp", {_ema(38)} AS ema_38, {_ema(100)} AS ema_100 FROM bars"""

EMA_CROSSOVER_SQL = _TICK_STEPS + _bars(300) + f"""
, emas AS (
  SELECT id, sectype, "last", "timestamp", {_ema(38)} AS ema_38, {_ema(100)} AS ema_100 FROM bars
), judged AS (
  SELECT *, lag(ema_38) OVER w AS p38, lag(ema_100) OVER w AS p100 FROM emas
  WINDOW w AS (PARTITION BY id, sectype ORDER BY "timestamp")
)
SELECT id, sectype, "timestamp",
  CASE WHEN ema_38 > ema_100 AND p38 <= p100 THEN 'buy' ELSE 'sell' END AS signal,
  "last", ema_38, ema_100
FROM judged
WHERE (ema_38 > ema_100 AND p38 <= p100) OR (ema_38 < ema_100 AND p38 >= p100)"""

LATEST_EMA_PER_SERIES_SQL = _TICK_STEPS + _bars(300) + f"""
, emas AS (SELECT id, sectype, "last", {_ema(38)} AS ema, "timestamp" FROM bars)
SELECT id, sectype, arg_max("last", "timestamp") AS "last", arg_max(ema, "timestamp") AS ema,
       max("timestamp") AS "timestamp", count(*) AS bars
FROM emas GROUP BY id, sectype"""

SINK_DOCUMENTS_SQL = _TICK_STEPS + _bars(300) + f"""
SELECT id, sectype, "last"::DOUBLE AS "last", {_ema(38)} AS ema, "timestamp" FROM bars"""

CHART_FROM_TICKS_SQL = _TICK_STEPS + _bars(300) + f"""
, emas AS (SELECT id, sectype, "last", {_ema(38)} AS ema, "timestamp" FROM bars)
SELECT list("timestamp" ORDER BY "timestamp", sectype NULLS FIRST) AS labels,
       {{'label': id, 'data': list(ema ORDER BY "timestamp", sectype NULLS FIRST)}} AS dataset
FROM emas GROUP BY id"""

EMA_INCREMENTAL_UPDATE_SQL = _TICK_STEPS + _bars(300) + f"""
, emas AS (SELECT id, sectype, "last", {_ema(38)} AS ema, "timestamp" FROM bars)
SELECT * FROM emas WHERE "timestamp" >= TIMESTAMP '2031-03-10 00:00:00'"""

UPSERT_EMA_STORE_SQL = _TICK_STEPS + _bars(300) + f"""
, fresh AS (SELECT id, sectype, "last"::DOUBLE AS "last", {_ema(38)} AS ema, "timestamp" FROM bars)
SELECT id, sectype, "last", ema, "timestamp" FROM fresh
UNION ALL
SELECT d.id, d.sectype, d."last", d.ema, d."timestamp" FROM ema_documents d
WHERE NOT EXISTS (
  SELECT 1 FROM fresh f
  WHERE f.id IS NOT DISTINCT FROM d.id AND f.sectype IS NOT DISTINCT FROM d.sectype
    AND f."timestamp" IS NOT DISTINCT FROM d."timestamp")"""

TICKS_AS_GIVEN_SQL = """
SELECT * FROM ticks"""

TICKS_CSV_ROUND_TRIP_SQL = """
SELECT nullif(id, '') AS id, nullif(sectype, '') AS sectype, nullif("date", '') AS "date",
       nullif("time", '') AS "time", nullif(ask, '') AS ask, nullif(ask_volume, '') AS ask_volume,
       nullif(bid, '') AS bid, nullif(bid_volume, '') AS bid_volume, nullif("last", '') AS "last",
       nullif(last_volume, '') AS last_volume, nullif(trading_time, '') AS trading_time,
       nullif(trading_date, '') AS trading_date, nullif(currency, '') AS currency,
       nullif(related_indices, '') AS related_indices
FROM ticks"""

BAR_COVERAGE_SQL = _TICK_STEPS + _bars(300) + """
, gaps AS (
  SELECT *, CAST("timestamp" AS DATE) AS day,
    (bucket_start - lag(bucket_start) OVER (
       PARTITION BY id, sectype, CAST("timestamp" AS DATE) ORDER BY bucket_start)) / 300 - 1 AS gap
  FROM bars
)
SELECT id, sectype, day, count(*) AS bars, min("timestamp") AS first_bar, max("timestamp") AS last_bar,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap_buckets
FROM gaps GROUP BY id, sectype, day"""

EMA_SIGNAL_RETURNS_SQL = """
WITH signals AS (""" + EMA_CROSSOVER_SQL + """
), paired AS (
  SELECT *, lead(signal) OVER w AS next_signal, lead("timestamp") OVER w AS sold_at,
         lead("last") OVER w AS sell_price
  FROM signals WINDOW w AS (PARTITION BY id, sectype ORDER BY "timestamp")
)
SELECT id, sectype, "timestamp" AS bought_at, "last" AS buy_price, sold_at, sell_price,
       CASE WHEN "last" = 0 THEN NULL ELSE sell_price::DOUBLE / "last"::DOUBLE - 1 END AS trade_return
FROM paired WHERE signal = 'buy' AND next_signal = 'sell'"""
