"""Reference SQL (DuckDB dialect) for jobs over the stored EMA documents (view ``ema_documents``)."""

SCAN_DOCUMENTS_SQL = """
SELECT _id, id, sectype, "last", ema, "timestamp" FROM ema_documents"""

TRADE_EVENT_VIEW_SQL = """
SELECT _id, id AS symbol, sectype, "last", ema, "timestamp",
  list_filter([CASE WHEN id IS NULL THEN 'symbol' END, CASE WHEN sectype IS NULL THEN 'sectype' END,
               CASE WHEN "last" IS NULL THEN 'last' END, CASE WHEN ema IS NULL THEN 'ema' END,
               CASE WHEN "timestamp" IS NULL THEN 'timestamp' END], lambda x: x IS NOT NULL) AS invalid
FROM ema_documents"""

LIST_TRADE_EVENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id NULLS FIRST, sectype NULLS FIRST,
                               "timestamp" NULLS FIRST, _id NULLS FIRST) AS INTEGER) AS rank,
       _id, id AS symbol, sectype, "last", ema, "timestamp"
FROM ema_documents
ORDER BY rank LIMIT 100"""


def _chart(where: str = "") -> str:
    order = '"timestamp" NULLS FIRST, sectype NULLS FIRST, ema NULLS FIRST, _id'
    return f"""
SELECT list("timestamp" ORDER BY {order}) AS labels,
       {{'label': id, 'data': list(ema ORDER BY {order})}} AS dataset
FROM ema_documents {where} GROUP BY id"""


CHART_SERIES_SQL = _chart()

CHART_SERIES_RANGE_SQL = _chart(
    "WHERE \"timestamp\" >= TIMESTAMP '2031-03-05 00:00:00' AND \"timestamp\" < TIMESTAMP '2031-03-07 00:00:00'"
)

ZIP_SERIES_SQL = """
SELECT id, sectype,
  list({'last': "last", 'ema': ema, 'timestamp': "timestamp"} ORDER BY "timestamp" NULLS FIRST, _id) AS points
FROM ema_documents GROUP BY id, sectype"""

EXPLODE_SERIES_SQL = """
SELECT id, sectype, "last", ema, "timestamp" FROM ema_documents"""

STORED_SERIES_EMA_SQL = """
SELECT _id, list_reduce(list_prepend(0::DOUBLE, list("last") OVER (
         PARTITION BY id, sectype ORDER BY "timestamp" NULLS FIRST, _id ROWS UNBOUNDED PRECEDING)),
       lambda e, p: p * (2::DOUBLE / 39) + e * (1 - 2::DOUBLE / 39)) AS ema
FROM ema_documents WHERE "last" IS NOT NULL AND isfinite("last")"""

DEDUPE_EMA_STORE_SQL = """
SELECT min(_id) AS _id, id, sectype, "last", ema, "timestamp"
FROM ema_documents GROUP BY id, sectype, "last", ema, "timestamp\""""

EMA_STORE_DRIFT_SQL = """
WITH stored AS (""" + DEDUPE_EMA_STORE_SQL + """
), recomputed AS (""" + STORED_SERIES_EMA_SQL.replace("FROM ema_documents", "FROM stored") + """
), joined AS (
  SELECT d.id, d.sectype, d.ema, r.ema AS recomputed FROM stored d LEFT JOIN recomputed r USING (_id)
)
SELECT id, sectype, count(*) AS documents, count(recomputed) AS checked,
  CAST(sum(CASE WHEN recomputed IS NOT NULL
                 AND abs(ema - recomputed) > greatest(abs(ema), abs(recomputed), 1e-3) * 1e-9
            THEN 1 ELSE 0 END) AS BIGINT) AS drifted,
  max(abs(ema - recomputed)) AS max_abs_drift
FROM joined GROUP BY id, sectype"""

EMA_STORE_STATE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, sectype ORDER BY "timestamp" DESC NULLS LAST, ema DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY id, sectype) AS documents
  FROM ema_documents
)
SELECT id, sectype, "timestamp", ema AS seed, documents FROM ranked WHERE rn = 1"""
