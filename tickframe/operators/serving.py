"""Serving stored EMA rows: the trade-event shape, listings, chart series, JSON export,
deduplication and merging into the store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.encoding import missing_fields

TRADE_EVENT_FIELDS = ("symbol", "sectype", "last", "ema", "timestamp")
BAR_KEYS = ("id", "sectype", "timestamp")
CONTENT_COLUMNS = ("id", "sectype", "last", "ema", "timestamp")
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"


def trade_event_view(docs: DataFrame) -> DataFrame:
    """Stored EMA documents as trade events: _id, symbol (= id), sectype, last, ema, timestamp.

    Numbers become doubles. Rows with null required fields are kept; ``invalid``
    names those fields in the order symbol, sectype, last, ema, timestamp.
    """
    shaped = docs.select(
        F.col("_id").cast("string").alias("_id"),
        F.col("id").alias("symbol"),
        F.col("sectype"),
        F.col("last").cast("double").alias("last"),
        F.col("ema").cast("double").alias("ema"),
        F.col("timestamp"),
    )
    return shaped.withColumn("invalid", missing_fields(TRADE_EVENT_FIELDS))


def list_trade_events(events: DataFrame, limit: int = 100) -> DataFrame:
    """A stable page: the first ``limit`` events by symbol, sectype, timestamp, _id (nulls first).

    Planned as a per-partition top-k merged on one task, so only ``limit`` rows per
    partition ever move. ``rank`` numbers the page from 1.
    """
    order = [F.col(c).asc_nulls_first() for c in ("symbol", "sectype", "timestamp", "_id")]
    page = events.orderBy(*order).limit(limit)
    ranked = page.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "_id", "symbol", "sectype", "last", "ema", "timestamp")


def chart_series(
    events: DataFrame, label: str = "symbol", value: str = "ema", order: Sequence[str] = ("timestamp", "sectype", "ema", "_id")
) -> DataFrame:
    """One chart series per ``label`` value (security types merged; nulls one series).

    ``labels`` holds the point times and ``dataset.data`` the values, both ordered
    by ``order`` with nulls first. Empty input gives no rows.
    """
    cols = list(dict.fromkeys([*order, value]))
    pts = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in cols]))).alias("pts")
    grouped = events.groupBy(label).agg(pts)
    return grouped.select(
        F.transform("pts", lambda p: p["timestamp"]).alias("labels"),
        F.struct(
            F.col(label).alias("label"),
            F.transform("pts", lambda p: p[value]).alias("data"),
        ).alias("dataset"),
    )


def trade_event_json() -> F.Column:
    """A trade event row as JSON text: _id, symbol, sectype, last, ema, timestamp.

    Null fields are left out; the time is text with milliseconds and no zone.
    """
    body = F.struct(*[F.col(c) for c in ("_id", *TRADE_EVENT_FIELDS)])
    return F.to_json(body, {"timestampNTZFormat": JSON_TIME_FORMAT})


def trade_events_json(events: DataFrame) -> DataFrame:
    """Each trade event as one JSON object, next to its _id."""
    return events.select("_id", trade_event_json().alias("json"))


def dedupe_documents(docs: DataFrame, content: Sequence[str] = CONTENT_COLUMNS) -> DataFrame:
    """Keep one document per identical content (null equals null): the smallest _id.

    A partial-plus-final aggregate keyed by content, so a repeated run of one
    series never piles up in a single task before reduction.
    """
    keep = F.min(F.struct("_id", *[F.col(c).alias(f"v_{c}") for c in content])).alias("k")
    return docs.groupBy(*content).agg(keep).select("k._id", *content)


def document_id(*cols: str) -> F.Column:
    """A 24-hex-digit id derived from a row's bar key: stable across reruns."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.substring(F.sha2(F.concat_ws("\u0001", *parts), 256), 1, 24)


def fresh_documents(fresh: DataFrame, keys: Sequence[str] = BAR_KEYS) -> DataFrame:
    """Fresh EMA rows in the stored shape, with a document id derived from the bar key."""
    return fresh.select(
        document_id(*keys).alias("_id"),
        *[F.col(c) for c in ("id", "sectype")],
        F.col("last").cast("double").alias("last"),
        F.col("ema").cast("double").alias("ema"),
        F.col("timestamp"),
    )


def unmatched_documents(store: DataFrame, fresh_docs: DataFrame, keys: Sequence[str] = BAR_KEYS) -> DataFrame:
    """Stored rows whose bar key (nulls equal) no fresh row has, their repeats included.

    A null-safe anti-join, which Spark plans as a hash or sort-merge join.
    """
    fresh_keys = fresh_docs.select(*[F.col(k).alias(f"k_{k}") for k in keys])
    cond = [store[k].eqNullSafe(fresh_keys[f"k_{k}"]) for k in keys]
    return store.join(fresh_keys, cond, "left_anti").select(
        "_id", "id", "sectype", F.col("last").cast("double"), F.col("ema").cast("double"), "timestamp"
    )


def upsert_bars(store: DataFrame, fresh: DataFrame, keys: Sequence[str] = BAR_KEYS) -> DataFrame:
    """Merge fresh EMA rows into stored ones: every fresh row once, plus stored rows
    whose bar key (nulls equal) no fresh row has, their repeats included.

    Stored rows keep their document id; fresh rows get one derived from their key,
    so merging the same rows again gives the same store. ``fresh`` is read twice
    (keys and rows): pass a stored table, not a long plan, or write the fresh
    documents first as ``upsert_ema_store`` does.
    """
    fresh_docs = fresh_documents(fresh, keys)
    return unmatched_documents(store, fresh_docs, keys).unionByName(fresh_docs)


def ema_drift(docs: DataFrame, recomputed: DataFrame, rel: float = 1e-9) -> DataFrame:
    """Per stored series: how far stored EMA values are from ones recomputed from the
    stored prices.

    ``recomputed`` holds (_id, ema). Output: id, sectype, documents, checked (rows
    with a recomputed value), drifted (|stored - recomputed| above ``rel`` of the
    larger magnitude, at least 1e-12), max_abs_drift. A partial-plus-final aggregate
    keyed by series.
    """
    joined = docs.join(recomputed.withColumnRenamed("ema", "recomputed"), "_id", "left")
    diff = F.abs(F.col("ema") - F.col("recomputed"))
    scale = F.greatest(F.abs("ema"), F.abs("recomputed"), F.lit(1e-3))
    drifted = F.when(diff > scale * F.lit(rel), 1).otherwise(0)
    return joined.groupBy("id", "sectype").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count("recomputed").alias("checked"),
        F.sum(F.when(F.col("recomputed").isNotNull(), drifted).otherwise(0)).cast("bigint").alias("drifted"),
        F.max(diff).alias("max_abs_drift"),
    )
