"""Jobs over the stored EMA documents: views, listings, charts, exports and clean-up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import serving
from tickframe.operators.series import explode_series, zip_series
from tickframe.operators.smoothing import ema
from tickframe.functions.ticks import is_finite, ntz_literal
from tickframe.sources.document_store import scan_documents
from tickframe.sources.snapshots import write_snapshot
from tickframe.sources.tables import table_path
from tickframe.workspace import run_folder

CHART_START = dt.datetime(2031, 3, 5)
CHART_END = dt.datetime(2031, 3, 7)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's stored EMA documents, read with the declared document schema."""
    return scan_documents(spark, table_path(folder, "ema_documents"))


def trade_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents in the trade-event shape, with missing fields named."""
    return serving.trade_event_view(documents(spark, folder))


def trade_event_view(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents in the trade-event shape, with missing fields named."""
    return trade_events(spark, folder)


def trade_events_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored trade event as a JSON object."""
    return serving.trade_events_json(trade_events(spark, folder).drop("invalid"))


def list_trade_events(spark: SparkSession, folder: str) -> DataFrame:
    """The first 100 trade events by symbol, security type, time and id."""
    return serving.list_trade_events(trade_events(spark, folder), limit=100)


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """One chart series per symbol over all stored trade events."""
    return serving.chart_series(trade_events(spark, folder))


def chart_series_between(
    spark: SparkSession, folder: str, start: dt.datetime = CHART_START, end: dt.datetime = CHART_END
) -> DataFrame:
    """Chart series over events with start <= timestamp < end (pushed into the scan)."""
    lo = ntz_literal(start)
    hi = ntz_literal(end)
    events = trade_events(spark, folder).where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))
    return serving.chart_series(events)


def zip_stored_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored series packed into one array of (last, ema, timestamp) points."""
    return zip_series(documents(spark, folder))


def explode_stored_series(spark: SparkSession, folder: str) -> DataFrame:
    """The packed stored series unpacked back into rows."""
    return explode_series(zip_series(documents(spark, folder)))


def stored_series_ema(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the 38-span EMA over each stored series (time, then _id order): _id, ema.

    Stored rows are not bounded per series the way bars are (reruns append
    copies), so every series is walked day by day and joined by its carried state.
    """
    return _recomputed(documents(spark, folder))


def _recomputed(docs: DataFrame) -> DataFrame:
    prices = docs.where(is_finite("last")).drop("ema")
    return ema(prices, spans=(38,), order=("timestamp", "_id"), chunk=F.to_date("timestamp")).select("_id", "ema")


def dedupe_ema_store(spark: SparkSession, folder: str) -> DataFrame:
    """One document per identical content, written as a new store version and read back."""
    cleaned = serving.dedupe_documents(documents(spark, folder))
    path = write_snapshot(cleaned, run_folder(spark, "dedupe_ema_store"), "ema_documents")
    return scan_documents(spark, path)


def ema_store_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored series, how many stored EMA values disagree with a recomputation
    from the stored prices, and by how much at most. Repeated documents count once."""
    docs = serving.dedupe_documents(documents(spark, folder))
    return serving.ema_drift(docs, _recomputed(docs))
