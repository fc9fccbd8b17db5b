"""The batch EMA job with its result store: run, append, merge, extend and chart."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.ticks import ntz_literal, time_bucket_start
from tickframe.operators import cleaning, serving
from tickframe.operators.bars import last_price_bars
from tickframe.operators.smoothing import bar_ema, continued_ema, ema
from tickframe.plans.tick_jobs import BUCKET_SECONDS, SPAN, ema_pipeline, raw_ticks
from tickframe.sources.document_store import scan_bars, scan_documents, scan_writes, sink_documents
from tickframe.sources.tables import table_path
from tickframe.sources.tick_csv import scan_tick_csv
from tickframe.workspace import run_folder, staged

INCREMENT_CUTOFF = dt.datetime(2031, 3, 10)
EMA_COLUMNS = ("id", "sectype", "last", "ema", "timestamp")


def run_tick_ema_job(
    spark: SparkSession,
    csv_paths: str | Sequence[str],
    store: str,
    quarantine: str | None = None,
    fmt: str = "parquet",
    state_out: str | None = None,
    width_seconds: int = BUCKET_SECONDS,
    span: int = SPAN,
    seed: float = 0.0,
    options: dict[str, str] | None = None,
) -> None:
    """The batch job: tick CSV -> clean ticks -> last-price bars -> EMA -> store.

    Rows are appended to ``store`` by the executors; ``fmt`` and ``options`` name and configure its data source. Rejected raw rows,
    with their reason, are appended to ``quarantine`` when given. Empty input writes an
    empty result and is not an error.

    With a quarantine, the CSV is parsed once into a staged Parquet table under
    the checkpoint folder; the quarantine and the EMA both read that table, so
    the text feed is never scanned twice. With ``state_out``, the EMA rows are
    staged too and the per-series state of this run (``series_state``) is appended
    there, ready for ``extend_ema_store``.
    """
    raw = scan_tick_csv(spark, csv_paths)
    if quarantine:
        classified = staged(cleaning.classify_ticks(raw), "tick_ema_job")
        rejected = classified.where(F.col("reason").isNotNull()).select(*cleaning.TICK_COLUMNS, "reason")
        rejected.write.mode("append").parquet(quarantine)
        ticks = classified.where(F.col("reason").isNull()).select(
            "id", "sectype", F.col("price").alias("last"), "timestamp"
        )
    else:
        ticks = cleaning.timed_ticks(raw)
    bars = last_price_bars(ticks, width_seconds).withColumn("seed", F.lit(float(seed)))
    rows = ema(bars, spans=(span,), seed="seed").select(*EMA_COLUMNS)
    if state_out:
        rows = staged(rows, "tick_ema_job")
    sink_documents(rows, store, fmt=fmt, options=options)
    if state_out:
        _append_state(series_state(rows), state_out)


def tick_ema_from_csv(spark: SparkSession, csv_paths: str | Sequence[str], work: str) -> DataFrame:
    """Run the job into a new store under ``work`` and return the stored EMA rows."""
    store = f"{work}/store"
    run_tick_ema_job(spark, csv_paths, store, quarantine=f"{work}/quarantine")
    stored = scan_documents(spark, store)
    return stored.select(
        "id", "sectype", F.col("last").cast("float").alias("last"), "ema", "timestamp"
    )


def sink_ema_documents(spark: SparkSession, folder: str) -> DataFrame:
    """EMA rows appended to an empty store, then read back (last widened to double)."""
    store = f"{run_folder(spark, 'sink_documents')}/store"
    sink_documents(ema_pipeline(raw_ticks(spark, folder)), store)
    return scan_documents(spark, store).select(*EMA_COLUMNS)


def chart_from_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """The EMA job's rows shaped straight into per-instrument chart series."""
    rows = ema_pipeline(raw_ticks(spark, folder))
    return serving.chart_series(rows, label="id", order=("timestamp", "sectype"))


def upsert_ema_store(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh EMA rows merged into the stored documents, written as a new store version.

    The fresh documents are staged first, so the EMA job runs once. The version is then
    written in one step, so a failure never leaves a part of it that looks complete.
    """
    version = f"{run_folder(spark, 'upsert_ema_store')}/ema_documents"
    fresh = staged(serving.fresh_documents(ema_pipeline(raw_ticks(spark, folder))), "upsert_ema_store")
    store = scan_documents(spark, table_path(folder, "ema_documents"))
    serving.unmatched_documents(store, fresh).unionByName(fresh).write.parquet(version)
    return scan_documents(spark, version).select(*EMA_COLUMNS)


def series_state(stored: DataFrame, before: Column | None = None) -> DataFrame:
    """Per series, the latest stored bar (optionally before a time): id, sectype, timestamp, seed.

    One row per series, from a partial-plus-final aggregate. Keeping this table
    next to the store lets an incremental update skip the store's history.
    """
    rows = stored if before is None else stored.where(F.col("timestamp") < before)
    return rows.groupBy("id", "sectype").agg(_newest(rows)).select(
        "id", "sectype", F.col("s.timestamp").alias("timestamp"), F.col("s.ema").alias("seed")
    )


def _newest(rows: DataFrame) -> Column:
    """The row with the latest time; among equal times the last written, then the greatest EMA."""
    written = ["written_at"] if "written_at" in rows.columns else []
    return F.max(F.struct("timestamp", *written, "ema")).alias("s")


def latest_state(state: DataFrame, before: Column | None = None) -> DataFrame:
    """The newest row per series of a state table that several runs have appended to."""
    return series_state(state.withColumnRenamed("seed", "ema"), before)


def _append_state(state: DataFrame, path: str) -> None:
    state.withColumn("written_at", F.current_timestamp()).write.mode("append").parquet(path)


def extend_ema_store(
    raw: DataFrame,
    store: str,
    cutoff: dt.datetime,
    width_seconds: int = BUCKET_SECONDS,
    span: int = SPAN,
    state: DataFrame | None = None,
    state_out: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Append EMA rows for the bars at or after ``cutoff``, continuing each series.

    Each series starts from the EMA of its latest bar before the cutoff (0 for a new
    series), so history is never recomputed. That bar comes from ``state`` (a state table
    or ``ema_store_state``) when given, otherwise from the store. ``cutoff`` should fall on
    a bucket edge.

    Only rows that differ from the store's current ones are appended, so a rerun with the
    same ticks changes nothing. After a late tick it appends the bars that changed, and
    ``scan_bars`` then returns those in place of the older ones.

    With ``state_out``, the state after this update is appended there. Runs may share one
    state table, and may read the table that they append to.
    """
    spark = raw.sparkSession
    cut = ntz_literal(cutoff)
    bars = last_price_bars(cleaning.timed_ticks(raw), width_seconds).where(
        F.col("bucket_start") >= time_bucket_start(cut, width_seconds)
    )
    if state is None:
        before = series_state(scan_writes(spark, store, fmt, options), cut)
    else:
        before = latest_state(state, cut)
    extended = continued_ema(bars, before, span).withColumn("last", F.col("last").cast("double"))
    if state_out:
        extended = staged(extended, "extend_ema_store")
    current = scan_bars(spark, store, width_seconds, fmt, options, since=cutoff)
    stored = current.select(*[F.col(c).alias(f"stored_{c}") for c in EMA_COLUMNS])
    unchanged = [F.col(c).eqNullSafe(F.col(f"stored_{c}")) for c in EMA_COLUMNS]
    sink_documents(extended.join(stored, unchanged, "left_anti"), store, fmt=fmt, options=options)
    if state_out:
        known = before.withColumnRenamed("seed", "ema")
        after = known.unionByName(extended.select("id", "sectype", "timestamp", "ema"))
        _append_state(series_state(after), state_out)


def ema_incremental_update(spark: SparkSession, folder: str, cutoff: dt.datetime = INCREMENT_CUTOFF) -> DataFrame:
    """Build the store from bars before ``cutoff``, then extend it past the cutoff.

    Returns the stored bars at or after the cutoff.
    """
    store = f"{run_folder(spark, 'ema_incremental_update')}/store"
    raw = raw_ticks(spark, folder)
    bars = last_price_bars(cleaning.timed_ticks(raw)).where(
        F.col("bucket_start") < time_bucket_start(ntz_literal(cutoff), BUCKET_SECONDS)
    )
    sink_documents(bar_ema(bars), store)
    extend_ema_store(raw, store, cutoff)
    rows = scan_bars(spark, store, BUCKET_SECONDS, since=cutoff)
    return rows.select("id", "sectype", F.col("last").cast("float").alias("last"), "ema", "timestamp")


def ema_store_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored series, the latest stored bar time and its EMA (``seed``), with the document count.

    ``extend_ema_store`` takes it as ``state``, to continue the series without the history.
    """
    stored = scan_documents(spark, table_path(folder, "ema_documents"))
    state = stored.groupBy("id", "sectype").agg(_newest(stored), F.count(F.lit(1)).alias("documents"))
    return state.select("id", "sectype", "s.timestamp", F.col("s.ema").alias("seed"), "documents")
