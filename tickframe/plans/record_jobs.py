"""Jobs over the keyed record collection ``books`` and its change log ``book_changes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.encoding import missing_fields
from tickframe.operators import records
from tickframe.sources.snapshots import read_snapshot, write_snapshot
from tickframe.sources.tables import read_table
from tickframe.workspace import run_folder, staged


def books(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed record collection of a data folder."""
    return read_table(spark, folder, "books")


def changes(spark: SparkSession, folder: str, op: str | None = None) -> DataFrame:
    """The change requests of a data folder, optionally of one kind only."""
    df = read_table(spark, folder, "book_changes")
    return df if op is None else df.where(F.col("op") == op)


def _replay(spark: SparkSession, folder: str, op: str | None) -> records.Replay:
    return records.replay_changes(books(spark, folder), changes(spark, folder, op))


def _stored(spark: SparkSession, job: str, snapshot: DataFrame) -> DataFrame:
    """Write a new snapshot version to a fresh location and read it back."""
    path = write_snapshot(snapshot, run_folder(spark, job), "books")
    return read_snapshot(spark, path)


def apply_record_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The collection after replaying the whole change log, as a new snapshot."""
    return _stored(spark, "apply_record_changes", _replay(spark, folder, None).snapshot)


def record_change_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """One outcome per request of the whole change log, replayed in sequence order."""
    return _replay(spark, folder, None).outcomes


def record_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version each record had, with the requests that started and ended it."""
    effects = staged(_replay(spark, folder, None).effects, "record_history")
    return records.record_history(books(spark, folder), effects)


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Insert requests labelled with their missing fields; the invalid ones, with
    the request itself, are also written to a rejects table."""
    inserts = changes(spark, folder, "insert")
    labels = records.validate_records(inserts)
    rejects = inserts.withColumn("missing", missing_fields(records.FIELDS)).where(F.size("missing") > 0)
    rejects.write.parquet(f"{run_folder(spark, 'validate_records')}/rejects")
    return labels


def _outcomes_with_snapshot(spark: SparkSession, folder: str, op: str) -> DataFrame:
    """Replay one kind of request; write the new snapshot to a fresh location and
    return the per-request outcomes. The replayed requests are staged once, and both
    come from there."""
    replay = records.replay_changes(
        books(spark, folder), changes(spark, folder, op), stage=lambda df: staged(df, f"{op}_records")
    )
    write_snapshot(replay.snapshot, run_folder(spark, f"{op}_records"), "books")
    return replay.outcomes.select("seq", "_id", "outcome")


def insert_records(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of each insert request; the new snapshot is written to a fresh location."""
    return _outcomes_with_snapshot(spark, folder, "insert")


def patch_records(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of each patch request; the new snapshot is written to a fresh location."""
    return _outcomes_with_snapshot(spark, folder, "patch")


def delete_records(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of each delete request; the new snapshot is written to a fresh location."""
    return _outcomes_with_snapshot(spark, folder, "delete")


def lookup_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stored records named by any request of the change log."""
    return records.lookup_records(books(spark, folder), changes(spark, folder))


def records_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored record as a JSON object."""
    return records.records_json(books(spark, folder))
