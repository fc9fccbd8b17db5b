"""Streaming record changes: each micro-batch writes only the records it touched.

The collection is its starting table plus a table of changed records that batches append
to. A record's newest version counts; a deleted record leaves a marker. A batch counts once
its commit row is written, as its last step. What an interrupted attempt left behind has no
commit row and is never read, so a restart neither skips nor reapplies a request, and no
file is replaced.

To shorten the table of changes, write ``current_snapshot`` to a new place and start from it
with a new state folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.operators.records import FIELDS, KEY, generated_key, replay_changes
from tickframe.sources.snapshots import read_if_written
from tickframe.sources.tables import stream_table
from tickframe.streaming.common import with_trigger
from tickframe.workspace import staged

CHANGE_SCHEMA = (
    "seq bigint, op string, _id string, title string, author string, synopsis string, requested_at timestamp"
)
COMMIT_SCHEMA = "batch bigint, attempt string"
CHANGED_SCHEMA = f"_id string, title string, author string, synopsis string, deleted boolean, {COMMIT_SCHEMA}"
OUTCOME_SCHEMA = f"seq bigint, op string, _id string, outcome string, missing array<string>, {COMMIT_SCHEMA}"


def _commits(spark: SparkSession, state_root: str) -> DataFrame:
    return read_if_written(spark, f"{state_root}/committed", COMMIT_SCHEMA)


def _committed(spark: SparkSession, state_root: str, name: str, schema: str) -> DataFrame:
    """Rows of one of the stream's tables that belong to a committed batch."""
    rows = read_if_written(spark, f"{state_root}/{name}", schema)
    return rows.join(_commits(spark, state_root), ["batch", "attempt"], "left_semi")


def current_snapshot(
    spark: SparkSession, state_root: str, initial: str, keys: DataFrame | None = None
) -> DataFrame:
    """The collection after every committed batch, or only its records named by ``keys``."""
    stored = spark.read.parquet(initial).select(KEY, *FIELDS)
    changed = _committed(spark, state_root, "changed", CHANGED_SCHEMA)
    if keys is not None:
        stored, changed = (df.join(keys, KEY, "left_semi") for df in (stored, changed))
    newest_first = Window.partitionBy(KEY).orderBy(F.col("batch").desc())
    newest = changed.withColumn("age", F.rank().over(newest_first)).where("age = 1")
    untouched = stored.join(newest.select(KEY), KEY, "left_anti")
    return untouched.unionByName(newest.where("not deleted").select(KEY, *FIELDS))


def all_outcomes(spark: SparkSession, state_root: str) -> DataFrame:
    """Every outcome the record stream has written, across micro-batches."""
    return _committed(spark, state_root, "outcomes", OUTCOME_SCHEMA).drop("batch", "attempt")


def _apply_batch(initial: str, state_root: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not _commits(spark, state_root).where(F.col("batch") == batch_id).isEmpty():
            return
        commit = [F.lit(batch_id).cast("bigint").alias("batch"), F.lit(uuid.uuid4().hex).alias("attempt")]

        def append(rows: DataFrame, name: str) -> None:
            rows.select("*", *commit).write.mode("append").parquet(f"{state_root}/{name}")

        named = batch.select(F.coalesce(KEY, generated_key("seq", state_root)).alias(KEY)).distinct()
        before = staged(current_snapshot(spark, state_root, initial, named), "record_changes")
        replay = replay_changes(before, batch, stage=lambda df: staged(df, "record_changes"), log=state_root)
        after = replay.snapshot.withColumn("deleted", F.lit(False))
        touched = after.join(before.select(KEY).distinct(), KEY, "full")
        append(touched.withColumn("deleted", F.coalesce("deleted", F.lit(True))), "changed")
        append(replay.outcomes, "outcomes")
        append(spark.range(1).select(), "committed")

    return apply


def start_record_changes(
    spark: SparkSession,
    initial: str,
    changes: str,
    state_root: str,
    checkpoint: str,
    trigger: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Apply change requests arriving as Parquet files at ``changes`` to the collection.

    ``initial`` is the starting table; changed records and outcomes go under ``state_root``.
    """
    stream = stream_table(spark, changes, CHANGE_SCHEMA, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _apply_batch(initial, state_root)
    )
    return with_trigger(writer, trigger).start()
