"""Intermediate tables in the cluster's shared folder, so that no result depends on one executor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.workspace import run_folder


#: Up to this many short rows (a few dozen MB) may be broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


#: Rows with whole texts go to Python in batches of this many at most, a few megabytes each.
BATCH_ROWS = 2000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def staged(df: DataFrame, codec: str = "zstd") -> DataFrame:
    """Write the rows once to a fresh folder under the checkpoint folder and read them from there."""
    spark = df.sparkSession
    path, usual = run_folder(spark, "llm"), spark.conf.get(_BATCH_SETTING)
    if not 0 < int(usual) <= BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, str(BATCH_ROWS))
    try:
        df.write.option("compression", codec).parquet(path)
    finally:
        spark.conf.set(_BATCH_SETTING, usual)
    return spark.read.schema(df.schema).parquet(path)


def joinable(df: DataFrame) -> DataFrame:
    """Short rows (ids or hashes), staged, and marked for a broadcast only if they are few."""
    rows = staged(df)
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
