"""Versioned table snapshots: each write goes to a new folder, older ones stay readable."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_snapshot(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as a new version of table ``name`` under ``root``; returns its path."""
    path = f"{root.rstrip('/')}/{name}/v={uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read one snapshot version."""
    return spark.read.parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one while nothing was written there.

    Only a missing path counts as empty; unreadable files raise an error.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
