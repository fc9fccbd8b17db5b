"""Tick CSV files: a header line, optional ``#`` comment lines, every column read as text."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators.cleaning import normalize_columns


def scan_tick_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read one or more tick CSV files (any Hadoop-compatible URI: local, HDFS, object store).

    Column names come from the header and are normalised (spaces to ``_``, lower
    case); nothing is inferred, so every column is a string. Each path is read by its own
    header and the results are combined by name, so columns may differ in order, and one
    that a path lacks reads as null. The files of one folder must share a header; another
    one raises an error. Lines starting with ``#`` are skipped; an empty field reads as
    null. CSV cannot push filters into the scan, so keep the projection early.
    """
    if isinstance(paths, str):
        paths = [paths]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [normalize_columns(_read_csv(spark, path)) for path in paths],
    )


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("comment", "#")
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .option("multiLine", False)
        .csv(path)
    )
