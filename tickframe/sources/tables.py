"""Named tables stored as Parquet under one folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` of a data folder is stored."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def file_source(spark: SparkSession, location: str) -> tuple[str, str | None]:
    """The folder to list for a Parquet table, and a file-name filter if the table is one file.

    Spark's streaming file source lists folders, so a single ``.parquet`` file is read through
    its folder. A large table is itself a folder of that name, with any number of files.
    """
    if not location.endswith(".parquet"):
        return location, None
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isDirectory(path):
        return location, None
    return posixpath.dirname(location), posixpath.basename(location)


def stream_table(spark: SparkSession, location: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (a folder, or one ``.parquet`` file) as a stream of its files."""
    folder, name = file_source(spark, location)
    reader = spark.readStream.schema(schema)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
