"""The EMA result store: one document per EMA row, keyed by a document id.

Stored as files (Parquet by default, or JSON) written by the executors, or through
any Spark data source such as a document-database connector. Rows are
only ever appended, and a store is replaced by writing a new one elsewhere. Optionally it is
partitioned by trading date, so that time filters prune whole folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tickframe.functions.ticks import ntz_literal, time_bucket_start

#: Kept by the store beside each document; absent ones read as null.
STORE_FIELDS = (StructField("written_at", TimestampType()), StructField("trading_date", DateType()))

DOCUMENT_SCHEMA = StructType(
    [
        StructField("_id", StringType(), True),
        StructField("id", StringType(), True),
        StructField("sectype", StringType(), True),
        StructField("last", DoubleType(), True),
        StructField("ema", DoubleType(), True),
        StructField("timestamp", TimestampNTZType(), True),
    ]
)


def new_document_id() -> F.Column:
    """A fresh random 24-hex-digit document id."""
    return F.substring(F.regexp_replace(F.expr("uuid()"), "-", ""), 1, 24)


def as_documents(rows: DataFrame) -> DataFrame:
    """EMA rows in the stored shape; a supplied ``_id`` is kept, otherwise one is made."""
    doc_id = F.col("_id") if "_id" in rows.columns else new_document_id()
    return rows.select(
        doc_id.alias("_id"),
        F.col("id"),
        F.col("sectype"),
        F.col("last").cast("double").alias("last"),
        F.col("ema").cast("double").alias("ema"),
        F.col("timestamp"),
    )


def sink_documents(
    rows: DataFrame,
    location: str,
    fmt: str = "parquet",
    partition_by_date: bool = False,
    options: dict[str, str] | None = None,
) -> None:
    """Write EMA rows to the store from the executors; nothing passes through the driver.

    Zero rows succeed and leave a valid, empty store.
    """
    docs = as_documents(rows).withColumn("written_at", F.current_timestamp())
    if partition_by_date:
        docs = docs.withColumn("trading_date", F.to_date("timestamp"))
    writer = docs.write.mode("append").format(fmt).options(**(options or {}))
    if partition_by_date:
        writer = writer.partitionBy("trading_date")
    writer.save(location)


def scan_writes(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    since: dt.datetime | None = None,
) -> DataFrame:
    """Stored documents with the time they were written at, optionally from a bar time on.

    In a store partitioned by date, ``since`` skips the folders of earlier days.
    """
    schema = StructType([*DOCUMENT_SCHEMA.fields, *STORE_FIELDS])
    rows = spark.read.format(fmt).schema(schema).options(**(options or {})).load(location)
    if since is not None:
        day = F.col("trading_date")
        rows = rows.where((F.col("timestamp") >= ntz_literal(since)) & (day.isNull() | (day >= F.lit(since.date()))))
    return rows.select(*DOCUMENT_SCHEMA.names, "written_at")


def scan_documents(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    since: dt.datetime | None = None,
) -> DataFrame:
    """Read every stored document with the declared schema, optionally from a bar time on.

    A field absent from a document reads as null.
    """
    return scan_writes(spark, location, fmt, options, since).drop("written_at")


def scan_bars(
    spark: SparkSession,
    location: str,
    width_seconds: int,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    since: dt.datetime | None = None,
) -> DataFrame:
    """One document per series and bucket: the one written last.

    An update that recomputes a bar appends a new document; this is how readers see the
    store with the older one replaced.
    """
    bucket = time_bucket_start(F.col("timestamp"), width_seconds).alias("bucket")
    newest = F.max_by(F.struct(*DOCUMENT_SCHEMA.names), F.struct("written_at", "timestamp", "_id")).alias("bar")
    writes = scan_writes(spark, location, fmt, options, since)
    return writes.groupBy("id", "sectype", bucket).agg(newest).select("bar.*")
