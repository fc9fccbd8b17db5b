"""A topic-partitioned message log: Kafka, or a file-backed log with the same columns.

The file-backed log keeps each topic's messages as Parquet files with the broker
columns (key and value bytes, topic, partition, offset, timestamp, timestampType).
It reads as a batch or as a stream through Spark's file source, so jobs run and are
tested without a broker. With ``fmt="kafka"`` the same calls use Spark's Kafka
source and sink, which need the Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tickframe.sources.snapshots import read_if_written
from tickframe.sources.tables import file_source

LOG_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)


def read_log(
    spark: SparkSession,
    location: str,
    topic: str | None = None,
    fmt: str = "files",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The log as a batch, optionally restricted to one topic (all seven columns).

    ``options`` go to the Kafka source, for example its security settings.
    """
    if fmt == "kafka":
        reader = spark.read.format("kafka").options(**(options or {})).option("kafka.bootstrap.servers", location)
        reader = reader.option("subscribe" if topic else "subscribePattern", topic or ".*")
        return reader.option("startingOffsets", "earliest").load()
    folder, name = file_source(spark, location)
    reader = spark.read.schema(LOG_SCHEMA)
    if name:
        reader = reader.option("pathGlobFilter", name)
    df = reader.parquet(folder)
    return df if topic is None else df.where(F.col("topic") == topic)


def kafka_stream_options(
    servers: str,
    topic: str,
    starting: str = "earliest",
    max_per_trigger: int | None = None,
    min_partitions: int | None = None,
    options: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options of Spark's Kafka source for one topic; ``options`` adds others."""
    limits = {"maxOffsetsPerTrigger": max_per_trigger, "minPartitions": min_partitions}
    return {
        **(options or {}),
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting,
        **{name: str(value) for name, value in limits.items() if value},
    }


def scan_message_stream(
    spark: SparkSession,
    location: str,
    topic: str,
    fmt: str = "files",
    starting: str = "earliest",
    max_per_trigger: int | None = None,
    min_partitions: int | None = None,
    options: dict[str, str] | None = None,
    positions: str | None = None,
) -> DataFrame:
    """Subscribe to one topic as an unbounded stream with the source's seven columns.

    ``starting`` is ``earliest`` or ``latest``; ``max_per_trigger`` limits the rate
    (offsets for Kafka, files for the file-backed log). ``min_partitions`` asks Kafka to
    split topic partitions into more Spark partitions, and ``options`` go to its source.
    Started at ``latest``, the file-backed log records at ``positions`` where each
    partition ended, so that a restart goes on from the same place.
    """
    if fmt == "kafka":
        chosen = kafka_stream_options(location, topic, starting, max_per_trigger, min_partitions, options)
        return spark.readStream.format("kafka").options(**chosen).load()
    folder, name = file_source(spark, location)
    reader = spark.readStream.schema(LOG_SCHEMA)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    stream = reader.parquet(folder).where(F.col("topic") == topic)
    if starting == "earliest":
        return stream
    if starting != "latest" or not positions:
        raise ValueError("start at 'earliest', or at 'latest' with a place to record positions")
    ends = _recorded_ends(spark, location, topic, positions)
    later = F.col("offset") > F.coalesce("end", F.lit(-1))
    return stream.join(ends, "partition", "left").where(later).select(*LOG_SCHEMA.names)


def _recorded_ends(spark: SparkSession, location: str, topic: str, positions: str) -> DataFrame:
    """The greatest offset of each partition when a stream was first started.

    The record has a row for no partition, so that one of an empty log differs from none.
    """
    schema = "partition int, end bigint"
    if read_if_written(spark, positions, schema).isEmpty():
        ends = read_log(spark, location, topic).groupBy("partition").agg(F.max("offset").alias("end"))
        ends.unionByName(spark.createDataFrame([(-1, -1)], schema)).write.mode("append").parquet(positions)
    return read_if_written(spark, positions, schema)


def publish(
    messages: DataFrame,
    location: str,
    topic: str,
    fmt: str = "files",
    partitions: int = 4,
    order_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Publish (key, value) text rows to ``topic`` in one batch, from the executors.

    Equal non-null keys land in one partition (a hash of the key, like Kafka's
    default partitioner); keyless messages spread by value. Each topic partition
    is its own folder, so a reader of one partition skips the rest. With
    ``order_by``, the messages of each partition take offsets in that order.
    Publishing twice appends everything twice. ``options`` go to the Kafka sink.
    """
    if fmt == "kafka":
        (
            in_key_order(messages, order_by)
            .write.format("kafka")
            .options(**(options or {}))
            .option("kafka.bootstrap.servers", location)
            .option("topic", topic)
            .save()
        )
        return
    target = f"{location.rstrip('/')}/{topic}"
    base = _next_offset(messages.sparkSession, target)
    rows = messages.orderBy(*order_by) if order_by else messages
    by_key = F.pmod(F.xxhash64(F.col("key")), F.lit(partitions))
    by_value = F.pmod(F.xxhash64(F.col("value")), F.lit(partitions))
    out = rows.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.when(F.col("key").isNotNull(), by_key).otherwise(by_value).cast("int").alias("partition"),
        (F.lit(base) + F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(1).alias("timestampType"),
    )
    out.write.mode("append").partitionBy("partition").parquet(target)


def in_key_order(messages: DataFrame, order_by: list[str] | None) -> DataFrame:
    """Key and value text for a broker; one task sends all messages of a key, in order."""
    if order_by:
        messages = messages.repartition(F.coalesce("key", "value")).sortWithinPartitions(*order_by)
    return messages.select(F.col("key").cast("string"), F.col("value").cast("string"))


def _next_offset(spark: SparkSession, target: str) -> int:
    """One past the greatest offset already in a file-backed topic (0 when empty)."""
    top = read_if_written(spark, target, LOG_SCHEMA).agg(F.max("offset")).first()[0]
    return 0 if top is None else int(top) + 1
