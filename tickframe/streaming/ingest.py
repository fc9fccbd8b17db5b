"""Streaming ingestion: subscribe to a topic, decode, append to files exactly once.

Further arguments of the start functions (``reading``) are those of ``scan_message_stream``:
the source's format and options, where to start, and limits.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickframe.operators.messages import decode_messages
from tickframe.sources.message_log import scan_message_stream
from tickframe.streaming.common import with_trigger


def start_raw_capture(
    spark: SparkSession,
    source: str,
    topic: str,
    sink: str,
    checkpoint: str,
    trigger: str | None = None,
    **reading,
) -> StreamingQuery:
    """Append one topic's messages, all seven source columns unchanged, to Parquet files."""
    stream = scan_message_stream(spark, source, topic, positions=f"{checkpoint}_start", **reading)
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start(sink)


def start_ingest(
    spark: SparkSession,
    source: str,
    topic: str,
    sink: str,
    checkpoint: str,
    trigger: str | None = None,
    sink_format: str = "parquet",
    **reading,
) -> StreamingQuery:
    """Subscribe to ``topic``, decode key and value to text and
    append (key, value, topic, partition, offset, timestamp) to ``sink``.

    The file sink and the checkpoint together make each message land exactly once,
    across stops and restarts. Stop the returned query to end a continuous run.
    """
    stream = scan_message_stream(spark, source, topic, positions=f"{checkpoint}_start", **reading)
    writer = (
        decode_messages(stream)
        .writeStream.format(sink_format)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start(sink)
