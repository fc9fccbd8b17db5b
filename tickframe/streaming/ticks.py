"""Streaming tick parsing: payloads to clean ticks, with a quarantine for the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickframe.operators.messages import POSITION, classify_tick_messages, rejected_messages, usable_ticks
from tickframe.sources.message_log import scan_message_stream
from tickframe.streaming.common import with_trigger


def _write_batch(ticks_sink: str, quarantine_sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A batch replayed after a restart is appended again; ``read_batches`` keeps each
        # message once.
        batch.persist()
        try:
            usable_ticks(batch).write.mode("append").parquet(f"{ticks_sink}/batch={batch_id}")
            rejected_messages(batch).write.mode("append").parquet(f"{quarantine_sink}/batch={batch_id}")
        finally:
            batch.unpersist()

    return write


def start_parse_ticks(
    spark: SparkSession,
    source: str,
    topic: str,
    ticks_sink: str,
    quarantine_sink: str,
    checkpoint: str,
    trigger: str | None = None,
    **reading,
) -> StreamingQuery:
    """Parse the topic's payloads into clean ticks continuously.

    Usable ticks (topic, partition, offset, id, sectype, last, timestamp) go to
    ``ticks_sink``; the rest, with position, payload and reason, to
    ``quarantine_sink``. Both are folders of per-batch Parquet output.
    ``reading`` holds further arguments of ``scan_message_stream``.
    """
    stream = scan_message_stream(spark, source, topic, positions=f"{checkpoint}_start", **reading)
    classified = classify_tick_messages(stream, topic)
    writer = classified.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _write_batch(ticks_sink, quarantine_sink)
    )
    return with_trigger(writer, trigger).start()


def read_batches(spark: SparkSession, sink: str) -> DataFrame:
    """Every message a per-batch sink holds, once, without the batch column."""
    return spark.read.parquet(sink).drop("batch").dropDuplicates(POSITION)
