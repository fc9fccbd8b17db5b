"""Small helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` or ``"available-now"`` drains what is there and stops; otherwise a processing interval."""
    if trigger in (None, "available-now"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a drain-and-stop query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
