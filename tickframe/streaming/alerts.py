"""Trading alerts from a stream of closed bars, each published once to a topic.

The query keeps two EMAs per series as state and compares them at every bar. Its messages go
through Spark's file sink, which commits a micro-batch as a whole: a batch repeated after a
restart replaces what an interrupted attempt wrote, so no alert is lost or published twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tickframe.operators.smoothing import alpha
from tickframe.sources.tables import stream_table
from tickframe.streaming.bars import BAR_SCHEMA
from tickframe.streaming.common import with_trigger

PARTITIONS = 4


def alert_schema(fast: int, slow: int) -> str:
    return f"id string, sectype string, timestamp timestamp_ntz, signal string, last float, ema_{fast} double, ema_{slow} double"


def _signal_step(fast: int, slow: int):
    a, b = alpha(fast), alpha(slow)

    def step(key, frames, state):
        import pandas as pd

        seen, quick, calm = state.get if state.exists else (0, 0.0, 0.0)
        bars = pd.concat(list(frames), ignore_index=True).sort_values("timestamp", kind="stable")
        signals, values = [], []
        for p in bars["last"].astype("float64").tolist():
            before = quick - calm
            quick, calm = p * a + quick * (1.0 - a), p * b + calm * (1.0 - b)
            crossed = "buy" if quick > calm and before <= 0 else "sell" if quick < calm and before >= 0 else None
            signals.append(crossed if seen else None)
            values.append((quick, calm))
            seen += 1
        state.update((seen, quick, calm))
        bars["signal"] = signals
        bars[[f"ema_{fast}", f"ema_{slow}"]] = values
        found = bars[bars["signal"].notna()]
        yield found[["id", "sectype", "timestamp", "signal", "last", f"ema_{fast}", f"ema_{slow}"]]

    return step


def streaming_signals(bars: DataFrame, fast: int = 38, slow: int = 100) -> DataFrame:
    """Bars of a stream at which the fast EMA of their series crosses the slow one."""
    return bars.groupBy("id", "sectype").applyInPandasWithState(
        _signal_step(fast, slow), alert_schema(fast, slow), "seen long, fast double, slow double", "append", GroupStateTimeout.NoTimeout
    )


def as_messages(alerts: DataFrame, topic: str) -> DataFrame:
    """Alerts as rows of a message log, keyed by instrument, with the alert as JSON.

    Offsets rise with the time of the bar; a hash tells apart alerts of the same millisecond.
    """
    offset = F.shiftleft(F.unix_millis(F.col("timestamp").cast("timestamp")), 20) + F.pmod(F.xxhash64("id", "sectype"), F.lit(1 << 20))
    return alerts.select(
        F.col("id").cast("binary").alias("key"),
        F.to_json(F.struct(*alerts.columns)).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64("id"), F.lit(PARTITIONS)).cast("int").alias("partition"),
        offset.alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def start_signal_alerts(
    spark: SparkSession, bars: str, log: str, topic: str, checkpoint: str, fast: int = 38, slow: int = 100, trigger: str | None = None
) -> StreamingQuery:
    """Publish an alert to `topic` of the file-backed `log` for each crossing in the closed `bars`.

    `bars` is where a bar stream writes; how late its ticks may come is set there.
    """
    messages = as_messages(streaming_signals(stream_table(spark, bars, BAR_SCHEMA), fast, slow), topic)
    writer = messages.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start(f"{log.rstrip('/')}/{topic}")


def read_alerts(spark: SparkSession, log: str, topic: str, fast: int = 38, slow: int = 100) -> DataFrame:
    """The alerts that a topic holds."""
    messages = spark.read.parquet(f"{log.rstrip('/')}/{topic}")
    return messages.select(F.from_json(F.col("value").cast("string"), alert_schema(fast, slow)).alias("a")).select("a.*")
