"""tickframe: market tick analytics as composable Spark DataFrame jobs.

Raw ticks are cleaned, reduced to each instrument's last price per time bucket and
smoothed with a zero-seeded exponential moving average (EMA). Results are stored,
served as listings and chart series, and exchanged as message streams. A keyed
record collection is maintained with bulk inserts, patches and deletes.

Subpackages:
    functions  column expressions (parsing, bucketing, encoding)
    operators  DataFrame -> DataFrame transformations
    sources    readers and writers (tick CSV, message log, document store, snapshots)
    plans      whole jobs composed from operators, run over a folder of tables
    streaming  Structured Streaming jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
