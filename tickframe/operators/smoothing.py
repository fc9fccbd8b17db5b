"""Exponential moving averages over per-series price sequences.

The recurrence ``e0 = seed (0)``, ``ei = pi*a + e(i-1)*(1-a)``, ``a = 2/(span+1)`` is
sequential within a series and Spark has no built-in recursive window function.
The plan therefore is: hash-partition by series key (one shuffle), sort within
partitions by key and time (spillable), then one ``mapInPandas`` pass walks each
partition's Arrow batches in order, carrying the key and EMA state across batch
edges. Memory stays at one Arrow batch whatever a series' length; time is linear.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tickframe.operators.cleaning import SERIES_KEYS
from tickframe.workspace import staged

DEFAULT_SPAN = 38


def alpha(span: int) -> float:
    """Smoothing factor of a span: 2 / (span + 1)."""
    return 2.0 / (span + 1)


def _ema_walker(key_cols, price_col, seed_col, names, alphas, previous, position=None):
    """Build the per-partition function; a closure so workers need not import this package."""

    def walk(batches):
        import math

        import pandas as pd

        betas = [1.0 - a for a in alphas]
        width = len(alphas)
        have_key = False
        carry_key = None
        count = 0
        state = [0.0] * width
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                for name in names:
                    pdf[name] = pd.Series([], dtype="float64")
                    if previous:
                        pdf[f"prev_{name}"] = pd.Series([], dtype="float64")
                if position:
                    pdf[position] = pd.Series([], dtype="int64")
                yield pdf
                continue
            key_lists = [
                pdf[k].astype(object).where(pdf[k].notna(), None).tolist() for k in key_cols
            ]
            keys = list(zip(*key_lists))
            prices = pdf[price_col].astype("float64").tolist()
            seeds = pdf[seed_col].astype("float64").tolist() if seed_col else None
            outs = [[0.0] * n for _ in range(width)]
            prevs = [[None] * n for _ in range(width)] if previous else None
            positions = [0] * n
            for i in range(n):
                k = keys[i]
                first = not have_key or k != carry_key
                if first:
                    have_key = True
                    carry_key = k
                    count = 0
                    s0 = 0.0
                    if seeds is not None and not math.isnan(seeds[i]):
                        s0 = seeds[i]
                    state = [s0] * width
                count += 1
                positions[i] = count
                p = prices[i]
                for j in range(width):
                    if previous and not first:
                        prevs[j][i] = state[j]
                    e = p * alphas[j] + state[j] * betas[j]
                    state[j] = e
                    outs[j][i] = e
            for j, name in enumerate(names):
                pdf[name] = outs[j]
                if previous:
                    pdf[f"prev_{name}"] = pd.Series(prevs[j], dtype="float64")
            if position:
                pdf[position] = positions
            yield pdf

    return walk


def ema(
    df: DataFrame,
    spans: Sequence[int] = (DEFAULT_SPAN,),
    keys: Sequence[str] = SERIES_KEYS,
    order: Sequence[str] = ("timestamp",),
    price: str = "last",
    seed: str | None = None,
    names: Sequence[str] | None = None,
    previous: bool = False,
    position: str | None = None,
    chunk=None,
) -> DataFrame:
    """Add one EMA column per span, computed per series in ``order``.

    ``seed`` optionally names a double column holding the state to start a series
    from (read on the series' first row; null means 0). Prices must be finite and
    non-null. Column names default to ``ema`` for one span and ``ema_<span>`` for
    several. With ``previous``, each EMA column also gets ``prev_<name>``: its value
    at the series' previous row (null on the first), so comparisons with the prior
    bar need no second shuffle. ``position`` names an optional output column with
    each row's 1-based place in its series. Null keys form their own series; no
    reset between days, no gap fill.

    ``chunk`` (a column expression that never decreases along ``order``, e.g. the
    day) splits each series so that no task has to walk a whole series: see
    ``chunked_ema``.
    """
    if chunk is not None:
        if previous or position:
            raise ValueError("previous values and positions come from the sequential walk only")
        return chunked_ema(df, chunk, spans, keys, order, price, seed, names)
    spans = list(spans)
    if names is None:
        names = ["ema"] if len(spans) == 1 else [f"ema_{s}" for s in spans]
    names = list(names)
    added = []
    for n in names:
        added.append(StructField(n, DoubleType(), True))
        if previous:
            added.append(StructField(f"prev_{n}", DoubleType(), True))
    if position:
        added.append(StructField(position, LongType(), True))
    schema = StructType(list(df.schema.fields) + added)
    walk = _ema_walker(list(keys), price, seed, names, [alpha(s) for s in spans], previous, position)
    ordered = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return ordered.mapInPandas(walk, schema)


def bar_ema(bars: DataFrame, span: int = DEFAULT_SPAN, chunk: Column | None = None) -> DataFrame:
    """EMA rows of bars: id, sectype, last, ema, timestamp (bucket column dropped).

    A series has at most one bar per bucket, so one task walks it comfortably; pass
    ``chunk`` (e.g. ``F.to_date("timestamp")``) for histories of many years.
    """
    return ema(bars.select("id", "sectype", "last", "timestamp"), spans=(span,), chunk=chunk).select(
        "id", "sectype", "last", "ema", "timestamp"
    )


def continued_ema(bars: DataFrame, state: DataFrame, span: int = DEFAULT_SPAN) -> DataFrame:
    """EMA rows of new bars, each series starting from its ``seed`` in ``state``, or from 0.

    ``state`` holds at most one row per series.
    """
    seeds = state.select(F.col("id").alias("s_id"), F.col("sectype").alias("s_sectype"), "seed")
    same_series = F.col("id").eqNullSafe(F.col("s_id")) & F.col("sectype").eqNullSafe(F.col("s_sectype"))
    seeded = bars.select("id", "sectype", "last", "timestamp").join(seeds, same_series, "left")
    return ema(seeded.drop("s_id", "s_sectype"), spans=(span,), seed="seed").select(
        "id", "sectype", "last", "ema", "timestamp"
    )


def multi_span_ema(bars: DataFrame, spans: Sequence[int] = (38, 100), previous: bool = False) -> DataFrame:
    """Several EMAs side by side over the same bars: id, sectype, last, timestamp, ema_<span>...

    With ``previous``, also ``prev_ema_<span>``: the value at the series' previous bar.
    """
    out = ema(bars.select("id", "sectype", "last", "timestamp"), spans=spans, previous=previous)
    cols = [f"ema_{s}" for s in spans]
    if previous:
        cols += [f"prev_ema_{s}" for s in spans]
    return out.select("id", "sectype", "last", "timestamp", *cols)


def crossing(fast: str, slow: str) -> Column:
    """'buy' or 'sell' where the fast EMA crosses the slow one at this bar, else null."""
    prev_fast, prev_slow = F.col(f"prev_{fast}"), F.col(f"prev_{slow}")
    return (
        F.when((F.col(fast) > F.col(slow)) & (prev_fast <= prev_slow), F.lit("buy"))
        .when((F.col(fast) < F.col(slow)) & (prev_fast >= prev_slow), F.lit("sell"))
    )


def crossover_signals(emas: DataFrame, fast: str = "ema_38", slow: str = "ema_100", keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Bars where the fast EMA crosses the slow one, compared with the series' previous bar.

    'buy' when fast > slow now and fast <= slow before; 'sell' when fast < slow now
    and fast >= slow before. A series' first bar never signals. Expects the
    ``prev_`` columns of ``multi_span_ema(..., previous=True)``; a plain projection
    and filter, with no shuffle of its own.
    """
    return (
        emas.withColumn("signal", crossing(fast, slow))
        .filter(F.col("signal").isNotNull())
        .select(*keys, "timestamp", "signal", "last", fast, slow)
    )


def latest_per_series(emas: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Each series' most recent row (last, ema, timestamp) and its number of rows, as ``bars``.

    A partial-plus-final aggregate: a hot series costs no more than any other.
    """
    newest = F.max_by(F.struct("last", "ema", "timestamp"), F.col("timestamp")).alias("r")
    return emas.groupBy(*keys).agg(newest, F.count(F.lit(1)).alias("bars")).select(
        *keys, "r.last", "r.ema", "r.timestamp", "bars"
    )


def _carry_walker(key_cols, names, decays):
    """Per series, walk chunk summaries in order and emit the EMA state entering each chunk."""

    def walk(batches):
        import math

        have_key = False
        carry_key = None
        state = [0.0] * len(names)
        for pdf in batches:
            key_lists = [pdf[k].astype(object).where(pdf[k].notna(), None).tolist() for k in key_cols]
            keys = list(zip(*key_lists))
            lasts = [pdf[f"_last_{n}"].astype("float64").tolist() for n in names]
            sizes = pdf["_size"].astype("float64").tolist()
            seeds = pdf["_seed"].astype("float64").tolist()
            carries = [[0.0] * len(pdf) for _ in names]
            for i, k in enumerate(keys):
                if not have_key or k != carry_key:
                    have_key = True
                    carry_key = k
                    s0 = 0.0 if math.isnan(seeds[i]) else seeds[i]
                    state = [s0] * len(names)
                for j in range(len(names)):
                    carries[j][i] = state[j]
                    state[j] = lasts[j][i] + decays[j] ** sizes[i] * state[j]
            out = pdf[[*key_cols, "_chunk"]].copy()
            for j, n in enumerate(names):
                out[f"_carry_{n}"] = carries[j]
            yield out

    return walk


def chunked_ema(
    df: DataFrame,
    chunk: Column | str,
    spans: Sequence[int] = (DEFAULT_SPAN,),
    keys: Sequence[str] = SERIES_KEYS,
    order: Sequence[str] = ("timestamp",),
    price: str = "last",
    seed: str | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """The EMA of ``ema`` computed in parallel pieces, for series too long for one task.

    The recurrence is linear, so with ``d = 1 - a`` the value at the k-th row of a
    chunk is ``local_k + d**k * carry``, where ``local`` is the chunk's own EMA
    started from 0 and ``carry`` the state entering the chunk. Three steps:

    1. every (series, chunk) is walked on its own, giving ``local`` and ``k``;
    2. each chunk is summarised by its last ``local`` and its size (an aggregate),
       and one pass per series over those small summaries gives each ``carry``;
    3. the carries are joined back on (series, chunk).

    A hot series is thus spread over as many tasks as it has chunks. Results equal
    the sequential walk to within rounding (relative 1e-15).
    """
    spans = list(spans)
    if names is None:
        names = ["ema"] if len(spans) == 1 else [f"ema_{s}" for s in spans]
    names = list(names)
    keys = list(keys)
    chunk_col = F.col(chunk) if isinstance(chunk, str) else chunk
    pieces = [*keys, "_chunk"]
    local_names = [f"_local_{n}" for n in names]
    base = df.withColumn("_chunk", chunk_col)
    # Read twice below: written once, so that the rows are walked once.
    local = staged(ema(base, spans=spans, keys=pieces, order=order, price=price, names=local_names, position="_k"), "ema")

    seed_value = F.first(F.col(seed), ignorenulls=True) if seed else F.lit(None).cast("double")
    summary = local.groupBy(*pieces).agg(
        *[F.max_by(F.col(ln), F.col("_k")).alias(f"_last_{n}") for ln, n in zip(local_names, names)],
        F.max("_k").alias("_size"),
        seed_value.cast("double").alias("_seed"),
    )
    carry_schema = StructType(
        [f for f in summary.schema.fields if f.name in pieces]
        + [StructField(f"_carry_{n}", DoubleType(), True) for n in names]
    )
    carries = (
        summary.repartition(*keys)
        .sortWithinPartitions(*keys, F.col("_chunk").asc_nulls_first())
        .mapInPandas(_carry_walker(keys, names, [1.0 - alpha(s) for s in spans]), carry_schema)
    )
    cond = [local[c].eqNullSafe(carries[c]) for c in pieces]
    joined = local.join(carries, cond, "inner").select(
        local["*"], *[carries[f"_carry_{n}"] for n in names]
    )
    for span, n in zip(spans, names):
        d = F.lit(1.0 - alpha(span))
        joined = joined.withColumn(n, F.col(f"_local_{n}") + F.pow(d, F.col("_k")) * F.col(f"_carry_{n}"))
    return joined.drop("_chunk", "_k", *local_names, *[f"_carry_{n}" for n in names])


def signal_trades(signals: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Pair each buy signal with the series' next signal when that is a sell.

    One row per closed trade: keys, bought_at, buy_price, sold_at, sell_price and
    trade_return (sell / buy - 1, null for a zero buy price). The next signal comes
    from a window per series over the signals alone, which are far fewer than bars.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy("timestamp")
    paired = (
        signals.withColumn("next_signal", F.lead("signal").over(w))
        .withColumn("sold_at", F.lead("timestamp").over(w))
        .withColumn("sell_price", F.lead("last").over(w))
    )
    trades = paired.where((F.col("signal") == "buy") & (F.col("next_signal") == "sell"))
    return trades.select(
        *keys,
        F.col("timestamp").alias("bought_at"),
        F.col("last").alias("buy_price"),
        "sold_at",
        "sell_price",
        (F.try_divide(F.col("sell_price").cast("double"), F.col("last").cast("double")) - F.lit(1.0)).alias(
            "trade_return"
        ),
    )
