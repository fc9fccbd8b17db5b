"""From raw tick rows to typed, timed ticks, and an account of every rejected row.

Raw ticks arrive as text columns named after the feed's header. Cleaning never
shuffles: every step is a projection or a filter that Catalyst fuses into the scan
(filters on raw columns are pushed into Parquet readers).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.columns import normalize_name
from tickframe.functions.ticks import (
    event_time,
    finite_price,
    is_finite,
    parse_trading_date,
    time_bucket_start,
    valid_time_of_day,
)

TICK_COLUMNS = ("id", "sectype", "last", "trading_time", "trading_date")
SERIES_KEYS = ("id", "sectype")

# Rejection reasons, in the order the checks are applied.
INCOMPLETE = "incomplete"
BAD_PRICE = "bad_price"
BAD_DATE = "bad_date"
BAD_TIME = "bad_time"
KEPT = "kept"


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column: spaces become underscores, then lower-case."""
    return df.toDF(*[normalize_name(c) for c in df.columns])


def project_ticks(df: DataFrame) -> DataFrame:
    """Keep id, sectype, last, trading_time, trading_date in that order.

    A missing column raises an AnalysisException rather than becoming null.
    """
    return df.select(*[F.col(f"`{c}`") for c in TICK_COLUMNS])


def drop_incomplete_ticks(df: DataFrame) -> DataFrame:
    """Drop rows lacking a price, trading time or trading date; blanks count as present."""
    return df.filter(
        F.col("last").isNotNull()
        & F.col("trading_time").isNotNull()
        & F.col("trading_date").isNotNull()
    )


def with_parsed(df: DataFrame, keep: list[str], **parsed: Column) -> DataFrame:
    """Keep ``keep`` and add the ``parsed`` columns, each evaluated once per row.

    The parsed values are produced by a one-row generator (``inline`` of a
    one-element array of structs). Later filters on them cannot be pushed beneath
    a generator, so a text is parsed once rather than once per check.
    """
    one = F.struct(*[c.alias(name) for name, c in parsed.items()])
    return df.select(*keep, F.inline(F.array(one)))


def rejection_reason(
    last: Column, trading_time: Column, trading_date: Column
) -> Column:
    """First failing check of a raw tick, or null when it can be used.

    Order: incomplete (a needed field is null), bad_price (not a finite float32),
    bad_date (not a real dd-MM-yyyy day), bad_time (not HH:mm:ss[.fff]).
    """
    return (
        F.when(last.isNull() | trading_time.isNull() | trading_date.isNull(), F.lit(INCOMPLETE))
        .when(~is_finite(finite_price(last)), F.lit(BAD_PRICE))
        .when(parse_trading_date(trading_date).isNull(), F.lit(BAD_DATE))
        .when(~valid_time_of_day(trading_time), F.lit(BAD_TIME))
    )


def clean_ticks(raw: DataFrame) -> DataFrame:
    """Typed ticks: id, sectype (as given), last float32, trading_time text, trading_date date.

    Drops rows with a missing price, time or date, a price that is not a finite
    float32 number, or a date that is not a real dd-MM-yyyy day. Repeats are kept.
    """
    rows = drop_incomplete_ticks(project_ticks(normalize_columns(raw)))
    typed = with_parsed(
        rows,
        ["id", "sectype", "trading_time"],
        last=finite_price("last"),
        trading_date=parse_trading_date("trading_date"),
    )
    return typed.filter(is_finite("last") & F.col("trading_date").isNotNull()).select(*TICK_COLUMNS)


def with_time_bucket(timed: DataFrame, width_seconds: int = 300) -> DataFrame:
    """Add ``bucket_start``: epoch second of the bucket holding each tick's timestamp."""
    return timed.withColumn("bucket_start", time_bucket_start("timestamp", width_seconds))


def timed_ticks(raw: DataFrame, **more: Column) -> DataFrame:
    """Raw feed rows to usable ticks: id, sectype, last, timestamp.

    ``more`` adds columns computed from the raw row, before ``last``. Each text is parsed
    once; the checks then read the parsed values.
    """
    added = [c.alias(name) for name, c in more.items()]
    rows = drop_incomplete_ticks(normalize_columns(raw).select(*TICK_COLUMNS, *added))
    day = parse_trading_date("trading_date")
    typed = with_parsed(
        rows,
        ["id", "sectype", *more],
        last=finite_price("last"),
        timestamp=event_time(day, F.col("trading_time")),
    )
    return typed.filter(is_finite("last") & F.col("timestamp").isNotNull())


def classify_ticks(raw: DataFrame) -> DataFrame:
    """Every raw row with its five texts, parsed ``price`` and ``timestamp``, and ``reason``.

    ``reason`` is null for a usable tick. One pass over the raw feed serves both
    the clean ticks (``reason`` null) and the quarantine (the rest), which is
    what a job writing both outputs should stage once.
    """
    rows = project_ticks(normalize_columns(raw))
    day = parse_trading_date("trading_date")
    reason = rejection_reason(F.col("last"), F.col("trading_time"), F.col("trading_date"))
    return with_parsed(
        rows,
        list(TICK_COLUMNS),
        price=finite_price("last"),
        timestamp=event_time(day, F.col("trading_time")),
        reason=reason,
    )


def quarantine_ticks(raw: DataFrame) -> DataFrame:
    """Every raw row the EMA job cannot use, with its five raw texts and first failing reason."""
    rows = project_ticks(normalize_columns(raw))
    reason = rejection_reason(F.col("last"), F.col("trading_time"), F.col("trading_date"))
    return with_parsed(rows, list(TICK_COLUMNS), reason=reason).filter(F.col("reason").isNotNull())


def tick_quality_report(raw: DataFrame) -> DataFrame:
    """Count raw rows per outcome: 'kept' or the first rejection reason.

    One partial-plus-final aggregate over a handful of groups; the hot instrument
    never matters because the grouping key is the status.
    """
    rows = project_ticks(normalize_columns(raw))
    status = F.coalesce(
        rejection_reason(F.col("last"), F.col("trading_time"), F.col("trading_date")),
        F.lit(KEPT),
    )
    return rows.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("rows"))
