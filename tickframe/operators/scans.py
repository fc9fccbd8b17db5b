"""Running "last known value" per key in sequence order, split so no key needs one task.

Replaying a change log needs, for every request, the most recent non-null value
of some column among the *earlier* requests of the same key. A window partitioned
by key alone would put a hot key's whole history into one task. Instead the
sequence is cut into fixed-width blocks:

1. inside each (key, block), a running window gives the last value before the row;
2. each (key, block) is summarised by its own last value (a partial aggregate);
3. a window over those small summaries carries the last value into later blocks;
4. the carry is joined back on (key, block) and used where the block had none yet.

Every task then holds at most one block of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def last_before(
    df: DataFrame,
    key: str,
    order: str,
    cols: Sequence[str],
    suffix: str = "_before",
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``<col><suffix>``: the last non-null ``col`` among earlier rows of the same key.

    ``order`` must be an integer column, unique within a key. Rows with a null key
    get nulls.
    """
    blk = "_scan_block"
    d = df.withColumn(blk, F.floor(F.col(order) / F.lit(block)).cast("bigint"))
    inside = Window.partitionBy(key, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    for c in cols:
        d = d.withColumn(f"_in_{c}", F.last(c, ignorenulls=True).over(inside))
    summary = d.groupBy(key, blk).agg(
        *[
            F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_bl_{c}")
            for c in cols
        ]
    )
    across = Window.partitionBy(key).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        F.col(key).alias("_carry_key"),
        F.col(blk).alias("_carry_block"),
        *[F.last(f"_bl_{c}", ignorenulls=True).over(across).alias(f"_cy_{c}") for c in cols],
    )
    joined = d.join(
        carry,
        (d[key] == carry["_carry_key"]) & (d[blk] == carry["_carry_block"]),
        "left",
    )
    for c in cols:
        joined = joined.withColumn(f"{c}{suffix}", F.coalesce(F.col(f"_in_{c}"), F.col(f"_cy_{c}")))
    drop = [blk, "_carry_key", "_carry_block"] + [f"_in_{c}" for c in cols] + [f"_cy_{c}" for c in cols]
    return joined.drop(*drop)


def total_before(df: DataFrame, key: str, order: str, col: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``<col>_before``: the sum of ``col`` over earlier rows of the same key (0 for none)."""
    d = df.withColumn("_scan_block", F.floor(F.col(order) / F.lit(block)).cast("bigint"))
    inside = Window.partitionBy(key, "_scan_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(key).orderBy("_scan_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = d.groupBy(key, "_scan_block").agg(F.sum(col).alias("_sum"))
    carry = sums.select(key, "_scan_block", F.sum("_sum").over(across).alias("_carry"))
    joined = d.withColumn("_inside", F.sum(col).over(inside)).join(carry, [key, "_scan_block"])
    total = F.coalesce("_inside", F.lit(0)) + F.coalesce("_carry", F.lit(0))
    return joined.withColumn(f"{col}_before", total).drop("_scan_block", "_inside", "_carry")


def last_value(
    df: DataFrame,
    key: str,
    order: str,
    cols: Sequence[str],
    suffix: str = "_last",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Per key, the last non-null value of each column in ``order`` (a partial aggregate).

    ``extra`` adds further aggregate expressions to the same grouping.
    """
    return df.groupBy(key).agg(
        *[
            F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"{c}{suffix}")
            for c in cols
        ],
        *extra,
    )
