"""Text, byte and validation helpers shared by messages and records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bytes_to_text(c) -> Column:
    """UTF-8 bytes as text; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def text_to_bytes(c) -> Column:
    """Text as UTF-8 bytes; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("binary")


def missing_fields(fields: Sequence[str]) -> Column:
    """Names of the given columns that are null in a row, in the given order."""
    return F.array_compact(
        F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in fields])
    ).cast("array<string>")
