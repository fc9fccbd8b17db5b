"""Column expressions: parsing raw tick text, event times, buckets and encodings."""

from tickframe.functions.ticks import (
    cast_price,
    epoch_micros,
    event_time,
    finite_price,
    is_finite,
    parse_trading_date,
    time_bucket_start,
    time_of_day,
    valid_time_of_day,
)
from tickframe.functions.columns import normalize_name
from tickframe.functions.encoding import bytes_to_text, missing_fields, text_to_bytes

__all__ = [
    "cast_price",
    "epoch_micros",
    "event_time",
    "finite_price",
    "is_finite",
    "parse_trading_date",
    "time_bucket_start",
    "time_of_day",
    "valid_time_of_day",
    "normalize_name",
    "bytes_to_text",
    "missing_fields",
    "text_to_bytes",
]
