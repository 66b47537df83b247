"""Column-expression helpers: number formats, rounding and the local clock."""

from bookpulse.functions.clock import (
    hms_text,
    local_date,
    local_day_start_utc,
    local_seconds_of_day,
    local_text_to_utc,
    local_time_text,
)
from bookpulse.functions.numbers import (
    book_number,
    depth_text,
    plain_number,
    round_half_binary,
    round_to_decimal,
    tape_amount,
    tape_price,
)

__all__ = [
    "book_number",
    "depth_text",
    "hms_text",
    "local_date",
    "local_day_start_utc",
    "local_seconds_of_day",
    "local_text_to_utc",
    "local_time_text",
    "plain_number",
    "round_half_binary",
    "round_to_decimal",
    "tape_amount",
    "tape_price",
]
