"""Column expressions: calendar attributes, month strings, key hashes, CSV fields."""

from airshed.functions.calendar import (
    calendar_columns,
    is_weekend,
    measurement_date,
    weekday_name,
    weekday_number,
)
from airshed.functions.hashing import key_md5, timestamp_text
from airshed.functions.months import (
    is_valid_month,
    month_series,
    month_start,
    partition_glob,
    two_digit_month,
)

__all__ = [
    "calendar_columns",
    "is_valid_month",
    "is_weekend",
    "key_md5",
    "measurement_date",
    "month_series",
    "month_start",
    "partition_glob",
    "timestamp_text",
    "two_digit_month",
    "weekday_name",
    "weekday_number",
]
