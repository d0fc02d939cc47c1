"""Column-level helpers: strict text parsing, calendar attributes, metrics."""

from switchyard.functions.calendar import calendar_columns
from switchyard.functions.metrics import mean_of, rate_of
from switchyard.functions.parsing import (
    first_digit_run_int,
    strict_date,
    strict_int,
    strict_timestamp_ntz,
    trimmed_or_null,
)

__all__ = [
    "calendar_columns",
    "first_digit_run_int",
    "mean_of",
    "rate_of",
    "strict_date",
    "strict_int",
    "strict_timestamp_ntz",
    "trimmed_or_null",
]
