"""Column expressions shared by the operators: strict timestamp parsing, day
differences, calendar buckets and 0/1 flags. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from orderlens.functions.columns import (
    DAY_MICROS,
    days_between,
    flag,
    micros_between,
    parse_timestamp,
    period_start,
    rounded_days,
    to_decimal2,
    total_micros,
    to_whole_int,
    unreadable_timestamp,
)

__all__ = [
    "DAY_MICROS",
    "days_between",
    "flag",
    "micros_between",
    "parse_timestamp",
    "period_start",
    "rounded_days",
    "to_decimal2",
    "total_micros",
    "to_whole_int",
    "unreadable_timestamp",
]
