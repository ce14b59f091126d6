"""Column expressions shared by the loaders, the dimension syncs and the fraud rules."""

from cardwatch.functions.expressions import (
    AMOUNT_PATTERN,
    REPORT_DELAY,
    TIMESTAMP_PATTERN,
    change_dt,
    changed_since,
    differs,
    file_date,
    full_name,
    parse_amount,
    parse_timestamp,
    report_time,
    strip_trailing_blanks,
)

__all__ = [
    "AMOUNT_PATTERN",
    "REPORT_DELAY",
    "TIMESTAMP_PATTERN",
    "change_dt",
    "changed_since",
    "differs",
    "file_date",
    "full_name",
    "parse_amount",
    "parse_timestamp",
    "report_time",
    "strip_trailing_blanks",
]
