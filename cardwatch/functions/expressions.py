"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Timestamps are ``TIMESTAMP_NTZ`` throughout: the feeds carry
wall-clock times with no zone, and nothing here depends on the session zone.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A transaction time as the feed writes it: 'yyyy-MM-dd HH:mm:ss', nothing more.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# An amount as the feed writes it: digits with an optional decimal comma and one
# or two decimals ('1046,40', '478').
AMOUNT_PATTERN = r"^[0-9]+(,[0-9]{1,2})?\z"

# The business date in a feed file name: the eight digits DDMMYYYY right before
# the extension, as in transactions_01032026.txt or terminals_01032026.xlsx.
FILE_DATE_PATTERN = r"_([0-9]{8})\.[^.]*\z"
FILE_DATE_FORMAT = "ddMMyyyy"

# The fraud report for a day is produced by the run scheduled at 00:13 on the
# next day; report_dt is that moment.
REPORT_DELAY = "INTERVAL '1 00:13:00' DAY TO SECOND"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column) -> Column:
    """Text 'yyyy-MM-dd HH:mm:ss' as TIMESTAMP_NTZ; NULL when it is malformed or names no real time."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def parse_amount(c: str | Column) -> Column:
    """Decimal-comma text as decimal(18,2) ('1046,40' is 1046.40); NULL for anything else."""
    c = _col(c)
    return F.when(
        c.rlike(AMOUNT_PATTERN), F.regexp_replace(c, ",", ".").try_cast("decimal(18,2)")
    )


def file_date(name: str | Column) -> Column:
    """Midnight of the DDMMYYYY date in a feed file name.

    A name without a valid date makes the query fail in any session, so a
    misnamed file can never load under a wrong business date.
    """
    name = _col(name)
    digits = F.regexp_extract(name, FILE_DATE_PATTERN, 1)
    date = F.try_to_timestamp(digits, F.lit(FILE_DATE_FORMAT)).cast("date").cast("timestamp_ntz")
    misnamed = F.raise_error(F.concat(F.lit("no valid date in the file name "), name)).cast("timestamp_ntz")
    return F.when(name.isNotNull(), F.coalesce(date, misnamed))


def change_dt(update_col: str = "update_dt", create_col: str = "create_dt") -> Column:
    """The audit time of a source row: update_dt, or create_dt when the row was never updated."""
    return F.coalesce(F.col(update_col), F.col(create_col))


def changed_since(mark: Column, update_col: str = "update_dt", create_col: str = "create_dt") -> Column:
    """coalesce(update_dt, create_dt) >= mark, written so that Parquet can push it to the scan.

    The bound is inclusive. Rows with both audit columns NULL never qualify.
    """
    upd, crt = F.col(update_col), F.col(create_col)
    return (upd >= mark) | (upd.isNull() & (crt >= mark))


def differs(left: str, right: str, columns: Iterable[str]) -> Column:
    """True when any of the columns differs between two aliased sides; NULL equals only NULL."""
    tests = [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns]
    return reduce(lambda a, b: a | b, tests, F.lit(False))


def strip_trailing_blanks(c: str | Column) -> Column:
    """Card numbers are stored blank-padded in the dimension and bare in the feed."""
    return F.rtrim(_col(c))


def full_name(last: str = "last_name", first: str = "first_name", patronymic: str = "patronymic") -> Column:
    """Last, first and patronymic joined by single blanks, a NULL part printed as empty text.

    Nothing is trimmed, so a missing patronymic leaves a trailing blank.
    """
    parts = [F.coalesce(F.col(c), F.lit("")) for c in (last, first, patronymic)]
    return F.concat_ws(" ", *parts)


def report_time(event: str | Column) -> Column:
    """00:13 on the calendar day after the event, as TIMESTAMP_NTZ; NULL with the event."""
    midnight = _col(event).cast("date").cast("timestamp_ntz")
    return midnight + F.expr(REPORT_DELAY)
