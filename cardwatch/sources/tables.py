"""Named input tables stored as Parquet under one folder.

A folder holds ``<name>.parquet`` for each table: the bank's source tables
(``bank_*``), the warehouse dimensions as the last load left them (``dwh_*``),
the watermark table ``load_marks``, and the rows of the pending daily files
(``transaction_files``, ``blacklist_files``, ``terminal_files``), each row
carrying the ``file_name`` it came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "bank_clients",
    "bank_accounts",
    "bank_cards",
    "dwh_clients",
    "dwh_accounts",
    "dwh_cards",
    "dwh_terminals",
    "load_marks",
    "transaction_files",
    "blacklist_files",
    "terminal_files",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; timestamps without zone come back as TIMESTAMP_NTZ."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a feed table (rows of daily files) for parsing.

    The scan is not redistributed: a feed at scale arrives as many files and
    row groups, which already give one task per split, and filters on the
    stored text columns go straight into the Parquet scan.
    """
    return read_table(spark, root, name)
