"""Dated feed files in a folder: listing them and reading the ';'-separated transaction files.

Feeds name their files ``<prefix>_DDMMYYYY.<ext>``; the date is the business
date. Folders are read without recursion, by a glob on the file name, and every
row carries the name of the file it came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions import file_date
from cardwatch.schemas import TRANSACTION_FILE_SCHEMA

TRANSACTION_GLOB = "transactions_*.txt"
BLACKLIST_GLOB = "passport_blacklist_*.xlsx"
TERMINAL_GLOB = "terminals_*.xlsx"


# Fields are never quoted: a quote character is part of its field.
CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "enforceSchema": "true",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "quote": "",
    "recursiveFileLookup": "false",
}


def file_name_column() -> F.Column:
    """The bare name of the file a row was read from."""
    return F.col("_metadata.file_name")


def transaction_csv_reader(spark: SparkSession, glob: str = TRANSACTION_GLOB):
    """The reader for transaction files: ';'-separated, a header line, seven text fields bound by position.

    Nothing is inferred: amounts keep their decimal comma and ids their leading
    zeros; the header is skipped, and columns bind by position to the declared
    schema. An empty field reads as NULL.
    """
    return spark.read.schema(TRANSACTION_FILE_SCHEMA).options(**CSV_OPTIONS).option("pathGlobFilter", glob)


def read_transaction_files(spark: SparkSession, folder: str, glob: str = TRANSACTION_GLOB) -> DataFrame:
    """Rows of every transactions file in ``folder``, all fields as text, plus ``file_name``."""
    df = transaction_csv_reader(spark, glob).csv(folder)
    return df.select(*TRANSACTION_FILE_SCHEMA.fieldNames(), file_name_column().alias("file_name"))


def list_dated_files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """Files of a feed in ``folder`` with their business date (no file contents are read)."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "false")
        .load(folder)
        .select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "length")
    )
    return files.withColumn("file_dt", file_date("file_name"))
