"""High-water marks of the incremental dimension loads.

The watermark table holds, per (table_db, table_name), the highest audit time a
previous load took from that source table. The next load extracts the rows
changed at or after it (the bound is inclusive, so a row exactly on the mark is
taken again; re-applying it is harmless because unchanged rows are skipped).
A NULL mark means 1900-01-01; a missing row means no lower bound at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions import change_dt, changed_since
from cardwatch.schemas import ALL_DIMENSIONS, DimensionSpec

# The mark used when a watermark row exists but holds NULL.
DEFAULT_MARK = dt.datetime(1900, 1, 1)

MARKS_SCHEMA = T.StructType(
    [
        T.StructField("table_db", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("last_update_dt", T.TimestampNTZType()),
    ]
)


def _mark_row(marks: DataFrame, spec: DimensionSpec) -> DataFrame:
    return marks.filter((F.col("table_db") == spec.table_db) & (F.col("table_name") == spec.table_name))


def read_mark(marks: DataFrame, spec: DimensionSpec) -> tuple[bool, dt.datetime | None]:
    """(row exists, lower bound) for one dimension; the bound is None when the row is missing.

    The marks table has a handful of rows, so the one value is collected and
    used as a literal: that lets the extraction filter reach the source scan.
    """
    rows = _mark_row(marks, spec).agg(F.count(F.lit(1)).alias("n"), F.max("last_update_dt").alias("m")).first()
    if rows["n"] == 0:
        return False, None
    return True, rows["m"] if rows["m"] is not None else DEFAULT_MARK


def low_marks(marks: DataFrame, specs=ALL_DIMENSIONS) -> DataFrame:
    """Per dimension: its lower bound (1900-01-01 when NULL or missing) and whether the row exists."""
    spark = marks.sparkSession
    names = spark.createDataFrame([(s.table_db, s.table_name) for s in specs], "table_db string, table_name string")
    found = marks.groupBy("table_db", "table_name").agg(
        F.max("last_update_dt").alias("m"), F.lit(True).alias("has_row")
    )
    return names.join(found, ["table_db", "table_name"], "left").select(
        "table_name",
        F.coalesce(F.col("m"), F.lit(DEFAULT_MARK).cast("timestamp_ntz")).alias("low_mark"),
        F.coalesce(F.col("has_row"), F.lit(False)).alias("has_row"),
    )


def since(mark: dt.datetime | None) -> Column:
    """The extraction predicate for a collected mark (None: every row with an audit time)."""
    if mark is None:
        return change_dt().isNotNull()
    return changed_since(F.lit(mark).cast("timestamp_ntz"))


def extract_increment(source: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Source rows changed at or after the mark; rows with both audit columns NULL never qualify."""
    return source.filter(since(mark))


def advance_marks(spark: SparkSession, marks: DataFrame, new_marks: dict[str, dt.datetime | None], table_db: str = "BANK") -> DataFrame:
    """The watermark table after a load.

    ``new_marks`` maps a table name to its new mark, or None to leave it as it
    is. Rows missing for these tables are created; every other row stays.
    Identical copies of a row collapse to one.
    """
    updates = spark.createDataFrame(
        [(table_db, name, value) for name, value in new_marks.items()],
        MARKS_SCHEMA,
    ).withColumnRenamed("last_update_dt", "new_mark")
    current = marks.select("table_db", "table_name", "last_update_dt").distinct()
    merged = current.join(updates, ["table_db", "table_name"], "full_outer")
    return merged.select(
        "table_db",
        "table_name",
        F.coalesce(F.col("new_mark"), F.col("last_update_dt")).alias("last_update_dt"),
    )
