"""Writing partitions without sorting the rows first."""

from __future__ import annotations

from cardwatch.sinks.storage import OPEN_FILES, OPEN_FILES_CONF, write_attempt
from tests.conftest import rows_of


def test_partitions_are_written_side_by_side(spark, tmp_path):
    """Also when a task meets more partitions than it may keep open; a number set for the session is kept."""
    spark.conf.unset(OPEN_FILES_CONF)
    rows = spark.range(0, 4 * OPEN_FILES, numPartitions=1).selectExpr("id", f"id % {OPEN_FILES + 50} AS part")
    write_attempt(rows, f"{tmp_path}/many", ["part"])
    assert spark.conf.get(OPEN_FILES_CONF) == str(OPEN_FILES)
    assert rows_of(spark.read.parquet(f"{tmp_path}/many")) == rows_of(rows.selectExpr("id", "int(part)"))
    spark.conf.set(OPEN_FILES_CONF, "7")
    write_attempt(rows, f"{tmp_path}/again", ["part"])
    assert spark.conf.get(OPEN_FILES_CONF) == "7"
    spark.conf.unset(OPEN_FILES_CONF)
