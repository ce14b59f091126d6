"""Reading a source table of the bank's relational database in parallel slices.

The key is text, so Spark's numeric ``partitionColumn`` slicing does not apply.
The table is instead split by explicit predicates on the key that together
cover every value exactly once: ranges between split points, plus one slice for
a NULL key. Each slice is one task; no row is lost or read twice whatever the
split points, because the ranges are half-open and contiguous.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def key_slices(key: str, split_points: Sequence[str]) -> list[str]:
    """WHERE clauses that partition the key's values: (-inf, p1), [p1, p2), ..., [pn, +inf), NULL."""
    points = sorted(set(split_points))
    quoted = ["'" + p.replace("'", "''") + "'" for p in points]
    if not quoted:
        return [f"{key} IS NOT NULL", f"{key} IS NULL"]
    clauses = [f"{key} < {quoted[0]}"]
    clauses += [f"{key} >= {lo} AND {key} < {hi}" for lo, hi in zip(quoted, quoted[1:])]
    clauses.append(f"{key} >= {quoted[-1]}")
    clauses.append(f"{key} IS NULL")
    return clauses


def read_source(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    split_points: Sequence[str],
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """The whole table, read in one slice per key range (connection settings come from the caller)."""
    return spark.read.jdbc(url, table, predicates=key_slices(key, split_points), properties=properties or {})
