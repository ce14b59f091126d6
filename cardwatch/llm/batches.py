"""Small helpers for running Python over the Arrow batches of a DataFrame's partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Rows handed on at once; keeps what a task holds small also when documents are long.
OUTPUT_ROWS = 2000

Rows = Iterator[tuple]


def map_rows(df: DataFrame, make: Callable[[Rows], Rows], schema: str) -> DataFrame:
    """Run ``make`` once per partition: it takes the partition's rows as tuples and yields result rows.

    Rows stream through, so a partition need not fit in memory.
    """
    struct = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_schema = to_arrow_schema(struct)
        yield from _packed(make(_rows(batches)), arrow_schema)

    return df.mapInArrow(run, struct)


def _rows(batches: Iterator[pa.RecordBatch]) -> Rows:
    for batch in batches:
        for start in range(0, batch.num_rows, OUTPUT_ROWS):
            part = batch.slice(start, OUTPUT_ROWS)
            yield from zip(*(column.to_pylist() for column in part.columns))


def _packed(rows: Rows, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == OUTPUT_ROWS:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)
