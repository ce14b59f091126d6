"""Shared fixtures: one local Spark session, the input tables, and a DuckDB view of them.

The folder holding the scale-factor folders (sf0.001, sf0.01, sf0.1) and the
``odd`` folder comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from cardwatch.session import RECOMMENDED_CONF
from cardwatch.sources.tables import TABLE_NAMES


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[8]").appName("cardwatch-tests")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    session = (
        builder.config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def sf_root(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def small_root():
    return sf_root("sf0.001")


@pytest.fixture(scope="session")
def mid_root():
    return sf_root("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return sf_root("odd")


_duck_cache: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table of ``root``."""
    if root not in _duck_cache:
        con = duckdb.connect()
        for name in TABLE_NAMES:
            path = os.path.join(root, f"{name}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        _duck_cache[root] = con
    return _duck_cache[root]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def sql_rows(root: str, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in duck(root).execute(sql).fetchall())


def assert_same(df, root: str, sql: str):
    """The Spark result and the SQL result hold the same rows the same number of times."""
    got, want = rows_of(df), sql_rows(root, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]}, extra {list(extra)[:3]}"
    )
