"""The hot-key-safe join returns exactly what the plain join returns."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardwatch.operators.joins import heavy_keys, skew_safe_join

BIG_ROWS = (
    # one key holding most rows, repeated identical rows, a NULL key, keys without partners
    [("h", i % 7, f"t{i % 3}") for i in range(200)]
    + [("h", 1, "t1")] * 5
    + [("a", 1, "t1"), ("a", 2, "t2"), ("b", 3, "t3"), (None, 4, "t4"), ("z", 5, "t5")]
)
SMALL_ROWS = [
    # two partners for the hot key, one for 'a', a repeated partner for 'b', a NULL key
    ("h", 3),
    ("h", 10),
    ("a", 0),
    ("b", 2),
    ("b", 2),
    (None, 0),
    ("q", 1),
]


@pytest.fixture(scope="module")
def sides(spark):
    big = spark.createDataFrame(BIG_ROWS, "k string, v int, t string")
    small = spark.createDataFrame(SMALL_ROWS, "sk string, lim int")
    return big, small


def _heavy(df, rows_per_task):
    return heavy_keys(df.groupBy("k").count(), "k", "count", rows_per_task)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("with_condition", [False, True])
def test_same_multiset_as_plain_join(sides, how, with_condition):
    big, small = sides
    cond = (F.col("v") < F.col("lim")) if with_condition else None
    on = F.col("k") == F.col("sk")
    plain = big.join(small, on & cond if cond is not None else on, how)
    salted = skew_safe_join(big, small, "k", "sk", how, cond, heavy=_heavy(big, 30))
    assert salted.columns == plain.columns
    assert _rows(salted) == _rows(plain)


def test_heavy_rows_meet_every_partner(sides):
    big, small = sides
    joined = skew_safe_join(big, small, "k", "sk", "inner", heavy=_heavy(big, 30))
    assert joined.filter(F.col("k") == "h").count() == 205 * 2


def test_salts_grow_with_the_rows_of_a_key(spark, sides):
    big, _ = sides
    assert _rows(_heavy(big, 10)) == Counter({("h", 21): 1})
    assert _rows(_heavy(big, 1000)) == Counter()
    ten_times = big.crossJoin(spark.range(10)).drop("id")
    assert _rows(_heavy(ten_times, 100)) == Counter({("h", 21): 1})
    assert _rows(_heavy(ten_times, 10))[("h", 205)] == 1


@pytest.mark.parametrize("name", ["fraud_report", "client_activity", "hidden_fraud_events"])
def test_fraud_jobs_with_hot_cards_match_sql(spark, monkeypatch, name):
    """With a low threshold the busiest cards take the salted path; the results must not change."""
    from cardwatch.operators import fraud
    from cardwatch.plans import expected_sql as sql
    from cardwatch.plans import report_jobs
    from tests.conftest import assert_same, sf_root

    taken = []

    def low_threshold(counts, key, count_col):
        keys = heavy_keys(counts, key, count_col, rows_per_task=5)
        taken.append(keys.count())
        return keys

    monkeypatch.setattr(fraud, "heavy_keys", low_threshold)
    root = sf_root("sf0.001")
    assert_same(getattr(report_jobs, name)(spark, root), root, getattr(sql, name.upper()))
    assert any(taken), "no card was treated as heavy"
