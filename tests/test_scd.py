"""The one-pass merge of a dimension with its source, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cardwatch.operators import scd
from cardwatch.plans import dimension_jobs
from cardwatch.schemas import CARDS

OLD, NEW = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
FIELDS = "card_num string, account_num string, create_dt timestamp_ntz, update_dt timestamp_ntz"


def test_merge_takes_changes_drops_the_vanished_and_counts_the_rejected(spark):
    target = spark.createDataFrame(
        [("same", "A", OLD, None), ("changed", "A", OLD, None), ("below", "A", OLD, None), ("gone", "A", OLD, None), ("twice", "A", OLD, None)],
        FIELDS,
    )
    source = spark.createDataFrame(
        [
            ("same", "A", OLD, NEW), ("changed", None, OLD, NEW), ("below", "B", OLD, None), ("added", "C", NEW, None),
            ("twice", "B", OLD, NEW), ("twice", "C", OLD, NEW), (None, "D", NEW, None), ("no time", "E", None, None),
        ],
        FIELDS,
    )
    merged = scd.merge(target, source, F.coalesce("update_dt", "create_dt") >= F.lit(NEW).cast("timestamp_ntz"), CARDS)
    assert {tuple(r) for r in scd.merged_dimension(merged).collect()} == {
        ("same", "A", OLD, None), ("changed", None, OLD, NEW), ("below", "A", OLD, None), ("added", "C", NEW, None), ("twice", "A", OLD, None),
    }
    assert tuple(merged.agg(F.max("accepted_dt"), F.sum("n_rejected")).first()) == (NEW, 3)


def test_sync_reads_source_and_target_once(spark, small_root):
    plan = dimension_jobs.sync_clients(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2


def test_merge_tells_whether_it_alters_the_dimension(spark):
    target = spark.createDataFrame([("same", "A", OLD, None), ("twice", "A", OLD, None)], FIELDS)
    kept = [("same", "A", OLD, NEW), ("twice", "B", OLD, NEW), ("twice", "C", OLD, NEW), (None, "D", NEW, None)]
    altered = lambda rows: scd.merge(target, spark.createDataFrame(rows, FIELDS), F.lit(True), CARDS).agg(F.max("altered")).first()[0]
    assert not altered(kept)
    assert altered([*kept, ("added", "A", NEW, None)])
    assert altered([("same", "B", OLD, NEW), *kept[1:]])
    assert altered(kept[1:])
