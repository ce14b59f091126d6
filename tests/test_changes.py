"""Reports from changes against whole reports, loads from nothing, redelivered files, and the growth of the mart."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardwatch.plans import run_jobs
from cardwatch.plans.daily import Sources, run_daily
from cardwatch.plans.run_jobs import feeds_of, seeded_warehouse, sources_of
from cardwatch.schemas import EVENT_KEY_COLUMNS
from tests.conftest import rows_of


def _days(spark, root, *numbers):
    return feeds_of(spark, root).only(lambda _feed, _name, day: day.day in numbers)


def _later(sources: Sources, day: int) -> Sources:
    """Sources in which some passports expired, accounts changed hands and cards vanished since the first day."""
    changed = F.lit(f"2027-01-{day:02} 00:00:00").cast("timestamp_ntz")

    def hit(column, n):
        return F.crc32(F.concat(column, F.lit(str(day)))) % n == 0

    clients, accounts = sources.clients, sources.accounts
    expired = F.lit("2026-03-01 12:00:00").cast("timestamp_ntz")
    return Sources(
        clients.withColumns({
            "passport_valid_to": F.when(hit("client_id", 5), expired).otherwise(F.col("passport_valid_to")),
            "update_dt": F.when(hit("client_id", 5), changed).otherwise(F.col("update_dt")),
        }),
        accounts.withColumns({
            "client": F.when(hit("account", 7), F.lit(clients.agg(F.min("client_id")).first()[0])).otherwise(F.col("client")),
            "update_dt": F.when(hit("account", 7), changed).otherwise(F.col("update_dt")),
        }),
        sources.cards.where(~hit("card_num", 6)),
    )


def test_reports_from_changes_leave_the_mart_of_whole_reports(spark, small_root):
    """Brute force: each day's whole report, of which the rows of events not held yet are kept."""
    by_changes, whole = (seeded_warehouse(spark, small_root, f"test-changes-{n}") for n in "ab")
    expected: Counter = Counter()
    sources = sources_of(spark, small_root)
    for days in ((1, 2), (3,), (4, 5)):
        now = sources if 1 in days else _later(sources, days[0])
        feeds = _days(spark, small_root, *days)
        run_daily(by_changes, feeds, now)
        at = run_daily(whole, feeds, now, mode="append")
        keys = [by_changes.mart(with_keys=True).columns.index(c) for c in EVENT_KEY_COLUMNS]
        held = {tuple(row[k] for k in keys) for row in expected}
        report = rows_of(whole.mart_rows().where(F.col("attempt") == at.attempt).select(by_changes.mart(with_keys=True).columns))
        new = Counter({row: n for row, n in report.items() if tuple(row[k] for k in keys) not in held})
        assert new
        expected += new
        assert rows_of(by_changes.mart(with_keys=True)) == expected


LINE = "T{};2026-03-01 10:00:00;{};4000;PAYMENT;SUCCESS;P1"  # made-up payments
HEADER = "transaction_id;transaction_date;amount;card_num;oper_type;oper_result;terminal"


@pytest.fixture
def three_days(spark, small_root, tmp_path):
    """The small tables with the files of three days only."""
    for name in os.listdir(small_root):
        if name.endswith("_files.parquet"):
            rows = spark.read.parquet(os.path.join(small_root, name))
            rows.where(F.col("file_name").rlike("_0[1-3]032026")).write.parquet(str(tmp_path / name))
        else:
            os.symlink(os.path.join(small_root, name), tmp_path / name)
    return str(tmp_path)


def test_growth_of_the_mart_in_a_backfill(spark, small_root, three_days):
    growth = [tuple(r) for r in run_jobs.backfill_mart_growth(spark, three_days).orderBy("business_day").collect()]
    assert [day.day for day, _, _ in growth] == [1, 2, 3]
    assert [size for _, _, size in growth] == [sum(n for _, n, _ in growth[: k + 1]) for k in range(3)]
    first = seeded_warehouse(spark, small_root, "test-first-day")
    run_daily(first, _days(spark, small_root, 1), sources_of(spark, small_root))
    assert growth[0][1] == first.mart().count()
    mart = rows_of(run_jobs.daily_backfill(spark, three_days))
    assert mart.total() == growth[-1][2]
    assert not rows_of(first.mart()) - mart
