"""The daily load end to end: its result, a rerun with nothing new, and restarts after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardwatch.plans import expected_sql as sql
from cardwatch.plans.daily import run_daily
from cardwatch.plans.run_jobs import feeds_of, seeded_warehouse, sources_of
from cardwatch.schemas import ALL_DIMENSIONS, REPORT_COLUMNS
from tests.conftest import assert_same, rows_of


class Stop(Exception):
    """Raised by a step hook to stop a run part-way."""


def _state(wh):
    """Everything a run leaves behind, as multisets."""
    state = {
        "mart": rows_of(wh.mart()),
        "transactions": rows_of(wh.transaction_fact()),
        "blacklist": rows_of(wh.blacklist_fact()),
        "marks": rows_of(wh.marks()),
    }
    for spec in ALL_DIMENSIONS:
        state[spec.table_name] = rows_of(wh.dimension(spec.table_name).select(*spec.columns))
    return state


@pytest.fixture(scope="module")
def clean_run(spark, small_root):
    wh = seeded_warehouse(spark, small_root, "test-clean")
    run_daily(wh, feeds_of(spark, small_root), sources_of(spark, small_root))
    return wh, _state(wh)


def test_daily_run_matches_sql(spark, small_root, clean_run):
    wh, _ = clean_run
    assert_same(wh.mart().select(*REPORT_COLUMNS), small_root, sql.DAILY_RUN)


def test_facts_hold_every_accepted_row_once(spark, small_root, clean_run):
    wh, _ = clean_run
    assert_same(wh.transaction_fact(), small_root, sql.LOAD_TRANSACTIONS)
    assert_same(wh.blacklist_fact().select("passport_num", "entry_dt"), small_root, sql.LOAD_BLACKLIST)


def test_second_run_changes_nothing(spark, small_root, clean_run):
    wh, before = clean_run
    run_daily(wh, feeds_of(spark, small_root), sources_of(spark, small_root))
    assert _state(wh) == before


@pytest.mark.parametrize("stop_after", ["facts", "dimensions", "report", "marks"])
def test_restart_after_stop_equals_clean_run(spark, small_root, clean_run, stop_after):
    _, clean = clean_run
    wh = seeded_warehouse(spark, small_root, f"test-stop-{stop_after}")
    feeds, sources = feeds_of(spark, small_root), sources_of(spark, small_root)

    def hook(step):
        if step == stop_after:
            raise Stop(step)

    with pytest.raises(Stop):
        run_daily(wh, feeds, sources, on_step=hook)
    run_daily(wh, feeds, sources)
    run_daily(wh, feeds, sources)
    assert _state(wh) == clean


def test_append_mode_repeats_the_whole_report(spark, small_root):
    wh = seeded_warehouse(spark, small_root, "test-append")
    feeds, sources = feeds_of(spark, small_root), sources_of(spark, small_root)
    run_daily(wh, feeds, sources, mode="append")
    first = rows_of(wh.mart())
    run_daily(wh, feeds, sources, mode="append")
    assert rows_of(wh.mart()) == first + first
    assert wh.mart().filter(F.col("event_type").isNull()).count() == 0


def test_loading_files_twice_adds_nothing(spark, small_root):
    from cardwatch.plans.run_jobs import load_blacklist, load_transactions

    assert_same(load_transactions(spark, small_root), small_root, sql.LOAD_TRANSACTIONS)
    assert_same(load_blacklist(spark, small_root), small_root, sql.LOAD_BLACKLIST)
