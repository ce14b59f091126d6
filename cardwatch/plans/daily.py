"""The daily load: facts, then dimensions, then the fraud report, then the marks, then the commit.

:func:`run_daily` is one run over whatever files are pending: files no
committed run has consumed yet. It is safe to stop at any point and run again:
everything it writes goes under its own attempt and only the final commit makes
it visible (see :mod:`cardwatch.plans.warehouse`). A run with nothing new
pending commits no fact or mart row and leaves dimensions and marks as they were.

The report itself is incremental: a run that follows another report looks only at the
payments loaded since, and at the history of cards whose client, account, card or
blacklisting changed since. No other card can have an event that the mart lacks.

:func:`backfill` replays pending days one run per business date, in date order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cardwatch.functions import file_date
from cardwatch.operators import fraud, incremental, scd, snapshots, transactions
from cardwatch.operators.blacklist import blacklisted_passports
from cardwatch.plans.warehouse import FEED_ITEMS, REPORT, WHOLE_TABLES, Attempt, Warehouse
from cardwatch.schemas import ALL_DIMENSIONS, SOURCE_DIMENSIONS, TERMINALS, DimensionSpec
from cardwatch.session import work_root
from cardwatch.sinks.mart import only_new_events

StepHook = Callable[[str], None]

MODES = ("new", "append")


@dataclass
class Feeds:
    """Rows of the daily files, each with the ``file_name`` it came from."""

    transactions: DataFrame  # the seven text fields of a transactions file
    blacklist: DataFrame  # entry_dt, passport_num
    terminals: DataFrame  # terminal_id, terminal_type, terminal_city, terminal_address

    files: dict[str, dict] | None = None  # feed -> file name -> business date, once known

    def listed(self) -> dict[str, dict]:
        """The files of each feed with their dates. A file is a day's delivery, so the list is short; it's read once."""
        if self.files is None:
            names = [
                df.select(F.lit(feed).alias("feed"), "file_name").distinct()
                for feed, df in (("transactions", self.transactions), ("blacklist", self.blacklist), ("terminals", self.terminals))
            ]
            rows = reduce(DataFrame.unionByName, names).select("feed", "file_name", file_date("file_name").cast("date").alias("day"))
            self.files = {feed: {} for feed in FEED_ITEMS}
            for r in rows.collect():
                self.files[r.feed][r.file_name] = r.day
        return self.files

    def only(self, keep: Callable[[str, str, object], bool]) -> Feeds:
        """The files for which ``keep(feed, name, day)`` holds, selected by name so that the scan is pruned."""
        files = {f: {n: d for n, d in names.items() if keep(f, n, d)} for f, names in self.listed().items()}

        def pick(feed: str, df: DataFrame) -> DataFrame:
            return df if len(files[feed]) == len(self.listed()[feed]) else df.filter(F.col("file_name").isin(list(files[feed])))

        return Feeds(
            pick("transactions", self.transactions), pick("blacklist", self.blacklist), pick("terminals", self.terminals), files
        )

    def business_days(self) -> list:
        """The distinct file dates over the three feeds, in order."""
        return sorted({day for names in self.listed().values() for day in names.values()})


@dataclass
class Sources:
    """The bank's source tables as they are now, in their own column names."""

    clients: DataFrame
    accounts: DataFrame
    cards: DataFrame

    def of(self, table_name: str) -> DataFrame:
        return {"CLIENTS": self.clients, "ACCOUNTS": self.accounts, "CARDS": self.cards}[table_name]


def _pending(rows: DataFrame, consumed: set[str]) -> tuple[DataFrame, list[str]]:
    """The rows of files not consumed yet, and those files' names."""
    names = [r.file_name for r in rows.select("file_name").distinct().collect() if r.file_name not in consumed]
    return rows.filter(F.col("file_name").isin(names)), names


def _at_once(*steps: Callable[[], object]) -> list:
    """Run independent Spark jobs side by side: most are too small to fill a cluster one by one."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [done.result() for done in [pool.submit(step) for step in steps]]


def _with_file_dt(df: DataFrame) -> DataFrame:
    return df.withColumn("file_dt", file_date("file_name").cast("date"))


def load_facts(wh: Warehouse, at: Attempt, feeds: Feeds) -> None:
    """Write the feeds' transaction and blacklist files under the attempt.

    One pass over the transaction rows writes valid ones to the fact and invalid ones, with
    their reason, to the quarantine; blacklist rows dated at their file's date go to the
    blacklist fact.
    """
    _at_once(
        lambda: wh.transactions.write(_with_file_dt(transactions.sort_out(feeds.transactions)), at.attempt),
        lambda: wh.blacklist.write(_day_dated(feeds.blacklist), at.attempt),
    )


def _day_dated(rows: DataFrame) -> DataFrame:
    dated = rows.filter(F.col("entry_dt") == file_date("file_name"))
    return _with_file_dt(dated.select("passport_num", "entry_dt", "file_name"))


def load_transaction_batch(wh: Warehouse, raw: DataFrame) -> None:
    """Load raw transaction rows on their own: accepted rows to the fact, the rest to the quarantine, commit.

    Files already committed are skipped, so loading the same files again adds nothing.
    """
    pending, names = _pending(raw, wh.consumed("transactions"))
    at = wh.begin()
    wh.transactions.write(_with_file_dt(transactions.sort_out(pending)), at.attempt)
    wh.commit(at, [("transactions", n) for n in names], items=())


def load_blacklist_batch(wh: Warehouse, raw: DataFrame) -> None:
    """Load raw blacklist rows on their own: rows dated at their file's date to the fact, commit."""
    pending, names = _pending(raw, wh.consumed("blacklist"))
    at = wh.begin()
    wh.blacklist.write(_day_dated(pending), at.attempt)
    wh.commit(at, [("blacklist", n) for n in names], items=())


def sync_dimensions(
    wh: Warehouse, at: Attempt, sources: Sources, pending_terminals: DataFrame, specs: Sequence[DimensionSpec] = ALL_DIMENSIONS
) -> tuple[dict, set[str]]:
    """Sync dimensions from the last committed state; write snapshots and rejected rows.

    Returns the new mark per dimension (None keeps the current mark), and the dimensions
    in which a row was inserted, updated or deleted.
    """
    marks = wh.marks()

    def from_source(spec: DimensionSpec):
        _, mark = incremental.read_mark(marks, spec)
        source = scd.conform(sources.of(spec.table_name), spec)
        return _write_merged(wh, at, spec, source, incremental.since(mark))

    def from_snapshot(_spec: DimensionSpec):
        _, mark = incremental.read_mark(marks, TERMINALS)
        newest = snapshots.newest_file_date(pending_terminals).first()["file_dt"]
        if newest is None or (mark is not None and newest < mark):
            # An absent file must never empty the dimension.
            wh.write_dimension(at, TERMINALS.table_name, wh.dimension(TERMINALS.table_name))
            return None, False
        snap = snapshots.stamp_snapshot(snapshots.latest_snapshot(pending_terminals))
        _, altered = _write_merged(wh, at, TERMINALS, snap, F.lit(True))
        return newest, altered

    found = _at_once(*(partial(from_snapshot if spec is TERMINALS else from_source, spec) for spec in specs))
    names = [spec.table_name for spec in specs]
    return {name: mark for name, (mark, _) in zip(names, found)}, {name for name, (_, altered) in zip(names, found) if altered}


def _write_merged(wh: Warehouse, at: Attempt, spec: DimensionSpec, source: DataFrame, changed: Column) -> tuple:
    """Write a dimension merged with its source, and the rejected rows if there are any.

    Returns the highest accepted audit time, and whether any row of the dimension was altered.
    Both and the number of rejected rows are observed while the dimension is written,
    so the source is read again only to fetch rejected rows.
    """
    seen = Observation()
    merged = scd.merge(wh.dimension(spec.table_name), source, changed, spec).observe(
        seen, F.max("accepted_dt").alias("new_mark"), F.max("n_rejected").alias("most_rejected"), F.max("altered").alias("altered")
    )
    wh.write_dimension(at, spec.table_name, scd.merged_dimension(merged))
    if seen.get["most_rejected"]:
        _, rejected = scd.split_increment(source.filter(changed), spec.key)
        wh.write_rejected(at, spec.table_name, rejected)
    return seen.get["new_mark"], bool(seen.get["altered"])


def report_rows(wh: Warehouse, at: Attempt, files: dict[str, dict]) -> DataFrame:
    """The fraud report over the dimensions just written and the facts including this attempt's files."""
    dims = {s.table_name: wh.dimension(s.table_name, at.attempt) for s in SOURCE_DIMENSIONS}
    pays = transactions.successful_payments(wh.transaction_fact(at, files["transactions"]))
    listed = blacklisted_passports(wh.blacklist_fact(at, files["blacklist"]))
    return fraud.fraud_report(dims["CLIENTS"], dims["ACCOUNTS"], dims["CARDS"], pays, listed, keep_keys=True)


def changed_report_rows(wh: Warehouse, at: Attempt, files: dict[str, dict], reported: int, altered: set[str]) -> DataFrame:
    """The rows of :func:`report_rows` that can be missing from the mart, given the commit ``reported`` that last reported.

    These are rows of payments loaded since, and of cards whose path to a client changed
    since or whose client was blacklisted. Other rows may be among them. ``altered`` names the
    dimensions that this attempt altered: while clients, accounts and cards stay as they were,
    only the newly blacklisted passports are followed to their cards.
    """
    dims = [wh.dimension(s.table_name, at.attempt) for s in SOURCE_DIMENSIONS]
    listed = blacklisted_passports(wh.blacklist_fact(at, files["blacklist"]))
    listed_before = blacklisted_passports(wh.blacklist_fact(upto=reported))
    attempts_before = {s.table_name: wh.latest(s.table_name, reported) for s in SOURCE_DIMENSIONS}
    if any(name in altered or wh.latest(name) != before for name, before in attempts_before.items()):
        dims_before = [wh.dimension(name, before) for name, before in attempts_before.items()]
        found = fraud.cards_with_changes(fraud.dimension_paths(*dims, listed), fraud.dimension_paths(*dims_before, listed_before))
    else:
        found = fraud.cards_of_passports(*dims, listed.subtract(listed_before))
    # Stored, their size is known: as long as few cards changed, they are sent to the history's tasks, which is not shuffled.
    kept = work_root(wh.spark, "changed-cards")
    found.write.parquet(kept)
    changed = wh.spark.read.parquet(kept)
    history = transactions.successful_payments(wh.transaction_fact(upto=reported))
    recent = transactions.successful_payments(wh.transaction_fact(at, files["transactions"], after=reported))
    payments = recent.unionByName(history.join(changed, history["card_num"] == changed["card_key"], "left_semi"))
    return fraud.to_report(fraud.fraud_events(*dims, payments, listed, complete_cards=changed), keep_keys=True)


def run_daily(
    wh: Warehouse,
    feeds: Feeds,
    sources: Sources,
    mode: str = "new",
    on_step: StepHook | None = None,
) -> Attempt:
    """One run: load pending files, sync dimensions, report, advance marks, commit.

    ``mode='new'`` appends only report rows of events the mart does not hold;
    ``mode='append'`` appends the whole report again, as a plain rerun of the
    report would. ``on_step`` is called with the name of each finished step.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    step = on_step or (lambda _name: None)
    at = wh.begin()

    consumed = {feed: wh.consumed(feed) for feed in FEED_ITEMS}
    pending = feeds.only(lambda feed, name, _: name not in consumed[feed])
    _, (new_marks, altered) = _at_once(
        lambda: load_facts(wh, at, pending), lambda: sync_dimensions(wh, at, sources, pending.terminals)
    )
    step("facts")
    step("dimensions")

    reported = wh.last_report()
    if mode == "new" and reported is not None:
        report = changed_report_rows(wh, at, pending.listed(), reported, altered)
    else:
        report = report_rows(wh, at, pending.listed())
    if mode == "new":
        report = only_new_events(report, wh.mart(with_keys=True))
    wh.write_mart(at, report)
    step("report")

    marks = incremental.advance_marks(wh.spark, wh.marks(), new_marks)
    wh.write_marks(at, marks)
    step("marks")

    wh.commit(at, [(feed, name) for feed, names in pending.listed().items() for name in names], (*WHOLE_TABLES, REPORT))
    step("commit")
    return at


def backfill(wh: Warehouse, feeds: Feeds, sources: Sources, mode: str = "new", on_step: StepHook | None = None) -> list[Attempt]:
    """One committed run per business date of the pending files, in date order."""
    return [
        run_daily(wh, feeds.only(lambda _feed, _name, of, day=day: of == day), sources, mode, on_step)
        for day in feeds.business_days()
    ]
