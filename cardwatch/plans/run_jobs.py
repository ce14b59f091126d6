"""Jobs that run the daily load end to end against a warehouse they create.

Each creates a fresh warehouse under the session's checkpoint folder, seeds it
with the warehouse tables of the input folder (``dwh_*`` and ``load_marks``),
runs the load over the pending files of that folder, and returns what the load
wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import fraud, incremental, patterns, transactions
from cardwatch.plans import report_jobs
from cardwatch.plans.daily import (
    Feeds,
    Sources,
    backfill,
    load_blacklist_batch,
    load_transaction_batch,
    run_daily,
    sync_dimensions,
)
from cardwatch.plans.warehouse import MARKS, Warehouse
from cardwatch.schemas import ACCOUNTS, ALL_DIMENSIONS, CARDS, CLIENTS, REPORT_COLUMNS, TERMINALS, DimensionSpec
from cardwatch.session import work_root
from cardwatch.sinks.mart import ReportMart, clients_to_keep
from cardwatch.sources.tables import read_feed, read_table

DIM_TABLE = {"CLIENTS": "dwh_clients", "ACCOUNTS": "dwh_accounts", "CARDS": "dwh_cards", "TERMINALS": "dwh_terminals"}


def feeds_of(spark: SparkSession, root: str) -> Feeds:
    return Feeds(
        read_feed(spark, root, "transaction_files"),
        read_table(spark, root, "blacklist_files"),
        read_table(spark, root, "terminal_files"),
    )


def sources_of(spark: SparkSession, root: str) -> Sources:
    return Sources(
        read_table(spark, root, "bank_clients"),
        read_table(spark, root, "bank_accounts"),
        read_table(spark, root, "bank_cards"),
    )


def seeded_warehouse(spark: SparkSession, root: str, purpose: str, specs=ALL_DIMENSIONS) -> Warehouse:
    """A new warehouse holding the input folder's dimensions and marks as its first commit."""
    wh = Warehouse(spark, work_root(spark, purpose))
    dims = {spec.table_name: read_table(spark, root, DIM_TABLE[spec.table_name]) for spec in specs}
    wh.bootstrap(dims, read_table(spark, root, "load_marks"))
    return wh


def daily_run(spark: SparkSession, root: str) -> DataFrame:
    """One catch-up run over every pending file; the mart it leaves (it starts empty)."""
    wh = seeded_warehouse(spark, root, "daily-run")
    run_daily(wh, feeds_of(spark, root), sources_of(spark, root))
    return wh.mart().select(*REPORT_COLUMNS)


def daily_backfill(spark: SparkSession, root: str) -> DataFrame:
    """One run per pending business day, in order, appending only new events; the final mart."""
    wh = seeded_warehouse(spark, root, "daily-backfill")
    backfill(wh, feeds_of(spark, root), sources_of(spark, root))
    return wh.mart().select(*REPORT_COLUMNS)


def load_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The pending transaction files loaded into an empty fact (twice: the second load adds nothing)."""
    wh = Warehouse(spark, work_root(spark, "load-transactions"))
    raw = read_feed(spark, root, "transaction_files")
    load_transaction_batch(wh, raw)
    load_transaction_batch(wh, raw)
    return wh.transaction_fact()


def load_blacklist(spark: SparkSession, root: str) -> DataFrame:
    """The pending blacklist files loaded into an empty blacklist fact (twice: the second adds nothing)."""
    wh = Warehouse(spark, work_root(spark, "load-blacklist"))
    raw = read_table(spark, root, "blacklist_files")
    load_blacklist_batch(wh, raw)
    load_blacklist_batch(wh, raw)
    return wh.blacklist_fact().select("passport_num", "entry_dt")


def _synced(spark: SparkSession, root: str, spec: DimensionSpec) -> DataFrame:
    """Sync one dimension: write it, its rejected rows and its mark, commit, and read it back."""
    wh = seeded_warehouse(spark, root, f"sync-{spec.table_name.lower()}", (spec,))
    at = wh.begin()
    new_marks, _ = sync_dimensions(wh, at, sources_of(spark, root), read_table(spark, root, "terminal_files"), (spec,))
    wh.write_marks(at, incremental.advance_marks(spark, wh.marks(), new_marks))
    wh.commit(at, items=(spec.table_name, MARKS))
    return wh.dimension(spec.table_name).select(*spec.columns)


def sync_clients(spark: SparkSession, root: str) -> DataFrame:
    """The clients dimension after its sync from the bank's clients."""
    return _synced(spark, root, CLIENTS)


def sync_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The accounts dimension after its sync from the bank's accounts."""
    return _synced(spark, root, ACCOUNTS)


def sync_cards(spark: SparkSession, root: str) -> DataFrame:
    """The cards dimension after its sync from the bank's cards."""
    return _synced(spark, root, CARDS)


def sync_terminals(spark: SparkSession, root: str) -> DataFrame:
    """The terminals dimension after its sync from the newest snapshot."""
    return _synced(spark, root, TERMINALS)


def _to_mart(spark: SparkSession, report: DataFrame) -> DataFrame:
    """Append report rows to a new mart; the rows appended."""
    return ReportMart(spark, work_root(spark, "mart")).write(report)


def fraud_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole fraud report, written to a mart."""
    return _to_mart(spark, fraud.to_report(report_jobs.fraud_events(spark, root), keep_keys=True))


def erase_deleted_clients(spark: SparkSession, root: str) -> DataFrame:
    """The fraud report's mart without the personal data of clients whom the bank has deleted; no event is lost."""
    mart = ReportMart(spark, work_root(spark, "mart"))
    mart.write(fraud.to_report(report_jobs.fraud_events(spark, root), keep_keys=True))
    clients, accounts = read_table(spark, root, "dwh_clients"), read_table(spark, root, "dwh_accounts")
    mart.erase_clients(clients_to_keep(read_table(spark, root, "bank_clients"), clients, accounts))
    return mart.read()


def _pattern_report(spark: SparkSession, root: str, flagged: DataFrame, event_type: str) -> DataFrame:
    dims = (read_table(spark, root, DIM_TABLE[spec.table_name]) for spec in (CLIENTS, ACCOUNTS, CARDS))
    return _to_mart(spark, patterns.to_report(flagged, *dims, event_type))


def fraud_distant_cities(spark: SparkSession, root: str) -> DataFrame:
    """Payments with one card in different cities within an hour, written to a mart."""
    paid = transactions.successful_payments(transactions.to_fact(read_feed(spark, root, "transaction_files")))
    flagged = patterns.distant_cities(paid, read_table(spark, root, "dwh_terminals"))
    return _pattern_report(spark, root, flagged, patterns.TYPE_DISTANT_CITIES)


def fraud_amount_probing(spark: SparkSession, root: str) -> DataFrame:
    """Payments that succeed right after two larger ones were rejected, written to a mart."""
    flagged = patterns.amount_probing(transactions.to_fact(read_feed(spark, root, "transaction_files")))
    return _pattern_report(spark, root, flagged, patterns.TYPE_AMOUNT_PROBING)


def backfill_mart_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per business day of a day-by-day backfill: report rows appended, and the size of the mart after it."""
    wh = seeded_warehouse(spark, root, "backfill-growth")
    feeds = feeds_of(spark, root)
    attempts = [at.attempt for at in backfill(wh, feeds, sources_of(spark, root))]
    days = spark.createDataFrame(list(zip(feeds.business_days(), attempts)), "business_day date, attempt string")
    appended = wh.mart_rows().groupBy("attempt").count()
    sizes = days.join(appended, "attempt", "left").select("business_day", F.coalesce("count", F.lit(0)).alias("n_appended"))
    # One row for each day, so the running sum needs no more than one task.
    return sizes.withColumn("mart_rows", F.expr("sum(n_appended) OVER (ORDER BY business_day)"))


def load_from_nothing(wh: Warehouse, feeds: Feeds, sources: Sources) -> None:
    """Empty every table of the warehouse, whatever it holds, then load all sources and files in one run."""
    spark = wh.spark
    kinds = {c: "timestamp_ntz" for spec in ALL_DIMENSIONS for c in spec.columns if c.endswith("_dt")}
    kinds |= {"date_of_birth": "timestamp_ntz", "passport_valid_to": "timestamp_ntz", "valid_to": "timestamp_ntz"}
    empty = {
        spec.table_name: spark.createDataFrame([], ", ".join(f"{c} {kinds.get(c, 'string')}" for c in spec.columns))
        for spec in ALL_DIMENSIONS
    }
    marks = [("BANK", spec.table_name, None) for spec in ALL_DIMENSIONS]
    wh.bootstrap(empty, spark.createDataFrame(marks, incremental.MARKS_SCHEMA), clear=True)
    run_daily(wh, feeds, sources)


def initial_load(spark: SparkSession, root: str) -> DataFrame:
    """The mart of a warehouse that is emptied and loaded from nothing."""
    wh = Warehouse(spark, work_root(spark, "initial-load"))
    load_from_nothing(wh, feeds_of(spark, root), sources_of(spark, root))
    return wh.mart().select(*REPORT_COLUMNS)


def load_complete_files(spark: SparkSession, root: str) -> DataFrame:
    """Load the transaction files that hold all rows announced for them; what came of every file.

    A file with fewer rows than announced stays pending, so a full redelivery is loaded later.
    """
    raw = read_feed(spark, root, "transaction_files")
    announced = read_table(spark, root, "transaction_manifest").groupBy("file_name").agg(F.sum("n_rows").alias("n_announced"))
    received = raw.groupBy("file_name").agg(F.count("*").alias("n_received"))
    files = announced.join(received, "file_name", "full").select(
        "file_name", "n_announced", F.coalesce("n_received", F.lit(0)).alias("n_received")
    ).withColumn("complete", F.coalesce(F.col("n_received") >= F.col("n_announced"), F.lit(True)))
    whole = [r.file_name for r in files.filter("complete").select("file_name").collect()]  # one for each day's file
    wh = Warehouse(spark, work_root(spark, "complete-files"))
    for _ in range(2):  # the second load finds nothing new
        load_transaction_batch(wh, raw.filter(F.col("file_name").isin(whole)))
    loaded = wh.transaction_fact().groupBy("file_name").agg(F.count("*").alias("n_loaded"))
    return files.join(loaded, "file_name", "left").withColumn("n_loaded", F.coalesce("n_loaded", F.lit(0)))
