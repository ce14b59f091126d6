"""Jobs over the pending daily feeds: transactions, passport blacklist, terminal snapshots.

Each job takes a session and the folder holding the input tables, and returns a
lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions import file_date, full_name, report_time
from cardwatch.operators import blacklist as bl
from cardwatch.operators import snapshots, transactions
from cardwatch.sources.tables import read_feed, read_table


def transaction_fact(spark: SparkSession, root: str) -> DataFrame:
    """Accepted transaction rows, typed (the rows the loader appends to the fact)."""
    return transactions.to_fact(read_feed(spark, root, "transaction_files"))


def payments(spark: SparkSession, root: str) -> DataFrame:
    """Accepted successful payments (selected on the stored text first, then parsed)."""
    return transactions.to_fact(transactions.successful_payments(read_feed(spark, root, "transaction_files")))


def blacklist_fact(spark: SparkSession, root: str) -> DataFrame:
    """Blacklist rows dated exactly at midnight of their file's date."""
    return bl.day_dated_rows(read_table(spark, root, "blacklist_files"))


def parse_transaction_fields(spark: SparkSession, root: str) -> DataFrame:
    """Each raw transaction row's parsed time and amount, and whether both parse."""
    return transactions.parse_fields(read_feed(spark, root, "transaction_files"))


def successful_payments(spark: SparkSession, root: str) -> DataFrame:
    """Typed successful payments, one row per accepted file row (repeats count)."""
    return payments(spark, root)


def quarantine_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction rows that fail validation, all fields as stored, with the reason."""
    return transactions.quarantine(read_feed(spark, root, "transaction_files"))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction file and reason, how many rows were quarantined.

    A feed export that breaks (a changed date format, amounts with a decimal
    point) shows up as one large count on the day the file arrives. The counts
    are combined on each partition before the shuffle, so the output has one row
    per file and reason whatever the file sizes.
    """
    rejected = transactions.quarantine(read_feed(spark, root, "transaction_files"))
    return rejected.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "file_name", file_date("file_name").alias("file_dt"), "reason", "n_rows"
    )


def load_transactions_rows(spark: SparkSession, root: str) -> DataFrame:
    """The typed fact rows of the pending transaction files (without writing them)."""
    return transaction_fact(spark, root)


def load_blacklist_rows(spark: SparkSession, root: str) -> DataFrame:
    """The blacklist fact rows of the pending blacklist files (without writing them)."""
    return blacklist_fact(spark, root)


def report_time_of_payments(spark: SparkSession, root: str) -> DataFrame:
    """Each successful payment with its report time, 00:13 on the next day."""
    return payments(spark, root).select(
        "trans_id", F.col("trans_date").alias("event_dt"), report_time("trans_date").alias("report_dt")
    )


def full_name_format(spark: SparkSession, root: str) -> DataFrame:
    """Each warehouse client's full name as the fraud report prints it."""
    return read_table(spark, root, "dwh_clients").select("client_id", full_name().alias("fio"))


def snapshot_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Terminal snapshot rows stamped with their file's date."""
    return snapshots.stamp_snapshot(read_table(spark, root, "terminal_files")).select(
        "terminal_id", "terminal_type", "terminal_city", "terminal_address", "file_name", "create_dt", "update_dt"
    )


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the newest terminals snapshot."""
    return snapshots.latest_snapshot(read_table(spark, root, "terminal_files")).select(
        "terminal_id", "terminal_type", "terminal_city", "terminal_address", "file_name"
    )


def late_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction file: accepted rows, rows dated before the file's date, largest delay."""
    return transactions.late_rows(read_feed(spark, root, "transaction_files"))


def duplicate_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids delivered more than once: rows, files, and distinct contents."""
    raw = read_feed(spark, root, "transaction_files")
    fields = ["transaction_date", "amount", "card_num", "oper_type", "oper_result", "terminal"]
    # Contents are compared by digest, NULL equal to NULL. With its length before it, a value never runs into the next one.
    values = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in fields]
    version = F.unhex(F.md5(F.concat(*values)))
    per_version = (
        raw.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id", version.alias("v"), "file_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_id = per_version.groupBy("transaction_id").agg(
        F.sum("n").alias("n_rows"),
        F.count_distinct("file_name").alias("n_files"),
        F.count_distinct("v").alias("n_versions"),
    )
    return per_id.filter(F.col("n_rows") > 1).select(
        "transaction_id", F.col("n_rows").cast("bigint"), "n_files", "n_versions"
    )


def backdated_blacklist_rows(spark: SparkSession, root: str) -> DataFrame:
    """Blacklist entries never loaded because no file lists them on their own date."""
    return bl.backdated_entries(read_table(spark, root, "blacklist_files"))


def scan_dated_files(spark: SparkSession, root: str) -> DataFrame:
    """Every pending file of the three feeds with its business date and row count."""
    parts = []
    for feed, table in (
        ("transactions", "transaction_files"),
        ("blacklist", "blacklist_files"),
        ("terminals", "terminal_files"),
    ):
        counts = read_table(spark, root, table).groupBy("file_name").agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(counts.select(F.lit(feed).alias("feed"), "file_name", file_date("file_name").alias("file_dt"), "n_rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def missing_snapshot_days(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days between a feed's first and last file that no file of that feed carries."""
    parts = []
    for feed, table in (
        ("transactions", "transaction_files"),
        ("blacklist", "blacklist_files"),
        ("terminals", "terminal_files"),
    ):
        days = read_table(spark, root, table).select(file_date("file_name").cast("date").alias("d")).distinct()
        span = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
        calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("d"))
        missing = calendar.join(days, "d", "left_anti")
        parts.append(missing.select(F.lit(feed).alias("feed"), F.col("d").cast("timestamp_ntz").alias("missing_dt")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def terminal_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Terminals added, removed and changed between consecutive daily snapshots."""
    return snapshots.snapshot_changes(read_table(spark, root, "terminal_files"), read_table(spark, root, "dwh_terminals"))


def terminal_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each terminal, from the warehouse's terminals and the daily snapshots."""
    return snapshots.terminal_versions(read_table(spark, root, "terminal_files"), read_table(spark, root, "dwh_terminals"))
