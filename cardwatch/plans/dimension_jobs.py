"""Jobs that extract source increments and sync the warehouse dimensions.

The jobs here compute; they do not write. The daily run
(:mod:`cardwatch.plans.daily`) writes their results to the warehouse, marks last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions import change_dt, differs
from cardwatch.operators import incremental, scd, snapshots
from cardwatch.schemas import ACCOUNTS, CARDS, CLIENTS, SOURCE_DIMENSIONS, TERMINALS, DimensionSpec
from cardwatch.sources.tables import read_table

SOURCE_TABLE = {"CLIENTS": "bank_clients", "ACCOUNTS": "bank_accounts", "CARDS": "bank_cards"}
TARGET_TABLE = {"CLIENTS": "dwh_clients", "ACCOUNTS": "dwh_accounts", "CARDS": "dwh_cards", "TERMINALS": "dwh_terminals"}


def _source(spark: SparkSession, root: str, spec: DimensionSpec) -> DataFrame:
    return scd.conform(read_table(spark, root, SOURCE_TABLE[spec.table_name]), spec)


def _target(spark: SparkSession, root: str, spec: DimensionSpec) -> DataFrame:
    return read_table(spark, root, TARGET_TABLE[spec.table_name]).select(*spec.columns)


def _marks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "load_marks")


def _increment(spark: SparkSession, root: str, spec: DimensionSpec) -> DataFrame:
    _, mark = incremental.read_mark(_marks(spark, root), spec)
    return incremental.extract_increment(_source(spark, root, spec), mark)


def _merged(spark: SparkSession, root: str, spec: DimensionSpec) -> DataFrame:
    """One source-fed dimension merged with its source, from the tables in ``root``."""
    _, mark = incremental.read_mark(_marks(spark, root), spec)
    return scd.merge(_target(spark, root, spec), _source(spark, root, spec), incremental.since(mark), spec)


def newest_terminal_snapshot(spark: SparkSession, root: str, terminal_files: DataFrame | None = None):
    """(snapshot rows stamped with their date, or None, and that date) for the newest terminals file.

    None when there is no file or the newest is older than the TERMINALS mark.
    """
    files = terminal_files if terminal_files is not None else read_table(spark, root, "terminal_files")
    _, mark = incremental.read_mark(_marks(spark, root), TERMINALS)
    return newest_snapshot_since(files, mark)


def newest_snapshot_since(files: DataFrame, mark):
    """The newest snapshot and its date when the date is at or after ``mark``; else (None, None)."""
    newest = snapshots.newest_file_date(files).first()["file_dt"]
    if newest is None or (mark is not None and newest < mark):
        return None, None
    latest = snapshots.latest_snapshot(files)
    return snapshots.stamp_snapshot(latest), newest


def sync_clients(spark: SparkSession, root: str) -> DataFrame:
    """dwh_clients after the sync from bank_clients."""
    return scd.merged_dimension(_merged(spark, root, CLIENTS))


def sync_accounts(spark: SparkSession, root: str) -> DataFrame:
    """dwh_accounts after the sync from bank_accounts."""
    return scd.merged_dimension(_merged(spark, root, ACCOUNTS))


def sync_cards(spark: SparkSession, root: str) -> DataFrame:
    """dwh_cards after the sync from bank_cards."""
    return scd.merged_dimension(_merged(spark, root, CARDS))


def sync_terminals(spark: SparkSession, root: str) -> DataFrame:
    """dwh_terminals after the sync from the newest terminals snapshot."""
    target = _target(spark, root, TERMINALS)
    snap, _ = newest_terminal_snapshot(spark, root)
    return target if snap is None else scd.merged_dimension(scd.merge(target, snap, F.lit(True), TERMINALS))


def conform_columns(spark: SparkSession, root: str) -> DataFrame:
    """bank_accounts in the warehouse layout, empty text as NULL."""
    return scd.conform(read_table(spark, root, "bank_accounts"), ACCOUNTS, empty_as_null=True)


def read_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Each dimension's extraction lower bound and whether its watermark row exists."""
    return incremental.low_marks(_marks(spark, root))


def incremental_extract(spark: SparkSession, root: str) -> DataFrame:
    """Source rows changed since their table's mark: table, key as stored, change time."""
    parts = [
        _increment(spark, root, spec).select(
            F.lit(spec.table_name).alias("table_name"),
            F.col(spec.key).alias("key_value"),
            change_dt().alias("change_dt"),
        )
        for spec in SOURCE_DIMENSIONS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def detect_changes(spark: SparkSession, root: str) -> DataFrame:
    """Accepted increment rows classified as 'insert' or 'update' (unchanged rows left out)."""
    parts = []
    for spec in SOURCE_DIMENSIONS:
        accepted, _ = scd.split_increment(_increment(spark, root, spec), spec.key)
        changes = scd.detect_changes(accepted, _target(spark, root, spec), spec)
        parts.append(
            changes.select(F.lit(spec.table_name).alias("table_name"), F.col(spec.key).alias("key_value"), "change")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def detect_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse keys gone from their source (terminals: from the newest snapshot at or after the mark)."""
    parts = []
    for spec in SOURCE_DIMENSIONS:
        gone = scd.detect_deletes(_target(spark, root, spec), _source(spark, root, spec), spec.key)
        parts.append(gone.select(F.lit(spec.table_name).alias("table_name"), F.col(spec.key).alias("key_value")))
    snap, _ = newest_terminal_snapshot(spark, root)
    if snap is not None:
        gone = scd.detect_deletes(_target(spark, root, TERMINALS), snap.filter(F.col("terminal_id").isNotNull()), "terminal_id")
        parts.append(gone.select(F.lit("TERMINALS").alias("table_name"), F.col("terminal_id").alias("key_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scd1_upsert(spark: SparkSession, root: str) -> DataFrame:
    """dwh_accounts with the accepted increment merged in (inserts and real updates), no deletes."""
    accepted, _ = scd.split_increment(_increment(spark, root, ACCOUNTS), ACCOUNTS.key)
    target = _target(spark, root, ACCOUNTS)
    return scd.upsert(target, scd.detect_changes(accepted, target, ACCOUNTS), ACCOUNTS)


def apply_deletes(spark: SparkSession, root: str) -> DataFrame:
    """dwh_cards without the cards gone from bank_cards, other rows unchanged."""
    return scd.apply_deletes(_target(spark, root, CARDS), _source(spark, root, CARDS), CARDS.key)


def new_marks(spark: SparkSession, root: str, terminal_files: DataFrame | None = None) -> dict:
    """The new mark per dimension (None keeps the current one)."""
    out = {
        spec.table_name: _merged(spark, root, spec).agg(F.max("accepted_dt")).first()[0] for spec in SOURCE_DIMENSIONS
    }
    _, out["TERMINALS"] = newest_terminal_snapshot(spark, root, terminal_files)
    return out


def advance_watermark(spark: SparkSession, root: str) -> DataFrame:
    """The watermark table after the four syncs."""
    marks = _marks(spark, root)
    return incremental.advance_marks(spark, marks, new_marks(spark, root))


def increment_key_check(spark: SparkSession, root: str) -> DataFrame:
    """NULL or repeated keys in each dimension's increment, with their row counts."""
    parts = []
    for spec in SOURCE_DIMENSIONS:
        bad = scd.key_problems(_increment(spark, root, spec), spec.key)
        parts.append(bad.select(F.lit(spec.table_name).alias("table_name"), F.col(spec.key).alias("key_value"), "n_rows"))
    snap, _ = newest_terminal_snapshot(spark, root)
    if snap is not None:
        bad = scd.key_problems(snap, "terminal_id")
        parts.append(bad.select(F.lit("TERMINALS").alias("table_name"), F.col("terminal_id").alias("key_value"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_dimension_changes(spark: SparkSession, root: str) -> DataFrame:
    """Source rows that differ from the warehouse but that the watermark will never extract."""
    parts = []
    for spec in SOURCE_DIMENSIONS:
        _, mark = incremental.read_mark(_marks(spark, root), spec)
        src = _source(spark, root, spec).withColumn("_change_dt", change_dt()).alias("s")
        tgt = _target(spark, root, spec).select(spec.key, *spec.tracked).alias("t")
        joined = src.join(tgt, F.col(f"s.{spec.key}") == F.col(f"t.{spec.key}"), "left")
        below = F.col("_change_dt").isNull()
        if mark is not None:
            below = below | (F.col("_change_dt") < F.lit(mark).cast("timestamp_ntz"))
        in_target = F.col(f"t.{spec.key}").isNotNull()
        late = (in_target & differs("s", "t", spec.tracked) & below) | (~in_target & F.col("_change_dt").isNull())
        parts.append(
            joined.filter(late).select(
                F.lit(spec.table_name).alias("table_name"),
                F.col(f"s.{spec.key}").alias("key_value"),
                F.col("_change_dt").alias("change_dt"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def dimension_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Keys where a synced dimension still disagrees with its source."""
    parts = []
    for spec in SOURCE_DIMENSIONS:
        synced = scd.merged_dimension(_merged(spark, root, spec))
        parts.append(scd.disagreements(synced, _source(spark, root, spec), spec))
    newest = snapshots.latest_snapshot(read_table(spark, root, "terminal_files"))
    parts.append(scd.disagreements(sync_terminals(spark, root), newest, TERMINALS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_dimension_rows(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose client, and cards whose account, are not in the warehouse."""
    clients = read_table(spark, root, "dwh_clients").select("client_id")
    accounts = read_table(spark, root, "dwh_accounts")
    cards = read_table(spark, root, "dwh_cards")
    lost_accounts = accounts.filter(F.col("client").isNotNull()).join(
        clients, accounts["client"] == clients["client_id"], "left_anti"
    )
    known_accounts = accounts.select(F.col("account_num").alias("_acc"))
    lost_cards = cards.filter(F.col("account_num").isNotNull()).join(
        known_accounts, cards["account_num"] == known_accounts["_acc"], "left_anti"
    )
    return lost_accounts.select(
        F.lit("ACCOUNTS").alias("table_name"), F.col("account_num").alias("key_value"), F.col("client").alias("missing_ref")
    ).unionByName(
        lost_cards.select(
            F.lit("CARDS").alias("table_name"), F.col("card_num").alias("key_value"), F.col("account_num").alias("missing_ref")
        )
    )


def shared_passports(spark: SparkSession, root: str) -> DataFrame:
    """Passports held by two or more warehouse clients, with the client ids in text order."""
    clients = read_table(spark, root, "dwh_clients").filter(F.col("passport_num").isNotNull())
    per_passport = clients.groupBy("passport_num").agg(
        F.count(F.lit(1)).alias("n_clients"), F.sort_array(F.collect_list("client_id")).alias("client_ids")
    )
    return per_passport.filter(F.col("n_clients") > 1)
