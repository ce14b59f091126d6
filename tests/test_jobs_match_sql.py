"""Each job against its SQL statement of the same result, on two scales and on the odd-rows copy."""

from __future__ import annotations

import pytest

from cardwatch.plans import dimension_jobs as dj
from cardwatch.plans import expected_sql as sql
from cardwatch.plans import feed_jobs as fj
from cardwatch.plans import report_jobs as rj
from tests.conftest import assert_same, sf_root

CASES = {
    "parse_transaction_fields": (fj.parse_transaction_fields, sql.PARSE_TRANSACTION_FIELDS),
    "successful_payments": (fj.successful_payments, sql.SUCCESSFUL_PAYMENTS),
    "load_transactions_rows": (fj.load_transactions_rows, sql.LOAD_TRANSACTIONS),
    "quarantine_transactions": (fj.quarantine_transactions, sql.QUARANTINE_TRANSACTIONS),
    "quarantine_summary": (fj.quarantine_summary, sql.QUARANTINE_SUMMARY),
    "load_blacklist_rows": (fj.load_blacklist_rows, sql.LOAD_BLACKLIST),
    "report_time": (fj.report_time_of_payments, sql.REPORT_TIME),
    "full_name_format": (fj.full_name_format, sql.FULL_NAME_FORMAT),
    "snapshot_stamp": (fj.snapshot_stamp, sql.SNAPSHOT_STAMP),
    "latest_snapshot": (fj.latest_snapshot, sql.LATEST_SNAPSHOT),
    "late_transactions": (fj.late_transactions, sql.LATE_TRANSACTIONS),
    "duplicate_transactions": (fj.duplicate_transactions, sql.DUPLICATE_TRANSACTIONS),
    "backdated_blacklist_rows": (fj.backdated_blacklist_rows, sql.BACKDATED_BLACKLIST_ROWS),
    "scan_dated_files": (fj.scan_dated_files, sql.SCAN_DATED_FILES),
    "missing_snapshot_days": (fj.missing_snapshot_days, sql.MISSING_SNAPSHOT_DAYS),
    "client_activity": (rj.client_activity, sql.CLIENT_ACTIVITY),
    "on_blacklist": (rj.on_blacklist, sql.ON_BLACKLIST),
    "fraud_expired_passport": (rj.fraud_expired_passport, sql.FRAUD_EXPIRED_PASSPORT),
    "fraud_blacklisted_passport": (rj.fraud_blacklisted_passport, sql.FRAUD_BLACKLISTED_PASSPORT),
    "fraud_passport": (rj.fraud_passport, sql.FRAUD_PASSPORT),
    "fraud_expired_account": (rj.fraud_expired_account, sql.FRAUD_EXPIRED_ACCOUNT),
    "fraud_report": (rj.fraud_report, sql.FRAUD_REPORT),
    "fraud_summary_daily": (rj.fraud_summary_daily, sql.FRAUD_SUMMARY_DAILY),
    "client_fraud_profile": (rj.client_fraud_profile, sql.CLIENT_FRAUD_PROFILE),
    "daily_payment_summary": (rj.daily_payment_summary, sql.DAILY_PAYMENT_SUMMARY),
    "terminal_city_activity": (rj.terminal_city_activity, sql.TERMINAL_CITY_ACTIVITY),
    "card_payment_activity": (rj.card_payment_activity, sql.CARD_PAYMENT_ACTIVITY),
    "card_velocity": (rj.card_velocity, sql.CARD_VELOCITY),
    "fraud_by_terminal": (rj.fraud_by_terminal, sql.FRAUD_BY_TERMINAL),
    "orphan_card_transactions": (rj.orphan_card_transactions, sql.ORPHAN_CARD_TRANSACTIONS),
    "unknown_terminal_transactions": (rj.unknown_terminal_transactions, sql.UNKNOWN_TERMINAL_TRANSACTIONS),
    "blacklist_unknown_passports": (rj.blacklist_unknown_passports, sql.BLACKLIST_UNKNOWN_PASSPORTS),
    "shared_passports": (dj.shared_passports, sql.SHARED_PASSPORTS),
    "orphan_dimension_rows": (dj.orphan_dimension_rows, sql.ORPHAN_DIMENSION_ROWS),
    "conform_columns": (dj.conform_columns, sql.CONFORM_COLUMNS),
    "read_watermark": (dj.read_watermark, sql.READ_WATERMARK),
    "incremental_extract": (dj.incremental_extract, sql.INCREMENTAL_EXTRACT),
    "detect_changes": (dj.detect_changes, sql.DETECT_CHANGES),
    "detect_deletes": (dj.detect_deletes, sql.DETECT_DELETES),
    "scd1_upsert": (dj.scd1_upsert, sql.SCD1_UPSERT),
    "apply_deletes": (dj.apply_deletes, sql.APPLY_DELETES),
    "sync_clients": (dj.sync_clients, sql.SYNC_CLIENTS),
    "sync_accounts": (dj.sync_accounts, sql.SYNC_ACCOUNTS),
    "sync_cards": (dj.sync_cards, sql.SYNC_CARDS),
    "sync_terminals": (dj.sync_terminals, sql.SYNC_TERMINALS),
    "advance_watermark": (dj.advance_watermark, sql.ADVANCE_WATERMARK),
    "increment_key_check": (dj.increment_key_check, sql.INCREMENT_KEY_CHECK),
    "late_dimension_changes": (dj.late_dimension_changes, sql.LATE_DIMENSION_CHANGES),
    "dimension_reconciliation": (dj.dimension_reconciliation, sql.DIMENSION_RECONCILIATION),
    "terminal_snapshot_changes": (fj.terminal_snapshot_changes, sql.TERMINAL_SNAPSHOT_CHANGES),
    "compromised_terminals": (rj.compromised_terminals, sql.COMPROMISED_TERMINALS),
    "linked_clients": (rj.linked_clients, sql.LINKED_CLIENTS),
    "hidden_fraud_events": (rj.hidden_fraud_events, sql.HIDDEN_FRAUD_EVENTS),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    job, statement = CASES[name]
    root = sf_root(scale)
    assert_same(job(spark, root), root, statement)
