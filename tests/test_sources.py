"""Readers: transaction CSV files, XLSX sheets, file listing and JDBC slicing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from cardwatch.schemas import BLACKLIST_SHEET_SCHEMA
from cardwatch.sources.files import list_dated_files, read_transaction_files
from cardwatch.sources.jdbc import key_slices
from cardwatch.sources.xlsx import read_sheets
from tests.conftest import rows_of
from cardwatch.sinks.workbooks import write_workbook

HEADER = "transaction_id;transaction_date;amount;card_num;oper_type;oper_result;terminal"


def test_csv_binds_by_position_and_keeps_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up rows for the test: leading zeros, a decimal comma, an empty field, a blank-padded value.
    lines = [
        HEADER,
        "000123;2026-03-01 10:00:00;1046,40;9000000000000001;PAYMENT;SUCCESS;P0001",
        "000124;2026-03-01 10:00:01;;9000000000000002;PAYMENT;;A0002",
        "000125; 2026-03-01 10:00:02;12;9000000000000003;PAYMENT;SUCCESS;P0003",
    ]
    with open(os.path.join(folder, "transactions_01032026.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    with open(os.path.join(folder, "notes.txt"), "w", encoding="utf-8") as f:
        f.write("not a feed file\n")
    got = rows_of(read_transaction_files(spark, folder))
    name = "transactions_01032026.txt"
    assert got == rows_of(
        spark.createDataFrame(
            [
                ("000123", "2026-03-01 10:00:00", "1046,40", "9000000000000001", "PAYMENT", "SUCCESS", "P0001", name),
                ("000124", "2026-03-01 10:00:01", None, "9000000000000002", "PAYMENT", None, "A0002", name),
                ("000125", " 2026-03-01 10:00:02", "12", "9000000000000003", "PAYMENT", "SUCCESS", "P0003", name),
            ],
            "a string, b string, c string, d string, e string, f string, g string, h string",
        )
    )


def test_xlsx_reads_named_sheet_only(spark):
    folder = tempfile.mkdtemp(prefix="xlsx-")
    # Made-up passports for the test, one with a trailing blank and one without its blank.
    rows = [
        ("date", "passport"),
        (dt.datetime(2026, 3, 1), "0123 456789"),
        (dt.datetime(2026, 3, 1, 14, 30, 5), "0123 456789 "),
        (None, "0123456789"),
        (dt.datetime(2025, 12, 31), None),
    ]
    write_workbook(
        os.path.join(folder, "passport_blacklist_01032026.xlsx"),
        {"notes": [("x",), ("ignored",)], "blacklist": rows},
    )
    write_workbook(
        os.path.join(folder, "passport_blacklist_02032026.xlsx"),
        {"blacklist": rows[:2]},
        shared=False,
    )
    df = read_sheets(spark, folder, "passport_blacklist_*.xlsx", "blacklist", BLACKLIST_SHEET_SCHEMA)
    got = rows_of(df)
    want = {}
    for r in rows[1:]:
        key = (r[0], r[1], "passport_blacklist_01032026.xlsx")
        want[key] = want.get(key, 0) + 1
    want[(rows[1][0], rows[1][1], "passport_blacklist_02032026.xlsx")] = 1
    assert dict(got) == want


def test_listing_dated_files(spark):
    folder = tempfile.mkdtemp(prefix="list-")
    for name in ("terminals_31012026.xlsx", "terminals_01022026.xlsx", "other.xlsx"):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(b"x")
    got = {r["file_name"]: r["file_dt"] for r in list_dated_files(spark, folder, "terminals_*.xlsx").collect()}
    assert got == {
        "terminals_31012026.xlsx": dt.datetime(2026, 1, 31),
        "terminals_01022026.xlsx": dt.datetime(2026, 2, 1),
    }


def test_key_slices_cover_every_value_once():
    values = ["0000000001", "0000000005", "0000000010", "0000000011", "9", "", None]
    clauses = key_slices("k", ["0000000005", "0000000010"])

    def holds(clause, v):
        if clause == "k IS NULL":
            return v is None
        if v is None:
            return False
        parts = [p.strip() for p in clause.split("AND")]
        ok = True
        for p in parts:
            _, op, lit = p.split(" ", 2)
            lit = lit.strip("'")
            ok &= (v < lit) if op == "<" else (v >= lit)
        return ok

    for v in values:
        assert sum(holds(c, v) for c in clauses) == 1
