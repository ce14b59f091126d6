"""Erasing deleted clients from the report mart, on made-up clients and events."""

from __future__ import annotations

import datetime as dt

from cardwatch.sinks.mart import KEYED_COLUMNS, MART_SCHEMA, ReportMart, clients_to_keep


def test_events_outlive_their_clients(spark, tmp_path):
    at = dt.datetime(2026, 3, 2)
    person = lambda client, passport: (client, "L", "F", None, passport, None, "7")
    clients = spark.createDataFrame(
        [person("a", "1"), person("b", "1"), person("c", "2"), person("d", "2"), person("e", "3")],
        "client_id string, last_name string, first_name string, patronymic string, passport_num string, passport_valid_to timestamp_ntz, phone string",
    )
    accounts = spark.createDataFrame([("A1", "a"), ("A5", "e")], "account_num string, client string")
    event = lambda passport, client, account: (at, passport, "L F ", "7", "1", at, client, account, None, None)
    # "a" has an account, so the rows without one come from "b", and from "c" and "d" together.
    rows = [event("1", "a", "A1"), event("1", "b", None), event("2", "c", None), event("2", "c", "old"), event("3", "e", "A5"), event("3", "e", "A5")]
    report = spark.createDataFrame(rows, ", ".join(f"{c} {MART_SCHEMA[c].dataType.simpleString()}" for c in KEYED_COLUMNS))
    mart = ReportMart(spark, str(tmp_path))
    mart.write(report)
    keep = clients_to_keep(spark.createDataFrame([("b",), ("d",), ("new",)], "client_id string"), clients, accounts)
    assert mart.erase_clients(keep)
    found = sorted((r.client_id, r.account_num or "", r.passport, r.fio, r.phone) for r in mart.read(with_keys=True).collect())
    gone = (None, None, None)
    assert found == [("a", "A1", *gone), ("b", "", "1", "L F ", "7"), ("c", "", "2", "L F ", "7"), ("c", "old", *gone), ("e", "A5", *gone), ("e", "A5", *gone)]
    assert not mart.erase_clients(keep)
    assert mart.write(report).count() == 0 and mart.read().count() == 6
