"""Both fraud rules on a few made-up payments."""

from __future__ import annotations

import datetime as dt

from cardwatch.operators.fraud import fraud_events


def test_payments_are_read_for_the_profile_and_once_for_both_rules(spark):
    day = lambda n: dt.datetime(2026, 3, n)
    clients = spark.createDataFrame(
        [("a", "A", "A", None, "1", day(5), None), ("b", "B", "B", None, "2", None, None), ("c", "C", "C", None, "3", None, None)],
        "client_id string, last_name string, first_name string, patronymic string, passport_num string, passport_valid_to timestamp_ntz, phone string",
    )
    accounts = spark.createDataFrame([("A1", day(7), "a"), ("B1", None, "b")], "account_num string, valid_to timestamp_ntz, client string")
    cards = spark.createDataFrame([("K1  ", "A1"), ("K2", "B1")], "card_num string, account_num string")
    paid = [("K1", "t4", day(4)), ("K1", "t6", day(6)), ("K1", "t8", day(8)), ("K1", "t8", day(8)), ("K2", "u1", day(1)), (None, "v1", day(9))]
    kinds = "card_num string, trans_id string, trans_date timestamp_ntz, oper_type string, oper_result string, amt decimal(18,2), terminal string"
    rows = spark.createDataFrame([(*row, "PAYMENT", "SUCCESS", None, None) for row in paid], kinds)
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    listed = spark.createDataFrame([("2",), ("3",)], "passport_num string")
    events = fraud_events(clients, accounts, cards, rows.mapInArrow(counted, kinds), listed)
    found = sorted((r.event_type, r.client_id, r.trans_id or "") for r in events.collect())
    assert found == [("1", "a", "t6"), ("1", "a", "t8"), ("1", "b", "u1"), ("1", "c", ""), ("2", "a", "t8"), ("2", "a", "t8")]
    assert seen.value == 2 * len(paid)
