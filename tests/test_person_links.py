"""Clients tied by what they hold, and one person under two ids, on small made-up tables; terminals by hand."""

from __future__ import annotations

import datetime as dt

from cardwatch.operators import patterns
from cardwatch.operators.person_links import holdings, linked_clients, met_profiles, same_person
from tests.conftest import rows_of

NAMES = "client_id string, last_name string, first_name string, patronymic string, date_of_birth timestamp_ntz"


def test_a_chain_of_ties_is_one_group(spark):
    clients = spark.createDataFrame(
        [("a", "1", None), ("b", "1", "7"), ("c", None, "7"), ("d", " ", ""), ("e", " ", ""), ("f", "7", "1"), ("g", "2", None), ("h", "3", None)],
        "client_id string, passport_num string, phone string",
    )
    accounts = spark.createDataFrame([("A1", "c"), ("A1", "h"), ("A2", "g"), ("", "d"), ("", "e")], "account_num string, client string")
    cards = spark.createDataFrame([("C1", "A2"), ("C1", "A1"), (None, "A2")], "card_num string, account_num string")
    listed = spark.createDataFrame([("b",), ("h",), ("f",)], "client_id string")
    found = rows_of(linked_clients(holdings(clients, accounts, cards), listed))
    # Blank values tie nobody, and a phone doesn't equal a passport.
    assert found == {(client, "a", 5, 2): 1 for client in "abcgh"}


def test_no_ties_give_no_groups(spark):
    held = spark.createDataFrame([], "client_id string, held string")
    assert linked_clients(held, held.select("client_id")).count() == 0
    assert same_person(spark.createDataFrame([], NAMES)).count() == 0


def test_holdings_are_worked_out_once(spark):
    """Putting them together joins every dimension, so the steps that need them read a stored copy."""
    kinds, seen = "client_id string, held string", spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    held = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "y")], kinds).mapInArrow(counted, kinds)
    listed = spark.createDataFrame([("b",)], "client_id string")
    assert rows_of(linked_clients(held, listed)) == {("a", "a", 2, 1): 1, ("b", "a", 2, 1): 1}
    assert seen.value == 3


def test_twins_are_two_people_and_typing_errors_are_one(spark):
    born = [dt.datetime(1950, 1, 1) + dt.timedelta(days=97 * n) for n in range(200)]
    word = lambda n: "".join("bdfgklmnrstvz"[n // 13**i % 13] + "aeiou"[(n + i) % 5] for i in range(3))
    strangers = [(f"s{n}", word(7 * n), word(1000 + 11 * n), word(500 + n % 40), born[n]) for n in range(200)]
    again = [(f"t{n}", f" {last.upper()} ", first, None, day) for n, (_, last, first, _, day) in enumerate(strangers[:60])]
    twin = [("u0", strangers[150][1], "Wexwix", *strangers[150][3:])]
    unknown = [("v0", None, "Xo", None, born[0]), ("v1", None, "Xo", None, born[0]), ("v2", "Yx", "Yx", None, None)]
    found = rows_of(same_person(spark.createDataFrame(strangers + again + twin + unknown, NAMES)))
    assert found == {(f"s{n}", f"t{n}"): 1 for n in range(60)}


def test_only_uses_before_the_misuse_count(spark):
    at = lambda hour: dt.datetime(2026, 3, 2, hour)
    uses = [("A", "P1", 1), ("A", "P1", 9), ("A", "P2", 5), ("A", "P3", 6), ("B", "P1", 1), ("B", "P3", 2), (None, "P1", 1), ("B", None, 1)]
    facts = spark.createDataFrame([(card, place, at(hour)) for card, place, hour in uses * 2], "card_num string, terminal string, trans_date timestamp_ntz")
    misuse = spark.createDataFrame([("A", at(5)), ("A", at(8))], "card_num string, trans_date timestamp_ntz")
    assert rows_of(patterns.compromised_terminals(facts, misuse)) == {("P1", 2, 1, 1.0): 1, ("P2", 1, 0, 0.0): 1, ("P3", 2, 0, 0.0): 1}
    assert {r.lift for r in patterns.compromised_terminals(facts, misuse.limit(0)).collect()} == {None}


def test_keys_of_profiles_are_never_collected(spark):
    """Each profile has dozens of keys, so even a small table's are sorted and not sent to every task."""
    profiles = spark.createDataFrame(
        [("a", "petrov", "ivan", "", "1990-01-01", 2), ("b", "petrow", "ivan", "", "1990-01-01", 1), ("c", "sidorov", "oleg", "", "1990-01-01", 1)],
        "profile string, last string, first string, patronymic string, birth string, n long",
    )
    met = met_profiles(profiles)
    assert sorted((r.a.profile, r.b.profile) for r in met.collect()) == [("a", "a"), ("a", "b")]
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()
