"""Rules on the order of payments against SQL, terminal versions by hand, and the load jobs against each other."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from cardwatch.operators import patterns
from cardwatch.operators.snapshots import terminal_versions, terminals_at_payment
from cardwatch.operators.transactions import to_fact
from cardwatch.plans import expected_sql as sql
from cardwatch.plans import feed_jobs, report_jobs, run_jobs
from cardwatch.sources.tables import read_table
from tests.conftest import assert_same, rows_of, sf_root, sql_rows

CASES = {
    "fraud_distant_cities": (run_jobs.fraud_distant_cities, sql.FRAUD_DISTANT_CITIES),
    "fraud_amount_probing": (run_jobs.fraud_amount_probing, sql.FRAUD_AMOUNT_PROBING),
    "erase_deleted_clients": (run_jobs.erase_deleted_clients, sql.ERASE_DELETED_CLIENTS),
    "fraud_report": (run_jobs.fraud_report, sql.FRAUD_REPORT),
    "sync_clients": (run_jobs.sync_clients, sql.SYNC_CLIENTS),
    "sync_accounts": (run_jobs.sync_accounts, sql.SYNC_ACCOUNTS),
    "sync_cards": (run_jobs.sync_cards, sql.SYNC_CARDS),
    "sync_terminals": (run_jobs.sync_terminals, sql.SYNC_TERMINALS),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_written_rows_match_sql(spark, name, scale):
    job, statement = CASES[name]
    assert_same(job(spark, sf_root(scale)), sf_root(scale), statement)


def test_terminal_versions_follow_the_snapshots(spark):
    # Made-up terminals: one moves, one vanishes and comes back, one is repeated in a file, one is new.
    start = [("P1", "POS", "A", "x"), ("P2", "POS", None, "x"), ("P3", "POS", "A", "x")]
    day = lambda n: dt.datetime(2026, 3, n)
    files = [
        ("P1", "POS", "B", "x", 2), ("P3", "POS", "B", "x", 2), ("P3", "POS", "C", "x", 2), (None, "POS", "A", "x", 2),
        ("P1", "POS", "B", "x", 10), ("P2", "POS", None, "x", 10), ("P3", "POS", "A", "x", 10), ("P4", "ATM", "A", "x", 10),
    ]
    found = terminal_versions(
        spark.createDataFrame([(*f[:4], f"terminals_{f[4]:02}032026.xlsx") for f in files], "terminal_id string, terminal_type string, terminal_city string, terminal_address string, file_name string"),
        spark.createDataFrame([(*s, day(1)) for s in start], "terminal_id string, terminal_type string, terminal_city string, terminal_address string, create_dt timestamp_ntz"),
    )
    assert sorted(rows_of(found)) == [
        ("P1", 1, "POS", "A", "x", day(1), day(2)), ("P1", 2, "POS", "B", "x", day(2), None),
        ("P2", 1, "POS", None, "x", day(1), day(2)), ("P2", 2, "POS", None, "x", day(10), None),
        ("P3", 1, "POS", "A", "x", day(1), None), ("P4", 1, "ATM", "A", "x", day(10), None),
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_payments_get_the_terminal_version_of_their_time(spark, scale):
    """Brute force: every version of the payment's terminal is tried."""
    root = sf_root(scale)
    versions = {}
    for v in feed_jobs.terminal_history(spark, root).collect():
        versions.setdefault(v.terminal_id, []).append(v)
    want = Counter()
    for p in feed_jobs.payments(spark, root).collect():
        fits = [v for v in versions.get(p.terminal, []) if v.valid_from <= p.trans_date and (v.valid_to is None or p.trans_date < v.valid_to)]
        assert len(fits) <= 1
        found = (fits[0].version, fits[0].terminal_city, fits[0].terminal_address) if fits else (None, None, None)
        want[p.trans_id, p.trans_date, p.terminal, *found] += 1
    got = rows_of(report_jobs.payment_terminal_version(spark, root))
    assert got == want and len({row[3] for row in got}) >= 2


def test_a_payment_at_the_moment_of_a_change_gets_the_new_version(spark):
    day = lambda n: dt.datetime(2026, 3, n)
    versions = spark.createDataFrame(
        [("P1", 1, "Omsk", "x", day(1), day(2)), ("P1", 2, None, "y", day(2), day(4))],
        "terminal_id string, version long, terminal_city string, terminal_address string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    times = [day(1) - dt.timedelta(seconds=1), day(1), day(2), day(3), day(4)]
    paid = spark.createDataFrame([(str(i), t, "P1") for i, t in enumerate(times)] + [("5", day(3), None)], "trans_id string, trans_date timestamp_ntz, terminal string")
    found = {r.trans_id: (r.version, r.terminal_address) for r in terminals_at_payment(paid, versions).collect()}
    assert found == {"0": (None, None), "1": (1, "x"), "2": (2, "y"), "3": (2, "y"), "4": (None, None), "5": (None, None)}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_unusual_amounts_match_sql(spark, scale):
    allowed = {row[:4]: row[4:] for row in sql_rows(sf_root(scale), sql.UNUSUAL_AMOUNTS)}
    found = rows_of(report_jobs.unusual_amounts(spark, sf_root(scale)))
    assert set(found.values()) == {1} and {row[:4] for row in found} <= set(allowed)
    assert {row for row, (_, greatest) in allowed.items() if row[3] > 10 * greatest} <= {row[:4] for row in found}
    assert all(float(allowed[row[:4]][0]) <= row[4] <= float(allowed[row[:4]][1]) for row in found)


def test_usual_amounts_of_a_busy_card_are_near_its_median(spark):
    """A card with far more payments than a sketch keeps: the ranks of what it gives are within a hundredth."""
    paid = spark.range(60_000).selectExpr(
        "string(id) trans_id", "timestamp_ntz'2026-03-01' + make_dt_interval(int(id % 30)) trans_date", "'A' card_num",
        "CAST(pmod(xxhash64(id), 100000) / 100 + 1 AS decimal(18,2)) amt",
    )
    high = paid.selectExpr("concat('h', day(trans_date)) trans_id", "trans_date", "card_num", "CAST(99999 AS decimal(18,2)) amt").distinct()
    found = patterns.unusual_amounts(paid.unionByName(high).unionByName(high)).collect()
    assert {r.trans_id for r in found} == {f"h{n}" for n in range(2, 31)}
    amounts = sorted((r.trans_date, float(r.amt)) for r in paid.collect())
    for r in found:
        earlier = [a for t, a in amounts if t < r.trans_date]
        assert sum(a <= r.usual_amt for a in earlier) >= 0.49 * len(earlier) <= sum(a >= r.usual_amt for a in earlier)


def _payments(spark, rows):
    """Made-up payments (id, time of day on 2 March 2026, amount, card, result, terminal)."""
    typed = [(i, dt.datetime.fromisoformat(f"2026-03-02 {t}"), Decimal(a), c, "PAYMENT", result, place) for i, t, a, c, result, place in rows]
    fields = "trans_id string, trans_date timestamp_ntz, amt decimal(18,2), card_num string, oper_type string, oper_result string, terminal string"
    return spark.createDataFrame(typed, fields)


def test_distant_cities_by_hand(spark):
    paid = _payments(spark, [
        ("a1", "10:30:00", 1, "A", "SUCCESS", "P1"), ("a2", "11:30:00", 1, "A", "SUCCESS", "P2"),  # exactly an hour, across a slot
        ("a3", "12:30:01", 1, "A", "SUCCESS", "P1"),  # a second too late
        ("b1", "09:00:00", 1, "B", "SUCCESS", "P1"), ("b2", "09:00:00", 1, "B", "SUCCESS", "P2"),  # at once: both
        ("c1", "09:10:00", 1, "C", "SUCCESS", "P1"), ("c2", "09:20:00", 1, "C", "SUCCESS", "P3"),  # one city, written differently
        ("d1", "09:10:00", 1, "D", "SUCCESS", "P1"), ("d2", "09:20:00", 1, "D", "SUCCESS", "P9"),  # unknown terminal
    ])
    terminals = spark.createDataFrame([("P1", "Omsk"), ("P2", "Tver"), ("P3", " OMSK")], "terminal_id string, terminal_city string")
    assert {r.trans_id for r in patterns.distant_cities(paid, terminals).collect()} == {"a2", "b1", "b2"}


def test_amount_probing_by_hand(spark):
    tried = _payments(spark, [
        ("a1", "10:19:59", 900, "A", "REJECT", "P1"), ("a2", "10:30:00", 500, "A", "REJECT", "P1"), ("a3", "10:39:59", 100, "A", "SUCCESS", "P1"),
        ("b1", "10:19:59", 900, "B", "REJECT", "P1"), ("b2", "10:30:00", 500, "B", "REJECT", "P1"), ("b3", "10:40:00", 100, "B", "SUCCESS", "P1"),
        ("c1", "10:00:00", 100, "C", "SUCCESS", "P1"), ("c2", "10:00:00", 900, "C", "REJECT", "P1"), ("c3", "10:00:00", 500, "C", "REJECT", "P1"),
        ("d1", "10:00:00", 500, "D", "REJECT", "P1"), ("d2", "10:01:00", 900, "D", "REJECT", "P1"), ("d3", "10:02:00", 100, "D", "SUCCESS", "P1"),
        ("e1", "10:00:00", 900, "E", "REJECT", "P1"), ("e2", "10:01:00", 500, "E", "REJECT", "P1"), ("e3", "10:02:00", 500, "E", "SUCCESS", "P1"),
    ])
    # A: exactly twenty minutes, over a slot's end. B: a second more. C: all at one time, larger first. D: rising. E: not smaller.
    assert {r.trans_id for r in patterns.amount_probing(tried).collect()} == {"a3", "c1"}


def test_only_complete_files_are_loaded(spark, small_root):
    rows = {r.file_name: r for r in run_jobs.load_complete_files(spark, small_root).collect()}
    assert any(not r.complete for r in rows.values()) and any(r.n_announced is None for r in rows.values())
    for r in rows.values():
        assert r.complete == (r.n_announced is None or r.n_received >= r.n_announced)
    accepted = read_table(spark, small_root, "transaction_files").transform(to_fact).groupBy("file_name").count()
    accepted = {r.file_name: r["count"] for r in accepted.collect()}
    assert all(r.n_loaded == (accepted.get(name, 0) if r.complete else 0) for name, r in rows.items())


def test_a_payment_looks_back_on_one_change_of_city(spark):
    """Brute force on made-up payments; a busy card's payments are not compared with the whole hour before each."""
    places = {"P1": "A", "P2": "B", "P3": " a ", "P4": None}
    start = dt.datetime(2026, 3, 1, 9)
    made = [(f"t{n}", start + dt.timedelta(seconds=n * n * 37 % 90_000 // 60 * 60), Decimal(n), f"C{n % 3}", f"P{1 + n * n % 11 % 4}") for n in range(150)]
    payments = spark.createDataFrame(made, "trans_id string, trans_date timestamp_ntz, amt decimal(18,2), card_num string, terminal string")
    terminals = spark.createDataFrame(list(places.items()), "terminal_id string, terminal_city string")
    found = patterns.distant_cities(payments, terminals)
    city = lambda p: (places[p[4]] or "").strip().lower()
    hour = dt.timedelta(hours=1)
    want = {
        p[0] for p in made for q in made
        if p[3] == q[3] and city(p) and city(q) and city(p) != city(q) and dt.timedelta() <= p[1] - q[1] <= hour
    }
    assert {r.trans_id for r in found.collect()} == want
    assert 0 < len(want) < 110
    assert "-3600" not in found._jdf.queryExecution().optimizedPlan().toString()
