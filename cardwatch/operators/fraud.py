"""Fraud rules over the warehouse.

The chain links each client to its accounts, each account to its cards, and
each card to the successful payments made with it (the dimension stores card
numbers blank-padded, the feed bare, so the card side is right-trimmed). It is
a left join all the way, so clients without accounts, accounts without cards
and cards without payments each leave one chain row with NULLs after them.

Rules:

* type 1, passport: a payment after the client's passport expired, or any
  chain row of a client whose passport is blacklisted (payments from before the
  listing included, and chain rows without a payment included), made distinct
  over the twelve chain columns;
* type 2, account: a payment after the account's validity date, no distinct.

Both rules compare full timestamps strictly, and a NULL date never matches.

How it is planned. The payments are by far the largest input, so they are read
once and joined once. The chain's dimension part (client -> account -> card)
is built first and cut down to the *risky* card paths: blacklisted clients, or
paths whose earliest expiry lies before the latest payment time. Only payments
of risky cards reach the rules, and the fact side of that join can be pruned by
a runtime Bloom filter before it is shuffled. The left join to payments is
written as an inner join plus an anti-join with the distinct paid cards, which
keeps the hot corporate card out of any outer join (see
:mod:`cardwatch.operators.joins`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import full_name, report_time, strip_trailing_blanks
from cardwatch.operators.joins import heavy_keys, skew_safe_join
from cardwatch.session import checkpoint_root

CHAIN_COLUMNS = (
    "last_name",
    "first_name",
    "patronymic",
    "phone",
    "passport_num",
    "passport_valid_to",
    "trans_date",
    "account_num",
    "card_num",
    "trans_id",
    "oper_type",
    "oper_result",
)

CLIENT_COLUMNS = (
    "client_id",
    "last_name",
    "first_name",
    "patronymic",
    "passport_num",
    "passport_valid_to",
    "phone",
)

PAYMENT_COLUMNS = ("trans_id", "trans_date", "oper_type", "oper_result", "amt", "terminal")

TYPE_PASSPORT = "1"
TYPE_ACCOUNT = "2"


def dimension_paths(clients: DataFrame, accounts: DataFrame, cards: DataFrame, blacklist: DataFrame | None = None) -> DataFrame:
    """client -> account -> card paths, keeping clients without accounts and accounts without cards.

    With ``blacklist`` (distinct passports), each path carries ``blacklisted``.
    ``card_key`` is the card number without its trailing blanks.
    """
    c = clients.select(*CLIENT_COLUMNS)
    if blacklist is not None:
        listed = blacklist.select(F.col("passport_num").alias("_listed")).distinct()
        c = c.join(listed, c["passport_num"] == listed["_listed"], "left").select(
            *CLIENT_COLUMNS, F.col("_listed").isNotNull().alias("blacklisted")
        )
    a = accounts.select("account_num", "valid_to", F.col("client").alias("client_id"))
    k = cards.select("card_num", "account_num")
    return (
        c.join(a, "client_id", "left")
        .join(k, "account_num", "left")
        .withColumn("card_key", strip_trailing_blanks("card_num"))
    )


def _payments(payments: DataFrame) -> DataFrame:
    return payments.select(F.col("card_num").alias("tx_card"), *PAYMENT_COLUMNS)


class _PaymentProfile:
    """One aggregation of the payments per card, reused for three purposes.

    From the per-card row count and latest payment time come the heavy cards (to
    spread them over tasks), the set of cards that have any payment (for the
    chain rows without payments) and the latest payment time overall (to prune
    card paths that cannot break an expiry rule). The counts are combined on
    each partition before the shuffle. The profile has one row per card, so it
    is checkpointed (written under the session's checkpoint folder) the first
    time it is asked for, and every later use reads that copy.
    """

    def __init__(self, tx: DataFrame):
        self.per_card = (
            tx.filter(F.col("tx_card").isNotNull())
            .groupBy("tx_card")
            .agg(F.count(F.lit(1)).alias("n"), F.max("trans_date").alias("last_dt"))
        )
        self._stored = False

    def _store(self) -> None:
        if not self._stored:
            checkpoint_root(self.per_card.sparkSession)
            self.per_card = self.per_card.checkpoint(eager=True)
            self._stored = True

    def heavy(self) -> DataFrame:
        self._store()
        return heavy_keys(self.per_card, "tx_card", "n")

    def paid_cards(self) -> DataFrame:
        self._store()
        return self.per_card.select("tx_card")

    def latest(self):
        self._store()
        return self.per_card.select(F.max("last_dt")).scalar()


def payment_profile(payments: DataFrame) -> _PaymentProfile:
    """The per-card profile of ``payments``, for several rule runs over the same payments to share."""
    return _PaymentProfile(_payments(payments))


_NULL_PAYMENT = {
    "tx_card": "string",
    "trans_id": "string",
    "trans_date": "timestamp_ntz",
    "oper_type": "string",
    "oper_result": "string",
    "amt": "decimal(18,2)",
    "terminal": "string",
}


def _no_payment(paths: DataFrame, profile: _PaymentProfile) -> DataFrame:
    """Paths whose card has no payment at all (or that have no card), with NULL payment columns."""
    paid = profile.paid_cards()
    unpaid = paths.join(paid, paths["card_key"] == paid["tx_card"], "left_anti")
    return unpaid.withColumns({c: F.lit(None).cast(t) for c, t in _NULL_PAYMENT.items()})


def _paid(
    paths: DataFrame, tx: DataFrame, profile: _PaymentProfile, condition: Column | None = None, how: str = "inner"
) -> DataFrame:
    """Payments joined to the card paths that lead to them (and that pass ``condition``)."""
    with_card = paths.filter(F.col("card_key").isNotNull())
    return skew_safe_join(tx, with_card, "tx_card", "card_key", how, condition, heavy=profile.heavy())


def chain(clients: DataFrame, accounts: DataFrame, cards: DataFrame, payments: DataFrame) -> DataFrame:
    """The whole chain: every path with each of its payments, or once with NULL payment columns."""
    paths = dimension_paths(clients, accounts, cards)
    tx = _payments(payments)
    profile = _PaymentProfile(tx)
    return _paid(paths, tx, profile).unionByName(_no_payment(paths, profile))


def _risky(paths: DataFrame, profile: _PaymentProfile) -> DataFrame:
    """Paths that can break a rule: blacklisted, or an expiry before the latest payment time."""
    latest = profile.latest()
    earliest_expiry = F.least(F.col("passport_valid_to"), F.col("valid_to"))
    return paths.filter(F.col("card_key").isNotNull() & (F.col("blacklisted") | (earliest_expiry < latest)))


def _passport_rule() -> Column:
    return F.col("blacklisted") | (F.col("passport_valid_to") < F.col("trans_date"))


def _account_rule() -> Column:
    return F.col("valid_to") < F.col("trans_date")


def expired_passport_rows(clients: DataFrame, accounts: DataFrame, cards: DataFrame, payments: DataFrame) -> DataFrame:
    """Chain rows whose payment came after the passport's expiry; repeated payments repeat."""
    paths = dimension_paths(clients, accounts, cards)
    tx = _payments(payments)
    profile = _PaymentProfile(tx)
    risky = paths.filter(F.col("passport_valid_to") < profile.latest())
    return _paid(risky, tx, profile, F.col("passport_valid_to") < F.col("trans_date")).select(*CHAIN_COLUMNS)


def expired_account_rows(clients: DataFrame, accounts: DataFrame, cards: DataFrame, payments: DataFrame) -> DataFrame:
    """Type-2 events: chain rows whose payment came after the account's validity date, repeats kept."""
    paths = dimension_paths(clients, accounts, cards)
    tx = _payments(payments)
    profile = _PaymentProfile(tx)
    risky = paths.filter(F.col("valid_to") < profile.latest())
    return _paid(risky, tx, profile, _account_rule()).select(
        *CHAIN_COLUMNS, "client_id", F.lit(TYPE_ACCOUNT).alias("event_type")
    )


def blacklisted_passport_rows(
    clients: DataFrame, accounts: DataFrame, cards: DataFrame, payments: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Every chain row of a blacklisted client, with or without a payment."""
    paths = dimension_paths(clients, accounts, cards, blacklist).filter(F.col("blacklisted"))
    tx = _payments(payments)
    profile = _PaymentProfile(tx)
    return _paid(paths, tx, profile).unionByName(_no_payment(paths, profile)).select(*CHAIN_COLUMNS)


def cards_with_changes(now: DataFrame, before: DataFrame) -> DataFrame:
    """Cards (``card_key``) with a path of ``now`` that ``before`` lacks; both from :func:`dimension_paths`."""
    return now.subtract(before).filter(F.col("card_key").isNotNull()).select("card_key").distinct()


def cards_of_passports(clients: DataFrame, accounts: DataFrame, cards: DataFrame, passports: DataFrame) -> DataFrame:
    """Cards (``card_key``) with a path to a client who has one of these passports (``passport_num``)."""
    holders = clients.join(passports, "passport_num", "left_semi").select(F.col("client_id").alias("client"))
    held = accounts.join(holders, "client", "left_semi").select("account_num")
    found = cards.join(held, "account_num", "left_semi").select(strip_trailing_blanks("card_num").alias("card_key"))
    return found.filter(F.col("card_key").isNotNull()).distinct()


def fraud_events(
    clients: DataFrame,
    accounts: DataFrame,
    cards: DataFrame,
    payments: DataFrame,
    blacklist: DataFrame,
    profile: _PaymentProfile | None = None,
    complete_cards: DataFrame | None = None,
) -> DataFrame:
    """Both rules in one pass over the payments, with the columns that identify each event.

    Columns: the twelve chain columns, ``client_id``, ``event_type``. Type-1 rows
    are distinct over the chain columns (``client_id`` is the smallest of the
    clients sharing such a row); type-2 rows keep every repeat. ``profile``, from
    :func:`payment_profile` over the same payments, is computed when not given.
    ``complete_cards`` (``card_key``) are the cards of which all payments are given, when
    that isn't so for every card: only these can be told to have none.
    """
    paths = dimension_paths(clients, accounts, cards, blacklist)
    tx = _payments(payments)
    if profile is None:
        profile = _PaymentProfile(tx)
    risky = _risky(paths, profile)
    paid = _paid(risky, tx, profile, _passport_rule() | _account_rule())
    rules = _passport_rule().alias("breaks_passport_rule"), _account_rule().alias("breaks_account_rule")
    # Only payments that break a rule are stored; else each rule would shuffle all payments of risky cards for itself.
    paid = paid.select(*CHAIN_COLUMNS, "client_id", *rules).checkpoint()

    listed = paths.filter(F.col("blacklisted"))
    if complete_cards is not None:
        told = listed.join(complete_cards, "card_key", "left_semi").select(*listed.columns)
        listed = listed.filter(F.col("card_key").isNull()).unionByName(told)
    unpaid_listed = _no_payment(listed, profile).select(*CHAIN_COLUMNS, "client_id")
    type1_rows = paid.filter("breaks_passport_rule").select(*CHAIN_COLUMNS, "client_id").unionByName(unpaid_listed)
    type1 = (
        type1_rows.groupBy(*CHAIN_COLUMNS)
        .agg(F.min("client_id").alias("client_id"))
        .withColumn("event_type", F.lit(TYPE_PASSPORT))
    )
    type2 = paid.filter("breaks_account_rule").select(*CHAIN_COLUMNS, "client_id").withColumn(
        "event_type", F.lit(TYPE_ACCOUNT)
    )
    return type1.unionByName(type2)


def to_report(events: DataFrame, keep_keys: bool = False) -> DataFrame:
    """The six report columns (and, with ``keep_keys``, the event identity beside them)."""
    cols = [
        F.col("trans_date").alias("event_dt"),
        F.col("passport_num").alias("passport"),
        full_name().alias("fio"),
        "phone",
        "event_type",
        report_time("trans_date").alias("report_dt"),
    ]
    if keep_keys:
        cols += ["client_id", "account_num", "card_num", "trans_id"]
    return events.select(*cols)


def fraud_report(
    clients: DataFrame,
    accounts: DataFrame,
    cards: DataFrame,
    payments: DataFrame,
    blacklist: DataFrame,
    keep_keys: bool = False,
    profile: _PaymentProfile | None = None,
) -> DataFrame:
    """Type-1 and type-2 report rows; identical rows all stay."""
    return to_report(fraud_events(clients, accounts, cards, payments, blacklist, profile), keep_keys)


def flagged_payments(
    clients: DataFrame, accounts: DataFrame, cards: DataFrame, payments: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Payment rows that break any rule through any path, each payment row once (a semi-join)."""
    paths = dimension_paths(clients, accounts, cards, blacklist)
    tx = _payments(payments)
    profile = _PaymentProfile(tx)
    risky = _risky(paths, profile)
    flagged = _paid(risky, tx, profile, _passport_rule() | _account_rule(), how="left_semi")
    return flagged.withColumnRenamed("tx_card", "card_num")


__all__ = [
    "CHAIN_COLUMNS",
    "blacklisted_passport_rows",
    "cards_of_passports",
    "cards_with_changes",
    "chain",
    "dimension_paths",
    "expired_account_rows",
    "expired_passport_rows",
    "flagged_payments",
    "fraud_events",
    "fraud_report",
    "payment_profile",
    "to_report",
]
