"""Fraud report jobs and the analytics built on payments and on the report.

The rules read the warehouse dimensions as given (``dwh_*``), the accepted
successful payments of the transaction files, and the blacklist rows the loader
accepts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import fraud, patterns, person_links, snapshots, transactions
from cardwatch.operators.blacklist import blacklisted_passports
from cardwatch.operators.joins import skew_safe_join
from cardwatch.plans.feed_jobs import blacklist_fact, payments, terminal_history, transaction_fact
from cardwatch.schemas import REPORT_COLUMNS
from cardwatch.sources.tables import read_feed, read_table


def _dims(spark: SparkSession, root: str):
    return (
        read_table(spark, root, "dwh_clients"),
        read_table(spark, root, "dwh_accounts"),
        read_table(spark, root, "dwh_cards"),
    )


def _blacklist(spark: SparkSession, root: str) -> DataFrame:
    return blacklisted_passports(blacklist_fact(spark, root))


def client_activity(spark: SparkSession, root: str) -> DataFrame:
    """Every client linked to its accounts, cards and successful payments, keeping those without."""
    clients, accounts, cards = _dims(spark, root)
    rows = fraud.chain(clients, accounts, cards, payments(spark, root))
    return rows.select("client_id", "account_num", "card_num", "trans_id", "trans_date")


def on_blacklist(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse clients whose passport is on the blacklist fact."""
    clients = read_table(spark, root, "dwh_clients")
    listed = _blacklist(spark, root)
    return clients.join(listed, "passport_num", "left_semi").select("client_id", "passport_num")


def fraud_expired_passport(spark: SparkSession, root: str) -> DataFrame:
    """Chain rows with a payment made after the passport expired."""
    return fraud.expired_passport_rows(*_dims(spark, root), payments(spark, root))


def fraud_blacklisted_passport(spark: SparkSession, root: str) -> DataFrame:
    """All chain rows of clients with a blacklisted passport, with or without payments."""
    return fraud.blacklisted_passport_rows(*_dims(spark, root), payments(spark, root), _blacklist(spark, root))


def fraud_events(spark: SparkSession, root: str) -> DataFrame:
    """Both rules' events with their identifying columns."""
    return fraud.fraud_events(*_dims(spark, root), payments(spark, root), _blacklist(spark, root))


def fraud_passport(spark: SparkSession, root: str) -> DataFrame:
    """Report rows of event type 1."""
    events = fraud_events(spark, root).filter(F.col("event_type") == fraud.TYPE_PASSPORT)
    return fraud.to_report(events)


def fraud_expired_account(spark: SparkSession, root: str) -> DataFrame:
    """Report rows of event type 2."""
    return fraud.to_report(fraud.expired_account_rows(*_dims(spark, root), payments(spark, root)))


def fraud_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole fraud report over all history against the current dimensions."""
    return fraud.to_report(fraud_events(spark, root))


def fraud_summary_daily(spark: SparkSession, root: str) -> DataFrame:
    """Report rows and distinct passports per report time and event type."""
    return (
        fraud_report(spark, root)
        .groupBy("report_dt", "event_type")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("passport").alias("n_passports"))
    )


def client_fraud_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per client: report rows of each type, and the first and last flagged payment time."""
    events = fraud_events(spark, root)
    return events.groupBy("client_id").agg(
        F.count(F.when(F.col("event_type") == fraud.TYPE_PASSPORT, 1)).alias("n_type1"),
        F.count(F.when(F.col("event_type") == fraud.TYPE_ACCOUNT, 1)).alias("n_type2"),
        F.min("trans_date").alias("first_event_dt"),
        F.max("trans_date").alias("last_event_dt"),
    )


def fraud_by_terminal(spark: SparkSession, root: str) -> DataFrame:
    """Per terminal: payment rows that break any rule (each once) and their amount."""
    flagged = fraud.flagged_payments(*_dims(spark, root), payments(spark, root), _blacklist(spark, root))
    return flagged.groupBy("terminal").agg(
        F.count(F.lit(1)).alias("n_flagged"), F.sum("amt").cast("decimal(28,2)").alias("flagged_amt")
    )


def hidden_fraud_events(spark: SparkSession, root: str, synced: tuple[DataFrame, DataFrame, DataFrame] | None = None) -> DataFrame:
    """Report rows produced over the dimensions before the sync but not after it (multiset difference).

    Both reports run over the same payments, so they share one per-card payment profile.
    """
    from cardwatch.plans.dimension_jobs import sync_accounts, sync_cards, sync_clients

    tx, listed = payments(spark, root), _blacklist(spark, root)
    profile = fraud.payment_profile(tx)
    before = fraud.fraud_report(*_dims(spark, root), tx, listed, profile=profile)
    after_dims = synced or (sync_clients(spark, root), sync_accounts(spark, root), sync_cards(spark, root))
    after = fraud.fraud_report(*after_dims, tx, listed, profile=profile)
    return multiset_difference(before, after, list(REPORT_COLUMNS))


def multiset_difference(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``left`` minus rows of ``right``: a row k times left and j times right appears max(k - j, 0) times.

    Both sides are counted per distinct row first, so identical rows cost one
    row each in the shuffle; only the surplus is expanded again.
    """
    tagged = left.select(*columns, F.lit(1).alias("_d")).unionByName(right.select(*columns, F.lit(-1).alias("_d")))
    counted = tagged.groupBy(*columns).agg(F.sum("_d").alias("_surplus")).filter(F.col("_surplus") > 0)
    return counted.select(*columns, F.explode(F.sequence(F.lit(1), F.col("_surplus"))).alias("_i")).drop("_i")


def daily_payment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar day of payment time: payments, total amount, distinct cards."""
    tx = payments(spark, root).withColumn("pay_day", F.to_date("trans_date"))
    return tx.groupBy("pay_day").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.sum("amt").cast("decimal(28,2)").alias("total_amt"),
        F.count_distinct("card_num").alias("n_cards"),
    )


def terminal_city_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per day and terminal city: successful payments and their amount.

    Payments are first summed per (day, terminal), which collapses the hot
    terminals before any join, and only those sums meet the terminal dimension.
    """
    per_terminal = (
        payments(spark, root)
        .groupBy(F.to_date("trans_date").alias("pay_day"), "terminal")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amt").alias("amt"))
    )
    terminals = read_table(spark, root, "dwh_terminals").select(
        F.col("terminal_id"), F.col("terminal_city")
    )
    joined = per_terminal.join(terminals, per_terminal["terminal"] == terminals["terminal_id"], "left")
    return joined.groupBy("pay_day", "terminal_city").agg(
        F.sum("n").alias("n_payments"), F.sum("amt").cast("decimal(28,2)").alias("total_amt")
    )


def card_payment_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per payment card: count, amount, first and last use, and whether the warehouse knows it."""
    per_card = (
        payments(spark, root)
        .filter(F.col("card_num").isNotNull())
        .groupBy("card_num")
        .agg(
            F.count(F.lit(1)).alias("n_payments"),
            F.sum("amt").cast("decimal(28,2)").alias("total_amt"),
            F.min("trans_date").alias("first_dt"),
            F.max("trans_date").alias("last_dt"),
        )
    )
    known = read_table(spark, root, "dwh_cards").select(F.rtrim("card_num").alias("_known")).distinct()
    joined = per_card.join(known, per_card["card_num"] == known["_known"], "left")
    return joined.select(
        "card_num", "n_payments", "total_amt", "first_dt", "last_dt", F.col("_known").isNotNull().alias("known")
    )


def card_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Per card and calendar day of payment: successful payments, distinct terminals, amount, time span.

    A card used at many terminals within one day is a classic sign of a cloned
    card; sort or filter on ``n_terminals`` to review them. Payments without a
    card number are left out, and a NULL terminal is not counted as a terminal.
    The distinct count is planned as a pre-aggregation on (card, day, terminal),
    so the rows of a card used all day long are spread by terminal before they
    are counted.
    """
    tx = payments(spark, root).filter(F.col("card_num").isNotNull()).withColumn("pay_day", F.to_date("trans_date"))
    return tx.groupBy("card_num", "pay_day").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count_distinct("terminal").alias("n_terminals"),
        F.sum("amt").cast("decimal(28,2)").alias("total_amt"),
        F.min("trans_date").alias("first_dt"),
        F.max("trans_date").alias("last_dt"),
    )


def orphan_card_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Accepted transactions whose card is NULL or matches no warehouse card (trailing blanks removed)."""
    fact = transaction_fact(spark, root).select("trans_id", "card_num", "trans_date", "file_name")
    known = read_table(spark, root, "dwh_cards").select(F.rtrim("card_num").alias("_known")).distinct()
    return skew_safe_join(fact, known, "card_num", "_known", "left_anti")


def unknown_terminal_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Terminal codes of transactions that no warehouse terminal or snapshot knows."""
    from cardwatch.functions import file_date

    raw = read_feed(spark, root, "transaction_files").filter(F.col("terminal").isNotNull())
    per_terminal = raw.groupBy("terminal").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(F.struct(file_date("file_name").alias("d"), F.col("file_name").alias("f"))).alias("first"),
    )
    known = (
        read_table(spark, root, "dwh_terminals").select("terminal_id")
        .unionByName(read_table(spark, root, "terminal_files").select("terminal_id"))
        .filter(F.col("terminal_id").isNotNull())
        .distinct()
    )
    unknown = per_terminal.join(known, per_terminal["terminal"] == known["terminal_id"], "left_anti")
    return unknown.select("terminal", "n_rows", F.col("first.f").alias("first_file"))


def blacklist_unknown_passports(spark: SparkSession, root: str) -> DataFrame:
    """Blacklisted passports matching no client exactly, and whether they match once blanks are removed."""
    listed = _blacklist(spark, root)
    clients = read_table(spark, root, "dwh_clients").filter(F.col("passport_num").isNotNull())
    exact = clients.select(F.col("passport_num").alias("_p")).distinct()
    unknown = listed.join(exact, listed["passport_num"] == exact["_p"], "left_anti")
    squeezed = clients.select(F.regexp_replace("passport_num", " ", "").alias("_sq")).distinct()
    tagged = unknown.join(squeezed, F.regexp_replace(unknown["passport_num"], " ", "") == squeezed["_sq"], "left")
    return tagged.select("passport_num", F.col("_sq").isNotNull().alias("matches_without_blanks"))


def payment_terminal_version(spark: SparkSession, root: str) -> DataFrame:
    """Every successful payment with the city and address that its terminal had at that time."""
    return snapshots.terminals_at_payment(payments(spark, root), terminal_history(spark, root))


def unusual_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Successful payments far above what their card usually pays."""
    return patterns.unusual_amounts(payments(spark, root))


def compromised_terminals(spark: SparkSession, root: str) -> DataFrame:
    """Terminals whose cards are misused afterwards, by the rules on distant cities and on probed amounts."""
    facts = transaction_fact(spark, root)
    moved = patterns.distant_cities(transactions.successful_payments(facts), read_table(spark, root, "dwh_terminals"))
    return patterns.compromised_terminals(facts, moved.unionByName(patterns.amount_probing(facts)))


def linked_clients(spark: SparkSession, root: str) -> DataFrame:
    """Groups of clients tied by passports, phones, accounts or cards, at the last load or now, with their blacklisted members."""
    columns = ("client_id", "passport_num")
    now = [read_table(spark, root, name) for name in ("bank_clients", "bank_accounts", "bank_cards")]
    now[1:] = [table.withColumnRenamed("account", "account_num") for table in now[1:]]
    last_load = _dims(spark, root)
    clients = last_load[0].select(*columns).unionByName(now[0].select(*columns)).filter(F.col("client_id").isNotNull())
    ids = clients.select(F.col("client_id").alias("client")).distinct()
    # Accounts may name clients whom nobody knows. They are left out here, before holdings of all kinds are put together.
    held = [
        person_links.holdings(of.filter(F.col("client_id").isNotNull()), accounts.join(ids, "client", "left_semi"), cards)
        for of, accounts, cards in (last_load, now)
    ]
    listed = clients.join(_blacklist(spark, root), "passport_num", "left_semi").select("client_id").distinct()
    return person_links.linked_clients(held[0].unionByName(held[1]), listed)
