"""Fraud rules on the order of a card's payments, with the report columns of the other rules.

Both rules look back over a short time only. So payments are grouped by card and
time slot, each also copied to the next slot as something to look back on: a card
with a large share of all payments is spread over as many tasks as it has slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators import fraud
from cardwatch.operators.joins import skew_safe_join
from cardwatch.operators.transactions import PAYMENT, SUCCESS
from cardwatch.session import checkpoint_root

TYPE_DISTANT_CITIES = "3"
TYPE_AMOUNT_PROBING = "4"
REJECT = "REJECT"
SKETCH_SIZE = 1000


def _slotted(payments: DataFrame, seconds: int) -> DataFrame:
    """Payments by ``slot`` of this many seconds, and again, as ``past`` ones, in the next slot."""
    second = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("trans_date"))
    slot = F.floor(F.col("second") / seconds)
    copies = F.array(F.struct(slot.alias("slot"), F.lit(False).alias("past")), F.struct((slot + 1).alias("slot"), F.lit(True).alias("past")))
    return payments.withColumn("second", second).select("*", F.inline(copies))


def distant_cities(payments: DataFrame, terminals: DataFrame, minutes: int = 60) -> DataFrame:
    """Payments by a card that was used in another city at the same time or at most ``minutes`` before.

    Redelivered payments count once. Cities are compared in lower case without outer
    blanks; payments without card or city are ignored.
    """
    city = F.lower(F.trim("terminal_city"))
    cities = terminals.select("terminal_id", city.alias("city")).filter(F.col("city") != "")
    paid = payments.filter(F.col("card_num").isNotNull()).select("trans_id", "trans_date", "amt", "card_num", "terminal").distinct()
    located = paid.join(cities, paid["terminal"] == cities["terminal_id"])
    order = Window.partitionBy("card_num", "slot").orderBy("second")
    same_second = order.rangeBetween(Window.currentRow, Window.currentRow)
    seen = _slotted(located, 60 * minutes).select(
        "*", F.min("city").over(same_second).alias("first_city"), F.max("city").over(same_second).alias("last_city")
    )
    # The latest payment in another city comes right before a change of city, so no payment looks back on more than one.
    seen = seen.withColumn("one", F.lag(F.struct("second", "first_city", "last_city")).over(order))
    changed = F.least("first_city", "one.first_city") != F.greatest("last_city", "one.last_city")
    seen = seen.withColumn("left_at", F.when(changed, F.col("one.second")))
    elsewhere = F.max("left_at").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = seen.withColumn("elsewhere", elsewhere)
    # Without an earlier payment in another city, the comparison is NULL, which counts as false.
    moved = (F.col("first_city") != F.col("last_city")) | (F.col("second") - F.col("elsewhere") <= 60 * minutes)
    return seen.filter(moved & ~F.col("past")).select("trans_id", "trans_date", "card_num")


def amount_probing(facts: DataFrame, minutes: int = 20) -> DataFrame:
    """Payments that succeed right after two larger ones were rejected on the same card, all within ``minutes``.

    Attempts equal in card, time, amount and result count once. At the same time, the
    larger amount comes first, then a rejected attempt before a successful one.
    """
    tried = facts.filter((F.col("oper_type") == PAYMENT) & F.col("oper_result").isin(SUCCESS, REJECT) & F.col("card_num").isNotNull())
    once = tried.groupBy("card_num", "trans_date", "amt", "oper_result").agg(F.min("trans_id").alias("trans_id"))
    order = Window.partitionBy("card_num", "slot").orderBy("second", F.col("amt").desc(), "oper_result")
    attempt = F.struct("oper_result", "amt", "second")
    seen = _slotted(once, 60 * minutes).select("*", F.lag(attempt, 1).over(order).alias("one"), F.lag(attempt, 2).over(order).alias("two"))
    probing = (
        (F.col("oper_result") == SUCCESS) & (F.col("one.oper_result") == REJECT) & (F.col("two.oper_result") == REJECT)
        & (F.col("two.amt") > F.col("one.amt")) & (F.col("one.amt") > F.col("amt"))
        & (F.col("second") - F.col("two.second") <= 60 * minutes)
    )
    return seen.filter(probing & ~F.col("past")).select("trans_id", "trans_date", "card_num")


def unusual_amounts(payments: DataFrame, times: int = 10, least_payments: int = 10) -> DataFrame:
    """Payments of more than ``times`` the usual amount of their card: ``trans_id, trans_date, card_num, amt, usual_amt``.

    The usual amount on a day is the median of all payments on earlier days, once there are
    ``least_payments``. Redelivered payments count once; those without card are ignored.

    Each day of a card is summarised in a quantile sketch, and a day's past is the merged
    sketches before it. So no payment is read again for later days, and a card with a large
    share of all payments is no more than a few rows a day. Up to SKETCH_SIZE payments the
    median is exact, beyond that right to within about 0.3 % of the ranks.
    """
    paid = payments.filter(F.col("card_num").isNotNull()).select("trans_id", "trans_date", "card_num", "amt").distinct()
    paid = paid.withColumn("day", F.col("trans_date").cast("date"))
    days = paid.groupBy("card_num", "day").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double(F.col("amt").cast("double"), SKETCH_SIZE).alias("amounts")
    )
    earlier = Window.partitionBy("card_num").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    past = days.select("card_num", "day", F.sum("n").over(earlier).alias("n"), F.kll_merge_agg_double("amounts", SKETCH_SIZE).over(earlier).alias("amounts"))
    usual = past.filter(F.col("n") >= least_payments).select("card_num", "day", F.kll_sketch_get_quantile_double("amounts", F.lit(0.5)).alias("usual_amt"))
    # As a decimal, ten times the usual amount is exact.
    high = F.col("amt") > F.col("usual_amt").cast("decimal(18,2)") * times
    return paid.join(usual, ["card_num", "day"]).filter(high).select("trans_id", "trans_date", "card_num", "amt", "usual_amt")


def compromised_terminals(facts: DataFrame, misuse: DataFrame) -> DataFrame:
    """Per terminal, the cards used there and those misused anywhere later on: where many are, card data is probably stolen.

    ``misuse`` holds the payments that a rule flags. Returns ``terminal, n_cards, n_misused``
    and ``lift``: the share of misused cards among the terminal's, divided by that among all
    cards (NULL if none is misused). A card whose first use at the terminal isn't before its
    first misuse says nothing against the terminal.

    All uses of a card at a terminal shrink to their first before anything is joined.
    """
    uses = facts.filter(F.col("card_num").isNotNull() & F.col("terminal").isNotNull())
    first_uses = uses.groupBy("terminal", "card_num").agg(F.min("trans_date").alias("first_use"))
    first_misuse = misuse.groupBy("card_num").agg(F.min("trans_date").alias("first_misuse"))
    seen = first_uses.join(first_misuse, "card_num", "left")
    misused_card = F.when(F.col("first_misuse").isNotNull(), F.col("card_num"))
    everywhere = seen.agg((F.count_distinct(misused_card) / F.nullif(F.count_distinct("card_num"), F.lit(0))).alias("share"))
    terminals = seen.groupBy("terminal").agg(
        F.count("*").alias("n_cards"), F.count_if(F.col("first_use") < F.col("first_misuse")).alias("n_misused")
    )
    usual = F.nullif(everywhere.scalar(), F.lit(0.0))
    return terminals.withColumn("lift", F.col("n_misused") / F.col("n_cards") / usual)


def to_report(flagged: DataFrame, clients: DataFrame, accounts: DataFrame, cards: DataFrame, event_type: str) -> DataFrame:
    """Report rows, with their event's keys: one for each flagged payment and each path from its card to a client."""
    paths = fraud.dimension_paths(clients, accounts, cards).filter(F.col("card_key").isNotNull())
    # Counted by card before they are joined: kept, so that the rule runs only once.
    checkpoint_root(flagged.sparkSession)
    flagged = flagged.checkpoint()
    events = skew_safe_join(flagged.withColumnRenamed("card_num", "tx_card"), paths, "tx_card", "card_key")
    return fraud.to_report(events.withColumn("event_type", F.lit(event_type)), keep_keys=True)
