"""Clients who belong together: tied by what they hold, or one person under two client ids."""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.components import connected_components
from cardwatch.operators.joins import skew_safe_join
from cardwatch.session import checkpoint_root, work_root

TRAITS = ("last", "first", "patronymic", "birth")
DIFFERENT, NEAR, EQUAL = 0, 1, 2


def holdings(clients: DataFrame, accounts: DataFrame, cards: DataFrame) -> DataFrame:
    """What each client has, ``client_id, held``: passport, phone, accounts, and the cards of these accounts.

    Blank values are left out. ``held`` starts with the kind, so that a phone never equals an account.
    """
    owned = accounts.select(F.col("client").alias("client_id"), "account_num").filter(F.trim("account_num") != "")
    carded = cards.select("account_num", "card_num").join(owned, "account_num")
    parts = [(clients, "passport_num"), (clients, "phone"), (owned, "account_num"), (carded, "card_num")]
    found = [
        part.filter(F.trim(column) != "").select("client_id", F.concat(F.lit(f"{column} "), column).alias("held"))
        for part, column in parts
    ]
    return found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3])


def linked_clients(held: DataFrame, listed: DataFrame) -> DataFrame:
    """Groups of two or more clients tied by equal holdings, however long the chain of ties.

    ``held`` comes from :func:`holdings`, ``listed`` has the ``client_id`` of each
    blacklisted client once. Returns ``client_id, group_id`` (the group's smallest client),
    ``n_clients`` and ``n_blacklisted``.

    The clients of one holding are each tied to its smallest client, not to each other: a
    phone that a third of all clients give costs one row for each of them. The holdings are
    stored first, since three steps read them.
    """
    spark, kept = held.sparkSession, work_root(held.sparkSession, "holdings")
    held.distinct().write.parquet(kept)
    held = spark.read.parquet(kept)
    shared = held.groupBy("held").agg(F.min("client_id").alias("smallest"), F.max("client_id").alias("largest"))
    shared = shared.filter("smallest <> largest").select(F.col("held").alias("same"), "smallest")
    ties = skew_safe_join(held, shared, "held", "same").select(F.col("client_id").alias("a"), F.col("smallest").alias("b"))
    members = connected_components(ties).select(F.col("node").alias("client_id"), F.col("root").alias("group_id"))
    flags = listed.select("client_id", F.lit(1).alias("listed"))
    groups = members.join(flags, "client_id", "left").groupBy(F.col("group_id").alias("of_group")).agg(
        F.count("*").alias("n_clients"), F.count("listed").alias("n_blacklisted")
    )
    return skew_safe_join(members, groups, "group_id", "of_group").drop("of_group")


def _traits(clients: DataFrame) -> DataFrame:
    """Names in lower case without outer blanks, and the date of birth; empty where missing. ``profile`` is all of them."""
    names = [F.coalesce(F.lower(F.trim(c)), F.lit("")).alias(t) for c, t in zip(("last_name", "first_name", "patronymic"), TRAITS)]
    birth = F.coalesce(F.col("date_of_birth").cast("date").cast("string"), F.lit("")).alias("birth")
    return clients.select("client_id", *names, birth).withColumn("profile", F.concat_ws("\n", *TRAITS))


def _one_letter_less(name: str) -> Column:
    """The name, and the name without each of its letters: names one typing error apart have one of these in common."""
    return F.transform(F.sequence(F.lit(0), F.length(name)), lambda i: F.concat(F.substring(name, F.lit(1), i), F.substring(name, i + 2, F.length(name))))


def _keys() -> Column:
    """Keys of which two records have one in common if they differ by one typing error in a name, or by a day of birth."""
    birth = F.col("birth").try_cast("date")
    lasts = F.transform(_one_letter_less("last"), lambda part: F.xxhash64(F.lit("last"), part, "first", "birth"))
    firsts = F.transform(_one_letter_less("first"), lambda part: F.xxhash64(F.lit("first"), part, "last", "birth"))
    days = F.transform(F.array(birth, F.date_add(birth, 1)), lambda day: F.xxhash64(F.lit("birth"), day, "last", "first"))
    known = F.least(*[F.length(t) for t in ("last", "first", "birth")]) > 0
    return F.when(known, F.array_distinct(F.concat(lasts, firsts, days)))


def met_profiles(profiles: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of profiles with a key in common, once each; a profile of several records also meets itself.

    A profile has dozens of keys, which the planner can't tell from the size of the table: it
    would collect them all to send them to every task. So both sides are sorted by key instead.
    """
    keyed = profiles.select(F.struct("profile", *TRAITS, "n").alias("a"), F.explode(_keys()).alias("key"))
    met = keyed.join(keyed.withColumnRenamed("a", "b").hint("merge"), "key")
    return met.filter("a.profile < b.profile OR (a.profile = b.profile AND a.n > 1)").select("a", "b").distinct()


def _compared(pairs: DataFrame) -> DataFrame:
    """Pairs with the likeness of each trait of ``a`` and ``b``; NULL where one of them lacks it."""
    def likeness(trait: str) -> Column:
        a, b = F.col(f"a.{trait}"), F.col(f"b.{trait}")
        if trait == "birth":
            near = F.abs(F.datediff(a.try_cast("date"), b.try_cast("date"))) == 1
        else:
            near = (F.levenshtein(a, b, 1) == 1) | (F.array_sort(F.split(a, "")) == F.array_sort(F.split(b, "")))
        return F.when((a == "") | (b == ""), None).when(a == b, EQUAL).when(near, NEAR).otherwise(DIFFERENT)

    return pairs.withColumns({f"{t}_likeness": likeness(t) for t in TRAITS})


def _chances(profiles: DataFrame, n_profiles: int, partners: int = 10) -> dict[str, list[float]]:
    """How often two random profiles are different, near and equal in each trait, from ``partners`` pairs for each profile."""
    record = F.struct(*TRAITS)
    dealt = Window.partitionBy(F.pmod(F.xxhash64("profile"), F.lit(1 + n_profiles // 1000))).orderBy(F.xxhash64(F.lit(1), "profile"))
    dealt_to = F.collect_list(record).over(dealt.rowsBetween(1, partners))
    pairs = _compared(profiles.select(record.alias("a"), dealt_to.alias("others")).select("a", F.explode("others").alias("b")))
    counts = [F.count_if(F.col(f"{t}_likeness") == level).alias(f"{t}{level}") for t in TRAITS for level in (DIFFERENT, NEAR, EQUAL)]
    found = pairs.agg(*counts).first()
    chances = {}
    for t in TRAITS:
        seen = [found[f"{t}{level}"] + 0.5 for level in (DIFFERENT, NEAR, EQUAL)]
        chances[t] = [s / sum(seen) for s in seen]
    return chances


def _learn_weights(patterns: list, chances: dict[str, list[float]], n_records: int) -> tuple[float, dict[str, list[float]]]:
    """Log odds that two records are one person: those of any pair, and what each trait's likeness adds.

    ``patterns`` holds the likeness of the traits and the number of such pairs. Expectation
    maximisation: judge the pairs by the present weights, then count how alike the traits
    are among those taken for one person. Ten pairs' worth of the first guess stay in the counts,
    so that a table with hardly any such pairs doesn't teach nonsense.
    """
    guess = [0.02, 0.08, 0.9]
    alike = {t: guess for t in TRAITS}
    all_pairs = max(n_records * (n_records - 1) / 2, 1)
    same = max(n_records / 100, 1)
    for _ in range(50):
        base = log(same / all_pairs)
        weights = {t: [log(m / u) for m, u in zip(alike[t], chances[t])] for t in TRAITS}
        counts = {t: [10 * g for g in guess] for t in TRAITS}
        same = 0.5
        for *levels, n in patterns:
            odds = base + sum(weights[t][level] for t, level in zip(TRAITS, levels) if level is not None)
            taken = n / (1 + exp(-max(odds, -500)))
            same += taken
            for t, level in zip(TRAITS, levels):
                if level is not None:
                    counts[t][level] += taken
        alike = {t: [c / sum(counts[t]) for c in counts[t]] for t in TRAITS}
    return base, weights


def same_person(clients: DataFrame, certainty: float = 0.9) -> DataFrame:
    """Pairs of records, ``client_id, other_id``, that are one person with a probability of ``certainty`` or more.

    Names and date of birth are compared; each may be missing, or slightly mistyped. How much
    the likeness of a trait says is learned from the table itself: from how often random
    records are as alike, and from the likely pairs. The driver gets counts only, at most one
    for each combination of likenesses.

    Only records with both names and a date of birth are paired, and only if they differ by one
    typing error in a name or by a day: so none meets everyone born on its day.
    Records equal in all traits are compared as one, so a profile that many records share
    costs no more than a rare one until its pairs are written out.
    """
    records = _traits(clients)
    profiles = records.groupBy("profile", *TRAITS).agg(F.count("*").alias("n"))
    size = profiles.agg(F.count("*").alias("profiles"), F.coalesce(F.sum("n"), F.lit(0)).alias("records")).first()
    likeness = [f"{t}_likeness" for t in TRAITS]
    n_pairs = F.when(F.col("a.profile") == F.col("b.profile"), F.expr("a.n * (a.n - 1) / 2")).otherwise(F.expr("double(a.n * b.n)"))
    pairs = _compared(met_profiles(profiles)).select(F.col("a.profile").alias("one"), F.col("b.profile").alias("two"), *likeness, n_pairs.alias("n"))
    # Counted now and judged later: kept, so that the pairs are found only once.
    checkpoint_root(clients.sparkSession)
    pairs = pairs.checkpoint()
    patterns = [tuple(r) for r in pairs.groupBy(*likeness).agg(F.sum("n")).collect()]
    base, weights = _learn_weights(patterns, _chances(profiles, size.profiles), size.records)
    odds = F.lit(base)
    for t in TRAITS:
        level = F.col(f"{t}_likeness")
        different, near, equal = weights[t]
        odds += F.when(level == DIFFERENT, different).when(level == NEAR, near).when(level == EQUAL, equal).otherwise(0.0)
    taken = pairs.filter(odds >= log(certainty / (1 - certainty))).select("one", "two")
    ones = records.select(F.col("profile").alias("one"), F.col("client_id").alias("a"))
    twos = records.select(F.col("profile").alias("two"), F.col("client_id").alias("b"))
    people = taken.join(ones, "one").join(twos, "two").filter("one <> two OR a < b")
    return people.select(F.least("a", "b").alias("client_id"), F.greatest("a", "b").alias("other_id"))
