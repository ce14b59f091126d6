"""Passport blacklist feed.

Each daily workbook is cumulative: it lists every entry so far. The loader keeps
only the rows dated exactly at midnight of the file's own date, which yields each
day's new listings once; entries that first appear in a later file than their
date (backdated) are therefore never loaded, and :func:`backdated_entries`
reports them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import file_date


def day_dated_rows(files: DataFrame) -> DataFrame:
    """Blacklist fact rows: passport_num as stored (NULL kept) and entry_dt, identical rows all kept."""
    return files.filter(F.col("entry_dt") == file_date("file_name")).select("passport_num", "entry_dt")


def blacklisted_passports(fact: DataFrame) -> DataFrame:
    """Distinct non-NULL passports of the blacklist fact; the listing date plays no part in the rules."""
    return fact.select("passport_num").filter(F.col("passport_num").isNotNull()).distinct()


def backdated_entries(files: DataFrame) -> DataFrame:
    """Distinct (passport, entry_dt) entries that no file lists on their own date, with the first file date listing them."""
    rows = files.filter(F.col("entry_dt").isNotNull()).withColumn("file_dt", file_date("file_name"))
    per_entry = rows.groupBy("passport_num", "entry_dt").agg(
        F.min("file_dt").alias("first_file_dt"),
        F.max((F.col("file_dt") == F.col("entry_dt")).cast("int")).alias("on_own_date"),
    )
    return per_entry.filter(F.col("on_own_date") == 0).drop("on_own_date")


def _ten_digits(passport: str) -> Column:
    """The passport without blanks if that leaves ten digits, else NULL."""
    bare = F.translate(passport, " ", "")
    return F.when(bare.rlike(r"\A[0-9]{10}\z"), bare)


def _typing_errors(digits: Column) -> Column:
    """A key for each place where a digit may be wrong, and for each two neighbours that may be swapped.

    Passports that differ by such an error have the same key for its place.
    """
    wrong = [F.struct(F.lit("digit").alias("error"), F.overlay(digits, F.lit("-"), F.lit(i)).alias("key")) for i in range(1, 11)]
    swapped = []
    for i in range(1, 10):
        pair = F.substring(digits, i, 2)
        key = F.overlay(digits, F.least(pair, F.reverse(pair)), F.lit(i))
        swapped.append(F.struct(F.lit("swap").alias("error"), F.concat(key, F.lit(str(i))).alias("key")))
    return F.array(*wrong, *swapped)


def near_matches(listed: DataFrame, clients: DataFrame) -> DataFrame:
    """Clients whose passport differs from a listed one by one wrong digit or two swapped neighbours.

    Returns ``listed_passport`` (ten digits), ``client_id, passport_num`` and ``error``
    (digit or swap), once for each listed passport and client. Blanks don't count, and
    passports that aren't ten digits are ignored. Each distinct passport is filed under 19
    keys, one for every error; so a join on equal keys finds all near ones, and however many
    clients share a passport, it's compared once.
    """
    theirs = clients.select("client_id", "passport_num", _ten_digits("passport_num").alias("digits")).filter("digits IS NOT NULL")

    def filed(passports: DataFrame, name: str) -> DataFrame:
        return passports.distinct().select(F.col("digits").alias(name), F.inline(_typing_errors(F.col("digits"))))

    a = filed(listed.select(_ten_digits("passport_num").alias("digits")).filter("digits IS NOT NULL"), "listed_passport")
    b = filed(theirs.select("digits"), "digits")
    near = a.join(b, ["error", "key"]).filter("listed_passport <> digits")
    return near.join(theirs, "digits").select("listed_passport", "client_id", "passport_num", "error")
