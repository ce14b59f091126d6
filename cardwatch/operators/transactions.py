"""Transaction feed: parsing, validation, quarantine and the successful-payment filter.

Raw rows carry the seven text fields of a transactions file plus ``file_name``.
A row is valid when its time is exactly 'yyyy-MM-dd HH:mm:ss' naming a real
time and its amount is digits with an optional decimal comma. Valid rows become
typed fact rows; the others go to a quarantine with a reason, so no row is
silently lost or silently loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import file_date, parse_amount, parse_timestamp

PAYMENT = "PAYMENT"
SUCCESS = "SUCCESS"


def parse_fields(raw: DataFrame) -> DataFrame:
    """Every raw row with its parsed time, parsed amount and a validity flag, repeats kept."""
    return raw.select(
        "transaction_id",
        "file_name",
        parse_timestamp("transaction_date").alias("trans_date"),
        parse_amount("amount").alias("amt"),
    ).withColumn("valid", F.col("trans_date").isNotNull() & F.col("amt").isNotNull())


def rejection_reason() -> Column:
    """'date' when the time does not parse, else 'amount' when the amount does not, else NULL."""
    return (
        F.when(parse_timestamp("transaction_date").isNull(), F.lit("date"))
        .when(parse_amount("amount").isNull(), F.lit("amount"))
    )


# Feed columns copied to the fact as stored.
_KEPT = ("transaction_id", "card_num", "oper_type", "oper_result", "terminal", "file_name")


def to_fact(raw: DataFrame) -> DataFrame:
    """The valid rows as fact rows; other columns copied as stored, NULL kept, nothing trimmed.

    Each row is parsed once. Written as a projection followed by a filter on the
    parsed columns, Catalyst would push the filter below the projection and
    evaluate the regular expressions and casts twice per row (once to test,
    once to produce). The two parsed values are therefore built as a struct and
    unpacked by ``inline``, a generator the filter cannot be pushed through; the
    stored columns pass beside it, so unused ones are still pruned from the
    scan. Filters on the stored columns belong before this step (see
    :func:`successful_payments`), where they still reach the Parquet scan and
    spare the parse.
    """
    parsed = F.struct(parse_timestamp("transaction_date").alias("trans_date"), parse_amount("amount").alias("amt"))
    typed = raw.select(*_KEPT, F.inline(F.array(parsed)))
    valid = typed.filter(F.col("trans_date").isNotNull() & F.col("amt").isNotNull())
    return valid.select(
        F.col("transaction_id").alias("trans_id"),
        "trans_date",
        "amt",
        "card_num",
        "oper_type",
        "oper_result",
        "terminal",
        "file_name",
    )


def sort_out(raw: DataFrame) -> DataFrame:
    """Every raw row as a fact row with the ``reason`` it is rejected for, NULL if it's accepted.

    Rejected rows also keep their time and amount as stored (``transaction_date``,
    ``amount``). One pass over the feed serves the fact and the quarantine, and each row is
    parsed once, as in :func:`to_fact`.
    """
    parsed = F.struct(parse_timestamp("transaction_date").alias("trans_date"), parse_amount("amount").alias("amt"))
    typed = raw.select(*_KEPT, F.col("transaction_date").alias("_date"), F.col("amount").alias("_amount"), F.inline(F.array(parsed)))
    reason = F.when(F.col("trans_date").isNull(), "date").when(F.col("amt").isNull(), "amount")
    return typed.select(
        F.col("transaction_id").alias("trans_id"), "trans_date", "amt", *_KEPT[1:],
        F.when(reason.isNotNull(), F.col("_date")).alias("transaction_date"),
        F.when(reason.isNotNull(), F.col("_amount")).alias("amount"),
        reason.alias("reason"),
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """The invalid rows, all fields as stored, with the reason they were rejected."""
    return raw.withColumn("reason", rejection_reason()).filter(F.col("reason").isNotNull())


def successful_payments(fact: DataFrame) -> DataFrame:
    """Rows that are payments that succeeded; the text must match exactly.

    Works on fact rows and on raw feed rows alike (both carry ``oper_type`` and
    ``oper_result`` as stored), so it can run before :func:`to_fact`.
    """
    return fact.filter((F.col("oper_type") == PAYMENT) & (F.col("oper_result") == SUCCESS))


def late_rows(raw: DataFrame) -> DataFrame:
    """Per file: accepted rows, those dated before the file's own date, and the largest delay in days.

    Every file appears, even one whose rows were all rejected.
    """
    parsed = raw.select(
        "file_name",
        file_date("file_name").alias("file_dt"),
        parse_timestamp("transaction_date").alias("trans_date"),
        parse_amount("amount").isNotNull().alias("amount_ok"),
    )
    valid = F.col("trans_date").isNotNull() & F.col("amount_ok")
    late = valid & (F.col("trans_date") < F.col("file_dt"))
    delay = F.datediff(F.col("file_dt").cast("date"), F.col("trans_date").cast("date"))
    return parsed.groupBy("file_name", "file_dt").agg(
        F.count(F.when(valid, F.lit(1))).alias("n_valid"),
        F.count(F.when(late, F.lit(1))).alias("n_late"),
        F.coalesce(F.max(F.when(late, delay)), F.lit(0)).cast("int").alias("max_late_days"),
    )
