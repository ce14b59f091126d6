"""The fraud report mart.

Report rows carry no key of their own (identical rows are legitimate), so the
mart stores, beside the six report columns, the columns that identify an
event: event type, client, account, card and transaction. In ``new`` mode a
write appends only rows of events the mart does not hold yet (NULL equal to
NULL), all repeats of a new event included; ``append`` mode appends every row
again, which is how a plain re-run of the report into the mart behaves.

Clients whom the bank deletes can be erased from the mart: their rows stay, with the
identifying columns, so a later report doesn't add the same events again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.operators.joins import skew_safe_join
from cardwatch.schemas import EVENT_KEY_COLUMNS, REPORT_COLUMNS
from cardwatch.sinks.storage import CLEARED, CommitLog, new_attempt, read_parquet, write_attempt

PERSONAL_COLUMNS = ("passport", "fio", "phone")
KEYED_COLUMNS = (*REPORT_COLUMNS, "client_id", "account_num", "card_num", "trans_id")

# Stored layout: partitioned by attempt, then by event type (partition columns last).
MART_SCHEMA = T.StructType(
    [
        T.StructField("event_dt", T.TimestampNTZType()),
        T.StructField("passport", T.StringType()),
        T.StructField("fio", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("report_dt", T.TimestampNTZType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("account_num", T.StringType()),
        T.StructField("card_num", T.StringType()),
        T.StructField("trans_id", T.StringType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("event_type", T.StringType()),
    ]
)


def only_new_events(report: DataFrame, mart: DataFrame) -> DataFrame:
    """Rows of ``report`` whose event the mart does not hold; repeats of a new event kept."""
    held = mart.select(*[F.col(c).alias(f"_m_{c}") for c in EVENT_KEY_COLUMNS]).distinct()
    on = None
    for c in EVENT_KEY_COLUMNS:
        cond = report[c].eqNullSafe(held[f"_m_{c}"])
        on = cond if on is None else on & cond
    return report.join(held, on, "left_anti")


def clients_to_keep(living: DataFrame, clients: DataFrame, accounts: DataFrame) -> DataFrame:
    """Clients (``keep_client``) whose personal data may stay in the mart; ``whole`` says in all their rows.

    ``living`` has the ``client_id`` of everyone whom the bank still has. A row without account
    can come from several clients with equal data, and names the smallest of them. So that one's
    rows without account also stay as long as any of the others lives; ``clients`` and
    ``accounts`` are the dimensions that the report was made from.
    """
    living = living.select("client_id", F.lit(True).alias("whole")).distinct()
    bare = clients.join(accounts, clients["client_id"] == accounts["client"], "left_anti").join(living, "client_id", "left")
    alike = bare.groupBy("last_name", "first_name", "patronymic", "phone", "passport_num", "passport_valid_to")
    shared = alike.agg(F.min("client_id").alias("client_id"), F.max("whole").alias("any")).filter("any")
    both = living.unionByName(shared.select("client_id", F.lit(False).alias("whole")))
    return both.groupBy(F.col("client_id").alias("keep_client")).agg(F.max("whole").alias("whole"))


class ReportMart:
    """An append-only mart of report rows, partitioned by event type."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log = CommitLog(spark, f"{self.path}/_commits")

    def read(self, with_keys: bool = False) -> DataFrame:
        attempts = [a for _, a in self.log.commits()]
        df = read_parquet(self.spark, f"{self.path}/data", MART_SCHEMA)
        if df is None:
            df = self.spark.createDataFrame([], MART_SCHEMA)
        cols = list(KEYED_COLUMNS if with_keys else REPORT_COLUMNS)
        return df.filter(F.col("attempt").isin(attempts)).select(*cols)

    def write(self, report: DataFrame, mode: str = "new") -> DataFrame:
        """Append ``report`` (with the event columns); returns the rows appended, read back."""
        if mode not in ("new", "append"):
            raise ValueError("mode must be 'new' or 'append'")
        rows = report.select(*KEYED_COLUMNS)
        if mode == "new" and self.log.commits():
            rows = only_new_events(rows, self.read(with_keys=True))
        seq, _ = self.log.last()
        attempt = new_attempt(seq + 1)
        target = f"{self.path}/data/attempt={attempt}"
        write_attempt(rows, target, ("event_type",))
        self.log.commit(seq + 1, attempt)
        written = read_parquet(self.spark, f"{self.path}/data", MART_SCHEMA)
        return written.filter(F.col("attempt") == attempt).select(*REPORT_COLUMNS)

    def erase_clients(self, keep: DataFrame) -> bool:
        """Clear passport, name and phone in the rows of all clients but those of :func:`clients_to_keep`.

        Returns whether there was anything to clear; if not, nothing is written. The new
        contents replace the old ones with a single commit. The replaced files are no longer
        read, but stay in storage until whoever looks after it deletes them.
        """
        rows = skew_safe_join(self.read(with_keys=True), keep, "client_id", "keep_client", "left")
        kept = F.coalesce(F.col("whole") | (F.col("whole").isNotNull() & F.col("account_num").isNull()), F.lit(False))
        personal = F.coalesce(*PERSONAL_COLUMNS).isNotNull()
        if rows.filter(~kept & personal).isEmpty():
            return False
        cleared = rows.withColumns({c: F.when(kept, F.col(c)) for c in PERSONAL_COLUMNS}).select(*KEYED_COLUMNS)
        seq, _ = self.log.last()
        attempt = new_attempt(seq + 1)
        write_attempt(cleared, f"{self.path}/data/attempt={attempt}", ("event_type",))
        self.log.commit(seq + 1, attempt, items=(CLEARED,))
        return True
