"""Declared schemas of the feeds and the warehouse, and the dimension specs.

Feeds are never schema-inferred: ids are text whose leading zeros matter, and
amounts use a decimal comma that inference would misread.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()

# The seven fields of a transactions file, in file order, all read as text.
TRANSACTION_FILE_FIELDS = (
    "transaction_id",
    "transaction_date",
    "amount",
    "card_num",
    "oper_type",
    "oper_result",
    "terminal",
)
TRANSACTION_FILE_SCHEMA = T.StructType([T.StructField(n, S) for n in TRANSACTION_FILE_FIELDS])

# Columns of the transaction fact.
FACT_TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("trans_id", S),
        T.StructField("trans_date", TS),
        T.StructField("amt", T.DecimalType(18, 2)),
        T.StructField("card_num", S),
        T.StructField("oper_type", S),
        T.StructField("oper_result", S),
        T.StructField("terminal", S),
        T.StructField("file_name", S),
    ]
)

# Sheet 'blacklist' of a passport blacklist workbook: listing date, passport.
BLACKLIST_SHEET_SCHEMA = T.StructType([T.StructField("entry_dt", TS), T.StructField("passport_num", S)])

# Sheet 'terminals' of a terminals workbook.
TERMINAL_SHEET_SCHEMA = T.StructType(
    [T.StructField(n, S) for n in ("terminal_id", "terminal_type", "terminal_city", "terminal_address")]
)

REPORT_COLUMNS = ("event_dt", "passport", "fio", "phone", "event_type", "report_dt")

# Columns that identify a report event, so a mart can take only new events.
EVENT_KEY_COLUMNS = ("event_type", "client_id", "account_num", "card_num", "trans_id")

AUDIT_COLUMNS = ("create_dt", "update_dt")


@dataclass(frozen=True)
class DimensionSpec:
    """A type-1 dimension: its key, the columns whose change is an update, and its source.

    ``source_columns`` maps warehouse names to source names where they differ
    (the bank calls an account's number ``account``; the warehouse
    ``account_num``).
    """

    table_name: str
    key: str
    tracked: tuple[str, ...]
    source_columns: dict[str, str] = field(default_factory=dict)
    table_db: str = "BANK"

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.tracked, *AUDIT_COLUMNS)

    def source_name(self, column: str) -> str:
        return self.source_columns.get(column, column)


CLIENTS = DimensionSpec(
    "CLIENTS",
    "client_id",
    ("last_name", "first_name", "patronymic", "date_of_birth", "passport_num", "passport_valid_to", "phone"),
)
ACCOUNTS = DimensionSpec("ACCOUNTS", "account_num", ("valid_to", "client"), {"account_num": "account"})
CARDS = DimensionSpec("CARDS", "card_num", ("account_num",), {"account_num": "account"})
TERMINALS = DimensionSpec("TERMINALS", "terminal_id", ("terminal_type", "terminal_city", "terminal_address"))

SOURCE_DIMENSIONS = (CLIENTS, ACCOUNTS, CARDS)
ALL_DIMENSIONS = (CLIENTS, ACCOUNTS, CARDS, TERMINALS)
