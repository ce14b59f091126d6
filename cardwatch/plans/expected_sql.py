"""What the jobs return, stated as DuckDB SQL over the input tables.

Each constant is a complete statement over views named like the input tables
(``transaction_files``, ``dwh_clients``, ...). The tests run them in DuckDB and
compare the results with the Spark jobs as multisets. They specify results
only; the Spark plans are written independently.
"""

from __future__ import annotations

# --- shared building blocks -------------------------------------------------

# Midnight of the DDMMYYYY date in a feed file name.
_FILE_DT = r"CAST(strptime(regexp_extract({col}, '_([0-9]{{8}})\.[^.]*$', 1), '%d%m%Y') AS TIMESTAMP)"


def file_dt(col: str) -> str:
    return _FILE_DT.format(col=col)


_PARSED = r"""
parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') END AS p_date,
         CASE WHEN regexp_full_match(amount, '[0-9]+(,[0-9]{1,2})?')
              THEN TRY_CAST(replace(amount, ',', '.') AS DECIMAL(18,2)) END AS p_amt
  FROM transaction_files
)"""

_FACT = (
    _PARSED
    + r""",
fact AS (
  SELECT transaction_id AS trans_id, p_date AS trans_date, p_amt AS amt, card_num, oper_type,
         oper_result, terminal, file_name
  FROM parsed WHERE p_date IS NOT NULL AND p_amt IS NOT NULL
),
payments AS (SELECT * FROM fact WHERE oper_type = 'PAYMENT' AND oper_result = 'SUCCESS')"""
)

_BLACKLIST = f"""
blacklist AS (
  SELECT passport_num, entry_dt FROM blacklist_files WHERE entry_dt = {file_dt('file_name')}
)"""

_CHAIN = r"""
chain AS (
  SELECT cl.client_id, cl.last_name, cl.first_name, cl.patronymic, cl.phone, cl.passport_num,
         cl.passport_valid_to, ac.account_num, ac.valid_to, cr.card_num,
         p.trans_id, p.trans_date, p.oper_type, p.oper_result, p.amt, p.terminal
  FROM dwh_clients cl
  LEFT JOIN dwh_accounts ac ON ac.client = cl.client_id
  LEFT JOIN dwh_cards cr ON cr.account_num = ac.account_num
  LEFT JOIN payments p ON p.card_num = rtrim(cr.card_num)
)"""

_TWELVE = (
    "last_name, first_name, patronymic, phone, passport_num, passport_valid_to, trans_date, account_num, "
    "card_num, trans_id, oper_type, oper_result"
)

_REPORT_COLS = r"""trans_date AS event_dt, passport_num AS passport,
       concat_ws(' ', coalesce(last_name, ''), coalesce(first_name, ''), coalesce(patronymic, '')) AS fio,
       phone, {etype} AS event_type,
       CAST(CAST(trans_date AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL 13 MINUTE AS report_dt"""

_EVENTS = f"""
type1 AS (
  SELECT {_TWELVE}, min(client_id) AS client_id FROM chain
  WHERE passport_valid_to < trans_date OR passport_num IN (SELECT passport_num FROM blacklist)
  GROUP BY ALL
),
type2 AS (SELECT * FROM chain WHERE valid_to < trans_date),
report AS (
  SELECT {_REPORT_COLS.format(etype="'1'")} FROM type1
  UNION ALL
  SELECT {_REPORT_COLS.format(etype="'2'")} FROM type2
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n"


# --- feeds ------------------------------------------------------------------

PARSE_TRANSACTION_FIELDS = (
    _with(_PARSED)
    + """SELECT transaction_id, file_name, p_date AS trans_date, p_amt AS amt,
       (p_date IS NOT NULL AND p_amt IS NOT NULL) AS valid FROM parsed"""
)

SUCCESSFUL_PAYMENTS = _with(_FACT) + "SELECT * FROM payments"

LOAD_TRANSACTIONS = _with(_FACT) + "SELECT * FROM fact"

QUARANTINE_TRANSACTIONS = (
    _with(_PARSED)
    + """SELECT transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal, file_name,
       CASE WHEN p_date IS NULL THEN 'date' ELSE 'amount' END AS reason
FROM parsed WHERE p_date IS NULL OR p_amt IS NULL"""
)

QUARANTINE_SUMMARY = (
    _with(_PARSED)
    + f"""SELECT file_name, {file_dt('file_name')} AS file_dt,
       CASE WHEN p_date IS NULL THEN 'date' ELSE 'amount' END AS reason, count(*) AS n_rows
FROM parsed WHERE p_date IS NULL OR p_amt IS NULL GROUP BY ALL"""
)

LOAD_BLACKLIST = _with(_BLACKLIST) + "SELECT passport_num, entry_dt FROM blacklist"

REPORT_TIME = (
    _with(_FACT)
    + """SELECT trans_id, trans_date AS event_dt,
       CAST(CAST(trans_date AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL 13 MINUTE AS report_dt
FROM payments"""
)

FULL_NAME_FORMAT = """SELECT client_id,
       concat_ws(' ', coalesce(last_name, ''), coalesce(first_name, ''), coalesce(patronymic, '')) AS fio
FROM dwh_clients"""

SNAPSHOT_STAMP = f"""SELECT terminal_id, terminal_type, terminal_city, terminal_address, file_name,
       {file_dt('file_name')} AS create_dt, CAST(NULL AS TIMESTAMP) AS update_dt
FROM terminal_files"""

LATEST_SNAPSHOT = f"""SELECT terminal_id, terminal_type, terminal_city, terminal_address, file_name
FROM terminal_files
WHERE {file_dt('file_name')} = (SELECT max({file_dt('file_name')}) FROM terminal_files)"""

LATE_TRANSACTIONS = (
    _with(_PARSED)
    + f"""SELECT file_name, {file_dt('file_name')} AS file_dt,
       count(*) FILTER (WHERE p_date IS NOT NULL AND p_amt IS NOT NULL) AS n_valid,
       count(*) FILTER (WHERE p_date IS NOT NULL AND p_amt IS NOT NULL AND p_date < {file_dt('file_name')}) AS n_late,
       CAST(coalesce(max(date_diff('day', CAST(p_date AS DATE), CAST({file_dt('file_name')} AS DATE)))
            FILTER (WHERE p_date IS NOT NULL AND p_amt IS NOT NULL AND p_date < {file_dt('file_name')}), 0) AS INTEGER)
         AS max_late_days
FROM parsed GROUP BY file_name"""
)

DUPLICATE_TRANSACTIONS = """SELECT transaction_id, count(*) AS n_rows, count(DISTINCT file_name) AS n_files,
       count(DISTINCT (transaction_date, amount, card_num, oper_type, oper_result, terminal)) AS n_versions
FROM transaction_files WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1"""

BACKDATED_BLACKLIST_ROWS = f"""SELECT passport_num, entry_dt, min({file_dt('file_name')}) AS first_file_dt
FROM blacklist_files WHERE entry_dt IS NOT NULL
GROUP BY passport_num, entry_dt
HAVING count(*) FILTER (WHERE {file_dt('file_name')} = entry_dt) = 0"""

SCAN_DATED_FILES = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, file_name, {file_dt('file_name')} AS file_dt, count(*) AS n_rows "
    f"FROM {table} GROUP BY file_name"
    for feed, table in (
        ("transactions", "transaction_files"),
        ("blacklist", "blacklist_files"),
        ("terminals", "terminal_files"),
    )
)

MISSING_SNAPSHOT_DAYS = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, CAST(d AS TIMESTAMP) AS missing_dt
FROM (SELECT unnest(generate_series(min(CAST({file_dt('file_name')} AS DATE)), max(CAST({file_dt('file_name')} AS DATE)), INTERVAL 1 DAY)) AS d FROM {table}) cal
WHERE CAST(d AS DATE) NOT IN (SELECT DISTINCT CAST({file_dt('file_name')} AS DATE) FROM {table})"""
    for feed, table in (
        ("transactions", "transaction_files"),
        ("blacklist", "blacklist_files"),
        ("terminals", "terminal_files"),
    )
)

# --- fraud rules ---------------------------------------------------------------

CLIENT_ACTIVITY = (
    _with(_FACT, _CHAIN) + "SELECT client_id, account_num, card_num, trans_id, trans_date FROM chain"
)

ON_BLACKLIST = (
    _with(_BLACKLIST)
    + "SELECT client_id, passport_num FROM dwh_clients WHERE passport_num IN (SELECT passport_num FROM blacklist)"
)

FRAUD_EXPIRED_PASSPORT = (
    _with(_FACT, _CHAIN) + f"SELECT {_TWELVE} FROM chain WHERE passport_valid_to < trans_date"
)

FRAUD_BLACKLISTED_PASSPORT = (
    _with(_FACT, _BLACKLIST, _CHAIN)
    + f"SELECT {_TWELVE} FROM chain WHERE passport_num IN (SELECT passport_num FROM blacklist)"
)

FRAUD_REPORT = _with(_FACT, _BLACKLIST, _CHAIN, _EVENTS) + "SELECT * FROM report"

ERASE_DELETED_CLIENTS = (
    _with(_FACT, _BLACKLIST, _CHAIN)
    + f""", flagged AS (
  SELECT {_TWELVE}, '1' AS event_type, bool_or(client_id IN (SELECT client_id FROM bank_clients)) AS kept FROM chain
  WHERE passport_valid_to < trans_date OR passport_num IN (SELECT passport_num FROM blacklist)
  GROUP BY ALL
  UNION ALL
  SELECT {_TWELVE}, '2', client_id IN (SELECT client_id FROM bank_clients) FROM chain WHERE valid_to < trans_date
), report AS (SELECT {_REPORT_COLS.format(etype="event_type")}, kept FROM flagged)
SELECT event_dt, CASE WHEN kept THEN passport END AS passport, CASE WHEN kept THEN fio END AS fio,
       CASE WHEN kept THEN phone END AS phone, event_type, report_dt FROM report"""
)

FRAUD_PASSPORT = _with(_FACT, _BLACKLIST, _CHAIN, _EVENTS) + "SELECT * FROM report WHERE event_type = '1'"

FRAUD_EXPIRED_ACCOUNT = _with(_FACT, _BLACKLIST, _CHAIN, _EVENTS) + "SELECT * FROM report WHERE event_type = '2'"

FRAUD_SUMMARY_DAILY = (
    _with(_FACT, _BLACKLIST, _CHAIN, _EVENTS)
    + "SELECT report_dt, event_type, count(*) AS n_rows, count(DISTINCT passport) AS n_passports "
    "FROM report GROUP BY ALL"
)

CLIENT_FRAUD_PROFILE = (
    _with(_FACT, _BLACKLIST, _CHAIN, _EVENTS)
    + """, both_types AS (
  SELECT client_id, '1' AS event_type, trans_date FROM type1
  UNION ALL SELECT client_id, '2', trans_date FROM type2
)
SELECT client_id, count(*) FILTER (WHERE event_type = '1') AS n_type1,
       count(*) FILTER (WHERE event_type = '2') AS n_type2,
       min(trans_date) AS first_event_dt, max(trans_date) AS last_event_dt
FROM both_types GROUP BY client_id"""
)

DAILY_PAYMENT_SUMMARY = (
    _with(_FACT)
    + """SELECT CAST(trans_date AS DATE) AS pay_day, count(*) AS n_payments,
       CAST(sum(amt) AS DECIMAL(28,2)) AS total_amt, count(DISTINCT card_num) AS n_cards
FROM payments GROUP BY ALL"""
)

TERMINAL_CITY_ACTIVITY = (
    _with(_FACT)
    + """SELECT CAST(p.trans_date AS DATE) AS pay_day, t.terminal_city, count(*) AS n_payments,
       CAST(sum(p.amt) AS DECIMAL(28,2)) AS total_amt
FROM payments p LEFT JOIN dwh_terminals t ON t.terminal_id = p.terminal
GROUP BY ALL"""
)

CARD_PAYMENT_ACTIVITY = (
    _with(_FACT)
    + """SELECT card_num, count(*) AS n_payments, CAST(sum(amt) AS DECIMAL(28,2)) AS total_amt,
       min(trans_date) AS first_dt, max(trans_date) AS last_dt,
       card_num IN (SELECT rtrim(card_num) FROM dwh_cards) AS known
FROM payments WHERE card_num IS NOT NULL GROUP BY card_num"""
)

CARD_VELOCITY = (
    _with(_FACT)
    + """SELECT card_num, CAST(trans_date AS DATE) AS pay_day, count(*) AS n_payments,
       count(DISTINCT terminal) AS n_terminals, CAST(sum(amt) AS DECIMAL(28,2)) AS total_amt,
       min(trans_date) AS first_dt, max(trans_date) AS last_dt
FROM payments WHERE card_num IS NOT NULL GROUP BY ALL"""
)

FRAUD_BY_TERMINAL = (
    _with(_FACT, _BLACKLIST)
    + """, paths AS (
  SELECT rtrim(cr.card_num) AS card_key, cl.passport_valid_to, ac.valid_to,
         cl.passport_num IN (SELECT passport_num FROM blacklist) AS listed
  FROM dwh_clients cl JOIN dwh_accounts ac ON ac.client = cl.client_id
  JOIN dwh_cards cr ON cr.account_num = ac.account_num
),
flagged AS (
  SELECT * FROM payments p WHERE EXISTS (
    SELECT 1 FROM paths k WHERE k.card_key = p.card_num
      AND (k.listed OR k.passport_valid_to < p.trans_date OR k.valid_to < p.trans_date))
)
SELECT terminal, count(*) AS n_flagged, CAST(sum(amt) AS DECIMAL(28,2)) AS flagged_amt
FROM flagged GROUP BY terminal"""
)

ORPHAN_CARD_TRANSACTIONS = (
    _with(_FACT)
    + """SELECT trans_id, card_num, trans_date, file_name FROM fact
WHERE card_num IS NULL OR card_num NOT IN (SELECT rtrim(card_num) FROM dwh_cards)"""
)

UNKNOWN_TERMINAL_TRANSACTIONS = f"""SELECT terminal, count(*) AS n_rows,
       arg_min(file_name, ({file_dt('file_name')}, file_name)) AS first_file
FROM transaction_files
WHERE terminal IS NOT NULL
  AND terminal NOT IN (SELECT terminal_id FROM dwh_terminals WHERE terminal_id IS NOT NULL)
  AND terminal NOT IN (SELECT terminal_id FROM terminal_files WHERE terminal_id IS NOT NULL)
GROUP BY terminal"""

BLACKLIST_UNKNOWN_PASSPORTS = (
    _with(_BLACKLIST)
    + """SELECT DISTINCT passport_num,
       replace(passport_num, ' ', '') IN (SELECT replace(passport_num, ' ', '') FROM dwh_clients
                                          WHERE passport_num IS NOT NULL) AS matches_without_blanks
FROM blacklist
WHERE passport_num IS NOT NULL
  AND passport_num NOT IN (SELECT passport_num FROM dwh_clients WHERE passport_num IS NOT NULL)"""
)

SHARED_PASSPORTS = """SELECT passport_num, count(*) AS n_clients, list_sort(list(client_id)) AS client_ids
FROM dwh_clients WHERE passport_num IS NOT NULL GROUP BY passport_num HAVING count(*) > 1"""

ORPHAN_DIMENSION_ROWS = """SELECT 'ACCOUNTS' AS table_name, account_num AS key_value, client AS missing_ref
FROM dwh_accounts WHERE client IS NOT NULL AND client NOT IN (SELECT client_id FROM dwh_clients)
UNION ALL
SELECT 'CARDS', card_num, account_num FROM dwh_cards
WHERE account_num IS NOT NULL AND account_num NOT IN (SELECT account_num FROM dwh_accounts WHERE account_num IS NOT NULL)"""

# --- incremental loads and dimensions --------------------------------------------

# Per dimension, the extraction lower bound: 1900-01-01 for a NULL mark, the
# smallest timestamp for a missing row (no lower bound).
_BOUNDS = r"""
bounds AS (
  SELECT n.t AS table_name,
         CASE WHEN m.n IS NULL THEN TIMESTAMP '0001-01-01' ELSE coalesce(m.mx, TIMESTAMP '1900-01-01') END AS lo,
         m.n IS NOT NULL AS has_row, m.mx
  FROM (VALUES ('TERMINALS'), ('CARDS'), ('ACCOUNTS'), ('CLIENTS')) n(t)
  LEFT JOIN (SELECT table_name, count(*) AS n, max(last_update_dt) AS mx FROM load_marks
             WHERE table_db = 'BANK' GROUP BY table_name) m ON m.table_name = n.t
)"""

_SOURCES = r"""
src_clients AS (SELECT client_id, last_name, first_name, patronymic, date_of_birth, passport_num,
                       passport_valid_to, phone, create_dt, update_dt FROM bank_clients),
src_accounts AS (SELECT account AS account_num, valid_to, client, create_dt, update_dt FROM bank_accounts),
src_cards AS (SELECT card_num, account AS account_num, create_dt, update_dt FROM bank_cards)"""

_TRACKED = {
    "clients": ("client_id", ["last_name", "first_name", "patronymic", "date_of_birth", "passport_num", "passport_valid_to", "phone"]),
    "accounts": ("account_num", ["valid_to", "client"]),
    "cards": ("card_num", ["account_num"]),
    "terminals": ("terminal_id", ["terminal_type", "terminal_city", "terminal_address"]),
}
_UPPER = {"clients": "CLIENTS", "accounts": "ACCOUNTS", "cards": "CARDS", "terminals": "TERMINALS"}


def _increment_ctes(dim: str) -> str:
    key, tracked = _TRACKED[dim]
    differs = " OR ".join(f"s.{c} IS DISTINCT FROM t.{c}" for c in tracked)
    return f"""
inc_{dim} AS (SELECT * FROM src_{dim}
              WHERE coalesce(update_dt, create_dt) >= (SELECT lo FROM bounds WHERE table_name = '{_UPPER[dim]}')),
dup_{dim} AS (SELECT {key} FROM inc_{dim} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1),
acc_{dim} AS (SELECT * FROM inc_{dim} WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM dup_{dim})),
chg_{dim} AS (
  SELECT s.*, CASE WHEN t.{key} IS NULL THEN 'insert' ELSE 'update' END AS change
  FROM acc_{dim} s LEFT JOIN dwh_{dim} t ON t.{key} = s.{key}
  WHERE t.{key} IS NULL OR {differs}
)"""


def _synced_cte(dim: str, live: str) -> str:
    key, tracked = _TRACKED[dim]
    cols = ", ".join([key, *tracked, "create_dt", "update_dt"])
    return f"""
synced_{dim} AS (
  SELECT {cols} FROM dwh_{dim}
  WHERE {key} NOT IN (SELECT {key} FROM chg_{dim}) AND {live}
  UNION ALL
  SELECT {cols} FROM chg_{dim}
)"""


_SNAPSHOT = f"""
tfiles AS (SELECT *, {file_dt('file_name')} AS fdt FROM terminal_files),
newest AS (SELECT max(fdt) AS d FROM tfiles),
src_terminals AS (
  SELECT terminal_id, terminal_type, terminal_city, terminal_address, fdt AS create_dt,
         CAST(NULL AS TIMESTAMP) AS update_dt
  FROM tfiles WHERE fdt = (SELECT d FROM newest)
    AND (SELECT d FROM newest) >= (SELECT lo FROM bounds WHERE table_name = 'TERMINALS')
)"""

_ALL_DIMS = (
    _BOUNDS
    + ","
    + _SOURCES
    + ","
    + _SNAPSHOT
    + ","
    + ",".join(_increment_ctes(d) for d in ("clients", "accounts", "cards", "terminals"))
    + ","
    + _synced_cte("clients", "client_id IN (SELECT client_id FROM src_clients)")
    + ","
    + _synced_cte("accounts", "account_num IN (SELECT account_num FROM src_accounts)")
    + ","
    + _synced_cte("cards", "card_num IN (SELECT card_num FROM src_cards)")
    + ","
    + _synced_cte(
        "terminals",
        "(NOT EXISTS (SELECT 1 FROM src_terminals) OR terminal_id IN "
        "(SELECT terminal_id FROM src_terminals WHERE terminal_id IS NOT NULL))",
    )
)

CONFORM_COLUMNS = """SELECT nullif(account, '') AS account_num, valid_to, nullif(client, '') AS client, create_dt, update_dt
FROM bank_accounts"""

READ_WATERMARK = _with(_BOUNDS) + """SELECT table_name, coalesce(mx, TIMESTAMP '1900-01-01') AS low_mark, has_row
FROM bounds"""

INCREMENTAL_EXTRACT = _with(_ALL_DIMS) + " UNION ALL ".join(
    f"SELECT '{_UPPER[d]}' AS table_name, {_TRACKED[d][0]} AS key_value, coalesce(update_dt, create_dt) AS change_dt "
    f"FROM inc_{d}"
    for d in ("clients", "accounts", "cards")
)

DETECT_CHANGES = _with(_ALL_DIMS) + " UNION ALL ".join(
    f"SELECT '{_UPPER[d]}' AS table_name, {_TRACKED[d][0]} AS key_value, change FROM chg_{d}"
    for d in ("clients", "accounts", "cards")
)

DETECT_DELETES = _with(_ALL_DIMS) + " UNION ALL ".join(
    [
        f"SELECT '{_UPPER[d]}' AS table_name, {_TRACKED[d][0]} AS key_value FROM dwh_{d} "
        f"WHERE {_TRACKED[d][0]} NOT IN (SELECT {_TRACKED[d][0]} FROM src_{d})"
        for d in ("clients", "accounts", "cards")
    ]
    + [
        "SELECT 'TERMINALS', terminal_id FROM dwh_terminals WHERE EXISTS (SELECT 1 FROM src_terminals) "
        "AND terminal_id NOT IN (SELECT terminal_id FROM src_terminals WHERE terminal_id IS NOT NULL)"
    ]
)

SCD1_UPSERT = (
    _with(_ALL_DIMS)
    + """SELECT account_num, valid_to, client, create_dt, update_dt FROM dwh_accounts
WHERE account_num NOT IN (SELECT account_num FROM chg_accounts)
UNION ALL SELECT account_num, valid_to, client, create_dt, update_dt FROM chg_accounts"""
)

APPLY_DELETES = """SELECT card_num, account_num, create_dt, update_dt FROM dwh_cards
WHERE card_num IN (SELECT card_num FROM bank_cards)"""

SYNC_CLIENTS = _with(_ALL_DIMS) + "SELECT * FROM synced_clients"
SYNC_ACCOUNTS = _with(_ALL_DIMS) + "SELECT * FROM synced_accounts"
SYNC_CARDS = _with(_ALL_DIMS) + "SELECT * FROM synced_cards"
SYNC_TERMINALS = _with(_ALL_DIMS) + "SELECT * FROM synced_terminals"

ADVANCE_WATERMARK = (
    _with(_ALL_DIMS)
    + """, news AS (
  SELECT 'CLIENTS' AS table_name, (SELECT max(coalesce(update_dt, create_dt)) FROM acc_clients) AS m
  UNION ALL SELECT 'ACCOUNTS', (SELECT max(coalesce(update_dt, create_dt)) FROM acc_accounts)
  UNION ALL SELECT 'CARDS', (SELECT max(coalesce(update_dt, create_dt)) FROM acc_cards)
  UNION ALL SELECT 'TERMINALS', (SELECT max(create_dt) FROM src_terminals)
), cur AS (SELECT DISTINCT table_db, table_name, last_update_dt FROM load_marks)
SELECT cur.table_db, cur.table_name,
       CASE WHEN cur.table_db = 'BANK' THEN coalesce(news.m, cur.last_update_dt) ELSE cur.last_update_dt END
         AS last_update_dt
FROM cur LEFT JOIN news ON cur.table_name = news.table_name
UNION ALL
SELECT 'BANK', news.table_name, news.m FROM news
WHERE news.table_name NOT IN (SELECT table_name FROM load_marks WHERE table_db = 'BANK')"""
)

INCREMENT_KEY_CHECK = _with(_ALL_DIMS) + " UNION ALL ".join(
    f"SELECT '{_UPPER[d]}' AS table_name, {_TRACKED[d][0]} AS key_value, count(*) AS n_rows FROM "
    f"{'inc_' + d if d != 'terminals' else 'src_terminals'} GROUP BY {_TRACKED[d][0]} "
    f"HAVING {_TRACKED[d][0]} IS NULL OR count(*) > 1"
    for d in ("clients", "accounts", "cards", "terminals")
)

LATE_DIMENSION_CHANGES = _with(_ALL_DIMS) + " UNION ALL ".join(
    f"""SELECT '{_UPPER[d]}' AS table_name, s.{_TRACKED[d][0]} AS key_value, coalesce(s.update_dt, s.create_dt) AS change_dt
FROM src_{d} s LEFT JOIN dwh_{d} t ON t.{_TRACKED[d][0]} = s.{_TRACKED[d][0]}
WHERE (t.{_TRACKED[d][0]} IS NOT NULL AND ({' OR '.join(f's.{c} IS DISTINCT FROM t.{c}' for c in _TRACKED[d][1])})
       AND (coalesce(s.update_dt, s.create_dt) IS NULL
            OR coalesce(s.update_dt, s.create_dt) < (SELECT lo FROM bounds WHERE table_name = '{_UPPER[d]}')))
   OR (t.{_TRACKED[d][0]} IS NULL AND coalesce(s.update_dt, s.create_dt) IS NULL)"""
    for d in ("clients", "accounts", "cards")
)

_NEWEST_TERMINALS = f"""newest_file AS (
  SELECT terminal_id, terminal_type, terminal_city, terminal_address FROM terminal_files
  WHERE {file_dt('file_name')} = (SELECT max({file_dt('file_name')}) FROM terminal_files)
)"""


def _reconcile(dim: str, source: str) -> str:
    key, tracked = _TRACKED[dim]
    differs = " OR ".join(f"s.{c} IS DISTINCT FROM d.{c}" for c in tracked)
    return f"""SELECT '{_UPPER[dim]}' AS table_name, coalesce(s.{key}, d.{key}) AS key_value,
       min(CASE WHEN d.{key} IS NULL THEN '1missing' WHEN s.{key} IS NULL THEN '2extra'
                WHEN {differs} THEN '3differs' END)[2:] AS issue
FROM {source} s FULL OUTER JOIN synced_{dim} d ON s.{key} IS NOT DISTINCT FROM d.{key}
GROUP BY ALL HAVING issue IS NOT NULL"""


DIMENSION_RECONCILIATION = (
    _with(_ALL_DIMS, _NEWEST_TERMINALS)
    + " UNION ALL ".join(
        [
            _reconcile("clients", "src_clients"),
            _reconcile("accounts", "src_accounts"),
            _reconcile("cards", "src_cards"),
            _reconcile("terminals", "newest_file"),
        ]
    )
)


def _after_sync(text: str) -> str:
    """The chain and the rules over the synced dimensions instead of the dwh_* tables."""
    for old, new in (
        ("dwh_clients", "synced_clients"),
        ("dwh_accounts", "synced_accounts"),
        ("dwh_cards", "synced_cards"),
        ("chain", "chain_after"),
        ("type1", "type1_after"),
        ("type2", "type2_after"),
        ("report AS", "report_after AS"),
    ):
        text = text.replace(old, new)
    return text


HIDDEN_FRAUD_EVENTS = (
    _with(_ALL_DIMS, _FACT, _BLACKLIST, _CHAIN, _EVENTS, _after_sync(_CHAIN), _after_sync(_EVENTS))
    + "SELECT * FROM report EXCEPT ALL SELECT * FROM report_after"
)

TERMINAL_SNAPSHOT_CHANGES = f"""WITH f AS (
  SELECT {file_dt('file_name')} AS fdt, terminal_id, terminal_type, terminal_city, terminal_address
  FROM terminal_files
),
seq AS (SELECT fdt, lag(fdt) OVER (ORDER BY fdt) AS prev FROM (SELECT DISTINCT fdt FROM f)),
vers AS (
  SELECT fdt, terminal_id, terminal_type, terminal_city, terminal_address FROM f WHERE terminal_id IS NOT NULL
  UNION ALL
  SELECT NULL, terminal_id, terminal_type, terminal_city, terminal_address FROM dwh_terminals
  WHERE terminal_id IS NOT NULL
),
pairs AS (
  SELECT s.fdt, x.terminal_id,
         max(CASE WHEN x.fdt = s.fdt THEN 1 ELSE 0 END) AS in_cur,
         max(CASE WHEN x.fdt IS NOT DISTINCT FROM s.prev THEN 1 ELSE 0 END) AS in_prev,
         count(DISTINCT (x.terminal_type, x.terminal_city, x.terminal_address)) AS n_versions
  FROM seq s JOIN vers x ON x.fdt = s.fdt OR x.fdt IS NOT DISTINCT FROM s.prev
  GROUP BY s.fdt, x.terminal_id
)
SELECT seq.fdt AS file_dt, seq.prev AS prev_file_dt,
       count(*) FILTER (WHERE in_cur = 1 AND in_prev = 0) AS n_added,
       count(*) FILTER (WHERE in_cur = 0 AND in_prev = 1) AS n_removed,
       count(*) FILTER (WHERE in_cur = 1 AND in_prev = 1 AND n_versions > 1) AS n_changed
FROM seq LEFT JOIN pairs ON pairs.fdt = seq.fdt
GROUP BY seq.fdt, seq.prev"""

# The mart after one catch-up run into an empty mart: the report over the synced
# dimensions and all accepted fact rows.
DAILY_RUN = (
    _with(_ALL_DIMS, _FACT, _BLACKLIST, _after_sync(_CHAIN), _after_sync(_EVENTS))
    + "SELECT * FROM report_after"
)

_ACCEPTED = f"({LOAD_TRANSACTIONS.strip().rstrip(';')})"

_PATTERN_REPORT = """
SELECT f.trans_date AS event_dt, c.passport_num AS passport,
       coalesce(c.last_name, '') || ' ' || coalesce(c.first_name, '') || ' ' || coalesce(c.patronymic, '') AS fio,
       c.phone, f.event_type,
       date_trunc('day', f.trans_date)::TIMESTAMP + INTERVAL '1 day 13 minutes' AS report_dt
FROM flagged f
JOIN dwh_cards k ON rtrim(k.card_num, ' ') = f.card_num
JOIN dwh_accounts a ON a.account_num = k.account_num
JOIN dwh_clients c ON c.client_id = a.client
"""

_DISTANT_CITIES = f"""
WITH paid AS (
  SELECT DISTINCT trans_id, trans_date, amt, card_num, terminal FROM {_ACCEPTED}
  WHERE oper_type = 'PAYMENT' AND oper_result = 'SUCCESS' AND card_num IS NOT NULL
), located AS (
  SELECT p.*, lower(trim(t.terminal_city, ' ')) AS city FROM paid p JOIN dwh_terminals t ON t.terminal_id = p.terminal
  WHERE trim(t.terminal_city, ' ') <> ''
), flagged AS (
  SELECT p.*, '3' AS event_type FROM located p WHERE EXISTS (
    SELECT 1 FROM located o WHERE o.card_num = p.card_num AND o.city <> p.city
    AND o.trans_date BETWEEN p.trans_date - INTERVAL 60 MINUTE AND p.trans_date)
)
"""

FRAUD_DISTANT_CITIES = _DISTANT_CITIES + _PATTERN_REPORT

_AMOUNT_PROBING = f"""
WITH tried AS (
  SELECT DISTINCT card_num, trans_date, amt, oper_result FROM {_ACCEPTED}
  WHERE oper_type = 'PAYMENT' AND oper_result IN ('SUCCESS', 'REJECT') AND card_num IS NOT NULL
), ordered AS (
  SELECT *, lag(oper_result) OVER w AS r1, lag(oper_result, 2) OVER w AS r2, lag(amt) OVER w AS a1, lag(amt, 2) OVER w AS a2,
         lag(trans_date, 2) OVER w AS t2
  FROM tried WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, amt DESC, oper_result)
), flagged AS (
  SELECT *, '4' AS event_type FROM ordered
  WHERE oper_result = 'SUCCESS' AND r1 = 'REJECT' AND r2 = 'REJECT' AND a2 > a1 AND a1 > amt
  AND trans_date - t2 <= INTERVAL 20 MINUTE
)
"""

FRAUD_AMOUNT_PROBING = _AMOUNT_PROBING + _PATTERN_REPORT

COMPROMISED_TERMINALS = f"""
WITH used AS (SELECT * FROM {_ACCEPTED} WHERE card_num IS NOT NULL AND terminal IS NOT NULL),
misused AS (
  SELECT card_num, min(trans_date) AS first_misuse FROM (
    SELECT card_num, trans_date FROM ({_DISTANT_CITIES} SELECT * FROM flagged)
    UNION ALL SELECT card_num, trans_date FROM ({_AMOUNT_PROBING} SELECT * FROM flagged)
  ) GROUP BY card_num
), usual AS (SELECT count(DISTINCT m.card_num) / count(DISTINCT u.card_num) AS share FROM used u LEFT JOIN misused m USING (card_num)),
terminals AS (
  SELECT terminal, count(DISTINCT card_num) AS n_cards,
         count(DISTINCT CASE WHEN trans_date < first_misuse THEN card_num END) AS n_misused
  FROM used LEFT JOIN misused USING (card_num) GROUP BY terminal
)
SELECT terminal, n_cards, n_misused, n_misused / n_cards / nullif(share, 0) AS lift FROM terminals, usual"""

LINKED_CLIENTS = (
    _with(_BLACKLIST)
    + """, people AS (
  SELECT client_id, passport_num, phone FROM dwh_clients UNION SELECT client_id, passport_num, phone FROM bank_clients
), held AS (
  SELECT client_id, 'passport' AS kind, passport_num AS thing FROM people UNION SELECT client_id, 'phone', phone FROM people
  UNION SELECT client, 'account', account_num FROM dwh_accounts UNION SELECT client, 'account', account FROM bank_accounts
  UNION SELECT client, 'card', card_num FROM dwh_accounts JOIN dwh_cards USING (account_num)
  UNION SELECT client, 'card', card_num FROM bank_accounts JOIN bank_cards USING (account)
), known AS (SELECT * FROM held WHERE trim(thing) <> '' AND client_id IN (SELECT client_id FROM people)),
tied AS (SELECT DISTINCT a.client_id AS a, b.client_id AS b FROM known a JOIN known b USING (kind, thing) WHERE a.client_id <> b.client_id),
reached AS (SELECT a, b FROM tied UNION SELECT r.a, t.b FROM reached r JOIN tied t ON t.a = r.b),
members AS (SELECT a AS client_id, min(b) AS group_id FROM reached GROUP BY a)
SELECT client_id, group_id, count(*) OVER (PARTITION BY group_id) AS n_clients,
       count(*) FILTER (client_id IN (SELECT client_id FROM people JOIN blacklist USING (passport_num))) OVER (PARTITION BY group_id) AS n_blacklisted
FROM members"""
).replace("WITH", "WITH RECURSIVE", 1)

# With the least and the greatest value that count as the usual amount: within a hundredth of the median's rank.
UNUSUAL_AMOUNTS = (
    _with(_FACT)
    + """, paid AS (
  SELECT DISTINCT trans_id, trans_date, card_num, amt, CAST(trans_date AS DATE) AS day FROM payments WHERE card_num IS NOT NULL
), usual AS (
  SELECT d.card_num, d.day, quantile_disc(p.amt, 0.49) AS least, quantile_disc(p.amt, 0.51) AS greatest
  FROM (SELECT DISTINCT card_num, day FROM paid) d JOIN paid p ON p.card_num = d.card_num AND p.day < d.day
  GROUP BY ALL HAVING count(*) >= 10
)
SELECT trans_id, trans_date, card_num, paid.amt, least, greatest
FROM paid JOIN usual USING (card_num, day) WHERE paid.amt > 10 * least"""
)
