"""DuckDB SQL stating what the data-quality reports return, used to test the plans."""

_NAME = r"regexp_full_match({c}, '[A-ZА-Я][a-zа-я]+', 'i')"
_EMAIL = r"regexp_full_match({c}, '[a-z0-9_.\-]+@([a-z0-9\-]+\.)+([a-z]{{2,4}}|[0-9]{{1,3}})', 'i')"
_PHONE = r"regexp_full_match({c}, '\+7[0-9]{{10}}')"
_AMOUNT = r"regexp_full_match({c}, '\d+(\.\d+)?')"
_CODE_LIKE = r"regexp_full_match(trim({c}), '[0-9+_@.\-]+')"
_DIGITS = r"regexp_full_match(trim({c}), '[0-9]+')"


def _rule(name: str, broken: str) -> str:
    return f"CASE WHEN {broken} THEN '{name}' END"


def _broken(pattern: str, col: str) -> str:
    return f"({col} IS NOT NULL AND NOT {pattern.format(c=col)})"


CONTACT_RULE_VIOLATIONS_SQL = """
SELECT * FROM (
    SELECT customer_id, name, surname, email, phone,
           list_filter([{name}, {surname}, {email}, {phone}], lambda x: x IS NOT NULL) AS rules
    FROM shoppers
) WHERE len(rules) > 0
""".format(name=_rule("name", _broken(_NAME, "name")),
           surname=_rule("surname", _broken(_NAME, "surname")),
           email=_rule("email", _broken(_EMAIL, "email")),
           phone=_rule("phone", _broken(_PHONE, "phone")))

CATALOG_RULE_VIOLATIONS_SQL = """
SELECT * FROM (
    SELECT sku_id, list_filter([{a}, {b}, {c}], lambda x: x IS NOT NULL) AS rules FROM catalog
) WHERE len(rules) > 0
""".format(a=_rule("sku_name", f"(sku_name IS NOT NULL AND {_CODE_LIKE.format(c='sku_name')})"),
           b=_rule("group_id", _broken(_DIGITS, "group_id")),
           c=_rule("group_name",
                   f"(group_name IS NOT NULL AND {_CODE_LIKE.format(c='group_name')})"))


def _amount_row(table: str, col: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
            f"count(*) FILTER (WHERE {_broken(_AMOUNT, col)}) AS bad_rows, "
            f"count(*) FILTER (WHERE {col} IS NULL) AS null_rows, count(*) AS rows FROM {table}")


_TS_OK = (r"(regexp_full_match(ts, '\d{2}\.\d{2}\.\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') "
          r"AND try_strptime(ts, '%d.%m.%Y %H:%M:%S') IS NOT NULL)")

AMOUNT_RULE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [_amount_row("receipts", "total")]
    + [_amount_row("receipt_lines", c) for c in ("qty", "gross", "paid", "discount")]
    + [_amount_row("shelf_prices", c) for c in ("purchase_price", "retail_price")]
    + [f"SELECT 'receipts', 'ts', count(*) FILTER (WHERE ts IS NOT NULL AND NOT {_TS_OK}), "
       f"count(*) FILTER (WHERE ts IS NULL), count(*) FROM receipts"])

SCHOOL_RULE_VIOLATIONS_SQL = """
SELECT 'reviews' AS table_name, 'state_enum' AS rule,
       count(*) FILTER (WHERE state NOT IN ('Start', 'Success', 'Failure')) AS bad_rows FROM reviews
UNION ALL SELECT 'reviews', 'stage_enum', count(*) FILTER (WHERE stage NOT IN ('peer', 'auto'))
FROM reviews
UNION ALL SELECT 'reviews', 'time_range', count(*) FILTER (WHERE time_s < 0 OR time_s > 86399)
FROM reviews
UNION ALL SELECT 'xp', 'amount_nonnegative', count(*) FILTER (WHERE amount < 0) FROM xp
UNION ALL SELECT 'attendance', 'state_enum', count(*) FILTER (WHERE state NOT IN (1, 2))
FROM attendance
UNION ALL SELECT 'attendance', 'time_range', count(*) FILTER (WHERE time_s < 0 OR time_s > 86399)
FROM attendance
UNION ALL SELECT 'tasks', 'max_xp_positive', count(*) FILTER (WHERE max_xp <= 0) FROM tasks
"""

_KEYS = [("shoppers", "customer_id"), ("cards", "card_id"), ("receipts", "txn_id"),
         ("catalog", "sku_id"), ("tasks", "task"), ("peers", "peer"), ("checks", "check_id"),
         ("reviews", "id"), ("xp", "id"), ("attendance", "id")]

DUPLICATE_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS n,
       count(DISTINCT t) > 1 AS differing
FROM (SELECT {k}, {t} AS t FROM {t}) GROUP BY {k} HAVING count(*) >= 2 OR {k} IS NULL"""
    for t, k in _KEYS)

_RELATIONS = [
    ("cards", "customer_id", "shoppers", "customer_id"),
    ("receipts", "card_id", "cards", "card_id"),
    ("receipt_lines", "txn_id", "receipts", "txn_id"),
    ("receipt_lines", "sku_id", "catalog", "sku_id"),
    ("shelf_prices", "sku_id", "catalog", "sku_id"),
    ("tasks", "parent_task", "tasks", "task"),
    ("checks", "peer", "peers", "peer"),
    ("checks", "task", "tasks", "task"),
    ("reviews", "check_id", "checks", "check_id"),
    ("reviews", "reviewer", "peers", "peer"),
    ("xp", "check_id", "checks", "check_id"),
    ("attendance", "peer", "peers", "peer"),
]

ORPHAN_AUDIT_SQL = "\nUNION ALL\n".join(
    [f"""SELECT '{ct}.{cc}' AS child, '{pt}.{pc}' AS parent, count(*) AS orphans
FROM {ct} c WHERE c.{cc} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {pt} p WHERE p.{pc} = c.{cc})"""
     for ct, cc, pt, pc in _RELATIONS]
    + ["""SELECT 'peers.friends', 'peers.peer', count(*)
FROM (SELECT unnest(friends) AS f FROM peers) c WHERE c.f IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM peers p WHERE p.peer = c.f)"""])


def _ingest_counts(table: str, key: str | None, bad: str, source: str | None = None) -> str:
    """Counts of one ingested table: copies collapse, key conflicts reject all differing rows."""
    src = source or table
    if key is None:
        return (f"SELECT '{table}' AS table_name, count(*) AS rows_in, "
                f"count(*) FILTER (WHERE NOT ({bad})) AS rows_kept, "
                f"count(*) FILTER (WHERE {bad}) AS rows_rejected, 0 AS repeats FROM {src}")
    return f"""SELECT '{table}' AS table_name, sum(copies) AS rows_in,
       count(*) FILTER (WHERE NOT conflict AND NOT bad) AS rows_kept,
       count(*) FILTER (WHERE conflict OR bad) AS rows_rejected, sum(copies - 1) AS repeats
FROM (
    SELECT d.copies, k.variants > 1 AS conflict, ({bad}) AS bad
    FROM (SELECT *, count(*) AS copies FROM {src} GROUP BY ALL) d
    JOIN (SELECT {key}, count(*) AS variants
          FROM (SELECT DISTINCT * FROM {src}) GROUP BY {key}) k
      ON d.{key} IS NOT DISTINCT FROM k.{key}
)"""


def _any(*conds: str) -> str:
    return "(" + " OR ".join(f"coalesce({c}, false)" for c in conds) + ")"


_RETAIL_BAD = {
    "shoppers": _any(_broken(_NAME, "d.name"), _broken(_NAME, "d.surname"),
                     _broken(_EMAIL, "d.email"), _broken(_PHONE, "d.phone"),
                     "d.customer_id IS NULL"),
    "cards": _any("d.card_id IS NULL"),
    "receipts": _any(_broken(_AMOUNT, "d.total"), "d.txn_id IS NULL",
                     f"(d.ts IS NOT NULL AND NOT {_TS_OK.replace('ts', 'd.ts')})"),
    "receipt_lines": _any(*[_broken(_AMOUNT, c) for c in ("qty", "gross", "paid", "discount")]),
    "catalog": _any(f"(d.sku_name IS NOT NULL AND {_CODE_LIKE.format(c='d.sku_name')})",
                    _broken(_DIGITS, "d.group_id"), "d.sku_id IS NULL"),
    "shelf_prices": _any(*[_broken(_AMOUNT, c) for c in ("purchase_price", "retail_price")]),
}
_RETAIL_KEYS = {"shoppers": "customer_id", "cards": "card_id", "receipts": "txn_id",
                "catalog": "sku_id"}

RETAIL_INGEST_SQL = "\nUNION ALL\n".join(
    _ingest_counts(t, _RETAIL_KEYS.get(t), _RETAIL_BAD[t]) for t in
    ("shoppers", "cards", "receipts", "receipt_lines", "catalog", "shelf_prices"))

_SCHOOL_REFS = {
    "checks": "flagged_checks", "attendance": "flagged_attendance",
    "reviews": "flagged_reviews", "xp": "flagged_xp",
}
_SCHOOL_FLAGGED = {
    "peers": ("SELECT * FROM peers", "d.peer IS NULL"),
    "tasks": ("SELECT * FROM tasks", _any("d.max_xp <= 0", "d.task IS NULL")),
    "checks": ("""SELECT c.*, c.peer IS NOT NULL AND c.peer NOT IN (SELECT peer FROM peers
                   WHERE peer IS NOT NULL) AS _r1,
                  c.task IS NOT NULL AND c.task NOT IN (SELECT task FROM tasks
                   WHERE task IS NOT NULL) AS _r2 FROM checks c""",
               _any("d._r1", "d._r2", "d.check_id IS NULL")),
    "reviews": ("""SELECT r.*, r.check_id IS NOT NULL AND r.check_id NOT IN (SELECT check_id
                    FROM checks WHERE check_id IS NOT NULL) AS _r1,
                   r.reviewer IS NOT NULL AND r.reviewer NOT IN (SELECT peer FROM peers
                    WHERE peer IS NOT NULL) AS _r2 FROM reviews r""",
                _any("d._r1", "d._r2", "d.id IS NULL",
                     "d.state NOT IN ('Start', 'Success', 'Failure')",
                     "d.stage NOT IN ('peer', 'auto')", "d.time_s < 0", "d.time_s > 86399")),
    "xp": ("""SELECT x.*, x.check_id IS NOT NULL AND x.check_id NOT IN (SELECT check_id
               FROM checks WHERE check_id IS NOT NULL) AS _r1 FROM xp x""",
           _any("d._r1", "d.id IS NULL", "d.amount < 0")),
    "attendance": ("""SELECT a.*, a.peer IS NOT NULL AND a.peer NOT IN (SELECT peer FROM peers
                       WHERE peer IS NOT NULL) AS _r1 FROM attendance a""",
                   _any("d._r1", "d.id IS NULL", "d.state NOT IN (1, 2)", "d.time_s < 0",
                        "d.time_s > 86399")),
}
_SCHOOL_KEYS = {"peers": "peer", "tasks": "task", "checks": "check_id", "reviews": "id",
                "xp": "id", "attendance": "id"}

SCHOOL_INGEST_SQL = "\nUNION ALL\n".join(
    _ingest_counts(t, _SCHOOL_KEYS[t], bad, f"({src})")
    for t, (src, bad) in _SCHOOL_FLAGGED.items())

RECEIPT_TOTAL_AUDIT_SQL = f"""
WITH lines AS (
    SELECT *, CASE WHEN {_AMOUNT.format(c="paid")} THEN CAST(paid AS DECIMAL(38, 10)) END AS amount FROM receipt_lines
),
totals AS (
    SELECT DISTINCT txn_id, CAST(total AS DECIMAL(38, 10)) AS total FROM receipts WHERE {_AMOUNT.format(c="total")}
),
every AS (SELECT txn_id, count(*) AS n, count(amount) AS readable, sum(amount) AS paid FROM lines GROUP BY txn_id),
once AS (SELECT txn_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM lines) GROUP BY txn_id),
judged AS (
    SELECT t.txn_id, t.total, coalesce(e.n, 0) AS lines, e.paid AS lines_paid,
           CASE WHEN e.n IS NULL THEN 'no_lines' WHEN e.readable < e.n THEN 'unreadable_line'
                WHEN e.paid <> t.total AND o.paid = t.total THEN 'repeated_lines'
                WHEN e.paid <> t.total THEN 'amount' END AS reason
    FROM totals t LEFT JOIN every e USING (txn_id) LEFT JOIN once o USING (txn_id)
)
SELECT txn_id, reason, lines, round(total, 6) AS total, round(lines_paid, 6) AS lines_paid
FROM judged WHERE reason IS NOT NULL
"""
