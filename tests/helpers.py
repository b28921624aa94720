"""Helpers of the tests: SQL in DuckDB over the same Parquet tables, comparison of rows as multisets,
and short ways to write dates and invoices."""

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from tripledger import schemas as S

TABLES = [
    "package_catalog", "settings", "users", "booking", "invoice", "invoice_items", "system_log",
    "booking_changes", "invoice_changes", "settings_changes", "user_requests",
]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None or isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def sql_rows(con, sql):
    return [tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()]


def multiset_diff(a, b, limit=5):
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return None
    return f"{len(a)} vs {len(b)} rows; only left {list((ca - cb).elements())[:limit]}; only right {list((cb - ca).elements())[:limit]}"


def ts(s):
    return dt.datetime.fromisoformat(s)


def d(s):
    return dt.date.fromisoformat(s)


def inv_rows(spark, rows):
    """Invoices from (id, email, name, package, total, status, invoice_date[, created_at[, booking_id]])."""
    out = []
    for r in rows:
        iid, email, name, pkg, total, status, day = r[:7]
        created = r[7] if len(r) > 7 else dt.datetime.combine(day, dt.time(12))
        link = r[8] if len(r) > 8 else None
        amt = Decimal(str(total))
        out.append((iid, f"INV-{iid:04d}", link, day, name, email, pkg, amt, Decimal("0.00"), Decimal("0.00"), amt, status, created))
    return spark.createDataFrame(out, S.INVOICE)
