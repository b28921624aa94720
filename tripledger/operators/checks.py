"""Data checks: row rules over stored tables, key integrity across tables, and clashes of
incoming account requests with existing accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.text import email_shape_ok, is_blank, text_key, trim_blanks
from tripledger.schemas import BOOKING_STATUSES, FOREIGN_KEYS, PAYMENT_STATUSES, PRIMARY_KEYS, UNIQUE_KEYS

# Keys are dealt to tasks by their number: they compress so well that tasks of equal bytes would hold too many.
KEYS_A_TASK = 500_000


def _dealt(keys: DataFrame, column: str, rows: int) -> DataFrame:
    """keys with equal values of ``column`` in one task, in tasks enough for a table of ``rows`` rows."""
    return keys.repartition(max(1, -(-rows // KEYS_A_TASK)), column)


def _reasons(pairs: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in pairs]))


def _stored_email_bad(c: Column, limit: int) -> Column:
    """A stored address breaks the rule when it is not already trimmed, not shaped like an
    address, or too long."""
    return c.isNull() | (trim_blanks(c) != c) | ~email_shape_ok(c) | (F.length(c) > limit)


def validate_bookings(bk: DataFrame) -> DataFrame:
    """booking_id and the rules each breaking booking breaks; date order and prices are not
    checked."""
    reasons = _reasons(
        [
            ("bad_email", _stored_email_bad(F.col("user_email"), 100)),
            ("bad_package_id", F.col("package_id") < 1),
            ("bad_package_name", is_blank(F.col("package_name")) | (F.length(F.col("package_name")) > 255)),
            ("bad_status", F.col("status").isNotNull() & ~F.col("status").isin(*BOOKING_STATUSES)),
        ]
    )
    return bk.select("booking_id", reasons.alias("reasons")).where(F.size("reasons") > 0)


def validate_invoices(inv: DataFrame) -> DataFrame:
    """invoice_id and the rules each breaking invoice breaks; negative totals and totals that
    disagree with price, tax and discount are allowed."""
    reasons = _reasons(
        [
            ("bad_number", is_blank(F.col("invoice_number")) | (F.length(F.col("invoice_number")) > 50)),
            ("bad_name", is_blank(F.col("customer_name")) | (F.length(F.col("customer_name")) > 255)),
            ("bad_email", _stored_email_bad(F.col("customer_email"), 255)),
            ("bad_package_name", is_blank(F.col("package_name")) | (F.length(F.col("package_name")) > 255)),
            ("bad_status", F.col("payment_status").isNotNull() & ~F.col("payment_status").isin(*PAYMENT_STATUSES)),
        ]
    )
    return inv.select("invoice_id", reasons.alias("reasons")).where(F.size("reasons") > 0)


def duplicate_keys(df: DataFrame, table: str, column: str, rows: int) -> DataFrame:
    """Primary key values held by more than one of the table's ``rows`` rows (exact repeats included)."""
    return (
        _dealt(df.select(column), column, rows)
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"),
            F.lit("duplicate_key").alias("problem"),
            "occurrences",
        )
    )


def duplicate_uniques(df: DataFrame, table: str, column: str, rows: int) -> DataFrame:
    """Unique values shared by several of the table's ``rows`` rows, compared case-insensitively without trailing
    spaces; value is the normalised text."""
    return (
        _dealt(df.select(text_key(F.col(column)).alias("value")), "value", rows)
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            "value",
            F.lit("duplicate_unique").alias("problem"),
            "occurrences",
        )
    )


def orphans(child: DataFrame, table: str, column: str, parent: DataFrame, parent_column: str, rows: int) -> DataFrame:
    """Foreign key values that name no parent row, with the number of rows pointing at each.
    NULL links are valid and skipped before the join. ``rows`` is the size of the larger table."""
    links = _dealt(child.select(column).where(F.col(column).isNotNull()), column, rows)
    links = links.groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
    parents = _dealt(parent.select(F.col(parent_column).alias(column)), column, rows)
    missing = links.join(parents, column, "left_anti")
    return missing.select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"),
        F.lit("orphan").alias("problem"),
        "occurrences",
    )


def check_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate primary keys, duplicate unique values and orphaned foreign keys across the
    stored tables, one row per (table, column, value, problem)."""
    rows = {t: df.count() for t, df in tables.items()}
    parts = [duplicate_keys(tables[t], t, c, rows[t]) for t, c in PRIMARY_KEYS.items() if t in tables]
    parts += [duplicate_uniques(tables[t], t, c, rows[t]) for t, c in UNIQUE_KEYS if t in tables]
    parts += [
        orphans(tables[t], t, c, tables[p], pc, max(rows[t], rows[p]))
        for t, c, p, pc in FOREIGN_KEYS
        if t in tables and p in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unique_conflicts(incoming: DataFrame, existing: DataFrame, columns: list[str], id_col: str, request_id: str) -> DataFrame:
    """Incoming rows whose trimmed value matches an existing row case-insensitively on any of
    the unique columns, other than the row itself. One equi-join per column (an OR condition
    would force a nested-loop join), then a union."""
    parts = []
    for column in columns:
        req = incoming.select(
            request_id,
            F.col(id_col).alias("_own_id"),
            F.lower(trim_blanks(F.col(column))).alias("_v"),
        ).where(F.length("_v") > 0)
        have = existing.select(F.col(id_col).alias("conflicting_user_id"), F.lower(F.col(column)).alias("_v"))
        hits = req.join(have, "_v").where(~F.col("_own_id").eqNullSafe(F.col("conflicting_user_id")))
        parts.append(hits.select(request_id, F.lit(column).alias("column_name"), "conflicting_user_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def user_conflicts(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Account requests whose username or email clashes with another existing account. A
    request with a blank username takes no part in the username check."""
    return unique_conflicts(requests, users, ["username", "email"], "user_id", "request_id")
