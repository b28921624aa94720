"""Data-check jobs over a table folder, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripledger.operators import audit as A
from tripledger.operators import checks as K
from tripledger.sources.tables import scan_table


def validate_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Stored bookings that break a row rule."""
    return K.validate_bookings(scan_table(spark, base, "booking"))


def validate_invoices(spark: SparkSession, base: str) -> DataFrame:
    """Stored invoices that break a row rule."""
    return K.validate_invoices(scan_table(spark, base, "invoice"))


def integrity_report(spark: SparkSession, base: str) -> DataFrame:
    """Duplicate keys, duplicate unique values and orphaned links across the stored tables."""
    names = ["booking", "invoice", "invoice_items", "users", "settings", "system_log"]
    return K.check_keys({n: scan_table(spark, base, n) for n in names})


def user_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Account requests that clash with another existing account."""
    return K.user_conflicts(scan_table(spark, base, "users"), scan_table(spark, base, "user_requests"))


def classify_activity(spark: SparkSession, base: str) -> DataFrame:
    """Feed class, details and time label of every audit event."""
    return A.classify_activity(scan_table(spark, base, "system_log"))


_EMAIL_RE = "'^[^@\\s]+@[^@\\s]+\\.[^@\\s]+$'"
_TRIM = "chr(32) || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)"

VALIDATE_BOOKINGS_SQL = f"""
SELECT booking_id, reasons FROM (
  SELECT booking_id, list_filter([
    CASE WHEN trim(user_email, {_TRIM}) <> user_email OR NOT regexp_matches(user_email, {_EMAIL_RE})
              OR length(user_email) > 100 THEN 'bad_email' END,
    CASE WHEN package_id < 1 THEN 'bad_package_id' END,
    CASE WHEN trim(package_name, {_TRIM}) = '' OR length(package_name) > 255 THEN 'bad_package_name' END,
    CASE WHEN status IS NOT NULL AND status NOT IN ('pending', 'confirmed', 'cancelled') THEN 'bad_status' END
  ], lambda x: x IS NOT NULL) AS reasons FROM booking)
WHERE len(reasons) > 0
"""

VALIDATE_INVOICES_SQL = f"""
SELECT invoice_id, reasons FROM (
  SELECT invoice_id, list_filter([
    CASE WHEN trim(invoice_number, {_TRIM}) = '' OR length(invoice_number) > 50 THEN 'bad_number' END,
    CASE WHEN trim(customer_name, {_TRIM}) = '' OR length(customer_name) > 255 THEN 'bad_name' END,
    CASE WHEN trim(customer_email, {_TRIM}) <> customer_email OR NOT regexp_matches(customer_email, {_EMAIL_RE})
              OR length(customer_email) > 255 THEN 'bad_email' END,
    CASE WHEN trim(package_name, {_TRIM}) = '' OR length(package_name) > 255 THEN 'bad_package_name' END,
    CASE WHEN payment_status IS NOT NULL AND payment_status NOT IN ('pending', 'paid', 'overdue') THEN 'bad_status' END
  ], lambda x: x IS NOT NULL) AS reasons FROM invoice)
WHERE len(reasons) > 0
"""


def _dup_key(table: str, column: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({column} AS VARCHAR) AS value,
  'duplicate_key' AS problem, COUNT(*) AS occurrences FROM {table} GROUP BY {column} HAVING COUNT(*) > 1"""


def _dup_unique(table: str, column: str) -> str:
    return f"""SELECT '{table}', '{column}', lower(rtrim({column})), 'duplicate_unique', COUNT(*) FROM {table}
  GROUP BY lower(rtrim({column})) HAVING COUNT(*) > 1"""


def _orphan(table: str, column: str, parent: str, parent_column: str) -> str:
    return f"""SELECT '{table}', '{column}', CAST({column} AS VARCHAR), 'orphan', COUNT(*) FROM {table}
  WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent_column} FROM {parent} WHERE {parent_column} IS NOT NULL)
  GROUP BY {column}"""


INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _dup_key("booking", "booking_id"),
        _dup_key("invoice", "invoice_id"),
        _dup_key("invoice_items", "item_id"),
        _dup_key("users", "user_id"),
        _dup_key("settings", "setting_id"),
        _dup_key("system_log", "log_id"),
        _dup_unique("invoice", "invoice_number"),
        _dup_unique("users", "username"),
        _dup_unique("users", "email"),
        _dup_unique("settings", "setting_key"),
        _orphan("invoice", "booking_id", "booking", "booking_id"),
        _orphan("invoice_items", "invoice_id", "invoice", "invoice_id"),
    ]
)

USER_CONFLICTS_SQL = f"""
SELECT DISTINCT r.request_id, 'username' AS column_name, u.user_id AS conflicting_user_id
FROM user_requests r JOIN users u ON lower(trim(r.username, {_TRIM})) = lower(u.username)
WHERE trim(r.username, {_TRIM}) <> '' AND u.user_id IS DISTINCT FROM r.user_id
UNION
SELECT DISTINCT r.request_id, 'email', u.user_id
FROM user_requests r JOIN users u ON lower(trim(r.email, {_TRIM})) = lower(u.email)
WHERE trim(r.email, {_TRIM}) <> '' AND u.user_id IS DISTINCT FROM r.user_id
"""

CLASSIFY_ACTIVITY_SQL = """
SELECT log_id,
       CASE WHEN contains(action, 'delete') THEN 'danger' WHEN contains(action, 'create') THEN 'success'
            WHEN contains(action, 'update') THEN 'info' ELSE 'warning' END AS activity_class,
       COALESCE(action_details, 'No details') AS details,
       strftime(performed_at, '%b %-d, %H:%M') AS time_label
FROM system_log
"""
