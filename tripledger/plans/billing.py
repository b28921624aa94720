"""Billing jobs over a table folder, with their reference SQL.

The billing run returns the new invoice rows; ``run_billing`` also writes them and their audit
events to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripledger.functions.dates import DateLike, TimestampLike
from tripledger.operators import billing as B
from tripledger.session import new_output_dir
from tripledger.sources.tables import scan_table


def price_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Server-side price of every booking."""
    return B.price_bookings(scan_table(spark, base, "booking"), scan_table(spark, base, "package_catalog"))


def quote_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Booking-form estimate of every booking."""
    return B.quote_bookings(scan_table(spark, base, "booking"), scan_table(spark, base, "package_catalog"))


def quote_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Bookings whose form quote and server price disagree."""
    return B.quote_mismatches(scan_table(spark, base, "booking"), scan_table(spark, base, "package_catalog"))


def invoice_totals(spark: SparkSession, base: str) -> DataFrame:
    """Recomputed tax amount and total of every invoice."""
    return B.invoice_totals(scan_table(spark, base, "invoice"))


def total_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Invoices whose stored total disagrees with the recomputed one."""
    return B.total_mismatches(scan_table(spark, base, "invoice"))


def derive_customer_names(spark: SparkSession, base: str) -> DataFrame:
    """Billing display name of every booking's customer."""
    return B.derive_customer_names(scan_table(spark, base, "booking"))


def draft_invoices(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Manual invoice drafts for confirmed bookings."""
    return B.draft_invoices(scan_table(spark, base, "booking"), scan_table(spark, base, "settings"), as_of)


def assign_package_ids(spark: SparkSession, base: str) -> DataFrame:
    """Keyword-derived package id of every booking against the stored one."""
    return B.assign_package_ids(scan_table(spark, base, "booking"))


def effective_settings(spark: SparkSession, base: str) -> DataFrame:
    """Settings with the billing defaults applied."""
    return B.effective_settings(scan_table(spark, base, "settings"))


def invoice_statements(spark: SparkSession, base: str) -> DataFrame:
    """One printable statement row per invoice."""
    return B.invoice_statements(scan_table(spark, base, "invoice"), scan_table(spark, base, "booking"))


def invoice_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every invoice as the customer gets it printed."""
    return B.invoice_documents(*(scan_table(spark, base, t) for t in ("invoice", "booking", "settings")))


def billing_run(spark: SparkSession, base: str, as_of: DateLike = None, now: TimestampLike = None) -> DataFrame:
    """New invoices for every confirmed, not yet invoiced booking."""
    return B.billing_run(
        scan_table(spark, base, "booking"),
        scan_table(spark, base, "invoice"),
        scan_table(spark, base, "package_catalog"),
        scan_table(spark, base, "settings"),
        as_of,
        now,
    )


def billing_run_audit(
    spark: SparkSession, base: str, as_of: DateLike = None, now: TimestampLike = None, actor_id: int | None = None
) -> DataFrame:
    """Audit events of the billing run, one per new invoice."""
    new = billing_run(spark, base, as_of, now)
    return B.billing_run_audit(new, scan_table(spark, base, "system_log"), scan_table(spark, base, "users"), actor_id, now)


def run_billing(
    spark: SparkSession, base: str, as_of: DateLike = None, now: TimestampLike = None, actor_id: int | None = None
) -> dict[str, str]:
    """Bill eligible bookings and write the new invoices and their audit events to a new folder, ready to
    be appended to the stored tables. Returns the paths."""
    new = billing_run(spark, base, as_of, now)
    out = new_output_dir(spark, "billing")
    new.write.parquet(f"{out}/new_invoices.parquet")
    new = spark.read.schema(new.schema).parquet(f"{out}/new_invoices.parquet")
    audit = B.billing_run_audit(new, scan_table(spark, base, "system_log"), scan_table(spark, base, "users"), actor_id, now)
    audit.write.parquet(f"{out}/new_events.parquet")
    return {"new_invoices": f"{out}/new_invoices.parquet", "new_events": f"{out}/new_events.parquet"}


# --- reference SQL ---------------------------------------------------------------------------

# Each word's first letter a-z upper-cased; a word starts the text or follows whitespace.
_UCWORDS = """array_to_string(list_transform(range(1, length({s}) + 1), lambda i:
  CASE WHEN (i = 1 OR substr({s}, i - 1, 1) IN (' ', chr(9), chr(10), chr(13), chr(11), chr(12)))
        AND substr({s}, i, 1) BETWEEN 'a' AND 'z'
       THEN upper(substr({s}, i, 1)) ELSE substr({s}, i, 1) END), '')"""


def _ucwords(s: str) -> str:
    return _UCWORDS.format(s=s)


_BILL_NAME = _ucwords("translate(split_part(user_email, '@', 1), '.-_', '   ')")

_CATALOG = "(SELECT package_name, arg_min(base_price, package_id) AS base_price FROM package_catalog GROUP BY 1)"

# Price in cents rounded half up: base * max(days, 7) / 7.
_PRICE = """CAST(CAST((2 * CAST(COALESCE(c.base_price, 1000.00) * 100 AS BIGINT) * greatest({days}, 7) + 7) // 14
  AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2))"""

_TAX = """COALESCE(TRY_CAST(COALESCE((SELECT MAX(setting_value) FROM settings WHERE setting_key = 'tax_rate'), '10')
  AS DECIMAL(5,2)), 0.00)"""

_PREFIX = "COALESCE((SELECT MAX(setting_value) FROM settings WHERE setting_key = 'invoice_prefix'), 'RTT-INV-')"

PRICE_BOOKINGS_SQL = f"""
SELECT b.booking_id, CAST(abs(b.to_date - b.from_date) AS INTEGER) AS duration_days,
       {_PRICE.format(days='abs(b.to_date - b.from_date)')} AS package_price
FROM booking b LEFT JOIN {_CATALOG} c ON c.package_name = b.package_name
"""

QUOTE_BOOKINGS_SQL = f"""
SELECT b.booking_id,
       CASE WHEN b.package_name IS NULL OR b.package_name = '' OR b.from_date IS NULL OR b.to_date IS NULL THEN NULL
            ELSE CAST(b.to_date - b.from_date AS INTEGER) END AS duration_days,
       CASE WHEN b.package_name IS NULL OR b.package_name = '' OR b.from_date IS NULL OR b.to_date IS NULL THEN NULL
            ELSE {_PRICE.format(days='(b.to_date - b.from_date)')} END AS estimated_price
FROM booking b LEFT JOIN {_CATALOG} c ON c.package_name = b.package_name
"""

QUOTE_MISMATCHES_SQL = f"""
SELECT * FROM (
  SELECT b.booking_id, b.package_name, CAST(b.to_date - b.from_date AS INTEGER) AS duration_days,
         {_PRICE.format(days='abs(b.to_date - b.from_date)')} AS package_price,
         {_PRICE.format(days='(b.to_date - b.from_date)')} AS estimated_price
  FROM booking b LEFT JOIN {_CATALOG} c ON c.package_name = b.package_name)
WHERE package_price <> estimated_price
"""

INVOICE_TOTALS_SQL = """
SELECT invoice_id, CAST(package_price * COALESCE(tax, 0) * 0.01 AS DECIMAL(18,6)) AS tax_amount,
       CAST(ROUND(package_price + package_price * COALESCE(tax, 0) * 0.01 - COALESCE(discount, 0), 2) AS DECIMAL(12,2))
         AS computed_total
FROM invoice
"""

TOTAL_MISMATCHES_SQL = f"""
SELECT invoice_id, invoice_number, total_amount, computed_total,
       CAST(total_amount - computed_total AS DECIMAL(13,2)) AS difference
FROM (SELECT i.*, t.computed_total FROM invoice i JOIN ({INVOICE_TOTALS_SQL}) t USING (invoice_id))
WHERE total_amount <> computed_total
"""

DERIVE_CUSTOMER_NAMES_SQL = f"SELECT booking_id, {_BILL_NAME} AS customer_name FROM booking"

DRAFT_INVOICES_SQL = f"""
SELECT booking_id,
       upper(substr(translate(split_part(user_email, '@', 1), '.-', '  '), 1, 1))
         || substr(translate(split_part(user_email, '@', 1), '.-', '  '), 2) AS customer_name,
       user_email AS customer_email, package_name, CAST(1000.00 AS DECIMAL(10,2)) AS package_price,
       {_TAX} AS tax, CAST(0 AS DECIMAL(5,2)) AS discount,
       CAST(ROUND(1000.00 + 1000.00 * {_TAX} * 0.01, 2) AS DECIMAL(10,2)) AS total_amount,
       DATE '2025-12-31' AS invoice_date, 'pending' AS payment_status
FROM booking WHERE status = 'confirmed'
"""

ASSIGN_PACKAGE_IDS_SQL = """
SELECT booking_id, package_id, d AS derived_package_id, d = package_id AS matches FROM (
  SELECT booking_id, package_id,
    CASE WHEN contains(package_name, 'Bali') THEN 1 WHEN contains(package_name, 'European') THEN 2
         WHEN contains(package_name, 'Thailand') THEN 3 WHEN contains(package_name, 'Japan') THEN 4
         WHEN contains(package_name, 'Australian') THEN 5 WHEN contains(package_name, 'Caribbean') THEN 6
         WHEN contains(package_name, 'African') THEN 7 WHEN contains(package_name, 'USA') THEN 8 ELSE 9 END AS d
  FROM booking)
"""

EFFECTIVE_SETTINGS_SQL = """
SELECT COALESCE(s.setting_key, d.k) AS setting_key,
       CASE WHEN s.setting_value IS NULL AND d.k IS NOT NULL THEN d.v ELSE s.setting_value END AS setting_value,
       (s.setting_value IS NULL AND d.k IS NOT NULL) AS is_default
FROM settings s FULL OUTER JOIN (VALUES ('tax_rate', '10'), ('invoice_prefix', 'RTT-INV-')) d(k, v)
  ON s.setting_key = d.k
"""

INVOICE_STATEMENTS_SQL = """
SELECT i.invoice_id, i.invoice_number, strftime(i.invoice_date, '%B %-d, %Y') AS date_label,
       COALESCE(upper(substr(i.payment_status, 1, 1)) || substr(i.payment_status, 2), '') AS status_label,
       i.customer_name AS bill_to_name, i.customer_email AS bill_to_email,
       strftime(b.from_date, '%b %-d, %Y') AS travel_from, strftime(b.to_date, '%b %-d, %Y') AS travel_to,
       i.package_name, i.package_price AS subtotal, CAST(COALESCE(i.tax, 0) AS DECIMAL(5,2)) AS tax_rate,
       CAST(ROUND(i.package_price * COALESCE(i.tax, 0) * 0.01, 2) AS DECIMAL(12,2)) AS tax_amount,
       CASE WHEN i.discount > 0 THEN i.discount END AS discount, i.total_amount AS total
FROM invoice i LEFT JOIN booking b ON b.booking_id = i.booking_id
"""

_ELIGIBLE = """(SELECT b.*, row_number() OVER (ORDER BY b.booking_id) AS r FROM booking b
  WHERE b.status = 'confirmed' AND NOT EXISTS (SELECT 1 FROM invoice i WHERE i.booking_id = b.booking_id))"""

_BASE = """(SELECT COALESCE(MAX(invoice_id), 0) AS max_id,
  GREATEST(COUNT(*), COALESCE(MAX(TRY_CAST(regexp_extract(invoice_number, '([0-9]+)$', 1) AS BIGINT)), 0)) AS n0
  FROM invoice)"""

BILLING_RUN_SQL = f"""
SELECT n.max_id + e.r AS invoice_id, {_PREFIX} || printf('%04d', n.n0 + e.r) AS invoice_number,
       e.booking_id, DATE '2025-12-31' AS invoice_date,
       {_ucwords("translate(split_part(e.user_email, '@', 1), '.-_', '   ')")} AS customer_name,
       e.user_email AS customer_email, e.package_name,
       {_PRICE.format(days='abs(e.to_date - e.from_date)')} AS package_price,
       {_TAX} AS tax, CAST(0 AS DECIMAL(5,2)) AS discount,
       CAST(ROUND({_PRICE.format(days='abs(e.to_date - e.from_date)')} * (1 + {_TAX} * 0.01), 2) AS DECIMAL(10,2))
         AS total_amount,
       'pending' AS payment_status, TIMESTAMP '2025-12-31 12:00:00' AS created_at
FROM {_ELIGIBLE} e LEFT JOIN {_CATALOG} c ON c.package_name = e.package_name, {_BASE} n
"""

BILLING_RUN_AUDIT_SQL = f"""
SELECT l.max_log + e.r AS log_id, CAST(NULL AS BIGINT) AS user_id, 'invoice_from_booking' AS action,
       'Invoice ' || {_PREFIX} || printf('%04d', n.n0 + e.r) || ' created from booking #' || CAST(e.booking_id AS VARCHAR)
         AS action_details,
       'System' AS performed_by, TIMESTAMP '2025-12-31 12:00:00' AS performed_at
FROM {_ELIGIBLE} e, {_BASE} n, (SELECT COALESCE(MAX(log_id), 0) AS max_log FROM system_log) l
"""
