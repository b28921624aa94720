"""Dashboard jobs over a table folder, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripledger.functions.dates import DateLike
from tripledger.operators import dashboard as D
from tripledger.sources.tables import scan_table


def dashboard_totals(spark: SparkSession, base: str) -> DataFrame:
    """All-time invoice counts and paid revenue."""
    return D.dashboard_totals(scan_table(spark, base, "invoice"))


def dashboard_status_split(spark: SparkSession, base: str) -> DataFrame:
    """Paid, Pending and Overdue counts for the pie chart."""
    return D.dashboard_status_split(scan_table(spark, base, "invoice"))


def today_activity(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Invoices created on the as_of day and their paid revenue."""
    return D.today_activity(scan_table(spark, base, "invoice"), as_of)


def dashboard_snapshot(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Every headline figure of the dashboard from one scan."""
    return D.dashboard_snapshot(scan_table(spark, base, "invoice"), as_of)


def top_paid_packages(spark: SparkSession, base: str) -> DataFrame:
    """Top five packages by paid revenue."""
    return D.top_paid_packages(scan_table(spark, base, "invoice"))


def recent_invoices(spark: SparkSession, base: str) -> DataFrame:
    """The five newest invoices with travel dates."""
    return D.recent_invoices(scan_table(spark, base, "invoice"), scan_table(spark, base, "booking"))


def latest_revenue_months(spark: SparkSession, base: str) -> DataFrame:
    """Paid revenue of the twelve latest months with paid invoices."""
    return D.latest_revenue_months(scan_table(spark, base, "invoice"))


def recent_activity(spark: SparkSession, base: str) -> DataFrame:
    """The ten newest audit events."""
    return D.recent_activity(scan_table(spark, base, "system_log"))


def table_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of invoice, booking and users."""
    return D.table_counts({name: scan_table(spark, base, name) for name in ("invoice", "booking", "users")})


DASHBOARD_TOTALS_SQL = """
SELECT COUNT(*) AS total_invoices,
       COUNT(*) FILTER (WHERE payment_status = 'paid') AS paid_invoices,
       COUNT(*) FILTER (WHERE payment_status = 'pending') AS pending_invoices,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE payment_status = 'paid'), 0) AS DECIMAL(20,2)) AS total_revenue
FROM invoice
"""

DASHBOARD_STATUS_SPLIT_SQL = """
WITH t AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE payment_status = 'paid') AS p,
                  COUNT(*) FILTER (WHERE payment_status = 'pending') AS q FROM invoice)
SELECT 'Paid' AS status, p AS count FROM t
UNION ALL SELECT 'Pending', q FROM t
UNION ALL SELECT 'Overdue', n - p - q FROM t
"""

TODAY_ACTIVITY_SQL = """
SELECT COUNT(*) AS today_invoices,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE payment_status = 'paid'), 0) AS DECIMAL(20,2)) AS today_revenue
FROM invoice WHERE CAST(created_at AS DATE) = DATE '2025-12-31'
"""

DASHBOARD_SNAPSHOT_SQL = """
SELECT COUNT(*) AS total_invoices,
       COUNT(*) FILTER (WHERE payment_status = 'paid') AS paid_invoices,
       COUNT(*) FILTER (WHERE payment_status = 'pending') AS pending_invoices,
       COUNT(*) - COUNT(*) FILTER (WHERE payment_status = 'paid')
                - COUNT(*) FILTER (WHERE payment_status = 'pending') AS overdue_invoices,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE payment_status = 'paid'), 0) AS DECIMAL(20,2)) AS total_revenue,
       COUNT(*) FILTER (WHERE CAST(created_at AS DATE) = DATE '2025-12-31') AS today_invoices,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE payment_status = 'paid'
                     AND CAST(created_at AS DATE) = DATE '2025-12-31'), 0) AS DECIMAL(20,2)) AS today_revenue,
       LEAST(COUNT(*), 5) AS recent_count
FROM invoice
"""

TOP_PAID_PACKAGES_SQL = """
SELECT lower(rtrim(package_name)) AS package_key, MIN(package_name) AS package_name,
       COUNT(*) AS booking_count, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue
FROM invoice WHERE payment_status = 'paid' GROUP BY 1 ORDER BY revenue DESC, package_key LIMIT 5
"""

RECENT_INVOICES_SQL = """
SELECT i.invoice_id, i.invoice_number, i.customer_name, i.package_name, i.total_amount, i.payment_status,
       i.created_at, b.from_date, b.to_date
FROM (SELECT * FROM invoice ORDER BY created_at DESC, invoice_id DESC LIMIT 5) i
LEFT JOIN booking b ON b.booking_id = i.booking_id
ORDER BY i.created_at DESC, i.invoice_id DESC
"""

LATEST_REVENUE_MONTHS_SQL = """
SELECT month, month_label, revenue FROM (
  SELECT strftime(invoice_date, '%Y-%m') AS month, strftime(MIN(invoice_date), '%b %Y') AS month_label,
         CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue
  FROM invoice WHERE payment_status = 'paid' GROUP BY 1 ORDER BY 1 DESC LIMIT 12
) ORDER BY month
"""

RECENT_ACTIVITY_SQL = """
SELECT log_id, user_id, action, action_details, performed_by, performed_at
FROM system_log ORDER BY performed_at DESC, log_id DESC LIMIT 10
"""

TABLE_COUNTS_SQL = """
SELECT 'invoice' AS table_name, COUNT(*) AS row_count FROM invoice
UNION ALL SELECT 'booking', COUNT(*) FROM booking
UNION ALL SELECT 'users', COUNT(*) FROM users
"""
