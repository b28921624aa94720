"""Report jobs over a table folder: each reads the invoice table and runs one report.

The ``*_SQL`` constants state each result independently in plain SQL over views named like the
tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripledger.functions.dates import DateLike
from tripledger.operators import estimates as E
from tripledger.operators import reports as R
from tripledger.sources.tables import scan_table


def _inv(spark: SparkSession, base: str) -> DataFrame:
    return scan_table(spark, base, "invoice")


def financial_summary(spark: SparkSession, base: str, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """Paid revenue, counts and average invoice value of the report range."""
    return R.financial_summary(_inv(spark, base), start, end, as_of)


def revenue_by_status(spark: SparkSession, base: str, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """Count and amount per payment status in the report range."""
    return R.revenue_by_status(_inv(spark, base), start, end, as_of)


def monthly_trend(spark: SparkSession, base: str, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """Paid revenue and count per month in the report range."""
    return R.monthly_trend(_inv(spark, base), start, end, as_of)


def status_distribution(spark: SparkSession, base: str, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """Invoice analysis: count and amount per status, largest count first."""
    return R.status_distribution(_inv(spark, base), start, end, as_of)


def invoice_age(spark: SparkSession, base: str, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """Mean invoice age in days per status."""
    return R.invoice_age(_inv(spark, base), start, end, as_of)


def new_customers(spark: SparkSession, base: str, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """Distinct customers invoiced per month."""
    return R.new_customers(_inv(spark, base), start, end, as_of)


def package_performance(spark: SparkSession, base: str, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """Invoice count, total and mean revenue per package."""
    return R.package_performance(_inv(spark, base), start, end, as_of)


def package_trend(spark: SparkSession, base: str, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """Invoice count per package and month."""
    return R.package_trend(_inv(spark, base), start, end, as_of)


def status_revenue_series(spark: SparkSession, base: str, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """Chart series of amount per capitalised status."""
    return R.status_revenue_series(_inv(spark, base), start, end, as_of)


def revenue_trend_series(spark: SparkSession, base: str, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """Chart series of paid revenue per month label."""
    return R.revenue_trend_series(_inv(spark, base), start, end, as_of)


def status_count_series(spark: SparkSession, base: str, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """Chart series of invoice count per capitalised status."""
    return R.status_count_series(_inv(spark, base), start, end, as_of)


def top_invoices(spark: SparkSession, base: str, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """The ten largest invoices of the range."""
    return R.top_invoices(_inv(spark, base), start, end, as_of)


def top_customers(spark: SparkSession, base: str, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """The ten customers with the largest invoiced amount."""
    return R.top_customers(_inv(spark, base), start, end, as_of)


def customer_spend_series(spark: SparkSession, base: str, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """Chart series of the eight top-spending customers."""
    return R.customer_spend_series(_inv(spark, base), start, end, as_of)


def package_revenue_series(spark: SparkSession, base: str, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """Chart series of the eight packages with the most revenue."""
    return R.package_revenue_series(_inv(spark, base), start, end, as_of)


def first_purchase_customers(spark: SparkSession, base: str) -> DataFrame:
    """Customers counted in the month of their first invoice."""
    return R.first_purchase_customers(_inv(spark, base))


def stale_pending_invoices(spark: SparkSession, base: str, as_of: DateLike = None, days: int = 30) -> DataFrame:
    """Pending invoices older than the given number of days at as_of."""
    return R.stale_pending_invoices(_inv(spark, base), as_of, days)


def approx_new_customers(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct customers per month over all time."""
    return E.approx_new_customers(_inv(spark, base))


def approx_package_customers(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct customers per package over all time."""
    return E.approx_package_customers(_inv(spark, base))


# The default report range: the 30 days up to 2025-12-31, both ends included.
_RANGE = "invoice_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'"

FINANCIAL_SUMMARY_SQL = f"""
SELECT CAST(COALESCE(SUM(CASE WHEN payment_status = 'paid' THEN total_amount END), 0) AS DECIMAL(20,2)) AS total_revenue,
       COUNT(*) AS total_invoices,
       COUNT(*) FILTER (WHERE payment_status = 'paid') AS paid_invoices,
       COUNT(*) FILTER (WHERE payment_status = 'pending') AS pending_invoices,
       CASE WHEN COUNT(*) = 0 THEN 0.0
            ELSE CAST(COALESCE(SUM(CASE WHEN payment_status = 'paid' THEN total_amount END), 0) AS DOUBLE) / COUNT(*) END
         AS avg_invoice_value
FROM invoice WHERE {_RANGE}
"""

REVENUE_BY_STATUS_SQL = f"""
SELECT payment_status, COUNT(*) AS count, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS amount
FROM invoice WHERE {_RANGE} GROUP BY payment_status
"""

MONTHLY_TREND_SQL = f"""
SELECT strftime(invoice_date, '%Y-%m') AS month, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue,
       COUNT(*) AS invoice_count
FROM invoice WHERE {_RANGE} AND payment_status = 'paid' GROUP BY 1 ORDER BY 1
"""

STATUS_DISTRIBUTION_SQL = f"""
SELECT payment_status, COUNT(*) AS count, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_amount
FROM invoice WHERE {_RANGE} GROUP BY payment_status
ORDER BY count DESC,
  CASE WHEN payment_status IS NULL THEN 0 WHEN payment_status = 'pending' THEN 1
       WHEN payment_status = 'paid' THEN 2 WHEN payment_status = 'overdue' THEN 3 ELSE 4 END,
  payment_status
"""

INVOICE_AGE_SQL = f"""
SELECT payment_status, AVG(CAST(DATE '2025-12-31' - invoice_date AS DOUBLE)) AS avg_age_days, COUNT(*) AS count
FROM invoice WHERE {_RANGE} GROUP BY payment_status
"""

NEW_CUSTOMERS_SQL = f"""
SELECT strftime(invoice_date, '%Y-%m') AS first_purchase_month,
       COUNT(DISTINCT lower(rtrim(customer_email))) AS new_customers
FROM invoice WHERE {_RANGE} GROUP BY 1 ORDER BY 1
"""

PACKAGE_PERFORMANCE_SQL = f"""
SELECT lower(rtrim(package_name)) AS package_key, MIN(package_name) AS package_name,
       COUNT(*) AS bookings_count, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST(SUM(total_amount) AS DOUBLE) / COUNT(*) AS avg_revenue_per_booking
FROM invoice WHERE {_RANGE} GROUP BY 1 ORDER BY total_revenue DESC, package_key
"""

PACKAGE_TREND_SQL = f"""
SELECT lower(rtrim(package_name)) AS package_key, MIN(package_name) AS package_name,
       strftime(invoice_date, '%Y-%m') AS month, COUNT(*) AS bookings_count
FROM invoice WHERE {_RANGE} GROUP BY 1, 3 ORDER BY month, bookings_count DESC, package_key
"""

STATUS_REVENUE_SERIES_SQL = f"""
SELECT COALESCE(upper(substr(payment_status, 1, 1)) || substr(payment_status, 2), '') AS label,
       CAST(SUM(total_amount) AS DOUBLE) AS value
FROM invoice WHERE {_RANGE} GROUP BY payment_status
"""

STATUS_COUNT_SERIES_SQL = f"""
SELECT COALESCE(upper(substr(payment_status, 1, 1)) || substr(payment_status, 2), '') AS label, COUNT(*) AS value
FROM invoice WHERE {_RANGE} GROUP BY payment_status
"""

REVENUE_TREND_SERIES_SQL = f"""
SELECT strftime(MIN(invoice_date), '%b %Y') AS month_name, CAST(SUM(total_amount) AS DOUBLE) AS revenue
FROM invoice WHERE {_RANGE} AND payment_status = 'paid'
GROUP BY strftime(invoice_date, '%Y-%m') ORDER BY MIN(invoice_date)
"""

TOP_INVOICES_SQL = f"""
SELECT invoice_id, invoice_number, customer_name, package_name, total_amount, invoice_date, payment_status
FROM invoice WHERE {_RANGE} ORDER BY total_amount DESC, invoice_id LIMIT 10
"""

_CUSTOMERS = f"""
SELECT lower(rtrim(customer_email)) AS email_key, lower(rtrim(customer_name)) AS name_key,
       MIN(customer_name) AS customer_name, MIN(customer_email) AS customer_email,
       COUNT(*) AS invoice_count, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_spent,
       CAST(SUM(total_amount) AS DOUBLE) / COUNT(*) AS avg_invoice_value
FROM invoice WHERE {_RANGE} GROUP BY 1, 2
"""

TOP_CUSTOMERS_SQL = f"""
SELECT * FROM ({_CUSTOMERS}) ORDER BY total_spent DESC, email_key, name_key LIMIT 10
"""

CUSTOMER_SPEND_SERIES_SQL = f"""
SELECT email_key, name_key, customer_name, total_spent
FROM ({_CUSTOMERS}) ORDER BY total_spent DESC, email_key, name_key LIMIT 8
"""

PACKAGE_REVENUE_SERIES_SQL = f"""
SELECT package_key, package_name, total_revenue FROM ({PACKAGE_PERFORMANCE_SQL})
ORDER BY total_revenue DESC, package_key LIMIT 8
"""


FIRST_PURCHASE_CUSTOMERS_SQL = """
SELECT strftime(m, '%Y-%m') AS month, COUNT(*) AS first_time_customers FROM (
  SELECT lower(rtrim(customer_email)) AS k, MIN(date_trunc('month', invoice_date)) AS m FROM invoice GROUP BY 1)
GROUP BY m ORDER BY m
"""

STALE_PENDING_INVOICES_SQL = """
SELECT invoice_id, invoice_number, customer_email, invoice_date,
       CAST(DATE '2025-12-31' - invoice_date AS INTEGER) AS age_days, total_amount
FROM invoice WHERE payment_status = 'pending' AND invoice_date < DATE '2025-12-31' - INTERVAL 30 DAY
ORDER BY age_days DESC, invoice_id
"""
