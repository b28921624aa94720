"""Listing jobs over a table folder, with their reference SQL. Filters are keyword
arguments: search, status, from_date, to_date; each applies only when given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripledger.operators import listings as L
from tripledger.session import new_output_dir
from tripledger.sources.tables import scan_table, store_linked_tables


def list_invoices(spark: SparkSession, base: str, **filters) -> DataFrame:
    """Filtered invoices with travel dates, newest first."""
    return L.list_invoices(scan_table(spark, base, "invoice"), scan_table(spark, base, "booking"), **filters)


def list_bookings(spark: SparkSession, base: str, **filters) -> DataFrame:
    """Filtered bookings with invoice counts, newest first."""
    return L.list_bookings(scan_table(spark, base, "booking"), scan_table(spark, base, "invoice"), **filters)


def invoice_list_stats(spark: SparkSession, base: str, **filters) -> DataFrame:
    """Summary boxes of the invoice listing."""
    return L.invoice_list_stats(scan_table(spark, base, "invoice"), **filters)


def booking_list_stats(spark: SparkSession, base: str, **filters) -> DataFrame:
    """Summary boxes of the booking listing."""
    return L.booking_list_stats(scan_table(spark, base, "booking"), scan_table(spark, base, "invoice"), **filters)


def confirmed_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Bookings a manual invoice may link to."""
    return L.confirmed_bookings(scan_table(spark, base, "booking"))


def invoiceable_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Confirmed bookings without an invoice."""
    return L.invoiceable_bookings(scan_table(spark, base, "booking"), scan_table(spark, base, "invoice"))


def deletable_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Every booking with its invoice count and whether it may be deleted."""
    return L.deletable_bookings(scan_table(spark, base, "booking"), scan_table(spark, base, "invoice"))


def lookup_invoices(spark: SparkSession, base: str) -> DataFrame:
    """Stored invoices targeted by the invoice change batch, fetched in one semi join."""
    return L.lookup_by_key(scan_table(spark, base, "invoice"), scan_table(spark, base, "invoice_changes"), "invoice_id")


def linked_statement_lines(spark: SparkSession, base: str) -> DataFrame:
    """Store bookings and invoices in matching buckets, then list every invoice with its travel dates and
    the number of invoices of its booking, without moving a row again."""
    tables = scan_table(spark, base, "booking"), scan_table(spark, base, "invoice")
    out = new_output_dir(spark, "linked")
    bk, inv = store_linked_tables(spark, *tables, out, f"linked_{out.rsplit('-', 1)[1]}")
    return L.linked_statement_lines(inv, bk)


_INVOICE_COLS = """i.invoice_id, i.invoice_number, i.booking_id, i.invoice_date, i.customer_name, i.customer_email,
  i.package_name, i.package_price, i.tax, i.discount, i.total_amount, i.payment_status, i.created_at"""

LIST_INVOICES_SQL = f"""
SELECT {_INVOICE_COLS}, b.from_date, b.to_date
FROM invoice i LEFT JOIN booking b ON b.booking_id = i.booking_id
ORDER BY i.created_at DESC, i.invoice_id DESC
"""

LIST_BOOKINGS_SQL = """
SELECT b.*, (SELECT COUNT(*) FROM invoice i WHERE i.booking_id = b.booking_id) AS invoice_count
FROM booking b ORDER BY b.created_at DESC, b.booking_id DESC
"""

INVOICE_LIST_STATS_SQL = """
SELECT COUNT(*) AS total_invoices,
       COUNT(*) FILTER (WHERE payment_status = 'paid') AS paid,
       COUNT(*) FILTER (WHERE payment_status = 'pending') AS pending,
       COUNT(*) FILTER (WHERE payment_status = 'overdue') AS overdue,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS total_revenue
FROM invoice
"""

BOOKING_LIST_STATS_SQL = """
SELECT COUNT(*) AS total,
       COUNT(*) FILTER (WHERE status = 'confirmed') AS confirmed,
       COUNT(*) FILTER (WHERE status = 'pending') AS pending,
       COUNT(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       COUNT(*) FILTER (WHERE booking_id IN (SELECT booking_id FROM invoice WHERE booking_id IS NOT NULL)) AS with_invoice,
       CASE WHEN COUNT(*) = 0 THEN 0
            ELSE CAST(floor((200 * COUNT(*) FILTER (WHERE status = 'confirmed') + COUNT(*)) / (2 * COUNT(*))) AS BIGINT) END
         AS success_rate
FROM booking
"""

CONFIRMED_BOOKINGS_SQL = "SELECT * FROM booking WHERE status = 'confirmed'"

INVOICEABLE_BOOKINGS_SQL = """
SELECT * FROM booking b WHERE status = 'confirmed'
  AND NOT EXISTS (SELECT 1 FROM invoice i WHERE i.booking_id = b.booking_id)
"""

DELETABLE_BOOKINGS_SQL = """
SELECT b.booking_id, COUNT(i.invoice_id) = 0 AS deletable, COUNT(i.invoice_id) AS invoice_count
FROM booking b LEFT JOIN invoice i ON i.booking_id = b.booking_id GROUP BY b.booking_id
"""

LOOKUP_INVOICES_SQL = """
SELECT * FROM invoice WHERE invoice_id IN (SELECT invoice_id FROM invoice_changes WHERE invoice_id IS NOT NULL)
"""

LINKED_STATEMENT_LINES_SQL = """
SELECT i.invoice_id, i.invoice_number, i.booking_id, b.from_date, b.to_date, i.total_amount,
       CASE WHEN b.booking_id IS NOT NULL THEN COUNT(*) OVER (PARTITION BY i.booking_id) END AS booking_invoices
FROM invoice i LEFT JOIN booking b ON b.booking_id = i.booking_id
"""
