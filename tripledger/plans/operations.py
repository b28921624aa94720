"""Jobs for accounting, customer care and operations over a table folder, with their reference SQL.

Jobs that deliver files write them to a new folder below the shared one and return what they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.dates import DateLike, month_text
from tripledger.operators import activity, customer_days, customers, receivables
from tripledger.operators.changes import decide_invoice_changes
from tripledger.session import materialize, new_output_dir
from tripledger.sources.tables import scan_table


def trip_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Confirmed trips under way, starting and ending per day and package."""
    return activity.trip_calendar(scan_table(spark, base, "booking"))


def staff_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sign-in sessions of every staff account, and work without a recorded sign-in."""
    return activity.staff_sessions(scan_table(spark, base, "system_log"))


def customer_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many of each month's first-time customers came back in every later month."""
    return customers.customer_retention(scan_table(spark, base, "invoice"))


def save_customer_days(spark: SparkSession, inv: DataFrame, folder: str, update: bool = False) -> DataFrame:
    """Store the customers of each day in inv below ``folder`` and return all stored days.

    With ``update``, new customers are added to the numbers stored there, and the months in inv are
    replaced, so inv must hold all their invoices. A run that failed or came twice can be repeated."""
    numbers, days = f"{folder}/numbers", f"{folder}/days"
    schema = "email_key string, customer_no bigint"
    known = spark.read.schema(schema).parquet(numbers) if update else None
    mode = "append" if update else "error"
    customer_days.new_customer_numbers(inv, known).write.mode(mode).parquet(numbers)
    found = customer_days.customer_days(inv, spark.read.schema(schema).parquet(numbers))
    by_month = found.withColumn("invoice_month", month_text(F.col("invoice_date")))
    writer = by_month.write.mode("overwrite" if update else "error").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("invoice_month").parquet(days)
    return spark.read.schema(by_month.schema).parquet(days)


def active_customers(spark: SparkSession, base: str) -> DataFrame:
    """Customers invoiced per day and in the 30 days up to it, from stored days."""
    stored = save_customer_days(spark, scan_table(spark, base, "invoice"), new_output_dir(spark, "customer-days"))
    return customer_days.active_customers(stored)


def duplicate_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Trips that a customer probably booked twice."""
    return customers.duplicate_bookings(scan_table(spark, base, "booking"), scan_table(spark, base, "invoice"))


def ledger_postings(spark: SparkSession, base: str) -> DataFrame:
    """Write every invoice's postings by month, and the trial balance; returns the postings."""
    postings = receivables.ledger_postings(scan_table(spark, base, "invoice"))
    out = new_output_dir(spark, "ledger")
    by_month = postings.withColumn("posting_month", month_text(F.col("posting_date")))
    by_month.hint("rebalance", "posting_month").write.partitionBy("posting_month").parquet(f"{out}/postings")
    written = spark.read.schema(postings.schema).parquet(f"{out}/postings").select(*postings.columns)
    receivables.trial_balance(written).write.parquet(f"{out}/trial_balance")
    return written


def payment_reminders(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Write the reminder letters, each customer's lines together and in order; returns them."""
    lines = receivables.payment_reminders(scan_table(spark, base, "invoice"), as_of)
    return materialize(lines.repartitionByRange("email_key", "line_no").sortWithinPartitions("email_key", "line_no"), "payment-reminders")


def payment_history(spark: SparkSession, base: str) -> DataFrame:
    """When an invoice batch made invoices paid, overdue or pending."""
    inv, bk, changes = (scan_table(spark, base, t) for t in ("invoice", "booking", "invoice_changes"))
    return receivables.payment_history(inv, decide_invoice_changes(inv, bk, changes))


def revenue_forecast(spark: SparkSession, base: str, last_month: DateLike = "2025-12-01") -> DataFrame:
    """Invoiced amount per package for the next twelve months, with a test on the last twelve."""
    return receivables.revenue_forecast(scan_table(spark, base, "invoice"), scan_table(spark, base, "package_catalog"), last_month)


def erase_inactive_customers(spark: SparkSession, base: str, cutoff: DateLike = "2025-07-01") -> DataFrame:
    """Write the next booking, invoice and audit tables without the personal data of customers who
    are inactive since cutoff; returns the changed records."""
    bk, inv, log = (scan_table(spark, base, t) for t in ("booking", "invoice", "system_log"))
    erased = materialize(customers.erase_inactive_customers(bk, inv, log, cutoff), "erased-records")
    out = new_output_dir(spark, "after-erasure")
    for table, name, key, columns in (
        (bk, "booking", "booking_id", {"user_email": "email"}),
        (inv, "invoice", "invoice_id", {"customer_email": "email", "customer_name": "customer_name"}),
        (log, "system_log", "log_id", {"action_details": "action_details"}),
    ):
        customers.with_erased(table, erased, name, key, columns).write.parquet(f"{out}/{name}.parquet")
    return erased


TRIP_CALENDAR_SQL = """
WITH t AS (SELECT lower(rtrim(package_name)) AS package_key, least(from_date, to_date) AS lo, greatest(from_date, to_date) AS hi
           FROM booking WHERE status = 'confirmed'),
e AS (SELECT package_key, lo, hi, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM t)
SELECT day, package_key, COUNT(*) AS under_way, COUNT(*) FILTER (WHERE day = lo) AS starting, COUNT(*) FILTER (WHERE day = hi) AS ending
FROM e GROUP BY 1, 2
"""

STAFF_SESSIONS_SQL = """
WITH e AS (
  SELECT *, COALESCE(action = 'login', FALSE) AS signs_in, COALESCE(action = 'logout', FALSE) AS signs_out,
         COALESCE(lag(COALESCE(action = 'logout', FALSE)) OVER (PARTITION BY user_id ORDER BY performed_at, log_id), TRUE) AS fresh
  FROM system_log WHERE user_id IS NOT NULL),
s AS (SELECT *, SUM(CASE WHEN signs_in OR fresh THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY performed_at, log_id) AS stretch FROM e)
SELECT user_id, arg_min(log_id, (performed_at, log_id)) AS first_log_id, bool_or(signs_in) AS signed_in, bool_or(signs_out) AS signed_out,
       MIN(performed_at) AS started_at, MAX(performed_at) AS ended_at, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE contains(action, 'delete')) AS deletions
FROM s GROUP BY user_id, stretch
"""

CUSTOMER_RETENTION_SQL = """
WITH i AS (SELECT lower(rtrim(customer_email)) AS k, date_trunc('month', invoice_date) AS m, total_amount FROM invoice),
f AS (SELECT k, MIN(m) AS c FROM i GROUP BY 1), n AS (SELECT c, COUNT(*) AS size FROM f GROUP BY 1)
SELECT strftime(f.c, '%Y-%m') AS cohort_month, CAST(date_diff('month', f.c, i.m) AS INTEGER) AS months_since, size AS cohort_customers,
       COUNT(DISTINCT i.k) AS active_customers, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_amount
FROM i JOIN f ON f.k = i.k JOIN n ON n.c = f.c GROUP BY f.c, i.m, size
"""

DUPLICATE_BOOKINGS_SQL = """
WITH b AS (SELECT booking_id, lower(rtrim(user_email)) AS e, lower(rtrim(package_name)) AS p,
                  least(from_date, to_date) AS lo, greatest(from_date, to_date) AS hi
           FROM booking WHERE status IS DISTINCT FROM 'cancelled')
SELECT a.booking_id, COUNT(*) AS twins, (SELECT COUNT(*) FROM invoice i WHERE i.booking_id = a.booking_id) AS invoices
FROM b a JOIN b o ON a.e = o.e AND a.p = o.p AND a.booking_id <> o.booking_id AND a.lo <= o.hi AND o.lo <= a.hi GROUP BY 1
"""

LEDGER_POSTINGS_SQL = """
WITH i AS (
  SELECT invoice_id, invoice_date, payment_status, package_price AS price, total_amount AS total, COALESCE(discount, 0) AS discount,
         CAST(round(CAST(package_price * COALESCE(tax, 0) AS DECIMAL(24,4)) * 0.01, 2) AS DECIMAL(14,2)) AS tax FROM invoice),
p AS (
  SELECT invoice_id, CASE WHEN payment_status IS NOT DISTINCT FROM 'paid' THEN 'cash' ELSE 'receivables' END AS account, invoice_date, total AS amount FROM i
  UNION ALL SELECT invoice_id, 'discounts', invoice_date, discount FROM i
  UNION ALL SELECT invoice_id, 'sales', invoice_date, -price FROM i
  UNION ALL SELECT invoice_id, 'tax', invoice_date, -tax FROM i
  UNION ALL SELECT invoice_id, 'differences', invoice_date, price + tax - discount - total FROM i)
SELECT invoice_id, account, invoice_date AS posting_date, CAST(amount AS DECIMAL(14,2)) AS amount FROM p WHERE amount <> 0
"""

PAYMENT_REMINDERS_SQL = """
WITH o AS (SELECT *, lower(rtrim(customer_email)) AS k FROM invoice
           WHERE invoice_date <= DATE '2025-12-31' AND payment_status IS DISTINCT FROM 'paid'),
l AS (SELECT *, SUM(total_amount) OVER (PARTITION BY k) AS owed, ROW_NUMBER() OVER w AS line_no, SUM(total_amount) OVER w AS due
      FROM o WINDOW w AS (PARTITION BY k ORDER BY invoice_date, invoice_id))
SELECT k AS email_key, line_no, invoice_id, invoice_number, invoice_date, date_diff('day', invoice_date, DATE '2025-12-31') AS days_open,
       total_amount, CAST(due AS DECIMAL(20,2)) AS amount_due FROM l WHERE owed > 0
"""

ACTIVE_CUSTOMERS_SQL = """
WITH i AS (SELECT DISTINCT invoice_date AS d, lower(rtrim(customer_email)) AS k FROM invoice WHERE invoice_date IS NOT NULL)
SELECT t.d AS day, COUNT(DISTINCT CASE WHEN i.d = t.d THEN i.k END) AS customers, COUNT(DISTINCT i.k) AS active_customers
FROM (SELECT DISTINCT d FROM i) t JOIN i ON i.d BETWEEN t.d - 29 AND t.d GROUP BY 1
"""
