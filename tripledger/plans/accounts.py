"""Account jobs over a table folder: reconciliation, customer profiles, record history, clean bill lines,
stored report totals and the nightly close, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.dates import DateLike, TimestampLike
from tripledger.functions.money import sum0
from tripledger.functions.text import text_key
from tripledger.operators import accounts as A
from tripledger.operators import billing as B
from tripledger.operators import changes as C
from tripledger.session import materialize, new_output_dir
from tripledger.sources.tables import scan_table


def billing_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Bookings that are not billed, billed more than once, or billed although not confirmed."""
    return A.billing_reconciliation(scan_table(spark, base, "booking"), scan_table(spark, base, "invoice"))


def customer_profiles(spark: SparkSession, base: str) -> DataFrame:
    """One profile per customer over all bookings and invoices."""
    return A.customer_profiles(scan_table(spark, base, "booking"), scan_table(spark, base, "invoice"))


def record_history(spark: SparkSession, base: str) -> DataFrame:
    """What the audit trail says about each booking and invoice."""
    return A.record_history(*(scan_table(spark, base, t) for t in ("system_log", "booking", "invoice")))


def load_invoice_items(spark: SparkSession, base: str) -> DataFrame:
    """Split exported bill lines into a clean item table and the lines held back, both written whole to a
    new folder by every run, and return all lines with their copies and reasons."""
    items = scan_table(spark, base, "invoice_items")
    judged = materialize(A.judge_item_lines(items, scan_table(spark, base, "invoice")), "judged-items")
    out = new_output_dir(spark, "invoice-items")
    judged.where(F.size("reasons") == 0).select(*items.columns).write.parquet(f"{out}/invoice_items.parquet")
    judged.where(F.size("reasons") > 0).write.parquet(f"{out}/held_back.parquet")
    return judged


def report_totals(inv: DataFrame) -> DataFrame:
    """Invoice count and amount per day, status and package: what every range report adds up."""
    return inv.groupBy("invoice_date", "payment_status", text_key("package_name").alias("package_key")).agg(
        F.count(F.lit(1)).alias("invoice_count"), sum0(F.col("total_amount")).alias("total_amount")
    )


def refresh_report_totals(spark: SparkSession, base: str) -> DataFrame:
    """Store the report totals, then bring them up to date with an invoice batch: the touched invoices'
    old amounts are taken off and their new ones added, and every other total is carried over."""
    inv = scan_table(spark, base, "invoice")
    stored = materialize(report_totals(inv), "report-totals")
    decided = C.decide_invoice_changes(inv, scan_table(spark, base, "booking"), scan_table(spark, base, "invoice_changes"))
    changed = materialize(C.changed_invoices(inv, decided, scan_table(spark, base, "settings")), "changed-invoices")
    before = report_totals(inv.join(changed.select("invoice_id"), "invoice_id", "left_semi"))
    taken_off = before.withColumns({c: (-F.col(c)).cast(before.schema[c].dataType) for c in ("invoice_count", "total_amount")})
    moved = stored.unionByName(taken_off).unionByName(report_totals(changed.where(~F.col("_deleted"))))
    totals = moved.groupBy("invoice_date", "payment_status", "package_key").agg(
        F.sum("invoice_count").alias("invoice_count"), sum0(F.col("total_amount")).alias("total_amount")
    )
    return materialize(totals.where("invoice_count > 0"), "report-totals")


def nightly_close(spark: SparkSession, base: str, as_of: DateLike = None, now: TimestampLike = None) -> DataFrame:
    """Apply the day's settings, booking and invoice changes, then bill every booking that is due.

    Each stage reads the tables as the one before left them. The next tables, the rejected changes and
    the new audit events of every stage are written to one new folder; the stored tables stay as they
    are, so a run can be repeated. Returns the next invoice table."""
    names = ("settings", "booking", "invoice", "invoice_items", "system_log", "users", "package_catalog")
    settings, bk, inv, items, log, users, catalog = (scan_table(spark, base, t) for t in names)
    out = new_output_dir(spark, "nightly-close")
    log_ids = log.select("log_id")

    def store(df: DataFrame, name: str, mode: str = "error") -> DataFrame:
        df.write.mode(mode).parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    def reject(decided: DataFrame, key: str, batch: str) -> None:
        store(decided.where(F.size("reasons") > 0).select("change_id", "op", key, "reasons"), f"rejects/{batch}")

    changes = scan_table(spark, base, "settings_changes")
    events = store(C.settings_change_audit(settings, changes, log_ids, users, now), "new_events/stage=1")
    store(C.settings_change_rejects(changes), "rejects/settings")
    settings = store(C.apply_settings_changes(settings, changes, now), "settings")
    log_ids = log_ids.unionByName(events.select("log_id"))

    decided = C.decide_booking_changes(bk, inv, scan_table(spark, base, "booking_changes"))
    events = store(C.booking_change_audit(decided, log_ids, users, now), "new_events/stage=2")
    reject(decided, "booking_id", "booking")
    bk = store(C.next_booking_table(bk, decided, now), "booking")
    log_ids = log_ids.unionByName(events.select("log_id"))

    decided = C.decide_invoice_changes(inv, bk, scan_table(spark, base, "invoice_changes"))
    events = store(C.invoice_change_audit(inv, decided, settings, log_ids, users, now), "new_events/stage=3")
    reject(decided, "invoice_id", "invoice")
    store(C.invoice_items_after_changes(items, decided), "invoice_items")
    inv = store(C.next_invoice_table(inv, decided, settings, now), "invoice")
    log_ids = log_ids.unionByName(events.select("log_id"))

    billed = materialize(B.billing_run(bk, inv, catalog, settings, as_of, now), "billed")
    store(B.billing_run_audit(billed, log_ids, users, now=now), "new_events/stage=4")
    return store(billed.select(*inv.columns), "invoice", "append")


BILLING_RECONCILIATION_SQL = """
SELECT * FROM (
  SELECT b.booking_id, b.status,
         list_filter([CASE WHEN b.status IS NOT DISTINCT FROM 'confirmed' AND n IS NULL THEN 'unbilled' END,
                      CASE WHEN b.status IS DISTINCT FROM 'confirmed' AND n > 0 THEN 'billed_unconfirmed' END,
                      CASE WHEN n > 1 THEN 'billed_repeatedly' END], lambda x: x IS NOT NULL) AS problems,
         COALESCE(n, 0) AS invoice_count, COALESCE(amt, 0) AS invoiced_amount, COALESCE(paid, 0) AS paid_amount
  FROM booking b LEFT JOIN (
    SELECT booking_id, COUNT(*) AS n, CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS amt,
           CAST(COALESCE(SUM(total_amount) FILTER (WHERE payment_status = 'paid'), 0) AS DECIMAL(20,2)) AS paid
    FROM invoice GROUP BY 1) i ON i.booking_id = b.booking_id)
WHERE len(problems) > 0
"""

CUSTOMER_PROFILES_SQL = """
WITH i AS (SELECT *, lower(rtrim(customer_email)) AS k, lower(rtrim(package_name)) AS p FROM invoice),
b AS (SELECT lower(rtrim(user_email)) AS k, COUNT(*) AS n FROM booking GROUP BY 1),
g AS (SELECT k, COUNT(*) AS n, MIN(invoice_date) AS lo, MAX(invoice_date) AS hi, SUM(total_amount) AS amt,
             COALESCE(SUM(total_amount) FILTER (WHERE payment_status = 'paid'), 0) AS paid FROM i GROUP BY 1),
l AS (SELECT DISTINCT ON (k) k, customer_name FROM i ORDER BY k, created_at DESC, invoice_id DESC),
t AS (SELECT DISTINCT ON (k) k, p FROM (SELECT k, p, COUNT(*) AS c FROM i GROUP BY 1, 2) ORDER BY k, c DESC, p)
SELECT e.k AS email_key, l.customer_name, COALESCE(b.n, 0) AS bookings, COALESCE(g.n, 0) AS invoices,
       g.lo AS first_invoice_date, g.hi AS last_invoice_date, CAST(COALESCE(g.amt, 0) AS DECIMAL(20,2)) AS total_spent,
       CAST(COALESCE(g.paid, 0) AS DECIMAL(20,2)) AS paid_amount,
       CAST(COALESCE(g.amt - g.paid, 0) AS DECIMAL(20,2)) AS open_amount, t.p AS top_package_key
FROM (SELECT k FROM b UNION SELECT k FROM g) e
LEFT JOIN b ON b.k IS NOT DISTINCT FROM e.k LEFT JOIN g ON g.k IS NOT DISTINCT FROM e.k
LEFT JOIN l ON l.k IS NOT DISTINCT FROM e.k LEFT JOIN t ON t.k IS NOT DISTINCT FROM e.k
"""

LOAD_INVOICE_ITEMS_SQL = """
WITH l AS (SELECT item_id, invoice_id, description, quantity, unit_price, subtotal, COUNT(*) AS copies FROM invoice_items GROUP BY ALL)
SELECT *, list_filter([
  CASE WHEN item_id IN (SELECT item_id FROM l GROUP BY 1 HAVING COUNT(*) > 1) THEN 'conflicting_id' END,
  CASE WHEN NOT EXISTS (SELECT 1 FROM invoice i WHERE i.invoice_id = l.invoice_id) THEN 'unknown_invoice' END,
  CASE WHEN length(description) > 255 THEN 'long_description' END], lambda x: x IS NOT NULL) AS reasons
FROM l
"""
