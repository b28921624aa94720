"""Nightly close, stored report totals, record history, printed invoices and the dashboard page."""

from collections import Counter

from pyspark.sql import functions as F

from tests.helpers import spark_rows
from tripledger.plans import accounts as N
from tripledger.plans import billing as B
from tripledger.plans import bundles as X
from tripledger.sources.tables import scan_table


def same(one, other):
    return Counter(spark_rows(one)) == Counter(spark_rows(other))


def test_nightly_close_leaves_nothing_to_bill(spark, small_dir):
    inv = N.nightly_close(spark, small_dir)
    folder = inv.inputFiles()[0].rsplit("/invoice/", 1)[0]
    assert inv.count() == inv.select("invoice_id").distinct().count() == inv.select("invoice_number").distinct().count()
    confirmed = spark.read.parquet(f"{folder}/booking").where("status = 'confirmed'")
    assert confirmed.join(inv, "booking_id", "left_anti").isEmpty()
    events = spark.read.parquet(f"{folder}/new_events")
    stored = scan_table(spark, small_dir, "system_log").agg(F.max("log_id")).first()[0]
    order = [r.stage for r in events.orderBy("log_id").collect()]
    assert order == sorted(order) and set(order) == {1, 2, 3, 4}
    assert events.agg(F.min("log_id"), F.max("log_id")).first() == (stored + 1, stored + len(order))


def test_record_history_counts_every_readable_event_once(spark, small_dir):
    got = N.record_history(spark, small_dir)
    bookings = scan_table(spark, small_dir, "system_log").where(
        "action rlike '^booking_(create|update|delete)$' and action_details rlike '^Booking #[0-9]+ (created|updated|deleted)'"
    )
    assert got.where("record_type = 'booking'").agg(F.sum("events")).first()[0] == bookings.count()
    assert got.count() == got.select("record_type", "record").distinct().count()


def test_printed_invoices_and_dashboard(spark, small_dir):
    docs = B.invoice_documents(spark, small_dir)
    inv = scan_table(spark, small_dir, "invoice")
    assert docs.count() == inv.count()
    assert docs.where("not coalesce(subtotal, '') like '$%' or tax_label not rlike '^Tax [(][0-9]+[.][0-9]{2}%[)]$'").isEmpty()
    page = X.dashboard_page(spark, small_dir).first()
    assert sum(page.status_data) == page.total_invoices == inv.count()
    newest = [r.created_at for r in page.recent_invoices]
    assert len(newest) == 5 and newest == sorted(newest, reverse=True)
    assert page.top_package_revenue == sorted(page.top_package_revenue, reverse=True)


def test_every_report_kind_exports_a_csv(spark, small_dir):
    year = {"start": "2025-01-01", "end": "2025-12-31"}
    assert X.invoice_report_csv(spark, small_dir, **year).columns == ["Status", "Count", "Total Amount"]
    assert 0 < X.customer_report_csv(spark, small_dir, **year).count() <= 10
    assert X.package_report_csv(spark, small_dir, **year).where("`Total Revenue` not like '$%'").isEmpty()
