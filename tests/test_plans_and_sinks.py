"""Physical-plan properties, estimate accuracy and export round trips."""

import csv
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from tripledger.operators import estimates as E
from tripledger.operators import reports as R
from tripledger.plans import billing as B
from tripledger.plans import bundles as X
from tripledger.plans import dashboard as D
from tripledger.plans import listings as L
from tripledger.plans import reports as RP
from tripledger.sources.tables import scan_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        RP.financial_summary, RP.top_customers, RP.package_performance, RP.new_customers, D.dashboard_snapshot,
        D.top_paid_packages, D.recent_invoices, L.list_invoices, L.list_bookings, L.booking_list_stats,
        B.price_bookings, B.billing_run, B.invoice_statements,
    ],
)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{job.__name__} plans {bad}"


def test_report_range_reaches_the_parquet_scan(spark, small_dir):
    df = RP.financial_summary(spark, small_dir, start="2025-01-01", end="2025-03-31")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(invoice_date), GreaterThanOrEqual(invoice_date,2025-01-01)" in text
    assert "ReadSchema: struct<invoice_date:date,total_amount:decimal(10,2),payment_status:string>" in text


def test_month_partitions_are_pruned(spark, small_dir):
    loaded = X.load_invoices(spark, small_dir)
    df = R.financial_summary(loaded, "2025-01-01", "2025-03-31")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(invoice_month" in text
    full = R.financial_summary(scan_table(spark, small_dir, "invoice"), "2025-01-01", "2025-03-31").first()
    assert df.first() == full


def test_reload_replaces_partitions(spark, small_dir):
    from tripledger.session import new_output_dir
    from tripledger.sources.tables import load_invoices, table_path

    target = new_output_dir(spark, "reload-test")
    first = load_invoices(spark, table_path(small_dir, "invoice"), target).count()
    second = load_invoices(spark, table_path(small_dir, "invoice"), target).count()
    assert first == second == scan_table(spark, small_dir, "invoice").count()


@pytest.mark.parametrize("size", ["sf0.01"])
def test_estimates_within_five_percent(spark, data_root, size):
    inv = scan_table(spark, os.path.join(data_root, size), "invoice")
    est = {r.month: r.customers_estimate for r in E.approx_new_customers(inv).collect()}
    exact = {r.first_purchase_month: r.new_customers for r in R.new_customers(inv, "2000-01-01", "2100-01-01").collect()}
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n, (m, est[m], n)
    est_p = {r.package_key: r.customers_estimate for r in E.approx_package_customers(inv).collect()}
    exact_p = {
        r.k: r.n
        for r in inv.groupBy(F.lower(F.rtrim("package_name")).alias("k"))
        .agg(F.count_distinct(F.lower(F.rtrim("customer_email"))).alias("n"))
        .collect()
    }
    assert set(est_p) == set(exact_p)
    for k, n in exact_p.items():
        assert abs(est_p[k] - n) <= 0.05 * n, (k, est_p[k], n)


def test_financial_csv_is_one_file_with_header(spark, small_dir):
    rows = X.financial_report_csv(spark, small_dir, as_of="2025-12-31")
    files = rows.inputFiles()
    assert len(files) == 1 and files[0].endswith("reports_2025-12-31.csv")
    path = files[0].replace("file://", "").replace("file:", "")
    with open(path, newline="") as fh:
        cells = list(csv.reader(fh))
    assert cells[0] == ["Metric", "Value"]
    assert [c[0] for c in cells[1:]] == ["Total Revenue", "Total Invoices", "Paid Invoices", "Pending Invoices", "Average Invoice Value"]
    assert cells[1][1].startswith("$")


def test_listing_json_keeps_null_fields(spark, small_dir):
    back = X.export_invoice_listing_json(spark, small_dir)
    folder = os.path.dirname(back.inputFiles()[0].replace("file://", "").replace("file:", ""))
    lines = [json.loads(line) for f in glob.glob(os.path.join(folder, "part-*")) for line in open(f)]
    assert lines and all(len(obj) == 15 for obj in lines)
    assert any(obj["booking_id"] is None and obj["from_date"] is None for obj in lines)
    assert back.count() == len(lines)


def test_chart_payloads_align_labels_and_values(spark, small_dir):
    rows = {r.chart: r for r in X.report_chart_payloads(spark, small_dir, start="2021-01-01", end="2025-12-31").collect()}
    assert set(rows) == {"status_revenue", "revenue_trend", "status_count", "customer_spend", "package_revenue"}
    for r in rows.values():
        assert len(r.labels) == len(r.data_values)
    assert len(rows["customer_spend"].labels) <= 8
    assert rows["status_count"].labels[0] in ("", "Pending")


def test_report_bundle_delivers_every_part(spark, small_dir):
    parts = {r.part: r.row_count for r in X.run_report_bundle(spark, small_dir, "package_performance").collect()}
    assert set(parts) == {"package_performance", "package_trend", "package_revenue_series", "csv"}
    with pytest.raises(ValueError):
        X.report("unknown", scan_table(spark, small_dir, "invoice"))


def test_loader_fills_omitted_columns_and_keeps_explicit_nulls(spark):
    import datetime as dt

    from tripledger.sources.tables import conform

    now = dt.datetime(2025, 12, 31, 12, 0, 0)
    # Rows as posted: tax is given as NULL, status is omitted, one price is not a number.
    posted = spark.createDataFrame(
        [(1, "INV-0001", "2025-12-01", "Ann", "ann@example.com", "Trip", "100.00", None, "0", "100.00"),
         (2, "INV-0002", "2025-12-02", "Bob", "bob@example.com", "Trip", "abc", "10", "0", "110.00")],
        "invoice_id long, invoice_number string, invoice_date string, customer_name string, customer_email string, "
        "package_name string, package_price string, tax string, discount string, total_amount string",
    )
    rows = {r.invoice_id: r for r in conform(posted, "invoice", now).collect()}
    assert rows[1].tax is None and rows[1].payment_status == "pending" and rows[1].created_at == now
    assert rows[1].booking_id is None and str(rows[1].invoice_date) == "2025-12-01"
    assert rows[2].package_price is None


def test_loading_files_with_other_columns_fails(spark, small_dir):
    from tripledger.session import new_output_dir
    from tripledger.sources.tables import load_invoices, table_path

    with pytest.raises(ValueError):
        load_invoices(spark, table_path(small_dir, "booking"), new_output_dir(spark, "wrong-input"))


def test_command_line_writes_a_job_result(spark, small_dir):
    import tempfile

    from tripledger.__main__ import JOBS, main

    assert {"financial_summary", "list_invoices", "run_billing", "integrity_report"} <= set(JOBS)
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "counts")
    assert main(["table_counts", small_dir, "--out", out]) == 0
    got = {r.table_name: r.row_count for r in spark.read.parquet(out).collect()}
    assert got["invoice"] == scan_table(spark, small_dir, "invoice").count()


def test_billing_run_job_appends_once(spark, small_dir):
    from tripledger.operators import billing as BO

    paths = B.run_billing(spark, small_dir, as_of="2025-12-31", now="2025-12-31 12:00:00")
    new = spark.read.parquet(paths["new_invoices"])
    inv = scan_table(spark, small_dir, "invoice").unionByName(new)
    assert spark.read.parquet(paths["new_events"]).count() == new.count() > 0
    assert inv.select("invoice_id").distinct().count() == inv.count()
    assert inv.select(F.lower(F.rtrim("invoice_number"))).distinct().count() == inv.count()
    again = BO.billing_run(
        scan_table(spark, small_dir, "booking"), inv, scan_table(spark, small_dir, "package_catalog"), scan_table(spark, small_dir, "settings")
    )
    assert again.count() == 0


def test_chart_payloads_of_an_empty_range_are_empty_arrays(spark, small_dir):
    rows = X.chart_payloads(scan_table(spark, small_dir, "invoice"), "1990-01-01", "1990-01-31").collect()
    assert len(rows) == 5
    assert all(r.labels == [] and r.data_values == [] for r in rows)
