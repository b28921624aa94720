"""Payment history, forecast, erasure and report totals, with small rows made up for these tests."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import sequential as S
from tests.helpers import d, inv_rows, spark_rows
from tripledger import schemas
from tripledger.operators import billing, numbering, reports
from tripledger.operators.customers import duplicate_bookings
from tripledger.operators.dashboard import recent_invoices
from tripledger.operators.numbering import format_number_code
from tripledger.operators.receivables import revenue_forecast, trial_balance
from tripledger.plans import bundles, operations
from tripledger.sources import exports
from tripledger.sources.tables import scan_table


def rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("kind", ["small", "odd"])
def test_payment_history_matches_changes_applied_one_by_one(spark, small_dir, odd_dir, kind):
    base = small_dir if kind == "small" else odd_dir
    inv, bk, batch = (rows(scan_table(spark, base, t)) for t in ("invoice", "booking", "invoice_changes"))
    status = {r["invoice_id"]: r["payment_status"] for r in inv}
    wanted = set()
    for c, op, key, _ in S.run_invoices(inv, bk, batch, "X-", None)[2]:
        new = c["payment_status"] or "pending"
        if op == "update" and new != status[key]:
            days = (c["received_at"].date() - S.iso_date(c["invoice_date"])).days
            wanted.add((c["change_id"], key, status[key], new, S.plain_decimal(c["total_amount"]), c["received_at"], days))
        status[key] = new
    got = operations.payment_history(spark, base)
    assert {tuple(r) for r in got.collect()} == wanted and got.count() == len(wanted)


def test_forecast_repeats_the_year_before_and_ignores_the_test_year(spark):
    catalog = spark.createDataFrame([(1, "Alps", Decimal("10.00")), (2, "Fjords", Decimal("10.00"))], schemas.PACKAGE_CATALOG)
    bills = [
        (1, "a@x.test", "A", "alps ", 100, "paid", d("2024-03-05")), (2, "a@x.test", "A", "ALPS", 20, None, d("2024-03-31")),
        (3, "a@x.test", "A", "Alps", 70, "paid", d("2025-03-01")), (4, "a@x.test", "A", "Elsewhere", 5, "paid", d("2025-12-31")),
        (5, "a@x.test", "A", "Fjords", 9, "paid", d("2026-01-01")),
    ]
    found = {(r.package_id, r.month): (r.actual, r.forecast) for r in revenue_forecast(inv_rows(spark, bills), catalog).collect()}
    assert len(found) == 3 * 24
    assert found[1, "2025-03"] == (Decimal("70.00"), 120.0) and found[1, "2026-03"] == (None, 70.0)
    assert found[9, "2025-12"] == (Decimal("5.00"), 0.0) and found[9, "2026-12"] == (None, 5.0)
    assert found[2, "2026-01"] == (None, 0.0) and found[2, "2025-01"] == (Decimal("0.00"), 0.0)


def test_erasure_leaves_no_address_and_keeps_every_record(spark, small_dir):
    erased = operations.erase_inactive_customers(spark, small_dir)
    bk, inv, log = (scan_table(spark, small_dir, t) for t in ("booking", "invoice", "system_log"))
    last = {}
    for r in bk.collect():
        key = r.user_email.strip().lower()
        last[key] = max(last.get(key, r.from_date), r.from_date, r.to_date)
    for r in inv.collect():
        key = r.customer_email.strip().lower()
        last[key] = max(last.get(key, r.invoice_date), r.invoice_date)
    gone = {key for key, day in last.items() if key and day < d("2025-07-01")}
    wanted = {("booking", r.booking_id) for r in bk.collect() if r.user_email.strip().lower() in gone}
    wanted |= {("invoice", r.invoice_id) for r in inv.collect() if r.customer_email.strip().lower() in gone}
    wanted |= {("system_log", r.log_id) for r in log.collect() if gone & set((r.action_details or "").lower().split(" "))}
    got = {(r.table_name, r.record_id): r for r in erased.collect()}
    assert gone and set(got) == wanted and erased.count() == len(wanted)
    assert len({r.email for r in got.values() if r.email}) == len(gone)
    assert not any(key in str(r) for r in got.values() for key in gone)
    events = {r.log_id: r.action_details for r in log.collect()}
    for (table, number), r in got.items():
        if table == "system_log":
            words = zip(events[number].split(" "), r.action_details.split(" "), strict=True)
            assert all((new.startswith("erased-")) == (old.lower() in gone) and (new == old or old.lower() in gone) for old, new in words)


def test_trial_balance_is_even(spark, small_dir):
    balance = trial_balance(operations.ledger_postings(spark, small_dir))
    assert balance.groupBy("month").agg(F.sum("amount").alias("rest")).where("rest <> 0").isEmpty()


@pytest.mark.parametrize("kind", bundles.REPORT_KINDS)
def test_bundled_reports_equal_single_ones_and_read_invoices_at_most_twice(spark, small_dir, kind):
    inv, span = scan_table(spark, small_dir, "invoice"), ("2021-02-10", "2025-06-20")
    parts = bundles.report(kind, inv, *span)
    for name, part in parts.items():
        if name != "csv":
            single = reports.financial_summary if name == "summary" else getattr(reports, name)
            assert Counter(spark_rows(part)) == Counter(spark_rows(single(inv, *span))), name
    reading = [n for n, part in parts.items() if "invoice.parquet" in "".join(part.inputFiles())]
    assert reading == (["top_invoices"] if kind == "invoice_analysis" else [])


def test_tax_keeps_six_decimals(spark):
    row = inv_rows(spark, [(1, "a@x.test", "A", "P", "1.01", "paid", d("2025-01-10"))]).withColumn("tax", F.lit("0.55").cast("decimal(5,2)"))
    found = billing.invoice_totals(row).first()
    assert (found.tax_amount, found.computed_total) == (Decimal("0.005555"), Decimal("1.02"))


def test_numbering_continues_after_very_long_numbers(spark):
    stored = inv_rows(spark, [(1, "a@x.test", "A", "P", 1, "paid", d("2025-01-10"))])
    long = stored.withColumn("invoice_number", F.lit("INV-1000000000000000005"))
    base = billing.numbering_base(long)
    code = format_number_code(F.lit("INV-"), base.select("number_base").scalar() + F.lit(1))
    assert spark.range(1).select(code).first()[0] == "INV-1000000000000000006"
    with pytest.raises(Exception, match="more than 38 digits"):
        billing.numbering_base(stored.withColumn("invoice_number", F.lit("INV-" + "9" * 39))).collect()


def test_recent_invoices_plan_starts_no_job(spark, small_dir):
    inv, bk = scan_table(spark, small_dir, "invoice"), scan_table(spark, small_dir, "booking")
    spark.sparkContext.setJobGroup("recent", "building the plan")
    newest = recent_invoices(inv, bk)
    started = spark.sparkContext.statusTracker().getJobIdsForGroup("recent")
    spark.sparkContext.setJobGroup("", "")
    assert not started and newest.count() == 5


def test_status_and_package_csv_cells(spark):
    bills = [
        (1, "a@x.test", "A", "Alps", "1000.50", "paid", d("2025-03-05")), (2, "b@x.test", "B", "alps ", "0.25", "paid", d("2025-03-06")),
        (3, "b@x.test", "B", "Fjords", "-3", None, d("2025-03-07")),
    ]
    inv, span = inv_rows(spark, bills), ("2025-03-01", "2025-03-31")
    status = exports.status_csv_rows(reports.status_distribution(inv, *span))
    assert [tuple(r) for r in status.collect()] == [("Paid", "2", "$1,000.75"), ("", "1", "$-3.00")]
    packages = exports.packages_csv_rows(reports.package_performance(inv, *span))
    assert [tuple(r) for r in packages.collect()] == [("Alps", "2", "$1,000.75", "$500.38"), ("Fjords", "1", "$-3.00", "$-3.00")]


def test_twins_are_counted_for_odd_bookings_and_busy_accounts(spark):
    columns = "booking_id long, user_email string, package_id int, package_name string, from_date date, to_date date, status string"
    days = [d("2025-03-01") + dt.timedelta(i * 7 % 40) for i in range(300)]
    bookings = [(i, "desk@x.test", 1, "Alps", day, day + dt.timedelta(i % 5 - 2), "confirmed") for i, day in enumerate(days)]
    bookings += [
        (900, "A@x.test ", 1, "alps", d("2025-03-05"), d("2025-03-01"), None), (901, "a@x.test", 1, "Alps  ", d("2025-03-05"), d("2025-03-09"), "pending"),
        (902, "a@x.test", 1, "Alps", d("2025-03-05"), d("2025-03-05"), "cancelled"), (903, "a@x.test", 1, "Alps", None, d("2025-03-09"), "pending"),
        (904, "a@x.test", 1, "Alps", None, None, "pending"), (905, "a@x.test", 1, "Fjords", d("2025-03-05"), d("2025-03-09"), "pending"),
        (906, None, 1, "Alps", d("2025-03-05"), d("2025-03-09"), "pending"), (907, None, 1, "Alps", d("2025-03-05"), d("2025-03-09"), "pending"),
        (908, "b@x.test", 1, None, d("2025-03-05"), d("2025-03-09"), "pending"), (908, "b@x.test", 1, None, d("2025-03-05"), d("2025-03-09"), "pending"),
        (909, "c@x.test", 1, "Alps", d("2025-03-05"), d("2025-03-09"), "pending"), (909, "c@x.test", 1, "Alps", d("2025-03-05"), d("2025-03-09"), "pending"),
    ]
    bills = [(i, "a@x.test", "A", "Alps", 1, "paid", d("2025-03-01"), dt.datetime(2025, 3, 1), link) for i, link in enumerate([901, 901, None, 909, 3])]
    trips = []
    for key, email, _, package, one, other, status in bookings:
        if email and package and (one or other) and status != "cancelled":
            trips.append((key, (email.lower().rstrip(), package.lower().rstrip()), *sorted([one or other, other or one])))
    wanted = []
    for i, (key, who, first, last) in enumerate(trips):
        twins = sum(j != i and who == w and first <= end and begin <= last for j, (_, w, begin, end) in enumerate(trips))
        wanted += [(key, twins, sum(b[8] == key for b in bills))] if twins else []
    found = duplicate_bookings(spark.createDataFrame(bookings, columns).repartition(5), inv_rows(spark, bills))
    assert Counter(map(tuple, found.collect())) == Counter(wanted)
    assert {(900, 1, 0), (901, 2, 2), (903, 1, 0), (909, 1, 1)} <= set(wanted)


def test_customers_of_bookings_are_shuffled_once(spark, small_dir):
    plan = operations.duplicate_bookings(spark, small_dir)._jdf.queryExecution().toString()
    assert "user_email" not in plan


def test_running_sums_go_on_from_block_to_block(spark, monkeypatch):
    monkeypatch.setattr(numbering, "BLOCK_BITS", 3)
    ordered = numbering.in_order(spark.range(1000).select(F.col("id"), (F.col("id") % 7).alias("v")), ["id"], "position")
    found = numbering.running_sums(ordered, "position", {"total": F.col("v"), "rows": F.lit(1)}).collect()
    assert {r.id: (r.total, r.rows) for r in found} == {i: (sum(k % 7 for k in range(i + 1)), i + 1) for i in range(1000)}
