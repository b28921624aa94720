"""Hand-worked results of statements, checks and settings batches, and the row order of listings. All
rows are made up for these tests."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.helpers import d, inv_rows, ts
from tripledger import schemas as S
from tripledger.operators import accounts, billing, checks, dashboard, listings, reports

NOW = dt.datetime(2025, 11, 16, 9, 0, 0)


def money(*amounts):
    return tuple(None if a is None else Decimal(a) for a in amounts)


def test_statements(seed):
    found = {r.invoice_id: tuple(r)[1:] for r in billing.invoice_statements(seed["inv"], seed["bk"]).collect()}
    assert found == {
        5: ("TL-0007", "November 2, 2025", "Paid", "Mara", "mara@example.org", "Mar 4, 2024", "Mar 18, 2024", "African Safari")
        + money("6000.00", "10.00", "600.00", "100.00", "6500.00"),
        6: ("TL-0012", "November 12, 2025", "Pending", "Walk-in", "desk@example.org", None, None, "Caribbean Cruise")
        + money("1500.00", "0.00", "0.00", None, "1500.00"),
    }


def test_booking_rules(spark):
    trip = (d("2025-01-09"), d("2025-01-02"))  # the order of the dates is no rule
    rows = [
        (1, "a@example.com", 9, "Anything", *trip, None, NOW),
        (2, " a@example.com", 1, "P", *trip, "pending", NOW),
        (3, "a@example", 0, "  ", *trip, "Confirmed", NOW),
        (4, "a" * 89 + "@example.com", 1, "P" * 256, *trip, "confirmed", NOW),
    ]
    found = checks.validate_bookings(spark.createDataFrame(rows, S.BOOKING)).collect()
    assert {r.booking_id: r.reasons for r in found} == {
        2: ["bad_email"],
        3: ["bad_email", "bad_package_id", "bad_package_name", "bad_status"],
        4: ["bad_email", "bad_package_name"],
    }


def test_invoice_rules(spark):
    day = d("2025-11-10")
    rows = [
        (1, "a@example.com", "A", "P", -5, None, day),
        (2, "a@example.com", " ", "P", 5, "Paid", day),
        (3, "none", "A", "", 5, "paid", day),
    ]
    found = checks.validate_invoices(inv_rows(spark, rows)).collect()
    assert {r.invoice_id: r.reasons for r in found} == {2: ["bad_name", "bad_status"], 3: ["bad_email", "bad_package_name"]}


def test_keys_across_tables(spark, seed):
    day, time = d("2025-11-10"), ts("2025-11-10 10:00:00")
    links = [(1, 99), (1, 99), (2, 11), (3, None)]
    inv = inv_rows(spark, [(i, "a@example.com", "A", "P", 1, "paid", day, time, link) for i, link in links])
    users = spark.createDataFrame(
        [(1, "ann", "ann@example.com", "staff", NOW), (2, "Ann ", "other@example.com", "staff", NOW)], S.USERS
    )
    found = checks.check_keys({"invoice": inv, "booking": seed["bk"], "users": users}).collect()
    assert sorted(tuple(r) for r in found) == [
        ("invoice", "booking_id", "99", "orphan", 2),
        ("invoice", "invoice_id", "1", "duplicate_key", 2),
        ("invoice", "invoice_number", "inv-0001", "duplicate_unique", 2),
        ("users", "username", "ann", "duplicate_unique", 2),
    ]


def test_listings_are_newest_first(spark):
    times = {1: "2025-11-10 10:00:00", 2: "2025-11-10 12:00:00", 3: "2025-11-10 10:00:00", 4: "2025-11-09 23:00:00"}
    day = d("2025-11-10")
    inv = inv_rows(spark, [(i, "a@example.com", "A", "P", 1, "paid", day, ts(t)) for i, t in times.items()])
    bk = spark.createDataFrame([(i, "a@example.com", 1, "P", day, day, "pending", ts(t)) for i, t in times.items()], S.BOOKING)
    assert [r.invoice_id for r in listings.list_invoices(inv, bk).collect()] == [2, 3, 1, 4]
    assert [r.booking_id for r in listings.list_bookings(bk, inv).collect()] == [2, 3, 1, 4]


def test_reports_are_ordered(spark):
    january, february = d("2025-01-10"), d("2025-02-10")
    rows = [("b", 2, "overdue", january), ("b", 3, "overdue", january), ("c", 9, "paid", january), ("a", 4, None, january), ("a", 1, "pending", february)]
    inv = inv_rows(spark, [(i, "x@example.com", "X", p, total, status, day) for i, (p, total, status, day) in enumerate(rows, 1)])
    period = dict(start="2025-01-01", end="2025-02-28", as_of=dt.date(2025, 3, 1))
    assert [r.payment_status for r in reports.status_distribution(inv, **period).collect()] == ["overdue", None, "pending", "paid"]
    assert [r.package_key for r in reports.package_performance(inv, **period).collect()] == ["c", "a", "b"]
    trend = [(r.month, r.package_key, r.bookings_count) for r in reports.package_trend(inv, **period).collect()]
    assert trend == [("2025-01", "b", 2), ("2025-01", "a", 1), ("2025-01", "c", 1), ("2025-02", "a", 1)]


def test_printed_invoice_word_for_word(spark, seed):
    company = [(1, "company_name", "Made-up Trips", ts("2025-01-01 00:00:00")), (2, "company_phone", "12 34", ts("2025-01-01 00:00:00"))]
    settings = seed["settings"].unionByName(spark.createDataFrame(company, seed["settings"].schema))
    linked, walk_in = (tuple(r) for r in billing.invoice_documents(seed["inv"], seed["bk"], settings).orderBy("invoice_id").collect())
    head = ("Made-up Trips", "123 Travel Street, Tourism City", "12 34", None)
    thanks = ("Thank you for choosing Made-up Trips!", None)
    assert linked == (
        5, *head, "TL-0007", "November 2, 2025", "Paid", "Mara", "mara@example.org", "Mar 4, 2024 - Mar 18, 2024", "African Safari",
        "$6,000.00", "Tax (10.00%)", "$600.00", "-$100.00", "$6,500.00", *thanks,
    )
    assert walk_in == (
        6, *head, "TL-0012", "November 12, 2025", "Pending", "Walk-in", "desk@example.org", None, "Caribbean Cruise",
        "$1,500.00", "Tax (0.00%)", "$0.00", None, "$1,500.00", *thanks,
    )


def test_dashboard_page_of_two_invoices(seed):
    page = dashboard.dashboard_page(seed["inv"], seed["bk"], "2025-11-02").first()
    assert (page.total_invoices, page.paid_invoices, page.pending_invoices, page.total_revenue) == (2, 1, 1, Decimal("6500.00"))
    assert (page.today_invoices, page.today_revenue) == (1, Decimal("6500.00"))
    assert (page.revenue_labels, page.revenue_data) == (["Nov 2025"], [Decimal("6500.00")])
    assert page.status_data == [1, 1, 0]
    assert [r.invoice_id for r in page.recent_invoices] == [6, 5]
    assert (page.top_package_names, page.top_package_counts, page.top_package_revenue) == (["African Safari"], [1], [Decimal("6500.00")])


def test_history_of_stored_and_deleted_records(spark, seed):
    events = [
        (1, "booking_create", "Booking #11 created for mara@example.org", "lena", "2025-01-01 10:00:00"),
        (2, "booking_update", "Booking #11 updated", "max", "2025-01-02 10:00:00"),
        (3, "booking_delete", "Booking #99 deleted", "lena", "2025-01-03 10:00:00"),
        (4, "invoice_create", "Invoice TL-0007 created", "lena", "2025-01-04 10:00:00"),
        (5, "invoice_update", "Invoice ID 5 updated", "max", "2025-01-05 10:00:00"),
        (6, "login", "Booking #12 updated", "max", "2025-01-06 10:00:00"),
    ]
    log = spark.createDataFrame([(i, None, a, text, who, ts(at)) for i, a, text, who, at in events], seed["log"].schema)
    assert {tuple(r) for r in accounts.record_history(log, seed["bk"], seed["inv"]).collect()} == {
        ("booking", "11", 2, "booking_update", "max", ts("2025-01-02 10:00:00"), True),
        ("booking", "99", 1, "booking_delete", "lena", ts("2025-01-03 10:00:00"), False),
        ("invoice", "TL-0007", 2, "invoice_update", "max", ts("2025-01-05 10:00:00"), True),
    }
