"""Hand-worked results on a small seed of bookings, two invoices, settings and audit events, and edge
cases of every rule that is easy to get wrong. The rows are made up here; emails use example
domains."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import d, inv_rows, ts
from tripledger import schemas as S
from tripledger.operators import audit as A
from tripledger.operators import billing as B
from tripledger.operators import checks as K
from tripledger.operators import dashboard as D
from tripledger.operators import listings as L
from tripledger.operators import reports as R
from tripledger.functions.money import parse_plain_decimal
from tripledger.operators.numbering import format_number_code, number_rows, trailing_number
from tripledger.sources.exports import financial_csv_rows, read_csv, write_single_csv
from tripledger.sources.tables import load_invoices

AS_OF = dt.date(2025, 11, 16)
NOW = dt.datetime(2025, 11, 16, 9, 0, 0)

CATALOG = [
    (1, "Bali Paradise Tour", Decimal("1200.00")),
    (2, "European Adventure", Decimal("2500.00")),
    (3, "Thailand Explorer", Decimal("900.00")),
    (4, "Japan Cultural Journey", Decimal("1800.00")),
    (5, "Australian Outback", Decimal("2200.00")),
    (6, "Caribbean Cruise", Decimal("1500.00")),
    (7, "African Safari", Decimal("3000.00")),
    (8, "USA West Coast", Decimal("2000.00")),
]


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(CATALOG, S.PACKAGE_CATALOG)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


# --- seed goldens -------------------------------------------------------------------------


def test_seed_reports(seed):
    inv = seed["inv"]
    s = one(R.financial_summary(inv, as_of=AS_OF))
    assert (s.total_revenue, s.total_invoices, s.paid_invoices, s.pending_invoices, s.avg_invoice_value) == (Decimal("6500.00"), 2, 1, 1, 3250.0)
    by_status = sorted(tuple(r) for r in R.revenue_by_status(inv, as_of=AS_OF).collect())
    assert by_status == [("paid", 1, Decimal("6500.00")), ("pending", 1, Decimal("1500.00"))]
    assert R.monthly_trend(inv, as_of=AS_OF).count() == 1
    assert ("pending", 4.0, 1) in [tuple(r) for r in R.invoice_age(inv, as_of=AS_OF).collect()]
    assert [tuple(r) for r in R.new_customers(inv, as_of=AS_OF).collect()] == [("2025-11", 2)]
    assert [tuple(r) for r in R.package_performance(inv, as_of=AS_OF).collect()] == [
        ("african safari", "African Safari", 1, Decimal("6500.00"), 6500.0),
        ("caribbean cruise", "Caribbean Cruise", 1, Decimal("1500.00"), 1500.0),
    ]
    assert [tuple(r) for r in D.dashboard_status_split(inv).collect()] == [("Paid", 1), ("Pending", 1), ("Overdue", 0)]
    assert one(D.top_paid_packages(inv)).revenue == Decimal("6500.00")
    assert D.latest_revenue_months(inv).count() == 1


def test_seed_listings(seed):
    bk, inv = seed["bk"], seed["inv"]
    assert tuple(one(L.invoice_list_stats(inv))) == (2, 1, 1, 0, Decimal("8000.00"))
    assert tuple(one(L.booking_list_stats(bk, inv))) == (5, 3, 1, 1, 1, 60)
    assert sorted(r.booking_id for r in L.invoiceable_bookings(bk, inv).collect()) == [12, 14]
    split = {r.booking_id: r.deletable for r in L.deletable_bookings(bk, inv).collect()}
    assert split == {11: False, 12: True, 13: True, 14: True, 15: True}


def test_seed_billing(seed, catalog):
    bk, inv, settings = seed["bk"], seed["inv"], seed["settings"]
    prices = {r.booking_id: r.package_price for r in B.price_bookings(bk, catalog).collect()}
    assert prices == {11: 6000, 12: 900, 13: 3600, 14: 6000, 15: 1500}
    new = B.billing_run(bk, inv, catalog, settings, AS_OF, NOW)
    got = sorted((r.invoice_number, r.booking_id, r.customer_name, r.total_amount, r.invoice_id) for r in new.collect())
    assert got == [("TL-0013", 12, "Oskar", Decimal("990.00"), 7), ("TL-0014", 14, "Tilda", Decimal("6600.00"), 8)]
    audit = sorted(B.billing_run_audit(new, seed["log"], seed["users"], 4, NOW).collect(), key=lambda r: r.log_id)
    assert [(r.log_id, r.action_details, r.performed_by) for r in audit] == [
        (26, "Invoice TL-0013 created from booking #12", "lena"),
        (27, "Invoice TL-0014 created from booking #14", "lena"),
    ]
    # Appending the run's invoices leaves nothing to bill.
    again = B.billing_run(bk, inv.unionByName(new), catalog, settings, AS_OF, NOW)
    assert again.count() == 0


def test_seed_activity(seed):
    classes = [r.activity_class for r in A.classify_activity(seed["log"]).collect()]
    assert (classes.count("success"), classes.count("info"), classes.count("warning"), classes.count("danger")) == (1, 2, 2, 1)
    assert [r.log_id for r in D.recent_activity(seed["log"]).collect()] == list(range(25, 19, -1))


def test_average_is_rounded_once(spark):
    inv = inv_rows(spark, [(1, "a@example.com", "A", "P", 100, "paid", d("2025-11-10"))])
    summary = R.financial_summary(inv, as_of=AS_OF).withColumn("total_invoices", F.lit(20001).cast("bigint"))
    assert {r.Metric: r.Value for r in financial_csv_rows(summary).collect()}["Average Invoice Value"] == "$0.00"


def test_exported_names_keep_their_blanks(spark, tmp_path):
    rows = spark.createDataFrame([("  lead ",), ("two\nlines",)], "name string")
    path = write_single_csv(rows, str(tmp_path), "names.csv")
    assert sorted(r.name for r in read_csv(spark, path, "name string").collect()) == ["  lead ", "two\nlines"]


def test_amount_with_a_line_end_is_not_plain(spark):
    rows = spark.createDataFrame([("100.00\n",), ("100.00",)], "t string")
    assert [r[0] for r in rows.select(parse_plain_decimal(F.col("t"), 10, 2)).collect()] == [None, Decimal("100.00")]


def test_every_invoice_file_is_checked_before_loading(spark, tmp_path):
    good = inv_rows(spark, [(1, "a@example.com", "A", "P", 100, "paid", d("2025-11-10"))])
    source, target = str(tmp_path / "raw"), tmp_path / "table"
    good.write.parquet(source)
    assert load_invoices(spark, source, str(tmp_path / "loaded")).count() == 1
    good.drop("total_amount").write.mode("append").parquet(source)
    with pytest.raises(ValueError, match="total_amount"):
        load_invoices(spark, source, str(target))
    assert not target.exists()


# --- edge cases -----------------------------------------------------------------------------


def test_paid_revenue_and_true_means(spark):
    inv = inv_rows(spark, [(1, "a@example.com", "A", "P", 100, "paid", d("2025-11-10")), (2, "a@example.com", "A", "P", 300, "pending", d("2025-11-11"))])
    s = one(R.financial_summary(inv, as_of=AS_OF))
    assert (s.total_revenue, s.avg_invoice_value) == (Decimal("100.00"), 50.0)
    t = one(R.top_customers(inv, as_of=AS_OF))
    assert (t.total_spent, t.avg_invoice_value) == (Decimal("400.00"), 200.0)
    assert one(R.package_performance(inv, as_of=AS_OF)).total_revenue == Decimal("400.00")
    assert one(D.top_paid_packages(inv)).revenue == Decimal("100.00")


def test_returning_customers_count_every_month(spark):
    inv = inv_rows(spark, [(1, "a@example.com", "A", "P", 1, "paid", d("2025-01-10")), (2, "a@example.com", "A", "P", 1, "paid", d("2025-02-10"))])
    rows = [tuple(r) for r in R.new_customers(inv, "2025-01-01", "2025-02-28").collect()]
    assert rows == [("2025-01", 1), ("2025-02", 1)]


def test_overdue_is_a_remainder_on_the_dashboard_only(spark):
    inv = inv_rows(
        spark,
        [(1, "a@example.com", "A", "P", 1, "paid", d("2025-01-10")), (2, "a@example.com", "A", "P", 1, "overdue", d("2025-01-10")), (3, "a@example.com", "A", "P", 1, None, d("2025-01-10"))],
    )
    split = dict(tuple(r) for r in D.dashboard_status_split(inv).collect())
    assert split["Overdue"] == 2
    assert one(L.invoice_list_stats(inv)).overdue == 1


def test_invoice_counts_are_not_booking_counts(spark):
    inv = inv_rows(spark, [(1, "a@example.com", "A", "P", 1, "paid", d("2025-11-10"), ts("2025-11-10 10:00:00"), 7), (2, "a@example.com", "A", "P", 1, "paid", d("2025-11-10"), ts("2025-11-10 10:00:00"), 7)])
    bk = spark.createDataFrame([(7, "a@example.com", 1, "P", d("2025-12-01"), d("2025-12-05"), "confirmed", ts("2025-11-01 00:00:00"))], S.BOOKING)
    assert one(R.package_performance(inv, as_of=AS_OF)).bookings_count == 2
    assert one(L.booking_list_stats(bk, inv)).with_invoice == 1


def test_today_uses_creation_time(spark):
    inv = inv_rows(spark, [(1, "a@example.com", "A", "P", 5, "paid", AS_OF - dt.timedelta(days=1), dt.datetime.combine(AS_OF, dt.time(8)))])
    t = one(D.today_activity(inv, AS_OF))
    assert (t.today_invoices, t.today_revenue) == (1, Decimal("5.00"))
    assert one(R.financial_summary(inv, AS_OF, AS_OF, AS_OF)).total_invoices == 0


def test_latest_months_skip_empty_months(spark):
    rows = [(i + 1, "a@example.com", "A", "P", 1, "paid", d(f"{2023 + (2 * i) // 12}-{(2 * i) % 12 + 1:02d}-15")) for i in range(13)]
    got = [r.month for r in D.latest_revenue_months(inv_rows(spark, rows)).collect()]
    assert len(got) == 12 and got == sorted(got) and got[0] == "2023-03"


def test_reversed_trips_price_and_quote(spark, catalog):
    bk = spark.createDataFrame(
        [
            (1, "a@example.com", 1, "Bali Paradise Tour", d("2025-01-11"), d("2025-01-01"), "confirmed", NOW),
            (2, "a@example.com", 1, "bali paradise tour", d("2025-01-01"), d("2025-01-04"), "confirmed", NOW),
        ],
        S.BOOKING,
    )
    price = {r.booking_id: r.package_price for r in B.price_bookings(bk, catalog).collect()}
    quote = {r.booking_id: r.estimated_price for r in B.quote_bookings(bk, catalog).collect()}
    assert price == {1: Decimal("1714.29"), 2: Decimal("1000.00")}
    assert quote[1] == Decimal("1200.00")


def test_names_from_emails(spark):
    df = spark.createDataFrame([(1, "bo_mcKay.x@example.com"), (2, "ANA@x"), (3, " ana@x"), (4, "éa-b@x")], "id long, email string")
    got = df.select("id", B.billing_customer_name(F.col("email")).alias("bill"), B.form_customer_name(F.col("email")).alias("form")).collect()
    names = {r.id: (r.bill, r.form) for r in got}
    assert names[1] == ("Bo McKay X", "Bo_mcKay x")
    assert names[2][0] == "ANA"
    assert names[3][0] == " Ana"
    assert names[4][0] == "éa B"


def test_numbers_never_truncate_or_reuse(spark):
    df = spark.createDataFrame([("INV-0001",), ("INV-0003",), ("X-9999",), ("NONE",)], "n string")
    assert [r.t for r in df.select(trailing_number(F.col("n")).alias("t")).collect()] == [1, 3, 9999, None]
    codes = spark.range(1).select(format_number_code(F.lit("INV-"), F.lit(10000)).alias("a"), format_number_code(F.lit("INV-"), F.lit(42)).alias("b")).first()
    assert (codes.a, codes.b) == ("INV-10000", "INV-0042")
    inv = inv_rows(spark, [(1, "a@example.com", "A", "P", 1, "paid", d("2025-01-10")), (3, "a@example.com", "A", "P", 1, "paid", d("2025-01-10"))])
    assert one(B.numbering_base(inv)).number_base == 3
    assert one(B.numbering_base(inv, start="count")).number_base == 2


def test_exact_totals(spark):
    df = spark.createDataFrame(
        [(1, Decimal("10.00"), Decimal("0.00"), Decimal("50.00")), (2, Decimal("1.00"), Decimal("0.50"), None), (3, Decimal("1000.00"), Decimal("10.00"), Decimal("50.00"))],
        "invoice_id long, package_price decimal(10,2), tax decimal(5,2), discount decimal(5,2)",
    )
    got = {r.invoice_id: r.computed_total for r in B.invoice_totals(df).collect()}
    assert got == {1: Decimal("-40.00"), 2: Decimal("1.01"), 3: Decimal("1050.00")}


def test_equal_totals_keep_lowest_ids(spark):
    inv = inv_rows(spark, [(i, "a@example.com", "A", "P", 7, "paid", d("2025-11-10")) for i in range(1, 12)])
    assert [r.invoice_id for r in R.top_invoices(inv, as_of=AS_OF).collect()] == list(range(1, 11))


def test_text_keys_fold_case_and_trailing_spaces(spark):
    inv = inv_rows(spark, [(1, "A@example.com", "Ann", "Bali ", 1, "paid", d("2025-11-10")), (2, "a@example.com", "ann", "bali", 2, "paid", d("2025-11-10"))])
    assert R.top_customers(inv, as_of=AS_OF).count() == 1
    assert one(R.package_performance(inv, as_of=AS_OF)).package_key == "bali"


def test_search_wildcards_and_disabled_terms(spark):
    inv = inv_rows(spark, [(1, "x@example.com", "ABC", "P", 1, "paid", d("2025-11-10")), (2, "y@example.com", "Other", "Q", 1, "paid", d("2025-11-10"))])
    assert L.filter_invoices(inv, search="0").count() == 2
    assert L.filter_invoices(inv, search="").count() == 2
    assert [r.invoice_id for r in L.filter_invoices(inv, search="a_c").collect()] == [1]
    assert L.filter_invoices(inv, from_date="2025-12-01", to_date="2025-11-01").count() == 0
    assert R.report_range(inv, "2025-12-01", "2025-11-01").count() == 2


def test_trip_must_lie_inside_the_range(spark):
    bk = spark.createDataFrame([(1, "a@example.com", 1, "P", d("2025-01-28"), d("2025-02-03"), "confirmed", NOW)], S.BOOKING)
    assert L.filter_bookings(bk, from_date="2025-01-01", to_date="2025-01-31").count() == 0


def test_success_rate_rounds_half_up(spark):
    rows = [(i, "a@example.com", 1, "P", d("2025-01-01"), d("2025-01-02"), "confirmed" if i == 1 else "pending", NOW) for i in range(1, 9)]
    bk = spark.createDataFrame(rows, S.BOOKING)
    empty = spark.createDataFrame([], S.INVOICE)
    assert one(L.booking_list_stats(bk, empty)).success_rate == 13


def test_empty_inputs_give_zero_rows(spark):
    inv = spark.createDataFrame([], S.INVOICE)
    bk = spark.createDataFrame([], S.BOOKING)
    assert tuple(one(R.financial_summary(inv, as_of=AS_OF))) == (Decimal("0.00"), 0, 0, 0, 0.0)
    assert tuple(one(D.dashboard_totals(inv))) == (0, 0, 0, Decimal("0.00"))
    assert tuple(one(D.today_activity(inv, AS_OF))) == (0, Decimal("0.00"))
    assert tuple(one(L.invoice_list_stats(inv))) == (0, 0, 0, 0, Decimal("0.00"))
    assert tuple(one(L.booking_list_stats(bk, inv))) == (0, 0, 0, 0, 0, 0)
    assert [r["count"] for r in D.dashboard_status_split(inv).collect()] == [0, 0, 0]
    assert R.revenue_by_status(inv, as_of=AS_OF).count() == 0


def test_activity_classes(spark):
    log = spark.createDataFrame(
        [(1, None, "invoice_from_booking", None, None, NOW), (2, None, "Invoice_Delete", "", None, NOW), (3, None, "booking_delete", "x", None, NOW)],
        S.SYSTEM_LOG,
    )
    got = {r.log_id: (r.activity_class, r.details) for r in A.classify_activity(log).collect()}
    assert got == {1: ("warning", "No details"), 2: ("warning", ""), 3: ("danger", "x")}


def test_user_conflicts_skip_own_row(spark):
    users = spark.createDataFrame([(1, "ann", "ann@example.com", "staff", NOW), (2, "bob", "bob@example.com", "staff", NOW)], S.USERS)
    req = spark.createDataFrame(
        [(10, 1, None, " ANN\t", "new@example.com", "staff", NOW), (11, 2, 2, "bob", "BOB@example.com", None, NOW), (12, 3, 1, "bob", "ann@example.com", None, NOW)],
        S.USER_REQUESTS,
    )
    got = sorted(tuple(r) for r in K.user_conflicts(users, req).collect())
    assert got == [(10, "username", 1), (12, "username", 2)]


def test_numbering_across_many_ranges_is_consecutive(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("k"), F.col("id").alias("v"))
    numbered = number_rows(df, ["k"], "n", start=100)
    got = sorted((r.k, r.n) for r in numbered.collect())
    assert [n for _, n in got] == list(range(101, 5101))


def test_newest_invoices_without_links_keep_null_dates(spark):
    inv = inv_rows(spark, [(i, "a@example.com", "A", "P", 1, "paid", d("2025-11-10"), ts(f"2025-11-10 10:0{i}:00")) for i in range(1, 8)])
    bk = spark.createDataFrame([(1, "a@example.com", 1, "P", d("2025-12-01"), d("2025-12-05"), "confirmed", NOW)], S.BOOKING)
    rows = D.recent_invoices(inv, bk).collect()
    assert [r.invoice_id for r in rows] == [7, 6, 5, 4, 3]
    assert all(r.from_date is None and r.to_date is None for r in rows)


def test_settings_defaults_for_missing_null_and_empty_values(spark):
    settings = spark.createDataFrame(
        [(1, "currency", "USD", NOW), (2, "invoice_prefix", "", NOW)], S.SETTINGS
    )
    got = {r.setting_key: (r.setting_value, r.is_default) for r in B.effective_settings(settings).collect()}
    assert got == {"currency": ("USD", False), "invoice_prefix": ("", False), "tax_rate": ("10", True)}
    value = spark.range(1).select(B.billing_tax_rate(settings).alias("t"), B.invoice_prefix(settings).alias("p")).first()
    assert (value.t, value.p) == (Decimal("10.00"), "")
    odd = spark.createDataFrame([(1, "tax_rate", "abc", NOW)], S.SETTINGS)
    assert spark.range(1).select(B.billing_tax_rate(odd).alias("t")).first().t == Decimal("0.00")


def test_keyword_rule_takes_the_first_listed_keyword(spark):
    bk = spark.createDataFrame(
        [
            (1, "a@example.com", 3, "Japan & Thailand", d("2025-01-01"), d("2025-01-08"), None, NOW),
            (2, "a@example.com", 1, "bali escape", d("2025-01-01"), d("2025-01-08"), None, NOW),
            (3, "a@example.com", 8, "USA West Coast", d("2025-01-01"), d("2025-01-08"), None, NOW),
        ],
        S.BOOKING,
    )
    got = {r.booking_id: (r.derived_package_id, r.matches) for r in B.assign_package_ids(bk).collect()}
    assert got == {1: (3, True), 2: (9, False), 3: (8, True)}
