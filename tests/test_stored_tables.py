"""Tables stored for later jobs: customers by day and linked buckets. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import d, inv_rows, spark_rows
from tripledger.operators import customer_days, listings, reports
from tripledger.plans.operations import save_customer_days
from tripledger.session import new_output_dir
from tripledger.sources.tables import scan_table, store_linked_tables


@pytest.mark.parametrize("bounds", [("2025-01-10", "2025-11-20"), ("2024-02-01", "2026-12-31"), ("1990-01-01", "1990-02-01")])
def test_stored_days_count_new_customers_like_the_invoices(spark, small_dir, bounds):
    inv = scan_table(spark, small_dir, "invoice")
    stored = save_customer_days(spark, inv, new_output_dir(spark, "days"))
    got = customer_days.new_customers(reports.report_range(stored, *bounds))
    assert spark_rows(got) == spark_rows(reports.new_customers(inv, *bounds))
    assert "customer_email" not in got._jdf.queryExecution().toString()


def test_an_updated_month_replaces_its_days_and_keeps_customer_numbers(spark):
    def bill(n, email, day):
        return (n, email, "N", "Alps", 10, "paid", d(day))

    january = [bill(1, "a@x.test", "2025-01-30"), bill(2, "A@x.test ", "2025-01-31"), bill(3, "none", "2025-01-02")]
    february = [bill(4, "a@x.test", "2025-02-01"), bill(5, "b@x.test", "2025-02-01")]
    folder = new_output_dir(spark, "days")
    email = F.nullif("customer_email", F.lit("none"))
    save_customer_days(spark, inv_rows(spark, january + february).withColumn("customer_email", email), folder)
    changed = inv_rows(spark, [bill(4, "c@x.test", "2025-02-01"), bill(6, "a@x.test", "2025-02-03")])
    for _ in range(2):
        stored = save_customer_days(spark, changed, folder, update=True)
    numbers = {r.email_key: r.customer_no for r in spark.read.parquet(f"{folder}/numbers").collect()}
    assert numbers == {"a@x.test": 1, "b@x.test": 2, "c@x.test": 3}
    found = {str(r.day): (r.customers, r.active_customers) for r in customer_days.active_customers(stored, 5).collect()}
    assert found == {"2025-01-02": (0, 0), "2025-01-30": (1, 1), "2025-01-31": (1, 1), "2025-02-01": (1, 2), "2025-02-03": (1, 2)}


def test_customers_in_different_blocks_add_up(spark):
    emails = spark.range(70_000).select(F.concat("id", F.lit("@x.test")).alias("customer_email"), F.lit(d("2025-01-01")).alias("invoice_date"))
    days = customer_days.customer_days(emails, customer_days.new_customer_numbers(emails))
    assert days.count() == 3
    assert [r.customers for r in customer_days.count_customers(days, F.col("invoice_date")).collect()] == [70_000]


def test_linked_tables_join_without_a_shuffle(spark, small_dir):
    plain = scan_table(spark, small_dir, "booking"), scan_table(spark, small_dir, "invoice")
    bk, inv = store_linked_tables(spark, *plain, new_output_dir(spark, "linked"), "linked_test", buckets=4)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df in (listings.with_travel_dates(inv, bk), listings.linked_statement_lines(inv, bk), bk.join(listings.invoice_counts(inv), "booking_id", "left")):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "Join" in plan and "Exchange" not in plan, plan
        assert spark_rows(listings.list_invoices(inv, bk)) == spark_rows(listings.list_invoices(*reversed(plain)))
        assert spark_rows(listings.list_bookings(bk, inv)) == spark_rows(listings.list_bookings(*plain))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
