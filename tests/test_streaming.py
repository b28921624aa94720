"""Streams restarted after every arrival must end where a batch job over all input ends: nothing
lost, nothing counted twice."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import spark_rows
from tripledger.operators import audit as A
from tripledger.schemas import BOOKING, BOOKING_CHANGES, INVOICE, SYSTEM_LOG, USERS
from tripledger.sources.tables import scan_table
from tripledger.streaming import feeds

PARTS = 3
DAY = dt.datetime(2025, 1, 1)


def arrive(df, column, part, source, scratch):
    """Land the part-th range of column in the source folder as new files (written elsewhere,
    then moved in whole)."""
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    stage = os.path.join(scratch, f"stage-{part}-{os.urandom(4).hex()}")
    df.where(F.floor((F.col(column) - lo) * PARTS / (hi - lo + 1)) == part).write.parquet(stage)
    os.makedirs(source, exist_ok=True)
    for name in os.listdir(stage):
        if name.startswith("part-"):
            os.rename(os.path.join(stage, name), os.path.join(source, f"{part}-{os.urandom(4).hex()}-{name}"))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_audit_feed_is_exactly_once_across_restarts(spark, small_dir, scratch):
    log, users = scan_table(spark, small_dir, "system_log"), scan_table(spark, small_dir, "users")
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    for part in range(PARTS):
        arrive(log, "log_id", part, src, scratch)
        feeds.start_audit_log_stream(spark, src, users, out, ck)
        feeds.start_audit_log_stream(spark, src, users, out, ck)  # a restart with nothing new
    got = feeds.read_audit_feed(spark, out)
    want = feeds.classified_feed(log, users)
    assert Counter(spark_rows(got)) == Counter(spark_rows(want.select(*got.columns)))


def test_running_counts_include_late_rows_once(spark, small_dir, scratch):
    log = scan_table(spark, small_dir, "system_log")
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    # The oldest third arrives last, long after newer rows.
    for part in (1, 2, 0):
        arrive(log, "log_id", part, src, scratch)
        feeds.start_activity_class_counts(spark, src, out, ck)
    got = feeds.read_activity_class_counts(spark, out)
    want = A.activity_class_counts(log)
    assert Counter(spark_rows(got)) == Counter(spark_rows(want.select(*got.columns)))
    assert got.agg(F.sum("events")).first()[0] == log.count()


def test_invoice_activity_counts_a_late_backfill(spark, small_dir, scratch):
    inv = scan_table(spark, small_dir, "invoice")
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    # The newest invoices arrive first and the oldest last, months after them.
    for part in reversed(range(PARTS)):
        arrive(inv, "invoice_id", part, src, scratch)
        feeds.start_invoice_activity(spark, src, out, ck)
    got = feeds.read_invoice_activity(spark, out)
    want = inv.groupBy(F.to_date("created_at").alias("created_day")).agg(
        F.count(F.lit(1)).alias("invoices_created"),
        F.coalesce(F.sum(F.when(F.col("payment_status") == "paid", F.col("total_amount"))), F.lit(0)).cast("decimal(20,2)").alias("paid_revenue"),
    )
    assert Counter(spark_rows(got)) == Counter(spark_rows(want))


def test_repeated_changes_and_deleted_ids_are_not_used_again(spark, scratch):
    """Change lines made up for this test: a create that arrives twice, a delete, and another create."""
    bk = spark.createDataFrame([(1000, "a@example.com", 1, "P", DAY.date(), DAY.date(), None, DAY)], BOOKING)
    bk.write.parquet(f"{scratch}/booking")
    spark.createDataFrame([], SYSTEM_LOG).write.parquet(f"{scratch}/log")
    spark.createDataFrame([], INVOICE).write.parquet(f"{scratch}/invoice")
    create = {"package_id": "1", "package_name": "P", "from_date": "2025-01-01", "to_date": "2025-01-08", "op": "create"}
    posted = {"received_at": DAY}
    arrivals = [
        {"change_id": 1, "seq": 1, "user_email": "b@example.com", **create},
        {"change_id": 1, "seq": 1, "user_email": "b@example.com", **create},
        {"change_id": 2, "seq": 2, "op": "delete", "booking_id": 1001},
        {"change_id": 3, "seq": 3, "user_email": "c@example.com", **create},
    ]
    for change in arrivals:
        row = [tuple({**posted, **change}.get(f.name) for f in BOOKING_CHANGES.fields)]
        spark.createDataFrame(row, BOOKING_CHANGES).coalesce(1).write.mode("append").parquet(f"{scratch}/src")
        feeds.start_booking_change_stream(
            spark, f"{scratch}/src", f"{scratch}/booking", f"{scratch}/invoice", f"{scratch}/log",
            spark.createDataFrame([], USERS), f"{scratch}/out", f"{scratch}/ck",
        )
    got = feeds.current_bookings(spark, f"{scratch}/booking", f"{scratch}/out").collect()
    assert sorted((r.booking_id, r.user_email) for r in got) == [(1000, "a@example.com"), (1002, "c@example.com")]
    events = spark.read.parquet(f"{scratch}/out/new_events").collect()
    assert sorted(r.log_id for r in events) == [1, 2, 3]
