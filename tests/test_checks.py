"""Key checks over tables of many rows."""

from pyspark.sql import functions as F

from tripledger.operators import checks


def test_keys_are_dealt_to_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(checks, "KEYS_A_TASK", 100)
    bookings = spark.range(1000).select(F.col("id").alias("booking_id"))
    invoices = spark.range(1, 1002).select(
        (F.col("id") % 1000).alias("invoice_id"), "id", F.concat(F.lit("N"), (F.col("id") % 1000).cast("string")).alias("invoice_number")
    ).withColumnRenamed("id", "booking_id")
    report = checks.check_keys({"booking": bookings, "invoice": invoices})
    found = {tuple(r) for r in report.collect()}
    assert found == {
        ("invoice", "invoice_id", "1", "duplicate_key", 2),
        ("invoice", "invoice_number", "n1", "duplicate_unique", 2),
        ("invoice", "booking_id", "1000", "orphan", 1),
        ("invoice", "booking_id", "1001", "orphan", 1),
    }
    assert report.rdd.getNumPartitions() >= 4 * 10
