"""Randomised change batches with a hot key, against the one-change-at-a-time reference.

The batches are made up for the test: one booking receives a third of all changes, updates and
deletes name ids that earlier creates in the same batch will receive, lines repeat, and ops
come in odd spellings."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from tripledger import schemas as SC

NOW = dt.datetime(2025, 12, 31, 12, 0, 0)
T0 = dt.datetime(2025, 1, 1)


def stored(spark, n_bookings):
    bk = [
        (i, f"guest{i}@example.com", 1 + i % 8, f"Package {i % 5}", dt.date(2025, 3, 1), dt.date(2025, 3, 9), "confirmed", T0)
        for i in range(1, n_bookings + 1)
    ]
    inv = [
        (100 + i, f"INV-{i:04d}", i, dt.date(2025, 3, 2), "Guest", f"guest{i}@example.com", "Package", Decimal("10.00"), None, None,
         Decimal("10.00"), "paid", T0)
        for i in range(1, n_bookings + 1, 4)
    ]
    log = [(1, None, "login", None, "System", T0)]
    users = [(1, "admin", "admin@example.com", "admin", T0), (2, "clerk", "clerk@example.com", "staff", T0)]
    return (
        spark.createDataFrame(bk, SC.BOOKING),
        spark.createDataFrame(inv, SC.INVOICE),
        spark.createDataFrame(log, SC.SYSTEM_LOG),
        spark.createDataFrame(users, SC.USERS),
    )


def random_batch(rng, n_bookings, n_changes, hot):
    ops = ["create", "update", "delete", " Update ", "DELETE", "archive"]
    weights = [3, 5, 3, 1, 1, 1]
    rows = []
    for cid in range(1, n_changes + 1):
        op = rng.choices(ops, weights)[0]
        if rng.random() < 0.33:
            key = hot
        else:
            key = rng.randint(1, n_bookings + n_changes // 4)
        good = rng.random() < 0.85
        rows.append(
            (
                cid,
                rng.randint(1, n_changes // 2),
                op,
                None if op.strip().lower() == "create" else key,
                f"person{cid}@example.com" if good else "not an email",
                str(rng.randint(1, 9)) if good else "0",
                f"Trip {cid}",
                "2025-06-01",
                "2025-06-0" + str(rng.randint(1, 9)) if good else "2025-02-30",
                rng.choice(["pending", "confirmed", "cancelled", None]),
                rng.choice([1, 2, None, 99]),
                T0 + dt.timedelta(minutes=cid),
            )
        )
    # Repeated lines of the same change.
    rows += [rows[i] for i in range(0, n_changes, 7)]
    rng.shuffle(rows)
    return rows


def test_numbering_splits_a_hot_leading_key(spark):
    from pyspark.sql import functions as F

    from tripledger.operators.numbering import in_order, number_positions, number_rows

    # A third of the rows share one leading key; the second column breaks the ties.
    df = spark.range(0, 3000).select(F.when(F.col("id") % 3 == 0, F.lit(500)).otherwise(F.col("id")).alias("k"), F.col("id").alias("t"))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        got = sorted((r.k, r.t, r.n) for r in number_rows(df, ["k", "t"], "n").collect())
        rows = in_order(df, ["k", "t"], "p")
    finally:
        spark.conf.set(merging, "true")
    assert [n for _, _, n in got] == list(range(1, 3001))
    tasks = F.count_distinct(F.shiftright("p", 33))
    assert rows.agg(tasks).first()[0] > 2 and rows.where("k = 500").agg(tasks).first()[0] > 1
    even = sorted((r.k, r.t, r.n) for r in number_positions(rows.where("t % 2 = 0"), "p", "n", 10).collect())
    assert [n for _, _, n in even] == list(range(11, 1511))
