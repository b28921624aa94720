"""Accounts over bookings, invoices and the audit trail: what is billed wrongly, what each customer did,
what happened to each record, and which exported bill lines can be trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.money import sum0
from tripledger.functions.text import text_key

LONGEST_DESCRIPTION = 255


def _paid_amount() -> Column:
    return F.when(F.col("payment_status") == "paid", F.col("total_amount"))


def _problems(found: dict[str, Column]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in found.items()]))


def billing_reconciliation(bk: DataFrame, inv: DataFrame) -> DataFrame:
    """Bookings whose invoices don't fit them: confirmed but 'unbilled', 'billed_unconfirmed' (any status
    but confirmed, NULL included) or 'billed_repeatedly', with the number of invoices and their amounts."""
    per_booking = (
        inv.where(F.col("booking_id").isNotNull())
        .groupBy("booking_id")
        .agg(F.count(F.lit(1)).alias("n"), sum0(F.col("total_amount")).alias("invoiced"), sum0(_paid_amount()).alias("paid"))
    )
    rows = bk.select("booking_id", "status").join(per_booking, "booking_id", "left")
    n, confirmed = F.coalesce("n", F.lit(0).cast("bigint")), F.col("status").eqNullSafe("confirmed")
    problems = _problems({"unbilled": confirmed & (n == 0), "billed_unconfirmed": ~confirmed & (n > 0), "billed_repeatedly": n > 1})
    nothing = F.lit(0).cast("decimal(20,2)")
    return rows.select(
        "booking_id",
        "status",
        problems.alias("problems"),
        n.alias("invoice_count"),
        F.coalesce("invoiced", nothing).alias("invoiced_amount"),
        F.coalesce("paid", nothing).alias("paid_amount"),
    ).where(F.size("problems") > 0)


def customer_profiles(bk: DataFrame, inv: DataFrame) -> DataFrame:
    """One row per customer email of a booking or an invoice, all time: how many of both, the name on the
    newest invoice, first and last invoice date, amounts, and the package on most invoices.

    Invoices are first folded per email and package and bookings per email, so a customer with very many
    of them is a few partial rows when they are brought together."""
    invoices = inv.groupBy(text_key("customer_email").alias("email_key"), text_key("package_name").alias("package_key")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.max(F.struct("created_at", "invoice_id", "customer_name")).alias("newest"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
        sum0(F.col("total_amount")).alias("total"),
        sum0(_paid_amount()).alias("paid"),
    )
    bookings = bk.groupBy(text_key("user_email").alias("email_key")).agg(F.count(F.lit(1)).alias("bookings"))
    package = F.when(F.col("invoices").isNotNull(), F.struct((-F.col("invoices")).alias("rank"), "package_key"))
    folded = invoices.unionByName(bookings, allowMissingColumns=True).groupBy("email_key").agg(
        F.max("newest").getField("customer_name").alias("customer_name"),
        F.coalesce(F.sum("bookings"), F.lit(0)).cast("bigint").alias("bookings"),
        F.coalesce(F.sum("invoices"), F.lit(0)).cast("bigint").alias("invoices"),
        F.min("first_date").alias("first_invoice_date"),
        F.max("last_date").alias("last_invoice_date"),
        sum0(F.col("total")).alias("total_spent"),
        sum0(F.col("paid")).alias("paid_amount"),
        F.min(package).getField("package_key").alias("top_package_key"),
    )
    open_amount = (F.col("total_spent") - F.col("paid_amount")).cast("decimal(20,2)").alias("open_amount")
    return folded.select(*folded.columns[:-1], open_amount, "top_package_key")


# What the details of an audit event say about its record, by action: the record is the first group.
RECORD_PATTERNS = {
    "booking_create": r"(?s)^Booking #([0-9]+) created",
    "booking_update": r"(?s)^Booking #([0-9]+) updated",
    "booking_delete": r"(?s)^Booking #([0-9]+) deleted",
    "invoice_create": r"(?s)^Invoice (.*?) created",
    "invoice_from_booking": r"(?s)^Invoice (.*?) created",
    "invoice_delete": r"(?s)^Invoice (.*?) deleted",
    "invoice_update": r"(?s)^Invoice ID ([0-9]+) updated",
}


def record_history(log: DataFrame, bk: DataFrame, inv: DataFrame) -> DataFrame:
    """Per booking and invoice that the audit trail names: its events, the latest one with its actor, and
    whether the record is still stored. Updates name an invoice by id and count for that stored
    invoice's number. Events are folded per record before any join, so a busy record is one row."""
    record = F.lit(None).cast("string")
    for action, pattern in RECORD_PATTERNS.items():
        named = (F.col("action") == action) & F.col("action_details").rlike(pattern)
        record = F.when(named, F.regexp_extract("action_details", pattern, 1)).otherwise(record)
    last = F.struct("performed_at", "log_id", "action", "performed_by")
    events = (
        log.withColumn("record", record)
        .where(F.col("record").isNotNull())
        .groupBy(F.substring_index("action", "_", 1).alias("record_type"), (F.col("action") == "invoice_update").alias("by_id"), "record")
        .agg(F.count(F.lit(1)).alias("events"), F.max(last).alias("last"))
    )
    numbers = inv.select(F.col("invoice_id").cast("string").alias("record"), "invoice_number").distinct()
    updates = events.where("by_id").join(numbers, "record").select("record_type", F.col("invoice_number").alias("record"), "events", "last")
    folded = (
        events.where("not by_id")
        .select("record_type", "record", "events", "last")
        .unionByName(updates)
        .groupBy("record_type", "record")
        .agg(F.sum("events").alias("events"), F.max("last").alias("last"))
    )
    stored = bk.select(F.lit("booking").alias("record_type"), F.col("booking_id").cast("string").alias("record")).unionByName(
        inv.select(F.lit("invoice").alias("record_type"), F.col("invoice_number").alias("record"))
    )
    return folded.join(stored.distinct().withColumn("stored", F.lit(True)), ["record_type", "record"], "left").select(
        "record_type",
        "record",
        "events",
        F.col("last.action").alias("last_action"),
        F.col("last.performed_by").alias("last_by"),
        F.col("last.performed_at").alias("last_at"),
        F.coalesce("stored", F.lit(False)).alias("still_stored"),
    )


def judge_item_lines(items: DataFrame, inv: DataFrame) -> DataFrame:
    """Every distinct bill line with its number of copies and the reasons to hold it back: an id that
    also stands on a different line, an unknown invoice, or a description that is too long."""
    lines = items.groupBy(*items.columns).agg(F.count(F.lit(1)).alias("copies"))
    clashing = lines.groupBy("item_id").agg((F.count(F.lit(1)) > 1).alias("clash")).where("clash")
    known = inv.select("invoice_id").distinct().withColumn("known", F.lit(True))
    reasons = _problems(
        {
            "conflicting_id": F.col("clash").isNotNull(),
            "unknown_invoice": F.col("known").isNull(),
            "long_description": F.length("description") > LONGEST_DESCRIPTION,
        }
    )
    judged = lines.join(clashing, "item_id", "left").join(known, "invoice_id", "left")
    return judged.select(*items.columns, "copies", reasons.alias("reasons"))
