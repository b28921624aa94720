"""Customers over time: whether they come back, what they booked twice, and removing their data."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.dates import DateLike, as_date, date_lit, month_start, month_text
from tripledger.functions.money import sum0
from tripledger.functions.text import text_key, trim_blanks
from tripledger.operators.numbering import in_order, running_sums


def customer_retention(inv: DataFrame) -> DataFrame:
    """Of each month's first-time customers, how many were invoiced in every later month, and for
    how much. Invoices are added up per customer and month first, so a busy customer is no more
    work than its months."""
    months = inv.groupBy(text_key("customer_email").alias("email"), month_start(F.col("invoice_date")).alias("month")).agg(
        F.sum("total_amount").alias("amount")
    )
    first = months.groupBy("email").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count("*").alias("cohort_customers"))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    cells = months.join(first, "email").groupBy("cohort", since.cast("int").alias("months_since")).agg(
        F.count("*").alias("active_customers"), sum0(F.col("amount")).alias("total_amount")
    )
    return cells.join(sizes, "cohort").orderBy("cohort", "months_since").select(
        month_text(F.col("cohort")).alias("cohort_month"), "months_since", "cohort_customers", "active_customers", "total_amount"
    )


def duplicate_bookings(bk: DataFrame, inv: DataFrame) -> DataFrame:
    """Bookings with twins: the same customer and package on at least one common day, neither
    cancelled; with the number of twins and of invoices.

    Twins are counted, not paired: a trip's twins are the trips that begin by its last day, less
    those that end before its first day, less itself. Both numbers are running counts over all first
    and last days, in order of customer, package and day: every trip of the customers before has begun
    and ended, so it cancels out. An account that books for thousands is split like any other rows."""
    live = bk.where(~F.coalesce(F.col("status") == "cancelled", F.lit(False))).select(
        "booking_id", text_key("user_email").alias("email"), text_key("package_name").alias("package"),
        F.least("from_date", "to_date").alias("first"), F.greatest("from_date", "to_date").alias("last"),
    ).dropna(subset=["email", "package", "first"]).withColumn("trip", F.monotonically_increasing_id())
    ends = F.array(F.struct(F.col("first").alias("day"), F.lit(0).alias("ended")), F.struct(F.col("last").alias("day"), F.lit(1).alias("ended")))
    days = live.select("booking_id", "trip", "email", "package", F.inline(ends))
    days = in_order(days, ["email", "package", "day", "ended", "trip"], "position").select("booking_id", "trip", "ended", "position")
    upto = running_sums(days, "position", {"all_begun": 1 - F.col("ended"), "all_ended": F.col("ended")})
    counted = F.when(F.col("ended") == 1, F.col("all_begun")).otherwise(-F.col("all_ended"))
    twins = upto.groupBy("booking_id", "trip").agg((F.sum(counted) - 1).alias("twins")).where("twins > 0")
    billed = inv.where("booking_id is not null").groupBy("booking_id").agg(F.count("*").alias("invoices"))
    return twins.join(billed, "booking_id", "left").select("booking_id", "twins", F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"))


def _address(c: str) -> Column:
    return F.lower(trim_blanks(F.col(c)))


def erase_inactive_customers(bk: DataFrame, inv: DataFrame, log: DataFrame, cutoff: DateLike = "2025-07-01") -> DataFrame:
    """The records that name a customer inactive since cutoff, with what replaces the personal data:
    table_name, record_id, email, customer_name, action_details.

    A customer's last activity is the latest travel or invoice date. Addresses become pseudonyms:
    keyed hashes whose random key is made for this run and kept nowhere, so they are the same in
    every table but lead back to no address. Save the result before using it more than once."""
    seen = bk.select(_address("user_email").alias("address"), F.greatest("from_date", "to_date").alias("day")).unionByName(
        inv.select(_address("customer_email").alias("address"), F.col("invoice_date").alias("day"))
    )
    last = seen.where("address <> ''").groupBy("address").agg(F.max("day").alias("day"))
    pseudonym = F.concat(F.lit("erased-"), F.sha2(F.concat(F.lit(secrets.token_hex(32)), "address"), 256))
    gone = last.where(F.col("day") < date_lit(as_date(cutoff))).select("address", pseudonym.alias("pseudonym"))

    def named(df: DataFrame, table: str, key: str, email: str, name: str | None) -> DataFrame:
        return df.select(F.col(key).alias("record_id"), _address(email).alias("address")).join(gone, "address").select(
            F.lit(table).alias("table_name"), "record_id", F.col("pseudonym").alias("email"),
            F.lit(name).cast("string").alias("customer_name"), F.lit(None).cast("string").alias("action_details"),
        )

    words = log.select("log_id", F.posexplode(F.split("action_details", " ")).alias("place", "word"))
    found = words.join(gone, F.lower("word") == F.col("address")).groupBy("log_id").agg(
        F.map_from_entries(F.collect_list(F.struct("place", "pseudonym"))).alias("changed")
    )
    texts = log.join(found, "log_id").select(
        F.lit("system_log").alias("table_name"), F.col("log_id").alias("record_id"), F.lit(None).cast("string").alias("email"),
        F.lit(None).cast("string").alias("customer_name"),
        F.array_join(F.transform(F.split("action_details", " "), lambda w, i: F.coalesce(F.try_element_at("changed", i), w)), " ").alias("action_details"),
    )
    bookings = named(bk, "booking", "booking_id", "user_email", None)
    return bookings.unionByName(named(inv, "invoice", "invoice_id", "customer_email", "Erased customer")).unionByName(texts)


def with_erased(table: DataFrame, erased: DataFrame, name: str, key: str, columns: dict[str, str]) -> DataFrame:
    """A table after the erasure: of the records that ``erased`` lists, ``columns`` take the new values."""
    new = erased.where(F.col("table_name") == name).select(F.col("record_id").alias(key), F.struct(*columns.values()).alias("_new"))
    joined = table.join(new, key, "left")
    return joined.select(
        *(F.when(F.col("_new").isNotNull(), F.col(f"_new.{columns[c]}")).otherwise(F.col(c)).alias(c) if c in columns else c for c in table.columns)
    )
