"""Who was invoiced on which day, stored as bitmaps that can be merged.

Every customer gets a number, and a day's customers are bits at those numbers, in blocks of 32,768.
Merged bitmaps count a customer once, so any range of days has its exact number of distinct
customers without the invoices being read again. Numbers follow the first invoice, so the customers
of one time share few blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.dates import month_start, month_text
from tripledger.functions.text import text_key
from tripledger.operators.numbering import number_rows


def new_customer_numbers(inv: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """email_key and customer_no of the customers in inv that have no number in ``known`` yet, from
    the largest known number on. Invoices without an email or a date give nobody a number."""
    dated = inv.where("customer_email is not null and invoice_date is not null")
    first = dated.groupBy(text_key("customer_email").alias("email_key")).agg(F.min("invoice_date").alias("_first"))
    highest: Column | int = 0
    if known is not None:
        first = first.join(known, "email_key", "left_anti")
        highest = F.coalesce(known.agg(F.max("customer_no")).scalar(), F.lit(0))
    return number_rows(first, ["_first", "email_key"], "customer_no", highest).drop("_first")


def customer_days(inv: DataFrame, numbers: DataFrame) -> DataFrame:
    """invoice_date, block and customers: the bitmap of the customers invoiced that day. A day whose
    invoices have no email keeps an empty bitmap; invoices without a date are left out. Each customer
    is joined once a day, however many invoices they have."""
    seen = inv.where("invoice_date is not null").select("invoice_date", text_key("customer_email").alias("email_key")).distinct()
    numbered = seen.join(numbers, "email_key", "left")
    return numbered.groupBy("invoice_date", F.bitmap_bucket_number("customer_no").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("customer_no")).alias("customers")
    )


def count_customers(days: DataFrame, period: Column) -> DataFrame:
    """period and its number of distinct customers, from the stored days."""
    merged = days.groupBy(period.alias("period"), "block").agg(F.bitmap_count(F.bitmap_or_agg("customers")).alias("n"))
    return merged.groupBy("period").agg(F.sum("n").alias("customers"))


def new_customers(days: DataFrame) -> DataFrame:
    """The new customers report from stored days; take those of a range with ``report_range``."""
    counted = count_customers(days, month_start(F.col("invoice_date"))).orderBy("period")
    return counted.select(month_text(F.col("period")).alias("first_purchase_month"), F.col("customers").alias("new_customers"))


def active_customers(days: DataFrame, window_days: int = 30) -> DataFrame:
    """For every day with invoices: the customers of that day, and the distinct customers of the
    ``window_days`` days that end with it. Each bitmap is merged into the windows it lies in."""
    today = count_customers(days, F.col("invoice_date")).withColumnRenamed("period", "day")
    ahead = F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    spread = days.select("invoice_date", "block", "customers", ahead.alias("_ahead"))
    active = count_customers(spread, F.date_add("invoice_date", F.col("_ahead")))
    return today.join(active.select(F.col("period").alias("day"), F.col("customers").alias("active_customers")), "day")
