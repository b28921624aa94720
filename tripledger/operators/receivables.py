"""What customers owe and paid: ledger postings, reminder letters, payment dates and a forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.dates import DateLike, date_lit, month_start, month_text, resolve_as_of
from tripledger.functions.money import dec, sum0
from tripledger.functions.text import text_key
from tripledger.operators.changes import applied_changes
from tripledger.schemas import MONEY, SUM_MONEY


def ledger_postings(inv: DataFrame) -> DataFrame:
    """Every invoice as balanced postings: invoice_id, account, posting_date, amount (debits above 0).

    The customer owes ('receivables') or has paid ('cash') the stored total, which is made up of
    sales and tax less discounts; where it isn't, 'differences' takes the rest. Accounts with
    nothing to post have no row. NULL tax or discount counts as 0."""
    zero, post = dec("0", 5, 2), "decimal(14,2)"
    discount = F.coalesce("discount", zero).cast(post)
    tax = F.round(F.col("package_price") * F.coalesce("tax", zero) / 100, 2).cast(post)
    total, price = F.col("total_amount").cast(post), F.col("package_price").cast(post)
    asset = F.when(F.col("payment_status") == "paid", "cash").otherwise("receivables")
    amounts = [
        (asset, total),
        (F.lit("discounts"), discount),
        (F.lit("sales"), -price),
        (F.lit("tax"), -tax),
        (F.lit("differences"), price + tax - discount - total),
    ]
    postings = F.array(*(F.struct(account.alias("account"), amount.cast(post).alias("amount")) for account, amount in amounts))
    rows = inv.select("invoice_id", F.col("invoice_date").alias("posting_date"), F.inline(postings))
    return rows.where("amount <> 0").select("invoice_id", "account", "posting_date", "amount")


def trial_balance(postings: DataFrame) -> DataFrame:
    """The sum of amounts per month and account."""
    month = month_text(F.col("posting_date")).alias("month")
    return postings.groupBy(month, "account").agg(sum0(F.col("amount")).alias("amount")).orderBy("month", "account")


def payment_reminders(inv: DataFrame, as_of: DateLike = None) -> DataFrame:
    """The lines of a reminder letter to everyone who owes money at as_of, with the running sum due.

    An invoice is open unless it is exactly 'paid' or dated after as_of. Customers whose open
    invoices add up to 0 or less get no letter. A customer's lines are numbered day by day, each
    day starting from the sums of the days before, so no task needs all lines of one customer."""
    day = date_lit(resolve_as_of(as_of))
    open_rows = inv.where((F.col("invoice_date") <= day) & ~F.coalesce(F.col("payment_status") == "paid", F.lit(False)))
    open_rows = open_rows.withColumn("email_key", text_key("customer_email"))
    days = open_rows.groupBy("email_key", "invoice_date").agg(F.count("*").alias("n"), F.sum("total_amount").alias("amount"))
    customer = Window.partitionBy("email_key")
    before = customer.orderBy("invoice_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "email_key", "invoice_date", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("lines_before"),
        F.coalesce(F.sum("amount").over(before), F.lit(0)).alias("due_before"), F.sum("amount").over(customer).alias("owed"),
    ).where("owed > 0").drop("owed")
    own_day = Window.partitionBy("email_key", "invoice_date").orderBy("invoice_id")
    return open_rows.join(days, ["email_key", "invoice_date"]).select(
        "email_key", (F.col("lines_before") + F.row_number().over(own_day)).cast("bigint").alias("line_no"),
        "invoice_id", "invoice_number", "invoice_date", F.datediff(day, "invoice_date").alias("days_open"), "total_amount",
        (F.col("due_before") + F.sum("total_amount").over(own_day)).cast(SUM_MONEY).alias("amount_due"),
    )


def payment_history(inv: DataFrame, decided: DataFrame) -> DataFrame:
    """Every applied update of an invoice batch that changed a payment status, with the days from
    the invoice's date. A stored NULL is a status of its own; a posted NULL means 'pending'."""
    posted = applied_changes(decided).where(F.col("_op").isin("create", "update"))
    turn = Window.partitionBy("_key").orderBy("seq", "change_id")
    new = F.coalesce("payment_status", F.lit("pending"))
    moves = posted.select(
        "change_id", "_key", "_op", "received_at", F.to_date("invoice_date").alias("_day"), F.col("total_amount").try_cast(MONEY).alias("total_amount"),
        new.alias("new_status"), F.lag(new).over(turn).alias("_before"), F.row_number().over(turn).alias("_turn"),
    ).where("_op = 'update'")
    stored = inv.select(F.col("invoice_id").alias("_key"), F.col("payment_status").alias("_stored"))
    old = F.when(F.col("_turn") == 1, F.col("_stored")).otherwise(F.col("_before"))
    return moves.join(stored, "_key", "left").withColumn("old_status", old).where(~F.col("old_status").eqNullSafe(F.col("new_status"))).select(
        "change_id", F.col("_key").alias("invoice_id"), "old_status", "new_status", "total_amount",
        F.col("received_at").alias("changed_at"), F.datediff(F.col("received_at").cast("date"), "_day").alias("days_after_invoice"),
    )


def revenue_forecast(inv: DataFrame, catalog: DataFrame, last_month: DateLike = "2025-12-01") -> DataFrame:
    """Invoiced amount per package and month with a forecast: the twelve months up to last_month as
    a test, then the next twelve.

    Bookings follow the seasons, so a month is forecast as the same month one year earlier. Names
    outside the catalog count as package 9."""
    last = F.trunc(date_lit(resolve_as_of(last_month)), "month")
    names = catalog.groupBy(text_key("package_name").alias("_name")).agg(F.min("package_id").alias("package_id"))
    monthly = inv.where(F.col("invoice_date") < F.add_months(last, 1)).groupBy(
        text_key("package_name").alias("_name"), month_start(F.col("invoice_date")).alias("month")
    ).agg(F.sum("total_amount").alias("amount"))
    monthly = monthly.join(names, "_name", "left").groupBy(F.coalesce("package_id", F.lit(9)).alias("package_id"), "month").agg(
        sum0(F.col("amount")).alias("amount")
    )
    months = F.explode(F.transform(F.sequence(F.lit(-11), F.lit(12)), lambda i: F.add_months(last, i))).alias("month")
    packages = catalog.select("package_id").unionByName(catalog.sparkSession.createDataFrame([(9,)], "package_id int")).distinct()
    grid = packages.select("package_id", months)
    year_before = monthly.select("package_id", F.add_months("month", 12).alias("month"), F.col("amount").alias("forecast"))
    found = grid.join(monthly, ["package_id", "month"], "left").join(year_before, ["package_id", "month"], "left")
    actual = F.when(F.col("month") <= last, F.coalesce("amount", dec("0", 20, 2)))
    return found.select(
        "package_id", month_text(F.col("month")).alias("month"), actual.cast(SUM_MONEY).alias("actual"),
        F.coalesce(F.col("forecast").cast("double"), F.lit(0.0)).alias("forecast"),
    )
