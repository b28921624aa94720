"""The four report families over invoices dated in a report range.

Every function takes the invoice table and an inclusive date range (default: the 30 days up to
``as_of``; reversed bounds are swapped) and returns a lazy DataFrame. Each plan is one scan with
the date filter pushed into Parquet, a partial aggregate, one shuffle of small partial results
and a final aggregate; top-k results use Spark's TakeOrderedAndProject.

"Revenue" follows the reports' own definitions: paid-only in financial_summary, monthly_trend and
revenue_trend_series; every status in the package and customer reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.dates import (
    DateLike,
    date_lit,
    month_label,
    month_start,
    month_text,
    resolve_as_of,
    resolve_range,
)
from tripledger.functions.money import sum0
from tripledger.functions.text import text_key, ucfirst
from tripledger.operators.grouping import status_rank, top_groups


def _paid():
    return F.col("payment_status") == "paid"


def _pending():
    return F.col("payment_status") == "pending"


def _amt():
    return F.col("total_amount")


def _invoices(rows: DataFrame, condition: Column | None = None) -> Column:
    """The number of invoices in a group: of rows, or of totals over them (see range_totals)."""
    one = F.col("invoices") if "invoices" in rows.columns else F.lit(1).cast("bigint")
    return F.coalesce(F.sum(one if condition is None else F.when(condition, one)), F.lit(0)).cast("bigint")


def range_totals(inv: DataFrame, keys: list[str], start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """Invoices of a report range added up by ``keys`` and, unless invoice_date is one of them, by
    month: total_amount, the number of ``invoices`` and the earliest invoice_date. The reports give
    the same results over these totals as over the invoices, as long as they need no other column."""
    rows = report_range(inv, start, end, as_of)
    by = keys if "invoice_date" in keys else [*keys, month_start(F.col("invoice_date")).alias("_month")]
    dates = [] if "invoice_date" in keys else [F.min("invoice_date").alias("invoice_date")]
    totals = rows.groupBy(*by).agg(sum0(_amt()).alias("total_amount"), F.count(F.lit(1)).alias("invoices"), *dates)
    return totals.drop("_month")


def report_range(inv: DataFrame, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """Invoices whose invoice_date lies in [start, end]. The bounds are typed date literals, so
    the predicate reaches the Parquet scan; on a table partitioned by invoice_month a month
    predicate is added as well, which prunes whole partitions."""
    lo, hi = resolve_range(start, end, as_of)
    out = inv.where(F.col("invoice_date").between(date_lit(lo), date_lit(hi)))
    if "invoice_month" in inv.columns:
        out = out.where(F.col("invoice_month").between(F.lit(lo.strftime("%Y-%m")), F.lit(hi.strftime("%Y-%m"))))
    return out


def financial_summary(inv: DataFrame, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """One row: paid revenue, invoice counts and avg_invoice_value.

    avg_invoice_value is paid revenue divided by the count of all invoices (not a mean of the
    paid ones), 0 when the range is empty. All figures come from one conditional aggregate,
    so the range is scanned once."""
    rows = report_range(inv, start, end, as_of)
    agg = rows.agg(
        sum0(F.when(_paid(), _amt())).alias("total_revenue"),
        _invoices(rows).alias("total_invoices"),
        _invoices(rows, _paid()).alias("paid_invoices"),
        _invoices(rows, _pending()).alias("pending_invoices"),
    )
    return agg.withColumn(
        "avg_invoice_value",
        F.coalesce(F.try_divide(F.col("total_revenue").cast("double"), F.col("total_invoices").cast("double")), F.lit(0.0)),
    )


def _by_status(inv: DataFrame, start, end, as_of) -> DataFrame:
    rows = report_range(inv, start, end, as_of)
    return rows.groupBy("payment_status").agg(_invoices(rows).alias("count"), sum0(_amt()).alias("amount"))


def revenue_by_status(inv: DataFrame, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """payment_status, count, amount (every status at face value). NULL is its own group."""
    return _by_status(inv, start, end, as_of).orderBy(status_rank("payment_status"), "payment_status")


def monthly_trend(inv: DataFrame, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """Paid revenue and paid invoice count per month (yyyy-MM), months ascending; months
    without paid invoices are absent."""
    rows = report_range(inv, start, end, as_of).where(_paid())
    agg = rows.groupBy(month_start(F.col("invoice_date")).alias("m")).agg(
        sum0(_amt()).alias("revenue"), _invoices(rows).alias("invoice_count")
    )
    return agg.orderBy("m").select(month_text(F.col("m")).alias("month"), "revenue", "invoice_count")


def status_distribution(inv: DataFrame, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """payment_status, count, total_amount; largest count first, ties in status order."""
    agg = _by_status(inv, start, end, as_of).withColumnRenamed("amount", "total_amount")
    return agg.orderBy(F.desc("count"), status_rank("payment_status"), "payment_status")


def invoice_age(inv: DataFrame, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """Mean age in days (as_of - invoice_date) per status. Paid invoices keep ageing and
    future-dated ones give negative ages."""
    day = resolve_as_of(as_of)
    rows = report_range(inv, start, end, as_of)
    weight = F.col("invoices") if "invoices" in rows.columns else F.lit(1).cast("bigint")
    agg = rows.groupBy("payment_status").agg(
        F.sum(F.datediff(date_lit(day), F.col("invoice_date")) * weight).alias("days"), _invoices(rows).alias("count")
    )
    mean = (F.col("days").cast("double") / F.col("count")).alias("avg_age_days")
    return agg.orderBy(status_rank("payment_status"), "payment_status").select("payment_status", mean, "count")


def new_customers(inv: DataFrame, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """Distinct customer emails invoiced per month, all statuses. A returning customer counts
    again in every month (this is not a first-purchase count). Exact: the distinct count is
    planned as a partial aggregate on (month, email key) followed by a count per month."""
    rows = report_range(inv, start, end, as_of)
    agg = rows.groupBy(month_start(F.col("invoice_date")).alias("m")).agg(
        F.count_distinct(text_key(F.col("customer_email"))).alias("new_customers")
    )
    return agg.orderBy("m").select(month_text(F.col("m")).alias("first_purchase_month"), "new_customers")


def _package_totals(rows: DataFrame) -> DataFrame:
    """Invoice count and amount per package key with one stored spelling per key."""
    per_raw = rows.groupBy("package_name").agg(_invoices(rows).alias("n"), sum0(_amt()).alias("amt"))
    keyed = per_raw.withColumn("package_key", text_key(F.col("package_name")))
    totals = keyed.groupBy("package_key").agg(
        F.sum("n").alias("bookings_count"),
        sum0(F.col("amt")).alias("total_revenue"),
        F.min("package_name").alias("package_name"),
    )
    return totals


def package_performance(inv: DataFrame, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """Per package (all statuses): invoice count as bookings_count, total and mean revenue.
    Packages group by name case-insensitively without trailing spaces. The rows are first
    aggregated per stored spelling (few distinct values) and then folded per key."""
    totals = _package_totals(report_range(inv, start, end, as_of))
    out = totals.select(
        "package_key",
        "package_name",
        F.col("bookings_count").cast("bigint").alias("bookings_count"),
        "total_revenue",
        (F.col("total_revenue").cast("double") / F.col("bookings_count").cast("double")).alias("avg_revenue_per_booking"),
    )
    return out.orderBy(F.desc("total_revenue"), "package_key")


def package_trend(inv: DataFrame, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """Invoice count per package key and month, all statuses."""
    rows = report_range(inv, start, end, as_of)
    per_raw = rows.groupBy("package_name", month_start(F.col("invoice_date")).alias("m")).agg(_invoices(rows).alias("n"))
    keyed = per_raw.withColumn("package_key", text_key(F.col("package_name")))
    agg = keyed.groupBy("package_key", "m").agg(F.sum("n").cast("bigint").alias("bookings_count"), F.min("package_name").alias("package_name"))
    return agg.orderBy("m", F.desc("bookings_count"), "package_key").select(
        "package_key", "package_name", month_text(F.col("m")).alias("month"), "bookings_count"
    )


def status_revenue_series(inv: DataFrame, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """Chart series: capitalised status ('' for NULL) and its amount as a double."""
    agg = _by_status(inv, start, end, as_of)
    return agg.orderBy(status_rank("payment_status"), "payment_status").select(
        F.coalesce(ucfirst(F.col("payment_status")), F.lit("")).alias("label"), F.col("amount").cast("double").alias("value")
    )


def status_count_series(inv: DataFrame, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """Chart series: capitalised status ('' for NULL) and its invoice count."""
    agg = _by_status(inv, start, end, as_of)
    return agg.orderBy(status_rank("payment_status"), "payment_status").select(
        F.coalesce(ucfirst(F.col("payment_status")), F.lit("")).alias("label"), F.col("count").alias("value")
    )


def revenue_trend_series(inv: DataFrame, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """Chart series of paid revenue per month labelled 'Nov 2025', ordered by the earliest
    invoice date of each month."""
    rows = report_range(inv, start, end, as_of).where(_paid())
    agg = rows.groupBy(month_start(F.col("invoice_date")).alias("m")).agg(
        sum0(_amt()).alias("revenue"), F.min("invoice_date").alias("first_date")
    )
    return agg.orderBy("first_date", "m").select(month_label(F.col("m")).alias("month_name"), F.col("revenue").cast("double").alias("revenue"))


def top_invoices(inv: DataFrame, start: DateLike = None, end: DateLike = None, as_of: DateLike = None, k: int = 10) -> DataFrame:
    """The k largest totals in the range, any status; ties by lower invoice_id."""
    rows = report_range(inv, start, end, as_of)
    return rows.orderBy(F.desc("total_amount"), "invoice_id").limit(k).select(
        "invoice_id", "invoice_number", "customer_name", "package_name", "total_amount", "invoice_date", "payment_status"
    )


def top_customers(inv: DataFrame, start: DateLike = None, end: DateLike = None, as_of: DateLike = None, k: int = 10) -> DataFrame:
    """The k customers (email and name pairs, compared case-insensitively) with the largest
    invoiced amount, all statuses; avg_invoice_value is a true mean."""
    rows = report_range(inv, start, end, as_of)
    order = [F.desc("total_spent"), F.col("email_key"), F.col("name_key")]
    top = top_groups(
        rows,
        {"email_key": text_key(F.col("customer_email")), "name_key": text_key(F.col("customer_name"))},
        ["customer_email", "customer_name"],
        {"invoice_count": _invoices(rows), "total_spent": sum0(_amt())},
        order,
        k,
    )
    return top.orderBy(*order).select(
        "email_key",
        "name_key",
        "customer_name",
        "customer_email",
        F.col("invoice_count").cast("bigint").alias("invoice_count"),
        F.col("total_spent").cast("decimal(20,2)").alias("total_spent"),
        (F.col("total_spent").cast("double") / F.col("invoice_count").cast("double")).alias("avg_invoice_value"),
    )


def customer_spend_series(inv: DataFrame, start: DateLike = None, end: DateLike = None, as_of: DateLike = None, k: int = 8) -> DataFrame:
    """Chart series of the k top-spending customers; names may repeat across rows."""
    return top_customers(inv, start, end, as_of, k).select("email_key", "name_key", "customer_name", "total_spent")


def package_revenue_series(inv: DataFrame, start: DateLike = None, end: DateLike = None, as_of: DateLike = None, k: int = 8) -> DataFrame:
    """Chart series of the k packages with the most invoiced revenue, all statuses."""
    totals = _package_totals(report_range(inv, start, end, as_of))
    return totals.orderBy(F.desc("total_revenue"), "package_key").limit(k).select("package_key", "package_name", "total_revenue")


def first_purchase_customers(inv: DataFrame) -> DataFrame:
    """Customers counted once, in the calendar month of their first invoice (all time, all
    statuses; emails compare case-insensitively without trailing spaces). The first month per
    customer is a hash aggregate (min of a date); months are then counted."""
    firsts = inv.groupBy(text_key(F.col("customer_email")).alias("email_key")).agg(
        F.min(month_start(F.col("invoice_date"))).alias("m")
    )
    agg = firsts.groupBy("m").agg(F.count(F.lit(1)).alias("first_time_customers"))
    return agg.orderBy("m").select(month_text(F.col("m")).alias("month"), "first_time_customers")


def stale_pending_invoices(inv: DataFrame, as_of: DateLike = None, days: int = 30) -> DataFrame:
    """Invoices still exactly 'pending' more than ``days`` days after their invoice date at
    as_of, oldest first: candidates to mark overdue, since no due date is stored. The status
    and date bounds reach the Parquet scan."""
    day = resolve_as_of(as_of)
    rows = inv.where((F.col("payment_status") == "pending") & (F.col("invoice_date") < F.date_sub(date_lit(day), days)))
    return rows.select(
        "invoice_id",
        "invoice_number",
        "customer_email",
        "invoice_date",
        F.datediff(date_lit(day), F.col("invoice_date")).alias("age_days"),
        "total_amount",
    ).orderBy(F.desc("age_days"), "invoice_id")


__all__ = [
    "report_range",
    "range_totals",
    "financial_summary",
    "revenue_by_status",
    "monthly_trend",
    "status_distribution",
    "invoice_age",
    "new_customers",
    "package_performance",
    "package_trend",
    "status_revenue_series",
    "status_count_series",
    "revenue_trend_series",
    "top_invoices",
    "top_customers",
    "customer_spend_series",
    "package_revenue_series",
    "first_purchase_customers",
    "stale_pending_invoices",
]
