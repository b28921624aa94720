"""Dashboard figures: all-time totals, the status split, today's activity, top packages, the
latest invoices and the monthly revenue chart.

Every all-time figure is a conditional aggregate over one scan of the invoice table, so the
figures of one call come from one consistent snapshot of the rows read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.dates import DateLike, date_lit, month_label, month_start, month_text, resolve_as_of
from tripledger.functions.money import sum0
from tripledger.functions.text import text_key
from tripledger.operators.grouping import top_groups


def _paid():
    return F.col("payment_status") == "paid"


def dashboard_totals(inv: DataFrame) -> DataFrame:
    """One row over every invoice: total, paid and pending counts and paid-only revenue."""
    return inv.agg(
        F.count(F.lit(1)).alias("total_invoices"),
        F.count_if(_paid()).alias("paid_invoices"),
        F.count_if(F.col("payment_status") == "pending").alias("pending_invoices"),
        sum0(F.when(_paid(), F.col("total_amount"))).alias("total_revenue"),
    )


def dashboard_status_split(inv: DataFrame) -> DataFrame:
    """Always three rows: Paid, Pending and Overdue, where Overdue is the remainder (so NULL and
    unexpected statuses count as overdue)."""
    t = dashboard_totals(inv)
    return t.select(
        F.inline(
            F.array(
                F.struct(F.lit("Paid").alias("status"), F.col("paid_invoices").alias("count")),
                F.struct(F.lit("Pending").alias("status"), F.col("pending_invoices").alias("count")),
                F.struct(
                    F.lit("Overdue").alias("status"),
                    (F.col("total_invoices") - F.col("paid_invoices") - F.col("pending_invoices")).alias("count"),
                ),
            )
        )
    )


def today_activity(inv: DataFrame, as_of: DateLike = None) -> DataFrame:
    """Invoices created on the as_of day (by created_at, not invoice_date) and their paid
    revenue. The day is a half-open timestamp range, so the predicate reaches the scan."""
    day = resolve_as_of(as_of)
    rows = inv.where(
        (F.col("created_at") >= date_lit(day).cast("timestamp_ntz"))
        & (F.col("created_at") < F.date_add(date_lit(day), 1).cast("timestamp_ntz"))
    )
    return rows.agg(
        F.count(F.lit(1)).alias("today_invoices"),
        sum0(F.when(_paid(), F.col("total_amount"))).alias("today_revenue"),
    )


def dashboard_snapshot(inv: DataFrame, as_of: DateLike = None) -> DataFrame:
    """All headline figures of the dashboard in one row from a single scan: all-time counts and
    paid revenue, the overdue remainder, today's invoices and paid revenue, and the size of
    the recent-invoices list."""
    day = resolve_as_of(as_of)
    today = (F.col("created_at") >= date_lit(day).cast("timestamp_ntz")) & (
        F.col("created_at") < F.date_add(date_lit(day), 1).cast("timestamp_ntz")
    )
    agg = inv.agg(
        F.count(F.lit(1)).alias("total_invoices"),
        F.count_if(_paid()).alias("paid_invoices"),
        F.count_if(F.col("payment_status") == "pending").alias("pending_invoices"),
        sum0(F.when(_paid(), F.col("total_amount"))).alias("total_revenue"),
        F.count_if(today).alias("today_invoices"),
        sum0(F.when(today & _paid(), F.col("total_amount"))).alias("today_revenue"),
    )
    return agg.select(
        "total_invoices",
        "paid_invoices",
        "pending_invoices",
        (F.col("total_invoices") - F.col("paid_invoices") - F.col("pending_invoices")).alias("overdue_invoices"),
        "total_revenue",
        "today_invoices",
        "today_revenue",
        F.least(F.col("total_invoices"), F.lit(5).cast("bigint")).alias("recent_count"),
    )


def top_paid_packages(inv: DataFrame, k: int = 5) -> DataFrame:
    """The k packages with the most paid revenue over all time, with their paid invoice counts
    (booking_count counts invoices). Totals are aggregated per key; the shown spelling is
    picked only for the k winners."""
    order = [F.desc("revenue"), F.col("package_key")]
    top = top_groups(
        inv.where(_paid()),
        {"package_key": text_key(F.col("package_name"))},
        ["package_name"],
        {"booking_count": F.count(F.lit(1)), "revenue": sum0(F.col("total_amount"))},
        order,
        k,
    )
    return top.orderBy(*order).select(
        "package_key",
        "package_name",
        F.col("booking_count").cast("bigint").alias("booking_count"),
        F.col("revenue").cast("decimal(20,2)").alias("revenue"),
    )


def recent_invoices(inv: DataFrame, bk: DataFrame, k: int = 5) -> DataFrame:
    """The k newest invoices by created_at (ties by higher id) with their bookings' travel
    dates.

    The k rows are found first, with a top-k per task. They are few enough to be sent to the
    tasks that read the bookings, so the booking table is neither shuffled nor sorted;
    booking_id is unique there, so no invoice is repeated."""
    cols = ["invoice_id", "invoice_number", "booking_id", "customer_name", "package_name", "total_amount", "payment_status", "created_at"]
    newest = inv.orderBy(F.desc("created_at"), F.desc("invoice_id")).limit(k).select(*cols)
    wanted = F.broadcast(newest.select("booking_id").where("booking_id is not null"))
    dates = bk.select("booking_id", "from_date", "to_date").join(wanted, "booking_id", "left_semi")
    joined = newest.join(F.broadcast(dates), "booking_id", "left")
    return joined.orderBy(F.desc("created_at"), F.desc("invoice_id")).select(
        "invoice_id",
        "invoice_number",
        "customer_name",
        "package_name",
        "total_amount",
        "payment_status",
        "created_at",
        "from_date",
        "to_date",
    )


def latest_revenue_months(inv: DataFrame, k: int = 12) -> DataFrame:
    """Paid revenue of the k latest months that have paid invoices, oldest first. Empty months
    are skipped, so the months may span more than a year."""
    per_month = (
        inv.where(_paid())
        .groupBy(month_start(F.col("invoice_date")).alias("m"))
        .agg(sum0(F.col("total_amount")).alias("revenue"))
    )
    latest = per_month.orderBy(F.desc("m")).limit(k)
    return latest.orderBy("m").select(
        month_text(F.col("m")).alias("month"), month_label(F.col("m")).alias("month_label"), "revenue"
    )


def dashboard_page(inv: DataFrame, bk: DataFrame, as_of: DateLike = None) -> DataFrame:
    """The whole dashboard as one row: headline and today's figures, both charts as labels and data, the
    newest invoices and the top packages. Every list is a short top-k result, folded into an array."""
    months = F.array_sort(F.collect_list(F.struct("month", "month_label", "revenue")))
    newest = recent_invoices(inv, bk)
    recent = F.array_sort(F.collect_list(F.struct("created_at", "invoice_id", F.struct(*newest.columns).alias("row"))))
    packages = F.array_sort(
        F.collect_list(F.struct((-F.col("revenue")).alias("rank"), "package_key", "package_name", "booking_count", "revenue"))
    )
    page = dashboard_snapshot(inv, as_of).select(
        "*",
        latest_revenue_months(inv).agg(months).scalar().alias("months"),
        newest.agg(recent).scalar().alias("recent"),
        top_paid_packages(inv).agg(packages).scalar().alias("packages"),
    )
    return page.select(
        "total_invoices",
        "paid_invoices",
        "pending_invoices",
        "total_revenue",
        "today_invoices",
        "today_revenue",
        F.col("months.month_label").alias("revenue_labels"),
        F.col("months.revenue").alias("revenue_data"),
        F.array(F.lit("Paid"), F.lit("Pending"), F.lit("Overdue")).alias("status_labels"),
        F.array("paid_invoices", "pending_invoices", "overdue_invoices").alias("status_data"),
        F.reverse(F.col("recent.row")).alias("recent_invoices"),
        F.col("packages.package_key").alias("top_package_keys"),
        F.col("packages.package_name").alias("top_package_names"),
        F.col("packages.booking_count").alias("top_package_counts"),
        F.col("packages.revenue").alias("top_package_revenue"),
    )


def recent_activity(log: DataFrame, k: int = 10) -> DataFrame:
    """The k newest audit events by performed_at (ties by higher log_id), all columns."""
    return log.orderBy(F.desc("performed_at"), F.desc("log_id")).limit(k).select(
        "log_id", "user_id", "action", "action_details", "performed_by", "performed_at"
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, one row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
