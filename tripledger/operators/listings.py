"""Searchable listings of invoices and bookings, their summary boxes, and the booking
eligibility splits (invoiceable, deletable, confirmed).

Filters are given as keyword arguments and each applies only when given. A search term matches
case-insensitively as a substring with '%' and '_' acting as LIKE wildcards; an empty term or
the term '0' switches the search off. Date bounds are never swapped here, unlike the reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.dates import DateLike, as_date, date_lit
from tripledger.functions.links import LINK, booking_link
from tripledger.functions.money import sum0
from tripledger.functions.text import like_escape, search_active


def _search(term: str | None, columns: list[str]) -> Column | None:
    if not search_active(term):
        return None
    pattern = like_escape(term)
    cond = None
    for c in columns:
        m = F.col(c).ilike(pattern)
        cond = m if cond is None else (cond | m)
    return cond


def _and(conds: list[Column | None]) -> Column | None:
    out = None
    for c in conds:
        if c is None:
            continue
        out = c if out is None else (out & c)
    return out


def filter_invoices(
    inv: DataFrame,
    search: str | None = None,
    status: str | None = None,
    from_date: DateLike = None,
    to_date: DateLike = None,
) -> DataFrame:
    """Invoices matching every given filter: search in customer name, email or package name;
    exact payment status; invoice_date within the bounds (reversed bounds match nothing)."""
    lo, hi = as_date(from_date), as_date(to_date)
    cond = _and(
        [
            _search(search, ["customer_name", "customer_email", "package_name"]),
            (F.col("payment_status") == status) if status else None,
            (F.col("invoice_date") >= date_lit(lo)) if lo else None,
            (F.col("invoice_date") <= date_lit(hi)) if hi else None,
        ]
    )
    return inv if cond is None else inv.where(cond)


def filter_bookings(
    bk: DataFrame,
    search: str | None = None,
    status: str | None = None,
    from_date: DateLike = None,
    to_date: DateLike = None,
) -> DataFrame:
    """Bookings matching every given filter: search in email or package name; exact status;
    the whole trip inside the bounds (from_date >= from and to_date <= to)."""
    lo, hi = as_date(from_date), as_date(to_date)
    cond = _and(
        [
            _search(search, ["user_email", "package_name"]),
            (F.col("status") == status) if status else None,
            (F.col("from_date") >= date_lit(lo)) if lo else None,
            (F.col("to_date") <= date_lit(hi)) if hi else None,
        ]
    )
    return bk if cond is None else bk.where(cond)


def newest_first(df: DataFrame, id_col: str) -> DataFrame:
    """Full sort by created_at descending, ties by the id descending (a distributed range sort)."""
    return df.orderBy(F.desc("created_at"), F.desc(id_col))


def with_travel_dates(inv: DataFrame, bk: DataFrame) -> DataFrame:
    """Invoices plus the from_date and to_date of their linked booking, NULL when unlinked.
    booking_id is unique in booking, so no invoice is repeated. Tables stored by store_linked_tables
    are joined bucket by bucket, without a shuffle."""
    dates = bk.select(F.col("booking_id").alias(LINK), "from_date", "to_date")
    linked = inv if LINK in inv.columns else inv.withColumn(LINK, booking_link())
    return linked.join(dates, LINK, "left").drop(LINK)


def list_invoices(inv: DataFrame, bk: DataFrame, **filters) -> DataFrame:
    """The filtered invoice listing with travel dates, newest first."""
    return newest_first(with_travel_dates(filter_invoices(inv, **filters), bk), "invoice_id")


def invoice_counts(inv: DataFrame) -> DataFrame:
    """booking_id and the number of invoices that reference it. NULL links are dropped before
    the shuffle, so unlinked invoices cannot pile up in one partition."""
    key = LINK if LINK in inv.columns else "booking_id"
    return inv.where(F.col("booking_id").isNotNull()).groupBy(F.col(key).alias("booking_id")).agg(F.count(F.lit(1)).alias("invoice_count"))


def list_bookings(bk: DataFrame, inv: DataFrame, **filters) -> DataFrame:
    """The filtered booking listing with each booking's invoice count (all statuses and dates,
    0 when none), newest first."""
    rows = filter_bookings(bk, **filters).join(invoice_counts(inv), "booking_id", "left")
    rows = rows.withColumn("invoice_count", F.coalesce(F.col("invoice_count"), F.lit(0).cast("bigint")))
    return newest_first(rows.select(*bk.columns, "invoice_count"), "booking_id")


def linked_statement_lines(inv: DataFrame, bk: DataFrame) -> DataFrame:
    """invoice_id, invoice_number, booking_id, travel dates, total_amount and booking_invoices: how many
    invoices the linked booking has in all. The last and the dates are NULL without a stored booking."""
    counts = bk.select("booking_id", "from_date", "to_date").join(invoice_counts(inv), "booking_id")
    facts = counts.select(F.col("booking_id").alias(LINK), "from_date", "to_date", F.col("invoice_count").alias("booking_invoices"))
    linked = inv if LINK in inv.columns else inv.withColumn(LINK, booking_link())
    return linked.join(facts, LINK, "left").select(
        "invoice_id", "invoice_number", "booking_id", "from_date", "to_date", "total_amount", "booking_invoices"
    )


def invoice_list_stats(inv: DataFrame, **filters) -> DataFrame:
    """Summary boxes over the filtered invoices: counts of the literal statuses and the total
    amount over every status."""
    rows = filter_invoices(inv, **filters)
    return rows.agg(
        F.count(F.lit(1)).alias("total_invoices"),
        F.count_if(F.col("payment_status") == "paid").alias("paid"),
        F.count_if(F.col("payment_status") == "pending").alias("pending"),
        F.count_if(F.col("payment_status") == "overdue").alias("overdue"),
        sum0(F.col("total_amount")).alias("total_revenue"),
    )


def booking_list_stats(bk: DataFrame, inv: DataFrame, **filters) -> DataFrame:
    """Summary boxes over the filtered bookings: status counts, bookings with at least one
    invoice, and the confirmation rate round(100 * confirmed / total) (0 when empty). The
    invoice side is a semi join on distinct linked booking ids, so a booking with several
    invoices counts once."""
    rows = filter_bookings(bk, **filters)
    linked = inv.where(F.col("booking_id").isNotNull()).select("booking_id").distinct().withColumn("_has", F.lit(True))
    flagged = rows.join(linked, "booking_id", "left")
    agg = flagged.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "confirmed").alias("confirmed"),
        F.count_if(F.col("status") == "pending").alias("pending"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled"),
        F.count_if(F.col("_has")).alias("with_invoice"),
    )
    rate = F.coalesce(
        F.round(F.try_divide(F.col("confirmed").cast("decimal(20,0)") * F.lit(100), F.col("total").cast("decimal(20,0)")), 0),
        F.lit(0),
    ).cast("bigint")
    return agg.withColumn("success_rate", rate)


def confirmed_bookings(bk: DataFrame) -> DataFrame:
    """Every booking with status exactly 'confirmed', invoiced or not."""
    return bk.where(F.col("status") == "confirmed")


def invoiceable_bookings(bk: DataFrame, inv: DataFrame) -> DataFrame:
    """Confirmed bookings that no invoice references: an anti join on the linked booking ids
    (unlinked invoices block nothing)."""
    linked = inv.where(F.col("booking_id").isNotNull()).select("booking_id")
    return confirmed_bookings(bk).join(linked, "booking_id", "left_anti")


def deletable_bookings(bk: DataFrame, inv: DataFrame) -> DataFrame:
    """Every booking with its invoice count and whether it may be deleted (no invoice at all,
    whatever its status)."""
    rows = bk.select("booking_id").join(invoice_counts(inv), "booking_id", "left")
    n = F.coalesce(F.col("invoice_count"), F.lit(0).cast("bigint"))
    return rows.select("booking_id", (n == 0).alias("deletable"), n.alias("invoice_count"))


def lookup_by_key(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Stored rows whose key is among the given keys, each at most once; unknown keys give
    nothing. A semi join, so repeated keys cannot repeat rows."""
    return df.join(keys.where(F.col(on).isNotNull()).select(on), on, "left_semi")
