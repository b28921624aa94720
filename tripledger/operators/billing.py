"""Pricing, invoice arithmetic, customer names, settings and the billing run.

Money is exact decimal arithmetic rounded half away from zero. Settings and the package
catalog are small reference tables: settings reach the rows as scalar subqueries (one value
each, computed once), and Spark broadcasts the catalog as long as its stored size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.dates import (
    DateLike,
    TimestampLike,
    date_lit,
    long_date,
    resolve_as_of,
    resolve_now,
    short_date,
    ts_lit,
)
from tripledger.functions.money import computed_total, dec, money_text, tax_amount
from tripledger.functions.text import email_local_part, ucfirst, ucwords_ascii
from tripledger.operators.listings import invoiceable_bookings, with_travel_dates
from tripledger.operators.numbering import format_number_code, number_rows, trailing_number
from tripledger.schemas import (
    DRAFT_PACKAGE_PRICE,
    MIN_PRICED_DAYS,
    MONEY,
    OTHER_PACKAGE_ID,
    PACKAGE_KEYWORDS,
    RATE,
    SETTING_DEFAULTS,
    SYSTEM_ACTOR,
    UNKNOWN_PACKAGE_BASE_PRICE,
)
from tripledger.session import materialize

# Printed where the settings hold no address or phone.
DEFAULT_COMPANY_ADDRESS = "123 Travel Street, Tourism City"
DEFAULT_COMPANY_PHONE = "+1 (555) 123-4567"

# --- settings -------------------------------------------------------------------------------


def setting_value(settings: DataFrame, key: str) -> Column:
    """The stored value of one settings key as a scalar subquery; NULL when absent or NULL."""
    return settings.where(F.col("setting_key") == key).agg(F.max("setting_value")).scalar()


def invoice_prefix(settings: DataFrame) -> Column:
    """settings 'invoice_prefix', or its default when the key is missing or NULL."""
    return F.coalesce(setting_value(settings, "invoice_prefix"), F.lit(SETTING_DEFAULTS["invoice_prefix"]))


def billing_tax_rate(settings: DataFrame) -> Column:
    """settings 'tax_rate' as decimal(5,2): the default 10 when the key is missing or NULL, and
    0.00 when the value is empty or not a number."""
    raw = F.coalesce(setting_value(settings, "tax_rate"), F.lit(SETTING_DEFAULTS["tax_rate"]))
    return F.coalesce(raw.try_cast(RATE), dec("0.00", 5, 2))


def effective_settings(settings: DataFrame) -> DataFrame:
    """Settings as the billing jobs see them: every stored key, plus tax_rate and invoice_prefix
    when absent; those two take their defaults when missing or NULL (an empty string is a
    value). is_default tells whether a default was used."""
    spark = settings.sparkSession
    defaults = spark.createDataFrame(list(SETTING_DEFAULTS.items()), "setting_key string, default_value string")
    joined = settings.select("setting_key", "setting_value").join(F.broadcast(defaults), "setting_key", "full")
    used = F.col("setting_value").isNull() & F.col("default_value").isNotNull()
    return joined.select(
        "setting_key",
        F.when(used, F.col("default_value")).otherwise(F.col("setting_value")).alias("setting_value"),
        used.alias("is_default"),
    )


# --- pricing --------------------------------------------------------------------------------


def _catalog_by_name(catalog: DataFrame) -> DataFrame:
    """One base price per exact package name (the lowest package_id wins if a name repeats)."""
    return catalog.groupBy("package_name").agg(F.min_by("base_price", "package_id").alias("base_price"))


def _base_price(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    priced = rows.join(_catalog_by_name(catalog), "package_name", "left")
    return priced.withColumn("_base", F.coalesce(F.col("base_price"), dec(UNKNOWN_PACKAGE_BASE_PRICE)))


def _per_week_price(base: Column, days: Column) -> Column:
    """base * max(days, 7) / 7, multiplied before dividing, rounded to cents."""
    return F.round(base * F.greatest(days, F.lit(MIN_PRICED_DAYS)) / F.lit(MIN_PRICED_DAYS), 2).cast(MONEY)


def price_bookings(bk: DataFrame, catalog: DataFrame) -> DataFrame:
    """Server-side price of every booking: the catalog base price of the exactly equal package
    name (1000.00 when none), scaled by the absolute trip length with a 7-day minimum."""
    rows = _base_price(bk, catalog)
    days = F.abs(F.datediff(F.col("to_date"), F.col("from_date")))
    return rows.select("booking_id", days.alias("duration_days"), _per_week_price(F.col("_base"), days).alias("package_price"))


def quote_bookings(bk: DataFrame, catalog: DataFrame) -> DataFrame:
    """The booking form's estimate: like price_bookings but with the signed trip length, so a
    reversed trip falls back to the 7-day minimum. No quote without a package name or dates."""
    rows = _base_price(bk, catalog)
    days = F.datediff(F.col("to_date"), F.col("from_date"))
    quotable = (
        F.col("package_name").isNotNull() & (F.col("package_name") != "") & F.col("from_date").isNotNull() & F.col("to_date").isNotNull()
    )
    return rows.select(
        "booking_id",
        F.when(quotable, days).alias("duration_days"),
        F.when(quotable, _per_week_price(F.col("_base"), days)).alias("estimated_price"),
    )


def quote_mismatches(bk: DataFrame, catalog: DataFrame) -> DataFrame:
    """Bookings whose form quote differs from the server price (trips reversed by more than
    seven days), with both amounts, for billing review. Both prices come from one catalog
    join."""
    rows = _base_price(bk, catalog)
    signed = F.datediff(F.col("to_date"), F.col("from_date"))
    price = _per_week_price(F.col("_base"), F.abs(signed))
    quote = _per_week_price(F.col("_base"), signed)
    out = rows.select(
        "booking_id",
        "package_name",
        signed.alias("duration_days"),
        price.alias("package_price"),
        quote.alias("estimated_price"),
    )
    return out.where(F.col("package_price") != F.col("estimated_price"))


def invoice_totals(inv: DataFrame) -> DataFrame:
    """Each invoice's tax amount (price * tax / 100) and recomputed total
    (price + tax amount - discount, rounded to cents); NULL tax or discount count as 0."""
    return inv.select(
        "invoice_id",
        tax_amount(F.col("package_price"), F.col("tax")).alias("tax_amount"),
        computed_total(F.col("package_price"), F.col("tax"), F.col("discount")).alias("computed_total"),
    )


def total_mismatches(inv: DataFrame) -> DataFrame:
    """Invoices whose stored total differs from the recomputed one, with the difference."""
    rows = inv.select(
        "invoice_id",
        "invoice_number",
        "total_amount",
        computed_total(F.col("package_price"), F.col("tax"), F.col("discount")).alias("computed_total"),
    )
    return rows.where(F.col("total_amount") != F.col("computed_total")).withColumn(
        "difference", (F.col("total_amount") - F.col("computed_total")).cast("decimal(13,2)")
    )


# --- names and package ids ------------------------------------------------------------------


def billing_customer_name(email: Column) -> Column:
    """Name derived from an email by server-side billing: the part before '@', with '.', '-'
    and '_' turned into spaces and each word's first letter a-z capitalised."""
    return ucwords_ascii(F.translate(email_local_part(email), ".-_", "   "))


def form_customer_name(email: Column) -> Column:
    """Name the manual invoice form proposes: the part before '@', with '.' and '-' (not '_')
    turned into spaces and only the very first character upper-cased."""
    return ucfirst(F.translate(email_local_part(email), ".-", "  "))


def derive_customer_names(bk: DataFrame) -> DataFrame:
    """booking_id and the billing display name derived from its email."""
    return bk.select("booking_id", billing_customer_name(F.col("user_email")).alias("customer_name"))


def package_id_from_name(name: Column) -> Column:
    """The booking form's keyword rule: the first case-sensitive keyword the name contains
    gives the id; no keyword gives the 'other' id."""
    expr = None
    for keyword, pid in PACKAGE_KEYWORDS:
        hit = F.coalesce(name.contains(keyword), F.lit(False))
        expr = F.when(hit, F.lit(pid)) if expr is None else expr.when(hit, F.lit(pid))
    return expr.otherwise(F.lit(OTHER_PACKAGE_ID))


def assign_package_ids(bk: DataFrame) -> DataFrame:
    """booking_id, stored package_id, the id the keyword rule implies and whether they agree."""
    derived = package_id_from_name(F.col("package_name"))
    return bk.select("booking_id", "package_id", derived.alias("derived_package_id"), (derived == F.col("package_id")).alias("matches"))


# --- drafts, billing run and statements -----------------------------------------------------


def draft_invoices(bk: DataFrame, settings: DataFrame, as_of: DateLike = None) -> DataFrame:
    """Manual invoice drafts for every confirmed booking (invoiced or not): flat price 1000.00,
    the settings tax rate, no discount, dated as_of and pending."""
    day = resolve_as_of(as_of)
    price = dec(DRAFT_PACKAGE_PRICE)
    tax = billing_tax_rate(settings)
    rows = bk.where(F.col("status") == "confirmed")
    return rows.select(
        "booking_id",
        form_customer_name(F.col("user_email")).alias("customer_name"),
        F.col("user_email").alias("customer_email"),
        "package_name",
        price.alias("package_price"),
        tax.alias("tax"),
        dec("0.00", 5, 2).alias("discount"),
        computed_total(price, tax, dec("0.00", 5, 2)).cast(MONEY).alias("total_amount"),
        date_lit(day).alias("invoice_date"),
        F.lit("pending").alias("payment_status"),
    )


def numbering_base(inv: DataFrame, start: str = "safe") -> DataFrame:
    """One row: the largest invoice_id and the number N new invoice numbers continue from.

    With ``start="safe"`` (the default) N is the greater of the row count and the largest
    trailing number in use, so a number is never reused after a delete. ``start="count"`` uses
    the row count alone; after a delete that can hand out a number already in use, which the
    integrity report then lists as a duplicate."""
    count = F.count(F.lit(1)).cast("decimal(38,0)")
    if start == "count":
        base = count
    elif start == "safe":
        highest = F.max(trailing_number(F.col("invoice_number")))
        base = F.greatest(count, F.coalesce(highest, F.lit(0).cast("decimal(38,0)")))
    else:
        raise ValueError(f"unknown numbering start {start!r}; expected 'safe' or 'count'")
    return inv.agg(
        F.coalesce(F.max("invoice_id"), F.lit(0).cast("bigint")).alias("max_invoice_id"),
        base.alias("number_base"),
    )


def billing_run(
    bk: DataFrame,
    inv: DataFrame,
    catalog: DataFrame,
    settings: DataFrame,
    as_of: DateLike = None,
    now: TimestampLike = None,
) -> DataFrame:
    """New invoice rows for every confirmed booking that no invoice references yet.

    Rank r follows booking_id; invoice_id = largest existing id + r and the number is the
    settings prefix followed by N + r. The price follows price_bookings, the name
    derive_customer_names, the total invoice_totals. Appending the result and running again
    yields nothing."""
    day, ts = resolve_as_of(as_of), resolve_now(now)
    base = numbering_base(inv)
    max_id = base.select("max_invoice_id").scalar()
    n0 = base.select("number_base").scalar()
    eligible = invoiceable_bookings(bk, inv)
    priced = _base_price(eligible, catalog).withColumn(
        "package_price", _per_week_price(F.col("_base"), F.abs(F.datediff(F.col("to_date"), F.col("from_date"))))
    )
    ranked = number_rows(materialize(priced, "billable-bookings"), ["booking_id"], "_r")
    tax = billing_tax_rate(settings)
    return ranked.select(
        (max_id + F.col("_r")).cast("bigint").alias("invoice_id"),
        format_number_code(invoice_prefix(settings), n0 + F.col("_r")).alias("invoice_number"),
        "booking_id",
        date_lit(day).alias("invoice_date"),
        billing_customer_name(F.col("user_email")).alias("customer_name"),
        F.col("user_email").alias("customer_email"),
        "package_name",
        "package_price",
        tax.alias("tax"),
        dec("0.00", 5, 2).alias("discount"),
        computed_total(F.col("package_price"), tax, dec("0.00", 5, 2)).cast(MONEY).alias("total_amount"),
        F.lit("pending").alias("payment_status"),
        ts_lit(ts).alias("created_at"),
    )


def actor_name(users: DataFrame, actor_id: int | None) -> Column:
    """Username of the acting account, or 'System' when there is none or it is unknown."""
    if actor_id is None:
        return F.lit(SYSTEM_ACTOR)
    name = users.where(F.col("user_id") == F.lit(actor_id).cast("bigint")).agg(F.min("username")).scalar()
    return F.coalesce(name, F.lit(SYSTEM_ACTOR))


def billing_run_audit(new_invoices: DataFrame, log: DataFrame, users: DataFrame, actor_id: int | None = None, now: TimestampLike = None) -> DataFrame:
    """One 'invoice_from_booking' audit event per invoice of a billing run, numbered after the
    largest existing log_id in the run's booking_id order, which its consecutive invoice ids hold."""
    ts = resolve_now(now)
    max_log = log.agg(F.coalesce(F.max("log_id"), F.lit(0).cast("bigint"))).scalar()
    first = new_invoices.agg(F.min("invoice_id")).scalar()
    return new_invoices.select(
        (max_log + F.col("invoice_id") - first + 1).cast("bigint").alias("log_id"),
        F.lit(actor_id).cast("bigint").alias("user_id"),
        F.lit("invoice_from_booking").alias("action"),
        F.format_string("Invoice %s created from booking #%d", F.col("invoice_number"), F.col("booking_id")).alias("action_details"),
        actor_name(users, actor_id).alias("performed_by"),
        ts_lit(ts).alias("performed_at"),
    )


def invoice_statements(inv: DataFrame, bk: DataFrame) -> DataFrame:
    """One printable statement row per invoice: long invoice date, capitalised status,
    bill-to, travel dates of a linked booking, subtotal, tax rate and amount, the discount
    when above 0, and the stored total (never recomputed)."""
    rows = with_travel_dates(inv, bk)
    rate = F.coalesce(F.col("tax"), dec("0.00", 5, 2))
    return rows.select(
        "invoice_id",
        "invoice_number",
        long_date(F.col("invoice_date")).alias("date_label"),
        F.coalesce(ucfirst(F.col("payment_status")), F.lit("")).alias("status_label"),
        F.col("customer_name").alias("bill_to_name"),
        F.col("customer_email").alias("bill_to_email"),
        short_date(F.col("from_date")).alias("travel_from"),
        short_date(F.col("to_date")).alias("travel_to"),
        "package_name",
        F.col("package_price").alias("subtotal"),
        rate.cast(RATE).alias("tax_rate"),
        F.round(F.col("package_price") * rate / F.lit(100), 2).cast("decimal(12,2)").alias("tax_amount"),
        F.when(F.col("discount") > 0, F.col("discount")).alias("discount"),
        F.col("total_amount").alias("total"),
    )


def invoice_documents(inv: DataFrame, bk: DataFrame, settings: DataFrame) -> DataFrame:
    """Every invoice as the customer gets it printed: the company's details from settings, the statement's
    labels, travel dates, amounts as text and the closing lines. A missing address or phone takes its
    default; a missing company name or email leaves out the line that needs it."""
    company = {
        "company_name": setting_value(settings, "company_name"),
        "company_address": F.coalesce(setting_value(settings, "company_address"), F.lit(DEFAULT_COMPANY_ADDRESS)),
        "company_phone": F.coalesce(setting_value(settings, "company_phone"), F.lit(DEFAULT_COMPANY_PHONE)),
        "company_email": setting_value(settings, "company_email"),
    }
    rate = F.coalesce(F.col("tax"), dec("0.00", 5, 2))
    return with_travel_dates(inv, bk).select(
        "invoice_id",
        *[value.alias(name) for name, value in company.items()],
        "invoice_number",
        long_date(F.col("invoice_date")).alias("date_label"),
        F.coalesce(ucfirst(F.col("payment_status")), F.lit("")).alias("status_label"),
        "customer_name",
        "customer_email",
        F.concat(short_date(F.col("from_date")), F.lit(" - "), short_date(F.col("to_date"))).alias("travel_dates"),
        "package_name",
        money_text(F.col("package_price")).alias("subtotal"),
        F.concat(F.lit("Tax ("), rate.cast(RATE).cast("string"), F.lit("%)")).alias("tax_label"),
        money_text(F.col("package_price") * rate / F.lit(100)).alias("tax_amount"),
        F.when(F.col("discount") > 0, F.concat(F.lit("-"), money_text(F.col("discount")))).alias("discount"),
        money_text(F.col("total_amount")).alias("total"),
        F.concat(F.lit("Thank you for choosing "), company["company_name"], F.lit("!")).alias("thanks_line"),
        F.concat(F.lit("For questions, contact us at "), company["company_email"]).alias("contact_line"),
    )
