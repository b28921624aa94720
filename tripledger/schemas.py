"""Declared schemas, column defaults and fixed vocabularies of the booking and billing tables.

Every table is read with one of these schemas, never an inferred one, so a file whose
columns or types drift fails loudly instead of loading half-right.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
RATE = T.DecimalType(5, 2)
SUM_MONEY = T.DecimalType(20, 2)

BOOKING = T.StructType(
    [
        T.StructField("booking_id", T.LongType(), False),
        T.StructField("user_email", T.StringType(), False),
        T.StructField("package_id", T.IntegerType(), False),
        T.StructField("package_name", T.StringType(), False),
        T.StructField("from_date", T.DateType(), False),
        T.StructField("to_date", T.DateType(), False),
        T.StructField("status", T.StringType(), True),
        T.StructField("created_at", T.TimestampNTZType(), False),
    ]
)

INVOICE = T.StructType(
    [
        T.StructField("invoice_id", T.LongType(), False),
        T.StructField("invoice_number", T.StringType(), False),
        T.StructField("booking_id", T.LongType(), True),
        T.StructField("invoice_date", T.DateType(), False),
        T.StructField("customer_name", T.StringType(), False),
        T.StructField("customer_email", T.StringType(), False),
        T.StructField("package_name", T.StringType(), False),
        T.StructField("package_price", MONEY, False),
        T.StructField("tax", RATE, True),
        T.StructField("discount", RATE, True),
        T.StructField("total_amount", MONEY, False),
        T.StructField("payment_status", T.StringType(), True),
        T.StructField("created_at", T.TimestampNTZType(), False),
    ]
)

INVOICE_ITEMS = T.StructType(
    [
        T.StructField("item_id", T.LongType(), False),
        T.StructField("invoice_id", T.LongType(), False),
        T.StructField("description", T.StringType(), False),
        T.StructField("quantity", T.IntegerType(), False),
        T.StructField("unit_price", MONEY, False),
        T.StructField("subtotal", MONEY, False),
    ]
)

SETTINGS = T.StructType(
    [
        T.StructField("setting_id", T.LongType(), False),
        T.StructField("setting_key", T.StringType(), False),
        T.StructField("setting_value", T.StringType(), True),
        T.StructField("updated_at", T.TimestampNTZType(), False),
    ]
)

SYSTEM_LOG = T.StructType(
    [
        T.StructField("log_id", T.LongType(), False),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("action", T.StringType(), False),
        T.StructField("action_details", T.StringType(), True),
        T.StructField("performed_by", T.StringType(), True),
        T.StructField("performed_at", T.TimestampNTZType(), False),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType(), False),
        T.StructField("username", T.StringType(), False),
        T.StructField("email", T.StringType(), False),
        T.StructField("role", T.StringType(), True),
        T.StructField("created_at", T.TimestampNTZType(), False),
    ]
)

PACKAGE_CATALOG = T.StructType(
    [
        T.StructField("package_id", T.IntegerType(), False),
        T.StructField("package_name", T.StringType(), False),
        T.StructField("base_price", MONEY, False),
    ]
)

BOOKING_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType(), False),
        T.StructField("seq", T.LongType(), False),
        T.StructField("op", T.StringType(), False),
        T.StructField("booking_id", T.LongType(), True),
        T.StructField("user_email", T.StringType(), True),
        T.StructField("package_id", T.StringType(), True),
        T.StructField("package_name", T.StringType(), True),
        T.StructField("from_date", T.StringType(), True),
        T.StructField("to_date", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("actor_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampNTZType(), False),
    ]
)

INVOICE_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType(), False),
        T.StructField("seq", T.LongType(), False),
        T.StructField("op", T.StringType(), False),
        T.StructField("invoice_id", T.LongType(), True),
        T.StructField("booking_id", T.StringType(), True),
        T.StructField("invoice_date", T.StringType(), True),
        T.StructField("customer_name", T.StringType(), True),
        T.StructField("customer_email", T.StringType(), True),
        T.StructField("package_name", T.StringType(), True),
        T.StructField("package_price", T.StringType(), True),
        T.StructField("tax", T.StringType(), True),
        T.StructField("discount", T.StringType(), True),
        T.StructField("total_amount", T.StringType(), True),
        T.StructField("payment_status", T.StringType(), True),
        T.StructField("actor_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampNTZType(), False),
    ]
)

SETTINGS_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType(), False),
        T.StructField("seq", T.LongType(), False),
        T.StructField("setting_key", T.StringType(), False),
        T.StructField("setting_value", T.StringType(), True),
        T.StructField("actor_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampNTZType(), False),
    ]
)

USER_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("seq", T.LongType(), False),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("username", T.StringType(), False),
        T.StructField("email", T.StringType(), False),
        T.StructField("role", T.StringType(), True),
        T.StructField("received_at", T.TimestampNTZType(), False),
    ]
)

TABLES: dict[str, T.StructType] = {
    "booking": BOOKING,
    "invoice": INVOICE,
    "invoice_items": INVOICE_ITEMS,
    "settings": SETTINGS,
    "system_log": SYSTEM_LOG,
    "users": USERS,
    "package_catalog": PACKAGE_CATALOG,
    "booking_changes": BOOKING_CHANGES,
    "invoice_changes": INVOICE_CHANGES,
    "settings_changes": SETTINGS_CHANGES,
    "user_requests": USER_REQUESTS,
}

# Primary key of each stored table.
PRIMARY_KEYS = {
    "booking": "booking_id",
    "invoice": "invoice_id",
    "invoice_items": "item_id",
    "users": "user_id",
    "settings": "setting_id",
    "system_log": "log_id",
}

# Columns whose values must be unique, compared case-insensitively without trailing spaces.
UNIQUE_KEYS = [
    ("invoice", "invoice_number"),
    ("users", "username"),
    ("users", "email"),
    ("settings", "setting_key"),
]

# (child table, child column, parent table, parent column); a NULL child value is valid.
FOREIGN_KEYS = [
    ("invoice", "booking_id", "booking", "booking_id"),
    ("invoice_items", "invoice_id", "invoice", "invoice_id"),
]

# Column defaults applied when a loader omits the column entirely.
DEFAULTS = {
    "booking": {"status": "pending"},
    "invoice": {"tax": 0, "discount": 0, "payment_status": "pending"},
    "invoice_items": {"quantity": 1},
    "users": {"role": "staff"},
}

BOOKING_STATUSES = ("pending", "confirmed", "cancelled")
PAYMENT_STATUSES = ("pending", "paid", "overdue")

# Settings keys the settings screens know about.
SETTING_KEYS = (
    "company_name",
    "company_address",
    "company_phone",
    "company_email",
    "currency",
    "tax_rate",
    "invoice_prefix",
    "smtp_host",
    "smtp_port",
    "smtp_username",
    "smtp_password",
    "email_from_name",
    "invoice_footer",
)

# Defaults that replace a missing or NULL setting value.
SETTING_DEFAULTS = {"tax_rate": "10", "invoice_prefix": "RTT-INV-"}

# Price of a package whose name matches no catalog entry.
UNKNOWN_PACKAGE_BASE_PRICE = "1000.00"
# Flat price a manual invoice draft starts from.
DRAFT_PACKAGE_PRICE = "1000.00"
# Minimum number of days a trip is priced for; catalog prices are per 7 days.
MIN_PRICED_DAYS = 7

# Keyword rule of the booking form: the first keyword contained in the package name gives the id.
PACKAGE_KEYWORDS = (
    ("Bali", 1),
    ("European", 2),
    ("Thailand", 3),
    ("Japan", 4),
    ("Australian", 5),
    ("Caribbean", 6),
    ("African", 7),
    ("USA", 8),
)
OTHER_PACKAGE_ID = 9

SYSTEM_ACTOR = "System"

# Default clock values used when a caller gives none.
DEFAULT_AS_OF = _dt.date(2025, 12, 31)
DEFAULT_NOW = _dt.datetime(2025, 12, 31, 12, 0, 0)
DEFAULT_RANGE_DAYS = 30
