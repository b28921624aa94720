"""The key that joins invoices to their bookings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The column that holds the key in a stored invoice table, see store_linked_tables.
LINK = "booking_link"


def booking_link() -> Column:
    """An invoice's booking_id as a join key. Invoices without one get their own negative id: it matches
    no booking, and a common NULL can't send them all to one task."""
    return F.coalesce(F.col("booking_id"), -F.col("invoice_id"))
