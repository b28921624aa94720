"""Approximate distinct customer counts for dashboards over very large invoice tables.

HyperLogLog sketches keep a buffer of bounded size per group, so only small sketches are shuffled
whatever the number of customers. With 2^13 registers the standard error is about 1%, well inside a 5%
tolerance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.dates import month_start, month_text
from tripledger.functions.text import text_key

REGISTERS_LOG2 = 13


def _customers(registers_log2: int) -> Column:
    sketch = F.hll_sketch_agg(text_key(F.col("customer_email")), F.lit(registers_log2))
    return F.hll_sketch_estimate(sketch).cast("double").alias("customers_estimate")


def approx_new_customers(inv: DataFrame, registers_log2: int = REGISTERS_LOG2) -> DataFrame:
    """Estimated distinct customer emails (case-insensitive, trailing spaces ignored) per
    calendar month of invoice_date, all time and all statuses."""
    agg = inv.groupBy(month_start(F.col("invoice_date")).alias("m")).agg(_customers(registers_log2))
    return agg.orderBy("m").select(month_text(F.col("m")).alias("month"), "customers_estimate")


def approx_package_customers(inv: DataFrame, registers_log2: int = REGISTERS_LOG2) -> DataFrame:
    """Estimated distinct customer emails per package key, all time and all statuses."""
    agg = inv.groupBy(text_key(F.col("package_name")).alias("package_key")).agg(_customers(registers_log2))
    return agg.orderBy("package_key")
