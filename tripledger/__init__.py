"""Booking and billing analytics on Spark.

Reports, dashboard figures, listings, billing runs, validated batch changes with an audit trail,
integrity checks, exports and streaming feeds over booking, invoice and audit tables. Every
operator is a function from DataFrames to a lazy DataFrame built from Spark's own expressions.
"""

__version__ = "0.1.0"
