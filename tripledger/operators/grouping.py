"""Helpers for grouping on normalised text keys and for the report orderings.

Text keys compare case-insensitively and ignore trailing spaces, but a report still shows one
stored spelling per group. Picking a string per group (``min``/``any_value``) has no
fixed-width aggregation buffer and turns a hash aggregate into a sort aggregate, so the
spelling is picked from a much smaller input: the distinct raw spellings, found first with a
hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def status_rank(c: Column | str) -> Column:
    """Sort rank of a payment status: NULL, pending, paid, overdue, then anything else."""
    col = F.col(c) if isinstance(c, str) else c
    return (
        F.when(col.isNull(), 0)
        .when(col == "pending", 1)
        .when(col == "paid", 2)
        .when(col == "overdue", 3)
        .otherwise(4)
    )


def top_groups(
    rows: DataFrame,
    keys: dict[str, Column],
    raws: list[str],
    measures: dict[str, Column],
    order: list[Column],
    k: int,
) -> DataFrame:
    """The k groups of text keys that come first in ``order``, with their measures and one
    stored spelling per raw column.

    Rows are read once: they are aggregated per distinct (keys, raw spellings) with a hash aggregate,
    and those partial rows are folded per group."""
    partial_exprs = [m.alias(f"_p_{n}") for n, m in measures.items()]
    per_raw = rows.groupBy(*[c.alias(n) for n, c in keys.items()], *raws).agg(*partial_exprs)
    totals = per_raw.groupBy(*keys).agg(*[F.sum(f"_p_{n}").alias(n) for n in measures], *[F.min(r).alias(r) for r in raws])
    return totals.orderBy(*order).limit(k)
