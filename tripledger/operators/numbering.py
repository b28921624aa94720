"""Consecutive numbering of rows in a total order, without one task ever holding all rows.

Rows are range-sorted and saved with their position: the sort task's number in the high bits, the
row's place in that task in the low ones. Positions grow in the wanted order but have gaps. A number
is the count of rows in earlier tasks, a table of one row per task, plus the place in the own task.
The saved positions never change, so a task that runs again gives the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.session import materialize

# monotonically_increasing_id keeps a row's place in its task in this many low bits.
PLACE_BITS = 33
# Running sums take up to 2 ** BLOCK_BITS neighbouring rows of a sort task at a time.
BLOCK_BITS = 14


def in_order(df: DataFrame, order: list[str], position: str) -> DataFrame:
    """df's rows, saved, with column ``position``, which grows in the ascending order of ``order`` but
    has gaps. ``order`` must be unique over the rows. df is read twice, once for the range bounds."""
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(ranged.withColumn(position, F.monotonically_increasing_id()), "ordered-rows")


def _with_earlier(rows: DataFrame, position: str) -> DataFrame:
    """rows with ``_task``, the sort task of a position, and ``_earlier``, the rows in tasks before it."""
    tasked = rows.withColumn("_task", F.shiftright(position, PLACE_BITS))
    counts = tasked.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"))
    return tasked.join(F.broadcast(offsets), "_task")


def number_rows(df: DataFrame, order: list[str], out: str, start: Column | int = 0) -> DataFrame:
    """Add column ``out`` = start + 1, start + 2, ... in the ascending order of ``order``, which must
    be unique over the rows."""
    rows = _with_earlier(in_order(df, order, "_position"), "_position")
    place = F.col("_position").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return rows.select(*df.columns, (_column(start) + F.col("_earlier") + place + 1).cast("bigint").alias(out))


def number_positions(rows: DataFrame, position: str, out: str, start: Column | int = 0) -> DataFrame:
    """Number any part of the rows that ``in_order`` returned, in the order of their positions."""
    place = F.row_number().over(Window.partitionBy("_task").orderBy(position))
    numbered = _with_earlier(rows, position).withColumn("_place", place)
    return numbered.select(*rows.columns, (_column(start) + F.col("_earlier") + F.col("_place")).cast("bigint").alias(out))


def running_sums(rows: DataFrame, position: str, sums: dict[str, Column]) -> DataFrame:
    """Add to rows that ``in_order`` returned the running sums of ``sums``, by name, in the order of
    their positions and with the row's own value. Rows are added up in short blocks, so no task holds
    more than its share; a block goes on from the total of those before it, a table of one row per block."""
    blocks = rows.withColumn("_block", F.shiftright(position, BLOCK_BITS))
    totals = blocks.groupBy("_block").agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select("_block", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_earlier_{name}") for name in sums])
    upto = Window.partitionBy("_block").orderBy(position).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = blocks.select("*", *[F.sum(c).over(upto).alias(name) for name, c in sums.items()]).join(earlier, "_block")
    return summed.select(*rows.columns, *[(F.col(name) + F.col(f"_earlier_{name}")).alias(name) for name in sums])


def _column(value: Column | int) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def format_number_code(prefix: Column, n: Column) -> Column:
    """prefix followed by n in at least four digits, zero-padded and never truncated
    ('INV-0042', 'INV-10000')."""
    digits = n.cast("decimal(38,0)").cast("string")
    return F.concat(prefix, F.when(F.length(digits) < 4, F.lpad(digits, 4, "0")).otherwise(digits))


def trailing_number(c: Column) -> Column:
    """The run of digits that ends a code, as a number (NULL when it ends in no digit). A number of
    more than 38 digits fails the job: leaving it out could give out a number twice."""
    digits = F.regexp_extract(c, r"([0-9]+)$", 1)
    too_long = F.raise_error(F.concat(F.lit("a number of more than 38 digits ends the code "), c))
    return F.when(digits != "", F.coalesce(digits.try_cast("decimal(38,0)"), too_long.cast("decimal(38,0)")))
