"""Reading and loading the stored tables.

A table lives at ``<base>/<name>.parquet`` (a file or a folder of part files). Every read
uses the declared schema, so Parquet column pruning and filter pushdown apply and no schema
is ever inferred.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.functions.dates import month_text
from tripledger.functions.links import LINK, booking_link
from tripledger.schemas import DEFAULTS, TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one stored table with its fixed schema."""
    schema = TABLES[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(table_path(base, name))
    return spark.read.schema(schema).format(fmt).load(f"{base.rstrip('/')}/{name}.{fmt}")


def scan_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table from a live relational database in parallel slices of its integer key,
    then conform it to the declared schema."""
    df = spark.read.jdbc(
        url,
        name,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLES[name].fields])


def check_file_schema(spark: SparkSession, path: str, expected: T.StructType) -> None:
    """Fail unless every file at path carries exactly the expected column names and types.
    Only file footers are read, some files at a time."""
    want = {(f.name, f.dataType.simpleString()) for f in expected.fields}

    def check(file: str) -> None:
        got = {(f.name, f.dataType.simpleString()) for f in spark.read.parquet(file).schema.fields}
        if want != got:
            raise ValueError(
                f"{file}: columns do not match the declared schema; "
                f"missing {sorted(want - got)}, unexpected {sorted(got - want)}"
            )

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(check, spark.read.parquet(path).inputFiles()))


def conform(df: DataFrame, name: str, now: dt.datetime | None = None) -> DataFrame:
    """Cast rows to a table's declared types and fill omitted columns with their defaults.

    A column that is present keeps its values, explicit NULLs included; a value that does not
    convert becomes NULL instead of failing the job. An omitted column takes its declared
    default, or ``now`` for the creation and update times.
    """
    present = set(df.columns)
    defaults = DEFAULTS.get(name, {})
    cols = []
    for field in TABLES[name].fields:
        if field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        elif field.name in ("created_at", "updated_at") and now is not None:
            cols.append(F.lit(now).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(cols)


def load_table(df: DataFrame, name: str, target: str, now: dt.datetime | None = None, partition_by: list[str] | None = None) -> None:
    """Bulk-load rows into a table folder: conform them, then append as Parquet."""
    writer = conform(df, name, now).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def with_invoice_month(inv: DataFrame) -> DataFrame:
    """Add the partition column invoice_month (yyyy-MM of invoice_date)."""
    return inv.withColumn("invoice_month", month_text(F.col("invoice_date")))


def load_invoices(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load raw invoice files into a table partitioned by invoice month.

    The files are checked against the declared schema first, so a mismatch fails the job
    before anything is written. Dynamic partition overwrite makes a re-run replace the
    partitions it touches instead of adding duplicate rows. Rows are dealt out by month, and
    adaptive execution merges small months and splits large ones, so files get an even size
    and no task holds a whole month. Returns the loaded table.
    """
    check_file_schema(spark, source, TABLES["invoice"])
    rows = with_invoice_month(spark.read.schema(TABLES["invoice"]).parquet(source))
    (
        rows.hint("rebalance", "invoice_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("invoice_month")
        .parquet(target)
    )
    return read_invoice_table(spark, target)


def read_invoice_table(spark: SparkSession, path: str) -> DataFrame:
    """Read an invoice table written by load_invoices, with invoice_month as text."""
    schema = T.StructType(TABLES["invoice"].fields + [T.StructField("invoice_month", T.StringType(), True)])
    return spark.read.schema(schema).parquet(path)


def store_linked_tables(
    spark: SparkSession, bk: DataFrame, inv: DataFrame, folder: str, prefix: str, buckets: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Store bookings and invoices below ``folder`` in matching buckets, as the catalog's tables
    ``<prefix>_booking`` and ``<prefix>_invoice``, and return them.

    Listings and statements join them without moving a row. An invoice without a booking has a bucket
    of its own id, so such invoices spread evenly. All invoices of one booking share a bucket, which
    Spark doesn't split: where one booking holds a large part of them, join the plain tables instead.
    Choose ``buckets`` (by default the number of shuffle partitions) so that one fits a task."""
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    linked = inv.withColumn(LINK, booking_link())
    for name, rows, key in (("booking", bk, "booking_id"), ("invoice", linked, LINK)):
        writer = rows.repartition(n, key).write.bucketBy(n, key).sortBy(key)
        writer.option("path", f"{folder}/{name}").saveAsTable(f"{prefix}_{name}")
    return spark.table(f"{prefix}_booking"), spark.table(f"{prefix}_invoice")
