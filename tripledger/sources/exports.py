"""Sinks: report CSV exports, chart payloads as JSON, and listing exports as JSON lines.

Exports write to a folder the caller names. Report CSVs are at most a few dozen rows, so they
are gathered into one task and renamed to a single file; listing exports stay distributed (one
part file per task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.functions.money import money_text
from tripledger.functions.text import ucfirst


def write_single_csv(df: DataFrame, folder: str, file_name: str) -> str:
    """Write a small result as one CSV file with a header row at folder/file_name.

    Spark writes a folder of part files, so the rows are written to a staging folder made
    here, the single part file is moved to its final name, and the staging folder (created by
    this call) is removed."""
    spark = df.sparkSession
    staging = f"{folder.rstrip('/')}/_staging_{file_name}"
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.coalesce(1).write.mode("error").options(**options).csv(staging)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path_cls = jvm.org.apache.hadoop.fs.Path
    stage_path = path_cls(staging)
    fs = stage_path.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(stage_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part file in {staging}, found {len(parts)}")
    target = path_cls(f"{folder.rstrip('/')}/{file_name}")
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not move the CSV to {target}")
    fs.delete(stage_path, True)
    return target.toString()


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    return spark.read.schema(schema).options(header=True, escape='"', multiLine=True).csv(path)


def financial_csv_rows(summary: DataFrame) -> DataFrame:
    """The financial summary as five Metric/Value text rows, in report order. Money prints as
    '$1,234.50'; the average is paid revenue over all invoices, exact and rounded to cents."""
    avg = F.coalesce(F.try_divide(F.col("total_revenue"), F.col("total_invoices").cast("decimal(20,0)")), F.lit(0).cast("decimal(20,2)"))
    return summary.select(
        F.inline(
            F.array(
                F.struct(F.lit("Total Revenue").alias("Metric"), money_text(F.col("total_revenue")).alias("Value")),
                F.struct(F.lit("Total Invoices").alias("Metric"), F.col("total_invoices").cast("string").alias("Value")),
                F.struct(F.lit("Paid Invoices").alias("Metric"), F.col("paid_invoices").cast("string").alias("Value")),
                F.struct(F.lit("Pending Invoices").alias("Metric"), F.col("pending_invoices").cast("string").alias("Value")),
                F.struct(F.lit("Average Invoice Value").alias("Metric"), money_text(avg).alias("Value")),
            )
        )
    )


def status_csv_rows(distribution: DataFrame) -> DataFrame:
    """status_distribution as Status (capitalised), Count, Total Amount."""
    return distribution.select(
        F.coalesce(ucfirst(F.col("payment_status")), F.lit("")).alias("Status"),
        F.col("count").cast("string").alias("Count"),
        money_text(F.col("total_amount")).alias("Total Amount"),
    )


def customers_csv_rows(top: DataFrame) -> DataFrame:
    """top_customers as Customer, Email, Invoices, Total Spent, Avg Invoice."""
    return top.select(
        F.col("customer_name").alias("Customer"),
        F.col("customer_email").alias("Email"),
        F.col("invoice_count").cast("string").alias("Invoices"),
        money_text(F.col("total_spent")).alias("Total Spent"),
        money_text(F.col("total_spent") / F.col("invoice_count")).alias("Avg Invoice"),
    )


def packages_csv_rows(performance: DataFrame) -> DataFrame:
    """package_performance as Package, Bookings, Total Revenue, Avg Revenue."""
    return performance.select(
        F.col("package_name").alias("Package"),
        F.col("bookings_count").cast("string").alias("Bookings"),
        money_text(F.col("total_revenue")).alias("Total Revenue"),
        money_text(F.col("total_revenue") / F.col("bookings_count")).alias("Avg Revenue"),
    )


def chart_series(series: DataFrame, label: Column, value: Column, order: list[Column], chart: str) -> DataFrame:
    """Fold a small, bounded series (a top-k list, the statuses, the months of a range) into one
    row: chart, labels and data_values as aligned arrays in the given order. An empty series
    gives two empty arrays."""
    keyed = series.select(F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], label.alias("label"), value.cast("double").alias("value")).alias("p"))
    folded = keyed.agg(F.array_sort(F.collect_list("p")).alias("ps"))
    return folded.select(
        F.lit(chart).alias("chart"),
        F.transform("ps", lambda p: p.getField("label")).alias("labels"),
        F.transform("ps", lambda p: p.getField("value")).alias("data_values"),
    )


PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("chart", T.StringType()),
        T.StructField("labels", T.ArrayType(T.StringType())),
        T.StructField("data", T.ArrayType(T.DoubleType())),
    ]
)


def write_chart_payloads(payloads: DataFrame, folder: str) -> DataFrame:
    """Write each chart as one JSON object {chart, labels, data} per line and return what was
    written, read back with a fixed schema."""
    payloads.select("chart", "labels", F.col("data_values").alias("data")).coalesce(1).write.mode("error").json(folder)
    back = payloads.sparkSession.read.schema(PAYLOAD_SCHEMA).json(folder)
    return back.select("chart", "labels", F.col("data").alias("data_values"))


def export_json(df: DataFrame, folder: str) -> DataFrame:
    """Write rows as JSON lines, NULL fields written out as null, and return them read back with
    the same schema."""
    opts = {"dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    df.write.mode("error").option("ignoreNullFields", False).options(**opts).json(folder)
    return df.sparkSession.read.schema(df.schema).options(**opts).json(folder)
