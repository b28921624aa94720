"""Report bundles, chart payloads and export jobs.

``report(kind, ...)`` returns every table, chart series and the CSV rows of one report page as
DataFrames. The range's invoices are read once and added up to the cells that all parts share; only
the list of the largest invoices reads them again. ``run_report_bundle`` writes all parts of a bundle
to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.dates import DateLike, resolve_as_of
from tripledger.operators import dashboard as D
from tripledger.operators import reports as R
from tripledger.operators.grouping import status_rank
from tripledger.operators.listings import list_invoices
from tripledger.session import materialize, new_output_dir
from tripledger.sources import exports as X
from tripledger.sources.tables import load_invoices as load_invoice_files
from tripledger.sources.tables import scan_table, table_path

# What the parts of each report are grouped by.
CELL_KEYS = {
    "financial_summary": ["payment_status", "invoice_date"],
    "invoice_analysis": ["payment_status", "invoice_date"],
    "customer_reports": ["customer_email", "customer_name"],
    "package_performance": ["package_name"],
}
REPORT_KINDS = tuple(CELL_KEYS)


def report(kind: str, inv: DataFrame, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> dict[str, DataFrame]:
    """All tables, chart series and CSV rows of one report kind over one report range."""
    if kind not in REPORT_KINDS:
        raise ValueError(f"unknown report kind {kind!r}; expected one of {REPORT_KINDS}")
    rng = (start, end, as_of)
    cells = materialize(R.range_totals(inv, CELL_KEYS[kind], *rng), "report-cells")
    if kind == "financial_summary":
        summary = R.financial_summary(cells, *rng)
        return {
            "summary": summary,
            "revenue_by_status": R.revenue_by_status(cells, *rng),
            "monthly_trend": R.monthly_trend(cells, *rng),
            "status_revenue_series": R.status_revenue_series(cells, *rng),
            "revenue_trend_series": R.revenue_trend_series(cells, *rng),
            "csv": X.financial_csv_rows(summary),
        }
    if kind == "invoice_analysis":
        dist = R.status_distribution(cells, *rng)
        return {
            "status_distribution": dist,
            "top_invoices": R.top_invoices(inv, *rng),
            "invoice_age": R.invoice_age(cells, *rng),
            "status_count_series": R.status_count_series(cells, *rng),
            "csv": X.status_csv_rows(dist),
        }
    if kind == "customer_reports":
        top = R.top_customers(cells, *rng)
        return {
            "top_customers": top,
            "new_customers": R.new_customers(cells, *rng),
            "customer_spend_series": R.customer_spend_series(cells, *rng),
            "csv": X.customers_csv_rows(top),
        }
    perf = R.package_performance(cells, *rng)
    return {
        "package_performance": perf,
        "package_trend": R.package_trend(cells, *rng),
        "package_revenue_series": R.package_revenue_series(cells, *rng),
        "csv": X.packages_csv_rows(perf),
    }


def dashboard_page(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """The whole dashboard as one row."""
    return D.dashboard_page(scan_table(spark, base, "invoice"), scan_table(spark, base, "booking"), as_of)


def chart_payloads(inv: DataFrame, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """The five report charts as aligned label and value arrays, one row per chart."""
    rng = (start, end, as_of)
    # One pass gives the three charts by status and month.
    cells = R.report_range(inv, *rng).groupBy("payment_status", F.trunc("invoice_date", "month").alias("m")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amt"), F.min("invoice_date").alias("first_date")
    )
    cells = materialize(cells, "status-months")
    by_status = cells.groupBy("payment_status").agg(F.sum("n").alias("n"), F.sum("amt").alias("amt"))
    status_label = F.coalesce(F.concat(F.upper(F.substring("payment_status", 1, 1)), F.substr(F.col("payment_status"), F.lit(2))), F.lit(""))
    status_order = [status_rank("payment_status"), F.col("payment_status")]
    trend = cells.where(F.col("payment_status") == "paid").select("m", F.col("amt").alias("revenue"), "first_date")
    customers = R.customer_spend_series(inv, *rng)
    packages = R.package_revenue_series(inv, *rng)
    parts = [
        X.chart_series(by_status, status_label, F.col("amt"), status_order, "status_revenue"),
        X.chart_series(trend, F.date_format("m", "MMM yyyy"), F.col("revenue"), [F.col("first_date"), F.col("m")], "revenue_trend"),
        X.chart_series(by_status, status_label, F.col("n"), status_order, "status_count"),
        X.chart_series(
            customers, F.col("customer_name"), F.col("total_spent"), [-F.col("total_spent"), F.col("email_key"), F.col("name_key")], "customer_spend"
        ),
        X.chart_series(packages, F.col("package_name"), F.col("total_revenue"), [-F.col("total_revenue"), F.col("package_key")], "package_revenue"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_chart_payloads(spark: SparkSession, base: str, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """Write the report charts as JSON objects to a new folder and return them read back."""
    payloads = chart_payloads(scan_table(spark, base, "invoice"), start, end, as_of)
    return X.write_chart_payloads(payloads, new_output_dir(spark, "charts"))


def financial_report_csv(spark: SparkSession, base: str, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """Export the financial summary as reports_<as_of>.csv in a new folder and return the
    Metric/Value rows read back from that file."""
    day = resolve_as_of(as_of)
    rows = X.financial_csv_rows(R.financial_summary(scan_table(spark, base, "invoice"), start, end, as_of))
    path = X.write_single_csv(rows, new_output_dir(spark, "report-csv"), f"reports_{day.isoformat()}.csv")
    return X.read_csv(spark, path, "Metric string, Value string")


def _report_csv(spark: SparkSession, base: str, kind: str, start: DateLike, end: DateLike, as_of: DateLike) -> DataFrame:
    rows = report(kind, scan_table(spark, base, "invoice"), start, end, as_of)["csv"]
    path = X.write_single_csv(rows, new_output_dir(spark, "report-csv"), f"reports_{resolve_as_of(as_of).isoformat()}.csv")
    return X.read_csv(spark, path, rows.schema)


def invoice_report_csv(spark: SparkSession, base: str, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """Export the invoice analysis as reports_<as_of>.csv (Status, Count, Total Amount) and return its rows."""
    return _report_csv(spark, base, "invoice_analysis", start, end, as_of)


def customer_report_csv(spark: SparkSession, base: str, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """Export the top customers as reports_<as_of>.csv (name, email, invoices, amounts) and return its rows."""
    return _report_csv(spark, base, "customer_reports", start, end, as_of)


def package_report_csv(spark: SparkSession, base: str, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> DataFrame:
    """Export the package performance as reports_<as_of>.csv (name, bookings, amounts) and return its rows."""
    return _report_csv(spark, base, "package_performance", start, end, as_of)


def export_invoice_listing_json(spark: SparkSession, base: str, **filters) -> DataFrame:
    """Export the filtered invoice listing as JSON lines and return the rows read back."""
    listing = list_invoices(scan_table(spark, base, "invoice"), scan_table(spark, base, "booking"), **filters)
    return X.export_json(listing, new_output_dir(spark, "invoice-listing"))


def load_invoices(spark: SparkSession, base: str) -> DataFrame:
    """Load the invoice files into a new table partitioned by invoice month; returns it."""
    return load_invoice_files(spark, table_path(base, "invoice"), new_output_dir(spark, "invoice-by-month"))


def run_report_bundle(
    spark: SparkSession, base: str, kind: str = "financial_summary", start: DateLike = None, end: DateLike = None, as_of: DateLike = None
) -> DataFrame:
    """Run one report kind and deliver all its parts together in a new folder: each table and
    series as Parquet and the export as reports_<as_of>.csv. Returns one row per delivered
    part with its path and row count (counted from what was written)."""
    day = resolve_as_of(as_of)
    out = new_output_dir(spark, f"report-{kind}")
    parts = report(kind, scan_table(spark, base, "invoice"), start, end, as_of)
    delivered = []
    for name, df in parts.items():
        if name == "csv":
            path = X.write_single_csv(df, out, f"reports_{day.isoformat()}.csv")
            n = X.read_csv(spark, path, df.schema).count()
        else:
            path = f"{out}/{name}.parquet"
            df.write.parquet(path)
            n = spark.read.parquet(path).count()
        delivered.append((kind, name, path, n))
    return spark.createDataFrame(delivered, "kind string, part string, path string, row_count bigint")


FINANCIAL_REPORT_CSV_SQL = """
WITH s AS (
  SELECT COALESCE(SUM(total_amount) FILTER (WHERE payment_status = 'paid'), 0) AS rev, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE payment_status = 'paid') AS p, COUNT(*) FILTER (WHERE payment_status = 'pending') AS q
  FROM invoice WHERE invoice_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'),
c AS (SELECT *, CAST(round(rev * 100) AS BIGINT) AS cents,
             CASE WHEN n = 0 THEN 0 ELSE (2 * CAST(round(abs(rev) * 100) AS BIGINT) + n) // (2 * n) * sign(rev) END AS avg_cents
      FROM s)
SELECT 'Total Revenue' AS Metric,
       '$' || CASE WHEN cents < 0 THEN '-' ELSE '' END || format('{:,}', abs(cents) // 100) || '.' || lpad(CAST(abs(cents) % 100 AS VARCHAR), 2, '0') AS Value FROM c
UNION ALL SELECT 'Total Invoices', CAST(n AS VARCHAR) FROM c
UNION ALL SELECT 'Paid Invoices', CAST(p AS VARCHAR) FROM c
UNION ALL SELECT 'Pending Invoices', CAST(q AS VARCHAR) FROM c
UNION ALL SELECT 'Average Invoice Value',
       '$' || CASE WHEN avg_cents < 0 THEN '-' ELSE '' END || format('{:,}', CAST(abs(avg_cents) AS BIGINT) // 100) || '.'
           || lpad(CAST(CAST(abs(avg_cents) AS BIGINT) % 100 AS VARCHAR), 2, '0') FROM c
"""

EXPORT_INVOICE_LISTING_JSON_SQL = """
SELECT i.*, b.from_date, b.to_date FROM invoice i LEFT JOIN booking b ON b.booking_id = i.booking_id
"""

LOAD_INVOICES_SQL = "SELECT *, strftime(invoice_date, '%Y-%m') AS invoice_month FROM invoice"

# The five report charts of the default range, each folded into aligned label and value lists.
REPORT_CHART_PAYLOADS_SQL = """
WITH r AS (SELECT * FROM invoice WHERE invoice_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'),
s AS (
  SELECT payment_status, COUNT(*) AS n, SUM(total_amount) AS amt,
         COALESCE(upper(substr(payment_status, 1, 1)) || substr(payment_status, 2), '') AS label,
         CASE WHEN payment_status IS NULL THEN 0 WHEN payment_status = 'pending' THEN 1
              WHEN payment_status = 'paid' THEN 2 WHEN payment_status = 'overdue' THEN 3 ELSE 4 END AS rk
  FROM r GROUP BY payment_status),
t AS (
  SELECT date_trunc('month', invoice_date) AS m, SUM(total_amount) AS rev, MIN(invoice_date) AS fd
  FROM r WHERE payment_status = 'paid' GROUP BY 1),
c AS (
  SELECT lower(rtrim(customer_email)) AS ek, lower(rtrim(customer_name)) AS nk, MIN(customer_name) AS label,
         SUM(total_amount) AS total
  FROM r GROUP BY 1, 2 ORDER BY total DESC, ek, nk LIMIT 8),
p AS (
  SELECT lower(rtrim(package_name)) AS pk, MIN(package_name) AS label, SUM(total_amount) AS total
  FROM r GROUP BY 1 ORDER BY total DESC, pk LIMIT 8)
SELECT 'status_revenue' AS chart,
       COALESCE(list(label ORDER BY rk, payment_status), CAST([] AS VARCHAR[])) AS labels,
       COALESCE(list(CAST(amt AS DOUBLE) ORDER BY rk, payment_status), CAST([] AS DOUBLE[])) AS data_values FROM s
UNION ALL
SELECT 'revenue_trend', COALESCE(list(strftime(m, '%b %Y') ORDER BY fd, m), CAST([] AS VARCHAR[])),
       COALESCE(list(CAST(rev AS DOUBLE) ORDER BY fd, m), CAST([] AS DOUBLE[])) FROM t
UNION ALL
SELECT 'status_count', COALESCE(list(label ORDER BY rk, payment_status), CAST([] AS VARCHAR[])),
       COALESCE(list(CAST(n AS DOUBLE) ORDER BY rk, payment_status), CAST([] AS DOUBLE[])) FROM s
UNION ALL
SELECT 'customer_spend', COALESCE(list(label ORDER BY total DESC, ek, nk), CAST([] AS VARCHAR[])),
       COALESCE(list(CAST(total AS DOUBLE) ORDER BY total DESC, ek, nk), CAST([] AS DOUBLE[])) FROM c
UNION ALL
SELECT 'package_revenue', COALESCE(list(label ORDER BY total DESC, pk), CAST([] AS VARCHAR[])),
       COALESCE(list(CAST(total AS DOUBLE) ORDER BY total DESC, pk), CAST([] AS DOUBLE[])) FROM p
"""
