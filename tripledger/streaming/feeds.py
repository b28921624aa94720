"""Structured Streaming jobs: the audit feed, running activity counts, per-day invoice activity and
continuous booking change batches.

Every job reads its table as a stream of arriving Parquet files with the declared schema and
keeps its progress in a checkpoint folder, so a restart neither loses nor repeats input.
Aggregates keep their running values in the state store and publish each micro-batch's updated
rows into a folder named after the batch id; a re-run of a batch after a failure overwrites
its own folder, so the published result stays exactly-once. ``latest_rows`` reads the newest
published value of every key.

The jobs run with an available-now trigger (process what has arrived, then stop) so they can
be scheduled; pass ``trigger={"processingTime": "1 minute"}`` to keep one running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from tripledger.functions.dates import TimestampLike, feed_time
from tripledger.functions.money import sum0
from tripledger.operators import changes as C
from tripledger.operators.audit import activity_class, classify_activity, with_actor_names
from tripledger.schemas import BOOKING, BOOKING_CHANGES, INVOICE, SYSTEM_LOG

def read_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of Parquet files arriving under source, read with the declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(writer, trigger: dict | None) -> StreamingQuery:
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if not trigger or trigger.get("availableNow"):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _publish_batch(out: str):
    """foreachBatch sink: write the batch's rows to out/_batch=<id>, replacing that folder if
    the batch runs again after a failure."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/_batch={batch_id}")

    return write


def latest_rows(spark: SparkSession, out: str, keys: list[str], schema: str) -> DataFrame:
    """The newest published row of every key: the per-key maximum batch id (a hash aggregate),
    joined back."""
    rows = spark.read.schema(f"{schema}, _batch bigint").parquet(out)
    newest = rows.groupBy(*keys).agg(F.max("_batch").alias("_batch"))
    return rows.join(newest, keys + ["_batch"], "left_semi").drop("_batch")


# --- audit feed -----------------------------------------------------------------------------


def classified_feed(log: DataFrame, users: DataFrame) -> DataFrame:
    """Audit rows with feed class, details, time label, event day and the acting username."""
    named = with_actor_names(log, users)
    classes = classify_activity(named)
    return named.select("log_id", "performed_at", "performed_by_user").join(classes, "log_id").select(
        "log_id",
        F.to_date("performed_at").alias("event_day"),
        "activity_class",
        "details",
        "time_label",
        "performed_by_user",
    )


def start_audit_log_stream(
    spark: SparkSession, source: str, users: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Classify arriving audit events and append them to a table partitioned by event_day. The
    file sink's commit log makes the table exactly-once across restarts."""
    log = read_stream(spark, source, SYSTEM_LOG)
    named = with_actor_names(log, users)
    feed = named.select(
        "log_id",
        F.to_date("performed_at").alias("event_day"),
        activity_class(F.col("action")).alias("activity_class"),
        F.coalesce(F.col("action_details"), F.lit("No details")).alias("details"),
        feed_time(F.col("performed_at")).alias("time_label"),
        "performed_by_user",
    )
    writer = feed.writeStream.format("parquet").option("checkpointLocation", checkpoint).partitionBy("event_day").option("path", out)
    return _run(writer, trigger)


def read_audit_feed(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select("log_id", "event_day", "activity_class", "details", "time_label", "performed_by_user")


# --- running counts -------------------------------------------------------------------------


def start_activity_class_counts(
    spark: SparkSession, source: str, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running event counts per day and feed class. The state holds one count per (day, class),
    a few thousand keys however many events arrive, so no watermark is needed and a late row
    updates its own day's count no matter how late it is."""
    log = read_stream(spark, source, SYSTEM_LOG)
    counts = log.groupBy(F.to_date("performed_at").alias("event_day"), activity_class(F.col("action")).alias("activity_class")).agg(
        F.count(F.lit(1)).alias("events")
    )
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_publish_batch(out))
    return _run(writer, trigger)


def read_activity_class_counts(spark: SparkSession, out: str) -> DataFrame:
    return latest_rows(spark, out, ["event_day", "activity_class"], "event_day date, activity_class string, events bigint")


def start_invoice_activity(
    spark: SparkSession, source: str, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Per created day: invoices created and their paid revenue. The state holds one row per
    day, so every invoice counts whenever its file arrives; the checkpoint makes each arrived
    file count exactly once across restarts."""
    inv = read_stream(spark, source, INVOICE)
    per_day = inv.groupBy(F.to_date("created_at").alias("created_day")).agg(
        F.count(F.lit(1)).alias("invoices_created"),
        sum0(F.when(F.col("payment_status") == "paid", F.col("total_amount"))).alias("paid_revenue"),
    )
    writer = per_day.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_publish_batch(out))
    return _run(writer, trigger)


def read_invoice_activity(spark: SparkSession, out: str) -> DataFrame:
    return latest_rows(spark, out, ["created_day"], "created_day date, invoices_created bigint, paid_revenue decimal(20,2)")


# --- continuous booking changes -------------------------------------------------------------


def start_booking_change_stream(
    spark: SparkSession,
    source: str,
    booking_path: str,
    invoice_path: str,
    system_log_path: str,
    users: DataFrame,
    out: str,
    checkpoint: str,
    now: TimestampLike = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Apply each arriving batch of booking changes to the stored bookings, which stay as they are.

    Every micro-batch reads the stored tables anew, so a booking invoiced since the stream started is kept.
    It writes only what is new, to folders named after it: the bookings it touched (``_deleted``
    marks those that are gone), its decisions and its audit events. ``current_bookings`` puts the stored
    and the changed rows together; a periodic job can save its result as the next stored table and start
    over with new folders. A change that an earlier batch decided is skipped, ids continue after the
    highest one ever given out, and a batch that runs again after a failure replaces its own folders."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        stored = spark.read.schema(BOOKING).parquet(booking_path)
        invoice = spark.read.schema(INVOICE).parquet(invoice_path)
        changed, decisions, events = (_published(spark, out, kind, batch_id) for kind in (CHANGED, DECISIONS, EVENTS))
        bk = _latest_bookings(stored, changed)
        last_key = changed.agg(F.max("booking_id")).first()[0] or 0
        fresh = batch.join(decisions.select("change_id"), "change_id", "left_anti")
        decided = C.decide_booking_changes(bk, invoice, fresh, last_key)
        log = spark.read.schema(SYSTEM_LOG).parquet(system_log_path).select("log_id").unionByName(events.select("log_id"))
        _publish_batch(f"{out}/{CHANGED}")(C.changed_bookings(bk, decided, now), batch_id)
        _publish_batch(f"{out}/{EVENTS}")(C.booking_change_audit(decided, log, users, now), batch_id)
        _publish_batch(f"{out}/{DECISIONS}")(decided.select("change_id", "op", "booking_id", "reasons"), batch_id)

    changes = read_stream(spark, source, BOOKING_CHANGES)
    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _run(writer, trigger)


CHANGED, DECISIONS, EVENTS = "changed_bookings", "decisions", "new_events"
PUBLISHED = {
    CHANGED: StructType([*BOOKING.fields, StructField("_deleted", BooleanType())]),
    DECISIONS: StructType(
        [*(f for f in BOOKING_CHANGES.fields if f.name in ("change_id", "op", "booking_id")), StructField("reasons", ArrayType(StringType()))]
    ),
    EVENTS: SYSTEM_LOG,
}


def _published(spark: SparkSession, out: str, kind: str, before: int | None = None) -> DataFrame:
    """What a booking change stream has written of one kind, in batches before the given one."""
    schema = StructType([*PUBLISHED[kind].fields, StructField("_batch", LongType())])
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out}/{kind}")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(f"{out}/{kind}")
    return rows if before is None else rows.where(F.col("_batch") < before)


def _latest_bookings(stored: DataFrame, changed: DataFrame) -> DataFrame:
    newest = changed.groupBy("booking_id").agg(F.max("_batch").alias("_batch"))
    latest = changed.join(newest, ["booking_id", "_batch"], "left_semi").where(~F.col("_deleted"))
    return stored.join(newest.select("booking_id"), "booking_id", "left_anti").unionByName(latest.select(*stored.columns))


def current_bookings(spark: SparkSession, booking_path: str, out: str) -> DataFrame:
    """The booking table as a booking change stream leaves it."""
    return _latest_bookings(spark.read.schema(BOOKING).parquet(booking_path), _published(spark, out, CHANGED))
