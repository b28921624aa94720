"""The audit trail: activity-feed classification and the per-day activity counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.dates import feed_time
from tripledger.schemas import SYSTEM_ACTOR


def activity_class(action: Column) -> Column:
    """Feed class of an action: the first case-sensitive match wins, 'delete' is danger,
    'create' success, 'update' info, anything else (NULL included) warning. So
    'invoice_from_booking' is a warning."""

    def has(word: str) -> Column:
        return F.coalesce(action.contains(word), F.lit(False))

    return (
        F.when(has("delete"), F.lit("danger"))
        .when(has("create"), F.lit("success"))
        .when(has("update"), F.lit("info"))
        .otherwise(F.lit("warning"))
    )


def classify_activity(log: DataFrame) -> DataFrame:
    """log_id, feed class, detail text ('No details' for NULL) and the short time label."""
    return log.select(
        "log_id",
        activity_class(F.col("action")).alias("activity_class"),
        F.coalesce(F.col("action_details"), F.lit("No details")).alias("details"),
        feed_time(F.col("performed_at")).alias("time_label"),
    )


def with_actor_names(log: DataFrame, users: DataFrame) -> DataFrame:
    """Adds performed_by_user: the username of user_id, or 'System' when the id is NULL or
    unknown. Rows without a user join on their own negative id, which matches nobody, so they
    cannot crowd one partition."""
    names = users.select(F.col("user_id").alias("_who"), F.col("username").alias("performed_by_user"))
    named = log.withColumn("_who", F.coalesce(F.col("user_id"), -F.col("log_id"))).join(names, "_who", "left").drop("_who")
    return named.withColumn("performed_by_user", F.coalesce(F.col("performed_by_user"), F.lit(SYSTEM_ACTOR)))


def activity_class_counts(log: DataFrame) -> DataFrame:
    """Events per calendar day of performed_at and feed class."""
    return log.groupBy(
        F.to_date(F.col("performed_at")).alias("event_day"), activity_class(F.col("action")).alias("activity_class")
    ).agg(F.count(F.lit(1)).alias("events"))
