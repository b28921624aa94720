"""Activity over time: trips under way on every day, and the sessions of staff accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.text import text_key
from tripledger.operators.audit import activity_class


def trip_calendar(bk: DataFrame) -> DataFrame:
    """Confirmed trips of each package that are under way, start and end on every day with any.

    Trips are added up by first and last day; a running sum then gives the trips under way, so the
    work grows with the days of the calendar and not with the days of every trip."""
    first, last = F.least("from_date", "to_date"), F.greatest("from_date", "to_date")

    def change(day, step: int, starting: int, ending: int):
        return F.struct(day.alias("day"), F.lit(step).alias("step"), F.lit(starting).alias("starting"), F.lit(ending).alias("ending"))

    changes = F.array(change(first, 1, 1, 0), change(last, 0, 0, 1), change(F.date_add(last, 1), -1, 0, 0))
    trips = bk.where("status = 'confirmed'").select(text_key("package_name").alias("package_key"), F.inline(changes))
    days = trips.groupBy("package_key", "day").agg(*(F.sum(c).alias(c) for c in ("step", "starting", "ending")))
    order = Window.partitionBy("package_key").orderBy("day")
    runs = days.select("*", F.sum("step").over(order).alias("under_way"), F.lead("day").over(order).alias("next")).where("under_way > 0")
    every = runs.select("*", F.explode(F.sequence("day", F.date_sub("next", 1))).alias("date"))
    first_day = F.col("date") == F.col("day")
    return every.select(
        F.col("date").alias("day"), "package_key", "under_way",
        *(F.when(first_day, F.col(c)).otherwise(0).cast("bigint").alias(c) for c in ("starting", "ending")),
    )


def staff_sessions(log: DataFrame) -> DataFrame:
    """Every account's events cut into stretches that begin with a login and end with a logout, where
    these were recorded.

    An account's events are cut day by day; the number of stretches and the last event of earlier
    days are carried over from one row per account and day, so a busy account is many small windows."""
    events = log.where("user_id is not null").select(
        "user_id", "log_id", "performed_at", F.to_date("performed_at").alias("day"),
        F.coalesce(F.col("action") == "login", F.lit(False)).alias("login"),
        F.coalesce(F.col("action") == "logout", F.lit(False)).alias("logout"),
        (activity_class(F.col("action")) == "danger").alias("deletion"),
    )
    turn = Window.partitionBy("user_id", "day").orderBy("performed_at", "log_id")
    events = events.select("*", F.lag("logout").over(turn).alias("after_logout"), F.lead("logout").over(turn).isNull().alias("last"))
    first, begins = F.col("after_logout").isNull(), F.col("login") | F.col("after_logout")
    days = events.groupBy("user_id", "day").agg(
        F.count_if(~first & begins).alias("later"), F.max(first & F.col("login")).alias("login"),
        F.max(F.col("last") & F.col("logout")).alias("ends_out"),
    )
    order = Window.partitionBy("user_id").orderBy("day")
    opens = F.col("login") | F.coalesce(F.lag("ends_out").over(order), F.lit(True))
    days = days.select("user_id", "day", "later", opens.alias("opens"))
    before = F.sum(F.col("later") + F.col("opens").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("user_id", "day", "opens", F.coalesce(before, F.lit(0)).alias("before"))

    marked = events.join(days, ["user_id", "day"]).withColumn("begins", F.when(first, F.col("opens")).otherwise(begins))
    stretch = F.col("before") + F.sum(F.col("begins").cast("int")).over(turn)
    return marked.withColumn("stretch", stretch).groupBy("user_id", "stretch").agg(
        F.max(F.when(F.col("begins"), F.col("log_id"))).alias("first_log_id"),
        F.max(F.col("begins") & F.col("login")).alias("signed_in"), F.max("logout").alias("signed_out"),
        F.min("performed_at").alias("started_at"), F.max("performed_at").alias("ended_at"),
        F.count("*").alias("events"), F.count_if("deletion").alias("deletions"),
    ).drop("stretch")
