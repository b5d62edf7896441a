"""Calls per hour and how many ran at once, to plan the staff of the telephone desk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import sale_time
from ledgerflow.operators.joins import dimension
from ledgerflow.session import staged

IMPORTANT = "высокая"
TIME_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def _second_number(time: Column) -> Column:
    """Seconds since 1970 on the local clock."""
    day = F.datediff(time, F.lit("1970-01-01").cast("date")).cast("bigint")
    return ((day * 24 + F.hour(time)) * 60 + F.minute(time)) * 60 + F.second(time)


def _most_at_once(calls: DataFrame) -> DataFrame:
    """``hour_number, peak`` for every hour with a change in the number of calls under way.

    Starts and ends are summed per second first. They are then added up within each hour, the
    hours within each day, and the days (one row each) in one task.
    """
    talk = F.coalesce("seconds", F.lit(0))
    some = F.when(talk > 0, 1).otherwise(0)
    steps = [(F.col("hour_number") * 3600, F.lit(0)), (F.col("second"), some),
             (F.col("second") + talk, -some)]
    changes = (calls.select(F.inline(F.array(
        *[F.struct(at.alias("at"), change.alias("change")) for at, change in steps])))
        .groupBy("at").agg(F.sum("change").alias("change"))
        .withColumn("hour_number", F.floor(F.col("at") / 3600)))
    in_hour = Window.partitionBy("hour_number").orderBy("at")
    hours = (changes.withColumn("level", F.sum("change").over(in_hour))
             .groupBy("hour_number").agg(F.max("level").alias("level"),
                                         F.sum("change").alias("change"))
             .withColumn("day", F.floor(F.col("hour_number") / 24)))
    earlier = (Window.unboundedPreceding, -1)
    days = (hours.groupBy("day").agg(F.sum("change").alias("change"))
            .select("day", F.sum("change").over(Window.orderBy("day").rowsBetween(*earlier))
                    .alias("from_days")))
    in_day = Window.partitionBy("day").orderBy("hour_number").rowsBetween(*earlier)
    return (hours.withColumn("from_hours", F.sum("change").over(in_day)).join(days, "day")
            .select("hour_number", (F.col("level") + F.coalesce("from_hours", F.lit(0))
                                    + F.coalesce("from_days", F.lit(0))).alias("peak")))


def call_hour_load(call_times: DataFrame, *loaded_calls: DataFrame) -> DataFrame:
    """Per hour in which a call started: calls, unanswered and important ones, most at once.

    A call is under way from its start until just before its end, also in later hours; one
    without a readable duration never is. It is important if any of ``loaded_calls`` (tables
    with ``link`` and ``importance``) says so of its link.
    """
    time = F.when(F.length("started") == TIME_LENGTH, sale_time("started"))
    seconds = F.trim("seconds")
    calls = (call_times.withColumn("time", time).where(F.col("time").isNotNull())
             .select("link", F.substring("started", 1, 13).alias("hour"),
                     _second_number(F.col("time")).alias("second"),
                     F.when(seconds.rlike(r"^[0-9]{1,9}\z"), seconds.try_cast("bigint"))
                     .alias("seconds"))
             .withColumn("hour_number", F.floor(F.col("second") / 3600)))
    links = [loaded.where(F.lower(F.trim("importance")) == IMPORTANT).select("link")
             for loaded in loaded_calls]
    important = links[0]
    for more in links[1:]:
        important = important.union(more)
    # written once, since the size check and the join both read it
    important = staged(important.dropna().distinct().withColumn("is_important", F.lit(True)),
                       "important_links")
    counts = (calls.groupBy("hour", "hour_number", "link")
              .agg(F.count(F.lit(1)).alias("calls"),
                   F.count_if(F.col("seconds") == 0).alias("unanswered"))
              .join(dimension(important), "link", "left")
              .groupBy("hour", "hour_number")
              .agg(F.sum("calls").alias("calls"), F.sum("unanswered").alias("unanswered"),
                   F.sum(F.when(F.col("is_important"), F.col("calls")).otherwise(0))
                   .alias("important")))
    return (counts.join(_most_at_once(calls), "hour_number")
            .select("hour", "calls", "unanswered", "important", "peak"))
