"""How many spans of time are open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hourly_peaks(spans: DataFrame, start: str, end: str) -> DataFrame:
    """``hour, started, peak, peak_at``: the most spans ``[start, end)`` open at one moment of each hour, and when first.

    Starts and ends are summed per moment, then per hour; a running total over
    the hours, of which there are few, tells how many spans each hour begins
    with.  So no hour waits for another and no task holds more than the moments
    of an hour.  Hours in which no span is open are absent.
    """
    change = F.explode(F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("started"), F.lit(1).alias("change")),
                               F.struct(F.col(end).alias("at"), F.lit(0).alias("started"), F.lit(-1).alias("change"))))
    moments = (spans.where(F.col(start) < F.col(end)).select(change.alias("c")).select("c.*")
               .groupBy(F.date_trunc("hour", "at").alias("hour"), "at").agg(F.sum("started").alias("started"), F.sum("change").alias("change")))
    hours = moments.groupBy("hour").agg(F.sum("started").alias("started"), F.sum("change").alias("change"))
    in_order = Window.orderBy("hour")
    hours = hours.select("hour", "started", F.lead("hour").over(in_order).alias("next"),
                         F.sum("change").over(in_order).alias("left"), (F.sum("change").over(in_order) - F.col("change")).alias("before"))
    # an hour begins with what the one before left open, also when nothing changes at that moment
    within = moments.select("hour", "at", "change").union(hours.select("hour", "hour", F.lit(0))).groupBy("hour", "at").agg(F.sum("change").alias("change"))
    level = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    tops = (within.select("hour", F.struct(level.alias("level"), (-F.unix_micros("at")).alias("early")).alias("top"))
            .groupBy("hour").agg(F.max("top").alias("top")))
    changing = hours.join(tops, "hour").select("hour", "started", (F.col("before") + F.col("top.level")).alias("peak"),
                                               F.timestamp_micros(-F.col("top.early")).alias("peak_at"))
    one = F.expr("INTERVAL 1 HOUR")
    quiet = (hours.where((F.col("left") > 0) & (F.col("next") > F.col("hour") + one))
             .select(F.explode(F.sequence(F.col("hour") + one, F.col("next") - one, one)).alias("hour"), "left"))
    return changing.where("peak > 0").union(quiet.select("hour", F.lit(0), "left", "hour"))
