"""Accounts that several people seem to share: they play different videos at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edupulse.operators.video import VIDEO_KEY, merged_ranges

#: An account's moments are summed up hour by hour, so that no task has to go through all of them.
HOUR_MS = 3_600_000


def shared_accounts(plays: DataFrame) -> DataFrame:
    """Per account with two or more videos at some moment: the most at once (``max_streams``), and the seconds shared.

    A video that plays twice at once is one stream, and plays that only touch
    share nothing; account 0 stands for a missing id. Each stream adds one
    where it starts and takes one away where it ends; the running sum starts
    anew each hour from the sum of the hours before.
    """
    real = plays.where("te > ts and userid != 0").select(*VIDEO_KEY, F.col("ts").alias("ps"), F.col("te").alias("pe"))
    ends = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step"))))
    steps = merged_ranges(real).select("userid", ends.alias("e")).groupBy("userid", F.col("e.at").alias("at")).agg(F.sum("e.step").alias("step"))
    steps = steps.where("step != 0").withColumn("hour", F.floor(F.col("at") / HOUR_MS))
    by_hour, within = Window.partitionBy("userid").orderBy("hour"), Window.partitionBy("userid", "hour").orderBy("at")
    hours = steps.groupBy("userid", "hour").agg(F.sum("step").alias("change"), F.min("at").alias("first"))
    hours = hours.select("userid", "hour", (F.sum("change").over(by_hour) - F.col("change")).alias("before"), F.lead("first").over(by_hour).alias("following"))
    moments = steps.withColumns({"running": F.sum("step").over(within), "next": F.lead("at").over(within)}).join(hours, ["userid", "hour"])
    long = lambda c: c.cast("decimal(20,0)")
    streams = moments.select("userid", (F.col("running") + F.col("before")).alias("streams"), (long(F.coalesce("next", "following")) - long(F.col("at"))).alias("ms"))
    shared = streams.where("streams >= 2").groupBy("userid").agg(F.max("streams").alias("max_streams"), F.sum("ms").alias("ms"))
    return shared.select("userid", "max_streams", F.expr("ms div 1000").cast("bigint").alias("shared_s"))
