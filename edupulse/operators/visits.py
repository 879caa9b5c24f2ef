"""Visits: a visitor's page views with no more than half an hour between one and the next.

A visit is kept as its first view, its last view and their number. Two parts
of a visit make up one again, so views can be joined in any order: batch by
batch, hour by hour, and older ones after newer ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE = "interval 30 minutes"


def _joined(parts: DataFrame, *within: str) -> DataFrame:
    """Parts (uid, first, last, views) of a visitor that overlap or follow each other within the pause, as one."""
    order = Window.partitionBy("uid", *within).orderBy("first", "last")
    reach = F.max("last.arrival_ts").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.when(F.col("first.arrival_ts") <= reach + F.expr(PAUSE), 0).otherwise(1)
    visits = parts.withColumn("_fresh", fresh).withColumn("_visit", F.sum("_fresh").over(order)).groupBy("uid", *within, "_visit")
    return visits.agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("views").alias("views")).drop("_visit")


def visit_parts(views: DataFrame) -> DataFrame:
    """Views of known visitors, joined within each hour; a busy visitor's views are thus spread over many tasks."""
    view = F.struct("arrival_ts", "partition", "offset", "page_id")
    parts = views.where("uid != ''").select("uid", view.alias("first"), view.alias("last"), F.lit(1).cast("bigint").alias("views"), F.date_trunc("hour", "arrival_ts").alias("hour"))
    return _joined(parts, "hour").drop("hour")


def visits(parts: DataFrame) -> DataFrame:
    """One row per visit: its first and last view's time and page, and the number of views."""
    return _joined(parts).select(
        "uid", F.col("first.arrival_ts").alias("visit_start"), F.col("last.arrival_ts").alias("visit_end"), "views",
        F.col("first.page_id").alias("first_page"), F.col("last.page_id").alias("last_page"),
    )
