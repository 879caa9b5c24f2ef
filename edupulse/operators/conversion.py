"""Sign-up conversion: registrations whose member opens the order or payment page within a day.

Of a member's views of a page, only the first and last in each block of 24
hours matter: a registration is followed by a view within a day if the last
view of its own block is not before it, or the first of the next block is
not more than a day after it. So heavy visitors take no more room than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupulse.functions import values as V

DAY = 86_400_000_000  # microseconds
ORDER_PAGE, PAYMENT_PAGE = 2, 3


def _blocks(rows: DataFrame) -> DataFrame:
    """Add the time of arrival in microseconds (``at``) and the start of its block of 24 hours."""
    return rows.withColumn("at", F.unix_micros("arrival_ts")).withColumn("block", F.col("at") - F.pmod("at", F.lit(DAY)))


def visits(views: DataFrame) -> DataFrame:
    """First and last view of the order and payment pages by uid and block; repeated views change nothing."""
    seen = _blocks(views.where(F.col("page_id").isin(ORDER_PAGE, PAYMENT_PAGE) & (F.col("uid") != "")))
    return seen.groupBy("uid", "page_id", "block").agg(F.min("at").alias("first"), F.max("at").alias("last"))


def signup_conversion(regs: DataFrame, seen: DataFrame) -> DataFrame:
    """Registrations per platform, and those followed by an order or payment page within 24 hours.

    ``seen`` holds rows of :func:`visits`, in any number of parts. A
    registration without uid counts, but no view belongs to it.
    """
    own = seen.selectExpr("uid", "block", "page_id", "last", "cast(null as bigint) first")
    following = seen.selectExpr("uid", f"block - {DAY}", "page_id", "cast(null as bigint)", "first")
    pages = {"ordered": ORDER_PAGE, "paid": PAYMENT_PAGE}
    near = own.unionAll(following).groupBy("uid", "block").agg(
        *[F.max(F.when(F.col("page_id") == page, F.col("last"))).alias(f"{name}_last") for name, page in pages.items()],
        *[F.min(F.when(F.col("page_id") == page, F.col("first"))).alias(f"{name}_first") for name, page in pages.items()],
    )
    counts = _blocks(regs).join(near, ["uid", "block"], "left").groupBy("app_name").agg(
        F.count(F.lit(1)).alias("registrations"),
        *[F.count_if((F.col(f"{name}_last") >= F.col("at")) | (F.col(f"{name}_first") <= F.col("at") + DAY)).alias(name) for name in pages],
    )
    return counts.withColumn("paid_rate", V.ratio_half_away(F.col("paid"), F.col("registrations"), 4, 5))
