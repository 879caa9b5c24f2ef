"""Page funnel: page views per page, a representative path, conversion rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edupulse.functions import values as V
from edupulse.sources.raw import once_per_offset

PAGE_FIELDS = ["uid", "app_id", "device_id", "ip", "last_page_id", "page_id", "next_page_id"]
PAGE_IDS = ["last_page_id", "page_id", "next_page_id"]
# Funnel steps: course page, order page, payment page.
FUNNEL_PAGES = (1, 2, 3)

_PAGE_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in PAGE_FIELDS])


def read_page_views(messages: DataFrame) -> DataFrame:
    """Every message with its fields and, if it is not used, the reason (``reject_reason``)."""
    parsed = V.with_json_object(messages, "value", _PAGE_SCHEMA)
    text = [F.coalesce(F.col("_j")[f], F.lit("")).alias(f) for f in ["uid", "app_id", "device_id", "ip"]]
    ids = [V.strict_int(F.col("_j")[f]).alias(f) for f in PAGE_IDS]
    typed = parsed.select("partition", "offset", "arrival_ts", "value", *text, *ids, F.col("_j").isNull().alias("_bad"))
    ids_ok = F.col("last_page_id").isNotNull() & F.col("page_id").isNotNull() & F.col("next_page_id").isNotNull()
    reason = F.when(F.col("_bad"), F.lit("not a JSON object")).when(~ids_ok, F.lit("bad page id"))
    return typed.withColumn("reject_reason", reason).drop("_bad")


def parse_page_views(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """One JSON object per message whose three page ids are integers or integer text."""
    msgs = once_per_offset(messages) if dedupe else messages
    return V.rows_where(read_page_views(msgs).drop("value"), F.col("reject_reason").isNull()).drop("reject_reason")


def rejected_page_views(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Messages that :func:`parse_page_views` drops, with the reason."""
    msgs = once_per_offset(messages) if dedupe else messages
    return V.rows_where(read_page_views(msgs), F.col("reject_reason").isNotNull()).select(*msgs.columns, "reject_reason")


def page_path_counts(views: DataFrame) -> DataFrame:
    """Views per page with the smallest (last_page_id, next_page_id) pair seen."""
    g = views.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("num"), F.min(F.struct("last_page_id", "next_page_id")).alias("_p")
    )
    return g.select("page_id", F.col("_p.last_page_id").alias("last_page_id"), F.col("_p.next_page_id").alias("next_page_id"), "num")


def merge_page_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Two results of :func:`page_path_counts` over different views, as one over all of them."""
    path = F.struct("last_page_id", "next_page_id")
    g = stored.unionByName(new).groupBy("page_id").agg(F.sum("num").alias("num"), F.min(path).alias("_p"))
    return g.select("page_id", "_p.last_page_id", "_p.next_page_id", "num")


def percent_half_even(num: F.Column, den: F.Column) -> F.Column:
    """'r%' with r = 100 * num / den rounded half to even, exactly; '0%' when den is 0."""
    n = num.cast("bigint") * F.lit(100)
    d = den.cast("bigint")
    q = V.int_div(n, d)
    r = n - q * d
    up = (r * 2 > d) | ((r * 2 == d) & (F.pmod(q, F.lit(2)) == 1))
    rounded = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return F.when(d > 0, F.concat(rounded.cast("string"), F.lit("%"))).otherwise(F.lit("0%"))


def funnel_rates(counts: DataFrame, spark=None, steps: tuple[int, ...] = FUNNEL_PAGES) -> DataFrame:
    """Conversion along the funnel pages from per-page view counts (``page_id``, ``num``).

    Every step gets a row (0 views when absent). The first step is '100%';
    each later step is its views over the previous step's, a whole percent
    rounded half to even. A ratio of views, not of users, so it can pass 100%.
    """
    spark = spark or counts.sparkSession
    step_df = spark.createDataFrame([(p, i) for i, p in enumerate(steps)], "page_id int, step int")
    nums = counts.select("page_id", "num").where(F.col("page_id").isin(list(steps)))
    joined = step_df.join(nums, "page_id", "left").select(
        "page_id", "step", F.coalesce("num", F.lit(0).cast("bigint")).alias("num")
    )
    # The step list is a handful of rows: pivot the previous step's count in
    # with a self-join instead of a window over a single partition.
    prev = joined.select((F.col("step") + 1).alias("step"), F.col("num").alias("prev_num"))
    out = joined.join(prev, "step", "left")
    rate = F.when(F.col("step") == 0, F.lit("100%")).otherwise(percent_half_even(F.col("num"), F.col("prev_num")))
    return out.select("page_id", "num", rate.alias("jump_rate"))


def page_jump_rate(counts: DataFrame, spark=None, steps: tuple[int, ...] = FUNNEL_PAGES) -> DataFrame:
    """Per-page counts with the funnel rate attached; funnel pages appear even without views."""
    spark = spark or counts.sparkSession
    rates = funnel_rates(counts.select("page_id", "num"), spark, steps)
    full = counts.join(rates.select("page_id", "jump_rate", F.col("num").alias("_n")), "page_id", "full")
    return full.select(
        "page_id", "last_page_id", "next_page_id",
        F.coalesce("num", "_n").alias("num"), "jump_rate",
    )
