"""History of dimensions that arrive as a full dump every day: each version of a record once, with the days it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: End of a version that the last dump still has.
OPEN_END = "9999-12-31"


def dimension_history(dumps: DataFrame) -> DataFrame:
    """All columns but ``dt``, with ``start_time`` and ``end_time`` (``yyyy-MM-dd``, the end excluded).

    A version is a row without its day. It is valid from a dump that has it
    until the site's next dump that lacks it, and again if it returns. A
    site's dumps are the days on which the table has rows for it. Rows
    without a site or a real day are left out; repeated rows count once.
    Each version gathers its dumps' days only, which the days bound, so
    late lines and days that are run again give what a rebuild gives.
    """
    day = F.when(F.col("dt").rlike(r"^[0-9]{8}\z"), F.try_to_date("dt", "yyyyMMdd"))
    rows = dumps.withColumn("_day", day).where("dn is not null and _day is not null").drop("dt")
    days = rows.groupBy(F.col("dn").alias("_site")).agg(F.sort_array(F.collect_set("_day")).alias("_days"))
    columns = [c for c in rows.columns if c != "_day"]
    versions = rows.groupBy(*columns).agg(F.collect_set("_day").alias("_has")).join(days, F.col("dn") == F.col("_site"))
    # a period begins at a dump whose predecessor lacks the version, and ends at the next dump that lacks it
    has = F.transform("_days", lambda d: F.array_contains("_has", d))
    changes = F.filter(F.sequence(F.lit(1), F.size("_days")), lambda n: F.element_at("_in", n) != F.when(n > 1, F.element_at("_in", n - F.when(n > 1, 1).otherwise(0))).otherwise(False))
    dated = versions.withColumn("_in", has).withColumn("_at", F.transform(changes, lambda n: F.date_format(F.element_at("_days", n), "yyyy-MM-dd")))
    # changes alternate: in, out, in, ...
    periods = F.transform(
        F.sequence(F.lit(1), F.size("_at"), F.lit(2)),
        lambda n: F.struct(F.element_at("_at", n).alias("start_time"), F.coalesce(F.try_element_at("_at", n + 1), F.lit(OPEN_END)).alias("end_time")),
    )
    return dated.select(*columns, F.explode(periods).alias("_p")).select(*columns, "_p.start_time", "_p.end_time")


def as_of(history: DataFrame, day: str) -> DataFrame:
    """The dump of a day (``yyyyMMdd``), read back from the history."""
    at = f"{day[:4]}-{day[4:6]}-{day[6:]}"
    return history.where((F.col("start_time") <= at) & (F.col("end_time") > at)).drop("start_time", "end_time")
