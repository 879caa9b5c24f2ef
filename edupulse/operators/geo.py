"""IP address to province, as a bucketed range join against a range table.

The range table holds non-overlapping inclusive IPv4 ranges as integers. A
bare ``between`` join would be a nested loop; instead each range is listed
under every /16 block it touches, and a view joins on its address's block
(an equi-join) before the ``between`` check. The range table is a fixed
lookup (a few hundred rows) that Spark broadcasts by its size, so the views
are not shuffled for the lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"
BLOCK_BITS = 16
_IPV4 = r"^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$"


def ipv4_to_long(ip: Column) -> Column:
    """Integer value of a dotted IPv4 address (outer white space removed); null if malformed.

    Four decimal numbers, each 0-255, joined by dots.
    """
    t = F.regexp_replace(ip, r"^\s+|\s+$", "")
    octets = [F.regexp_extract(t, _IPV4, i).try_cast("int") for i in range(1, 5)]
    ok = t.rlike(_IPV4)
    for o in octets:
        ok = ok & (o <= 255)
    value = (
        octets[0].cast("bigint") * F.lit(1 << 24)
        + octets[1].cast("bigint") * F.lit(1 << 16)
        + octets[2].cast("bigint") * F.lit(1 << 8)
        + octets[3].cast("bigint")
    )
    return F.when(ok, value)


def range_blocks(ranges: DataFrame, bits: int = BLOCK_BITS) -> DataFrame:
    """Each range under every address block it touches: (block, ip_start, ip_end, province)."""
    blocks = F.sequence(F.shiftright("ip_start", bits), F.shiftright("ip_end", bits))
    return ranges.select(F.explode(blocks).alias("block"), "ip_start", "ip_end", "province")


def with_province(views: DataFrame, ranges: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Add ``province``: the range holding the view's address, or 'unknown'."""
    lookup = range_blocks(ranges).alias("r")
    v = views.withColumn("_ip", ipv4_to_long(F.col(ip_col))).withColumn("_block", F.shiftright("_ip", BLOCK_BITS))
    cond = (v["_block"] == lookup["block"]) & v["_ip"].between(lookup["ip_start"], lookup["ip_end"])
    out = v.join(lookup, cond, "left")
    return out.select(*[v[c] for c in views.columns], F.coalesce(lookup["province"], F.lit(UNKNOWN)).alias("province"))


def province_clicks(views_with_province: DataFrame) -> DataFrame:
    return views_with_province.groupBy("province").agg(F.count(F.lit(1)).alias("num"))


def top_provinces(clicks: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` provinces with most views (ties by name); a global top-k."""
    return clicks.orderBy(F.col("num").desc(), F.col("province").asc()).limit(n)


def merge_totals(stored: DataFrame, new: DataFrame, keys: list[str], value: str = "num") -> DataFrame:
    """Stored totals plus new counts; a key missing on one side counts 0 there."""
    s = stored.select(*keys, F.col(value).alias("_old"))
    n = new.select(*keys, F.col(value).alias("_new"))
    j = s.join(n, keys, "full")
    return j.select(*keys, (F.coalesce("_old", F.lit(0)) + F.coalesce("_new", F.lit(0))).cast("bigint").alias(value))
