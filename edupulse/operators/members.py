"""Member warehouse: wide member table, payment history and sign-up reports.

Every join matches the site ``dn`` as well as the named id: ids are scoped to
a site. Payments of every day count for a member; snapshots (adverts,
websites, VIP tiers) are small, and Spark broadcasts them by their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edupulse.functions import values as V

OPEN_END = "9999-12-31"

MEMBER_FIELDS = [
    "uid", "ad_id", "fullname", "iconurl", "lastlogin", "mailaddr", "memberlevel", "password",
]
MEMBER_FIELDS_AFTER_PAY = [
    "phone", "qq", "register", "regupdatetime", "unitname", "userip", "zipcode",
]
REG_FIELDS = ["appkey", "appregurl", "bdp_uuid", "reg_createtime", "domain", "isranreg", "regsource", "regsourcename"]
SITE_FIELDS = ["siteid", "sitename", "siteurl", "site_delete", "site_createtime", "site_creator"]
VIP_FIELDS = [
    "vip_id", "vip_level", "vip_start_time", "vip_end_time", "vip_last_modify_time",
    "vip_max_free", "vip_min_free", "vip_next_level", "vip_operator",
]
WIDE_COLUMNS = (
    MEMBER_FIELDS + ["paymoney"] + MEMBER_FIELDS_AFTER_PAY + REG_FIELDS + ["adname"] + SITE_FIELDS
    + VIP_FIELDS + ["dt", "dn"]
)


def _regs(regtype: DataFrame) -> DataFrame:
    return regtype.select(
        "uid", "dn", "appkey", "appregurl", "bdp_uuid", F.col("createtime").alias("reg_createtime"),
        "domain", "isranreg", "regsource", "regsourcename", "websiteid",
    )


def _sites(website: DataFrame) -> DataFrame:
    return website.select(
        "siteid", "dn", "sitename", "siteurl", F.col("delete").alias("site_delete"),
        F.col("createtime").alias("site_createtime"), F.col("creator").alias("site_creator"),
    )


def _tiers(vip: DataFrame) -> DataFrame:
    return vip.select(
        "vip_id", "dn", "vip_level", F.col("start_time").alias("vip_start_time"),
        F.col("end_time").alias("vip_end_time"), F.col("last_modify_time").alias("vip_last_modify_time"),
        F.col("max_free").alias("vip_max_free"), F.col("min_free").alias("vip_min_free"),
        F.col("next_level").alias("vip_next_level"), F.col("operator").alias("vip_operator"),
    )


def _one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key (the least by value), so a repeated snapshot line counts once."""
    rest = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_r")).select(*keys, "_r.*")


def member_detail(member, regtype, ad, website, payments, vip) -> DataFrame:
    """Members joined to registration, advert, website, payments and VIP tier.

    A plain left-join chain: one row per combination, so repeated input rows
    multiply. This is the detail the wide table is aggregated from.

    A member may pay very often; adaptive execution splits such a partition.
    """
    ads, sites, tiers = ad.select("adid", "dn", "adname"), _sites(website), _tiers(vip)
    pays = payments.select(
        "uid", "dn", V.money(F.col("paymoney")).alias("paymoney"), F.col("vip_id").alias("pay_vip_id")
    )
    m = member.select(*MEMBER_FIELDS, *MEMBER_FIELDS_AFTER_PAY, "dt", "dn")
    profile = (
        m.join(_regs(regtype), ["uid", "dn"], "left")
        .join(ads, (m.ad_id == ads.adid) & (m.dn == ads.dn), "left")
        .drop(ads.dn, "adid")
        .join(sites, (F.col("websiteid") == sites.siteid) & (m.dn == sites.dn), "left")
        .drop(sites.dn, "websiteid")
    )
    out = profile.join(pays, ["uid", "dn"], "left")
    out = out.join(tiers, (out.pay_vip_id == tiers.vip_id) & (out.dn == tiers.dn), "left").drop(tiers.dn, "pay_vip_id")
    return out.select(*WIDE_COLUMNS)


def payment_tiers(vip: DataFrame) -> DataFrame:
    """VIP tiers, one row per (vip_id, dn), flagged for the payment join."""
    return _one_per_key(_tiers(vip), ["vip_id", "dn"]).withColumn("_tier", F.lit(True))


def payment_totals(payments: DataFrame, vip: DataFrame) -> DataFrame:
    """Per (uid, dn): sum of usable amounts over all days and the tiers they name.

    One aggregation over the payments joined to the (broadcast, one row per
    key) tiers; partial aggregation keeps a heavy payer from skewing the
    shuffle. Text fields take the greatest or least value among matched
    tiers; vip_id and the free-amount fields come from the smallest matched
    vip_id.
    """
    tiers = payment_tiers(vip)
    pays = payments.select("uid", "dn", "vip_id", V.money(F.col("paymoney")).alias("amount"))
    joined = pays.join(tiers, ["vip_id", "dn"], "left")
    hit = F.col("_tier").isNotNull()
    first_tier = F.struct(
        F.col("vip_id"), F.col("vip_max_free"), F.col("vip_min_free"), F.col("vip_operator")
    )
    agg = joined.groupBy("uid", "dn").agg(
        F.sum("amount").cast("decimal(18,4)").alias("paymoney"),
        F.max("vip_level").alias("vip_level"),
        F.min("vip_start_time").alias("vip_start_time"),
        F.max("vip_end_time").alias("vip_end_time"),
        F.max("vip_last_modify_time").alias("vip_last_modify_time"),
        F.max("vip_next_level").alias("vip_next_level"),
        F.min(F.when(hit, first_tier)).alias("_first"),
    )
    return agg.select(
        "uid", "dn", "paymoney",
        F.col("_first.vip_id").alias("vip_id"), "vip_level", "vip_start_time", "vip_end_time",
        "vip_last_modify_time", F.col("_first.vip_max_free").alias("vip_max_free"),
        F.col("_first.vip_min_free").alias("vip_min_free"), "vip_next_level",
        F.col("_first.vip_operator").alias("vip_operator"),
    )


def first_registration(regtype: DataFrame) -> DataFrame:
    """Per (uid, dn) the registration with the earliest createtime (ties: smallest websiteid)."""
    regs = _regs(regtype)
    rest = [c for c in regs.columns if c not in ("uid", "dn", "reg_createtime", "websiteid")]
    order = F.struct(
        F.col("reg_createtime").isNull().alias("_nulls_last"), "reg_createtime", "websiteid", *rest
    )
    return regs.groupBy("uid", "dn").agg(F.min(order).alias("_r")).select(
        "uid", "dn", *[F.col(f"_r.{c}").alias(c) for c in ["reg_createtime", "websiteid", *rest]]
    )


def member_wide(member, regtype, ad, website, payments, vip) -> DataFrame:
    """One row per (uid, dn, dt) of members: profile, first registration, advert,
    website, total payments of the site over all days and the VIP tiers paid for.

    Each side is reduced to one row per join key before joining, so a member
    with two registrations or a repeated snapshot line is counted once; the
    per-(uid, dn) aggregates come out hash-partitioned on the join key.
    """
    profile = [c for c in MEMBER_FIELDS + MEMBER_FIELDS_AFTER_PAY if c != "uid"]
    members = member.groupBy("uid", "dn", "dt").agg(F.min(F.struct(*profile)).alias("_m")).select(
        "uid", "dn", "dt", "_m.*"
    )
    ads = _one_per_key(ad.select("adid", "dn", "adname"), ["adid", "dn"])
    sites = _one_per_key(_sites(website), ["siteid", "dn"])
    regs = first_registration(regtype)
    pays = payment_totals(payments, vip)
    out = (
        members.join(regs, ["uid", "dn"], "left")
        .join(ads, (members.ad_id == ads.adid) & (members.dn == ads.dn), "left")
        .drop(ads.dn, "adid")
        .join(sites, (F.col("websiteid") == sites.siteid) & (members.dn == sites.dn), "left")
        .drop(sites.dn, "websiteid")
        .join(pays, ["uid", "dn"], "left")
    )
    return out.select(*WIDE_COLUMNS)


def day_as_date_text(dt) -> F.Column:
    """yyyyMMdd text to yyyy-MM-dd text."""
    dt = F.col(dt) if isinstance(dt, str) else dt
    return F.concat(F.substring(dt, 1, 4), F.lit("-"), F.substring(dt, 5, 2), F.lit("-"), F.substring(dt, 7, 2))


def daily_payments(payments: DataFrame, vip: DataFrame) -> DataFrame:
    """Per (uid, dn, dt): the day's payments that name a known VIP tier.

    Inner join on (vip_id, dn) with the tiers (one row per tier key), then
    the day's sum and the highest tier level; the row opens a history
    interval on that day.
    """
    tiers = _one_per_key(vip.select("vip_id", "dn", "vip_level"), ["vip_id", "dn"])
    pays = payments.select("uid", "dn", "dt", "vip_id", V.money(F.col("paymoney")).alias("amount"))
    return (
        pays.join(tiers, ["vip_id", "dn"], "inner")
        .groupBy("uid", "dn", "dt")
        .agg(
            F.sum(F.coalesce("amount", F.lit(0).cast("decimal(18,4)"))).cast("decimal(18,4)").alias("paymoney"),
            F.max("vip_level").alias("vip_level"),
        )
        .select(
            "uid", "dn", "dt", "paymoney", "vip_level",
            day_as_date_text("dt").alias("start_time"), F.lit(OPEN_END).alias("end_time"),
        )
    )


HISTORY_COLUMNS = ["uid", "paymoney", "vip_level", "start_time", "end_time", "dn"]


def history_from_daily(daily: DataFrame) -> DataFrame:
    """Type-2 history rebuilt from daily rows (uid, dn, start_time, paymoney, vip_level).

    ``paymoney`` becomes the running total; each row is closed by the next
    row's start. A member holds one row per paying day, so the window's
    partitions are bounded by the number of days, not by traffic.
    """
    w = Window.partitionBy("uid", "dn").orderBy("start_time")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "uid",
        F.sum("paymoney").over(running).cast("decimal(18,4)").alias("paymoney"),
        "vip_level",
        "start_time",
        F.coalesce(F.lead("start_time").over(w), F.lit(OPEN_END)).alias("end_time"),
        "dn",
    )


def member_history(payments: DataFrame, vip: DataFrame) -> DataFrame:
    """The history as it stands after applying every day: a full rebuild."""
    return history_from_daily(daily_payments(payments, vip))


def _rerun(days: list[str]) -> Column:
    """History rows that began on one of the days (yyyyMMdd) or name none; payments without a day belong to every run."""
    return F.col("start_time").isNull() | F.col("start_time").isin([f"{d[:4]}-{d[4:6]}-{d[6:]}" for d in days])


def touched_members(history: DataFrame, daily: DataFrame, days: list[str]) -> DataFrame:
    """Members (uid, dn) whose history a run of the days changes: they pay then, or did in an earlier run."""
    return daily.select("uid", "dn").unionByName(history.where(_rerun(days)).select("uid", "dn")).distinct()


def update_history(history: DataFrame, daily: DataFrame, days: list[str]) -> DataFrame:
    """Apply the ``daily_payments`` rows of some days (yyyyMMdd) to a stored history.

    The rows replace whatever the history held for those days, also for
    members who no longer pay then, so the result equals a rebuild. Stored
    amounts are cumulative: daily amounts are recovered with ``paymoney -
    lag(paymoney)``, and totals and end times computed anew, for the members
    that the run touches only.
    """
    touched = touched_members(history, daily, days)
    w = Window.partitionBy("uid", "dn").orderBy("start_time")
    stored = history.join(touched, ["uid", "dn"], "left_semi").select(
        "uid", "dn", "start_time", "vip_level",
        (F.col("paymoney") - F.coalesce(F.lag("paymoney").over(w), F.lit(0))).cast("decimal(18,4)").alias("paymoney"),
    )
    rebuilt = history_from_daily(stored.where(~_rerun(days)).unionByName(daily.select(*stored.columns)))
    untouched = history.join(touched, ["uid", "dn"], "left_anti")
    return untouched.select(*HISTORY_COLUMNS).unionByName(rebuilt.select(*HISTORY_COLUMNS))


def members_by(wide: DataFrame, column: str) -> DataFrame:
    """Members per value of ``column``, site and day; null is a group of its own."""
    return wide.groupBy(column, "dt", "dn").agg(F.count(F.lit(1)).alias("num")).select(column, "num", "dt", "dn")


def top_payers(wide: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest payers per day, site and member level (nulls last, then uid).

    The rank filter on a literal lets Spark put a per-partition group limit
    before the shuffle, so only ``n`` rows per group cross the network.
    """
    w = Window.partitionBy("dt", "dn", "memberlevel").orderBy(F.col("paymoney").desc_nulls_last(), "uid")
    ranked = wide.withColumn("rownum", F.row_number().over(w))
    return ranked.where(F.col("rownum") <= n).select(
        "uid", "memberlevel", "register", "appregurl", "regsourcename", "adname", "sitename",
        "vip_level", "paymoney", F.col("rownum").cast("int"), "dt", "dn",
    )
