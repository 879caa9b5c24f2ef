from decimal import Decimal

from conftest import rows

from edupulse.operators import members as M

MEMBER = ("uid int, ad_id int, birthday string, email string, fullname string, iconurl string, lastlogin string, "
          "mailaddr string, memberlevel string, password string, paymoney string, phone string, qq string, "
          "register string, regupdatetime string, unitname string, userip string, zipcode string, dt string, dn string")
REGTYPE = ("uid int, appkey string, appregurl string, bdp_uuid string, createtime string, domain string, "
           "isranreg string, regsource string, regsourcename string, websiteid int, dt string, dn string")
AD = "adid int, adname string, dn string"
SITE = "siteid int, sitename string, siteurl string, delete int, createtime string, creator string, dn string"
PAY = "uid int, paymoney string, siteid int, vip_id int, dt string, dn string"
VIP = ("vip_id int, vip_level string, start_time string, end_time string, last_modify_time string, max_free string, "
       "min_free string, next_level string, operator string, dn string")


def member(uid, level="1", dt="20190722", dn="alpha", ad_id=1):
    return (uid, ad_id, None, None, f"n{uid}", None, None, None, level, "******", "9.99", None, None,
            f"2019-07-2{uid % 10}", None, None, None, None, dt, dn)


def reg(uid, created, websiteid=1, url="/sign_up/1", dn="alpha"):
    return (uid, "k", url, None, created, "d", "0", "1", "PC", websiteid, "20190722", dn)


def tier(vid, level, dn="alpha"):
    return (vid, level, "2019-01-01", "2019-12-31", "2019-01-02", "10", "1", "next", "op", dn)


def frames(spark, members, regs, pays, tiers=None):
    ads = spark.createDataFrame([(1, "ad1", "alpha"), (1, "ad1", "alpha")], AD)
    sites = spark.createDataFrame([(1, "site1", "u", 0, "c", "x", "alpha")], SITE)
    tiers = spark.createDataFrame(tiers or [tier(1, "gold"), tier(2, "silver")], VIP)
    return (spark.createDataFrame(members, MEMBER), spark.createDataFrame(regs, REGTYPE), ads, sites,
            spark.createDataFrame(pays, PAY), tiers)


def test_wide_counts_each_payment_once(spark):
    inputs = frames(
        spark,
        [member(1), member(2)],
        [reg(1, "2019-07-22 10:00:00", url="/a_b"), reg(1, "2019-07-22 09:00:00", url="/first"), reg(2, None)],
        [(1, "100", 1, 1, "20190722", "alpha"), (1, "50.00", 1, 2, "20190723", "alpha"),
         (1, "", 1, 1, "20190723", "alpha"), (2, "x", 1, 9, "20190722", "alpha")],
    )
    wide = M.member_wide(*inputs)
    assert wide.columns == M.WIDE_COLUMNS
    got = rows(wide.select("uid", "paymoney", "appregurl", "adname", "sitename", "vip_id", "vip_level"), ["uid"])
    assert got == [
        (1, Decimal("150.0000"), "/first", "ad1", "site1", 1, "silver"),
        (2, None, "/sign_up/1", "ad1", "site1", None, None),
    ]


def test_detail_multiplies(spark):
    inputs = frames(
        spark, [member(1)], [reg(1, "a"), reg(1, "b")],
        [(1, "100", 1, 1, "20190722", "alpha"), (1, "50", 1, 2, "20190722", "alpha")],
    )
    detail = M.member_detail(*inputs)
    assert detail.count() == 2 * 2 * 2  # two registrations x two payments x repeated advert line


def test_history_worked_example(spark):
    pays = spark.createDataFrame(
        [(1, "100", 1, 1, "20190722", "alpha"), (1, "50", 1, 2, "20190722", "alpha"),
         (1, "30", 1, 1, "20190724", "alpha")], PAY)
    tiers = spark.createDataFrame([tier(1, "1"), tier(2, "2")], VIP)
    hist = rows(M.member_history(pays, tiers), ["start_time"])
    assert hist == [
        (1, Decimal("150.0000"), "2", "2019-07-22", "2019-07-24", "alpha"),
        (1, Decimal("180.0000"), "1", "2019-07-24", "9999-12-31", "alpha"),
    ]


def test_incremental_history_equals_rebuild(spark):
    pay_rows = [
        (1, "100", 1, 1, "20190722", "alpha"), (1, "50", 1, 2, "20190722", "alpha"),
        (1, "30", 1, 1, "20190724", "alpha"), (2, "5", 1, 2, "20190723", "beta"),
        (1, "7", 1, 1, "20190723", "alpha"), (3, "1", 1, 9, "20190723", "alpha"),
    ]
    pays = spark.createDataFrame(pay_rows, PAY)
    tiers = spark.createDataFrame([tier(1, "1"), tier(2, "2"), tier(2, "2", "beta")], VIP)
    empty = spark.createDataFrame([], "uid int, paymoney decimal(18,4), vip_level string, start_time string, end_time string, dn string")
    hist = empty
    # Days out of order and a repeated day must give the same history.
    for day in ["20190722", "20190724", "20190723", "20190724"]:
        daily = M.daily_payments(pays.where(pays.dt == day), tiers)
        hist = M.update_history(hist, daily, [day])
        hist = spark.createDataFrame(hist.collect(), empty.schema)
    assert rows(hist, ["dn", "uid", "start_time"]) == rows(M.member_history(pays, tiers), ["dn", "uid", "start_time"])


def test_a_withdrawn_payment_leaves_the_history(spark):
    tiers = spark.createDataFrame([tier(1, "1")], VIP)
    before = spark.createDataFrame([(1, "5", 1, 1, "20190722", "alpha"), (1, "7", 1, 1, "20190723", "alpha"), (2, "3", 1, 1, "20190722", "alpha")], PAY)
    after = before.where("not (uid = 2 or uid = 1 and dt = '20190722')")
    hist = M.update_history(M.member_history(before, tiers), M.daily_payments(after.where("dt = '20190722'"), tiers), ["20190722"])
    assert rows(hist) == rows(M.member_history(after, tiers)) == [(1, Decimal("7.0000"), "1", "2019-07-23", "9999-12-31", "alpha")]


def test_members_by_keeps_null_and_underscores(spark):
    wide = spark.createDataFrame(
        [("/a_b", "20190722", "alpha"), ("/a_b", "20190722", "alpha"), (None, "20190722", "alpha")],
        "appregurl string, dt string, dn string")
    got = rows(M.members_by(wide, "appregurl"), ["num"])
    assert got == [(None, 1, "20190722", "alpha"), ("/a_b", 2, "20190722", "alpha")]


def test_top_payers_nulls_last_then_uid(spark):
    cols = ("uid int, memberlevel string, register string, appregurl string, regsourcename string, adname string, "
            "sitename string, vip_level string, paymoney decimal(18,4), dt string, dn string")
    data = [(u, lvl, None, None, None, None, None, None, pm, "d", "alpha") for u, lvl, pm in [
        (1, "1", None), (2, "1", Decimal(5)), (3, "1", Decimal(5)), (4, "1", Decimal(9)), (5, "1", Decimal(1)),
        (6, None, None), (7, None, Decimal(1))]]
    got = rows(M.top_payers(spark.createDataFrame(data, cols)).select("uid", "memberlevel", "rownum"), ["memberlevel", "rownum"])
    assert got == [(7, None, 1), (6, None, 2), (4, "1", 1), (2, "1", 2), (3, "1", 3)]


def test_detail_keeps_members_without_payments_once(spark):
    inputs = frames(
        spark, [member(1), member(2), member(3)], [reg(1, "a"), reg(2, "b")],
        [(1, "5", 1, 1, f"2019072{i % 3}", "alpha") for i in range(40)],
    )
    detail = M.member_detail(*inputs)
    counts = {r.uid: r["count"] for r in detail.groupBy("uid").count().collect()}
    assert counts == {1: 80, 2: 2, 3: 2}  # the advert line is repeated, so every row doubles
    assert detail.where("uid = 3 and paymoney is null").count() == 2


def test_payment_without_day_has_no_start(spark):
    pays = spark.createDataFrame([(1, "5", 1, 1, None, "alpha")], PAY)
    tiers = spark.createDataFrame([tier(1, "1")], VIP)
    assert rows(M.daily_payments(pays, tiers).select("start_time")) == [(None,)]
