import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from conftest import rows

from edupulse.operators import geo as G
from edupulse.operators import mastery as MA
from edupulse.operators import pages as P
from edupulse.operators import registrations as R
from edupulse.operators import video as VI

MSG = "partition int, offset long, arrival_ts timestamp, value string"
T0 = datetime(2024, 3, 4, 0, 0, 0)


def messages(spark, values, dup_first=False):
    data = [(0, i, T0 + timedelta(seconds=i), v) for i, v in enumerate(values)]
    if dup_first and data:
        data.append(data[0])
    return spark.createDataFrame(data, MSG)


def test_parse_registrations(spark):
    m = messages(spark, ["7\t2\t2024-01-01 09:00:05", "7\t2\t", "8\t1\t2024\t\t", None, "", "9\t 2\tx",
                         "1\t2\t3\t4", "5\t3\ty"], dup_first=True)
    got = rows(R.parse_registrations(m).select("offset", "uid", "app_name", "createtime"), ["offset"])
    assert got == [(0, "7", "APP", "2024-01-01 09:00:05"), (2, "8", "PC", "2024"), (5, "9", "Other", "x"),
                   (7, "5", "Other", "y")]


def test_one_registration_counts_in_ten_windows(spark):
    regs = R.parse_registrations(messages(spark, ["1\t1\tx"]))
    out = R.registration_window(regs)
    assert out.count() == 10
    assert all(r.window_start <= T0 < r.window_end for r in out.collect())


def test_salted_counts_equal_plain_counts(spark):
    rnd = random.Random(3)
    m = messages(spark, [f"{i}\t{rnd.choice(['1', '1', '1', '2', '0'])}\tt" for i in range(300)])
    regs = R.parse_registrations(m)
    plain = rows(R.registration_totals(regs), ["app_name"])
    for buckets in (1, 3, 17):
        assert rows(R.salted_counts(regs, buckets), ["app_name"]) == plain


def test_mastery_worked_example(spark):
    m = messages(spark, ["1\t2\t3\t1\t1\tt1", "1\t2\t3\t1\t0\tt2", "1\t2\t3\t2\t1\tt0", "1\t2\t3\t3\ttrue\tt3",
                         "1\t2\t3\tq4\t1\tt4", "1\t2\t3\t4\t1", "1\t2\t3\t4\t1\tt\t\t", "1\t2\t3\t99999999999\t1\tt"])
    ans = MA.parse_quiz_answers(m)
    assert ans.count() == 5
    hist = rows(MA.answered_questions(ans))
    assert hist == [(1, 2, 3, [1, 2, 3, 4], 4, "t", "t3")]
    detail = rows(MA.point_mastery(ans))
    assert detail == [(1, 2, 3, 5, 4, 3, Decimal("0.60"), Decimal("0.08"), "t", "t3")]


def test_mastery_example_from_spec(spark):
    m = messages(spark, ["1\t1\t1\t1\t1\ta", "1\t1\t1\t1\t0\tb", "1\t1\t1\t2\t1\tc", "1\t1\t1\t3\t1\td"])
    got = rows(MA.point_mastery(MA.parse_quiz_answers(m)).select("qz_sum", "qz_count", "qz_istrue", "correct_rate", "mastery_rate"))
    assert got == [(4, 3, 3, Decimal("0.75"), Decimal("0.08"))]


def view(last, page, nxt, ip="10.0.0.1"):
    return json.dumps({"uid": "1", "app_id": "1", "device_id": "d", "ip": ip, "last_page_id": last,
                       "page_id": page, "next_page_id": nxt})


def test_parse_page_views_and_paths(spark):
    m = messages(spark, [view("1", "2", "3"), view("0", 2, "1"), view("", "2", "3"), view("1", "2a", "3"),
                         '{"page_id":"2"', view("1", 2.0, "3"), json.dumps({"page_id": "3", "last_page_id": "2", "next_page_id": "4"})])
    v = P.parse_page_views(m)
    assert rows(v.select("offset"), ["offset"]) == [(0,), (1,), (6,)]
    assert rows(v.where("offset = 6").select("uid", "ip")) == [("", "")]
    assert rows(P.page_path_counts(v), ["page_id"]) == [(2, 0, 1, 2), (3, 2, 4, 1)]


def test_funnel_rates_half_even(spark):
    counts = spark.createDataFrame([(1, 8), (2, 1), (5, 3)], "page_id int, num long")
    assert rows(P.funnel_rates(counts), ["page_id"]) == [(1, 8, "100%"), (2, 1, "12%"), (3, 0, "0%")]
    ties = spark.createDataFrame([(1, 8), (2, 1), (3, 1)], "page_id int, num long")
    assert rows(P.funnel_rates(ties), ["page_id"])[2] == (3, 1, "100%")
    half = spark.createDataFrame([(1, 200), (2, 5), (3, 1000)], "page_id int, num long")
    assert [r[2] for r in rows(P.funnel_rates(half), ["page_id"])] == ["100%", "2%", "20000%"]


def test_province_lookup(spark):
    ranges = spark.createDataFrame(
        [(167772160, 167772415, "A"), (167837696, 167903231, "B"), (3232235520, 3232301055, "C")],
        "ip_start long, ip_end long, province string")
    ips = ["10.0.0.5", " 10.0.0.255 ", "10.0.1.0", "10.1.5.5", "192.168.3.4", "", "::1", "10.0.0", "256.0.0.1",
           "10.0.0.1.2", "010.000.000.001", "\t10.0.0.7\n", "0010.0.0.1", "10.0.0.99999999999"]
    m = messages(spark, [view("1", "1", "2", ip) for ip in ips])
    got = [r[1] for r in rows(G.with_province(P.parse_page_views(m), ranges).select("offset", "province"), ["offset"])]
    assert got == ["A", "A", "unknown", "B", "C", "unknown", "unknown", "unknown", "unknown", "unknown", "A", "A", "A",
                   "unknown"]
    plan = G.with_province(P.parse_page_views(m), ranges)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan


def test_merge_totals(spark):
    stored = spark.createDataFrame([("a", 2), ("b", 1)], "province string, num long")
    new = spark.createDataFrame([("b", 4), ("c", 3)], "province string, num long")
    assert rows(G.merge_totals(stored, new, ["province"]), ["province"]) == [("a", 2), ("b", 5), ("c", 3)]


def test_top_provinces_ties_by_name(spark):
    clicks = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "province string, num long")
    assert rows(G.top_provinces(clicks)) == [("c", 9), ("a", 5), ("b", 5)]


def play(ps, pe, ms, uid=1, cware=1, video=1, ts=1_000_000, **extra):
    d = {"uid": uid, "cwareid": cware, "videoid": video, "chapterid": 1, "edutypeid": 1, "subjectid": 1,
         "sourceType": "PC", "speed": 1, "ts": ts, "te": ts + ms, "ps": ps, "pe": pe}
    d.update(extra)
    return json.dumps(d)


def test_video_progress_worked_example(spark):
    m = messages(spark, [play(0, 100, 50000), play(50, 150, 100000), play(60, 80, 20000), play(200, 210, 10900)])
    plays = VI.parse_plays(m)
    assert rows(VI.video_progress(plays)) == [(1, 1, 1, 180, 110, 160)]
    assert rows(VI.watched_intervals(plays)) == [(1, 1, 1, "0-150,200-210")]


def test_video_order_matters_for_effect(spark):
    late_first = messages(spark, [play(50, 150, 100000), play(0, 100, 50000)])
    assert rows(VI.video_progress(VI.parse_plays(late_first))) == [(1, 1, 1, 150, 125, 150)]
    shared = messages(spark, [play(0, 10, 10000), play(0, 20, 20000)])
    assert rows(VI.video_progress(VI.parse_plays(shared))) == [(1, 1, 1, 30, 20, 20)]


def test_intervals_touch_and_zero_length(spark):
    m = messages(spark, [play(0, 10, 1000), play(10, 20, 1000), play(21, 30, 1000), play(40, 40, 1000),
                         play(30, 30, 1000)])
    assert rows(VI.watched_intervals(VI.parse_plays(m))) == [(1, 1, 1, "0-20,21-30,40-40")]


def test_play_rejections(spark):
    m = messages(spark, [play(5, 1, 1000), play(1, 5, 1000, te=0), play(1, 5, 1000, uid="7"), play(1, 5, 1000, uid="x"),
                         "{broken", play(1, 5, 1000, sourceType=None), json.dumps({"pe": 1})])
    got = rows(VI.parse_plays(m).select("offset", "userid", "sourcetype", "ts", "te"), ["offset"])
    assert got == [(2, 7, "PC", 1000000, 1001000), (5, 1, None, 1000000, 1001000), (6, 0, None, 0, 0)]
    assert VI.rejected_plays(m).count() == 4


def brute_force(plays_in_order):
    seen, out = {}, {}
    for key, ps, pe, ms in plays_in_order:
        s = seen.setdefault(key, set())
        wall = ms // 1000
        secs = set(range(ps, pe))
        new = len(secs - s)
        s |= secs
        t, e, c = out.get(key, (0, 0, 0))
        out[key] = (t + wall, e + ((wall * new) // (pe - ps) if pe > ps else 0), c + new)
    return sorted((k + v) for k, v in out.items())


def test_video_progress_matches_brute_force(spark):
    rnd = random.Random(7)
    plays, values = [], []
    for _ in range(400):
        key = (rnd.randint(1, 3), 1, rnd.randint(1, 4))
        ps = rnd.randint(0, 60)
        pe = ps + rnd.choice([0, 1, 3, 10, 25])
        ms = rnd.randint(0, 40000)
        plays.append((key, ps, pe, ms))
        values.append(play(ps, pe, ms, uid=key[0], cware=key[1], video=key[2]))
    m = messages(spark, values)
    assert rows(VI.video_progress(VI.parse_plays(m)), ["userid", "cwareid", "videoid"]) == brute_force(plays)


def test_windows_by_event_time(spark):
    regs = R.with_event_time(R.parse_registrations(messages(spark, ["1\t1\t2024-03-04 10:00:03", "2\t1\tnot a time"])))
    out = R.registration_window(regs.where("event_ts is not null"), "event_ts")
    starts = sorted(r.window_start for r in out.collect())
    assert len(starts) == 10 and starts[-1] == datetime(2024, 3, 4, 10, 0, 0)


def test_video_progress_many_nested_replays(spark):
    rnd = random.Random(11)
    plays, values = [], []
    for _ in range(300):
        ps = rnd.randint(0, 250)
        pe = ps + rnd.choice([0, 1, 2, 50, 120, 200])
        ms = rnd.randint(0, 90000)
        plays.append(((1, 1, 1), ps, pe, ms))
        values.append(play(ps, pe, ms))
    m = messages(spark, values)
    assert rows(VI.video_progress(VI.parse_plays(m))) == brute_force(plays)
