"""Whole-table checks against small pure-Python models of each rule, on the odd landing folder.

The models re-state the cleaning and stream rules line by line in plain
Python (json, Decimal, sets of seconds) and are compared with the Spark
results as multisets.
"""

import json
import os
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from edupulse.plans import stream_queries as SQ
from edupulse.sources import specs as S
from edupulse.sources.logs import clean
from edupulse.sources.raw import line_table_for, read_lines

INT = re.compile(r"-?[0-9]+")


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"))


def model_clean(spec, line):
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    row = []
    for c in spec.columns:
        v = next((obj[k] for k in c.json_keys if obj.get(k) is not None), None)
        if c.kind == "int":
            if v is None:
                row.append(0)
                continue
            if isinstance(v, (bool, float)) or not INT.fullmatch(str(v)) or not -(2**31) <= int(str(v)) < 2**31:
                return None
            row.append(int(str(v)))
        elif c.kind in ("score", "score_or_zero"):
            if v is None:
                if c.kind == "score":
                    return None
                row.append(Decimal("0.0"))
                continue
            try:
                d = Decimal(str(v).strip()).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
            except ArithmeticError:
                return None
            if abs(d) >= 1000:
                return None
            row.append(d)
        else:
            row.append(as_text(v))
    return tuple(row)


@pytest.mark.parametrize("spec", S.ALL_SPECS, ids=lambda s: s.table)
def test_cleaning_matches_model(spark, odd, spec):
    table = line_table_for(spec)
    where = f" WHERE file = '{spec.file}'" if table != "answer_log" else ""
    lines = [r[0] for r in duckdb.sql(f"SELECT line FROM '{odd}/{table}.parquet'{where}").fetchall()]
    expected = Counter(r for r in (model_clean(spec, line) for line in lines) if r is not None)
    got = Counter(tuple(r) for r in clean(read_lines(spark, odd, spec), spec).collect())
    assert got == expected


def messages(base, table):
    rows = duckdb.sql(f'SELECT DISTINCT "partition", "offset", arrival_ts, value FROM \'{base}/{table}.parquet\'').fetchall()
    return sorted(rows, key=lambda r: (r[2], r[0], r[1]))


def model_plays(base):
    out = []
    for _, _, _, value in messages(base, "play_msgs"):
        try:
            obj = json.loads(value)
        except (TypeError, ValueError):
            continue
        if not isinstance(obj, dict):
            continue
        vals = {}
        for k in ["uid", "cwareid", "videoid", "chapterid", "edutypeid", "subjectid", "speed", "ps", "pe", "ts", "te"]:
            x = obj.get(k)
            if x is None:
                vals[k] = 0
                continue
            limit = 2**63 if k in ("ts", "te") else 2**31
            if isinstance(x, (bool, float)) or not INT.fullmatch(str(x)) or not -limit <= int(str(x)) < limit:
                vals = None
                break
            vals[k] = int(str(x))
        if vals is None or vals["pe"] < vals["ps"] or vals["te"] < vals["ts"]:
            continue
        out.append(vals)
    return out


def test_video_progress_matches_model(spark, odd):
    seen, totals = {}, {}
    for p in model_plays(odd):
        key = (p["uid"], p["cwareid"], p["videoid"])
        secs = set(range(p["ps"], p["pe"]))
        new = len(secs - seen.setdefault(key, set()))
        seen[key] |= secs
        wall = (p["te"] - p["ts"]) // 1000
        t, e, c = totals.get(key, (0, 0, 0))
        totals[key] = (t + wall, e + ((wall * new) // (p["pe"] - p["ps"]) if p["pe"] > p["ps"] else 0), c + new)
    expected = Counter(k + v for k, v in totals.items())
    assert Counter(tuple(r) for r in SQ.video_progress(spark, odd).collect()) == expected


def test_watched_intervals_match_model(spark, odd):
    ranges = {}
    for p in model_plays(odd):
        ranges.setdefault((p["uid"], p["cwareid"], p["videoid"]), []).append((p["ps"], p["pe"]))
    expected = Counter()
    for key, rs in ranges.items():
        merged = []
        for s, e in sorted(rs):
            if merged and s <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], e)
            else:
                merged.append([s, e])
        expected[key + (",".join(f"{s}-{e}" for s, e in merged),)] += 1
    assert Counter(tuple(r) for r in SQ.watched_intervals(spark, odd).collect()) == expected


def test_answered_questions_match_model(spark, odd):
    groups = {}
    for _, _, _, value in messages(odd, "quiz_msgs"):
        if value is None:
            continue
        f = value.rstrip("\t").split("\t")
        if len(f) != 6 or not all(INT.fullmatch(x) and -(2**31) <= int(x) < 2**31 for x in f[:4]):
            continue
        g = groups.setdefault(tuple(int(x) for x in f[:3]), [set(), []])
        g[0].add(int(f[3]))
        g[1].append(f[5])
    expected = Counter(k + (tuple(sorted(q)), len(q), min(t), max(t)) for k, (q, t) in groups.items())
    got = Counter((r[0], r[1], r[2], tuple(r[3]), r[4], r[5], r[6]) for r in SQ.answered_questions(spark, odd).collect())
    assert got == expected


def test_page_paths_match_model(spark, odd):
    counts, pairs = Counter(), {}
    for _, _, _, value in messages(odd, "page_msgs"):
        try:
            obj = json.loads(value)
        except (TypeError, ValueError):
            continue
        if not isinstance(obj, dict):
            continue
        ids = []
        for k in ("last_page_id", "page_id", "next_page_id"):
            x = obj.get(k)
            ok = x is not None and not isinstance(x, (bool, float)) and INT.fullmatch(str(x)) and -(2**31) <= int(str(x)) < 2**31
            ids.append(int(str(x)) if ok else None)
        if None in ids:
            continue
        counts[ids[1]] += 1
        pairs[ids[1]] = min(pairs.get(ids[1], (ids[0], ids[2])), (ids[0], ids[2]))
    expected = Counter((p, pairs[p][0], pairs[p][1], n) for p, n in counts.items())
    assert Counter(tuple(r) for r in SQ.page_path_counts(spark, odd).collect()) == expected


def test_registrations_and_windows_match_model(spark, odd):
    from datetime import timedelta

    kept = []
    for part, off, arrival, value in messages(odd, "register_msgs"):
        if value is None:
            continue
        f = value.rstrip("\t").split("\t")
        if len(f) != 3:
            continue
        kept.append((part, off, f[0], {"1": "PC", "2": "APP"}.get(f[1], "Other"), f[2], arrival))
    got = Counter((r.partition, r.offset, r.uid, r.app_name, r.createtime) for r in SQ.parse_registrations(spark, odd).collect())
    assert got == Counter(k[:5] for k in kept)
    windows = Counter()
    for *_, app, _, arrival in kept:
        epoch = arrival.timestamp()
        first = (int(epoch // 6) * 6) - 54
        for k in range(10):
            start = first + 6 * k
            if start <= epoch < start + 60:
                windows[(start, app)] += 1
    got_w = Counter()
    for r in SQ.registration_window(spark, odd).collect():
        start = r.window_start.replace(tzinfo=__import__("datetime").timezone.utc).timestamp()
        assert r.window_end - r.window_start == timedelta(seconds=60)
        got_w[(int(start), r.app_name)] += r.num
    assert got_w == windows


def test_page_views_and_provinces_match_model(spark, odd):
    ranges = duckdb.sql(f"SELECT ip_start, ip_end, province FROM '{odd}/ip_ranges.parquet'").fetchall()

    def province(ip):
        m = re.fullmatch(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)", ip.strip())
        if not m or any(int(x) > 255 for x in m.groups()):
            return "unknown"
        v = sum(int(x) << s for x, s in zip(m.groups(), (24, 16, 8, 0)))
        return next((p for lo, hi, p in ranges if lo <= v <= hi), "unknown")

    expected = Counter()
    for part, off, _, value in messages(odd, "page_msgs"):
        try:
            obj = json.loads(value)
        except (TypeError, ValueError):
            continue
        if not isinstance(obj, dict):
            continue
        ids = []
        for k in ("last_page_id", "page_id", "next_page_id"):
            x = obj.get(k)
            ok = x is not None and not isinstance(x, (bool, float)) and INT.fullmatch(str(x)) and -(2**31) <= int(str(x)) < 2**31
            ids.append(int(str(x)) if ok else None)
        if None in ids:
            continue
        ip = as_text(obj.get("ip")) if obj.get("ip") is not None else ""
        expected[(part, off, ip, province(ip))] += 1
    got = Counter(tuple(r) for r in SQ.click_province(spark, odd).collect())
    assert got == expected


def test_rejected_lines_match_model(spark, odd):
    from edupulse.plans import batch_queries as B

    expected = set()
    for spec in S.ALL_SPECS:
        table = line_table_for(spec)
        where = f" WHERE file = '{spec.file}'" if table != "answer_log" else ""
        for line_no, line in duckdb.sql(f"SELECT line_no, line FROM '{odd}/{table}.parquet'{where}").fetchall():
            if model_clean(spec, line) is None:
                expected.add((table, line_no, spec.file, line))
    got = {(r.source_table, r.line_no, r.file, r.line) for r in B.rejected_log_lines(spark, odd).collect()}
    assert got == expected


@pytest.mark.parametrize(
    "table,kept,dropped",
    [
        ("register_msgs", "parse_registrations", "rejected_registrations"),
        ("quiz_msgs", "parse_quiz_answers", "rejected_quiz_answers"),
        ("page_msgs", "parse_page_views", "rejected_page_views"),
        ("play_msgs", "parse_plays", "rejected_plays"),
    ],
)
def test_every_message_is_kept_or_set_apart(spark, odd, table, kept, dropped):
    from edupulse.operators import mastery as MA
    from edupulse.operators import pages as P
    from edupulse.operators import registrations as R
    from edupulse.operators import video as VI
    from edupulse.sources.raw import read_messages

    fns = {f.__name__: f for f in [R.parse_registrations, R.rejected_registrations, MA.parse_quiz_answers,
                                   MA.rejected_quiz_answers, P.parse_page_views, P.rejected_page_views,
                                   VI.parse_plays, VI.rejected_plays]}
    msgs = read_messages(spark, odd, table)
    keys_kept = {(r.partition, r.offset) for r in fns[kept](msgs).select("partition", "offset").collect()}
    keys_dropped = {(r.partition, r.offset) for r in fns[dropped](msgs).select("partition", "offset").collect()}
    everything = {(p, o) for p, o, _, _ in messages(odd, table)}
    assert not keys_kept & keys_dropped
    assert keys_kept | keys_dropped == everything


def test_event_time_windows_match_model(spark, odd):
    from datetime import datetime, timezone

    windows = Counter()
    for _, _, _, value in messages(odd, "register_msgs"):
        if value is None:
            continue
        f = value.rstrip("\t").split("\t")
        if len(f) != 3:
            continue
        try:
            t = datetime.strptime(f[2], "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc).timestamp()
        except ValueError:
            continue
        app = {"1": "PC", "2": "APP"}.get(f[1], "Other")
        first = int(t // 6) * 6 - 54
        for k in range(10):
            start = first + 6 * k
            if start <= t < start + 60:
                windows[(start, app)] += 1
    got = Counter()
    for r in SQ.registration_window_by_event_time(spark, odd).collect():
        got[(int(r.window_start.replace(tzinfo=timezone.utc).timestamp()), r.app_name)] += r.num
    assert got == windows
