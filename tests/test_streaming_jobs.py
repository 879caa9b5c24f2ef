import json
import random
from datetime import datetime, timedelta

import pandas as pd
from conftest import rows
from pyspark.sql import types as T

from edupulse.functions.intervals import progress_fold, unread_messages
from edupulse.operators import mastery as MA
from edupulse.operators import registrations as R
from edupulse.operators import video as VI
from edupulse.operators import geo as G
from edupulse.operators import pages as P
from edupulse.sources import archive
from edupulse.sources.archive import merge_archive, read_archive
from edupulse.sources.warehouse import Warehouse
from edupulse.streaming import jobs as SJ
from edupulse.streaming.topics import MESSAGE_SCHEMA, first_deliveries, offsets_read, read_topic_files

DRAIN = {"availableNow": True}
T0 = datetime(2024, 3, 4)


def segment_rows(values, start, dup_every=7):
    out = []
    for i, v in enumerate(values):
        rec = (i % 3, start + i, T0 + timedelta(seconds=start + i), v)
        out.append(rec)
        if i % dup_every == 0:
            out.append(rec)  # a redelivered copy
    return out


def write_segment(spark, path, recs):
    spark.createDataFrame(recs, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def run_in_two_legs(spark, tmp_path, segments, start_job):
    """Feed the first segments, stop, add the rest, restart from the checkpoint."""
    topic, ckpt = str(tmp_path / "topic"), str(tmp_path / "ckpt")
    out = Warehouse(spark, str(tmp_path / "out"))
    half = len(segments) // 2
    for seg in segments[:half]:
        write_segment(spark, topic, seg)
    SJ.await_all(start_job(read_topic_files(spark, topic), out, ckpt))
    for seg in segments[half:]:
        write_segment(spark, topic, seg)
    SJ.await_all(start_job(read_topic_files(spark, topic), out, ckpt))
    every = [r for seg in segments for r in seg]
    return out, spark.createDataFrame(every, MESSAGE_SCHEMA)


def make_segments(values, n=4):
    size = (len(values) + n - 1) // n
    return [segment_rows(values[i * size:(i + 1) * size], i * size) for i in range(n)]


def test_registration_totals_survive_restart(spark, tmp_path):
    rnd = random.Random(1)
    values = [f"{i}\t{rnd.choice(['1', '2', '3', ' 2'])}\tt" + rnd.choice(["", "\t", "\tx"]) for i in range(80)] + [None, ""]
    out, every = run_in_two_legs(
        spark, tmp_path, make_segments(values),
        lambda src, o, c: SJ.registration_stream_job(src, o, c, DRAIN))
    schema = T.StructType([T.StructField("app_name", T.StringType()), T.StructField("num", T.LongType())])
    got = rows(out.read_latest(SJ.REGISTRATION_TOTALS, ["app_name"], schema), ["app_name"])
    assert got == rows(R.registration_totals(R.parse_registrations(every)), ["app_name"])
    salted = rows(out.read_batch(SJ.REGISTRATION_SALTED, 10**9, schema), ["app_name"])
    assert salted == got


def test_mastery_stream_equals_batch(spark, tmp_path):
    rnd = random.Random(2)
    values = [f"{rnd.randint(1, 3)}\t1\t{rnd.randint(1, 2)}\t{rnd.randint(1, 5)}\t{rnd.choice('01')}\tt{i:03d}"
              for i in range(120)] + ["1\t1\t1\tq\t1\tt", None]
    out, every = run_in_two_legs(
        spark, tmp_path, make_segments(values), lambda src, o, c: SJ.mastery_stream_job(src, o, c, DRAIN))
    expected = MA.point_mastery(MA.parse_quiz_answers(every))
    key = ["userid", "courseid", "pointid"]
    assert rows(out.read_latest(SJ.POINT_DETAIL, key, expected.schema), key) == rows(expected, key)
    hist = MA.answered_questions(MA.parse_quiz_answers(every))
    assert rows(out.read_latest(SJ.POINT_HISTORY, key, hist.schema), key) == rows(hist, key)


def test_page_stream_equals_batch(spark, tmp_path):
    rnd = random.Random(3)
    ranges = spark.createDataFrame([(167772160, 167837695, "A"), (167837696, 167903231, "B")],
                                   "ip_start long, ip_end long, province string")

    def v(i):
        page = rnd.choice([1, 1, 2, 3, 5])
        ip = rnd.choice(["10.0.1.1", "10.1.2.3", "", "1.2.3.4"])
        return json.dumps({"uid": str(i), "ip": ip, "last_page_id": str(page - 1), "page_id": str(page),
                           "next_page_id": str(page + 1)})

    values = [v(i) for i in range(60)] + ["{bad"]
    out, every = run_in_two_legs(
        spark, tmp_path, make_segments(values), lambda src, o, c: SJ.page_stream_job(src, ranges, o, c, DRAIN))
    views = P.parse_page_views(every)
    assert rows(out.read(SJ.PAGE_JUMP_RATE), ["page_id"]) == rows(P.page_jump_rate(P.page_path_counts(views)), ["page_id"])
    clicks = G.province_clicks(G.with_province(views, ranges))
    assert rows(out.read(SJ.PROVINCE_TOTALS), ["province"]) == rows(clicks, ["province"])
    assert rows(out.read(SJ.TOP_PROVINCES), ["province"]) == rows(G.top_provinces(clicks), ["province"])


def test_video_stream_equals_batch(spark, tmp_path):
    rnd = random.Random(4)
    values = []
    for i in range(150):
        ps = rnd.randint(0, 50)
        values.append(json.dumps({"uid": rnd.randint(1, 2), "cwareid": 1, "videoid": rnd.randint(1, 3),
                                  "chapterid": rnd.randint(1, 2), "edutypeid": 1, "subjectid": 2,
                                  "sourceType": rnd.choice(["PC", "pc ", None]), "speed": 1, "ts": 1000 * i,
                                  "te": 1000 * i + rnd.randint(0, 30000), "ps": ps, "pe": ps + rnd.randint(0, 20)}))
    values += ["{bad", json.dumps({"ps": 5, "pe": 1})]
    out, every = run_in_two_legs(
        spark, tmp_path, make_segments(values), lambda src, o, c: SJ.video_stream_job(src, o, c, DRAIN))
    plays = VI.parse_plays(every)
    expected = VI.video_progress(plays)
    assert rows(out.read_latest(SJ.VIDEO_DETAIL, VI.VIDEO_KEY, expected.schema), VI.VIDEO_KEY) == rows(expected, VI.VIDEO_KEY)
    iv = VI.watched_intervals(plays)
    assert rows(out.read_latest(SJ.VIDEO_INTERVALS, VI.VIDEO_KEY, iv.schema), VI.VIDEO_KEY) == rows(iv, VI.VIDEO_KEY)
    for key, table in SJ.PLAY_TOTAL_TABLES.items():
        exp = VI.play_time_by(plays, key)
        assert rows(out.read_latest(table, [key], exp.schema), [key]) == rows(exp, [key])


def test_raw_archive_keeps_every_message_once(spark, tmp_path):
    values = ["a", "", None, "b\tc", "two\nlines", "ends\r\n", "{\"x\":1}"] * 3
    topic = str(tmp_path / "topic")
    for seg in make_segments(values, 3):
        write_segment(spark, topic, seg)
    path = str(tmp_path / "archive")
    SJ.await_all([SJ.raw_archive_job({"qz_log": read_topic_files(spark, topic)}, path, str(tmp_path / "ck"), DRAIN)])
    found = read_archive(spark, path).collect()
    assert sorted(r.value for r in found) == sorted(v for v in values if v is not None)
    assert {r.topic for r in found} == {"qz_log"}


def test_rate_cap():
    from edupulse.streaming.topics import offsets_per_trigger

    assert offsets_per_trigger(10, 6, 3) == 180
    assert offsets_per_trigger(0, 6) == 1


class RecordingTarget:
    """Stands in for a database: keeps the latest row per key, as an upsert would."""

    def __init__(self):
        self.tables = {}

    def upsert(self, table, df, keys):
        rows = self.tables.setdefault(table, {})
        for r in df.collect():
            rows[tuple(r[k] for k in keys)] = tuple(r)

    def replace_whole(self, table, df):
        self.tables[table] = {i: tuple(r) for i, r in enumerate(df.collect())}


def test_mastery_upserts_reach_the_database(spark, tmp_path):
    rnd = random.Random(5)
    values = [f"{rnd.randint(1, 3)}\t1\t{rnd.randint(1, 2)}\t{rnd.randint(1, 5)}\t{rnd.choice('01')}\tt{i:03d}"
              for i in range(60)]
    db = RecordingTarget()
    out, every = run_in_two_legs(
        spark, tmp_path, make_segments(values), lambda src, o, c: SJ.mastery_stream_job(src, o, c, DRAIN, db=db))
    expected = rows(MA.point_mastery(MA.parse_quiz_answers(every)), ["userid", "courseid", "pointid"])
    assert sorted(db.tables[SJ.POINT_DETAIL].values()) == expected


def test_a_partition_an_hour_behind_loses_nothing(spark, tmp_path):
    values = [f"{i % 5}\t1\t1\t{i}\t1\tt{i:03d}" for i in range(40)]
    on_time = [(0, i, T0 + timedelta(hours=1, seconds=i), v) for i, v in enumerate(values)]
    behind = [(1, i, T0 + timedelta(seconds=i), v) for i, v in enumerate(values)]
    # the late partition's messages follow in later batches, unsorted and with copies
    segments = [on_time[:20], on_time[20:], behind[30:] + behind[:10], behind[10:30] + behind[:5]]
    out, every = run_in_two_legs(spark, tmp_path, segments, lambda src, o, c: SJ.mastery_stream_job(src, o, c, DRAIN))
    expected = MA.point_mastery(MA.parse_quiz_answers(every))
    key = ["userid", "courseid", "pointid"]
    found = rows(out.read_latest(SJ.POINT_DETAIL, key, expected.schema), key)
    assert found == rows(expected, key) and sum(r[3] for r in found) == 80


def test_windows_by_event_time_on_a_stream(spark, tmp_path):
    values = [f"{i}\t1\t2024-03-04 10:00:{i % 60:02d}" for i in range(60)]
    out, every = run_in_two_legs(
        spark, tmp_path, make_segments(values), lambda src, o, c: SJ.registration_stream_job(src, o, c, DRAIN, event_time_delay="1 hour"))
    expected = R.registration_window(R.with_event_time(R.parse_registrations(every)), "event_ts")
    key = ["window_start", "window_end", "app_name"]
    assert rows(out.read_latest(SJ.REGISTRATION_WINDOWS, key, expected.schema), key) == rows(expected, key)


def test_extreme_valid_values_give_a_result_in_batch_and_stream(spark, tmp_path):
    low, high, first, last = -(2**31), 2**31 - 1, -(2**63), 2**63 - 1
    play = lambda **more: json.dumps({"uid": 1, "cwareid": 1, "videoid": 1, "ts": 0, "te": 5000, "ps": 0, "pe": 10} | more)
    values = [play(), play(ps=low, pe=high, ts=first, te=last), play(ps=5, pe=20)]
    out, every = run_in_two_legs(spark, tmp_path, make_segments(values, 2), lambda src, o, c: SJ.video_stream_job(src, o, c, DRAIN))
    expected = VI.video_progress(VI.parse_plays(every))
    wall = (2**64 - 1) // 1000
    new = 2**32 - 1 - 10
    assert rows(expected) == [(1, 1, 1, wall + 10, 5 + wall * new // (2**32 - 1), 2**32 - 1)]
    assert rows(out.read_latest(SJ.VIDEO_DETAIL, VI.VIDEO_KEY, expected.schema)) == rows(expected)
    assert rows(VI.play_time_by(VI.parse_plays(every), "chapterid")) == [(0, wall + 10)]


def test_a_mastery_that_needs_more_digits_is_null(spark):
    answers = spark.range(3001).selectExpr("1 userid", "1 courseid", "1 pointid", "cast(id as int) questionid", "'1' istrue", "'t' createtime")
    (row,) = MA.point_mastery(answers).collect()
    assert (row.qz_count, float(row.correct_rate), row.mastery_rate) == (3001, 1.0, None)


def test_console_sink_prints_each_batch(spark, tmp_path):
    topic = str(tmp_path / "topic")
    write_segment(spark, topic, segment_rows(["1\t1\tt", "2\t2\tt"], 0))
    totals = R.registration_totals(R.parse_registrations(read_topic_files(spark, topic), dedupe=False))
    query = SJ.console_sink(totals, "shown", str(tmp_path / "ck"), DRAIN)
    SJ.await_all([query])
    assert query.lastProgress["sink"]["description"].startswith("org.apache.spark.sql.execution.streaming.ConsoleTable")


def test_video_progress_does_not_depend_on_the_order_of_batches(spark, tmp_path):
    rnd = random.Random(6)

    def play(i):
        ps = rnd.randint(0, 60)
        return json.dumps({"uid": i % 2, "cwareid": 1, "videoid": 1, "ts": 0, "te": rnd.randint(0, 90_000), "ps": ps, "pe": ps + rnd.randint(0, 30)})

    on_time = [(0, i, T0 + timedelta(hours=1, seconds=i), play(i)) for i in range(40)]
    behind = [(1, i, T0 + timedelta(seconds=i), play(i)) for i in range(40)]
    segments = [on_time[:20], on_time[20:], behind[30:] + behind[:10], behind[10:30] + behind[:5]]
    out, every = run_in_two_legs(spark, tmp_path, segments, lambda src, o, c: SJ.video_stream_job(src, o, c, DRAIN))
    expected = VI.video_progress(VI.parse_plays(every))
    assert rows(out.read_latest(SJ.VIDEO_DETAIL, VI.VIDEO_KEY, expected.schema), VI.VIDEO_KEY) == rows(expected, VI.VIDEO_KEY)


class KeptState:
    """Stands in for the state that Spark keeps for a key."""

    exists = False

    def update(self, value):
        self.exists, self.get = True, value


def test_offsets_read_are_kept_as_ranges():
    state, fold, rnd = KeptState(), unread_messages(), random.Random(8)
    read = lambda offsets: [o for part in fold((0, 0), iter([pd.DataFrame({"offset": offsets})]), state) for o in part["offset"]]
    for begin in range(0, 1_000_000, 100_000):
        batch = list(range(begin, begin + 100_000))
        rnd.shuffle(batch)
        assert len(read(batch + batch[:50])) == 100_000
    assert state.get == ([0], [999_999])
    assert read([5, 999_999, 1_000_005, 1_000_005, 1_000_003]) == [1_000_005, 1_000_003] and read([1_000_004, 1_000_003]) == [1_000_004]
    assert state.get == ([0, 1_000_003], [999_999, 1_000_005])


def test_merging_the_archive_bounds_its_files_and_changes_no_message(spark, tmp_path):
    path, expected = str(tmp_path / "archive"), []

    def write(batch_id, n=3, day="20240304"):
        rows = [(t, f"{batch_id}\n{k % 2}", day) for t in ("qz_log", "page_topic") for k in range(n)]
        archive.archive_batch(spark.createDataFrame(rows, "topic string, value string, dt string").coalesce(1), path, batch_id)
        expected.extend(rows)

    def found():
        return sorted((r.topic, r.value, r.dt) for r in read_archive(spark, path).collect())

    assert found() == [] and merge_archive(spark, path) is None
    for batch_id in range(12):
        write(batch_id)
    assert merge_archive(spark, path) == 10 and found() == sorted(expected)  # the newest batch may still be replayed
    assert len(read_archive(spark, path).inputFiles()) == 2 * 2
    assert merge_archive(spark, path) == 10 and found() == sorted(expected)
    (tmp_path / "archive" / "part=merged-11-x" / "topic=qz_log" / "dt=20240304").mkdir(parents=True)  # a merge that failed half-way
    assert found() == sorted(expected)
    write(12, 0)
    write(13, 2, "20240305")
    write(14, 1, "20240305")
    assert merge_archive(spark, path) == 13 and found() == sorted(expected)
    assert len(read_archive(spark, path).inputFiles()) == 2 * 3


def state_operators(queries):
    SJ.await_all(queries)
    return [s["operatorName"] for q in queries for s in q.lastProgress["stateOperators"]]


def test_page_views_are_read_once_and_without_a_state_store(spark, tmp_path):
    ranges = spark.createDataFrame([(167772160, 167837695, "A")], "ip_start long, ip_end long, province string")
    topic = str(tmp_path / "topic")
    write_segment(spark, topic, segment_rows(['{"ip": "10.0.1.1", "last_page_id": "1", "page_id": "2", "next_page_id": "3"}', "{bad"], 0))
    queries = SJ.page_stream_job(read_topic_files(spark, topic), ranges, Warehouse(spark, str(tmp_path / "out")), str(tmp_path / "ck"), DRAIN)
    assert len(queries) == 1 and state_operators(queries) == []


def test_a_message_is_delivered_once_across_batches(spark):
    layout = "topic string, partition int, part bigint, ps bigint, pe bigint"
    read, found = spark.createDataFrame([], layout), []
    for offsets in ([3, 1, 2, 2, 9_999, 10_000], [2, 4, 10_000, 1_000_000], [0, 4, 5, 999_999]):
        batch = spark.createDataFrame([(p, o, T0, "v") for p in (0, 1) for o in offsets], MESSAGE_SCHEMA)
        found += [sorted(r.offset for r in first_deliveries(batch, read).collect() if r.partition == 1)]
        read = spark.createDataFrame(offsets_read(batch, read).collect(), layout)
    assert found == [[1, 2, 3, 9_999, 10_000], [4, 1_000_000], [0, 5, 999_999]]
    assert rows(read.where("partition = 1").select("ps", "pe"), ["ps"]) == [(0, 6), (9_999, 10_001), (999_999, 1_000_000), (1_000_000, 1_000_001)]


def test_only_registration_windows_keep_streaming_state(spark, tmp_path):
    topic = str(tmp_path / "topic")
    write_segment(spark, topic, segment_rows(["1\t1\tt", "2\t2\tt", "bad"], 0))
    queries = SJ.registration_stream_job(read_topic_files(spark, topic), Warehouse(spark, str(tmp_path / "out")), str(tmp_path / "ck"), DRAIN)
    assert sorted(state_operators(queries)) == ["applyInPandasWithState", "stateStoreSave"]


def test_one_call_folds_the_plays_of_many_videos():
    state, fold = KeptState(), progress_fold()

    def read(*plays):
        names = ["userid", "cwareid", "videoid", "arrived", "partition", "offset", "ps", "pe", "ts", "te"]
        (found,) = fold((0,), iter([pd.DataFrame(plays, columns=names)]), state)
        return [tuple(r) for r in found.itertuples(index=False)]

    first = read((1, 1, 1, 5, 0, 5, 0, 10, 0, 10_000), (2, 1, 1, 6, 0, 6, 3, 3, 0, 4_000), (1, 1, 1, 7, 0, 7, 5, 15, 0, 20_000))
    assert first == [(1, 1, 1, 30, 20, 15, "0-15"), (2, 1, 1, 4, 0, 0, "3-3")]
    # an earlier play that is read later owns its stretch; the other video has no new play and is not repeated
    assert read((1, 1, 1, 1, 0, 1, 0, 5, 0, 50_000)) == [(1, 1, 1, 80, 65, 15, "0-15")]


def test_visits_keep_no_streaming_state(spark, tmp_path):
    topic = str(tmp_path / "topic")
    write_segment(spark, topic, segment_rows(['{"uid": "u", "last_page_id": "1", "page_id": "2", "next_page_id": "3"}'], 0))
    query = SJ.visit_stream_job(read_topic_files(spark, topic), Warehouse(spark, str(tmp_path / "out")), str(tmp_path / "ck"), DRAIN)
    assert state_operators([query]) == []


def test_the_archive_keeps_no_streaming_state(spark, tmp_path):
    topic = str(tmp_path / "topic")
    write_segment(spark, topic, segment_rows(["a", "b"], 0))
    query = SJ.raw_archive_job({"qz_log": read_topic_files(spark, topic)}, str(tmp_path / "archive"), str(tmp_path / "ck"), DRAIN)
    assert state_operators([query]) == []
