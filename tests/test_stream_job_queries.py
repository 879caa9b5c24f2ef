"""The streaming jobs over a landing folder equal the metrics of the whole message tables."""

import os
from collections import Counter

import pytest

from edupulse.operators import pages as P
from edupulse.plans import stream_jobs as CJ
from edupulse.plans import stream_queries as SQ
from edupulse.sources.raw import read_messages


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_registration_job(spark, base):
    assert bag(CJ.registration_stream_job(spark, base)) == bag(SQ.registration_totals(spark, base))


def test_mastery_job(spark, base):
    assert bag(CJ.mastery_stream_job(spark, base)) == bag(SQ.point_mastery(spark, base))


def test_page_job(spark, base):
    assert bag(CJ.page_stream_job(spark, base)) == bag(P.page_jump_rate(SQ.page_path_counts(spark, base)))


def test_video_job(spark, base):
    assert bag(CJ.video_stream_job(spark, base)) == bag(SQ.video_progress(spark, base))


def test_archive_job(spark, base):
    expected = Counter()
    for table, topic in [("register_msgs", "register_topic"), ("quiz_msgs", "qz_log"), ("page_msgs", "page_topic"),
                         ("play_msgs", "course_learn")]:
        msgs = read_messages(spark, base, table).dropDuplicates(["partition", "offset"]).where("value is not null")
        expected.update((topic, r.value) for r in msgs.collect())
    got = Counter((r.topic, r.value) for r in CJ.raw_archive_job(spark, base).collect())
    assert got == expected


@pytest.mark.parametrize("job, tables", [
    ("mastery_stream_job", ["quiz_msgs"]),
    ("page_stream_job", ["page_msgs", "ip_ranges"]),
    ("registration_stream_job", ["register_msgs"]),
    ("video_stream_job", ["play_msgs"]),
    ("visit_stream_job", ["page_msgs"]),
    ("raw_archive_job", ["register_msgs", "quiz_msgs", "page_msgs", "play_msgs"]),
])
def test_small_files_are_taken_in_together(spark, base, tmp_path, monkeypatch, job, tables):
    for table in tables:
        spark.read.parquet(f"{base}/{table}.parquet").limit(60).repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    monkeypatch.setattr(CJ, "new_run_folder", lambda spark, name: f"{tmp_path}/run")
    getattr(CJ, job)(spark, str(tmp_path))
    for query in (tmp_path / "run/checkpoints").iterdir():
        assert [f.name for f in (query / "commits").iterdir() if f.name.isdigit()] == ["0"]
