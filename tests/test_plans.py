"""Physical plans: pushed filters, single JSON parse, no Python in batch plans, no nested loops."""

import os

import pytest

from edupulse.operators import members as M
from edupulse.plans import batch_queries as B
from edupulse.plans import stream_queries as SQ
from edupulse.sources import specs as S
from edupulse.sources.logs import clean
from edupulse.sources.raw import read_lines


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_file_filter_reaches_the_scan(spark, base):
    p = plan(clean(read_lines(spark, base, S.CHAPTER), S.CHAPTER))
    assert "PushedFilters: [IsNotNull(file), EqualTo(file,QzChapter.log)]" in p


def test_json_is_parsed_once_per_line(spark, base):
    optimized = clean(read_lines(spark, base, S.ANSWERS), S.ANSWERS)._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("from_json") == 1


@pytest.mark.parametrize(
    "query",
    [B.member_wide, B.member_history, B.paper_pass_rate, B.top_three_scorers, SQ.video_progress,
     SQ.watched_intervals, SQ.point_mastery, SQ.province_clicks],
)
def test_batch_plans_stay_in_the_jvm(spark, base, query):
    p = plan(query(spark, base))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in p
    assert "CartesianProduct" not in p
    assert "BroadcastNestedLoopJoin" not in p


def test_top_payers_limits_groups_before_the_shuffle(spark, base):
    p = plan(M.top_payers(B.member_wide(spark, base)))
    assert "WindowGroupLimit" in p


def test_building_a_query_starts_no_job(spark, base):
    before = spark.sparkContext._jsc.sc().dagScheduler().nextJobId()
    for query in (B.answer_detail, B.member_wide, B.paper_pass_rate, B.top_three_scorers, SQ.province_clicks):
        query(spark, base)
    assert spark.sparkContext._jsc.sc().dagScheduler().nextJobId() == before


def test_day_filter_prunes_warehouse_partitions(spark, tmp_path):
    from edupulse.sources.warehouse import Warehouse

    wh = Warehouse(spark, str(tmp_path / "wh"))
    df = spark.createDataFrame([(1, "20240304", "alpha"), (2, "20240305", "beta")], "uid int, dt string, dn string")
    wh.replace_days(df, "t", None)
    p = plan(wh.read("t").where("dt = '20240305'"))
    assert "PartitionFilters: [isnotnull(dt" in p and "(dt#" in p
    assert [tuple(r) for r in wh.read("t").where("dt = '20240305'").collect()] == [(2, "20240305", "beta")]
