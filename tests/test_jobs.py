"""Daily jobs: idempotent per day, back-fill equals day-by-day, exports replace by day and site."""

import json
import os

from edupulse.plans import jobs as J
from edupulse.sources.export import ParquetTarget, export_reports, replace_statements, upsert_statements
from edupulse.sources.warehouse import Warehouse


def summary(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def lines(spark, folder, table, logs):
    """Write made-up records as a landing table: (file, record) pairs."""
    rows = [(k, file, json.dumps(record)) for k, (file, record) in enumerate(logs)]
    columns = "line_no long, file string, line string"
    df = spark.createDataFrame(rows, columns)
    (df.drop("file") if table == "answer_log" else df).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")


def stored(wh):
    tables = [J.WIDE_TABLE, "dwd_member", *J.MEMBER_REPORTS]
    return {t: summary(wh.read(t).select(*sorted(wh.read(t).columns))) for t in tables} | {"history": summary(wh.read(J.HISTORY_TABLE))}


def run_members(spark, base, wh, days):
    J.clean_member_layer(spark, base, wh, days)
    J.run_member_wide(wh, days)
    J.run_member_reports(wh, days)


def test_a_day_can_run_again_after_later_ones_and_loses_what_was_withdrawn(spark, tmp_path):
    base, wh = str(tmp_path / "landing"), Warehouse(spark, str(tmp_path / "wh"))
    member = lambda uid, dt, dn="alpha": ("member.log", {"uid": uid, "ad_id": 1, "memberlevel": "1", "fullname": "x", "dt": dt, "dn": dn})
    pay = lambda uid, dt, amount: ("pcentermempaymoney.log", {"uid": uid, "paymoney": amount, "siteid": 1, "vip_id": 1, "dt": dt, "dn": "alpha"})
    late = ("memberRegtype.log", {"uid": 1, "appregurl": "/u", "regsource": "1", "websiteid": 1, "createtime": "c", "dt": "20240305", "dn": "alpha"})
    logs = [member(1, "20240304"), member(2, "20240304", "beta"), member(3, "20240305"), late, pay(1, "20240304", "5"), pay(3, "20240305", "2"), pay(1, "20240305", "1")]
    lines(spark, base, "member_logs", logs)
    lines(spark, base, "dim_logs", [("pcenterMemViplevel.log", {"vip_id": 1, "vip_level": "gold", "dn": "alpha"}), ("baseadlog.log", {"adid": 1, "adname": "ad", "dn": "alpha"}), ("baswewebsite.log", {"siteid": 1, "sitename": "s", "dn": "alpha"})])
    for day in ("20240304", "20240305"):
        run_members(spark, base, wh, [day])
    first = stored(wh)
    assert {r.uid: r.appregurl for r in wh.read(J.WIDE_TABLE).collect()} == {1: "/u", 2: None, 3: None}
    run_members(spark, base, wh, ["20240304"])
    assert stored(wh) == first
    whole = Warehouse(spark, str(tmp_path / "whole"))
    run_members(spark, base, whole, None)
    assert stored(whole) == first
    # a site's only member and a payment are withdrawn from the first day
    lines(spark, base, "member_logs", [x for x in logs if x not in (logs[1], logs[4])])
    run_members(spark, base, wh, ["20240304"])
    assert {r.dn for r in wh.read(J.WIDE_TABLE).collect()} == {"alpha"}
    assert [r.start_time for r in wh.read(J.HISTORY_TABLE).collect()] == ["2024-03-05"] * 2


def test_the_daily_run_writes_and_exports_every_table(spark, data_dir, tmp_path):
    base, wh = os.path.join(data_dir, "sf0.001"), Warehouse(spark, str(tmp_path / "wh"))
    target = ParquetTarget(spark, str(tmp_path / "db"))
    parts = J.run_day(spark, base, wh, None, target)
    assert summary(parts) == summary(J.final_summary(wh))
    reports = [r for r in summary(parts) if r[0] in J.ALL_REPORTS]
    assert reports and summary(target.row_counts(J.ALL_REPORTS)) == reports


def test_export_replaces_whole_days(spark, tmp_path):
    target = ParquetTarget(spark, str(tmp_path / "db"))
    columns = "k string, num long, dt string, dn string"
    export_reports({"r": spark.createDataFrame([("a", 1, "d1", "x"), ("b", 2, "d1", "y"), ("c", 3, "d2", "x")], columns)}, target)
    again = spark.createDataFrame([("z", 9, "d1", "x")], columns)
    for _ in range(2):
        export_reports({"r": again}, target, ["d1"])
        assert summary(target.row_counts(["r"])) == [("r", "d1", "x", 1), ("r", "d2", "x", 1)]
    export_reports({"r": again.limit(0)}, target, ["d1"])
    assert summary(target.row_counts(["r"])) == [("r", "d2", "x", 1)]


def test_database_statements_match_null_keys_and_whole_days():
    import duckdb

    db = duckdb.connect()
    db.execute("create table t (k int, dt text, n int); insert into t values (null, 'a', 1), (1, 'a', 2), (2, 'b', 3), (3, null, 4)")
    db.execute("create table s (k int, dt text, n int); insert into s values (null, 'a', 10), (2, 'b', 30)")
    for statement in upsert_statements("t", "s", ["k", "dt", "n"], ["k", "dt"]):
        db.execute(statement)
    assert sorted(db.execute("select n from t").fetchall()) == [(2,), (4,), (10,), (30,)]
    for statement in replace_statements("t", "s", ["k", "dt", "n"], ["a"]):
        db.execute(statement)
    assert sorted(db.execute("select n from t").fetchall()) == [(10,), (30,), (30,)]


def test_report_text_round_trip(spark, tmp_path):
    from pyspark.sql import types as T

    from edupulse.sources.export import read_report_text

    report = spark.createDataFrame([("/a_b", 3, "20190722", "alpha"), ("x y", 1, "20190722", "beta")],
                                   "appregurl string, num long, dt string, dn string")
    path = str(tmp_path / "txt")
    report.write.option("sep", "\t").partitionBy("dt", "dn").csv(path)
    schema = T.StructType([T.StructField("appregurl", T.StringType()), T.StructField("num", T.LongType())])
    back = read_report_text(spark, path, schema, "20190722", "alpha")
    assert sorted(tuple(r) for r in back.collect()) == [("/a_b", 3, "20190722", "alpha")]


def test_report_text_keeps_odd_values_and_drops_sites_without_rows(spark, tmp_path):
    from pyspark.sql import types as T

    from edupulse.sources.export import read_report_text, report_text

    # made-up values that look like separators and escapes
    values = ["x\ny", "a\tb", "\\t", "\\\\n\r", "", None, "\\N", "end\\"]
    wh, schema = Warehouse(spark, str(tmp_path)), T.StructType.fromDDL("k string, num long")
    report = spark.createDataFrame([(v, n, "d1", dn) for n, v in enumerate(values) for dn in ("x", "y")], "k string, num long, dt string, dn string")
    wh.replace_text(report_text(report), "r", ["d1"])
    back = lambda dn: sorted((r.num, r.k) for r in read_report_text(spark, wh.path("r"), schema, "d1", dn).collect())
    assert back("x") == back("y") == list(enumerate(values))
    wh.replace_text(report_text(report.where("dn = 'x'")), "r", ["d1"])
    assert back("x") == list(enumerate(values)) and back("y") == []


def test_empty_table_reads_back(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    empty = spark.createDataFrame([], "num long, dt string, dn string")
    wh.replace_days(empty, "report", None)
    assert wh.read("report").count() == 0
    assert [tuple(r) for r in J.summarize(wh, "report").collect()] == []


def test_appended_rows_join_those_there(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for num, day in ((1, "d1"), (2, "d1"), (3, "d2")):
        wh.append(spark.createDataFrame([(num, day, "x")], "num long, dt string, dn string"), "t")
    assert summary(wh.read("t")) == [(1, "d1", "x"), (2, "d1", "x"), (3, "d2", "x")]


def test_days_are_replaced_in_one_pass_and_a_failed_write_changes_nothing(spark, tmp_path):
    import pytest
    from pyspark.sql import functions as F

    wh, columns = Warehouse(spark, str(tmp_path / "wh")), "num long, dt string, dn string"
    frame = lambda rows: spark.createDataFrame(rows, columns)
    days = [f"2024030{d}" for d in range(1, 8)]
    wh.replace_days(frame([(d, day, "x") for d, day in enumerate(days)] + [(8, "20240308", "x"), (9, None, "y")]), "t", None)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    source = frame([(10, day, "y") for day in days] + [(11, None, None)]).mapInArrow(counted, columns)
    wh.replace_days(source.repartition(1), "t", days)
    new = sorted([(8, "20240308", "x"), (11, None, None)] + [(10, day, "y") for day in days], key=repr)
    assert summary(wh.read("t")) == new and read.value == 8
    broken = frame([(1, days[0], "x"), (2, days[1], "x")]).withColumn("num", F.when(F.col("num") == 2, F.raise_error(F.lit("broken"))).otherwise(F.col("num")).cast("long"))
    with pytest.raises(Exception, match="broken"):
        wh.replace_days(broken, "t", days)
    with pytest.raises(Exception, match="broken"):
        wh.overwrite_whole(broken, "t")
    assert summary(Warehouse(spark, str(tmp_path / "wh")).read("t")) == new


def test_refreshed_tables_keep_few_files(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    for n in range(5):
        wh.overwrite_whole(spark.range(n), "t")
        assert wh.read("t").count() == n
    assert len(list((tmp_path / "t").glob("run=*"))) == 2 and len(wh.replaced_folders("t")) == 1


def test_a_day_leaves_the_history_of_other_members_alone(spark, tmp_path):
    from edupulse.operators import members as M

    wh = Warehouse(spark, str(tmp_path))
    pays = [(1, "20240304", "5"), (2, "20240304", "1"), (15, "20240304", "2"), (None, "20240304", "4"), (15, "20240305", "3"), (31, "20240305", "7"), (1, "20240306", "9")]
    frame = lambda some: spark.createDataFrame([(u, m, 1, dt, "x") for u, dt, m in some], "uid int, paymoney string, vip_id int, dt string, dn string")
    vip = spark.createDataFrame([(1, "gold", "x")], "vip_id int, vip_level string, dn string")
    files = lambda part: {p.name for f in wh._contents(J.HISTORY_TABLE)[1] if f.endswith(f"={part}") for p in (tmp_path / J.HISTORY_TABLE / f).glob("*.parquet")}
    J.run_history(wh, frame(pays), vip, ["20240304"], width=10)
    first = files(0), files(1)
    J.run_history(wh, frame(pays), vip, ["20240305"], width=10)
    assert files(0) == first[0] and files(1) != first[1] and files(3)
    J.run_history(wh, frame(pays), vip, ["20240306"], width=10)
    kept = pays[:4] + pays[5:]  # a payment is withdrawn
    J.run_history(wh, frame(kept), vip, ["20240305"], width=10)
    assert summary(wh.read(J.HISTORY_TABLE).select(*M.HISTORY_COLUMNS)) == summary(M.member_history(frame(kept), vip).select(*M.HISTORY_COLUMNS))


def test_a_day_that_comes_from_one_task_is_written_by_several(spark, tmp_path):
    rows = spark.range(0, 50_000, 1, 1).selectExpr("id", "concat(sha2(string(id), 512), sha2(string(-id), 512)) text", "'20240304' dt", "'alpha' dn")
    wh, size = Warehouse(spark, str(tmp_path)), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "256k")
    try:
        wh.replace_days(rows, "wide", ["20240304"], dealt_by=("id",))
    finally:
        spark.conf.unset(size)
    assert len(wh.read("wide").inputFiles()) > 3
    assert summary(wh.read("wide")) == summary(rows)


def test_wide_rows_of_one_day_are_made_and_written_by_several_tasks(spark, tmp_path):
    day = "if(id % 1000 = 0, null, '20240304') dt"
    answers = spark.range(0, 50_000, 1, 1).selectExpr("id userid", "id % 7 questionid", day, "'alpha' dn")
    wide = J.by_day(answers, 10_000).selectExpr("userid", "questionid", "sha2(string(userid), 512) text", "dt", "dn")
    wh = Warehouse(spark, str(tmp_path))
    wh.replace_days(wide, "wide", ["20240304"], arranged=True)
    stored = wh.read("wide")
    assert 5 <= len(stored.inputFiles()) <= 8
    assert stored.groupBy("_metadata.file_path").count().agg({"count": "max"}).first()[0] < 15_000
    assert summary(stored) == summary(wide)
