"""Daily batch jobs: clean, wide, history, reports and export, layer by layer.

Each job reads its inputs from the warehouse (or, for cleaning, the landing
folder), replaces the days it runs and returns a summary: one row per written
table and (dt, dn) partition with its row count, read back from storage. A
job takes the days to run; without them it runs every day in one pass, with
one scan of each input.

A day's run also replaces the rows that name no day, and loads registrations
and payments whole: a member's wide row draws on those of every day. So the
tables are the same whatever the order in which days run, and however often.

The history table is the one table that is not partitioned by day but by
ranges of member ids: a day's run rewrites the ranges in which a member paid.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edupulse.operators import difficulty as D
from edupulse.operators import members as M
from edupulse.operators import quiz as Q
from edupulse.operators.cleaning import clean_table, rejected_lines
from edupulse.operators.history import dimension_history
from edupulse.plans import batch_queries as B
from edupulse.sources import specs as S
from edupulse.sources.export import ParquetTarget, export_reports, report_text
from edupulse.sources.logs import LogSpec
from edupulse.sources.raw import line_tables, read_lines
from edupulse.sources.warehouse import Warehouse, new_run_folder

Days = list[str] | None


def _of(df: DataFrame, days: Days) -> DataFrame:
    """Rows of the days run, and rows that name no day (they belong to every run)."""
    return df if days is None else df.where(F.col("dt").isin(days) | F.col("dt").isNull())


def summarize(wh: Warehouse, table: str, schema: T.StructType | None = None, snapshot: bool = False, days: Days = None) -> DataFrame:
    """Row counts per (dt, dn) partition of a stored table."""
    df = wh.read(table, schema)
    if not snapshot:
        df = _of(df, days)
    day = F.lit(None).cast("string") if snapshot else F.col("dt")
    return df.groupBy(day.alias("dt"), F.col("dn")).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table).alias("table_name"), "dt", "dn", "row_count"
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


# Independent tables of one layer are written by concurrent Spark jobs; the
# scheduler shares the executors between them, so small tables do not wait
# for each other.
PARALLEL_WRITES = 8


def _run_all(tasks) -> list:
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def _table_schema(spec: LogSpec) -> T.StructType:
    schema = spec.schema
    if spec.file == S.MEMBER_REGTYPE.file:
        fields = []
        for f in schema.fields:
            fields.append(f)
            if f.name == "regsource":
                fields.append(T.StructField("regsourcename", T.StringType()))
        schema = T.StructType(fields)
    return schema


# Clean layer ---------------------------------------------------------------

# Logs that every run loads whole: a member's registrations and payments of all days count.
WHOLE_LOGS = (S.MEMBER_REGTYPE.table, S.MEMBER_PAYMENTS.table)


def _day_lines(lines: DataFrame, days: Days) -> DataFrame:
    """Lines of the given days, and lines whose day cannot be read.

    The day is read with a single-path JSON lookup before the full parse, so
    the other days' lines are skipped cheaply.
    """
    if days is None:
        return lines
    day = F.get_json_object(F.col("line"), "$.dt")
    return lines.where(day.isin(days) | day.isNull())


def run_clean(spark: SparkSession, base: str, wh: Warehouse, specs, days: Days, quarantine: str) -> DataFrame:
    """Load raw logs into their clean tables; keep rejected lines apart by day and file."""

    def load(spec):
        own = None if spec.snapshot or spec.table in WHOLE_LOGS else days
        rows = clean_table(_day_lines(read_lines(spark, base, spec), own), spec)
        wh.replace_days(rows if spec.snapshot else _of(rows, own), spec.table, own, spec.partition_cols)
        return summarize(wh, spec.table, _table_schema(spec), spec.snapshot, own)

    def reject():
        tables = {name: (_day_lines(lines, days), own) for name, (lines, own) in line_tables(spark, base, specs).items()}
        rejected = rejected_lines(tables).withColumn("dt", F.get_json_object(F.col("line"), "$.dt"))
        wh.replace_days(_of(rejected, days), quarantine, days, ("dt", "file"))

    parts = _run_all([lambda s=s: load(s) for s in specs] + [reject])
    return _union(parts[:-1])


def clean_member_layer(spark: SparkSession, base: str, wh: Warehouse, days: Days = None) -> DataFrame:
    return run_clean(spark, base, wh, S.MEMBER_LOGS + S.MEMBER_SNAPSHOTS, days, "rejected_member_lines")


def clean_quiz_layer(spark: SparkSession, base: str, wh: Warehouse, days: Days = None) -> DataFrame:
    return run_clean(spark, base, wh, S.QUIZ_DIMENSION_LOGS + (S.ANSWERS,), days, "rejected_quiz_lines")


def clean_tables(wh: Warehouse, *specs: LogSpec) -> list[DataFrame]:
    return [wh.read(s.table, _table_schema(s)) for s in specs]


# Member wide layer and history -----------------------------------------------

WIDE_TABLE = "dws_member"
HISTORY_TABLE = "dws_member_zipper"
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.IntegerType()),
        T.StructField("paymoney", T.DecimalType(18, 4)),
        T.StructField("vip_level", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("dn", T.StringType()),
        T.StructField("uid_range", T.LongType()),
    ]
)
# Consecutive member ids whose history lies together. Ids are given in turn and new members pay most, so a day touches few ranges.
UID_RANGE = 100_000


def _with_range(df: DataFrame, width: int) -> DataFrame:
    return df.withColumn("uid_range", F.coalesce(F.floor(F.col("uid") / F.lit(width)), F.lit(-1)).cast("long"))


def run_history(wh: Warehouse, payments: DataFrame, vip: DataFrame, days: Days = None, width: int = UID_RANGE) -> None:
    """Rebuild the history from every payment or, with days, replace them in the ranges of members they touch, which gives the same.

    ``width`` must be the same in all runs of a warehouse.
    """
    if days is None:
        wh.replace_parts(_with_range(M.member_history(payments, vip), width), HISTORY_TABLE, ("uid_range",))
        return
    stored, daily = wh.read(HISTORY_TABLE, HISTORY_SCHEMA), M.daily_payments(_of(payments, days), vip)
    ranges = [r.uid_range for r in _with_range(M.touched_members(stored, daily, days), width).select("uid_range").distinct().collect()]
    if ranges:
        history = M.update_history(stored.where(F.col("uid_range").isin(ranges)), daily, days)
        wh.replace_parts(_with_range(history, width), HISTORY_TABLE, ("uid_range",), ranges)


def history_counts(wh: Warehouse) -> DataFrame:
    """Rows of the history per site."""
    return summarize(wh, HISTORY_TABLE, HISTORY_SCHEMA, snapshot=True)


def run_member_wide(wh: Warehouse, days: Days = None) -> DataFrame:
    """Wide member rows for the days, and the history after applying them."""
    member, regtype, ad, site, pay, vip = clean_tables(
        wh, S.MEMBER, S.MEMBER_REGTYPE, S.BASE_AD, S.BASE_WEBSITE, S.MEMBER_PAYMENTS, S.VIP_LEVEL
    )
    wh.replace_days(M.member_wide(_of(member, days), regtype, ad, site, pay, vip), WIDE_TABLE, days)
    run_history(wh, pay, vip, days)
    return summarize(wh, WIDE_TABLE, days=days).unionByName(history_counts(wh))


# Quiz wide layer -------------------------------------------------------------

QUIZ_DIMS = ["dws_qz_chapter", "dws_qz_course", "dws_qz_major", "dws_qz_paper", "dws_qz_question"]
ANSWER_DETAIL = "dws_user_paper_detail"
# Answers whose wide rows one task makes and writes.
ANSWERS_A_TASK = 20_000


def by_day(answers: DataFrame, each: int = ANSWERS_A_TASK) -> DataFrame:
    """Answers arranged by day and site, about ``each`` of them to a task."""
    return answers.repartitionByRange(answers.count() // each + 1, "dt", "dn", F.xxhash64("userid", "questionid"))


def run_quiz_wide(wh: Warehouse, days: Days = None) -> DataFrame:
    """The five dimensions of the days, then the answer table joined to the saved dimensions."""
    t = {s.table: _of(df, days) for s, df in zip(S.QUIZ_DIMENSION_LOGS + (S.ANSWERS,), clean_tables(wh, *S.QUIZ_DIMENSION_LOGS, S.ANSWERS))}
    dims = {
        "dws_qz_chapter": Q.chapter_dim(t["dwd_qz_chapter"], t["dwd_qz_chapter_list"], t["dwd_qz_point"], t["dwd_qz_point_question"]),
        "dws_qz_course": Q.course_dim(t["dwd_qz_site_course"], t["dwd_qz_course"], t["dwd_qz_course_edusubject"]),
        "dws_qz_major": Q.major_dim(t["dwd_qz_major"], t["dwd_qz_website"], t["dwd_qz_business"]),
        "dws_qz_paper": Q.paper_dim(t["dwd_qz_paper_view"], t["dwd_qz_center_paper"], t["dwd_qz_center"], t["dwd_qz_paper"]),
        "dws_qz_question": Q.question_dim(t["dwd_qz_question"], t["dwd_qz_question_type"]),
    }
    schemas = {name: df.schema for name, df in dims.items()}
    _run_all([lambda n=n, d=d: wh.replace_days(d, n, days) for n, d in dims.items()])
    saved = {name: _of(wh.read(name, schemas[name]), days) for name in dims}
    detail = Q.answer_detail(
        by_day(t["dwd_qz_member_paper_question"]), saved["dws_qz_course"], saved["dws_qz_chapter"],
        saved["dws_qz_major"], saved["dws_qz_paper"], saved["dws_qz_question"],
    )
    # A wide row is some fifty times as large as its answer, so the answers are shuffled and not the wide rows.
    wh.replace_days(detail, ANSWER_DETAIL, days, arranged=True)
    return _union([summarize(wh, name, schemas[name], days=days) for name in dims] + [summarize(wh, ANSWER_DETAIL, detail.schema, days=days)])


# Reports ---------------------------------------------------------------------

MEMBER_REPORTS = {
    "ads_register_appregurlnum": lambda w: M.members_by(w, "appregurl"),
    "ads_register_sitenamenum": lambda w: M.members_by(w, "sitename"),
    "ads_register_regsourcenamenum": lambda w: M.members_by(w, "regsourcename"),
    "ads_register_adnamenum": lambda w: M.members_by(w, "adname"),
    "ads_register_memberlevelnum": lambda w: M.members_by(w, "memberlevel"),
    "ads_register_viplevelnum": lambda w: M.members_by(w, "vip_level"),
    "ads_register_top3memberpay": lambda w: M.top_payers(w, 3),
}
QUIZ_REPORTS = {
    "ads_paper_avgtimeandscore": Q.paper_averages,
    "ads_paper_maxdetail": Q.paper_extremes,
    "ads_paper_scoresegment_user": Q.score_segments,
    "ads_user_paper_detail": Q.paper_pass_rate,
    "ads_user_question_detail": Q.question_error_rate,
    "ads_top3_userdetail": lambda d: Q.top_scorers(d, 3),
    "ads_low3_userdetail": lambda d: Q.bottom_scorers(d, 3),
}
TEXT_EXPORT = "export_text"


def _write_reports(wh: Warehouse, reports: dict, source: DataFrame, days: Days) -> DataFrame:
    def write(name, build):
        wh.replace_days(build(source), name, days)
        # Tab-separated copy of the days run, from the saved table, for loaders that read text.
        wh.replace_text(report_text(_of(wh.read(name), days)), f"{TEXT_EXPORT}/{name}", days)
        return summarize(wh, name, days=days)

    return _union(_run_all([lambda n=n, b=b: write(n, b) for n, b in reports.items()]))


def run_member_reports(wh: Warehouse, days: Days = None) -> DataFrame:
    return _write_reports(wh, MEMBER_REPORTS, _of(wh.read(WIDE_TABLE), days), days)


def run_quiz_reports(wh: Warehouse, days: Days = None) -> DataFrame:
    """Seven exam reports from the wide answer table; each scan reads only the columns its report uses."""
    return _write_reports(wh, QUIZ_REPORTS, _of(wh.read(ANSWER_DETAIL), days), days)


ALL_REPORTS = list(MEMBER_REPORTS) + list(QUIZ_REPORTS)


# Entry points (spark, base) --------------------------------------------------

def _fresh(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_run_folder(spark, "warehouse"))


def member_clean_job(spark: SparkSession, base: str, days: Days = None) -> DataFrame:
    """Load the member logs and snapshots into six clean tables."""
    return clean_member_layer(spark, base, _fresh(spark), days)


def quiz_clean_job(spark: SparkSession, base: str, days: Days = None) -> DataFrame:
    """Load the sixteen quiz logs and the answer log into seventeen clean tables."""
    return clean_quiz_layer(spark, base, _fresh(spark), days)


def dimension_history_job(spark: SparkSession, base: str) -> DataFrame:
    """Clean the quiz dimensions, build the history table of each, and count the versions of each period."""
    wh = _fresh(spark)
    run_clean(spark, base, wh, S.QUIZ_DIMENSION_LOGS, None, "rejected_dimension_lines")
    counts = []
    for spec in S.QUIZ_DIMENSION_LOGS:
        history = f"{spec.table}_history"
        wh.replace_days(dimension_history(*clean_tables(wh, spec)), history, None, ("dn",))
        periods = wh.read(history).groupBy("dn", "start_time", "end_time").agg(F.count(F.lit(1)).alias("versions"))
        counts.append(periods.select(F.lit(spec.table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, counts)


def member_wide_job(spark: SparkSession, base: str) -> DataFrame:
    """Clean, then build the wide member table and the history for every day."""
    wh = _fresh(spark)
    clean_member_layer(spark, base, wh)
    return run_member_wide(wh)


def quiz_wide_job(spark: SparkSession, base: str) -> DataFrame:
    """Clean, then build the five quiz dimensions and the wide answer table."""
    wh = _fresh(spark)
    clean_quiz_layer(spark, base, wh)
    return run_quiz_wide(wh)


def member_report_job(spark: SparkSession, base: str) -> DataFrame:
    wh = _fresh(spark)
    clean_member_layer(spark, base, wh)
    run_member_wide(wh)
    return run_member_reports(wh)


def quiz_report_job(spark: SparkSession, base: str) -> DataFrame:
    wh = _fresh(spark)
    clean_quiz_layer(spark, base, wh)
    run_quiz_wide(wh)
    return run_quiz_reports(wh)


def run_export(wh: Warehouse, target, days: Days = None, reports: list[str] | None = None) -> DataFrame:
    """Copy the chosen reports (or all) of the days to ``target``; counts of what it then holds."""
    chosen = reports or ALL_REPORTS
    export_reports({name: wh.read(name) for name in chosen}, target, days)
    return target.row_counts(chosen)


def run_day(spark: SparkSession, base: str, wh: Warehouse, days: Days, target=None) -> DataFrame:
    """Whole days in order: clean, wide and history, reports, export. Stops at the first failure.

    ``target`` is a :class:`edupulse.sources.export.JdbcTarget` for a
    relational database; by default the export goes to Parquet tables in the
    warehouse. Returns the summaries of all jobs but the export.
    """
    parts = [
        clean_member_layer(spark, base, wh, days),
        clean_quiz_layer(spark, base, wh, days),
        run_member_wide(wh, days),
        run_quiz_wide(wh, days),
        run_member_reports(wh, days),
        run_quiz_reports(wh, days),
    ]
    run_export(wh, target or ParquetTarget(spark, f"{wh.root}/export_db"), days)
    return _union(parts)


def report_export_job(spark: SparkSession, base: str, target=None, days: Days = None, reports: list[str] | None = None) -> DataFrame:
    """Build the reports of the days (or all), then export the chosen ones (or all 14)."""
    wh = _fresh(spark)
    target = target or ParquetTarget(spark, f"{wh.root}/export_db")
    chosen = reports or ALL_REPORTS
    if set(chosen) & set(MEMBER_REPORTS):
        clean_member_layer(spark, base, wh, days)
        run_member_wide(wh, days)
        run_member_reports(wh, days)
    if set(chosen) & set(QUIZ_REPORTS):
        clean_quiz_layer(spark, base, wh, days)
        run_quiz_wide(wh, days)
        run_quiz_reports(wh, days)
    return run_export(wh, target, days, chosen)


def lost_answers_job(spark: SparkSession, base: str) -> DataFrame:
    """Keep the answers that the exam reports lose apart, with what they lack, and count them."""
    wh = _fresh(spark)
    wh.replace_days(B.incomplete_answers(spark, base), "lost_answers", None)
    return Q.lost_answers(wh.read("lost_answers"))


def question_difficulty_job(spark: SparkSession, base: str) -> DataFrame:
    """Rate every question from the answers of all days."""
    return D.question_difficulty(B.clean_answers(spark, base), new_run_folder(spark, "question-difficulty"))


def daily_batch_run(spark: SparkSession, base: str, days: Days = None) -> DataFrame:
    """Run the given days, or every day there is, in one pass; the summary of every table.

    Snapshot and history rows describe the state after the last day.
    """
    wh = _fresh(spark)
    run_day(spark, base, wh, days)
    return final_summary(wh)


def final_summary(wh: Warehouse) -> DataFrame:
    """Summary rows of every table in the warehouse as it stands."""
    parts = []
    for spec in S.ALL_SPECS:
        parts.append(summarize(wh, spec.table, _table_schema(spec), spec.snapshot))
    parts.append(summarize(wh, WIDE_TABLE))
    parts.append(history_counts(wh))
    for name in QUIZ_DIMS + [ANSWER_DETAIL] + ALL_REPORTS:
        parts.append(summarize(wh, name))
    return _union(parts)
