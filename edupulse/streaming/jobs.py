"""The streaming jobs.

Each job takes its message stream(s), an output :class:`Warehouse` and a
checkpoint folder, starts its queries and returns them. Offsets and operator
state are committed together in the checkpoint, so a stopped job resumes
without loss or double counting. Results are written by ``foreachBatch`` as
keyed logs (absolute values of the keys a batch changed, replaced if the
batch is replayed), or replaced whole for small tables; see
:mod:`edupulse.sources.warehouse`.

Triggers default to 3-second micro-batches; ``{"availableNow": True}``
drains what is there and stops, which is how the jobs are tested.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from edupulse.functions.intervals import progress_fold
from edupulse.operators import conversion as C
from edupulse.operators import geo as G
from edupulse.operators import mastery as MA
from edupulse.operators import pages as P
from edupulse.operators import registrations as R
from edupulse.operators import video as VI
from edupulse.operators import visits as VS
from edupulse.sources.archive import archive_batch
from edupulse.sources.warehouse import Warehouse
from edupulse.streaming.topics import OFFSETS_READ, first_deliveries, offsets_read, once_per_message, once_per_message_by_key

BATCH_INTERVAL = {"processingTime": "3 seconds"}


def _start(df: DataFrame, name: str, checkpoints: str, trigger: dict, mode: str, sink) -> StreamingQuery:
    return (
        df.writeStream.queryName(name)
        .outputMode(mode)
        .option("checkpointLocation", f"{checkpoints.rstrip('/')}/{name}")
        .foreachBatch(sink)
        .trigger(**trigger)
        .start()
    )


def _keyed_log(out: Warehouse, table: str, keys: list[str] | None = None):
    def sink(batch: DataFrame, batch_id: int) -> None:
        out.write_batch(batch, table, batch_id, keys)

    return sink


def _start_once(messages: DataFrame, name: str, checkpoints: str, trigger: dict, sink) -> StreamingQuery:
    """Start a query whose sink gets every message once, however late it or a copy of it arrives.

    The offsets read so far lie in the query's checkpoint folder, versioned by batch.
    """
    kept = Warehouse(messages.sparkSession, f"{checkpoints.rstrip('/')}/{name}/read")
    layout = T.StructType.fromDDL(OFFSETS_READ)

    def once(batch: DataFrame, batch_id: int) -> None:
        read = kept.read_batch("offsets", batch_id - 1, layout)
        sink(first_deliveries(batch, read), batch_id)
        kept.write_version(offsets_read(batch, read).coalesce(1), "offsets", batch_id)

    return _start(messages, name, checkpoints, trigger, "append", once)


@contextmanager
def _persisted(rows: DataFrame):
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _add_up(out: Warehouse, table: str, batch_id: int, new: DataFrame, merge) -> DataFrame:
    """Merge a batch's few totals into the stored ones; return the totals as of this batch.

    They are versioned by batch: a batch reads the version its predecessor
    wrote and writes its own, so a replayed batch recomputes the same
    version instead of adding twice.
    """
    merged = merge(out.read_batch(table, batch_id - 1, new.schema), new.coalesce(1))
    out.write_version(merged.coalesce(1), table, batch_id)
    return out.read_batch(table, batch_id, new.schema)


def console_sink(df: DataFrame, name: str, checkpoints: str, trigger: dict = BATCH_INTERVAL, mode: str = "update") -> StreamingQuery:
    """Print a streaming result every batch (for watching a job, not for storing it)."""
    return (
        df.writeStream.queryName(name)
        .outputMode(mode)
        .format("console")
        .option("truncate", "false")
        .option("checkpointLocation", f"{checkpoints.rstrip('/')}/{name}")
        .trigger(**trigger)
        .start()
    )


# Registrations -----------------------------------------------------------------

REGISTRATION_TOTALS = "registration_totals"
REGISTRATION_COUNTS = "registration_counts"
REGISTRATION_WINDOWS = "registration_window"
REGISTRATION_SALTED = "registration_salted_totals"


def registration_stream_job(
    messages: DataFrame, out: Warehouse, checkpoints: str, trigger: dict = BATCH_INTERVAL,
    size: str = "60 seconds", slide: str = "6 seconds", event_time_delay: str | None = None,
) -> list[StreamingQuery]:
    """Running totals per platform, and counts per sliding window.

    Windows follow arrival time by default. With ``event_time_delay`` (for
    example ``"1 minute"``) they follow each registration's own createtime,
    with a watermark of that delay, so late registrations still land in
    their window until the watermark passes it.
    """
    regs = R.parse_registrations(once_per_message(messages), dedupe=False)
    if event_time_delay:
        timed = R.with_event_time(regs).where(F.col("event_ts").isNotNull()).withWatermark("event_ts", event_time_delay)
        windows = R.registration_window(timed, "event_ts", size, slide)
    else:
        windows = R.registration_window(regs, "arrival_ts", size, slide)
    return [
        _start_once(messages, "registrations", checkpoints, trigger, registration_sink(out)),
        _start(windows, "registration_window", checkpoints, trigger, "update",
               _keyed_log(out, REGISTRATION_WINDOWS, ["window_start", "window_end", "app_name"])),
    ]


def registration_sink(out: Warehouse, buckets: int = 3):
    """Per batch: counts per platform, plainly and in two salted stages, merged into the stored totals; and the rejected messages."""

    def merge(stored: DataFrame, new: DataFrame) -> DataFrame:
        return G.merge_totals(stored, new, ["app_name"], "num")

    def sink(batch: DataFrame, batch_id: int) -> None:
        with _persisted(batch) as once:
            regs = R.parse_registrations(once, dedupe=False)
            totals = _add_up(out, REGISTRATION_COUNTS, batch_id, R.registration_totals(regs), merge)
            out.write_batch(totals, REGISTRATION_TOTALS, batch_id, ["app_name"])
            _add_up(out, REGISTRATION_SALTED, batch_id, R.salted_counts(regs, buckets), merge)
            out.write_batch(R.rejected_registrations(once, dedupe=False), "rejected_registrations", batch_id)

    return sink


# Knowledge-point mastery ---------------------------------------------------------

POINT_HISTORY = "qz_point_history"
POINT_DETAIL = "qz_point_detail"


def mastery_stream_job(
    messages: DataFrame, out: Warehouse, checkpoints: str, trigger: dict = BATCH_INTERVAL, db=None
) -> list[StreamingQuery]:
    """Per user, course and point: the question set and the mastery figures, upserted each batch.

    One stateful aggregation feeds both tables. Malformed messages are
    filtered out by the parser and never fail a batch. With ``db`` (a
    :class:`edupulse.sources.export.JdbcTarget`) the absolute figures are
    also upserted into the database tables of the same names.
    """
    deduped = once_per_message(messages)
    answers = MA.parse_quiz_answers(deduped, dedupe=False)
    agg = MA.point_aggregates(answers)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            history, detail = MA.history_from_aggregates(batch), MA.detail_from_aggregates(batch)
            out.write_batch(history, POINT_HISTORY, batch_id, MA.POINT_KEY)
            out.write_batch(detail, POINT_DETAIL, batch_id, MA.POINT_KEY)
            if db is not None:
                db.upsert(POINT_HISTORY, history.withColumn("questionids", F.array_join("questionids", ",")), MA.POINT_KEY)
                db.upsert(POINT_DETAIL, detail, MA.POINT_KEY)
        finally:
            batch.unpersist()

    return [
        _start(agg, "point_mastery", checkpoints, trigger, "update", sink),
        _start(MA.rejected_quiz_answers(deduped, dedupe=False), "rejected_answers", checkpoints, trigger, "append",
               _keyed_log(out, "rejected_answers")),
    ]


# Page funnel ---------------------------------------------------------------------

PAGE_COUNTS = "page_counts"
PROVINCE_COUNTS = "province_counts"
PAGE_JUMP_RATE = "page_jump_rate"
PROVINCE_TOTALS = "tmp_city_num_detail"
TOP_PROVINCES = "top_city_num"


def page_stream_job(
    messages: DataFrame, ip_ranges: DataFrame, out: Warehouse, checkpoints: str, trigger: dict = BATCH_INTERVAL,
    db=None,
) -> list[StreamingQuery]:
    """Views per page with funnel rates, and clicks per province with the top three.

    Both results are small (one row per page, one per province), so each
    batch's counts are merged into them and they are replaced whole.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        with _persisted(P.read_page_views(batch)) as read:
            views = read.where("reject_reason is null")
            counts = _add_up(out, PAGE_COUNTS, batch_id, P.page_path_counts(views), P.merge_page_counts)
            clicks = G.province_clicks(G.with_province(views, ip_ranges))
            provinces = _add_up(out, PROVINCE_COUNTS, batch_id, clicks, lambda stored, new: G.merge_totals(stored, new, ["province"], "num"))
            rejected = read.where("reject_reason is not null").select(*batch.columns, "reject_reason")
            out.write_batch(rejected, "rejected_page_views", batch_id)
        rates, top = P.page_jump_rate(counts), G.top_provinces(provinces, 3)
        out.overwrite_whole(rates, PAGE_JUMP_RATE)
        out.overwrite_whole(provinces, PROVINCE_TOTALS)
        out.overwrite_whole(top, TOP_PROVINCES)
        if db is not None:
            db.upsert(PAGE_JUMP_RATE, rates, ["page_id"])
            db.upsert(PROVINCE_TOTALS, provinces, ["province"])
            db.replace_whole(TOP_PROVINCES, top)

    return [_start_once(messages, "page_views", checkpoints, trigger, sink)]


# Sign-up conversion ----------------------------------------------------------------

SIGNUPS = "signups"
SIGNUP_VISITS = "signup_visits"
_SIGNUP = "partition int, offset bigint, arrival_ts timestamp, uid string, app_name string"
_VISIT = "uid string, page_id int, block bigint, first bigint, last bigint"


def signup_conversion_stream_job(
    registrations: DataFrame, messages: DataFrame, out: Warehouse, checkpoints: str, trigger: dict = BATCH_INTERVAL
) -> list[StreamingQuery]:
    """Keep registrations and the page views that may follow them; :func:`read_signup_conversion` joins them.

    Neither stream waits for the other or holds state: redeliveries are
    found when the tables are read, and change no first or last view.
    """
    signups = R.parse_registrations(registrations, dedupe=False).drop("createtime")
    views = P.parse_page_views(messages, dedupe=False)

    def visit_sink(batch: DataFrame, batch_id: int) -> None:
        out.write_batch(C.visits(batch), SIGNUP_VISITS, batch_id)

    return [
        _start(signups, "signups", checkpoints, trigger, "append", _keyed_log(out, SIGNUPS, ["partition", "offset"])),
        _start(views, "signup_visits", checkpoints, trigger, "append", visit_sink),
    ]


def read_signup_conversion(out: Warehouse) -> DataFrame:
    """Conversion per platform, from all that the job has taken in so far."""
    signups = out.read_latest(SIGNUPS, ["partition", "offset"], T.StructType.fromDDL(_SIGNUP))
    return C.signup_conversion(signups, out.read_log(SIGNUP_VISITS, T.StructType.fromDDL(_VISIT)))


# Visits -----------------------------------------------------------------------------

VISIT_PARTS = "visit_parts"
_VIEW = "struct<arrival_ts: timestamp, partition: int, offset: bigint, page_id: int>"


def visit_stream_job(messages: DataFrame, out: Warehouse, checkpoints: str, trigger: dict = BATCH_INTERVAL) -> StreamingQuery:
    """Keep each batch's page views as parts of visits; :func:`read_visits` joins them, in whatever order they came."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        out.write_batch(VS.visit_parts(P.parse_page_views(batch, dedupe=False)), VISIT_PARTS, batch_id)

    return _start_once(messages, "visits", checkpoints, trigger, sink)


def read_visits(out: Warehouse) -> DataFrame:
    """All visits so far, those still open included."""
    return VS.visits(out.read_log(VISIT_PARTS, T.StructType.fromDDL(f"uid string, first {_VIEW}, last {_VIEW}, views bigint")))


# Video watch time ------------------------------------------------------------------

PLAY_TOTAL_TABLES = {
    "chapterid": "chapter_learn_detail",
    "cwareid": "cwareid_learn_detail",
    "edutypeid": "edutype_learn_detail",
    "sourcetype": "sourcetype_learn_detail",
    "subjectid": "subject_learn_detail",
}
VIDEO_DETAIL = "video_learn_detail"
VIDEO_INTERVALS = "video_interval"

_PROGRESS_OUT = T.StructType(
    [
        T.StructField("userid", T.IntegerType()),
        T.StructField("cwareid", T.IntegerType()),
        T.StructField("videoid", T.IntegerType()),
        T.StructField("totaltime", T.LongType()),
        T.StructField("effecttime", T.LongType()),
        T.StructField("completetime", T.LongType()),
        T.StructField("play_interval", T.StringType()),
    ]
)
PLAY_TOTALS = "play_totals"
# Buckets of users' videos. A batch writes the state of each bucket it touches anew, and calls Python once for it.
PROGRESS_BUCKETS = 4096


def video_stream_job(
    messages: DataFrame, out: Warehouse, checkpoints: str, trigger: dict = BATCH_INTERVAL, db=None
) -> list[StreamingQuery]:
    """Play seconds per chapter, courseware, tutoring type, platform and subject, and per-user progress.

    The five totals share one aggregation over (dimension, value) pairs,
    which each batch merges into the stored one. Progress keeps each user's
    merged ranges of a video as state, and
    the plays that own a stretch (both bounded by the video's length). Each
    stretch counts for the play that arrived first, in whatever order
    batches bring them. Rejected plays are written apart. With
    ``db`` the absolute figures are also upserted into the database.
    """
    pairs = F.array(*[F.struct(F.lit(k).alias("dim"), F.col(k).cast("string").alias("val")) for k in PLAY_TOTAL_TABLES])

    def merge(stored: DataFrame, new: DataFrame) -> DataFrame:
        both = stored.withColumn("changed", F.lit(False)).unionByName(new)
        return both.groupBy("dim", "val").agg(F.sum("seconds").alias("seconds"), F.max("changed").alias("changed"))

    def plays_sink(batch: DataFrame, batch_id: int) -> None:
        with _persisted(VI.read_plays(batch)) as read:
            walls = read.where("reject_reason is null").select(F.explode(pairs).alias("d"), VI.wall_seconds().cast("decimal(28,0)").alias("wall"))
            new = walls.groupBy("d.dim", "d.val").agg(F.sum("wall").alias("seconds")).withColumn("changed", F.lit(True))
            totals = _add_up(out, PLAY_TOTALS, batch_id, new, merge).where("changed")
            out.write_batch(read.where("reject_reason is not null").select(*batch.columns, "reject_reason"), "rejected_plays", batch_id)
        for key, table in PLAY_TOTAL_TABLES.items():
            typed = F.col("val") if key == "sourcetype" else F.col("val").cast("int")
            rows = totals.where(F.col("dim") == key).select(typed.alias(key), F.col("seconds").try_cast("bigint").alias("totaltime"))
            out.write_batch(rows, table, batch_id, [key])
            if db is not None:
                db.upsert(table, rows, [key])

    plays = VI.parse_plays(once_per_message_by_key(messages), dedupe=False).select(
        *VI.VIDEO_KEY, F.unix_micros("arrival_ts").alias("arrived"), "partition", "offset", "ps", "pe", "ts", "te",
        F.pmod(F.xxhash64(*VI.VIDEO_KEY), F.lit(PROGRESS_BUCKETS)).alias("bucket"),
    )
    progress = plays.groupBy("bucket").applyInPandasWithState(progress_fold(), _PROGRESS_OUT, "videos string", "update", GroupStateTimeout.NoTimeout)

    def progress_sink(batch: DataFrame, batch_id: int) -> None:
        with _persisted(batch) as rows:
            detail, ranges = rows.drop("play_interval"), rows.select(*VI.VIDEO_KEY, "play_interval")
            out.write_batch(detail, VIDEO_DETAIL, batch_id, VI.VIDEO_KEY)
            out.write_batch(ranges, VIDEO_INTERVALS, batch_id, VI.VIDEO_KEY)
            if db is not None:
                db.upsert(VIDEO_DETAIL, detail, VI.VIDEO_KEY)
                db.upsert(VIDEO_INTERVALS, ranges, VI.VIDEO_KEY)

    return [
        _start_once(messages, "plays", checkpoints, trigger, plays_sink),
        _start(progress, "video_progress", checkpoints, trigger, "update", progress_sink),
    ]


# Raw archive -------------------------------------------------------------------------

def raw_archive_job(
    topics: dict[str, DataFrame], path: str, checkpoints: str, trigger: dict = BATCH_INTERVAL
) -> StreamingQuery:
    """Every message value as Snappy-compressed text, by topic and processing day.

    Redeliveries are dropped; null values are skipped, empty ones kept. The
    checkpoint resumes after a restart, and a batch that is replayed replaces
    itself. Read the files with :func:`edupulse.sources.archive.read_archive`;
    :func:`edupulse.sources.archive.merge_archive` joins small ones.
    """
    every = reduce(DataFrame.unionByName, (df.withColumn("topic", F.lit(name)) for name, df in topics.items()))

    def sink(batch: DataFrame, batch_id: int) -> None:
        values = batch.where(F.col("value").isNotNull()).select("topic", "value", "dt")
        archive_batch(values, path, batch_id)

    dated = every.withColumn("dt", F.date_format(F.current_timestamp(), "yyyyMMdd"))
    return _start_once(dated, "raw_archive", checkpoints, trigger, sink)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an ``availableNow`` trigger; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise RuntimeError(str(q.exception()))
