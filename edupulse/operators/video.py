"""Video watch time: play seconds per dimension, watched ranges and progress.

A play is a stretch ``[ps, pe]`` of video seconds watched over the wall-clock
interval ``[ts, te]`` (epoch ms). ``wall = (te - ts) div 1000``.

Per (userid, cwareid, videoid), with plays taken in arrival order:

* ``new`` is the part of ``[ps, pe]`` not covered by earlier plays;
* ``totaltime = sum(wall)``, ``completetime = sum(new)`` (the length of the
  union), ``effecttime = sum((wall * new) div (pe - ps))`` over plays with
  ``pe > ps``.

``new`` is computed without any per-key loop: the key's endpoints cut the
video into elementary segments; each segment belongs to the earliest play
that covers it, found with dyadic blocks over the segment numbers (min
aggregates, near-linear), and a play's ``new`` is the length of the
segments it owns. The endpoints of a key are distinct video positions, so
the per-key window over them is bounded by the video's length, not by how
often it is replayed; identical replays collapse before the segment step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edupulse.functions import values as V
from edupulse.sources.raw import once_per_offset

VIDEO_KEY = ["userid", "cwareid", "videoid"]
INT_FIELDS = ["uid", "cwareid", "videoid", "chapterid", "edutypeid", "subjectid", "speed", "ps", "pe"]
LONG_FIELDS = ["ts", "te"]
_PLAY_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in INT_FIELDS + LONG_FIELDS + ["sourceType"]]
)
PLAY_COLUMNS = [
    "partition", "offset", "arrival_ts", "userid", "cwareid", "videoid", "chapterid", "edutypeid",
    "subjectid", "sourcetype", "speed", "ts", "te", "ps", "pe",
]


def read_plays(messages: DataFrame) -> DataFrame:
    """Every message with its fields and, if it is not used, the reason (``reject_reason``)."""
    j = F.col("_j")
    out = V.with_json_object(messages, "value", _PLAY_SCHEMA)
    cols = {("userid" if f == "uid" else f): V.int_or_zero(j[f]) for f in INT_FIELDS}
    cols.update({f: V.long_or_zero(j[f]) for f in LONG_FIELDS})
    bad = F.lit(False)
    for f in INT_FIELDS:
        bad = bad | V.bad_int(j[f])
    for f in LONG_FIELDS:
        bad = bad | V.bad_long(j[f])
    reason = (
        F.when(~F.col("_obj"), F.lit("not a JSON object"))
        .when(F.col("_bad"), F.lit("bad number"))
        .when(F.col("pe") < F.col("ps"), F.lit("reversed range"))
        .when(F.col("te") < F.col("ts"), F.lit("reversed time"))
    )
    typed = out.select(
        "partition", "offset", "arrival_ts", "value", *[c.alias(n) for n, c in cols.items()],
        j["sourceType"].alias("sourcetype"), j.isNotNull().alias("_obj"), bad.alias("_bad"),
    )
    return typed.withColumn("reject_reason", reason)


def parse_plays(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Used plays: a JSON object with integer fields and forward ranges."""
    msgs = once_per_offset(messages) if dedupe else messages
    return V.rows_where(read_plays(msgs), F.col("reject_reason").isNull()).select(*PLAY_COLUMNS)


def rejected_plays(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Plays that :func:`parse_plays` drops, with the reason."""
    msgs = once_per_offset(messages) if dedupe else messages
    return V.rows_where(read_plays(msgs), F.col("reject_reason").isNotNull()).select(
        "partition", "offset", "arrival_ts", "value", "reject_reason"
    )


def wall_seconds() -> F.Column:
    """Whole seconds from ts to te; the difference of two 64-bit times may need 65 bits."""
    return F.expr("(cast(te as decimal(20,0)) - cast(ts as decimal(20,0))) div 1000")


def total(seconds: F.Column | str) -> F.Column:
    """Sum of seconds; null where it exceeds 64 bits."""
    return F.sum(F.col(seconds).cast("decimal(28,0)") if isinstance(seconds, str) else seconds.cast("decimal(28,0)")).try_cast("bigint")


def play_time_by(plays: DataFrame, key: str) -> DataFrame:
    """Total wall seconds of plays per value of ``key``."""
    return plays.groupBy(key).agg(total(wall_seconds()).alias("totaltime"))


def islands(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Gaps and islands over (ps, pe) within ``keys``: a range starts a new island
    when its start lies beyond every earlier end; touching ranges merge."""
    w = Window.partitionBy(*keys).orderBy("ps", "pe")
    reach = F.max("pe").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = ranges.withColumn("_new", F.when(reach.isNull() | (F.col("ps") > reach), 1).otherwise(0))
    islands = flagged.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy(*keys, "_island").agg(F.min("ps").alias("ps"), F.max("pe").alias("pe")).drop("_island")


# First-stage buckets of a key's distinct ranges when merging watched ranges.
MERGE_SALTS = 16


def merged_ranges(plays: DataFrame, salts: int = MERGE_SALTS) -> DataFrame:
    """Per key, the union of ``[ps, pe]`` as disjoint ranges (``start``, ``end``).

    Merging is associative, so it runs in two stages: distinct ranges (a
    partial aggregate, so heavy replaying is cheap) are merged within
    ``salts`` buckets of each key, and the merged pieces (few: at most the
    disjoint stretches of one video per bucket) are merged again per key.
    A much-watched video is thus spread over ``salts`` tasks.
    """
    ranges = plays.select(*VIDEO_KEY, "ps", "pe").distinct()
    salted = ranges.withColumn("_salt", F.pmod(F.xxhash64("ps", "pe"), F.lit(salts)))
    pieces = islands(salted, [*VIDEO_KEY, "_salt"]).drop("_salt")
    return islands(pieces, VIDEO_KEY).select(*VIDEO_KEY, F.col("ps").alias("start"), F.col("pe").alias("end"))


def watched_intervals(plays: DataFrame) -> DataFrame:
    """Merged ranges per user and video as 'start-end' text, ascending, comma-joined."""
    merged = merged_ranges(plays)
    g = merged.groupBy(*VIDEO_KEY).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_r"))
    text = F.array_join(F.transform("_r", lambda r: F.concat_ws("-", r["start"].cast("string"), r["end"].cast("string"))), ",")
    return g.select(*VIDEO_KEY, text.alias("play_interval"))


def _canonical_blocks(lo: F.Column, hi: F.Column, levels: F.Column) -> F.Column:
    """The dyadic blocks ``(level, index)`` that tile ``[lo, hi)`` with the fewest blocks.

    A block ``(l, k)`` covers ``[k * 2^l, (k + 1) * 2^l)``. At each level only
    the leftmost and rightmost blocks inside the interval can be maximal (a
    block in between shares its parent with a neighbour inside too), so two
    candidates per level are tested; a candidate is kept when it lies inside
    and its parent does not.
    """

    def at_level(lv):
        # Powers of two and division by them are exact in doubles below 2^53.
        size = F.pow(F.lit(2), lv).cast("bigint")
        k_lo = F.floor((lo + size - 1) / size).cast("bigint")
        k_hi = F.floor(hi / size).cast("bigint") - 1

        def keep(k):
            inside = (k >= k_lo) & (k <= k_hi)
            p = F.floor(k / 2).cast("bigint")
            parent_inside = (p * size * 2 >= lo) & ((p + 1) * size * 2 <= hi)
            return inside & ~parent_inside

        return F.filter(F.array_distinct(F.array(k_lo, k_hi)), keep)

    return F.flatten(
        F.transform(levels, lambda lv: F.transform(at_level(lv), lambda k: F.struct(lv.alias("l"), k.alias("k"))))
    )


def new_seconds(plays: DataFrame) -> DataFrame:
    """Per play (partition, offset): seconds of ``[ps, pe]`` not watched by earlier plays.

    Earlier means earlier in (arrival_ts, partition, offset) order. The
    key's distinct endpoints number its elementary segments; each segment
    belongs to the earliest play covering it. A play's run of segments is
    tiled by O(log n) dyadic blocks, the earliest play is kept per block (a
    min aggregate), and a segment's owner is the earliest over the blocks
    containing it (its O(log n) ancestors). Work is near-linear per key, with
    no per-play loop and no pairwise comparison of plays.
    """
    order = F.struct("arrival_ts", "partition", "offset")
    p = plays.select(*VIDEO_KEY, "ps", "pe", order.alias("_o"))
    # Identical replays: only the earliest of equal ranges can own anything.
    firsts = p.where(F.col("pe") > F.col("ps")).groupBy(*VIDEO_KEY, "ps", "pe").agg(F.min("_o").alias("_o"))
    points = firsts.select(*VIDEO_KEY, F.col("ps").alias("x")).union(firsts.select(*VIDEO_KEY, F.col("pe").alias("x"))).distinct()
    w = Window.partitionBy(*VIDEO_KEY).orderBy("x")
    whole = Window.partitionBy(*VIDEO_KEY)
    idx = (
        points.withColumn("i", F.row_number().over(w) - 1)
        .withColumn("len", F.lead("x").over(w).cast("bigint") - F.col("x").cast("bigint"))
        .withColumn("depth", F.ceil(F.log2(F.count(F.lit(1)).over(whole) + 1)).cast("int"))
    )
    ix = idx.select(*VIDEO_KEY, "x", "i", "depth")
    spans = (
        firsts.join(ix.withColumnRenamed("x", "ps").withColumnRenamed("i", "i_start"), [*VIDEO_KEY, "ps"])
        .join(ix.select(*VIDEO_KEY, F.col("x").alias("pe"), F.col("i").alias("i_end")), [*VIDEO_KEY, "pe"])
    )
    levels = F.sequence(F.lit(0), F.col("depth"))
    blocks = spans.select(
        *VIDEO_KEY, "_o",
        F.explode(_canonical_blocks(F.col("i_start").cast("bigint"), F.col("i_end").cast("bigint"), levels)).alias("b"),
    ).groupBy(*VIDEO_KEY, F.col("b.l").alias("l"), F.col("b.k").alias("k")).agg(F.min("_o").alias("_o"))
    segments = idx.where(F.col("len").isNotNull()).select(
        *VIDEO_KEY, "i", "len", F.explode(levels).alias("l")
    ).withColumn("k", F.floor(F.col("i") / F.pow(F.lit(2), F.col("l"))).cast("bigint"))
    owners = segments.join(blocks, [*VIDEO_KEY, "l", "k"]).groupBy(*VIDEO_KEY, "i", "len").agg(F.min("_o").alias("_o"))
    owned = owners.groupBy(*VIDEO_KEY, "_o").agg(F.sum("len").cast("bigint").alias("new"))
    return owned.select(F.col("_o.partition").alias("partition"), F.col("_o.offset").alias("offset"), "new")


def video_progress(plays: DataFrame) -> DataFrame:
    """Total, effective and completed watch seconds per user and video."""
    news = new_seconds(plays)
    p = plays.join(news, ["partition", "offset"], "left").withColumn("new", F.coalesce("new", F.lit(0).cast("bigint")))
    wall = wall_seconds()
    share = "cast(_wall as decimal(20,0)) * cast(new as decimal(12,0)) div (cast(pe as bigint) - cast(ps as bigint))"
    effect = F.when(F.col("pe") > F.col("ps"), F.expr(share)).otherwise(F.lit(0).cast("bigint"))
    return p.withColumn("_wall", wall).groupBy(*VIDEO_KEY).agg(
        total("_wall").alias("totaltime"),
        total(effect).alias("effecttime"),
        total("new").alias("completetime"),
    )


def audience(plays: DataFrame) -> DataFrame:
    """Learners and plays that cover each stretch of a video, in the longest stretches over which both stay the same.

    Each range adds one where it starts and takes one away where it ends; a
    learner's ranges are merged first. The running sums go over a video's
    distinct positions, which its length bounds, not its plays.
    """
    video = ["cwareid", "videoid"]
    real = plays.where("pe > ps")
    ranges = real.select(*video, "ps", "pe", F.lit(0).alias("viewers"), F.lit(1).alias("plays")).unionByName(
        merged_ranges(real).select(*video, F.col("start").alias("ps"), F.col("end").alias("pe"), F.lit(1).alias("viewers"), F.lit(0).alias("plays"))
    )
    ends = F.explode(F.array(F.struct(F.col("ps").alias("at"), F.lit(1).alias("step")), F.struct(F.col("pe").alias("at"), F.lit(-1).alias("step"))))
    change = ranges.select(*video, "viewers", "plays", ends.alias("e")).groupBy(*video, F.col("e.at").alias("start_s")).agg(
        F.sum(F.col("viewers") * F.col("e.step")).alias("viewers"), F.sum(F.col("plays") * F.col("e.step")).alias("plays")
    )
    w = Window.partitionBy(*video).orderBy("start_s")
    curve = change.where("viewers != 0 or plays != 0").select(
        *video, "start_s", F.lead("start_s").over(w).alias("end_s"), F.sum("viewers").over(w).alias("viewers"), F.sum("plays").over(w).alias("plays")
    )
    return curve.where("plays > 0")


def recommendations(plays: DataFrame, n: int = 3) -> DataFrame:
    """Up to ``n`` coursewares for each learner that they have not watched, by what learners with shared interests watch.

    A courseware scores, for each learner who watched it, the coursewares
    that they share with this one. Summed up, that is how often it was
    watched together with each of this learner's coursewares, so pairs of
    coursewares are counted, never pairs of learners; a learner's pairs are
    bounded by the catalogue.
    """
    watched = plays.where("pe > ps").select("userid", "cwareid").distinct()
    other = watched.withColumnRenamed("cwareid", "near")
    together = watched.join(other, "userid").where("cwareid != near").groupBy("cwareid", "near").agg(F.count(F.lit(1)).alias("users"))
    scores = watched.join(together, "cwareid").groupBy("userid", "near").agg(F.sum("users").alias("score"))
    fresh = scores.withColumnRenamed("near", "cwareid").join(watched, ["userid", "cwareid"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("userid").orderBy(F.desc("score"), "cwareid"))
    return fresh.withColumn("rk", rank).where(F.col("rk") <= n).select("userid", "rk", "cwareid", "score")
