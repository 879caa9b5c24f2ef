"""Knowledge-point mastery from the answer stream.

Per (user, course, point): attempts, distinct questions, correct answers,
correct rate and mastery. The distinct-question set of a point is small (a
point holds a few dozen questions), so ``collect_set`` keeps state and
partial aggregates bounded even for a very active user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupulse.functions import values as V
from edupulse.operators.registrations import split_tabbed
from edupulse.sources.raw import once_per_offset

POINT_KEY = ["userid", "courseid", "pointid"]
QUESTIONS_PER_POINT = 30


def parse_quiz_answers(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Six tab-separated fields whose first four are 32-bit integer text."""
    msgs = once_per_offset(messages) if dedupe else messages
    f = F.col("_f")
    ints = {name: V.strict_int(F.get(f, i)) for i, name in enumerate(["userid", "courseid", "pointid", "questionid"])}
    parsed = msgs.where(F.col("value").isNotNull()).withColumn("_f", split_tabbed(F.col("value")))
    parsed = parsed.where(F.size("_f") == 6).select(
        "partition", "offset", "arrival_ts", *[c.alias(n) for n, c in ints.items()],
        F.get(f, 4).alias("istrue"), F.get(f, 5).alias("createtime"),
    )
    ok = F.col("userid").isNotNull() & F.col("courseid").isNotNull() & F.col("pointid").isNotNull() & F.col("questionid").isNotNull()
    return V.rows_where(parsed, ok)


def rejected_quiz_answers(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Messages that :func:`parse_quiz_answers` drops, with the reason."""
    msgs = once_per_offset(messages) if dedupe else messages
    f = split_tabbed(F.col("value"))
    ids_ok = F.lit(True)
    for i in range(4):
        ids_ok = ids_ok & V.strict_int(F.get(f, i)).isNotNull()
    reason = (
        F.when(F.col("value").isNull(), F.lit("null value"))
        .when(F.size(f) != 6, F.lit("not six fields"))
        .when(~ids_ok, F.lit("id not a 32-bit integer"))
    )
    return V.rows_where(msgs.withColumn("reject_reason", reason), F.col("reject_reason").isNotNull())


def point_aggregates(answers: DataFrame) -> DataFrame:
    """One aggregation feeding both point tables: question set, attempts, correct answers, times.

    On a stream this is the single stateful operator of the mastery job.
    """
    return answers.groupBy(*POINT_KEY).agg(
        F.collect_set("questionid").alias("_questions"),
        F.count(F.lit(1)).alias("qz_sum"),
        F.count_if(F.col("istrue") == "1").alias("qz_istrue"),
        F.min("createtime").alias("createtime"),
        F.max("createtime").alias("updatetime"),
    )


def history_from_aggregates(agg: DataFrame) -> DataFrame:
    questions = F.sort_array(F.col("_questions"))
    return agg.select(
        *POINT_KEY, questions.alias("questionids"), F.size(questions).cast("int").alias("qz_count"),
        "createtime", "updatetime",
    )


def detail_from_aggregates(agg: DataFrame, questions_per_point: int = QUESTIONS_PER_POINT) -> DataFrame:
    count = F.size("_questions").cast("bigint")
    return agg.select(
        *POINT_KEY, "qz_sum", count.alias("qz_count"), "qz_istrue",
        V.ratio_half_away(F.col("qz_istrue"), F.col("qz_sum"), 2, 4).alias("correct_rate"),
        V.ratio_half_away(count * F.col("qz_istrue"), F.col("qz_sum") * F.lit(questions_per_point), 2, 4).alias(
            "mastery_rate"
        ),
        "createtime", "updatetime",
    )


def answered_questions(answers: DataFrame) -> DataFrame:
    """Distinct question ids ever answered per user, course and point (ascending)."""
    return history_from_aggregates(point_aggregates(answers))


def point_mastery(answers: DataFrame, questions_per_point: int = QUESTIONS_PER_POINT) -> DataFrame:
    """Attempts, distinct questions, correct answers, correct rate and mastery.

    ``correct_rate = qz_istrue / qz_sum`` and
    ``mastery_rate = qz_count / questions_per_point * qz_istrue / qz_sum``
    (not capped), both exact and rounded half away from zero to 2 places.
    """
    return detail_from_aggregates(point_aggregates(answers), questions_per_point)
