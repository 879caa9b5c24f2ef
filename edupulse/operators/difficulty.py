"""How hard each question is, allowing for how able the learners were who answered it.

An answer is a game between a learner and a question: the learner wins with
chance ``a / (a + d)``. Both have a strength, the logarithm of ``a`` or ``d``,
and a prior that holds it near 0. The best strengths are found by damped
Newton steps. The learners' part of a step follows from the questions' part,
so only the questions' part is solved for, by conjugate gradients.

The games are shuffled once, by learner, and stay so. Every pass then brings
the questions' values to the games, sums per learner where the games lie, and
shuffles no more than each task's sums per question.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The slope left at the end. A strength is never further from the best one than
# the largest slope, as the prior alone bends the sum by 1: this is 0.05 % of d.
SLOPE_LEFT = 5e-4
# Pairs of learner and question that one task holds, where there are more than tasks at a time:
# the more lie together, the fewer sums per question are shuffled.
PAIRS_A_TASK = 1_000_000


def _numbered(pairs: DataFrame, players: DataFrame, number: str, of: str) -> DataFrame:
    """Name the players of one side by their number; no site is a site of its own."""
    known = players.select(F.col(of).alias("_of"), F.col("dn").alias("_dn"), number)
    return pairs.join(known, F.col(of).eqNullSafe(F.col("_of")) & F.col("dn").eqNullSafe(F.col("_dn"))).drop("_of", "_dn")


def question_difficulty(answers: DataFrame, folder: str) -> DataFrame:
    """Difficulty, answers and right answers of each question on each site.

    Answers that are neither right (1) nor wrong (0) are left out; repeated ones
    count each time. ``folder`` is a new folder, which all executors reach, for the passes.
    """
    spark = answers.sparkSession
    written = iter(range(10**9))

    def keep(rows: DataFrame) -> DataFrame:
        path = f"{folder}/pass={next(written)}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    pairs = keep(
        answers.where("question_answer in (0, 1)").groupBy("userid", "questionid", "dn")
        .agg(F.count(F.lit(1)).alias("games"), F.sum("question_answer").cast("bigint").alias("rights"))
    )
    questions = keep(
        pairs.groupBy("questionid", "dn").agg(F.sum("games").alias("answers"), F.sum("rights").alias("rights"))
        .withColumn("question", F.monotonically_increasing_id())
    )
    learners = keep(pairs.select("userid", "dn").distinct().withColumn("learner", F.monotonically_increasing_id()))
    games = _numbered(_numbered(pairs, questions, "question", "questionid"), learners, "learner", "userid")
    tasks = max(spark.sparkContext.defaultParallelism, pairs.count() // PAIRS_A_TASK + 1)
    games = games.select("learner", "question", "games", "rights").repartition(tasks, "learner").sortWithinPartitions("learner").persist()
    try:
        strengths = question_strengths(games, learners.select("learner"), questions.select("question"), keep)
    finally:
        games.unpersist()
    return questions.join(strengths, "question").select("questionid", "dn", F.exp("y").alias("difficulty"), "answers", "rights")


def question_strengths(games: DataFrame, learners: DataFrame, questions: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Strength ``y`` of each question from the games (learner, question, games, rights), held by learner."""
    learners, questions = learners.withColumn("x", F.lit(0.0)), questions.withColumn("y", F.lit(0.0))
    chance, own = 1 / (1 + F.exp(F.col("y") - F.col("x"))), Window.partitionBy("learner")
    while True:
        rated = (
            games.join(learners, "learner").join(questions, "question")
            .select("learner", "question", "x", (F.col("games") * chance * (1 - chance)).alias("weight"), (F.col("rights") - F.col("games") * chance).alias("surplus"))
            .withColumns({"scale": 1 + F.sum("weight").over(own), "slope": F.sum("surplus").over(own) - F.col("x")})
            .persist()
        )
        try:
            sums = rated.groupBy("question").agg(
                (1 + F.sum("weight")).alias("scale"), F.sum("surplus").alias("surplus"), F.max(F.abs("slope")).alias("steepest"),
                F.sum(F.expr("weight * weight / scale")).alias("shared"), F.sum(F.expr("weight * slope / scale")).alias("passed"),
            )
            slopes = keep(questions.join(sums, "question").withColumn("slope", -F.col("surplus") - F.col("y")))
            steepest = slopes.agg(F.max(F.greatest(F.abs("slope"), "steepest"))).first()[0]
            if steepest is None or steepest <= SLOPE_LEFT:
                return slopes.select("question", "y")
            steps = keep(_newton_step(slopes, rated, keep))
            moves = keep(
                rated.join(steps.select("question", "step"), "question").groupBy("learner", "x", "scale", "slope").agg(F.sum(F.expr("weight * step")).alias("pull"))
                .selectExpr("learner", "x", "(slope + pull) / scale step")
            )
        finally:
            rated.unpersist()
        low, high = steps.select("step").unionAll(moves.select("step")).agg(F.min("step"), F.max("step")).first()
        # shortened so that the sum always falls, however far off the curve's second-order picture is
        part = math.log1p(high - low) / (high - low) if high > low else 1.0
        learners = moves.select("learner", (F.col("x") + part * F.col("step")).alias("x"))
        questions = steps.select("question", (F.col("y") + part * F.col("step")).alias("y"))


def _newton_step(slopes: DataFrame, rated: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The questions' ``step``, which levels all slopes if the curve bends everywhere as it does here (conjugate gradients).

    The learners are taken to follow at once: a question's own bend loses what is
    ``shared`` with them, and its slope gains what they have ``passed`` on.
    """
    state = slopes.selectExpr("question", "y", "scale", "scale - shared own", "0D step", "slope + passed slope").withColumn("way", F.expr("slope / own"))
    follow = F.col("weight") / F.col("scale") * F.sum(F.expr("weight * way")).over(Window.partitionBy("learner"))
    first = None
    while True:
        pulls = rated.join(state.select("question", "way"), "question").select("question", follow.alias("pull")).groupBy("question").agg(F.sum("pull").alias("pull"))
        state = keep(state.join(pulls, "question").selectExpr("question", "y", "scale", "own", "step", "slope", "way", "scale * way - pull bend"))
        size, along, mixed, bent = state.selectExpr(
            "sum(slope * slope / own)", "sum(way * bend)", "sum(slope * bend / own)", "sum(bend * bend / own)"
        ).first()
        first = first or size
        if not size:
            return state
        far = size / along
        left = max(0.0, size - 2 * far * mixed + far * far * bent)
        state = state.select(
            "question", "y", "scale", "own", (F.col("step") + far * F.col("way")).alias("step"), (F.col("slope") - far * F.col("bend")).alias("slope"),
            ((F.col("slope") - far * F.col("bend")) / F.col("own") + left / size * F.col("way")).alias("way"),
        )
        if left <= first * min(0.01, first):
            return state
