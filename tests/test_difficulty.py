"""Question difficulties against a dense solution, and what must hold for any answers."""

import math
import random

import numpy as np
from conftest import rows

from edupulse.operators.difficulty import question_difficulty

SCHEMA = "userid int, questionid int, dn string, question_answer int"


def best(answers):
    """Difficulty by (question, site), from plain Newton steps over the whole matrix."""
    answers = [a for a in answers if a[3] in (0, 1)]
    names = sorted({("u", a[0], a[2]) for a in answers} | {("q", a[1], a[2]) for a in answers}, key=str)
    at = {n: i for i, n in enumerate(names)}
    u, q = (np.array([at[(side, a[k], a[2])] for a in answers]) for side, k in (("u", 0), ("q", 1)))
    right, x = np.array([a[3] for a in answers]), np.zeros(len(names))
    for _ in range(100):
        p = 1 / (1 + np.exp(x[q] - x[u]))
        slope, bend = x.copy(), np.eye(len(x))
        np.add.at(slope, u, p - right)
        np.add.at(slope, q, right - p)
        for i, j, sign in ((u, u, 1), (q, q, 1), (u, q, -1), (q, u, -1)):
            np.add.at(bend, (i, j), sign * p * (1 - p))
        x -= 0.5 * np.linalg.solve(bend, slope)
    return {n[1:]: math.exp(x[i]) for n, i in at.items() if n[0] == "q"}


def test_difficulties_are_the_best_ones(spark, tmp_path):
    rnd = random.Random(3)
    # two groups of learners who share no question, one busy learner, one question all get right, and a site without a name
    answers = [(rnd.randint(1, 9), rnd.randint(1, 6), "a", int(rnd.random() < 0.8)) for _ in range(300)]
    answers += [(rnd.randint(20, 25), rnd.randint(20, 23), "a", int(rnd.random() < 0.2)) for _ in range(200)]
    answers += [(1, rnd.randint(1, 6), None, 1) for _ in range(400)] + [(2, 1, "", 0), (2, 1, "a", 7), (2, 99, "a", None)]
    expected = best(answers)
    found = rows(question_difficulty(spark.createDataFrame(answers, SCHEMA), str(tmp_path / "run")))
    assert {r[:2] for r in found} == set(expected)
    for question, dn, difficulty, count, rights in found:
        assert abs(difficulty / expected[question, dn] - 1) < 1e-3
        own = [a[3] for a in answers if (a[1], a[2]) == (question, dn) and a[3] in (0, 1)]
        assert (count, rights) == (len(own), sum(own))


def test_no_answers(spark, tmp_path):
    assert rows(question_difficulty(spark.createDataFrame([(1, 1, "a", None)], SCHEMA), str(tmp_path / "run"))) == []


def test_passes_do_not_write_the_games_anew(spark, tmp_path):
    rnd = random.Random(5)
    answers = [(u, q, "a", int(rnd.random() < q / 13)) for u in range(12) for q in range(12)]
    assert len(rows(question_difficulty(spark.createDataFrame(answers, SCHEMA), str(tmp_path / "run")))) == 12
    written = [spark.read.parquet(str(p)).count() for p in (tmp_path / "run").iterdir()]
    # the 144 games once; after that only what is known of each learner or each question
    assert sorted(written)[-2:] == [12, 144]
