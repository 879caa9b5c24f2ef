import random
from collections import defaultdict
from datetime import datetime, timedelta

from edupulse.operators.accounts import shared_accounts
from edupulse.operators.visits import visit_parts, visits

PLAY = "userid int, cwareid int, videoid int, ts long, te long"


def test_shared_accounts_match_a_count_of_every_moment(spark):
    rnd, second = random.Random(1), 1_000_000  # plays of up to an hour, over more than a day
    rows = [(rnd.randint(0, 3), 1, rnd.randint(1, 4), (t := rnd.randrange(120) * second), t + rnd.randrange(4) * second) for _ in range(90)]
    rows += [(7, 1, 1, 0, 10_000), (7, 1, 2, 5_000, 20_000), (7, 1, 1, 8_000, 12_500), (8, 1, 1, 0, 5_000), (8, 1, 2, 5_000, 9_000)]
    running = defaultdict(set)
    for user, ware, video, ts, te in rows:
        for at in range(ts, te, 500 if user > 6 else second):
            running[user, at].add((ware, video))
    expected = {}
    for (user, _), streams in running.items():
        if user and len(streams) > 1:
            most, shared = expected.get(user, (0, 0))
            expected[user] = max(most, len(streams)), shared + (500 if user > 6 else second)
    found = {r.userid: (r.max_streams, r.shared_s) for r in shared_accounts(spark.createDataFrame(rows, PLAY)).collect()}
    assert found == {u: (most, ms // 1000) for u, (most, ms) in expected.items()} and found[7] == (2, 7)


def test_visits_are_the_same_however_views_are_cut_into_batches(spark):
    rnd, start = random.Random(2), datetime(2024, 3, 4, 22)
    rows = [(rnd.choice(["a", "b", ""]), start + timedelta(minutes=rnd.randrange(0, 1500, 5)), rnd.randrange(3), n, n % 7) for n in range(150)]
    schema = "uid string, arrival_ts timestamp, partition int, offset long, page_id int"
    expected = []
    for uid in "ab":
        for _, at, partition, offset, page in sorted(r for r in rows if r[0] == uid):
            if expected and expected[-1][0] == uid and at - expected[-1][2] <= timedelta(minutes=30):
                expected[-1] = (*expected[-1][:2], at, expected[-1][3] + 1, expected[-1][4], page)
            else:
                expected.append((uid, at, at, 1, page, page))
    parts = visit_parts(spark.createDataFrame(rows[::2], schema)).unionByName(visit_parts(spark.createDataFrame(rows[1::2], schema)))
    assert sorted(map(tuple, visits(parts).collect())) == expected
