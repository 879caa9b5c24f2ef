"""Sign-up conversion from two streams against a comparison of every registration with every view."""

import json
import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from conftest import rows

from edupulse.sources.raw import MESSAGE_SCHEMA
from edupulse.sources.warehouse import Warehouse
from edupulse.streaming import jobs as SJ
from edupulse.streaming.topics import read_topic_files

DAY = timedelta(days=1)
T0 = datetime(2024, 3, 4)


def expected(signups, views):
    out = {}
    for at, uid, app in signups:
        hits = {page for seen, who, page in views if who == uid != "" and at <= seen <= at + DAY}
        row = out.setdefault(app, [0, 0, 0])
        for i, counted in enumerate([True, 2 in hits, 3 in hits]):
            row[i] += counted
    return [(app, *n, (Decimal(n[2]) / n[0]).quantize(Decimal("0.0001"), ROUND_HALF_UP)) for app, n in sorted(out.items())]


def test_conversion_whichever_stream_runs_ahead(spark, tmp_path):
    rnd = random.Random(8)
    hours = lambda: T0 + timedelta(hours=rnd.randint(0, 96))  # whole hours, so that views fall exactly on both ends of a day
    signups = [(hours(), rnd.choice(["", "1", "2", "03", "3"]), rnd.choice(["PC", "APP"])) for _ in range(60)]
    views = [(hours(), rnd.choice(["", "1", "2", "3"]), rnd.choice([1, 2, 3])) for _ in range(25)]
    code = {"PC": "1", "APP": "2"}
    messages = {
        "signups": [(0, i, at, f"{uid}\t{code[app]}\tt") for i, (at, uid, app) in enumerate(signups)],
        "views": [(0, i, at, json.dumps({"uid": uid, "last_page_id": 0, "page_id": page, "next_page_id": 0})) for i, (at, uid, page) in enumerate(views)],
    }
    out, topics = Warehouse(spark, str(tmp_path / "out")), {name: str(tmp_path / name) for name in messages}

    def land(name, part):
        spark.createDataFrame(part, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(topics[name])

    def drain():
        sources = [read_topic_files(spark, topics[name]) for name in ("signups", "views")]
        SJ.await_all(SJ.signup_conversion_stream_job(*sources, out, str(tmp_path / "checkpoints"), {"availableNow": True}))
        return rows(SJ.read_signup_conversion(out), ["app_name"])

    land("views", messages["views"])
    land("signups", messages["signups"][40:] + messages["signups"][40:45])
    assert drain() == expected(signups[40:], views)
    land("signups", messages["signups"][:42])  # two of them again
    land("views", messages["views"][:3])
    assert drain() == expected(signups, views)
    assert drain() == expected(signups, views)


def test_nothing_taken_in(spark, tmp_path):
    assert rows(SJ.read_signup_conversion(Warehouse(spark, str(tmp_path)))) == []
