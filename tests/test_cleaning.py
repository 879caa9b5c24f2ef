from decimal import Decimal

from conftest import rows

from edupulse.operators.cleaning import clean_table, rejected_lines
from edupulse.sources import specs as S
from edupulse.sources.logs import Col, LogSpec, clean, cols, rejects

ONE_INT = LogSpec("t.log", "t", cols("uid:int, name, dt, dn"))


def lines(spark, texts, file="t.log"):
    return spark.createDataFrame([(i, file, t) for i, t in enumerate(texts)], "line_no long, file string, line string")


def test_only_json_objects_are_used(spark):
    df = lines(spark, ['{"uid":"12"}', "{}", '[{"uid":1}]', "{bad", "", "null", '"x"', "\t{\"uid\":3}"])
    assert sorted(r[0] for r in rows(clean(df, ONE_INT))) == [0, 3, 12]
    assert sorted(r[0] for r in rows(rejects(df, [ONE_INT]).select("line_no"))) == [2, 3, 4, 5, 6]


def test_a_line_with_more_than_one_object_is_rejected(spark):
    good = ['{"uid":1}', ' {"uid":2} ', '{"uid":3,"name":"}{"}', '{"uid":4,"name":"],["}']
    bad = ['{"uid":1} xyz', '{"uid":1}{"uid":2}', '{"uid":1},{"uid":2}', '{"uid":1}]', '{"uid":1}}', '{"uid":"4\\n"}', '{"uid":1}, "x":{}', "{'uid':1} {"]
    df = lines(spark, good + bad)
    assert sorted(r[0] for r in rows(clean(df, ONE_INT))) == [1, 2, 3, 4]
    assert sorted(r[0] for r in rows(rejects(df, [ONE_INT]).select("line_no"))) == list(range(4, 12))


def test_only_standard_json_is_read_and_each_line_once(spark):
    good = ['{"uid":1,"x":{"y":[1,{"z":null}]}}', '{"uid":2,"name":"\\u00e9\\n"}', '{"uid":3,"name":"], \\"}"}']
    bad = ["{'uid':1}", '{"uid":1,"x":NaN}', '{"uid":1,}', '{"uid":1', '{"uid":1},', ',{"uid":1}', '{"uid":1}],[{"uid":2}', '{"uid":1},{}] {', "[]", "", None]
    df = lines(spark, good + bad)
    kept = clean(df, ONE_INT)
    assert sorted(r[0] for r in rows(kept)) == [1, 2, 3]
    assert sorted(r[0] for r in rows(rejects(df, [ONE_INT]).select("line_no"))) == list(range(3, 14))
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1 and "json_object_keys" not in plan


def test_int_fields(spark):
    df = lines(spark, ['{"uid":7}', '{"uid":"7"}', '{"uid":null}', '{"uid":7.0}', '{"uid":"7a"}',
                       '{"uid":2147483648}', '{"uid":-2147483648}', '{"uid":true}'])
    got = sorted(r[0] for r in rows(clean(df, ONE_INT)))
    assert got == [-2147483648, 0, 7, 7]
    reasons = {r[0]: r[1] for r in rows(rejects(df, [ONE_INT]).select("line_no", "reason"))}
    assert set(reasons) == {3, 4, 5, 7}
    assert reasons[4] == "bad uid"


def test_text_is_kept_as_written(spark):
    df = lines(spark, ['{"uid":1,"name":" 王 ","dt":"20240304","dn":"alpha"}', '{"uid":1,"name":12}'])
    got = rows(clean(df, ONE_INT), ["name"])
    assert got == [(1, " 王 ", "20240304", "alpha"), (1, "12", None, None)]


def test_repeated_lines_are_kept(spark):
    df = lines(spark, ['{"uid":1}', '{"uid":1}'])
    assert clean(df, ONE_INT).count() == 2


def test_scores_round_half_away_from_zero(spark):
    spec = LogSpec("s.log", "s", (Col("score", "score"),))
    df = lines(spark, ['{"score":"0.15"}', '{"score":2.25}', '{"score":"72.25"}', '{"score":"60.05"}',
                       '{"score":"-0.05"}', '{"score":""}', '{"score":null}', '{}', '{"score":"abc"}',
                       '{"score":"999.96"}', '{"score":"101"}'], "s.log")
    got = [r[0] for r in rows(clean(df, spec))]
    assert sorted(got) == sorted(Decimal(x) for x in ["0.2", "2.3", "72.3", "60.1", "-0.1", "101.0"])
    assert rejects(df, [spec]).count() == 5


def test_question_scores_default_to_zero(spark):
    df = lines(spark, ['{"questionid":1,"score":null}', '{"questionid":2}', '{"questionid":3,"score":""}',
                       '{"questionid":4,"score":"1.25","splitscore":"x"}'], S.QUESTION.file)
    got = rows(clean(df, S.QUESTION).select("questionid", "score", "splitscore"), ["questionid"])
    assert got == [(1, Decimal("0.0"), Decimal("0.0")), (2, Decimal("0.0"), Decimal("0.0"))]


def test_member_masks(spark):
    # Made-up member records for the test.
    df = lines(spark, [
        '{"uid":1,"fullname":"王小明","phone":"13712345451","password":"secret","email":"a@b.c"}',
        '{"uid":2,"fullname":"","phone":"1371234","password":null}',
        '{"uid":3,"fullname":" Li","phone":null}',
        '{"uid":4,"fullname":"\U00020000ab","phone":"12345678901234"}',
    ], S.MEMBER.file)
    got = rows(clean_table(df, S.MEMBER).select("uid", "fullname", "phone", "password", "email"), ["uid"])
    assert got == [
        (1, "王xx", "137*****5451", "******", "a@b.c"),
        (2, None, None, "******", None),
        (3, " xx", None, "******", None),
        (4, "\U00020000xx", "123*****8901", "******", None),
    ]


def test_registration_platform_label(spark):
    df = lines(spark, ['{"uid":1,"regsource":"2"}', '{"uid":2,"regsource":"9"}', '{"uid":3}',
                       '{"uid":4,"regsource":2}', '{"uid":5,"regsource":" 1"}'], S.MEMBER_REGTYPE.file)
    out = clean_table(df, S.MEMBER_REGTYPE)
    assert out.columns.index("regsourcename") == out.columns.index("regsource") + 1
    got = rows(out.select("uid", "regsourcename"), ["uid"])
    assert got == [(1, "Mobile"), (2, "other"), (3, "other"), (4, "Mobile"), (5, "other")]


def test_source_key_spellings(spark):
    reg = lines(spark, ['{"uid":1,"webA":"a.test"}', '{"uid":2,"domain":"b.test"}'], S.MEMBER_REGTYPE.file)
    assert rows(clean_table(reg, S.MEMBER_REGTYPE).select("uid", "domain"), ["uid"]) == [(1, "a.test"), (2, "b.test")]
    course = lines(spark, ['{"courseid":1,"sequnece":"3"}', '{"courseid":2,"sequence":"4"}'], S.COURSE.file)
    assert rows(clean(course, S.COURSE).select("courseid", "sequence"), ["courseid"]) == [(1, "3"), (2, "4")]
    pq = lines(spark, ['{"pointid":1,"questtype":"5"}', '{"pointid":2,"questype":6}'], S.POINT_QUESTION.file)
    assert rows(clean(pq, S.POINT_QUESTION).select("pointid", "questype"), ["pointid"]) == [(1, 5), (2, 6)]


def test_vip_discount_is_not_output(spark):
    df = lines(spark, ['{"vip_id":1,"vip_level":"gold","discountval":"0.9","dn":"alpha"}'], S.VIP_LEVEL.file)
    out = clean(df, S.VIP_LEVEL)
    assert "discountval" not in out.columns
    assert rows(out.select("vip_id", "vip_level", "dn")) == [(1, "gold", "alpha")]


def test_rejected_lines_union(spark):
    a = lines(spark, ["", '{"uid":1}'], S.MEMBER.file)
    b = lines(spark, ['{"userid":1,"score":""}'], S.ANSWERS.file)
    out = rejected_lines({"member_logs": (a, [S.MEMBER]), "answer_log": (b, [S.ANSWERS])})
    got = rows(out.select("source_table", "line_no", "file"), ["source_table"])
    assert got == [("answer_log", 0, S.ANSWERS.file), ("member_logs", 0, S.MEMBER.file)]
