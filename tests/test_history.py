from edupulse.operators.history import as_of, dimension_history


def test_versions_hold_the_days_they_were_valid(spark):
    dumps = {
        "20240304": [(1, "a", None), (2, "b", "x")],
        "20240306": [(1, "a", None), (2, "c", "x")],
        "20240307": [(2, "b", "x"), (1, "a", None), (1, "a", None)],
    }
    rows = [(*r, day, "alpha") for day, held in dumps.items() for r in held]
    rows += [(9, "z", None, "20240305", "beta"), (8, "q", None, "20240230", "beta"), (7, "q", None, None, "beta"), (6, "q", None, "20240304", None)]
    frame = spark.createDataFrame(rows, "id int, name string, note string, dt string, dn string")
    history = dimension_history(frame)
    assert sorted((r.id, r.name, r.dn, r.start_time, r.end_time) for r in history.collect()) == [
        (1, "a", "alpha", "2024-03-04", "9999-12-31"),
        (2, "b", "alpha", "2024-03-04", "2024-03-06"),
        (2, "b", "alpha", "2024-03-07", "9999-12-31"),
        (2, "c", "alpha", "2024-03-06", "2024-03-07"),
        (9, "z", "beta", "2024-03-05", "9999-12-31"),
    ]
    for day, held in dumps.items():
        found = as_of(history.where("dn = 'alpha'"), day).select("id", "name", "note").collect()
        assert sorted(map(tuple, found)) == sorted(set(held))
