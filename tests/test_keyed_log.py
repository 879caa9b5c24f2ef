"""A keyed log reads as the latest row per key, from one summary and the batches since."""

import re

from conftest import rows

from edupulse.sources import warehouse
from edupulse.sources.warehouse import Warehouse


def test_readers_open_a_bounded_number_of_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "SPAN", 3)
    out, expected = Warehouse(spark, str(tmp_path)), {}
    frame = lambda pairs: spark.createDataFrame(pairs, "k int, v string").coalesce(1)
    for batch in range(11):
        changed = {batch % 4: f"v{batch}", None: f"n{batch}"} if batch != 7 else {}
        expected |= changed
        if batch in (3, 8):  # cut off after other values were written, then replayed
            out.write_batch(frame([(0, "lost")]), "t", batch, ["k"])
        out.write_batch(frame(list(changed.items())), "t", batch, ["k"])
        latest = out.read_latest("t", ["k"], frame([]).schema)
        assert dict(rows(latest)) == expected
        batches = {re.search(r"batch=(\d+)", f)[1] for f in latest.inputFiles() if "batch=" in f}
        assert len(batches) <= 3
    assert out.read_log("t", frame([]).schema).count() == 20
