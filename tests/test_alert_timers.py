"""Rise timers: the walk that goes on from earlier state, and the scans over a whole table."""

import pandas as pd
import pytest

from rivulet.operators.alerts import READING, _walk_runs, rise_alert
from tests.compare import counting_reads
from tests.test_alert_properties import rise_model


def test_timers_of_many_keys_come_in_one_frame():
    keys = [f"k{i:03}" for i in range(300)]
    rows = pd.DataFrame({"id": keys, "run": 0, "seq": 1, "now": 5, "v": 2.0, "prev": 1.0, "kind": READING, "until": 0})
    frames = list(_walk_runs(1000, rearm=False)([rows]))
    assert [len(f) for f in frames] == [299, 1]  # the last key's run may go on in the next rows
    found = pd.concat(frames)
    assert found["id"].tolist() == keys and set(found["alert_ms"]) == {1005} and not found["fired"].any()


def test_rearming_alerts_work_out_clocks_once(spark):
    rows = [(seq, "a", 1000 * seq, float(seq % 7)) for seq in range(60)]  # made-up readings of one sensor
    readings, read = counting_reads(spark.createDataFrame(rows, "seq long, id string, ts_ms long, temperature double"))
    assert rise_alert(readings, 2000, rearm=True).count() > 0
    assert read.value <= 2 * len(rows)  # once to count them, once for all scans


@pytest.mark.parametrize("span", [3, 1 << 24])
def test_rearming_alerts_after_several_falls_and_odd_readings(spark, span):
    """Made-up readings: falls in a row, returns to 0.0, NaN, a null and a long rise."""
    nan = float("nan")
    values = [5.0, 4.0, 3.0, 2.0, 6.0, 0.0, 0.0, 1.0, nan, 2.0, 3.0, None, 3.0, 1.0, -1.0, -2.0, *map(float, range(20)), 7.0, 8.0]
    rows = [(seq, key, 700 * seq, v) for key in ("a", "b") for seq, v in enumerate(values) if key == "a" or seq % 3]
    readings = spark.createDataFrame(rows, "seq long, id string, ts_ms long, temperature double")
    for delay in (0, 700, 2500):
        found = rise_alert(readings, delay, rearm=True, block_span=span)
        assert sorted((r.id, r.alert_ms) for r in found.collect()) == rise_model(rows, delay, True)
