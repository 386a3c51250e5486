"""Keyed streams hold no more of a key than its state, and carry that over any cut. All readings are made up."""

import pyarrow as pa
import pytest

from rivulet.operators.alerts import rise_alert
from rivulet.streaming import keyed
from rivulet.streaming import queries as streamq
from tests.test_stream_edges import NOW, READINGS, table


def test_sums_of_one_id_come_before_its_next_rows_are_read():
    read = []

    def feed():
        for i in range(4):
            read.append(i)
            yield pa.RecordBatch.from_pydict({"seq": [2 * i, 2 * i + 1], "id": [7, 7], "name": ["a", "b"], "score": [None, 0.5]},
                                             pa.schema({"seq": "int64", "id": "int64", "name": "string", "score": "double"}))

    sums = []
    for n, out in enumerate(keyed.walk_sums(feed()), 1):
        assert len(read) == n
        sums += out.column("score_sum").to_pylist()
        assert out.column("name").to_pylist() == ["a", "a"]
    assert sums == [None, 0.5, 0.5, 1.0, 1.0, 1.5, 1.5, 2.0]


def test_no_step_gathers_the_rows_of_a_key(spark, scratch):
    plans = []
    emit = lambda rows, _: plans.append(rows._jdf.queryExecution().toString())
    rows = [(i, "hot", i, float(i % 7), NOW) for i in range(50)]
    readings = spark.createDataFrame(rows, READINGS)
    keyed.jump_alert_batches(emit, f"{scratch}/jump")(readings, 0)
    keyed.rise_alert_batches(emit, f"{scratch}/rise", 5, False)(readings, 0)
    keyed.retract_count_batches(emit, f"{scratch}/count")(readings.selectExpr("seq", "1L AS id"), 0)
    assert len(plans) == 3 and not any("GroupsInPandas" in p for p in plans)


@pytest.mark.parametrize("rearm", [False, True])
def test_timers_outlast_cuts_below_zero(spark, monkeypatch, rearm):
    temps = [-5.0, -9.0, -4.0, -3.0, -3.0, -2.0, -8.0, -1.0, -1.0, 0.0, 3.0, float("nan"), 4.0, 5.0]
    rows = [(i, key, 700 * i, t * sign, NOW) for key, sign in (("a", 1), ("b", -1)) for i, t in enumerate(temps)]
    rows = [(2 * r[0] + (r[1] == "b"), *r[1:]) for r in rows]
    folder = table(spark, "sensor_readings", rows, READINGS)
    expected = sorted(map(tuple, rise_alert(spark.createDataFrame(rows, READINGS), 1000, rearm).collect()))
    stream = streamq.stream_rise_alert_rearming if rearm else streamq.stream_rise_alert_latched
    assert len(expected) > 2
    for chunks in (1, 5):
        monkeypatch.setattr(streamq, "CHUNKS", chunks)
        assert sorted(map(tuple, stream(spark, folder, 1000).select("id", "alert_ms").collect())) == expected
