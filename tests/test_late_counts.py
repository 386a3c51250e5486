"""Streamed windows that count late readings end up as the windows of the whole table."""

import pytest

from rivulet.operators.windows import late_drop_window_max
from rivulet.plans import result_sql
from rivulet.streaming import queries as streamq
from rivulet.streaming.late import last_emitted, late_count_batches
from rivulet.streaming.runner import END_OF_INPUT
from tests.compare import assert_same, counting_reads
from tests.conftest import data_dir
from tests.test_stream_edges import NOW, READINGS


@pytest.mark.parametrize("sf,chunks", [("odd", 1), ("odd", 4), ("sf0.001", 3)])
def test_same_windows_as_over_the_table(spark, monkeypatch, sf, chunks):
    monkeypatch.setattr(streamq, "CHUNKS", chunks)
    assert assert_same(streamq.stream_window_max_late_counts(spark, data_dir(sf)), result_sql.load("late_drop_window_max"), data_dir(sf))


def test_a_window_is_emitted_when_it_closes_and_again_when_a_reading_is_dropped(spark, scratch):
    step = late_count_batches(f"{scratch}/out", f"{scratch}/state")
    cuts = [[(1, 100, 20.0), (2, 3000, 25.0)], [(3, 9500, 30.0)], [(4, 200, 99.0)], [(5, 9600, 31.0)]]  # made-up readings of one sensor
    emitted = []
    for batch_id, rows in enumerate(cuts):
        batch = spark.createDataFrame([(seq, "a", t, v, NOW) for seq, t, v in rows], READINGS)
        for _ in range(2):  # run again, as after a failure
            step(batch, batch_id)
        emitted.append([tuple(r)[1:] for r in spark.read.parquet(f"{scratch}/out/batch={batch_id}").collect()])
    assert emitted == [[], [(0, 8000, 25.0, 2, 0, 0)], [(0, 8000, 25.0, 2, 1, 0)], []]


def test_last_rows_are_found_without_sorting_all_of_them(spark):
    columns = "id string, window_start_ms long, window_end_ms long, max_temperature double, kept long, dropped long, out_of_order long, batch int"
    last = last_emitted(spark.createDataFrame([("a", 0, 8000, 25.0, 2, 0, 0, 1), ("a", 0, 8000, None, 0, 3, 0, 2)], columns))
    assert [tuple(r) for r in last.collect()] == [("a", 0, 8000, None, 0, 3, 0)]
    plan = last._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_a_batch_is_read_once_to_look_it_over_and_twice_to_scan_it(spark, scratch):
    rows = [(seq, "a", 100 * seq, 20.0, NOW) for seq in range(40)]  # made-up readings of one sensor
    step = late_count_batches(f"{scratch}/out", f"{scratch}/state")
    for batch_id, part in enumerate([rows[:20], rows[20:]]):
        batch, read = counting_reads(spark.createDataFrame(part, READINGS))
        step(batch, batch_id)
        assert read.value <= 3 * len(part)


def test_odd_readings_end_in_the_windows_of_the_whole_table(spark, scratch):
    """Made-up readings: nulls, a repeated row, NaN, and times whose window starts before the first 64-bit time."""
    least, nan = -(2**63), float("nan")
    cuts = [[(1, "a", 100, 21.0), (2, "a", least, 20.0), (3, "b", None, 1.0), (4, None, 50, 2.0)],
            [(5, "a", least + 1, 22.0), (6, "a", 100, None), (7, "b", 120, nan), (7, "b", 120, nan)], [(8, "b", 130, 3.0)]]
    step = late_count_batches(f"{scratch}/out", f"{scratch}/state")
    frames = [spark.createDataFrame([(*row, NOW) for row in cut], READINGS) for cut in cuts]
    for batch_id, batch in enumerate([*frames, spark.createDataFrame([(None, None, None, None, END_OF_INPUT)], READINGS)]):
        step(batch, batch_id)
    table = frames[0].unionByName(frames[1]).unionByName(frames[2]).where("id is not null")
    expected = late_drop_window_max(table, "id", "seq", "ts_ms", "temperature", 8000, 1000)
    found = last_emitted(spark.read.parquet(f"{scratch}/out"))
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
