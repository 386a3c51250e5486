"""Small feeds made up for the tests: ties, cuts, odd line ends and no rows at all."""

import datetime

import pytest
from pyspark.sql import functions as F

from rivulet.functions.text import parse_double, parse_long, split_words_keep_inner
from rivulet.operators.windows import with_tumbling_window
from rivulet.session import run_folder
from rivulet.streaming import queries as streamq
from rivulet.streaming import runner

NOW = datetime.datetime(2023, 5, 1)
READINGS = "seq long, id string, ts_ms long, temperature double, arrival_time timestamp"


def table(spark, name, rows, schema):
    folder = run_folder(spark, "made-feed")
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_equal_arrival_times_on_both_sides_of_a_cut(spark, monkeypatch):
    """A rise, then a fall at the same arrival time: the fall clears the timer however the feed is cut."""
    rows = [(1, "s", 1000, 1.0, NOW), (2, "s", 1100, 5.0, NOW), (3, "s", 1200, 1.0, NOW), (4, "s", 9000, 1.0, NOW)]
    folder = table(spark, "sensor_readings", rows, READINGS)
    for chunks in (1, 2, 4):
        monkeypatch.setattr(streamq, "CHUNKS", chunks)
        assert streamq.stream_rise_alert_latched(spark, folder).count() == 0


def test_sums_round_alike_for_any_cut(spark, monkeypatch):
    rows = [(i, 7, "p", 0.1 * i, NOW) for i in range(1, 12)]
    folder = table(spark, "people_events", rows, "seq long, id long, name string, score double, arrival_time timestamp")
    results = []
    for chunks in (1, 2, 5):
        monkeypatch.setattr(streamq, "CHUNKS", chunks)
        results.append([r.score_sum for r in streamq.checkpoint_resume_job(spark, folder).orderBy("seq").collect()])
    total, expected = 0.0, []
    for row in rows:
        total += row[3]
        expected.append(total)
    assert results == [expected] * 3


def test_an_empty_feed_gives_an_empty_result(spark):
    folder = table(spark, "sensor_readings", [], READINGS)
    found = streamq.stream_jump_alert(spark, folder)
    assert found.count() == 0 and "id" in found.columns


def test_only_a_limit_passed_in_ends_a_run(spark, scratch):
    spark.range(5).write.parquet(f"{scratch}/source")
    stream = lambda: spark.readStream.schema("id long").parquet(f"{scratch}/source")
    slow = lambda batch, _: __import__("time").sleep(3)
    with pytest.raises(TimeoutError):
        runner.run_available(stream().writeStream.foreachBatch(slow), f"{scratch}/a", timeout_s=1)
    runner.run_available(stream().writeStream.foreachBatch(slow), f"{scratch}/b")


def test_line_ends_inside_fields_are_not_ignored(spark):
    texts = ["12", "12\n", "12\r", "12 ", "1.5\n"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_long(F.col("t")), parse_double(F.col("t"))).collect()
    assert [tuple(r) for r in found] == [(12, 12.0)] + [(None, None)] * 4
    words = spark.createDataFrame([("a  \r",)], "t string").select(split_words_keep_inner(F.col("t")))
    assert words.first()[0] == ["a", "", "\r"]


def test_windows_at_the_end_of_time(spark):
    times = spark.createDataFrame([(2**63 - 1,), (-(2**63),), (9000,)], "t long")
    found = {r.t: r.window_end_ms for r in with_tumbling_window(times, "t", 8000).collect()}
    assert found[2**63 - 1] is None and found[9000] == 16000
