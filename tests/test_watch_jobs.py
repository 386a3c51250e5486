"""Jobs on a live sensor feed, compared with models that take one line after another."""

import math
import os
import random
import time
from datetime import datetime, timedelta, timezone

import pytest

from rivulet.streaming import watch
from rivulet.streaming.buckets import BucketTable
from rivulet.streaming.process import with_heartbeat
from rivulet.streaming.runner import start_live
from tests.compare import rows_of

START = datetime(2023, 5, 1, tzinfo=timezone.utc)


def made_lines(seed, n):
    """Lines made up for the test: few sensors, times that stand still, go back or leap, and unreadable lines."""
    rng, at, lines = random.Random(seed), 0, []
    for seq in range(n):
        at += rng.choice([0, 1, 400, 2500, 2500, 5000, 3 * 3600 * 1000] if rng.random() < 0.9 else [-3000])
        value = rng.choice(["0", "20.5", "25", "31", "31", "48", "-3", "NaN", "Infinity"])
        line = f"{rng.choice(['a', 'a', 'a', 'b', 'B ', 'c'])},{seq},{value}" if rng.random() < 0.85 else rng.choice(["", "junk", "a,1", "a,x,3"])
        lines.append((seq * 7, START + timedelta(milliseconds=at), line))
    return lines


def readings_of(lines):
    """(seq, clock, id, temperature) per line; bad lines have no id."""
    clock = 0
    for seq, arrival, value in lines:
        clock = max(clock, int(arrival.timestamp() * 1000))
        fields = value.split(",")
        good = len(fields) == 3 and fields[1].isdigit()
        yield seq, clock, fields[0] if good else None, float(fields[2]) if good else None


def silent_alerts(lines):
    last, due, found = {}, {}, []
    for seq, clock, name, v in readings_of(lines):
        for sensor in [s for s, t in due.items() if t <= clock]:
            found.append((sensor, due.pop(sensor), seq))
        if name is not None:
            prev = last.get(name, 0.0)
            if v > prev and name not in due:
                due[name] = clock + 5000
            elif v < prev or prev == 0.0:
                due.pop(name, None)
            last[name] = v
    return found + [(sensor, t, None) for sensor, t in due.items()]


def outages(lines):
    last, found, clock = {}, [], 0
    for seq, clock, name, _ in readings_of(lines):
        if name is not None:
            if name in last and clock - last[name][1] >= 21_600_000:
                found.append((name, *last[name], seq, clock))
            last[name] = (seq, clock)
    return found + [(name, *seen, None, None) for name, seen in last.items() if clock - seen[1] >= 21_600_000]


def event_log(lines):
    last, found = {}, []
    for (seq, _, name, v), (*_, value) in zip(readings_of(lines), lines, strict=True):
        if name is None:
            found.append((seq, "bad", None, None, None, value))
            continue
        if v < 30:
            found.append((seq, "cold", name, None, v, None))
        if name in last and abs(v - last[name]) > 10:
            found.append((seq, "jump", name, last[name], v, None))
        last[name] = v
    return found


def same(found, expected):
    plain = lambda row: tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in row)
    return sorted(map(plain, map(tuple, found)), key=str) == sorted(map(plain, expected), key=str)


@pytest.mark.parametrize("chunks", [1, 4])
def test_results_equal_line_by_line_models(spark, scratch, monkeypatch, chunks):
    monkeypatch.setattr(watch, "CHUNKS", chunks)
    lines = made_lines(chunks, 400)
    spark.createDataFrame(lines, "seq long, arrival_time timestamp, value string").repartition(3).write.parquet(f"{scratch}/sensor_lines.parquet")
    assert same(watch.silent_sensor_alert_job(spark, scratch).collect(), silent_alerts(lines))
    assert same(watch.sensor_outage_job(spark, scratch).collect(), outages(lines))
    assert same(watch.sensor_monitor_job(spark, scratch).collect(), event_log(lines))


def test_an_empty_feed(spark, scratch):
    spark.createDataFrame([], "seq long, arrival_time timestamp, value string").write.parquet(f"{scratch}/sensor_lines.parquet")
    for job in (watch.silent_sensor_alert_job, watch.sensor_outage_job, watch.sensor_monitor_job):
        assert job(spark, scratch).count() == 0


def test_an_alert_fires_while_no_line_arrives(spark, scratch):
    """A folder of text files as the live source: one reading comes in, then nothing more."""
    os.mkdir(f"{scratch}/feed")
    stream = with_heartbeat(spark.readStream.text(f"{scratch}/feed"))
    (query,) = start_live(watch.silent_alert_writer(stream, f"{scratch}/out", delay_ms=2000), f"{scratch}/checkpoint", every="1 second")
    try:
        with open(f"{scratch}/feed/lines.txt", "w") as file:
            file.write("sensor_1,1,20.5\nnot a reading\n")
        found, give_up = [], time.time() + 120
        while not found and time.time() < give_up:
            assert query.exception() is None
            time.sleep(1)
            if os.path.isdir(f"{scratch}/out/result"):
                found = spark.read.schema("id string, alert_ms long, fired_seq long").parquet(f"{scratch}/out/result/*").collect()
        assert [(r.id, r.fired_seq) for r in found] == [("sensor_1", None)]
    finally:
        query.stop()
    assert spark.read.parquet(f"{scratch}/out/quarantine").first().value == "not a reading"


def test_a_batch_rewrites_only_the_buckets_that_it_touches(spark, scratch):
    def files():
        return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns for folder, _, names in os.walk(f"{scratch}/t/rows") for f in names if f.endswith(".parquet")}

    table, schema = BucketTable(f"{scratch}/t", ["k"], "k long, v string"), "k long, v string"
    table.write(spark.createDataFrame([(i, "old") for i in range(200)], schema), 0)
    before = files()
    for _ in range(2):  # a repeated batch changes nothing
        table.write(spark.createDataFrame([(7, "new"), (1000, "more")], schema), 1)
        rows = table.latest(spark)
        assert rows_of(rows.toPandas(), ["k", "v"]) == sorted([(i, "new" if i == 7 else "old") for i in range(200)] + [(1000, "more")])
    after = files()
    assert len(after.keys() - before.keys()) <= 2
    assert all(after[f] == before[f] for f in before)
    table.write(spark.createDataFrame([(7, "newer")], schema), 2)
    table.write(spark.createDataFrame([(7, "newest")], schema), 3)
    assert len(before.keys() - files().keys()) >= 1  # a version that nothing reads any more is gone
    assert table.latest(spark).where("k = 7").first().v == "newest"
