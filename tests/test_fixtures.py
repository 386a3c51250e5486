"""Operators on small hand-built inputs, including boundary cases.

The sensor sample is thirteen readings of one sensor, one second apart with
gaps; the expected outputs are worked out from the operators' rules.
"""

import pytest
from pyspark.sql import functions as F

from rivulet.functions.parsing import parse_people_lines, parse_sensor_lines
from rivulet.operators import alerts, routing, windows, wordcount
from rivulet.operators.tables import retract_changelog, select_filter

BASE = 1583317333594
OFFSETS = [0, 1, 3, 5, 9, 10, 11, 12, 13, 14, 15, 16, 17]
TEMPS = [12, 13, 110, 12, 18, 34, 17, 32, 89, 64, 32, 19, 77]


@pytest.fixture(scope="module")
def sample(spark):
    rows = [(i + 1, "sensor_1", BASE + 1000 * o, float(t)) for i, (o, t) in enumerate(zip(OFFSETS, TEMPS))]
    return spark.createDataFrame(rows, "seq long, id string, ts_ms long, temperature double")


def _alert_offsets(df):
    return sorted((r.alert_ms - BASE) // 1000 for r in df.collect())


@pytest.mark.parametrize("span", [2, 1 << 24])
def test_jump_alert(sample, span):
    got = alerts.jump_alert(sample, block_span=span).orderBy("seq").collect()
    assert [(r.prev_temperature, r.temperature) for r in got] == [
        (13, 110), (110, 12), (18, 34), (34, 17), (17, 32), (32, 89), (89, 64), (64, 32), (32, 19), (19, 77)
    ]


def test_jump_alert_zero_seed(sample):
    got = alerts.jump_alert(sample, initial=0.0).orderBy("seq").collect()
    assert (got[0].prev_temperature, got[0].temperature) == (0.0, 12.0)
    assert len(got) == 11


@pytest.mark.parametrize("span", [3, 1 << 24])
def test_rise_alerts(sample, span):
    assert _alert_offsets(alerts.rise_alert(sample, 1000, rearm=False, block_span=span)) == [1, 10, 13, 18]
    assert _alert_offsets(alerts.rise_alert(sample, 5000, rearm=True, block_span=span)) == [5, 22]
    assert _alert_offsets(alerts.rise_alert(sample, 1000, rearm=True, block_span=span)) == [1, 2, 4, 10, 11, 13, 14, 18]


def test_rise_alert_boundaries(spark):
    tie = spark.createDataFrame([(1, "s", 0, 5.0), (2, "s", 1000, 5.0)], "seq long, id string, ts_ms long, temperature double")
    assert [r.alert_ms for r in alerts.rise_alert(tie, 5000, rearm=True).collect()] == [5000]
    zero = spark.createDataFrame(
        [(1, "s", 0, -5.0), (2, "s", 1000, 0.0), (3, "s", 2000, 3.0)], "seq long, id string, ts_ms long, temperature double"
    )
    assert alerts.rise_alert(zero, 5000, rearm=True).count() == 0


def test_jump_alert_needs_more_than_threshold(spark):
    df = spark.createDataFrame([(1, "s", 20.0), (2, "s", 30.0)], "seq long, id string, temperature double")
    assert alerts.jump_alert(df).count() == 0


def test_windows_on_the_sample(sample):
    start = 1583317300000
    w3 = windows.window_max(sample, "id", "ts_ms", "temperature", 8000).collect()
    assert sorted(((r.window_start_ms - start) // 1000, r.max_temperature) for r in w3) == [(28, 13), (36, 110), (44, 89)]
    w4 = windows.window_max(sample, "id", "ts_ms", "temperature", 10000).collect()
    assert sorted(((r.window_start_ms - start) // 1000, r.max_temperature) for r in w4) == [(30, 110), (40, 89), (50, 77)]
    w5 = windows.window_count(sample, "id", "ts_ms", 5000).collect()
    assert sorted(((r.window_start_ms - start) // 1000, r.cnt) for r in w5) == [(30, 2), (35, 2), (40, 3), (45, 5), (50, 1)]
    w6 = windows.sliding_max_running_count(sample, "id", "seq", "ts_ms", 5000, 3000, block_span=4).collect()
    assert sorted(((r.window_start_ms - start) // 1000, r.max_count) for r in w6) == [
        (29, 1), (32, 3), (35, 4), (38, 5), (41, 8), (44, 11), (47, 13), (50, 13)
    ]


def test_sliding_window_edges(spark):
    df = spark.createDataFrame([(3000,), (4999,), (5000,)], "t long")
    got = windows.with_sliding_windows(df, "t", 5000, 3000).groupBy("t").agg(F.sort_array(F.collect_list("window_start_ms")).alias("s"))
    assert {r.t: r.s for r in got.collect()} == {3000: [0, 3000], 4999: [0, 3000], 5000: [3000]}


def test_late_rows_in_arrival_order(spark):
    events = [(1000, 1.0), (9000, 2.0), (2000, 50.0), (3000, 99.0), (15000, 3.0), (15001, 3.0), (8500, 77.0), (30000, 4.0)]
    df = spark.createDataFrame([(i, "s", t, v) for i, (t, v) in enumerate(events)], "seq long, id string, ts_ms long, temperature double")
    got = {r.window_start_ms: r for r in windows.late_drop_window_max(df, "id", "seq", "ts_ms", "temperature", 8000, 1000, block_span=2).collect()}
    assert (got[0].max_temperature, got[0].kept, got[0].dropped) == (1.0, 1, 2)
    assert (got[8000].max_temperature, got[8000].kept, got[8000].out_of_order) == (77.0, 4, 1)
    assert got[24000].max_temperature == 4.0


def test_side_output(sample):
    routed = routing.route_by_threshold(sample).where("route = 'cold'").orderBy("seq")
    assert [r.seq for r in routed.collect()] == [1, 2, 4, 5, 7, 12]


def test_sensor_parser_boundaries(spark):
    lines = spark.createDataFrame(
        [(1, " s, 5 , 1.5,x"), (2, ""), (3, "s,5"), (4, "s,1.5,2"), (5, "s,\t7\r,NaN,,"), (6, "s,99999999999999999999,1")],
        "seq long, value string",
    )
    parsed = parse_sensor_lines(lines)
    good = {r.seq: (r.id, r.ts_ms, r.temperature) for r in parsed.good.collect()}
    assert good[1] == (" s", 5, 1.5)
    assert good[5][:2] == ("s", 7)
    assert sorted(r.seq for r in parsed.bad.collect()) == [2, 3, 4, 6]


def test_people_parser_keeps_name_untouched(spark):
    lines = spark.createDataFrame([(1, " 7 , Ann ,80"), (2, "8,,1e2"), (3, "x,b,1"), (4, "9,c")], "seq long, value string")
    parsed = parse_people_lines(lines)
    assert sorted((r.id, r.name, r.score) for r in parsed.good.collect()) == [(7, " Ann ", 80.0), (8, "", 100.0)]
    assert sorted(r.seq for r in parsed.bad.collect()) == [3, 4]


def test_tokens_keep_inner_empty(spark):
    lines = spark.createDataFrame([(1, "a  b  "), (2, " a"), (3, "  "), (4, "")], "line_id long, value string")
    toks = wordcount.tokens(lines, keep_inner_empty=True).orderBy("line_id", "position").collect()
    by_line = {}
    for r in toks:
        by_line.setdefault(r.line_id, []).append(r.word)
    assert by_line == {1: ["a", "", "b"], 2: ["", "a"]}


def test_wordcount_and_running_counts(spark):
    lines = spark.createDataFrame([(1, "a a a b b c c c a")], "line_id long, value string")
    assert {r.word: r.cnt for r in wordcount.wordcount(lines).collect()} == {"a": 4, "b": 2, "c": 3}
    running = wordcount.running_wordcount(lines).orderBy("position").collect()
    assert [r["count"] for r in running] == [1, 2, 3, 1, 2, 1, 2, 3, 4]


def test_retract_changelog(spark):
    people = spark.createDataFrame(
        [(1, 1001, "ann", 80.0)] + [(i, 1001, "ann", 85.0) for i in range(2, 7)],
        "seq long, id long, name string, score double",
    )
    kept = select_filter(people)
    assert kept.count() == 5
    changes = retract_changelog(kept).collect()
    signed = sorted((r.seq, r.is_add, r.cnt) for r in changes)
    assert len(signed) == 9
    assert sum(c if add else -c for _, add, c in signed) == 5
