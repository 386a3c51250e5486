"""The blocked keyed scan against a row-by-row model, across block widths."""

import math
import random

import pytest
from pyspark.sql import functions as F

from rivulet.operators import alerts, scan, windows
from rivulet.operators.scan import keyed_scan


def _rows(seed: int, n: int = 300):
    rnd = random.Random(seed)
    rows, seq = [], 0
    for _ in range(n):
        seq += rnd.randint(1, 5)
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 6)}"
        r = rnd.random()
        value = None if r < 0.1 else (float("nan") if r < 0.13 else float(rnd.randint(-20, 20)))
        rows.append((seq, key, value))
    return rows


def _spark_max(a, b):
    """Spark's max: nulls skipped, NaN above every number."""
    if a is None:
        return b
    if b is None:
        return a
    if math.isnan(a) or math.isnan(b):
        return float("nan")
    return max(a, b)


def _model(rows):
    out, state = {}, {}
    for seq, key, v in rows:
        s = state.setdefault(key, {"sum": None, "cnt": 0, "max": None, "prev": None, "has_prev": False, "first": v})
        before_max, prev, has_prev = s["max"], s["prev"], s["has_prev"]
        if v is not None:
            s["sum"] = v if s["sum"] is None else s["sum"] + v
        s["max"] = _spark_max(s["max"], v)
        s["cnt"] += 1
        s["prev"], s["has_prev"] = v, True
        out[seq] = (s["sum"], s["cnt"], s["max"], before_max, prev, has_prev, s["first"])
    return out


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


@pytest.mark.parametrize("span", [1, 3, 7, 50, 1 << 24])
@pytest.mark.parametrize("seed", [1, 2])
def test_keyed_scan_matches_sequential_model(spark, seed, span):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "seq long, key string, v double")
    got = keyed_scan(
        df, ["key"], ["seq"],
        running={"s": ("sum", F.col("v")), "c": ("count", F.lit(1)), "m": ("max", F.col("v")),
                 "mb": ("max", F.col("v"))},
        exclusive=["mb"],
        previous={"p": F.col("v")},
        first={"f": F.col("v")},
        block_span=span,
    ).collect()
    want = _model(rows)
    assert len(got) == len(want)
    for r in got:
        s, c, m, mb, p, hp, f = want[r.seq]
        assert _same(r.s, s), (r.seq, r.s, s)
        assert r.c == c
        assert _same(r.m, m), (r.seq, r.m, m)
        assert _same(r.mb, mb), (r.seq, r.mb, mb)
        assert _same(r.p, p), (r.seq, r.p, p)
        assert r._has_prev_p == hp
        assert _same(r.f, f)


def test_global_scan_over_blocks(spark):
    rows = [(i * 3, float(i % 7)) for i in range(200)]
    df = spark.createDataFrame(rows, "seq long, v double")
    got = keyed_scan(df, [], ["seq"], running={"s": ("sum", F.col("v"))}, block_span=10).orderBy("seq").collect()
    total, want = 0.0, []
    for _, v in rows:
        total += v
        want.append(total)
    assert [r.s for r in got] == want


def test_composite_order_blocks_on_first_column(spark):
    rows = [(line, pos, "w" if (line + pos) % 3 else "x") for line in range(40) for pos in range(3)]
    df = spark.createDataFrame(rows, "line long, pos int, word string")
    got = keyed_scan(df, ["word"], ["line", "pos"], running={"n": ("count", F.lit(1))}, block_span=4).collect()
    seen = {}
    want = {}
    for line, pos, w in rows:
        seen[w] = seen.get(w, 0) + 1
        want[(line, pos)] = seen[w]
    assert {(r.line, r.pos): r.n for r in got} == want


def _partitions(df) -> int:
    """Partitions of the result, after adaptive execution."""
    return df.rdd.getNumPartitions()


def test_scans_use_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 100)
    rows = spark.range(3000).selectExpr("id seq", "string(id % 50) id", "id t", "double(id % 7) v")
    assert _partitions(keyed_scan(rows, ["id"], ["seq"], running={"n": ("count", F.lit(1))}, block_span=100)) == 30


def test_alert_clocks_use_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 100)
    rows = spark.range(3000).selectExpr("id seq", "string(id % 50) id", "id t", "double(id % 7) v")
    assert _partitions(alerts.clock_prev_and_run(rows, 100)) == 30


def test_window_groups_use_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 100)
    rows = spark.range(3000).selectExpr("id seq", "string(id % 50) id", "id * 1000 t", "double(id % 7) v")
    assert _partitions(windows.late_drop_window_max(rows, "id", "seq", "t", "v", 8000, 1000, 100)) == 30
