"""Rise and jump alerts against a direct, row-by-row model of their rules."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rivulet.operators import alerts


def rise_model(rows, delay, rearm):
    """rows: (seq, id, ts, v) in seq order; the rule applied literally per id."""
    state = {}
    out = []
    for _, key, ts, v in rows:
        if ts is None or v is None:
            continue
        s = state.setdefault(key, {"prev": 0.0, "now": None, "deadline": None, "fired": False})
        s["now"] = ts if s["now"] is None else max(s["now"], ts)
        now = s["now"]
        if s["deadline"] is not None and not s["fired"] and s["deadline"] <= now:
            out.append((key, s["deadline"]))
            if rearm:
                s["deadline"] = None
            else:
                s["fired"] = True
        prev = s["prev"]
        rise = not math.isnan(v) and not math.isnan(prev) and v > prev
        fall = not math.isnan(v) and not math.isnan(prev) and v < prev
        if rise and s["deadline"] is None:
            s["deadline"], s["fired"] = now + delay, False
        elif fall or prev == 0.0:
            s["deadline"], s["fired"] = None, False
        s["prev"] = v
    for key, s in state.items():
        if s["deadline"] is not None and not s["fired"]:
            out.append((key, s["deadline"]))
    return sorted(out)


def jump_model(rows, initial):
    prev = {}
    out = []
    for seq, key, _, v in rows:
        if v is None:
            continue
        if key in prev or initial is not None:
            p = prev.get(key, initial)
            d = abs(v - p)
            if not math.isnan(d) and d > 10:
                out.append((seq, key, p, v))
        prev[key] = v
    return sorted(out)


values = st.one_of(
    st.sampled_from([0.0, -0.0, 5.0, 5.0, -3.0, 12.5, 30.0, float("nan"), None]),
    st.integers(-40, 60).map(float),
)
row = st.tuples(st.sampled_from(["a", "b", "hot"]), st.one_of(st.none(), st.integers(0, 40).map(lambda x: x * 250)), values)


def _frame(spark, data):
    rows = [(i * 2 + 1, k, t, v) for i, (k, t, v) in enumerate(data)]
    df = spark.createDataFrame(rows, "seq long, id string, ts_ms long, temperature double")
    return rows, df


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=st.lists(row, min_size=1, max_size=40), rearm=st.booleans(), delay=st.sampled_from([0, 500, 1000, 5000]))
def test_rise_alert_property(spark, data, rearm, delay):
    rows, df = _frame(spark, data)
    got = sorted((r.id, r.alert_ms) for r in alerts.rise_alert(df, delay, rearm, block_span=8).collect())
    assert got == rise_model(rows, delay, rearm)


def test_a_long_run_without_a_fall_alerts_again_and_again(spark):
    data = [("hot", 700 * i + 900 * (i % 3), float(1 + i // 2)) for i in range(4000)]
    rows, df = _frame(spark, data)
    got = alerts.rise_alert(df, 5000, True, block_span=500)
    expected = rise_model(rows, 5000, True)
    assert len(expected) > 300 and sorted((r.id, r.alert_ms) for r in got.collect()) == expected
    assert "Python" not in got._jdf.queryExecution().toString() and "InPandas" not in got._jdf.queryExecution().toString()


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=st.lists(row, min_size=1, max_size=40), seeded=st.booleans())
def test_jump_alert_property(spark, data, seeded):
    rows, df = _frame(spark, data)
    initial = 0.0 if seeded else None
    got = alerts.jump_alert(df, initial=initial, block_span=8).collect()
    norm = lambda t: tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in t)
    assert sorted(norm((r.seq, r.id, r.prev_temperature, r.temperature)) for r in got) == sorted(
        norm(t) for t in jump_model(rows, initial)
    )
